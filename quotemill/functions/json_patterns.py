"""Regexes for JSON that is guaranteed to match its schema, so ``from_json`` can parse it directly into typed columns.

The patterns are conservative: unmatched input may still be valid and falls back to :mod:`json_values`.
"""

import re
from collections.abc import Sequence

from quotemill.tables import Field

_SPACE = r"[ \t\r\n]*+"
_UNESCAPED = r'[^"\\\x00-\x1f]'
_ESCAPE = r'\\(?:["\\/bfnrt]|u(?![dD][89a-fA-F])[0-9a-fA-F]{4})'
# Limit the digit count to prevent overflow, and exclude "-0", whose sign depends on the target type.
_NUMBER = (
    r"(?:-(?!0[^.]))?+(?:0|[1-9]\d{0,17}+)(?:\.\d{1,30}+)?+(?:[eE][+-]?+\d{1,2}+)?+"
)
_MEMBER_SEPARATOR = rf'{_SPACE}(?:,{_SPACE}(?=")|(?=\}}))'
_MAX_STRING_LENGTH = 1000


def build_record_pattern(fields: Sequence[Field]) -> str:
    """Build a regex for an object with only ``fields``, in any order, each at most once and meeting its constraints."""

    def build_member_pattern(index: int, field: Field) -> str:
        type_pattern = {
            "string": _build_string_pattern(field.max_length or _MAX_STRING_LENGTH),
            "double": _NUMBER,
        }[field.type]
        # A backreference fails until its group has matched, so this empty group can match only once.
        duplicate_guard = rf"(?<seen{index}>(?!\k<seen{index}>))"
        value_pattern = type_pattern if field.required else f"(?:{type_pattern}|null)"
        return (
            f'{re.escape(field.name)}"{duplicate_guard}{_SPACE}:{_SPACE}{value_pattern}'
        )

    members = "|".join(
        build_member_pattern(index, field) for index, field in enumerate(fields)
    )
    required_checks = "".join(
        rf"\k<seen{index}>" for index, field in enumerate(fields) if field.required
    )
    return rf'\{{{_SPACE}(?:"(?:{members}){_MEMBER_SEPARATOR})*+\}}{required_checks}'


def build_single_record_envelope_pattern(list_key: str, record_pattern: str) -> str:
    """Build a regex for a full body whose list has one record. Other members must be scalars, any ``error`` null."""
    key = re.escape(list_key)
    colon = f"{_SPACE}:{_SPACE}"
    scalar = (
        f"(?:{_build_string_pattern(_MAX_STRING_LENGTH)}|{_NUMBER}|true|false|null)"
    )
    other_members = rf'(?:(?:"error"{colon}null|"(?!error"|{key}")\w{{1,100}}+"{colon}{scalar}){_MEMBER_SEPARATOR})*+'
    list_member = (
        rf'"{key}"{colon}\[{_SPACE}{record_pattern}{_SPACE}\]{_MEMBER_SEPARATOR}'
    )
    return rf"\A{_SPACE}\{{{_SPACE}{other_members}{list_member}{other_members}\}}{_SPACE}\z"


def _build_string_pattern(max_length: int) -> str:
    """Build a regex for a string of up to ``max_length`` characters, first trying a fast path without escapes."""
    return f'"(?:{_UNESCAPED}{{0,{max_length}}}+"|(?:{_UNESCAPED}|{_ESCAPE}){{0,{max_length}}}+")'
