"""Strict JSON decoding that preserves the JSON type of every value.

With a string schema, ``from_json`` returns any value as text, so ``false`` and ``"false"`` are indistinguishable.
Variants preserve types but reject the whole document on a duplicate key. Validation needs both the types and the
duplicate keys, so a space is inserted after every quote before parsing. It is insignificant whitespace after a closing
quote and acts as a string marker after an opening quote.

In this module, a *JSON value* is the resulting text: null for ``null``, a space followed by the decoded content for a
string, and JSON text for everything else. Object keys carry the same marker as strings.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemill.functions.arrays import let
from quotemill.functions.values import finite_or_null, parse_double

JSON_OBJECT_TYPE = "map<string, string>"

_STRING_MARKER = " "
_MARKED_STRING = rf'"{_STRING_MARKER}?((?:[^"\\]++|\\.)*+")'
_FALSY = rf"^(?:false|-?0(?:\.0+)?(?:[eE].+)?|{_STRING_MARKER}|\[\s*\]|\{{\s*\}})\z"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_object(body: Column, fields: Mapping[str, str]) -> Column:
    """Parse selected keys of the object in ``body`` into a struct. Fields typed as ``string`` hold JSON values.

    Return null unless the body is exactly one well-formed object that matches the schema.
    """

    def build_struct_ddl(prefix: str) -> str:
        return f"struct<{', '.join(f'`{prefix}{key}`: {data_type}' for key, data_type in fields.items())}>"

    return _parse_single_document(body, build_struct_ddl(_STRING_MARKER))[0].cast(
        build_struct_ddl("")
    )


def is_json(body: Column) -> Column:
    """Check whether the body is exactly one well-formed JSON document of any type."""
    return _parse_single_document(body, "string").isNotNull()


def is_json_object(body: Column) -> Column:
    """Check whether the body is exactly one well-formed JSON object."""
    return parse_object(body, {}).isNotNull()


def _parse_single_document(body: Column, schema: str) -> Column:
    """Parse the body into a single-element array, or return null unless it is exactly one valid document.

    Spark stops parsing after the first value, so the body is wrapped in an object that ends with a checksum.
    The parser reaches the checksum only if the document has no trailing content.
    """
    # Rewrite escaped backslashes and quotes as Unicode escapes first, so every remaining quote is a delimiter.
    normalized = F.replace(
        F.replace(body, F.lit(r"\\"), F.lit(r"\u005c")), F.lit(r"\""), F.lit(r"\u0022")
    )
    marked = F.regexp_replace(
        F.when(body.contains(r"\""), normalized).otherwise(body),
        '"',
        f'"{_STRING_MARKER}',
    )
    checksum = F.xxhash64(body)
    wrapped = F.concat(
        F.lit('{"documents":['),
        marked,
        F.lit('],"seal":'),
        checksum.cast("string"),
        F.lit("}"),
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        is_valid = (
            parsed.corrupt.isNull()
            & (parsed.seal == checksum)
            & (F.size(parsed.documents) == 1)
        )
        return F.when(is_valid, parsed.documents)

    return let(
        F.from_json(
            wrapped,
            f"documents array<{schema}>, seal bigint, corrupt string",
            _STRICT_JSON_OPTIONS,
        ),
        unwrap_if_valid,
    )


def members(value: Column) -> Column:
    """Return an object's keys and JSON values in document order, including duplicate keys, or null for non-objects."""
    return F.from_json(F.when(value.startswith("{"), value), JSON_OBJECT_TYPE)


def content(marked_string: Column) -> Column:
    """Strip the string marker from a key or from a value known to be a string."""
    return F.substr(marked_string, F.lit(len(_STRING_MARKER) + 1))


def json_type(value: Column) -> Column:
    """Return the JSON type name: null, string, object, array, boolean or number."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def is_truthy(value: Column) -> Column:
    """Return false for null, false, zero, an empty string, ``[]`` and ``{}``, and true for everything else."""
    return F.coalesce(~value.rlike(_FALSY), F.lit(False))


def read_json_as(value: Column, data_type: str) -> Column:
    """Convert a JSON value to a string, double or int, or to null on a type mismatch. Quoted numbers are accepted."""
    is_string = value.startswith(_STRING_MARKER)
    match data_type:
        case "string":
            return F.when(is_string, content(value))
        case "double":
            return F.when(is_string, parse_double(content(value))).otherwise(
                finite_or_null(value.try_cast("double"))
            )
        case "int":
            return let(
                read_json_as(value, "double"),
                lambda number: F.when(number % 1 == 0, number.try_cast("int")),
            )
    raise ValueError(f"JSON cannot be read as {data_type}")


def to_json_text(value: Column) -> Column:
    """Convert a JSON value back to standard JSON text for display."""
    return (
        F.when(value.isNull(), "null")
        .when(
            value.startswith(_STRING_MARKER),
            F.regexp_replace(F.to_json(F.array(content(value))), r"^\[|\]\z", ""),
        )
        .otherwise(F.regexp_replace(value, _MARKED_STRING, '"$1'))
    )
