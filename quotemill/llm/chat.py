"""Format conversations as ChatML training text with round-trip validation, using only built-in Spark functions.

The grammar is::

    conversation = { "<|im_start|>" role "\\n" content "<|im_end|>" "\\n" }

The parser percent-decodes the role and removes one backslash from every ``<\\|im_start|>`` and ``<\\|im_end|>`` in the
content. Each turn is first rendered unescaped and parsed back. If the result differs from the input, stronger escaping
is applied until it matches. Ordinary text is therefore never altered, and no input can inject a turn.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.arrays import let

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_MARKER_LOOKAHEAD = r"(?=\|im_(?:start|end)\|>)"
_START_PATTERN = r"<\|im_start\|>"
_END_PATTERN = r"<\|im_end\|>"

Escape = Callable[[Column], Column]

# (role, content) escape functions, from weakest to strongest. The last pair is the parser's exact inverse.
ESCAPES: tuple[tuple[Escape, Escape], ...] = (
    (lambda role: role, lambda text: text),
    (
        F.url_encode,
        lambda text: F.regexp_replace(text, f"<{_MARKER_LOOKAHEAD}", r"<\\"),
    ),
    (
        F.url_encode,
        lambda text: F.regexp_replace(text, rf"<(\\*+){_MARKER_LOOKAHEAD}", r"<\\$1"),
    ),
)


def format_conversations(
    turns: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Aggregate ``conv_id, turn, role, text`` rows into one ``conv_id, part, text, loss_spans`` row per conversation.

    ``loss_spans`` is the loss mask. It gives the zero-based content span of each turn whose role is in ``loss_roles``,
    as ``start`` and ``length`` in code points and as ``byte_start`` and ``byte_length`` in UTF-8 bytes.

    A null role or text is treated as empty, and text is never truncated. Turns are ordered by ``turn`` (nulls last),
    then role, then text; duplicate rows are kept. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input gives empty output. Each conversation becomes a single string, so set ``turns_per_part``
    if one may be too large: each range of that many turn numbers then becomes a ``part``, built in a separate task.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    part = (
        F.floor(F.col("turn") / turns_per_part)
        if turns_per_part
        else F.lit(0).cast("long")
    )
    escaped_df = turns.select(
        "conv_id",
        part.alias("part"),
        "turn",
        F.inline(F.array(_escape_turn(role, text))),
    )
    escaped_df = escaped_df.withColumn(
        "rendered", _render_turn(F.col("role"), F.col("content"))
    )

    tiebreakers = F.url_decode("role"), unescape(F.col("content"))
    turn_window = Window.partitionBy("conv_id", "part").orderBy(
        F.asc_nulls_last("turn"), *tiebreakers
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def build_span(length_fn: Callable[[str], Column], prefix: str) -> list[Column]:
        start = (
            F.sum(length_fn("rendered")).over(cumulative_window)
            - length_fn("content")
            - len(TURN_END + "\n")
        )
        return [
            start.cast("int").alias(f"{prefix}start"),
            length_fn("content").alias(f"{prefix}length"),
        ]

    is_loss_role = F.url_decode("role").isin(*loss_roles)
    loss_span = F.when(
        is_loss_role,
        F.struct(*build_span(F.length, ""), *build_span(F.octet_length, "byte_")),
    ).alias("span")
    numbered_df = escaped_df.withColumn(
        "placed", F.struct(F.row_number().over(turn_window), "rendered", loss_span)
    )
    return (
        numbered_df.groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list("placed")).alias("turns"))
        .select(
            "conv_id",
            "part",
            F.concat_ws("", "turns.rendered").alias("text"),
            F.array_compact("turns.span").alias("loss_spans"),
        )
    )


def parse_conversation(text: Column) -> Column:
    """Parse the unescaped ``role`` and ``text`` of each turn. Return null if the text does not match the grammar."""

    def parse_chunks(chunks: Column) -> Column:
        parsed = F.transform(F.slice(chunks, 2, F.size(chunks)), _parse_turn)
        return F.when(
            chunks[0] == "",
            let(parsed, lambda turns: F.when(F.forall(turns, F.isnotnull), turns)),
        )

    return let(F.split(text, _START_PATTERN), parse_chunks)


def extract_loss_texts(text: Column, spans: Column) -> Column:
    """Extract the unescaped text of each span in a loss mask."""

    def extract_span(data: Column, span: Column) -> Column:
        return unescape(
            F.substring(data, span.byte_start + 1, span.byte_length).cast("string")
        )

    return let(
        text.cast("binary"),
        lambda data: F.transform(spans, lambda span: extract_span(data, span)),
    )


def unescape(content: Column) -> Column:
    return F.regexp_replace(content, rf"<\\(\\*+){_MARKER_LOOKAHEAD}", "<$1")


def _render_turn(role: Column, content: Column) -> Column:
    return F.concat(
        F.lit(TURN_START), role, F.lit("\n"), content, F.lit(TURN_END + "\n")
    )


def _parse_turn(chunk: Column) -> Column:
    def parse_fields(fields: Column) -> Column:
        role = F.try_url_decode(fields[0])
        turn = F.struct(role.alias("role"), unescape(F.get(fields, 1)).alias("text"))
        return F.when((F.size(fields) == 2) & role.isNotNull(), turn)

    def parse_segments(segments: Column) -> Column:
        has_valid_terminator = (F.size(segments) == 2) & (F.get(segments, 1) == "\n")
        return F.when(
            has_valid_terminator, let(F.split(segments[0], "\n", 2), parse_fields)
        )

    return let(F.split(chunk, _END_PATTERN), parse_segments)


def _escape_turn(role: Column, text: Column) -> Column:
    """Return ``role`` and ``content`` with the weakest escaping that parses back to exactly the original turn."""
    expected = F.array(F.struct(role.alias("role"), text.alias("text")))

    def check_round_trip(candidate: Column) -> Column:
        return F.when(
            parse_conversation(_render_turn(candidate.role, candidate.content))
            == expected,
            candidate,
        )

    candidates = [
        F.struct(escape_role(role).alias("role"), escape_text(text).alias("content"))
        for escape_role, escape_text in ESCAPES
    ]
    error = F.raise_error(F.lit("No escaping lets a turn survive the round trip"))
    return F.coalesce(
        *[let(candidate, check_round_trip) for candidate in candidates], error
    )
