"""Rule-based quality filtering: threshold rules are compiled into a single projection of built-in Spark functions.

There is no shuffle and no Python runs on the executors. Time per text is linear, or ``n log n`` if it has repeated
n-grams. The metrics follow the heuristics of Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.arrays import let, evaluate_once
from quotemill.llm.frames import WHITE_SPACE, text_or_empty, with_struct_fields

WORD_PATTERN = f"[^{WHITE_SPACE}]+"
SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 5

# The most frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    *"the of and to a in is that it for was on with as be by at this from are have".split(),
    *"de la le et les des en un une du que est pour qui dans par sur au".split(),
    *"der die und den von zu das mit sich auf für ist im dem nicht ein eine".split(),
    *"el y los del se las por con no una su para es al".split(),
)


class Rule(NamedTuple):
    """Requires ``measure`` to be between ``low`` and ``high`` inclusive, for texts of at least ``min_words`` words."""

    measure: str
    low: float | None = None
    high: float | None = None
    min_words: int = 0


DEFAULT_RULES = (
    Rule("mean_word_length", low=2, high=15),
    Rule("symbols_per_word", high=0.25),
    Rule("stop_word_share", low=0.03, min_words=50),
    Rule("duplicate_line_share", high=0.7),
    Rule("bullet_line_share", high=0.9, min_words=50),
    Rule("ellipsis_line_share", high=0.5, min_words=50),
)

# Metric name -> (numerator, denominator). The denominator is None for raw counts.
METRICS = {
    "n_words": ("n_words", None),
    "word_chars": ("word_chars", None),
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add the :func:`compute_text_counts` fields, ``base_failed``, ``failed_rules`` (metric names) and ``kept``.

    Regardless of ``rules``, a text fails if it has fewer than ten words or over 20% of them are in repeated 5-grams, so
    null and empty texts always fail. Bounds are inclusive, and a ratio with a zero denominator never violates a rule.
    Rows are evaluated independently, so duplicates get the same result and empty input yields empty output. Texts are
    never truncated. Other columns are preserved unless an output column has the same name.

    For other languages, pass their ``stop_words`` in lower case.
    """

    def evaluate_rules(counts: Column) -> Column:
        base_failed = (counts.n_words < 10) | (
            100 * counts.n_repeat_words > 20 * counts.n_words
        )
        violations = F.array(
            *[F.when(_violates_rule(counts, rule), rule.measure) for rule in rules]
        ).cast("array<string>")
        return (
            counts.withField("base_failed", base_failed)
            .withField("failed_rules", F.array_compact(violations))
            .withField("kept", ~base_failed & ~F.exists(violations, F.isnotnull))
        )

    return with_struct_fields(
        docs,
        evaluate_once(
            let(compute_text_counts(text_or_empty(), stop_words), evaluate_rules)
        ),
    )


def filter_by_rules(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that pass :func:`apply_rules`, without adding columns."""
    return (
        apply_rules(docs.select("text", F.struct("*").alias("row")), rules)
        .filter("kept")
        .select("row.*")
    )


def compute_text_counts(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return a struct of the counts used to compute the quality metrics.

    Words are split on ASCII whitespace and lines on line feeds; blank lines are ignored. ``n_dup_lines`` counts lines
    that duplicate an earlier one. ``n_repeat_words`` counts words covered by a 5-gram that occurs more than once.
    """

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stop_words": _count(
                words,
                lambda word: word.isin(*stop_words, *map(str.capitalize, stop_words)),
            ),
            "n_lines": F.size(lines),
            "n_bullet_lines": _count(
                lines, lambda line: line.rlike(r"\A\s*[-*•‣◦▪●]\s")
            ),
            "n_ellipsis_lines": _count(lines, _ends_with_ellipsis),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _violates_rule(counts: Column, rule: Rule) -> Column:
    if rule.measure not in METRICS:
        raise ValueError(
            f"Unknown measure {rule.measure!r}; choose from {', '.join(METRICS)}"
        )
    numerator, denominator = METRICS[rule.measure]
    value = (
        F.try_divide(counts[numerator], counts[denominator])
        if denominator
        else counts[numerator]
    )
    return (counts.n_words >= rule.min_words) & (
        (value < rule.low) | (value > rule.high)
    )


def _count(items: Column, predicate: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(items, predicate))


def _ends_with_ellipsis(line: Column) -> Column:
    return let(
        F.rtrim(line, F.lit(" \t\r")),
        lambda trimmed: trimmed.endswith("...") | trimmed.endswith("…"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated n-grams. Most texts have none, so a hash-based check runs first to avoid sorting."""

    def build_ngram(start: Column) -> Column:
        return F.concat_ws(
            " ", *[F.get(words, start + offset) for offset in range(WINDOW_WORDS)]
        )

    def compute_coverage(ngrams: Column) -> Column:
        has_repeats = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(
            has_repeats, let(_find_repeated_window_starts(ngrams), _count_covered_words)
        ).otherwise(0)

    all_ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), build_ngram
    )
    return F.when(
        F.size(words) > WINDOW_WORDS, let(all_ngrams, compute_coverage)
    ).otherwise(0)


def _find_repeated_window_starts(ngrams: Column) -> Column:
    """Return the ascending start positions of repeated n-grams, found by sorting and comparing adjacent entries."""

    def find_duplicates(sorted_ngrams: Column) -> Column:
        def matches_at(entry: Column, index: Column) -> Column:
            return entry["window"].eqNullSafe(F.get(sorted_ngrams, index)["window"])

        return F.filter(
            sorted_ngrams,
            lambda entry, index: matches_at(entry, index - 1)
            | matches_at(entry, index + 1),
        )

    indexed_ngrams = F.transform(
        ngrams,
        lambda ngram, start: F.struct(ngram.alias("window"), start.alias("start")),
    )
    return F.sort_array(let(F.sort_array(indexed_ngrams), find_duplicates)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at ``starts``, clipping each at the next start so overlaps count once."""
    lengths = F.transform(
        starts,
        lambda start, index: F.least(
            F.get(starts, index + 1) - start, F.lit(WINDOW_WORDS)
        ),
    )
    return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)
