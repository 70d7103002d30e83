import random
import re
from collections import Counter

import pytest

from quotemill.llm import queries, sql
from quotemill.llm.quality_rules import Rule, apply_rules, filter_by_rules
from tests.comparison import assert_matches_sql, to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
    with_conflicting_columns,
)


def reference_counts(text: str | None) -> dict:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_counts_match_reference_implementation(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "#\t", " \n"], k=size))
        for size in range(120)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, "a " * 5, "a " * 6, "a b " * 20_000]
    results_by_id = collect_by_doc_id(apply_rules(documents(spark, enumerate(texts))))
    for doc_id, text in enumerate(texts):
        assert reference_counts(text).items() <= results_by_id[doc_id].items()
        assert not (
            results_by_id[doc_id]["base_failed"] and results_by_id[doc_id]["kept"]
        )


def test_base_rules_at_threshold_boundaries(spark):
    repeated_phrase = "one two three four five"
    texts = [
        generate_prose(1, 9),
        generate_prose(1, 10),
        f"{repeated_phrase} {generate_prose(2, 39)} {repeated_phrase}",
        f"{repeated_phrase} {generate_prose(2, 40)} {repeated_phrase}",
    ]
    result_df = apply_rules(documents(spark, enumerate(texts)))
    assert to_sorted_rows(result_df.select("doc_id", "kept")) == [
        (0, False),
        (1, True),
        (2, False),
        (3, True),
    ]


def test_each_default_rule_flags_its_violation(spark):
    # One synthetic low-quality document per rule.
    failing_texts = {
        "mean_word_length": " ".join(f"{'long' * 5}{i}" for i in range(20)),
        "symbols_per_word": generate_prose(1).replace(" ", " | "),
        "stop_word_share": " ".join(f"keyword{i}" for i in range(60)),
        "duplicate_line_share": "Menu\n" * 4 + generate_prose(2, 30) + "\nMenu" * 4,
        "bullet_line_share": "\n".join(
            f"• {generate_prose(line, 6)}" for line in range(12)
        ),
        "ellipsis_line_share": "\n".join(
            f"{generate_prose(line, 6)}... " for line in range(12)
        ),
    }
    results_by_id = collect_by_doc_id(
        apply_rules(
            documents(spark, enumerate([*failing_texts.values(), generate_prose(3)]))
        )
    )
    assert [results_by_id[doc_id]["failed_rules"] for doc_id in range(7)] == [
        *([rule_name] for rule_name in failing_texts),
        [],
    ]
    assert [doc_id for doc_id, row in results_by_id.items() if row["kept"]] == [6]


def test_applies_and_validates_custom_rules(spark):
    docs_df = documents(
        spark,
        [
            (1, generate_prose(1, 20)),
            (2, generate_prose(2, 21)),
            (3, generate_prose(3, 30)),
        ],
    )
    assert to_sorted_rows(
        filter_by_rules(docs_df, [Rule("n_words", high=20)]).select("doc_id")
    ) == [(1,)]
    assert (
        filter_by_rules(docs_df, [Rule("n_words", high=20, min_words=30)]).count() == 2
    )
    assert filter_by_rules(docs_df, []).count() == 3
    with pytest.raises(ValueError, match="Unknown measure"):
        apply_rules(docs_df, [Rule("elegance", low=1)])


def test_handles_duplicates_null_ids_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(None, generate_prose(1))] * 2 + [(2, None)]),
        "KEPT",
        "n_words",
    )
    assert to_sorted_rows(apply_rules(docs_df).select("n_words", "kept")) == [
        (0, False),
        (80, True),
        (80, True),
    ]
    assert to_sorted_rows(filter_by_rules(docs_df)) == to_sorted_rows(
        docs_df.filter("doc_id IS NULL")
    )
    assert to_sorted_rows(apply_rules(documents(spark, []))) == []


def test_filter_tokenizes_once_without_python_udfs_or_shuffle(spark, data_root, capsys):
    filter_by_rules(
        queries.read_table(spark, str(data_root / "sf0.001"), "documents")
    ).explain()
    plan = capsys.readouterr().out
    assert (
        len(re.findall(r"regexp_extract_all\(coalesce\(text#\d+, \), \[\^", plan)) == 1
    )
    assert not re.search("Exchange|Python|Arrow", plan)


def test_sample_results_match_sql_and_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    result_df = queries.quality_rule_results(spark, data_dir)
    assert_matches_sql(result_df, data_dir, sql.RULE_VERDICTS_SQL)
    labelled_df = result_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).filter("NOT base_failed")
    assert labelled_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.98
