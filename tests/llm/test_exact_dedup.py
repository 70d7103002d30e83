import random
import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotemill.llm import exact_dedup, queries, sql
from quotemill.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    radix_groups,
)
from tests.comparison import assert_matches_sql, assert_rows_equal, to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)


def reference_dedup_results(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((doc_id, text))
    results = []
    for group in groups.values():
        group.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0))
        results += [
            (*row, group[0][0], len(group), rank == 0) for rank, row in enumerate(group)
        ]
    return results


@pytest.mark.parametrize("bucket_rows", [1, 4, 512])
def test_results_match_reference_for_any_bucket_size(split_spark, bucket_rows):
    rng = random.Random(bucket_rows)
    # Texts that end at or differ near the first radix digit boundaries; the multibyte "é" spans them.
    bases = [
        "s" * size + tail
        for size in (0, 63, 64, 65, 575, 576, 577)
        for tail in ("", "a", "é", "è", " ")
    ]
    variants = [
        text[:pos] + rng.choice(["", " ", "\n\t"]) + text[pos:]
        for text in bases
        for pos in (0, 1, 64, 600)
    ]
    texts = [*EDGE_CASE_TEXTS[:10], "x" * 20_000 + " ", "x" * 19_999 + "y", *variants]
    rows = [
        *enumerate(texts),
        (None, "one"),
        (None, "alone"),
        (None, None),
        *[(1000, "again")] * 6,
        (1000, "other"),
    ]
    assert_rows_equal(
        mark_exact_duplicates(documents(split_spark, rows), bucket_rows),
        reference_dedup_results(rows),
    )


@settings(max_examples=200)
@given(
    st.lists(
        st.tuples(st.sampled_from([0, 63, 64, 576]), st.binary(max_size=2)), min_size=1
    )
)
def test_radix_groups_match_grouping_by_key(key_specs):
    keys = {index: b"k" * size + tail for index, (size, tail) in enumerate(key_specs)}
    expected = {
        tuple(index for index in keys if keys[index] == key) for key in keys.values()
    }
    assert sorted(map(tuple, radix_groups(keys, 0))) == sorted(expected)


def test_buckets_can_span_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    rows = [(doc_id, f"text {doc_id % 7}") for doc_id in range(50)]
    assert_rows_equal(
        mark_exact_duplicates(documents(session, rows)), reference_dedup_results(rows)
    )


def test_buckets_over_byte_limit_use_distributed_splitting(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BUCKET_BYTES", 500)
    monkeypatch.setattr(exact_dedup, "radix_groups", None)
    rows = [(1, "x" * 400), (2, "x" * 400), (3, "x" * 399 + "y")]
    assert_rows_equal(
        mark_exact_duplicates(documents(spark, rows)), reference_dedup_results(rows)
    )


def test_skewed_duplicate_group_is_spread_across_partitions(split_spark):
    rows = [
        (doc_id, generate_prose(doc_id if doc_id % 3 else 0, 20))
        for doc_id in range(1800)
    ]
    marked_df = mark_exact_duplicates(
        documents(split_spark, rows, partitions=6)
    ).withColumn("task", F.spark_partition_id())
    rows_per_task = [
        size
        for _, size in to_sorted_rows(
            marked_df.filter("group_size = 600 AND keep_id = 0").groupBy("task").count()
        )
    ]
    assert sum(rows_per_task) == 600
    assert max(rows_per_task) < 300


def test_handles_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, "a b"), (2, "a  b"), (3, "c")]), "Kept", "digit"
    )
    assert to_sorted_rows(
        mark_exact_duplicates(docs).select("doc_id", "kept", "digit")
    ) == [
        (1, False, "extra"),
        (2, True, "extra"),
        (3, True, "extra"),
    ]
    deduped_df = drop_exact_duplicates(docs)
    assert (deduped_df.columns, to_sorted_rows(deduped_df)) == (
        docs.columns,
        to_sorted_rows(docs.filter("doc_id > 1")),
    )
    assert to_sorted_rows(drop_exact_duplicates(documents(spark, []))) == []


def test_matches_sql_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(
        queries.exact_duplicates(spark, data_dir), data_dir, sql.EXACT_COPIES_SQL
    )
