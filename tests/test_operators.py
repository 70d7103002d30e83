import statistics
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotemill.operators.components import connected_components
from quotemill.operators.joins import asof_join, upsert
from quotemill.operators.keys import (
    assign_ids,
    prefilter_stored_rows,
    get_rows_to_insert,
)
from quotemill.operators.latest import get_latest_and_undated
from quotemill.operators.ordered import (
    compute_exact_median,
    partition_by_range,
    aggregate_preceding,
    aggregate_following,
    running_min,
    running_sum,
    compute_value_ranks,
    with_global_row_number,
)
from quotemill.runtime import create_local_dataframe
from tests.comparison import assert_rows_equal, to_sorted_rows

KEY = ["symbol", "time"]
NORMALIZED_SYMBOLS = {"AÇ3": "ac3", "ac3": "ac3", "AC3 ": "ac3", "B4": "b4"}
KEYS = st.lists(
    st.tuples(
        st.sampled_from(list(NORMALIZED_SYMBOLS)),
        st.sampled_from([None, "t1", "T1", "t2", "t3"]),
    ),
    min_size=15,
)


@settings(max_examples=4)
@given(KEYS, st.integers(0, 15))
def test_loading_in_two_batches_matches_row_by_row_inserts(spark, keys, split_index):
    rows = [(*key, arrival) for arrival, key in enumerate(keys)]
    first_arrival_by_key = {
        (NORMALIZED_SYMBOLS[symbol], time.lower()): arrival
        for symbol, time, arrival in reversed(rows)
        if time
    }

    def load_batch(incoming, existing):
        incoming, existing = (
            create_local_dataframe(
                spark, batch, "symbol string, time string, arrival int"
            )
            for batch in (incoming, existing)
        )
        return to_sorted_rows(get_rows_to_insert(incoming, existing, KEY, ["arrival"]))

    existing = load_batch(rows[:split_index], [])
    existing += load_batch(rows[split_index:], existing)
    assert sorted(row[2] for row in existing) == [
        arrival
        for _, time, arrival in rows
        if not time or arrival in first_arrival_by_key.values()
    ]
    assert {row[2] for row in load_batch(rows, existing)} == {
        arrival for _, time, arrival in rows if not time
    }


def test_prefilter_keeps_all_key_conflicts_with_few_false_positives(spark):
    existing_df = spark.range(5000).selectExpr(
        "'A' AS symbol", "concat('t', id) AS time"
    )
    incoming_df = create_local_dataframe(
        spark, [("a", "T7 "), ("B", "t8"), ("A", None)], "symbol string, time string"
    )
    assert_rows_equal(
        prefilter_stored_rows(existing_df, incoming_df, KEY), [("A", "t7"), ("A", "t8")]
    )


def test_assigned_ids_are_unique_above_offset_and_independent_of_partitioning(
    spark, split_spark
):
    def generate_rows_with_ids(session):
        return to_sorted_rows(
            assign_ids(session.range(30_000).toDF("n"), ["n"], above=5_000_000_000)
        )

    rows = generate_rows_with_ids(spark)
    assert len({row_id for row_id, _ in rows}) == 30_000
    assert all(5_000_000_000 < row_id < 5_000_200_000 for row_id, _ in rows)
    assert generate_rows_with_ids(split_spark) == rows


def test_latest_rows_include_ties_and_null_timestamps(spark):
    expected = [
        ("A", 2, "tie"),
        ("A", 2, "other tie"),
        ("A", None, "undated"),
        ("B", None, "only"),
        ("B", None, "only"),
    ]
    df = create_local_dataframe(
        spark, [*expected, ("A", 1, "old")], "key string, time int, note string"
    )
    assert_rows_equal(get_latest_and_undated(df, "key", "time"), expected)


@pytest.fixture(scope="module")
def skewed():
    """Return (group, position, value) rows skewed towards one group and one value."""
    rng = Random(1)
    return [
        (
            rng.choice("AHHHHHHZ"),
            position,
            rng.choice([None, 3.0, 3.0, float(rng.randrange(60))]),
        )
        for position in range(400)
    ]


@pytest.fixture(scope="module")
def skewed_rows(split_spark, skewed):
    return create_local_dataframe(
        split_spark, skewed, "name string, place int, value double"
    )


def test_range_partitioning_splits_skewed_group_and_preserves_running_aggregates(
    skewed, skewed_rows
):
    partitioned_df = partition_by_range(skewed_rows, ["name"], ["place"])
    assert (
        max(count for _, count in partitioned_df.groupBy("_slice").count().collect())
        < len(skewed) / 3
    )

    result = aggregate_preceding(
        partitioned_df, ["name"], ["place"], before=running_sum(F.col("value"))
    )
    result = aggregate_following(
        result, ["name"], ["place"], following=running_min(F.col("place"))
    )
    expected = [
        (
            position,
            sum(
                (
                    value or 0.0
                    for other_group, other_position, value in skewed
                    if other_group == group and other_position < position
                ),
                0.0,
            ),
            min(
                (
                    other_position
                    for other_group, other_position, _ in skewed
                    if other_group == group and other_position > position
                ),
                default=None,
            ),
        )
        for group, position, _ in skewed
    ]
    assert_rows_equal(result.select("place", "before", "following"), expected)


def test_global_row_numbers_follow_sort_order_across_partitions(skewed, skewed_rows):
    sorted_rows = sorted(skewed, key=lambda row: (row[0], -row[1]))
    assert_rows_equal(
        with_global_row_number(skewed_rows, ["name", F.desc("place")]),
        [(i, *row) for i, row in enumerate(sorted_rows, 1)],
    )


def test_ranks_and_medians_are_exact(skewed, skewed_rows):
    groups = {
        group: [
            value
            for row_group, _, value in skewed
            if row_group == group and value is not None
        ]
        for group in "AHZ"
    }
    expected_ranks = [
        (
            group,
            value,
            sum(v < value for v in values),
            values.count(value),
            sum(v > value for v in values),
        )
        for group, values in groups.items()
        for value in set(values)
    ]
    assert_rows_equal(
        compute_value_ranks(skewed_rows, ["name"], "value"), expected_ranks
    )
    assert_rows_equal(
        compute_exact_median(skewed_rows, ["name"], "value"),
        [(group, statistics.median(values)) for group, values in groups.items()],
    )


def test_asof_join_matches_only_strictly_earlier_rows(spark):
    df = create_local_dataframe(
        spark, [("A", 1), ("A", 3), ("A", 3), ("A", 9), ("B", 5)], "key string, day int"
    )
    history_df = create_local_dataframe(
        spark, [("A", 1, 10.0), ("A", 3, None)], "key string, since int, price double"
    )
    expected = [
        ("A", 1, None, None),
        ("A", 3, 1, 10.0),
        ("A", 3, 1, 10.0),
        ("A", 9, 3, None),
        ("B", 5, None, None),
    ]
    assert_rows_equal(asof_join(df, history_df, "key", "day", "since"), expected)


def test_upsert_overwrites_with_null_and_preserves_columns_missing_from_updates(spark):
    existing_df = create_local_dataframe(
        spark,
        [(1, "a", "x"), (2, "b", "y"), (4, None, None)],
        "id int, name string, note string",
    )
    updates_df = create_local_dataframe(
        spark, [(2, None), (3, "c"), (4, "d")], "id int, name string"
    )
    expected = [
        (1, "a", "x", "kept"),
        (2, None, "y", "matched"),
        (3, "c", None, "inserted"),
        (4, "d", None, "matched"),
    ]
    assert_rows_equal(upsert(existing_df, updates_df, ["id"]).drop("old"), expected)


def test_connected_components_handles_chain_star_and_pair_graphs(spark):
    expected_components = [range(300), range(1000, 3000), range(5000, 5002)]
    edges = [
        *[(n, n + 1) for n in expected_components[0][:-1]],
        *[(n, 2000) for n in expected_components[1]],
        (5000, 5001),
        (5001, 5000),
        (7000, 7000),
    ]
    nodes_by_component = {}
    for node, component in to_sorted_rows(
        connected_components(create_local_dataframe(spark, edges, "a int, b int"))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(nodes) for nodes in expected_components
    ]
