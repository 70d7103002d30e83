"""Change history for company profiles, fundamentals and listings."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.json_values import read_json_as
from quotemill.functions.symbols import fold_key, is_fractional
from quotemill.ingest.feeds import INDICATOR_FEED, filter_successful_lookups
from quotemill.ingest.responses import ARRIVAL_ORDER, parse_valid_elements
from quotemill.market.series import dated
from quotemill.medallion.models import PROFILE_COLUMNS
from quotemill.operators.keys import first_per_group, keep_first_per_key
from quotemill.operators.ordered import (
    SLICE_COLUMN,
    partition_by_range,
    assign_ordinals,
    aggregate_preceding,
    aggregate_following,
    running_max,
    running_min,
    running_sum,
)
from quotemill.runtime import materialize, union_all
from quotemill.tables import INDICATORS, SYMBOL


def build_profile_versions(quotes: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions of each symbol's names and logo, with their validity periods.

    Nulls are forward-filled. Quotes are range-partitioned because one symbol can have too many rows for a single task.
    """
    order_by = ["quote_time", "id"]
    partitioned = partition_by_range(
        dated(quotes).select("symbol", *order_by, *PROFILE_COLUMNS).distinct(),
        ["symbol"],
        order_by,
    )
    last_non_null = {
        f"last_{name}": running_max(
            F.when(F.isnotnull(name), F.struct(*order_by, name))
        )
        for name in PROFILE_COLUMNS
    }
    with_previous = aggregate_preceding(
        partitioned,
        ["symbol"],
        order_by,
        quotes_before=running_sum(F.lit(1)),
        **last_non_null,
    )

    previous = {name: F.col(f"last_{name}")[name] for name in PROFILE_COLUMNS}
    current = {name: F.coalesce(name, value) for name, value in previous.items()}
    has_changed = reduce(
        or_, [~current[name].eqNullSafe(previous[name]) for name in PROFILE_COLUMNS]
    )
    version_starts = (
        with_previous.filter((F.col("quotes_before") == 0) | has_changed)
        .withColumns(current)
        .drop(*last_non_null)
    )
    # A sentinel row after each symbol's last quote closes its final version, just as a new version would.
    sentinels = partitioned.groupBy("symbol").agg(
        F.count("*").alias("quotes_before"), F.max(SLICE_COLUMN).alias(SLICE_COLUMN)
    )
    boundaries = materialize(union_all([version_starts, sentinels]))

    numbered = aggregate_preceding(
        boundaries, ["symbol"], ["quotes_before"], versions_before=running_sum(F.lit(1))
    )
    with_next = aggregate_following(
        numbered,
        ["symbol"],
        ["quotes_before"],
        next=running_min(F.struct("quotes_before", "quote_time")),
    )
    return with_next.filter("next IS NOT NULL").selectExpr(
        "symbol",
        "CAST(versions_before + 1 AS int) AS version",
        *PROFILE_COLUMNS,
        "quote_time AS valid_from",
        "next.quote_time AS valid_to",
        "next.quotes_before - quotes_before AS quotes",
    )


def build_indicator_versions(responses: DataFrame, stock: DataFrame) -> DataFrame:
    """Collapse each symbol's consecutive snapshots with identical fundamentals into one version."""
    checked = INDICATOR_FEED.check_all(responses, stock)
    snapshots = assign_ordinals(filter_successful_lookups(checked), "run_id")
    indicators = first_per_group(
        INDICATOR_FEED.valid(checked),
        ["run_id", fold_key(F.col("symbol"))],
        ARRIVAL_ORDER,
    )
    group_cols = ["symbol", *INDICATORS.attribute_columns]
    # Gaps and islands: a symbol has one row per snapshot, so this difference is constant across consecutive snapshots.
    island_id = F.col("ordinal") - F.row_number().over(
        Window.partitionBy(group_cols).orderBy("ordinal")
    )
    return (
        indicators.join(snapshots, "run_id")
        .withColumn("stretch", island_id)
        .groupBy(*group_cols, "stretch")
        .agg(
            F.min("run_id").alias("first_run"),
            F.max("run_id").alias("last_run"),
            F.bool_or(F.col("ordinal") == F.col("last_ordinal")).alias("is_current"),
        )
        .select(
            "symbol",
            "first_run",
            "last_run",
            "is_current",
            *INDICATORS.attribute_columns,
        )
    )


def preview_indicator_reload(
    responses: DataFrame, stock: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Return the symbols a fundamentals reload from the latest run would add, remove or change. Nothing is written."""
    checked = INDICATOR_FEED.check(responses, stock)
    reloaded = keep_first_per_key(
        INDICATOR_FEED.valid(checked), INDICATORS.key, ARRIVAL_ORDER
    )
    return diff_snapshots(
        indicators,
        indicators if filter_successful_lookups(checked).isEmpty() else reloaded,
    )


def diff_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the symbols added, removed or changed between two fundamentals snapshots."""
    attributes = INDICATORS.attribute_columns
    old, new = F.col("old"), F.col("new")
    changed_cols = F.concat_ws(
        ",", *[F.when(~old[name].eqNullSafe(new[name]), name) for name in attributes]
    )
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        before.select("symbol", F.struct(attributes).alias("old"))
        .join(
            after.select("symbol", F.struct(attributes).alias("new")), "symbol", "full"
        )
        .filter(~old.eqNullSafe(new))
        .select(
            "symbol",
            change_type.alias("change"),
            F.when(change_type == "changed", changed_cols).alias("changed_columns"),
            old.recomendation.alias("old_recomendation"),
            new.recomendation.alias("new_recomendation"),
        )
    )


def compute_listing_periods(responses: DataFrame, stock: DataFrame) -> DataFrame:
    """Return the first and last run that listed each symbol. The stock table never deletes, so it cannot show this."""

    def parse_symbol(element: Column) -> Column:
        symbol = read_json_as(element, "string")
        return F.when(
            (F.length(symbol) <= SYMBOL.max_length) & ~is_fractional(symbol), symbol
        )

    # Append a null so that a valid response still counts toward its run even if its list is empty.
    symbols = F.array_append(
        F.transform(parse_valid_elements("stocks"), parse_symbol),
        F.lit(None).cast("string"),
    )
    run_symbols = materialize(
        responses.select("run_id", F.explode(symbols).alias("symbol")).distinct()
    )
    periods = (
        run_symbols.filter("symbol IS NOT NULL")
        .groupBy("symbol")
        .agg(
            F.min("run_id").alias("first_run"),
            F.max("run_id").alias("last_run"),
            F.count("*").alias("runs"),
        )
    )
    latest_run = run_symbols.agg(F.max("run_id")).scalar()
    status = (
        F.when(F.isnull("last_run"), "absent")
        .when(F.col("last_run") == latest_run, "listed")
        .otherwise("dropped")
    )
    return stock.join(periods, "symbol", "full").select(
        "symbol",
        F.isnotnull("id").alias("stored"),
        "first_run",
        "last_run",
        F.zeroifnull("runs").alias("runs"),
        status.alias("status"),
    )
