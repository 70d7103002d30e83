"""Merge late-arriving corrections into existing tables. A failed merge leaves its target table unchanged."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.times import read_date
from quotemill.ingest.feeds import DIVIDEND_FEED
from quotemill.operators.joins import upsert, upsert_action
from quotemill.operators.keys import first_per_group
from quotemill.operators.latest import get_last_per_key
from quotemill.runtime import materialize, run_concurrently
from quotemill.sources.lake import LakeTable
from quotemill.sources.raw_zone import filter_to_stored_tables, parse_typed_records
from quotemill.tables import TableSpec

DIVIDEND_KEY = ["symbol", "paymentDate"]


def merge_export(
    bronze: LakeTable, spec: TableSpec, lines: DataFrame, quarantine: LakeTable
) -> DataFrame:
    """Upsert the ``lines`` of a partial CSV export into a bronze table that has one row per id.

    Only the latest record per id is applied, and it sets only the columns in its file's header. Invalid records are
    written to ``quarantine``. Returns the merged table with the ``action`` taken on each row.
    """
    lineage_cols = ["file_id", "file_name", "written_at", "line_no"]
    reject_reason = F.when(F.size("values") != F.size("names"), "cell_count").when(
        F.col("id").isNull() | F.col("symbol").isNull(), "required"
    )
    records = materialize(
        parse_typed_records(
            filter_to_stored_tables(lines, [spec]),
            spec,
            keep=[*lineage_cols, "line", "names", "values"],
        )
        .withColumns(
            {
                "fault": reject_reason,
                "line": F.when(reject_reason.isNotNull(), F.col("line")),
            }
        )
        .drop("values")
    )
    newest_first = [F.desc(name) for name in ("written_at", "file_id", "line_no")]
    updates = first_per_group(
        records.filter("fault IS NULL"), ["id"], newest_first
    ).selectExpr(*spec.columns, "names")
    in_header = {
        name: F.expr(f"array_contains(new.names, '{name.lower()}')")
        for name in spec.columns
    }

    existing = bronze.read()
    merged = upsert(existing, updates, ["id"], in_header).drop("old", "action")
    rejected = records.filter("fault IS NOT NULL").select(
        *lineage_cols, "fault", "line"
    )
    run_concurrently(
        bronze.spark,
        [partial(quarantine.overwrite, rejected), partial(bronze.overwrite, merged)],
    )

    upserted_ids = updates.select("id").join(
        existing.select("id", F.lit(True).alias("was_stored")), "id", "left"
    )
    actions = upserted_ids.select(
        "id", upsert_action(F.isnotnull("was_stored"), F.lit(True)).alias("action")
    )
    return bronze.read().join(actions, "id", "left").fillna({"action": "kept"})


def deduplicate_dividends(dividends: DataFrame) -> DataFrame:
    """Keep the first-loaded dividend per symbol and payment date, dropping rows without a valid date."""
    dated = dividends.withColumn("paymentDate", read_date(F.col("paymentDate"))).filter(
        "paymentDate IS NOT NULL"
    )
    return dated.groupBy(DIVIDEND_KEY).agg(F.min_by("amount", "id").alias("amount"))


def apply_dividend_revisions(
    target: LakeTable, responses: DataFrame, stock: DataFrame
) -> DataFrame:
    """Upsert the provider's latest dividend amounts, which staging ignores because it is first-write-wins.

    The table records the ``old_amount`` and ``action`` from the latest merge. Returns the merged table.
    """
    payments = DIVIDEND_FEED.valid(
        DIVIDEND_FEED.rules(DIVIDEND_FEED.taken(responses, stock))
    )
    response_totals = (
        payments.filter("paymentDate IS NOT NULL AND amount IS NOT NULL")
        .groupBy(
            "symbol",
            F.col("paymentDate").cast("date").alias("paymentDate"),
            "fetched_at",
            "response_id",
        )
        .agg(F.sum("amount").alias("amount"))
    )
    revisions = get_last_per_key(
        response_totals, DIVIDEND_KEY, ["fetched_at", "response_id"]
    )
    merged = upsert(
        target.read().select(*DIVIDEND_KEY, "amount"), revisions, DIVIDEND_KEY
    )
    return target.overwrite(
        merged.selectExpr(*DIVIDEND_KEY, "amount", "old.amount AS old_amount", "action")
    ).read()
