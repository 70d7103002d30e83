"""Poll the remote services for one extraction run and append the responses to the logs that ingestion reads."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemill.functions.symbols import add_suffix
from quotemill.ingest.feeds import (
    DIVIDEND_FEED,
    FEEDS,
    INDICATOR_FEED,
    QUOTE_FEED,
    SYMBOL_FEED,
    Feed,
)
from quotemill.ingest.responses import ARRIVAL_ORDER
from quotemill.operators.keys import assign_ids, get_rows_to_insert
from quotemill.runtime import (
    create_local_dataframe,
    materialize,
    run_concurrently,
    union_all,
)
from quotemill.sources.files import write_files
from quotemill.sources.folders import HadoopFolder
from quotemill.sources.inputs import input_path, read_input
from quotemill.sources.services import (
    DOCUMENT_SCHEMA,
    SERIES_SCHEMA,
    Service,
    fetch_per_key,
)
from quotemill.tables import INPUT_SCHEMAS, STOCK


@dataclass(frozen=True)
class Services:
    """The endpoint for each feed. The symbol list is requested per key in ``listing_pages``, or once if it is None."""

    listing: Service
    quotes: Service
    indicators: Service
    dividends: Service
    listing_pages: DataFrame | None = None


def poll_feeds(stock_df: DataFrame, endpoints: Services, log_dir: str) -> int:
    """Fetch the symbol list, then the data for each existing or newly listed stock, and return the new ``run_id``.

    Every response is appended to its log unmodified. Failed requests are also logged.
    """
    spark = stock_df.sparkSession
    run_id = 1 + max(
        _get_max_log_value(spark, log_dir, feed, "run_id") for feed in FEEDS
    )

    def poll_feed(
        feed: Feed,
        keys_df: DataFrame,
        service: Service,
        response_schema: str = DOCUMENT_SCHEMA,
    ) -> DataFrame:
        fetched_df = materialize(fetch_per_key(keys_df, service, response_schema))
        with_ids_df = assign_ids(
            fetched_df, ["key"], _get_max_log_value(spark, log_dir, feed, "response_id")
        )
        responses = with_ids_df.withColumns(
            {
                "response_id": F.col("id"),
                "run_id": F.lit(run_id),
                feed.asked_by or "page": F.col("key"),
            }
        ).to(StructType.fromDDL(INPUT_SCHEMAS[feed.log]))
        write_files(responses, input_path(log_dir, feed.log), "parquet", "append")
        return responses

    pages_df = (
        create_local_dataframe(spark, [("",)], "page string")
        if endpoints.listing_pages is None
        else endpoints.listing_pages
    )
    listed_df = SYMBOL_FEED.valid(
        SYMBOL_FEED.check(poll_feed(SYMBOL_FEED, pages_df, endpoints.listing))
    )
    symbols_df = materialize(
        stock_df.select("symbol").union(
            get_rows_to_insert(listed_df, stock_df, STOCK.key, ARRIVAL_ORDER).select(
                "symbol"
            )
        )
    )
    tickers_df = symbols_df.select(add_suffix(F.col("symbol")))
    run_concurrently(
        spark,
        [
            partial(poll_feed, QUOTE_FEED, symbols_df, endpoints.quotes),
            partial(poll_feed, INDICATOR_FEED, tickers_df, endpoints.indicators),
            partial(
                poll_feed, DIVIDEND_FEED, tickers_df, endpoints.dividends, SERIES_SCHEMA
            ),
        ],
    )
    return run_id


def summarize_poll(spark: SparkSession, log_dir: str, run_id: int) -> DataFrame:
    """Count the total and failed requests per feed for a run."""
    logs_df = union_all(
        read_input(spark, log_dir, feed.log).select(
            F.lit(feed.log).alias("log"), "run_id", "fetch_error"
        )
        for feed in FEEDS
    )
    run_df = logs_df.filter(F.col("run_id") == run_id)
    return run_df.groupBy("log", "run_id").agg(
        F.count("*").alias("requests"), F.count("fetch_error").alias("failed")
    )


def _get_max_log_value(
    spark: SparkSession, log_dir: str, feed: Feed, column: str
) -> int:
    if not HadoopFolder(spark, input_path(log_dir, feed.log)).names():
        return 0
    return read_input(spark, log_dir, feed.log).agg(F.max(column)).first()[0] or 0
