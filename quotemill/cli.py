"""The command line: ``python -m quotemill <command>``. Every location is a path or a Hadoop URI."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from quotemill.ingest.database_staging import DatabaseStaging
from quotemill.ingest.extract import extract, extract_by_run
from quotemill.ingest.polling import Services, poll_feeds, summarize_poll
from quotemill.ingest.replication import export_table
from quotemill.ingest.staging import Staging, StagingArea
from quotemill.medallion.bronze import (
    Source,
    clean,
    export_log_source,
    raw_folder_source,
    write_selected_columns,
)
from quotemill.medallion.csv_sets import (
    CsvDatasets,
    convert_datasets,
    read_folder_datasets,
    read_export_log_datasets,
)
from quotemill.medallion.end_to_end import run_pipeline
from quotemill.medallion.lakehouse import Lakehouse
from quotemill.medallion.user_tables import create_csv_model, load_sql_models
from quotemill.plans.journal import BUILT, Outcome
from quotemill.plans.sql_tables import build_sql_table
from quotemill.plans.steps import StepFailed
from quotemill.reports import discover_queries
from quotemill.runtime import generate_unique_label
from quotemill.sources import transports
from quotemill.sources.csv_types import parse_records_with_inferred_types
from quotemill.sources.files import read_files, write_files
from quotemill.sources.jdbc import Database
from quotemill.sources.lake import open_table
from quotemill.sources.pacing import Pacing
from quotemill.sources.raw_zone import raw_folder
from quotemill.sources.services import Service
from quotemill.streaming import loads, monitors, quote_ingestion
from quotemill.streaming.batches import StreamSettings
from quotemill.tables import INPUT_SCHEMAS, STOCK, STORED_TABLES, TableSpec

log = logging.getLogger("quotemill")

TOKEN_ENV_VAR = "QUOTEMILL_FEED_TOKEN"
SPECS = {spec.name: spec for spec in STORED_TABLES}
STREAM_INPUTS = {
    "quotes": "quote_responses",
    "bronze": "export_files",
    "silver-quotes": "stock_quotes",
    "gold-stock": "stock_quotes",
    "bars": "stock_quotes",
    "alerts": "stock_quotes",
    "feed-health": "quote_responses",
}

_LOCATION_HELP = {
    "logs": "folder of the four response logs",
    "staging": "root of the staging tables",
    "raw": "root of the raw CSV folders",
    "lake": "root of the lakehouse",
    "data": "folder of input tables",
    "definitions": "folder of SQL files",
    "inbox": "folder in which the files arrive",
    "checkpoint": "folder for the stream's progress",
    "to": "where to write",
}

Arguments = argparse.Namespace


def poll(spark: SparkSession, arguments: Arguments) -> None:
    """Poll the four feeds and append their answers to the response logs."""
    token = os.environ.get(TOKEN_ENV_VAR, "")
    pacing = Pacing(
        arguments.timeout, arguments.attempts, requests_per_second=arguments.rate
    )
    limits = {"connections": arguments.connections, "pacing": pacing}

    def provider(
        endpoint: str | None, over_http: Callable, otherwise: Callable
    ) -> Service:
        """Fundamentals and dividends come from another party, which must not see the quote service's token."""
        return Service(over_http if endpoint else otherwise, endpoint or "", **limits)

    services = Services(
        listing=Service(transports.http_text, arguments.listing_url, token, **limits),
        quotes=Service(transports.http_text, arguments.quote_url, token, **limits),
        indicators=provider(
            arguments.indicator_url,
            transports.http_text,
            transports.yfinance_attributes,
        ),
        dividends=provider(
            arguments.dividend_url,
            transports.http_series,
            transports.yfinance_dividends,
        ),
    )
    staging = _staging(spark, arguments)
    staging.ensure_tables()
    summarize_poll(
        spark, arguments.logs, poll_feeds(staging.read(STOCK), services, arguments.logs)
    ).show(truncate=False)


def ingest(spark: SparkSession, arguments: Arguments) -> list[Outcome]:
    """Load the response logs into staging: the new responses run by run, or with --label all as one load."""
    staging = _staging(spark, arguments)
    if arguments.label:
        return extract(arguments.logs, staging, arguments.label)
    return [
        outcome
        for of_run in extract_by_run(arguments.logs, staging).values()
        for outcome in of_run
    ]


def export(spark: SparkSession, arguments: Arguments) -> None:
    """Export the four staging tables as gzip CSV."""
    staging = _staging(spark, arguments)
    for spec in STORED_TABLES:
        export_table(staging.read(spec), spec, arguments.raw)


def refresh(spark: SparkSession, arguments: Arguments) -> list[Outcome]:
    """Rebuild the bronze, silver and gold tables from raw CSV."""
    lake = _build_lakehouse(spark, arguments)
    return lake.refresh(
        _build_raw_source(spark, arguments), _label(arguments), arguments.keep_going
    )


def chain(spark: SparkSession, arguments: Arguments) -> list[Outcome]:
    """Ingest the new responses, export and refresh in one go."""
    lake = _build_lakehouse(spark, arguments)
    return run_pipeline(
        arguments.logs,
        _staging(spark, arguments),
        arguments.raw,
        lake,
        _label(arguments),
        by_run=True,
    )


def cut(spark: SparkSession, arguments: Arguments) -> None:
    """Store chosen columns of one raw CSV set as Parquet."""
    if spec := SPECS.get(arguments.table):
        clean(
            _build_raw_source(spark, arguments, [spec]),
            spec,
            arguments.columns,
            arguments.to,
        )
    else:
        lines = _build_raw_sets(spark, arguments, [arguments.table])[arguments.table]
        write_selected_columns(
            parse_records_with_inferred_types(lines), arguments.columns, arguments.to
        )


def convert(spark: SparkSession, arguments: Arguments) -> None:
    """Load any raw CSV folders into typed tables, inferring the types of undeclared columns."""
    declared = {raw_folder(spec): spec.fields for spec in STORED_TABLES}
    tables = convert_datasets(
        spark,
        _build_raw_sets(spark, arguments, arguments.folders),
        arguments.to,
        declared,
    )
    for folder, table in tables.items():
        log.info("%s is now the table %s", folder, table.path)


def superseded(spark: SparkSession, arguments: Arguments) -> None:
    """Print the folders of a lake table's old versions, which are the only ones that may be deleted."""
    for folder in open_table(spark, arguments.table).superseded_versions():
        print(folder)


def sql_table(spark: SparkSession, arguments: Arguments) -> None:
    """Build the table that a SQL file defines over named views."""
    views = dict(view.split("=", 1) for view in arguments.view)
    build_sql_table(
        spark,
        views,
        arguments.definitions,
        arguments.to,
        arguments.name,
        arguments.database,
    )


def query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a ready-made query over a folder of input tables; show its first rows or write all of them."""
    result = discover_queries()[arguments.name](spark, arguments.data)
    if arguments.to:
        write_files(result, arguments.to, "parquet", "errorifexists")
    else:
        result.show(truncate=False)


def stream(spark: SparkSession, arguments: Arguments) -> None:
    """Keep a table current from the Parquet files that arrive in a folder."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[STREAM_INPUTS[arguments.job]])
    rows = reader.option("maxBytesPerTrigger", arguments.batch_bytes).parquet(
        arguments.inbox
    )
    target = arguments.to
    settings = StreamSettings(arguments.checkpoint, arguments.interval, arguments.grain)

    def stock() -> loads.StockListingLoader:
        if not arguments.stock:
            raise SystemExit(f"The {arguments.job} stream needs --stock")
        return open_table(spark, arguments.stock).read

    starts = {
        "quotes": lambda: quote_ingestion.start_quote_ingestion(
            rows, stock(), Staging(spark, target), settings
        ),
        "bronze": lambda: loads.StreamingBronzeTables(spark, target).start(
            rows, settings
        ),
        "silver-quotes": lambda: loads.start_silver_quotes(
            rows, stock(), target, settings
        ),
        "gold-stock": lambda: loads.start_gold_stock(
            rows, stock(), Lakehouse(spark, target), settings
        ),
        "bars": lambda: monitors.start_hourly_bars(rows, target, settings),
        "alerts": lambda: monitors.start_price_alerts(rows, target, settings),
        "feed-health": lambda: monitors.start_feed_health(rows, target, settings),
    }
    starts[arguments.job]().awaitTermination()


def _staging(spark: SparkSession, arguments: Arguments) -> StagingArea:
    if arguments.jdbc_url_file:
        return DatabaseStaging(
            Database(spark, Path(arguments.jdbc_url_file).read_text().strip()),
            arguments.staging,
        )
    return Staging(spark, arguments.staging)


def _build_lakehouse(spark: SparkSession, arguments: Arguments) -> Lakehouse:
    folders = dict(pair.split("=", 1) for pair in arguments.csv_set)
    loaded = {
        f"bronze.{name}": create_csv_model(spark, path)
        for name, path in folders.items()
    }
    defined = (
        load_sql_models(spark, arguments.definitions) if arguments.definitions else {}
    )
    return Lakehouse(spark, arguments.lake, arguments.database, loaded | defined)


def _read_export_log(spark: SparkSession, arguments: Arguments) -> DataFrame:
    return read_files(
        spark, arguments.export_log, "parquet", INPUT_SCHEMAS["export_files"]
    )


def _build_raw_source(
    spark: SparkSession,
    arguments: Arguments,
    specs: Sequence[TableSpec] = STORED_TABLES,
) -> Source:
    if arguments.export_log:
        return export_log_source(
            _read_export_log(spark, arguments), specs, arguments.infer_added
        )
    return raw_folder_source(
        spark, arguments.raw, arguments.multiline, arguments.infer_added
    )


def _build_raw_sets(
    spark: SparkSession, arguments: Arguments, folders: list[str]
) -> CsvDatasets:
    if not arguments.export_log:
        return read_folder_datasets(spark, arguments.raw, folders, arguments.multiline)
    files = _read_export_log(spark, arguments)
    sets = read_export_log_datasets(files.filter(files.folder.isin(folders)))
    if missing := set(folders) - sets.keys():
        raise SystemExit(f"The export log has no folder {', '.join(sorted(missing))}")
    return sets


def _label(arguments: Arguments) -> str:
    label = arguments.label or generate_unique_label()
    log.info("Should this job stop, resume it with --label %s", label)
    return label


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quotemill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *locations: str, **layout) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__.replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
            **layout,
        )
        options.set_defaults(run=run)
        for name in locations:
            options.add_argument(f"--{name}", required=True, help=_LOCATION_HELP[name])
        if "staging" in locations:
            options.add_argument(
                "--jdbc-url-file",
                help="file with the URL of a database that holds the four tables",
            )
        return options

    def add_raw_source(options: argparse.ArgumentParser) -> None:
        source = options.add_mutually_exclusive_group(required=True)
        source.add_argument("--raw", help=_LOCATION_HELP["raw"])
        source.add_argument(
            "--export-log", help="Parquet table with one CSV file per row"
        )
        options.add_argument(
            "--multiline",
            action="store_true",
            help="quoted cells may span lines; files cannot split",
        )
        options.add_argument(
            "--infer-added",
            action="store_true",
            help="make typed columns of undeclared header names",
        )

    def add_publishing(options: argparse.ArgumentParser) -> None:
        options.add_argument(
            "--database", default="gold", help="catalog database of the gold tables"
        )
        options.add_argument(
            "--label", help="the label of a stopped job, to complete it"
        )
        options.add_argument(
            "--definitions", help="folder of <layer>.<table>.sql files to build as well"
        )
        options.add_argument(
            "--csv-set",
            action="append",
            default=[],
            metavar="NAME=PATH",
            help="a further CSV folder",
        )

    options = command(
        poll,
        "staging",
        "logs",
        epilog=f"The quote service's token is read from {TOKEN_ENV_VAR}.",
    )
    options.add_argument(
        "--listing-url", required=True, help="address of the symbol list"
    )
    options.add_argument(
        "--quote-url", required=True, help="address to which a symbol is appended"
    )
    options.add_argument(
        "--indicator-url",
        help="address to which a ticker is appended (default: yfinance)",
    )
    options.add_argument(
        "--dividend-url",
        help="address to which a ticker is appended (default: yfinance)",
    )
    options.add_argument(
        "--connections",
        type=int,
        help="requests per feed at a time (default: one per core)",
    )
    options.add_argument(
        "--rate",
        type=float,
        help="most requests per second and feed (default: no limit)",
    )
    options.add_argument(
        "--timeout",
        type=float,
        default=Pacing.timeout_seconds,
        help="seconds to wait for an answer",
    )
    options.add_argument(
        "--attempts",
        type=int,
        default=Pacing.attempts,
        help="tries of a request that may yet work",
    )

    command(ingest, "logs", "staging").add_argument(
        "--label", help="name of the load; repeating it adds nothing"
    )

    command(export, "staging", "raw")

    options = command(refresh, "lake")
    add_raw_source(options)
    add_publishing(options)
    options.add_argument(
        "--keep-going",
        action="store_true",
        help="after a failure, still build the unaffected tables",
    )

    add_publishing(command(chain, "logs", "staging", "raw", "lake"))

    options = command(cut, "to")
    add_raw_source(options)
    options.add_argument(
        "table", help=f"one of {', '.join(SPECS)}, or any other raw folder"
    )
    options.add_argument("columns", nargs="+")

    options = command(convert, "to")
    add_raw_source(options)
    options.add_argument("folders", nargs="+", help="raw folders, such as stocks/stock")

    command(superseded).add_argument("table", help="path of the table")

    options = command(sql_table, "definitions", "to")
    options.add_argument("name", help="name of the table and of its .sql file")
    options.add_argument(
        "--view",
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="a table that the SQL reads",
    )
    options.add_argument("--database", help="catalog database to publish the table in")

    options = command(stream, "inbox", "to", "checkpoint")
    options.add_argument("job", choices=STREAM_INPUTS)
    options.add_argument(
        "--stock",
        help="path of the stock table, for the jobs that keep only listed stocks",
    )
    options.add_argument(
        "--interval",
        help='run on, with a batch every "1 minute", say (default: catch up and end)',
    )
    options.add_argument(
        "--grain", default="day", help="span of a partition: day, week or month"
    )
    options.add_argument(
        "--batch-bytes", type=int, default=16 << 30, help="most input per batch"
    )

    queries = discover_queries()
    listing = "\n".join(
        f"  {name:28}{function.__doc__.splitlines()[0]}"
        for name, function in queries.items()
    )
    options = command(
        query,
        "data",
        epilog=f"queries:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    options.add_argument("name", choices=queries, metavar="name")
    options.add_argument("--to", help="new folder for the result as Parquet")
    return parser


def main(command_line: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 unless every step was built."""
    arguments = build_parser().parse_args(command_line)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    builder = SparkSession.builder.appName("quotemill")
    spark = builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", "true"
    ).getOrCreate()
    try:
        outcomes = arguments.run(spark, arguments) or []
    except StepFailed:
        log.exception("The job stopped")
        return 1
    return int(any(outcome.status != BUILT for outcome in outcomes))
