"""Staging area for the four stored tables and the rejects table."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.ingest.feeds import Feed, is_latest_run, filter_successful_lookups
from quotemill.ingest.intake import IntakeStore
from quotemill.ingest.responses import ARRIVAL_ORDER, select_rejects
from quotemill.operators.keys import (
    assign_ids,
    get_max_id,
    get_rows_to_insert,
    keep_first_per_key,
)
from quotemill.runtime import (
    materialize,
    materialize_as_table,
    run_concurrently,
    union_all,
)
from quotemill.sources.lake import LakeTable, open_table
from quotemill.tables import STOCK, STORED_TABLES, TableSpec

LOAD = "load"
INITIAL_LOAD = "initial"

REJECTS_SCHEMA = "target string, response_id bigint, position int, run_id bigint, stage string, reason string, payload string"


class StagingArea(ABC):
    """Storage-agnostic base class for loading responses. Rejects and intakes are stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.rejects = open_table(spark, f"{root}/rejects", ["target", LOAD])
        self.intakes = IntakeStore(spark, f"{root}/intakes")

    @abstractmethod
    def read(self, spec: TableSpec) -> DataFrame:
        """Read all rows of a table."""

    @abstractmethod
    def _create(self, spec: TableSpec) -> bool:
        """Create a table if it does not exist, and return whether it was created."""

    @abstractmethod
    def _append_new(self, spec: TableSpec, records: DataFrame, load: str) -> None:
        """Insert the first record for each new key, assigning ids above the current maximum."""

    @abstractmethod
    def _append(self, spec: TableSpec, df: DataFrame, load: str) -> None:
        """Append rows that are known to be new and already have ids."""

    @abstractmethod
    def _kept_by(self, spec: TableSpec, loads: Sequence[str]) -> DataFrame:
        """Return the existing rows that are retained when ``loads`` are run or rerun."""

    @abstractmethod
    def _replace(self, spec: TableSpec, df: DataFrame) -> None:
        """Overwrite all rows of a table."""

    def ensure_tables(self) -> list[str]:
        """Create any missing tables and return the names of the stored tables that were created."""
        self.rejects.create(f"{REJECTS_SCHEMA}, {LOAD} string")
        return [spec.name for spec in STORED_TABLES if self._create(spec)]

    def load(self, feed: Feed, responses: DataFrame, load: str) -> None:
        """Validate the responses for listed stocks, then write the valid records and the rejects."""
        self.store(feed, feed.check(responses, self.stock_for(feed)), load)

    def stock_for(self, feed: Feed) -> DataFrame | None:
        """Return the stocks a feed can be queried for, or ``None`` for the listing feed itself."""
        return self.read(STOCK) if feed.asked_by else None

    def store(self, feed: Feed, checked_df: DataFrame, load: str) -> None:
        """Write the valid records in ``checked_df`` to the target table and the rest to the rejects table."""
        run_concurrently(
            self.spark,
            [
                partial(write, feed, checked_df, load)
                for write in (self._keep_valid, self.keep_rejects)
            ],
        )

    def number_runs(
        self, spec: TableSpec, records: DataFrame, loads: Sequence[str]
    ) -> DataFrame:
        """Assign ids to the rows that ``loads`` (one per run) would append, and materialize them partitioned by run."""
        new_records = _assign_ids_to_new_records(
            spec, records, self._kept_by(spec, loads), ["run_id", *ARRIVAL_ORDER]
        )
        return materialize_as_table(
            new_records.selectExpr(*spec.columns, "run_id"), partition_by="run_id"
        )

    def store_numbered(
        self, feed: Feed, checked_df: DataFrame, new: DataFrame, load: str
    ) -> None:
        """Write a run like :meth:`store`, using ``new`` rows that already have ids from :meth:`number_runs`."""
        append = partial(
            self._append, feed.target, new.selectExpr(feed.target.columns), load
        )
        run_concurrently(
            self.spark, [append, partial(self.keep_rejects, feed, checked_df, load)]
        )

    def complete_snapshot(
        self,
        feed: Feed,
        new: DataFrame,
        checked_df: DataFrame,
        previous: DataFrame | None,
        load: str,
    ) -> None:
        """Write the rejects of the ``new`` responses, and rebuild the snapshot from ``new`` and any ``previous`` ones.

        ``checked_df`` holds the validation results for ``new``. Only the latest run's previous responses are reparsed.
        """

        def write_latest_snapshot() -> None:
            is_latest = is_latest_run(
                new if previous is None else previous.unionByName(new)
            )
            lookups = checked_df.filter(is_latest)
            if previous is not None:
                lookups = lookups.unionByName(
                    feed.check_all(previous.filter(is_latest), self.stock_for(feed))
                )
            self._keep_valid(feed, lookups, load)

        run_concurrently(
            self.spark,
            [partial(self.keep_rejects, feed, checked_df, load), write_latest_snapshot],
        )

    def keep_rejects(self, feed: Feed, checked_df: DataFrame, load: str) -> None:
        """Write the rejects of one load. There are few, so they are rebalanced to avoid many small files.

        ``checked_df`` should be materialized, e.g. by :meth:`Feed.check_all`. Otherwise Spark pushes the reject filter
        down below the parsing step and reparses the body for each value the validation rules reference.
        """
        rejects = select_rejects(checked_df, feed.target.name).hint("rebalance")
        self.rejects.replace_partitions(rejects.withColumn(LOAD, F.lit(load)))

    def read_rejects(self) -> DataFrame:
        return self.rejects.read().select(
            "target", "response_id", "position", "run_id", "stage", "reason", "payload"
        )

    def _keep_valid(self, feed: Feed, checked_df: DataFrame, load: str) -> None:
        """Write the valid records. Overwrite a snapshot only if a lookup succeeded, so an outage cannot empty it."""
        spec = feed.target
        records = feed.valid(checked_df)
        if not spec.snapshot:
            self._append_new(spec, records, load)
        elif not filter_successful_lookups(checked_df).isEmpty():
            snapshot = assign_ids(
                keep_first_per_key(records, spec.key, ARRIVAL_ORDER),
                ARRIVAL_ORDER,
                get_max_id(self.read(spec)),
            )
            self._replace(spec, snapshot.selectExpr(spec.columns))


class Staging(StagingArea):
    """Staging area backed by lake tables under a single root path.

    Each load writes to a partition named after its label and ignores that partition's existing contents. Loads are
    therefore idempotent: retrying with the same label is safe no matter where the previous attempt stopped.

    ``archives`` optionally supplies historical rows for append-only tables. They are treated as existing rows but read
    in place, so a long history does not have to be copied before new loads are appended.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        archives: Mapping[TableSpec, DataFrame] | None = None,
    ) -> None:
        super().__init__(spark, root)
        self.archives = dict(archives or {})
        if any(spec.snapshot for spec in self.archives):
            raise ValueError(
                "A snapshot is replaced as a whole and cannot have an archive"
            )
        self._tables = {
            spec: open_table(
                spark, f"{root}/{spec.name}", [] if spec.snapshot else [LOAD]
            )
            for spec in STORED_TABLES
        }

    def table(self, spec: TableSpec) -> LakeTable:
        return self._tables[spec]

    def start_from(self, tables: Mapping[TableSpec, DataFrame]) -> None:
        """Overwrite the given tables with rows that already have ids, such as a copy of another database."""
        run_concurrently(
            self.spark,
            [partial(self._replace, spec, df) for spec, df in tables.items()],
        )

    def with_loads(self, spec: TableSpec) -> DataFrame:
        """Read all rows of a table with their metadata columns, such as the ``load`` that appended them."""
        df = self.table(spec).read()
        if spec in self.archives:
            return union_all(
                [df, self.archives[spec].withColumn(LOAD, F.lit(INITIAL_LOAD))]
            )
        return df

    def read(self, spec: TableSpec, load: str | None = None) -> DataFrame:
        """Read a table, optionally filtered to the rows appended by one load."""
        df = self.with_loads(spec)
        return (df if load is None else df.filter(F.col(LOAD) == load)).selectExpr(
            spec.columns
        )

    def _create(self, spec: TableSpec) -> bool:
        return self.table(spec).create(
            spec.staging_schema + ("" if spec.snapshot else f", {LOAD} string")
        )

    def _append_new(self, spec: TableSpec, records: DataFrame, load: str) -> None:
        if load == INITIAL_LOAD:
            raise ValueError(
                f"The label {INITIAL_LOAD} belongs to the rows that the tables started with"
            )
        new_records = _assign_ids_to_new_records(
            spec, records, self._kept_by(spec, [load]), ARRIVAL_ORDER
        )
        self._append(spec, new_records.selectExpr(spec.columns), load)

    def _append(self, spec: TableSpec, df: DataFrame, load: str) -> None:
        self.table(spec).replace_partitions(df.withColumn(LOAD, F.lit(load)))

    def _kept_by(self, spec: TableSpec, loads: Sequence[str]) -> DataFrame:
        return self.with_loads(spec).filter(~F.col(LOAD).isin(*loads))

    def _replace(self, spec: TableSpec, df: DataFrame) -> None:
        self.table(spec).overwrite(
            df if spec.snapshot else df.withColumn(LOAD, F.lit(INITIAL_LOAD))
        )


def _assign_ids_to_new_records(
    spec: TableSpec, records: DataFrame, stored: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return the first record for each key not in ``stored``, with ids above the current maximum.

    Id assignment samples its input before sorting it. The new rows are materialized so that ``records`` is not
    deduplicated and joined twice, once for the sample and again for the sort.
    """
    new_records = materialize(
        get_rows_to_insert(records, stored, spec.key, order_by, spec.recent_loads)
    )
    return assign_ids(new_records, order_by, get_max_id(stored))
