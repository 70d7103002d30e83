"""Helpers for starting ``foreachBatch`` streams, and the sinks they share."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.operators.keys import deduplicate
from quotemill.runtime import new_scratch_path
from quotemill.sources.folders import HadoopFolder
from quotemill.sources.inputs import input_path, read_input
from quotemill.sources.lake import LakeTable

BATCH_COLUMN = "batch"
PERIOD_COLUMN = "period"

BatchHandler = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint location, trigger interval and partition granularity of a stream.

    Without an ``interval`` such as ``"1 minute"``, the stream processes the available data and stops. ``grain`` (day,
    week or month) is the time span of one table partition: use a fine grain for live data and a coarse one to replay
    years of history. A table's grain must not change after it is created.
    """

    checkpoint: str
    interval: str | None = None
    grain: str = "day"

    def __post_init__(self) -> None:
        if self.grain not in ("day", "week", "month"):
            raise ValueError(
                f"Unknown grain {self.grain!r}; choose from day, week, month"
            )

    def period_of(self, day: Column) -> Column:
        return day if self.grain == "day" else F.trunc(day, self.grain)


def start_foreach_batch(
    stream: DataFrame, handler: BatchHandler, settings: StreamSettings
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch and its label.

    A failed batch is replayed with the same data and label. The label includes the query id, so a stream with a new
    checkpoint never reuses the labels of an earlier one.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"{query_id}-{batch_id:08d}")

    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option("checkpointLocation", settings.checkpoint).start()


class WriteAheadLog:
    """Persists a batch's result in the checkpoint directory before it overwrites the partitions it was computed from.

    A failure during the overwrite can destroy a partition. The retried batch then reads its result from this log
    instead of recomputing it, and completes the overwrite.
    """

    def __init__(self, spark: SparkSession, settings: StreamSettings) -> None:
        self._spark = spark
        self._folder = HadoopFolder(spark, f"{settings.checkpoint}/results")

    def result_of(self, label: str, compute: Callable[[], DataFrame]) -> DataFrame:
        if not self._folder.has(label):
            # A new label means the previous batch has been committed, so its result can be deleted.
            self._folder.remove_own_subfolders()
            subfolder = self._folder.new_subfolder()
            compute().write.parquet(f"{self._folder.uri}/{subfolder}")
            self._folder.add_text(label, subfolder)
        return self._spark.read.parquet(
            f"{self._folder.uri}/{self._folder.read_text(label)}"
        )


def collect_periods(df: DataFrame, column: str = PERIOD_COLUMN) -> list[str | None]:
    """Return the distinct periods in ``df`` as strings. Calendar periods are few enough to collect to the driver."""
    return [
        period
        for (period,) in df.select(F.col(column).cast("string")).distinct().collect()
    ]


def append_new_rows(
    table: LakeTable,
    df: DataFrame,
    key_columns: Sequence[str],
    label: str,
    periods: Sequence[str | None],
) -> None:
    """Deduplicate ``df`` and append the rows not yet in the table, as one batch partition in each of ``periods``."""
    df = df.withColumn(BATCH_COLUMN, F.lit(label))
    table.create(df.schema)
    existing_df = table.read_partitions(PERIOD_COLUMN, periods).filter(
        F.col(BATCH_COLUMN) != label
    )
    new_df = deduplicate(df, *key_columns).join(
        existing_df, list(key_columns), "left_anti"
    )
    table.replace_partitions(new_df.hint("rebalance", PERIOD_COLUMN))


def replay_input(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    columns: Sequence[str] = ("*",),
    batches: int = 3,
) -> DataFrame:
    """Replay a stored input table as a stream of approximately ``batches`` micro-batches.

    The file source reads whole files, so a table with fewer than ``batches`` files is repartitioned into more first.
    """
    df = read_input(spark, data_dir, table_name).select(*columns)
    source_path = input_path(data_dir, table_name)
    num_files = len(df.inputFiles())
    if num_files < batches:
        num_files = max(df.rdd.getNumPartitions(), batches)
        source_path = new_scratch_path(spark, "deliveries")
        df.repartition(num_files).write.parquet(source_path)
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", math.ceil(num_files / batches))
        .parquet(source_path)
    )
