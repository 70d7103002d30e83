"""Track ingested responses so that each is loaded exactly once, even if it arrives late."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.ingest.feeds import Feed
from quotemill.runtime import (
    create_local_dataframe,
    materialize,
    generate_unique_label,
    union_all,
)
from quotemill.sources.folders import HadoopFolder

Logs = Mapping[Feed, DataFrame]

_SCHEMA = "log string, run_id bigint, response_id bigint"


class IntakeStore:
    """A directory of numbered intakes. Each intake is a manifest of the responses that were new when it was created.

    An intake is committed only after its manifest is fully written, and is immutable. An interrupted load can
    therefore be retried with exactly the same responses, regardless of what has arrived since.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root
        self._complete = HadoopFolder(spark, f"{root}/complete")

    def latest(self) -> int:
        """Return the latest intake ID, or 0 if there are no intakes."""
        return len(self._lists())

    def taken(self, first: int = 1, last: int | None = None) -> DataFrame:
        """Return ``log, run_id, response_id`` for the responses in intakes ``first`` through ``last``."""
        paths = [f"{self._root}/{name}" for name in self._lists()[first - 1 : last]]
        return (
            self._spark.read.schema(_SCHEMA).parquet(*paths)
            if paths
            else create_local_dataframe(self._spark, [], _SCHEMA)
        )

    def take_new(self, logs: Logs) -> int | None:
        """Record the distinct untracked responses as a new intake and return its ID, or None if there are none."""
        incoming_df = union_all(
            log_df.select(F.lit(feed.log).alias("log"), "run_id", "response_id")
            for feed, log_df in logs.items()
        )
        # Avoid an anti join: Spark would repeat it for each log and rescan the previous intakes each time.
        previous_df = self.taken().select(
            "log", "response_id", F.lit(True).alias("_taken")
        )
        joined_df = incoming_df.join(previous_df, ["log", "response_id"], "left")
        new_df = materialize(
            joined_df.filter("_taken IS NULL").drop("_taken").distinct()
        )
        if new_df.isEmpty():
            return None
        intake_id = self.latest() + 1
        name = f"{intake_id:08d}-{generate_unique_label()}"
        new_df.write.parquet(f"{self._root}/{name}")
        self._complete.add_text(name, "")
        return intake_id

    def responses(
        self, feed: Feed, log_df: DataFrame, first: int, last: int
    ) -> DataFrame:
        """Filter a feed's log to the responses in intakes ``first`` through ``last``."""
        return log_df.join(
            self.taken(first, last).filter(F.col("log") == feed.log),
            ["response_id", "run_id"],
            "left_semi",
        )

    def _lists(self) -> list[str]:
        return [name for name in self._complete.names() if not name.startswith(".")]
