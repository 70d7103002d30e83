"""Spark runtime utilities: shared scratch space, checkpoints and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

Result = TypeVar("Result")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and use it for checkpoints if no checkpoint directory is set.

    Only local sessions may fall back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="quotemill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def generate_unique_label() -> str:
    """Generate a unique label that sorts chronologically and is safe in paths and catalog identifiers."""
    return f"t{datetime.now(UTC):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/quotemill/{prefix}-{generate_unique_label()}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet so Spark plans with accurate size statistics.

    Use this instead of :func:`materialize` in loops. A checkpoint inherits its plan's size estimate and joins multiply
    estimates, so the estimate's digit count grows exponentially across iterations until planning stalls. Filters on
    ``partition_by`` benefit from partition pruning.
    """
    path = new_scratch_path(rows.sparkSession, "pass")
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Rebalance a file scan with fewer partitions than the default parallelism; larger inputs are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.hint("rebalance") if df.rdd.getNumPartitions() < parallelism else df


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently so one job's straggler tasks do not leave the cluster idle.

    All actions finish before the first failure is raised.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from in-memory records, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    record_dicts = [
        dict(zip(struct_type.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(record_dicts, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
