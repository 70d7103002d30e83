"""Shared Spark helpers for the operators: adding columns without name clashes and broadcasting models to workers."""

import gc
from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.sql_text import quoted
from quotemill.llm.batches import split_batches
from quotemill.runtime import new_scratch_path

WHITE_SPACE = r"\x20\x09-\x0D"
MAX_BROADCAST_KEYS = 2_000_000

Model = TypeVar("Model")


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not clash with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def columns_except(df: DataFrame, excluded: Sequence[str]) -> list[str]:
    """Return the quoted names of the columns whose lowercase name is not in ``excluded``."""
    return [quoted(column) for column in df.columns if column.lower() not in excluded]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` to ``df`` as a column, replacing any column of the same name."""
    name = get_unused_column_name(df, "_fields")
    with_struct = df.withColumn(name, struct)
    return with_struct.select(
        *columns_except(df, with_struct.schema[name].dataType.names), f"{name}.*"
    )


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write a large DataFrame to shared scratch storage as compressed Parquet and read it back."""
    path = new_scratch_path(df.sparkSession, purpose)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a narrow, materialized table of at most :data:`MAX_BROADCAST_KEYS` rows; larger ones are shuffled."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_KEYS else df


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Model], *args
) -> Callable[[], Model]:
    """Return a getter that evaluates ``factory(*args)`` once per Python worker rather than once per task.

    The arguments are broadcast, so they must be plain data of bounded size. Executors need no access to model files.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_model() -> Model:
        cache = broadcast_state.value
        if "model" not in cache:
            # A reused worker may still hold the model of an earlier job.
            gc.collect()
            cache["model"] = factory(*cache["arguments"])
        return cache["model"]

    return get_model


def make_text_udf(
    compute: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Build a UDF over a text column and any extra columns, passed to ``compute`` as Arrow arrays of bounded size."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(
            map(pa.RecordBatch.from_struct_array, batches), text="_0"
        ):
            yield compute(*batch.columns)

    # Marked nondeterministic only so that a filter on the result does not make Spark compute it twice.
    udf = F.arrow_udf(process_batches, return_type).asNondeterministic()
    return lambda *columns: udf(
        F.struct(*[column.alias(f"_{index}") for index, column in enumerate(columns)])
    )
