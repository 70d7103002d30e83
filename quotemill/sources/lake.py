"""Versioned lake tables with schema evolution and atomic overwrites that keep the old data readable until commit.

Overwriting a Parquet directory in place clears it first, so a failed job loses the table and a job cannot read what it
replaces. Each overwrite therefore goes to a new subdirectory (``v000001``, ``v000002``, ...) and is committed by adding
a schema file. No data is moved or deleted, which also suits object stores. Concurrent writers are not supported.

With ``spark.quotemill.tableFormat`` set to ``delta``, Delta Lake provides these guarantees instead.
"""

import json
import re
from collections.abc import Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, StructField, StructType

from quotemill.functions.sql_text import literal, quoted
from quotemill.runtime import create_local_dataframe, new_scratch_path
from quotemill.sources.folders import HadoopFolder

TABLE_FORMAT_CONFIG_KEY = "spark.quotemill.tableFormat"

_VERSION_PATTERN = re.compile(r"v\d{6,}")
_SCHEMA_FILE_PREFIX = "_schema-"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class SchemaConflictError(ValueError):
    """Raised when a write would change the type of an existing column."""


def merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new columns to the existing schema. Names match case-insensitively; types must be equal."""
    merged = {field.name.lower(): field for field in existing}
    for field in incoming:
        merged_field = merged.setdefault(
            field.name.lower(), StructField(field.name, field.dataType)
        )
        old_type = merged_field.dataType.simpleString()
        new_type = field.dataType.simpleString()
        if old_type != new_type and not isinstance(field.dataType, NullType):
            raise SchemaConflictError(
                f"Column {field.name} is stored as {old_type} and cannot become {new_type}"
            )
    return StructType(list(merged.values()))


def open_table(
    spark: SparkSession, path: str, partition_by: Sequence[str] = ()
) -> "LakeTable":
    """Open the table at ``path`` using the session's table format. The table need not exist yet."""
    table_format = spark.conf.get(TABLE_FORMAT_CONFIG_KEY, "parquet")
    if table_format not in _TABLE_CLASS_BY_FORMAT:
        raise ValueError(
            f"Unknown table format {table_format!r}; choose from {', '.join(_TABLE_CLASS_BY_FORMAT)}"
        )
    return _TABLE_CLASS_BY_FORMAT[table_format](spark, path, partition_by, table_format)


def create_scratch_table(
    spark: SparkSession, prefix: str, copy_of: DataFrame | None = None
) -> "LakeTable":
    """Return a new table in the shared directory. Reads return ``copy_of``, if given, until the first overwrite."""
    table = open_table(spark, new_scratch_path(spark, prefix))
    table.original = copy_of
    return table


class _TableVersion(NamedTuple):
    location: str
    schema: StructType
    partition_by: list[str]


class LakeTable:
    """A versioned Parquet or ORC table. Existing partitioning is preserved if ``partition_by`` is empty."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str],
        table_format: str,
    ) -> None:
        self.spark = spark
        self.partition_by = list(partition_by)
        self.format = table_format
        self._folder = HadoopFolder(spark, path)
        self.path = self._folder.uri
        self.original: DataFrame | None = None

    def exists(self) -> bool:
        return self._current() is not None

    @property
    def location(self) -> str:
        """The current version's data directory, for readers that bypass this class."""
        return self._require().location

    def read(self) -> DataFrame:
        """Read the current version. An unversioned dataset written to the path by another tool is read as is."""
        reader = self.spark.read.format(self.format)
        if current := self._current():
            return reader.schema(current.schema).load(current.location)
        return reader.load(self.path) if self.original is None else self.original

    def read_partitions(self, column: str, prefixes: Sequence[str | None]) -> DataFrame:
        """Read partitions whose ``column`` value, as a string, starts with one of ``prefixes``; ``None`` matches null.

        Unlike a filter on :meth:`read`, this also avoids listing files in other partitions.
        """
        version = self._require()
        parent_glob = "".join(
            f"{name}=*/"
            for name in version.partition_by[: version.partition_by.index(column)]
        )
        patterns = ",".join(
            f"{_NULL_PARTITION if prefix is None else prefix}*" for prefix in prefixes
        )
        paths = (
            HadoopFolder(self.spark, version.location).matching(
                f"{parent_glob}{column}={{{patterns}}}"
            )
            if prefixes
            else []
        )
        if not paths:
            return create_local_dataframe(self.spark, [], version.schema.toDDL())
        return self.spark.read.load(
            paths, self.format, version.schema, basePath=version.location
        )

    def superseded_versions(self) -> list[str]:
        """Return the paths of versions older than the current one. Only these may be deleted, once readers finish."""
        current_path = self.location
        version_paths = [f"{self.path}/{version}" for version in self._versions()]
        return list(takewhile(lambda path: path != current_path, version_paths))

    def create(self, schema: str | StructType) -> bool:
        """Create an empty table if it does not exist, and return whether it was created."""
        if self.exists():
            return False
        self._commit(
            self._next_version(
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
        )
        return True

    def overwrite(self, df: DataFrame) -> "LakeTable":
        """Replace all rows. Existing columns missing from ``df`` are filled with nulls; new columns are added."""
        version = self._next_version(df.schema)
        self._writer(df, version).save(version.location)
        self._commit(version)
        return self

    def replace_partitions(self, df: DataFrame) -> "LakeTable":
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        A load that writes to its own partition is idempotent, so it can be retried after any failure. The overwrite
        is not atomic, so ``df`` must not be derived from the partitions it replaces.
        """
        self.create(df.schema)
        current = self._require()
        if not current.partition_by or self.partition_by not in (
            [],
            current.partition_by,
        ):
            raise ValueError(
                f"{self.path} is partitioned by {current.partition_by}, not by {self.partition_by}"
            )
        version = current._replace(schema=merge_schemas(current.schema, df.schema))
        self._writer(df, version).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save(version.location)
        if version != current:
            self._commit(version)
        return self

    def publish(self, name: str) -> DataFrame:
        """Register the current version in the catalog as ``database.table`` and read it by that name."""
        database, _, table = name.rpartition(".")
        if not database:
            raise ValueError(
                f"Publish {table} in a database, or a view of the same name would hide it"
            )
        catalog = self.spark.catalog
        version = self._require()
        if not catalog.databaseExists(database):
            # Dropping a database deletes its directory, so give it a dedicated empty one.
            database_dir = f"{self.path.rpartition('/')[0]}/_databases/{database}"
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {literal(database_dir)}"
            )
        if not catalog.tableExists(name):
            self._register(name, version)
        elif catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is managed by the catalog; replacing it would delete its data"
            )
        elif self._can_move(name, version):
            self.spark.sql(
                f"ALTER TABLE {name} SET LOCATION {literal(version.location)}"
            )
            catalog.refreshTable(name)
        else:
            self.spark.sql(f"DROP TABLE {name}")
            self._register(name, version)
        return self.spark.table(name)

    def _can_move(self, name: str, version: _TableVersion) -> bool:
        """Return whether the catalog entry only needs a location update, which keeps the table available to readers."""
        actual = [
            (column.name, column.dataType, column.isPartition)
            for column in self.spark.catalog.listColumns(name)
        ]
        expected = [
            (field.name, field.dataType.simpleString(), False)
            for field in version.schema
        ]
        return not version.partition_by and actual == expected

    def _register(self, name: str, version: _TableVersion) -> None:
        partition_clause = (
            f"PARTITIONED BY ({', '.join(version.partition_by)})"
            if version.partition_by
            else ""
        )
        storage_clause = f"USING {self.format} {partition_clause} LOCATION {literal(version.location)}"
        self.spark.sql(
            f"CREATE TABLE {name} ({version.schema.toDDL()}) {storage_clause}"
        )
        if version.partition_by:
            self.spark.catalog.recoverPartitions(name)

    def _writer(self, df: DataFrame, version: _TableVersion) -> DataFrameWriter:
        return (
            _aligned(df, version.schema)
            .write.format(self.format)
            .partitionBy(*version.partition_by)
        )

    def _versions(self) -> list[str]:
        return sorted(
            filter(_VERSION_PATTERN.fullmatch, self._folder.names()),
            key=lambda name: int(name[1:]),
        )

    def _next_version(self, incoming: StructType) -> _TableVersion:
        if any(
            not (_VERSION_PATTERN.fullmatch(name) or name.startswith(("_", ".")))
            for name in self._folder.names()
        ):
            raise FileExistsError(
                f"{self.path} holds data that is no lake table; writing a table there would hide it"
            )
        version_number = 1 + max(
            (int(name[1:]) for name in self._versions()), default=0
        )
        current = self._current() or _TableVersion(self.path, StructType(), [])
        schema = merge_schemas(current.schema, incoming)
        return _TableVersion(
            f"{self.path}/v{version_number:06d}",
            schema,
            self.partition_by or current.partition_by,
        )

    def _current(self) -> _TableVersion | None:
        for version in reversed(self._versions()):
            if schema_files := [
                name
                for name in self._folder.names(version)
                if name.startswith(_SCHEMA_FILE_PREFIX)
            ]:
                metadata = json.loads(
                    self._folder.read_text(f"{version}/{schema_files[-1]}")
                )
                return _TableVersion(
                    f"{self.path}/{version}",
                    StructType.fromJson(metadata["schema"]),
                    metadata["partition_by"],
                )
        return None

    def _require(self) -> _TableVersion:
        if current := self._current():
            return current
        raise FileNotFoundError(f"There is no table at {self.path}")

    def _commit(self, version: _TableVersion) -> None:
        """Write the schema file, named by column count. Columns are only added, so the highest count is current."""
        metadata = json.dumps(
            {"schema": version.schema.jsonValue(), "partition_by": version.partition_by}
        )
        HadoopFolder(self.spark, version.location).add_text(
            f"{_SCHEMA_FILE_PREFIX}{len(version.schema):05d}.json", metadata
        )


class DeltaLakeTable(LakeTable):
    """A table versioned by Delta Lake. Requires the Delta extension in the Spark session."""

    def read(self) -> DataFrame:
        return (
            self.spark.read.format(self.format).load(self.path)
            if self.exists()
            else super().read()
        )

    def read_partitions(self, column: str, prefixes: Sequence[str | None]) -> DataFrame:
        filters = [
            (
                f"{column} IS NULL"
                if p is None
                else f"startswith(string({column}), {literal(p)})"
            )
            for p in prefixes
        ]
        return self.read().filter(" OR ".join(["false", *filters]))

    def create(self, schema: str | StructType) -> bool:
        if self.exists():
            return False
        self.overwrite(self.spark.createDataFrame([], schema))
        return True

    def overwrite(self, df: DataFrame) -> "LakeTable":
        df.write.save(
            self.path,
            self.format,
            "overwrite",
            self.partition_by or None,
            mergeSchema=True,
        )
        return self

    def _writer(self, df: DataFrame, version: _TableVersion) -> DataFrameWriter:
        return super()._writer(df, version).option("mergeSchema", "true")

    def _register(self, name: str, version: _TableVersion) -> None:
        self.spark.catalog.createTable(name, version.location, self.format)

    def _current(self) -> _TableVersion | None:
        if not self._folder.names("_delta_log"):
            return None
        return _TableVersion(
            self.path,
            self.spark.read.format(self.format).load(self.path).schema,
            self.partition_by,
        )

    def _commit(self, version: _TableVersion) -> None:
        """No-op: the Delta transaction log already records the schema."""


_TABLE_CLASS_BY_FORMAT = {
    "parquet": LakeTable,
    "orc": LakeTable,
    "delta": DeltaLakeTable,
}


def _aligned(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns in ``schema`` from ``df``, filling missing ones with nulls."""
    if df.dtypes == [(field.name, field.dataType.simpleString()) for field in schema]:
        return df
    source_columns = {
        name.lower() for name, data_type in df.dtypes if data_type != "void"
    }

    def resolve_column(field: StructField) -> Column:
        is_present = field.name.lower() in source_columns
        return (
            F.col(quoted(field.name))
            if is_present
            else F.lit(None).cast(field.dataType)
        ).alias(field.name)

    return df.select(*map(resolve_column, schema))
