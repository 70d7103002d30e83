"""Lakehouse table access and refresh orchestration."""

import re
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.medallion.bronze import Source
from quotemill.medallion.models import MODELS, Model
from quotemill.plans.journal import Journal, Outcome
from quotemill.plans.steps import Step, group_into_stages, run_stages
from quotemill.runtime import create_local_dataframe, generate_unique_label, union_all
from quotemill.sources.lake import LakeTable, open_table
from quotemill.tables import STORED_TABLES

LAYERS = ("bronze", "silver", "gold")
BRONZE_TABLES = {f"bronze.{spec.name}": spec for spec in STORED_TABLES}


class Lakehouse:
    """Manage tables named ``layer.table`` under one root. Gold tables are also published to a catalog ``database``.

    ``user_models`` are refreshed, journalled and published like the eleven built-in tables and may depend on any table.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str = "gold",
        user_models: Mapping[str, Model] | None = None,
    ) -> None:
        for name in user_models or {}:
            if name in (*BRONZE_TABLES, *MODELS) or not re.fullmatch(
                rf"({'|'.join(LAYERS)})\.[a-z][a-z0-9_]*", name
            ):
                raise ValueError(
                    f"{name} is taken, or is not of the form layer.table in lower case"
                )
        self.spark = spark
        self.root = root
        self.database = database
        self.models = {**MODELS, **(user_models or {})}
        self.table_names = (*BRONZE_TABLES, *self.models)

    def table(self, name: str) -> LakeTable:
        layer, table = name.split(".")
        return open_table(self.spark, f"{self.root}/{layer}/stocks/{table}")

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table, merging schemas, and read it back. Gold tables are published and read via the catalog."""
        layer, table = name.split(".")
        lake_table = self.table(name).overwrite(df)
        return (
            lake_table.publish(f"{self.database}.{table}")
            if layer == "gold"
            else lake_table.read()
        )

    def build(self, name: str) -> DataFrame:
        """Rebuild a table from its upstream tables."""
        model = self.models[name]
        return self.write(name, model.build(*map(self.read, model.inputs)))

    def journal(self, label: str) -> Journal:
        return Journal(self.spark, f"{self.root}/journal/{label}")

    def refresh(
        self,
        source: Source,
        label: str | None = None,
        keep_going: bool = False,
        layers: Sequence[str] = LAYERS,
    ) -> list[Outcome]:
        """Rebuild the tables in ``layers`` in dependency order, stopping on failure.

        With ``keep_going``, tables that don't depend on a failed one are still built. Pass the ``label`` of an
        incomplete refresh to resume it, building only the remaining tables.
        """

        def rebuild_table(name: str) -> int:
            model = self.models.get(name)
            df = (
                self.build(name)
                if model
                else self.write(name, source(BRONZE_TABLES[name]))
            )
            if (
                model
                and model.row_for_row
                and (upstream_outcome := journal.just_built().get(model.inputs[0]))
            ):
                return upstream_outcome.rows
            return df.count()

        def create_step(name: str) -> Step:
            return Step(
                name,
                partial(rebuild_table, name),
                self.models[name].inputs if name in self.models else (),
            )

        stages = group_into_stages([create_step(name) for name in self.table_names])
        selected_stages = [
            [step for step in stage if step.name.partition(".")[0] in layers]
            for stage in stages
        ]
        journal = self.journal(label or generate_unique_label())
        if journal.attempt > 1:
            self.publish_existing()
        return run_stages(self.spark, selected_stages, journal, keep_going)

    def publish_existing(self) -> None:
        """Register existing gold tables that are missing from this session's catalog."""
        for name in self.models:
            layer, table = name.split(".")
            qualified_name = f"{self.database}.{table}"
            if (
                layer == "gold"
                and not self.spark.catalog.tableExists(qualified_name)
                and self.table(name).exists()
            ):
                self.table(name).publish(qualified_name)

    def inventory(self) -> DataFrame:
        """Return the row count and distinct symbol count for each of the eleven built-in tables."""
        builtin_tables = (*BRONZE_TABLES, *MODELS)
        symbols = union_all(
            self.read(name).select(F.lit(name).alias("name"), "symbol")
            for name in builtin_tables
        )
        counts = symbols.groupBy("name").agg(
            F.count("*").alias("rows"), F.count_distinct("symbol").alias("symbols")
        )
        table_metadata = [(name, *name.split(".")) for name in builtin_tables]
        return (
            create_local_dataframe(
                self.spark,
                table_metadata,
                "name string, layer string, table_name string",
            )
            .join(counts, "name", "left")
            .select(
                "layer",
                "table_name",
                F.zeroifnull("rows").alias("row_count"),
                F.zeroifnull("symbols").alias("symbol_count"),
            )
        )
