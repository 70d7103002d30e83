"""A staging area that stores its four tables in a relational database."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotemill.ingest.responses import ARRIVAL_ORDER
from quotemill.ingest.staging import StagingArea
from quotemill.sources.jdbc import Database
from quotemill.tables import TableSpec


class DatabaseStaging(StagingArea):
    """JDBC-backed staging area. Rejected records and journals are still written under ``root``.

    The tables do not track which load inserted a row. Rerunning a load that has already written its rows therefore
    reinserts those with a null key; no other rows are duplicated.
    """

    def __init__(self, database: Database, root: str) -> None:
        super().__init__(database.spark, root)
        self.database = database

    def read(self, spec: TableSpec) -> DataFrame:
        return self.database.scan(spec.name, spec.columns)

    def _create(self, spec: TableSpec) -> bool:
        return self.database.ensure_table(spec)

    def _append_new(self, spec: TableSpec, df: DataFrame, load_label: str) -> None:
        self.database.append_new(spec, df, ARRIVAL_ORDER)

    def _append(self, spec: TableSpec, df: DataFrame, load_label: str) -> None:
        self.database.append(spec, df)

    def _kept_by(self, spec: TableSpec, load_labels: Sequence[str]) -> DataFrame:
        return self.read(spec)

    def _replace(self, spec: TableSpec, df: DataFrame) -> None:
        self.database.reload(spec, df)
