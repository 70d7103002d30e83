"""Pending runs, which are processed as one batch and written sequentially."""

from collections.abc import Mapping
from threading import RLock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.ingest.feeds import SYMBOL_FEED, Feed
from quotemill.ingest.intake import Logs
from quotemill.ingest.staging import StagingArea
from quotemill.tables import STOCK


class Backlog:
    """The pending runs of an intake. ``load_labels`` maps each feed to its load labels by run id.

    A feed's log and its target table's keys are read once, for its first pending run, and reused for later runs.
    Only :meth:`store` modifies the tables, so after an interruption a new backlog resumes from the stored state.
    """

    def __init__(
        self,
        staging: StagingArea,
        logs: Logs,
        intake_id: int,
        load_labels: Mapping[Feed, Mapping[int, str]],
    ) -> None:
        self._staging = staging
        self._logs = logs
        self._intake = intake_id
        self._loads = load_labels
        self._locks = {feed: RLock() for feed in load_labels}
        self._checked: dict[Feed, DataFrame] = {}
        self._added: dict[Feed, DataFrame] = {}

    def checked(self, feed: Feed, run_id: int) -> DataFrame:
        """Return the current run's validation results, filtering per-stock feeds to stocks already in staging."""
        checked_df = self._checked_runs(feed).filter(F.col("run_id") == run_id)
        return (
            feed.about_listed(checked_df, self._stored_stock(run_id))
            if feed.asked_by
            else checked_df
        )

    def store(self, feed: Feed, run_id: int) -> None:
        """Append the current run's new records and save its rejected records."""
        checked_df = self.checked(feed, run_id)
        load_labels = self._loads[feed]
        if len(load_labels) == 1:
            self._staging.store(feed, checked_df, load_labels[run_id])
        else:
            new_records_df = self._added_by_runs(feed).filter(F.col("run_id") == run_id)
            self._staging.store_numbered(
                feed, checked_df, new_records_df, load_labels[run_id]
            )

    def _checked_runs(self, feed: Feed) -> DataFrame:
        with self._locks[feed]:
            if feed not in self._checked:
                responses_df = self._staging.intakes.responses(
                    feed, self._logs[feed], self._intake, self._intake
                )
                self._checked[feed] = feed.check_runs(
                    responses_df.filter(F.col("run_id").isin(list(self._loads[feed])))
                )
            return self._checked[feed]

    def _added_by_runs(self, feed: Feed) -> DataFrame:
        with self._locks[feed]:
            if feed not in self._added:
                checked_df, load_labels = self._checked_runs(feed), self._loads[feed]
                if feed.asked_by:
                    checked_df = feed.about_listed(
                        checked_df, self._coming_stock(min(load_labels))
                    )
                self._added[feed] = self._staging.number_runs(
                    feed.target, feed.valid(checked_df), list(load_labels.values())
                )
            return self._added[feed]

    def _stored_stock(self, run_id: int) -> DataFrame:
        return self._staging.read(STOCK).select(
            "symbol", F.lit(run_id).cast("bigint").alias("run_id")
        )

    def _coming_stock(self, run_id: int) -> DataFrame:
        """Return the symbols stored as of ``run_id`` plus those that later runs will add, each with its run id."""
        stock_df = self._stored_stock(run_id)
        if self._loads.get(SYMBOL_FEED):
            return stock_df.unionByName(
                self._added_by_runs(SYMBOL_FEED).select(stock_df.columns)
            )
        return stock_df
