"""Ingestion job that loads the response logs into staging, starting with the symbol feed."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.ingest.backlog import Backlog
from quotemill.ingest.feeds import FEEDS, PER_STOCK_FEEDS, SYMBOL_FEED, Feed
from quotemill.ingest.intake import Logs
from quotemill.ingest.staging import StagingArea
from quotemill.plans.journal import Journal, Outcome
from quotemill.plans.steps import Step, run_stages
from quotemill.runtime import generate_unique_label
from quotemill.sources.inputs import read_input

OutcomesByRun = dict[int | None, list[Outcome]]


def read_logs(spark: SparkSession, log_dir: str) -> dict[Feed, DataFrame]:
    return {feed: read_input(spark, log_dir, feed.log) for feed in FEEDS}


def get_load_journal(staging: StagingArea, load_label: str | None = None) -> Journal:
    """Return the journal for a labeled :func:`extract` load, or for :func:`extract_incremental` by default."""
    return Journal(
        staging.spark,
        f"{staging.root}/journal/" + (f"loads/{load_label}" if load_label else "runs"),
    )


def get_row_counts(outcomes: Iterable[Outcome]) -> dict[str, int]:
    """Map each staging table name to the row count reported by its last load step."""
    return {outcome.step.rpartition(".")[2]: outcome.rows for outcome in outcomes}


def extract(
    log_dir: str,
    staging: StagingArea,
    load_label: str | None = None,
    journal: Journal | None = None,
) -> list[Outcome]:
    """Create missing tables and load all responses in ``log_dir`` as one load, including previously loaded ones.

    Pass the label of an interrupted load to resume it.
    """
    spark, load_label = staging.spark, load_label or generate_unique_label()
    staging.ensure_tables()
    logs = read_logs(spark, log_dir)
    stages = _build_load_stages(
        staging, lambda feed: staging.load(feed, logs[feed], load_label), "staging"
    )
    return run_stages(spark, stages, journal or get_load_journal(staging, load_label))


def extract_by_run(
    log_dir: str, staging: StagingArea, journal: Journal | None = None
) -> OutcomesByRun:
    """Run :func:`extract_incremental` on the logs in ``log_dir``, one extraction run at a time."""
    return extract_incremental(
        read_logs(staging.spark, log_dir), staging, journal, by_run=True
    )


def extract_incremental(
    logs: Logs,
    staging: StagingArea,
    journal: Journal | None = None,
    by_run: bool = False,
) -> OutcomesByRun:
    """Resume any interrupted load, then load all unprocessed responses, including those from older runs.

    New responses form a single load, or one load per run in ascending order if ``by_run`` is set. Do not mix the two
    modes in one staging area. Late-arriving rows never overwrite existing rows, and the fundamentals always come from
    the latest run. Returns the outcomes of the latest loads, keyed by run ID if ``by_run`` is set, else by ``None``.
    """
    journal = journal or get_load_journal(staging)
    staging.ensure_tables()
    last_intake_id = staging.intakes.latest()
    outcomes = (
        _load_intake(logs, staging, last_intake_id, journal, by_run)
        if last_intake_id
        else {}
    )
    new_intake_id = staging.intakes.take_new(logs)
    return (
        outcomes | _load_intake(logs, staging, new_intake_id, journal, by_run)
        if new_intake_id
        else outcomes
    )


def _load_intake(
    logs: Logs, staging: StagingArea, intake_id: int, journal: Journal, by_run: bool
) -> OutcomesByRun:
    manifest_df = staging.intakes.taken(intake_id, intake_id)
    # Safe to collect: at most four rows per run with new responses.
    run_log_pairs = {
        tuple(row)
        for row in manifest_df.select("run_id" if by_run else F.lit(None), "log")
        .distinct()
        .collect()
    }
    suffix = f"-{intake_id}" if intake_id > 1 else ""
    labels = {
        run_id: (f"run{run_id}" if by_run else "runs") + suffix
        for run_id in sorted({run for run, _ in run_log_pairs})
    }
    completed_steps = journal.built()

    def get_pending_loads(feed: Feed) -> dict[int, str]:
        feed_labels = {
            run_id: label
            for run_id, label in labels.items()
            if (run_id, feed.log) in run_log_pairs
        }
        return {
            run_id: label
            for run_id, label in feed_labels.items()
            if _step_name(label, feed) not in completed_steps
        }

    backlog = (
        Backlog(
            staging, logs, intake_id, {feed: get_pending_loads(feed) for feed in logs}
        )
        if by_run
        else None
    )

    def load_feed(run_id: int | None, feed: Feed) -> None:
        if (run_id, feed.log) not in run_log_pairs:
            return
        if by_run and not feed.target.snapshot:
            backlog.store(feed, run_id)
            return
        intake_df = staging.intakes.responses(feed, logs[feed], intake_id, intake_id)
        new_df = intake_df.filter(F.col("run_id") == run_id) if by_run else intake_df
        if feed.target.snapshot:
            checked_df = (
                backlog.checked(feed, run_id)
                if by_run
                else feed.check_all(new_df, staging.stock_for(feed))
            )
            previous_df = (
                staging.intakes.responses(feed, logs[feed], 1, intake_id - 1)
                if intake_id > 1
                else None
            )
            staging.complete_snapshot(
                feed, new_df, checked_df, previous_df, labels[run_id]
            )
        else:
            staging.load(feed, new_df, labels[run_id])

    return {
        run_id: run_stages(
            staging.spark,
            _build_load_stages(staging, partial(load_feed, run_id), label),
            journal,
        )
        for run_id, label in labels.items()
    }


def _step_name(prefix: str, feed: Feed) -> str:
    return f"{prefix}.{feed.target.name}"


def _build_load_stages(
    staging: StagingArea, load_feed: Callable[[Feed], None], prefix: str
) -> list[list[Step]]:
    def load_and_count(feed: Feed) -> int:
        load_feed(feed)
        return staging.read(feed.target).count()

    def build_step(feed: Feed, *dependencies: str) -> Step:
        return Step(
            _step_name(prefix, feed), partial(load_and_count, feed), dependencies
        )

    symbol_step = build_step(SYMBOL_FEED)
    return [
        [symbol_step],
        [build_step(feed, symbol_step.name) for feed in PER_STOCK_FEEDS],
    ]
