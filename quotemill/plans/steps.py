"""Run job steps in dependency order so that no step reads stale output from a failed upstream step."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import SparkSession

from quotemill.plans.journal import BUILT, FAILED, SKIPPED, Journal, Outcome
from quotemill.runtime import run_concurrently

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Step:
    """A job step. ``action`` writes one table and returns its row count; ``needs`` names its upstream steps."""

    name: str
    action: Callable[[], int]
    needs: Sequence[str] = ()


class StepFailed(RuntimeError):
    """Raised when a step fails. Outcomes up to that point are recorded in the journal."""


def group_into_stages(steps: Sequence[Step]) -> list[list[Step]]:
    """Put each step in the first stage after its dependencies. Unknown dependencies or cycles raise ``ValueError``."""
    dependencies = {step.name: step.needs for step in steps}
    if (
        unknown := {name for names in dependencies.values() for name in names}
        - dependencies.keys()
    ):
        raise ValueError(f"No step builds {', '.join(sorted(unknown))}")
    sorter = TopologicalSorter(dependencies)
    stages = []
    sorter.prepare()
    while ready := sorter.get_ready():
        stages.append([step for step in steps if step.name in ready])
        sorter.done(*ready)
    return stages


def run_stages(
    spark: SparkSession,
    stages: Sequence[Sequence[Step]],
    journal: Journal,
    keep_going: bool = False,
) -> list[Outcome]:
    """Run stages sequentially and their steps concurrently, omitting steps already marked as built in the journal.

    A failure aborts the job after the current stage. With ``keep_going``, only its downstream steps are skipped.
    """
    outcomes = journal.built()

    def run_step(step: Step) -> Outcome:
        if any(
            outcomes[name].status != BUILT for name in step.needs if name in outcomes
        ):
            return _record_outcome(
                journal, Outcome(step.name, SKIPPED, journal.attempt)
            )
        spark.sparkContext.setJobDescription(step.name)
        start_time = time.monotonic()
        try:
            row_count = step.action()
        except Exception as error:
            failure = Outcome(
                step.name,
                FAILED,
                journal.attempt,
                None,
                time.monotonic() - start_time,
                _summarize_error(error),
            )
            _record_outcome(journal, failure)
            if keep_going:
                return failure
            raise StepFailed(f"{step.name} failed: {failure.error}") from error
        return _record_outcome(
            journal,
            Outcome(
                step.name,
                BUILT,
                journal.attempt,
                row_count,
                time.monotonic() - start_time,
            ),
        )

    for stage in stages:
        pending_steps = [
            partial(run_step, step) for step in stage if step.name not in outcomes
        ]
        outcomes.update(
            {
                outcome.step: outcome
                for outcome in run_concurrently(spark, pending_steps)
            }
        )
    return [outcomes[step.name] for stage in stages for step in stage]


def _record_outcome(journal: Journal, outcome: Outcome) -> Outcome:
    journal.record(outcome)
    if outcome.status == BUILT:
        log.info(
            "%s built in %.1f s and holds %d rows",
            outcome.step,
            outcome.seconds,
            outcome.rows,
        )
    else:
        log.warning(
            "%s %s: %s",
            outcome.step,
            outcome.status,
            outcome.error or "a table that it reads was not built",
        )
    return outcome


def _summarize_error(error: Exception) -> str:
    """Return the exception type and message without the JVM stack trace."""
    message = str(error).partition("\n\tat ")[0]
    return f"{type(error).__name__}: {message}"
