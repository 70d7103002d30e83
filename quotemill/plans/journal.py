"""A persistent log of step outcomes that lets a restarted job skip completed steps."""

import json
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import SparkSession

from quotemill.sources.folders import HadoopFolder

BUILT = "built"
FAILED = "failed"
SKIPPED = "skipped"


class Outcome(NamedTuple):
    """The result of a step in one job attempt. ``rows`` is the output table's row count after the step."""

    step: str
    status: str
    attempt: int
    rows: int | None = None
    seconds: float = 0.0
    error: str | None = None


class Journal:
    """Stores one small JSON file per step and attempt. Opening a journal starts the job's next attempt."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = HadoopFolder(spark, path)
        filenames = [name for name in self._folder.names() if name.endswith(".json")]
        self.outcomes = [
            Outcome(**json.loads(self._folder.read_text(name))) for name in filenames
        ]
        self.attempt = 1 + max(
            (outcome.attempt for outcome in self.outcomes), default=0
        )

    def built(self) -> dict[str, Outcome]:
        """Return the outcomes of steps completed in any attempt, keyed by step name."""
        return {
            outcome.step: outcome
            for outcome in self.outcomes
            if outcome.status == BUILT
        }

    def just_built(self) -> dict[str, Outcome]:
        """Return this attempt's completed steps in completion order. Tables from earlier attempts may have changed."""
        return {
            step: outcome
            for step, outcome in self.built().items()
            if outcome.attempt == self.attempt
        }

    def record(self, outcome: Outcome) -> None:
        filename = f"{outcome.attempt:06d}-{quote(outcome.step, safe='')}.json"
        self._folder.add_text(filename, json.dumps(outcome._asdict()))
        self.outcomes.append(outcome)
