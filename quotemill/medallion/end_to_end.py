"""End-to-end pipeline from feed responses through staging, raw CSV, bronze, silver and gold."""

from functools import partial
from itertools import chain

from quotemill.ingest.extract import (
    extract,
    extract_by_run,
    get_load_journal,
    get_row_counts,
)
from quotemill.ingest.replication import export_table
from quotemill.ingest.staging import StagingArea
from quotemill.medallion.bronze import replica_source
from quotemill.medallion.lakehouse import Lakehouse
from quotemill.plans.journal import Outcome
from quotemill.plans.steps import Step, run_stages
from quotemill.runtime import generate_unique_label
from quotemill.tables import STORED_TABLES, TableSpec


def run_pipeline(
    log_dir: str,
    staging: StagingArea,
    raw_root: str,
    lake: Lakehouse,
    label: str | None = None,
    by_run: bool = False,
) -> list[Outcome]:
    """Run all pipeline steps, stopping on failure. Pass the ``label`` of an incomplete run to resume it.

    By default, all responses are loaded in one batch. For growing logs, set ``by_run`` to load only new responses.
    """
    label = label or generate_unique_label()
    journal = get_load_journal(staging, None if by_run else label)
    if by_run:
        load_outcomes = chain.from_iterable(
            extract_by_run(log_dir, staging, journal).values()
        )
    else:
        load_outcomes = extract(log_dir, staging, label, journal)
    row_counts = get_row_counts(journal.just_built().values())

    def export_to_raw(spec: TableSpec) -> int:
        df = staging.read(spec)
        export_table(df, spec, raw_root)
        return row_counts[spec.name] if spec.name in row_counts else df.count()

    export_steps = [
        Step(f"raw.{spec.name}", partial(export_to_raw, spec)) for spec in STORED_TABLES
    ]
    return [
        *load_outcomes,
        *run_stages(lake.spark, [export_steps], lake.journal(f"{label}-export")),
        *lake.refresh(replica_source(lake.spark, raw_root), label),
    ]
