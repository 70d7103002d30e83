import pytest
from pyspark.errors import AnalysisException

from quotemill.plans.journal import Journal
from quotemill.plans.sql_tables import build_sql_table, query_views
from quotemill.plans.steps import Step, StepFailed, run_stages
from quotemill.runtime import generate_unique_label
from quotemill.sources.lake import open_table
from tests.comparison import assert_rows_equal


def make_two_step_chains(
    executed_steps: list[str], broken: str | None = None
) -> list[list[Step]]:
    def make_step(name: str, *dependencies: str) -> Step:
        def action() -> int:
            executed_steps.append(name)
            if name == broken:
                raise OSError("source unavailable")
            return len(name)

        return Step(name, action, dependencies)

    return [
        [make_step("a"), make_step("b")],
        [make_step("after a", "a"), make_step("after b", "b")],
    ]


def test_step_failure_aborts_job_after_current_stage(spark, tmp_path):
    executed_steps = []
    with pytest.raises(StepFailed, match="a failed: OSError: source unavailable"):
        run_stages(
            spark,
            make_two_step_chains(executed_steps, broken="a"),
            Journal(spark, str(tmp_path)),
        )
    assert sorted(executed_steps) == ["a", "b"]
    assert [outcome.status for outcome in Journal(spark, str(tmp_path)).outcomes] == [
        "failed",
        "built",
    ]


def test_restart_runs_only_failed_and_skipped_steps(spark, tmp_path):
    first_run = run_stages(
        spark,
        make_two_step_chains([], broken="a"),
        Journal(spark, str(tmp_path)),
        keep_going=True,
    )
    assert [outcome.status for outcome in first_run] == [
        "failed",
        "built",
        "skipped",
        "built",
    ]
    executed_steps = []
    second_run = run_stages(
        spark, make_two_step_chains(executed_steps), Journal(spark, str(tmp_path))
    )
    assert executed_steps == ["a", "after a"]
    assert [(outcome.attempt, outcome.rows) for outcome in second_run] == [
        (2, 1),
        (1, 1),
        (2, 7),
        (1, 7),
    ]


@pytest.fixture
def views(spark, tmp_path):
    return {
        "numbers": open_table(spark, str(tmp_path / "numbers"))
        .overwrite(spark.range(3))
        .path
    }


def test_build_sql_table_publishes_table_and_supports_schema_evolution(
    spark, views, tmp_path
):
    database = generate_unique_label()
    for statement in (
        "SELECT sum(id) AS total FROM numbers",
        "SELECT max(id) AS most FROM numbers;",
    ):
        (tmp_path / "summary.sql").write_text(statement)
        build_sql_table(
            spark, views, str(tmp_path), str(tmp_path / "gold"), "summary", database
        )
    assert_rows_equal(spark.table(f"{database}.summary"), [(None, 2)])
    assert not spark.catalog.tableExists("numbers")


def test_temp_views_are_dropped_after_query_failure(spark, views):
    with pytest.raises(AnalysisException):
        query_views(spark, views, "SELECT missing FROM numbers")
    assert not spark.catalog.tableExists("numbers")


def test_existing_temp_view_with_same_name_is_restored(spark, views):
    session = spark.newSession()
    session.range(7).createTempView("numbers")
    assert query_views(session, views, "SELECT * FROM numbers").count() == 3
    assert session.table("numbers").count() == 7
