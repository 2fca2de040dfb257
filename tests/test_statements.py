"""Check that every job with a reference SQL statement exactly matches its result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from loadbay.cli import get_table_jobs
from loadbay.crosscheck import load_statements
from loadbay.operators import checksums, joins
from tests.support import assert_same_rows, run_reference_sql

JOBS = {job.__name__: job for job in get_table_jobs()}
JOBS_WITH_STATEMENTS = sorted(JOBS.keys() & load_statements().keys())


def _run_jobs_concurrently(spark, cases: list[tuple[str, str]]) -> dict:
    """Run jobs concurrently and return their futures, keyed by (job name, input directory).

    Running one job at a time would leave most cores idle.
    """

    def run_job(name: str, input_dir: str):
        return JOBS[name](spark, input_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(run_job, *case) for case in cases}


def _get_selected_params(request, test_func) -> list[dict]:
    items = request.session.items
    return [
        item.callspec.params
        for item in items
        if item.originalname == test_func.__name__
    ]


@pytest.fixture(scope="module")
def results(request, spark, data_dir, awkward_dir):
    input_dirs = {"data_dir": data_dir, "awkward_dir": awkward_dir}
    selected = _get_selected_params(request, test_job_returns_what_its_statement_says)
    return _run_jobs_concurrently(
        spark, [(case["name"], input_dirs[case["any_dir"]]) for case in selected]
    )


@pytest.fixture(scope="module")
def large_plan_results(request, spark, awkward_dir):
    """Run the selected jobs using the query plans for large data.

    Disables automatic broadcast joins and treats every key as skewed and most files as large.
    """
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    selected = _get_selected_params(
        request, test_the_plans_for_large_data_give_the_same_rows
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "ROWS_PER_SLICE", 2)
        patch.setattr(joins, "PROBES_PER_SLICE", 2)
        patch.setattr(checksums, "IN_MEMORY_BYTES", 400)
        futures = _run_jobs_concurrently(
            spark, [(case["name"], awkward_dir) for case in selected]
        )
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    return futures


@pytest.mark.parametrize("name", JOBS_WITH_STATEMENTS)
def test_job_returns_what_its_statement_says(results, any_dir, name):
    assert_same_rows(results[name, any_dir].result(), run_reference_sql(name, any_dir))


@pytest.mark.parametrize("name", JOBS_WITH_STATEMENTS)
def test_the_plans_for_large_data_give_the_same_rows(
    large_plan_results, awkward_dir, name
):
    assert_same_rows(
        large_plan_results[name, awkward_dir].result(),
        run_reference_sql(name, awkward_dir),
    )


@pytest.mark.parametrize(
    "name", ["repair_dates", "parse_file_names", "stage_mapped_tables", "log_events"]
)
def test_results_are_independent_of_time_zone_and_ansi_mode(
    spark, awkward_dir, set_option, name
):
    set_option("spark.sql.session.timeZone", "America/Los_Angeles")
    set_option("spark.sql.ansi.enabled", "false")
    assert_same_rows(
        JOBS[name](spark, awkward_dir).toArrow(), run_reference_sql(name, awkward_dir)
    )
