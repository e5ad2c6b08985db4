"""Check that every job with a reference SQL definition matches it on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, settings, run_reference_sql
from uncapped.cli import discover_jobs
from uncapped.plans import sql

JOBS = {
    name: job for name, job in discover_jobs().items() if name in sql.load_definitions()
}
# On empty input, the metrics job fails by design, and the profile SQL has no values to derive its column list from.
JOBS_REQUIRING_ROWS = ("regression_metrics", "table_profile")
# Results must not depend on these settings. Disabling broadcasts forces the join strategies used on large tables.
NON_DEFAULT_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.session.timeZone": "Pacific/Auckland",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


@pytest.fixture(scope="class")
def compare(request, spark):
    """Run the test class's selected jobs concurrently, since most are too small to saturate the cores."""
    data_dir = request.getfixturevalue(request.cls.folder_fixture)
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]

    def run_job(name):
        return JOBS[name](spark, data_dir).toArrow().to_pandas()

    with settings(spark, request.cls.session_settings), ThreadPoolExecutor(4) as pool:
        futures = {name: pool.submit(run_job, name) for name in selected_jobs}
        yield lambda name: assert_same_rows(
            futures[name].result(), run_reference_sql(name, data_dir)
        )
        pool.shutdown(cancel_futures=True)


class TestTypicalTables:
    folder_fixture = "small_dir"
    session_settings = {}

    @pytest.mark.parametrize("name", JOBS)
    def test_job_matches_reference_sql(self, compare, name):
        compare(name)


class TestOddTablesInAnUnusualSession:
    folder_fixture = "odd_dir"
    session_settings = NON_DEFAULT_SPARK_CONF

    @pytest.mark.parametrize("name", JOBS)
    def test_job_matches_reference_sql(self, compare, name):
        compare(name)


class TestEmptyTables:
    folder_fixture = "empty_dir"
    session_settings = {}

    @pytest.mark.parametrize(
        "name", [name for name in JOBS if name not in JOBS_REQUIRING_ROWS]
    )
    def test_job_matches_reference_sql(self, compare, name):
        compare(name)
