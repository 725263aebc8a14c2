"""Tests that jobs match their reference SQL and handle empty input tables."""

import pytest

from carbontally.crosscheck import build_standalone_sql, statements
from carbontally.registry import JOBS
from tests.comparison import assert_same_table, run_sql
from tests.conftest import CLUSTER_LIKE_SETTINGS
from tests.side_by_side import run_cases_concurrently

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if name in statements()]
MAIN_JOBS = [name for name in JOBS if not name.startswith("trace_")]
SKEW_SENSITIVE = [
    "mart_co2_by_project",
    "check_relationships",
    "project_peer_comparison",
    "project_emission_pareto",
    "assurance_sample",
    "zone_emissions_as_of",
]

# Scenario name -> (data fixture, Spark session config, job names).
SETTINGS = {
    "sample": (
        "small_dir",
        {},
        [name for name in JOBS_WITH_REFERENCE_SQL if name in MAIN_JOBS],
    ),
    "odd": (
        "odd_dir",
        {"spark.sql.session.timeZone": "America/Los_Angeles"},
        JOBS_WITH_REFERENCE_SQL,
    ),
    "salted": ("odd_dir", CLUSTER_LIKE_SETTINGS, SKEW_SENSITIVE),
    # The data dictionary returns rows even for empty models, so it is tested separately.
    "empty": (
        "empty_dir",
        {},
        [name for name in MAIN_JOBS if name != "document_models"],
    ),
}
CASES = [
    (setting, name) for setting, (_, _, names) in SETTINGS.items() for name in names
]


@pytest.fixture(scope="module")
def outcomes(request, spark):
    data_dirs = {
        fixture: request.getfixturevalue(fixture) for fixture, _, _ in SETTINGS.values()
    }

    def check_job(setting, name):
        (fixture, spark_conf, _), session = SETTINGS[setting], spark.newSession()
        for key, value in spark_conf.items():
            session.conf.set(key, value)
        result = JOBS[name](session, data_dirs[fixture])
        if name in JOBS_WITH_REFERENCE_SQL:
            assert_same_table(
                result, run_sql(build_standalone_sql(name), data_dirs[fixture])
            )
        else:
            assert result.collect() == []

    yield from run_cases_concurrently(request, check_job)


@pytest.mark.parametrize(("setting", "name"), CASES)
def test_job_matches_reference_result(request, outcomes, setting, name):
    outcomes[request.node.name].result()
