"""Check that every job with a reference SQL definition returns the same rows as that query."""

import pytest

from fadeline import session
from fadeline.plans import sql
from fadeline.plans.registry import jobs
from tests.support import assert_same_rows, run_sql, write_tables

JOBS_WITH_SQL = [name for name in jobs() if name in sql.names()]


def assert_job_matches_sql(spark, name: str, data_dir: str) -> int:
    expected = run_sql(sql.statement(name), data_dir)
    assert_same_rows(jobs()[name](spark, data_dir), expected)
    return expected.num_rows


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    assert assert_job_matches_sql(spark, name, awkward_dir) > 0


@pytest.mark.parametrize(
    "name",
    [
        "raw_to_capacity_fade",
        "capacity_drift_gate",
        "cycle_summary",
        "fade_knee",
        "survival_curve",
    ],
)
def test_matches_sql_on_realistic_tables(spark, data_root, name):
    assert assert_job_matches_sql(spark, name, str(data_root / "sf0.01")) > 0


@pytest.mark.parametrize(
    "name", ["control_cycle_verdicts", "state_of_health", "write_cell_store"]
)
def test_matches_sql_with_auto_broadcast_disabled(spark, awkward_dir, name):
    with session.defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert assert_job_matches_sql(spark, name, awkward_dir) > 0


@pytest.mark.parametrize(
    "name", ["convert_status_cells", "dataset_overview", "stitch_continuation_chains"]
)
def test_matches_sql_on_empty_tables(spark, tmp_path, name):
    assert_job_matches_sql(spark, name, write_tables(tmp_path))
