"""Tests for the physical plan properties that determine whether a job scales."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from fadeline import workspace
from fadeline.analytics import curves
from fadeline.datasets import fleet
from fadeline.plans.registry import jobs
from fadeline.sources import uploads
from fadeline.sources.tables import Tables
from tests.cell_files import make_csv_file, make_valid_csv_rows
from tests.support import write_tables


@pytest.fixture(scope="module")
def at_scale(spark):
    """Return a session with automatic broadcast joins disabled to mimic plans for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


def extract_shuffle_keys(plan: str) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)


@pytest.mark.parametrize(
    "name",
    [
        "capacity_fade",
        "charge_phase_features",
        "coulomb_count_audit",
        "cycle_quality_profile",
        "discharge_curves",
        "incremental_capacity",
        "realign_unified_samples",
        "relaxation_features",
        "resample_cycles",
        "stage_segments",
    ],
)
def test_cycle_jobs_shuffle_once_by_cycle_and_stay_in_the_jvm(
    at_scale, awkward_dir, plan_of, name
):
    plan = plan_of(jobs()[name](at_scale, awkward_dir))
    assert extract_shuffle_keys(plan) == ["cell_id, cycle_number"]
    assert not re.search("Python|Arrow|Pandas|SinglePartition", plan)


def test_partition_size_stays_bounded_as_discharge_count_grows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")

    def count_rows_per_partition(n_cycles: int) -> list[int]:
        samples = session.range(1000 * n_cycles).selectExpr(
            "id div 100000 AS cell_id",
            "id AS sample_idx",
            "int(id div 1000) AS cycle_number",
            "if(id % 1000 < 2, 3, 1) AS charge_stage",
            "-1D AS current",
            "4.01D - id % 1000 AS voltage",
            "double(id % 1000) AS capacity",
        )
        counts_df = (
            curves.incremental_capacity(samples).groupBy(spark_partition_id()).count()
        )
        return [row["count"] for row in counts_df.collect()]

    small_counts = count_rows_per_partition(1000)
    large_counts = count_rows_per_partition(4000)
    assert (sum(small_counts), sum(large_counts)) == (20_000, 80_000)
    assert max(large_counts) < 1.2 * max(small_counts)


@pytest.mark.parametrize("name", ["clock", "status", "operation"])
def test_nested_conversions_shuffle_once(at_scale, awkward_dir, plan_of, name):
    [dataset] = fleet.from_tables(Tables(at_scale, awkward_dir), [name])
    # One shuffle for the file contents and one for the file names.
    assert extract_shuffle_keys(plan_of(dataset.convert())) == ["file_id", "file_id"]


def test_control_log_shuffles_once_for_metrics_and_once_for_storage(
    at_scale, awkward_dir, plan_of, monkeypatch
):
    plans = []
    original_materialize = workspace.materialize_table

    def explain_and_materialize(df: DataFrame) -> DataFrame:
        plans.append(plan_of(df))
        return original_materialize(df)

    monkeypatch.setattr(workspace, "materialize_table", explain_and_materialize)
    [dataset] = fleet.from_tables(Tables(at_scale, awkward_dir), ["control"])
    plans.append(plan_of(dataset.convert()))
    metrics_plan, conversion_plan = (
        plan for plan in plans if "control_log.parquet" in plan
    )
    assert (
        metrics_plan.count("control_log.parquet")
        == conversion_plan.count("control_log.parquet")
        == 1
    )
    assert (
        extract_shuffle_keys(metrics_plan) == ["file_id, scan_block"]
        and "ecell_v" not in metrics_plan
    )
    assert conversion_plan.partition("control_log.parquet")[0].count("Exchange") == 1
    assert dataset.keeps_cells_together


def test_uploaded_log_cycles_are_scanned_once_per_rule_type(
    spark, tmp_path, plan_of, monkeypatch
):
    # The broadcast threshold is above the size of the upload list but below that of the contents.
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    upload = (
        1,
        "control/a/b.csv",
        datetime(2024, 1, 1),
        make_csv_file(make_valid_csv_rows(2000)),
    )
    inbox_df = uploads.read_uploads(
        session, write_tables(tmp_path, inbox_files=[upload])
    )
    with workspace.cached(uploads.decode(inbox_df, ["control"])) as decoded_df:
        assert decoded_df.count() == 1
        [dataset] = fleet.from_uploads(decoded_df)
        monkeypatch.setattr(
            type(decoded_df), "first", lambda _: pytest.fail("scanned for a range")
        )
        converted_df = dataset.convert()
        assert (
            len(
                re.findall(
                    r"FileScan parquet \[file_id,cycle_number", plan_of(converted_df)
                )
            )
            == 2
        )
        assert converted_df.count() == 4 * 2000


def test_batch_vectors_shuffle_once_and_need_no_repartition_on_write(
    at_scale, awkward_dir, plan_of
):
    [dataset] = fleet.from_tables(Tables(at_scale, awkward_dir), ["batch"])
    plan = plan_of(dataset.convert())
    assert plan.partition("batch_cycles.parquet")[0].count("Exchange") == 1
    assert dataset.keeps_cells_together


@pytest.mark.parametrize(
    "name, cell", [("label_control_stages", "file_id"), ("plot_envelope", "cell_id")]
)
def test_only_block_aggregates_are_shuffled_by_cell(
    at_scale, awkward_dir, plan_of, name, cell
):
    plan = plan_of(jobs()[name](at_scale, awkward_dir))
    shuffle_inputs = re.findall(
        rf"Exchange hashpartitioning\({cell}, \d+\).*\n(?:.*Project.*\n)?(.*)", plan
    )
    assert shuffle_inputs and all(
        f"HashAggregate(keys=[{cell}, scan_block]" in line for line in shuffle_inputs
    )


def test_predicate_pushdown_and_column_pruning(at_scale, awkward_dir, plan_of):
    fade_plan = plan_of(jobs()["capacity_fade"](at_scale, awkward_dir))
    assert "EqualTo(charge_stage,3)" in fade_plan and "voltage_v" not in fade_plan
    assert "EqualTo(cycle_number,10)" in plan_of(
        jobs()["cycle_curve"](at_scale, awkward_dir)
    )
    shift_plan = plan_of(jobs()["discharge_curve_shift"](at_scale, awkward_dir))
    assert "In(cycle_number, [10,2])" in shift_plan


def test_only_continuation_links_are_always_broadcast(at_scale, awkward_dir, plan_of):
    plan = plan_of(jobs()["raw_to_capacity_fade"](at_scale, awkward_dir))
    assert set(re.findall(r"BroadcastHashJoin \[.*?\], \[(.*?)\]", plan)) == {
        "donor_batch, donor_index"
    }
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition", plan)
