"""Tests for job execution: the CLI, job chaining and the shared workspace."""

from types import SimpleNamespace

import pytest

from fadeline import cli, session, workspace
from fadeline.conversion.archiving import write_archive
from fadeline.datasets import fleet
from fadeline.plans import ageing, conversion, sql
from fadeline.plans.registry import jobs
from fadeline.sources.tables import Tables
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples


def test_cli_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in jobs())


def test_cli_passes_options_to_job_and_saves_result(spark, awkward_dir, tmp_path):
    result_path = str(tmp_path / "result")
    options = ["--datasets", "status", "--output", str(tmp_path), "--save", result_path]
    cli.main(["convert_all_datasets", awkward_dir, *options])
    assert set(collect_sorted_tuples(spark.read.parquet(result_path), "dataset")) == {
        ("status",)
    }
    assert (tmp_path / "samples" / "dataset_dir=status").is_dir()
    assert (
        conversion.build_archive(spark, str(tmp_path)).count()
        == spark.read.load(result_path).count()
    )


def test_archive_can_be_extended_and_read_by_analysis_jobs(
    spark, awkward_dir, tmp_path
):
    status_samples = fleet.convert(
        fleet.from_tables(Tables(spark, awkward_dir), ["status"])
    )
    write_archive(status_samples, str(tmp_path))
    catalogue = conversion.build_archive(spark, awkward_dir, str(tmp_path))
    fade_df = ageing.capacity_fade(spark, str(tmp_path)).join(catalogue, "cell_id")
    expected = run_sql(sql.statement("raw_to_capacity_fade"), awkward_dir).drop(
        "n_discharge"
    )
    assert_same_rows(fade_df.select(expected.column_names), expected)
    assert collect_sorted_tuples(catalogue.select("holdout").distinct()) == [
        (False,),
        (True,),
    ]


def test_default_output_dirs_are_unique_and_under_checkpoint_root(spark):
    assert workspace.resolve_output_dir(spark).startswith(
        workspace.get_checkpoint_root(spark)
    )
    assert workspace.resolve_output_dir(spark) != workspace.resolve_output_dir(spark)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_defaults_preserve_session_config_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.pivotMaxValues"
    with session.defaults(spark, {configured_key: "99", unset_key: "99"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "99",
        )
    assert spark.conf.get(unset_key, None) is None
