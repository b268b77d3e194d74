"""Check that streaming jobs match batch results despite out-of-order data, duplicates and failures."""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from fadeline.plans import sql, streams
from fadeline.sinks.stream_tables import UpsertTable
from fadeline.sources.tables import Tables
from fadeline.streaming import capacity, feed, repeats, samples, sessions, verdicts
from fadeline.streaming.job import StreamJob
from tests.awkward_tables import EdgeCaseTableGenerator
from tests.cell_files import make_csv_file, make_valid_csv_rows, make_pickle_file
from tests.support import (
    assert_same_rows,
    frame,
    run_sql,
    table,
    collect_sorted_tuples,
    write_tables,
)


def simulate_missing_commit(job: StreamJob, batch_id: int) -> None:
    """Delete a batch's commit log entry to simulate a crash between its write and its commit."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        Path(job.output, "checkpoint", "commits", name).unlink()


def run_with_failure_and_replay(
    job: StreamJob, df: DataFrame, twice: bool = True
) -> DataFrame:
    """Deliver half the rows by hash, simulate a crash, then deliver the rest (with duplicates if `twice`)."""
    bucket = pmod(xxhash64(*df.columns[:2]), lit(4))
    job.deliver(df.filter(bucket < 2))
    simulate_missing_commit(job, 0)
    job.deliver(df.filter(bucket >= (1 if twice else 2)))
    return job.table.read()


@pytest.mark.parametrize(
    "kind, name",
    [
        (feed.SampleIngestion, "stream_land_samples"),
        (capacity.CycleCapacity, "stream_cycle_capacity"),
        (feed.HourlySignals, "stream_hourly_signals"),
        (feed.ChannelState, "stream_channel_state"),
        (sessions.ActivitySessions, "stream_test_sessions"),
    ],
)
def test_feed_jobs_match_sql_after_replay(spark, awkward_dir, tmp_path, kind, name):
    result_df = run_with_failure_and_replay(
        kind(spark, str(tmp_path)), Tables(spark, awkward_dir).read("live_feed")
    )
    assert_same_rows(result_df, run_sql(sql.statement(name), awkward_dir))


@pytest.mark.parametrize(
    "kind, name",
    [
        (feed.SampleIngestion, "stream_land_samples"),
        (feed.HourlySignals, "stream_hourly_signals"),
    ],
)
def test_messages_are_not_duplicated_after_state_eviction(
    spark, awkward_dir, tmp_path, kind, name
):
    history_df = Tables(spark, awkward_dir).read("live_feed")
    job = kind(spark, str(tmp_path), reordering="1 minute")
    job.backfill(history_df, "received_at", deliveries=2)
    job.deliver(history_df)
    assert_same_rows(job.table.read(), run_sql(sql.statement(name), awkward_dir))


def test_capacity_fade_matches_sql_after_replay(spark, awkward_dir, tmp_path):
    job = samples.CapacityFade(spark, str(tmp_path))
    result_df = run_with_failure_and_replay(
        job, Tables(spark, awkward_dir).samples(), twice=False
    )
    assert_same_rows(
        result_df, run_sql(sql.statement("stream_capacity_fade"), awkward_dir)
    )


def test_interrupted_backfill_resumes_without_double_counting(
    spark, awkward_dir, tmp_path
):
    class FailsInSecondBatch(samples.CapacityFade):
        def commit(self, changes_df, batch_id):
            super().commit(changes_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped")

    history_df = Tables(spark, awkward_dir).samples()
    with pytest.raises(StreamingQueryException, match="stopped"):
        FailsInSecondBatch(spark, str(tmp_path)).backfill(
            history_df, "sample_idx", deliveries=3
        )
    for _ in range(2):
        result_df = samples.CapacityFade(spark, str(tmp_path)).backfill(
            history_df, "sample_idx", 1
        )
        assert_same_rows(
            result_df, run_sql(sql.statement("stream_capacity_fade"), awkward_dir)
        )


def test_control_verdicts_match_sql_when_cycles_span_many_blocks(spark, tmp_path):
    # Extend the edge-case data with a file that has interleaved cycles and mostly rest-stage rows.
    rng = Random(0)
    input_tables = EdgeCaseTableGenerator(seed=1).build()
    input_tables["control_log"] += [
        (500, n, n // 8 + rng.randrange(3), n, 3.7, 0, rng.choice((0, 0, 0, 5, -5)))
        for n in range(600)
    ]
    tables = Tables(spark, write_tables(tmp_path / "data", **input_tables))
    job = verdicts.ControlVerdicts(spark, str(tmp_path), tables.read("source_files"), 5)
    result_df = run_with_failure_and_replay(job, tables.read("control_log"))
    assert_same_rows(
        result_df, run_sql(sql.statement("stream_control_verdicts"), tables.folder)
    )


def test_late_line_reprocesses_only_its_block_without_state_store(spark, tmp_path):
    job = verdicts.ControlVerdicts(spark, str(tmp_path), table("source_files", []), 10)
    for sample_indices in ((0, 2), (10, 11), (1, 2)):
        job.deliver(
            table("control_log", [(1, n, n // 10, float(n)) for n in sample_indices])
        )
    reprocessed_df = job.touched_lines(2)
    assert collect_sorted_tuples(reprocessed_df.distinct(), "sample_idx") == [
        (0,),
        (1,),
        (2,),
    ]
    assert not any("lines/batch_id=1" in path for path in reprocessed_df.inputFiles())
    cycle_metrics = collect_sorted_tuples(
        job.table.read(), "cycle_number", "n_lines", "max_gap"
    )
    assert cycle_metrics == [(0, 3, 1.0), (1, 2, 1.0)]
    assert not Path(job.output, "checkpoint", "state").exists()


def messages(*offsets: int | None) -> DataFrame:
    """Build single-channel feed messages with event times given as seconds after midnight."""
    timestamps = [
        offset and datetime(2024, 1, 1) + timedelta(seconds=offset)
        for offset in offsets
    ]
    return table(
        "live_feed",
        [(1, offset or 0, timestamp) for offset, timestamp in zip(offsets, timestamps)],
    )


def test_rerun_ingests_new_cell_and_late_sample_with_lower_index(spark, tmp_path):
    schema = "cell_id long, sample_idx long, cycle_number int, charge_stage int, capacity double"
    job = samples.CapacityFade(spark, str(tmp_path))
    rows = [(1, 900, 1, 3, 1.0)]
    job.backfill(frame(schema, rows), "sample_idx", 1)
    extended_df = frame(schema, [*rows, (1, 5, 1, 3, 2.0), (2, 0, 1, 3, 3.0)])
    assert collect_sorted_tuples(job.backfill(extended_df, "sample_idx", 1)) == [
        (1, 1, 2, 900, 2.0),
        (2, 1, 1, 0, 3.0),
    ]


def test_rerun_ingests_new_message_with_same_received_at(spark, tmp_path):
    job = feed.SampleIngestion(spark, str(tmp_path))
    timestamp = datetime(2024, 1, 1)
    for count in (1, 2):
        history_df = table(
            "live_feed", [(1, n, timestamp, timestamp) for n in range(count)]
        )
        assert job.backfill(history_df, "received_at", 1).count() == count


def test_rerun_converts_new_inbox_files(spark, tmp_path):
    content = make_pickle_file(
        [(1, [("discharge", time, 3.0, -500.0, 1.0) for time in (0.0, 1.0)])]
    )
    (tmp_path / "inbox").mkdir()
    for file_numbers in (range(10), range(10, 20)):
        for file_number in file_numbers:
            (tmp_path / f"inbox/{file_number}.pkl").write_bytes(content)
        cycles_df = streams.stream_convert_inbox(
            spark, f"{tmp_path}/inbox", f"{tmp_path}/out", 1
        )
        assert (
            collect_sorted_tuples(cycles_df, "n_samples") == [(2,)] * file_numbers.stop
        )


def test_converts_logs_with_no_cycles_or_large_cycle_gaps(spark, tmp_path):
    def make_cycle_rows(cycle_number: int | None, capacity_mah: float) -> list[tuple]:
        return [
            (cycle_number, *line[1:]) for line in make_valid_csv_rows(1, capacity_mah)
        ]

    # The drift check must carry its reference capacity across blocks to reject the second cycle.
    sparse_log = (
        make_cycle_rows(1, 2000)
        + make_cycle_rows(20_000, 2400)
        + make_cycle_rows(20_001, 2005)
    )
    job = samples.InboxConversion(spark, str(tmp_path))
    path = "Dataset_3_NCM_NCA_battery/a.csv"
    for upload_id, logs in enumerate(
        [([], make_cycle_rows(None, 2000)), (sparse_log,)]
    ):
        rows = [
            (upload_id, path, datetime(2024, 1, 1), make_csv_file(lines))
            for lines in logs
        ]
        job.deliver(table("inbox_files", rows))
    converted_rows = collect_sorted_tuples(
        job.table.read(), "upload_id", "cycle_number"
    )
    assert converted_rows == [(1, 1)] * 4 + [(1, 20_001)] * 4


def test_late_message_merges_two_sessions(spark, tmp_path):
    job = sessions.ActivitySessions(spark, str(tmp_path))
    job.deliver(messages(1, 600, 1200, 5000))
    assert [row[-1] for row in collect_sorted_tuples(job.table.read())] == [2, 1, 1]
    job.deliver(messages(900))
    assert [row[-1] for row in collect_sorted_tuples(job.table.read())] == [4, 1]
    assert job.table.written_in(1).count() == 2


def test_sessions_prune_measurement_columns(spark, tmp_path):
    job = sessions.ActivitySessions(spark, str(tmp_path))
    messages_df = messages(1, 2)
    job.deliver(messages_df)
    landing_df = spark.read.parquet(f"{tmp_path}/landing").drop("batch_id")
    assert landing_df.columns == ["channel_id", "seq_no", "measured_at", "received_at"]
    stream_df = spark.readStream.schema(messages_df.schema).parquet(
        f"{tmp_path}/landing/batch_id=0"
    )
    assert job.changes(stream_df).columns == ["channel_id", "seq_no", "measured_at"]


@pytest.mark.parametrize("reordering", [None, "1 hour"])
def test_sessions_drop_duplicates_and_null_event_times(spark, tmp_path, reordering):
    job = sessions.ActivitySessions(spark, str(tmp_path), reordering)
    timestamp = datetime(2024, 1, 1)
    rows = [
        (1, 0, timestamp, timestamp),
        (1, 1, timestamp, timestamp),
        (1, 2, None, timestamp),
    ]
    job.deliver(table("live_feed", []))
    job.deliver(table("live_feed", rows * 2))
    job.deliver(table("live_feed", rows))
    assert collect_sorted_tuples(job.table.read()) == [(1, timestamp, timestamp, 2)]


def test_deduplication_stores_one_state_entry_per_block(spark, tmp_path):
    job = feed.SampleIngestion(spark, str(tmp_path))
    count = repeats.MESSAGES_PER_BLOCK + 1
    timestamp = datetime(9999, 3, 14, 2, 30, 0, 123456)
    job.deliver(
        table("live_feed", [(1, n, timestamp, timestamp) for n in range(count)] * 3)
    )
    ingested_rows = collect_sorted_tuples(job.table.read(), "seq_no", "measured_at")
    assert ingested_rows == [(n, timestamp) for n in range(count)]
    assert spark.read.format("statestore").load(f"{tmp_path}/checkpoint").count() == 2


def test_late_reading_corrects_cycle_totals_and_fills_sequence_gap(spark, tmp_path):
    job = capacity.CycleCapacity(spark, str(tmp_path))
    start = datetime(2024, 1, 1)
    hourly_readings = [
        (1, n, start + timedelta(hours=n), start, 0, None, None, load_ma)
        for n, load_ma in enumerate([-700, -1000, -500, 2000])
    ]
    for seq_numbers, expected_totals, n_runs in [
        ((0, 1, 3), (3, 1.0, 4.0), 2),
        ((1, 2), (4, 1.5, 2.0), 1),
    ]:
        job.deliver(table("live_feed", [hourly_readings[n] for n in seq_numbers]))
        [cycle] = job.ledger.read().collect()
        assert (cycle.n_samples, cycle.charge_ah, cycle.discharge_ah) == expected_totals
        assert len(cycle.runs) == n_runs


def test_message_with_null_event_time_is_quarantined_once(spark, tmp_path):
    job = feed.SampleIngestion(spark, str(tmp_path))
    job.deliver(messages(None, None, 5))
    assert collect_sorted_tuples(job.quarantine.read(), "seq_no") == [(0,)]
    assert collect_sorted_tuples(job.table.read(), "seq_no") == [(5,)]


def test_upserts_are_idempotent_across_snapshots(spark, tmp_path):
    target = UpsertTable(
        spark, str(tmp_path), {"k": "int", "v": "int"}, ["k"], snapshot_every=2
    )
    batches = [
        ([(1, 10), (2, 20)], [(1, 10), (2, 20)]),
        ([(2, 21), (3, 30)], [(1, 10), (2, 21), (3, 30)]),
        ([(1, None, True)], [(2, 21), (3, 30)]),
        ([], [(2, 21), (3, 30)]),
        ([(2, None, True), (3, None, True)], []),
    ]
    for batch_id, (changes, expected) in enumerate(batches):
        for _ in range(2):
            target.write_batch(
                frame("k int, v int, deleted boolean", changes), batch_id
            )
        assert collect_sorted_tuples(target.read()) == expected
    assert all("batch_id=4" in path for path in target.read().inputFiles())
    assert collect_sorted_tuples(target.read(before=2)) == batches[1][1]
