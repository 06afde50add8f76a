"""Tests for streaming jobs with arbitrary batch boundaries, out-of-order input, restarts and micro-batch replays."""

from contextlib import suppress
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from faultlake.plans import streams
from faultlake.plans.common import (
    read_gold_metrics,
    create_lakehouse,
    read_new_records,
    read_dimensions,
    read_stored_runs,
)
from faultlake.sources.dataset import read_table
from faultlake.streaming import bursts, ingest, monitors, open_failures, retests
from faultlake.streaming.runner import (
    run_available_now,
    foreach_batch,
    read_landing_stream,
    split_in_order,
)
from faultlake.tables.catalog import Namespace, Table
from tests.builders import (
    NOON,
    data_files,
    failure,
    record,
    records,
    run,
    runs,
    make_uuid,
    values,
)
from tests.comparison import assert_matches_sql
from tests.instruments import inject_partition_swap_failures


@pytest.fixture
def deliver(spark, tmp_path):
    """Append a batch to the landing directory, then run a job from its checkpoint until all input is processed."""

    def run_batch(job, batch_df):
        landing_dir = str(tmp_path / "landing")
        batch_df.write.mode("append").parquet(landing_dir)
        run_available_now(
            job(read_landing_stream(spark, landing_dir, batch_df.schema)),
            str(tmp_path / "checkpoint"),
        )

    return run_batch


@pytest.fixture
def deliver_with_crashes(deliver, monkeypatch):
    """Run `deliver` for each batch. On the last batch, crash and restart after the first write to each table."""

    def run_batches(job, batches):
        *initial_batches, last_batch_df = batches
        for batch_df in initial_batches:
            deliver(job, batch_df)

        original_write, crashed_tables = Table._write, []

        def write_then_crash(table, *args, **kwargs):
            result = original_write(table, *args, **kwargs)
            if table.name not in crashed_tables:
                crashed_tables.append(table.name)
                raise RuntimeError("the process is killed")
            return result

        monkeypatch.setattr(Table, "_write", write_then_crash)
        for attempt in range(10):
            try:
                deliver(job, last_batch_df.limit(0) if attempt else last_batch_df)
                break
            except StreamingQueryException as error:
                assert "the process is killed" in str(error)
        assert attempt == len(crashed_tables) > 0

    return run_batches


def make_out_of_order_batches(spark, data_dir):
    return [
        read_stored_runs(spark, data_dir).filter(
            F.pmod(F.hash("test_id"), F.lit(3)) == i
        )
        for i in range(3)
    ]


parametrize_overwrite_jobs = pytest.mark.parametrize(
    "job, output, statement",
    [
        (monitors.publish_daily_uptime, monitors.LIVE_UPTIME, streams.LIVE_UPTIME_SQL),
        (
            bursts.track_failure_bursts,
            bursts.FAILURE_BURSTS,
            streams.FAILURE_BURSTS_SQL,
        ),
        (
            retests.track_missed_retests,
            retests.MISSED_RETESTS,
            streams.MISSED_RETESTS_SQL,
        ),
    ],
    ids=["uptime", "bursts", "missed retests"],
)


@parametrize_overwrite_jobs
def test_overwrite_jobs_handle_out_of_order_input_and_crashes(
    spark, awkward_dir, store, deliver_with_crashes, job, output, statement
):
    deliver_with_crashes(
        lambda stream: job(stream, store), make_out_of_order_batches(spark, awkward_dir)
    )
    assert_matches_sql(store.table(output).read(), statement, awkward_dir)


def test_open_failures_handle_out_of_order_input_crashes_and_compaction(
    spark, awkward_dir, store, deliver_with_crashes
):
    batches = make_out_of_order_batches(spark, awkward_dir)
    deliver_with_crashes(
        lambda stream: open_failures.track_open_failures(
            stream, store, compact_every=2
        ),
        batches,
    )
    assert_matches_sql(
        open_failures.open_failures(store), streams.OPEN_FAILURES_SQL, awkward_dir
    )


@parametrize_overwrite_jobs
def test_partition_swap_crash_preserves_state(
    spark, awkward_dir, store, deliver, monkeypatch, job, output, statement
):
    first, second, third = make_out_of_order_batches(spark, awkward_dir)
    deliver(lambda stream: job(stream, store), first.union(second))
    injected_failures = inject_partition_swap_failures(monkeypatch)
    for attempt in range(5):
        with suppress(StreamingQueryException):
            deliver(
                lambda stream: job(stream, Namespace(spark, store.location)),
                third.limit(0) if attempt else third,
            )
            break
    assert attempt == len(injected_failures) > 0
    assert_matches_sql(store.table(output).read(), statement, awkward_dir)


@pytest.mark.parametrize(
    "job, most",
    [(open_failures.track_open_failures, 2), (bursts.track_failure_bursts, 42)],
)
def test_late_failure_does_not_rewrite_full_history(
    spark, store, deliver, tmp_path, job, most
):
    history = [
        failure(100 * day + app, NOON + timedelta(day), app_id=app)
        for day in range(25)
        for app in range(20)
    ]
    deliver(lambda stream: job(stream, store), runs(spark, *history))
    files_before = data_files(tmp_path / "store")
    deliver(
        lambda stream: job(stream, store),
        runs(spark, failure(9999, NOON + timedelta(days=2, hours=3))),
    )
    assert (
        0
        < sum(
            pq.read_metadata(file).num_rows
            for file in data_files(tmp_path / "store") - files_before
        )
        <= most
    )


def test_failure_rates_handle_out_of_order_input_and_crashes(
    spark, awkward_dir, store, deliver_with_crashes
):
    scenarios_df = read_table(spark, awkward_dir, "scenarios")
    batches = make_out_of_order_batches(spark, awkward_dir)
    deliver_with_crashes(
        lambda stream: monitors.publish_failure_rates(stream, store, scenarios_df),
        batches,
    )
    assert_matches_sql(
        store.table(monitors.FAILURE_RATES).read(),
        streams.FAILURE_RATES_SQL,
        awkward_dir,
    )


def test_alerts_are_raised_exactly_once_despite_crashes(
    spark, awkward_dir, store, deliver_with_crashes
):
    dimensions = read_dimensions(spark, awkward_dir)
    batches = make_out_of_order_batches(spark, awkward_dir)
    deliver_with_crashes(
        lambda stream: monitors.raise_rto_alerts(stream, store, *dimensions), batches
    )
    assert_matches_sql(
        store.table(monitors.RTO_ALERTS).read(), streams.RTO_ALERTS_SQL, awkward_dir
    )


def test_incremental_load_recovers_from_crash_after_each_layer(
    spark, awkward_dir, deliver_with_crashes
):
    lakehouse = create_lakehouse(spark, awkward_dir)
    batches = split_in_order(
        read_new_records(spark, awkward_dir), F.col("arrival_seq"), 2
    )
    deliver_with_crashes(
        lambda stream: ingest.load_incrementally(stream, lakehouse), batches
    )
    assert_matches_sql(
        read_gold_metrics(lakehouse), streams.INCREMENTAL_GOLD_SQL, awkward_dir
    )
    quarantined = values(lakehouse.quarantine.read(), "arrival_seq")
    assert len(quarantined) == len(set(quarantined)) > 0


def test_redelivered_lines_are_routed_exactly_once(
    spark, awkward_dir, store, deliver_with_crashes
):
    df = read_table(spark, awkward_dir, "run_lines")
    deliver_with_crashes(
        lambda stream: ingest.validate_lines(stream, store),
        [df.filter("line_id < 150"), df],
    )
    assert_matches_sql(
        ingest.count_line_outcomes(store), streams.LINE_OUTCOMES_SQL, awkward_dir
    )
    quarantined_df = store.table(ingest.QUARANTINED_LINES).read()
    assert ("restarting", "corrupt") in values(quarantined_df, "line_text", "outcome")
    assert (
        store.table(ingest.VALID_LINES)
        .read()
        .filter("start_time IS NULL OR app_id IS NULL")
        .isEmpty()
    )


def test_max_bytes_per_batch_splits_backlog_into_micro_batches(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    batch_sizes = []
    spark.range(6, numPartitions=3).write.parquet(landing_dir)
    stream = read_landing_stream(spark, landing_dir, "id bigint", max_bytes_per_batch=1)
    run_available_now(
        foreach_batch(stream, lambda df: batch_sizes.append(df.count())),
        str(tmp_path / "checkpoint"),
    )
    assert batch_sizes == [2, 2, 2]


def test_deduplication_keeps_first_valid_arrival_across_batches(
    spark, store, deliver_with_crashes
):
    initial_df = records(
        spark,
        record(3, test_id=make_uuid(1)),
        record(2, test_id=make_uuid(1)),
        record(1, status="?"),
    )
    late_df = records(
        spark,
        record(4, test_id=make_uuid(1).upper(), received_at=datetime(2031, 1, 1)),
        record(5),
    )
    deliver_with_crashes(
        lambda stream: ingest.forward_first_arrivals(stream, store),
        [initial_df, late_df],
    )
    assert values(store.table(ingest.FIRST_ARRIVALS).read(), "arrival_seq") == [2, 5]


@pytest.mark.parametrize(
    "job, output",
    [
        (bursts.track_failure_bursts, bursts.FAILURE_BURSTS),
        (retests.track_missed_retests, retests.MISSED_RETESTS),
    ],
)
def test_stream_handles_minimum_timestamp(spark, store, deliver, job, output):
    deliver(lambda stream: job(stream, store), runs(spark, failure(1, datetime.min)))
    assert store.table(output).read().count() == 1


def test_late_failure_merges_bursts_across_midnight(spark, store, deliver):
    def ingest_and_get_bursts(*rows):
        deliver(
            lambda stream: bursts.track_failure_bursts(stream, store),
            runs(spark, *rows),
        )
        return values(
            store.table(bursts.FAILURE_BURSTS).read(), "failed_runs", "scenario_count"
        )

    on_time = [
        failure(1, "2025-03-01 23:00:00"),
        failure(2, "2025-03-01 23:30:00"),
        failure(3, "2025-03-02 00:30:00"),
    ]
    assert ingest_and_get_bursts(*on_time, run(4, "2025-03-02 00:00:00")) == [
        (1, 1),
        (2, 1),
    ]
    assert ingest_and_get_bursts(failure(5, "2025-03-02 00:00:00", scenario_id=2)) == [
        (4, 2)
    ]
    assert ingest_and_get_bursts(failure(6, "2025-03-02 01:00:00.000001")) == [
        (1, 1),
        (4, 2),
    ]


def test_new_failure_extends_multi_day_burst(spark, store, deliver):
    burst_rows = [
        failure(step, NOON + step * timedelta(minutes=30)) for step in range(200)
    ]
    for batch in (
        [failure(999, NOON - timedelta(hours=1)), *burst_rows[:-1]],
        burst_rows[-1:],
    ):
        deliver(
            lambda stream: bursts.track_failure_bursts(stream, store),
            runs(spark, *batch),
        )
    assert values(store.table(bursts.FAILURE_BURSTS).read(), "failed_runs") == [1, 200]


def test_late_pass_clears_only_earlier_failures(spark, store, deliver):
    def ingest_and_get_open_failures(*rows):
        deliver(
            lambda stream: open_failures.track_open_failures(stream, store),
            runs(spark, *rows),
        )
        return values(
            open_failures.open_failures(store),
            "open_failures",
            "last_test_id",
            "last_error",
        )

    assert ingest_and_get_open_failures(
        failure(1, error_message="old"), failure(3)
    ) == [(2, make_uuid(3), None)]
    assert ingest_and_get_open_failures(run(2)) == [(1, make_uuid(3), None)]
    assert ingest_and_get_open_failures(run(5)) == []
    assert ingest_and_get_open_failures(failure(4)) == []


def test_late_arriving_retest_clears_missed_retest_flag(spark, store, deliver):
    def ingest_and_get_flagged_ids(*rows):
        deliver(
            lambda stream: retests.track_missed_retests(stream, store),
            runs(spark, *rows),
        )
        return values(store.table(retests.MISSED_RETESTS).read(), "test_id")

    failed_at = NOON.replace(hour=23)
    retest_window = timedelta(hours=2)
    past_deadline = failed_at + retest_window + timedelta(microseconds=1)
    assert ingest_and_get_flagged_ids(
        failure(1, failed_at), run(2, failed_at), run(3, past_deadline)
    ) == [make_uuid(1)]
    assert ingest_and_get_flagged_ids(run(4, failed_at + retest_window)) == []
