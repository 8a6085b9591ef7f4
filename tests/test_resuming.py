"""Streams and feed jobs produce the same tables regardless of batching, failures and restarts."""

import re

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    create_df,
    make_message,
    get_executed_plan,
    record,
    to_sorted_tuples,
    write_table,
)
from wardlens import Store
from wardlens.plans import corrections, corrections_sql
from wardlens.sources import dataset
from wardlens.sources.feed import (
    apply_new_files,
    split_by_arrival_time,
    read_feed_stream,
)
from wardlens.sources.store import Commit
from wardlens.streaming import monitors, monitors_sql, records, records_sql

STREAMS = {
    "ingest": (records.start_clean_ingest, None, records_sql.STREAM_CLEAN_INGEST),
    "current": (
        records.start_current_admissions,
        None,
        records_sql.STREAM_CURRENT_ADMISSIONS,
    ),
    "alerts": (
        records.start_stay_alerts,
        dataset.admissions,
        records_sql.STREAM_STAY_ALERTS,
    ),
    "scorecard": (
        monitors.start_scorecard,
        None,
        monitors_sql.STREAM_CONDITION_SCORECARD,
    ),
    "trend": (monitors.start_daily_trend, None, monitors_sql.STREAM_DAILY_TREND),
    "windows": (
        monitors.start_readmission_windows,
        None,
        monitors_sql.STREAM_READMISSION_WINDOWS,
    ),
    "quality": (monitors.start_feed_quality, None, monitors_sql.STREAM_FEED_QUALITY),
    "filters": (
        monitors.start_filter_counts,
        dataset.saved_filters,
        monitors_sql.STREAM_FILTER_COUNTS,
    ),
}

FEED_JOBS = {
    "admissions": (
        corrections.start_admissions,
        corrections.upsert_messages,
        lambda store: store.read("admissions"),
        corrections_sql.UPSERT_CORRECTIONS,
    ),
    "monthly": (
        corrections.start_monthly_outcomes,
        corrections.refresh_months,
        corrections.read_monthly_outcomes,
        corrections_sql.REFRESH_MONTHLY_OUTCOMES,
    ),
}


def delete_last_checkpoint_commit(store_dir):
    """Delete the second batch's commit log entry to simulate a crash just before Spark wrote it."""
    (commit_file,) = store_dir.glob("_checkpoints/*/commits/1")
    commit_file.unlink()
    commit_file.with_name(".1.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_crash_between_write_and_checkpoint_commit(
    spark, odd_dir, tmp_path, name
):
    start_stream, read_static_input, reference_sql = STREAMS[name]
    input_dir = tmp_path / "inbox"
    store_dir = tmp_path / "store"
    input_dir.mkdir()
    messages = pq.read_table(f"{odd_dir}/admission_feed.parquet")

    def run_stream(*parts):
        for part in parts:
            pq.write_table(
                messages.take(list(range(part, len(messages), 4))),
                input_dir / f"{part}",
            )
        static_dfs = [read_static_input(spark, odd_dir)] if read_static_input else []
        return start_stream(
            read_feed_stream(spark, input_dir, max_files=1),
            *static_dfs,
            Store(spark, store_dir),
        ).drained()

    initial_df = run_stream()
    assert (initial_df.where("n > 0") if name == "filters" else initial_df).isEmpty()
    run_stream(0, 1)
    delete_last_checkpoint_commit(store_dir)
    assert_matches_sql(run_stream(2, 3), reference_sql, odd_dir)


def test_stream_with_trigger_interval_keeps_running_and_restores_session_config(
    spark, tmp_path
):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    original_provider = spark.conf.get(provider_key)
    write_table(tmp_path / "inbox/a", [make_message(1)], "admission_feed")
    feed_df = read_feed_stream(spark, tmp_path / "inbox")
    store = Store(spark, tmp_path / "store")
    stream = records.start_current_admissions(feed_df, store, every="100 milliseconds")
    try:
        stream.query.processAllAvailable()
        write_table(
            tmp_path / "b",
            [make_message(2, hour=-1, age=1), make_message(1)],
            "admission_feed",
        )
        (tmp_path / "b").rename(tmp_path / "inbox/b")
        stream.query.processAllAvailable()
        assert to_sorted_tuples(
            stream.read().select("message_id", "age", "n_messages")
        ) == [(1, 40, 2)]
        assert "rocksdb" in str(
            stream.query.lastProgress.stateOperators[0].customMetrics
        )
    finally:
        stream.query.stop()
    assert spark.conf.get(provider_key) == original_provider


@pytest.mark.parametrize("name", FEED_JOBS)
def test_feed_job_handles_failed_replayed_and_out_of_order_batches(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    initialize, apply_batch, read_result, reference_sql = FEED_JOBS[name]
    store = Store(spark, tmp_path)
    raw_df = dataset.admissions(spark, odd_dir)
    batches = list(split_by_arrival_time(dataset.feed(spark, odd_dir), 4))

    def fail_publish(*_):
        raise OSError("stopped")

    initialize(raw_df, store)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Commit, "publish", fail_publish)
        apply_batch(batches[0][1], store, batches[0][0])
    for batch_id, batch_df in reversed(batches):
        apply_batch(batch_df, store, batch_id)
    apply_batch(batches[1][1], store)

    version = store.snapshot().version
    initialize(raw_df, store)
    apply_batch(batches[2][1], store, batches[2][0])
    assert store.snapshot().version == version
    assert_matches_sql(read_result(store), reference_sql, odd_dir)


def test_rewrites_only_changed_month_partitions(spark, tmp_path):
    store = Store(spark, tmp_path)
    months = [{"date_of_admission": f"0{month}/05/2022"} for month in (1, 2, 3, 4)]
    corrections.start_monthly_outcomes(
        create_df(spark, [record(**m) for m in months[:3]]), store
    )
    original_dirs = set(store.snapshot().folders("monthly_outcomes"))
    messages = [
        make_message(1, survived="No", **months[1]),
        make_message(2, **months[3]),
    ]
    corrections.refresh_months(create_df(spark, messages, "admission_feed"), store)
    rewritten_dirs = set(store.snapshot().folders("monthly_outcomes")) - original_dirs
    assert sorted(path[-10:] for path in rewritten_dirs) == ["2022-02-01", "2022-04-01"]
    totals_df = corrections.read_monthly_outcomes(store).select(
        "admission_month", "n", "n_died"
    )
    assert [row[1:] for row in to_sorted_tuples(totals_df)] == [
        (1, 0),
        (1, 1),
        (1, 0),
        (1, 0),
    ]


def test_batches_contain_each_message_once_and_get_new_ids_when_feed_grows(spark):
    def get_batch_sizes(*hours):
        feed_df = create_df(
            spark,
            [make_message(i, hour) for i, hour in enumerate(hours)],
            "admission_feed",
        )
        return {
            batch_id: batch_df.count()
            for batch_id, batch_df in split_by_arrival_time(feed_df, 3)
        }

    assert get_batch_sizes() == {} and list(get_batch_sizes(5).values()) == [0, 0, 1]
    assert list(get_batch_sizes(0, 1, 2, 3).values()) == [1, 1, 2]
    assert not set(get_batch_sizes(0, 1, 2, 3)) & set(get_batch_sizes(0, 1, 2, 3, 1))


def test_rerun_reads_only_new_feed_files(spark, tmp_path):
    store = Store(spark, tmp_path / "store")
    input_dir = tmp_path / "inbox"
    files_per_batch = []

    def apply_batch(batch_df, *args):
        files_per_batch.append(
            sorted(path.rsplit("/", 1)[1] for path in batch_df.inputFiles())
        )
        corrections.upsert_messages(batch_df, *args)

    for new_files in ("abc", "", "d"):
        for name in new_files:
            write_table(
                input_dir / name, [make_message(ord(name), name=name)], "admission_feed"
            )
        apply_new_files(input_dir, store, apply_batch, max_files=2)
    assert files_per_batch == [["a", "b"], ["c"], ["d"]]
    assert to_sorted_tuples(store.read("admissions").select("name")) == [
        (name,) for name in "abcd"
    ]


def test_upsert_scans_only_months_in_batch(spark, odd_dir, tmp_path):
    store = Store(spark, tmp_path)
    corrections.start_monthly_outcomes(dataset.admissions(spark, odd_dir), store)
    batch_df = corrections.contributions(
        create_df(spark, [make_message(1)], "admission_feed")
    )
    with store.commit() as commit:
        plan = get_executed_plan(corrections.CONTRIBUTIONS.upsert(commit, batch_df))
    assert re.search(r"PushedFilters: \[[^]]*\(admission_month,2022-01-01\)", plan)
    assert re.search("BroadcastHashJoin.*LeftSemi", plan)
