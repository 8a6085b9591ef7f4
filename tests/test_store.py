"""Tests for the table store: atomic commits, upserts and the shared directory."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.support import settings, to_sorted_tuples
from wardlens import Store
from wardlens.scratch import CHECKPOINT_DIR_KEY, get_shared_dir, stage_to_parquet
from wardlens.sources import keyed_table
from wardlens.sources.keyed_table import KeyedTable

PRICES = KeyedTable("prices", ("k",), ("version",))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "a store")


def upsert(store, rows):
    with store.commit() as commit:
        batch_df = store.spark.createDataFrame(rows, "k int, version int, v string")
        return PRICES.upsert(commit, batch_df)


def test_replace_overwrites_table_and_preserves_earlier_snapshots(spark, store):
    original_df = store.replace("t", spark.range(1))
    for size in range(2, 8):
        store.replace("t", spark.range(size))
        assert (store.snapshot().version, store.read("t").count()) == (size, size)
    assert original_df.count() == 1


def test_failed_commit_publishes_no_writes(spark, store):
    store.replace("t", spark.range(1))
    with pytest.raises(PySparkException), store.commit() as commit:
        commit.replace("other", spark.range(5))
        commit.replace(
            "t", spark.range(100).selectExpr("if(id < 99, id, raise_error('lost')) id")
        )
    assert store.snapshot().tables() == ["t"] and to_sorted_tuples(store.read("t")) == [
        (0,)
    ]


def test_concurrent_write_conflict_fails_later_commit(spark, store):
    with pytest.raises(FileExistsError), store.commit() as stale_commit:
        stale_commit.replace("t", spark.range(1))
        store.replace("t", spark.range(2))
    assert store.read("t").count() == 2


def test_unknown_table_raises_and_newly_created_table_is_empty(spark, store):
    with pytest.raises(LookupError, match="'t'"):
        store.read("t")
    store.create_if_absent("t", spark.range(0).schema)
    assert store.read("t").isEmpty()


def test_partition_overwrite_preserves_other_partitions(spark, store):
    january = date(2025, 1, 1)
    february = date(2025, 2, 1)
    for rows in ([(january, 1), (february, 2), (None, 0)], [(february, 3)], []):
        with store.commit() as commit:
            monthly_df = spark.createDataFrame(rows, "month date, n int")
            commit.replace_partitions("t", monthly_df, "month")
    assert to_sorted_tuples(store.read("t")) == [(january, 1), (february, 3), (None, 0)]
    assert sorted(path[2:9] for path in store.snapshot().folders("t")) == [
        "v000001",
        "v000001",
        "v000002",
    ]


def test_upsert_returns_applied_and_replaced_rows(store):
    upsert(store, [(None, None, "base"), (2, 5, "new")])
    changelog_df = upsert(
        store, [(None, 1, None), (2, 4, "stale"), (3, 1, "x"), (3, 2, "y")]
    )
    assert to_sorted_tuples(changelog_df) == [
        (3, 2, "y", 1),
        (None, 1, None, 1),
        (None, None, "base", -1),
    ]
    assert upsert(store, [(3, 2, "y")]).isEmpty()
    assert to_sorted_tuples(store.read("prices")) == [
        (2, 5, "new"),
        (3, 2, "y"),
        (None, 1, None),
    ]


def test_small_upserts_are_compacted_without_rewriting_base(store, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_FOLDERS", 2)
    upsert(store, [(k, 0, str(k * 7919)) for k in range(20_000)])
    (base_dir,) = store.snapshot().folders("prices")
    for version in range(1, 6):
        upsert(store, [(0, version, "hot"), (version, version, "once")])
        table_dirs = store.snapshot().folders("prices")
        assert table_dirs[0] == base_dir and len(table_dirs) <= 3
    merged_rows = to_sorted_tuples(store.read("prices"))
    assert len(merged_rows) == 20_000 and merged_rows[:2] == [
        (0, 5, "hot"),
        (1, 1, "once"),
    ]
    with store.commit() as commit:
        PRICES.compact(commit)
    (compacted_dir,) = store.snapshot().folders("prices")
    assert (
        to_sorted_tuples(store.spark.read.parquet(f"{store.folder}/{compacted_dir}"))
        == merged_rows
    )


def test_staging_uses_configured_checkpoint_dir(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(spark, allow_core_confs), settings(
        spark, {CHECKPOINT_DIR_KEY: str(tmp_path)}
    ):
        paths = stage_to_parquet(spark.range(3)).inputFiles()
    assert paths and all(str(tmp_path) in path for path in paths)


def test_results_and_staging_use_separate_dirs(spark):
    stored_df = Store.scratch(spark, "result").replace("t", spark.range(1))
    assert "/wardlens/results/" in stored_df.inputFiles()[0]
    assert "/wardlens/staging/" in stage_to_parquet(stored_df).inputFiles()[0]


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_dir(master):
    fake_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(SimpleNamespace(sparkContext=fake_context, conf={}))
