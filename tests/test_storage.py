"""Tests for table versioning, scratch tables, and interrupted or repeated writes."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from reviewloom import Store
from reviewloom.operators import titles
from reviewloom.sources import scratch
from reviewloom.streaming import reviews
from tests.comparing import collect_sorted_rows
from tests.samples import make_df


def make_key_value_df(spark, **values: int):
    return make_df(spark, list(values.items()), "key string, value int")


def list_input_files(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_multi_table_commit_is_atomic(spark, store):
    store.publish("first", make_key_value_df(spark, a=1))
    with pytest.raises(KeyboardInterrupt), store.next_version() as txn:
        txn.replace("first", make_key_value_df(spark, a=2))
        txn.replace("second", make_key_value_df(spark, b=2))
        raise KeyboardInterrupt
    reopened = Store(spark, store.location)
    assert (
        collect_sorted_rows(reopened.read("first")) == [("a", 1)]
        and "second" not in reopened
    )


def test_earlier_versions_stay_readable(spark, store):
    for value in (1, 2):
        with store.next_version() as txn:
            txn.append("table", make_key_value_df(spark, a=value))
    assert collect_sorted_rows(
        Store(spark, store.location, version=1).read("table")
    ) == [("a", 1)]
    assert collect_sorted_rows(Store(spark, store.location).read("table")) == [
        ("a", 1),
        ("a", 2),
    ]


def test_upsert_keeps_latest_value_before_and_after_compaction(
    spark, store, monkeypatch
):
    monkeypatch.setattr("reviewloom.sources.store.MAX_PENDING_UPSERTS", 2)
    expected = {}
    for updates in ({"a": 1, "b": 1}, {"b": 2, "c": 2}, {"b": 3}, {"a": 4}, {"c": 5}):
        expected |= updates
        with store.next_version() as txn:
            txn.upsert("table", make_key_value_df(spark, **updates), ["key"])
        assert collect_sorted_rows(store.read("table")) == sorted(expected.items())


def test_concurrent_writer_fails_on_version_conflict(spark, store):
    concurrent_store = Store(spark, store.location)
    store.publish("table", make_key_value_df(spark, a=1))
    with pytest.raises(FileExistsError):
        concurrent_store.publish("table", make_key_value_df(spark, a=2))
    assert collect_sorted_rows(Store(spark, store.location).read("table")) == [("a", 1)]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_files = list_input_files(scratch.materialize(spark.range(3), "kept"))
    with scratch.scratch_scope(spark):
        scoped_files = list_input_files(scratch.materialize(spark.range(3), "passing"))
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_SETTING)
    assert all(
        file.is_relative_to(checkpoint_dir) for file in unscoped_files + scoped_files
    )
    assert all(file.exists() for file in unscoped_files) and not any(
        file.exists() for file in scoped_files
    )


def test_loop_state_deletes_previous_iteration_files(spark):
    state = scratch.LoopState("numbers")
    first_df = state.advance(spark.range(2))
    first_files = list_input_files(first_df)
    assert collect_sorted_rows(state.advance(first_df.selectExpr("id + 1 AS id"))) == [
        (1,),
        (2,),
    ]
    assert not any(file.exists() for file in first_files)


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_root(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )


def test_appends_are_compacted_without_rewriting_initial_load(
    spark, store, monkeypatch
):
    monkeypatch.setattr("reviewloom.sources.store.MERGED_APPENDS", 2)
    version_dirs = []
    for i in range(6):
        with store.next_version() as txn:
            assert collect_sorted_rows(
                txn.append("numbers", spark.range(i, i + 1))
            ) == [(i,)]
        version_dirs.append(store.tables["numbers"]["folders"])
    assert (
        list(map(len, version_dirs)) == [1, 2, 2, 3, 2, 3]
        and version_dirs[-1][0] == version_dirs[0][0]
    )
    assert collect_sorted_rows(store.read("numbers")) == [(i,) for i in range(6)]
    assert Store(spark, store.location, version=4).read("numbers").count() == 4
