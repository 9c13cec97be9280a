"""Commits of the raw store: interrupted ones, two writers, replayed batches; streams over folders."""

from __future__ import annotations

import pytest

from possum.plans import fs
from possum.plans.raw_store import ConflictError, RawStore
from possum.plans.workspace import new_run_folder
from possum.streaming.bills import load_available
from possum.streaming.sources import table_stream


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_an_interrupted_commit_is_rolled_back(spark):
    store = RawStore(spark, new_run_folder(spark, "test-commit"))
    store.replace("t", spark.range(2))
    store.write_version("t", spark.range(5))
    # As left by a run that stopped while it wrote its commit.
    system, path = fs._fs_path(spark, f"{store.table_dir('t')}/_commits/000002")
    system.create(path, False).close()
    assert store.read_files("t").count() == 2
    store.replace("t", spark.range(3))
    assert store.read_files("t").count() == 3


def test_the_second_of_two_writers_fails(spark):
    root = new_run_folder(spark, "test-writers")
    first, second = RawStore(spark, root), RawStore(spark, root)
    first.replace("t", spark.range(1))
    for store in (first, second):
        store.read_files("t")
    first.replace("t", spark.range(7))
    with pytest.raises(ConflictError):
        second.replace("t", spark.range(9))
    assert second.read_files("t").count() == 7


def test_stream_over_a_folder_of_parts_and_a_replayed_batch(spark):
    base = new_run_folder(spark, "test-parts")
    source = f"{base}/bill_lines.parquet"
    schema = "id long, v string"
    # The new id 1 comes twice.
    spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], schema).repartition(2).write.parquet(source)
    store = RawStore(spark, f"{base}/store")
    load_available(table_stream(spark, base, "bill_lines"), store, "t", f"{base}/position")
    loaded = rows(store.read_files("t"))
    assert [r[:2] for r in loaded] == [(1, "a"), (1, "b"), (2, "c")]
    # Another job writes, and without its last commit the stream takes the same batch for new.
    store.replace("t", store.read_files("t"))
    fs.delete_own(spark, f"{base}/position/commits")
    load_available(table_stream(spark, base, "bill_lines"), store, "t", f"{base}/position")
    assert rows(store.read_files("t")) == loaded
    spark.createDataFrame([(2, "d"), (3, "e")], schema).write.mode("append").parquet(source)
    load_available(table_stream(spark, base, "bill_lines"), store, "t", f"{base}/position")
    assert [r[:2] for r in rows(store.read_files("t"))] == [(1, "a"), (1, "b"), (2, "d"), (3, "e")]
