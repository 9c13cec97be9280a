"""Keeping stored result tables current from micro-batches.

A stored table lives in a :class:`~possum.plans.raw_store.RawStore`: every
change writes a whole new version and then commits it, so readers never see a
half-written table and a batch that is replayed after a failure rewrites the
same rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.plans.raw_store import RawStore


def replace_keys(store: RawStore, name: str, rows: DataFrame, key: list[str]) -> None:
    """Make ``rows`` the stored rows for their keys; other keys keep their rows.

    Keys compare NULL-safe. The new version is the old one minus the keys in
    ``rows``, plus ``rows``.
    """
    if not store.exists(name):
        store.replace(name, rows)
        return
    current = store.read_files(name)
    keys = rows.select(*key).distinct()
    cond = reduce(lambda a, b: a & b, [current[k].eqNullSafe(keys[k]) for k in key])
    kept = current.join(keys, cond, "left_anti")
    store.replace(name, kept.unionByName(rows.select(*current.columns)))


def batch_folder(store: RawStore, name: str, batch_id: int) -> str:
    """Folder of one micro-batch's rows; a replayed batch overwrites its own folder."""
    return f"{store.root}/{name}/batch={batch_id}"


def write_batch(store: RawStore, name: str, batch_id: int, rows: DataFrame) -> None:
    rows.write.mode("overwrite").parquet(batch_folder(store, name, batch_id))


def read_batches(store: RawStore, name: str, schema, batch_id: int | None = None) -> DataFrame:
    """Rows of every batch folder under ``name`` (or of one batch); empty if none."""
    from possum.plans import fs

    spark = store.spark
    path = f"{store.root}/{name}" if batch_id is None else batch_folder(store, name, batch_id)
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(path)
    return df.drop("batch") if "batch" in df.columns else df
