"""Every version of a table's rows, with the time in which each held."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.config import LOAD_STAMP
from possum.operators.load import DuplicateMatchError, stamp_literal
from possum.plans.raw_store import RawStore
from possum.plans.workspace import checkpointed


def first_versions(raw: DataFrame) -> DataFrame:
    """A history that starts from a raw table: one open version per row, valid from its load stamp."""
    rows = raw.dropDuplicates().withColumnRenamed(LOAD_STAMP, "valid_from")
    return rows.withColumn("valid_to", F.lit(None).cast("timestamp"))


def update_history(store: RawStore, name: str, source: DataFrame, run_ts: dt.datetime, key: tuple[str, ...] = ("id",)) -> bool:
    """Close the open versions in ``name`` that ``source`` no longer holds and open new ones; tells whether any changed.

    Open versions and source rows meet once, by key (NULL equals NULL). Rows are
    compared in all columns. Closed versions are carried over as they are.
    Copies of a source row count once; two different rows of one key are an error.
    """
    history = store.read_files(name)
    columns = [c for c in history.columns if c not in ("valid_from", "valid_to")]
    given = source.select(*columns).dropDuplicates()
    if repeated := given.groupBy(*key).count().where("count > 1").limit(5).collect():
        raise DuplicateMatchError(f"the source has several different rows of one key, e.g. {[tuple(r) for r in repeated]}")
    now, never = stamp_literal(run_ts), F.lit(None).cast("timestamp")
    old = history.where("valid_to IS NULL").select(*[F.col(k).alias(f"_{k}") for k in key], F.struct(*columns).alias("old"), "valid_from")
    new = given.select(*key, F.struct(*columns).alias("new"))
    match = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key])
    both = old.join(new, match, "full_outer")

    def version(row: str, start, end):
        return F.struct(F.col(row).alias("row"), start.alias("valid_from"), end.alias("valid_to"))

    closed, opened = version("old", F.col("valid_from"), now), version("new", now, never)
    versions = (F.when(F.col("old").eqNullSafe(F.col("new")), F.array(version("old", F.col("valid_from"), never)))
                .when(F.col("new").isNull(), F.array(closed)).when(F.col("old").isNull(), F.array(opened))
                .otherwise(F.array(closed, opened)))
    current = checkpointed(both.select(F.explode(versions).alias("v")).select("v.row.*", "v.valid_from", "v.valid_to"))
    if current.where(F.col("valid_to").isNotNull() | (F.col("valid_from") == now)).isEmpty():
        return False
    store.replace(name, history.where("valid_to IS NOT NULL").unionByName(current))
    return True
