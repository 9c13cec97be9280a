"""Bring raw tables level with their sources, whatever the daily loads have missed.

Daily loads never see rows that were entered late, edited long after they were
created or deleted at the source. A repair compares every row of both sides: each id's
rows are reduced to digests, so one shuffle of ids and digests finds the ids
that are new, changed or gone. The table is then written anew from the source
rows; ids that it had keep their load stamp.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from possum.config import LOAD_STAMP, TableSpec
from possum.functions.timefns import utc_instant
from possum.operators.load import SchemaDriftError, normalize_columns, schema_drift, stamp_literal
from possum.plans.raw_store import RawStore
from possum.plans.workspace import checkpointed


@dataclass
class ResyncResult:
    target: str
    ids_added: int
    ids_updated: int
    ids_removed: int
    rows_after: int


def _row_digest(columns: list[str]) -> F.Column:
    """A digest of all values, exact for text, in which a NULL differs from any value. As bytes it is half as long as in hexadecimal."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256))


def compare_by_key(raw: DataFrame, source: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Per key: ``in_source`` and ``in_raw`` (numbers of rows), ``same`` (both sides hold the same different
    rows) and ``kept_stamp`` (the raw rows' earliest stamp). Keys compare NULL-safe."""
    columns = sorted(source.columns)
    sides = (source.select(*key, _row_digest(columns).alias("row"), F.lit(None).cast("timestamp").alias("stamp"), F.lit(True).alias("new"))
             .unionByName(raw.select(*key, _row_digest(columns).alias("row"), F.col(LOAD_STAMP).alias("stamp"), F.lit(False).alias("new"))))
    # Copies of a row meet in the first step, so an id given a million times sends a row per task.
    rows = sides.groupBy(*key, "row").agg(F.count_if("new").alias("in_source"), F.count_if(~F.col("new")).alias("in_raw"),
                                          F.min("stamp").alias("stamp"))
    return rows.groupBy(*key).agg(
        F.sum("in_source").alias("in_source"), F.sum("in_raw").alias("in_raw"), F.min("stamp").alias("kept_stamp"),
        F.every((F.col("in_source") > 0) & (F.col("in_raw") > 0)).alias("same"))


def resync_table(store: RawStore, source: DataFrame, spec: TableSpec, run_ts: dt.datetime) -> ResyncResult:
    """Make the raw table of ``spec`` hold exactly the rows of ``source``, repeated ones as often.

    Keys that are new to it are stamped ``run_ts``. The source is read once, into a
    staging table that is dropped at the end. Nothing is written if
    nothing differs, and after a failure the raw table is as it was.
    """
    run_ts = utc_instant(run_ts)
    staging = store.staging_name(spec.target, run_ts)
    try:
        store.write_staging(staging, normalize_columns(source))
        staged = store.spark.table(f"{store.namespace}.{staging}")
        raw = store.read_files(spec.target)
        if extra := [c for c, side, _ in schema_drift(staged.columns, raw.columns) if side == "staged_only"]:
            raise SchemaDriftError(f"source columns missing from the raw table: {extra}")
        # A column that only the raw table has counts as NULL at the source.
        types = {f.name: f.dataType for f in raw.schema.fields if f.name != LOAD_STAMP}
        rows = staged.select(*[(F.col(c) if c in staged.columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()])
        keys = checkpointed(compare_by_key(raw, rows, spec.key))
        both = (F.col("in_source") > 0) & (F.col("in_raw") > 0)
        added, updated, removed, after, copies = keys.agg(
            F.count_if(F.col("in_raw") == 0), F.count_if(both & ~F.col("same")), F.count_if(F.col("in_source") == 0),
            F.coalesce(F.sum("in_source"), F.lit(0)), F.count_if(both & (F.col("in_source") != F.col("in_raw")))).first()
        if added or updated or removed or copies:
            known = keys.where("in_raw > 0").select(*[F.col(k).alias(f"_{k}") for k in spec.key], "kept_stamp", F.lit(True).alias("_known"))
            match = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in spec.key])
            store.replace(spec.target, rows.join(known, match, "left").withColumn(
                LOAD_STAMP, F.when(F.col("_known"), F.col("kept_stamp")).otherwise(stamp_literal(run_ts))).select(*raw.columns))
        return ResyncResult(spec.target, added, updated, removed, after)
    finally:
        store.drop_staging(staging)


def resync_frame(spark: SparkSession, results: list[ResyncResult]) -> DataFrame:
    return spark.createDataFrame([(r.target, r.ids_added, r.ids_updated, r.ids_removed, r.rows_after) for r in results],
                                 "target string, ids_added bigint, ids_updated bigint, ids_removed bigint, rows_after bigint")
