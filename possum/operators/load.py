"""The incremental loader: watermark, extract, name cleaning, stamp, stage, upsert.

One table is loaded by :func:`load_table`:

1. read the target's watermark, the largest load stamp (none: full load);
2. extract the source rows created strictly after it, cut to milliseconds;
3. clean the column names and stamp every row with the run's instant;
4. write the extract once to a run-scoped staging table (counting its rows),
   so the source is read once and later steps never see it change;
5. with no rows, stop: nothing is merged and no target is created;
6. create the target from the staged rows, or upsert them by key;
7. drop the staging table, on success and on failure.

The upsert keeps the target's stamp on updated rows, overwrites every other
staged column (NULLs included), inserts staged rows whose key is new or NULL
and deletes nothing. It refuses to run when one target row would match two
staged rows, and when the staged rows carry a column the target lacks.

The upsert is one full outer join of target and staged rows by key, so each
side is read once; Spark picks the join's strategy from measured sizes.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from possum.config import LOAD_STAMP, TableSpec
from possum.functions.timefns import cut_to_millis_wall_clock, utc_instant
from possum.plans.raw_store import RawStore
from possum.sources.extract import extract_incremental, max_cursor, read_jdbc_extract

_SIDE = "__side"


class DuplicateMatchError(ValueError):
    """One target row would match more than one staged row."""


class SchemaDriftError(ValueError):
    """The staged rows carry columns the target does not have."""


class NameCollisionError(ValueError):
    """Two source columns clean to the same name."""


# --- names and stamps ------------------------------------------------------------


def clean_name(name: str) -> str:
    """Lower case, each space an underscore, square brackets removed."""
    return name.lower().replace(" ", "_").replace("[", "").replace("]", "")


def column_name_report(df: DataFrame, spark: SparkSession) -> DataFrame:
    """One row per column: position, source_name, clean_name, collides."""
    names = df.columns
    cleaned = [clean_name(n) for n in names]
    rows = [(i + 1, n, c, cleaned.count(c) > 1) for i, (n, c) in enumerate(zip(names, cleaned))]
    return spark.createDataFrame(
        rows, "position int, source_name string, clean_name string, collides boolean")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename columns to their clean names; fail before any write on a collision."""
    cleaned = [clean_name(n) for n in df.columns]
    repeated = sorted({c for c in cleaned if cleaned.count(c) > 1})
    if repeated:
        raise NameCollisionError(f"columns clean to the same name: {repeated}")
    return df.toDF(*cleaned)


def stamp_literal(run_ts: dt.datetime) -> F.Column:
    """The run instant as a TIMESTAMP literal, independent of the session zone."""
    instant = utc_instant(run_ts)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (instant - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def stamp(df: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Add or replace ``loaded_at_ts`` with one fixed instant on every row."""
    return df.withColumn(LOAD_STAMP, stamp_literal(run_ts))


# --- watermark -----------------------------------------------------------------


@dataclass(frozen=True)
class Watermark:
    stamp: dt.datetime | None          # MAX(loaded_at_ts), a UTC instant
    cutoff: dt.datetime | None         # cut to milliseconds, source wall clock

    @property
    def mode(self) -> str:
        return "incremental" if self.cutoff is not None else "full"


def watermark_of(target: DataFrame | None, source_tz: str = "UTC") -> Watermark:
    """Largest load stamp of a target (None when missing, empty or all NULL)."""
    if target is None:
        return Watermark(None, None)
    micros = target.agg(F.unix_micros(F.max(LOAD_STAMP))).first()[0]
    if micros is None:
        return Watermark(None, None)
    instant = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)
    return Watermark(instant, cut_to_millis_wall_clock(instant, source_tz))


def store_watermark(store: RawStore, name: str, source_tz: str = "UTC",
                    on_error: str = "raise") -> Watermark:
    """Watermark of a stored raw table, registering it again if needed.

    ``on_error="full"`` treats an unreadable target as missing (a full load).
    """
    try:
        return watermark_of(store.read(name) if store.exists(name) else None, source_tz)
    except Exception:
        if on_error == "full":
            return Watermark(None, None)
        raise


# --- merge checks --------------------------------------------------------------


def _not_null(key: tuple[str, ...]) -> F.Column:
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return cond


def duplicate_matches(target: DataFrame, staged: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Keys present in the target that occur more than once among staged rows.

    Columns: the key, ``staged_rows``, ``target_rows``. Repeated staged keys
    absent from the target are not listed: they are simply inserted twice.
    """
    key = list(key)
    repeated = (staged.where(_not_null(tuple(key))).groupBy(*key)
                .agg(F.count(F.lit(1)).alias("staged_rows"))
                .where(F.col("staged_rows") > 1))
    in_target = (target.select(*key).where(_not_null(tuple(key))).join(repeated.select(*key), key, "left_semi")
                 .groupBy(*key).agg(F.count(F.lit(1)).alias("target_rows")))
    return repeated.join(in_target, key)


def schema_drift(staged_columns: list[str], target_columns: list[str]) -> list[tuple[str, str, str]]:
    """Columns on one side only: (column, side, action) after name cleaning."""
    staged = [clean_name(c) for c in staged_columns]
    out = [(c, "staged_only", "fail") for c in staged if c not in target_columns]
    out += [(c, "target_only", "keep") for c in target_columns if c not in staged]
    return out


# --- upsert ----------------------------------------------------------------------


@dataclass
class UpsertPlan:
    """The target after the merge; ``__side`` tells what happened to each row."""

    rows: DataFrame

    def _of(self, side: str) -> DataFrame:
        return self.rows.where(F.col(_SIDE) == side).drop(_SIDE)

    @property
    def updated(self) -> DataFrame:
        """Target rows that matched, with their new values."""
        return self._of("updated")

    @property
    def inserted(self) -> DataFrame:
        """Staged rows with no target match."""
        return self._of("inserted")

    @property
    def merged(self) -> DataFrame:
        """The whole target after the merge, in the target's column order."""
        return self.rows.drop(_SIDE)


def plan_upsert(target: DataFrame, staged: DataFrame, key: tuple[str, ...] | str = ("id",),
                stamp_col: str = LOAD_STAMP) -> UpsertPlan:
    """Lazy plan of the keyed merge (no duplicate check; see :func:`upsert`)."""
    keys = [key] if isinstance(key, str) else list(key)
    drift = [c for c, side, _ in schema_drift(staged.columns, target.columns) if side == "staged_only"]
    if drift:
        raise SchemaDriftError(f"staged columns missing from the target: {drift}")
    old = target.select(*[F.col(c).alias(f"__t_{c}") for c in target.columns], F.lit(True).alias("__old"))
    new = staged.select(*[F.col(c).alias(f"__s_{c}") for c in staged.columns], F.lit(True).alias("__new"))
    both = old.join(new, [F.col(f"__t_{k}") == F.col(f"__s_{k}") for k in keys], "full_outer")
    kept = {*keys, stamp_col} | (set(target.columns) - set(staged.columns))
    types = {f.name: f.dataType for f in target.schema.fields}

    def value(c: str) -> F.Column:
        given = (F.col(f"__s_{c}") if c in staged.columns else F.lit(None)).cast(types[c])
        uses_old = F.col("__old").isNotNull() if c in kept else F.col("__new").isNull()
        return F.when(uses_old, F.col(f"__t_{c}")).otherwise(given).alias(c)

    side = F.when(F.col("__new").isNull(), "untouched").when(F.col("__old").isNull(), "inserted").otherwise("updated")
    return UpsertPlan(both.select(*map(value, target.columns), side.alias(_SIDE)))


def check_no_duplicate_matches(target: DataFrame, staged: DataFrame, key: tuple[str, ...]) -> None:
    bad = duplicate_matches(target, staged, key).limit(5).collect()
    if bad:
        raise DuplicateMatchError(
            f"target rows would match several staged rows, e.g. {[tuple(r) for r in bad]}")


def upsert(target: DataFrame, staged: DataFrame, key: tuple[str, ...] | str = ("id",),
           stamp_col: str = LOAD_STAMP) -> UpsertPlan:
    """Checked keyed merge: fails on duplicate matches or new staged columns."""
    key = (key,) if isinstance(key, str) else tuple(key)
    plan = plan_upsert(target, staged, key, stamp_col)
    check_no_duplicate_matches(target, staged, key)
    return plan


# --- one table, many tables ------------------------------------------------------


@dataclass
class LoadResult:
    target: str
    mode: str
    rows_extracted: int
    rows_inserted: int
    rows_updated: int
    watermark_after: dt.datetime | None
    merged: bool
    staging: str | None = None


def load_table(store: RawStore, source: DataFrame, spec: TableSpec, run_ts: dt.datetime,
               *, source_tz: str = "UTC", on_watermark_error: str = "raise",
               lookback: dt.timedelta | None = None, keep_staging_for=None) -> LoadResult:
    """Load one source table into ``store`` (full when the target has no stamps).

    The watermark is the time of the last load. With ``lookback`` it is the largest
    loaded cursor less that time instead, so rows that were entered late and recent
    edits arrive too (everything, if no loaded row has a cursor).

    ``keep_staging_for``, when given, is called with the staging table's
    DataFrame before it is dropped (to inspect what was staged).
    """
    run_ts = utc_instant(run_ts)
    wm = store_watermark(store, spec.target, source_tz, on_watermark_error)
    if lookback is not None:
        newest = max_cursor(store.read(spec.target), spec.cursor) if store.exists(spec.target) else None
        wm = replace(wm, cutoff=None if newest is None else newest - lookback)
    extract = extract_incremental(source, wm.cutoff, spec.cursor)
    staged_df = stamp(normalize_columns(extract), run_ts)

    staging = store.staging_name(spec.target, run_ts)
    counted = Observation("extract")
    try:
        store.write_staging(staging, staged_df.observe(counted, F.count(F.lit(1)).alias("rows")))
        rows = int(counted.get["rows"])
        staged = store.spark.table(f"{store.namespace}.{staging}")
        if keep_staging_for is not None:
            keep_staging_for(staged)
        if rows == 0:
            return LoadResult(spec.target, wm.mode, 0, 0, 0, wm.stamp, False, staging)
        if not store.exists(spec.target):
            store.ensure_namespace()
            store.replace(spec.target, staged)
            return LoadResult(spec.target, "full", rows, rows, 0, run_ts, True, staging)
        target = store.read(spec.target)
        plan = upsert(target, staged, spec.key)
        merged = Observation("merged")
        store.replace(spec.target, plan.rows.observe(
            merged, F.count_if(F.col(_SIDE) == "inserted").alias("inserted"),
            F.count_if(F.col(_SIDE) == "updated").alias("updated")).drop(_SIDE))
        n_ins, n_upd = int(merged.get["inserted"]), int(merged.get["updated"])
        after = wm.stamp
        if n_ins and (after is None or run_ts > after):
            after = run_ts
        return LoadResult(spec.target, wm.mode, rows, n_ins, n_upd, after, True, staging)
    finally:
        store.drop_staging(staging)


def load_database_table(store: RawStore, url: str, table: str, spec: TableSpec, run_ts: dt.datetime, *,
                        num_partitions: int = 8, properties: dict | None = None, **options) -> LoadResult:
    """:func:`load_table` from a table of a database, read in ranges of the key by several tasks.

    The database itself picks the rows after the watermark.
    """
    source = read_jdbc_extract(store.spark, url, table, key=spec.key[0], num_partitions=num_partitions, properties=properties)
    return load_table(store, source, spec, run_ts, **options)


def load_table_checked(store: RawStore, source: DataFrame, spec: TableSpec,
                       run_ts: dt.datetime, **options) -> tuple:
    """:func:`load_table`, also telling whether the target exists afterwards and
    whether its stored version is the one it had before (nothing rewritten)."""
    before = store.latest_version(spec.target)
    result = load_table(store, source, spec, run_ts, **options)
    after = store.latest_version(spec.target)
    return result, after is not None, before == after


EMPTY_RUN_COLUMNS = ("target string, rows_extracted bigint, merged boolean, "
                     "exists_after boolean, unchanged boolean")


class LoadRunError(RuntimeError):
    """A table of a multi-table run failed; ``results`` holds the finished ones."""

    def __init__(self, spec: TableSpec, results: list[LoadResult], cause: Exception):
        super().__init__(f"loading {spec.source} into {spec.target} failed: {cause}")
        self.spec = spec
        self.results = results
        self.__cause__ = cause


def load_tables(store: RawStore, sources: dict[str, DataFrame], specs, run_ts: dt.datetime,
                **options) -> list[LoadResult]:
    """Load each spec in order, each with its own watermark and one run instant.

    The first failure stops the run; tables already loaded stay loaded.
    """
    results: list[LoadResult] = []
    for spec in specs:
        try:
            results.append(load_table(store, sources[spec.source], spec, run_ts, **options))
        except Exception as exc:
            raise LoadRunError(spec, results, exc) from exc
    return results


RESULT_COLUMNS = ("target string, mode string, rows_extracted bigint, rows_inserted bigint, "
                  "rows_updated bigint, watermark_after timestamp")


def results_frame(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    """Per-table load results as a DataFrame (one small row per table)."""
    rows = [(r.target, r.mode, r.rows_extracted, r.rows_inserted, r.rows_updated,
             r.watermark_after) for r in results]
    return spark.createDataFrame(rows, RESULT_COLUMNS)


def audit_raw(store: RawStore, declared) -> DataFrame:
    """Per declared raw table: present, row count and latest load stamp.

    Each present table is scanned by one aggregate (count and max of the
    stamp column only); the per-table rows are unioned on the cluster.
    """
    spark = store.spark
    parts = []
    for name in declared:
        present = False
        try:
            present = store.exists(name)
            df = store.read(name) if present else None
        except Exception:
            present, df = False, None
        if df is not None:
            stamp_col = (F.max(LOAD_STAMP) if LOAD_STAMP in df.columns
                         else F.lit(None).cast("timestamp"))
            parts.append(df.agg(F.lit(name).alias("table_name"), F.lit(True).alias("present"),
                                F.count(F.lit(1)).alias("row_count"),
                                stamp_col.alias("last_loaded_at")))
        else:
            parts.append(spark.createDataFrame(
                [(name, False, None, None)],
                "table_name string, present boolean, row_count bigint, last_loaded_at timestamp"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
