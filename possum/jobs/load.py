"""Loader jobs over a folder of source tables and its raw bill copy.

A folder's ``raw_transactions`` is the raw layer as earlier daily loads left
it. Jobs that change raw tables adopt it into a fresh :class:`RawStore` under
the session's checkpoint folder (the given files are read, never written) and
write their results there, so a job can run any number of times.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from possum.config import DECLARED_RAW_TABLES, DEFAULT_RUN_TS, DEFAULT_SPECS, REPORT_RAW_TABLES, TableSpec
from possum.operators import load as L
from possum.operators import history, mart, refresh, report
from possum.operators.resync import resync_frame, resync_table
from possum.plans import fs
from possum.plans.raw_store import RawStore
from possum.plans.workspace import new_run_folder
from possum.sources.extract import extract_full as _extract_full
from possum.sources.extract import extract_incremental as _extract_incremental
from possum.sources.extract import extract_with_lookback as _extract_with_lookback
from possum.sources.tables import read_pos_tables, read_table, table_path

BILL_SPEC = TableSpec("hoadon", "raw_transactions")
# The load of each table that the report uses.
REPORT_SPECS = {part: next(s for s in DEFAULT_SPECS if s.target == target) for part, target in REPORT_RAW_TABLES.items()}
LOAD_STAMP_RUN_TS = dt.datetime(2025, 12, 1, 2, 0, 0, 654321, tzinfo=dt.timezone.utc)


def new_store(spark: SparkSession, purpose: str) -> RawStore:
    return RawStore(spark, new_run_folder(spark, purpose))


def store_with_raw_copy(spark: SparkSession, folder: str, purpose: str) -> RawStore:
    """A fresh store whose ``raw_transactions`` is the folder's raw bill copy."""
    store = new_store(spark, purpose)
    store.adopt("raw_transactions", table_path(folder, "raw_transactions"))
    return store


def store_with_raw_layer(spark: SparkSession, folder: str, purpose: str) -> RawStore:
    """A fresh store with the raw copies of the report's five tables that earlier loads left in the folder."""
    store = store_with_raw_copy(spark, folder, purpose)
    for spec in REPORT_SPECS.values():
        if spec.source != "hoadon":
            store.adopt(spec.target, table_path(folder, f"loaded_{spec.source}"))
    return store


def optional_table(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    path = table_path(folder, name)
    return read_table(spark, folder, name) if fs.exists(spark, path) else None


def bill_cutoff(spark: SparkSession, folder: str) -> L.Watermark:
    return L.watermark_of(optional_table(spark, folder, "raw_transactions"))


# --- extracts -------------------------------------------------------------------


def extract_full(spark: SparkSession, folder: str) -> DataFrame:
    """Every discount row and column, as a load with no watermark takes it."""
    return _extract_full(read_table(spark, folder, "hoadon_giamgia"))


def extract_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Bills created strictly after the raw copy's watermark cut to milliseconds."""
    return _extract_incremental(read_table(spark, folder, "hoadon"),
                                bill_cutoff(spark, folder).cutoff)


def extract_with_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Bills created after the raw copy's largest cursor minus three days."""
    return _extract_with_lookback(read_table(spark, folder, "hoadon"),
                                  read_table(spark, folder, "raw_transactions"),
                                  dt.timedelta(days=3))


def load_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Watermark, millisecond cutoff and load mode of two raw tables."""
    rows = []
    for target in ("raw_transactions", "raw_ca"):
        wm = L.watermark_of(optional_table(spark, folder, target))
        rows.append((target, wm.stamp, wm.cutoff, wm.mode))
    return spark.createDataFrame(
        rows, "target string, watermark timestamp, cutoff timestamp_ntz, mode string")


def normalize_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Clean names of the customer table's columns, with collision flags."""
    return L.column_name_report(read_table(spark, folder, "khachhang"), spark)


def load_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Every bill stamped with one fixed run instant."""
    return L.stamp(read_table(spark, folder, "hoadon"), LOAD_STAMP_RUN_TS)


def stage_append(spark: SparkSession, folder: str) -> DataFrame:
    """The run-scoped staging table of an incremental bill load, read back before it is dropped."""
    store = store_with_raw_copy(spark, folder, "stage-append")
    kept = f"{store.root}/_staged_copy"
    L.load_table(store, read_table(spark, folder, "hoadon"), BILL_SPEC, DEFAULT_RUN_TS,
                 keep_staging_for=lambda staged: staged.write.parquet(kept))
    return spark.read.parquet(kept)


# --- upsert ---------------------------------------------------------------------


def _staged_bills(spark: SparkSession, folder: str) -> DataFrame:
    return L.stamp(read_table(spark, folder, "hoadon"), DEFAULT_RUN_TS)


def _bill_upsert(spark: SparkSession, folder: str) -> L.UpsertPlan:
    target = read_table(spark, folder, "raw_transactions")
    return L.upsert(target, _staged_bills(spark, folder), "id")


def upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Every bill merged into the raw copy by id; the new version is written whole first."""
    store = store_with_raw_copy(spark, folder, "upsert")
    plan = L.upsert(store.read_files("raw_transactions"), _staged_bills(spark, folder), "id")
    store.replace("raw_transactions", plan.merged)
    return store.read_files("raw_transactions")


def upsert_matched(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows that matched a bill, with the bill's values and their own stamps."""
    return _bill_upsert(spark, folder).updated


def upsert_inserted(spark: SparkSession, folder: str) -> DataFrame:
    """Bills whose id is new to the raw copy, inserted whole with the new stamp."""
    return _bill_upsert(spark, folder).inserted


# --- loads ----------------------------------------------------------------------


def load_initial(spark: SparkSession, folder: str) -> DataFrame:
    """First load of the bill lines into a raw table that does not exist yet."""
    store = new_store(spark, "load-initial")
    spec = TableSpec("hoadon_chitiethanghoa", "raw_hoadon_chitiethanghoa")
    L.load_table(store, read_table(spark, folder, spec.source), spec, DEFAULT_RUN_TS)
    return store.read_files(spec.target)


def load_customer_table(spark: SparkSession, folder: str) -> DataFrame:
    """Full load of the customers into raw_customer, names cleaned."""
    store = new_store(spark, "load-customer")
    spec = TableSpec("khachhang", "raw_customer")
    L.load_table(store, read_table(spark, folder, spec.source), spec, DEFAULT_RUN_TS)
    return store.read_files(spec.target)


def load_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The daily incremental bill load into the raw copy; returns the raw table after it."""
    store = store_with_raw_copy(spark, folder, "load-incremental")
    L.load_table(store, read_table(spark, folder, "hoadon"), BILL_SPEC, DEFAULT_RUN_TS)
    return store.read_files("raw_transactions")


def _sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {s.source: read_table(spark, folder, s.source) for s in DEFAULT_SPECS}


def run_daily_load(spark: SparkSession, folder: str, purpose: str) -> tuple[RawStore, list]:
    store = store_with_raw_copy(spark, folder, purpose)
    results = L.load_tables(store, _sources(spark, folder), DEFAULT_SPECS, DEFAULT_RUN_TS)
    return store, results


def load_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The scheduled run over all six tables; one result row per table."""
    _, results = run_daily_load(spark, folder, "load-all")
    return L.results_frame(spark, results)


def load_then_report(spark: SparkSession, folder: str) -> DataFrame:
    """The daily load, then the bill revenue report over the raw tables, read by name."""
    store, _ = run_daily_load(spark, folder, "load-then-report")
    return report.bill_revenue(refresh.raw_report_tables(store))


def load_with_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """The bill load from three days before the newest loaded bill on; the raw table after it."""
    store = store_with_raw_copy(spark, folder, "load-lookback")
    L.load_table(store, read_table(spark, folder, "hoadon"), BILL_SPEC, DEFAULT_RUN_TS, lookback=dt.timedelta(days=3))
    return store.read_files("raw_transactions")


def load_then_refresh_report(spark: SparkSession, folder: str) -> DataFrame:
    """The daily load into a filled raw layer, after which the stored report is brought up to date."""
    store, name = store_with_raw_layer(spark, folder, "load-refresh"), "bill_revenue_report"
    # A load from empty sources changes no table and stores the report as it stands before the run.
    sources = read_pos_tables(spark, folder)
    nothing = refresh.PosTables(**{part: getattr(sources, part).limit(0) for part in REPORT_SPECS})
    refresh.load_and_refresh(store, name, nothing, REPORT_SPECS, DEFAULT_RUN_TS)
    refresh.load_and_refresh(store, name, sources, REPORT_SPECS, DEFAULT_RUN_TS)
    return store.read(name)


def raw_resync(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw table of the report brought level with its source; what changed in each."""
    store = store_with_raw_layer(spark, folder, "raw-resync")
    return resync_frame(spark, [resync_table(store, read_table(spark, folder, spec.source), spec, DEFAULT_RUN_TS)
                                for spec in REPORT_SPECS.values()])


def revenue_gap_explained(spark: SparkSession, folder: str) -> DataFrame:
    """Why the report on the raw tables, as they are, differs from the one on their sources."""
    store = store_with_raw_layer(spark, folder, "revenue-gap")
    return report.revenue_gap_explained(read_pos_tables(spark, folder), refresh.raw_report_tables(store))


def raw_history(spark: SparkSession, folder: str) -> DataFrame:
    """The raw bill copy as a history, brought up to date from the bills; all versions."""
    store = new_store(spark, "raw-history")
    store.replace("bill_history", history.first_versions(read_table(spark, folder, "raw_transactions")))
    history.update_history(store, "bill_history", read_table(spark, folder, "hoadon"), DEFAULT_RUN_TS)
    return store.read("bill_history")


def sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The stored sales mart's facts: a row per line sold."""
    store = new_store(spark, "sales-mart")
    mart.build_sales_mart(store, read_pos_tables(spark, folder), read_table(spark, folder, "khachhang"))
    return store.read(mart.FACTS)


def raw_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Presence, row count and latest stamp of each declared raw table."""
    store = store_with_raw_copy(spark, folder, "raw-audit")
    return L.audit_raw(store, DECLARED_RAW_TABLES)
