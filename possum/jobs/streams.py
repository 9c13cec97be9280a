"""Streaming jobs over a folder of source tables.

Each job streams one table's files from the folder, runs until it has
processed everything there, and returns the result it keeps. Checkpoints
and stored results live in a fresh run folder under the session's
checkpoint folder; calling a job's stream function again with the same store
resumes from its checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from possum.jobs.load import store_with_raw_copy, new_store
from possum.plans.workspace import new_run_folder
from possum.sources.tables import read_table
from possum.streaming import bills as S
from possum.streaming.by_day import DayTable
from possum.streaming.sources import table_stream


def load_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Catch-up load of the bill files into the raw copy; the raw table afterwards."""
    store = store_with_raw_copy(spark, folder, "load-stream")
    S.load_available(table_stream(spark, folder, "hoadon"), store, "raw_transactions",
                     f"{store.root}/_checkpoints/load")
    return store.read_files("raw_transactions")


def stream_load_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Catch-up load of the bill files into a raw copy stored by visit day; the table afterwards."""
    root = new_run_folder(spark, "load-by-day")
    table = DayTable(spark, f"{root}/raw_transactions")
    table.replace_days(read_table(spark, folder, "raw_transactions"))
    S.load_available_by_day(table_stream(spark, folder, "hoadon"), table, f"{root}/_checkpoints/load")
    return table.read()


def stream_validate_bills(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined bills with their reason; valid ones go into the raw copy."""
    store = store_with_raw_copy(spark, folder, "validate-bills")
    S.validate_bills(table_stream(spark, folder, "hoadon"), read_table(spark, folder, "ca"),
                     store, "raw_transactions", f"{store.root}/_checkpoints/validate")
    return S.quarantined(store)


def stream_hourly_store_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly valid bills, guests and gross sales per store, kept current."""
    store = new_store(spark, "hourly-revenue")
    S.hourly_store_revenue(table_stream(spark, folder, "hoadon"), store, "hourly_store_revenue",
                           f"{store.root}/_checkpoints/hourly")
    return store.read_files("hourly_store_revenue")


def stream_hourly_store_revenue_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    """The same without bills that were entered over three days after their hour."""
    store = new_store(spark, "hourly-revenue-in-time")
    S.hourly_store_revenue(S.entered_in_time(table_stream(spark, folder, "hoadon"), dt.timedelta(days=3)), store,
                           "hourly_store_revenue", f"{store.root}/_checkpoints/hourly")
    return store.read_files("hourly_store_revenue")


def stream_bill_line_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per bill and store: valid line count, quantity and amount, kept current."""
    store = new_store(spark, "line-totals")
    S.bill_line_totals(table_stream(spark, folder, "hoadon_chitiethanghoa"), store,
                       "bill_line_totals", f"{store.root}/_checkpoints/lines")
    return store.read_files("bill_line_totals")


def stream_room_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Room sessions (gaps of at most 30 minutes merged), kept current."""
    store = new_store(spark, "room-sessions")
    S.room_sessions(table_stream(spark, folder, "hoadon"), store, "room_sessions",
                    f"{store.root}/_checkpoints/sessions")
    return store.read_files("room_sessions").select(
        "cuahang_id", "room_id", "session_start", "session_end", "bills", "gross_sales")


def stream_dedup_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The raw bill copy with one row per id, written as a clean copy."""
    store = new_store(spark, "dedup-raw")
    path = f"{store.root}/raw_transactions_clean"
    S.dedup_by_key(table_stream(spark, folder, "raw_transactions"), path,
                   f"{store.root}/_checkpoints/dedup")
    store.adopt("raw_transactions_clean", path)
    return spark.read.parquet(path)


def stream_discount_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Every arriving discount with its bill's start, room and status."""
    store = new_store(spark, "discount-enrich")
    path = f"{store.root}/discounts_enriched"
    S.enrich_discounts(table_stream(spark, folder, "hoadon_giamgia"),
                       read_table(spark, folder, "hoadon"), path,
                       f"{store.root}/_checkpoints/enrich")
    return spark.read.parquet(path)
