"""Streaming jobs: final results against SQL, restarts and files arriving in turns."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from possum.jobs import load as load_jobs
from possum.jobs import streams as jobs
from possum.operators import reference_sql
from possum.plans.raw_store import RawStore
from possum.plans.workspace import new_run_folder
from possum.streaming import bills as S
from possum.streaming.sources import table_stream
from tests.oracle import assert_same_rows, normalised

WITH_SQL = ["stream_hourly_store_revenue", "stream_hourly_store_revenue_watermarked", "stream_bill_line_totals", "stream_room_sessions",
            "stream_dedup_raw", "stream_discount_enrich", "stream_validate_bills"]


def _without_new_stamps(df):
    return normalised(map(tuple, df.drop("loaded_at_ts").collect()))


def test_load_stream_equals_a_full_upsert_apart_from_new_stamps(spark, sf01):
    streamed = jobs.load_stream(spark, sf01)
    upserted = load_jobs.upsert(spark, sf01)
    assert _without_new_stamps(streamed) == _without_new_stamps(upserted)
    kept = upserted.join(load_jobs.read_table(spark, sf01, "raw_transactions").select("id"),
                         "id", "left_semi")
    assert kept.count() > 0


def _split_table(spark, folder: str, table: str, parts: int) -> str:
    """A folder where the table arrives as several files (made from the given table)."""
    out = tempfile.mkdtemp(prefix="run-stream-")
    df = spark.read.parquet(os.path.join(folder, f"{table}.parquet"))
    for i, piece in enumerate(df.randomSplit([1.0] * parts, seed=7)):
        pq.write_table(piece.toArrow(), os.path.join(out, f"{table}-{i:03d}.parquet"),
                       coerce_timestamps="us")
    return out


def test_line_totals_over_many_files_and_a_restart(spark, sf01):
    folder = _split_table(spark, sf01, "hoadon_chitiethanghoa", 4)
    store = RawStore(spark, new_run_folder(spark, "test-lines"))
    checkpoint = f"{store.root}/_checkpoints/lines"
    S.bill_line_totals(table_stream(spark, folder, "hoadon_chitiethanghoa",
                                    max_files_per_trigger=1),
                       store, "totals", checkpoint)
    first = normalised(map(tuple, store.read_files("totals").collect()))
    S.bill_line_totals(table_stream(spark, folder, "hoadon_chitiethanghoa"),
                       store, "totals", checkpoint)
    assert normalised(map(tuple, store.read_files("totals").collect())) == first
    assert_same_rows(store.read_files("totals"), sf01, reference_sql("stream_bill_line_totals"))


def test_sessions_merge_late_visits_across_batches(spark, sf01):
    folder = _split_table(spark, sf01, "hoadon", 3)
    store = RawStore(spark, new_run_folder(spark, "test-sessions"))
    S.room_sessions(table_stream(spark, folder, "hoadon", max_files_per_trigger=1),
                    store, "sessions", f"{store.root}/_checkpoints/s")
    got = store.read_files("sessions").select(
        "cuahang_id", "room_id", "session_start", "session_end", "bills", "gross_sales")
    assert_same_rows(got, sf01, reference_sql("stream_room_sessions"))


def test_dedup_adds_nothing_when_rerun(spark, sf01):
    store = RawStore(spark, new_run_folder(spark, "test-dedup"))
    path, ck = f"{store.root}/clean", f"{store.root}/_checkpoints/d"
    S.dedup_by_key(table_stream(spark, sf01, "raw_transactions"), path, ck)
    n = spark.read.parquet(path).count()
    S.dedup_by_key(table_stream(spark, sf01, "raw_transactions"), path, ck)
    assert spark.read.parquet(path).count() == n
    assert spark.read.parquet(path).select(F.countDistinct("id")).first()[0] == n


def test_a_bill_at_the_limit_still_counts(spark):
    hour, late = dt.datetime(2025, 3, 30, 2), dt.timedelta(days=3)
    limit = hour + dt.timedelta(hours=1) + late
    rows = [(1, hour, limit), (2, hour + dt.timedelta(minutes=59), limit), (3, hour, limit + dt.timedelta(microseconds=1)),
            (4, hour, None), (5, hour + dt.timedelta(hours=1), limit + dt.timedelta(minutes=60))]
    bills = spark.createDataFrame(rows, "id int, start timestamp_ntz, created_date timestamp_ntz")
    assert sorted(r.id for r in S.entered_in_time(bills, late).collect()) == [1, 2, 4, 5]
