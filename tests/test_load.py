"""Loader jobs against SQL stating what each returns, plus the loader's own rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from possum.config import TableSpec
from possum.jobs import load as jobs
from possum.operators import load as L
from possum.operators import reference_sql
from possum.operators.resync import _row_digest, resync_table
from tests.oracle import assert_same_rows

WITH_SQL = ["extract_full", "extract_incremental", "extract_with_lookback", "load_stamp",
            "upsert", "upsert_matched", "upsert_inserted", "load_incremental", "load_initial",
            "load_customer_table", "load_watermark", "raw_audit", "load_all_tables", "load_with_lookback",
            "load_then_refresh_report", "raw_resync"]


def test_clean_name_rules():
    assert L.clean_name("Ten Khach  Hang") == "ten_khach__hang"
    assert L.clean_name("[Số Phòng]") == "số_phòng"
    assert L.clean_name("a-b.c") == "a-b.c"


def test_name_collision_fails_before_any_write(spark):
    df = spark.createDataFrame([(1, 2)], "`A B` int, `a_b` int")
    with pytest.raises(L.NameCollisionError):
        L.normalize_columns(df)


def test_stamp_is_fixed_and_zone_free(spark):
    run = dt.datetime(2025, 12, 1, 2, 0, 0, 654321, tzinfo=dt.timezone.utc)
    df = L.stamp(spark.range(3), run)
    micros = {r[0] for r in df.select(F.unix_micros("loaded_at_ts")).collect()}
    assert micros == {int(run.timestamp()) * 1_000_000 + 654321}


def test_cutoff_truncates_to_milliseconds(spark):
    target = spark.createDataFrame(
        [(dt.datetime(2025, 10, 1, 1, 0, 3, 123999, tzinfo=dt.timezone.utc),)],
        "loaded_at_ts timestamp")
    wm = L.watermark_of(target)
    assert wm.cutoff == dt.datetime(2025, 10, 1, 1, 0, 3, 123000)
    assert wm.mode == "incremental"


def test_watermark_of_empty_or_missing_target_is_full(spark):
    assert L.watermark_of(None).mode == "full"
    empty = spark.createDataFrame([], "id bigint, loaded_at_ts timestamp")
    assert L.watermark_of(empty).mode == "full"


def _frames(spark):
    stamp_old = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    target = spark.createDataFrame(
        [(1, "a", stamp_old), (1, "a", stamp_old), (2, "b", stamp_old), (None, "n", stamp_old)],
        "id bigint, v string, loaded_at_ts timestamp")
    return target, stamp_old


def test_upsert_overwrites_with_nulls_keeps_stamp_and_inserts_new(spark):
    target, stamp_old = _frames(spark)
    run = dt.datetime(2025, 12, 1, 2, tzinfo=dt.timezone.utc)
    staged = L.stamp(spark.createDataFrame(
        [(1, None), (3, "c"), (3, "c2"), (None, "m")], "id bigint, v string"), run)
    merged = L.upsert(target, staged, "id").merged
    old = int(stamp_old.timestamp()) * 1_000_000
    rows = sorted((r.id if r.id is not None else -1, r.v or "", r.us == old)
                  for r in merged.select("id", "v", F.unix_micros("loaded_at_ts").alias("us"))
                  .collect())
    assert rows == [(-1, "m", False), (-1, "n", True), (1, "", True), (1, "", True),
                    (2, "b", True), (3, "c", False), (3, "c2", False)]


def test_upsert_refuses_two_staged_rows_for_one_target_row(spark):
    target, _ = _frames(spark)
    staged = L.stamp(spark.createDataFrame([(2, "x"), (2, "y")], "id bigint, v string"),
                     dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc))
    with pytest.raises(L.DuplicateMatchError):
        L.upsert(target, staged, "id")


def test_upsert_refuses_new_staged_columns(spark):
    target, _ = _frames(spark)
    staged = spark.createDataFrame([(2, "x", 1)], "id bigint, v string, extra int")
    with pytest.raises(L.SchemaDriftError):
        L.upsert(target, staged, "id")


def test_repeating_an_upsert_with_unique_keys_changes_nothing(spark):
    target, _ = _frames(spark)
    run = dt.datetime(2025, 12, 1, 2, tzinfo=dt.timezone.utc)
    staged = L.stamp(spark.createDataFrame([(2, "z"), (4, "d")], "id bigint, v string"), run)
    first = L.upsert(target, staged, "id").merged
    second = L.upsert(first, staged, "id").merged
    assert sorted(map(tuple, first.collect()), key=str) == sorted(map(tuple, second.collect()),
                                                                  key=str)


def staging_tables(spark):
    return [t.name for t in spark.catalog.listTables("analytics_raw") if t.name.startswith("staging_")]


def test_staged_rows_are_the_stamped_extract(spark, sf01):
    extract = reference_sql("extract_incremental").rstrip().rstrip(";")
    assert assert_same_rows(jobs.stage_append(spark, sf01), sf01,
                            f"SELECT *, TIMESTAMPTZ '2025-12-01 02:00:00+00' AS loaded_at_ts FROM ({extract}) e") > 0
    assert staging_tables(spark) == []


BILLS = "id bigint, v string, created_date timestamp_ntz"
FIRST, SECOND = (dt.datetime(2025, 12, d, 2, tzinfo=dt.timezone.utc) for d in (1, 2))


def bills(spark, *ids, day=dt.datetime(2025, 12, 1, 12)):
    return spark.createDataFrame([(i, f"v{i}", day) for i in ids], BILLS)


def test_a_failed_load_drops_its_staging_table_and_keeps_the_target(spark):
    store, spec = jobs.new_store(spark, "test-failure"), TableSpec("s", "raw_failing")
    L.load_table(store, bills(spark, 1, 2), spec, FIRST)
    version = store.latest_version(spec.target)
    with pytest.raises(L.DuplicateMatchError):
        L.load_table(store, bills(spark, 1, 1), spec, SECOND)
    assert staging_tables(spark) == [] and store.latest_version(spec.target) == version


def test_the_first_failure_stops_a_run_and_keeps_what_was_loaded(spark):
    store = jobs.new_store(spark, "test-run")
    specs = [TableSpec(name, f"raw_run_{name}") for name in ("a", "b", "c")]
    L.load_table(store, bills(spark, 1), specs[1], FIRST)
    with pytest.raises(L.LoadRunError) as failed:
        L.load_tables(store, {"a": bills(spark, 1, 2), "b": bills(spark, 1, 1), "c": bills(spark, 5)}, specs, SECOND)
    assert failed.value.spec == specs[1] and [r.rows_extracted for r in failed.value.results] == [2]
    assert store.read("raw_run_a").count() == 2 and store.read("raw_run_b").count() == 1 and not store.exists("raw_run_c")


def test_report_after_a_load_equals_the_report_over_its_raw_tables(spark, odd):
    found = jobs.load_then_report(spark, odd)
    # All tables but the bills are loaded whole, so only the bills differ from the sources.
    sql = f"WITH hoadon AS (SELECT * EXCLUDE loaded_at_ts FROM ({reference_sql('load_incremental').replace('FROM hoadon', 'FROM main.hoadon')}) x) " \
          f"SELECT * FROM ({reference_sql('bill_revenue')}) r"
    assert assert_same_rows(found, odd, sql) > 0


def test_a_repair_copies_rows_exactly_and_then_finds_nothing_to_do(spark):
    store, spec = jobs.new_store(spark, "test-resync"), TableSpec("s", "raw_repaired")
    L.load_table(store, spark.createDataFrame([(1, "a", None), (1, "a", None), (2, "b", None), (3, None, None), (None, "n", None)], BILLS), spec, FIRST)
    source = spark.createDataFrame([(1, "a", None), (3, "", None), (4, "d", None), (4, "d", None), (None, "n", None)], BILLS)
    first = resync_table(store, source, spec, SECOND)
    assert (first.ids_added, first.ids_updated, first.ids_removed, first.rows_after) == (1, 1, 1, 5)
    rows = sorted(((r.id or 0, r.v, r.loaded_at_ts.day) for r in store.read(spec.target).collect()))
    assert rows == [(0, "n", 1), (1, "a", 1), (3, "", 1), (4, "d", 2), (4, "d", 2)]
    version = store.latest_version(spec.target)
    again = resync_table(store, source, spec, SECOND)
    assert (again.ids_added, again.ids_updated, again.ids_removed, again.rows_after) == (0, 0, 0, 5)
    assert store.latest_version(spec.target) == version and staging_tables(spark) == []


def test_a_lookback_finds_late_rows_and_a_plain_load_does_not(spark):
    late = dt.datetime(2025, 11, 30)
    for lookback, found in ((None, [1]), (dt.timedelta(days=3), [1, 2])):
        store, spec = jobs.new_store(spark, "test-lookback"), TableSpec("s", "raw_late")
        L.load_table(store, bills(spark, 1), spec, SECOND)
        L.load_table(store, bills(spark, 1).union(bills(spark, 2, day=late)), spec, SECOND, lookback=lookback)
        assert sorted(r.id for r in store.read(spec.target).collect()) == found


def test_upsert_on_a_composite_key_keeps_the_target_column_order(spark):
    stamp_old = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    target = spark.createDataFrame([("x", 1, "s", stamp_old), ("y", 1, "t", stamp_old)],
                                   "v string, id bigint, store string, loaded_at_ts timestamp")
    staged = L.stamp(spark.createDataFrame([("z", 1, "s"), ("w", 2, "s")],
                                           "v string, id bigint, store string"),
                     dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc))
    merged = L.upsert(target, staged, ("store", "id")).merged
    assert merged.columns == target.columns
    assert sorted((r.v, r.id, r.store) for r in merged.collect()) == [
        ("w", 2, "s"), ("y", 1, "t"), ("z", 1, "s")]


def test_rows_are_compared_by_digests_of_32_bytes(spark):
    rows = spark.sql("SELECT * FROM VALUES (1, 'a'), (1, NULL), (1, 'A') AS t(id, name)")
    digests = [bytes(r[0]) for r in rows.select(_row_digest(["id", "name"])).collect()]
    assert len(set(digests)) == 3 and {len(d) for d in digests} == {32}
