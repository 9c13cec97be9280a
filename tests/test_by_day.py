"""A bill table stored by day: merges, rewritten days, pruned reads and replayed files."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from possum.jobs import load as load_jobs
from possum.jobs import streams as jobs
from possum.operators.load import DuplicateMatchError
from possum.plans.workspace import new_run_folder
from possum.streaming.by_day import DayTable, merge_by_day
from tests.oracle import normalised

SCHEMA = "id bigint, start timestamp_ntz, total int, loaded_at_ts timestamp"
STAMP = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def day(number, hour=12):
    return dt.datetime(2025, 3, number, hour)


def table_of(spark, rows):
    table = DayTable(spark, f"{new_run_folder(spark, 'test-days')}/t")
    table.replace_days(spark.createDataFrame([(*r, STAMP) for r in rows], SCHEMA))
    return table


def merge(spark, table, rows):
    staged = spark.createDataFrame([(*r, dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)) for r in rows], SCHEMA)
    return merge_by_day(table, staged, ("id",), "loaded_at_ts")


def stored(table):
    return sorted((r.id, r.visit_day.day, r.total, r.loaded_at_ts.month) for r in table.read().collect())


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_stream_by_day_equals_an_upsert(spark, request, folder):
    d = request.getfixturevalue(folder)
    found = jobs.stream_load_by_day(spark, d)
    assert found.where("visit_day IS DISTINCT FROM CAST(start AS DATE)").isEmpty()
    want = load_jobs.upsert(spark, d)
    assert (normalised(map(tuple, found.drop("loaded_at_ts", "visit_day").collect()))
            == normalised(map(tuple, want.drop("loaded_at_ts").collect())))
    known = load_jobs.read_table(spark, d, "raw_transactions").select("id", "loaded_at_ts").distinct()
    assert found.join(known.withColumnRenamed("loaded_at_ts", "given"), "id").where("loaded_at_ts != given").isEmpty()


def test_only_changed_days_are_rewritten(spark):
    table = table_of(spark, [(1, day(1), 5), (2, day(2), 5), (2, day(2), 5), (3, day(3), 5), (4, day(4), 5)])
    before = table.days()
    # 1 is as stored, 2 moves to another day, 3 changes, 9 is new.
    assert merge(spark, table, [(1, day(1), 5), (2, day(5), 5), (3, day(3), 6), (9, day(9), 1)]) == {
        "2025-03-02", "2025-03-03", "2025-03-05", "2025-03-09"}
    after = table.days()
    assert {d for d in before if after.get(d) == before[d]} == {"2025-03-01", "2025-03-04"} and "2025-03-02" not in after
    assert stored(table) == [(1, 1, 5, 1), (2, 5, 5, 1), (2, 5, 5, 1), (3, 3, 6, 1), (4, 4, 5, 1), (9, 9, 1, 6)]
    assert merge(spark, table, [(2, day(5), 5), (9, day(9), 1)]) == set() and table.days() == after
    with pytest.raises(DuplicateMatchError):
        merge(spark, table, [(4, day(4), 1), (4, day(4), 2)])


def test_a_query_for_one_day_reads_that_day_alone(spark):
    table = table_of(spark, [(i, day(i), 5) for i in range(1, 9)])
    assert {os.path.basename(os.path.dirname(os.path.dirname(f))) for f in table.read({"2025-03-04"}).inputFiles()} == {"visit_day=2025-03-04"}
    for rows in (table.read().where(F.col("visit_day") == dt.date(2025, 3, 4)), table.of_days(table.read(), {"2025-03-04"})):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: []" not in plan and "visit_day" in plan.split("PartitionFilters: [")[1].split("]")[0]
