"""Audit jobs against SQL stating each result."""

from __future__ import annotations

import pytest

from possum.jobs import audits as jobs
from possum.operators import audits as A
from possum.operators import reference_sql
from tests.oracle import assert_same_rows

WITH_SQL = ["orphan_bills", "cross_store_rows", "double_counted_discounts",
            "dangling_goods_discounts", "repeated_rows_report", "bill_time_anomalies",
            "bill_subtotal_check", "raw_source_diff", "missed_late_rows"]


@pytest.mark.parametrize("name", WITH_SQL)
def test_audit_job_matches_sql(spark, sf01, name):
    df = getattr(jobs, name)(spark, sf01)
    assert_same_rows(df, sf01, reference_sql(name))


@pytest.mark.parametrize("name", WITH_SQL)
def test_audit_job_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert_same_rows(df, odd, reference_sql(name))


def test_repeated_rows_counts_nulls_and_copies(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (1, "b"), (2, "c"), (None, "x"), (None, "x")],
        "id bigint, v string")
    r = A.repeated_rows(df, "t").first()
    assert (r.rows, r.distinct_ids, r.repeated_ids, r.extra_rows, r.null_ids, r.exact_copies) == \
        (6, 2, 1, 2, 2, 2)


def test_raw_source_diff_treats_null_as_equal(spark):
    src = spark.createDataFrame([(1, None, "x"), (2, 5, "y"), (3, 1, "z")],
                                "id bigint, a int, b string")
    raw = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (2, 6, "y"), (4, 0, "w")],
                                "id bigint, a int, b string")
    got = {r.id: (r.status, r.raw_rows, list(r.differing))
           for r in A.raw_source_diff(src, raw).collect()}
    assert got == {1: ("same", 2, []), 2: ("stale", 1, ["a"]), 3: ("missing_in_raw", 0, []),
                   4: ("gone_from_source", 1, [])}
