"""Customer and product queries against SQL, and the sampling rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from possum.jobs import analytics, customers
from possum.operators import analytics as A
from possum.operators import customers as C
from possum.operators import reference_sql
from tests.oracle import assert_same_rows

JOBS = {"customer_clean": customers.customer_clean,
        "customer_lifetime_value": customers.customer_lifetime_value,
        "customer_rfm_segments": customers.customer_rfm_segments,
        "product_name_canonical": analytics.product_name_canonical,
        "basket_pairs": analytics.basket_pairs,
        "daily_revenue_anomalies": analytics.daily_revenue_anomalies}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql(spark, sf01, name):
    assert_same_rows(JOBS[name](spark, sf01), sf01, reference_sql(name))


@pytest.mark.parametrize("name", sorted(JOBS))
def test_on_odd_rows(spark, odd, name):
    assert_same_rows(JOBS[name](spark, odd), odd, reference_sql(name))


def test_count_below_is_exact_across_buckets(spark):
    values = [(i, v) for i, v in enumerate([5, 1, 3, 3, 9, 10, 2, 2, 2, None] * 7)]
    df = spark.createDataFrame(values, "id int, v int")
    got = {r.id: r.below for r in C.count_below(df, "v", "below", buckets=4).collect()}
    for i, v in values:
        if v is None:
            assert got[i] is None
        else:
            assert got[i] == sum(1 for _, w in values if w is not None and w < v)


def test_clean_names_agree_across_case_spacing_and_unicode_form(spark):
    # Made-up customer names for the test.
    df = spark.createDataFrame(
        [(1, "  nguyễn   VĂN  an "), (2, "Nguyễn Văn An"), (3, "đỗ thị  bình")],
        "id bigint, ten_khach_hang string")
    df = (df.withColumn("so_dien_thoai", F.lit("+84 912 345 678"))
          .withColumn("email", F.lit(" A@B.VN ")).withColumn("ngay_sinh", F.lit(None).cast("date"))
          .withColumn("diem_tich_luy", F.lit(1)).withColumn("cuahang_id", F.lit("4"))
          .withColumn("created_date", F.lit(None).cast("timestamp_ntz")))
    rows = {r.id: r for r in C.customer_clean(df).collect()}
    assert rows[1].name == rows[2].name == "Nguyễn Văn An"
    assert rows[3].name == "Đỗ Thị Bình"
    assert rows[1].phone == "0912345678" and rows[1].email == "a@b.vn"


def test_audit_sample_size_and_reproducibility(spark, sf01):
    report = analytics._report(spark, sf01)
    one = A.bill_audit_sample(report, 7)
    again = sorted(map(tuple, A.bill_audit_sample(report, 7).collect()))
    assert sorted(map(tuple, one.collect())) == again
    sizes = {r.store_code: r.n for r in one.groupBy("store_code")
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    totals = {r.store_code: r.n for r in report.groupBy("store_code")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert sizes == {s: min(50, n) for s, n in totals.items()}
    assert one.join(report, ["store_code", "business_date", "bill_id"], "left_anti").count() == 0
    other = sorted(map(tuple, A.bill_audit_sample(report, 8).collect()))
    assert other != again
