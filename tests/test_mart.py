"""Retention, history, the revenue gap and the sales mart against SQL and their own laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from possum.jobs import bill_revenue, customers
from possum.jobs import load as jobs
from possum.operators import history, mart, reference_sql, retention
from possum.operators.load import DuplicateMatchError
from tests.oracle import assert_same_rows

JOBS = {"customer_retention_cohorts": customers.customer_retention_cohorts, "raw_history": jobs.raw_history,
        "revenue_gap_explained": jobs.revenue_gap_explained}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql(spark, request, name, folder):
    d = request.getfixturevalue(folder)
    assert assert_same_rows(JOBS[name](spark, d), d, reference_sql(name)) > 0


def test_history_closes_opens_and_then_rests(spark):
    schema, first = "id bigint, v string, loaded_at_ts timestamp", dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    store = jobs.new_store(spark, "test-history")
    raw = spark.createDataFrame([(1, "a", first), (1, "a", first), (2, None, first), (3, "c", first), (None, "n", first)], schema)
    store.replace("h", history.first_versions(raw))
    source = spark.createDataFrame([(1, "a"), (2, ""), (4, "d"), (4, "d"), (None, "n")], "id bigint, v string")
    run = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
    assert history.update_history(store, "h", source, run)
    found = sorted((r.id or 0, str(r.v), r.valid_from.month, r.valid_to and r.valid_to.month) for r in store.read("h").collect())
    assert found == [(0, "n", 1, None), (1, "a", 1, None), (2, "", 2, None), (2, "None", 1, 2), (3, "c", 1, 2), (4, "d", 2, None)]
    assert not history.update_history(store, "h", source, dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc))
    with pytest.raises(DuplicateMatchError):
        history.update_history(store, "h", source.union(source.withColumn("v", F.lit("x"))), run)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_facts_add_up_to_the_report(spark, request, folder):
    d = request.getfixturevalue(folder)
    facts = jobs.sales_mart(spark, d)
    assert facts.groupBy("bill_id", "line_id").count().where("count > 1").isEmpty()
    earned = {r[0]: r[1] for r in facts.groupBy("bill_id").agg(F.sum(F.col("revenue") - F.col("goods_discount").cast("double"))).collect()}
    report = {r[0]: float(r[1]) for r in bill_revenue(spark, d).groupBy("bill_id").agg(F.sum("net_revenue")).collect()}
    assert earned == pytest.approx(report, abs=0.01)
    assert facts.where("person_id IS NOT NULL").count() > 0


def test_facts_with_unknown_keys_are_refused(spark):
    store = jobs.new_store(spark, "test-mart")
    store.replace(mart.FACTS, spark.createDataFrame([("1", None, 5)], "store_code string, hanghoa_id bigint, person_id bigint"))
    for name, column in ((mart.STORES, "code string"), (mart.PRODUCTS, "hanghoa_id bigint"), (mart.CUSTOMERS, "id bigint")):
        store.replace(name, spark.createDataFrame([("1",)] if name == mart.STORES else [], column))
    with pytest.raises(mart.UnknownKeyError, match="person_id"):
        mart.check_keys(store)


def test_predicted_returns_beat_the_base_share(spark, sf01):
    cutoff, bill = dt.date(2025, 7, 22), jobs.read_table(spark, sf01, "hoadon")
    found = {r.khachhang_id: r.probability for r in customers.customer_return_prediction(spark, sf01).collect()}
    visits = bill.where("trangthai = 4 AND khachhang_id IS NOT NULL").select("khachhang_id", F.to_date("start").alias("day")).collect()
    assert set(found) == {r.khachhang_id for r in visits if r.day <= cutoff} and all(0 <= p <= 1 for p in found.values())

    def came(after):
        return {r.khachhang_id for r in visits if after < r.day <= after + dt.timedelta(days=90)}

    before = cutoff - dt.timedelta(days=90)
    known = {r.khachhang_id for r in visits if r.day <= before}
    share, later = len(known & came(before)) / len(known), came(cutoff)
    error = sum((p - (c in later)) ** 2 for c, p in found.items())
    assert error <= 1.05 * sum((share - (c in later)) ** 2 for c in found)
    early = bill.where(F.col("start").cast("date") <= F.lit(cutoff))
    assert {r.khachhang_id: r.probability for r in retention.customer_return_prediction(early, cutoff).collect()} == pytest.approx(found)
    assert retention.customer_return_prediction(bill.limit(0), cutoff).count() == 0


def test_predictions_need_no_function_of_the_model(spark, sf01):
    found = customers.customer_return_prediction(spark, sf01)
    assert "UDF" not in found._jdf.queryExecution().optimizedPlan().toString()
