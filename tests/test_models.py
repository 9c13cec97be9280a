"""Sketches, graph ranks, clusters and forecasts: SQL where the result is fixed,
brute force, error bounds or held-out accuracy where it is not."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from possum.jobs import analytics, customers
from possum.operators import analytics as A
from possum.operators import graphs as G
from possum.operators import reference_sql
from possum.sources.tables import read_table
from tests.oracle import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("name", ["customer_identity_resolution", "frequent_products_sketch"])
def test_fixed_results_match_sql(spark, request, folder, name):
    d = request.getfixturevalue(folder)
    job = getattr(customers, name, None) or getattr(analytics, name)
    assert_same_rows(job(spark, d), d, reference_sql(name))


def test_components_follow_long_chains(spark):
    # A chain 1-2-3-...-40 through alternating shared keys, plus a loner.
    edges = [(i, f"k{i}") for i in range(1, 41)] + [(i + 1, f"k{i}") for i in range(1, 40)]
    e = spark.createDataFrame(edges, "node bigint, key string")
    nodes = spark.createDataFrame([(i,) for i in range(1, 42)], "node bigint")
    got = {r.node: r.label for r in G.connected_min_ids(nodes, e).collect()}
    assert all(got[i] == 1 for i in range(1, 41)) and got[41] == 41


def test_distinct_customer_estimate_within_ten_percent(spark, sf01):
    got = analytics.approx_monthly_customers(spark, sf01).collect()
    _, exact = duckdb_rows(sf01, """
        SELECT cuahang_id, date_trunc('month', start)::DATE, count(DISTINCT khachhang_id), count(*)
        FROM hoadon WHERE trangthai = 4 AND khachhang_id IS NOT NULL GROUP BY ALL""")
    want = {(s, m): (c, b) for s, m, c, b in exact}
    assert len(got) == len(want)
    for r in got:
        c, b = want[(r.cuahang_id, r.month)]
        assert abs(r.customers_approx - c) <= 0.1 * c and r.bills == b


def test_quantile_estimates_within_one_percent_of_rank(spark, sf01):
    report = analytics._report(spark, sf01)
    values = {}
    for r in report.select("store_code", F.col("gross_sales").cast("double").alias("g")).collect():
        values.setdefault(r.store_code, []).append(r.g)
    for r in A.approx_bill_value_quantiles(report).collect():
        v = sorted(values[r.store_code])
        n = len(v)
        assert r.bills == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = v[max(1, math.floor((q - 0.01) * n)) - 1]
            hi = v[min(n, math.ceil((q + 0.01) * n)) - 1]
            assert lo <= est <= hi


def _brute_force_pagerank(pairs_by_bill, damping=0.85):
    nodes = sorted({p for ps in pairs_by_bill.values() for p in ps})
    idx = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for ps in pairs_by_bill.values():
        for a in ps:
            for b in ps:
                if a != b:
                    w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += r[i] * w[i] / out[i]
            else:
                flow += r[i] / n
        nr = (1 - damping) / n + damping * flow
        if np.abs(nr - r).sum() < 1e-14:
            r = nr
            break
        r = nr
    return dict(zip(nodes, r))


def test_pagerank_equals_brute_force(spark, sf001):
    lines = read_table(spark, sf001, "hoadon_chitiethanghoa")
    baskets = {}
    for r in (lines.where("trangthai = 4 AND hanghoa_id IS NOT NULL")
              .select("bill_id", "hanghoa_id").distinct().collect()):
        baskets.setdefault(r.bill_id, set()).add(r.hanghoa_id)
    want = _brute_force_pagerank(baskets)
    got = {r.hanghoa_id: r.rank for r in G.product_affinity_rank(lines).collect()}
    assert set(got) == set(want)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-8)


def test_bills_with_equal_products_are_ranked_as_one_row(spark, monkeypatch):
    kept, cut = [], G._cut
    monkeypatch.setattr(G, "_cut", lambda df: kept.append(cut(df)) or kept[-1])
    lines = spark.range(300).selectExpr("id % 100 AS bill_id", "id % 100 % 2 + id DIV 100 AS hanghoa_id", "4 AS trangthai")
    ranks = {r.hanghoa_id: r.bills for r in G.product_affinity_rank(lines).collect()}
    assert ranks == {0: 50, 1: 100, 2: 100, 3: 50}
    assert max(df.count() for df in kept[:3]) <= 4


def test_kmeans_assigns_each_customer_to_its_nearest_centre(spark, sf01):
    from possum.operators import customers as C

    ltv = customers.customer_lifetime_value(spark, sf01)
    model, assigned = C.fit_clusters(ltv)
    centres = np.array(model.stages[-1].clusterCenters())
    rows = assigned.select("_features", "cluster").collect()
    assert len(rows) == ltv.count() and len(centres) == 5
    for r in rows:
        d = ((centres - r["_features"].toArray()) ** 2).sum(axis=1)
        assert d[r.cluster] <= d.min() + 1e-9
    assert len({r.cluster for r in rows}) >= 2
    out = customers.customer_clusters_kmeans(spark, sf01)
    assert out.columns == ["khachhang_id", "cluster", "recency_days", "visits", "gross"]


def test_forecast_beats_the_seasonal_naive_on_held_out_days(spark, sf01):
    daily = A.daily_store_revenue(analytics._report(spark, sf01))
    fc = A.store_revenue_forecast(daily, "2025-09-22")
    actual = {(r.store_code, r.business_date): float(r.gross_sales) for r in daily.collect()}
    rows = fc.collect()
    assert rows and all(r.forecast >= 0 for r in rows)
    import datetime as dt
    ours = naive = 0.0
    for r in rows:
        a = actual.get((r.store_code, r.business_date), 0.0)
        d = r.business_date
        # the same weekday in the last training week (2025-09-16 to 2025-09-22)
        last_week = d - dt.timedelta(days=7 * math.ceil((d - dt.date(2025, 9, 22)).days / 7))
        ours += abs(r.forecast - a)
        naive += abs(actual.get((r.store_code, last_week), 0.0) - a)
    assert ours <= naive


def test_forecast_follows_the_week_and_ignores_a_single_feast(spark):
    # Made up for the test: sales rise over the week; one Wednesday is a feast, and the future is far higher.
    first, cutoff = dt.date(2025, 6, 2), dt.date(2025, 9, 21)
    days = [first + dt.timedelta(days=i) for i in range(150)]
    sales = {d: 100.0 * (d.weekday() + 1) for d in days} | {dt.date(2025, 9, 3): 9e6}
    daily = spark.createDataFrame([("4", d, 1e9 if d > cutoff else v) for d, v in sales.items()] + [("9", first, 5.0)],
                                  "store_code string, business_date date, gross_sales double")
    rows = A.store_revenue_forecast(daily, cutoff.isoformat()).collect()
    assert len(rows) == 28 and {r.store_code for r in rows} == {"4"}
    assert all(r.forecast == 100.0 * (r.business_date.weekday() + 1) for r in rows)
