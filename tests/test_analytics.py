"""Analytics jobs against SQL stating each result, and their own invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from possum.jobs import analytics as jobs
from possum.operators import analytics as A

WITH_SQL = ["daily_store_revenue", "monthly_revenue_rollup", "shift_summary", "cashier_monthly",
            "discount_breakdown_monthly", "revenue_running_total", "revenue_year_over_year",
            "negative_net_bills", "bill_value_percentiles", "room_usage",
            "peak_concurrent_rooms", "product_sales_monthly", "top_products_per_store",
            "store_dimension", "vat_rate_profile"]


def test_exact_percentiles_match_brute_force(spark):
    import numpy as np

    values = [("a", float(v)) for v in [5, 1, 3, 3, 9, 10, 2]] + [("b", 7.0), ("c", None)]
    df = spark.createDataFrame(values, "g string, v double")
    got = {r.g: (r.p50, r.p90) for r in
           A.exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}).collect()}
    a = [v for g, v in values if g == "a"]
    assert got["a"] == pytest.approx((np.percentile(a, 50), np.percentile(a, 90)))
    assert got["b"] == (7.0, 7.0)
    assert got.get("c", (None, None)) == (None, None)


def test_exact_percentiles_split_hot_group(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    hot = [("hot", float(v)) for v in rng.integers(0, 400, 3000)]       # many repeats
    rest = [("cold", float(v)) for v in rng.normal(50, 10, 40)] + [(None, 1.0), (None, 4.0)]
    df = spark.createDataFrame(hot + rest, "g string, v double")
    out = A.exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}, parts=6)
    got = {r.g: (r.p50, r.p90) for r in out.collect()}
    for g in ("hot", "cold", None):
        vals = [v for k, v in hot + rest if k == g]
        assert got[g] == pytest.approx((np.percentile(vals, 50), np.percentile(vals, 90)))


def test_peak_counts_half_open_visits(spark):
    import datetime as dt
    ts = dt.datetime
    bills = spark.createDataFrame([
        ("1", ts(2024, 1, 1, 10), ts(2024, 1, 1, 12), 4),
        ("1", ts(2024, 1, 1, 12), ts(2024, 1, 1, 13), 4),   # starts as the first ends
        ("1", ts(2024, 1, 1, 11), ts(2024, 1, 2, 1), 4),    # crosses midnight
        ("1", ts(2024, 1, 1, 11), ts(2024, 1, 1, 10), 4),   # ends before it starts
    ], "cuahang_id string, start timestamp_ntz, finish timestamp_ntz, trangthai int")
    rows = {r.day.isoformat(): (r.peak, r.peak_at) for r in
            A.peak_concurrent_rooms(bills).collect()}
    assert rows["2024-01-01"] == (2, ts(2024, 1, 1, 11))
    assert rows["2024-01-02"] == (1, ts(2024, 1, 2, 0))


def test_rollup_levels_partition_the_report(spark, sf001):
    df = jobs.monthly_revenue_rollup(spark, sf001)
    totals = {r.level: r.bills for r in
              df.groupBy("level").agg(F.sum("bills").alias("bills")).collect()}
    assert totals["store_month"] == totals["store"] == totals["month"] == totals["all"]


def test_basket_pairs_match_brute_force(spark):
    from itertools import combinations

    rows = [(1, 10, 4), (1, 11, 4), (1, 12, 4), (1, 10, 4),       # repeated line
            (2, 10, 4), (2, 11, 4), (3, 11, 4), (3, 12, 4), (3, 13, 9),
            (4, 10, 4), (4, None, 4), (5, 13, 4), (6, 10, 4), (6, 11, 4), (6, 12, 4)]
    line = spark.createDataFrame(rows, "bill_id bigint, hanghoa_id bigint, trangthai int")
    got = {(r.product_a, r.product_b): (r.bills, r.lift) for r in
           A.basket_pairs(line, min_support=0.3).collect()}
    baskets = {}
    for bill, item, status in rows:
        if status == 4 and item is not None:
            baskets.setdefault(bill, set()).add(item)
    total = len(baskets)
    n = {}
    for items in baskets.values():
        for x in items:
            n[x] = n.get(x, 0) + 1
    pairs = {}
    for items in baskets.values():
        for a, b in combinations(sorted(items), 2):
            pairs[(a, b)] = pairs.get((a, b), 0) + 1
    want = {k: (c, c * total / (n[k[0]] * n[k[1]])) for k, c in pairs.items() if c >= 0.3 * total}
    assert want and got.keys() == want.keys()
    for k, (c, lift) in want.items():
        assert got[k][0] == c and got[k][1] == pytest.approx(lift)
