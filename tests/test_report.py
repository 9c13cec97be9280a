"""The bill revenue report and its parts against SQL stating each one."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest

from possum import jobs
from possum.config import PosTables
from possum.operators import report
from possum.plans import workspace
from possum.sources import read_pos_tables

REPORT_PARTS = ["eligible_bills", "bill_totals", "goods_discount", "customer_discount",
                "invoice_discount", "bill_revenue", "bill_revenue_by_period",
                "bill_revenue_labelled", "bill_revenue_vi_order", "bill_revenue_reconcile"]


def test_report_is_sorted_by_branch(spark, sf001):
    rows = jobs.bill_revenue(spark, sf001).collect()
    branches = [r["branch"] for r in rows]
    assert branches == sorted(branches)
    assert len(rows) > 0


def test_reconcile_gap_is_zero(spark, sf01):
    df = jobs.bill_revenue_reconcile(spark, sf01)
    assert df.where("gap != 0").count() == 0
    assert df.count() == jobs.bill_revenue(spark, sf01).count()


def test_vietnamese_order_puts_accented_letters_beside_their_base(spark):
    # Made up for the test, one shift and one bill for each store; the last name is in decomposed Unicode.
    names = ["Em", "Đà", "Da", "Ân", "An", "Băng", "E\u0302m"]
    day, codes = dt.datetime(2025, 3, 1, 12), [str(i) for i in (1, 4, 5, 6, 7, 9, 10)]
    store = spark.createDataFrame([(c, n, 4) for c, n in zip(codes, names)], "code string, name string, trangthai int")
    shift = spark.createDataFrame([(i, c, day, 4) for i, c in enumerate(codes)], "id bigint, cuahang_id string, date timestamp_ntz, trangthai int")
    money = [Decimal(5)] * 4
    bill = spark.createDataFrame(
        [(i, c, i, 1, day, day, 2, *money, 4) for i, c in enumerate(codes)],
        "id bigint, cuahang_id string, ca_id bigint, room_id int, start timestamp_ntz, finish timestamp_ntz, guests int, "
        "sum decimal(19,4), total decimal(19,4), vat decimal(19,4), phuphi decimal(19,4), trangthai int")
    line = spark.createDataFrame([], "id bigint, bill_id bigint, cuahang_id string, trangthai int")
    discount = spark.createDataFrame([], "bill_id bigint, cuahang_id string, code1 int, code2 bigint, total decimal(19,4), trangthai int")
    rows = report.bill_revenue_vi_order(PosTables(store, shift, bill, line, discount)).collect()
    assert [r.branch for r in rows] == ["An", "Ân", "Băng", "Da", "Đà", "Em", "E\u0302m"]


def test_gap_between_reports_gets_more_parts_for_more_bills(spark, sf001, monkeypatch):
    monkeypatch.setattr(workspace, "ROWS_A_PART", 100)
    t = read_pos_tables(spark, sf001)
    parts = -(-report.HELD * t.bill.count() // 100)
    plan = report.revenue_gap_explained(t, t)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(rf"hashpartitioning\(store_code#\d+, bill_id#\d+L?, {parts}\)", plan)) == 4
