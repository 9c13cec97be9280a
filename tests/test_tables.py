"""Report jobs run on a folder that holds only the tables they use."""

from __future__ import annotations

import os
import tempfile

import pytest

from possum import jobs
from possum.jobs import analytics

NEEDED = [
    (jobs.eligible_bills, ["cuahang", "ca", "hoadon"]), (jobs.bill_totals, ["cuahang", "ca", "hoadon"]),
    (jobs.customer_discount, ["cuahang", "ca", "hoadon", "hoadon_giamgia"]),
    (jobs.invoice_discount, ["cuahang", "ca", "hoadon", "hoadon_giamgia"]),
    (analytics.room_usage, ["cuahang", "ca", "hoadon"]),
    (analytics.product_sales_monthly, ["hoadon", "hoadon_chitiethanghoa"]),
    (analytics.top_products_per_store, ["hoadon", "hoadon_chitiethanghoa"]),
    (analytics.frequent_products_sketch, ["hoadon", "hoadon_chitiethanghoa"]),
]


@pytest.mark.parametrize("job, tables", NEEDED, ids=lambda v: getattr(v, "__name__", ""))
def test_job_needs_only_its_own_tables(spark, sf001, job, tables):
    folder = tempfile.mkdtemp(prefix="possum-few-tables-")
    for name in tables:
        os.symlink(os.path.join(sf001, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    assert job(spark, folder).count() == job(spark, sf001).count() > 0
