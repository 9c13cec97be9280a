"""Ready-made jobs over a folder of source tables.

Each function takes a SparkSession and the folder that holds the source
tables as Parquet (``<folder>/<table>.parquet``) and returns the job's result
as a DataFrame. They use the default report parameters and the default load
instant (2025-12-01 02:00:00 UTC) so that results are repeatable; the
operators they call take every parameter explicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from possum.config import DEFAULT_RUN_TS, ReportParams
from possum.operators import report
from possum.sources.tables import read_pos_tables, read_table

# --- report ---------------------------------------------------------------


def bill_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Per-bill revenue report with the default stores, dates and status."""
    return report.bill_revenue(read_pos_tables(spark, folder))


def eligible_bills(spark: SparkSession, folder: str) -> DataFrame:
    return report.eligible_bills(read_pos_tables(spark, folder))


def bill_totals(spark: SparkSession, folder: str) -> DataFrame:
    return report.bill_totals(read_pos_tables(spark, folder))


def goods_discount(spark: SparkSession, folder: str) -> DataFrame:
    return report.goods_discount(read_pos_tables(spark, folder))


def customer_discount(spark: SparkSession, folder: str) -> DataFrame:
    return report.customer_discount(read_pos_tables(spark, folder))


def invoice_discount(spark: SparkSession, folder: str) -> DataFrame:
    return report.invoice_discount(read_pos_tables(spark, folder))


def bill_revenue_labelled(spark: SparkSession, folder: str) -> DataFrame:
    """The report with the original Vietnamese column labels."""
    return report.bill_revenue(read_pos_tables(spark, folder), labels=True)


def bill_revenue_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """The report for every store code present, 2024-01-01 to 2025-11-30, status 4."""
    t = read_pos_tables(spark, folder)
    p = ReportParams().with_(stores=None, date_from=dt.date(2024, 1, 1),
                             date_to=dt.date(2025, 11, 30))
    return report.bill_revenue(t, p)


def bill_revenue_vi_order(spark: SparkSession, folder: str) -> DataFrame:
    return report.bill_revenue_vi_order(read_pos_tables(spark, folder))


def bill_revenue_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    return report.bill_revenue_reconcile(read_pos_tables(spark, folder))


def bill_revenue_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """A stored report brought up to date from an empty start; the stored rows."""
    from possum.jobs.load import new_store
    from possum.operators.refresh import refresh_report

    store = new_store(spark, "report-refresh")
    refresh_report(store, "bill_revenue_report", read_pos_tables(spark, folder))
    return store.read_files("bill_revenue_report")
