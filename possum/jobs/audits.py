"""Audit jobs over a folder of source tables and its raw bill copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from possum.operators import audits as A
from possum.operators.load import watermark_of
from possum.sources.tables import read_table

REPEAT_TABLES = ("cuahang", "ca", "hoadon", "hoadon_chitiethanghoa", "hoadon_giamgia",
                 "khachhang", "raw_transactions")


def orphan_bills(spark: SparkSession, folder: str) -> DataFrame:
    """Bills the report drops because their shift is missing or another store's."""
    return A.orphan_bills(read_table(spark, folder, "hoadon"), read_table(spark, folder, "ca"))


def cross_store_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and discounts carrying a store code other than their bill's."""
    return A.cross_store_rows(read_table(spark, folder, "hoadon"),
                              read_table(spark, folder, "hoadon_chitiethanghoa"),
                              read_table(spark, folder, "hoadon_giamgia"))


def double_counted_discounts(spark: SparkSession, folder: str) -> DataFrame:
    """Customer or invoice discounts the report subtracts twice."""
    return A.double_counted_discounts(read_table(spark, folder, "hoadon_chitiethanghoa"),
                                      read_table(spark, folder, "hoadon_giamgia"))


def dangling_goods_discounts(spark: SparkSession, folder: str) -> DataFrame:
    """Discounts whose line reference the report cannot use."""
    return A.dangling_goods_discounts(read_table(spark, folder, "hoadon_chitiethanghoa"),
                                      read_table(spark, folder, "hoadon_giamgia"))


def repeated_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated ids and exact copies per source table and the raw bill copy."""
    return A.repeated_rows_report({n: read_table(spark, folder, n) for n in REPEAT_TABLES})


def bill_time_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Bills with open, negative or overlong visits, or entered late."""
    return A.bill_time_anomalies(read_table(spark, folder, "hoadon"))


def bill_subtotal_check(spark: SparkSession, folder: str) -> DataFrame:
    """Bills whose recorded subtotal differs from their valid lines."""
    return A.bill_subtotal_check(read_table(spark, folder, "hoadon"),
                                 read_table(spark, folder, "hoadon_chitiethanghoa"))


def raw_source_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Per bill id: missing from raw, gone from source, stale or the same."""
    return A.raw_source_diff(read_table(spark, folder, "hoadon"),
                             read_table(spark, folder, "raw_transactions"))


def missed_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Source bills the incremental loads can no longer pick up."""
    raw = read_table(spark, folder, "raw_transactions")
    return A.missed_late_rows(read_table(spark, folder, "hoadon"), raw, watermark_of(raw).cutoff)
