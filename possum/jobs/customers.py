"""Customer jobs over a folder of source tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from possum.operators import customers as C
from possum.operators import retention
from possum.sources.tables import read_table


def customer_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with tidy names, one phone format and lower-case e-mails."""
    return C.customer_clean(read_table(spark, folder, "khachhang"))


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Per known customer: first and last visit, visits, gross spend, home store."""
    return C.customer_lifetime_value(read_table(spark, folder, "hoadon"),
                                     read_table(spark, folder, "khachhang"))


def customer_rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and spend scores 1-5 per known customer, and the segment."""
    return C.customer_rfm_segments(customer_lifetime_value(spark, folder))


def customer_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """One person id per customer row, linked through shared phones or e-mails."""
    from possum.operators.graphs import customer_identity_resolution as resolve

    return resolve(read_table(spark, folder, "khachhang"))


def customer_clusters_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Five behaviour groups of known customers by recency, frequency and spend."""
    return C.customer_clusters_kmeans(customer_lifetime_value(spark, folder))


def customer_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Of the customers of each first month, the share that came again in every later month."""
    return retention.customer_retention_cohorts(read_table(spark, folder, "hoadon"))


def customer_return_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each known customer is to come within 90 days after 22 July 2025."""
    return retention.customer_return_prediction(read_table(spark, folder, "hoadon"), dt.date(2025, 7, 22))
