"""Analytics jobs over a folder of source tables, with the default report scope."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from possum.operators import analytics as A
from possum.operators import product_revenue
from possum.operators.report import report_rows
from possum.sources.tables import read_pos_tables, read_table


def _report(spark: SparkSession, folder: str) -> DataFrame:
    return report_rows(read_pos_tables(spark, folder))


def daily_store_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and business date: bills, guests, gross, net and discounts."""
    return A.daily_store_revenue(_report(spark, folder))


def monthly_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Store-month gross and net with store, month and grand subtotals."""
    return A.monthly_revenue_rollup(_report(spark, folder))


def shift_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid shift in scope: cashier, bills, guests, gross and net."""
    return A.shift_summary(read_pos_tables(spark, folder))


def cashier_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Per cashier and month: shifts, bills, gross, net and discount share."""
    return A.cashier_monthly(A.shift_summary(read_pos_tables(spark, folder)))


def discount_breakdown_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and month: the three discount sums and their share of gross."""
    return A.discount_breakdown_monthly(_report(spark, folder))


def revenue_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Per store: running and seven-day net revenue by business date."""
    return A.revenue_running_total(A.daily_store_revenue(_report(spark, folder)))


def revenue_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and month: net revenue, a year earlier, growth and rank."""
    return A.revenue_year_over_year(A.monthly_revenue_rollup(_report(spark, folder)))


def negative_net_bills(spark: SparkSession, folder: str) -> DataFrame:
    """Report bills whose discounts exceed their gross sales."""
    return A.negative_net_bills(_report(spark, folder))


def bill_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per store: exact median and p90 of gross sales, median visit hours."""
    return A.bill_value_percentiles(_report(spark, folder))


def room_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Per store, room and business date: visits, open visits and hours."""
    return A.room_usage(read_pos_tables(spark, folder))


def peak_concurrent_rooms(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and day: the most visits in progress at once and when first."""
    return A.peak_concurrent_rooms(read_table(spark, folder, "hoadon"))


def product_sales_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and month: display name, lines, quantity and amount."""
    return A.product_sales_monthly(read_pos_tables(spark, folder))


def product_net_revenue_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """The report's net revenue by product and month; each month adds up to the report's."""
    return product_revenue.product_net_revenue_monthly(read_pos_tables(spark, folder))


def top_products_per_store(spark: SparkSession, folder: str) -> DataFrame:
    """Per store: the ten goods with the largest amount, room time excluded."""
    return A.top_products_per_store(read_pos_tables(spark, folder))


def store_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One clean row per store code."""
    return A.store_dimension(read_table(spark, folder, "cuahang"))


def vat_rate_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and VAT rate: bills, VAT and subtotal of valid bills."""
    return A.vat_rate_profile(read_table(spark, folder, "hoadon"))


def product_name_canonical(spark: SparkSession, folder: str) -> DataFrame:
    """One display name per product from the names typed on lines."""
    return A.product_name_canonical(read_table(spark, folder, "hoadon_chitiethanghoa"))


def basket_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Product pairs on at least 1% of bills, with support, confidence and lift."""
    return A.basket_pairs(read_table(spark, folder, "hoadon_chitiethanghoa"))


AUDIT_SEED = 20251021


def bill_audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 50 random report bills per store, fixed by the audit seed."""
    return A.bill_audit_sample(_report(spark, folder), AUDIT_SEED)


def daily_revenue_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Store days far from the median of the same weekday's last eight weeks."""
    return A.daily_revenue_anomalies(A.daily_store_revenue(_report(spark, folder)))


def approx_monthly_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct known customers per store and month."""
    return A.approx_monthly_customers(read_table(spark, folder, "hoadon"))


def approx_bill_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p90 and p99 of gross sales per bill, per store."""
    return A.approx_bill_value_quantiles(_report(spark, folder))


def frequent_products_sketch(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, products on at least 1% of valid lines."""
    return A.frequent_products_sketch(read_pos_tables(spark, folder))


FORECAST_CUTOFF = "2025-09-22"


def store_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Daily gross sales per store for the 28 days after the forecast cutoff."""
    return A.store_revenue_forecast(A.daily_store_revenue(_report(spark, folder)),
                                    FORECAST_CUTOFF)


def product_affinity_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted PageRank of products on the co-purchase graph."""
    from possum.operators.graphs import product_affinity_rank as rank

    return rank(read_table(spark, folder, "hoadon_chitiethanghoa"))
