"""What each line and product earned, so that all together earned what the bills did.

A bill's net revenue is known only for the bill. Goods discounts name a line, so
that line bears them. Everything else that stands between the lines' amounts and the
net revenue (tax, surcharge, other discounts, rounding) is shared among the
bill's lines in proportion to their amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.config import PosTables, ReportParams
from possum.functions.timefns import month_start
from possum.operators.report import BILL_KEY, MONEY, report_rows

_BILL = ["store_code", "bill_id"]


def _lines_with_discounts(t: PosTables, p: ReportParams) -> DataFrame:
    """Each valid line of a bill once: what was sold, and the discounts that name it."""
    lines = (t.line.where(F.col("trangthai") == p.status)
             .groupBy(F.col("cuahang_id").alias("store_code"), "bill_id", F.col("id").alias("line_id"))
             .agg(F.max("hanghoa_id").alias("hanghoa_id"), F.max("soluong").alias("quantity"), F.max("thanhtien").alias("amount"),
                  F.count("*").alias("copies")))
    named = (t.discount.where((F.col("trangthai") == p.status) & F.col("code2").isNotNull())
             .groupBy(F.col("cuahang_id").alias("store_code"), "bill_id", F.col("code2").alias("line_id"))
             .agg(F.sum("total").alias("named")))
    # The report subtracts such a discount once for each copy of the line.
    return lines.join(named, [*_BILL, "line_id"], "left").withColumn(
        "named", (F.coalesce("named", F.lit(0)) * F.col("copies").cast("int")).cast(MONEY))


def line_revenue(t: PosTables, p: ReportParams = ReportParams()) -> DataFrame:
    """A row per line sold on the report's bills: the bill key, line_id, hanghoa_id, quantity, amount,
    goods_discount (what the line bears) and revenue (its share of the rest).

    Per bill, revenue less goods_discount adds up to the report's net revenue. What no
    line can bear, as a bill has none or their amounts sum to 0, has a row
    of its own without a line.
    """
    # A bill counts once for each eligible row, and so does each of its discounts.
    bills = report_rows(t, p).groupBy(*BILL_KEY).agg(
        (F.sum("net_revenue") + F.coalesce(F.max("goods"), F.lit(0))).cast("double").alias("shared"), F.sum("invoices").alias("times"))
    lines = _lines_with_discounts(t, p)
    amounts = lines.groupBy(*_BILL).agg(F.sum("amount").cast("double").alias("all_lines"))
    bills = bills.join(amounts, _BILL, "left").withColumn("has_shares", F.coalesce(F.col("all_lines") != 0, F.lit(False)))
    part = F.coalesce(F.col("amount").cast("double"), F.lit(0.0)) / F.col("all_lines")
    sold = bills.join(lines, _BILL).select(
        *BILL_KEY, "line_id", "hanghoa_id", "quantity", "amount",
        (F.col("named") * F.col("times").cast("int")).cast(MONEY).alias("goods_discount"),
        F.when(F.col("has_shares"), F.col("shared") * part).otherwise(0.0).alias("revenue"))
    types = dict(sold.dtypes)
    nothing = [F.lit(None).cast(types[c]).alias(c) for c in ("line_id", "hanghoa_id", "quantity", "amount")]
    rest = bills.where("NOT has_shares").select(*BILL_KEY, *nothing, F.lit(0).cast(MONEY).alias("goods_discount"), F.col("shared").alias("revenue"))
    return sold.unionByName(rest)


def product_net_revenue_monthly(t: PosTables, p: ReportParams = ReportParams()) -> DataFrame:
    """(month, hanghoa_id, net_revenue): the report's net revenue spread over the products sold.

    What no line can bear belongs to the product NULL, as do lines without a product.
    """
    return (line_revenue(t, p).groupBy(month_start("business_date").alias("month"), "hanghoa_id")
            .agg(F.sum(F.col("revenue") - F.col("goods_discount").cast("double")).alias("net_revenue")))
