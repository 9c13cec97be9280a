"""Per-bill revenue report.

The report joins valid stores, shifts and bills for a list of store codes and
a range of business dates (the date part of the shift's start), sums each
bill, and subtracts three kinds of discount:

* goods discounts: valid discounts whose ``code2`` names a valid line of the
  same bill and store, whatever their kind;
* customer discounts: valid discounts of kind 3;
* invoice discounts: valid discounts of kind 4.

The kinds overlap on purpose: a kind-3 or kind-4 discount that also names a
line is subtracted twice. Subtotal, VAT and surcharge are each summed and
rounded half away from zero before they are added; discounts are never
rounded. Repeated input rows multiply sums exactly as a join would.

Plan shape. The bill side is one join of bills with shifts (on store and shift
id) and stores (a fixed, tiny dimension), aggregated per bill. The three
discount amounts are computed in one pass over the discounts: goods discounts
come from an inner join with the valid lines on (store, bill, line id),
customer and invoice amounts from the same discount rows, and one aggregate per
(store, bill) combines them before a single left join onto the bill totals.
Nothing here collects data to the driver or uses a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from possum.config import (CUSTOMER_DISCOUNT, INVOICE_DISCOUNT, PosTables,
                           ReportParams)
from possum.plans.workspace import dealt

# Some ten sorts and aggregates hold a bill at once, so it counts for so many plain rows in a task.
HELD = 4

MONEY = "decimal(38,4)"
BILL_KEY = ["store_code", "business_date", "bill_id"]
TOTALS_GROUP = ["store_code", "branch", "business_date", "bill_id", "room", "start", "finish"]

REPORT_COLUMNS = ["bill_id", "store_code", "branch", "room", "business_date", "guests",
                  "total", "vat", "surcharge", "net_revenue", "gross_sales", "start", "finish"]

# Vietnamese column labels of the original report, in report order.
VIETNAMESE_LABELS = {
    "store_code": "code", "branch": "Chi nhánh", "room": "Phòng", "business_date": "Ngày",
    "guests": "Số khách", "surcharge": "phuphi", "net_revenue": "Doanh Thu",
    "gross_sales": "Doanh Số",
}


def in_scope(code: F.Column, p: ReportParams) -> F.Column:
    """Store-code filter of the report; ``stores=None`` means every code."""
    return F.lit(True) if p.stores is None else code.isin(list(p.stores))


def _stores(t: PosTables, p: ReportParams) -> DataFrame:
    return (t.store
            .where((F.col("trangthai") == p.status) & in_scope(F.col("code"), p))
            .select(F.col("code").alias("store_code"), F.col("name").alias("branch")))


def _shifts(t: PosTables, p: ReportParams, extra: tuple[str, ...] = (),
            distinct: bool = False) -> DataFrame:
    business_date = F.col("date").cast("date")
    shifts = t.shift.dropDuplicates() if distinct else t.shift
    return (shifts
            .where((F.col("trangthai") == p.status)
                   & in_scope(F.col("cuahang_id"), p)
                   & business_date.between(F.lit(p.date_from), F.lit(p.date_to)))
            .select(F.col("id").alias("shift_id"), F.col("cuahang_id").alias("store_code"),
                    business_date.alias("business_date"), *extra))


def eligible_rows(t: PosTables, p: ReportParams = ReportParams(),
                  shift_extra: tuple[str, ...] = (), distinct_shifts: bool = False) -> DataFrame:
    """Bills x shifts x stores, all valid, in scope; keeps ``shift_id``.

    With ``distinct_shifts`` repeated shift rows (identical copies) count once,
    so each bill appears once; the report itself keeps the repeats.
    """
    bills = (t.bill
             .where((F.col("trangthai") == p.status) & in_scope(F.col("cuahang_id"), p))
             .select(F.col("id").alias("bill_id"), F.col("cuahang_id").alias("store_code"),
                     F.col("ca_id").alias("shift_id"), F.col("room_id").alias("room"),
                     "start", "finish", "guests", "sum", "total", "vat", "phuphi"))
    return (bills
            .join(_shifts(t, p, shift_extra, distinct_shifts), ["store_code", "shift_id"])
            .join(_stores(t, p), "store_code"))


def eligible_bills(t: PosTables, p: ReportParams = ReportParams()) -> DataFrame:
    """One row per (store, shift, bill) combination in scope, all three valid."""
    return eligible_rows(t, p).select(
        "bill_id", "store_code", "branch", "business_date", "room", "start", "finish",
        "guests", "sum", "total", "vat", "phuphi")


def _round_sum(col: str) -> F.Column:
    return F.round(F.sum(col), 0).cast(MONEY)


def _totals_from(eligible: DataFrame) -> DataFrame:
    return (eligible
            .groupBy(*TOTALS_GROUP)
            .agg(F.count("bill_id").alias("invoices"),
                 F.sum("guests").cast("bigint").alias("guests"),
                 _round_sum("sum").alias("subtotal"),
                 _round_sum("total").alias("total"),
                 _round_sum("vat").alias("vat"),
                 _round_sum("phuphi").alias("surcharge")))


def bill_totals(t: PosTables, p: ReportParams = ReportParams()) -> DataFrame:
    """Per bill: bill rows, guests, and subtotal, total, VAT, surcharge rounded to units."""
    return _totals_from(eligible_rows(t, p))


def _valid_discounts(t: PosTables, p: ReportParams) -> DataFrame:
    return (t.discount
            .where((F.col("trangthai") == p.status) & in_scope(F.col("cuahang_id"), p))
            .select(F.col("cuahang_id").alias("store_code"), "bill_id", "code1", "code2", "total"))


def _valid_lines(t: PosTables, p: ReportParams) -> DataFrame:
    return (t.line
            .where((F.col("trangthai") == p.status) & in_scope(F.col("cuahang_id"), p))
            .select(F.col("cuahang_id").alias("store_code"), "bill_id", F.col("id").alias("code2")))


def _by_bill(rows: DataFrame, bills: int | None) -> DataFrame:
    """``rows`` partitioned by bill, into parts that do not grow with the table if the number of ``bills`` is given."""
    keys = ["store_code", "bill_id"]
    return rows.repartition(*keys) if bills is None else dealt(rows, HELD * bills, *keys)


def discount_amounts(t: PosTables, p: ReportParams = ReportParams(), bills: int | None = None) -> DataFrame:
    """Per (store_code, bill_id): goods, customer and invoice discount sums in one pass.

    Each ``has_*`` flag says whether at least one qualifying row exists, which
    separates "no discount" from "discounts whose amounts are all NULL".
    """
    d = _valid_discounts(t, p)
    goods = (d.where(F.col("code2").isNotNull())
             .join(_valid_lines(t, p), ["store_code", "bill_id", "code2"])
             .select("store_code", "bill_id", F.col("total").alias("g"),
                     F.lit(None).cast("decimal(19,4)").alias("c"),
                     F.lit(None).cast("decimal(19,4)").alias("i"),
                     F.lit(1).alias("kind")))
    kinds = (d.where(F.col("code1").isin(CUSTOMER_DISCOUNT, INVOICE_DISCOUNT))
             .select("store_code", "bill_id",
                     F.lit(None).cast("decimal(19,4)").alias("g"),
                     F.when(F.col("code1") == CUSTOMER_DISCOUNT, F.col("total")).alias("c"),
                     F.when(F.col("code1") == INVOICE_DISCOUNT, F.col("total")).alias("i"),
                     F.when(F.col("code1") == CUSTOMER_DISCOUNT, 3).otherwise(4).alias("kind")))
    every = goods.unionByName(kinds)
    return ((every if bills is None else _by_bill(every, bills))
            .groupBy("store_code", "bill_id")
            .agg(F.sum("g").alias("goods"), F.sum("c").alias("customer"),
                 F.sum("i").alias("invoice"),
                 F.max(F.col("kind") == 1).alias("has_goods"),
                 F.max(F.col("kind") == 3).alias("has_customer"),
                 F.max(F.col("kind") == 4).alias("has_invoice")))


def _eligible_keys(t: PosTables, p: ReportParams) -> DataFrame:
    """Eligible rows per bill key (a bill counts once per matching shift/store row)."""
    return (eligible_rows(t, p)
            .groupBy(*BILL_KEY).agg(F.count(F.lit(1)).alias("k")))


def _by_kind(t: PosTables, p: ReportParams, kind: int, out: str) -> DataFrame:
    amounts = (_valid_discounts(t, p).where(F.col("code1") == kind)
               .groupBy("store_code", "bill_id").agg(F.sum("total").alias("amount")))
    return (_eligible_keys(t, p).join(amounts, ["store_code", "bill_id"])
            .select(*BILL_KEY, (F.col("amount") * F.col("k").cast("int")).cast(MONEY).alias(out)))


def goods_discount(t: PosTables, p: ReportParams = ReportParams()) -> DataFrame:
    """Per bill key: sum of valid discounts pointing at a valid line of the bill."""
    amounts = discount_amounts(t, p).where("has_goods")
    return (_eligible_keys(t, p).join(amounts, ["store_code", "bill_id"])
            .select(*BILL_KEY, (F.col("goods") * F.col("k").cast("int")).cast(MONEY).alias("goods_discount")))


def customer_discount(t: PosTables, p: ReportParams = ReportParams()) -> DataFrame:
    """Per bill key: sum of valid kind-3 discounts of the bill."""
    return _by_kind(t, p, CUSTOMER_DISCOUNT, "customer_discount")


def invoice_discount(t: PosTables, p: ReportParams = ReportParams()) -> DataFrame:
    """Per bill key: sum of valid kind-4 discounts of the bill."""
    return _by_kind(t, p, INVOICE_DISCOUNT, "invoice_discount")


def report_rows(t: PosTables, p: ReportParams = ReportParams(),
                shift_extra: tuple[str, ...] = (), bills: int | None = None) -> DataFrame:
    """Unsorted report rows with the per-bill discount amounts still attached.

    Columns: the report's 13 plus ``subtotal``, ``invoices``, ``goods``,
    ``customer``, ``invoice`` (amounts as subtracted, NULL when absent) and any
    ``shift_extra`` columns of the shift (with ``shift_id``). Given the number of
    ``bills``, a table with more of them gets more parts, not larger ones.
    """
    eligible = eligible_rows(t, p, shift_extra)
    # One shuffle on (store_code, bill_id) serves the per-bill aggregate, the
    # per-bill-key window and the join with the discount amounts.
    eligible = _by_bill(eligible, bills)
    group = TOTALS_GROUP + (["shift_id", *shift_extra] if shift_extra else [])
    totals = (eligible
              .groupBy(*group)
              .agg(F.count("bill_id").alias("invoices"),
                   F.sum("guests").cast("bigint").alias("guests"),
                   _round_sum("sum").alias("subtotal"),
                   _round_sum("total").alias("total"),
                   _round_sum("vat").alias("vat"),
                   _round_sum("phuphi").alias("surcharge")))
    # A discount counts once for every eligible row of its bill key.
    k = F.sum("invoices").over(Window.partitionBy(*BILL_KEY)).cast("int")
    amounts = discount_amounts(t, p, bills).drop("has_goods", "has_customer", "has_invoice")
    joined = totals.withColumn("k", k).join(amounts, ["store_code", "bill_id"], "left")
    zero = F.lit(0).cast(MONEY)
    gross = (F.coalesce(F.col("subtotal"), zero) + F.coalesce(F.col("vat"), zero)
             + F.coalesce(F.col("surcharge"), zero)).cast(MONEY)
    goods = (F.col("goods") * F.col("k")).cast(MONEY)
    customer = (F.col("customer") * F.col("k")).cast(MONEY)
    invoice = (F.col("invoice") * F.col("k")).cast(MONEY)
    net = (gross - F.coalesce(goods, zero) - F.coalesce(customer, zero)
           - F.coalesce(invoice, zero)).cast(MONEY)
    extra = ["shift_id", *shift_extra] if shift_extra else []
    return joined.select(
        "bill_id", "store_code", "branch", "room", "business_date", "guests",
        "total", "vat", "surcharge", net.alias("net_revenue"), gross.alias("gross_sales"),
        "start", "finish", "subtotal", "invoices",
        goods.alias("goods"), customer.alias("customer"), invoice.alias("invoice"), *extra)


def bill_revenue(t: PosTables, p: ReportParams = ReportParams(), *,
                 labels: bool = False, sort: bool = True) -> DataFrame:
    """The bill revenue report: 13 columns, one row per bill totals row, by branch.

    Rows are sorted by branch in code-point order, ties by the bill key. With
    ``labels=True`` the columns carry the original Vietnamese labels.
    """
    rows = report_rows(t, p).select(*REPORT_COLUMNS)
    if sort:
        rows = rows.orderBy("branch", *BILL_KEY)
    if labels:
        rows = rows.select(*[F.col(c).alias(VIETNAMESE_LABELS.get(c, c)) for c in REPORT_COLUMNS])
    return rows


def bill_revenue_vi_order(t: PosTables, p: ReportParams = ReportParams()) -> DataFrame:
    """The report sorted by branch as Vietnamese readers expect.

    Branch names are compared after NFC under the Vietnamese collation at
    secondary strength, case-insensitive; ties by store code, date and bill.
    The sort key is built on the store dimension (a few rows), so the Python
    normaliser never touches report rows.
    """
    from possum.functions.text import nfc

    keys = (_stores(t, p).select("store_code", "branch").distinct()
            .withColumn("_sort", F.collate(nfc(F.col("branch")), "vi_CI")))
    return (report_rows(t, p).select(*REPORT_COLUMNS)
            .join(keys, ["store_code", "branch"], "left")
            .orderBy(F.col("_sort"), *BILL_KEY)
            .select(*REPORT_COLUMNS))


def bill_revenue_reconcile(t: PosTables, p: ReportParams = ReportParams()) -> DataFrame:
    """Per report row: the three discounts, their sum and gross - net - sum (0 if right)."""
    zero = F.lit(0).cast(MONEY)
    rows = report_rows(t, p)
    goods = F.coalesce(F.col("goods"), zero)
    customer = F.coalesce(F.col("customer"), zero)
    invoice = F.coalesce(F.col("invoice"), zero)
    total = (goods + customer + invoice).cast(MONEY)
    return rows.select(
        "store_code", "business_date", "bill_id",
        goods.cast(MONEY).alias("goods"), customer.cast(MONEY).alias("customer"),
        invoice.cast(MONEY).alias("invoice"), total.alias("discount_total"),
        (F.col("gross_sales") - F.col("net_revenue") - total).cast(MONEY).alias("gap"))


def revenue_gap_explained(source: PosTables, raw: PosTables, p: ReportParams = ReportParams()) -> DataFrame:
    """Per store and month, why the report on ``raw`` differs from that on ``source``.

    source_revenue - raw_revenue = not_loaded + left_out + changed - only_raw: bills
    that the raw table lacks, bills that it has but its report leaves out, bills in
    both reports, and bills in the raw report alone.
    """
    # A task handles a part of both reports at once.
    n = max(source.bill.count(), raw.bill.count())

    def bills(t: PosTables, side: str) -> DataFrame:
        month = F.trunc("business_date", "month").alias("month")
        return (report_rows(t, p, bills=n).groupBy("store_code", month, "bill_id").agg(F.sum("net_revenue").alias("net"))
                .select("store_code", "month", "bill_id", F.col("net").alias(side)))

    keys = ["store_code", "month", "bill_id"]
    # One shuffle brings both reports' rows of a bill together; a bill without an id is one bill of its month.
    both = (bills(source, "s").unionByName(bills(raw, "r"), allowMissingColumns=True)
            .groupBy(*keys).agg(F.max("s").alias("s"), F.max("r").alias("r")))
    loaded = raw.bill.select(F.col("id").alias("bill_id")).distinct().withColumn("loaded", F.lit(True))
    s, r = F.col("s"), F.col("r")

    def total(value, when=F.lit(True)):
        return F.coalesce(F.sum(F.when(when, value)), F.lit(0)).cast(MONEY)

    lacking = s.isNotNull() & r.isNull()
    return both.join(loaded, "bill_id", "left").groupBy("store_code", "month").agg(
        total(s).alias("source_revenue"), total(r).alias("raw_revenue"),
        total(s, lacking & F.col("loaded").isNull()).alias("not_loaded"), total(s, lacking & F.col("loaded").isNotNull()).alias("left_out"),
        total(r, s.isNull()).alias("only_raw"), total(s - r, s.isNotNull() & r.isNotNull()).alias("changed"))
