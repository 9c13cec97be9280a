"""Revenue, shift, room and product analytics built on the bill revenue report.

Report-level analytics take the report rows (:func:`possum.operators.report.report_rows`)
so one lazy report plan feeds them; line-level analytics read valid bill lines
of valid bills. Every aggregate is a plain ``groupBy`` with map-side partial
aggregation, so a hot store or product is pre-aggregated in every task before
the shuffle. Windows partition by store, store and day or month only after
aggregating to at most one row per store and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from possum.config import ROOM_TIME_PRODUCT, VALID_STATUS, PosTables, ReportParams
from possum.functions.text import nfc, tidy
from possum.functions.timefns import hours_between, micros_between, month_start
from possum.operators.report import MONEY, eligible_rows, report_rows
from possum.plans.workspace import checkpointed, dealt

# --- report rollups ----------------------------------------------------------------


def _money_sum(col: str) -> F.Column:
    return F.sum(col).cast(MONEY)


def daily_store_revenue(report: DataFrame) -> DataFrame:
    """Per (store_code, business_date): bills, guests, gross, net and discounts."""
    return (report
            .groupBy("store_code", "business_date")
            .agg(F.max("branch").alias("branch"),
                 F.count(F.lit(1)).alias("bills"),
                 F.sum("guests").cast("bigint").alias("guests"),
                 _money_sum("gross_sales").alias("gross_sales"),
                 _money_sum("net_revenue").alias("net_revenue"))
            .withColumn("discounts", (F.col("gross_sales") - F.col("net_revenue")).cast(MONEY))
            .select("store_code", "business_date", "branch", "bills", "guests",
                    "gross_sales", "net_revenue", "discounts"))


ROLLUP_LEVELS = {0: "store_month", 1: "store", 2: "month", 3: "all"}


def monthly_revenue_rollup(report: DataFrame) -> DataFrame:
    """Bills, gross and net per (store, month) with store, month and grand subtotals.

    One CUBE over (store_code, month); ``level`` comes from the grouping id, so
    subtotal rows are never confused with real NULLs.
    """
    level = F.element_at(F.create_map(*[x for k, v in ROLLUP_LEVELS.items()
                                        for x in (F.lit(k), F.lit(v))]),
                         F.grouping_id().cast("int"))
    return (report
            .withColumn("month", month_start("business_date"))
            .cube("store_code", "month")
            .agg(level.alias("level"),
                 F.count(F.lit(1)).alias("bills"),
                 _money_sum("gross_sales").alias("gross_sales"),
                 _money_sum("net_revenue").alias("net_revenue"))
            .select("level", "store_code", "month", "bills", "gross_sales", "net_revenue"))


def shift_summary_from(rows: DataFrame) -> DataFrame:
    """Per shift id: store, business date, cashier, bills, guests, gross and net.

    ``rows`` are report rows carrying ``shift_id`` and ``thu_ngan``.
    """
    return (rows
            .groupBy("shift_id")
            .agg(F.max("store_code").alias("store_code"),
                 F.max("business_date").alias("business_date"),
                 F.max("thu_ngan").alias("cashier"),
                 F.count(F.lit(1)).alias("bills"),
                 F.sum("guests").cast("bigint").alias("guests"),
                 _money_sum("gross_sales").alias("gross_sales"),
                 _money_sum("net_revenue").alias("net_revenue")))


def shift_summary(t: PosTables, p: ReportParams = ReportParams()) -> DataFrame:
    return shift_summary_from(report_rows(t, p, shift_extra=("thu_ngan",)))


def share(part: F.Column, whole: F.Column) -> F.Column:
    """part / whole as a double; NULL when whole is 0 or NULL."""
    return F.when(whole != 0, part.cast("double") / whole.cast("double"))


def cashier_monthly(shifts: DataFrame) -> DataFrame:
    """Per (cashier, month): shifts, bills, gross, net and the discount share."""
    out = (shifts
           .withColumn("month", month_start("business_date"))
           .groupBy("cashier", "month")
           .agg(F.countDistinct("shift_id").alias("shifts"),
                F.sum("bills").cast("bigint").alias("bills"),
                _money_sum("gross_sales").alias("gross_sales"),
                _money_sum("net_revenue").alias("net_revenue")))
    return out.withColumn(
        "discount_share",
        share(F.col("gross_sales") - F.col("net_revenue"), F.col("gross_sales")))


def discount_breakdown_monthly(report: DataFrame) -> DataFrame:
    """Per (store, month): gross sales, the three discount sums and their share of gross.

    ``report`` is :func:`report_rows` output, which carries the per-bill amounts.
    """
    zero = F.lit(0).cast(MONEY)
    out = (report
           .withColumn("month", month_start("business_date"))
           .groupBy("store_code", "month")
           .agg(_money_sum("gross_sales").alias("gross_sales"),
                F.sum(F.coalesce("goods", zero)).cast(MONEY).alias("goods"),
                F.sum(F.coalesce("customer", zero)).cast(MONEY).alias("customer"),
                F.sum(F.coalesce("invoice", zero)).cast(MONEY).alias("invoice")))
    return out.withColumn(
        "discount_share",
        share(F.col("goods") + F.col("customer") + F.col("invoice"), F.col("gross_sales")))


def _epoch_day(col: str) -> F.Column:
    return F.datediff(F.col(col), F.lit("1970-01-01").cast("date"))


def revenue_running_total(daily: DataFrame) -> DataFrame:
    """Per store and date: net revenue, its running total and a seven-day moving sum."""
    by_store = Window.partitionBy("store_code")
    running = by_store.orderBy("business_date").rowsBetween(Window.unboundedPreceding, 0)
    week = by_store.orderBy(_epoch_day("business_date")).rangeBetween(-6, 0)
    return daily.select(
        "store_code", "business_date", "net_revenue",
        F.sum("net_revenue").over(running).cast(MONEY).alias("cumulative"),
        F.sum("net_revenue").over(week).cast(MONEY).alias("last_7_days"))


def revenue_year_over_year(rollup: DataFrame) -> DataFrame:
    """Store-month net revenue with the same month a year earlier and the month's rank."""
    months = (rollup.where(F.col("level") == "store_month")
              .select("store_code", "month", "net_revenue"))
    prior = months.select("store_code", F.add_months("month", 12).alias("month"),
                          F.col("net_revenue").alias("prior_year"))
    growth = F.when(F.col("prior_year") != 0,
                    (F.col("net_revenue") - F.col("prior_year")).cast("double")
                    / F.abs(F.col("prior_year")).cast("double"))
    rank = F.dense_rank().over(Window.partitionBy("month").orderBy(F.col("net_revenue").desc()))
    return (months.join(prior, ["store_code", "month"], "left")
            .select("store_code", "month", "net_revenue", "prior_year",
                    growth.alias("growth"), rank.cast("int").alias("rank_in_month")))


def negative_net_bills(report: DataFrame) -> DataFrame:
    """Report rows whose net revenue is below zero, with their discount total."""
    return (report.where(F.col("net_revenue") < 0)
            .select("bill_id", "store_code", "branch", "business_date", "gross_sales",
                    "net_revenue",
                    (F.col("gross_sales") - F.col("net_revenue")).cast(MONEY).alias("discounts")))


# --- exact percentiles without collecting a group ----------------------------------


def exact_percentiles(df: DataFrame, group: list[str], value: str,
                      probs: dict[str, float], parts: int | None = None) -> DataFrame:
    """Exact percentiles of ``value`` per group, linear between closest ranks.

    The value at 0-based position ``p * (n - 1)`` of the ascending order is
    interpolated from its two neighbouring ranks. NULL values are skipped; a
    group with none gives NULL.

    Nothing ever orders a whole group in one task:

    1. rows are counted per (group, value) with a partial aggregate;
    2. the counted rows are range-partitioned on (group, value), so a hot
       group spreads over many partitions, and each row keeps its partition
       number (pinned by a checkpoint so every later read agrees on it);
    3. per group, the rows held by each lower partition give an offset
       (one small row per group and partition);
    4. a running count inside each (group, partition) slice plus its offset
       gives every value's global rank range, and one partial aggregate per
       group picks the values at the wanted ranks.
    """
    spark = df.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = (df.where(F.col(value).isNotNull())
               .groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c")))
    # One struct key (never NULL itself, equal when every field is equal or
    # both NULL) lets the join below reuse the slice window's partitioning.
    ranged = checkpointed(counted.repartitionByRange(parts, *group, value)
                          .withColumn("_pid", F.spark_partition_id())
                          .withColumn("_g", F.struct(*group)))
    slices = ranged.groupBy("_g", "_pid").agg(F.sum("_c").alias("_pc"))
    by_group = Window.partitionBy("_g")
    slices = (slices
              .withColumn("_off", F.sum("_pc").over(by_group.orderBy("_pid")) - F.col("_pc"))
              .withColumn("_n", F.sum("_pc").over(by_group))
              .select("_g", "_pid", "_off", "_n"))
    in_slice = (Window.partitionBy("_g", "_pid").orderBy(value)
                .rowsBetween(Window.unboundedPreceding, 0))
    ranked = (ranged.withColumn("_local", F.sum("_c").over(in_slice))
              .join(slices, ["_g", "_pid"])
              .withColumn("_upto", F.col("_off") + F.col("_local")))
    aggs = []
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        covers = lambda k: (F.col("_upto") - F.col("_c") <= k) & (k < F.col("_upto"))
        v = F.col(value).cast("double")
        aggs += [F.max(F.when(covers(lo), v)).alias(f"_{name}_lo"),
                 F.max(F.when(covers(hi), v)).alias(f"_{name}_hi"),
                 F.max(pos - lo).alias(f"_{name}_f")]
    out = ranked.groupBy(*group).agg(*aggs)
    return out.select(*group, *[
        (F.col(f"_{n}_lo") + F.col(f"_{n}_f") * (F.col(f"_{n}_hi") - F.col(f"_{n}_lo"))).alias(n)
        for n in probs])


def bill_value_percentiles(report: DataFrame) -> DataFrame:
    """Per store: bills, median and 90th percentile of gross sales, median visit hours."""
    bills = report.groupBy("store_code").agg(F.count(F.lit(1)).alias("bills"))
    gross = exact_percentiles(report, ["store_code"], "gross_sales",
                              {"median_gross": 0.5, "p90_gross": 0.9})
    visits = report.select(
        "store_code",
        F.when(F.col("finish") >= F.col("start"), hours_between("start", "finish")).alias("h"))
    hours = exact_percentiles(visits, ["store_code"], "h", {"median_hours": 0.5})
    return (bills.join(gross, "store_code", "left").join(hours, "store_code", "left")
            .select("store_code", "bills", "median_gross", "p90_gross", "median_hours"))


# --- rooms ---------------------------------------------------------------------------


def room_usage(t: PosTables, p: ReportParams = ReportParams()) -> DataFrame:
    """Per (store, room, business date): visits, open visits and hours in use.

    Eligible bills are taken once per bill id: repeated shift rows are
    identical copies, so the shifts are made distinct before the join (a
    small table) instead of de-duplicating the bills afterwards.
    """
    bills = eligible_rows(t, p, distinct_shifts=True)
    # Whole microseconds are summed exactly, then turned into hours once.
    micros = F.when(F.col("finish") >= F.col("start"), micros_between("start", "finish"))
    return (bills
            .groupBy("store_code", "room", "business_date")
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.count(F.when(F.col("finish").isNull(), 1)).alias("open_visits"),
                 F.coalesce(F.sum(micros).cast("double") / F.lit(3.6e9),
                            F.lit(0.0)).alias("hours")))


def peak_concurrent_rooms(bill: DataFrame, status: int = 4) -> DataFrame:
    """Per store and calendar day: the most visits in progress at once, and when first.

    A visit occupies [start, finish). Each visit is cut at midnights into day
    pieces, each piece adds +1 at its start and -1 at its end, and a running
    sum per (store, day) ordered by time (ends before starts at one instant)
    gives the number in progress after every event. Windows are per store and
    day, so no partition grows beyond one store's day.
    """
    visits = (bill.where((F.col("trangthai") == status) & F.col("finish").isNotNull()
                         & (F.col("finish") > F.col("start")))
              .select(F.col("cuahang_id").alias("store_code"), "start", "finish"))
    last_day = F.to_date(F.col("finish") - F.expr("INTERVAL 1 MICROSECOND"))
    pieces = visits.withColumn("day", F.explode(F.sequence(F.to_date("start"), last_day)))
    day_start = F.col("day").cast("timestamp_ntz")
    day_end = F.date_add("day", 1).cast("timestamp_ntz")
    starts = pieces.select("store_code", "day", F.greatest("start", day_start).alias("at"),
                           F.lit(1).alias("delta"))
    ends = (pieces.where(F.col("finish") < day_end)
            .select("store_code", "day", F.col("finish").alias("at"), F.lit(-1).alias("delta")))
    events = starts.unionByName(ends)
    w = (Window.partitionBy("store_code", "day").orderBy("at", "delta")
         .rowsBetween(Window.unboundedPreceding, 0))
    running = events.withColumn("in_progress", F.sum("delta").over(w))
    peaks = running.groupBy("store_code", "day").agg(F.max("in_progress").alias("peak"))
    return (running.join(peaks, ["store_code", "day"])
            .where(F.col("in_progress") == F.col("peak"))
            .groupBy("store_code", "day")
            .agg(F.max("peak").cast("bigint").alias("peak"), F.min("at").alias("peak_at")))


# --- bill lines ---------------------------------------------------------------------


def valid_lines(t: PosTables, status: int = 4) -> DataFrame:
    """Valid lines, one per line id, on a valid bill of the same store.

    Repeated line rows are identical copies, so de-duplicating within the
    (store, bill) partitioning the join needs anyway costs no extra shuffle.
    Adds the bill's ``start``.
    """
    lines = t.line.where(F.col("trangthai") == status).select(
        "id", "bill_id", F.col("cuahang_id").alias("store_code"), "hanghoa_id",
        "ten_hang", "soluong", "thanhtien")
    lines = (dealt(lines, t.line.count(), "store_code", "bill_id")
             .dropDuplicates(["store_code", "bill_id", "id"]))
    bills = (t.bill.where(F.col("trangthai") == status)
             .select(F.col("id").alias("bill_id"), F.col("cuahang_id").alias("store_code"),
                     "start"))
    return lines.join(bills, ["store_code", "bill_id"])


def product_sales_monthly(t: PosTables, status: int = 4) -> DataFrame:
    """Per (product, month): display name, lines, quantity and amount sold.

    The name is the most frequent trimmed NFC spelling (ties: smallest). Lines
    are first summed per raw spelling, so the Unicode step runs on distinct
    spellings per product and month, never on every line.
    """
    spelled = (valid_lines(t, status)
               .withColumn("month", month_start("start"))
               .groupBy("hanghoa_id", "month", "ten_hang")
               .agg(F.count(F.lit(1)).alias("lines"), F.sum("soluong").alias("quantity"),
                    F.sum("thanhtien").alias("amount")))
    named = (spelled.withColumn("name", F.trim(nfc("ten_hang")))
             .groupBy("hanghoa_id", "month", "name")
             .agg(F.sum("lines").alias("lines"), F.sum("quantity").alias("quantity"),
                  F.sum("amount").alias("amount")))
    # Most lines first, then the smallest name; NULL names only if there is no other.
    best = F.min(F.struct(F.col("name").isNull().alias("missing"),
                          (-F.col("lines")).alias("neg_lines"), F.col("name").alias("name")))
    return (named
            .groupBy("hanghoa_id", "month")
            .agg(best["name"].alias("product_name"),
                 F.sum("lines").cast("bigint").alias("lines"),
                 F.sum("quantity").cast(MONEY).alias("quantity"),
                 F.sum("amount").cast(MONEY).alias("amount")))


def top_products_per_store(t: PosTables, n: int = 10, status: int = 4) -> DataFrame:
    """Per store, the ``n`` goods with the largest amount (room time excluded)."""
    per_product = (valid_lines(t, status)
                   .where(F.col("hanghoa_id").isNull()
                          | (F.col("hanghoa_id") != ROOM_TIME_PRODUCT))
                   .groupBy("store_code", "hanghoa_id")
                   .agg(F.sum("thanhtien").cast(MONEY).alias("amount"),
                        F.sum("soluong").cast(MONEY).alias("quantity")))
    rank = F.row_number().over(Window.partitionBy("store_code")
                               .orderBy(F.col("amount").desc_nulls_last(),
                                        F.col("hanghoa_id").asc_nulls_last()))
    return (per_product.withColumn("rank", rank.cast("int"))
            .where(F.col("rank") <= n)
            .select("store_code", "rank", "hanghoa_id", "amount", "quantity"))


# --- store dimension and tax profile ---------------------------------------------------


def store_dimension(store: DataFrame, status: int = 4) -> DataFrame:
    """One row per store code: the live row if any, else the newest, with a tidy name."""
    w = Window.partitionBy("code")
    pick = w.orderBy((F.col("trangthai") == status).desc(),
                     F.col("created_date").desc_nulls_last(), F.col("id").desc())
    return (store
            .withColumn("rows", F.count(F.lit(1)).over(w))
            .withColumn("_n", F.row_number().over(pick))
            .where(F.col("_n") == 1)
            .select("code", "id", F.trim(nfc(F.col("name"))).alias("name"), "dia_chi",
                    "so_phong", "trangthai", F.col("rows").cast("bigint").alias("rows")))


def vat_rate_profile(bill: DataFrame, status: int = 4) -> DataFrame:
    """Per (month, VAT rate to one decimal): bills, VAT and subtotal of valid bills."""
    rate = F.round(F.col("vat") * 100 / F.col("sum"), 1).cast("decimal(10,1)")
    return (bill.where((F.col("trangthai") == status) & (F.col("sum") > 0)
                       & F.col("vat").isNotNull())
            .groupBy(month_start("start").alias("month"), rate.alias("rate_pct"))
            .agg(F.count(F.lit(1)).alias("bills"), _money_sum("vat").alias("vat"),
                 _money_sum("sum").alias("subtotal")))


# --- product names, baskets, samples and anomalies --------------------------------------


def product_name_canonical(line: DataFrame) -> DataFrame:
    """Per product: the tidy spelling on the most lines (ties: smallest), spellings, lines.

    All lines count, any status, repeats included. Lines are counted per raw
    spelling first, so the Unicode step runs once per distinct spelling.
    """
    spelled = (line.groupBy("hanghoa_id", "ten_hang")
               .agg(F.count(F.lit(1)).alias("lines")))
    named = (spelled.withColumn("name", tidy(F.col("ten_hang")))
             .groupBy("hanghoa_id", "name")
             .agg(F.sum("lines").alias("lines"), F.count("ten_hang").alias("spellings")))
    best = F.min(F.struct(F.col("name").isNull().alias("missing"),
                          (-F.col("lines")).alias("neg_lines"), F.col("name").alias("name")))
    return (named.groupBy("hanghoa_id")
            .agg(best["name"].alias("name"),
                 F.sum("spellings").cast("bigint").alias("spellings"),
                 F.sum("lines").cast("bigint").alias("lines")))


def basket_pairs(line: DataFrame, min_support: float = 0.01,
                 status: int = VALID_STATUS) -> DataFrame:
    """Product pairs on at least ``min_support`` of bills: support, confidences, lift.

    A pair can only reach the support if both of its products do, so baskets
    are first cut down to frequent products (an exact pruning step) and then
    joined with themselves on the bill. A bill's pairs are counted in the task
    that lists them before they are shuffled.
    """
    baskets = (line.where((F.col("trangthai") == status) & F.col("hanghoa_id").isNotNull())
               .select("bill_id", "hanghoa_id").distinct())
    total = baskets.select("bill_id").distinct().count()      # B, one number
    floor = F.lit(min_support * total)
    frequent = (baskets.groupBy("hanghoa_id").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") >= floor))
    kept = baskets.join(frequent.select("hanghoa_id"), "hanghoa_id", "left_semi")
    a = kept.select("bill_id", F.col("hanghoa_id").alias("product_a"))
    b = kept.select("bill_id", F.col("hanghoa_id").alias("product_b"))
    pairs = (a.join(b, "bill_id").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("bills"))
             .where(F.col("bills") >= floor))
    na = frequent.select(F.col("hanghoa_id").alias("product_a"), F.col("n").alias("na"))
    nb = frequent.select(F.col("hanghoa_id").alias("product_b"), F.col("n").alias("nb"))
    big_b = F.lit(float(max(total, 1)))
    return (pairs.join(na, "product_a").join(nb, "product_b")
            .select("product_a", "product_b", F.col("bills").cast("bigint").alias("bills"),
                    (F.col("bills") / big_b).alias("support"),
                    (F.col("bills") / F.col("na").cast("double")).alias("confidence_ab"),
                    (F.col("bills") / F.col("nb").cast("double")).alias("confidence_ba"),
                    (F.col("bills") * big_b / (F.col("na").cast("double")
                                               * F.col("nb").cast("double"))).alias("lift")))


def bill_audit_sample(report: DataFrame, seed: int, per_store: int = 50) -> DataFrame:
    """Up to ``per_store`` report rows per store, uniformly at random, fixed by ``seed``.

    Each row gets a seeded hash of its bill key as its random draw; the rows
    with the smallest draws per store form the sample. Spark keeps only the
    top rows of each store inside every task before the shuffle, so a large
    store never gathers its rows in one task.
    """
    draw = F.xxhash64(F.lit(seed), "store_code", "business_date", "bill_id")
    pick = Window.partitionBy("store_code").orderBy(draw, "business_date", "bill_id")
    return (report.withColumn("_k", F.row_number().over(pick))
            .where(F.col("_k") <= per_store)
            .select("bill_id", "store_code", "business_date", "gross_sales", "net_revenue"))


def _median(arr: F.Column) -> F.Column:
    """Median of a non-empty sorted array of doubles (mean of the middle two if even)."""
    n = F.size(arr)
    lo = F.element_at(arr, ((n + 1) / 2).cast("int"))
    hi = F.element_at(arr, (n / 2 + 1).cast("int"))
    return F.when(n % 2 == 1, lo).otherwise((F.element_at(arr, (n / 2).cast("int")) + hi) / 2)


def daily_revenue_anomalies(daily: DataFrame, weeks: int = 8, min_history: int = 4,
                            threshold: float = 3.0) -> DataFrame:
    """Store days whose gross sales stray more than ``threshold`` MADs from the median
    of the same weekday in the previous ``weeks`` weeks (days with no rows skipped)."""
    lags = daily.select("store_code", "business_date", "gross_sales",
                        F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("_w"))
    past = daily.select("store_code", F.col("business_date").alias("_d"),
                        F.col("gross_sales").cast("double").alias("_h"))
    history = (lags.join(past, (lags["store_code"] == past["store_code"])
                         & (past["_d"] == F.date_add(lags["business_date"], -7 * lags["_w"])))
               .select(lags["store_code"], "business_date", "gross_sales", "_h"))
    judged = (history.groupBy("store_code", "business_date", "gross_sales")
              .agg(F.array_sort(F.collect_list("_h")).alias("_hs"))
              .where(F.size("_hs") >= min_history)
              .withColumn("baseline", _median(F.col("_hs")))
              .withColumn("mad", _median(F.array_sort(F.transform(
                  "_hs", lambda h: F.abs(h - F.col("baseline")))))))
    dev = F.col("gross_sales").cast("double") - F.col("baseline")
    return (judged.where((F.col("mad") > 0) & (F.abs(dev) > threshold * F.col("mad")))
            .select("store_code", "business_date", "gross_sales", "baseline", "mad",
                    (dev / F.col("mad")).alias("score")))


# --- one-pass summaries -------------------------------------------------------------------


def approx_monthly_customers(bill: DataFrame, rsd: float = 0.02,
                             status: int = VALID_STATUS) -> DataFrame:
    """Per store and month: HyperLogLog++ estimate of distinct known customers, exact bills.

    The sketches merge map-side, so a hot store costs one sketch per task.
    """
    return (bill.where((F.col("trangthai") == status) & F.col("khachhang_id").isNotNull())
            .groupBy("cuahang_id", month_start("start").alias("month"))
            .agg(F.approx_count_distinct("khachhang_id", rsd).cast("double")
                 .alias("customers_approx"),
                 F.count(F.lit(1)).alias("bills")))


def approx_bill_value_quantiles(report: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per store: bills and approximate p50, p90, p99 of gross sales in one pass.

    ``percentile_approx`` keeps a mergeable summary per task; its rank error
    is at most 1/``accuracy`` of the store's bills.
    """
    q = F.percentile_approx(F.col("gross_sales").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (report.groupBy("store_code")
            .agg(F.count(F.lit(1)).alias("bills"), q.alias("_q"))
            .select("store_code", "bills", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def frequent_products_sketch(t: PosTables, min_share: float = 0.01,
                             status: int = VALID_STATUS) -> DataFrame:
    """Per month, products on at least ``min_share`` of valid lines, with line counts.

    The summary is one hash aggregate per (month, product) that combines
    map-side: a task ships one counter per product and month it saw, so the
    shuffle is bounded by products x months however many lines there are,
    and the counts come out exact (well inside any sketch's error).
    """
    bills = t.bill.select(F.col("id").alias("bill_id"), month_start("start").alias("month"))
    lines = (t.line.where(F.col("trangthai") == status).select("bill_id", "hanghoa_id")
             .join(bills, "bill_id"))
    counts = lines.groupBy("month", "hanghoa_id").agg(F.count(F.lit(1)).alias("c"))
    totals = counts.groupBy("month").agg(F.sum("c").alias("month_lines"))
    return (counts.join(totals, "month")
            .where(F.col("c") >= F.lit(min_share) * F.col("month_lines"))
            .select("month", "hanghoa_id", F.col("c").cast("double").alias("lines_approx"),
                    F.col("month_lines").cast("bigint").alias("month_lines")))


# --- forecast ---------------------------------------------------------------------------


def store_revenue_forecast(daily: DataFrame, cutoff, horizon: int = 28,
                           weeks: int = 8) -> DataFrame:
    """Daily gross-sales forecast per store for ``horizon`` days after ``cutoff``.

    The model is the median of the same weekday over the last ``weeks``
    training weeks, days without rows counted as 0; it uses no date after the
    cutoff. The median is robust to single unusual days, which is what a
    per-day absolute error rewards. Stores need a row in the last 28 days.
    """
    cut = F.lit(cutoff).cast("date")
    active = (daily.where((F.col("business_date") > F.date_sub(cut, 28))
                         & (F.col("business_date") <= cut))
              .select("store_code").distinct())
    train_days = active.select("store_code", F.explode(F.sequence(
        F.date_sub(cut, 7 * weeks - 1), cut)).alias("business_date"))
    history = (train_days
               .join(daily.where(F.col("business_date") <= cut)
                     .select("store_code", "business_date", "gross_sales"),
                     ["store_code", "business_date"], "left")
               .select("store_code", F.dayofweek("business_date").alias("dow"),
                       F.coalesce(F.col("gross_sales").cast("double"), F.lit(0.0)).alias("g")))
    model = history.groupBy("store_code", "dow").agg(F.median("g").alias("forecast"))
    future = active.select("store_code", F.explode(F.sequence(
        F.date_add(cut, 1), F.date_add(cut, horizon))).alias("business_date"))
    return (future.withColumn("dow", F.dayofweek("business_date"))
            .join(model, ["store_code", "dow"], "left")
            .select("store_code", "business_date",
                    F.greatest(F.coalesce("forecast", F.lit(0.0)), F.lit(0.0)).alias("forecast")))
