"""Data-quality audits: rows the report drops or double counts, and raw-layer drift.

Each audit is a set of keyed joins and aggregates over whole tables. Line and
discount copies (rows equal in id) are reduced inside the partitioning their
join needs, so de-duplication adds no shuffle of its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.config import CUSTOMER_DISCOUNT, INVOICE_DISCOUNT, VALID_STATUS
from possum.functions.timefns import micros_between, ntz_literal
from possum.operators.report import MONEY
from possum.plans.workspace import dealt

HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US


def orphan_bills(bill: DataFrame, shift: DataFrame) -> DataFrame:
    """Bills (any status) with no shift of the same id and store, and why."""
    shift_keys = shift.select(F.col("id").alias("ca_id"), "cuahang_id").distinct()
    shift_ids = shift.select(F.col("id").alias("ca_id")).distinct().withColumn("_known", F.lit(True))
    orphans = (bill.select("id", "cuahang_id", "ca_id")
               .join(shift_keys, ["ca_id", "cuahang_id"], "left_anti"))
    problem = (F.when(F.col("ca_id").isNull(), "no_shift_id")
               .when(F.col("_known").isNull(), "unknown_shift")
               .otherwise("store_mismatch"))
    return (orphans.join(shift_ids, "ca_id", "left")
            .select("id", "cuahang_id", "ca_id", problem.alias("problem")))


def _one_per_id(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows reduced to one per (bill_id, id), clustered by bill_id for the next join."""
    return df.select(*cols).repartition("bill_id").dropDuplicates(["bill_id", "id"])


def cross_store_rows(bill: DataFrame, line: DataFrame, discount: DataFrame) -> DataFrame:
    """Lines and discounts whose store code differs from their bill's."""
    bills = bill.select(F.col("id").alias("bill_id"), F.col("cuahang_id").alias("bill_store"))

    def side(df: DataFrame, source: str) -> DataFrame:
        rows = _one_per_id(df, ["id", "bill_id", "cuahang_id"])
        return (rows.join(bills, "bill_id")
                .where(F.col("cuahang_id") != F.col("bill_store"))
                .select(F.lit(source).alias("source"), "id", "bill_id",
                        F.col("cuahang_id").alias("row_store"), "bill_store"))

    return side(line, "line").unionByName(side(discount, "discount"))


def _valid_line_copies(line: DataFrame) -> DataFrame:
    return (line.where(F.col("trangthai") == VALID_STATUS)
            .groupBy(F.col("id").alias("code2"), "bill_id", "cuahang_id")
            .agg(F.count(F.lit(1)).alias("line_copies")))


def double_counted_discounts(line: DataFrame, discount: DataFrame) -> DataFrame:
    """Valid customer or invoice discounts that also name a valid line of their bill."""
    d = (discount.where((F.col("trangthai") == VALID_STATUS)
                        & F.col("code1").isin(CUSTOMER_DISCOUNT, INVOICE_DISCOUNT)
                        & F.col("code2").isNotNull())
         .select("id", "bill_id", "cuahang_id", "code1", "code2", "total")
         .dropDuplicates(["id"]))
    return (d.join(_valid_line_copies(line), ["code2", "bill_id", "cuahang_id"])
            .select("id", "bill_id", "cuahang_id", "code1", "total",
                    F.col("line_copies").cast("bigint").alias("line_copies")))


def dangling_goods_discounts(line: DataFrame, discount: DataFrame) -> DataFrame:
    """Discounts naming a line the report cannot use, with the first reason that applies."""
    d = (discount.where(F.col("code2").isNotNull())
         .select("id", "bill_id", "cuahang_id", "code1", "code2")
         .dropDuplicates(["id"]))
    lines = (line.select(F.col("id").alias("code2"), F.col("bill_id").alias("l_bill"),
                         F.col("cuahang_id").alias("l_store"), F.col("trangthai").alias("l_status"))
             .distinct())
    same_bill = F.col("l_bill") == F.col("bill_id")
    same_store = same_bill & (F.col("l_store") == F.col("cuahang_id"))
    usable = same_store & (F.col("l_status") == VALID_STATUS)
    flags = (d.join(lines, "code2", "left")
             .groupBy("id", "bill_id", "code1", "code2")
             .agg(F.max(F.col("l_bill").isNotNull()).alias("any_line"),
                  F.max(F.coalesce(same_bill, F.lit(False))).alias("any_bill"),
                  F.max(F.coalesce(same_store, F.lit(False))).alias("any_store"),
                  F.max(F.coalesce(usable, F.lit(False))).alias("usable")))
    problem = (F.when(~F.col("any_line"), "no_line")
               .when(~F.col("any_bill"), "other_bill")
               .when(~F.col("any_store"), "other_store")
               .otherwise("line_not_valid"))
    return (flags.where(~F.col("usable"))
            .select("id", "bill_id", "code1", "code2", problem.alias("problem")))


def repeated_rows(df: DataFrame, table_name: str, key: str = "id") -> DataFrame:
    """One row for a table: rows, distinct, repeated and NULL ids, extra rows, exact copies.

    Identical rows are counted first (a partial aggregate on every column),
    then the distinct rows per id, again with map-side partial counts, so an id
    or a row repeated a great many times never gathers as raw rows in one task.
    """
    cols = df.columns
    per_row = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_id = (per_row.groupBy(key)
              .agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct_rows")))
    return per_id.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(key).cast("bigint").alias("distinct_ids"),
        F.count(F.when(F.col(key).isNotNull() & (F.col("_rows") > 1), 1))
         .cast("bigint").alias("repeated_ids"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_rows"))), F.lit(0))
         .cast("bigint").alias("null_ids"),
        F.coalesce(F.sum(F.col("_rows") - F.col("_distinct_rows")), F.lit(0))
         .cast("bigint").alias("exact_copies"),
    ).select("table_name", "rows", "distinct_ids", "repeated_ids",
             (F.col("rows") - F.col("distinct_ids") - F.col("null_ids")).alias("extra_rows"),
             "null_ids", "exact_copies")


def repeated_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    """:func:`repeated_rows` for each named table, as one DataFrame."""
    parts = [repeated_rows(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bill_time_anomalies(bill: DataFrame) -> DataFrame:
    """Bills with an open, negative or over-12-hour visit, or entered over a day late."""
    duration = micros_between("start", "finish")
    lag = micros_between("start", "created_date")
    flags = bill.select(
        "id", "cuahang_id", "start", "finish", "created_date",
        F.col("finish").isNull().alias("open_visit"),
        F.coalesce(F.col("finish") < F.col("start"), F.lit(False)).alias("negative_duration"),
        F.coalesce(duration > 12 * HOUR_US, F.lit(False)).alias("over_12h"),
        F.coalesce(lag > DAY_US, F.lit(False)).alias("entered_late"))
    return flags.where(F.col("open_visit") | F.col("negative_duration") | F.col("over_12h")
                       | F.col("entered_late"))


def bill_subtotal_check(bill: DataFrame, line: DataFrame) -> DataFrame:
    """Bills whose recorded subtotal differs from the sum of their valid lines."""
    lines = line.where(F.col("trangthai") == VALID_STATUS).select("id", "bill_id", "cuahang_id", "thanhtien")
    lines = (dealt(lines, line.count(), "bill_id", "cuahang_id")
             .dropDuplicates(["bill_id", "cuahang_id", "id"])
             .groupBy("bill_id", "cuahang_id")
             .agg(F.sum("thanhtien").alias("_lines")))
    zero = F.lit(0).cast(MONEY)
    checked = (bill.select("id", "cuahang_id", F.col("sum").alias("recorded"))
               .join(lines.withColumnRenamed("bill_id", "id"), ["id", "cuahang_id"], "left")
               .withColumn("lines_total", F.coalesce(F.col("_lines"), zero).cast(MONEY)))
    return (checked
            .where(F.col("recorded").isNull() | (F.col("recorded") != F.col("lines_total")))
            .select("id", "cuahang_id", "recorded", "lines_total",
                    (F.col("recorded") - F.col("lines_total")).cast(MONEY).alias("difference")))


def raw_source_diff(source: DataFrame, raw: DataFrame, key: str = "id") -> DataFrame:
    """Per id in either table: missing_in_raw, gone_from_source, stale or same.

    One full outer join on id; the per-id aggregate reuses the join's
    partitioning. ``differing`` lists the source columns in which some raw
    row differs (NULL equals NULL).
    """
    cols = [c for c in source.columns if c != key]
    s = source.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_k"), *[F.col(c).alias(f"s_{c}") for c in cols])
    r = raw.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_rk"), *[F.col(c).alias(f"r_{c}") for c in cols if c in raw.columns])
    both = s.join(r, s["_k"] == r["_rk"], "full_outer")
    paired = F.col("_k").isNotNull() & F.col("_rk").isNotNull()
    compared = [c for c in cols if c in raw.columns]
    # one flag per column (max is a partial aggregate), so an id with very
    # many raw copies never gathers them into a list
    flags = [F.max(paired & ~F.col(f"s_{c}").eqNullSafe(F.col(f"r_{c}"))).alias(f"_d_{c}")
             for c in compared]
    per_id = (both
              .withColumn("_id", F.coalesce("_k", "_rk"))
              .groupBy("_id")
              .agg(F.max(F.col("_k").isNotNull()).alias("in_source"),
                   F.count("_rk").alias("raw_rows"),
                   F.max(paired).alias("_paired"), *flags)
              .withColumn("differing", F.array_sort(F.filter(
                  F.array(*[F.when(F.col("_paired") & F.col(f"_d_{c}"), F.lit(c))
                            for c in compared]),
                  lambda x: x.isNotNull())).cast("array<string>")))
    status = (F.when(F.col("raw_rows") == 0, "missing_in_raw")
              .when(~F.col("in_source"), "gone_from_source")
              .when(F.size("differing") > 0, "stale")
              .otherwise("same"))
    return per_id.select(F.col("_id").alias(key), status.alias("status"),
                         F.col("raw_rows").cast("bigint").alias("raw_rows"), "differing")


def missed_late_rows(source: DataFrame, raw: DataFrame, cutoff: dt.datetime | None,
                     key: str = "id", cursor: str = "created_date") -> DataFrame:
    """Source rows absent from the raw copy whose cursor is NULL or at or before ``cutoff``."""
    missing = (source.where(F.col(key).isNotNull())
               .join(raw.select(key).where(F.col(key).isNotNull()), key, "left_anti"))
    old = F.col(cursor).isNull()
    if cutoff is not None:
        old = old | (F.col(cursor) <= ntz_literal(cutoff))
    reason = (F.when(F.col(cursor).isNull(), "null_cursor")
              .when(micros_between("start", cursor) > DAY_US, "entered_late")
              .otherwise("back_dated"))
    return missing.where(old).select(key, "cuahang_id", cursor, "start", reason.alias("reason"))


def schema_drift_frame(spark, staged_columns: list[str], target_columns: list[str]) -> DataFrame:
    """Columns on one side only, after name cleaning: column, side, action."""
    from possum.operators.load import schema_drift

    rows = schema_drift(staged_columns, list(target_columns))
    return spark.createDataFrame(rows, "column string, side string, action string")
