"""Extracts: full, incremental after a watermark, with a lookback, and from JDBC.

The incremental cursor filter compares the bare cursor column with a literal,
so Spark pushes it into the Parquet scan (row-group skipping) or into the
database query of a JDBC read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from possum.functions.timefns import ntz_literal


def extract_full(source: DataFrame) -> DataFrame:
    """Every row and column of the source, unchanged."""
    return source


def extract_incremental(source: DataFrame, since: dt.datetime | None,
                        cursor: str = "created_date") -> DataFrame:
    """Rows whose cursor is strictly after ``since`` (a zone-less source time).

    Equal and NULL cursors are skipped; there is no upper bound. With no
    ``since`` the extract is full.
    """
    if since is None:
        return extract_full(source)
    return source.where(F.col(cursor) > ntz_literal(since))


def max_cursor(raw: DataFrame, cursor: str = "created_date") -> dt.datetime | None:
    """Largest non-NULL cursor of the loaded rows (one scalar reaches the driver)."""
    return raw.agg(F.max(cursor)).first()[0]


def extract_with_lookback(source: DataFrame, raw: DataFrame, lookback: dt.timedelta,
                          cursor: str = "created_date") -> DataFrame:
    """Rows created after (largest loaded cursor - lookback), so late commits are re-read."""
    top = max_cursor(raw, cursor)
    if top is None:
        return extract_full(source)
    return extract_incremental(source, top - lookback, cursor)


def read_jdbc(spark: SparkSession, url: str, table: str, *, partition_column: str,
              lower_bound: int, upper_bound: int, num_partitions: int,
              fetch_size: int = 100_000, properties: dict | None = None) -> DataFrame:
    """A database table read in ``num_partitions`` parallel ranges of a numeric column.

    The bounds only decide the stride of the ranges: rows outside them land in
    the first or last range and NULLs in the first, so every row arrives once.
    Filters applied to the result are pushed into the database query.
    """
    reader = (spark.read.format("jdbc")
              .option("url", url)
              .option("dbtable", table)
              .option("preferTimestampNTZ", "true")
              .option("partitionColumn", partition_column)
              .option("lowerBound", str(lower_bound))
              .option("upperBound", str(upper_bound))
              .option("numPartitions", str(num_partitions))
              .option("fetchsize", str(fetch_size)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def jdbc_bounds(spark: SparkSession, url: str, table: str, column: str,
                properties: dict | None = None) -> tuple[int, int]:
    """Smallest and largest value of ``column``, asked of the database in one query."""
    reader = (spark.read.format("jdbc").option("url", url)
              .option("query", f'SELECT MIN("{column}") AS lo, MAX("{column}") AS hi FROM {table}'))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    lo, hi = reader.load().first()
    return (int(lo) if lo is not None else 0, int(hi) if hi is not None else 0)


def read_jdbc_extract(spark: SparkSession, url: str, table: str, *, key: str = "id",
                      num_partitions: int = 8, since: dt.datetime | None = None,
                      cursor: str = "created_date", properties: dict | None = None) -> DataFrame:
    """The loader's extract from a database table, read in key ranges in parallel.

    With ``since`` the cursor filter is evaluated by the database.
    """
    lo, hi = jdbc_bounds(spark, url, table, key, properties)
    df = read_jdbc(spark, url, table, partition_column=key, lower_bound=lo,
                   upper_bound=max(hi, lo + 1), num_partitions=num_partitions,
                   properties=properties)
    return extract_incremental(df, since, cursor)
