"""Read the point-of-sale tables from a folder of Parquet files.

Each table is one Parquet dataset named ``<folder>/<table>.parquet``. Only the
schema is touched here; Catalyst prunes columns and pushes filters into the
scans of whatever query uses the frames.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from possum.config import PosTables

# Columns that hold a store code; they are compared as exact strings.
_STORE_KEYS = {"cuahang": "code", "ca": "cuahang_id", "hoadon": "cuahang_id",
               "hoadon_chitiethanghoa": "cuahang_id", "hoadon_giamgia": "cuahang_id",
               "khachhang": "cuahang_id", "raw_transactions": "cuahang_id"}

# The file of each table that the report uses.
TABLE_NAMES = {"store": "cuahang", "shift": "ca", "bill": "hoadon", "line": "hoadon_chitiethanghoa",
               "discount": "hoadon_giamgia"}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; store-code columns are made strings once, on input."""
    df = spark.read.parquet(table_path(folder, name))
    key = _STORE_KEYS.get(name)
    if key and key in df.columns and dict(df.dtypes)[key] != "string":
        df = df.withColumn(key, F.col(key).cast("string"))
    return df


def pos_tables_from(store: DataFrame, shift: DataFrame, bill: DataFrame,
                    line: DataFrame | None = None, discount: DataFrame | None = None,
                    customer: DataFrame | None = None) -> PosTables:
    return PosTables(store=store, shift=shift, bill=bill, line=line,
                     discount=discount, customer=customer)


class FolderTables(PosTables):
    """The report tables of one folder, each opened when it is first asked for.

    So a job runs on a folder that holds only the tables it uses.
    """

    def __init__(self, spark: SparkSession, folder: str, names: dict[str, str] = TABLE_NAMES):
        self._open = lambda name: read_table(spark, folder, names[name])

    store = cached_property(lambda self: self._open("store"))
    shift = cached_property(lambda self: self._open("shift"))
    bill = cached_property(lambda self: self._open("bill"))
    line = cached_property(lambda self: self._open("line"))
    discount = cached_property(lambda self: self._open("discount"))


def read_pos_tables(spark: SparkSession, folder: str) -> PosTables:
    """The report tables of one folder."""
    return FolderTables(spark, folder)
