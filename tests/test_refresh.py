"""The stored report stays equal to a full report across refreshes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from possum import jobs
from possum.config import PosTables
from possum.operators import reference_sql
from possum.operators.load import load_table
from possum.operators.report import REPORT_COLUMNS, report_rows
from tests.oracle import assert_same_rows, normalised

CUT = dt.datetime(2025, 6, 1)


def _before(t: PosTables) -> PosTables:
    """The same tables as they stood at CUT: rows created later are not there yet."""
    def old(df):
        return df.where(F.col("created_date").isNull()
                        | (F.col("created_date") <= F.lit(CUT.isoformat(sep=" "))
                           .cast("timestamp_ntz")))
    return PosTables(store=t.store, shift=old(t.shift), bill=old(t.bill), line=old(t.line),
                     discount=old(t.discount))


def test_refresh_from_empty_matches_sql(spark, sf01):
    assert_same_rows(jobs.bill_revenue_incremental(spark, sf01), sf01,
                     reference_sql("bill_revenue_incremental"))


def _matches_full_report(store, t):
    full = report_rows(t).select(*REPORT_COLUMNS)
    assert normalised(map(tuple, store.read_files("r").collect())) == normalised(map(tuple, full.collect()))
