"""Report parameters and loader table specs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# The store codes the revenue report covers by default, compared as exact
# strings ('07' is not '7'): 1, 4-7, 9-14, 16-19, 22-25, 29, 31-33, 35.
DEFAULT_STORES: tuple[str, ...] = (
    "1", "4", "5", "6", "7", "9", "10", "11", "12", "13", "14", "16",
    "17", "18", "19", "22", "23", "24", "25", "29", "31", "32", "33", "35",
)

VALID_STATUS = 4          # the only trangthai value the report counts
ROOM_TIME_PRODUCT = 1     # hanghoa_id of room time, charged per hour
CUSTOMER_DISCOUNT = 3     # hoadon_giamgia.code1 of a customer discount
INVOICE_DISCOUNT = 4      # hoadon_giamgia.code1 of an invoice discount

LOAD_STAMP = "loaded_at_ts"
DEFAULT_NAMESPACE = "analytics_raw"


@dataclass(frozen=True)
class ReportParams:
    """Scope of the bill revenue report: stores, business dates and status."""

    stores: tuple[str, ...] | None = DEFAULT_STORES     # None: every store code
    date_from: dt.date = dt.date(2018, 1, 1)
    date_to: dt.date = dt.date(2025, 10, 20)
    status: int = VALID_STATUS

    def with_(self, **kw) -> "ReportParams":
        if kw.get("stores") is not None:
            kw["stores"] = tuple(str(s) for s in kw["stores"])
        return replace(self, **kw)


@dataclass(frozen=True)
class TableSpec:
    """One table the loader copies: source name, raw target, merge key, cursor."""

    source: str
    target: str
    key: tuple[str, ...] = ("id",)
    cursor: str = "created_date"

    def __post_init__(self):
        if isinstance(self.key, str):
            object.__setattr__(self, "key", (self.key,))


# The six tables of the daily run, in load order (source -> raw target).
DEFAULT_SPECS: tuple[TableSpec, ...] = (
    TableSpec("hoadon_chitiethanghoa", "raw_hoadon_chitiethanghoa"),
    TableSpec("cuahang", "raw_cuahang"),
    TableSpec("ca", "raw_ca"),
    TableSpec("hoadon", "raw_transactions"),
    TableSpec("khachhang", "raw_customer"),
    TableSpec("hoadon_giamgia", "raw_sql_hoadon_giamgia"),
)

# The raw table of each table that the report uses.
REPORT_RAW_TABLES = {"store": "raw_cuahang", "shift": "raw_ca", "bill": "raw_transactions",
                     "line": "raw_hoadon_chitiethanghoa", "discount": "raw_sql_hoadon_giamgia"}

# Raw tables the raw namespace is expected to hold.
DECLARED_RAW_TABLES: tuple[str, ...] = (
    "raw_cuahang", "raw_ca", "raw_customer", "raw_transactions",
    "raw_sql_hoadon_giamgia", "raw_hoadon_chitiethanghoa",
)

DEFAULT_RUN_TS = dt.datetime(2025, 12, 1, 2, 0, 0, tzinfo=dt.timezone.utc)


@dataclass
class PosTables:
    """The five report tables (plus optional customers) as DataFrames."""

    store: object
    shift: object
    bill: object
    line: object = None
    discount: object = None
    customer: object = None
    extra: dict = field(default_factory=dict)
