"""Streaming jobs over bills, bill lines, discounts and the raw bill copy.

All of them run with ``trigger(availableNow=True)``: process what has arrived,
then stop; a later run resumes after the last committed batch. Results go to
tables in a :class:`~possum.plans.raw_store.RawStore` (new version per batch,
committed whole) or to Spark's exactly-once file sink.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from possum.config import LOAD_STAMP, VALID_STATUS
from possum.functions.timefns import micros_between, micros_ntz
from possum.operators import load as L
from possum.operators.report import MONEY
from possum.plans.raw_store import RawStore
from possum.streaming.by_day import DayTable, merge_by_day
from possum.streaming.sources import run_until_caught_up
from possum.streaming.tables import read_batches, replace_keys, write_batch

SESSION_GAP_US = 30 * 60 * 1_000_000
HOUR_US = 3_600_000_000


def _gross() -> F.Column:
    zero = F.lit(0).cast(MONEY)
    return (F.coalesce(F.col("sum"), zero) + F.coalesce(F.col("vat"), zero)
            + F.coalesce(F.col("phuphi"), zero)).cast(MONEY)


# --- catch-up load and validation -------------------------------------------------


def _upsert_batch(store: RawStore, target: str, batch: DataFrame, key: tuple[str, ...], batch_id: int, checkpoint: str) -> None:
    """Clean names, stamp with this batch's instant and upsert into ``target``.

    Each version notes its batch. A batch that is already in is skipped, even if
    others have written since.
    """
    ending = f" of {checkpoint}"
    last, note = store.latest_note(target, ending), f"{batch_id}{ending}"
    if last and int(last.removesuffix(ending)) >= batch_id:
        return
    run_ts = dt.datetime.now(dt.timezone.utc)
    staged = L.stamp(L.normalize_columns(batch), run_ts)
    if not store.exists(target):
        store.replace(target, staged, note)
        return
    plan = L.upsert(store.read_files(target), staged, key)
    store.replace(target, plan.merged, note)


def load_available(stream: DataFrame, store: RawStore, target: str, checkpoint: str,
                   key: tuple[str, ...] = ("id",)) -> None:
    """Upsert everything that has arrived on ``stream`` into ``target``, then stop.

    The stream position replaces the watermark. A replayed batch changes
    nothing, as the version that it wrote carries its number.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        _upsert_batch(store, target, batch, key, batch_id, checkpoint)

    run_until_caught_up(stream.writeStream.foreachBatch(each), checkpoint)


def load_available_by_day(stream: DataFrame, table: DayTable, checkpoint: str, key: tuple[str, ...] = ("id",)) -> None:
    """:func:`load_available` into a table stored by day; a batch rewrites only the days it changes.

    A batch that changes no row writes nothing, and a replayed one finds its
    rows stored already.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        staged = L.stamp(L.normalize_columns(batch), dt.datetime.now(dt.timezone.utc))
        merge_by_day(table, staged, key, LOAD_STAMP, f"batch {batch_id} of {checkpoint}")

    run_until_caught_up(stream.writeStream.foreachBatch(each), checkpoint)


QUARANTINE_SCHEMA = "id bigint, cuahang_id string, reason string"


def validate_bills(stream: DataFrame, shift: DataFrame, store: RawStore, target: str,
                   checkpoint: str, quarantine: str = "bill_quarantine") -> None:
    """Quarantine bills breaking a basic rule (first rule wins); upsert the rest.

    Rules in order: no created_date; no shift with that id and store; finish
    before start. The shift side is a static, de-duplicated key table.
    """
    shifts = (shift.select(F.col("id").alias("_ca"), F.col("cuahang_id").alias("_store"))
              .distinct().withColumn("_has_shift", F.lit(True)))

    def each(batch: DataFrame, batch_id: int) -> None:
        checked = batch.join(shifts, (batch["ca_id"] == shifts["_ca"])
                             & (batch["cuahang_id"] == shifts["_store"]), "left")
        reason = (F.when(F.col("created_date").isNull(), "no_created_date")
                  .when(F.col("_has_shift").isNull(), "no_shift")
                  .when(F.col("finish") < F.col("start"), "finish_before_start"))
        judged = checked.withColumn("_reason", reason).persist()
        try:
            write_batch(store, quarantine, batch_id,
                        judged.where(F.col("_reason").isNotNull())
                        .select("id", "cuahang_id", F.col("_reason").alias("reason")))
            valid = judged.where(F.col("_reason").isNull()).select(*batch.columns)
            _upsert_batch(store, target, valid, ("id",), batch_id, checkpoint)
        finally:
            judged.unpersist()

    run_until_caught_up(stream.writeStream.foreachBatch(each), checkpoint)


def quarantined(store: RawStore, quarantine: str = "bill_quarantine") -> DataFrame:
    return read_batches(store, quarantine, QUARANTINE_SCHEMA)


# --- aggregates kept current ----------------------------------------------------------


def entered_in_time(bills: DataFrame, lateness: dt.timedelta) -> DataFrame:
    """Bills entered at most ``lateness`` after the end of the hour they started in, or at an unknown time.

    Each bill is judged by its own times. So a file that arrives late drops no
    bill, and the order of files does not matter.
    """
    start = micros_ntz("start")
    hour_end = start - F.pmod(start, F.lit(HOUR_US)) + HOUR_US
    return bills.where(F.col("created_date").isNull()
                       | (micros_ntz("created_date") <= hour_end + lateness // dt.timedelta(microseconds=1)))


def hourly_store_revenue(stream: DataFrame, store: RawStore, name: str, checkpoint: str) -> None:
    """Valid bills per store and hour of ``start``: bills, guests, gross sales.

    A streaming aggregate in update mode; each batch's changed hours replace
    their stored rows. No watermark is set, because no bill may be dropped
    for arriving late: the state holds one row per store and hour, which grows
    with time, not with the number of bills.
    """
    hourly = (stream.where(F.col("trangthai") == VALID_STATUS)
              .groupBy("cuahang_id", F.window("start", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("bills"),
                   F.sum("guests").cast("bigint").alias("guests"),
                   F.sum(_gross()).cast(MONEY).alias("gross_sales"))
              .select("cuahang_id", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "bills", "guests", "gross_sales"))

    def each(batch: DataFrame, batch_id: int) -> None:
        replace_keys(store, name, batch, ["cuahang_id", "window_start"])

    run_until_caught_up(hourly.writeStream.outputMode("update").foreachBatch(each), checkpoint)


def bill_line_totals(stream: DataFrame, store: RawStore, name: str, checkpoint: str) -> None:
    """Running per-(bill, store) totals of valid lines, each line id counted once.

    Line ids already seen are kept in the de-duplication state, per-bill
    totals in the aggregation state; both survive restarts in the checkpoint.
    """
    totals = (stream.where(F.col("trangthai") == VALID_STATUS)
              .dropDuplicates(["id"])
              .groupBy("bill_id", "cuahang_id")
              .agg(F.count(F.lit(1)).alias("lines"),
                   F.sum("soluong").cast(MONEY).alias("quantity"),
                   F.sum("thanhtien").cast(MONEY).alias("amount")))

    def each(batch: DataFrame, batch_id: int) -> None:
        replace_keys(store, name, batch, ["bill_id", "cuahang_id"])

    run_until_caught_up(totals.writeStream.outputMode("update").foreachBatch(each), checkpoint)


# --- room sessions ----------------------------------------------------------------------

VISIT_SCHEMA = ("id bigint, cuahang_id string, room_id int, start timestamp_ntz, "
                "finish timestamp_ntz, gross decimal(38,4)")
ROOM = ["cuahang_id", "room_id"]


def sessions_of(visits: DataFrame, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """Merge visits of one store and room into sessions (gaps of at most ``gap_us``).

    Visits in start order open a new session when they start more than the
    gap after the latest finish so far; a running count of openings numbers
    the sessions. Windows are per store and room.
    """
    by_room = Window.partitionBy(*ROOM).orderBy("start", "finish")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    latest = F.max("finish").over(before)
    opens = F.when(latest.isNull() | (micros_between(latest, F.col("start")) > gap_us), 1) \
        .otherwise(0)
    numbered = (visits.withColumn("_open", opens)
                .withColumn("_session", F.sum("_open").over(
                    by_room.rowsBetween(Window.unboundedPreceding, 0))))
    return (numbered.groupBy(*ROOM, "_session")
            .agg(F.min("start").alias("session_start"), F.max("finish").alias("session_end"),
                 F.count(F.lit(1)).alias("bills"), F.sum("gross").cast(MONEY).alias("gross_sales"))
            .drop("_session"))


def _days(first: F.Column, last: F.Column) -> F.Column:
    return F.explode(F.sequence(F.to_date(first), F.to_date(last)))


def sessions_near(sessions: DataFrame, visits: DataFrame, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """Stored sessions a new visit can join: same room, within the gap of it.

    Stored sessions are more than the gap apart from each other, so only
    sessions within the gap of some new visit can change. Both sides are
    spread over the calendar days they cover and matched on (store, room, day)
    before the exact overlap test, so the join never pairs a visit with a
    room's whole history.
    """
    gap = F.expr(f"INTERVAL {gap_us} MICROSECOND")
    near = visits.select(*ROOM, F.col("start").alias("v_start"), F.col("finish").alias("v_end"),
                         _days(F.col("start") - gap, F.col("finish") + gap).alias("day"))
    spans = sessions.select(*ROOM, "session_start", "session_end",
                            _days(F.col("session_start"), F.col("session_end")).alias("day"))
    return (spans.join(near, [*ROOM, "day"])
            .where((F.col("v_start") <= F.col("session_end") + gap)
                   & (F.col("session_start") <= F.col("v_end") + gap))
            .select(*ROOM, "session_start", "session_end").distinct())


def visits_in(history: DataFrame, spans: DataFrame) -> DataFrame:
    """Stored visits lying inside the given sessions (matched per room and day)."""
    cover = spans.select(*ROOM, "session_start", "session_end",
                         _days(F.col("session_start"), F.col("session_end")).alias("day"))
    return (history.withColumn("day", F.to_date("start"))
            .join(cover, [*ROOM, "day"])
            .where(F.col("start").between(F.col("session_start"), F.col("session_end")))
            .select(*history.columns))


def room_sessions(stream: DataFrame, store: RawStore, name: str, checkpoint: str) -> None:
    """Keep room sessions current as bills arrive, late ones included.

    Each batch's valid visits are added to a stored visit table (one folder
    per batch, so a replay overwrites itself). Only the stored sessions within
    the gap of a new visit are taken apart: their visits and the new ones are
    sessioned again and replace them. Work per batch follows the batch, not
    the history.
    """
    visits = (stream.where((F.col("trangthai") == VALID_STATUS) & F.col("room_id").isNotNull()
                           & F.col("start").isNotNull() & F.col("finish").isNotNull()
                           & (F.col("finish") >= F.col("start")))
              .select("id", *ROOM, "start", "finish", _gross().alias("gross")))

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(store, f"{name}_visits", batch_id, batch)
        history = read_batches(store, f"{name}_visits", VISIT_SCHEMA)
        fresh = read_batches(store, f"{name}_visits", VISIT_SCHEMA, batch_id)
        if not store.exists(name):
            store.replace(name, sessions_of(fresh))
            return
        current = store.read_files(name)
        hit = sessions_near(current, fresh)
        regrouped = sessions_of(visits_in(history, hit).unionByName(fresh).distinct())
        kept = current.join(hit.select(*ROOM, "session_start"), [*ROOM, "session_start"],
                            "left_anti")
        store.replace(name, kept.select(*current.columns)
                      .unionByName(regrouped.select(*current.columns)))

    run_until_caught_up(visits.writeStream.foreachBatch(each), checkpoint)


# --- file-sink streams --------------------------------------------------------------------


def dedup_by_key(stream: DataFrame, path: str, checkpoint: str, key: str = "id") -> None:
    """Write the first row seen per key to a Parquet folder (exactly-once file sink).

    Keys seen are kept in the state store across restarts, so a repeat in a
    later file, or a replayed file, adds no row.
    """
    run_until_caught_up(stream.dropDuplicates([key]).writeStream.format("parquet")
                        .option("path", path).outputMode("append"), checkpoint)


def enrich_discounts(stream: DataFrame, bill: DataFrame, path: str, checkpoint: str) -> None:
    """Each arriving discount with its bill's start, room and status (same id and store)."""
    bills = bill.select(F.col("id").alias("_bill"), F.col("cuahang_id").alias("_store"),
                        F.col("start").alias("bill_start"), F.col("room_id").alias("bill_room"),
                        F.col("trangthai").alias("bill_status"))
    enriched = (stream.join(bills, (stream["bill_id"] == bills["_bill"])
                            & (stream["cuahang_id"] == bills["_store"]), "left")
                .select("id", "bill_id", "cuahang_id", "code1", "code2", "total", "trangthai",
                        "bill_start", "bill_room", "bill_status"))
    run_until_caught_up(enriched.writeStream.format("parquet").option("path", path)
                        .outputMode("append"), checkpoint)
