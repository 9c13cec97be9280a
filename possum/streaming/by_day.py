"""A table stored by calendar day, of which a batch rewrites only the days it changes.

Each day's rows lie in a folder of their own, and a list names the current
folder of every day::

    <root>/visit_day=2025-03-01/version=000002-1a2b3c4d/    rows of that day (Parquet)
    <root>/_lists/000002                                    the days' folders after batch 2

A batch writes new folders for its days and then one new list, which makes them
current all at once. A batch that stops before that leaves folders that no list
names. Readers of some days open only the folders of these days.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from possum.plans import fs
from possum.plans.workspace import checkpointed

# The name that Spark gives to the folder of rows without a day.
_NO_DAY = "__HIVE_DEFAULT_PARTITION__"


class DayTable:
    """Rows by the day of their zone-less time ``time``, in the column ``day``."""

    def __init__(self, spark: SparkSession, root: str, time: str = "start", day: str = "visit_day"):
        self.spark, self.root, self.time, self.day = spark, root.rstrip("/"), time, day

    def _current(self) -> dict:
        names = [n for n in fs.list_names(self.spark, f"{self.root}/_lists") if n.isdigit()]
        number = int(names[-1]) if names else 0
        texts = (fs.read_text(self.spark, f"{self.root}/_lists/{n}") for n in reversed(names))
        text = next((t for t in texts if t is not None), '{"note": null, "schema": {"fields": []}, "days": {}}')
        return json.loads(text) | {"number": number}

    def latest_note(self) -> str | None:
        """What the batch that wrote last noted about itself."""
        return self._current()["note"]

    def days(self) -> dict[str, str]:
        """The version of each stored day."""
        return self._current()["days"]

    def with_day(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(self.day, F.col(self.time).cast("date"))

    def read(self, days: set[str] | None = None) -> DataFrame:
        """The stored rows, or those of some days (ISO dates), each opened by its own folder."""
        now = self._current()
        wanted = sorted(set(now["days"]) if days is None else days & set(now["days"]))
        schema = StructType.fromJson(now["schema"])
        if not wanted:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.root}/{self.day}={d}/version={now['days'][d]}" for d in wanted]
        rows = self.spark.read.schema(schema).option("basePath", self.root).parquet(*paths)
        return rows.select(*schema.names)

    def names_of(self, rows: DataFrame) -> set[str]:
        """The names of the days that ``rows`` have; there are no more than days in the calendar."""
        return {r[0] for r in rows.select(F.coalesce(F.col(self.day).cast("string"), F.lit(_NO_DAY))).distinct().collect()}

    def of_days(self, rows: DataFrame, days: set[str]) -> DataFrame:
        """The rows of some days; of stored rows, only the folders of these days are read."""
        return rows.where(F.coalesce(F.col(self.day).cast("string"), F.lit(_NO_DAY)).isin(sorted(days)))

    def replace_days(self, rows: DataFrame, days: set[str] | None = None, note: str | None = None) -> None:
        """Make ``rows`` the rows of ``days`` (None: of the whole table); the other days keep theirs.

        Fails if another run has written a list since this one read it.
        """
        now = self._current()
        number = now["number"] + 1
        version = f"{number:06d}-{uuid.uuid4().hex[:8]}"
        rows = self.with_day(rows)
        # A day's rows meet in one task, unless they are so many that Spark splits them.
        written = rows.withColumn("version", F.lit(version)).hint("rebalance", F.col(self.day))
        written.write.mode("append").partitionBy(self.day, "version").parquet(self.root)
        kept = {} if days is None else {d: v for d, v in now["days"].items() if d not in days}
        folders = fs.matching_paths(self.spark, f"{self.root}/{self.day}=*/version={version}")
        fresh = {path.split("/")[-2].split("=", 1)[1]: version for path in folders}
        text = json.dumps({"note": note, "schema": rows.schema.jsonValue(), "days": kept | fresh})
        fs.write_text(self.spark, f"{self.root}/_lists/{number:06d}", text)


def merge_by_day(table: DayTable, staged: DataFrame, key: tuple[str, ...], stamp: str, note: str | None = None) -> set[str]:
    """Upsert ``staged`` into ``table`` by ``key``; returns the days that were rewritten.

    Only the keys and days of the whole table are read to find where the staged
    keys lie. Whole rows are read of these days alone, and only days with a
    new row or one that differs are written. A row whose time has moved goes to its new day.
    """
    from possum.operators.load import check_no_duplicate_matches, upsert

    staged = checkpointed(table.with_day(staged))
    stored = table.read()
    places = stored.select(*key, table.day)
    check_no_duplicate_matches(places, staged, key)
    near = table.names_of(places.join(staged.select(*key), list(key), "left_semi")) | table.names_of(staged)

    values = [c for c in staged.columns if c not in (*key, stamp)]
    old = table.of_days(stored, near).select(*key, F.struct(*values).alias("_old"), F.lit(True).alias("_stored"))
    pairs = staged.select(*key, F.struct(*values).alias("_new")).join(old, list(key), "left")
    changed = pairs.where(F.col("_stored").isNull() | ~F.col("_old").eqNullSafe(F.col("_new")))
    sides = changed.select(F.explode(F.when(F.col("_stored").isNull(), F.array("_new")).otherwise(F.array("_old", "_new"))).alias("row"))
    days = table.names_of(sides.select(f"row.{table.day}"))
    if days:
        # A staged row of these days is new or has its stored row there too, so nothing is inserted twice.
        merged = upsert(table.of_days(stored, days), table.of_days(staged, days), key, stamp).merged
        table.replace_days(merged, days, note)
    return days
