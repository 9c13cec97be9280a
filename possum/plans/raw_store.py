"""A namespace of raw tables kept as versioned Parquet folders.

Parquet tables cannot be merged into, and overwriting a folder while a query
reads it destroys the data. So a table here is a folder of immutable
versions plus a commit log::

    <root>/<table>/v-000003-1a2b3c4d/      the rows of version 3 (Parquet)
    <root>/<table>/_commits/000003           written only after version 3 is whole;
                                            it holds the version's location

Replacing a table writes a new version, then its commit file, then points the
catalog entry ``<namespace>.<table>`` (an external table) at it. A run that
stops before its commit file is whole leaves a version nobody reads, which the next
run ignores (the replacement is rolled back); a run that stops after it but before
re-pointing the catalog is finished by :meth:`RawStore.recover`, which also
registers the tables again in a fresh session. Earlier versions stay for
rollback; remove them with the storage's own retention rules.

A commit's name is its number alone, one above the version that the store read
last. Of two runs that start from one version the second to commit fails with
:class:`ConflictError`, and no row of the first is lost.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from possum.plans import fs

DEFAULT_NAMESPACE = "analytics_raw"


def _same_path(path: str) -> str:
    p = path.rstrip("/")
    return p[len("file:"):] if p.startswith("file:") else p


class ConflictError(RuntimeError):
    """Another run has replaced the table since this one read it."""


class RawStore:
    def __init__(self, spark: SparkSession, root: str, namespace: str = DEFAULT_NAMESPACE):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        self._seen: dict[str, int] = {}    # the version of each table that this store read last

    # --- names and folders ---------------------------------------------------

    def ident(self, name: str) -> str:
        return f"`{self.namespace}`.`{name}`"

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def ensure_namespace(self) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.namespace}` "
                       f"LOCATION '{self.root}/_namespace'")

    def _commits(self, name: str) -> list[str]:
        return [n for n in fs.list_names(self.spark, f"{self.table_dir(name)}/_commits")
                if not n.startswith(".") and not n.endswith(".tmp")]

    def _whole_commits(self, name: str) -> Iterator[list[str]]:
        """The lines of each commit, newest first: the version's location and, if given, a note."""
        for commit in reversed(self._commits(name)):
            text = fs.read_text(self.spark, f"{self.table_dir(name)}/_commits/{commit}")
            if text is not None:
                yield text.splitlines()

    def latest_version(self, name: str) -> str | None:
        """Location of the newest committed version, or None if there is none."""
        return next((lines[0] for lines in self._whole_commits(name)), None)

    def latest_note(self, name: str, ending: str | None = None) -> str | None:
        """What the run that wrote the newest version noted about it.

        With ``ending``, the newest note that ends so, whichever version has it.
        """
        notes = (next(iter(lines[1:]), "") for lines in self._whole_commits(name))
        return next((note for note in notes if ending is None or note.endswith(ending)), None)

    # --- catalog ---------------------------------------------------------------

    def _register(self, name: str, location: str) -> None:
        self.ensure_namespace()
        self.spark.sql(f"DROP TABLE IF EXISTS {self.ident(name)}")
        self.spark.sql(f"CREATE TABLE {self.ident(name)} USING parquet LOCATION '{location}'")

    def _registered_location(self, name: str) -> str | None:
        if not self.spark.catalog.tableExists(f"{self.namespace}.{name}"):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.ident(name)}").collect()
        for r in rows:
            if r[0] == "Location":
                return r[1]
        return None

    def recover(self, name: str) -> str | None:
        """Point the catalog at the newest committed version; None if the table has none.

        Covers a fresh session (nothing registered) and a run that committed a
        version but stopped before re-pointing the catalog.
        """
        commits = self._commits(name)
        self._seen[name] = int(commits[-1].split("-")[0]) if commits else 0
        latest = self.latest_version(name)
        if latest is None:
            return None
        current = self._registered_location(name)
        if current is None or _same_path(current) != _same_path(latest):
            self._register(name, latest)
        return latest

    def exists(self, name: str) -> bool:
        return self.recover(name) is not None

    def read(self, name: str) -> DataFrame:
        if self.recover(name) is None:
            raise LookupError(f"raw table {self.namespace}.{name} does not exist")
        self.spark.sql(f"REFRESH TABLE {self.ident(name)}")
        return self.spark.table(f"{self.namespace}.{name}")

    # --- writes ----------------------------------------------------------------

    def _next_token(self, name: str) -> str:
        if name not in self._seen:
            self.recover(name)
        return f"{self._seen[name] + 1:06d}-{uuid.uuid4().hex[:8]}"

    def write_version(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as a new, not yet committed version; returns its token."""
        token = self._next_token(name)
        df.write.mode("errorifexists").parquet(f"{self.table_dir(name)}/v-{token}")
        return token

    def commit_version(self, name: str, token: str, location: str | None = None,
                       note: str = "") -> None:
        location = location or f"{self.table_dir(name)}/v-{token}"
        number = token.split("-")[0]
        try:
            fs.write_text(self.spark, f"{self.table_dir(name)}/_commits/{number}", f"{location}\n{note}")
        except FileExistsError:
            raise ConflictError(f"{self.namespace}.{name} has a version {int(number)} from another run") from None
        self._seen[name] = int(number)
        self._register(name, location)

    def adopt(self, name: str, location: str) -> None:
        """Make existing Parquet data the table's current version, without copying it.

        The adopted data is only ever read; later versions are written in the
        store's own folder.
        """
        self.commit_version(name, self._next_token(name), location)

    def replace(self, name: str, df: DataFrame, note: str = "") -> str:
        """Write ``df`` whole, then make it the table's current version."""
        token = self.write_version(name, df)
        self.commit_version(name, token, note=note)
        return token

    # --- run-scoped staging ----------------------------------------------------

    def staging_name(self, dest: str, run_ts: dt.datetime) -> str:
        stamp = run_ts.astimezone(dt.timezone.utc).strftime("%Y%m%d%H%M%S")
        return f"staging_{dest}_{stamp}_{uuid.uuid4().hex[:8]}"

    def write_staging(self, staging: str, df: DataFrame) -> None:
        self.ensure_namespace()
        path = f"{self.root}/_staging/{staging}"
        df.write.mode("errorifexists").parquet(path)
        self.spark.sql(f"CREATE TABLE {self.ident(staging)} USING parquet LOCATION '{path}'")

    def drop_staging(self, staging: str) -> None:
        """Drop a staging table this run created, and its files."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.ident(staging)}")
        fs.delete_own(self.spark, f"{self.root}/_staging/{staging}")

    def read_files(self, name: str) -> DataFrame:
        """The current version read straight from its files (not via the catalog)."""
        latest = self.recover(name)
        if latest is None:
            raise LookupError(f"raw table {self.namespace}.{name} does not exist")
        return self.spark.read.parquet(latest)
