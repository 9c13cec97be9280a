"""Per-run working folders under the session's shared checkpoint folder.

On a cluster ``spark.checkpoint.dir`` names a folder every executor can reach
(HDFS, object storage); everything the jobs write for themselves goes below
it. Only when the session names none (a local test run) is a fresh temporary
folder taken and set as the session's checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

ROWS_A_PART = 500_000


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A local session with none set gets a fresh temporary folder; any other
    master must name shared storage in ``spark.checkpoint.dir``, since a
    folder on one machine is not visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder all executors can reach")
        root = tempfile.mkdtemp(prefix="possum-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A folder no other run uses: ``<checkpoint root>/possum/<purpose>-<random>``."""
    return f"{checkpoint_root(spark)}/possum/{purpose}-{uuid.uuid4().hex[:12]}"


def short_token() -> str:
    return uuid.uuid4().hex[:8]


def dealt(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` partitioned by ``keys`` into parts of about ``ROWS_A_PART`` of its ``rows``.

    A task that keeps its part in memory then needs no more of it for a larger table.
    """
    return df.repartition(max(1, -(-rows // ROWS_A_PART)), *keys)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Cuts the lineage, so a lost executor recomputes from the written files,
    and pins values that would otherwise differ between recomputations
    (such as the partition a row landed in).
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
