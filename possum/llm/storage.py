"""Intermediate tables of long jobs, kept in the session's shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from possum.plans.fs import delete_own
from possum.plans.workspace import new_run_folder

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# The folders that stored() has made since the innermost only_result_stays() began.
_made: ContextVar[list[str]] = ContextVar("made")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read back.

    What follows starts from the files: it runs ``df`` once however often it
    reads it, and a lost executor costs no more than its own tasks. Shuffle files
    of the write are of no more use then and go at once, so they never pile up.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, purpose)
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
    _made.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


def only_result_stays(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """``build``, which ends by storing its result, without the tables that it stores on its way there.

    They go as soon as the result is written, so long jobs do not pile them up.
    """
    @wraps(build)
    def run(*args, **options) -> DataFrame:
        made: list[str] = []
        outer = _made.set(made)
        try:
            result = build(*args, **options)
        finally:
            _made.reset(outer)
        for path in made[:-1]:
            delete_own(result.sparkSession, path)
        _made.get([]).extend(made[-1:])
        return result
    return run


def keyed_texts(docs: DataFrame) -> DataFrame:
    """(id, mark, text) of each row: a key that stays usable when doc_id is null or repeated.

    ``id`` is doc_id, with the smallest 64-bit number for null, and ``mark`` a
    hash of the text. Rows equal in both are copies of one row.
    """
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("id"),
                       F.hash("text").alias("mark"), "text")


def put_away(docs: DataFrame, *used: str) -> DataFrame:
    """The columns ``used`` and, in one column ``_others``, all the others, whose names then clash with nothing."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(F.lit(True).alias("_"), *others).alias("_others"))


def as_given(docs: DataFrame, *used: str) -> list[Column]:
    """The columns of ``docs`` in their order, from a table that :func:`put_away` began."""
    return [F.col(c) if c in used else F.col("_others")[c].alias(c) for c in docs.columns]
