"""Join tokenised documents end to end and cut the stream into sequences of one length.

Every token has a place in one long stream of all documents. Two passes find it
without moving a text: each task numbers the tokens that it writes, and the sums
of all tasks' totals tell where each task's part of the stream begins. A
sequence is a fixed window of the stream. A document that crosses the edge of a
window gives a piece on either side.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.llm.storage import stored
from possum.llm.word_tokens import token_ids
from possum.llm.words import slices

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 1
ID_BYTES = 4


def _numbered(path: str, end: int):
    """Documents as ids, with the task that wrote them and the ids before them in that task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, before = TaskContext.get().partitionId(), 0
        for part in slices(batches, "text"):
            ids = [np.append(x, np.uint32(end)).astype("<u4") for x in token_ids(part.column("text"), path)]
            lengths = np.array([len(x) for x in ids], dtype=np.int64)
            places = before + np.cumsum(lengths) - lengths
            before += int(lengths.sum())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.full(len(ids), task)), pa.array(places), pa.array(lengths),
                 pa.array([x.tobytes() for x in ids], pa.binary())], ["doc_id", "task", "place", "doc_tokens", "ids"])
    return run


def concatenate_and_cut(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS,
                        end: int = END_OF_TEXT) -> DataFrame:
    """All documents of ``docs`` as sequences of ``capacity`` ids; only the last one may be shorter.

    ``tokenizer`` is the path of a byte-level tokenizer's JSON file that every
    executor can read. A document is its text's ids and ``end``; a null or empty
    text is ``end`` alone.

    Returns a row per piece: doc_id, start (ids of the document before it),
    length, ids (little-endian unsigned 32-bit), doc_tokens (all ids of its
    document), sequence_id and offset (ids before it in the sequence, without
    gaps). Equal rows of ``docs`` are taken as often as they occur; other columns
    are ignored. An empty table gives no row.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    numbered = stored(docs.select("doc_id", "text").mapInArrow(
        _numbered(tokenizer, end), f"doc_id {kind}, task long, place long, doc_tokens long, ids binary"), "numbered")
    # One number for each task reaches the driver, whatever the tasks hold.
    totals = sorted(map(tuple, numbered.groupBy("task").agg(F.sum("doc_tokens")).collect()))
    begins = [0, *accumulate(n for _, n in totals)]
    begin = docs.sparkSession.createDataFrame([(task, at) for (task, _), at in zip(totals, begins)], "task long, begin long")
    placed = numbered.join(F.broadcast(begin), "task").withColumn("at", F.col("begin") + F.col("place"))
    window = F.sequence(F.floor(F.col("at") / capacity), F.floor((F.col("at") + F.col("doc_tokens") - 1) / capacity))

    def piece(number):
        first = F.greatest(number * capacity, F.col("at"))
        length = F.least((number + 1) * capacity, F.col("at") + F.col("doc_tokens")) - first
        start = first - F.col("at")
        ids = F.substring(F.col("ids"), (start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int"))
        return F.struct(start.alias("start"), length.alias("length"), ids.alias("ids"),
                        number.alias("sequence_id"), (first - number * capacity).alias("offset"))

    return (placed.select("doc_id", "doc_tokens", F.explode(F.transform(window, piece)).alias("piece"))
            .select("doc_id", "piece.start", "piece.length", "piece.ids", "doc_tokens", "piece.sequence_id", "piece.offset"))
