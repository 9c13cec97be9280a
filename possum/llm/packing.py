"""Tokenise documents and pack them into training sequences of a fixed length.

Sequences being filled are known only by how many have each residual gap. A
piece goes where the sum of the squares of these counts becomes smallest, which
keeps every gap size rare and so leaves little unused at the end.

Each task packs what it has read. Pieces whose sequences it could not fill are
packed again in larger groups: longest first, each into the fullest sequence
that has room for it.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.llm.storage import stored
from possum.llm.word_tokens import token_ids
from possum.llm.words import slices

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2
# Sequences' worth of leftover pieces that one task packs again.
REPACKED_SEQUENCES = 4096


class OpenSequences:
    """Unfilled sequences by residual gap, and the choice among them."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, dtype=np.int64)
        self.open: dict[int, list[list]] = {}

    def place(self, length: int, piece) -> list | None:
        """Put a piece into the best sequence; the sequence's pieces if that fills it, else None."""
        n, full = self.counts, self.capacity
        if length == full:
            return [piece]
        # How the sum of squares changes when a sequence with gap length, length + 1, ... takes the piece.
        change = np.where(n[length:] > 0, 2 * (n[:full - length + 1] - n[length:]) + 2, np.iinfo(np.int64).max)
        change[0] -= n[length] > 0
        change[-1] = 2 * n[full - length] + 1
        gap = length + int(change.argmin())
        if gap < full:
            pieces = self.open[gap].pop()
            n[gap] -= 1
        else:
            pieces = []
        pieces.append(piece)
        left = gap - length
        if not left:
            return pieces
        n[left] += 1
        self.open.setdefault(left, []).append(pieces)
        return None

    def rest(self) -> Iterator[list]:
        for sequences in self.open.values():
            yield from sequences


_FIELDS = "piece int, start long, length long, ids binary, sequence_id long, offset long"


def _batches(rows: list[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _schema(id_type: pa.DataType) -> pa.Schema:
    return pa.schema([("doc_id", id_type), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                      ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def _task_sequences() -> Iterator[int]:
    """Sequence numbers that no other task of the stage gives."""
    from pyspark import TaskContext
    number = TaskContext.get().partitionId() << 32
    while True:
        yield number
        number += 1


def _laid_out(pieces: list[tuple], number: int | None) -> Iterator[tuple]:
    at = 0
    for piece in pieces:
        yield (*piece, number, None if number is None else at)
        at += piece[3]


def _tokenised(path: str, capacity: int, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unfilled, numbers, schema = OpenSequences(capacity), _task_sequences(), None
        for part in slices(batches, "text"):
            schema, rows = _schema(part.column("doc_id").type), []
            for doc, ids in zip(part.column("doc_id").to_pylist(), token_ids(part.column("text"), path)):
                ids = np.append(ids, np.uint32(end)).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                    done = unfilled.place(b - a, (doc, k, a, b - a, ids[a:b].tobytes()))
                    if done:
                        rows += _laid_out(done, next(numbers))
            yield from _batches(rows, schema)
        if schema:
            yield from _batches([x for pieces in unfilled.rest() for x in _laid_out(pieces, None)], schema)
    return run


def best_fit(pieces: list[tuple[int, tuple]], capacity: int) -> list[list[tuple]]:
    """Sequences of (length, piece) pairs given longest first, each put where the least room is left."""
    gaps: list[tuple[int, int]] = []
    out: list[list[tuple]] = []
    for length, piece in pieces:
        at = bisect.bisect_left(gaps, (length, -1))
        gap, k = gaps.pop(at) if at < len(gaps) else (capacity, len(out))
        if k == len(out):
            out.append([])
        out[k].append(piece)
        if gap > length:
            bisect.insort(gaps, (gap - length, k))
    return out


def _repacked(capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, schema = [], None
        for batch in batches:
            schema = _schema(batch.column("doc_id").type)
            rows += zip(*(batch.column(c).to_pylist() for c in ("doc_id", "piece", "start", "length", "ids")))
        rows.sort(key=lambda x: (-x[3], x[4], str(x[0]), x[1]))
        numbers = _task_sequences()
        for pieces in best_fit([(x[3], x) for x in rows], capacity):
            # Negative numbers, as the sequences filled at first have the others.
            yield from _batches(list(_laid_out(pieces, -1 - next(numbers))), schema)
    return run


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS,
                   end: int = END_OF_TEXT) -> DataFrame:
    """Token sequences of at most ``capacity`` ids that hold all documents of ``docs``.

    ``tokenizer`` is the path of a byte-level tokenizer's JSON file that every
    executor can read. A document is its text's ids and ``end``; a null or empty text is
    ``end`` alone. Only a document longer than a sequence is cut: its first
    piece takes the remainder, the others fill a sequence each.

    Returns a row per piece: doc_id, piece (from 0), start (ids of the document
    before it), length, ids (little-endian unsigned 32-bit), sequence_id and
    offset (ids before it in the sequence, without gaps). Equal rows of
    ``docs`` are packed as often as they occur; other columns are ignored.
    """
    ids = docs.schema["doc_id"].dataType.simpleString()
    pieces = stored(docs.select("doc_id", "text").mapInArrow(
        _tokenised(tokenizer, capacity, end), f"doc_id {ids}, {_FIELDS}"), "packed")
    rest = pieces.where("sequence_id IS NULL")
    tokens = rest.agg(F.sum("length")).first()[0] or 0
    again = rest.repartition(1 + tokens // (capacity * REPACKED_SEQUENCES))
    return pieces.where("sequence_id IS NOT NULL").unionByName(
        again.mapInArrow(_repacked(capacity), f"doc_id {ids}, {_FIELDS}"))
