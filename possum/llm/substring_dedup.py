"""Remove passages that occur more than once anywhere in a corpus.

A window is ``size`` consecutive words of one document. Each word covered by a
window whose word sequence also starts somewhere else is removed, from every
place where it occurs.

Consecutive windows that share their minimiser (the ``seed``-word sequence with
the smallest hash in the window) form one super-k-mer. Equal windows have equal
minimisers, so a super-k-mer whose minimiser occurs once in the corpus holds
nothing repeated and never leaves its document. The others travel as one string
each to the bucket of their minimiser, where the windows are counted exactly,
word by word. A task sends equal super-k-mers once, so a passage that a third
of the corpus shares puts few rows into its bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.llm.storage import keyed_texts, stored
from possum.llm.words import Words, chained, slices, whole_groups

WINDOW_WORDS = 35
SEED_WORDS = 8
# Text in which equal strings are found before they are sent.
MERGED_BYTES = 4 << 20
# Words of packed strings that a bucket's task counts together; a minimiser's strings stay together.
COUNTED_WORDS = 1 << 20

_HIGH = np.uint64(0xFFFFFFFF00000000)
_LOW = np.uint64(0xFFFFFFFF)

_RUNS = "id long, mark int, start int, n int, seed long"
_PACKED = "seed long, id long, mark int, start int, n int, places int, words string"
_SPANS = "id long, mark int, start int, stop int"


def _runs_of(words: Words, size: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and minimiser's hash of each super-k-mer, by word index."""
    total = len(words)
    grams, length = words.hashes(), 1
    while length < seed:
        step = min(length, seed - length)
        grams = chained(grams[:len(grams) - step], grams[step:])
        length += step
    lowest = (grams & _HIGH) | np.arange(len(grams), dtype=np.uint64)
    wanted, width = size - seed + 1, 1
    while width < wanted:
        step = min(width, wanted - width)
        lowest = np.minimum(lowest[:len(lowest) - step], lowest[step:])
        width += step
    last = np.repeat(words.first[1:] - size, words.counts)
    windows = np.flatnonzero(np.arange(total) <= last)
    at = (lowest[windows] & _LOW).astype(np.int64)
    heads = np.flatnonzero(np.diff(at, prepend=-1))
    return windows[heads], np.diff(heads, append=len(at)), grams[at[heads]]


def _super_kmers(size: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = Words(part.column("text"))
            if len(words) < size:
                continue
            start, n, mini = _runs_of(words, size, seed)
            doc = np.searchsorted(words.first, start, side="right") - 1
            yield pa.RecordBatch.from_arrays([
                part.column("id").take(pa.array(doc)), part.column("mark").take(pa.array(doc)),
                pa.array((start - words.first[doc]).astype(np.int32)), pa.array(n.astype(np.int32)),
                pa.array(mini.view(np.int64))], names=["id", "mark", "start", "n", "seed"])
    return run


def _packed(size: int):
    """Strings of the super-k-mers to compare; equal ones of a slice go once and are settled here."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", MERGED_BYTES):
            words = Words(part.column("text"))
            runs = part.column("runs")
            doc = pc.list_parent_indices(runs).to_numpy(zero_copy_only=False)
            start, n, seed = (x.to_numpy(zero_copy_only=False) for x in pc.list_flatten(runs).flatten())
            begin = words.first[doc] + start
            length = n.astype(np.int64) + size - 1
            first = np.concatenate(([0], np.cumsum(length)))
            picked = np.arange(first[-1]) + np.repeat(begin - first[:-1], length)
            strings = words.joined(picked, first)
            same = strings.dictionary_encode().indices.to_numpy(zero_copy_only=False)
            places = np.bincount(same)[same]
            sent = np.zeros(len(same), dtype=bool)
            sent[np.unique(same, return_index=True)[1]] = True
            settled = places > 1
            for rows, text in ((np.flatnonzero(sent), True), (np.flatnonzero(settled), False)):
                take = pa.array(rows)
                yield pa.RecordBatch.from_arrays([
                    pa.array(seed[rows] if text else part.column("id").take(pa.array(doc[rows]))),
                    part.column("id").take(pa.array(doc[rows])), part.column("mark").take(pa.array(doc[rows])),
                    pa.array(start[rows].astype(np.int32)), pa.array(n[rows].astype(np.int32)),
                    pa.array(np.minimum(places[rows], 2).astype(np.int32)),
                    strings.take(take).cast(pa.binary()).cast(pa.string()) if text else pa.nulls(len(rows), pa.string())],
                    names=["seed", "id", "mark", "start", "n", "places", "words"])
    return run


def _names(ids: np.ndarray, size: int) -> np.ndarray:
    """A number for the ``size`` items from each place on, equal only for equal sequences."""
    length = 1
    while length < size:
        step = min(length, size - length)
        pairs = (ids[:len(ids) - step].astype(np.int64) << 32) | ids[step:]
        ids, length = pd.factorize(pairs)[0], length + step
    return ids


def _repeated(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "seed", 6 * COUNTED_WORDS):
            known = table.filter(pc.is_null(table["words"]))
            if known.num_rows:
                start, n = (known[c].to_numpy() for c in ("start", "n"))
                yield _spans(known, np.arange(len(start)), start, start + n + size - 1)
            table = table.filter(pc.is_valid(table["words"]))
            if not table.num_rows:
                continue
            start, n, places = (table[c].to_numpy().astype(np.int64) for c in ("start", "n", "places"))
            listed = pc.split_pattern(table["words"].combine_chunks(), " ")
            ids = _names(pc.list_flatten(listed).dictionary_encode().indices.to_numpy().astype(np.int64), size)
            heads = np.cumsum(n + size - 1) - (n + size - 1)
            row = np.repeat(np.arange(len(n)), n)
            inside = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            name = ids[heads[row] + inside]
            hit = np.flatnonzero(np.bincount(name, weights=places[row])[name] > 1)
            if len(hit):
                row, at = row[hit], start[row[hit]] + inside[hit]
                new = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(at, prepend=-2) != 1))
                last = np.append(new[1:], len(at)) - 1
                yield _spans(table, row[new], at[new], at[last] + size)
    return run


def _spans(table: pa.Table, rows: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.RecordBatch:
    take = pa.array(rows)
    return pa.RecordBatch.from_arrays([
        table["id"].combine_chunks().take(take), table["mark"].combine_chunks().take(take),
        pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32))], names=["id", "mark", "start", "stop"])


def repeated_spans(docs: DataFrame, size: int = WINDOW_WORDS, seed: int = SEED_WORDS) -> DataFrame:
    """(id, mark, start, stop): word ranges of ``keyed_texts(docs)`` covered by repeated windows.

    Ranges of one document may overlap. Documents shorter than ``size`` words
    have none.
    """
    if not 1 <= seed <= size:
        raise ValueError("seed must lie between 1 and size")
    texts = keyed_texts(docs)
    runs = stored(texts.mapInArrow(_super_kmers(size, seed), _RUNS), "super-kmers")
    shared = runs.groupBy("seed").count().where("count > 1").select("seed")
    by_doc = (runs.join(shared, "seed").groupBy("id", "mark")
              .agg(F.collect_list(F.struct("start", "n", "seed")).alias("runs")))
    return (texts.join(by_doc, ["id", "mark"]).select("id", "mark", "text", "runs")
            .mapInArrow(_packed(size), _PACKED)
            .repartition("seed").sortWithinPartitions("seed")
            .mapInArrow(_repeated(size), _SPANS))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        words = Words(part.column("text"))
        spans = part.column("spans")
        doc = pc.list_parent_indices(spans).to_numpy(zero_copy_only=False)
        change = np.zeros(len(words) + 1, dtype=np.int64)
        if len(doc):
            start, stop = (x.to_numpy(zero_copy_only=False) for x in pc.list_flatten(spans).flatten())
            np.add.at(change, words.first[doc] + start, 1)
            np.add.at(change, words.first[doc] + stop, -1)
        kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
        first = np.searchsorted(kept, words.first)
        texts = words.joined(kept, first)
        yield pa.RecordBatch.from_arrays([
            part.column("doc_id"), pa.array(words.counts.astype(np.int64)),
            pa.array(words.counts - np.diff(first)), texts.cast(pa.binary()).cast(pa.string()),
            pa.array([hashlib.sha256(t).hexdigest() for t in texts.to_pylist()])],
            names=["doc_id", "n_words", "n_removed", "text", "kept_sha256"])


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW_WORDS,
                             seed: int = SEED_WORDS) -> DataFrame:
    """Each document without the words of repeated windows.

    Returns doc_id, n_words and n_removed (long), text (the kept words joined
    by one space) and kept_sha256 (of that text as UTF-8, lower-case hex), one
    row per row of ``docs``; other columns are ignored. A null or empty text
    has no words and gives an empty text. Equal rows count as separate places,
    so their common windows go from each. Null and repeated doc_ids are kept
    apart by their texts.
    """
    spans = (repeated_spans(docs, size, seed).groupBy("id", "mark")
             .agg(F.collect_list(F.struct("start", "stop")).alias("spans")))
    ids = docs.schema["doc_id"].dataType.simpleString()
    return (keyed_texts(docs).join(spans, ["id", "mark"], "left")
            .select(F.expr(f"CAST(nullif(id, {-2**63 + 1} - 1) AS {ids})").alias("doc_id"), "text",
                    F.coalesce("spans", F.array().cast("array<struct<start:int,stop:int>>")).alias("spans"))
            .mapInArrow(_cut, f"doc_id {ids}, n_words long, n_removed long, text string, kept_sha256 string"))
