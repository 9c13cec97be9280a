"""The best documents for each of a set of texts, by the terms that they share.

Documents are read once and cut down to the terms that some item asks for. Each
task then takes its documents in blocks. For an item it sets a bit for every
term that a document holds, and so groups the block's documents by the mask of
matched terms. A mask has a highest possible score. Masks are evaluated from the
highest down, until none that is left can reach the item's best documents so far.

Terms are compared by a 64-bit hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from possum.llm.storage import stored
from possum.llm.words import Words, slices

# Items that are searched in one pass over the documents.
ITEMS = 10_000
# Documents with the best masks that are scored first; each further step takes twice as many.
FIRST_STEP = 256
_BITS = 64
_POSTINGS = "doc_id long, n long, terms array<int>, counts array<int>"

# A term is a run of ASCII letters and digits and of characters outside ASCII.
_GAP = np.ones(256, dtype=bool)
_GAP[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term in a row, and the bounds of each text's; only A-Z are lower-cased."""
    terms = Words(texts, _GAP)
    terms.padded = _LOWER[terms.padded]
    return terms.hashes(), terms.first


def _matched(vocabulary: np.ndarray):
    """Each document's number of terms, and which terms of the vocabulary it holds how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            hashes, first = term_hashes(part.column("text"))
            at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = vocabulary[at] == hashes
            doc = np.repeat(np.arange(part.num_rows), np.diff(first))
            keys = np.sort(doc[known] * len(vocabulary) + at[known])
            begins = np.flatnonzero(np.diff(keys, prepend=-1))
            counts = np.diff(begins, append=len(keys))
            doc, term = np.divmod(keys[begins], len(vocabulary))
            bounds = pa.array(np.searchsorted(doc, np.arange(part.num_rows + 1)), pa.int32())
            batch = pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(first)),
                 pa.ListArray.from_arrays(bounds, pa.array(term, pa.int32())),
                 pa.ListArray.from_arrays(bounds, pa.array(counts, pa.int32()))], ["doc_id", "n", "terms", "counts"])
            yield batch.filter(pa.array(np.diff(first) > 0))
    return run


class Block:
    """Some documents, as the places of each term in them and what each place adds to a score."""

    def __init__(self, batch: pa.RecordBatch, terms: int, documents: int, length: int):
        self.ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        found, counts = batch.column("terms"), batch.column("counts").flatten().to_numpy().astype(np.int64)
        doc = np.repeat(np.arange(len(self.ids)), found.value_lengths().to_numpy())
        # Python's integers, as the product can pass 64 bits.
        norm = np.array([50 + 50 * n * documents // length for n in batch.column("n").to_pylist()], dtype=np.int64)
        term = found.flatten().to_numpy()
        order = np.argsort(term, kind="stable")
        self.docs = doc[order]
        self.parts = (1_000_000_000 * counts // (1000 * counts + 20 * norm[doc]))[order]
        self.bounds = np.searchsorted(term[order], np.arange(terms + 1))

    def places(self, term: int) -> slice:
        return slice(self.bounds[term], self.bounds[term + 1])

    def masks(self, terms: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """The number of each document's mask, and the different masks, in words of 64 terms."""
        words = np.zeros((-(-len(terms) // _BITS), len(self.ids)), dtype=np.uint64)
        for i, term in enumerate(terms):
            words[i // _BITS, self.docs[self.places(term)]] |= np.uint64(1 << i % _BITS)
        number = np.zeros(len(self.ids), dtype=np.int64)
        for word in words:
            same, values = pd.factorize(word)
            number = pd.factorize(number * len(values) + same)[0]
        example = np.zeros(number.max() + 1, dtype=np.int64)
        example[number] = np.arange(len(number))
        return number, words[:, example]

    def highest(self, terms: list[int], weights: np.ndarray, masks: np.ndarray) -> np.ndarray:
        """The highest score that a document of this block with each mask can have."""
        most = np.array([self.parts[self.places(t)].max(initial=0) for t in terms]) * weights
        out = np.zeros(masks.shape[1])
        for k, word in enumerate(masks):
            bits = np.unpackbits(word.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            share = most[k * _BITS:(k + 1) * _BITS]
            out += bits[:, :len(share)] @ share.astype(np.float64)
        return out

    def scores(self, terms: list[int], weights: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """The scores of the wanted documents; the others have 0."""
        out = np.zeros(len(self.ids), dtype=np.int64)
        for term, weight in zip(terms, weights):
            at = self.places(term)
            chosen = wanted[self.docs[at]]
            out[self.docs[at][chosen]] += weight * self.parts[at][chosen]
        return out


def _merged(best: tuple, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple:
    ids, scores = np.concatenate((best[0], ids)), np.concatenate((best[1], scores))
    top = np.lexsort((ids, -scores))[:k]
    return ids[top], scores[top]


def search_block(block: Block, terms: list[int], weights: np.ndarray, best: tuple, k: int) -> tuple:
    """``best`` (ids, scores), highest first, with the documents of the block that belong among its ``k``."""
    number, masks = block.masks(terms)
    highest = block.highest(terms, weights, masks)
    order = np.argsort(-highest, kind="stable")
    reached = np.cumsum(np.bincount(number, minlength=len(highest))[order])
    done, step = 0, FIRST_STEP
    while done < len(order):
        least = best[1][-1] if len(best[1]) == k else 1
        # A mask that can only equal the least score still counts, as a smaller id goes first.
        end = min(int(np.searchsorted(reached, (reached[done - 1] if done else 0) + step)) + 1,
                  int(np.searchsorted(-highest[order], -least, side="right")))
        if end <= done:
            break
        taken = np.zeros(len(order), dtype=bool)
        taken[order[done:end]] = True
        wanted = taken[number]
        scores = block.scores(terms, weights, wanted)
        found = np.flatnonzero(scores >= least)
        best = _merged(best, block.ids[found], scores[found], k)
        done, step = end, step * 2
    return best


def _searched(items: list[tuple], terms: int, documents: int, length: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))] * len(items)
        for batch in batches:
            if batch.num_rows:
                block = Block(batch, terms, documents, length)
                best = [search_block(block, own, weights, found, k) for (_, own, weights), found in zip(items, best)]
        for (item, *_), (ids, scores) in zip(items, best):
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)],
                                             ["item_id", "doc_id", "score"])
    return run


def _search(docs: DataFrame, items: list[tuple[int, list[str]]], k: int) -> DataFrame | None:
    """The best documents for a block of items, each given with its texts."""
    own = [np.unique(term_hashes(pa.array(texts, pa.string()))[0]) for _, texts in items]
    vocabulary = np.unique(np.concatenate(own))
    if not len(vocabulary):
        return None
    postings = stored(docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
                      .mapInArrow(_matched(vocabulary), _POSTINGS), "postings")
    documents, length = postings.agg(F.count("*"), F.sum("n")).first()
    holders = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holders.get(t, 0) + 1)))
                       for t in range(len(vocabulary))], dtype=np.int64)
    asked = [(item, np.searchsorted(vocabulary, terms)) for (item, _), terms in zip(items, own)]
    return postings.mapInArrow(
        _searched([(item, terms.tolist(), weight[terms]) for item, terms in asked if len(terms)],
                  len(vocabulary), documents, length, k), "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents of ``docs`` with the highest scores for each item of ``items``.

    ``docs`` has doc_id and text, ``items`` item_id and text. A document's score sums
    over the item's different terms how rare the term is among all documents, times
    how much of the document it makes up. Only scores above 0 count, equal ones by
    ascending doc_id.

    Returns item_id, rank (from 1), doc_id and score. Rows of ``items`` with one
    item_id are one item. Null texts have no terms; documents without a doc_id
    and items without a term find nothing. Equal rows of ``docs`` are
    documents of their own.
    """
    spark = docs.sparkSession
    every = items.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.collect_list("text").alias("texts")).toLocalIterator()
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    while block := [tuple(row) for row in islice(every, ITEMS)]:
        best = _search(docs, block, k)
        found = found if best is None else found.unionByName(best)
    # Each task has given its own best. They are cut down in parts first, so no item's are all sorted in one task.
    for share in (["item_id", F.pmod("doc_id", F.lit(64))], ["item_id"]):
        order = Window.partitionBy(*share).orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("item_id", "rank", "doc_id", "score")
