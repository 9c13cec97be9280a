"""Logistic regression on hashed word n-grams, trained by following the regularised leader.

A text's features are its words and word pairs, hashed into a fixed number of
cells; a word equal to the one before it counts as a repeat mark, so that
stuttering shows whatever the word is. A feature's value is its share of the
text's n-grams. Training keeps two sums per cell and derives the weights from
them, so that rarely useful cells stay at exactly 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.llm.words import Words, chained, slices

CELLS = 1 << 18
# Labelled texts that the training looks at; more are thinned out by the hash of their doc_id.
TRAINING_TEXTS = 20_000
SCALE = 8.0

_REPEAT = np.uint64(0x5EED)


def features(words: Words, cells: int = CELLS) -> tuple[np.ndarray, np.ndarray]:
    """Cells of all n-grams of the texts, text after text, and where each text's begin."""
    one = words.hashes()
    if not len(one):
        return np.zeros(0, dtype=np.int64), np.zeros(len(words.first), dtype=np.int64)
    begins = np.zeros(len(one) + 1, dtype=bool)
    begins[words.first] = True
    same = np.zeros(len(one), dtype=bool)
    same[1:] = (one[1:] == one[:-1]) & ~begins[1:-1]
    one = np.where(same, _REPEAT, one)
    two = chained(np.concatenate(([_REPEAT], one[:-1])), one)
    two[begins[:-1]] = one[begins[:-1]]
    out = np.stack((one, two), axis=1).ravel() % np.uint64(cells)
    return out.astype(np.int64), words.first * 2


def _margins(weights: np.ndarray, cells: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sparse dot products: the mean weight of each text's n-grams, scaled; 0 for a text without words."""
    total = np.concatenate(([0.0], np.cumsum(weights[cells], dtype=np.float64)))
    return SCALE * (total[first[1:]] - total[first[:-1]]) / np.maximum(np.diff(first), 1)


def train(texts: list[tuple[np.ndarray, int]], cells: int, passes: int = 3, alpha: float = 0.5,
          beta: float = 1.0, l1: float = 1e-4, l2: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias after some passes over (cells of a text, label), in a fixed random order."""
    z, n = np.zeros(cells + 1), np.zeros(cells + 1)
    order = np.random.default_rng(7)
    prepared = []
    for at, label in texts:
        used, count = np.unique(at, return_counts=True)
        share = SCALE * count / max(len(at), 1)
        prepared.append((np.append(used, cells), np.append(share, 1.0), label))

    def weight(at):
        zs = z[at]
        return -np.sign(zs) * np.maximum(np.abs(zs) - l1, 0) / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(passes):
        for i in order.permutation(len(prepared)):
            at, value, label = prepared[i]
            w = weight(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ value, -30, 30))) - label) * value
            grown = n[at] + gradient * gradient
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    w = weight(np.arange(cells + 1))
    return w[:cells].astype(np.float32), float(w[cells])


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", cells: int = CELLS,
        training_texts: int = TRAINING_TEXTS) -> tuple[np.ndarray, float]:
    """Learn from the texts of ``docs`` whose doc_id has a 0 or 1 in ``labels``.

    About ``training_texts`` labelled texts are used at most, chosen by the
    hash of doc_id; one task trains on their features. Without any labelled
    text all weights are 0.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("y"))
    share = training_texts / max(known.count(), training_texts)
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            at, first = features(Words(part.column("text")), cells)
            packed = [at[a:b].astype(np.uint32).tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("y"), pa.array(packed, pa.binary())],
                                             names=["doc_id", "y", "cells"])

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(i or 0, x, y) for b in batches for i, y, x in zip(*(c.to_pylist() for c in b.columns))]
        texts = [(np.frombuffer(x, dtype=np.uint32), y) for _, x, y in sorted(rows)]
        weights, bias = train(texts, cells)
        yield pa.RecordBatch.from_pydict({"weights": [weights.tobytes()], "bias": [bias]})

    # At most ``training_texts`` small rows are sent to every task.
    labelled = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("doc_id", "text", "y")
                .mapInArrow(hashed, "doc_id long, y int, cells binary"))
    row = labelled.repartition(1).mapInArrow(trained, "weights binary, bias double").collect()
    if not row:
        return np.zeros(cells, dtype=np.float32), 0.0
    return np.frombuffer(row[0].weights, dtype=np.float32), row[0].bias


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """Adds ``score`` to ``docs``: the probability (0 to 1) that a text's label is 1.

    A null, empty or blank text has no n-grams; its score comes from the bias.
    """
    weights, bias = model
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            at, first = features(Words(part.column("text")), len(shared.value))
            score = 1 / (1 + np.exp(-np.clip(_margins(shared.value, at, first) + bias, -30, 30)))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score)], names=[*part.schema.names, "score"])

    kept = docs.drop("score")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(run, f"{fields}, score double")
