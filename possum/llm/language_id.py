"""Name the language of a text with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. Three letters in a row
bind into one vector: the product of the first's vector turned twice, the
second's turned once and the third's. The sum of a text's n-gram vectors is its
profile, the sum over all texts of a language is that language's prototype, and
a text belongs to the prototype with the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.llm.words import slices

DIMENSIONS = 512
UNDETERMINED = "und"
_SPACE = 0x20


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


@cache
def _letter(code: int, dimensions: int) -> np.ndarray:
    return np.random.default_rng(code).integers(0, 2, dimensions, dtype=np.int8) * 2 - 1


def _ngram_vectors(codes: np.ndarray, dimensions: int) -> np.ndarray:
    out = np.ones((len(codes), dimensions), dtype=np.int8)
    for turn in range(3):
        letters, at = np.unique((codes >> (21 * turn)) & 0x1FFFFF, return_inverse=True)
        vectors = np.stack([np.roll(_letter(int(x), dimensions), turn) for x in letters])
        out *= vectors[at]
    return out.astype(np.float32)


def _counts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Count of each 3-letter sequence per text (texts x sequences), and the sequences.

    Letters are lower-cased; whatever lies between words counts as one space,
    also before the first and after the last word.
    """
    raw = [f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass") for text in texts]
    codes = np.frombuffer(b"".join(raw), dtype=np.uint32)
    text = np.repeat(np.arange(len(raw)), [len(x) // 4 for x in raw])
    letter = _is_letter()[codes]
    first = np.diff(text, prepend=-1) != 0
    keep = letter | first
    keep[1:] |= letter[:-1]
    symbols = np.where(letter, codes, _SPACE)[keep].astype(np.int64)
    text = text[keep]
    if len(symbols) < 3:
        return np.zeros((len(texts), 0), dtype=np.float32), np.zeros(0, dtype=np.int64)
    inside = text[2:] == text[:-2]
    ngrams = ((symbols[:-2] << 42) | (symbols[1:-1] << 21) | symbols[2:])[inside]
    at, known = pd.factorize(ngrams)
    cells = np.bincount(text[2:][inside] * len(known) + at, minlength=len(texts) * len(known))
    return cells.reshape(len(texts), len(known)).astype(np.float32), known


def _bundled(dimensions: int):
    """Each language's sum of n-gram vectors over one task's texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for part in slices(batches, "text"):
            counts, ngrams = _counts(part.column("text").to_pylist())
            at, names = pd.factorize(np.array(part.column("lang").to_pylist(), dtype=object))
            by_language = np.zeros((len(names), len(ngrams)), dtype=np.float32)
            np.add.at(by_language, at, counts)
            for name, vector in zip(names, by_language @ _ngram_vectors(ngrams, dimensions)):
                sums[name] = sums.get(name, 0) + vector.astype(np.float64)
        yield pa.RecordBatch.from_pydict(
            {"lang": pa.array(list(sums), pa.string()), "vector": pa.array(list(sums.values()), pa.list_(pa.float64()))})
    return run


def prototypes(docs: DataFrame, dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """The prototype vector of each non-null ``lang``, learned from all rows of ``docs`` with a text.

    One vector for each language comes to the driver.
    """
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
    summed = (labelled.mapInArrow(_bundled(dimensions), "lang string, vector array<double>")
              .select("lang", F.posexplode("vector").alias("at", "part"))
              .groupBy("lang", "at").agg(F.sum("part").alias("part"))
              .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("at", "part"))).alias("vector")))
    return {row.lang: np.array([x.part for x in row.vector]) for row in summed.collect()}


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """Adds lang_pred and score to ``docs``; nothing but ``text`` is looked at.

    ``score`` is the cosine with the winning prototype, 0 at least. Equal
    cosines go to the first name in order. A text that is null or has no
    letter is ``und`` with score 0, as is every text when ``profiles`` is empty.
    """
    names = np.array(sorted(profiles) or [UNDETERMINED])
    wanted = np.stack([profiles[x] for x in names]) if profiles else np.zeros((1, DIMENSIONS))
    dimensions = wanted.shape[1]
    wanted = (wanted / np.maximum(np.linalg.norm(wanted, axis=1, keepdims=True), 1e-12)).astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            counts, ngrams = _counts(part.column("text").to_pylist())
            profile = counts @ _ngram_vectors(ngrams, dimensions) if len(ngrams) else np.zeros((len(counts), dimensions))
            cosine = profile @ wanted.T / np.maximum(np.linalg.norm(profile, axis=1), 1e-12)[:, None]
            best = cosine.argmax(axis=1)
            some = counts.any(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(np.where(some, names[best], UNDETERMINED)),
                 pa.array(np.where(some, np.clip(cosine[np.arange(len(best)), best], 0, 1), 0).astype(np.float64))],
                names=[*part.schema.names, "lang_pred", "score"])

    kept = docs.drop("lang_pred", "score")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(run, f"{fields}, lang_pred string, score double")
