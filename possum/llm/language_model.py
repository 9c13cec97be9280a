"""Score whole documents with a gated recurrent language model learned from the corpus.

The model predicts word after word, with the state carried through the whole
document. Its output is factored. The ``FREQUENT`` most frequent words have
classes in which the network tells them apart. All others belong to a class by
their last letters, and within that class a word has the probability that its
count gives it, so every word has one, seen or not.

Training covers all documents given: a few of them make a start, then every
task goes on from there with its own texts, and the weights of all tasks are
averaged. Word counts also cover all documents. Those of the ``DICTIONARY`` most
frequent words are known to every task. The others meet the words of the
documents in one shuffle by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from possum.llm import gated_network as network
from possum.llm.storage import stored
from possum.llm.words import Words, slices, whole_groups

CLASSES = 16
FREQUENT = CLASSES * network.MEMBERS - 1
ENDINGS = 24
# Words whose counts all tasks hold, a few megabytes whatever the corpus.
DICTIONARY = 1 << 17
# Text that runs side by side through the network, and rows counted together, in bytes.
SLICE_BYTES = 8 << 20
COUNTED_BYTES = 16 << 20
# About so many documents make the start that all tasks share, in so many passes.
STARTING_TEXTS = 1000
STARTING_PASSES = 3
STARTING_LANES = 32

_END = FREQUENT


@dataclass(frozen=True)
class Counts:
    """What scoring needs to know about all training words; its size does not depend on the corpus."""

    words: pd.Index           # hashes of the dictionary's words by falling frequency; the first have symbols
    count: np.ndarray         # how often each occurs
    ends: int                 # training documents
    tokens: int               # N
    different: int            # V
    by_ending: np.ndarray     # tokens and different words of each ending


def lower_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """The words of the texts with A-Z in lower case, and their hashes."""
    words = Words(texts)
    upper = (words.data >= 0x41) & (words.data <= 0x5A)
    words.data[upper] += 0x20
    return words, words.hashes()


def _endings(words: Words) -> np.ndarray:
    last, before = words.ends - 1, np.maximum(words.ends - 2, words.starts)
    return (words.data[last].astype(np.int64) * 31 + words.data[before]) % ENDINGS


def _closed(words: Words, values: np.ndarray, end: int) -> np.ndarray:
    """The words' values with ``end`` behind those of each text."""
    return np.insert(values, words.first[1:], end)


def _symbols(words: Words, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all texts, each closed by the end, and where each text's begin; ``places`` are those in the dictionary."""
    known = (places >= 0) & (places < FREQUENT)
    return (_closed(words, np.where(known, places, FREQUENT + 1 + _endings(words)), _END),
            words.first + np.arange(len(words.first)))


def _often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the words that make up enough of a slice to be in the dictionary at all."""
    for part in slices(batches, "text", SLICE_BYTES):
        count = pd.Series(lower_words(part.column("text"))[1]).value_counts(sort=False)
        count = count[count * 8 * DICTIONARY >= count.sum()]
        yield pa.RecordBatch.from_arrays([pa.array(count.index.to_numpy().view(np.int64)), pa.array(count.to_numpy())], names=["word", "n"])


def _asked(dictionary: pd.Index):
    """(word, ending, n, trained, id, mark): each different rare word of each text, and one sum for each word of the dictionary."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, ends_with = np.zeros(len(dictionary), dtype=np.int64), np.zeros(len(dictionary), dtype=np.int32)
        for part in slices(batches, "text", SLICE_BYTES):
            words, hashes = lower_words(part.column("text"))
            text, ending, place = np.repeat(np.arange(part.num_rows), words.counts), _endings(words), dictionary.get_indexer(hashes)
            train = part.column("train").to_numpy(zero_copy_only=False).astype(bool)
            known = place >= 0
            held += np.bincount(place[known & train[text]], minlength=len(dictionary))
            ends_with[place[known]] = ending[known]
            own = np.flatnonzero(~known)
            pair = pd.factorize(hashes[own] ^ (text[own].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))[0]
            size = np.bincount(pair)
            head = np.zeros(len(size), dtype=np.int64)
            head[pair[::-1]] = own[::-1]
            take = pa.array(text[head])
            yield _questions(hashes[head], ending[head], size, size * train[text[head]],
                             part.column("id").take(take), part.column("mark").take(take))
        some = np.flatnonzero(held)
        yield _questions(dictionary.to_numpy()[some], ends_with[some], held[some], held[some], pa.nulls(len(some), pa.int64()), pa.nulls(len(some), pa.int32()))
    return run


def _questions(word: np.ndarray, ending: np.ndarray, n: np.ndarray, trained: np.ndarray, ids: pa.Array, mark: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(ending.astype(np.int32)), pa.array(n.astype(np.int64)),
                                       pa.array(trained.astype(np.int64)), ids, mark], names=["word", "ending", "n", "trained", "id", "mark"])


def _answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over the rare words of each text, and rows without an id: the count of a word of the dictionary, or sums of an ending."""
    for table in whole_groups(batches, "word", COUNTED_BYTES):
        word, n, trained, ending = (table[c].to_numpy() for c in ("word", "n", "trained", "ending"))
        heads = np.flatnonzero(np.diff(word, prepend=word[0] - 1 if word[0] > -2**63 else 0))
        total = np.add.reduceat(trained, heads)
        count = np.repeat(total, np.diff(heads, append=len(word)))
        rare = table["id"].is_valid().to_numpy()
        docs = pd.DataFrame({"id": table["id"].fill_null(0).to_numpy(), "mark": table["mark"].fill_null(0).to_numpy(),
                             "log_count": n * np.log10(count + 1), "known": n * (count > 0)})[rare]
        docs = docs.groupby(["id", "mark"], as_index=False).sum()
        yield _rows(len(docs), id=docs["id"].to_numpy(), mark=docs["mark"].to_numpy(),
                    log_count=docs["log_count"].to_numpy(), known=docs["known"].to_numpy())
        often = ~rare[heads]
        yield _rows(int(often.sum()), word=word[heads][often], ending=ending[heads][often], tokens=total[often])
        some = ~often & (total > 0)
        tokens = np.bincount(ending[heads][some], weights=total[some], minlength=ENDINGS).astype(np.int64)
        yield _rows(ENDINGS, ending=np.arange(ENDINGS), tokens=tokens, different=np.bincount(ending[heads][some], minlength=ENDINGS))


_ANSWERS = "id long, mark int, log_count double, known long, word long, ending int, tokens long, different long"
_TYPES = {"id": pa.int64(), "mark": pa.int32(), "log_count": pa.float64(), "known": pa.int64(), "word": pa.int64(),
          "ending": pa.int32(), "tokens": pa.int64(), "different": pa.int64()}


def _rows(count: int, **columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[c]).cast(t) if c in columns else pa.nulls(count, t)
                                       for c, t in _TYPES.items()], names=list(_TYPES))


def count_words(texts: DataFrame) -> tuple[Counts, DataFrame]:
    """Counts of the words of all training texts, and (id, mark, log_count, known) of each text's rare words."""
    often = (texts.where("train").mapInArrow(_often, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "word").limit(DICTIONARY).toPandas()["word"].to_numpy(dtype=np.int64))
    words = pd.Index(often.view(np.uint64))
    answers = stored(texts.mapInArrow(_asked(words), "word long, ending int, n long, trained long, id long, mark int")
                     .repartition("word").sortWithinPartitions("word").mapInArrow(_answered, _ANSWERS), "word-counts")
    exact = answers.where("word IS NOT NULL").groupBy("word", "ending").agg(F.sum("tokens").alias("n")).toPandas()
    place = words.get_indexer(exact["word"].to_numpy(dtype=np.int64).view(np.uint64))
    count = np.zeros(len(words), dtype=np.int64)
    count[place] = exact["n"]
    # The network takes a word without a symbol of its own for one of its ending.
    shared = exact[place >= FREQUENT]
    by_ending = np.stack([np.bincount(shared["ending"].astype(np.int64), weights=w, minlength=ENDINGS) for w in (shared["n"], None)]).astype(np.int64)
    for r in answers.where("word IS NULL AND ending IS NOT NULL").groupBy("ending").agg(F.sum("tokens"), F.sum("different")).collect():
        by_ending[:, r[0]] += r[1], r[2]
    ends = texts.where("train").count()
    own = count[:FREQUENT]
    counts = Counts(words, count, ends, int(own.sum()) + ends + int(by_ending[0].sum()),
                    len(own) + (ends > 0) + int(by_ending[1].sum()), by_ending)
    return counts, answers.where("id IS NOT NULL").groupBy("id", "mark").agg(F.sum("log_count").alias("log_count"), F.sum("known").alias("known"))


def _trained(start: network.Weights, counts: Counts, seen: float, passes: int, lanes: int):
    frequent = counts.words[:FREQUENT]

    def symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for part in slices(batches, "text", SLICE_BYTES):
            words, hashes = lower_words(part.column("text"))
            yield _symbols(words, frequent.get_indexer(hashes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer, some = network.Trainer(start, seen), False
        # Only the start, which has a fixed size, is kept for further passes.
        for text in symbols(batches) if passes == 1 else list(symbols(batches)) * passes:
            trainer.learn(*text, lanes)
            some = True
        if some:
            values = np.concatenate([trainer.weights[name].ravel() for name in start]).astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values)], names=["at", "value"])
    return run


def train_network(texts: DataFrame, counts: Counts) -> network.Weights:
    """The network's weights after one pass over all training texts."""
    weights = network.new_weights(CLASSES, ENDINGS)
    texts = texts.where("train")
    share = min(1.0, STARTING_TEXTS / max(counts.ends, 1))
    few = texts.where(F.pmod(F.xxhash64("id", "mark"), F.lit(1 << 20)) < int(share * (1 << 20))).repartition(1).sortWithinPartitions("id", "mark")
    for part, how in ((few, (0.02, STARTING_PASSES, STARTING_LANES)), (texts, (20.0, 1, network.LANES))):
        averaged = part.mapInArrow(_trained(weights, counts, *how), "at int, value double").groupBy("at").agg(F.avg("value").alias("value"))
        found = averaged.orderBy("at").toPandas()["value"].to_numpy(dtype=np.float32)
        if len(found):
            cuts = np.cumsum([w.size for w in weights.values()])[:-1]
            weights = {name: x.reshape(w.shape) for (name, w), x in zip(weights.items(), np.split(found, cuts))}
    return weights


def _scored(weights: network.Weights, counts: Counts):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # An ending's words share its probability by count plus 1; one part is for all unseen words.
        shared = np.log10(counts.by_ending.sum(axis=0) + 1)
        for part in slices(batches, "text", SLICE_BYTES):
            words, hashes = lower_words(part.column("text"))
            places = counts.words.get_indexer(hashes)
            symbols, first = _symbols(words, places)
            value = network.score(weights, symbols, first) / np.log(10)
            count = _closed(words, np.append(counts.count, 0)[places], counts.ends)
            log_count, rare = np.log10(count + 1), symbols > _END
            value[rare] += log_count[rare] - shared[symbols[rare] - _END - 1]
            sums = (np.add.reduceat(x, first[:-1]) for x in (value, log_count, (count > 0).astype(np.int64)))
            yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(np.diff(first)), *map(pa.array, sums)],
                                             names=["id", "mark", "train", "n_tokens", "own", "often", "often_known"])
    return run


def score_documents(docs: DataFrame, train: Column) -> DataFrame:
    """The log10 probability of each document under a model of those for which ``train`` holds.

    A-Z count as lower case. A document's tokens are its words and one end; a
    null or empty text has the end alone. Returns doc_id, trained, n_tokens,
    n_known (tokens that the training documents have), train_tokens,
    base_score (from word counts alone, each plus 1) and score (the model's),
    one row per row of ``docs``. Other columns are only seen by ``train``.
    """
    ids = docs.schema["doc_id"].dataType
    flagged = docs.withColumn("_train", F.coalesce(train, F.lit(False)))
    texts = flagged.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("id"), F.hash("text").alias("mark"),
        F.col("_train").alias("train"), F.coalesce("text", F.lit("")).alias("text"))
    counts, rare = count_words(texts)
    weights = train_network(texts, counts)
    scored = texts.mapInArrow(_scored(weights, counts), "id long, mark int, train boolean, n_tokens long, own double, often double, often_known long")
    # Rows that repeat both doc_id and text have sent their rare words together.
    copies = F.count("*").over(Window.partitionBy("id", "mark"))
    known, log_count = (F.coalesce(F.col(c) / F.col("copies"), F.lit(0)) for c in ("known", "log_count"))
    return (scored.withColumn("copies", copies).join(rare, ["id", "mark"], "left")
            .select(F.when(F.col("id") > -2**63, F.col("id").cast(ids)).alias("doc_id"), F.col("train").alias("trained"), "n_tokens",
                    (F.col("often_known") + known.cast("long")).alias("n_known"), F.lit(counts.tokens).cast("long").alias("train_tokens"),
                    (F.col("often") + log_count - F.col("n_tokens") * log10(counts.tokens + counts.different + 1)).alias("base_score"),
                    (F.col("own") + log_count).alias("score")))
