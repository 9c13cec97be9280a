"""Find texts that are near copies of each other, in the same order of words.

A text is the sequence of its ``SHINGLE_WORDS``-word shingles, each labelled
with how many equal ones came before it. An order MinHash sketch takes the two
labelled shingles with the smallest hashes and keeps them in text order, so it
agrees for texts that are close by edits and not merely in their words. Texts
with a common sketch are compared with the first text of that sketch's bucket,
never all with all. A comparison aligns the two sequences within the band that
the wanted similarity allows.

Many texts can share a sketch only because they quote one passage. Neighbouring
sketches are therefore also used in pairs, which parts such texts into smaller
buckets with a first text of their own.

Texts built on one template may still meet only first texts that are unlike
them. Texts that met the same first text and are not linked yet are therefore
sketched again from their rarest shingles alone. The template's shingles are
frequent and left out there, so the new buckets are small. Each text meets one
text of each bucket, so comparisons still grow with the number of texts. In a
very large group some links close to the wanted similarity are missed.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from possum.llm.storage import as_given, put_away, only_result_stays, stored
from possum.llm.words import Words, chained, mix, slices

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 16
# Unlike texts of one template differ in a ninth of their shingles at least; near copies share most of these.
RARE_SHARES = (1 / 8, 1 / 4, 1 / 2, 1)
# The shingles of all texts are counted by some bits of their hash; the counts only order the shingles.
CELL_BITS = 20
# Smaller counts than LEAST_COUNT in each TEXTS_A_COUNT texts come about by different shingles in one cell.
LEAST_COUNT = 16
TEXTS_A_COUNT = 16384

_HIGH = np.uint64(0xFFFFFFFF00000000)
_LOW = np.uint64(0xFFFFFFFF)
_A = np.uint64(0x9E3779B97F4A7C15)
_TAKEN = np.uint64(0xFFFFFFFFFFFFFFFF)


def labelled_shingles(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the labelled shingles of all texts, text after text, and where each text's begin.

    A text with fewer than ``size`` words is one shingle; one without words has none.
    """
    one = words.hashes()
    grams, length = one, 1
    while length < size and len(grams):
        step = min(length, size - length)
        grams = chained(grams[:max(0, len(grams) - step)], grams[step:])
        length += step
    counts = words.counts
    number = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    first = np.concatenate(([0], np.cumsum(number)))
    text = np.repeat(np.arange(len(counts)), number)
    at = np.arange(first[-1]) - first[:-1][text] + words.first[:-1][text]
    out = np.zeros(len(at), dtype=np.uint64)
    whole = counts[text] >= size
    out[whole] = grams[at[whole]]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        value = np.zeros(1, dtype=np.uint64)
        for word in one[words.first[i]:words.first[i + 1]]:
            value = chained(value, word)
        out[first[i]] = value[0]

    same = pd.factorize(out ^ mix(text.astype(np.uint64)))[0]
    again = np.flatnonzero(np.bincount(same)[same] > 1) if len(same) else same
    order = again[np.argsort(same[again], kind="stable")]
    starts = np.flatnonzero(np.diff(same[order], prepend=-1))
    label = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    out[order] += label.astype(np.uint64) * _A
    return out, first


def sketches(shingles: np.ndarray, first: np.ndarray, count: int) -> np.ndarray:
    """Bucket keys of each text (texts x 2 * count) from its sketches and their neighbouring pairs.

    Every text has a shingle at least.
    """
    at = np.arange(len(shingles), dtype=np.uint64)
    several = np.diff(first) > 1
    keys = []
    for number in range(count):
        value = (mix(shingles ^ mix(np.uint64([number + 1]))) & _HIGH) | at
        one = (np.minimum.reduceat(value, first[:-1]) & _LOW).astype(np.int64)
        value[one] = _TAKEN
        two = np.where(several, (np.minimum.reduceat(value, first[:-1]) & _LOW).astype(np.int64), one)
        pair = chained(shingles[np.minimum(one, two)], shingles[np.maximum(one, two)])
        keys.append(chained(pair, np.uint64([number])))
    pairs = [chained(keys[i], keys[(i + 1) % count]) for i in range(count)]
    return np.stack(keys + pairs, axis=1)


def aligned_similarity(left: np.ndarray, right: np.ndarray, least: float) -> float:
    """Shingles that a banded alignment matches, divided by all different ones; exact from ``least`` on.

    Labelled shingles are unique in a text, so the best alignment is the longest
    rising run of places in ``right``. Places further apart than the band would
    leave too many shingles unmatched to reach ``least``.
    """
    total = len(left) + len(right)
    band = int(total * (1 - least) / (1 + least)) + 1
    order = np.argsort(right)
    place = np.minimum(np.searchsorted(right, left, sorter=order), len(right) - 1)
    place = order[place]
    at = np.flatnonzero((right[place] == left) & (np.abs(place - np.arange(len(left))) <= band))
    place = place[at]
    if (np.diff(place) > 0).all():
        matched = len(place)
    else:
        ends: list[int] = []
        for x in place.tolist():
            k = bisect_left(ends, x)
            ends[k:k + 1] = [x]
        matched = len(ends)
    return matched / (total - matched)


def _text_id() -> Column:
    """A 64-bit name for a text with a word; null for one without."""
    return F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.xxhash64("text"))


def _doc_key() -> Column:
    """doc_id with the smallest number for null."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63))


def _sketched(count: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            shingles, first = labelled_shingles(Words(part.column("text")), size)
            keys = sketches(shingles, first, count).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("node"), part.column("id"), pa.array(np.diff(first)),
                 pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), keys.shape[1]).cast(pa.list_(pa.int64()))],
                names=["node", "id", "n", "keys"])
    return run


def _verified(size: int, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            own, first = labelled_shingles(Words(part.column("text")), size)
            other, begin = labelled_shingles(Words(part.column("pivot_text")), size)
            near = [aligned_similarity(own[first[i]:first[i + 1]], other[begin[i]:begin[i + 1]], least) >= least
                    for i in range(part.num_rows)]
            yield part.select(["pivot", "node"]).filter(pa.array(near, pa.bool_()))
    return run


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _counted(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << CELL_BITS, dtype=np.int64)
        for part in slices(batches, "text"):
            counts += np.bincount(_cells(labelled_shingles(Words(part.column("text")), size)[0]), minlength=len(counts))
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], names=["cell", "number"])
    return run


def _frequencies(texts: DataFrame, size: int) -> np.ndarray:
    """The binary logarithm of the count in each cell over all texts, 0 for a small one."""
    least = LEAST_COUNT * max(1, texts.count() // TEXTS_A_COUNT)
    cells = (texts.select("text").mapInArrow(_counted(size), "cell long, number long")
             .groupBy("cell").agg(F.sum("number").alias("number")).where(F.col("number") >= least).toPandas())
    out = np.zeros(1 << CELL_BITS, dtype=np.uint8)
    out[cells["cell"].to_numpy(dtype=np.int64)] = np.log2(cells["number"].to_numpy(dtype=np.float64))
    return out


def _rare_sketches(size: int, count: int, frequencies: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Bucket keys of each text from the rarest parts of its shingles, kept in text order."""
        for part in slices(batches, "text"):
            shingles, first = labelled_shingles(Words(part.column("text")), size)
            number = np.diff(first)
            text = np.repeat(np.arange(len(number)), number)
            order = np.lexsort((shingles, frequencies[_cells(shingles)], text))
            place = np.empty(len(order), dtype=np.int64)
            place[order] = np.arange(len(order)) - first[:-1][text]
            keys = []
            for share in RARE_SHARES:
                kept = np.flatnonzero(place < np.ceil(share * number)[text])
                begin = np.searchsorted(text[kept], np.arange(len(number) + 1))
                keys.append(chained(sketches(shingles[kept], begin, count)[:, :count], np.uint64([round(1 / share)])))
            keys = np.concatenate(keys, axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("node"), part.column("root"), pa.array(number),
                 pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), keys.shape[1]).cast(pa.list_(pa.int64()))],
                names=["node", "root", "n", "keys"])
    return run


def _unlinked_copies(texts: DataFrame, size: int, least: float, count: int) -> DataFrame:
    """(pivot, node): ``texts`` (node, root, text) and one text of each bucket of rare shingles, where their roots differ.

    Each bucket draws its text by a hash of its own, so a text meets others than it met before.
    """
    rows = stored(texts.mapInArrow(_rare_sketches(size, count, _frequencies(texts, size)),
                                   "node long, root long, n long, keys array<long>"), "rare-sketches")
    places = rows.select("node", "root", "n", F.explode("keys").alias("bucket"))
    pivots = (places.groupBy("bucket").agg(F.min(F.struct(F.xxhash64("node", "bucket").alias("turn"), "node", "root", "n")).alias("first"),
                                             F.min("root").alias("low"), F.max("root").alias("high"))
              .where("low < high").select("bucket", "first"))
    return (places.join(pivots, "bucket").where("root <> first.root")
            .where(F.least("n", "first.n") >= least * F.greatest("n", "first.n"))
            .select(F.col("first.node").alias("pivot"), "node").distinct())


def near_copies(docs: DataFrame, size: int = SHINGLE_WORDS, least: float = SIMILARITY,
                count: int = SKETCHES) -> DataFrame:
    """(pivot, node): pairs of different texts that are linked by similarities of ``least`` or more, by text id.

    Not every pair of near copies is listed; a group of them hangs together through its pairs.
    """
    texts = docs.select(_text_id().alias("node"), _doc_key().alias("id"), "text").where("node IS NOT NULL")
    rows = stored(texts.mapInArrow(_sketched(count, size), "node long, id long, n long, keys array<long>"), "sketches")
    # One row for each text, whatever number of copies it has.
    one = rows.groupBy("node").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("keys").alias("keys"))
    places = one.select("node", "n", F.explode("keys").alias("bucket"))
    pivots = (places.groupBy("bucket").agg(F.min(F.struct("node", "n")).alias("pivot"), F.max("node").alias("last"))
              .where("pivot.node < last").drop("last"))
    met = stored(places.join(pivots, "bucket").where(F.col("node") != F.col("pivot.node"))
                 .select(F.col("pivot.node").alias("pivot"), "node",
                         (F.least("n", "pivot.n") >= least * F.greatest("n", "pivot.n")).alias("possible")).distinct(), "near-pairs")
    wanted = met.where("possible").select(F.col("pivot").alias("node")).union(met.select("node")).distinct()
    # Joined on the first copy's id as well, so that copies of one text spread over all tasks.
    copies = rows.groupBy("node").agg(F.min("id").alias("id")).join(wanted, "node")
    chosen = stored(texts.join(copies, ["node", "id"]).select("node", "text").dropDuplicates(["node"]), "near-texts")

    def verified(pairs: DataFrame) -> DataFrame:
        return (pairs.join(chosen, "node")
                .join(chosen.select(F.col("node").alias("pivot"), F.col("text").alias("pivot_text")), "pivot")
                .select("pivot", "node", "text", "pivot_text")
                .mapInArrow(_verified(size, least), "pivot long, node long"))

    roots = _rooted(verified(met.where("possible").select("pivot", "node")))
    linked = met.join(roots, "node", "left").select("pivot", "node", F.coalesce("root", "node").alias("root"))
    parted = linked.groupBy("pivot").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("pivot")
    unlinked = stored(chosen.join(linked.join(parted, "pivot").select("node", "root").distinct(), "node").select("node", "root", "text"),
                      "unlinked-texts")
    return (roots.where("root <> node").select(F.col("root").alias("pivot"), "node")
            .union(verified(_unlinked_copies(unlinked, size, least, count).join(met, ["pivot", "node"], "left_anti"))))


def _rooted(pairs: DataFrame) -> DataFrame:
    """(node, root): the smallest text id that each paired text is linked to, over any number of links."""
    links = stored(pairs.select("pivot", "node").union(pairs.select("node", "pivot")).toDF("node", "other"), "near-links")
    roots = stored(links.groupBy("node").agg(F.least("node", F.min("other")).alias("root")), "near-roots")
    while True:
        seen = roots.select(F.col("node").alias("other"), F.col("root").alias("seen"))
        lower = links.join(seen, "other").groupBy("node").agg(F.min("seen").alias("seen"))
        stepped = roots.join(lower, "node").select("node", F.col("root").alias("was"), F.least("root", "seen").alias("root"))
        # A root's own root is nearer still.
        jump = roots.select(F.col("node").alias("root"), F.col("root").alias("beyond"))
        moved = stored(stepped.join(jump, "root", "left")
                       .select("node", "was", F.least("root", F.coalesce("beyond", "root")).alias("root")), "near-roots")
        roots = moved.select("node", "root")
        if moved.where("root <> was").isEmpty():
            return roots


@only_result_stays
def _groups(docs: DataFrame, size: int, least: float, count: int) -> DataFrame:
    """(node, group_key, group_node): for each text, the smallest doc key of its group and that document's text."""
    roots = _rooted(near_copies(docs, size, least, count))
    texts = (docs.select(_text_id().alias("node"), _doc_key().alias("id")).where("node IS NOT NULL")
             .groupBy("node").agg(F.min("id").alias("id"))
             .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    heads = texts.groupBy("root").agg(F.min(F.struct("id", "node")).alias("head"))
    return stored(texts.join(heads, "root").select("node", F.col("head.id").alias("group_key"), F.col("head.node").alias("group_node")),
                  "near-groups")


def near_duplicate_groups(docs: DataFrame, size: int = SHINGLE_WORDS, least: float = SIMILARITY,
                          count: int = SKETCHES) -> DataFrame:
    """(doc_id, group_id) for each row of ``docs``: the smallest doc_id among its exact and near copies.

    Links pass on: a text belongs to the group of whatever it is near to. A
    document without copies is its own group, and so is every text without a
    word (null, empty or blank). A null doc_id counts as smaller than any other.
    """
    ids = docs.schema["doc_id"].dataType
    groups = _groups(docs, size, least, count)
    return (docs.select("doc_id", _text_id().alias("node")).join(groups, "node", "left")
            .select("doc_id", F.when(F.col("group_key").isNull(), F.col("doc_id"))
                    .when(F.col("group_key") > -2**63, F.col("group_key").cast(ids)).alias("group_id")))


def keep_one_of_each_group(docs: DataFrame, size: int = SHINGLE_WORDS, least: float = SIMILARITY,
                           count: int = SKETCHES) -> DataFrame:
    """``docs`` with one row for each group of copies, the one with the smallest doc_id.

    Texts without a word all stay. Where rows repeat both doc_id and text, one of them stays.
    """
    heads = _groups(docs, size, least, count).select(F.col("group_key").alias("_id"), F.col("group_node").alias("_node")).distinct()
    keyed, given = put_away(docs, "doc_id", "text").withColumns({"_id": _doc_key(), "_node": _text_id()}), as_given(docs, "doc_id", "text")
    repeated = (keyed.where("_node IS NOT NULL").groupBy("_id", "_node").count().where("count > 1")
                .select("_id", "_node", F.lit(True).alias("_again")))
    kept = keyed.where("_node IS NOT NULL").join(heads.join(repeated, ["_id", "_node"], "left"), ["_id", "_node"])
    return (kept.where("_again IS NULL").select(*given)
            .union(kept.where("_again").dropDuplicates(["_id", "_node"]).select(*given))
            .union(keyed.where("_node IS NULL").select(*given)))
