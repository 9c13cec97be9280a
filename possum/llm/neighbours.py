"""Approximate nearest neighbours by Euclidean distance with a hash-prefix forest.

Every tree gives each vector a long hash string: first the nearest of a few
centres, then one bit for each of many random directions as seen from that
centre. A tree is the array of all vectors in the order of their strings, in
which those that share a prefix lie together. A search descends to the longest
prefix that a query shares with others and then ascends, in all trees at once,
until the prefixes of one length hold enough candidates. These are compared
with the query exactly. How many are enough depends on the vectors: in a table
with more, some queries are first compared with all vectors, and the number
doubles until the search finds nearly all of their neighbours.

The arrays of all trees lie end to end and are cut into blocks of equal size,
so no crowded region makes a large task. Equal vectors are indexed once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from possum.llm.storage import stored

TREES = 4
CENTRES = 16
BITS = 56
# Bits of a whole string; the centre takes the first.
LENGTH = BITS + (CENTRES - 1).bit_length()
# Vectors from which the centres of the trees are learned; all others are only hashed and indexed.
SAMPLE = 4096
# Candidates at which the ascent stops at first, counted over all trees; also the size of a block.
CANDIDATES = 65536
# Queries that are compared with all vectors, and the part of their neighbours that the search must find.
TRIALS = 200
RECALL = 0.95


def usable(vector: Column) -> Column:
    """Not null, without null or non-finite components, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _centres(sample: np.ndarray, count: int, rng: np.random.Generator) -> np.ndarray:
    """Cluster centres of the sample: far from each other at first, then each moved to the mean of its own."""
    out = sample[rng.integers(len(sample))][None]
    while len(out) < min(count, len(sample)):
        gap = ((sample[:, None] - out[-1:]) ** 2).sum(axis=(1, 2))
        least = gap if len(out) == 1 else np.minimum(least, gap)
        if not least.any():
            break
        # The best of some draws by squared distance.
        drawn = rng.choice(len(sample), 16, p=least / least.sum())
        left = [np.minimum(least, ((sample - sample[i]) ** 2).sum(axis=1)).sum() for i in drawn]
        out = np.vstack((out, sample[drawn[int(np.argmin(left))]]))
    for _ in range(25):
        own = _nearest(sample, out)
        sums = np.zeros_like(out)
        np.add.at(sums, own, sample)
        number = np.bincount(own, minlength=len(out))[:, None]
        out = np.where(number > 0, sums / np.maximum(number, 1), out)
    return _paired(out)


def _paired(centres: np.ndarray) -> np.ndarray:
    """The centres in an order in which close ones share the first bits of their numbers."""
    groups = [[i] for i in range(len(centres))]
    while len(groups) > 1:
        middle = np.stack([centres[g].mean(axis=0) for g in groups])
        gaps = ((middle[:, None] - middle) ** 2).sum(axis=-1)
        np.fill_diagonal(gaps, np.inf)
        left, merged = set(range(len(groups))), []
        for a, b in zip(*np.unravel_index(np.argsort(gaps, axis=None, kind="stable"), gaps.shape)):
            if a in left and b in left and a != b:
                left -= {a, b}
                merged.append(groups[a] + groups[b])
        groups = merged + [groups[i] for i in sorted(left)]
    return centres[groups[0]]


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres * centres).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


class Forest:
    """The hash functions of all trees."""

    def __init__(self, sample: np.ndarray, trees: int = TREES, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.centres = [_centres(sample, CENTRES, rng) for _ in range(trees)]
        self.directions = [rng.standard_normal((sample.shape[1], BITS)) for _ in range(trees)]

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """A hash string per vector and tree, as a number that is not negative."""
        weights = 1 << np.arange(BITS - 1, -1, -1, dtype=np.int64)
        out = []
        for centres, directions in zip(self.centres, self.directions):
            own = _nearest(vectors, centres)
            bits = vectors @ directions >= (centres @ directions)[own]
            out.append((own.astype(np.int64) << BITS) | (bits * weights).sum(axis=1))
        return np.stack(out, axis=1)


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    if isinstance(column, pd.Series):
        return np.stack(column.to_numpy()).astype(np.float64)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _hashed(forest: Forest):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                strings = forest.strings(_matrix(batch.column("vector")))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.FixedSizeListArray.from_arrays(pa.array(strings.ravel()), strings.shape[1])
                     .cast(pa.list_(pa.int64()))], names=[*batch.schema.names, "strings"])
    return run


def _arrays(vectors: DataFrame, forest: Forest) -> DataFrame:
    """The sorted arrays of all trees, end to end: (tree, string, v, vector, asked, rank)."""
    kind = vectors.schema["vector"].dataType.simpleString()
    rows = (vectors.mapInArrow(_hashed(forest), f"v long, vector {kind}, asked boolean, strings array<long>")
            .select("v", "vector", "asked", F.posexplode("strings").alias("tree", "string")))
    placed = stored(rows.repartitionByRange("tree", "string", "v").sortWithinPartitions("tree", "string", "v")
                    .withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1))}),
                    "sorted-arrays")
    # One row for each partition.
    sizes = sorted(tuple(r) for r in placed.groupBy("part").count().collect())
    starts = np.cumsum([0, *(n for _, n in sizes)])[:-1].tolist()
    offsets = vectors.sparkSession.createDataFrame([(p, s) for (p, _), s in zip(sizes, starts)], "part int, start long")
    return placed.join(F.broadcast(offsets), "part").withColumn("rank", F.col("at") + F.col("start")).drop("part", "at", "start")


def _visits(asked: DataFrame, reach: int, size: int) -> DataFrame:
    """A row for each block of ``size`` places that has some within half of ``reach`` of the query's own."""
    rank, half = F.col("rank"), F.lit(reach // 2)
    return asked.withColumn("block", F.explode(F.sequence(
        F.floor(F.greatest(rank - half, F.lit(0)) / size), F.floor((rank + half) / size))))


def _prefix_counts(reach: int):
    levels = np.arange(LENGTH + 1, dtype=np.int64)

    def run(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        """Places of the block that share so many bits with each query, half of ``reach`` away at most."""
        if queries.empty or block.empty:
            return pd.DataFrame({"v": [], "bits": [], "places": []})
        block = block.sort_values("rank")
        first, out = int(block["rank"].iloc[0]), []
        for tree, own in queries.groupby("tree"):
            inside = np.flatnonzero(block["tree"].to_numpy() == tree)
            if not len(inside):
                continue
            strings, start = block["string"].to_numpy()[inside], first + inside[0]
            string, rank = own["string"].to_numpy()[:, None], own["rank"].to_numpy()[:, None]
            low = string >> (LENGTH - levels) << (LENGTH - levels)
            begin = np.maximum(np.searchsorted(strings, low), rank - reach // 2 - start)
            end = np.minimum(np.searchsorted(strings, low + (1 << (LENGTH - levels))), rank + reach // 2 + 1 - start)
            places = np.maximum(end - begin, 0)
            out.append(pd.DataFrame({"v": np.repeat(own["v"].to_numpy(), len(levels)), "bits": np.tile(levels, len(own)),
                                     "places": places.ravel()}))
        found = pd.concat(out) if out else pd.DataFrame({"v": [], "bits": [], "places": []})
        return found[found["places"] > 0]
    return run


def _compared(reach: int, k: int):
    def run(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        """The k nearest of the block to each query, among those that share its prefix."""
        out = []
        if len(queries) and len(block):
            vectors, v = _matrix(block["vector"]), block["v"].to_numpy()
            squares = (vectors * vectors).sum(axis=1)
            tree, string, rank = (block[c].to_numpy() for c in ("tree", "string", "rank"))
            for q in queries.itertuples():
                shift = LENGTH - q.bits
                at = np.flatnonzero((tree == q.tree) & (string >> shift == q.string >> shift) & (np.abs(rank - q.rank) <= reach // 2))
                own = np.asarray(q.vector, dtype=np.float64)
                rough = squares[at] - 2 * vectors[at] @ own
                if len(at) > k:
                    # Rounding may change the order of near ties, so these are compared exactly too.
                    at = at[rough <= np.partition(rough, k - 1)[k - 1] + 1e-9 * (1 + own @ own)]
                score = np.sqrt(((vectors[at] - own) ** 2).sum(axis=1))
                best = np.lexsort((v[at], score))[:k]
                out.append(pd.DataFrame({"asked": q.v, "v": v[at][best], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"asked": [], "v": [], "score": []})
    return run


def _search(arrays: DataFrame, asked: DataFrame, k: int, candidates: int, size: int) -> DataFrame:
    """(asked, v, score): the k nearest of about so many candidates to each query."""
    block = F.floor(F.col("rank") / size).alias("block")
    counted = (_visits(asked.drop("vector"), candidates, size).groupBy("block")
               .cogroup(arrays.select(block, "tree", "string", "rank").groupBy("block"))
               .applyInPandas(_prefix_counts(candidates), "v long, bits int, places long"))
    level = (counted.groupBy("v", "bits").agg(F.sum("places").alias("places"))
             .groupBy("v").agg(F.coalesce(F.max(F.when(F.col("places") >= candidates, F.col("bits"))), F.lit(0)).alias("bits")))
    search = _visits(asked.join(level, "v"), candidates, size)
    found = (search.groupBy("block").cogroup(arrays.select(block, "v", "tree", "string", "rank", "vector").groupBy("block"))
             .applyInPandas(_compared(candidates, k), "asked long, v long, score double"))
    return _best(found.distinct(), k)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("asked").orderBy("score", "v")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place")


def _all_compared(names: list[int], queries: np.ndarray, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The k nearest of each batch to every query."""
        for batch in batches:
            if batch.num_rows:
                vectors, v = _matrix(batch.column("vector")), batch.column("v").to_numpy()
                for name, own in zip(names, queries):
                    score = np.sqrt(((vectors - own) ** 2).sum(axis=1))
                    best = np.argsort(score, kind="stable")[:k]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(best), name)), pa.array(v[best]), pa.array(score[best])],
                                                     names=["asked", "v", "score"])
    return run


def _enough(arrays: DataFrame, asked: DataFrame, k: int, candidates: int) -> int:
    """The candidates with which the search finds ``RECALL`` of the neighbours of some queries."""
    places = arrays.count()
    some = asked.where("tree = 0").orderBy(F.xxhash64("v"), "v").limit(TRIALS).select("v", "vector").collect()
    if not some or arrays.where("tree = 0").count() <= candidates:
        return candidates
    names = [r.v for r in some]
    near = arrays.where("tree = 0").select("v", "vector").mapInArrow(
        _all_compared(names, np.array([r.vector for r in some], dtype=np.float64), k), "asked long, v long, score double")
    exact = stored(_best(near, k).select("asked", "v"), "trial-neighbours")
    trials, wanted, size = asked.where(F.col("v").isin(names)), exact.count(), candidates
    while candidates <= places and _search(arrays, trials, k, candidates, size).join(exact, ["asked", "v"]).count() < RECALL * wanted:
        candidates *= 2
    return candidates


def nearest_vectors(vectors: DataFrame, k: int, forest: Forest, candidates: int = CANDIDATES) -> DataFrame:
    """(asked, v, score): about the k nearest of ``vectors`` (v, vector, asked) to each row with ``asked``, itself included."""
    arrays = stored(_arrays(vectors, forest), "ranked-arrays")
    asked = stored(arrays.where("asked").select("v", "tree", "string", "rank", "vector"), "queries")
    return _search(arrays, asked, k, _enough(arrays, asked, k, candidates), candidates)


def nearest_neighbours(rows: DataFrame, asked: Column, k: int = 10, vector: str = "embedding", key: str = "vec_id",
                       trees: int = TREES, candidates: int = CANDIDATES) -> DataFrame:
    """The k nearest rows to each row for which ``asked`` holds, its own row excluded.

    Returns query_id, rank (from 1), the neighbour's ``key`` and score, the
    distance in double precision; equal distances go by the smaller key, and a
    query has fewer rows when there are not k others. Vectors that are null, all
    zero, of another length than most or with a null or non-finite component
    take no part, nor do rows without a key. Of rows that repeat a key, one
    takes part. Columns other than the key and the vector are only seen by ``asked``.
    """
    given = rows.where(usable(F.col(vector)) & F.col(key).isNotNull())
    known = stored(given.groupBy(F.col(key).cast("long").alias("id"))
                   .agg(F.min(F.struct(F.col(vector).alias("vector"), F.coalesce(asked, F.lit(False)).alias("asked"))).alias("row"))
                   .select("id", "row.*", F.xxhash64("row.vector").alias("v")), "vectors")
    sample = [r.vector for r in known.select("v", "vector").orderBy("v", "id").limit(SAMPLE).collect()]
    lengths = np.bincount([len(x) for x in sample]) if sample else np.array([0, 1])
    length = int(lengths.argmax())
    known = known.where(F.size("vector") == length)
    forest = Forest(np.array([x for x in sample if len(x) == length], dtype=np.float64).reshape(-1, length)
                    if sample else np.zeros((1, length)), trees)

    different = known.groupBy("v").agg(F.first("vector").alias("vector"), F.max("asked").alias("asked"))
    found = nearest_vectors(different, k + 1, forest, candidates)
    # Of equal vectors the k + 1 smallest keys are enough, as one may be the query's own.
    copies = (known.select("v", "id").withColumn("copy", F.row_number().over(Window.partitionBy("v").orderBy("id")))
              .where(F.col("copy") <= k + 1).drop("copy"))
    listed = (found.join(copies, "v").withColumn("place", F.row_number().over(Window.partitionBy("asked").orderBy("score", "id")))
              .where(F.col("place") <= k + 1).select(F.col("asked").alias("v"), F.col("id").alias("other"), "score"))
    order = Window.partitionBy("query_id").orderBy("score", "other")
    return (known.where("asked").select("v", F.col("id").alias("query_id")).join(listed, "v").where("other <> query_id")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("other").alias(key), "score"))
