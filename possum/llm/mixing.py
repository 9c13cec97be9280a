"""Mix the sources of a corpus to target weights, block by block.

Every source is dealt into permuted blocks of about equal size by a hash of
doc_id. A source gives whole passes over its documents and then, block after
block, as many words as its target still lacks. The blocks go to the output
shards by a splitting tree: at each node the blocks of all sources that belong
below it are drawn without replacement for its left and right half, so the
numbers follow the multivariate hypergeometric distribution and add up exactly.
Nodes draw from seeds of their own. A shard finds its share by walking down
from the root, whichever task or attempt does it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from possum.llm.storage import as_given, put_away, stored

WORD = r"[^\x20\x09-\x0D]+"
# Weights of the sources in code-point order, repeating; a null source comes last.
WEIGHTS = (3, 1, 2)
# Words of the mix for each word of the corpus, and how often a document may be used.
SHARE = 1.5
MOST_USES = 2
BLOCK_WORDS = 200_000
BLOCK_DOCUMENTS = 500
SHARD_BLOCKS = 8


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(words: dict[str | None, int], share: float = SHARE, most: int = MOST_USES) -> dict[str | None, float]:
    """The words that a mix takes from each source, given the words it has.

    Sources share ``share`` times all words by weight. None gets more than
    ``most`` times its own words; what it cannot take goes to the others by
    weight again, until none is above its limit.
    """
    names = sorted(words, key=lambda name: (name is None, name or ""))
    weight = {name: WEIGHTS[i % len(WEIGHTS)] for i, name in enumerate(names)}
    left, rest, out = share * sum(words.values()), set(names), {}
    while rest:
        level = left / sum(weight[name] for name in rest)
        full = {name for name in rest if level * weight[name] >= most * words[name]}
        if not full:
            return out | {name: level * weight[name] for name in rest}
        out |= {name: float(most * words[name]) for name in full}
        left -= sum(out[name] for name in full)
        rest -= full
    return out


def shard_blocks(quotas: np.ndarray, shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The first and the number of each source's blocks in one of ``shards`` shards.

    ``quotas`` has the blocks of each source. The root stands for all shards;
    each step draws how many blocks of each source the left half of the shards
    gets, and goes to the half that holds ``shard``.
    """
    starts, counts, low, high = np.zeros_like(quotas), quotas, 0, shards
    while high - low > 1:
        half = (low + high) // 2
        left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(
            counts, int(counts.sum()) * (half - low) // (high - low), method="marginals")
        if shard < half:
            counts, high = left, half
        else:
            starts, counts, low = starts + left, counts - left, half
    return starts, counts


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    return docs.withColumns({"size": word_count(F.col("text")), "_place": F.xxhash64(F.lit(seed), "doc_id", "text")})


def _block_uses(small: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """(number, block, uses): where each block of a source goes.

    A use is a shard and the last place that it takes: all places for a block
    taken whole, those before the target is reached for a source's last block.
    """
    spark = small.sparkSession
    dealt = small.join(sources, small.source.eqNullSafe(sources.source)).withColumn("block", F.pmod("_place", "blocks"))
    before = Window.partitionBy("number").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # Long documents leave some blocks empty. Turns count only the others, so that they have no gaps.
    blocks = stored(dealt.groupBy("number", "block", "passes", "lacking").agg(F.sum("size").alias("size"))
                    .withColumns({"left": F.col("lacking") - F.coalesce(F.sum("size").over(before), F.lit(0)),
                                  "place": F.count("*").over(before), "filled": F.count("*").over(Window.partitionBy("number"))}),
                    "mix-blocks")
    parted = blocks.where("left > 0 AND left < size").select("number", "block", "left")
    in_order = Window.partitionBy("number").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    cuts = (dealt.select("number", "block", "_place", "size").join(parted, ["number", "block"])
            .withColumn("middle", F.sum("size").over(in_order) - F.col("size") / 2)
            .where("middle < left").groupBy("number", "block").agg(F.max("_place").alias("cut")))

    # One row a source: the blocks it gives, pass after pass.
    given = blocks.groupBy("number", "passes", "filled").agg(F.count_if(F.col("left") > 0).alias("more")).collect()
    quotas = np.zeros(max((r.number for r in given), default=-1) + 1, dtype=np.int64)
    for r in given:
        quotas[r.number] = r.passes * r.filled + r.more
    shards = max(1, int(quotas.sum()) // SHARD_BLOCKS)

    def drawn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                starts, counts = shard_blocks(quotas, shards, int(shard), seed)
                number = np.repeat(np.arange(len(counts)), counts)
                turn = np.arange(len(number)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[number]
                yield pd.DataFrame({"number": number, "turn": turn, "shard": shard})

    turns = spark.range(shards).mapInPandas(drawn, "number int, turn long, shard long")
    every = blocks.select("number", "block", "place", (F.col("passes") + (F.col("left") > 0).cast("int")).alias("times"),
                          "passes", "filled", (F.col("left") < F.col("size")).alias("parted"))
    used = (every.withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("times")))).where("pass < times")
            .withColumn("turn", F.col("pass") * F.col("filled") + F.col("place"))
            .join(turns, ["number", "turn"]).join(cuts, ["number", "block"], "left"))
    last = F.when((F.col("pass") < F.col("passes")) | ~F.col("parted"), F.lit(2**63 - 1)).otherwise(
        F.coalesce("cut", F.lit(-2**63 + 1)))
    return used.groupBy("number", "block").agg(F.array_sort(F.collect_list(F.struct("shard", last.alias("last")))).alias("uses"))


_USED = ("doc_id", "text", "source")
_PLAN = ("size", "source_size", "target", "shards")


def plan_mix(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Every document with its part in the mix.

    Adds size (words), source_size (words of its source), target (words that
    the mix takes from the source) and shards, an array with the output shard
    of each use; an unused document has none. A source's words come within one
    document of its target. A null text has size 0, and a null source is a
    source of its own. Reruns over the same rows agree. Equal rows are used
    equally often. One row for each source passes the driver.
    """
    given = [c for name, c in zip(docs.columns, as_given(docs, *_USED)) if name not in _PLAN]
    return _planned(put_away(docs, *_USED), seed).select(*given, *_PLAN)


def _planned(docs: DataFrame, seed: int) -> DataFrame:
    """:func:`plan_mix` for documents whose other columns are put away."""
    spark = docs.sparkSession
    small = stored(_sized(docs, seed).select("source", "size", "_place"), "mix-sizes")
    totals = {r.source: r for r in small.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("n")).collect()}
    targets = source_targets({name: r.words for name, r in totals.items()})
    rows = []
    for number, (name, target) in enumerate(sorted(targets.items(), key=lambda x: (x[0] is None, x[0] or ""))):
        words = totals[name].words
        passes = int(target / words + 1e-9) if words else 0
        rows.append((name, words, target, number, -(-max(words * BLOCK_DOCUMENTS, totals[name].n * BLOCK_WORDS)
                                                    // (BLOCK_WORDS * BLOCK_DOCUMENTS)), passes, max(0.0, target - passes * words)))
    # One row a source, sent to the texts, so that no text is shuffled by its source.
    sources = F.broadcast(spark.createDataFrame(rows, "source string, source_size long, target double, number int, blocks long, "
                                                      "passes int, lacking double"))
    # One row a block: read back from files, Spark knows how small it is and sends it to the texts, not the texts to it.
    uses = stored(_block_uses(small, sources, seed), "mix-uses")
    sized = _sized(docs, seed)
    known = sources.select(F.col("source").alias("_source"), "source_size", "target", "number", "blocks")
    dealt = (sized.join(known, sized.source.eqNullSafe(known._source))
             .withColumn("block", F.pmod("_place", "blocks")).join(uses, ["number", "block"], "left"))
    shards = F.transform(F.filter(F.coalesce("uses", F.expr("CAST(array() AS array<struct<shard:bigint,last:bigint>>)")),
                                  lambda u: F.col("_place") <= u.last), lambda u: u.shard)
    return dealt.select(*[sized[c] for c in docs.columns], "size", "source_size", "target", shards.alias("shards"))


def mix_sources(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The mix itself: the columns of ``docs``, a row per use, shard by shard in random order."""
    mixed = _planned(put_away(docs, *_USED), seed).withColumn("_shard", F.explode("shards"))
    return (mixed.repartition("_shard").sortWithinPartitions("_shard", F.xxhash64(F.lit(seed + 1), "doc_id", "text"))
            .select(*as_given(docs, *_USED)))
