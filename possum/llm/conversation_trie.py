"""The tree of shared beginnings of many conversations, with totals for each subtree.

A node stands for the first turns of the conversations that begin alike. It is known
by a 128-bit number, the exclusive-or of a hash of each turn with its place, which can
be taken in parts: so a conversation of any length is spread over many tasks.

Subtree totals come from centroid decomposition. In each tree the node is
chosen that has at least half of the weight at or below it, and as little as
possible. The totals of what hangs there are added along the path from it to the
top. Then the node goes, and what it held together is treated in the same way.
Trees too large for one task are split so by Spark, all at once in each
round; the others are finished in tasks that hold many whole trees.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from possum.llm.storage import stored
from possum.llm.words import whole_groups

# Nodes of one tree that a task takes whole.
TASK_NODES = 50_000
_TASK_BYTES = 1 << 22
_NODE = "struct<x:long,y:long>"


def _hashed(*columns) -> F.Column:
    return F.struct(F.xxhash64(*columns).alias("x"), F.xxhash64(F.lit(1), *columns).alias("y"))


def _xor(a: F.Column, b: F.Column) -> F.Column:
    return F.struct(*[a[k].bitwiseXOR(b[k]).alias(k) for k in "xy"])


def prefixes(turns: DataFrame) -> DataFrame:
    """A row per turn: conv_id, depth (from 1), node, parent, size (bytes of its text), length and tree.

    ``length`` counts the conversation's turns; ``tree`` is the same for all
    conversations with one first turn. Conversations are cut into parts by
    ranges of turns. What the earlier parts held is added to each part.
    """
    text = F.coalesce("text", F.lit(""))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.octet_length(text).cast("long").alias("size"),
                        _hashed(F.coalesce("role", F.lit("")), text).alias("content"))
    rows = stored(rows.repartitionByRange("conv_id", "turn", "content").withColumn("part", F.spark_partition_id()), "turns")
    inside, whole = Window.partitionBy("conv_id", "part"), Window.partitionBy("conv_id")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)

    parts = (rows.groupBy("conv_id", "part").agg(F.count("*").alias("n"), F.min(F.struct("turn", "content")).alias("first"))
             .select("conv_id", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                     F.sum("n").over(whole).alias("length"), F.min("first").over(whole)["content"]["x"].alias("tree")))
    placed = (rows.withColumn("depth", F.row_number().over(inside.orderBy("turn", "content")))
              .join(parts, ["conv_id", "part"]).withColumn("depth", F.col("depth") + F.col("before"))
              .withColumn("own", _hashed("depth", "content")))
    placed = stored(placed.select("conv_id", "part", "depth", "own", "size", "length", "tree"), "places")

    def all_of(window) -> F.Column:
        return F.struct(*[F.coalesce(F.bit_xor(f"own.{k}").over(window), F.lit(0)).alias(k) for k in "xy"])

    parts = (placed.groupBy("conv_id", "part").agg(F.struct(*[F.bit_xor(f"own.{k}").alias(k) for k in "xy"]).alias("own"))
             .select("conv_id", "part", all_of(earlier).alias("before")))
    so_far = all_of(inside.orderBy("depth").rowsBetween(Window.unboundedPreceding, 0))
    node = _xor(F.col("so_far"), F.col("before"))
    return (placed.withColumn("so_far", so_far).join(parts, ["conv_id", "part"])
            .select("conv_id", "depth", node.alias("node"), _xor(node, F.col("own")).alias("parent"), "size", "length", "tree"))


def subtree_sums(parent: np.ndarray, weight: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Each node's sum of ``values`` (a row per node) over its subtree, in a forest.

    ``parent`` is a node's parent or -1, and ``weight`` a number that sums over
    its subtree something positive for each node.
    """
    parent, weight, out = parent.copy(), weight.copy(), np.zeros_like(values)
    left = np.arange(len(parent))
    while len(left):
        top = _tops(parent)
        heavy = left[2 * weight[left] >= weight[top[left]]]
        heavy = heavy[np.argsort(-weight[heavy], kind="stable")]
        lightest = np.full(len(parent), -1)
        lightest[top[heavy]] = heavy
        centre = lightest[lightest >= 0]
        # What hangs below a centre becomes trees of its own, whose totals belong to the centre.
        is_centre = np.zeros(len(parent), dtype=bool)
        is_centre[centre] = True
        hanging = left[(parent[left] >= 0) & is_centre[parent[left]]]
        holder = parent[hanging]
        parent[hanging] = -1
        total = np.zeros_like(values)
        np.add.at(total, _tops(parent)[left], values[left])
        held = values.copy()
        np.add.at(held, holder, total[hanging])
        out[centre] += held[centre]
        at, weigh, add = parent[centre], weight[centre], held[centre]
        while len(at):
            inner = at >= 0
            at, weigh, add = at[inner], weigh[inner], add[inner]
            out[at] += add
            weight[at] -= weigh
            at = parent[at]
        parent[centre] = -1
        left = left[~is_centre[left]]
    return out


def _tops(parent: np.ndarray) -> np.ndarray:
    """The top of each node's tree."""
    up = np.where(parent < 0, np.arange(len(parent)), parent)
    while True:
        higher = up[up]
        if np.array_equal(higher, up):
            return up
        up = higher


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "tree", _TASK_BYTES):
        x, y, above, weight, leaves, saved = (table.column(c).to_numpy() for c in ("x", "y", "above", "weight", "leaves", "saved"))
        order = np.argsort(x)
        at = order[np.minimum(np.searchsorted(x[order], above), len(x) - 1)]
        sums = subtree_sums(np.where(x[at] == above, at, -1), weight, np.stack((leaves, saved), axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (x, y, sums[:, 0], sums[:, 1])], ["x", "y", "leaves", "saved"])


def _split(nodes: DataFrame, paths: DataFrame, large: DataFrame) -> DataFrame:
    """``nodes`` with the centre of each tree in ``large`` finished and what it held together parted."""
    held = nodes.where("NOT done").join(large, "tree")
    centre = held.where("2 * weight >= total").groupBy("tree").agg(
        F.min(F.struct("weight", "node", "depth", "conv_id")).alias("centre"))
    # A node lies below the centre if its conversation's next turn after the centre's depth hangs there.
    branch = paths.select("conv_id", F.col("depth").alias("next"), F.col("node.x").alias("branch"), F.col("parent").alias("holder"))
    marked = (held.join(centre, "tree").withColumn("next", F.col("centre.depth") + 1).join(branch, ["conv_id", "next"], "left")
              .select("tree", "node", "leaves", "saved", (F.col("node") == F.col("centre.node")).alias("is_centre"), "centre",
                      F.when((F.col("depth") >= F.col("next")) & (F.col("holder") == F.col("centre.node")), F.col("branch")).alias("branch")))
    marked = stored(marked, "marked")
    totals = (marked.where("is_centre OR branch IS NOT NULL").groupBy("tree", "centre")
              .agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")))
    path = (totals.join(paths.select(F.col("conv_id").alias("along"), "depth", "node"), F.col("along") == F.col("centre.conv_id"))
            .where("depth <= centre.depth")
            .select("tree", "node", "more_leaves", "more_saved",
                    F.when(F.col("depth") < F.col("centre.depth"), F.col("centre.weight")).otherwise(0).alias("less")))
    zero = F.lit(0)
    return (nodes.join(marked.select("tree", "node", "is_centre", "branch"), ["tree", "node"], "left")
            .join(path, ["tree", "node"], "left")
            .select(F.coalesce("branch", "tree").alias("tree"), "node", "parent", "conv_id", "depth",
                    (F.col("weight") - F.coalesce("less", zero)).alias("weight"), "leaves", "saved",
                    *[(F.col(f"all_{c}") + F.when(F.col("done"), zero).otherwise(F.coalesce(f"more_{c}", zero))).alias(f"all_{c}")
                      for c in ("leaves", "saved")],
                    (F.col("done") | F.coalesce("is_centre", F.lit(False))).alias("done")))


def rolled_up(nodes: DataFrame, paths: DataFrame, task_nodes: int = TASK_NODES) -> DataFrame:
    """(node, n_leaves, saved_tokens): the sums of ``leaves`` and ``saved`` over each node's subtree."""
    while True:
        large = (nodes.where("NOT done").groupBy("tree").agg(F.count("*").alias("n"), F.max("weight").alias("total"))
                 .where(F.col("n") > task_nodes).drop("n"))
        if large.isEmpty():
            break
        nodes = stored(_split(nodes, paths, large), "split")
    rest = (nodes.where("NOT done").select("tree", "node.x", "node.y", F.col("parent.x").alias("above"), "weight", "leaves", "saved")
            .repartition("tree").sortWithinPartitions("tree").mapInArrow(_summed, "x long, y long, leaves long, saved long")
            .select(F.struct("x", "y").alias("node"), "leaves", "saved"))
    zero = F.lit(0)
    return nodes.select("node", "all_leaves", "all_saved").join(rest, "node", "left").select(
        "node", (F.col("all_leaves") + F.coalesce("leaves", zero)).alias("n_leaves"),
        (F.col("all_saved") + F.coalesce("saved", zero)).alias("saved_tokens"))


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (x, y, conv_id) rows as one text for each run of equal (x, y)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        x, y, ids = (batch.column(c).to_numpy() for c in ("x", "y", "conv_id"))
        first = np.flatnonzero(np.concatenate(([True], (x[1:] != x[:-1]) | (y[1:] != y[:-1]))))
        texts = [",".join(map(str, part.tolist())) for part in np.split(ids, first[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(x[first]), pa.array(y[first]), pa.array(ids[first]), pa.array(texts)],
                                         ["x", "y", "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's texts in a row, with commas between; no text is held longer than its batch."""
    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("x", "y", "ids")))

    now, digest, done = None, None, []
    for x, y, ids in rows():
        if (x, y) == now:
            digest.update(b",")
        else:
            if now:
                done.append((*now, digest.hexdigest()))
            now, digest = (x, y), hashlib.sha256()
        digest.update(ids.encode())
        if len(done) == 10_000:
            yield _digest_batch(done)
            done = []
    if now:
        yield _digest_batch([*done, (*now, digest.hexdigest())])


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["x", "y", "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256) of (node, conv_id) rows: the ascending ids in decimal, joined by commas, as a digest.

    A digest needs its ids in order. So they are sorted and joined by many tasks, and
    the one task that a node goes to reads a few long texts.
    """
    blocks = (ends.select("node.x", "node.y", "conv_id").repartitionByRange("x", "y", "conv_id").sortWithinPartitions("x", "y", "conv_id")
              .mapInArrow(_joined_ids, "x long, y long, first long, ids string"))
    return (blocks.repartition("x", "y").sortWithinPartitions("x", "y", "first")
            .mapInArrow(_digests, "x long, y long, ends_sha256 string").select(F.struct("x", "y").alias("node"), "ends_sha256"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, task_nodes: int = TASK_NODES) -> DataFrame:
    """A row for each different beginning of the conversations in ``turns``, the empty one included.

    ``turns`` has conv_id, turn, role and text. A conversation's turns are ordered
    by ``turn``, nulls first, and equal ones in an order that depends only on their
    role and text; repeated rows are turns of their own. Null roles and
    texts count as empty. ``conversations`` may name more conv_ids, which have no turns.
    Rows without a conv_id are left out. Other columns are ignored.

    Returns conv_id (the smallest that begins so), depth (turns), parent_conv_id,
    n_convs (conversations that begin so), n_children, n_leaves (childless nodes in
    the subtree, which includes its top), saved_tokens (bytes of text that need not
    be processed again, over the subtree) and ends_sha256 (a digest of the
    conversations that end here). Without conversations there is no row.
    """
    turns = turns.where("conv_id IS NOT NULL")
    paths = stored(prefixes(turns), "prefixes")
    every = paths.where("depth = 1").select("conv_id")
    if conversations is not None:
        named = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"))
        every = every.union(named).distinct()
    every = stored(every.join(paths.where("depth = length").select("conv_id", "node"), "conv_id", "left")
                   .select("conv_id", F.coalesce("node", F.expr("named_struct('x', 0L, 'y', 0L)")).alias("node")), "conversations")
    members, smallest = every.agg(F.count("*"), F.min("conv_id")).first()

    nodes = paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.min("tree").alias("tree"),
        F.count("*").alias("n_convs"), F.max("size").alias("size"), F.sum(F.col("length") - F.col("depth") + 1).alias("weight"))
    nodes = stored(nodes, "nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "nodes")
    zero = F.lit(0).cast("long")
    sums = stored(rolled_up(nodes.select(
        "tree", "node", "parent", "conv_id", "depth", "weight", (F.col("n_children") == 0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved"), zero.alias("all_leaves"), zero.alias("all_saved"),
        F.lit(False).alias("done")), paths, task_nodes), "sums")

    tops, leaves, saved = (nodes.where("depth = 1").select("node").join(sums, "node")
                           .agg(F.count("*"), F.sum("n_leaves"), F.sum("saved_tokens")).first())
    root = turns.sparkSession.createDataFrame(
        [((0, 0), smallest, 0, None, members, tops, leaves or 1, saved or 0)] if members else [],
        f"node {_NODE}, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long")
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = nodes.join(above, "parent", "left").join(sums, "node").select(
        "node", "conv_id", "depth", F.coalesce("parent_conv_id", F.lit(smallest)).alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens")
    return (root.union(below).join(end_digests(every), "node", "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest()))).drop("node"))
