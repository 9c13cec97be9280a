"""Graph jobs over customers and products, as iterated DataFrame joins.

Both iterate to a fixed point. Each round's result is checkpointed to the
session's checkpoint folder so the plan never grows with the number of
rounds and a lost executor recomputes one round, not all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.config import VALID_STATUS
from possum.functions.text import email_key, phone_key
from possum.plans.workspace import checkpointed as _cut

# Ranks of so many products, 16 bytes each, fit into every task.
BROADCAST_PRODUCTS = 500_000


def connected_min_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``nodes`` has ``node``; ``edges`` links nodes through shared keys as
    (``node``, ``key``) pairs, so a key shared by many nodes costs one row per
    node rather than one per pair. Each round takes the smallest label seen
    per key, then per node, then lets every node adopt its label's label
    (pointer jumping), which shortens long chains quickly. Per-key minimums
    are partial aggregates, so a key shared by a huge number of nodes is
    reduced inside every task before the shuffle.
    """
    labels = _cut(nodes.select("node").distinct().withColumn("label", F.col("node")))
    while True:
        per_key = (edges.join(labels, "node")
                   .groupBy("key").agg(F.min("label").alias("key_label")))
        per_node = (edges.join(per_key, "key")
                    .groupBy("node").agg(F.min("key_label").alias("via_key")))
        stepped = (labels.join(per_node, "node", "left")
                   .select("node", F.least("label", F.coalesce("via_key", "label")).alias("label")))
        parent = stepped.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = (stepped.join(parent, "label", "left")
                  .select("node", F.least("label", F.coalesce("grand", "label")).alias("label")))
        jumped = _cut(jumped)
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "node")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels


def customer_identity_resolution(customer: DataFrame) -> DataFrame:
    """One person id (smallest linked id) per customer row, linked by phone or e-mail."""
    nodes = customer.select(F.col("id").alias("node")).where(F.col("node").isNotNull())
    phones = customer.select(F.col("id").alias("node"),
                             F.concat(F.lit("p:"), phone_key("so_dien_thoai")).alias("key"))
    emails = customer.select(F.col("id").alias("node"),
                             F.concat(F.lit("e:"), email_key("email")).alias("key"))
    edges = (phones.unionByName(emails)
             .where(F.col("key").isNotNull() & F.col("node").isNotNull()).distinct())
    labels = connected_min_ids(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("members"))
    return (customer.select("id")
            .join(labels.withColumnRenamed("node", "id"), "id", "left")
            .join(sizes, "label", "left")
            .select("id", F.coalesce("label", "id").alias("person_id"),
                    F.coalesce("members", F.lit(1)).cast("bigint").alias("members")))


def product_affinity_rank(line: DataFrame, damping: float = 0.85, tol: float = 1e-11,
                          status: int = VALID_STATUS) -> DataFrame:
    """Weighted PageRank of products on the co-purchase graph of valid lines.

    The weight of products i and j is the number of bills holding both. The
    pairs are never listed: with x_i = rank_i / W_i (W_i = sum of i's weights
    = sum over its bills of (products in the bill - 1)), the rank flowing
    into j is the sum over j's bills of (S_b - x_j), where S_b is the sum of
    x over the bill's products. Bills with the same products are one basket
    with a count, and a round shuffles one row for each different basket.
    Products with no partner spread their rank evenly over all products. Each
    round shrinks the change by ``damping`` at least, so the ranks settle to
    ``tol``, whatever the table.
    """
    sold = line.where((F.col("trangthai") == status) & F.col("hanghoa_id").isNotNull() & F.col("bill_id").isNotNull())
    baskets = _cut(sold.groupBy("bill_id").agg(F.array_sort(F.collect_set("hanghoa_id")).alias("products"))
                   .groupBy("products").agg(F.count(F.lit(1)).alias("times")))
    nodes = _cut(baskets.select(F.explode("products").alias("node"), "times", (F.size("products") - 1).alias("others"))
                 .groupBy("node")
                 .agg(F.sum("times").alias("bills"), F.sum(F.col("times") * F.col("others")).alias("weight")))
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("hanghoa_id"), F.lit(0.0).alias("rank"), "bills")
    ranks = _cut(nodes.select("node", F.lit(1.0 / n).alias("rank")))
    while True:
        x = (ranks.join(nodes, "node")
             .select("node", "bills", "weight", "rank",
                     F.when(F.col("weight") > 0, F.col("rank") / F.col("weight")).alias("x")))
        dangling = x.agg(F.sum(F.when(F.col("weight") == 0, F.col("rank")))).first()[0] or 0.0
        given = x.select("node", F.coalesce("x", F.lit(0.0)).alias("x"))
        per_basket = (baskets.withColumn("node", F.explode("products"))
                      .join(F.broadcast(given) if n <= BROADCAST_PRODUCTS else given, "node")
                      .groupBy("products", "times").agg(F.sum("x").alias("s")))
        inflow = (per_basket.select(F.explode("products").alias("node"), (F.col("times") * F.col("s")).alias("s"))
                  .groupBy("node").agg(F.sum("s").alias("s_sum")))
        spread = (1 - damping) / n + damping * dangling / n
        new = (x.join(inflow, "node", "left")
               .select("node", (F.lit(spread) + damping * (
                   F.coalesce("s_sum", F.lit(0.0))
                   - F.col("bills") * F.coalesce("x", F.lit(0.0)))).alias("rank")))
        new = _cut(new)
        delta = (new.join(ranks.withColumnRenamed("rank", "old"), "node")
                 .agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0])
        ranks = new
        if delta < tol:
            break
    return (ranks.join(nodes, "node")
            .select(F.col("node").alias("hanghoa_id"), "rank",
                    F.col("bills").cast("bigint").alias("bills")))
