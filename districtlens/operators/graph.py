"""Reachability on edge tables: connected components and fewest-hop distances.

Both run as a loop of joins and aggregations on edges deduplicated first, and
stop only when the answer is complete (no label moves, no new node is
reached), so a long path is never cut short. Each round's result is
checkpointed to the shared state folder so lineage stays flat and a lost
executor only recomputes one round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from districtlens.session import state_root


def _cut(frame: DataFrame) -> DataFrame:
    state_root(frame.sparkSession)
    return frame.checkpoint(eager=True)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` where component is the smallest node name connected to it.

    Minimum-label propagation with pointer jumping: every node starts with its
    own name; each round a node takes the smallest label among itself and its
    neighbours, then the label of its label. A label is always a node of the
    same component, so jumping is safe, and it shortens long chains to a
    number of rounds close to the logarithm of their length. The loop ends
    when a round changes no label; at that point neighbours agree, so every
    component carries its smallest node.
    """
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")) \
        .where(F.col("a").isNotNull() & F.col("b").isNotNull())
    undirected = _cut(pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = _cut(undirected.select(F.col("a").alias("node")).distinct()
                  .withColumn("component", F.col("node")))
    while True:
        offered = undirected.join(labels.withColumnRenamed("node", "a"), "a") \
            .select(F.col("b").alias("node"), F.col("component"))
        spread = labels.unionByName(offered).groupBy("node").agg(F.min("component").alias("component"))
        parent = spread.select(F.col("node").alias("component"), F.col("component").alias("__up"))
        jumped = spread.join(parent, "component", "left").select(
            "node", F.least(F.col("component"), F.coalesce(F.col("__up"), F.col("component"))).alias("component"))
        updated = _cut(jumped)
        moved = updated.join(labels.withColumnRenamed("component", "old"), "node") \
            .where(F.col("component") != F.col("old")).limit(1).count()
        labels = updated
        if moved == 0:
            return labels


def fewest_hops(edges: DataFrame, sources: DataFrame, src: str = "src", dst: str = "dst",
                compact_every: int = 16) -> DataFrame:
    """``(node, hops)``: least number of directed edges from any source node; sources have 0.

    Breadth-first: each round follows the edges out of the newest frontier
    and keeps only nodes not reached before, until the frontier is empty.
    Every round reaches at least one new node, so the loop ends after at most
    as many rounds as there are nodes. The reached set is kept as the union
    of the checkpointed frontiers, so a round writes only its new nodes;
    every ``compact_every`` rounds the union is written once as one table to
    keep the plan short.
    """
    arcs = _cut(edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
                .where(F.col("a").isNotNull() & F.col("b").isNotNull()).distinct())
    frontier = _cut(sources.select(F.col(sources.columns[0]).alias("node")).distinct()
                    .withColumn("hops", F.lit(0)))
    parts = [frontier]
    step = 0
    while True:
        step += 1
        reached = reduce(lambda a, b: a.unionByName(b), parts)
        nxt = frontier.join(arcs, frontier["node"] == arcs["a"]).select(F.col("b").alias("node")).distinct() \
            .join(reached.select("node"), "node", "left_anti").withColumn("hops", F.lit(step))
        nxt = _cut(nxt)
        if nxt.limit(1).count() == 0:
            return reached
        parts.append(nxt)
        if len(parts) > compact_every:
            parts = [_cut(reduce(lambda a, b: a.unionByName(b), parts))]
        frontier = nxt


def bridges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, parent, n_below, n_beyond)`` of every edge whose loss cuts its ends off from each other.

    ``node`` and ``parent`` are the edge's ends, ``n_below`` and ``n_beyond``
    the nodes in the two parts that its loss leaves, on either side. Direction and repeats
    of edges don't matter.

    A breadth-first tree spans each component. Every edge outside the trees
    closes a cycle and gets a random-looking 64-bit label, which both its ends carry. Over the nodes below a tree edge the
    labels of edges that stay inside cancel out (by exclusive or), so what is left is zero
    only if no other edge leads out: the tree edge is a bridge. The totals below
    each node are added up level by level, from the deepest one.
    """
    ends = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a != b")
    arcs = _cut(ends.unionByName(ends.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    components = connected_components(arcs, "a", "b")
    levels = _cut(fewest_hops(arcs, components.select("component").distinct(), "a", "b"))
    up = levels.select(F.col("node").alias("b"), F.col("hops").alias("up"))
    parents = arcs.join(levels.withColumnRenamed("node", "a"), "a").join(up, "b").where("up = hops - 1") \
        .groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent"))
    in_tree = parents.select(F.col("node").alias("a"), F.col("parent").alias("b"))
    in_tree = in_tree.unionByName(in_tree.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = arcs.join(in_tree, ["a", "b"], "left_anti").groupBy(F.col("a").alias("node")).agg(
        F.bit_xor(F.xxhash64(F.least("a", "b"), F.greatest("a", "b"))).alias("label"))
    nodes = _cut(levels.join(parents, "node", "left").join(labels, "node", "left").select(
        "node", "parent", "hops", F.coalesce("label", F.lit(0)).alias("label"), F.lit(1).cast("long").alias("nodes")))
    deepest = nodes.agg(F.max("hops")).first()[0] or 0
    below, totals = None, []
    for level in range(deepest, 0, -1):
        here = nodes.where(F.col("hops") == level).drop("hops")
        if below is not None:
            here = here.unionByName(below.join(here.select("node", "parent"), "node"))
        here = _cut(here.groupBy("node", "parent").agg(F.bit_xor("label").alias("label"), F.sum("nodes").alias("nodes")))
        totals.append(here)
        below = here.select(F.col("parent").alias("node"), "label", "nodes")
    found = reduce(DataFrame.unionByName, totals) if totals else nodes.drop("hops").limit(0)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("all_nodes"))
    return found.where("label = 0").join(components, "node").join(sizes, "component") \
        .select("node", "parent", F.col("nodes").alias("n_below"), (F.col("all_nodes") - F.col("nodes")).alias("n_beyond"))
