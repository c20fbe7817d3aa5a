"""Links between similar sets, without a pair for every two members of a crowd."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from districtlens.session import materialize


def first_items(sets: DataFrame, items: str, least_percent: int) -> DataFrame:
    """``sets`` with a row for each ``item`` of the first part of ``items``; two similar sets share an item there.

    All sets must have their items in the same order, best with rare ones first. ``size`` is the number of items
    of the set, and ``left`` the number from this one on.
    """
    size = F.size(items)
    first = F.slice(items, F.lit(1), size - F.ceil(size * least_percent / 100).cast("int") + 1)
    return sets.select("*", size.alias("size"), F.posexplode(first).alias("place", "item")) \
        .withColumn("left", F.col("size") - F.col("place")).drop(items, "place")


def similar_links(lists: DataFrame, sets: DataFrame, least_percent: int, block_rows: int = 500,
                  short_rows: int = 16) -> DataFrame:
    """``src, dst`` links that join all similar sets that share a list, directly or in steps.

    ``lists`` has ``list, node``, ``sets`` has ``node, items`` with distinct items. Sets are similar when the
    items they share are ``least_percent`` or more of all their items. If there is a list for each of ``first_items``,
    ``lists`` may also have its ``size`` and ``left``, which rule out most pairs before their items are read.

    In lists of up to ``short_rows`` members, joins compare every two. The members of a longer list are first
    compared with the least of them, which settles most lists. Where some are not similar to it, these are compared
    with all members, inside tasks that report a link only if earlier ones don't join its ends. A long list is dealt
    into blocks for that.
    """
    if "left" not in lists.columns:
        lists = lists.withColumns({"size": F.lit(0), "left": F.lit(0)})
    shared = materialize(lists.groupBy("list").agg(
        F.min("node").alias("leader"), F.max("node").alias("last"), F.count(F.lit(1)).alias("rows"))
        .where("leader != last").drop("last"), "shared-lists")
    members = materialize(lists.join(shared, "list").distinct(), "list-members")
    short = members.where(F.col("rows") <= short_rows)
    long = members.where((F.col("rows") > short_rows) & (F.col("node") != F.col("leader")))
    # Two sets share at most what both have left from their first common item on, and at most their common first items
    # and the rest of one set. A pair that also shares a long list may be ruled out here, as it is compared there.
    rest = F.ceil(F.greatest("a.size", "b.size") * least_percent / 100).cast("int") - 1
    most = F.least(F.max("left"), F.count(F.lit(1)) + F.col("rest"))
    met = short.alias("a").join(short.alias("b"), "list").where("a.node > b.node").select(
        "a.node", F.col("b.node").alias("leader"), F.expr("a.size + b.size").alias("sizes"), rest.alias("rest"),
        F.least("a.left", "b.left").alias("left"))
    close = met.groupBy("node", "leader", "sizes", "rest").agg(most.alias("most")) \
        .where(F.col("most") * 100 >= (F.col("sizes") - F.col("most")) * least_percent)
    pairs = materialize(close.select("node", "leader").unionByName(long.select("node", "leader")).distinct(), "set-pairs")
    common = F.size(F.array_intersect("a.items", "b.items"))
    links = materialize(
        pairs.join(sets.alias("a"), "node").join(sets.alias("b"), F.expr("leader = b.node"))
        .where(common * 100 >= (F.size("a.items") + F.size("b.items") - common) * least_percent).select(pairs.node, "leader"), "set-links")
    led = materialize(long.join(links.withColumn("led", F.lit(True)), ["node", "leader"], "left")
                      .select("list", "node", "rows", F.coalesce("led", F.lit(False)).alias("led")), "led-members")
    still_open = led.groupBy("list").agg(F.min("led").alias("settled")).where("not settled").select("list")
    dealt = materialize(led.join(still_open, "list"), "open-members").join(sets, "node") \
        .withColumn("blocks", F.ceil(F.col("rows") / block_rows).cast("int")).select(
            "*", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("every"))
    shown = ("node", "led", "items")
    visitors = dealt.where("not led").select("list", F.col("own").alias("row"), F.col("every").alias("column"), *shown, F.lit(True).alias("visits"))
    residents = dealt.select("list", F.col("every").alias("row"), F.col("own").alias("column"), *shown, F.lit(False).alias("visits"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        roots: dict[int, int] = {}

        def root(node: int) -> int:
            while (up := roots.get(node, node)) != node:
                roots[node] = node = roots.get(up, up)
            return node

        living = list(zip(rows["node"][~rows["visits"]], map(set, rows["items"][~rows["visits"]])))
        led = rows["node"][rows["led"]].tolist()
        roots.update(dict.fromkeys(led, led[0]) if led else {})
        found = []
        for node, items in zip(rows["node"][rows["visits"]], map(set, rows["items"][rows["visits"]])):
            for other, others in living:
                if (a := root(node)) != (b := root(other)) \
                        and 100 * (both := len(items & others)) >= least_percent * (len(items) + len(others) - both):
                    roots[a] = b
                    found.append((node, other))
        return pd.DataFrame(found, columns=["src", "dst"], dtype="int64")

    crowded = visitors.unionByName(residents).groupBy("list", "row", "column").applyInPandas(compare, "src long, dst long")
    return materialize(links.toDF("src", "dst").unionByName(crowded), "similar-links")
