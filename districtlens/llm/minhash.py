"""Near duplicates by MinHash: banded signatures give candidates, full sets of shingles decide."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from districtlens.llm.lines import MIX, powers
from districtlens.llm.ordering import bound_text_batches, release_memory
from districtlens.operators.sizing import broadcast_if_small
from districtlens.session import materialize


class WordHasher:
    """Hashes of all words of a text at once, from running sums over its bytes."""

    base = 0x5851F42D4C957F2D

    def __init__(self):
        self._grow(1 << 19)

    def _grow(self, count: int) -> None:
        self.up, self.down = powers(self.base, count), powers(pow(self.base, -1, 1 << 64), count)

    def __call__(self, lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """``(hashes, counts)``: a hash of each word and the number of words of each line; one space parts words."""
        data = np.frombuffer(b"\n".join(lines) + b"\n", dtype="uint8")
        if len(data) > len(self.up):
            self._grow(len(data))
        ends = np.flatnonzero((data == 32) | (data == 10))
        starts = np.concatenate([[0], ends[:-1] + 1])
        sums = np.concatenate([np.zeros(1, "uint64"), np.cumsum((data + np.uint64(1)) * self.up[:len(data)])])
        hashes = (sums[ends] - sums[starts]) * self.down[starts]
        hashes = (hashes ^ hashes >> np.uint64(32)) * MIX
        last = np.flatnonzero(data[ends] == 10)
        return hashes ^ hashes >> np.uint64(29), np.diff(last, prepend=-1)


def shingle_set(text: str | None, shingle_words: int, hasher: WordHasher) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``shingle_words`` words.

    A-Z are lower-cased and words are split at ASCII white space. A shorter text is one shingle, a text without words has none.
    """
    words = (text or "").encode().lower().split()  # bytes know no other letters and no other white space
    if not words:
        return np.zeros(0, "uint64")
    hashes, _ = hasher([b" ".join(words)])
    width = min(shingle_words, len(words))
    count = len(words) - width + 1
    shingles = hashes[:count]
    for step in range(1, width):
        shingles = (shingles ^ shingles >> np.uint64(29)) * MIX + hashes[step:step + count]
    shingles = np.sort(shingles)
    return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]


class MinHasher:
    """Minima of many universal hashes ``a * x + b`` over a set, and what is derived from them.

    ``rows`` minima make a band. Two sets agree in a minimum with their
    Jaccard similarity for a probability. There are as many bands as it takes
    for sets of the least ``similarity`` to agree in none of them with a
    probability of ``miss`` at most.
    """

    def __init__(self, similarity: float, rows: int = 7, miss: float = 1e-6):
        self.rows, self.bands = rows, max(1, ceil(log(miss) / log(1 - min(similarity, 0.999) ** rows)))
        draw, count = np.random.default_rng(7), self.bands * rows
        self.factors = draw.integers(0, 1 << 31, (count, 1), dtype="uint32") * np.uint32(2) + np.uint32(1)
        self.shifts = draw.integers(0, 1 << 32, (count, 1), dtype="uint32")
        self.mixers = draw.integers(0, 1 << 63, rows, dtype="uint64") * np.uint64(2) + np.uint64(1)
        self.words = -(-count // 64)
        # Each minimum gives the signature one bit, in which other sets differ half as often as in the minimum.
        differing = (1 - similarity) / 2
        self.most_differing = int(count * differing + 6 * sqrt(count * differing * (1 - differing)) + 1)

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        """The least value of each hash over the upper halves of ``shingles``."""
        least = np.full(len(self.factors), 0xFFFFFFFF, "uint32")
        short = (shingles >> np.uint64(32)).astype("uint32")
        for at in range(0, len(short), 1024):
            np.minimum(least, (self.factors * short[at:at + 1024] + self.shifts).min(axis=1), out=least)
        return least

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """One number for each band and its minima."""
        bands = minima.reshape(self.bands, self.rows).astype("uint64")
        return ((bands * self.mixers).sum(axis=1, dtype="uint64") + np.arange(self.bands, dtype="uint64")) * MIX

    def signature(self, minima: np.ndarray) -> np.ndarray:
        """One bit for each minimum, packed in 64-bit words."""
        bits = np.packbits((minima * np.uint32(0x9E3779B1) >> np.uint32(31)).astype("uint8"))
        return np.concatenate([bits, np.zeros(8 * self.words - len(bits), "uint8")]).view("uint64")


def described_sets(documents: DataFrame, shingle_words: int, minhasher: MinHasher) -> DataFrame:
    """``doc_id, node, n_shingles, signature, bands, shingles`` of every row of ``doc_id, text``.

    ``node`` is a 64-bit hash of the whole set, null where it is empty.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def lists(parts: list[np.ndarray]) -> pa.ListArray:
        ends = np.cumsum([0, *map(len, parts)])
        return pa.ListArray.from_arrays(ends.astype("int32"), np.concatenate([np.zeros(0, "uint64"), *parts]).view("int64"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.slice(at, 500)
                sets = [shingle_set(text.as_py(), shingle_words, hasher) for text in some["text"]]
                minima = [minhasher.minima(shingles) for shingles in sets]
                nodes = np.array([xxhash.xxh3_64_intdigest(shingles.tobytes()) for shingles in sets], "uint64")
                sizes = np.array([len(shingles) for shingles in sets])
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"], pa.array(nodes.view("int64"), mask=sizes == 0), pa.array(sizes),
                     lists([minhasher.signature(least) for least in minima]),
                     lists([minhasher.band_keys(least) for least in minima]), lists(sets)],
                    names=["doc_id", "node", "n_shingles", "signature", "bands", "shingles"])
        release_memory()

    return documents.select("doc_id", "text").mapInArrow(
        describe, f"doc_id {kind}, node long, n_shingles long, signature array<long>, bands array<long>, shingles array<long>")


def star_components(links: DataFrame) -> DataFrame:
    """``node, component`` of every node of ``src, dst``: the smallest node that links lead to.

    Alternates two steps until each node but the smallest has one link, to the smallest. Large-star
    moves the higher end's links from each node to that node's least neighbour, small-star
    joins a node and its lower neighbours to the least of them.
    """
    edges = materialize(links.where("src != dst").select(
        F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")).distinct(), "links")
    while True:
        # Written before each join, so that Spark knows its size, and can split the edges of a node with very many.
        least = materialize(edges.groupBy("high").agg(F.min("low").alias("least"), F.count(F.lit(1)).alias("links")), "least")
        large = materialize(edges.join(least.select(F.col("high").alias("low"), F.col("least").alias("lower")), "low", "left")
                            .select("high", F.coalesce("lower", "low").alias("low"), F.col("lower").isNotNull().alias("moved")),
                            "large-star")
        if large.where("moved").isEmpty() and least.where("links > 1").isEmpty():
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        least = materialize(large.groupBy("high").agg(F.min("low").alias("least")), "least")
        edges = materialize(large.join(least, "high").select(F.explode(F.array(
            F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low"))))
            .alias("edge")).select("edge.*").where("high != low").distinct(), "small-star")


def near(left: str, right: str, minhasher: MinHasher) -> Column:
    """Whether two signatures are near enough for sets of the least similarity."""
    apart = [F.bit_count(F.get(left, F.lit(i)).bitwiseXOR(F.get(right, F.lit(i)))) for i in range(minhasher.words)]
    return sum(apart[1:], apart[0]) <= minhasher.most_differing


def similar_pairs(pairs: DataFrame, sets: DataFrame, least_percent: int, minhasher: MinHasher) -> DataFrame:
    """``src, dst`` of those ``pairs`` whose signatures are near and whose whole sets are similar."""
    def side(name: str, other: str, value: str, rows: DataFrame) -> DataFrame:
        return rows.select(F.col("node").alias(name), F.col(value).alias(other))

    likely = materialize(pairs.join(side("src", "left", "signature", sets), "src").join(
        side("dst", "right", "signature", sets), "dst").where(near("left", "right", minhasher)).select("src", "dst"), "likely-pairs")
    # The sets are large, so they should not be shuffled to find the few that are needed.
    ends = broadcast_if_small(materialize(likely.select(F.explode(F.array("src", "dst")).alias("node")).distinct(), "pair-ends"))
    whole = materialize(sets.join(ends, "node", "left_semi").select("node", "shingles"), "whole-sets")
    common = F.size(F.array_intersect("left", "right"))
    either = F.size("left") + F.size("right") - common
    return materialize(likely.join(side("src", "left", "shingles", whole), "src").join(
        side("dst", "right", "shingles", whole), "dst").where(common * 100 >= either * least_percent).select("src", "dst"),
        "similar-pairs")


def crowd_links(visitors: list[np.ndarray], residents: list[np.ndarray], roots: dict[int, int], names: list[int],
                least_percent: int) -> list[tuple[int, int]]:
    """Links from ``visitors`` to similar ``residents``, but none between ends that earlier links join.

    ``names`` has the nodes of both in turn; ``roots`` may join some from the start. A visitor is
    compared with all residents at once, by marking its shingles and adding up the marks in each set.
    """
    def root(node: int) -> int:
        while (up := roots.get(node, node)) != node:
            roots[node] = node = roots.get(up, up)
        return node

    known, ids = np.unique(np.concatenate(residents), return_inverse=True)
    sizes = np.array([len(shingles) for shingles in residents])
    starts, marks, links = np.cumsum(sizes) - sizes, np.zeros(len(known), "int32"), []
    for name, shingles in zip(names, visitors):
        at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
        at = at[known[at] == shingles]
        marks[at] = 1
        common = np.add.reduceat(marks[ids], starts)
        marks[at] = 0
        for i in np.flatnonzero(100 * common >= least_percent * (sizes + len(shingles) - common)).tolist():
            other = names[len(visitors) + i]
            if (a := root(name)) != (b := root(other)):
                roots[a] = b
                links.append((name, other))
    return links


def links_left_open(members: DataFrame, least_percent: int, block_shingles: int = 500_000) -> DataFrame:
    """``src, dst`` links of ``members`` (``band, node, led, shingles``) that are not ``led``, to all that share a band.

    A band with more than ``block_shingles`` is dealt into blocks, and each
    block of visitors meets each block of all members in a task of its own.
    """
    blocks = materialize(members.groupBy("band").agg(
        F.ceil(F.sum(F.size("shingles")) / block_shingles).cast("int").alias("blocks")), "blocks")
    dealt = members.join(blocks, "band").select(
        "*", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("every"))
    visitors = dealt.where("not led").select("band", F.col("own").alias("row"), F.col("every").alias("column"), "node", "led",
                                             "shingles", F.lit(True).alias("visits"))
    residents = dealt.select("band", F.col("every").alias("row"), F.col("own").alias("column"), "node", "led",
                             "shingles", F.lit(False).alias("visits"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        visiting, living = rows[rows["visits"]], rows[~rows["visits"]]
        led = living["node"][living["led"]].tolist()
        links = crowd_links(visiting["shingles"].tolist(), living["shingles"].tolist(), dict.fromkeys(led, led[0]) if led else {},
                            [*visiting["node"].tolist(), *living["node"].tolist()], least_percent) \
            if len(visiting) and len(living) else []
        return pd.DataFrame(links, columns=["src", "dst"], dtype="int64")

    return visitors.unionByName(residents).groupBy("band", "row", "column").applyInPandas(compare, "src long, dst long")


def link_sets(sets: DataFrame, least_percent: int, minhasher: MinHasher) -> DataFrame:
    """``src, dst`` links that join all similar sets of ``node, signature, bands, shingles``, directly or in steps.

    The members of a band are first compared with the least of them, which settles nearly all bands. Only
    where some of several others are not similar to it, these are compared with all members of the band.
    """
    exploded = sets.select("node", F.explode("bands").alias("band"))
    crowded = materialize(exploded.groupBy("band").agg(F.min("node").alias("leader"), F.max("node").alias("last"))
                          .where("leader != last").select("band", "leader"), "bands")
    members = materialize(exploded.join(crowded, "band").where("node != leader"), "members")
    links = similar_pairs(members.select(F.col("node").alias("src"), F.col("leader").alias("dst")).distinct(),
                          sets, least_percent, minhasher)
    led = materialize(members.join(links.select(F.col("src").alias("node"), F.col("dst").alias("leader"), F.lit(True).alias("led")),
                                   ["node", "leader"], "left").select("band", "node", F.coalesce("led", F.lit(False)).alias("led")),
                      "led-members")
    still_open = materialize(led.groupBy("band").agg(F.count(F.lit(1)).alias("members"), F.min("led").alias("settled"))
                             .where("members > 1 and not settled").select("band"), "open-bands")
    crowd = broadcast_if_small(materialize(led.join(still_open, "band", "left_semi"), "crowd-members"))
    crowd = materialize(sets.select("node", "shingles").join(crowd, "node"), "crowds")
    return links.unionByName(materialize(links_left_open(crowd, least_percent), "crowd-links"))


def near_duplicate_sets(documents: DataFrame, shingle_words: int = 5, least_percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of each row of ``doc_id, text``.

    Documents are linked when the Jaccard similarity of their sets of
    shingles is ``least_percent`` or more. ``component_id`` is the smallest id that links
    lead to, the document's own included, and ``kept`` whether the document has that id; it is null, and the row kept,
    where no row of the group has an id. Null texts and texts without words are linked with nothing. A linked
    pair is overlooked with a probability of one in a million at most, and only if no chain of others joins it.
    """
    bound_text_batches(documents.sparkSession)
    minhasher = MinHasher(least_percent / 100)
    described = materialize(described_sets(documents, shingle_words, minhasher)
                            .withColumn("place", F.monotonically_increasing_id()), "shingle-sets")
    firsts = materialize(described.where("node is not null").groupBy("node").agg(
        F.min("place").alias("place"), F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")), "distinct-sets")
    copies = materialize(described.where("node is not null").select("place").join(firsts, "place", "left_anti"), "copies")
    sets = described.where("node is not null").join(broadcast_if_small(copies), "place", "left_anti")
    found = star_components(link_sets(sets, least_percent, minhasher))
    named = materialize(firsts.join(found, "node", "left").where("component is not null or copies > 1").select(
        "node", "first_id", F.coalesce("component", "node").alias("component")), "linked-sets")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = materialize(named.join(smallest, "component").select("node", "component_id", F.lit(True).alias("grouped")), "classes")
    grouped = described.select("doc_id", "node", "n_shingles").join(classes, "node", "left")
    component = F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("doc_id"))
    return grouped.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their five-word shingles."""
    return near_duplicate_sets(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=5, least_percent=85)
