"""Near duplicates by SimHash, with vantage-point trees over the fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from districtlens.llm.ordering import bound_text_batches, release_memory
from districtlens.operators.graph import connected_components
from districtlens.operators.sizing import broadcast_if_small
from districtlens.session import materialize


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of a whole text over its shingles of ``shingle_words`` words, repeats included.

    A-Z are lower-cased and words are split at ASCII white space. A shorter
    text is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()  # bytes know no other letters and no other white space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), "int64", len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    count = max(1, len(words) - shingle_words + 1)
    last = ends[min(shingle_words, len(words)) - 1:][:count] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts[:count].tolist(), last.tolist())),
                         "uint64", count)
    ones = np.zeros(64, dtype="int64")
    for at in range(0, count, 1 << 16):
        part = hashes[at:at + (1 << 16)].astype(">u8").view("uint8").reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype="int64")
    return int.from_bytes(np.packbits(ones * 2 > count).tobytes())


def with_fingerprints(documents: DataFrame, shingle_words: int, name: str = "fingerprint") -> DataFrame:
    """``documents`` plus the fingerprint of ``text``, as a signed 64-bit number."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        release_memory()
        return pd.Series([fingerprint(text, shingle_words) for text in texts], dtype="uint64").astype("int64")

    return documents.withColumn(name, simhash("text"))


class VantageTree:
    """A vantage-point tree over 64-bit fingerprints, one level for each part of their bits.

    At each level the children of a node are the distances of that part to the
    vantage point's. By the triangle inequality, two fingerprints' distances
    to the vantage point differ by no more than the fingerprints do, and the
    differences of the parts add up. So all that lies within ``radius`` of a
    fingerprint is in leaves whose path differs from its own by ``radius`` in all.
    """

    def __init__(self, vantage: int, levels: int, radius: int):
        edges = [64 * i // levels for i in range(levels + 1)]
        self.masks = [np.uint64((1 << high) - (1 << low)) for low, high in zip(edges, edges[1:])]
        self.widths = [high - low for low, high in zip(edges, edges[1:])]
        self.vantage = np.uint64(vantage)
        steps = [()]
        for _ in range(levels):
            steps = [(*s, d) for s in steps for d in range(-radius, radius + 1) if sum(map(abs, s)) + abs(d) <= radius]
        # Of two fingerprints in different leaves, one visits the other.
        self.steps = np.array(sorted(s for s in steps if s >= (0,) * levels), dtype="int64").reshape(-1, levels)

    def paths(self, fingerprints: np.ndarray) -> np.ndarray:
        """Distance to the vantage point at each level."""
        apart = fingerprints ^ self.vantage
        return np.stack([np.bitwise_count(apart & mask) for mask in self.masks], axis=1).astype("int64")

    def leaves(self, paths: np.ndarray) -> np.ndarray:
        """One number for each path."""
        names = np.zeros(paths.shape[:-1], dtype="int64")
        for level, width in enumerate(self.widths):
            names = names * (width + 1) + paths[..., level]
        return names

    def visits(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(row, leaf)`` of each leaf that a fingerprint must be compared in; its own comes first."""
        near = self.paths(fingerprints)[:, None, :] + self.steps
        real = ((near >= 0) & (near <= np.array(self.widths))).all(axis=2)
        return np.nonzero(real)[0], self.leaves(near)[real]


def tree_levels(fingerprints: int) -> int:
    """Levels of a tree whose leaves hold some hundreds of ``fingerprints`` each, if they are spread evenly."""
    return int(np.clip(round((np.log2(max(2, fingerprints)) - 6) / 4), 1, 8))


def close_links(residents: np.ndarray, visitors: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints within ``radius`` of one another, fewer than there are fingerprints.

    Compares every visitor with every resident. A link is left out when earlier
    links already join its ends, so a dense cluster gives a tree instead of all its pairs.
    """
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = x = parent.get(up, up)
        return x

    links, step = [], max(1, (1 << 20) // max(1, len(residents)))
    for at in range(0, len(visitors), step):
        some = visitors[at:at + step]
        left, right = np.nonzero(np.bitwise_count(some[:, None] ^ residents) <= radius)
        for a, b in zip(some[left].tolist(), residents[right].tolist()):
            if a != b and (x := root(a)) != (y := root(b)):
                parent[x] = y
                links.append((a, b))
    return links


def link_fingerprints(fingerprints: DataFrame, radius: int, leaf_rows: int = 20_000) -> DataFrame:
    """``src, dst`` links that join all distinct ``fingerprint`` values within ``radius`` bits, directly or in steps.

    Each fingerprint lives in one leaf of a vantage-point tree and visits the
    leaves that the triangle inequality can't rule out. A leaf is compared in
    one task, unless more than ``leaf_rows`` fingerprints meet there: then
    residents and visitors are dealt into blocks, and every block of one side
    meets every block of the other.
    """
    count = fingerprints.count()
    first = fingerprints.agg(F.min_by("fingerprint", F.xxhash64("fingerprint"))).first()[0]
    tree = VantageTree((first or 0) & (1 << 64) - 1, tree_levels(count), radius)

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy("int64")
            for at in range(0, len(values), 10_000):
                some = values[at:at + 10_000]
                rows, leaves = tree.visits(some.view("uint64"))
                home = tree.leaves(tree.paths(some.view("uint64")))
                yield pd.DataFrame({"leaf": leaves, "fingerprint": some[rows], "home": leaves == home[rows]})

    visits = fingerprints.select("fingerprint").mapInPandas(visit, "leaf long, fingerprint long, home boolean")
    visits = materialize(visits, "leaf-visits")
    crowded = visits.groupBy("leaf").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > leaf_rows) \
        .select("leaf", F.ceil(F.col("rows") / leaf_rows).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("fingerprint"), F.coalesce("blocks", F.lit(1))).cast("int")
    dealt = visits.join(broadcast_if_small(crowded), "leaf", "left").withColumn("own", block) \
        .withColumn("every", F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))
    as_visitor = dealt.select("leaf", F.col("own").alias("visitor_block"), F.explode("every").alias("resident_block"),
                              "fingerprint", F.lit(False).alias("resident"))
    as_resident = dealt.where("home").select(
        "leaf", F.explode("every").alias("visitor_block"), F.col("own").alias("resident_block"), "fingerprint",
        F.lit(True).alias("resident"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        values = rows["fingerprint"].to_numpy("int64").view("uint64")
        lives = rows["resident"].to_numpy("bool")
        links = np.array(close_links(values[lives], values[~lives], radius), dtype="uint64").reshape(-1, 2)
        return pd.DataFrame(links.view("int64"), columns=["src", "dst"])

    return as_visitor.unionByName(as_resident).groupBy("leaf", "visitor_block", "resident_block") \
        .applyInPandas(compare, "src long, dst long")


def near_duplicate_groups(documents: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of each row of ``doc_id, text``.

    Documents whose fingerprints differ in ``radius`` bits or fewer are
    linked; ``component_id`` is the smallest id that links lead to, the
    document's own included. Equal fingerprints are folded first, so copies
    make no pairs. Null and empty texts share fingerprint 0.
    """
    bound_text_batches(documents.sparkSession)
    marked = materialize(with_fingerprints(documents.select("doc_id", "text"), shingle_words)
                         .select("doc_id", "fingerprint"), "fingerprints")
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    links = materialize(link_fingerprints(distinct, radius), "links")
    groups = connected_components(links).select(F.col("node").alias("fingerprint"), "component")
    named = distinct.join(groups, "fingerprint", "left") \
        .withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = materialize(named.join(smallest, "component").select("fingerprint", "component_id"), "classes")
    return marked.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash over three-word shingles differs in two bits or fewer."""
    groups = near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=3, radius=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
