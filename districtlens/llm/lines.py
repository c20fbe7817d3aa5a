"""Removing lines that repeat, exactly or nearly, by an exact set-similarity join."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from districtlens.llm.ordering import bound_text_batches, narrow_batches, release_memory, unused_name, with_row_key
from districtlens.operators.sizing import broadcast_if_small
from districtlens.session import materialize

SHINGLE_WORDS = 5
RARITY_BITS = 20
RARITY_PARTS = 128
TOKEN_BITS = 48
GROUP_LINES = 1 << 12
GROUP_BYTES = 400_000
FOLD_TOKENS = 1 << 19
MIX = np.uint64(0x9E3779B97F4A7C15)
# Lower-cases A-Z and turns white space within a line into spaces.
PLAIN = bytes(32 if byte in b"\t\x0b\x0c\r" else byte for byte in bytes(range(256)).lower())


def powers(base: int, count: int) -> np.ndarray:
    """``base ** i`` modulo 2^64 for ``i`` below ``count``."""
    steps = np.full(count, base, dtype="uint64")
    steps[:1] = 1
    return np.cumprod(steps)


class RangeHasher:
    """Hashes of many ranges of some bytes at once, from running sums over them."""

    base = 0x5851F42D4C957F2D

    def __init__(self):
        self._grow(1 << 18)

    def _grow(self, count: int) -> None:
        self.up, self.down = powers(self.base, count), powers(pow(self.base, -1, 1 << 64), count)
        self.sums = np.zeros(count + 1, "uint64")

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of ``data[start:end]`` for each of ``starts`` and ``ends``."""
        if len(data) > len(self.up):
            self._grow(len(data))
        sums = self.sums[1:len(data) + 1]
        np.multiply(data, self.up[:len(data)], out=sums)
        np.cumsum(sums, out=sums)
        # The length tells apart ranges that differ by zeros at their end.
        hashes = self.sums.take(ends)
        hashes -= self.sums.take(starts)
        hashes *= self.down.take(starts)
        hashes += (ends - starts).view("uint64") * MIX
        for _ in range(2):
            hashes ^= hashes >> np.uint64(32)
            hashes *= MIX
        return hashes


def shingle_tokens(lines: list[bytes], hasher: RangeHasher) -> tuple[np.ndarray, np.ndarray]:
    """``(tokens, line)``: a 48-bit hash of each shingle of ``lines``; a line of fewer words is one shingle.

    One space parts the words of a line, so a shingle is the bytes from its first word's start to its last one's end.
    """
    data = np.frombuffer(b"\n".join(lines) + b"\n", dtype="uint8")
    ends = np.flatnonzero((data == 32) | (data == 10))
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = np.flatnonzero(data[ends] == 10)
    lengths = np.diff(last, prepend=-1)
    shingles = np.maximum(lengths - SHINGLE_WORDS, 0) + 1
    owner = np.repeat(np.arange(len(lines)), shingles)
    # The last shingle of each line ends with the line, the others a word earlier each.
    final = np.arange(len(owner)) + np.repeat(last + 1 - np.cumsum(shingles), shingles)
    first = final + 1 - np.repeat(np.minimum(lengths, SHINGLE_WORDS), shingles)
    return hasher(data, starts.take(first), ends.take(final)) >> np.uint64(64 - TOKEN_BITS), owner


def text_parts(texts: pa.Array) -> Iterator[tuple[int, int, bytes]]:
    """``(row, number of the first line, whole lines)`` of each text, in parts that long lines alone make large."""
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        text, number, start = text or b"", 0, 0
        while len(text) - start > GROUP_BYTES and (end := text.find(b"\n", start + GROUP_BYTES)) >= 0:
            yield row, number, text[start:end]
            number, start = number + text.count(b"\n", start, end) + 1, end + 1
        yield row, number, text[start:]


def line_groups(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """``(rows, line numbers, lines)`` of the lines with words, in groups that bound a task's memory.

    A line is given as its words, with A-Z in lower case and one space between them.
    """
    held, size = [], 0
    for part in text_parts(texts):
        held.append(part)
        size += len(part[2])
        if size > GROUP_BYTES:
            yield from plain_lines(held)
            held, size = [], 0
    if held:
        yield from plain_lines(held)


def plain_lines(parts: list[tuple[int, int, bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """The groups of ``line_groups`` for some ``text_parts``."""
    rows, numbers, texts = zip(*parts)
    data = np.frombuffer(b"\n".join(texts).translate(PLAIN) + b"\n", dtype="uint8")
    gaps = (data == 32) | (data == 10)
    if gaps[0] or (gaps[1:] & gaps[:-1]).any():
        # Of each run of spaces the last one stays, and none before a line's end; then those at a line's start go.
        data = data[(data != 32) | ~np.roll(gaps, -1)]
        data = data[(data != 32) | (np.roll(data, 1) != 10)]
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    counts = np.array([text.count(b"\n") + 1 for text in texts])
    rows = np.repeat(rows, counts)
    numbers = np.arange(len(ends)) + np.repeat(numbers - np.cumsum(counts) + counts, counts)
    some, plain = np.flatnonzero(ends > starts), data.tobytes()
    for place in range(0, len(some), GROUP_LINES):
        chosen = some[place:place + GROUP_LINES]
        yield rows[chosen], numbers[chosen], [
            plain[start:end] for start, end in zip(starts[chosen].tolist(), ends[chosen].tolist())]


def token_rarity(documents: DataFrame) -> np.ndarray:
    """A level from 0 (rare) to 15 (frequent) for each of 2^20 ranges of tokens, from their counts in all lines."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, total = RangeHasher(), np.zeros(1 << RARITY_BITS, "int64")
        for batch in batches:
            for _, _, lines in line_groups(batch["text"]):
                tokens, _ = shingle_tokens(lines, hasher)
                np.add.at(total, (tokens >> np.uint64(TOKEN_BITS - RARITY_BITS)).view("int64"), 1)
        yield packed(total.reshape(RARITY_PARTS, -1))
        release_memory()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((RARITY_PARTS, (1 << RARITY_BITS) // RARITY_PARTS), "int64")
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"].to_pylist()):
                total[part] += np.frombuffer(counts, "int64")
        yield packed(total)

    def packed(total: np.ndarray) -> pa.RecordBatch:
        some = np.flatnonzero(total.any(axis=1))
        return pa.RecordBatch.from_arrays(
            [pa.array(some, pa.int32()), pa.array([total[part].tobytes() for part in some], pa.binary())],
            names=["part", "counts"])

    schema = "part int, counts binary"
    counts = documents.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).toPandas()
    total = np.zeros((RARITY_PARTS, (1 << RARITY_BITS) // RARITY_PARTS))
    for part, some in zip(counts["part"], counts["counts"]):
        total[part] += np.frombuffer(some, "int64")
    total = total.ravel()
    return np.clip(4 * np.log2(np.maximum(total, 1) / max(1, total.mean())), 0, 15).astype("uint8")


def rarest_tokens(lines: list[bytes], hasher: RangeHasher, rarity: np.ndarray,
                  similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(sizes, parities, starts, tokens)``: the size of each line's set of tokens, and its rarest from ``starts`` on.

    ``parities`` has 128 bits for each line: whether an odd number of its tokens fall on a bit.

    Two lines with a Jaccard similarity of ``similarity`` or more share a
    token among their first ``size - ceil(similarity * size) + 1``, in any
    order that is the same for all lines. Rare tokens first keeps the lists
    of lines that share one short.
    """
    tokens, owner = shingle_tokens(lines, hasher)
    keys = rarity.take((tokens >> np.uint64(TOKEN_BITS - RARITY_BITS)).view("int64")).astype("uint64")
    keys <<= np.uint64(TOKEN_BITS)
    keys |= tokens
    keys |= owner.view("uint64") << np.uint64(TOKEN_BITS + 4)
    keys.sort()
    keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]  # np.unique gives the same many times slower
    first = np.searchsorted(keys, np.arange(len(lines), dtype="uint64") << np.uint64(TOKEN_BITS + 4))
    sizes = np.diff(first, append=len(keys))
    bits = np.uint64(1) << (keys & np.uint64(63))
    both = np.bitwise_xor.reduceat(bits, first)
    bits *= keys >> np.uint64(6) & np.uint64(1)
    odd = np.bitwise_xor.reduceat(bits, first)
    prefix = sizes - np.ceil(similarity * sizes - 1e-9).astype("int64") + 1
    starts = np.concatenate([[0], np.cumsum(prefix)])
    chosen = np.arange(starts[-1]) + np.repeat(first - starts[:-1], prefix)
    return sizes, np.stack([both ^ odd, odd]).view("int64"), starts, \
        (keys[chosen] & np.uint64((1 << TOKEN_BITS) - 1)).view("int64")


def line_table(documents: DataFrame, rarity: np.ndarray, similarity: float) -> DataFrame:
    """``doc_id, row, number, line, size, even, odd, tokens`` of every line of ``doc_id, row, text`` that has a word.

    ``line`` is a 128-bit hash of its words. ``tokens`` has its rarest tokens,
    ``even`` and ``odd`` the parities of all of them. These columns are null
    where the task has given them for the same line before.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, seen = RangeHasher(), set()
        for batch in batches:
            for rows, numbers, lines in line_groups(batch["text"]):
                names = [xxhash.xxh3_128_digest(line) for line in lines]
                new = {name: i for i, name in enumerate(names) if name not in seen}
                seen.update(new)
                none = np.zeros(0, "int64")
                sizes, parities, starts, tokens = rarest_tokens(
                    [lines[i] for i in new.values()], hasher, rarity, similarity) \
                    if new else (none, (none, none), np.zeros(1, "int64"), none)
                place = np.full(len(lines), -1)
                place[list(new.values())] = np.arange(len(new))
                place, rows = pa.array(place, mask=place < 0), pa.array(rows)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(rows), batch["row"].take(rows), pa.array(numbers.astype("int32")),
                     pa.array(names, pa.binary()),
                     pa.array(sizes.astype("int32")).take(place), *(pa.array(half).take(place) for half in parities),
                     pa.ListArray.from_arrays(starts.astype("int32"), tokens).take(place)],
                    names=["doc_id", "row", "number", "line", "size", "even", "odd", "tokens"])
        release_memory()

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "row", "text").mapInArrow(
        describe, f"doc_id {kind}, row long, number int, line binary, size int, even long, odd long, tokens array<long>")


def least_and_most(tokens: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct token with its least ``low`` and most ``high``."""
    order = np.argsort(tokens)
    tokens = tokens[order]
    first = np.flatnonzero(np.diff(tokens, prepend=-1))
    return tokens[first], np.minimum.reduceat(low[order], first), np.maximum.reduceat(high[order], first)


def shared_tokens(lines: DataFrame, bucket_tokens: int = 400_000) -> DataFrame:
    """``token`` of every token that different lines of ``lines`` (``line, tokens``) have.

    A task folds its tokens, half a million at a time, to the least and most name of their lines before it sends them
    on, packed in one row for each bucket of tokens. So no token, however frequent, makes a bucket large.
    """
    count = lines.agg(F.sum(F.size("tokens"))).first()[0] or 0
    buckets = max(8, -(-count // bucket_tokens))

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, names, held = [], [], 0
        for batch in batches:
            lengths = batch["tokens"].value_lengths().to_numpy()
            some = np.frombuffer(b"".join(name[:8] for name in batch["line"].to_pylist()), "int64")
            names.append(np.repeat(some, lengths))
            tokens.append(batch["tokens"].flatten().to_numpy())
            held += len(tokens[-1])
            if held >= FOLD_TOKENS:
                yield dealt(np.concatenate(tokens), np.concatenate(names))
                tokens, names, held = [], [], 0
        if held:
            yield dealt(np.concatenate(tokens), np.concatenate(names))

    def dealt(tokens: np.ndarray, names: np.ndarray) -> pa.RecordBatch:
        tokens, low, high = least_and_most(tokens, names, names)
        folded = tokens, low, high - low  # mostly zeros, which take next to no space
        bucket = tokens % buckets
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.arange(buckets)), *(pa.array([column[order[a:b]].tobytes() for a, b in zip(cuts, cuts[1:])])
                                             for column in folded)], names=["bucket", "tokens", "low", "span"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        tokens, low, span = (np.frombuffer(b"".join(rows[name]), "int64") for name in ("tokens", "low", "span"))
        tokens, low, high = least_and_most(tokens, low, low + span)
        return pd.DataFrame({"token": tokens[low != high]})

    return lines.select("line", "tokens").mapInArrow(fold, "bucket long, tokens binary, low binary, span binary") \
        .groupBy("bucket").applyInPandas(compare, "token long")


def line_words(documents: DataFrame) -> DataFrame:
    """``line, words`` of each distinct line of a task."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for _, _, lines in line_groups(batch["text"]):
                new = {name: line for line in lines if (name := xxhash.xxh3_128_digest(line)) not in seen}
                seen.update(new)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(new), pa.binary()), pa.array(list(new.values()), pa.binary())],
                    names=["line", "words"])
        release_memory()

    return documents.select("text").mapInArrow(words, "line binary, words binary")


def jaccard(left: bytes, right: bytes) -> float:
    """Similarity of two lines' sets of shingles, from their words."""
    sets = []
    for words in (left.split(), right.split()):
        sets.append({tuple(words[i:i + SHINGLE_WORDS]) for i in range(max(1, len(words) - SHINGLE_WORDS + 1))})
    common = len(sets[0] & sets[1])
    return common / (len(sets[0]) + len(sets[1]) - common)


def may_match(similarity: float) -> Column:
    """Filters for a line and an ``other`` one that share a token at ``position`` and ``other.position``.

    Length and position: the tokens from the first one that they share must
    suffice for ``similarity``, and similar lines pass there at least. Parity:
    each differing bit stands for a token that only one of them has.
    """
    size, others = F.col("size"), F.col("other.size")
    rest = F.least(size - F.col("position"), others - F.col("other.position"))
    apart = sum(F.bit_count(F.col(half).bitwiseXOR(F.col(f"other.{half}"))) for half in ("even", "odd"))
    return (F.least(size, others) >= F.greatest(size, others) * similarity - 1e-6) \
        & (rest >= (size + others) * (similarity / (1 + similarity)) - 1e-6) \
        & (apart <= (size + others) * ((1 - similarity) / (1 + similarity)) + 1e-6)


def later_matches(postings: DataFrame, documents: DataFrame, similarity: float) -> DataFrame:
    """``line`` of every distinct line that is similar to an earlier one.

    ``postings`` has ``token, line, size, even, odd, position, first, copies`` for tokens
    that several lines share; ``first`` is the place where a line first
    occurs. Each token's list starts with the line that has most copies. That
    one is compared with all others first, which settles lists of two. Only lines without a match
    go on to the next ones, in growing steps until none is left. So a cluster of a thousand
    similar lines makes some thousand pairs, not a million.
    """
    listed = Window.partitionBy("token").orderBy(F.desc("copies"), "first", "line")
    so_far = listed.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = listed.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    described = F.struct("line", "size", "position", "first", "even", "odd")
    line, other = F.col("line"), F.col("other.line")
    later = F.when(F.col("first") > F.col("other.first"), F.struct(line.alias("line"), other.alias("other"))) \
        .when(F.col("first") < F.col("other.first"), F.struct(other.alias("line"), line.alias("other")))
    ranked = postings.select("token", "line", "size", "position", "first", "even", "odd",
                             (F.row_number().over(so_far) - 1).alias("rank"),
                             (F.count(F.lit(1)).over(whole) - 1).alias("last_rank"),
                             F.first(described).over(so_far).alias("other")) \
        .withColumn("pair", F.when(may_match(similarity), later)).drop("other")
    with narrow_batches(documents.sparkSession):
        ranked = materialize(ranked.where("pair is not null or last_rank > 1"), "ranked-lines")
    open_lines = ranked.where("rank > 0 and last_rank > 1").drop("pair")
    # A 64-bit hash makes a compact table to look up; the few lines that it lets through in error match nothing later.
    wanted = materialize(open_lines.select("line").union(ranked.where("pair is not null").select(
        F.explode(F.array("pair.line", "pair.other")))).select(F.xxhash64("line").alias("name")).distinct(), "wanted-lines")
    words = materialize(line_words(documents).withColumn("name", F.xxhash64("line")).join(
        broadcast_if_small(wanted), "name", "left_semi").drop("name").dropDuplicates(["line"]), "words")

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([jaccard(a, b) >= similarity - 1e-9 for a, b in zip(left, right)], dtype="bool")

    def matches(pairs: DataFrame) -> DataFrame:
        pairs = broadcast_if_small(materialize(pairs.distinct(), "line-pairs"))
        known = materialize(words.join(pairs, "line"), "line-pairs")
        return materialize(
            words.select(F.col("line").alias("other"), F.col("words").alias("others")).join(
                broadcast_if_small(known), "other")
            .where(similar("words", "others")).select("line").distinct(), "matched-lines")

    matched, low, high = [matches(ranked.where("pair is not null").select("pair.*"))], 1, 32
    open_lines = materialize(open_lines.join(matched[0], "line", "left_anti"), "open-lines")
    while not open_lines.isEmpty():
        others = ranked.where(F.col("rank").between(low, high - 1)).select("token", described.alias("other"))
        matched.append(matches(
            open_lines.join(others, "token").where((F.col("first") > F.col("other.first")) & may_match(similarity))
            .select("line", F.col("other.line").alias("other"))))
        open_lines = materialize(open_lines.where(F.col("last_rank") >= high).join(matched[-1], "line", "left_anti"),
                                 "open-lines")
        low, high = high, high * 32
    return reduce(DataFrame.unionByName, matched).distinct()


def remove_repeated_lines(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``documents`` with ``text`` freed of lines that match an earlier line, plus ``removed_lines``.

    Earlier means a smaller ``doc_id``, or a line further up in the same
    document. Lines match when the Jaccard similarity of their sets of
    five-word shingles is ``similarity`` or more; a shorter line matches its exact words only. Case
    and white space don't count, and lines without words stay. Rows that
    repeat a ``doc_id`` and its text are treated as one document. Different texts that share an id are
    documents of their own, in a fixed order; so are all rows without an id, which come first. A document
    whose lines all go keeps its row, with an empty text; a null text stays null.
    """
    bound_text_batches(documents.sparkSession)
    row = unused_name(documents, "row")
    keyed = with_row_key(documents, row)
    lines = materialize(line_table(keyed.select("doc_id", F.col(row).alias("row"), "text"), token_rarity(documents),
                                   similarity), "lines")
    place, place_hash = F.struct("doc_id", "row", "number"), F.xxhash64("doc_id", "row", "number")
    described = lines.where("tokens is not null")
    with narrow_batches(documents.sparkSession):
        firsts = materialize(lines.groupBy("line").agg(
            F.min(place).alias("first"), F.count(F.lit(1)).alias("copies"),
            F.min(F.when(F.col("size").isNotNull(), place_hash)).alias("described")), "first-lines")
        shared = broadcast_if_small(materialize(shared_tokens(described), "shared-tokens"))
    # Several tasks may have described a line; one description is enough.
    postings = described.select("line", "size", "even", "odd", place_hash.alias("place"),
                                F.posexplode("tokens").alias("position", "token")) \
        .join(shared, "token", "left_semi").join(firsts, "line").where("place = described")
    near = later_matches(postings, documents, similarity).withColumn("near", F.lit(True))
    classes = materialize(firsts.where("copies > 1").select("line", "first").join(near, "line", "full"), "line-classes")
    owner, owner_row, gone = (unused_name(keyed, name) for name in ("removed_from", "removed_row", "removed_numbers"))
    removed = lines.select("doc_id", "row", "number", "line").join(classes, "line") \
        .where(F.col("near") | (place != F.col("first"))) \
        .groupBy(F.col("doc_id").alias(owner), F.col("row").alias(owner_row)).agg(F.collect_set("number").alias(gone))
    removed = broadcast_if_small(materialize(removed, "removed-lines"))

    def without_gone(every: Column) -> Column:
        staying = F.array_except(F.sequence(F.lit(0), F.size(every) - 1), gone)
        return F.array_join(F.transform(staying, lambda number: F.get(every, number)), "\n")

    # As the only element of an array, the lines are split off once and not again for each line that stays.
    split_once = F.array(F.split("text", "\n", -1))
    cleaned = F.when(F.col(gone).isNull(), F.col("text")).otherwise(F.get(F.transform(split_once, without_gone), F.lit(0)))
    joined = keyed.join(removed, F.col("doc_id").eqNullSafe(F.col(owner)) & (F.col(row) == F.col(owner_row)), "left")
    return joined.withColumn("text", cleaned).select(
        *documents.columns, F.coalesce(F.size(gone), F.lit(0)).alias(unused_name(documents, "removed_lines")))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones, and how many it lost."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(documents)
