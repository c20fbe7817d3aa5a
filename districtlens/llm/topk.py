"""Exact top-k search by inner product, one term at a time over posting lists."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from districtlens.session import materialize

BLOCK_SCHEMA = "ids array<long>, terms array<int>, starts array<int>, rows array<int>, weights array<long>"


def posting_blocks(vectors: DataFrame, block_rows: int) -> DataFrame:
    """``vectors`` (``vec_id``, ``weights`` by term) as blocks of posting lists.

    A block covers up to ``block_rows`` vectors in the order of their ids.
    ``terms`` are its terms; the postings of the i-th are ``rows`` and
    ``weights`` from ``starts[i]`` to ``starts[i + 1]``. Zero weights have none.
    """

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, count = [], 0
        for batch in batches:
            waiting, count = [*waiting, batch], count + len(batch)
            while count >= block_rows:
                rows = pd.concat(waiting)
                yield block(rows[:block_rows])
                waiting, count = [rows[block_rows:]], count - block_rows
        if count:
            yield block(pd.concat(waiting))

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        lengths = rows["weights"].map(len).to_numpy()
        weights = np.concatenate([np.asarray(w, dtype="int64") for w in rows["weights"]])
        owner = np.repeat(np.arange(len(rows)), lengths)
        term = np.arange(len(weights)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        some = np.flatnonzero(weights)
        some = some[np.argsort(term[some], kind="stable")]
        terms, starts = np.unique(term[some], return_index=True)
        return pd.DataFrame([{
            "ids": rows["vec_id"].to_numpy(), "terms": terms.astype("int32"),
            "starts": np.append(starts, len(some)).astype("int32"), "rows": owner[some].astype("int32"),
            "weights": weights[some]}])

    return vectors.select("vec_id", "weights").mapInPandas(build, BLOCK_SCHEMA)


def scores(queries: pd.Series, block: pd.Series, first: int, last: int) -> np.ndarray:
    """Scores of a block's vectors (down) for the queries ``first`` to ``last - 1`` of another block (across).

    Starts from a dense array of zeros. For each term that both sides have, the
    postings, weighted by every query, are added at the rows they name.
    """
    most = max(map(lambda side: int(np.abs(side["weights"]).max(initial=0)), (queries, block)))
    exact = "int32" if most ** 2 * max(1, len(block["terms"])) < 1 << 31 else "int64"
    total = np.zeros((len(block["ids"]), last - first), dtype=exact)
    asked = {term: i for i, term in enumerate(queries["terms"])}
    for i, term in enumerate(block["terms"]):
        if (j := asked.get(term)) is None:
            continue
        own = slice(queries["starts"][j], queries["starts"][j + 1])
        among = (queries["rows"][own] >= first) & (queries["rows"][own] < last)
        weight = np.zeros(last - first, dtype=exact)
        weight[queries["rows"][own][among] - first] = queries["weights"][own][among]
        posted = slice(block["starts"][i], block["starts"][i + 1])
        total[block["rows"][posted]] += block["weights"][posted].astype(exact)[:, None] * weight
    return total


def best_rows(column: np.ndarray, k: int) -> np.ndarray:
    """Rows with the ``k`` highest values, highest first, ties to the smaller row."""
    if len(column) > k:
        least = np.partition(column, len(column) - k)[len(column) - k]
        above, ties = np.flatnonzero(column > least), np.flatnonzero(column == least)
        rows = np.concatenate([above, ties[:k - len(above)]])
    else:
        rows = np.arange(len(column))
    return rows[np.lexsort((rows, -column[rows].astype("int64")))]


def top_k(vectors: DataFrame, is_query: Column, k: int, block_rows: int = 8192,
          query_rows: int = 1024) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` best rows for each row that ``is_query`` picks.

    ``vectors`` has ``vec_id`` and ``weights``, an array with a whole number
    for each term. Every row is scored for every query, but those with the
    query's own id. Ties go to the smaller id. Blocks of queries meet blocks of
    rows, so a task holds one of each whatever the table's size; each keeps
    its ``k`` best, and these are merged. Repeated rows are candidates of their own,
    and a repeated query is answered once. An id with different vectors is a query for each.
    Rows without an id take no part.
    """
    vectors = vectors.where("vec_id is not null")
    blocks = materialize(posting_blocks(vectors, block_rows), "postings")
    asked = materialize(posting_blocks(vectors.where(is_query).distinct(), query_rows)
                        .withColumn("query_block", F.monotonically_increasing_id()), "queries")
    pairs = asked.select("query_block", F.struct("ids", "terms", "starts", "rows", "weights").alias("queries")) \
        .crossJoin(blocks.select(F.struct("ids", "terms", "starts", "rows", "weights").alias("block")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, queries, block in zip(batch["query_block"], batch["queries"], batch["block"]):
                ids, step = np.asarray(block["ids"]), 128
                for first in range(0, len(queries["ids"]), step):
                    own = np.asarray(queries["ids"][first:first + step])
                    total = np.ascontiguousarray(scores(queries, block, first, first + len(own)).T)
                    found = []
                    for i, (query, column) in enumerate(zip(own, total)):
                        low, high = np.searchsorted(ids, [query, query + 1])
                        others = np.delete(np.arange(len(ids)), slice(low, high)) if high > low else None
                        rows = best_rows(column if others is None else column[others], k)
                        rows = rows if others is None else others[rows]
                        found.append(pd.DataFrame({
                            "query_block": name, "query_row": first + i, "query_id": query, "vec_id": ids[rows],
                            "score": column[rows].astype("int64")}))
                    yield pd.concat(found)

    best = Window.partitionBy("query_block", "query_row").orderBy(F.col("score").desc(), "vec_id")
    return pairs.mapInPandas(search, "query_block long, query_row int, query_id long, vec_id long, score long") \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best rows by inner product for every twentieth id of ``embeddings``.

    Components count as ``floor(64 * x)``. Vectors that are null, or hold a
    null or a value that isn't finite, take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").where(finite) \
        .select("vec_id", whole.alias("weights"))
    return top_k(vectors, F.col("vec_id") % 20 == 0, k=20)
