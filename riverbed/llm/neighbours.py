"""Exact top-k inner products of integer vectors from an impact-ordered index.

Vectors are indexed in blocks.  Each dimension keeps its postings in descending
order of magnitude; a query takes the segments of all dimensions in descending
order of their impact on its score, and stops once what is left cannot bring
any vector but a few into the top k.  Those few are scored again exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.sources.tables import read_table

BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 65_536
LARGEST_LONG = (1 << 63) - 1

_whole_numbers = np.vectorize(int, otypes=[object])


def inner_products(table: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Each row's product with the query, in whole numbers; beyond the range of a long it counts as its end."""
    if len(table) and float(np.abs(table.astype(np.float64)).max(axis=0) @ np.abs(query.astype(np.float64))) >= 1 << 62:
        exact = _whole_numbers(table) @ _whole_numbers(query)
        return np.array([max(-LARGEST_LONG, min(LARGEST_LONG, x)) for x in exact], np.int64)
    return table.astype(np.int64) @ query.astype(np.int64)


class ImpactIndex:
    """Postings of a block of vectors (rows of whole numbers) by dimension and descending magnitude."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        order = np.argsort(-np.abs(vectors), axis=0, kind="stable")
        self._rows = np.ascontiguousarray(order.T)
        self._values = np.ascontiguousarray(np.take_along_axis(vectors, order, axis=0).T).astype(np.int64)
        self._magnitudes = -np.abs(self._values)  # ascending, for binary search

    def candidates(self, query: np.ndarray, k: int) -> np.ndarray:
        """Rows that may be among the k highest scores; no other row can be."""
        n, weights = len(self.vectors), np.abs(query)
        # products that may not fit 64 bits prove nothing
        wide = float(weights @ -self._magnitudes[:, :1].astype(np.float64).sum(axis=1)) >= 1 << 60 if n else False
        if k >= n or wide or not weights.any():
            return np.arange(n)
        scores, done = np.zeros(n, np.int64), np.zeros(len(query), np.int64)
        level = int((weights * -self._magnitudes[:, 0]).max())
        while True:
            level = level // 2 if level > 64 else 0
            rest = 0
            for d in np.flatnonzero(weights).tolist():
                # the segments of this dimension whose impact is above the level
                end = int(np.searchsorted(self._magnitudes[d], -(level // int(weights[d])), side="left"))
                if end > done[d]:
                    scores[self._rows[d, done[d]:end]] += query[d] * self._values[d, done[d]:end]
                    done[d] = end
                if end < n:
                    rest -= int(weights[d]) * int(self._magnitudes[d, end])
            # what is left moves each score by at most ``rest`` either way
            possible = np.flatnonzero(scores >= np.partition(scores, n - k)[n - k] - 2 * rest)
            if rest == 0 or len(possible) <= max(4 * k, n // 64):
                return possible


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k highest scores of each query.

    Both tables have vec_id and ``values`` (array of int or long).  Scores beyond
    the range of a long count as its ends.  Ties go to the smaller vec_id; a row never finds rows of its own id; only vectors of equal
    length are compared; null ids take no part; of queries that repeat an id the
    least vector counts.  Blocks of queries meet blocks of vectors, each pair in
    a task of bounded size.
    """
    queries = queries.where("vec_id is not null").groupBy("vec_id").agg(F.min("values").alias("values"))
    vectors = vectors.where("vec_id is not null").select("vec_id", "values")
    n_queries = max(1, -(-queries.count() // BLOCK_QUERIES))
    n_vectors = max(1, -(-vectors.count() // BLOCK_VECTORS))

    def dealt(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return rows.select("vec_id", "values", F.size("values").alias("width"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))

    def search(asked: pa.Table, indexed: pa.Table) -> pa.Table:
        out = [(np.empty(0, np.int64),) * 3]
        if len(asked) and len(indexed):
            width = asked["width"][0].as_py()
            table, lines = (t["values"].combine_chunks().flatten().to_numpy().reshape(len(t), width)
                            for t in (indexed, asked))
            ids, index = indexed["vec_id"].to_numpy(), ImpactIndex(table)
            for query_id, query in zip(asked["vec_id"].to_pylist(), lines.astype(np.int64)):
                own = int((ids == query_id).sum())
                rows = index.candidates(query, k + own)
                rows = rows[ids[rows] != query_id]
                scores = inner_products(table[rows], query)
                best = np.lexsort((ids[rows], -scores))[:k]
                out.append((np.full(len(best), query_id), ids[rows][best], scores[best]))
        return pa.table([np.concatenate(x).astype(np.int64) for x in zip(*out)], ["query_id", "vec_id", "score"])

    keys = ["width", "vectors", "queries"]
    found = dealt(queries, "queries", n_queries, "vectors", n_vectors).groupBy(keys).cogroup(
        dealt(vectors, "vectors", n_vectors, "queries", n_queries).groupBy(keys)).applyInArrow(
        search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others, on a grid of 1/256."""
    vectors = read_table(spark, sf_dir, "embeddings").where(usable("embedding")).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("values"))
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, 5)
