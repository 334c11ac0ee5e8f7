"""Exact nearest vectors by inner product, term at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERIES_PER_BLOCK = 512
ROWS_PER_BLOCK = 4096
QUERIES_AT_ONCE = 32
SCHEMA = "query_id long, vec_id long, score long"


def integer_vectors(frame: DataFrame, row_id: str = "vec_id", vector: str = "embedding", scale: int = 64) -> DataFrame:
    """(id, weights) with ``floor(scale * x)`` for each component.

    Rows whose id or vector is null, and vectors with null or non-finite
    components, are left out. Repeated rows count once; if an id has different
    vectors, the smallest one counts.
    """
    whole = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    weights = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return (frame.filter(F.col(row_id).isNotNull() & F.col(vector).isNotNull() & F.coalesce(whole, F.lit(False)))
            .select(F.col(row_id).cast("long").alias("id"), weights.alias("weights"))
            .groupBy("id").agg(F.min("weights").alias("weights")))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their weights; shorter vectors are filled up with zeros."""
    table = table.sort_by("id")
    lists = table["weights"].combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(table), int(lengths.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return table["id"].to_numpy(), matrix


def block_scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of all queries with all rows, one term (component) after the other.

    Each term's posting list holds the rows with a weight there; the queries
    that use the term add their weighted postings to the dense scores. A term
    that most rows have is added as a whole, which spares looking up places.
    A few queries at a time keep their scores in the processor's cache.
    """
    terms = min(queries.shape[1], rows.shape[1])
    bound = int(np.abs(queries).max(initial=0)) * int(np.abs(rows).max(initial=0)) * terms
    kind = np.int32 if bound < 2**31 else np.int64
    queries, columns = queries.astype(kind), np.ascontiguousarray(rows.T.astype(kind))
    postings = [np.flatnonzero(columns[term]) for term in range(terms)]
    scores = np.zeros((len(queries), len(rows)), kind)
    added = np.empty((QUERIES_AT_ONCE, len(rows)), kind)
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        some, own = queries[start:start + QUERIES_AT_ONCE], scores[start:start + QUERIES_AT_ONCE]
        for term in range(terms):
            if 2 * len(postings[term]) > len(rows):
                own += np.multiply(some[:, term, None], columns[term], out=added[:len(some)])
            elif len(postings[term]):
                users = np.flatnonzero(some[:, term])
                own[np.ix_(users, postings[term])] += some[users, term, None] * columns[term, postings[term]]
    return scores


def best_of_block(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(query, row) places of the ``k`` highest scores of each query; ties go to earlier rows."""
    if scores.shape[1] <= k:
        return tuple(x.ravel() for x in np.indices(scores.shape))
    least = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k, None]
    above, ties = scores > least, scores == least
    room = k - above.sum(axis=1, keepdims=True)
    return np.nonzero(above | ties & (np.cumsum(ties, axis=1) <= room))


def top_k(frame: DataFrame, k: int = 20, every: int = 20, row_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` best rows for each query: ``query_id, rank, vec_id, score``.

    Queries are the rows whose id is divisible by ``every``; their candidates
    are all rows but their own. Both are cut into blocks of bounded size, and
    each pair of blocks is scored by one task; the best of all blocks are
    merged. Ties go to the smaller id. See ``integer_vectors`` for nulls and
    repeated rows; an empty table gives no rows.
    """
    vectors = integer_vectors(frame, row_id, vector).checkpoint()
    queries = vectors.filter(F.col("id") % every == 0)
    query_blocks = max(1, -(-queries.count() // QUERIES_PER_BLOCK))
    row_blocks = max(1, -(-vectors.count() // ROWS_PER_BLOCK))
    block = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks))
    each = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    left = queries.select("*", block(query_blocks).alias("queries"), each(row_blocks).alias("rows"))
    right = vectors.select("*", block(row_blocks).alias("rows"), each(query_blocks).alias("queries"))

    def score(queries: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(queries) or not len(rows):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        query_ids, weights = _matrix(queries)
        row_ids, postings = _matrix(rows)
        scores = block_scores(weights, postings)
        # One more than k, as a query's own row may be among them.
        at, found = best_of_block(scores, k + 1)
        return pa.table({"query_id": query_ids[at], "vec_id": row_ids[found], "score": scores[at, found].astype(np.int64)})

    keys = ["queries", "rows"]
    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(score, SCHEMA)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (best.filter(F.col("query_id") != F.col("vec_id")).withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
