"""Exact top-k search by inner product with a vector-approximation file.

Every component of a vector is cut to a coarse cell.  Cells alone bound the score of a
query with every vector.  Vectors are then read exactly in the order of their bounds, until
no unread vector can still be among the k best.

Vectors and queries are dealt into blocks, and every pair of blocks is one piece of work, so
no task holds more than two blocks, however many queries there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A cell spans this many neighbouring integers of a component, as a power of two.
CELL_BITS = 1
VECTORS_PER_BLOCK, QUERIES_PER_BLOCK = 16384, 512


def _matrix(column: pa.ChunkedArray, dims: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def search_block(queries: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, the vectors that may be among its k best, with their exact scores."""
    cells = (vectors >> CELL_BITS).astype(np.float64)
    width = float((1 << CELL_BITS) - 1)
    q = queries.astype(np.float64)
    bounds = (q @ cells.T) * (1 << CELL_BITS) + width * q.clip(min=0).sum(1, keepdims=True)
    bounds += 1e-12 * (np.abs(q).sum(1, keepdims=True) * (np.abs(cells).max(initial=0) + 1) * (1 << CELL_BITS))  # rounding
    found = []
    for query, bound in zip(queries, bounds):
        read = 4 * k
        while True:
            if read >= len(bound):
                near, rest = np.arange(len(bound)), -np.inf
            else:
                parted = np.argpartition(-bound, read)
                near, rest = parted[:read], bound[parted[read]]
            scores = vectors[near] @ query
            if rest == -np.inf or np.partition(scores, -k)[-k] > rest:
                break
            read *= 4
        found.append((near, scores))
    return found


def top_k(vectors: DataFrame, queries: DataFrame, k: int, *, key: str = "vec_id") -> DataFrame:
    """(query_id, rank, key, score): the k vectors with the highest scores for each query.

    Both tables have the columns ``key`` and ``vector`` (array of long); queries are
    compared with all vectors of the same length but the one with their own key.  Ties go
    to the smaller key.  There are fewer than k rows if there are fewer such vectors.
    """
    # of equal vectors only the smallest keys can be needed
    by_key = Window.partitionBy("vector").orderBy("key")
    kept = vectors.select(F.col(key).alias("key"), "vector").withColumn("copy", F.row_number().over(by_key)).where(F.col("copy") <= k + 1)
    distinct = kept.groupBy("vector").agg(F.sort_array(F.collect_list("key")).alias("keys"))
    n_vectors, n_queries = vectors.count(), queries.count()
    data_blocks, query_blocks = n_vectors // VECTORS_PER_BLOCK + 1, n_queries // QUERIES_PER_BLOCK + 1

    def dealt(rows: DataFrame, own: str, n_own: int, other: str, n_other: int, by: str) -> DataFrame:
        return rows.select(
            "*",
            F.size("vector").alias("dims"),
            F.pmod(F.xxhash64(by), F.lit(n_own)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other),
        )

    blocks = ["dims", "data_block", "query_block"]
    left = dealt(queries.select(F.col(key).alias("query_id"), "vector"), "query_block", query_blocks, "data_block", data_blocks, "query_id")
    right = dealt(distinct, "data_block", data_blocks, "query_block", query_blocks, "vector")

    def search(some_queries: pa.Table, some_vectors: pa.Table) -> pa.Table:
        ids, best, scores = [], [], []
        if some_queries.num_rows and some_vectors.num_rows:
            dims = some_queries["dims"][0].as_py()
            keys = some_vectors["keys"].combine_chunks()
            starts, all_keys = keys.offsets.to_numpy(), keys.values.to_numpy()
            found = search_block(_matrix(some_queries["vector"], dims), _matrix(some_vectors["vector"], dims), k + 1)
            for query, (near, exact) in zip(some_queries["query_id"].to_pylist(), found):
                copies = starts[near + 1] - starts[near]
                each = np.repeat(exact, copies)
                own = all_keys[np.concatenate([np.arange(starts[i], starts[i + 1]) for i in near])]
                each, own = each[own != query], own[own != query]
                order = np.lexsort((own, -each))[:k]
                ids.append(np.full(len(order), query))
                best.append(own[order])
                scores.append(each[order])
        join = lambda parts: pa.array(np.concatenate(parts) if parts else [], pa.int64())
        return pa.table([join(ids), join(best), join(scores)], ["query_id", "key", "score"])

    partial = left.groupBy(*blocks).cogroup(right.groupBy(*blocks)).applyInArrow(search, "query_id long, key long, score long")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "key")
    ranked = partial.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("key").alias(key), "score")


def integer_vectors(embeddings: DataFrame, scale: int = 64, *, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(key, vector) with every component turned into floor(scale * x).

    Vectors that are null, empty, or hold a null or non-finite component are left out.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = embeddings.where((F.size(vector) > 0) & F.forall(vector, finite))
    return whole.select(key, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
