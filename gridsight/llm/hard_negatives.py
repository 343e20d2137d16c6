"""Mine hard negatives: rows of other labels that score nearly as high as an anchor's own kind.

Every vector's norm and its angles to a few reference directions are stored.  If two vectors
lie at the angles p and q from one direction, the angle between them lies between |p - q| and
p + q.  Over all directions this gives an interval of the cosine, and with the norms one of
the score, widened for rounding.  Only pairs whose interval reaches into the wanted range of
scores are scored exactly, in whole numbers.

Anchors and vectors are dealt into blocks, and every pair of blocks is one piece of work, so
no task holds more than two blocks, however many anchors there are.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that serve as reference directions.
DIRECTIONS = 16
VECTORS_PER_BLOCK, ANCHORS_PER_BLOCK = 16384, 2048
#: Room for rounding: of an angle in radians, and of a score as a share of the norms' product.
ANGLE_ERROR, SCORE_ERROR = 1e-6, 1e-9


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def described(vectors: DataFrame) -> DataFrame:
    """``vectors`` with ``norm`` and ``angles``, the angles to the reference directions.

    The directions are rows picked by a hash of their keys; any choice gives right results.
    For vectors of another length they are cut or repeated.
    """
    picked = vectors.orderBy(F.xxhash64("key"), "key").limit(DIRECTIONS).collect()
    directions = [np.array(row["vector"], float) for row in picked]

    @F.arrow_udf("norm double, angles array<double>")
    def describe(column: pa.Array) -> pa.Array:
        sizes = column.value_lengths().to_numpy(zero_copy_only=False)
        norms, angles = np.zeros(len(column)), np.zeros((len(column), len(directions)))
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            x = _matrix(column.take(pa.array(rows)), size).astype(float)
            to = np.array([np.resize(d, size) for d in directions]).reshape(-1, size)
            norms[rows] = np.linalg.norm(x, axis=1)
            scale = norms[rows][:, None] * np.linalg.norm(to, axis=1)
            angles[rows] = np.arccos(np.clip(np.divide(x @ to.T, scale, where=scale > 0, out=np.zeros_like(scale)), -1, 1))
        ends = np.arange(len(column) + 1, dtype=np.int32) * len(directions)
        return pa.StructArray.from_arrays([pa.array(norms), pa.ListArray.from_arrays(pa.array(ends), pa.array(angles.ravel()))], ["norm", "angles"])

    return vectors.withColumn("d", describe("vector")).select(*vectors.columns, "d.norm", "d.angles")


def score_bounds(norm: float, angles: np.ndarray, norms: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest score that a vector can have with each of the others."""
    near = np.abs(others - angles).max(1, initial=0.0) - ANGLE_ERROR
    total = others + angles
    far = np.minimum(total, 2 * np.pi - total).min(1, initial=np.pi) + ANGLE_ERROR
    product = norm * norms
    room = product * SCORE_ERROR
    return product * np.cos(np.minimum(far, np.pi)) - room, product * np.cos(np.maximum(near, 0.0)) + room


def nearest_of_label(anchor: dict, rows: dict, k: int) -> list[tuple[int, int, int]]:
    """(key, score, rank) of the k highest scores among rows of the anchor's label."""
    own = np.flatnonzero((rows["label"] == anchor["label"]) & (rows["key"] != anchor["key"]))
    low, high = score_bounds(anchor["norm"], anchor["angles"], rows["norm"][own], rows["angles"][own])
    if len(own) > k:  # k rows score at least this much
        own = own[high >= np.partition(low, -k)[-k]]
    scores = rows["vector"][own] @ anchor["vector"]
    best = np.lexsort((rows["key"][own], -scores))[:k]
    return [(int(rows["key"][own[i]]), int(scores[i]), 0) for i in best]


def within_range(anchor: dict, rows: dict, k: int, low_share: int, high_share: int) -> list[tuple[int, int, int]]:
    """(key, score, positive's score) of the k highest scores of other labels in each positive's range."""
    found = []
    low, high = score_bounds(anchor["norm"], anchor["angles"], rows["norm"], rows["angles"])
    other = rows["label"] != anchor["label"]
    for positive in sorted({p for p in anchor["positives"] if p >= 0}):
        least, most = low_share * positive / 100, high_share * positive / 100
        reach = other & (high >= least - 1) & (low <= most + 1)
        inside = low[other & (low >= least) & (high <= most)]
        if len(inside) >= k:  # k rows in the range score at least this much
            reach &= high >= np.partition(inside, -k)[-k]
        at = np.flatnonzero(reach)
        scores = rows["vector"][at] @ anchor["vector"]
        fits = (low_share * positive <= 100 * scores) & (100 * scores <= high_share * positive)
        at, scores = at[fits], scores[fits]
        best = np.lexsort((rows["key"][at], -scores))[:k]
        found += [(int(rows["key"][at[i]]), int(scores[i]), positive) for i in best]
    return found


def _search(anchors: DataFrame, vectors: DataFrame, sizes: tuple[int, int], find: Callable[[dict, dict], list]) -> DataFrame:
    """(anchor_id, key, score, of): what ``find`` gives for each anchor and block of vectors of its length."""
    data_blocks, anchor_blocks = sizes[0] // VECTORS_PER_BLOCK + 1, sizes[1] // ANCHORS_PER_BLOCK + 1

    def dealt(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        block = F.pmod(F.xxhash64("key"), F.lit(n_own)).cast("int")
        fresh = (F.col(c).alias(c) for c in rows.columns)  # both sides may come from one table
        return rows.select(*fresh, F.size("vector").alias("dims"), block.alias(own), F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))

    blocks = ["dims", "data_block", "anchor_block"]
    left = dealt(anchors, "anchor_block", anchor_blocks, "data_block", data_blocks)
    right = dealt(vectors, "data_block", data_blocks, "anchor_block", anchor_blocks)

    def columns(rows: pa.Table) -> dict:
        dims, width = rows["dims"][0].as_py(), len(rows["angles"][0])
        plain = {name: rows[name].to_numpy() for name in ("key", "label", "norm")}
        return plain | {"vector": _matrix(rows["vector"], dims), "angles": _matrix(rows["angles"], width)}

    def search(some_anchors: pa.Table, some_vectors: pa.Table) -> pa.Table:
        found = []
        if some_anchors.num_rows and some_vectors.num_rows:
            every, rows = columns(some_anchors), columns(some_vectors)
            positives = some_anchors["positives"].to_pylist() if "positives" in some_anchors.column_names else None
            for i, key in enumerate(every["key"].tolist()):
                anchor = {name: values[i] for name, values in every.items()} | {"positives": positives and positives[i]}
                found += [(key, *hit) for hit in find(anchor, rows)]
        values = np.array(found, np.int64).reshape(-1, 4)
        return pa.table([pa.array(values[:, i]) for i in range(4)], ["anchor_id", "key", "score", "of"])

    return left.groupBy(*blocks).cogroup(right.groupBy(*blocks)).applyInArrow(search, "anchor_id long, key long, score long, of long")


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, *, positives: int = 5, negatives: int = 10, low_share: int = 30, high_share: int = 90
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for training in contrast.

    Both tables have ``key`` (unique long), ``label`` and ``vector`` (array of long); rows
    with a null are left out, and only vectors of one length are compared.  An anchor's positives are the
    ``positives`` other rows of its label with the highest inner products.  For each of them
    the ``negatives`` best rows of other labels are listed whose score lies between
    ``low_share`` and ``high_share`` percent of the positive's.  Ties go to the smaller key.
    """
    whole = lambda rows: rows.select("key", F.col("label").cast("long").alias("label"), "vector").dropna()
    rows = described(whole(vectors))
    chosen = rows.join(whole(anchors).select("key"), "key", "left_semi")
    sizes = vectors.count(), anchors.count()

    def best(found: DataFrame, by: list[str], k: int) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc("score"), "key")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    own = best(_search(chosen, rows, sizes, lambda a, r: nearest_of_label(a, r, positives)), ["anchor_id"], positives)
    known = own.groupBy(F.col("anchor_id").alias("key")).agg(F.collect_list("score").alias("positives"))
    ranges = lambda a, r: within_range(a, r, negatives, low_share, high_share)
    others = best(_search(chosen.join(known, "key"), rows, sizes, ranges), ["anchor_id", "of"], negatives)
    pairs = own.select("anchor_id", F.col("key").alias("positive_id"), F.col("score").alias("of"))
    return pairs.join(others, ["anchor_id", "of"]).select(
        *("anchor_id", "positive_id", "rank"),
        F.col("key").alias("negative_id"),
        F.col("of").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
