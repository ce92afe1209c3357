"""Approximate search for nearest vectors by counting collisions.

Every vector is projected onto a few random directions, and the projections of
each direction are sorted. A query looks at a window around its own projection
in each of these arrays. Vectors that lie in enough of the windows are compared
with the query exactly. The windows of all directions grow together, step by
step, until a vector as near as the best ones found would hardly be missed.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors, and queries, that meet in one task at most.
SHARD = 1 << 16
QUERIES = 1 << 14
#: Random directions, and the share of their windows that a vector must lie in.
DIRECTIONS = 16
THRESHOLD = 0.6
#: The chance that a vector as near as the last one returned has been compared.
FOUND = 0.9
#: How much wider the windows are at each step.
GROWTH = 1.25
STEPS = 16
#: Queries whose windows are found together.
TOGETHER = 256


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, found: float = FOUND, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with about the largest inner products for each row of ``queries``, itself left out.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner
    product of the vectors in double precision; equal scores go to the smaller
    id, and there are fewer rows if there are fewer candidates. Scores are exact;
    a true neighbour is missed with a chance of about ``1 - found`` or less.

    Vectors that are null, empty, zero or hold a null or a component that is
    not finite take no part, nor do rows without an id. Vectors are compared with
    those of the same length. Of rows that repeat an id, the one with the
    smallest vector counts. Equal vectors are compared together, however many
    they are. Other columns are ignored.
    """

    def whole(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
        fine = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf")))) & F.exists("v", lambda x: x != 0)
        return rows.where(F.col("id").isNotNull()).where(fine).groupBy("id").agg(F.min("v").alias("v"))

    vectors, queries = whole(vectors), whole(queries)
    shards, asked = max(1, -(-vectors.count() // SHARD)), queries.count()
    # more blocks of queries than memory asks for, if cores would stay idle; each query is searched alone
    idle = -(-vectors.sparkSession.sparkContext.defaultParallelism // shards)
    blocks = max(1, -(-asked // QUERIES), min(idle, asked // 256))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = vectors.select("id", "v", F.lit(False).alias("asks"), own(shards).alias("shard"), each(blocks).alias("block")).unionByName(
        queries.select("id", "v", F.lit(True).alias("asks"), each(shards).alias("shard"), own(blocks).alias("block"))
    )
    best = dealt.withColumn("width", F.size("v")).groupBy("shard", "block", "width").applyInArrow(
        lambda table: _searched(table, k, found), "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _searched(table: pa.Table, k: int, found: float) -> pa.Table:
    asks = table["asks"].to_numpy()
    ids = table["id"].to_numpy()
    matrix = table["v"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    index = CollisionIndex(ids[~asks], matrix[~asks])
    results = index.search(ids[asks], matrix[asks], k, found)
    return pa.table({
        "query_id": pa.array(np.repeat(ids[asks], [len(x[0]) for x in results])),
        "vec_id": pa.array(np.concatenate([np.zeros(0, np.int64), *[x[0] for x in results]])),
        "score": pa.array(np.concatenate([np.zeros(0), *[x[1] for x in results]])),
    })


class CollisionIndex:
    """Vectors as one sorted array of projections per direction.

    A further component gives all vectors the length of the longest one, so that
    the largest inner products belong to the smallest distances.
    """

    def __init__(self, ids: np.ndarray, matrix: np.ndarray, directions: int = DIRECTIONS):
        self.ids, self.matrix = ids, matrix
        squares = (matrix**2).sum(axis=1)
        self.length = np.sqrt(squares.max(initial=0))
        rest = np.sqrt(np.maximum(self.length**2 - squares, 0))
        self.directions = np.random.default_rng(directions).standard_normal((matrix.shape[1] + 1, directions))
        keys = np.column_stack([matrix, rest]) @ self.directions
        self.order = np.argsort(keys, axis=0, kind="stable").T.astype(np.int32)
        self.keys = np.take_along_axis(keys.T, self.order, axis=1)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, found: float) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and inner products of about the ``k`` best vectors for each query, the one with its own id left out."""
        n, count = len(self.ids), self.directions.shape[1]
        if not n:
            return [(self.ids, np.zeros(0))] * len(queries)
        enough = int(np.ceil(THRESHOLD * count))
        reach = 1 / _width_for(count, enough, found)
        widest = 2 * self.length / reach
        widths = [widest / GROWTH**step for step in range(STEPS, -1, -1)]
        out = []
        for first in range(0, len(queries), TOGETHER):
            some = queries[first : first + TOGETHER]
            sizes = np.sqrt((some**2).sum(axis=1, keepdims=True))
            # queries as long as the vectors; that changes no order
            centres = (some * (self.length / sizes) @ self.directions[:-1]).T
            windows = np.array([
                [(np.searchsorted(keys, at - width), np.searchsorted(keys, at + width, side="right")) for keys, at in zip(self.keys, centres, strict=True)]
                for width in widths
            ])
            for q, (own, query, size) in enumerate(zip(query_ids[first : first + TOGETHER], some, sizes[:, 0], strict=True)):
                # a distance follows from the inner product, as both vectors have the same length
                stops = [self.length * size * (1 - (reach * width / self.length) ** 2 / 2) for width in widths]
                rows, scores = self._compared(query, self.ids == own, windows[..., q].tolist(), stops, enough, k)
                if len(rows) > k:  # leave those whose place rounding may decide
                    rows = rows[scores >= np.partition(scores, len(scores) - k)[len(scores) - k] - 1e-9 * self.length * size]
                scores = (self.matrix[rows] * query).sum(axis=1)  # the same for equal vectors
                best = np.lexsort((self.ids[rows], -scores))[:k]
                out.append((self.ids[rows[best]], scores[best]))
        return out

    def _compared(
        self, query: np.ndarray, done: np.ndarray, windows: list, stops: list[float], enough: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Rows that lie in ``enough`` windows, and their rounded inner products; windows grow until ``k`` reach the stop of their width."""
        hits = np.zeros(len(done), np.int32)
        rows, scores = np.zeros(0, np.int64), np.zeros(0)
        seen = [(low, low) for low, _ in windows[0]]
        for window, stop in zip([*windows, None], [*stops, None], strict=True):
            if window:
                for order, (low, high), (old_low, old_high) in zip(self.order, window, seen, strict=True):
                    hits[order[low:old_low]] += 1
                    hits[order[old_high:high]] += 1
                seen = window
            # after the widest windows, all that are left
            new = np.flatnonzero(~done & (hits >= enough)) if window else np.flatnonzero(~done)
            done[new] = True
            rows = np.concatenate([rows, new])
            scores = np.concatenate([scores, self.matrix[new] @ query])
            if window and len(rows) >= k and np.partition(scores, len(scores) - k)[len(scores) - k] >= stop:
                break
        return rows, scores


def _width_for(count: int, enough: int, found: float) -> float:
    """Half a window, in units of a vector's distance, with which it lies in ``enough`` of ``count`` windows with chance ``found``."""
    low, high = enough / count, 1 - 1e-9
    for _ in range(50):
        share = (low + high) / 2
        spread = (count * share * (1 - share)) ** 0.5
        if NormalDist().cdf((count * share - enough + 0.5) / max(spread, 1e-12)) < found:
            low = share
        else:
            high = share
    return NormalDist().inv_cdf((1 + high) / 2)
