"""Exact search for the vectors with the highest inner products.

Every dimension is a list of vectors sorted by their component. For a query the
lists are read side by side from the end that adds most, and never at random.
What has been read of a vector bounds its score from below and above; reading
stops when hardly any vector can still reach the best ones. The lists are read
once for many queries, whose bounds are then matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors, and queries, that meet in one task.
SHARD = 8192
QUERIES = 512
#: Rows read from every list before the bounds are first compared; the number doubles.
FIRST_READ = 256
#: Queries whose bounds are compared at a time; they take 2 MB each time.
COMPARED = 16


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest scores for each row of ``queries``, itself left out.

    Components become ``floor(scale * x)``; the score is their integer inner
    product, and equal scores go to the smaller id. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; all candidates if there are fewer.

    Vectors that are null, empty or hold a null or a component that is not
    finite take no part, nor do rows without an id. Vectors are compared with
    those of the same length. Of rows that repeat an id, the one with the
    smallest vector counts. Other columns are ignored. Scaled components beyond
    2^24 are not supported.
    """

    def whole(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
        fine = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
        rows = rows.where(F.col("id").isNotNull() & (F.size("v") > 0)).where(fine)
        rows = rows.select("id", F.transform("v", lambda x: F.floor(x * F.lit(float(scale))).cast("long")).alias("v"))
        return rows.groupBy("id").agg(F.min("v").alias("v"))

    vectors, queries = whole(vectors), whole(queries)
    shards = max(1, -(-vectors.count() // SHARD))
    blocks = max(1, -(-queries.count() // QUERIES))
    # every block of queries meets every shard once
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = vectors.select("id", "v", F.lit(False).alias("asks"), own(shards).alias("shard"), each(blocks).alias("block")).unionByName(
        queries.select("id", "v", F.lit(True).alias("asks"), each(shards).alias("shard"), own(blocks).alias("block"))
    )
    best = dealt.withColumn("width", F.size("v")).groupBy("shard", "block", "width").applyInArrow(
        lambda table: _searched(table, k), "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _searched(table: pa.Table, k: int) -> pa.Table:
    asks = table["asks"].to_numpy()
    ids = table["id"].to_numpy()
    matrix = table["v"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    lists = SortedLists(ids[~asks], matrix[~asks])
    found = [(query, *best) for query, best in zip(ids[asks], lists.best_of_each(matrix[asks], k, ids[asks]), strict=True)]
    return pa.table({
        "query_id": pa.array(np.repeat([x[0] for x in found], [len(x[1]) for x in found]).astype(np.int64)),
        "vec_id": pa.array(np.concatenate([np.zeros(0, np.int64), *[x[1] for x in found]])),
        "score": pa.array(np.concatenate([np.zeros(0, np.int64), *[x[2] for x in found]])),
    })


class SortedLists:
    """Vectors as one list per dimension, sorted by the component."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray):
        self.ids, self.matrix = ids, matrix
        self.values = np.sort(matrix, axis=0)

    def read(self, depth: int, most: bool) -> np.ndarray:
        """What every vector can add to scores at ``most``, or at least, after ``depth`` rows of each list.

        The first half of the columns is for lists read from the top, the second for those read from the bottom.
        A component that has not been read lies between the last value read and the far end of its list.
        """
        known = np.hstack([self.matrix, self.matrix], dtype=np.float64)
        (falling, rising), top, bottom = np.hsplit(known, 2), self.values[-depth], self.values[depth - 1]
        if most:
            np.maximum(falling, top, out=falling)
            np.minimum(rising, bottom, out=rising)
        else:
            np.copyto(falling, self.values[0], where=falling < top)
            np.copyto(rising, self.values[-1], where=rising > bottom)
        return known

    def best(self, query: np.ndarray, k: int, without: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors, the one called ``without`` left out."""
        return next(self.best_of_each(query[None], k, np.array([without])))

    def best_of_each(self, queries: np.ndarray, k: int, without: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The result of ``best`` for every query."""
        n, width = self.matrix.shape
        # the greatest components add most to positive ones, the smallest to the others
        weights = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)]).astype(np.float64)
        candidates = self.ids != without[:, None]
        searched = np.flatnonzero(candidates.sum(axis=1) > k)
        # sums beyond 2^53 are rounded, which must not drop a vector
        rounding = width * 2.0**-50 * (np.abs(queries) @ np.abs(self.matrix).max(axis=0, initial=0))
        depth, step = min(n, FIRST_READ), 2 * FIRST_READ
        while len(searched):
            blocks = np.split(searched, range(COMPARED, len(searched), COMPARED))
            least = self.read(depth, most=False)
            lower = (np.where(candidates[some], weights[some] @ least.T, -np.inf) for some in blocks)
            enough = [np.partition(x, n - k, axis=1)[:, n - k] - rounding[some] for x, some in zip(lower, blocks, strict=True)]
            del least
            most = self.read(depth, most=True)
            for some, lowest in zip(blocks, enough, strict=True):
                candidates[some] &= weights[some] @ most.T >= lowest[:, None]
            del most
            if depth == n:
                break
            searched = searched[candidates[searched].sum(axis=1) > 4 * k]
            depth, step = min(n, depth + step), 2 * step
        # few are left: their final scores
        for query, left in zip(queries, candidates, strict=True):
            ids, scores = self.ids[left], self.matrix[left] @ query
            first = np.lexsort((ids, -scores))[:k]
            yield ids[first], scores[first]
