"""Exact search for the largest inner products with ball trees.

Vectors are dealt over shards of bounded size, queries over blocks.  Each pair of
block and shard builds a ball tree and visits its nodes in the order of their
upper bound ``query . centre + |query| * radius``, until no bound reaches the
query's current k-th best score.  One shard is searched first; its k-th best
scores are shared with all others as the score to beat.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from casemetrics.llm.common import read, stored

SCALE = 1024
BEST = 10
QUERY_STEP = 100
SHARD_ROWS = 16_384
BLOCK_ROWS = 4_096
LEAF_ROWS = 128
RESULT = "query_id long, vec_id long, score long"


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, vector`` with every component as the whole number ``floor(scale * x)``.

    Scores of whole numbers are exact, so their order does not depend on the order
    of additions.  Vectors that are null or hold null or non-finite components are left out.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(x.isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors are filled with zeros."""
    rows = np.zeros((len(vectors), width), dtype=np.int64)
    for i, v in enumerate(vectors):
        rows[i, : len(v)] = v
    return rows


class BallTree:
    """Binary tree over rows, split between two far apart points; a node is a range of ``order``."""

    def __init__(self, rows: np.ndarray):
        self.order = np.arange(len(rows))
        self.nodes, centres, radii = [], [], []
        points, waiting = rows.astype(np.float64), [(0, len(rows), -1, 0)]
        while waiting:
            start, end, parent, side = waiting.pop()
            own = points[self.order[start:end]]
            centre = own.mean(axis=0)
            distance = np.sqrt(((own - centre) ** 2).sum(axis=1))
            if parent >= 0:
                self.nodes[parent][2 + side] = len(self.nodes)
            self.nodes.append([start, end, -1, -1])
            centres.append(centre)
            radii.append(distance.max())
            if end - start > LEAF_ROWS and distance.max() > 0:
                first = own[distance.argmax()]
                second = own[((own - first) ** 2).sum(axis=1).argmax()]
                middle = (end - start) // 2
                self.order[start:end] = self.order[start:end][np.argpartition(own @ (second - first), middle)]
                here = len(self.nodes) - 1
                waiting += [(start, start + middle, here, 0), (start + middle, end, here, 1)]
        self.centres, self.radii = np.array(centres), np.array(radii)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """No row of a node scores higher; half a point covers rounding of whole scores."""
        queries = queries.astype(np.float64)
        lengths = np.sqrt((queries**2).sum(axis=1))[:, None]
        return (queries @ self.centres.T + lengths * self.radii) * (1 + 1e-12) + lengths * 1e-9 + 0.5


def search_shard(queries: pd.DataFrame, vectors: pd.DataFrame, best: int) -> pd.DataFrame:
    width = max([0, *vectors["vector"].map(len), *queries["vector"].map(len)])
    rows, ids = matrix(vectors["vector"], width), vectors["vec_id"].to_numpy()
    asked = matrix(queries["vector"], width)
    highest = float(np.abs(rows).max(initial=0)) * float(np.abs(asked).max(initial=0)) * width
    tree = BallTree(rows)
    rows, ids = rows[tree.order], ids[tree.order]
    if highest < 2**53:  # then doubles hold every sum exactly
        rows, asked = rows.astype(np.float64), asked.astype(np.float64)
    found = []
    for query, own, floor, bounds in zip(asked, queries["vec_id"], queries["floor"], tree.bounds(asked)):
        scores, names = np.array([], rows.dtype), np.array([], np.int64)
        waiting = [(-bounds[0], 0)]
        while waiting and -waiting[0][0] >= floor:
            start, end, left, right = tree.nodes[heapq.heappop(waiting)[1]]
            if left >= 0:
                for child in (left, right):
                    heapq.heappush(waiting, (-bounds[child], child))
                continue
            new = rows[start:end] @ query
            good = (new >= floor) & (ids[start:end] != own)
            scores, names = np.concatenate([scores, new[good]]), np.concatenate([names, ids[start:end][good]])
            if len(scores) > best:
                kept = np.lexsort((names, -scores))[:best]
                scores, names = scores[kept], names[kept]
                floor = max(floor, scores[-1])
        found.append(pd.DataFrame({"query_id": own, "vec_id": names, "score": scores.astype(np.int64)}))
    return pd.concat(found)


def top_scores(queries: DataFrame, vectors: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` highest inner products of each query with all vectors but those of its own id.

    Both tables have ``vec_id`` and ``vector`` (whole numbers).  Returns ``query_id,
    rank, vec_id, score``, ties to the smaller ``vec_id``; all candidates if there are
    fewer.  A query id counts once; repeated vectors are separate candidates.
    """
    vectors, queries = stored(vectors, "vectors"), stored(queries.dropDuplicates(["vec_id"]), "queries")
    shards, blocks = (max(1, math.ceil(t.count() / n)) for t, n in ((vectors, SHARD_ROWS), (queries, BLOCK_ROWS)))
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)))

    def search(asked: DataFrame, first: int, end: int) -> DataFrame:
        cells = asked.withColumn("shard", F.explode(F.sequence(F.lit(first).cast("long"), F.lit(end - 1).cast("long"))))
        rows = dealt.where(F.col("shard").between(first, end - 1))
        rows = rows.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

        def cell(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
            if queries.empty or vectors.empty:
                return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
            return search_shard(queries, vectors, best)

        return cells.groupBy("block", "shard").cogroup(rows.groupBy("block", "shard")).applyInPandas(cell, RESULT)

    found = stored(search(asked.withColumn("floor", F.lit(float("-inf"))), 0, 1), "first-scores")
    if shards > 1:
        floors = found.groupBy(F.col("query_id").alias("vec_id")).agg(
            F.when(F.count("*") >= best, F.min("score").cast("double")).otherwise(float("-inf")).alias("floor"))
        rest = asked.join(floors, "vec_id", "left").fillna(float("-inf"), ["floor"])
        found = found.union(search(rest, 1, shards))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hundredth vector against all others."""
    vectors = whole_vectors(read(spark, data_dir, "embeddings"))
    return top_scores(vectors.where(F.col("vec_id") % QUERY_STEP == 0), vectors)
