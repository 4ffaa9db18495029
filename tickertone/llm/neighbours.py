"""Approximate nearest neighbours by collision counting over single random projections."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import window as W

PROJECTIONS = 60
COLLISION_SHARE = 0.52
GROWTH = 1.25
FEW = 16
SHARD_ROWS = 16_384
BLOCK_QUERIES = 4_096
FOUND = "query_id long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """True for a vector with only finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class CollisionIndex:
    """Sorted arrays of the vectors' values on random projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projections: int = PROJECTIONS):
        self.ids, self.vectors = ids, vectors
        self.lines = np.random.default_rng(7).standard_normal((vectors.shape[1], projections))
        values = (vectors @ self.lines).T
        self.order = np.argsort(values, axis=1, kind="stable").astype(np.int32)
        self.sorted = np.take_along_axis(values, self.order, axis=1)
        self.needed = int(np.ceil(COLLISION_SHARE * projections))
        self.start = self._first_radius()

    def _first_radius(self) -> float:
        """Half the distance from a few vectors to their closest different ones; windows widen from there."""
        few = self.vectors[:: max(1, len(self.vectors) // FEW)]
        distances = np.array([np.sqrt(((self.vectors - v) ** 2).sum(1)) for v in few])
        apart = np.where(distances > 0, distances, np.inf).min(1)
        apart = apart[np.isfinite(apart)]
        return float(np.median(apart)) / 2 if len(apart) else 1.0

    def search(self, own_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the nearest ``k`` found, nearest first, ties to the smaller id.

        Windows of half-width ``radius`` around the query's value widen step by
        step on every projection. A vector inside enough windows is verified. The
        search ends when k verified vectors lie within the radius, or all are verified.
        """
        values = query @ self.lines
        middle = np.array([np.searchsorted(s, v) for s, v in zip(self.sorted, values)])
        low, high = middle.copy(), middle.copy()
        hits = np.zeros(len(self.ids), np.int16)
        distance = np.full(len(self.ids), np.inf)
        pending = self.ids != own_id
        want = min(k, int(pending.sum()))
        radius = self.start
        while want:
            for p, (s, v) in enumerate(zip(self.sorted, values)):
                a, b = np.searchsorted(s, v - radius), np.searchsorted(s, v + radius, "right")
                hits[self.order[p, a:low[p]]] += 1
                hits[self.order[p, high[p]:b]] += 1
                low[p], high[p] = min(a, low[p]), max(b, high[p])
            new = np.flatnonzero(pending & (hits >= self.needed))
            distance[new] = np.sqrt(((self.vectors[new] - query) ** 2).sum(1))
            pending[new] = False
            if (distance <= radius).sum() >= want or not pending.any():
                break
            radius *= GROWTH
        near = np.flatnonzero(np.isfinite(distance))
        near = near[np.lexsort((self.ids[near], distance[near]))][:k]
        return self.ids[near], distance[near]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` vectors nearest to each query by Euclidean distance.

    Both frames hold vec_id and embedding. The vectors are dealt into shards of
    bounded size, each with its own index; every block of queries meets every
    shard, and the nearest of all shards are kept. A query never finds a row with
    its own vec_id. Vectors that are null, all zero or hold null or non-finite
    components take no part, nor does a row without vec_id; vectors of another
    length than the query's are not compared with it. With fewer than k others, all are returned.
    """
    def clean(frame: DataFrame) -> DataFrame:
        own = frame.select(F.col("vec_id").cast("long"), F.col("embedding").cast(T.ArrayType(T.DoubleType())))
        return own.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())

    rows, asked = clean(vectors), clean(queries)
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    keys = ["width", "shard", "block"]
    dealt = rows.select("*", F.size("embedding").alias("width"),
                        F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(shards)).cast("int").alias("shard"),
                        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asking = asked.select("*", F.size("embedding").alias("width"),
                          F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
                          F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))

    def search(part: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(part) and len(wanted):
            index = CollisionIndex(part["vec_id"].to_numpy(), np.stack(part["embedding"]))
            for own, query in zip(wanted["vec_id"], wanted["embedding"]):
                ids, distances = index.search(own, np.asarray(query), k)
                found.append(pd.DataFrame({"query_id": own, "vec_id": ids, "score": distances}))
        return pd.concat(found) if found else pd.DataFrame(columns=["query_id", "vec_id", "score"])

    found = dealt.groupBy(*keys).cogroup(asking.groupBy(*keys)).applyInPandas(search, FOUND)
    nearest = W.Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
