"""Nearest vectors by inner product, with a vantage-point tree in each shard of the vectors.

The largest inner product is the smallest distance once each vector gets one more component
that lifts all of them to the same length, so a metric tree finds it.  A node holds a vantage
point and splits its vectors into a near and a far half.  By the triangle inequality a half is
skipped if all its vectors are farther than the best ones found so far, with that limit multiplied
by ``factor``: one is exact, less skips more.

Vectors and queries are dealt into shards and blocks of bounded size.  Each task searches one
shard for one block of queries; the best of each shard are then ranked per query.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LEAF = 256


class VantagePointTree:
    """A tree over the rows of ``points``; copies are split by rank, so it stays balanced."""

    def __init__(self, points: np.ndarray, leaf: int = LEAF):
        self.points, self.leaf = points, leaf
        self.root = self._grow(np.arange(len(points)))

    def _grow(self, rows: np.ndarray):
        if len(rows) <= self.leaf:
            return rows
        centre = self.points[rows[0]]
        away = np.linalg.norm(self.points[rows] - centre, axis=1)
        order = np.argsort(away, kind="stable")
        halves = np.array_split(order, 2)
        return centre, [(away[h[0]], away[h[-1]], self._grow(rows[h])) for h in halves]

    def search(self, queries: np.ndarray, visit, limit: np.ndarray, factor: float) -> None:
        """Calls ``visit(queries, rows)`` for the leaves in reach; it lowers ``limit``, a distance per query."""
        self._descend(self.root, np.arange(len(queries)), queries, visit, limit, factor)

    def _descend(self, node, active, queries, visit, limit, factor) -> None:
        if isinstance(node, np.ndarray):
            visit(active, node)
            return
        centre, halves = node
        away = np.linalg.norm(queries[active] - centre, axis=1)
        for low, high, below in halves:
            least = np.maximum(np.maximum(low - away, away - high), 0)
            near = active[least <= factor * limit[active] + 1e-9]
            if len(near):
                self._descend(below, near, queries, visit, limit, factor)


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    rest = np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0)
    return np.column_stack([vectors, np.sqrt(rest)])


def _search_shard(k: int, factor: float, longest: float):
    def run(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if not len(vectors) or not len(queries):
            return pd.DataFrame({c: [] for c in columns})
        vectors = vectors.sort_values("vec_id", kind="stable")
        ids, own = vectors["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        rows, asked = np.stack(vectors["vector"].to_numpy()), np.stack(queries["vector"].to_numpy())
        length = np.linalg.norm(asked, axis=1)
        best = np.full((len(own), k), -np.inf)
        found = np.full((len(own), k), -1)
        limit = np.full(len(own), np.inf)

        def visit(active: np.ndarray, leaf: np.ndarray) -> None:
            scores = asked[active] @ rows[leaf].T
            scores[own[active][:, None] == ids[leaf]] = -np.inf
            scores = np.concatenate([best[active], scores], axis=1)
            place = np.concatenate([found[active], np.broadcast_to(leaf, (len(active), len(leaf)))], axis=1)
            # Rounding keeps copies tied, and ties go to the smaller id.
            top = np.lexsort((place, -np.round(scores, 12)), axis=1)[:, :k]
            best[active] = np.take_along_axis(scores, top, axis=1)
            found[active] = np.where(best[active] > -np.inf, np.take_along_axis(place, top, axis=1), -1)
            worst = best[active, -1] / length[active]
            # For unit queries: distance² = 1 + longest² - 2 · inner product.
            limit[active] = np.where(worst > -np.inf, np.sqrt(np.maximum(1 + longest ** 2 - 2 * worst, 0)), np.inf)

        unit = np.column_stack([asked / length[:, None], np.zeros(len(own))])
        VantagePointTree(_lifted(rows, longest)).search(unit, visit, limit, factor)
        query, rank = np.nonzero(found >= 0)
        hit = found[query, rank]
        return pd.DataFrame({"query_id": own[query], "vec_id": ids[hit],
                             "score": (asked[query] * rows[hit]).sum(axis=1)})

    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.0,
                    shard_rows: int = 20_000, block_rows: int = 5_000, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id``, ``score``: the ``k`` largest inner products per query.

    Products are in double precision on the original vectors; ties go to the smaller id.  A query is
    no candidate for itself (by id).  Vectors without id, that are null, zero, or hold null or
    non-finite components take no part; rows that repeat an id and vector count once.
    """
    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(df[id_col].cast("bigint").alias("vec_id"),
                         df[vector_col].cast("array<double>").alias("vector")).where("vec_id is not null")
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(finite & F.exists("vector", lambda x: x != 0)).distinct()

    rows, asked = usable(vectors), usable(queries)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    size = rows.agg(F.count("*").alias("n"), F.max(norm).alias("longest")).first()
    shards = max(1, math.ceil(size["n"] / shard_rows))
    blocks = max(1, math.ceil(asked.count() / block_rows))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int")
    dealt = rows.withColumn("shard", shard).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    sent = asked.withColumn("block", block).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    found = (dealt.groupBy("shard", "block").cogroup(sent.groupBy("shard", "block"))
             .applyInPandas(_search_shard(k, factor, size["longest"] or 0.0),
                            "query_id bigint, vec_id bigint, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of each vector whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
