"""Complaints compared by meaning: nearest texts by the cosine of their cached vectors.

Vectors are parted into cells around sampled centres.  A text is compared with the texts of the cells
nearest to it, in blocks of bounded size; with as many cells visited as there are, the search is exact.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.window import Window

from staylens.functions import labels as L
from staylens.operators.clusters import unit
from staylens.session import written

#: Texts a cell holds on average, and at most so many on each side of a block that is compared at once.
CELL, BLOCK = 2_000, 8_000


def complaint_vectors(reviews: DataFrame, embeddings: DataFrame) -> DataFrame:
    """``comment``, ``reviews``, ``space`` and unit ``vector`` of each distinct text of reviews rated 0 to 2.

    Texts without a usable vector are left out: null, all zero, or with null or non-finite values.
    ``space`` names the vectors that can be compared: those of one model version and length.
    """
    rating, _ = L.valid_rating(F.col("rating"))
    made = (reviews.where((rating <= 2) & F.col("comments").isNotNull()).groupBy(F.col("comments").alias("comment"))
            .agg(F.countDistinct("review_id").alias("reviews")))
    vector = F.col("embedding").cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    space = F.concat_ws(":", F.size("embedding"), "model_version")
    vectors = embeddings.where(usable).dropDuplicates(["comment"]).select("comment", space.alias("space"), unit(vector).alias("vector"))
    return made.join(vectors, "comment")


def _cells(vectors: DataFrame, cell: int, probes: int) -> DataFrame:
    """Adds ``cells``: the nearest ``probes`` centres of the vector's space, nearest first."""
    sizes = {r["space"]: r["count"] for r in vectors.groupBy("space").count().collect()}  # a row per encoder version
    shares = {space: min(1.0, 2 * math.ceil(n / cell) / n) for space, n in sizes.items()}
    drawn = vectors.sampleBy("space", shares, seed=42).select("space", "vector").collect() if sizes else []
    centres = {s: np.array([r["vector"] for r in drawn if r["space"] == s][:math.ceil(n / cell)]) for s, n in sizes.items()}

    def nearest(space: pd.Series, vector: pd.Series) -> pd.Series:
        found = pd.Series([[0]] * len(space), index=space.index)
        for name, own in vector.groupby(space):
            if len(centres[name]):
                order = np.argsort(-(np.stack(own) @ centres[name].T), axis=1, kind="stable")[:, :probes]
                found[own.index] = pd.Series([*order.tolist()], index=own.index)
        return found

    return vectors.withColumn("cells", pandas_udf(nearest, "array<int>")("space", "vector"))


def similar_complaints(complaints: DataFrame, nearest: int = 5, probes: int = 16, cell: int = CELL, block: int = BLOCK) -> DataFrame:
    """The ``nearest`` most similar other texts of each complaint, ties by text.

    Exact up to ``probes`` cells of ``cell`` texts each; beyond that, a text is compared with those in
    the ``probes`` cells nearest to it.  Similarities and review counts are always exact.
    """
    placed = written(_cells(complaints.select("space", "comment", "vector"), cell, probes))
    home = placed.select("space", F.col("cells")[0].alias("cell"), "comment", "vector")
    visits = placed.select("space", F.explode("cells").alias("cell"), "comment", "vector")

    def parts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("space", "cell").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias(name))

    # A block meets every block of the other side, so each text goes once to each of those.
    plan = written(parts(home, "home_parts").join(parts(visits, "visit_parts"), ["space", "cell"]))

    def spread(rows: DataFrame, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("comment"), F.col(f"{own}_parts")).cast("int").alias(f"{own}_part")
        theirs = F.explode(F.sequence(F.lit(0), F.col(f"{other}_parts") - 1)).alias(f"{other}_part")
        # New names tell the two sides apart.
        return (rows.join(plan, ["space", "cell"]).select("space", "cell", mine, theirs, "comment", "vector")
                .toDF("space", "cell", f"{own}_part", f"{other}_part", "comment", "vector"))

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"comment": [], "similar_comment": [], "similarity": []})
        held = held.sort_values("comment", kind="stable", key=lambda c: c.str.encode("utf-8"))
        texts, vectors = held["comment"].to_numpy(), np.stack(held["vector"])
        found = []
        for begin in range(0, len(asked), 1_000):
            part = asked.iloc[begin:begin + 1_000]
            likeness = np.stack(part["vector"]) @ vectors.T
            likeness[part["comment"].to_numpy()[:, None] == texts[None, :]] = -np.inf
            best = np.argsort(-likeness.round(12), axis=1, kind="stable")[:, :nearest]
            rows = np.repeat(np.arange(len(part)), best.shape[1])
            found.append(pd.DataFrame({"comment": part["comment"].to_numpy()[rows], "similar_comment": texts[best.ravel()],
                                       "similarity": likeness[rows, best.ravel()]}))
        found = pd.concat(found)
        return found[np.isfinite(found["similarity"])]

    keys = ["space", "cell", "home_part", "visit_part"]
    pairs = (spread(visits, "visit", "home").groupBy(*keys).cogroup(spread(home, "home", "visit").groupBy(*keys))
             .applyInPandas(compare, "comment string, similar_comment string, similarity double"))
    order = Window.partitionBy("comment").orderBy(F.desc(F.round("similarity", 12)), "similar_comment")
    best = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)
    counts = complaints.select(F.col("comment").alias("similar_comment"), "reviews")
    return best.join(counts, "similar_comment").select("comment", "similar_comment", "similarity", "rank", "reviews")
