"""Nearest vectors against all inner products."""

import numpy as np

from staylens.llm.neighbours import nearest_vectors


def exact(rows, k):
    usable = {i: np.array(v, dtype=float) for i, v in rows if i is not None and v and None not in v
              and np.isfinite(v).all() and np.any(v)}
    out = []
    for q in (i for i in usable if i % 20 == 0):
        near = sorted((-round(float((usable[q] * v).sum()), 12), i) for i, v in usable.items() if i != q)[:k]
        out += [(q, rank, i) for rank, (_, i) in enumerate(near, 1)]
    return sorted(out)


def test_exact_and_relaxed_search(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 8)) * 3
    made = centres[rng.integers(12, size=1500)] + rng.normal(size=(1500, 8)) * 0.4
    made[200:500] = made[0]  # one common vector
    rows = [(i, v) for i, v in enumerate(made.tolist())]
    rows += [rows[40], (2000, None), (2020, [0.0] * 8), (2040, [float("nan")] * 8), (2060, [None] * 8), (None, rows[0][1])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    queries = table.where("vec_id % 20 = 0")
    expected = exact(dict(rows).items(), 20)
    found = nearest_vectors(table, queries, shard_rows=600, block_rows=30).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in found) == expected
    relaxed = {(r.query_id, r.vec_id) for r in nearest_vectors(table, queries, factor=0.8).collect()}
    assert len(relaxed & {(q, v) for q, _, v in expected}) > 0.9 * len(expected)


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id bigint, embedding array<double>")
    assert [(r.query_id, r.vec_id) for r in nearest_vectors(few, few.limit(1)).collect()] == [(0, 1)]
    assert nearest_vectors(few.limit(0), few).count() == 0
