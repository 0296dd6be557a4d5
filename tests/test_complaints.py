"""Nearest complaints against a comparison of all pairs, over made-up texts and vectors."""

import numpy as np
import pytest

from staylens.operators.complaints import complaint_vectors, similar_complaints


@pytest.fixture(scope="module")
def tables(spark):
    rng = np.random.default_rng(8)
    kinds = rng.standard_normal((12, 6))
    texts = [f"text {i}" for i in range(400)] + ["", " ", "ｚ", "😀", "é"]
    vectors = [("m1", (kinds[i % 12] + rng.standard_normal(6) * 0.3).tolist()) for i in range(len(texts))]
    vectors[7] = vectors[8] = vectors[9]  # equal vectors: ties by text
    vectors[10:15] = [("m2", v) for _, v in vectors[10:15]]
    vectors[15] = ("m1", vectors[15][1][:4])
    vectors[16:20] = [("m1", [0.0] * 6), ("m1", [float("nan"), *[1.0] * 5]), ("m1", [None, *[1.0] * 5]), ("m1", [float("inf"), *[1.0] * 5])]
    reviews = [(i, "e", str(i % 3), t) for i, t in enumerate(texts)] + [(0, "e", "0", texts[0])]
    reviews += [(1000 + i, "e", str(i % 2), texts[i % 20]) for i in range(60)]
    reviews += [(2000, "e", "5", "praise"), (2001, "e", "x", "praise"), (2002, None, "1", None), (2003, "e", "5", texts[1])]
    cached = [(t, m, v) for t, (m, v) in zip(texts, vectors)] + [("praise", "m1", [1.0] * 6), (texts[0], *vectors[0])]
    return (spark.createDataFrame(reviews, "review_id long, client_email string, rating string, comments string"),
            spark.createDataFrame(cached, "comment string, model_version string, embedding array<double>"))


def all_pairs(reviews, cached):
    made = {}
    for r in reviews:
        if r.rating in ("0", "1", "2") and r.comments is not None:
            made.setdefault(r.comments, set()).add(r.review_id)
    known = {}
    for c in cached:
        v = c.embedding
        if c.comment in made and None not in v and np.isfinite(v).all() and np.any(v):
            known[c.comment] = (c.model_version, len(v), np.array(v) / np.linalg.norm(v))
    for a, (m, n, v) in known.items():
        others = [(-round(float(v @ w), 12), b) for b, (k, l, w) in known.items() if b != a and (k, l) == (m, n)]
        for rank, (s, b) in enumerate(sorted(others, key=lambda o: (o[0], o[1].encode()))[:5], 1):
            yield a, b, round(-s, 9), rank, len(made[b])


def test_equals_comparison_of_all_pairs(spark, tables):
    reviews, cached = tables
    want = sorted(all_pairs(reviews.collect(), cached.collect()))
    for sizes in ({}, {"cell": 40, "block": 30}):  # all cells visited, several blocks a cell
        found = similar_complaints(complaint_vectors(reviews, cached), **sizes).collect()
        assert sorted((r.comment, r.similar_comment, round(r.similarity, 9), r["rank"], r.reviews) for r in found) == want
    assert similar_complaints(complaint_vectors(reviews.limit(0), cached)).count() == 0


def test_most_pairs_are_found_in_few_cells(spark, tables):
    vectors = complaint_vectors(*tables)
    exact = {(r.comment, r.similar_comment) for r in similar_complaints(vectors).collect()}
    found = {(r.comment, r.similar_comment) for r in similar_complaints(vectors, cell=20, probes=8).collect()}
    assert len(exact & found) >= 0.9 * len(exact)
