"""The quality classifier on labels that were held out, and on odd tables."""

import numpy as np

from staylens.llm.quality import FactorisationMachine, SIZE, features, fit_quality, quality_scores, score_quality


def test_held_out_accuracy(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    scored = quality_scores(spark, f"{data_root}/sf0.1").where("held_out").join(labels, "doc_id")
    right = {r.quality: r.right for r in scored.groupBy("quality").agg({"*": "count"}).join(
        scored.where("predicted = quality").groupBy("quality").count().withColumnRenamed("count", "right"), "quality").collect()}
    totals = {r.quality: r["count"] for r in scored.groupBy("quality").count().collect()}
    assert right[0] > 0.9 * totals[0] and right[1] > 0.97 * totals[1]


def test_score_equals_the_sum_over_all_pairs():
    rng = np.random.default_rng(4)
    model = FactorisationMachine(0.1, rng.normal(size=SIZE), rng.normal(size=(SIZE, 3)))
    texts = ["A few words, a few signs!", "", "Été\n\nété 12"]
    for text, score in zip(texts, model.score([t.encode() for t in texts]), strict=True):
        number, value, _ = features([text.encode()])
        pairs = sum(model.factors[i] @ model.factors[j] * value[a] * value[b]
                    for a, i in enumerate(number) for b, j in enumerate(number) if a < b)
        assert np.isclose(score, 1 / (1 + np.exp(-(0.1 + model.linear[number] @ value + pairs))))


def test_odd_and_empty_tables(spark, odd_documents):
    labelled = odd_documents.selectExpr("doc_id", "text", "cast(null as int) quality")
    model = fit_quality(labelled)
    assert {r.score for r in score_quality(odd_documents, model).collect()} == {0.5}
    assert score_quality(odd_documents.limit(0), fit_quality(labelled.selectExpr("doc_id", "text", "1 quality"))).count() == 0
