"""The corpus pipeline from end to end."""

import corpus_pipeline


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = first = spark.read.parquet(f"{folder}/documents.parquet").cache()
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == first.columns, name
        kept.append(docs.count())
    assert first.count() > kept[0] > kept[1] > kept[2] == kept[3] > 0.6 * first.count()
    assert docs.where("text like '%@mail%.example.com%'").count() == 0
    pieces = corpus_pipeline.pack(spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == kept[3]
