"""Benchmark passages against a plain search for every window."""

import re

import pytest

from staylens.llm.decontaminate import benchmark_overlap, find_benchmark_passages

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("block_bytes", [32 << 20, 300])
def test_hits_match_a_plain_search(spark, odd_documents, block_bytes):
    texts = [r.text for r in odd_documents.orderBy("doc_id").collect() if r.text]
    items = [(1, " ".join(texts[-1].split()[5:40]).upper()), (1, " ".join(texts[-1].split()[5:40]).upper()),
             (2, "Same, words!"), (3, None), (None, "one"), (4, "!!"), (5, "one two"), (6, "absent here"),
             (7, " ".join(texts[-3].split()[-15:]))]
    found = find_benchmark_passages(odd_documents, spark.createDataFrame(items, "item_id int, text string"),
                                    block_bytes=block_bytes).collect()
    expected = []
    for row in odd_documents.collect():
        words, hit, ids = words_of(row.text), set(), set()
        for item_id, text in items:
            item = words_of(text)
            size = min(10, len(item))
            for i in range(len(item) - size + 1 if size and item_id is not None else 0):
                for j in range(len(words) - size + 1):
                    if words[j] == item[i] and words[j:j + size] == item[i:i + size]:
                        hit |= {*range(j, j + size)}
                        ids.add(str(item_id))
        expected.append((str(row.doc_id), len(words), len(hit), sorted(ids)))
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in found) == sorted(expected)
    assert {i for e in expected for i in e[3]} >= {"1", "2", "5", "7"}


def test_empty_tables(spark, odd_documents):
    items = spark.createDataFrame([], "item_id int, text string")
    assert {r.n_hit for r in find_benchmark_passages(odd_documents, items).collect()} == {0}
    assert find_benchmark_passages(odd_documents.limit(0), items).count() == 0


def test_overlap_of_stored_tables(spark, tmp_path):
    docs = [(1, "before red fish swim here after"), (2, "nothing of it"), (3, None)]
    spark.createDataFrame(docs, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    items = [(7, "Red fish swim."), (8, "swim here")]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = benchmark_overlap(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_words, r.n_hit, r.n_items, r.contaminated) for r in found] == [
        (1, 6, 4, 2, True), (2, 3, 0, 0, False), (3, 0, 0, 0, False)]
