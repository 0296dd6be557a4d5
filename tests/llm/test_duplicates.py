"""Repeated spans and near-duplicate groups against brute force over all pairs."""

import hashlib
from itertools import combinations

import numpy as np
import pytest
import xxhash

from staylens.llm.components import connected_components
from staylens.llm.repeated_spans import repeated_spans
from staylens.llm.simhash import near_duplicate_groups


def documents(spark, data_root, odd_documents, name):
    return odd_documents if name == "made up" else spark.read.parquet(f"{data_root}/{name}/documents.parquet")


@pytest.mark.parametrize("name", ["made up", "sf0.01", "odd"])
def test_repeated_spans_match_a_comparison_of_all_windows(spark, data_root, odd_documents, name):
    docs = documents(spark, data_root, odd_documents, name)
    rows = [(r.doc_id, (r.text or "").encode().split()) for r in docs.select("doc_id", "text").collect()]
    earliest = {}
    for doc_id, words in rows:
        for i in range(len(words) - 49 if doc_id is not None else 0):
            run = tuple(words[i:i + 50])
            earliest[run] = min(doc_id, earliest.get(run, doc_id))
    expected = []
    for doc_id, words in rows:
        gone = [False] * len(words)
        for i in range(len(words) - 49 if doc_id is not None else 0):
            if earliest[tuple(words[i:i + 50])] < doc_id:
                gone[i:i + 50] = [True] * 50
        kept = b" ".join(w for w, g in zip(words, gone, strict=True) if not g)
        expected.append((str(doc_id), len(words), sum(gone), hashlib.sha256(kept).hexdigest()))
    found = [(str(r.doc_id), r.n_words, r.n_removed, r.kept_sha256) for r in repeated_spans(docs).collect()]
    assert sorted(found) == sorted(expected)
    assert any(e[2] for e in expected)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) if hashes else 0


@pytest.mark.parametrize("name", ["made up", "odd"])
def test_simhash_groups_match_a_comparison_of_all_pairs(spark, data_root, odd_documents, name):
    docs = documents(spark, data_root, odd_documents, name).where("doc_id is not null")
    rows = [(r.doc_id, fingerprint(r.text)) for r in docs.select("doc_id", "text").collect()]
    root = {f: f for _, f in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(root, 2):
        if (a ^ b).bit_count() <= 2:
            root[find(a)] = find(b)
    smallest = {}
    for doc_id, f in rows:
        smallest[find(f)] = min(doc_id, smallest.get(find(f), doc_id))
    expected = sorted((d, f, smallest[find(f)]) for d, f in rows)
    found = near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in found) == expected


def test_components_follow_long_chains(spark):
    steps = np.random.default_rng(3).permutation(40).tolist()
    links = [*zip(steps, steps[1:]), (1000, 1001), (1002, 1001), (1000, 1000)]
    found = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert found == {n: 0 for n in steps} | {n: 1000 for n in (1000, 1001, 1002)}


def test_empty_tables(spark, odd_documents):
    assert repeated_spans(odd_documents.limit(0)).count() == 0
    assert near_duplicate_groups(odd_documents.limit(0)).count() == 0
