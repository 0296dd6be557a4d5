"""The trie against a plain walk over all prefixes.  All turns are made up for the test."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from staylens.llm.conversation_trie import placed_turns, prefix_trie, shared_openings

SCHEMA = "conv_id bigint, turn bigint, role string, text string, node string, before int"


def plain_trie(conversations):
    members = defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        leaves[node] = sum(leaves[n] for n in children[node]) or 1
        saved[node] = own + sum(saved[n] for n in children[node])
        ends = ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
        rows.add((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]),
                  len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def in_order(rows):
    found = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        found[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [t[2:] for t in sorted(turns)] for c, turns in found.items()}


def regrown(found):
    result = {}
    for c, own in found.items():
        h = zlib.crc32(str(c).encode()) % 6
        result[c] = found.get(c - c % 100, [])[:h] + own[h:]
    return result


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(5)
    rows = []
    for c in [*range(0, 230, 3), 1200, 1201, 90_000]:
        length = rng.choice([1, 2, 5, 8, 9, 16, 17, 30])
        rows += [(c, t, rng.choice(["user", "bot"]) if t > 20 else "user", rng.choice(["a", "bé", "🙂", ""]) if t in (0, 9) else "x", "n", 1)
                 for t in range(length)]
    rows += [(300, None, None, None, None, None), (300, None, "user", "b", None, None), (300, 2, "user", None, None, None),
             (300, 2, "user", None, None, None), (301, 0, "us", "erx", None, None), (302, 0, "user", "x", None, None)]
    rng.shuffle(rows)
    return rows


def test_equals_plain_walk(spark, turns):
    found = prefix_trie(placed_turns(spark.createDataFrame(turns, SCHEMA))).collect()
    assert len(found) == len({(r.conv_id, r.depth) for r in found})
    assert set(map(tuple, found)) == plain_trie(in_order(turns))


def test_openings_of_families(spark, turns, tmp_path):
    spark.createDataFrame(turns, SCHEMA).write.parquet(f"{tmp_path}/conversations.parquet")
    found = shared_openings(spark, str(tmp_path)).collect()
    assert set(map(tuple, found)) == plain_trie(regrown(in_order(turns)))
    assert len(found) == len({(r.conv_id, r.depth) for r in found})


def test_very_long_conversations_and_none(spark, monkeypatch):
    monkeypatch.setattr("staylens.llm.conversation_trie.STRETCH", 1)
    rows = [(c, t, "user", str(t % 7 if t < 90 else c), None, None) for c in (1, 2) for t in range(100)]
    found = prefix_trie(placed_turns(spark.createDataFrame(rows, SCHEMA))).collect()
    assert set(map(tuple, found)) == plain_trie(in_order(rows))
    assert prefix_trie(placed_turns(spark.createDataFrame([], SCHEMA))).count() == 0
