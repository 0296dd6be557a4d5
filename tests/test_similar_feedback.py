"""Retrieval of similar past comments; all stays and comments are made up for the test."""

import random
from collections import Counter

from staylens import presets
from staylens.scoring import feedback

FIELDS = presets.CONTEXT_FIELDS


def _walk(request: tuple, rows: list[tuple]) -> list[tuple]:
    """Field by field, the history rows that share the request's value, unless none does."""
    rows = [r for r in rows if r[0] == request[1]]
    for i, value in enumerate(request[2:], 1):
        if value is not None and value.lower() != "unknown":
            rows = [r for r in rows if r[i] == value] or rows
    return rows


def _frequent(rows: list[tuple], top: int) -> list[tuple]:
    counts = Counter()
    for r in rows:
        if r[13] != "short":
            counts[r[13]] += r[14]
    return sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:top]


def test_history_rows_follow_only_the_choices_of_similar_requests(spark):
    draw = random.Random(5)
    texts = [f"the room number {i} was quite noisy" for i in range(6)] + ["short"]

    def stay(values):
        return tuple(draw.choice(values) for _ in FIELDS)
    history = list({(draw.choice([1, 2]), *stay(["a", "b", "c", None]), draw.choice(texts)): draw.randint(1, 3) for _ in range(150)}.items())
    history = [(*key, n) for key, n in history]
    requests = [(i, draw.choice([1, 2, 5]), *stay(["a", "b", "d", "unknown", "Unknown"])) for i in range(40)]
    columns = ", ".join(f"{f} string" for f in FIELDS)
    asked = spark.createDataFrame(requests, f"request_id long, pred_rating int, {columns}")
    past = spark.createDataFrame(history, f"rating int, {columns}, comment string, rows long")

    groups, found = feedback.similar_by_group(asked, past, top=3)
    group_of, comments = dict(groups.collect()), sorted(found.collect(), key=lambda r: r["rank"])
    for request in requests:
        rows = _walk(request, history)
        expected = _frequent(rows, 3) or _frequent([r for r in history if r[0] == request[1]], 3)
        group = group_of.get(request[0])
        assert [(r["comment"], r["rows"]) for r in comments if r["group"] == group] == expected
    kept = {frozenset(map(history.index, _walk(r, history))) for r in requests if r[1] != 5}
    assert len(kept) <= len(set(group_of.values())) <= len(requests)
