"""Personal data against plain pattern searches; all persons and numbers are made up for the test."""

import re

from staylens.llm.personal_data import find_personal_data, good_patterns, listed, passes_luhn, redacted
from pyspark.sql import functions as F

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def keeps(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
            "card": 12 <= len(digits) <= 19 and passes_luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def test_known_shapes(spark, data_root, odd_documents):
    texts = ["", None, "a@b.c_x@d.e-f a@@b.c é x.y@z", "1.2.3.4.5.6.7.8 999.1.1.1 0001.2.3.4", "4111 1111-1111 1111 12",
             "+1 (415) 555-2671. +12 +1234567890123456", "👩 joe@mail.example.org,ann@x.y", "1" * 3000]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    real = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    for docs in (table, real, odd_documents):
        found = find_personal_data(docs)
        known = F.filter("spans", lambda s: s["kind"] != "found")
        expected = []
        for row in docs.collect():
            spans = [(m.start(), i, m.end(), kind) for i, (kind, pattern) in enumerate(PATTERNS.items())
                     for m in re.finditer(pattern, row.text or "") if keeps(kind, m[0])]
            expected.append((str(row.doc_id), ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(spans))))
        assert sorted((str(r[0]), r[1]) for r in found.select("doc_id", listed(known)).collect()) == sorted(expected)


def test_context_gives_unknown_identifiers_away(spark):
    texts = [f"please call me at +1 415 555 {2000 + i} today" for i in range(9)]
    texts += ["please call me at ext.40177 today", "version number 40188 today"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = find_personal_data(docs, with_rows=True)
    clean = dict(found.select("doc_id", redacted(F.col("row.text"), F.col("spans"))).collect())
    assert clean[0] == "please call me at <phone> today"
    assert clean[9] == "please call me at <found> today"
    assert clean[10] == texts[10]


def test_identifiers_end_at_punctuation(spark):
    texts = [f"please call me at +1 415 555 {2000 + i} today" for i in range(9)]
    ends = ["ext.40177, thanks", "(40177)", "ext.40177.", "ext.40177", '"40-177"; or not', "ext.40177?!"]
    docs = spark.createDataFrame(list(enumerate(texts + [f"please call me at {e}" for e in ends])), "doc_id bigint, text string")
    found = find_personal_data(docs, with_rows=True).where("doc_id >= 9").orderBy("doc_id")
    rows = found.select(redacted(F.col("row.text"), F.col("spans")), F.col("spans.value")).collect()
    assert [r[0].removeprefix("please call me at ") for r in rows] == [
        "<found>, thanks", "(<found>)", "<found>.", "<found>", '"<found>"; or not', "<found>?!"]
    assert [r[1] for r in rows] == [["ext.40177"], ["40177"], ["ext.40177"], ["ext.40177"], ["40-177"], ["ext.40177"]]


def test_patterns_spread_through_discovered_identifiers(spark):
    edges = [("call me", f"+1 415 555 {2000 + i}", 1) for i in range(30)]
    edges += [(p, f"ID-{1000 + i}", 0) for p in ("call me", "passport number") for i in range(5)]
    edges += [("version number", f"ID-{1000 + i}", 0) for i in range(2)]
    edges += [("order number", f"ID-{1000 + i}", 0) for i in range(20, 30)]
    table = spark.createDataFrame(edges, "pattern string, value string, known int")
    assert {r.pattern for r in good_patterns(table, rounds=1).collect()} == {"call me"}
    assert {r.pattern for r in good_patterns(table).collect()} == {"call me", "passport number"}


def test_empty_table(spark, odd_documents):
    assert find_personal_data(odd_documents.limit(0)).count() == 0
