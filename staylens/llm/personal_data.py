"""Finds personal data: known shapes first, then identifiers that stand where known ones stand.

The words before a known e-mail address, card, phone number or address are a lexical pattern.
Patterns and the strings they precede form a graph.  Spark scores it in rounds: a pattern is as
good as the share of its strings that are believed, and a string is believed if good patterns
precede it.  Patterns that stay good then pick out identifiers of unknown shape.  The graph has
one edge for each distinct pair, however many documents repeat it.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.batches import keyed_texts, map_texts
from staylens.session import written

KINDS = ["email", "ip", "card", "phone", "found"]
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A number that is bounded on the left is matched from its first digit, so long ones are read once.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Strings of unknown shape that could be identifiers, up to any other sign; those that close a sentence don't belong.
IDENTIFIER = re.compile(r"[A-Za-z0-9#/._-]{5,}")
CLOSING, OPENING = "#/._-", "([{<\"'`“‘„«"
SIZES, LEAST_DIGITS = range(5, 41), 4
CONTEXT_WORDS, CONTEXT_CHARS = 2, 60

FOUND = ("spans array<struct<start:int,end:int,kind:string,value:string,pattern:string>>, "
         "candidates array<struct<start:int,end:int,kind:string,value:string,pattern:string>>")
SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("value", pa.string()),
                  ("pattern", pa.string())])


def emails(text: str):
    """Places of addresses; each @ is tried once, with all characters before it that may belong."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of known shapes, by start and kind."""
    found = [(a, b, "email") for a, b in emails(text)]
    found += [(*m.span(), "ip") for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((*m.span(), "card"))
    found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def identifiers(text: str):
    """Places of strings that could be identifiers, whatever punctuation surrounds them."""
    for m in IDENTIFIER.finditer(text):
        value = m[0].rstrip(CLOSING)
        if len(value) in SIZES and sum("0" <= c <= "9" for c in value) >= LEAST_DIGITS:
            yield m.start(), m.start() + len(value)


def clear_of(places, known: list[tuple[int, int, str]]):
    """The places that overlap no known span; both are in order, so each is looked at once."""
    reached = passed = 0
    for start, end in places:
        while passed < len(known) and known[passed][0] < end:
            reached, passed = max(reached, known[passed][1]), passed + 1
        if reached <= start:
            yield start, end


def _described(text: str, start: int, end: int, kind: str) -> dict:
    """A span with the words before it; brackets and quotes that open right before it are no words."""
    before = text[max(0, start - CONTEXT_CHARS):start].rstrip(OPENING).lower().split()[-CONTEXT_WORDS:]
    pattern = re.sub("[0-9]", "0", " ".join(before)) if len(before) == CONTEXT_WORDS else None
    return {"start": start, "end": end, "kind": kind, "value": text[start:end], "pattern": pattern}


def _search(batch: list[bytes]) -> list[pa.Array]:
    spans, candidates = [], []
    for text in map(bytes.decode, batch):
        known = known_spans(text)
        spans.append([_described(text, *s) for s in known])
        candidates.append([_described(text, a, b, "found") for a, b in clear_of(identifiers(text), known)])
    return [pa.array(spans, pa.list_(SPAN)), pa.array(candidates, pa.list_(SPAN))]


def good_patterns(edges: DataFrame, rounds: int = 3, least_share: float = 0.6, least_seeds: int = 3) -> DataFrame:
    """``pattern`` and ``score`` of the patterns that known data support.

    ``edges`` has one row per distinct ``pattern`` and ``value``, with ``known`` 1 or 0.  A pattern
    needs ``least_seeds`` values that are known or, from the second round on, believed by at least
    ``least_share``; so patterns that precede discovered identifiers alone are reached too.
    """
    beliefs = edges.select("pattern", "value", "known", F.col("known").cast("double").alias("belief"))
    for left in reversed(range(rounds)):
        scored = (beliefs.groupBy("pattern")
                  .agg((F.sum("belief") / (F.count("*") + 1)).alias("score"), F.count_if(F.col("belief") >= least_share).alias("seeds"))
                  .where((F.col("seeds") >= least_seeds) & (F.col("score") >= least_share)).drop("seeds"))
        scored = written(scored)
        if left:
            trusted = (edges.join(scored, "pattern").groupBy("value")
                       .agg((1 - F.exp(F.sum(F.log1p(-F.col("score"))))).alias("trust")))
            beliefs = written(edges.join(trusted, "value", "left").select(
                "pattern", "value", "known", F.greatest("known", F.coalesce("trust", F.lit(0.0))).alias("belief")))
    return scored


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       with_rows: bool = False) -> DataFrame:
    """``doc_id`` and ``spans``: arrays of (start, end, kind, value), in order, in code points, end exclusive.

    Kinds are ``email``, ``ip``, ``card``, ``phone`` and, for identifiers that only their context
    gives away, ``found``.  Null texts are empty.  Rows that repeat an id stay apart.
    ``with_rows`` adds each document's whole row as ``row``.
    """
    texts = keyed_texts(docs, id_col, text_col, with_rows).withColumn("place", F.monotonically_increasing_id())
    rows = written(map_texts(texts, FOUND, lambda: _search))
    seen = rows.select(F.explode(F.concat("spans", "candidates")).alias("s")).where("s.pattern is not null")
    edges = written(seen.groupBy("s.pattern", "s.value")
                    .agg(F.max(F.when(F.col("s.kind") == "found", 0).otherwise(1)).alias("known")))
    chosen = (rows.select("place", F.explode("candidates").alias("s")).select("place", "s", "s.pattern")
              .join(good_patterns(edges).select("pattern"), "pattern")
              .groupBy("place").agg(F.collect_list("s").alias("more")))
    both = F.array_sort(F.concat("spans", F.coalesce("more", F.slice("spans", 1, 0))))
    return (rows.join(chosen, "place", "left").withColumn("spans", F.transform(both, lambda s: s.dropFields("pattern")))
            .drop("place", "candidates", "more"))


def mask(text: str, spans: list[dict]) -> str:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans the first counts."""
    parts, at = [], 0
    for span in spans:
        if span["start"] >= at:
            parts += text[at:span["start"]], f"<{span['kind']}>"
        at = max(at, span["end"])
    return "".join([*parts, text[at:]])


def redacted(text: Column, spans: Column) -> Column:
    """The text with its spans masked; a null text stays null."""
    @F.arrow_udf("string")
    def masked(texts: pa.Array, found: pa.Array) -> pa.Array:
        pairs = zip(texts, found, strict=True)
        return pa.array((mask(t.as_py(), s.as_py()) if s.is_valid and len(s) else t.as_py() for t, s in pairs), pa.string())

    return masked(text, F.transform(spans, lambda s: s.dropFields("value")))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span by start, then kind in the order of ``KINDS``."""
    rank = F.transform(spans, lambda s: F.struct(
        s["start"], F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]), s["end"], s["kind"].alias("kind")))
    return F.array_join(F.transform(F.array_sort(rank), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where personal data lie in each document."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    known = F.filter("spans", lambda s: s["kind"] != "found")
    return found.select("doc_id", *map(_count, KINDS[:4]), F.sha2(listed(known), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), _count("found"))
