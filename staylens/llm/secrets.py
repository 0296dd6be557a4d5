"""Finds secrets in whole texts: known shapes, and strings that look randomly generated.

All work is done by Spark SQL functions, row by row and without a shuffle.  Long runs of
key characters are put to a battery of randomness tests for the encoding that they seem to use:

* chi-squared: the quarters of the alphabet are used evenly;
* runs: values change between the lower and the upper half of the alphabet as often as by chance;
* serial correlation: a value tells nothing about the next one.

Runs that pass are weighed against ordinary text, whose letter frequencies make a random string
of length n less likely with each character.  Benjamini-Hochberg over these weights keeps the
expected share of ordinary words among a document's findings below ``false_share``: a short run
needs stranger characters than a long one, and so does each run in a document with many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Known shapes, by kind in the order in which they are listed.  A run that is bounded on the left is found whole.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{16,}"
LONG_RUN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
KINDS = ["assign", "access", "hex", "random"]

CAPITALS, LETTERS, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
BASE64 = CAPITALS + LETTERS + DIGITS + "+/"
#: Smaller alphabets of keys; the first that has all characters of a run is taken.
ALPHABETS = {"[0-9a-f]": DIGITS + "abcdef", "[0-9A-F]": DIGITS + "ABCDEF", "[a-z2-7]": LETTERS + "234567",
             "[A-Z2-7]": CAPITALS + "234567", "[a-z0-9]": LETTERS + DIGITS, "[A-Z0-9]": CAPITALS + DIGITS}
UUID = "^(?i:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})$"

#: Natural logarithm of how often ordinary text uses one given character of each set; the sets' complements are named.
TEXT_FREQUENCY = {"[^aehinorst]": -2.66, "[^cdfglmpuwy]": -3.72, "[^bjkqvxz]": -5.33, "[^A-Z]": -6.25, "[^0-9]": -5.81,
                  "[A-Za-z0-9]": -5.99}

#: Values that are joined one by one before their total counts as one.
BLOCK = 100

SPANS = "array<struct<start:bigint,end:bigint,value:string>>"


def _bound(value: Column, use) -> Column:
    """``use(value)``, with the value computed once, however often a lambda in ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def _before_each(values: Column, join, start: Column) -> Column:
    """For each value, all earlier ones joined, from ``start`` on.

    An array that grows is copied at each step, so values are first joined in blocks of ``BLOCK``.
    """
    def walk(items: Column, first: Column) -> Column:
        empty = F.struct(first.alias("reached"), F.array().cast("array<bigint>").alias("out"))
        return F.aggregate(items, empty, lambda seen, x: F.struct(
            join(seen["reached"], x).alias("reached"), F.concat(seen["out"], F.array(seen["reached"])).alias("out")),
            lambda seen: seen["out"])

    def in_blocks(items: Column) -> Column:
        last = F.size(items) - 1  # a slice would read the whole array for each block
        return F.transform(F.sequence(F.lit(0), last, F.lit(BLOCK)), lambda first: F.transform(
            F.sequence(first, F.least(first + BLOCK - 1, last)), lambda i: F.get(items, i)))

    def joined(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, start, join))
        return F.flatten(F.zip_with(blocks, walk(totals, start), walk))

    def scanned(items: Column) -> Column:
        return F.when(F.size(items) > 0, _bound(in_blocks(items), joined)).otherwise(F.array().cast("array<bigint>"))

    return _bound(values, scanned)


def _with_spans(df: DataFrame, kind: str, pattern: str) -> DataFrame:
    """Adds the leftmost non-overlapping matches with their places, in code points, end exclusive."""
    def placed(found: Column) -> Column:
        gaps = F.slice(F.split("text", pattern, -1), F.lit(1), F.size(found))
        sizes = F.zip_with(gaps, found, lambda gap, x: F.struct(
            F.length(gap).cast("bigint").alias("gap"), F.length(x).cast("bigint").alias("size"), x.alias("value")))
        return _bound(sizes, lambda parts: F.zip_with(
            parts, _before_each(F.transform(parts, lambda p: p["gap"] + p["size"]), lambda a, b: a + b, F.lit(0).cast("bigint")),
            lambda p, before: F.struct((before + p["gap"]).alias("start"), (before + p["gap"] + p["size"]).alias("end"),
                                       p["value"].alias("value"))))

    none = F.expr(f"cast(array() AS {SPANS})")
    return df.withColumn(kind, _bound(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)),
                                      lambda found: F.when(F.size(found) > 0, placed(found)).otherwise(none)))


def _clear_of(spans: Column, known: Column) -> Column:
    """The spans that overlap none of the known ones.

    In order of their starts, a span overlaps an earlier one if any of those reaches beyond its
    start, and a later one only if it overlaps the next.
    """
    def event(s: Column, fresh: bool) -> Column:
        return F.struct(s["start"].alias("start"), F.lit(fresh).alias("fresh"), s["end"].alias("end"), s["value"].alias("value"))

    def chosen(events: Column) -> Column:
        ends = F.transform(events, lambda e: F.when(e["fresh"], F.lit(0)).otherwise(e["end"]).cast("bigint"))
        nexts = F.transform(F.slice(events, F.lit(2), F.size(events)), lambda e: e["start"])
        rows = F.arrays_zip(events.alias("e"), _before_each(ends, lambda a, b: F.greatest(a, b), F.lit(0).cast("bigint")).alias("reached"),
                            nexts.alias("next"))
        kept = F.filter(rows, lambda r: r["e"]["fresh"] & (r["reached"] <= r["e"]["start"])
                        & (r["next"].isNull() | (r["next"] >= r["e"]["end"])))
        return F.transform(kept, lambda r: F.struct(*(r["e"][c].alias(c) for c in ("start", "end", "value"))))

    events = F.concat(F.transform(known, lambda s: event(s, False)), F.transform(spans, lambda s: event(s, True)))
    return F.when(F.size(spans) > 0, _bound(F.array_sort(events), chosen)).otherwise(spans)


def _body(run: Column) -> Column:
    """The key in a run: without padding, a name and equals sign before it, and the hyphens of a UUID."""
    bare = F.regexp_replace(F.regexp_replace(run, "=+$", ""), "^.*=", "")
    return F.when(bare.rlike(UUID), F.translate(bare, "-", "")).otherwise(F.translate(bare, "-_", "+/"))


def _alphabet(body: Column) -> Column:
    """All characters of the encoding that a key seems to use."""
    return F.coalesce(*(F.when(body.rlike(f"^{one}+$"), F.lit(all_)) for one, all_ in ALPHABETS.items()), F.lit(BASE64))


def _looks_random(body: Column, strictness: float) -> Column:
    """Whether a key passes the three tests for the encoding it seems to use."""
    measured = F.transform(F.array(F.struct(body.alias("body"), _alphabet(body).alias("alphabet"))), lambda x: F.struct(
        F.transform(F.split(x["body"], ""), lambda c: (F.instr(x["alphabet"], c) - 0.5) / F.length(x["alphabet"])).alias("v")))
    passed = F.transform(measured, lambda m: _passes(m["v"], strictness))
    return passed[0]


def _total(values: Column, term) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + term(x))


def _passes(v: Column, strictness: float) -> Column:
    """``v``: the places of the characters in the alphabet, between 0 and 1."""
    n = F.greatest(F.size(v), F.lit(2)).cast("double")
    quarters = [_total(v, lambda x, q=q: F.when((x >= q / 4) & (x < (q + 1) / 4), 1.0).otherwise(0.0)) for q in range(4)]
    chi = sum(((count - n / 4) * (count - n / 4) / (n / 4) for count in quarters), F.lit(0.0))
    # Wilson and Hilferty: the cube root of chi-squared by its 3 degrees of freedom is nearly normal.
    uneven = (F.cbrt(chi / 3) - (1 - 2 / 27)) / (2 / 27) ** 0.5
    high = _total(v, lambda x: F.when(x >= 0.5, 1.0).otherwise(0.0))
    pairs = F.zip_with(F.slice(v, 1, F.size(v) - 1), F.slice(v, 2, F.size(v)), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    runs = 1 + _total(pairs, lambda p: F.when((p["a"] >= 0.5) != (p["b"] >= 0.5), 1.0).otherwise(0.0))
    expected = 2 * high * (n - high) / n + 1
    spread = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(1e-9)))
    # Uniform values have the mean 1/2 and the variance 1/12.
    serial = _total(pairs, lambda p: (p["a"] - 0.5) * (p["b"] - 0.5)) * 12 / F.sqrt(n)
    return (F.size(v) >= 16) & (uneven < strictness) & (F.abs((runs - expected) / spread) < strictness) & (F.abs(serial) < strictness)


def _weight(body: Column) -> Column:
    """Logarithm of how much likelier a uniform choice of characters makes a key than ordinary text does.

    Without lower-case letters it is compared with text all in capitals, which has the same letters.
    """
    shown = F.when(body == F.upper(body), F.lower(body)).otherwise(body)
    text = sum((F.length(F.regexp_replace(shown, other, "")) * often for other, often in TEXT_FREQUENCY.items()), F.lit(0.0))
    return -F.length(body) * F.log(F.length(_alphabet(body))) - text


def find_secrets(docs: DataFrame, false_share: float = 0.01, strictness: float = 3.0, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id`` and, by kind, arrays of (start, end, value): ``assign``, ``access``, ``hex``, ``random``.

    ``assign``: a value of 12 or more characters given to a name like password or api_key;
    ``access``: access key ids; ``hex``: 16 or more hexadecimal digits; ``random``: runs that pass
    the tests, are unlikely as text, and overlap none of the others.  Null texts are empty.
    """
    found = docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    for kind, pattern in zip(KINDS, (ASSIGN, ACCESS, HEX, LONG_RUN), strict=True):
        found = _with_spans(found, kind, pattern)
    found = found.withColumn("assign", F.filter("assign", lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= 12))
    known = F.concat("assign", "access", "hex")
    keys = F.transform(_clear_of(F.col("random"), known), lambda s: F.struct(s.alias("span"), _body(s["value"]).alias("body")))
    weighed = F.transform(keys, lambda k: F.struct((-_weight(k["body"])).alias("order"), k["span"].alias("span"),
                                                   k["body"].alias("body")))
    found = found.select("doc_id", "assign", "access", "hex", F.array_sort(weighed).alias("runs"))
    share = F.size("runs") / F.lit(false_share)
    enough = F.transform("runs", lambda r, i: F.when(-r["order"] >= F.log(share / (i + 1)), i + 1).otherwise(0))
    chosen = F.slice("runs", 1, F.coalesce(F.array_max(enough), F.lit(0)))
    passed = F.filter(chosen, lambda r: _looks_random(r["body"], strictness))
    return found.select("doc_id", "assign", "access", "hex",
                        F.when(F.size("runs") > 0, F.transform(passed, lambda r: r["span"]))
                        .otherwise(F.expr(f"cast(array() AS {SPANS})")).alias("random"))


def listed(kinds: list[str]) -> Column:
    """``kind:start:end`` of all spans by start, then kind as listed, joined by commas."""
    def labelled(order: int, kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"),
                                                    s["end"].alias("end"), F.lit(kind).alias("kind")))

    spans = F.array_sort(F.concat(*(labelled(i, kind) for i, kind in enumerate(kinds))))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where secrets lie in each document."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", *(F.size(k).cast("bigint").alias(f"n_{k}") for k in KINDS[:3]),
                        F.sha2(listed(KINDS[:3]), 256).alias("base_sha256"), listed(KINDS).alias("spans"),
                        F.size("random").cast("bigint").alias("n_random"))
