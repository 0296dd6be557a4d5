"""Finds benchmark passages in documents with Wu-Manber multi-pattern search over words.

Every run of ``window`` consecutive words of a test item is a pattern; an item with fewer
words is one pattern.  A shift table over pairs of words tells how far the search may jump;
pairs that end a pattern lead to a bucket of patterns, which are compared word by word.

Documents are only scanned, never shuffled.  Test items are sent to the executors in blocks
of at most ``block_bytes`` of text, so a test set of any size can be searched.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.batches import keyed_texts, map_texts
from staylens.session import cut_lineage

#: Everything but digits, letters and non-ASCII characters separates words.
SEPARATORS = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))

FOUND = "n_words bigint, hits array<struct<first:int,last:int>>, items array<string>"


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased (A-Z only) words of a UTF-8 text."""
    return text.lower().translate(SEPARATORS).split()


class WuManber:
    """Search tables for word sequences that all have ``length`` words."""

    def __init__(self, patterns: dict[tuple[bytes, ...], set[str]], length: int):
        self.length, self.block = length, min(2, length)
        self.skip = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[bytes, list]] = defaultdict(lambda: defaultdict(list))
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                block = pattern[end - self.block:end]
                self.shift[block] = min(length - end, self.shift.get(block, self.skip))
            self.buckets[pattern[-self.block:]][pattern[0]].append((pattern, items))

    def search(self, words: list[bytes]):
        """(first word, items) of each occurrence, in order."""
        end, total, length, width = self.length, len(words), self.length, self.block
        shift, skip = self.shift, self.skip
        while end <= total:
            block = (words[end - 2], words[end - 1]) if width == 2 else (words[end - 1],)
            jump = shift.get(block, skip)
            if jump:
                end += jump
                continue
            start = end - length
            for pattern, items in self.buckets[block].get(words[start], ()):
                if all(a == b for a, b in zip(pattern, words[start:end], strict=True)):
                    yield start, items
            end += 1


@lru_cache(maxsize=2)
def _tables(items: tuple[tuple[str, str], ...], window: int) -> list[WuManber]:
    """One set of tables for each pattern length."""
    by_length: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        words = tuple(words_of(text.encode()))
        size = min(window, len(words))
        for start in range(len(words) - size + 1 if size else 0):
            by_length[size][words[start:start + size]].add(item_id)
    return [WuManber(patterns, size) for size, patterns in sorted(by_length.items())]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching (first, last) spans as one, in order."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def _scan(texts: DataFrame, items: tuple[tuple[str, str], ...], window: int) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(items)

    def search(batch: list[bytes]) -> list[pa.Array]:
        tables, counts, hits, found = _tables(shared.value, window), [], [], []
        for text in batch:
            words, spans, ids = words_of(text), [], set()
            for table in tables:
                for start, items in table.search(words):
                    spans.append((start, start + table.length - 1))
                    ids |= items
            counts.append(len(words))
            hits.append([{"first": a, "last": b} for a, b in merged(spans)])
            found.append(sorted(ids))
        return [pa.array(counts, pa.int64()),
                pa.array(hits, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                pa.array(found, pa.list_(pa.string()))]

    return map_texts(texts, FOUND, lambda: search)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                            id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                            item_text_col: str = "text", block_bytes: int = 32 << 20,
                            with_rows: bool = False) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit``, ``hits``, ``items``.

    ``n_hit`` counts the words inside an occurrence of a pattern; ``hits`` are the spans of such
    words (first, last, from 0); ``items`` are the ids, as sorted text, of test items with an
    occurrence.  Null texts have no words.  Test items without words or without id are never
    found; items that repeat count once.  An empty test set finds nothing.  ``with_rows`` adds each
    document's whole row as ``row``.
    """
    items = benchmark.select(benchmark[item_col].cast("string").alias("item"),
                             benchmark[item_text_col].alias("text")).dropna().distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, math.ceil(size / block_bytes))
    block = F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks))
    found = keyed_texts(docs, id_col, text_col, with_rows)
    rows = ["row"] if with_rows else []
    for b in range(n_blocks):
        patterns = tuple(sorted(map(tuple, items.where(block == b).collect())))
        if b:  # the texts are written once for each further block, so that one block is in memory
            found = cut_lineage(found.select("doc_id", *rows, F.col("whole").alias("text"),
                                             F.col("hits").alias("hits_before"),
                                             F.col("items").alias("items_before")))
        found = _scan(found.withColumn("whole", F.col("text")) if b < n_blocks - 1 else found, patterns, window)
        if b:
            found = (found.withColumn("hits", F.array_sort(F.concat("hits_before", "hits")))
                     .withColumn("items", F.array_sort(F.array_union("items_before", "items"))))
    return found.select("doc_id", *rows, "n_words", _covered("hits").alias("n_hit"), "hits", "items")


def _covered(spans: str) -> Column:
    """Words in at least one of the sorted spans."""
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-1).alias("end"))
    return F.aggregate(spans, start, lambda seen, span: F.struct(
        (seen["n"] + F.greatest(F.lit(0), span["last"] - F.greatest(span["first"] - 1, seen["end"]))).alias("n"),
        F.greatest(seen["end"], span["last"]).alias("end")), lambda seen: seen["n"])


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from how many test items."""
    found = find_benchmark_passages(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                    spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "hits", "items")
