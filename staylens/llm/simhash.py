"""Near-duplicate documents by SimHash fingerprints, joined on pigeonhole blocks.

A fingerprint is cut into ``blocks`` blocks.  Two fingerprints that differ in at most
``max_bits`` bits agree in at least ``blocks - max_bits`` of them, so each fingerprint is
listed under every choice of that many blocks and only fingerprints with a common entry are
compared.  Copies share a fingerprint and are counted as one; links join distinct fingerprints.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.batches import keyed_texts, map_texts
from staylens.llm.components import connected_components
from staylens.session import cut_lineage

HASH_SEED = 42


def _fingerprints(shingle_words: int):
    def run(texts: list[bytes]) -> list[pa.Array]:
        hashes, counts = [], []
        digest = xxhash.xxh64_intdigest
        for text in texts:
            words = text.lower().split()
            joined = b" ".join(words)
            ends = np.cumsum([len(w) + 1 for w in words], dtype=np.int64) if words else np.zeros(0, np.int64)
            starts = np.concatenate([[0], ends[:-1]]) if words else ends
            size = min(shingle_words, len(words))
            last = (ends[size - 1:] - 1).tolist() if words else []
            made = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts[:len(last)].tolist(), last, strict=True)]
            hashes += made
            counts.append(len(made))
        counts = np.array(counts, dtype=np.int64)
        prints = np.zeros(len(texts), dtype="<u8")
        filled = counts > 0
        if filled.any():
            raw = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little")
            first = (np.cumsum(counts) - counts)[filled]
            ones = np.add.reduceat(bits, first, axis=0, dtype=np.int32)
            majority = ones * 2 > counts[filled, None]
            prints[filled] = np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel()
        return [pa.array(prints.view("<i8"), pa.int64())]

    return run


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id`` and the 64-bit ``fingerprint`` (as a signed long) of each whole text.

    Words are lower-cased (A-Z) and split at ASCII white space.  A bit is set if it is set in
    over half of the shingles' XXH64 values, repeats included.  A text of fewer words than a
    shingle is one shingle; without words, or null, its fingerprint is zero.
    """
    return map_texts(keyed_texts(docs, id_col, text_col), "fingerprint bigint",
                     lambda: _fingerprints(shingle_words))


def near_fingerprints(prints: DataFrame, max_bits: int = 2, blocks: int = 6) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct fingerprints that differ in at most ``max_bits`` bits, each once."""
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    masks = [sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in choice)
             for choice in combinations(range(blocks), blocks - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    distinct = prints.select("fingerprint").distinct()
    entries = distinct.select("fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("choice", "part"))
    left = entries.select(F.col("fingerprint").alias("a"), "choice", "part")
    right = entries.select(F.col("fingerprint").alias("b"), "choice", "part")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    # A pair can share several entries; it is kept under the first one only.
    first = F.lit(len(signed))
    for i in reversed(range(len(signed))):
        first = F.when(differing.bitwiseAND(F.lit(signed[i])) == 0, i).otherwise(first)
    return (left.join(right, ["choice", "part"])
            .where((F.col("a") < F.col("b")) & (F.bit_count(differing) <= max_bits) & (first == F.col("choice")))
            .select("a", "b"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, blocks: int = 6,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (long), ``component_id``.

    ``component_id`` is the smallest id among the documents reachable through links, the document
    itself included.  Rows without id are linked like others; a group that has no id at all has a
    null component.  Repeated rows stay repeated.
    """
    prints = cut_lineage(fingerprints(docs, shingle_words, id_col, text_col))
    smallest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    classes = connected_components(near_fingerprints(prints, max_bits, blocks))
    by_print = smallest.join(classes, smallest.fingerprint == classes.node, "left").select(
        "fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("class"))
    by_print = cut_lineage(by_print)
    roots = by_print.groupBy("class").agg(F.min("smallest").alias("component_id"))
    named = cut_lineage(by_print.join(roots, "class").select(F.col("fingerprint").alias("of"), "component_id"))
    return (prints.join(named, prints.fingerprint == named.of, "left")
            .select("doc_id", "fingerprint", "component_id"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most two differing bits."""
    groups = near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")
