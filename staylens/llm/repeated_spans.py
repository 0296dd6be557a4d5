"""Removes long word sequences that an earlier document also holds.

The corpus is seen as a De Bruijn graph whose nodes are runs of ``NODE_WORDS`` words and whose
edges are the words from one node to the next.  Only nodes with the smallest hash within some
window are kept, so the graph is small, yet every window has a node of its own, which is the
same one wherever the window occurs.

Spark groups all occurrences of a node and finds its earliest document and whether one edge
alone leaves or enters it.  Joined back, this compacts each document into nonbranching paths:
every document that holds a node of a path holds the whole path, so the earliest document of
a window's node settles it if the window lies inside.  Only windows that reach over a branch are compared one
by one.  Sequences are compared by two independent hashes, of 96 bits together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staylens.llm.batches import slices
from staylens.session import written

NODE_WORDS = 8
#: Odd multipliers of the two rolling hashes, and the marks of a document's start and end.
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
START, END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)

NODES = "doc_id bigint, row_hash int, at int, node bigint, node2 int, into bigint, out bigint"
MARKED = ("doc_id bigint, row_hash int, n_words bigint, n_removed bigint, kept_sha256 string, "
          "spans array<struct<first:int,last:int>>, text string, "
          "open array<struct<at:int,w:bigint,w2:int>>")
RESULT = ["doc_id", "n_words", "n_removed", "kept_sha256", "spans"]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class WordRuns:
    """Hashes of any run of words in a list of documents, laid end to end."""

    def __init__(self, docs: list[list[bytes]]):
        self.counts = np.array([len(d) for d in docs], dtype=np.int64)
        self.ends = np.cumsum(self.counts)
        self.starts = self.ends - self.counts
        plain = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(docs)), dtype=np.uint64)
        self.sums = []
        for multiplier, words in zip(MULTIPLIERS, (plain, _mix(plain + np.uint64(1))), strict=True):
            powers = np.full(len(words) + 1, multiplier, dtype=np.uint64)
            inverse = np.full(len(words) + 1, pow(multiplier, -1, 1 << 64), dtype=np.uint64)
            powers[0] = inverse[0] = 1
            total = np.zeros(len(words) + 1, dtype=np.uint64)
            np.cumsum(words * np.cumprod(powers)[:-1], out=total[1:])
            self.sums.append((total, np.cumprod(inverse)))

    def hashed(self, first: np.ndarray, end: np.ndarray, which: int = 0) -> np.ndarray:
        """Hash of the words ``first`` to ``end`` (exclusive), for each pair."""
        total, inverse = self.sums[which]
        return _mix((total[end] - total[first]) * inverse[first] + (end - first).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """First words of all windows of ``size`` words within a document."""
        room = np.maximum(0, self.counts - size + 1)
        return np.repeat(self.starts - (np.cumsum(room) - room), room) + np.arange(room.sum())

    def nodes(self, window: int) -> np.ndarray:
        """First words of the nodes: runs with the smallest hash in some window."""
        total = int(self.ends[-1]) if len(self.ends) else 0
        starts, width = self.windows(window), window - NODE_WORDS + 1
        if not len(starts):
            return starts
        at = np.arange(total - NODE_WORDS + 1)
        hashes = self.hashed(at, at + NODE_WORDS)
        least = np.zeros(len(hashes), dtype=np.uint64)
        least[starts] = _sliding(np.minimum, hashes, width)[starts]
        padded = np.concatenate([np.zeros(width - 1, dtype=np.uint64), least])
        return np.flatnonzero((_sliding(np.maximum, padded, width) == hashes) & (hashes > 0))

    def own_nodes(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word of each window, and that of its node: the first one with its smallest hash."""
        starts, nodes = self.windows(window), self.nodes(window)
        hashes = self.hashed(nodes, nodes + NODE_WORDS)
        best = np.searchsorted(nodes, starts)
        last = np.searchsorted(nodes, starts + window - NODE_WORDS, side="right") - 1
        for step in range(1, int((last - best).max(initial=0)) + 1):
            other = np.minimum(np.searchsorted(nodes, starts) + step, last)
            best = np.where(hashes[other] < hashes[best], other, best)
        return starts, nodes[best]


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` over each run of ``width`` values, by doubling."""
    size, out = 1, values
    while size * 2 <= width:
        out = pick(out[:-size], out[size:])
        size *= 2
    return pick(out[:len(values) - width + 1], out[width - size:][:len(values) - width + 1])


def _short(hashes: np.ndarray) -> np.ndarray:
    """The upper half of each hash."""
    return (hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _edge(hashes: np.ndarray) -> pa.Array:
    """48 bits of each hash: only the edges of one node are compared."""
    return pa.array((hashes >> np.uint64(16)).view(np.int64))


def _node_rows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                runs = WordRuns([t.split() for t in part.column("text").cast(pa.binary()).to_pylist()])
                at = runs.nodes(window)
                doc = np.searchsorted(runs.ends, at, side="right")
                same = np.diff(doc) == 0
                close = np.append(np.where(same, at[1:] + NODE_WORDS, runs.ends[doc[:-1]]), runs.ends[doc[-1:]])
                begin = np.append(runs.starts[doc[:1]], np.where(same, at[:-1], runs.starts[doc[1:]]))
                out, into = runs.hashed(at, close), runs.hashed(begin, at + NODE_WORDS)
                out[np.append(~same, True)[:len(at)]] ^= END
                into[np.append(True, ~same)[:len(at)]] ^= START
                rows = pa.array(doc)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(rows), part.column("row_hash").take(rows),
                     pa.array((at - runs.starts[doc]).astype(np.int32)), pa.array(runs.hashed(at, at + NODE_WORDS).view(np.int64)),
                     pa.array(_short(runs.hashed(at, at + NODE_WORDS, 1))), _edge(into), _edge(out)],
                    names=["doc_id", "row_hash", "at", "node", "node2", "into", "out"])

    return run


def _spans(removed: np.ndarray) -> list[dict]:
    """Runs of marked words as first and last."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], removed, [False]]).astype(np.int8)))
    return [{"first": a, "last": b - 1} for a, b in edges.reshape(-1, 2).tolist()]


def _digest(words: list[bytes], removed: np.ndarray | None = None) -> str:
    kept = words if removed is None else [w for w, gone in zip(words, removed.tolist(), strict=True) if not gone]
    return hashlib.sha256(b" ".join(kept)).hexdigest()


def _covered(first: np.ndarray, window: int, size: int) -> np.ndarray:
    """Marks the words of the windows that start at ``first``."""
    steps = np.zeros(size + 1, dtype=np.int64)
    np.add.at(steps, first, 1)
    np.add.at(steps, first + window, -1)
    return np.cumsum(steps[:-1]) > 0


def _mark(doc_id: int, words: list[bytes], nodes: list[dict], window: int) -> tuple[np.ndarray, list[dict]]:
    """Words removed by whole paths, and the windows over branches that are still open."""
    nodes = sorted(nodes, key=lambda n: n["at"])
    at, earliest = (np.array([n[k] for n in nodes]) for k in ("at", "earliest"))
    one_out, one_in = (np.array([n[k] for n in nodes]) for k in ("one_out", "one_in"))
    total, index = len(words), np.arange(len(at))
    # The path from a node ends at the next node with several edges out, or with the text.
    stop = np.minimum.accumulate(np.where(one_out, len(at), index)[::-1])[::-1]
    reach = np.append(at + NODE_WORDS, total)[stop]
    origin = np.append(at, 0)[np.maximum.accumulate(np.where(one_in, -1, index))]
    runs = WordRuns([words])
    starts, own = runs.own_nodes(window)
    # A window whose node no other document has is unique.
    place = np.minimum(np.searchsorted(at, own), len(at) - 1)
    shared = at[place] == own
    starts, place = starts[shared], place[shared]
    inside = (origin[place] <= starts) & (starts + window <= reach[place])
    removed = _covered(starts[inside & (earliest[place] < doc_id)], window, total)
    open_at = starts[~inside]
    hashes = [runs.hashed(open_at, open_at + window).view(np.int64).tolist(),
              _short(runs.hashed(open_at, open_at + window, 1)).tolist()]
    return removed, [{"at": a, "w": w, "w2": w2} for a, w, w2 in zip(open_at.tolist(), *hashes, strict=True)]


def _path_rows(window: int, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for doc_id, row_hash, text, nodes in zip(*(part.column(c).to_pylist() for c in (
                        "doc_id", "row_hash", "text", "nodes")), strict=True):
                    words = text.encode().split()
                    row = {"doc_id": doc_id, "row_hash": row_hash, "n_words": len(words), "n_removed": 0, "spans": []}
                    removed, still_open = None, []
                    if nodes:
                        removed, still_open = _mark(doc_id, words, nodes, window)
                        row |= {"n_removed": int(removed.sum()), "spans": _spans(removed)}
                    if still_open:
                        row |= {"text": text, "open": still_open}
                    else:
                        row["kept_sha256"] = _digest(words, removed if row["n_removed"] else None)
                    rows.append(row)
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return run


def _final_rows(window: int, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for row in part.to_pylist():
                    words = row["text"].encode().split()
                    removed = np.zeros(len(words), dtype=bool)
                    for span in row["spans"]:
                        removed[span["first"]:span["last"] + 1] = True
                    if row["found"]:
                        first = np.array(row["found"])
                        removed |= _covered(first, window, len(words))
                    rows.append({"doc_id": row["doc_id"], "n_words": len(words), "n_removed": int(removed.sum()),
                                 "kept_sha256": _digest(words, removed), "spans": _spans(removed)})
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return run


def repeated_spans(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256``, ``spans``.

    A word is removed if it lies in a run of ``window`` words (split at ASCII white space) that also
    starts in a document with a smaller id.  ``spans`` are the removed words (first, last, from 0);
    the digest is that of the other words, joined by spaces.  Ids are integers.  Documents without id
    keep all words and remove none; rows that share an id don't remove each other's words.
    """
    texts = docs.select(docs[id_col].cast("bigint").alias("doc_id"),
                        F.coalesce(docs[text_col], F.lit("")).alias("text")).withColumn("row_hash", F.hash("text"))
    nodes = written(texts.where("doc_id is not null").mapInArrow(_node_rows(window), NODES))
    shared = (nodes.groupBy("node", "node2")
              .agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"),
                   (F.min("out") == F.max("out")).alias("one_out"), (F.min("into") == F.max("into")).alias("one_in"))
              .where("earliest < latest").drop("latest"))
    by_doc = (nodes.select("node", "node2", "doc_id", "row_hash", "at").join(shared, ["node", "node2"])
              .groupBy("doc_id", "row_hash")
              .agg(F.collect_set(F.struct("at", "earliest", "one_out", "one_in")).alias("nodes")))
    marked_schema = StructType.fromDDL(MARKED)
    marked = written(texts.join(by_doc, ["doc_id", "row_hash"], "left").select("doc_id", "row_hash", "text", "nodes")
                     .mapInArrow(_path_rows(window, to_arrow_schema(marked_schema)), marked_schema))
    windows = marked.where("open is not null").select("doc_id", "row_hash", F.inline("open"))
    first = (windows.groupBy("w", "w2").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
             .where("earliest < latest"))
    found = (windows.join(first, ["w", "w2"]).where("doc_id > earliest")
             .groupBy("doc_id", "row_hash").agg(F.collect_set("at").alias("found")))
    result_schema = StructType([f for f in marked_schema.fields if f.name in RESULT])
    late = (marked.where("open is not null").join(found, ["doc_id", "row_hash"], "left")
            .select("doc_id", "text", "spans", "found")
            .mapInArrow(_final_rows(window, to_arrow_schema(result_schema)), result_schema))
    return marked.where("open is null").select(RESULT).union(late.select(RESULT))


def without_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document when passages of 50 words that earlier documents hold are removed."""
    return repeated_spans(spark.read.parquet(f"{data_dir}/documents.parquet"))
