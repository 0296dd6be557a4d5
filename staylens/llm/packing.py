"""Packs documents into fixed-length training sequences, similar documents together.

Each text becomes a vector of hashed tokens, projected to a few dimensions.  Its place on a
Hilbert curve through those dimensions is a sort key: documents near each other on the curve
use similar tokens.  One pass over the texts finds their keys and token ids, which are written as
a table.  Spark range-sorts that table by key, and each task lays the ids of its documents end to
end and cuts them into sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.batches import keyed_texts, map_texts, slices
from staylens.llm.tokens import encoder, vocabulary_path
from staylens.session import written

DIMENSIONS = 4
BITS = 12
BUCKETS = 1 << 12

PIECES = ("start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, "
          "`offset` bigint")


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Distance along the Hilbert curve of integer points, one per row, with ``bits`` bits a coordinate.

    The coordinates are turned into the curve's transposed index by Skilling's method: from the
    top bit down, each step undoes the reflections and exchanges of the cells that hold the point.
    """
    axes = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in axes:
            inside = (axis >> level) & 1 == 1
            swapped = np.where(inside, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(inside, below, swapped)
            axis ^= swapped
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    flips = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    axes ^= flips
    key = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = (key << 1) | ((axis >> level) & 1)
    return key


def _curve_places(dimensions: int, bits: int):
    """Hilbert keys of documents by their token ids, the end id included."""
    projection = np.random.default_rng(7).standard_normal((BUCKETS, dimensions), dtype=np.float32)

    def run(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        # Fibonacci hashing: the top bits of the product choose the bucket.
        hashed = (ids.astype(np.uint32) * np.uint32(2654435769)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
        sums = np.add.reduceat(projection[hashed], np.cumsum(counts) - counts, axis=0, dtype=np.float64)
        unit = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
        cells = np.minimum(((unit + 1) / 2 * (1 << bits)).astype(np.int64), (1 << bits) - 1)
        return pa.array(hilbert_key(cells, bits))

    return run


def _id_bytes(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """The ids of each document as one binary value."""
    ends = np.concatenate([[0], np.cumsum(counts)]) * ids.itemsize
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids)])


class SequenceCutter:
    """Lays documents end to end and cuts the ids every ``size`` ids.

    What is left at the end is cut at powers of two, longest first, so no sequence needs padding.
    """

    def __init__(self, size: int, first_sequence: int):
        self.size, self.sequence = size, first_sequence
        self.ids = np.zeros(0, dtype=np.int32)
        self.docs: pa.Array | None = None
        self.begin = self.length = self.total = np.zeros(0, dtype=np.int64)

    def add(self, docs: pa.Array, ids: np.ndarray, counts: np.ndarray) -> list[pa.Array]:
        """Pieces of the sequences that are now full."""
        self.docs = docs if self.docs is None else pa.concat_arrays([self.docs, docs])
        self.ids = np.concatenate([self.ids, ids])
        self.begin = np.concatenate([self.begin, np.zeros_like(counts)])
        self.length = np.concatenate([self.length, counts])
        self.total = np.concatenate([self.total, counts])
        return self._cut(np.full(len(self.ids) // self.size, self.size))

    def finish(self) -> list[pa.Array]:
        """Pieces of what is left."""
        left = len(self.ids)
        return self._cut(np.array([1 << b for b in reversed(range(left.bit_length())) if left >> b & 1], dtype=np.int64))

    def _cut(self, sizes: np.ndarray) -> list[pa.Array]:
        ends = np.cumsum(sizes)
        taken = int(ends[-1]) if len(ends) else 0
        doc_ends = np.cumsum(self.length)
        doc_starts = doc_ends - self.length
        cuts = np.unique(np.concatenate([doc_starts[doc_starts < taken], ends - sizes, [taken]]))
        a, b = cuts[:-1], cuts[1:]
        doc = np.searchsorted(doc_ends, a, side="right")
        sequence = np.searchsorted(ends, a, side="right")
        plain = self.ids.astype("<u4")
        pieces = [self.docs.take(pa.array(doc)), self.begin[doc] + a - doc_starts[doc], b - a,
                  [zlib.crc32(plain[i:j]) for i, j in zip(a.tolist(), b.tolist(), strict=True)],
                  self.total[doc], self.sequence + sequence, a - (ends - sizes)[sequence]]
        self.sequence += len(sizes)
        # The last document may have been cut; what follows the cut stays.
        rest = int(np.searchsorted(doc_ends, taken, side="right"))
        gone = np.maximum(0, taken - doc_starts[rest:])
        self.docs, self.ids, self.total = self.docs.slice(rest), self.ids[taken:], self.total[rest:]
        self.begin, self.length = self.begin[rest:] + gone, self.length[rest:] - gone
        return [pieces[0], *(pa.array(p, pa.int64()) for p in pieces[1:])]


def pack_sequences(docs: DataFrame, size: int = 1024, vocabulary: str | None = None,
                   dimensions: int = DIMENSIONS, bits: int = BITS, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per piece of a document in a sequence.

    Columns: ``doc_id``, ``start`` (ids of the document before the piece), ``length``,
    ``ids_crc32``, ``doc_tokens`` (with the end id), ``sequence_id``, ``offset`` in the sequence.
    Each token lies in exactly one piece.  All sequences have ``size`` tokens, but for a few at
    the end of each partition, whose lengths are smaller powers of two.  Null texts hold the end
    id alone.  Copies have equal keys and follow one another; a fixed order breaks ties, so a very
    large group of copies is spread over several tasks.
    """
    vocabulary = vocabulary or vocabulary_path()
    texts = keyed_texts(docs, id_col, text_col).withColumn("tie", F.monotonically_increasing_id())

    def start_task():
        tokens, places = encoder(vocabulary), _curve_places(dimensions, bits)

        def run(batch: list[bytes]) -> list[pa.Array]:
            ids, counts = tokens.encode(batch)
            return [places(ids, counts), _id_bytes(ids.astype(tokens.id_type), counts)]

        return run

    # Range partitioning reads its input twice; the table keeps it from encoding the texts twice.
    placed = written(map_texts(texts, "place bigint, ids binary", start_task))
    along = placed.repartitionByRange("place", "tie").sortWithinPartitions("place", "tie").select("doc_id", "ids")
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_type, cutter = encoder(vocabulary).id_type, SequenceCutter(size, TaskContext.get().partitionId() << 36)
        for batch in batches:
            for part in slices(batch, "ids"):
                stored = part.column("ids")
                ids = np.frombuffer(b"".join(stored.to_pylist()), dtype=id_type).astype(np.int32)
                counts = pc.binary_length(stored).to_numpy().astype(np.int64) // id_type.itemsize
                yield pa.RecordBatch.from_arrays(cutter.add(part.column("doc_id"), ids, counts), names=names)
        if len(cutter.ids):
            yield pa.RecordBatch.from_arrays(cutter.finish(), names=names)

    return along.mapInArrow(cut, f"doc_id {docs.schema[id_col].dataType.simpleString()}, {PIECES}")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens."""
    return pack_sequences(spark.read.parquet(f"{data_dir}/documents.parquet"))
