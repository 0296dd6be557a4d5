"""Alignment of two tokenizers over a corpus: which tokens of one cover which tokens of the other.

Each text is tokenised whole by both.  Where tokens of both end at the same byte and the next ones
begin with a space, the text is cut, about once a word.  Such windows recur all the time, so each
distinct pair of id sequences is aligned once per Python worker.  What the corpus says about a pair
of ids, the number of documents that link them, is counted by Spark and joined back.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from staylens.llm.batches import keyed_texts, map_texts, ragged
from staylens.llm.tokens import BYTE_NAMES, Places, encoder, vocabulary_path
from staylens.session import written

PIECES_FILE = "piece_bpe_32k.model"
#: Bits of the second tokenizer's ids in a pair.
ID_BITS = 20
#: Distinct id pairs, of some 40 bytes each, up to which their counts go to every executor; more are joined by a shuffle.
BROADCAST_PAIRS = 4_000_000
ALIGNED = ("n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
           "pairs array<bigint>, times array<int>")


class Windows:
    """Numbers windows by their id sequences and keeps their alignments, up to about ``most`` of them."""

    def __init__(self, a_size: np.ndarray, b_size: np.ndarray, most: int = 300_000):
        self.a_size, self.b_size, self.most = a_size, b_size, most
        # Each id as text, first with a comma, then with the sign that closes its side of a group.
        self.a_names = np.array([f"{i}{sign}" for sign in ",|" for i in range(len(a_size))], dtype=object)
        self.b_names = np.array([f"{i}{sign}" for sign in ",;" for i in range(len(b_size))], dtype=object)
        self.clear()

    def clear(self) -> None:
        self.numbers = Places()
        self.groups: list[str] = []
        self.n_groups = self.begin = self.n_links = self.links = np.zeros(0, dtype=np.int64)

    def look_up(self, keys: Iterable[bytes]) -> np.ndarray:
        """Numbers of windows; a key holds 32-bit ids: those of one side, -1, and those of the other."""
        if len(self.numbers) > self.most:
            self.clear()
        known = len(self.numbers)
        found = np.fromiter(map(self.numbers.__getitem__, keys), dtype=np.int64)
        new = [*islice(self.numbers, known, None)]
        if new:
            self._align(np.frombuffer(b"".join(new), dtype=np.int32).astype(np.int64), np.cumsum([*map(len, new)]) // 4)
        return found

    def _align(self, ids: np.ndarray, stop: np.ndarray) -> None:
        """Aligns new windows, laid end to end.  A group ends where tokens of both sides end."""
        middle = np.flatnonzero(ids < 0)
        begin = np.append(0, stop[:-1])
        turns = np.zeros(len(ids) + 1, dtype=np.int8)
        turns[begin], turns[middle] = 1, -1
        on_a = np.cumsum(turns[:-1]).astype(bool)
        a, b = ids[on_a], ids[~on_a & (ids >= 0)]
        a_stop, b_stop = np.cumsum(middle - begin), np.cumsum(stop - middle - 1)
        a_end, b_end = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        a_last, b_last = np.isin(a_end, b_end, assume_unique=True), np.isin(b_end, a_end, assume_unique=True)
        # Between two ends that follow one another, exactly one token of each side overlap.
        ends = np.sort(np.concatenate([a_end, b_end]), kind="stable")
        ends = ends[np.diff(ends, prepend=0) > 0]
        links = a[np.searchsorted(a_end, ends)] << ID_BITS | b[np.searchsorted(b_end, ends)]
        link_stop = np.searchsorted(ends, a_end[a_stop - 1]) + 1
        group_stop = np.cumsum(a_last)[a_stop - 1]
        # The text of a group is its a ids, then its b ids.
        a_until, b_until = np.flatnonzero(a_last) + 1, np.append(0, np.flatnonzero(b_last) + 1)
        names = np.empty(len(a) + len(b), dtype=object)
        names[np.arange(len(a)) + b_until[np.cumsum(a_last) - a_last]] = self.a_names[a + a_last * len(self.a_size)]
        names[np.arange(len(b)) + a_until[np.cumsum(b_last) - b_last]] = self.b_names[b + b_last * len(self.b_size)]
        names = names.tolist()
        text = "".join(names)
        cuts = np.cumsum([*map(len, names)])[a_stop + b_stop - 1].tolist()
        self.groups += [text[i:j] for i, j in zip([0, *cuts], cuts)]
        self.n_groups = np.append(self.n_groups, np.diff(group_stop, prepend=0))
        self.begin = np.append(self.begin, len(self.links) + np.append(0, link_stop[:-1]))
        self.n_links = np.append(self.n_links, np.diff(link_stop, prepend=0))
        self.links = np.append(self.links, links)


class Aligner:
    """Both tokenizers, the bytes of their tokens, and the windows seen so far."""

    def __init__(self, vocabulary: str, pieces: str):
        self.a = encoder(vocabulary)
        self.b = SentencePieceProcessor(model_file=pieces)
        byte_of = {chr(BYTE_NAMES.get(b, b)): b for b in range(256)}
        names = self.a.full.get_vocab()
        a_size, self.a_spaced = np.zeros(max(names.values()) + 1, dtype=np.int64), np.zeros(max(names.values()) + 1, dtype=bool)
        for name, number in names.items():
            a_size[number], self.a_spaced[number] = len(name), byte_of.get(name[0]) == 0x20
        self.b_bytes = [self._piece_bytes(i) for i in range(self.b.get_piece_size())]
        self.b_spaced = np.array([p.startswith(b" ") for p in self.b_bytes])
        self.a_size, self.b_size = a_size, np.array([*map(len, self.b_bytes)])
        self.windows = Windows(self.a_size, self.b_size)

    def _piece_bytes(self, number: int) -> bytes:
        piece = self.b.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(number) else piece.replace("▁", " ").encode()

    def align(self, texts: list[bytes]) -> list[pa.Array]:
        """The columns ``ALIGNED`` of the texts."""
        b_ids = self.b.encode([t.decode() for t in texts], num_threads=1)
        whole = [bool(t) and b"".join(map(self.b_bytes.__getitem__, ids)) == b" " + t for t, ids in zip(texts, b_ids, strict=True)]
        kept = np.flatnonzero(whole)
        n_a, n_b, n_groups, n_links = counts = np.zeros((4, len(texts)), dtype=np.int64)
        digests, pairs, times = [""] * len(texts), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int32)
        distinct = np.zeros(len(texts), dtype=np.int64)
        if len(kept):
            a, with_end = self.a.encode([b" " + texts[i] for i in kept])
            a = np.delete(a, np.cumsum(with_end) - 1).astype(np.int32)
            b = np.concatenate([np.array(b_ids[i], dtype=np.int32) for i in kept])
            n_a[kept], n_b[kept] = with_end - 1, [len(b_ids[i]) for i in kept]
            found, ends = self._windows(a, b, np.cumsum(with_end - 1))
            w, per_text = self.windows, np.diff(ends, prepend=0)
            text_of = np.repeat(kept, per_text)
            np.add.at(n_groups, text_of, w.n_groups[found])
            np.add.at(n_links, text_of, w.n_links[found])
            numbers = found.tolist()
            for i, begin, end in zip(kept.tolist(), (ends - per_text).tolist(), ends.tolist(), strict=True):
                digests[i] = hashlib.sha256("".join(map(w.groups.__getitem__, numbers[begin:end]))[:-1].encode()).hexdigest()
            lengths = w.n_links[found]
            at = np.repeat(w.begin[found] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            linked = np.repeat(text_of, lengths) << 2 * ID_BITS | w.links[at]
            linked.sort()
            first = np.flatnonzero(np.diff(linked, prepend=-1))
            pairs, times = linked[first] & ((1 << 2 * ID_BITS) - 1), np.diff(np.append(first, len(linked))).astype(np.int32)
            distinct = np.bincount(linked[first] >> 2 * ID_BITS, minlength=len(texts))
        return [*map(pa.array, counts), pa.array(digests), ragged(pairs, distinct), ragged(times, distinct)]

    def _windows(self, a: np.ndarray, b: np.ndarray, a_text_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Window numbers of texts that follow one another, and how many windows there are up to each text's end."""
        _, i, j = np.intersect1d(np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b]), assume_unique=True, return_indices=True)
        spaced = np.append(self.a_spaced[a[i[:-1] + 1]] & self.b_spaced[b[j[:-1] + 1]], True)
        a_stop, b_stop = i[spaced] + 1, j[spaced] + 1  # each text begins with a space, so its end is a cut too
        # Both sides of a window side by side, so that one slice is its key.
        turn = np.arange(len(a_stop))
        a_before, b_before = np.append(0, a_stop[:-1]), np.append(0, b_stop[:-1])
        both = np.full(len(a) + len(b) + len(turn), -1, dtype=np.int32)
        both[np.arange(len(a)) + np.repeat(b_before + turn, a_stop - a_before)] = a
        both[np.arange(len(b)) + np.repeat(a_stop + turn + 1, b_stop - b_before)] = b
        stops = (4 * (a_stop + b_stop + turn + 1)).tolist()
        keys = map(both.tobytes().__getitem__, map(slice, [0, *stops], stops))
        return self.windows.look_up(keys), np.searchsorted(a_stop, a_text_ends) + 1


@lru_cache(maxsize=1)
def aligner(vocabulary: str, pieces: str) -> Aligner:
    """The aligner of this Python worker."""
    return Aligner(vocabulary, pieces)


def align_tokenizers(docs: DataFrame, vocabulary: str | None = None, pieces: str | None = None,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document; a is the byte-level vocabulary's tokenizer, b the piece model's.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` the shortest runs that begin and end together, and
    ``n_links`` pairs of tokens that overlap.  A pair of ids counts as often as documents link it:
    ``count_sum`` adds that up over the links, and ``n_best`` counts links to the id that most
    documents link with their first id.  ``groups_sha256`` identifies the groups.  Texts that are null,
    empty or changed by the piece model's normalisation have no tokens: zeros and an empty digest.
    Rows that share an id stay rows of their own.
    """
    vocabulary = vocabulary or vocabulary_path()
    pieces = pieces or os.path.join(os.path.dirname(vocabulary), PIECES_FILE)
    texts = keyed_texts(docs, id_col, text_col).withColumn("place", F.monotonically_increasing_id())
    aligned = written(map_texts(texts, ALIGNED, lambda: aligner(vocabulary, pieces).align))
    links = aligned.select("place", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "place", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    same_a = Window.partitionBy(F.shiftright("pair", ID_BITS))
    known = written(links.groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
                    .withColumn("best", F.col("documents") == F.max("documents").over(same_a)))
    if known.count() <= BROADCAST_PAIRS:
        known = F.broadcast(known)
    sums = links.join(known, "pair").groupBy("place").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    return (aligned.drop("pairs", "times").join(sums, "place", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of both vocabularies align in all documents."""
    return align_tokenizers(spark.read.parquet(f"{data_dir}/documents.parquet"))
