"""Token ids of whole texts, with a byte-level BPE vocabulary of the tokenizers library.

The library splits a text into pieces before it merges bytes, and it never joins a space that
stands before a non-space character to what precedes it.  Texts are therefore cut at those
spaces, and each distinct chunk is encoded once per Python worker.  Most chunks are a run of
Latin letters with closing punctuation; their letters go to the library's BPE model directly,
since their pieces are known.  All other chunks take the library's full path.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain, compress, islice

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

VOCABULARY_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0

#: A space that the cut below would treat wrongly: one before white space or at the end.
LOOSE_SPACE = re.compile(r" (?!\S)")
CUT = re.compile(r" (?=\S)")
#: Letters, then punctuation: exactly two pieces.
PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+[.,;:!?&*%$#|]*")
CLOSING = re.compile("([.,;:!?&*%$#|]+)")
#: Byte-level vocabularies write the bytes that don't print as characters from 256 on.
UNPRINTED = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_NAMES = {byte: 256 + i for i, byte in enumerate(UNPRINTED)}
BYTE_CODES = np.array([BYTE_NAMES.get(b, b) for b in range(256)], dtype="<u4")
SPACE, NEWLINE = (chr(BYTE_NAMES[b]) for b in b" \n")


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


class Places(dict):
    """Numbers its keys in the order in which they are first looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = place = len(self)
        return place


class ChunkEncoder:
    """Encodes texts to token ids, and remembers the ids of chunks.

    What it remembers between calls stays below about ``most_bytes``; beyond that it forgets all.
    Texts with a chunk of over ``longest`` characters, such as those without spaces, leave nothing.
    """

    def __init__(self, path: str, most_bytes: int = 96 << 20, longest: int = 1000):
        self.full = Tokenizer.from_file(path)
        self.full.encode_special_tokens = True  # their names in a text are ordinary text
        self.merges = Tokenizer(self.full.model)
        self.merges.pre_tokenizer = WhitespaceSplit()
        self.newline = self.merges.token_to_id(NEWLINE)
        self.most_bytes, self.longest = most_bytes, longest
        #: The smallest type that holds every id, for storage.
        self.id_type = np.dtype("<u2" if self.full.get_vocab_size() <= 1 << 16 else "<u4")
        self._forget()

    def _forget(self) -> None:
        self.place = Places()
        self.text_bytes = 0
        self.ids = np.zeros(0, dtype=np.int32)
        self.begin = np.zeros(0, dtype=np.int64)  # chunk i is ids[begin[i]:begin[i] + length[i]]
        self.length = np.zeros(0, dtype=np.int64)

    def remembered_bytes(self) -> int:
        """Memory of all remembered chunks, about: their text, its entry in the table, and their ids."""
        return self.text_bytes + 160 * len(self.place) + 4 * len(self.ids)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, and their count by text."""
        found = [e.ids for e in self.full.encode_batch_fast(texts, add_special_tokens=False)]
        return (np.fromiter(chain.from_iterable(found), dtype=np.int32),
                np.fromiter(map(len, found), dtype=np.int64, count=len(found)))

    def _plain_ids(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_encode``, of a space and each chunk; the chunks' pieces are given split by spaces."""
        if not chunks:
            return self._encode([])
        named = BYTE_CODES[np.frombuffer("\n".join([*chunks, ""]).encode(), dtype=np.uint8)].tobytes().decode("utf-32-le")
        pieces = CLOSING.sub(r" \1", SPACE + named.replace(NEWLINE, f" {NEWLINE} {SPACE}")[:-1])
        ids = np.array(self.merges.encode_batch_fast([pieces], add_special_tokens=False)[0].ids, dtype=np.int32)
        ends = ids == self.newline
        return ids[~ends], np.diff(np.flatnonzero(ends), prepend=-1) - 1

    def _learn(self, chunks: list[str]) -> None:
        """Stores the ids of chunks that are new, in their order; each stands for a space and the chunk."""
        plain = np.fromiter(map(bool, map(PLAIN.fullmatch, chunks)), dtype=bool, count=len(chunks))
        ids, counts = self._plain_ids([*compress(chunks, plain)])
        other_ids, other_counts = self._encode([" " + c for c in compress(chunks, ~plain)])
        length = np.empty(len(chunks), dtype=np.int64)
        begin = np.empty_like(length)
        length[plain], length[~plain] = counts, other_counts
        begin[plain] = len(self.ids) + np.cumsum(counts) - counts
        begin[~plain] = len(self.ids) + len(ids) + np.cumsum(other_counts) - other_counts
        self.begin, self.length = np.concatenate([self.begin, begin]), np.concatenate([self.length, length])
        self.ids = np.concatenate([self.ids, ids, other_ids])

    def encode(self, texts: list[bytes], end: int = END_OF_DOCUMENT) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, ``end`` after each text, and their count by text."""
        firsts, rest = [], []
        for text in map(bytes.decode, texts):
            parts = CUT.split(text) if LOOSE_SPACE.search(text) else text.split(" ")
            firsts.append(parts[0])
            rest.append(parts[1:])
        known, first_id = len(self.place), len(self.ids)
        sizes = np.fromiter(map(len, rest), dtype=np.int64, count=len(rest))
        chunks = np.fromiter(map(self.place.__getitem__, chain.from_iterable(rest)), dtype=np.int64, count=int(sizes.sum()))
        del rest
        new = [*islice(self.place, known, None)]
        if new:
            self._learn(new)
        begin, length = self.begin[chunks], self.length[chunks]
        # Heads and end ids are stored behind the known ids, so that one gather makes the result.
        heads, head_length = self._encode(firsts)
        extra = np.insert(heads, np.cumsum(head_length), end)
        last = np.cumsum(sizes)
        extra_at = np.cumsum(head_length + 1) - head_length - 1 + len(self.ids)
        order = np.column_stack([last - sizes, last]).ravel()
        all_begin = np.insert(begin, order, np.column_stack([extra_at, extra_at + head_length]).ravel())
        all_length = np.insert(length, order, np.column_stack([head_length, np.ones_like(head_length)]).ravel())
        counts = np.add.reduceat(all_length, np.cumsum(sizes + 2) - sizes - 2) if len(texts) else sizes
        shift = np.repeat(all_begin - (np.cumsum(all_length) - all_length), all_length)
        ids = np.concatenate([self.ids, extra])[shift + np.arange(len(shift))]
        self.text_bytes += 2 * sum(map(len, new))
        if self.remembered_bytes() > self.most_bytes:
            self._forget()
        elif new and len(max(new, key=len)) > self.longest:
            self._forget_since(known, first_id)
        return ids, counts

    def _forget_since(self, known: int, first_id: int) -> None:
        for chunk in [*islice(self.place, known, None)]:
            self.text_bytes -= 2 * len(chunk)
            del self.place[chunk]
        self.begin, self.length = self.begin[:known].copy(), self.length[:known].copy()
        self.ids = self.ids[:first_id].copy()


@lru_cache(maxsize=1)
def encoder(path: str) -> ChunkEncoder:
    """The encoder of this Python worker."""
    return ChunkEncoder(path)
