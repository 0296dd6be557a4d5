"""Token ids, token files and packed sequences against the tokenizers library itself."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from staylens.llm.packing import hilbert_key, pack_sequences
from staylens.llm.token_files import checksums, read_token_files, write_token_files
from staylens.llm.tokens import ChunkEncoder, vocabulary_path


@pytest.fixture(scope="module")
def encode():
    library = Tokenizer.from_file(vocabulary_path())
    library.encode_special_tokens = True
    return lambda text: [*library.encode(text or "", add_special_tokens=False).ids, 0]


def test_chunks_are_encoded_as_the_library_encodes_whole_texts(encode):
    rng = random.Random(1)
    texts = ["".join(rng.choice(" \n\taé1'.,s 日\x85") for _ in range(rng.randrange(30))) for _ in range(3000)]
    texts += ["don't 'll", "<|endoftext|> a", "a  b   c", "ÿ×÷ñ a\r\n b", "emoji 👩‍👩‍👧 zz", "a\x00 b \x00"]
    tokens = ChunkEncoder(vocabulary_path(), most_bytes=80_000)
    for start in range(0, len(texts), 200):
        part = texts[start:start + 200]
        ids, counts = tokens.encode([t.encode() for t in part])
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [encode(t) for t in part]


def test_texts_without_spaces_are_not_remembered():
    rng = random.Random(2)
    tokens = ChunkEncoder(vocabulary_path())
    for i in range(40):
        long_text = "".join(rng.choice("水火木金土日月山川") for _ in range(20_000))
        ids, counts = tokens.encode([f"word{i} {long_text}".encode(), b"plain words"])
        assert len(ids) == counts.sum()
        assert tokens.remembered_bytes() < 10_000
    tokens = ChunkEncoder(vocabulary_path(), most_bytes=1 << 20)
    for i in range(20):
        tokens.encode([" ".join(f"w{i}x{k}" for k in range(3_000)).encode()])
        assert tokens.remembered_bytes() <= 1 << 20


def crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4"))


def test_token_files_round_trip(spark, odd_documents, encode, tmp_path):
    path = f"{tmp_path}/files"
    write_token_files(odd_documents, path)
    rows = read_token_files(spark, path)
    expected = [(str(r.doc_id), encode(r.text)) for r in odd_documents.collect()]
    found = rows.orderBy("start").collect()
    assert sorted((str(r.doc_id), r.ids) for r in found) == sorted(expected)
    ids = [-1 if r.doc_id is None else r.doc_id for r in found]
    assert ids == sorted(ids)
    counts = [r.n_tokens for r in found]
    assert [r.start for r in found] == [sum(counts[:i]) for i in range(len(counts))]
    assert {(r.start, r.ids_crc32) for r in checksums(rows).collect()} == {(r.start, crc(r.ids)) for r in found}


def test_sequences_hold_each_token_once_without_padding(spark, odd_documents, encode):
    docs = odd_documents.where("doc_id not in (7, 44)")
    ids = {r.doc_id: encode(r.text) for r in docs.collect()}
    pieces = pack_sequences(docs).collect()
    for doc_id, tokens in ids.items():
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        assert [p.start for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert sum(p.length for p in own) == len(tokens)
        assert all(p.ids_crc32 == crc(tokens[p.start:p.start + p.length]) and p.doc_tokens == len(tokens) for p in own)
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert sum(p.length for p in own) in {1 << b for b in range(11)}


def test_hilbert_key_visits_each_cell_through_neighbours():
    for dimensions, bits in ((2, 4), (3, 3), (4, 2)):
        side = 1 << bits
        cells = np.stack(np.meshgrid(*[np.arange(side)] * dimensions, indexing="ij"), -1).reshape(-1, dimensions)
        keys = hilbert_key(cells, bits)
        assert sorted(keys.tolist()) == list(range(side ** dimensions))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_empty_tables(spark, odd_documents, tmp_path):
    assert pack_sequences(odd_documents.limit(0)).count() == 0
    write_token_files(odd_documents.limit(0), f"{tmp_path}/none")
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0
