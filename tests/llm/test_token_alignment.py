"""Alignment of tokenizers against a comparison of all token pairs by their bytes."""

import hashlib
import os
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from staylens.llm.token_alignment import PIECES_FILE, align_tokenizers
from staylens.llm.tokens import vocabulary_path


def spans(parts):
    end = 0
    for number, part in parts:
        yield number, end, end + len(part)
        end += len(part)


def plain_alignment(texts):
    a = Tokenizer.from_file(vocabulary_path())
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(os.path.dirname(vocabulary_path()), PIECES_FILE))
    visible = {c: i for i, c in enumerate(map(chr, range(256))) if c.isprintable() and c != " " and i != 0xAD}
    rest = iter(range(256, 600))
    byte_of = visible | {chr(next(rest)): i for i in range(256) if chr(i) not in visible}
    assert decoders.ByteLevel().decode(["Ġx"]) == " x"
    found = []
    for text in texts:
        tokens_a = [(i, bytes(byte_of[c] for c in a.id_to_token(i))) for i in a.encode(" " + (text or "")).ids]
        tokens_b = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                    for i in b.encode(text or "")]
        if not text or b"".join(t for _, t in tokens_b) != (" " + text).encode():
            found.append(None)
            continue
        a_spans, b_spans = [*spans(tokens_a)], [*spans(tokens_b)]
        both = sorted({e for *_, e in a_spans} & {e for *_, e in b_spans})
        groups = [[[str(i) for i, s, e in side if low <= s < high] for side in (a_spans, b_spans)]
                  for low, high in zip([0, *both], both)]
        links = [(i, j) for i, s, e in a_spans for j, t, f in b_spans if s < f and t < e]
        found.append((len(a_spans), len(b_spans), groups, links))
    counts = Counter(pair for row in found if row for pair in set(row[3]))
    best = defaultdict(int)
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    for row in found:
        if row is None:
            yield 0, 0, 0, 0, 0, 0, ""
        else:
            text = ";".join("|".join(map(",".join, g)) for g in row[2])
            yield (row[0], row[1], len(row[2]), len(row[3]), sum(counts[p] == best[p[0]] for p in row[3]),
                   sum(counts[p] for p in row[3]), hashlib.sha256(text.encode()).hexdigest())


def test_equals_comparison_of_bytes(spark):
    # Made-up texts: several scripts, odd spaces, names of special tokens, signs that the piece model changes.
    texts = [None, "", " ", "a", "the stone bridge over the river", "the  stone\n\nbridge ", " leading", "unbelievably antidisestablishment",
             "日本語のテキスト と English", "🙂🙃 emoji👩‍👩‍👧", "<|endoftext|> </s> <s> <unk>", "a▁b", "don't we'll\tI'm", "x" * 300, "fi ﬁ ½",
             "the stone bridge over the river", "1234567.89 + 3e10", "\r\n\x00\x01", "é é   　 end"] * 2
    rows = [(i // 2, t, 1, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, place int, pairs string").repartition(3)
    expected = sorted((i, *r) for (i, *_), r in zip(rows, plain_alignment(texts), strict=True))
    assert sorted(map(tuple, align_tokenizers(docs).collect())) == expected
    assert align_tokenizers(docs.limit(0)).count() == 0
