"""Scores text quality with a factorisation machine over hashed words and structure statistics.

Each text becomes a sparse vector: one feature per hashed word, and how the text is built.  The
model has a weight per feature and, for pairs, a short vector per feature whose inner products
stand for the pairs' weights.  By the sum-of-squares identity all pairs together cost no more than
one pass over the features: for each factor, half of (sum)² less the sum of squares.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.batches import keyed_texts, map_texts

BUCKETS = 1 << 12
LETTERS = bytes(range(0x41, 0x5B)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
CAPITALS, DIGITS, SPACES = bytes(range(0x41, 0x5B)), bytes(range(0x30, 0x3A)), b" \t\n\r\x0b\x0c"
STATISTICS = ["constant", "letters", "capitals", "digits", "spaces", "signs", "length", "word_length", "new_words",
              "new_lines", "words_with_sign", "common_sign", "short"]
SIZE = BUCKETS + len(STATISTICS)


def _share(text: bytes, characters: bytes) -> float:
    return 1 - len(text.translate(None, characters)) / max(1, len(text))


def statistics(text: bytes, words: list[bytes]) -> list[float]:
    """How a text is built, each from 0 to about 1; an empty text has the constant alone."""
    if not words:
        return [1.0] + [0.0] * (len(STATISTICS) - 1)
    letters, digits, spaces = (_share(text, c) for c in (LETTERS, DIGITS, SPACES))
    lines = [line for line in text.split(b"\n") if line.strip()]
    closing = [w[-1] for w in words if w[-1] < 0x80 and not chr(w[-1]).isalnum()]
    plain = sum(c in b".,;:" for c in closing)
    return [1.0, letters, _share(text, CAPITALS), digits, spaces, max(0.0, 1 - letters - digits - spaces),
            min(1.0, np.log1p(len(words)) / 10), min(1.0, len(text) / len(words) / 12),
            len(set(words)) / len(words), len(set(lines)) / len(lines), len(closing) / len(words),
            plain / len(words), 1 / len(words)]


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers and values of all texts one after another, and their count by text."""
    words = [t.split() for t in texts]
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    bucket = np.fromiter(map(zlib.crc32, chain.from_iterable(words)), dtype=np.int64) % BUCKETS
    known = np.unique(np.repeat(np.arange(len(texts)), sizes) * SIZE + bucket)
    doc = known // SIZE
    distinct = np.bincount(doc, minlength=len(texts))
    built = np.array([statistics(t, w) for t, w in zip(texts, words, strict=True)]).reshape(-1, len(STATISTICS))
    places = np.arange(len(texts))[:, None] * SIZE + BUCKETS + np.arange(len(STATISTICS))
    number = np.concatenate([known, places.ravel()])
    value = np.concatenate([1 / np.sqrt(distinct[doc]), built.ravel()])
    order = np.argsort(number)
    return number[order] % SIZE, value[order], distinct + len(STATISTICS)


@dataclass
class FactorisationMachine:
    """Fitted weights: ``bias``, one of ``linear`` and a row of ``factors`` for each feature."""

    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of good quality."""
        number, value, counts = features(texts)
        first = np.cumsum(counts) - counts
        weighted = self.factors[number] * value[:, None]
        pairs = np.add.reduceat(weighted, first) ** 2 - np.add.reduceat(weighted ** 2, first)
        total = self.bias + np.add.reduceat(self.linear[number] * value, first) + pairs.sum(axis=1) / 2
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def _descend(texts: list[bytes], labels: np.ndarray, factor_size: int, steps: int, batch: int = 128,
             rate: float = 0.02, decay: float = 1e-5) -> FactorisationMachine:
    """Minimises the logistic loss with Adam over small random batches, the same ones each time."""
    rng = np.random.default_rng(11)
    weights = np.column_stack([np.zeros(SIZE), rng.normal(0, 0.05, (SIZE, factor_size))])
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    number, value, counts = features(texts)
    begin = np.cumsum(counts) - counts
    for step in range(1, steps + 1):
        rows = rng.choice(len(texts), min(batch, len(texts)), replace=False)
        size = counts[rows]
        first = np.cumsum(size) - size
        at = np.repeat(begin[rows] - first, size) + np.arange(size.sum())
        n, x = number[at], value[at, None]
        own = weights[n] * x
        sums = np.add.reduceat(own, first)
        pairs = (sums[:, 1:] ** 2 - np.add.reduceat(own[:, 1:] ** 2, first)).sum(axis=1) / 2
        error = 1 / (1 + np.exp(-np.clip(sums[:, 0] + pairs, -500, 500))) - labels[rows]
        change = np.column_stack([x, x * (np.repeat(sums[:, 1:], size, axis=0) - own[:, 1:])])
        change *= np.repeat(error, size)[:, None] / len(rows)
        slope = np.column_stack([np.bincount(n, c, SIZE) for c in change.T]) + decay * weights
        mean += 0.1 * (slope - mean)
        square += 0.001 * (slope ** 2 - square)
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return FactorisationMachine(0.0, weights[:, 0], weights[:, 1:])


def fit_quality(labelled: DataFrame, label_col: str = "quality", text_col: str = "text", id_col: str = "doc_id",
                most_rows: int = 10_000, factor_size: int = 4, steps: int = 1500) -> FactorisationMachine:
    """Fits on about ``most_rows`` rows at most, chosen by a hash of the id; rows without label are left out.

    With labels of one kind only, or none, every text scores that label, or one half.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1))
    counts = {r["label"]: r["count"] for r in rows.groupBy(F.col(label_col).alias("label")).count().collect()}
    if len(counts) < 2:
        bias = 0.0 if not counts else 20.0 * (2 * next(iter(counts)) - 1)
        return FactorisationMachine(bias, np.zeros(SIZE), np.zeros((SIZE, 1)))
    share = min(1.0, most_rows / sum(counts.values()))
    chosen = rows.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < share * (1 << 20))
    texts = chosen.select(F.col(label_col).cast("double").alias("label"), F.coalesce(text_col, F.lit("")).alias("text"))

    def fit(sample: pd.DataFrame) -> pd.DataFrame:
        model = _descend([t.encode() for t in sample["text"]], sample["label"].to_numpy(), factor_size, steps)
        return pd.DataFrame({"linear": [model.linear], "factors": [model.factors.ravel()]})

    # The sample is bounded, so one task holds it; only the weights come back.
    fitted = texts.groupBy().applyInPandas(fit, "linear array<double>, factors array<double>").first()
    return FactorisationMachine(0.0, np.array(fitted["linear"]), np.array(fitted["factors"]).reshape(SIZE, -1))


def score_quality(docs: DataFrame, model: FactorisationMachine, id_col: str = "doc_id", text_col: str = "text",
                  with_rows: bool = False) -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1; null texts are empty.

    ``with_rows`` adds each document's whole row as ``row``.
    """
    texts = keyed_texts(docs, id_col, text_col, with_rows)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(texts, "score double", lambda: lambda batch: [pa.array(shared.value.score(batch))])


def held_out(doc_id: Column) -> Column:
    """A third of all documents, by id, whose labels are kept for evaluation."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def fitted_on_labels(docs: DataFrame, labels: DataFrame) -> FactorisationMachine:
    """The model of the documents that have a label and are not held out."""
    known = labels.select("doc_id", "quality").where("doc_id is not null").dropDuplicates(["doc_id"])
    return fit_quality(docs.select("doc_id", "text").where(~held_out(F.col("doc_id"))).join(known, "doc_id"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document, learnt from the labelled ones outside the held-out third."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = fitted_on_labels(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return (score_quality(docs, model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))
