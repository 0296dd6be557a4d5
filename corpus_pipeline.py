"""Prepares a document corpus for training: each stage works on all that the one before it kept.

Low-quality texts go, one document of each group of near-duplicates stays, documents with
benchmark passages go, personal data are replaced by their kind, and what is left is packed into
training sequences.  ``run`` writes the result of each stage as Parquet in the shared checkpoint
folder, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.decontaminate import find_benchmark_passages
from staylens.llm.packing import pack_sequences
from staylens.llm.personal_data import find_personal_data, redacted
from staylens.llm.quality import fitted_on_labels, score_quality
from staylens.llm.simhash import near_duplicate_groups
from staylens.session import written


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = fitted_on_labels(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_quality(docs, model, with_rows=True).where("score >= 0.5").select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first row of each group of texts whose fingerprints are linked by two bits or fewer."""
    rows = docs.select(F.monotonically_increasing_id().alias("place"), F.struct(*docs.columns).alias("row"))
    groups = near_duplicate_groups(rows.select("place", "row.text"), id_col="place")
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("place"))
    return rows.join(first, "place", "left_semi").select("row.*")


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the test items."""
    found = find_benchmark_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), with_rows=True)
    return found.where("n_hit = 0").select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by their kind."""
    found = find_personal_data(docs, with_rows=True)
    clean = redacted(F.col("row.text"), F.col("spans"))
    return found.select(*(clean.alias(c) if c == "text" else F.col(f"row.{c}") for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents in training sequences of 1,024 tokens."""
    return pack_sequences(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir))
    return docs
