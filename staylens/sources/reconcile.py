"""Accounts for every stored row of every source file after an ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.text import norm_email


def _per_client(rows: DataFrame, name: str) -> DataFrame:
    return (rows.where("source_db IS NOT NULL").groupBy("source_db", norm_email(F.col("client_email")).alias("_key"))
            .agg(F.count(F.lit(1)).alias(name)))


def reconcile(source_files: DataFrame, bookings: DataFrame, reviews: DataFrame, merged: DataFrame) -> DataFrame:
    """One row per file: rows stored, skipped, matched, merged, kept and dropped as repeats.

    Merged rows are counted from the rows per client and file, b × r for b bookings and r reviews,
    so the pairs themselves are never built.
    """
    b, r = F.coalesce("b", F.lit(0)), F.coalesce("r", F.lit(0))
    clients = _per_client(bookings, "b").join(_per_client(reviews, "r"), ["source_db", "_key"], "full")
    both = F.col("b").isNotNull() & F.col("r").isNotNull()
    stored = clients.groupBy(F.col("source_db").alias("db_file")).agg(
        F.sum(b).alias("bookings_rows"), F.sum(r).alias("reviews_rows"),
        F.sum(F.when(both, b).otherwise(0)).alias("_b"), F.sum(F.when(both, r).otherwise(0)).alias("_r"),
        F.sum(F.when(both, b * r).otherwise(b + r)).alias("_merged"))
    files = source_files.groupBy("db_file").agg(
        F.max("folder").alias("folder"), F.max(F.array_contains("table_names", "bookings")).alias("_has_b"),
        F.max(F.array_contains("table_names", "reviews")).alias("_has_r"))
    kept = merged.groupBy(F.col("source_db").alias("db_file")).agg(F.count(F.lit(1)).alias("kept_rows"))
    counts = ["bookings_rows", "reviews_rows", "_b", "_r", "_merged", "kept_rows"]
    rows = (files.where("db_file IS NOT NULL").join(stored, "db_file", "full").join(kept, "db_file", "left")
            .fillna(0, counts).fillna(False, ["_has_b", "_has_r"]))
    reads_both = F.col("_has_b") & F.col("_has_r")
    read_b = F.when(F.col("_has_b"), F.col("bookings_rows")).otherwise(0)
    read_r = F.when(F.col("_has_r"), F.col("reviews_rows")).otherwise(0)
    rows = rows.withColumn("merged_rows", F.when(reads_both, F.col("_merged")).otherwise(read_b + read_r))
    return rows.select(
        "db_file", "folder", "bookings_rows", "reviews_rows",
        (F.col("bookings_rows") + F.col("reviews_rows") - read_b - read_r).alias("skipped_rows"),
        F.when(reads_both, F.col("_b")).otherwise(0).alias("matched_bookings"),
        F.when(reads_both, F.col("_r")).otherwise(0).alias("matched_reviews"),
        "merged_rows", "kept_rows", (F.col("merged_rows") - F.col("kept_rows")).alias("repeat_rows"))
