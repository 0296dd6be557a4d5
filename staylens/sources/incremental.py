"""Incremental refresh of the merged table.

Layout below a state folder (all written by this job, never deleted):

* ``runs/<run>/files/file=<digest of the file's name>/`` -- per-file merged rows (repeats
  removed within the file) of the files a run re-read; any name is allowed;
* ``manifest/run=<run>/`` -- one record per completed run: every present file,
  its mtime, and the run whose folder holds its rows.

A run re-reads only new and changed files, writes them to a fresh run folder,
and then appends its manifest record; readers only follow committed manifest
records.  A stop before the manifest append leaves an unreferenced folder and
the rerun redoes the work, so there is never a mix of old and new rows of one
file, and each completed run adds exactly one record.  Repeats across files are
removed when the table is read, because replacing one file's rows can revive a
row of another file that used to be its repeat.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens import presets
from staylens.session import path_exists
from staylens.sources import ingest, manifest, tables

PARTS_PER_FILE = 8


def _committed(spark: SparkSession, state: str) -> DataFrame | None:
    """File records of the newest completed run, or None before the first."""
    if not path_exists(spark, f"{state}/completed"):
        return None
    last = spark.read.parquet(f"{state}/completed").agg(F.max("run")).first()[0]
    if not path_exists(spark, f"{state}/manifest/run={last}"):  # a run that found no files
        return spark.createDataFrame([], "db_file string, mtime timestamp, data_run string, run string")
    return spark.read.parquet(f"{state}/manifest").where(F.col("run") == last)


def _per_file_rows(source_files: DataFrame, bookings: DataFrame, reviews: DataFrame) -> DataFrame:
    b = bookings.join(ingest.listed_files(source_files, "bookings"), "source_db", "left_semi")
    r = reviews.join(ingest.listed_files(source_files, "reviews"), "source_db", "left_semi")
    # A file's rows lie in a few tasks, not in all: each task writes its own part file for every file that it has rows of.
    part = F.pmod(F.hash(*presets.REPEAT_KEY), F.lit(PARTS_PER_FILE)).alias("_part")
    merged = ingest.merge_file_rows(b, r).select("*", part).repartition("source_db", "_part")
    return ingest.drop_repeats(merged, [*presets.REPEAT_KEY, "source_db", "_part"]).drop("_part")


def refresh(spark: SparkSession, data_dir: str, state: str) -> DataFrame:
    """Bring the merged table below ``state`` up to date with ``data_dir``."""
    source_files = tables.read_table(spark, data_dir, "source_files")
    listed = source_files.where(F.arrays_overlap("table_names", F.array(*[F.lit(t) for t in ingest.KEYED_TABLES])))
    previous = _committed(spark, state)
    if previous is None:
        # First run: start from the training records; no rows are stored yet,
        # so every recorded file is read once.
        history = tables.read_table(spark, data_dir, "manifest_history")
        recorded = manifest.last_records(history).select(
            "db_file", F.col("recorded_at").alias("prev_mtime"), F.lit(None).cast("string").alias("data_run"))
    else:
        recorded = previous.select("db_file", F.col("mtime").alias("prev_mtime"), "data_run")
    current = listed.select("db_file", "mtime")
    plan = current.join(recorded, "db_file", "left")
    unchanged = F.col("prev_mtime").eqNullSafe(F.col("mtime")) & F.col("data_run").isNotNull()
    plan = plan.withColumn("reread", ~unchanged).persist()
    to_read = [r["db_file"] for r in plan.where("reread").select("db_file").collect()]  # one name per file
    run = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    if to_read:
        files = listed.where(F.col("db_file").isin(to_read))
        rows = _per_file_rows(files, tables.bookings(spark, data_dir), tables.reviews(spark, data_dir))
        rows.withColumn("file", F.sha1("source_db")).write.partitionBy("file").parquet(os.path.join(state, "runs", run, "files"))
    record = plan.select("db_file", "mtime",
                         F.when(F.col("reread"), F.lit(run)).otherwise(F.col("data_run")).alias("data_run"),
                         F.lit(run).alias("run"), F.current_timestamp().alias("completed_at"))
    record.coalesce(1).write.mode("append").partitionBy("run").parquet(os.path.join(state, "manifest"))
    # The run counts from here on, also when no file is left.
    spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("append").parquet(f"{state}/completed")
    plan.unpersist()
    return read_merged(spark, state)


def read_merged(spark: SparkSession, state: str) -> DataFrame:
    """The merged table as of the newest completed run."""
    current = _committed(spark, state)
    if current is None:
        raise FileNotFoundError(f"no completed refresh below {state}")
    parts = current.select("db_file", "data_run").collect()  # one row per source file
    by_run: dict[str, list[str]] = {}
    for p in parts:
        by_run.setdefault(p["data_run"], []).append(p["db_file"])
    merged = spark.createDataFrame([], _merged_schema())
    for data_run, files in by_run.items():
        # A file without rows has no folder; partition pruning reads only the folders of these files.
        rows = spark.read.schema(f"{_merged_schema()}, file string").parquet(os.path.join(state, "runs", data_run, "files"))
        digests = [hashlib.sha1(name.encode()).hexdigest() for name in files]
        merged = merged.unionByName(rows.where(F.col("file").isin(digests)).drop("file"))
    return ingest.drop_repeats(merged.select(*presets.MERGED_COLUMNS))


def _merged_schema() -> str:
    types = {c: "string" for c in presets.MERGED_COLUMNS}
    types["booking_id"] = "bigint"
    types["review_id"] = "bigint"
    return ", ".join(f"{c} {t}" for c, t in types.items())
