"""Source-file change detection and the booking-state merge.

``source_changes`` diffs every current file against its last training record
(a full outer join on the file name), instead of checking only the newest file.
``booking_state`` keeps one current version per booking, a newer file's copy
superseding older ones; it is a pure function of the set of versions, so
re-running it, or merging batches in any order, gives the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def last_records(manifest_history: DataFrame) -> DataFrame:
    """Each file's last training record: greatest trained_time, then run_id."""
    last = manifest_history.groupBy("db_file").agg(
        F.max(F.struct("trained_time", "run_id", "db_timestamp")).alias("_last"))
    return last.select("db_file", F.col("_last.db_timestamp").alias("recorded_at"),
                       F.col("_last.run_id").alias("last_run_id"))


def latest_file(source_files: DataFrame) -> DataFrame:
    """The one file to use: prediction folder first, then newest, then name."""
    return (source_files.orderBy((F.col("folder") == "prediction").desc(), F.desc("mtime"), F.asc("db_file"))
            .limit(1).select("db_file", F.lit(True).alias("_latest")))


def source_changes(source_files: DataFrame, manifest_history: DataFrame) -> DataFrame:
    """Every file present now or on record, labelled new / changed / removed / same."""
    current = source_files.select("db_file", "folder", "mtime", F.lit(True).alias("_present"))
    joined = current.join(last_records(manifest_history), "db_file", "full")
    status = (F.when(F.col("_present").isNull(), "removed")
              .when(F.col("recorded_at").isNull() & F.col("last_run_id").isNull(), "new")
              .when(~F.col("mtime").eqNullSafe(F.col("recorded_at")), "changed")
              .otherwise("same"))
    # At most one row: broadcast.
    flagged = joined.join(F.broadcast(latest_file(source_files)), "db_file", "left")
    return flagged.select("db_file", status.alias("status"), "folder", "mtime", "recorded_at",
                          "last_run_id", F.coalesce("_latest", F.lit(False)).alias("is_latest"))


def booking_versions(bookings: DataFrame) -> DataFrame:
    """Distinct booking rows; a row hash identifies a version."""
    distinct = bookings.dropDuplicates()
    # The hash skips nulls, so their places are hashed too.
    row_hash = F.xxhash64(*distinct.columns, *[F.col(c).isNull() for c in distinct.columns])
    return distinct.select("booking_id", row_hash.alias("version_hash"), "source_db",
                           "reservation_status", "is_canceled", "client_email")


def merge_versions(*version_sets: DataFrame) -> DataFrame:
    """Union of version sets, each version once (idempotent, order-free)."""
    out = version_sets[0]
    for v in version_sets[1:]:
        out = out.unionByName(v)
    return out.dropDuplicates(["booking_id", "version_hash"])


def booking_state(versions: DataFrame, source_files: DataFrame) -> DataFrame:
    """One row per booking: the version of the newest file (then greatest file
    name, status, cancel flag, email; nulls lowest) and the version count.

    File times are those of ``source_files`` now, so a file that is exported again moves its versions."""
    files = source_files.select(F.col("db_file").alias("source_db"), F.col("mtime").alias("file_mtime"))
    agg = versions.join(files, "source_db", "left").groupBy("booking_id").agg(
        F.max(F.struct("file_mtime", "source_db", "reservation_status", "is_canceled",
                       "client_email")).alias("_v"),
        F.count(F.lit(1)).alias("versions"))
    return agg.select("booking_id", "_v.client_email", "_v.reservation_status", "_v.is_canceled",
                      "_v.source_db", "_v.file_mtime", "versions",
                      (F.col("versions") > 1).alias("superseded"))
