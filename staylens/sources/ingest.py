"""Ingest of exported source files: catalog, per-file merge, repeat removal.

Each exported database file contributed a ``bookings`` and/or ``reviews`` table;
rows carry the file name in ``source_db``.  The merged table joins the two per
file on the normalised client email and keeps one row per booking profile.

Scale notes
-----------
The per-file join is many-to-many: one corporate client can hold a tenth of all
bookings and dozens of reviews per file, so the raw b × r product explodes.
The repeat rule keeps, per profile, the first row by (source_db, booking_id,
review_id); every row produced by one booking shares its source_db and
booking_id, so only that booking's *smallest* matching review_id can survive.
We therefore join bookings to one pre-aggregated review per (file, key) --
partial aggregation absorbs hot keys before the shuffle -- and the join side is
unique, so nothing fans out.  ``merge_tables`` is the general full outer merge
for callers who want every pair.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens import presets
from staylens.functions.text import norm_email
from staylens.session import written
from staylens.sources import tables

KEYED_TABLES = ("bookings", "reviews")
_KEY = "_key"


def table_catalog(source_files: DataFrame, keyed_tables=KEYED_TABLES) -> DataFrame:
    """One row per (file, listed table) with join-key and mergeability flags.

    A file listing no tables gives one row with null table and position, and
    the issue 'no tables'.  A table without the join key is an issue only when
    its file lists more than one table (a lone table needs no merge).
    """
    exploded = source_files.select(
        "db_file", "folder", "mtime", F.size("table_names").alias("_n"),
        F.posexplode_outer("table_names").alias("_pos", "table_name"))
    has_key = F.when(F.col("table_name").isNotNull(),
                     F.col("table_name").isin(list(keyed_tables)))
    issue = (F.when(F.col("_n") == 0, "no tables")
             .when(~has_key & (F.col("_n") > 1), "missing join key"))
    return exploded.select(
        "db_file", "folder", "mtime", "table_name",
        (F.col("_pos") + 1).cast("int").alias("position"),
        has_key.alias("has_join_key"), issue.alias("issue"))


def listed_files(source_files: DataFrame, table: str, folders=None) -> DataFrame:
    """Names of files that list the table (optionally only in some folders)."""
    cond = F.array_contains("table_names", table)
    if folders:
        cond = cond & F.col("folder").isin(list(folders))
    return source_files.where(cond).select(F.col("db_file").alias("source_db"))


def merge_tables(frames: list[DataFrame], key: str, null_safe: bool = False) -> DataFrame:
    """Left-to-right full outer equi-join of several tables on one key.

    Many-to-many: b and r rows of one key give b × r rows.  Clashing non-key
    column names get ``_x`` / ``_y`` suffixes.  Null keys never match unless
    ``null_safe`` is set.
    """
    def join(left: DataFrame, right: DataFrame) -> DataFrame:
        clash = (set(left.columns) & set(right.columns)) - {key}
        left = left.withColumnsRenamed({c: f"{c}_x" for c in clash})
        right = right.withColumnsRenamed({c: f"{c}_y" for c in clash})
        right = right.withColumnRenamed(key, "_right_key")
        cond = (left[key].eqNullSafe(right["_right_key"]) if null_safe
                else left[key] == right["_right_key"])
        out = left.join(right, cond, "full")
        return out.withColumn(key, F.coalesce(F.col(key), F.col("_right_key"))).drop("_right_key")
    return reduce(join, frames)


def merge_file_rows(bookings: DataFrame, reviews: DataFrame, of_comment: tuple[str, ...] = ()) -> DataFrame:
    """Per-file merge of bookings and reviews on the normalised email.

    ``of_comment`` names further review columns to keep, whose values follow from the comment.

    Returns, per booking, the booking with its first matching review (or none),
    plus every review with no booking of its key in its file.  After the repeat
    rule this equals the full per-file outer join (see the module notes).
    """
    b = bookings.withColumn(_KEY, norm_email(F.col(presets.JOIN_KEY)))
    r = reviews.withColumn(_KEY, norm_email(F.col(presets.JOIN_KEY)))
    # Both grouped sides are written first, so that Spark can split the rows of a client who has very many.
    first_review = written(r.where(F.col(_KEY).isNotNull())
                           .groupBy("source_db", _KEY)
                           .agg(F.min(F.struct("review_id", "rating", "comments", *of_comment)).alias("_r")))
    with_review = (b.join(first_review, ["source_db", _KEY], "left")
                   .select(*[F.col(c) for c in presets.BOOKING_COLUMNS if c != presets.JOIN_KEY],
                           F.col("_r.review_id").alias("review_id"),
                           F.col("_r.rating").alias("rating"),
                           F.col("_r.comments").alias("comment"),
                           *[F.col(f"_r.{c}").alias(c) for c in of_comment],
                           "source_db", F.col(_KEY).alias(presets.JOIN_KEY)))
    booking_keys = written(b.where(F.col(_KEY).isNotNull()).select("source_db", _KEY).distinct())
    review_only = (r.join(booking_keys, ["source_db", _KEY], "left_anti")
                   .select("review_id", "rating", F.col("comments").alias("comment"), *of_comment,
                           "source_db", F.col(_KEY).alias(presets.JOIN_KEY)))
    merged = with_review.unionByName(review_only, allowMissingColumns=True)
    return merged.select(*presets.MERGED_COLUMNS, *of_comment)


def drop_repeats(merged: DataFrame, key_columns=None) -> DataFrame:
    """One row per distinct value of the key columns (nulls equal).

    The kept row is the first by source_db, booking_id, review_id ascending,
    nulls last; remaining ties go to the smallest other values in column order
    (nulls first), so the choice is deterministic.  Written as a min-of-struct
    aggregate, so a hot key group is reduced map-side instead of being gathered
    into one task.
    """
    key_columns = list(key_columns or presets.REPEAT_KEY)
    payload = [c for c in merged.columns if c not in key_columns]
    leading = [c for c in ("source_db", "booking_id", "review_id") if c in payload]
    # Each value is in the struct once, since the whole struct is shuffled; a key column is the same in all rows of a group.
    order = [part for c in leading for part in (F.col(c).isNull().alias(f"_no_{c}"), F.col(c))]
    first = F.min(F.struct(*order, *[F.col(c) for c in payload if c not in leading])).alias("_first")
    out = merged.groupBy(*key_columns).agg(first)
    return out.select(*[F.col(f"_first.{c}").alias(c) if c in payload else F.col(c)
                        for c in merged.columns])


def merge_sources(source_files: DataFrame, bookings: DataFrame, reviews: DataFrame,
                  folders=None, of_comment: tuple[str, ...] = ()) -> DataFrame:
    """The merged raw table over listed files (optionally some folders only)."""
    b = bookings.join(listed_files(source_files, "bookings", folders), "source_db", "left_semi")
    r = reviews.join(listed_files(source_files, "reviews", folders), "source_db", "left_semi")
    return drop_repeats(merge_file_rows(b, r, of_comment))


def catalog_issues(source_files: DataFrame) -> DataFrame:
    """Files without tables and listed tables without the join key, also lone ones (reported, not fatal)."""
    issue = F.when(F.col("has_join_key") == F.lit(False), "missing join key").otherwise(F.col("issue"))
    return table_catalog(source_files).withColumn("issue", issue).where(F.col("issue").isNotNull())


def ingest_sources(spark: SparkSession, data_dir: str, folders=None) -> DataFrame:
    """Merged raw table of every listed file's bookings and reviews."""
    source_files = tables.read_table(spark, data_dir, "source_files")
    return merge_sources(source_files, tables.bookings(spark, data_dir),
                         tables.reviews(spark, data_dir), folders)


def scan_scoring_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged rows of the prediction folder's non-empty files, de-duplicated."""
    return ingest_sources(spark, data_dir, folders=["prediction"])


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged rows of the training folder's files."""
    return ingest_sources(spark, data_dir, folders=["data"])


def write_merged(merged: DataFrame, path: str) -> None:
    """Write the merged table as Parquet (to a new path), one folder per source file."""
    merged.write.partitionBy("source_db").parquet(path)
