"""Per-client statistics and the joins that attach them to bookings and requests.

Client tables grow with the data, so they are joined by shuffle (AQE may still
broadcast a side at run time when its measured size is small).  Only the top-N
list, whose size is bounded by N, is broadcast explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staylens import presets
from staylens.functions import labels as L
from staylens.functions.text import norm_email, norm_text
from staylens.session import written


def client_review_profile(reviews: DataFrame) -> DataFrame:
    """Per client: ratings, bad ratings (0–2), bad-rating rate, mean, segment."""
    rating, _ = L.valid_rating(F.col("rating"))
    rows = (reviews.dropDuplicates()
            .select(norm_email(F.col("client_email")).alias("client_email"),
                    rating.alias("rating"))
            .where(F.col("client_email").isNotNull()))
    agg = rows.groupBy("client_email").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count("rating").alias("n_ratings"),
        F.count_if(F.col("rating") <= 2).alias("n_bad"),
        F.avg("rating").alias("mean_rating"))
    bad_rate = F.coalesce(F.try_divide(F.col("n_bad").cast("double"), F.col("n_ratings")),
                          F.lit(0.0))
    seg = presets.CLIENT_SEGMENTS
    segment = (F.when(F.col("mean_rating").isNull(), seg["unknown"])
               .when(F.col("mean_rating") <= 2, seg["bad"])
               .when(F.col("mean_rating") == 3, seg["neutral"])
               .otherwise(seg["good"]))
    return agg.select("client_email", "n_reviews", "n_ratings", "n_bad",
                      bad_rate.alias("bad_rate"), "mean_rating", segment.alias("client_segment"))


def top_bad_client_list(profile: DataFrame, n: int = 10) -> DataFrame:
    """The n clients with the highest bad-rating rate (ties by email)."""
    top = profile.orderBy(F.desc("bad_rate"), F.asc("client_email")).limit(n)
    w = Window.orderBy(F.desc("bad_rate"), F.asc("client_email"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "client_email",
                      "bad_rate", "n_ratings")


def top_bad_clients(reviews: DataFrame, bookings: DataFrame, n: int = 10) -> DataFrame:
    """Top bad clients with their number of (distinct) booking rows."""
    top = top_bad_client_list(client_review_profile(reviews), n)
    # Only the rows of the top clients are compared with each other.
    own = bookings.join(F.broadcast(top.select(F.col("client_email").alias("_top_email"))),
                        norm_email(F.col("client_email")) == F.col("_top_email"))
    counts = (own.dropDuplicates().groupBy(F.col("_top_email").alias("client_email"))
              .agg(F.count(F.lit(1)).alias("bookings")))
    return (top.join(counts, "client_email", "left")
            .select("rank", "client_email", "bad_rate", "n_ratings",
                    F.coalesce("bookings", F.lit(0)).cast("bigint").alias("bookings")))


def flag_top_bad_clients(df: DataFrame, top: DataFrame, email_col: str = "client_email") -> DataFrame:
    """Adds is_top_bad_client 0/1; the top list is bounded by its n, so broadcast."""
    flags = F.broadcast(top.select(F.col("client_email").alias("_top_email"))
                        .withColumn("_is_top", F.lit(1)))
    key = norm_email(F.col(email_col))
    return (df.withColumn("_email_key", key)
            .join(flags, F.col("_email_key") == F.col("_top_email"), "left")
            .withColumn("is_top_bad_client", F.coalesce("_is_top", F.lit(0)).cast("int"))
            .drop("_email_key", "_top_email", "_is_top"))


def attach_client_features(bookings: DataFrame, reviews: DataFrame, n_top: int = 10) -> DataFrame:
    """Client segment, bad-rating rate and top-bad flag of every booking row."""
    # Written first: a side grouped by the join key would keep Spark from splitting a client with many bookings.
    profile = written(client_review_profile(reviews))
    top = top_bad_client_list(profile, n_top)
    b = bookings.select("booking_id", "source_db",
                        F.coalesce(norm_text(F.col("client_email")), F.lit("")).alias("client_email"))
    joined = b.join(profile.select("client_email", "client_segment", "bad_rate"),
                    "client_email", "left")
    joined = flag_top_bad_clients(joined, top)
    return joined.select(
        "booking_id", "source_db", "client_email",
        F.coalesce("client_segment", F.lit(presets.CLIENT_SEGMENTS["unknown"])).alias("client_segment"),
        F.coalesce("bad_rate", F.lit(0.0)).alias("client_bad_rate"),
        "is_top_bad_client")


def customer_index(merged: DataFrame, reviews: DataFrame, n_top: int = 10) -> DataFrame:
    """Per email of the merged rows: rows, top-bad flag, bad-rating rate, mean rating, cancel rate.

    Rows are reduced to one per email before the join, so a client with many bookings is never
    gathered in one task.
    """
    rating, _ = L.valid_rating(F.col("rating"))
    per_email = (merged.select(norm_email(F.col("client_email")).alias("client_email"), rating.alias("rating"),
                               L.cancel_flag(F.col("is_canceled")).alias("_cancel"))
                 .where(F.col("client_email").isNotNull())
                 .groupBy("client_email").agg(F.count(F.lit(1)).alias("history_rows"),
                                              F.avg("rating").alias("avg_rating"),
                                              F.avg(F.coalesce("_cancel", F.lit(0))).alias("cancel_rate")))
    profile = client_review_profile(reviews)
    rows = flag_top_bad_clients(per_email.join(profile.select("client_email", "bad_rate"), "client_email", "left"),
                                top_bad_client_list(profile, n_top))
    return rows.select("client_email", "history_rows",
                       F.col("is_top_bad_client").cast("double").alias("bad_client_rate"),
                       F.coalesce("bad_rate", F.lit(0.0)).alias("client_bad_rate"), "avg_rating", "cancel_rate")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id (re-sent copies are identical)."""
    return requests.dropDuplicates(["request_id"])


def customer_history(requests: DataFrame, index: DataFrame) -> DataFrame:
    """Looks up each request's normalised email in the customer index."""
    req = distinct_requests(requests).select(
        "request_id", F.coalesce(norm_text(F.col("client_email")), F.lit("")).alias("client_email"))
    joined = req.join(index.withColumn("_known", F.lit(True)), "client_email", "left")
    return joined.select(
        "request_id", "client_email",
        F.coalesce("_known", F.lit(False)).alias("email_known"),
        F.coalesce("history_rows", F.lit(0)).cast("bigint").alias("history_rows"),
        F.coalesce("bad_client_rate", F.lit(0.0)).alias("bad_client_rate"),
        F.coalesce("client_bad_rate", F.lit(0.0)).alias("client_bad_rate"),
        "avg_rating", "cancel_rate")
