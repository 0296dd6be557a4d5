"""The processed table that dashboards and models read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens import presets
from staylens.functions import labels as L
from staylens.functions.text import clean_comment, norm_text, tag_issues
from staylens.operators import customers, features
from staylens.session import written

LABELS = ["hotel", "meal", "market_segment", "distribution_channel", "deposit_type", "customer_type",
          "reservation_status", "is_canceled"]
REVENUE = ["total_nights", "potential_revenue", "revenue_at_risk", "total_nights_group"]


def feature_table(merged: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per merged row: clean labels, bands, revenue, issues, client behaviour and comment cluster.

    Merged rows carry the ``cluster_id`` of their comment; rows without one get −1.
    """
    rating, _ = L.valid_rating(F.col("rating"))
    known = features.known_value
    revenue = features.revenue_cols(known)
    # Cleaned text has its own projection, so that the keyword tests share it.
    rows = features.with_read_values(merged).select(
        "source_db", "booking_id", "review_id",
        F.coalesce(norm_text(F.col("client_email")), F.lit("")).alias("client_email"),
        *(L.canonical(c).alias(c) for c in LABELS), *(c.alias(n) for n, c in features.band_cols(known).items()),
        features.country_group_col(known).alias("country_group"), features.guest_cols(known)[1].alias("guest_group"),
        *(revenue[c].alias(c) for c in REVENUE), rating.alias("rating"),
        F.coalesce("cluster_id", F.lit(-1)).alias("cluster_id"), clean_comment(F.col("comment")).alias("_cleaned"))
    own = rows.drop("cluster_id", "_cleaned").columns
    # The text ends here: it would be most of what the join with the clients moves.
    rows = rows.select(*own, "cluster_id", tag_issues(F.col("_cleaned")).alias("issues"))
    profile = written(customers.client_review_profile(reviews))
    rows = rows.join(profile.select("client_email", "client_segment", "bad_rate"), "client_email", "left")
    rows = customers.flag_top_bad_clients(rows, customers.top_bad_client_list(profile))
    return rows.select(*own, "issues",
                       F.coalesce("client_segment", F.lit(presets.CLIENT_SEGMENTS["unknown"])).alias("client_segment"),
                       F.coalesce("bad_rate", F.lit(0.0)).alias("client_bad_rate"), "is_top_bad_client", "cluster_id")
