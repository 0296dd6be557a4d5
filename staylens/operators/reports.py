"""Dashboard and business reports: one aggregate per report, long tables.

Breakdowns over several dimensions are one pass: each row is exploded into
(dimension, value) pairs and aggregated once, instead of one job per
dimension.  Every aggregate is partial (map-side) first, so hot keys such as a
corporate booker are reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staylens import presets
from staylens.functions import labels as L
from staylens.functions.numeric import parse_decimal, parse_number, round_half_up
from staylens.functions.text import clean_comment, norm_text, tag_issues
from staylens.operators import features
from staylens.operators.customers import client_review_profile
from staylens.session import written


def service_rows(merged: DataFrame) -> DataFrame:
    """Merged rows with hotel normalised and rating validated."""
    rating, _ = L.valid_rating(F.col("rating"))
    return merged.withColumns({"hotel": norm_text(F.col("hotel")), "rating": rating})


def slice_filter(rows: DataFrame, service_filter: str | None = None, hotels=None) -> DataFrame:
    """Optional service-label and hotel filters of the dashboard."""
    if service_filter:
        rows = rows.where(L.service_label(F.col("rating")) == service_filter)
    if hotels:
        rows = rows.where(F.col("hotel").isin([h.strip().lower() for h in hotels]))
    return rows


def service_kpis(rows: DataFrame, service_filter=None, hotels=None) -> DataFrame:
    """Total rows, mean rating (0 when none) and Good / Neutral / Bad counts."""
    rows = slice_filter(rows, service_filter, hotels)
    label = L.service_label(F.col("rating"))
    return rows.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.coalesce(F.avg("rating"), F.lit(0.0)).alias("mean_rating"),
        F.count_if(label == "Good").alias("good_count"),
        F.count_if(label == "Neutral").alias("neutral_count"),
        F.count_if(label == "Bad").alias("bad_count"))


def rating_distribution(rows: DataFrame) -> DataFrame:
    """Rows per rating 0–6, zero for ratings that never occur."""
    spark = rows.sparkSession
    counts = (rows.where(F.col("rating").isNotNull()).groupBy("rating")
              .agg(F.count(F.lit(1)).alias("rows")))
    scale = spark.range(len(presets.RATING_CLASSES)).select(F.col("id").cast("int").alias("rating"))
    return (scale.join(counts, "rating", "left")
            .select("rating", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def value_shares(rows: DataFrame, column: str = "reservation_status") -> DataFrame:
    """Count and percentage share of each non-empty value of a column."""
    value = norm_text(F.col(column))
    counts = (rows.select(value.alias("value")).where(F.col("value").isNotNull() & (F.col("value") != ""))
              .groupBy("value").agg(F.count(F.lit(1)).alias("rows")))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select("value", "rows",
                         round_half_up(F.lit(100.0) * F.col("rows") / total, 2).alias("percent"))


def target_by_branch(rows: DataFrame, target: str = "rating") -> DataFrame:
    """Rows per hotel and value of the target column."""
    return (rows.where(F.col("hotel").isNotNull() & (F.col("hotel") != "") & F.col(target).isNotNull())
            .groupBy("hotel", target).agg(F.count(F.lit(1)).alias("rows")))


def _long(rows: DataFrame, dims: dict[str, F.Column], keep: list[str]) -> DataFrame:
    pairs = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), c.cast("string").alias("value"))
                                for d, c in dims.items()])).alias("_p")
    return rows.select(*keep, pairs).select(*keep, "_p.dimension", "_p.value")


def target_by_dimension(rows: DataFrame, target: str = "rating") -> DataFrame:
    """Counts of the target's values by each of the twelve context dimensions, one long table."""
    dims = features.context_columns()
    dims["hotel"] = F.col("hotel")
    long = _long(rows.where(F.col(target).isNotNull()), dims, [target])
    return (long.where(F.col("value").isNotNull() & (F.col("value") != ""))
            .groupBy("dimension", "value", target).agg(F.count(F.lit(1)).alias("rows")))


def profile_dimensions() -> dict[str, F.Column]:
    dims = {c: L.canonical(c) for c in presets.PROFILE_DIMENSIONS[:6]}
    dims["arrival_date_year"] = parse_number(F.col("arrival_date_year")).try_cast("bigint").cast("string")
    return dims


def cancel_rate_by_dimension(bookings: DataFrame) -> DataFrame:
    """Cancellation rate per value of seven dimensions; null is its own value."""
    rows = bookings.select(*[c.alias(n) for n, c in profile_dimensions().items()],
                           L.cancel_flag(F.col("is_canceled")).alias("_cancel"))
    long = _long(rows, {d: F.col(d) for d in presets.PROFILE_DIMENSIONS}, ["_cancel"])
    agg = long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("rows"),
                                                 F.avg("_cancel").alias("cancel_rate"))
    w = Window.partitionBy("dimension").orderBy(F.desc_nulls_last("cancel_rate"),
                                                F.asc_nulls_last("value"))
    return agg.select("dimension", "value", "rows", "cancel_rate",
                      F.row_number().over(w).cast("int").alias("rank"))


def status_pivot(bookings: DataFrame) -> DataFrame:
    """Canceled / check-out / no-show counts per dimension value, zero-filled."""
    status = norm_text(F.col("reservation_status"))
    rows = (bookings.select(*[c.alias(n) for n, c in profile_dimensions().items()],
                            status.alias("_status"))
            .where(F.col("_status").isin(presets.LABEL_CODES["reservation_status"])))
    long = _long(rows, {d: F.col(d) for d in presets.PROFILE_DIMENSIONS}, ["_status"])
    return long.groupBy("dimension", "value").agg(
        F.count_if(F.col("_status") == "canceled").alias("canceled"),
        F.count_if(F.col("_status") == "check-out").alias("check_out"),
        F.count_if(F.col("_status") == "no-show").alias("no_show"))


def revenue_at_risk_by_hotel_season(bookings: DataFrame) -> DataFrame:
    """Bookings, cancellation rate and revenue at risk per hotel and season."""
    rev = features.revenue_cols(lambda c: parse_decimal(F.col(c)))
    rows = (bookings.dropDuplicates()
            .select(norm_text(F.col("hotel")).alias("hotel"),
                    features.season_group_col().alias("season_group"),
                    L.cancel_flag(F.col("is_canceled")).alias("_cancel"),
                    rev["revenue_at_risk"].alias("_exposure"))
            .where(F.col("hotel").isNotNull() & (F.col("hotel") != "")))
    return rows.groupBy("hotel", "season_group").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.avg("_cancel").alias("cancel_rate"),
        F.coalesce(F.sum("_exposure"), F.lit(0.0)).alias("revenue_at_risk"))


def monthly_cancellations(bookings: DataFrame) -> DataFrame:
    """Bookings, cancellations, rate and mean daily rate per hotel and month."""
    month = L.canonical("arrival_date_month")
    month_no = L.lookup({m: i + 1 for i, m in enumerate(presets.MONTHS)}, month)
    rows = (bookings.dropDuplicates()
            .select(norm_text(F.col("hotel")).alias("hotel"),
                    parse_number(F.col("arrival_date_year")).try_cast("int").alias("arrival_year"),
                    month_no.cast("int").alias("arrival_month"),
                    L.cancel_flag(F.col("is_canceled")).alias("_cancel"),
                    parse_number(F.col("adr")).alias("_adr"))
            .where(F.col("hotel").isNotNull() & (F.col("hotel") != "")
                   & F.col("arrival_year").isNotNull() & F.col("arrival_month").isNotNull()))
    return rows.groupBy("hotel", "arrival_year", "arrival_month").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(F.col("_cancel") == 1).alias("canceled"),
        F.avg("_cancel").alias("cancel_rate"),
        F.avg("_adr").alias("avg_adr"))


def revenue_at_risk_by_client_segment(bookings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Bookings, clients, cancel rate, potential revenue and revenue at risk per segment."""
    rev = features.revenue_cols()
    distinct = bookings.dropDuplicates()
    rows = distinct.select(
        "client_email", L.cancel_flag(F.col("is_canceled")).alias("_cancel"),
        rev["potential_revenue"].alias("_revenue"), rev["revenue_at_risk"].alias("_risk"))
    seg = _segments_for(rows, reviews)
    return seg.groupBy("client_segment").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_distinct(F.when(F.col("_email") != "", F.col("_email"))).alias("clients"),
        F.avg("_cancel").alias("cancel_rate"),
        F.coalesce(F.sum("_revenue"), F.lit(0.0)).alias("potential_revenue"),
        F.coalesce(F.sum("_risk"), F.lit(0.0)).alias("revenue_at_risk"))


def _segments_for(rows: DataFrame, reviews: DataFrame) -> DataFrame:
    profile = written(client_review_profile(reviews).select(F.col("client_email").alias("_email"),
                                                            "client_segment"))
    keyed = rows.withColumn("_email", F.coalesce(norm_text(F.col("client_email")), F.lit("")))
    return (keyed.join(profile, "_email", "left")
            .withColumn("client_segment", F.coalesce("client_segment",
                                                     F.lit(presets.CLIENT_SEGMENTS["unknown"]))))


def issue_mentions(reviews: DataFrame) -> DataFrame:
    """Reviews per issue category, overall and among bad reviews."""
    rating, _ = L.valid_rating(F.col("rating"))
    # Cleaned text in its own projection: the keyword tests then share it.
    rows = (reviews.dropDuplicates()
            .select(rating.alias("rating"), clean_comment(F.col("comments")).alias("cleaned"))
            .select("rating", F.explode(tag_issues(F.col("cleaned"))).alias("issue")))
    return rows.groupBy("issue").agg(F.count(F.lit(1)).alias("mentions"),
                                     F.count_if(F.col("rating") <= 2).alias("bad_mentions"))


def _issue_clients(reviews: DataFrame) -> DataFrame:
    client = F.when(norm_text(F.col("client_email")) != "", norm_text(F.col("client_email")))
    return (reviews.select(client.alias("client"), clean_comment(F.col("comments")).alias("cleaned"))
            .where(F.col("client").isNotNull())
            .select("client", F.explode(tag_issues(F.col("cleaned"))).alias("issue")))


def issue_reach(reviews: DataFrame) -> DataFrame:
    """Distinct clients per issue category, ranked."""
    counts = (_issue_clients(reviews).distinct().groupBy("issue")
              .agg(F.count(F.lit(1)).alias("clients")))
    w = Window.orderBy(F.desc("clients"), F.asc("issue"))
    return counts.select("issue", "clients", F.row_number().over(w).cast("int").alias("rank"))


def approx_issue_reach(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct clients per issue (no distinct shuffle)."""
    return (_issue_clients(reviews).groupBy("issue")
            .agg(F.approx_count_distinct("client", rsd).cast("double").alias("clients_estimate")))


def complaint_topics_by_hotel(rows: DataFrame) -> DataFrame:
    """Per hotel and issue: bad reviews raising it and its share of the hotel's bad reviews."""
    bad = (rows.where(F.col("hotel").isNotNull() & (F.col("hotel") != "") & (F.col("rating") <= 2))
           .select("hotel", clean_comment(F.col("comment")).alias("cleaned"))
           .select("hotel", tag_issues(F.col("cleaned")).alias("issues")))
    # The null issue stands for the review itself, so one aggregate gives both counts.
    counts = (bad.select("hotel", F.explode(F.concat(F.array(F.lit(None).cast("string")), "issues")).alias("issue"))
              .groupBy("hotel", "issue").agg(F.count(F.lit(1)).alias("bad_reviews")))
    total = F.sum(F.when(F.col("issue").isNull(), F.col("bad_reviews"))).over(Window.partitionBy("hotel"))
    return (counts.select("hotel", "issue", "bad_reviews", (F.col("bad_reviews") / total).alias("share"))
            .where(F.col("issue").isNotNull()))


def adr_quantiles(bookings: DataFrame, quantiles=(0.05, 0.25, 0.5, 0.75, 0.95),
                  accuracy: int = 10000) -> DataFrame:
    """Approximate daily-rate percentiles per hotel (Greenwald–Khanna sketch)."""
    rows = (bookings.select(norm_text(F.col("hotel")).alias("hotel"),
                            parse_number(F.col("adr")).alias("adr"))
            .where(F.col("hotel").isNotNull() & (F.col("hotel") != "") & F.col("adr").isNotNull()))
    agg = rows.groupBy("hotel").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("adr", list(quantiles), accuracy).alias("_values"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return (agg.select("hotel", "rows", F.explode(F.arrays_zip(qs.alias("quantile"),
                                                                F.col("_values").alias("adr_value"))).alias("z"))
            .select("hotel", F.col("z.quantile").alias("quantile"), "rows",
                    F.col("z.adr_value").alias("adr_value")))


def top_clients_by_count(rows: DataFrame, band: str = "Bad", n: int = 10) -> DataFrame:
    """Clients with the most rows whose rating is in the band."""
    counts = (rows.where(F.col("client_email").isNotNull()
                         & F.col("rating").isin(presets.SERVICE_BANDS[band]))
              .groupBy("client_email").agg(F.count(F.lit(1)).alias("rows")))
    top = counts.orderBy(F.desc("rows"), F.asc("client_email")).limit(n)
    w = Window.orderBy(F.desc("rows"), F.asc("client_email"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "client_email", "rows")


def dashboard(rows: DataFrame, target: str = "rating", service_filter=None, hotels=None) -> dict[str, DataFrame]:
    """Every dashboard report over the rows that pass the service-label and hotel filters.

    ``target`` is ``rating`` or ``reservation_status``: the column that the spread and both
    breakdowns count.
    """
    if target not in ("rating", "reservation_status"):
        raise ValueError(f"unknown target {target!r}")
    status = norm_text(F.col("reservation_status"))
    sliced = (slice_filter(rows, service_filter, hotels)
              .withColumn("reservation_status", F.when(status != "", status)))
    return {
        "kpis": service_kpis(sliced),
        "spread": rating_distribution(sliced) if target == "rating" else value_shares(sliced),
        "by_branch": target_by_branch(sliced, target),
        "by_dimension": target_by_dimension(sliced, target),
        "top_clients": top_clients_by_count(sliced),
        "issue_reach": issue_reach(sliced.withColumnRenamed("comment", "comments")),
    }
