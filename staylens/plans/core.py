"""Query plans over the exported tables: each function takes a session and the
folder holding the Parquet tables, and returns a DataFrame.

Some also write tables for other jobs; ``staylens.session.saved_table`` reads them by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import cleaning, comments, customers, features, occupancy, profile, reports
from staylens.session import save_table, written
from staylens.sources import ingest, reconcile
from staylens.sources.tables import bookings as _bookings
from staylens.sources.tables import read_table
from staylens.sources.tables import reviews as _reviews


def _merged(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_sources(spark, data_dir)


def _service_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.service_rows(_merged(spark, data_dir))


# -- sources ---------------------------------------------------------------

def ingest_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes ``merged_rows``, one folder per source file, and ``merge_issues``, the listed tables that can't be merged."""
    save_table(ingest.catalog_issues(read_table(spark, data_dir, "source_files")), data_dir, "merge_issues")
    # Rebalancing gathers each file's rows in few tasks, and splits large files.
    return save_table(_merged(spark, data_dir).hint("rebalance", "source_db"), data_dir, "merged_rows", ("source_db",))


def scan_scoring_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.scan_scoring_inbox(spark, data_dir)


def table_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.table_catalog(read_table(spark, data_dir, "source_files"))


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.reconcile(read_table(spark, data_dir, "source_files"), _bookings(spark, data_dir),
                               _reviews(spark, data_dir), _merged(spark, data_dir))


# -- cleaning ----------------------------------------------------------------

def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedup_rows(_bookings(spark, data_dir))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.normalize_text(_bookings(spark, data_dir))


def canonicalize_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.canonicalize_values(_bookings(spark, data_dir))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.coerce_numeric(_bookings(spark, data_dir))


def validate_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Also writes ``rejected_ratings``: rows per rejected value."""
    validated = cleaning.validate_rating(_reviews(spark, data_dir))
    save_table(cleaning.rejected_ratings(validated), data_dir, "rejected_ratings")
    return validated


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Also writes ``complete_bookings``: the rows that stay."""
    save_table(cleaning.complete_rows(_bookings(spark, data_dir)), data_dir, "complete_bookings")
    return cleaning.drop_incomplete_report(_bookings(spark, data_dir))


def encode_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.encode_fixed(_bookings(spark, data_dir))


def encode_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.encode_learned(_bookings(spark, data_dir))


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.decode_labels(_bookings(spark, data_dir))


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.fill_constant(_merged(spark, data_dir))


def valid_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return comments.valid_comments(_reviews(spark, data_dir))


# -- derived features ----------------------------------------------------------

def stay_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.stay_bands(_bookings(spark, data_dir))


def country_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.country_group(_bookings(spark, data_dir))


def guest_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.guest_group(_bookings(spark, data_dir))


def revenue_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.revenue_exposure(_bookings(spark, data_dir))


# -- clients -----------------------------------------------------------------

def client_review_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.client_review_profile(_reviews(spark, data_dir))


def top_bad_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Also writes ``flagged_bookings``: every booking with ``is_top_bad_client``."""
    bookings = _bookings(spark, data_dir)
    top = save_table(customers.top_bad_clients(_reviews(spark, data_dir), bookings), data_dir, "top_bad_clients")
    save_table(customers.flag_top_bad_clients(bookings, top), data_dir, "flagged_bookings")
    return top


def attach_client_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.attach_client_features(_bookings(spark, data_dir), _reviews(spark, data_dir))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    index = customers.customer_index(ingest.training_rows(spark, data_dir), _reviews(spark, data_dir))
    return customers.customer_history(read_table(spark, data_dir, "score_requests"), index)


# -- reports -----------------------------------------------------------------

def revenue_at_risk_by_hotel_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_at_risk_by_hotel_season(_bookings(spark, data_dir))


def service_kpis(spark: SparkSession, data_dir: str, service_filter=None, hotels=None) -> DataFrame:
    return reports.service_kpis(_service_rows(spark, data_dir), service_filter, hotels)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rating_distribution(_service_rows(spark, data_dir))


def value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.value_shares(_service_rows(spark, data_dir))


def target_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.target_by_branch(_service_rows(spark, data_dir))


def target_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.target_by_dimension(_service_rows(spark, data_dir))


def top_clients_by_count(spark: SparkSession, data_dir: str, band: str = "Bad") -> DataFrame:
    return reports.top_clients_by_count(_service_rows(spark, data_dir), band)


def cancel_rate_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cancel_rate_by_dimension(_bookings(spark, data_dir))


def status_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.status_pivot(_bookings(spark, data_dir))


def nightly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Also writes ``quarantined_stays``: bookings that can't be counted, with the reason."""
    current = occupancy.current_bookings(_bookings(spark, data_dir), read_table(spark, data_dir, "source_files"))
    stays = written(occupancy.stays(current))
    save_table(stays.where("reason IS NOT NULL"), data_dir, "quarantined_stays")
    return occupancy.nightly_occupancy(stays)


def monthly_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_cancellations(_bookings(spark, data_dir))


def revenue_at_risk_by_client_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_at_risk_by_client_segment(_bookings(spark, data_dir), _reviews(spark, data_dir))


def issue_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.issue_mentions(_reviews(spark, data_dir))


def issue_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.issue_reach(_reviews(spark, data_dir))


def approx_issue_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_issue_reach(_reviews(spark, data_dir))


def complaint_topics_by_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.complaint_topics_by_hotel(_service_rows(spark, data_dir))


def adr_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.adr_quantiles(_bookings(spark, data_dir))


def service_dashboard(spark: SparkSession, data_dir: str, target: str = "rating",
                      service_filter=None, hotels=None) -> DataFrame:
    """All dashboard reports for one filter, stacked as (report, row JSON)."""
    # Written once: every report reads the same merged rows.
    parts = reports.dashboard(written(_service_rows(spark, data_dir)), target, service_filter, hotels)
    frames = [df.select(F.lit(name).alias("report"), F.to_json(F.struct("*")).alias("row"))
              for name, df in parts.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# -- profiling ---------------------------------------------------------------

def profile_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_columns(_bookings(spark, data_dir))


def missing_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_by_row(_bookings(spark, data_dir))


def missingness_chi2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Also writes ``missingness_verdicts``: non-random and random verdicts per column."""
    tests = save_table(profile.missingness_chi2(_bookings(spark, data_dir)), data_dir, "missingness_tests")
    save_table(profile.chi2_verdicts(tests), data_dir, "missingness_verdicts")
    return tests


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_values(_bookings(spark, data_dir))


def category_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.category_domain(_bookings(spark, data_dir))


def density_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.density_histogram(_bookings(spark, data_dir))


def smoothed_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.smoothed_density(profile.density_histogram(_bookings(spark, data_dir)))


# -- comments ----------------------------------------------------------------

def clean_comment(spark: SparkSession, data_dir: str) -> DataFrame:
    return comments.clean_comments(_reviews(spark, data_dir))


def tag_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return comments.tag_reviews(_reviews(spark, data_dir))


def top_comments_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return comments.top_comments_by_rating(_reviews(spark, data_dir))


def top_comments_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    return comments.top_comments_by_client(_reviews(spark, data_dir))


def top_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    return comments.top_complaints(_reviews(spark, data_dir))


def comment_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return comments.comment_index(_merged(spark, data_dir))


def key_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key phrases of the comments of each validated rating."""
    from staylens.functions.labels import valid_rating
    rev = _reviews(spark, data_dir)
    rating, _ = valid_rating(F.col("rating"))
    rows = rev.select(rating.alias("rating"), F.col("comments").alias("comment")) \
        .where(F.col("rating").isNotNull())
    return comments.key_phrases(rows, ["rating"])
