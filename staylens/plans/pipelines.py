"""Query plans for change detection, incremental refresh, booking state and
the streaming jobs; durable state lives below the session's checkpoint folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staylens import presets
from staylens.ml.text import TopicModel
from staylens.operators import cleaning, clusters, complaints
from staylens.operators.feature_table import feature_table
from staylens.plans.models import history_index, latest_models, past_stays, score_requests
from staylens.session import data_key, path_exists, save_table, saved_table, workspace, written
from staylens.sources import incremental, ingest, manifest
from staylens.sources.tables import bookings as _bookings
from staylens.sources.tables import read_table
from staylens.sources.tables import reviews as _reviews
from staylens.streaming import jobs


def _state(spark: SparkSession, job: str, data_dir: str) -> str:
    return os.path.join(workspace(spark, job), data_key(data_dir))


def source_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest.source_changes(read_table(spark, data_dir, "source_files"),
                                   read_table(spark, data_dir, "manifest_history"))


def latest_booking_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the exported booking versions into the stored state and returns it."""
    state = _state(spark, "booking_state", data_dir)
    versions = manifest.booking_versions(_bookings(spark, data_dir))
    new = manifest.merge_versions(versions).join(_stored_keys(spark, state), ["booking_id", "version_hash"], "left_anti")
    new.write.mode("append").parquet(os.path.join(state, "versions"))
    return manifest.booking_state(spark.read.parquet(os.path.join(state, "versions"))
                                  .dropDuplicates(["booking_id", "version_hash"]),
                                  read_table(spark, data_dir, "source_files"))


def _stored_keys(spark: SparkSession, state: str) -> DataFrame:
    if path_exists(spark, f"{state}/versions"):
        return spark.read.parquet(f"{state}/versions").select("booking_id", "version_hash")
    return spark.createDataFrame([], "booking_id bigint, version_hash bigint")


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental.refresh(spark, data_dir, _state(spark, "refresh", data_dir))


def score_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    models, past = latest_models(spark, data_dir), past_stays(spark, data_dir)
    return jobs.score_stream(spark, data_dir, _state(spark, "score_stream", data_dir),
                             lambda batch: score_requests(batch, models, past))


def hourly_request_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.hourly_counts(spark, data_dir, _state(spark, "hourly_counts", data_dir))


# -- comment clusters ------------------------------------------------------------------

def _clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "comment_clusters")


def _embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "comment_embeddings")


def cluster_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.cluster_centroids(_clusters(spark, data_dir), _embeddings(spark, data_dir))


def cluster_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.cluster_samples(_clusters(spark, data_dir), _reviews(spark, data_dir))


def cluster_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.cluster_exemplars(_clusters(spark, data_dir), _embeddings(spark, data_dir))


def cluster_comments(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    return clusters.cluster_comments(_reviews(spark, data_dir), _embeddings(spark, data_dir), top)


def similar_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each complaint, the five others closest in meaning, and how many reviews made them."""
    return complaints.similar_complaints(complaints.complaint_vectors(_reviews(spark, data_dir), _embeddings(spark, data_dir)))


def assign_comment_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assigns every distinct comment and appends the new assignments to the
    job's assignment table (seeded from comment_clusters on the first run).

    Also writes ``clustered_reviews``: every review row with its cluster_id."""
    return _assigned_comments(spark, data_dir)[0]


def _assigned_comments(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The assignments and the clustered reviews."""
    state = _state(spark, "comment_clusters", data_dir)
    table = os.path.join(state, "assignments")
    seed = _clusters(spark, data_dir).select("comment", "cluster_id", "assigned_at")
    known = seed
    if path_exists(spark, table):
        known = spark.read.parquet(table).select("comment", "cluster_id", "assigned_at").unionByName(seed)
    # Written before the table grows, else the result would read its own new rows as known ones.
    result = written(clusters.assign_clusters(_reviews(spark, data_dir), known, _embeddings(spark, data_dir)))
    (result.where(F.col("source") == "new")
     .select("comment", "cluster_id", F.localtimestamp().alias("assigned_at"))
     .write.mode("append").parquet(table))
    return result, save_table(clusters.attach_clusters(_reviews(spark, data_dir), result), data_dir, "clustered_reviews")


def _comment_encoder(spark: SparkSession, data_dir: str) -> tuple[TopicModel, str]:
    """The job's saved encoder and the version its vectors carry; fitted on the reviews of the first run."""
    path = f"{_state(spark, 'comment_encoder', data_dir)}/topics"
    if not path_exists(spark, f"{path}/singular/_SUCCESS"):
        fitted = TopicModel.fit(_reviews(spark, data_dir).select(F.col("comments").alias("comment")), "comment")
        fitted.save(spark, path)
    encoder = TopicModel.load(spark, path)
    return encoder, f"topics-{encoder.k}"


def embed_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeds each distinct review comment that has no vector of the job's encoder yet.

    Vectors are topic values of unit length; a comment without any known term gets the first
    topic, which all texts share.  The result is the whole cache: given vectors and added ones,
    told apart by ``model_version``.  Only vectors of one version can be compared.
    """
    cache = os.path.join(_state(spark, "embedding_cache", data_dir), "cache")
    encoder, version = _comment_encoder(spark, data_dir)
    unseen = clusters.distinct_review_comments(_reviews(spark, data_dir))
    if path_exists(spark, cache):
        known = spark.read.parquet(cache).where(F.col("model_version") == version)
        unseen = unseen.join(known.select("comment"), "comment", "left_anti")
    topics = F.array(*[F.col(f"_t{i}") for i in range(encoder.k)])
    first = F.array(*[F.lit(float(i == 0)) for i in range(encoder.k)])
    (encoder.transform(unseen, "comment", prefix="_t")
     .select("comment", F.lit(version).alias("model_version"),
             F.when(F.exists(topics, lambda x: x != 0), clusters.unit(topics)).otherwise(first).alias("embedding"))
     .write.mode("append").parquet(cache))
    given = _embeddings(spark, data_dir).select("comment", "model_version",
                                                F.col("embedding").cast("array<double>").alias("embedding"))
    return given.unionByName(spark.read.parquet(cache))


# -- the processed table ----------------------------------------------------------------

def _files_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file that the ingest reads, with its time, stored rows and columns."""
    files = read_table(spark, data_dir, "source_files").groupBy("db_file").agg(
        F.max("mtime").alias("mtime"), F.array_distinct(F.flatten(F.collect_list("table_names"))).alias("_tables"))
    rows = (_bookings(spark, data_dir).select("source_db", F.lit("bookings").alias("_table"))
            .unionByName(_reviews(spark, data_dir).select("source_db", F.lit("reviews").alias("_table")))
            .groupBy(F.col("source_db").alias("db_file"), "_table").agg(F.count(F.lit(1)).alias("_rows")))
    columns = F.when(F.col("_table") == "bookings", F.lit(presets.BOOKING_COLUMNS)).otherwise(F.lit(presets.REVIEW_COLUMNS))
    listed = files.withColumn("_table", F.explode("_tables")).where(F.col("_table").isin("bookings", "reviews"))
    return (listed.join(rows, ["db_file", "_table"], "left").groupBy("db_file", "mtime")
            .agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list(columns)))).alias("columns")))


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processed table; built again only when a file was added, changed or removed.

    Also writes ``feature_table_files``, the files read, and ``rejected_ratings``, rows per rejected value.
    """
    files = written(_files_read(spark, data_dir))
    built, earlier = (saved_table(spark, data_dir, t) for t in ("feature_table", "feature_table_files"))
    if built is not None and earlier is not None:
        if files.exceptAll(earlier).isEmpty() and earlier.exceptAll(files).isEmpty():
            return built
    reviews = _reviews(spark, data_dir)
    # Reviews bring the cluster of their comment into the merge, so that merged rows needn't be moved to look it up.
    _, clustered = _assigned_comments(spark, data_dir)
    merged = ingest.merge_sources(read_table(spark, data_dir, "source_files"), _bookings(spark, data_dir), clustered, of_comment=("cluster_id",))
    table = feature_table(merged, reviews)
    save_table(cleaning.rejected_ratings(cleaning.validate_rating(reviews)), data_dir, "rejected_ratings")
    result = save_table(table, data_dir, "feature_table")
    save_table(files, data_dir, "feature_table_files")
    return result


# -- feedback over fixed model scores --------------------------------------------------

def _scored_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rating per request from the fixed scores: the first present model in
    the serving preference order."""
    from staylens.ml.training import RATING_MODELS
    from staylens.scoring import rules
    risk = rules.rating_risk(read_table(spark, data_dir, "score_requests"),
                             read_table(spark, data_dir, "request_scores"), history_index(spark, data_dir))
    order = F.array_position(F.array(*[F.lit(m) for m in RATING_MODELS]), F.col("model"))
    w = Window.partitionBy("request_id").orderBy(F.when(order > 0, order).otherwise(99), "model")
    return risk.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def similar_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    from staylens.scoring import feedback, rules
    scored = _scored_requests(spark, data_dir)
    prepared = rules.prepare_requests(read_table(spark, data_dir, "score_requests"),
                                      history_index(spark, data_dir))
    req = scored.select("request_id", "pred_rating").join(
        feedback.canonical_context(prepared).select("request_id", *feedback.REQUEST_CONTEXT), "request_id")
    return feedback.similar_feedback(req, feedback.history_profiles(ingest.training_rows(spark, data_dir)))


def feedback_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from staylens.scoring import feedback, rules
    scored = _scored_requests(spark, data_dir)
    prepared = rules.prepare_requests(read_table(spark, data_dir, "score_requests"),
                                      history_index(spark, data_dir))
    history = feedback.History.of(feedback.history_profiles(ingest.training_rows(spark, data_dir)))
    return feedback.feedback_text(history, prepared, scored.select("request_id", "pred_rating"))


def booking_narrative(spark: SparkSession, data_dir: str) -> DataFrame:
    from staylens.scoring import feedback
    return feedback.booking_narrative(_scored_requests(spark, data_dir),
                                      read_table(spark, data_dir, "score_requests"))


def fill_median_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completes the bad-review rate of scoring requests with the median of the training files' bookings.

    Also writes the median, as ``training_medians``.
    """
    training_files = read_table(spark, data_dir, "source_files").where("folder = 'data'").select(F.col("db_file").alias("source_db"))
    rows = build_feature_table(spark, data_dir).join(training_files, "source_db", "left_semi")
    median = cleaning.exact_median(rows, "client_bad_rate")
    save_table(spark.createDataFrame([("client_bad_rate", median)], "field string, median double"), data_dir, "training_medians")
    return cleaning.fill_median_clip(read_table(spark, data_dir, "score_requests"), median)
