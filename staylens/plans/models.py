"""Query plans for text vectors, training, evaluation and scoring."""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens import presets
from staylens.functions import labels as L
from staylens.ml import metrics, training
from staylens.ml.rating_impute import fit_text_rating_model, impute_ratings
from staylens.ml.split import stratified_split
from staylens.ml.text import TopicModel, hashed_tfidf_long, tfidf_long
from staylens.operators import customers
from staylens.scoring import feedback, rules
from staylens.session import cut_lineage, data_key, path_exists, save_table, workspace, written
from staylens.sources import ingest
from staylens.sources.tables import read_table
from staylens.sources.tables import reviews as _reviews


def _rated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    rating, _ = L.valid_rating(F.col("rating"))
    return (_reviews(spark, data_dir).dropDuplicates(["review_id"])
            .select("review_id", rating.alias("rating"),
                    F.coalesce(F.col("comments"), F.lit("")).alias("comment")))


# -- text ----------------------------------------------------------------------

def tfidf_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = _reviews(spark, data_dir).dropDuplicates(["review_id"])
    weighted, _ = tfidf_long(docs, "review_id", "comments")
    return weighted.select("review_id", "term", "weight")


def tfidf_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed TF-IDF per review in long form: (review_id, bucket, weight)."""
    docs = _reviews(spark, data_dir).dropDuplicates(["review_id"])
    return hashed_tfidf_long(docs, "review_id", "comments")


def lsa_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Also writes ``review_topics``: the topic values of each review."""
    docs = _reviews(spark, data_dir).dropDuplicates(["review_id"]) \
        .select("review_id", F.coalesce("comments", F.lit("")).alias("comment"))
    model = TopicModel.fit(docs, "comment")
    save_table(model.transform(docs, "comment").drop("comment"), data_dir, "review_topics")
    return model.singular_values(spark)


def review_topics(spark: SparkSession, data_dir: str, model: TopicModel | None = None) -> DataFrame:
    """Per-review topic columns comment_topic_0…k−1."""
    docs = _reviews(spark, data_dir).dropDuplicates(["review_id"]) \
        .select("review_id", F.coalesce("comments", F.lit("")).alias("comment"))
    model = model or TopicModel.fit(docs, "comment")
    return model.transform(docs, "comment").drop("comment")


# -- labels and splits -------------------------------------------------------------

def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    rated = _reviews(spark, data_dir).dropDuplicates()
    rating, _ = L.valid_rating(F.col("rating"))
    w = training.class_weights(rated.select(rating.alias("rating")), "rating")
    return w.select(F.col("rating").cast("int").alias("rating"), "rows", "weight")


def stratified_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Also writes the rows as ``split_rows``."""
    rows = ingest.training_rows(spark, data_dir)
    rating, _ = L.valid_rating(F.col("rating"))
    rows = rows.select("source_db", "booking_id", "review_id", rating.alias("rating"))
    return save_table(stratified_split(rows, "rating", ["source_db", "booking_id", "review_id"]), data_dir, "split_rows")


def impute_rating_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    rev = _reviews(spark, data_dir)
    rating, _ = L.valid_rating(F.col("rating"))
    rows = rev.select("review_id", rating.alias("rating"),
                      F.coalesce(F.col("comments"), F.lit("")).alias("comment"))
    model = fit_text_rating_model(rows.dropDuplicates(["review_id"]).where(F.col("rating").isNotNull()))
    return impute_ratings(rows, model).select("review_id", "rating", "rating_predicted", "final_rating")


# -- training ------------------------------------------------------------------------

def _observed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    split = training.split_rows(ingest.training_rows(spark, data_dir)).where(F.col("label").isNotNull())
    return cut_lineage(split)


def _single_model(spark: SparkSession, data_dir: str, name: str, with_status: bool = False,
                  cfg: training.TrainConfig | None = None) -> DataFrame:
    # The status model also learns from rows without a rating.
    split = (cut_lineage(training.split_rows(ingest.training_rows(spark, data_dir))) if with_status
             else _observed_split(spark, data_dir))
    bundle, scored = training.fit_service_models(split, cfg, which=(name,) if name else (),
                                                 with_status=with_status)
    target = "status" if with_status and not name else "rating"
    m = metrics.split_metrics(scored.where(F.col("target") == target))
    root = os.path.join(workspace(spark, "models"), data_key(data_dir), "single", uuid.uuid4().hex)
    if name:
        training.save_model(spark, bundle.rating_models[name], os.path.join(root, "model"))
    else:
        bundle.status_model.write().save(os.path.join(root, "model"))
        classes = presets.LABEL_CODES["reservation_status"][:bundle.status_model.numClasses]
        spark.createDataFrame([*enumerate(classes)], "class int, status string").coalesce(1).write.json(os.path.join(root, "classes"))
    return m.select("split", "rows", "weighted_f1", "weighted_auc")


def train_rating_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_model(spark, data_dir, "Logistic Regression")


def train_rating_svc(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_model(spark, data_dir, "Linear SVC")


def train_rating_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_model(spark, data_dir, "LightGBM")


def train_status_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_model(spark, data_dir, "", with_status=True)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating models' sparse feature vector of every labelled row."""
    split = _observed_split(spark, data_dir)
    _, rows = training.fit_features(split, vectors=("rating_x",))
    return rows.select(*training.KEY, "split", F.col("label").cast("int").alias("label"), "rating_x")


def _labelled_training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows labelled with final_rating (observed, else imputed from text), split within each label.

    The text model learns from the observed ratings of the train rows alone.
    """
    rows = cut_lineage(training.base_rows(ingest.training_rows(spark, data_dir)))
    observed = F.col("rating").isNotNull()
    rated = cut_lineage(stratified_split(rows.where(observed).withColumn("label", F.col("rating")), "label", training.KEY))
    text_model = fit_text_rating_model(rated.where("split = 'train'").select("comment", "rating"))
    imputed = impute_ratings(rows.where(~observed), text_model).withColumn("label", F.col("final_rating"))
    imputed = stratified_split(imputed.drop("rating_predicted", "final_rating"), "label", training.KEY)
    return rated.unionByName(imputed).withColumn("observed", observed)


def train_service_models(spark: SparkSession, data_dir: str, cfg: training.TrainConfig | None = None) -> DataFrame:
    """Trains the status model and all rating models, saves the fitted state and the split and feature
    tables, records a manifest entry, and returns the leaderboard."""
    root = os.path.join(workspace(spark, "models"), data_key(data_dir))
    run = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    out = os.path.join(root, "runs", run)
    split = cut_lineage(_labelled_training_split(spark, data_dir))
    split.write.partitionBy("split").parquet(os.path.join(out, "split"))
    bundle, scored = training.fit_service_models(split, cfg)
    table = cut_lineage(training.evaluation_table(scored))
    chosen = table.where("chosen").select("model").first()
    bundle.chosen = chosen["model"] if chosen else training.RATING_MODELS[0]
    bundle.save(spark, os.path.join(out, "state"))
    featured = bundle.featurize(training.with_client_features(split, bundle.stats))
    featured.select(*training.KEY, "split", "label", *training.RATING_CATEGORICALS,
                    *training.RATING_NUMERICS).write.parquet(os.path.join(out, "features"))
    observed = training.evaluation_table(scored.where("observed"))
    observed.write.parquet(os.path.join(out, "metrics_observed"))
    manifest = spark.createDataFrame([(run, bundle.chosen)], "run string, model string") \
        .withColumn("trained_time", F.current_timestamp()) \
        .withColumn("rows", F.lit(split.count())) \
        .withColumn("columns", F.array(*[F.lit(c) for c in split.columns]))
    read_table(spark, data_dir, "source_files").select("db_file", "mtime").coalesce(1) \
        .write.parquet(os.path.join(out, "sources"))
    manifest.coalesce(1).write.mode("append").json(os.path.join(root, "runs", "completed"))
    return table


def latest_models(spark: SparkSession, data_dir: str) -> training.ServiceModels:
    """The fitted state of the newest completed training run that ranked all rating models.

    If there is none, all models are trained and ranked first.
    """
    root = os.path.join(workspace(spark, "models"), data_key(data_dir), "runs")
    if path_exists(spark, f"{root}/completed"):
        for done in spark.read.json(f"{root}/completed").orderBy(F.desc("run")).collect():
            models = training.ServiceModels.load(spark, os.path.join(root, done["run"], "state"))
            if set(training.RATING_MODELS) <= set(models.rating_models):
                return models
    train_service_models(spark, data_dir)
    return latest_models(spark, data_dir)


def history_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_index(ingest.training_rows(spark, data_dir), _reviews(spark, data_dir))


def past_stays(spark: SparkSession, data_dir: str) -> tuple[DataFrame, feedback.History]:
    """What requests are compared with: the client index, and the comments of rated stays.

    Both are written, so that any number of requests or batches can be scored without merging the sources again.
    """
    merged = written(ingest.training_rows(spark, data_dir))
    index = written(customers.customer_index(merged, _reviews(spark, data_dir)))
    return index, feedback.History.of(feedback.history_profiles(merged))


def score_requests(requests: DataFrame, models: training.ServiceModels, past: tuple[DataFrame, feedback.History]) -> DataFrame:
    """Scores requests with saved models: rating, status percentages, risks, text."""
    index, history = past
    requests = written(customers.distinct_requests(requests))
    prepared = written(rules.prepare_requests(requests, index))
    norm = rules.normalize_status(requests)
    rows = feedback.canonical_context(prepared.join(norm.select("request_id", "reservation_status"), "request_id"))
    rated = training.probabilities(models.rating_models[models.chosen], models.featurize(rows)).select(
        "request_id", "status_x", F.col("probs").alias("rating_probs"))
    both = written(training.probabilities(models.status_model, rated).select(
        "request_id", "rating_probs", F.col("probs").alias("status_probs")))
    r = both.select("request_id", F.lit(models.chosen).alias("model"), F.col("rating_probs").alias("probs"),
                    F.slice(F.array(*map(F.lit, presets.RATING_CLASSES)), F.lit(1), F.size("rating_probs")).alias("classes"))
    risk = written(rules.rating_risk_from(prepared, r))
    statuses = F.slice(F.array(*map(F.lit, presets.LABEL_CODES["reservation_status"])), F.lit(1), F.size("status_probs"))
    c, o, n = rules.status_percentages_expr(F.col("reservation_status"), F.col("is_canceled"), statuses, F.col("status_probs"))
    s = both.join(norm, "request_id").select("request_id", c.alias("prob_canceled"), o.alias("prob_check_out"), n.alias("prob_no_show"))
    text = feedback.feedback_text(history, prepared, risk.select("request_id", "pred_rating"))
    return (risk.join(s, "request_id").join(text, "request_id", "left")
            .select("request_id", "pred_rating", "prob_canceled", "prob_check_out", "prob_no_show",
                    "sla_risk_score", "risk_score", "generated_comment"))


def score_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Also writes the result as ``scored_requests``, one row per request id."""
    scored = score_requests(read_table(spark, data_dir, "score_requests"), latest_models(spark, data_dir), past_stays(spark, data_dir))
    return save_table(scored, data_dir, "scored_requests")


def score_bookings(merged: DataFrame, models: training.ServiceModels) -> DataFrame:
    """Scores merged booking rows with saved models, whatever is known of their outcome.

    The rating is the most probable one, and the status percentages are the status model's own: the
    rules for scoring requests, which cap ratings and let a known status decide, don't apply.
    """
    featured = models.featurize(training.with_client_features(training.base_rows(merged), models.stats))
    rated = training.probabilities(models.rating_models[models.chosen], featured).select(
        *training.KEY, "status_x", F.col("probs").alias("rating_probs"))
    both = training.probabilities(models.status_model, rated)
    rating = metrics.argmax(F.col("rating_probs"))
    sla = rules.sla_risk(F.array(*map(F.lit, presets.RATING_CLASSES)), F.col("rating_probs"))
    classes = F.slice(F.array(*map(F.lit, presets.LABEL_CODES["reservation_status"])), F.lit(1), F.size("probs"))
    shares = rules.status_percentages_expr(F.lit("unknown"), F.lit(0.0), classes, F.col("probs"))
    names = ("prob_canceled", "prob_check_out", "prob_no_show")
    return both.select(*training.KEY, rating.alias("pred_rating"), *(c.alias(n) for c, n in zip(shares, names, strict=True)),
                       sla.alias("sla_risk_score"), rules.customer_risk(rating, sla).alias("risk_score"))


def score_booking_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every exported booking with the saved models, and writes the result as ``scored_bookings``."""
    return save_table(score_bookings(ingest.ingest_sources(spark, data_dir), latest_models(spark, data_dir)),
                      data_dir, "scored_bookings")


# -- evaluation over fixed scores -----------------------------------------------------

def softmax_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.softmax_scores(read_table(spark, data_dir, "request_scores"))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(metrics.scored_holdout(read_table(spark, data_dir, "holdout_predictions")))


def weighted_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.weighted_auc(metrics.scored_holdout(read_table(spark, data_dir, "holdout_predictions")))


def model_leaderboard(spark: SparkSession, data_dir: str, preferred: str | None = None) -> DataFrame:
    return metrics.model_leaderboard(
        metrics.scored_holdout(read_table(spark, data_dir, "holdout_predictions")), preferred)


# -- request rules over fixed scores ---------------------------------------------------

def prepare_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    out = rules.prepare_requests(read_table(spark, data_dir, "score_requests"), history_index(spark, data_dir))
    return out.select(*rules.PREPARED_COLUMNS)


def normalize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.normalize_status(read_table(spark, data_dir, "score_requests"))


def status_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.status_percentages(read_table(spark, data_dir, "score_requests"),
                                    read_table(spark, data_dir, "request_scores"))


def rating_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.rating_risk(read_table(spark, data_dir, "score_requests"),
                             read_table(spark, data_dir, "request_scores"), history_index(spark, data_dir))


def impute_iterative(spark: SparkSession, data_dir: str, max_rounds: int = 10) -> DataFrame:
    """Fills missing booking numerics and category codes by chained regression,
    fitted on the training rows (80 % by a seeded hash) and replayed on all
    rows.  Numerics and codes are imputed apart; an unknown code (−1) counts
    as missing, and imputed codes are rounded and clipped into their range."""
    from staylens.ml.impute import fit_iterative_imputer
    from staylens.operators.cleaning import clip_code
    from staylens.sources.tables import bookings as _bookings
    from staylens.functions.numeric import parse_number
    b = _bookings(spark, data_dir)
    codes = {f"{c}_code": F.when(L.encode(c, L.canonical(c)) >= 0, L.encode(c, L.canonical(c))).cast("double")
             for c in presets.CODED_COLUMNS}
    rows = b.select("booking_id", "source_db",
                    *[parse_number(F.col(c)).alias(c) for c in presets.NUMERIC_COLUMNS],
                    *[e.alias(n) for n, e in codes.items()],
                    (F.pmod(F.xxhash64(F.lit(42), *[F.col(c) for c in b.columns]), F.lit(10)) < 8).alias("_train"))
    rows = cut_lineage(rows)
    train = rows.where("_train")
    num = fit_iterative_imputer(train, presets.NUMERIC_COLUMNS, max_rounds=max_rounds)
    cod = fit_iterative_imputer(train, list(codes), max_rounds=max_rounds)
    out = cod.transform(num.transform(rows))
    out = out.withColumns({f"{c}_code": clip_code(F.col(f"{c}_code"), len(presets.LABEL_CODES[c]))
                           for c in presets.CODED_COLUMNS})
    return out.drop("_train")
