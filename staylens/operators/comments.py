"""Review-comment operators: cleaning, tagging, frequent comments, the comment
index for retrieval, and key-phrase summaries.

Top-k per group uses ``row_number() <= k``; Spark plans a partial
``WindowGroupLimit`` before the shuffle, so a hot group ships at most k rows
per map task instead of all of its comments.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staylens import presets
from staylens.functions import labels as L
from staylens.functions.text import clean_comment, is_valid_comment, norm_email, norm_text, tag_issues
from staylens.operators import features

TOKEN_PATTERN = r"(?U)\b\w\w+\b"


def clean_comments(reviews: DataFrame) -> DataFrame:
    return reviews.select("review_id", "comments", clean_comment(F.col("comments")).alias("cleaned"))


def tag_reviews(reviews: DataFrame) -> DataFrame:
    # Cleaned text in its own projection: the keyword tests then share it.
    return (reviews.select("review_id", clean_comment(F.col("comments")).alias("cleaned"))
            .select("review_id", "cleaned", tag_issues(F.col("cleaned")).alias("issues")))


def valid_comments(reviews: DataFrame) -> DataFrame:
    return reviews.select("review_id", "comments", is_valid_comment(F.col("comments")).alias("is_valid"))


def _top_per_group(counts: DataFrame, group: list[str], n: int) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(F.desc("rows"), F.asc("comment"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n))


def _rated_comments(reviews: DataFrame) -> DataFrame:
    rating, _ = L.valid_rating(F.col("rating"))
    return reviews.dropDuplicates().select(
        "client_email", rating.alias("rating"),
        F.coalesce(norm_text(F.col("comments")), F.lit("")).alias("comment"))


def top_comments_by_rating(reviews: DataFrame, n: int = 10) -> DataFrame:
    """The n most frequent (trimmed, lowercased) comments of each rating."""
    counts = (_rated_comments(reviews).where(F.col("rating").isNotNull())
              .groupBy("rating", "comment").agg(F.count(F.lit(1)).alias("rows")))
    return _top_per_group(counts, ["rating"], n).select("rating", "rank", "comment", "rows")


def top_comments_by_client(reviews: DataFrame, n: int = 10) -> DataFrame:
    """The n most frequent comments of each client."""
    rows = _rated_comments(reviews).withColumn("client_email", norm_email(F.col("client_email")))
    counts = (rows.where(F.col("client_email").isNotNull())
              .groupBy("client_email", "comment").agg(F.count(F.lit(1)).alias("rows")))
    return _top_per_group(counts, ["client_email"], n).select("client_email", "rank", "comment", "rows")


def bad_comment_counts(reviews: DataFrame) -> DataFrame:
    """Cleaned comments of bad reviews (0–2) with their number of reviews."""
    rating, _ = L.valid_rating(F.col("rating"))
    rows = (reviews.dropDuplicates()
            .select(rating.alias("rating"), clean_comment(F.col("comments")).alias("comment"))
            .where((F.col("rating") <= 2) & (F.col("comment") != "")))
    return rows.groupBy("comment").agg(F.count(F.lit(1)).alias("rows"))


def top_complaints(reviews: DataFrame, n: int = 20) -> DataFrame:
    """The n most frequent cleaned comments among bad reviews."""
    top = bad_comment_counts(reviews).orderBy(F.desc("rows"), F.asc("comment")).limit(n)
    w = Window.orderBy(F.desc("rows"), F.asc("comment"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "comment", "rows")


def comment_index(rows: DataFrame) -> DataFrame:
    """Comment counts per rating, and per (rating, field, value) of the context fields."""
    rating, _ = L.valid_rating(F.col("rating"))
    ctx = features.context_columns()
    base = rows.select(rating.alias("rating"),
                       F.coalesce(norm_text(F.col("comment")), F.lit("")).alias("comment"),
                       *[c.alias(n) for n, c in ctx.items()]).where(F.col("rating").isNotNull())
    entries = [F.struct(F.lit(None).cast("string").alias("field"),
                        F.lit(None).cast("string").alias("value"))]
    entries += [F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in presets.CONTEXT_FIELDS]
    long = base.select("rating", "comment", F.explode(F.array(*entries)).alias("e")) \
        .select("rating", "e.field", "e.value", "comment")
    long = long.where(F.col("field").isNull() | F.col("value").isNotNull())
    return long.groupBy("rating", "field", "value", "comment").agg(F.count(F.lit(1)).alias("rows"))


def default_stop_words() -> list[str]:
    """Spark's English stop-word list."""
    return StopWordsRemover.loadDefaultStopWords("english")


def key_phrases(df: DataFrame, group_cols: list[str], text_col: str = "comment", top: int = 5,
                max_features: int = 50, min_docs: int = 2, stop_words=None,
                banned=("service", "customer")) -> DataFrame:
    """Five most common 2–3-word phrases per group, joined with '; '.

    Tokens are runs of two or more word characters; stop words are removed
    before phrases are formed.  Phrases must occur in at least ``min_docs``
    comments; the ``max_features`` most frequent are kept, and only then are
    phrases made of one repeated word or containing a banned word dropped.
    """
    stop_words = stop_words or default_stop_words()
    stops = F.array(*[F.lit(w) for w in stop_words])
    docs = df.select(*group_cols, F.monotonically_increasing_id().alias("_doc"),
                     F.regexp_extract_all(F.lower(F.coalesce(F.col(text_col), F.lit(""))),
                                          F.lit(TOKEN_PATTERN), 0).alias("_tok"))
    docs = docs.withColumn("_tok", F.filter("_tok", lambda t: ~F.array_contains(stops, t)))
    n = F.size("_tok")

    def grams(k):
        return F.transform(F.sequence(F.lit(0), n - k), lambda i: F.array_join(F.slice("_tok", i + 1, k), " "))
    phrases = docs.select(*group_cols, "_doc", F.explode(F.concat(
        F.when(n >= 2, grams(2)).otherwise(F.array().cast("array<string>")),
        F.when(n >= 3, grams(3)).otherwise(F.array().cast("array<string>")))).alias("phrase"))
    stats = phrases.groupBy(*group_cols, "phrase").agg(
        F.count(F.lit(1)).alias("freq"), F.count_distinct("_doc").alias("_docs"))
    stats = stats.where(F.col("_docs") >= min_docs)
    w = Window.partitionBy(*group_cols).orderBy(F.desc("freq"), F.asc("phrase"))
    kept = stats.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= max_features)
    words = F.split("phrase", " ")
    ok = (F.size(F.array_distinct(words)) > 1) & ~F.arrays_overlap(
        words, F.array(*[F.lit(b) for b in banned]))
    kept = kept.where(ok)
    kept = kept.withColumn("_r2", F.row_number().over(w)).where(F.col("_r2") <= top)
    return kept.groupBy(*group_cols).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_r2", "phrase"))),
                                 lambda s: s["phrase"]), "; ").alias("key_phrases"))
