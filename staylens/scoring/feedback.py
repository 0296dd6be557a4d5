"""Feedback retrieval and generated text for scored requests.

Retrieval narrows the history rows of the predicted rating field by field in
priority order, skipping a field that is unknown or would leave nothing.  That
greedy walk keeps exactly the rows with the highest match mask (first field as
the top bit).  Requests that keep the same rows so far share a group, and each
step takes ``STEP`` more fields: a group's requests meet the distinct values of
its history rows, and history rows follow only into groups that a request has
reached.  So no request is ever paired with every history row, and no history
row is copied for a choice of fields that no similar request made.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staylens import presets
from staylens.functions import labels as L
from staylens.functions.text import is_valid_comment, norm_text
from staylens.operators import features
from staylens.operators.comments import key_phrases
from staylens.session import written

WILDCARD = "\u0000*"
MISSING = "\u0000null"
STEP = 3
REQUEST_CONTEXT = presets.CONTEXT_FIELDS
NO_HISTORY = "No similar past feedback is available for this profile."


def canonical_context(requests: DataFrame) -> DataFrame:
    """Request context fields in the history's vocabulary: the six coded labels
    canonicalised, missing ones 'unknown'; band labels are already canonical."""
    coded = {c: F.coalesce(L.canonical(c), F.lit("unknown")) for c in presets.CONTEXT_FIELDS[:6]}
    return requests.withColumns(coded)


def history_profiles(merged: DataFrame) -> DataFrame:
    """History rows as (rating, 12 context fields, comment, rows)."""
    rating, _ = L.valid_rating(F.col("rating"))
    ctx = features.context_columns(features.known_value)
    rows = features.with_read_values(merged).select(rating.alias("rating"), *[c.alias(n) for n, c in ctx.items()],
                         F.coalesce(norm_text(F.col("comment")), F.lit("")).alias("comment"))
    return (rows.where(F.col("rating").isNotNull())
            .groupBy("rating", *presets.CONTEXT_FIELDS, "comment").agg(F.count(F.lit(1)).alias("rows")))


def _as_text(fields) -> dict[str, F.Column]:
    """Null-free fields, so that joins keep rows with missing ones."""
    return {f: F.coalesce(F.col(f), F.lit(MISSING)) for f in fields}


def _kept(fields: list[str], fit: F.Column) -> list[F.Column]:
    """The values a choice of fields keeps (first field as the top bit), wildcards for the others."""
    return [F.when(fit.bitwiseAND(F.lit(1 << i)) != 0, F.col(f)).otherwise(F.lit(WILDCARD)).alias(f"_kept_{f}")
            for i, f in zip(reversed(range(len(fields))), fields, strict=True)]


def narrow(requests: DataFrame, profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Greedy narrowing of history ``profiles`` (``profile``, rating, context fields) for each request.

    Returns the requests with their ``group``, and the (``group``, ``profile``) pairs that the groups keep.
    Requests of a rating without history have no group and are left out.
    """
    known, fields = ["rating"], presets.CONTEXT_FIELDS
    req = requests.withColumn("group", F.col("rating").cast("long"))
    members = profiles.select("rating", F.col("rating").cast("long").alias("group")).distinct()
    for at in range(0, len(fields), STEP):
        part = fields[at:at + STEP]
        last = ["profile"] if at + STEP >= len(fields) else []
        inside = written(members.join(profiles.select(*known, *part, *last).distinct(), known))
        offered = inside.select("group", *[F.col(f).alias(f"_has_{f}") for f in part]).distinct()
        fit = sum((F.when((F.lower(f) != "unknown") & (F.col(f) == F.col(f"_has_{f}")), 1 << i).otherwise(0)
                   for i, f in zip(reversed(range(len(part))), part, strict=True)), F.lit(0))
        best = (req.select("group", *part).distinct().join(offered, "group")
                .groupBy("group", *part).agg(F.max(fit).alias("fit")))
        kept = [f"_kept_{f}" for f in part]
        chosen = written(best.select("group", *part, "fit", *_kept(part, F.col("fit"))))
        # Written, so that each group keeps its number.
        groups = written(chosen.select("group", "fit", *kept).distinct().withColumn("_next", F.monotonically_increasing_id()))
        req = written(req.join(chosen.join(groups, ["group", "fit", *kept]).select("group", *part, "_next"), ["group", *part])
                      .drop("group").withColumnRenamed("_next", "group"))
        choices = F.explode(F.sequence(F.lit(0), F.lit((1 << len(part)) - 1))).alias("fit")
        known = [*known, *part]
        members = (inside.select("*", choices).select("group", "fit", *(last or known), *_kept(part, F.col("fit")))
                   .join(groups, ["group", "fit", *kept]).select(F.col("_next").alias("group"), *(last or known)))
    return req, members


@dataclass
class History:
    """Rated history rows, written once for any number of searches."""
    profiles: DataFrame  # each distinct rating and context, with its ``profile`` number
    comments: DataFrame  # the valid comments of each profile, with their rows

    @classmethod
    def of(cls, history: DataFrame) -> History:
        """From the rows of ``history_profiles``."""
        columns = ["rating", *presets.CONTEXT_FIELDS]
        history = written(history.withColumns(_as_text(presets.CONTEXT_FIELDS)))
        profiles = written(history.select(*columns).distinct().withColumn("profile", F.monotonically_increasing_id()))
        valid = history.where(is_valid_comment(F.col("comment")))
        return cls(profiles, written(valid.join(profiles, columns).select("profile", "rating", "comment", "rows")))


def similar_by_group(requests: DataFrame, history: DataFrame | History, top: int = 20) -> tuple[DataFrame, DataFrame]:
    """Requests (with pred_rating and context fields) as (request_id, ``group``), and for each group the most
    frequent valid comments of the narrowed history rows; when none is valid, those of the whole rating."""
    history = history if isinstance(history, History) else History.of(history)
    req = requests.select("request_id", F.col("pred_rating").alias("rating"), *presets.CONTEXT_FIELDS)
    req, members = narrow(written(req.withColumns(_as_text(presets.CONTEXT_FIELDS))), history.profiles)
    counts = (members.join(history.comments.drop("rating"), "profile")
              .groupBy("group", "comment").agg(F.sum("rows").alias("rows")))
    w = Window.partitionBy("group").orderBy(F.desc("rows"), F.asc("comment"))
    matched = written(counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top))
    by_rating = history.comments.groupBy("rating", "comment").agg(F.sum("rows").alias("rows"))
    wr = Window.partitionBy("rating").orderBy(F.desc("rows"), F.asc("comment"))
    fallback_top = by_rating.withColumn("rank", F.row_number().over(wr)).where(F.col("rank") <= top)
    fallback = (req.select("group", "rating").distinct().join(matched.select("group"), "group", "left_anti")
                .join(fallback_top, "rating"))
    found = ("group", F.col("rank").cast("int").alias("rank"), "comment", "rows")
    return req.select("request_id", "group"), matched.select(*found).unionByName(fallback.select(*found))


def similar_feedback(requests: DataFrame, history: DataFrame, top: int = 20) -> DataFrame:
    """The similar past comments of each request, most frequent first."""
    groups, found = similar_by_group(requests, history, top)
    return groups.join(found, "group").select("request_id", "rank", "comment", "rows")


def feedback_text(history: History, prepared: DataFrame, predicted: DataFrame, examples: int = 5) -> DataFrame:
    """Per request: headline of the rating, a key-phrase sentence and numbered
    similar past comments; a fixed sentence when there is no history."""
    req = predicted.join(canonical_context(prepared).select("request_id", *presets.CONTEXT_FIELDS),
                         "request_id")
    groups, found = similar_by_group(req, history)
    # All comments of a group in one task: its phrases are then counted without moving them.
    found = written(found).repartition("group")
    phrases = key_phrases(found, ["group"], "comment")
    listed = (found.where(F.col("rank") <= examples)
              .groupBy("group").agg(F.array_sort(F.collect_list(F.struct("rank", "comment"))).alias("_c")))
    numbered = F.array_join(F.transform("_c", lambda s, i: F.format_string("%d. %s", i + 1, s["comment"])), "\n")
    headline = L.indexed_label(presets.RATING_HEADLINES, F.col("pred_rating"), presets.RATING_HEADLINES[0])
    phrase_sentence = F.when(F.col("key_phrases").isNotNull() & (F.col("key_phrases") != ""),
                             F.concat(F.lit("Guests in similar stays often mention: "), F.col("key_phrases"), F.lit(".")))
    text = F.concat_ws("\n\n", headline, phrase_sentence,
                       F.coalesce(numbered, F.lit(NO_HISTORY)))
    return (predicted.join(groups, "request_id", "left").join(phrases, "group", "left").join(listed, "group", "left")
            .select("request_id", text.alias("generated_comment")))


def booking_narrative(scored: DataFrame, requests: DataFrame) -> DataFrame:
    """Headline, the quoted comment (or a fixed sentence) and both risk figures."""
    req = requests.dropDuplicates(["request_id"]).select("request_id", "comment")
    headline = L.indexed_label(presets.RATING_HEADLINES, F.col("pred_rating"), presets.RATING_HEADLINES[0])
    comment = F.trim(F.coalesce(F.col("comment"), F.lit("")))
    quoted = F.when(F.length(comment) > 5, F.concat(F.lit('Guest said: "'), comment, F.lit('".'))) \
        .otherwise(F.lit("The guest left no usable comment."))
    risks = F.format_string("Service-level risk %.1f%%, customer risk %.1f%%.",
                            F.col("sla_risk_score"), F.col("risk_score"))
    return (scored.join(req, "request_id", "left")
            .select("request_id", "pred_rating", F.concat_ws(" ", headline, quoted, risks).alias("narrative")))
