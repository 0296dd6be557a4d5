"""Evaluation of classifier scores: probabilities from margins, per-class
reports, support-weighted one-vs-rest ROC-AUC and the model leaderboard.

All metrics are computed from aggregated counts (confusion cells, or counts per
distinct score), never by collecting predictions to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

GROUP = ["model", "target", "split"]
MARGIN_MODELS = ("Linear SVC",)


def softmax(scores: Column, is_margin: Column, n_classes: Column | None = None) -> Column:
    """Class probabilities: scores as they are, or a max-shifted softmax of margins.

    A single margin s of a two-class model becomes the pair (−s, s).
    """
    s = scores
    if n_classes is not None:
        s = F.when((F.size(scores) == 1) & (n_classes == 2),
                   F.array(-F.element_at(scores, 1), F.element_at(scores, 1))).otherwise(scores)
    m = F.array_max(s)
    exps = F.transform(s, lambda x: F.exp(x - m))
    total = F.aggregate(exps, F.lit(0.0), lambda acc, x: acc + x)
    probs = F.transform(exps, lambda e: e / total)
    return F.when(scores.isNull(), F.lit(None)).when(is_margin, probs).otherwise(scores)


def argmax(probs: Column) -> Column:
    """0-based position of the highest value, the smallest on ties."""
    return (F.array_position(probs, F.array_max(probs)) - 1).cast("int")


def softmax_scores(request_scores: DataFrame) -> DataFrame:
    """Rating probabilities of each (request, model) score row."""
    probs = softmax(F.col("rating_scores"), F.col("is_margin"), F.size("rating_classes"))
    return request_scores.select("request_id", "model", F.col("rating_classes").alias("classes"),
                                 probs.alias("probs"))


def scored_holdout(holdout: DataFrame) -> DataFrame:
    """Labelled hold-out rows with probabilities and the predicted class."""
    probs = softmax(F.col("scores"), F.col("model").isin(list(MARGIN_MODELS)))
    return (holdout.where(F.col("label").isNotNull())
            .select(*GROUP, "label", probs.alias("probs"))
            .withColumn("prediction", argmax(F.col("probs"))))


def classification_report(scored: DataFrame, group=GROUP) -> DataFrame:
    """Precision, recall, F1 and support per class, plus accuracy, macro and
    weighted averages, per group; division by zero gives 0."""
    cells = scored.groupBy(*group, "label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    sides = F.explode(F.array(
        F.struct(F.col("label").alias("cls"), F.col("n").alias("support"), F.lit(0).cast("bigint").alias("predicted"),
                 F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0).alias("tp")),
        F.struct(F.col("prediction").alias("cls"), F.lit(0).cast("bigint").alias("support"),
                 F.col("n").alias("predicted"), F.lit(0).cast("bigint").alias("tp"))))
    per_class = (cells.select(*group, sides.alias("s")).select(*group, "s.*")
                 .groupBy(*group, "cls").agg(F.sum("support").alias("support"),
                                             F.sum("predicted").alias("predicted"),
                                             F.sum("tp").alias("tp")))
    precision = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support")), F.lit(0.0))
    per_class = per_class.select(*group, F.col("cls").cast("string").alias("class_label"),
                                 precision.alias("precision"), recall.alias("recall"),
                                 "support", "tp")
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                 F.col("precision") + F.col("recall")), F.lit(0.0))
    per_class = per_class.withColumn("f1", f1)
    totals = per_class.groupBy(*group).agg(
        F.sum("support").alias("rows"), F.sum("tp").alias("correct"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"))

    def wavg(c):
        return F.coalesce(F.try_divide(F.col(c), F.col("rows")), F.lit(0.0))
    summary = totals.select(*group, F.explode(F.array(
        F.struct(F.lit("macro avg").alias("class_label"), F.col("mp").alias("precision"),
                 F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("rows").alias("support")),
        F.struct(F.lit("weighted avg").alias("class_label"), wavg("wp").alias("precision"),
                 wavg("wr").alias("recall"), wavg("wf").alias("f1"), F.col("rows").alias("support")),
        F.struct(F.lit("accuracy").alias("class_label"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"), wavg("correct").alias("f1"),
                 F.col("rows").alias("support")))).alias("s")).select(*group, "s.*")
    cols = [*group, "class_label", "precision", "recall", "f1", F.col("support").cast("bigint").alias("support")]
    return per_class.select(*cols).unionByName(summary.select(*cols))


def weighted_auc(scored: DataFrame, group=GROUP, ranges: int = 64) -> DataFrame:
    """Support-weighted one-vs-rest ROC-AUC per group (ties count one half).

    Rows are exploded per class and reduced to counts per distinct score.  The running sum of
    negatives is taken within each of about ``ranges`` score ranges of similar size, plus the
    negatives of all lower ranges, so that no task holds all scores of a class.
    """
    per_class = scored.select(*group, "label", F.posexplode("probs").alias("cls", "score"))
    counts = per_class.groupBy(*group, "cls", "score").agg(
        F.count_if(F.col("label") == F.col("cls")).alias("pos"),
        F.count_if(F.col("label") != F.col("cls")).alias("neg"))
    shares = [i / ranges for i in range(1, ranges)]
    # One row per group and class: bounded by the models, so broadcast.
    bounds = counts.groupBy(*group, "cls").agg(F.percentile_approx("score", shares).alias("_bounds"))
    counts = (counts.join(F.broadcast(bounds), [*group, "cls"])
              .withColumn("_range", F.size(F.filter("_bounds", lambda b: b <= F.col("score")))).drop("_bounds"))
    lower = (Window.partitionBy(*group, "cls").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = (counts.groupBy(*group, "cls", "_range").agg(F.sum("neg").alias("_neg"))
               .select(*group, "cls", "_range", F.coalesce(F.sum("_neg").over(lower), F.lit(0)).alias("_lower")))
    counts = counts.join(F.broadcast(offsets), [*group, "cls", "_range"])
    w = (Window.partitionBy(*group, "cls", "_range").orderBy("score")
         .rowsBetween(Window.unboundedPreceding, -1))
    below = F.col("_lower") + F.coalesce(F.sum("neg").over(w), F.lit(0))
    counts = counts.withColumn("_wins", F.col("pos") * (below + 0.5 * F.col("neg")))
    per = counts.groupBy(*group, "cls").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"),
                                            F.sum("_wins").alias("wins"))
    per = per.where(F.col("P") > 0).withColumn(
        "auc", F.when(F.col("N") > 0, F.col("wins") / (F.col("P") * F.col("N"))))
    agg = per.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_classes"), F.sum("P").alias("rows"),
        F.sum(F.col("auc") * F.col("P")).alias("_num"))
    auc = F.when(F.col("_classes") >= 2, F.coalesce(F.col("_num") / F.col("rows"), F.lit(0.0))).otherwise(0.0)
    return agg.select(*group, F.col("rows").cast("bigint").alias("rows"), auc.alias("weighted_auc"))


def split_metrics(scored: DataFrame, group=GROUP) -> DataFrame:
    """Rows, weighted F1 and weighted AUC per group."""
    f1 = (classification_report(scored, group).where(F.col("class_label") == "weighted avg")
          .select(*group, F.col("f1").alias("weighted_f1")))
    return weighted_auc(scored, group).join(f1, list(group))


def model_leaderboard(scored: DataFrame, preferred: str | None = None,
                      rating_target: str = "rating") -> DataFrame:
    """Rank models on validation by 0.6 × weighted F1 + 0.4 × weighted AUC and
    choose the rating model to serve (a present preferred model wins)."""
    val = scored.where(F.col("split") == "validation")
    m = split_metrics(val).drop("split", "rows")
    m = m.withColumn("score", 0.6 * F.col("weighted_f1") + 0.4 * F.col("weighted_auc"))
    w = Window.partitionBy("target").orderBy(F.desc("score"), F.asc("model"))
    m = m.withColumn("rank", F.row_number().over(w).cast("int"))
    is_rating = F.col("target") == rating_target
    if preferred:
        has_pref = F.max(F.when(is_rating & (F.col("model") == preferred), 1).otherwise(0)) \
            .over(Window.partitionBy("target"))
        chosen = is_rating & F.when(has_pref == 1, F.col("model") == preferred).otherwise(F.col("rank") == 1)
    else:
        chosen = is_rating & (F.col("rank") == 1)
    return m.select("model", "target", "weighted_f1", "weighted_auc", "score", "rank",
                    chosen.alias("chosen"))
