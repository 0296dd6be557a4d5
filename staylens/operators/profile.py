"""Data-quality profiling of a raw table: missingness, distinct values,
chi-squared missingness tests, value domains and density histograms.

Each report is one scan: per-column statistics are computed as one aggregate
(or one exploded aggregate) and unpivoted afterwards, never as one job per
column.  Results are bounded by the number of columns (or distinct values), so
the small windows used for ranking run over aggregated rows only.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from staylens import presets
from staylens.functions import labels as L
from staylens.functions.numeric import NUMBER_PATTERN, parse_number, round_half_up
from staylens.functions.text import norm_text, utrim

N_BINS = 40


def _is_none(c: F.Column) -> F.Column:
    return F.coalesce(norm_text(c) == "none", F.lit(False))


def profile_columns(df: DataFrame, top: int = 15) -> DataFrame:
    """Per column: type, null and 'none' counts and shares, rank by missingness."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"_n{i}"))
        none = _is_none(F.col(f.name)) if isinstance(f.dataType, StringType) else F.lit(False)
        aggs.append(F.count_if(none).alias(f"_s{i}"))
    totals = df.agg(*aggs)
    entries = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_n{i}").alias("null_count"), F.col(f"_s{i}").alias("none_count"))
        for i, f in enumerate(fields)])).alias("e")
    long = totals.select("_rows", entries).select("_rows", "e.*")
    missing = F.col("null_count") + F.col("none_count")

    def pct(c):
        return F.when(F.col("_rows") > 0, round_half_up(F.lit(100.0) * c / F.col("_rows"), 2)) \
            .otherwise(F.lit(0.0))
    w = Window.orderBy(F.desc("missing_count"), F.asc("position"))
    out = long.select("column_name", F.col("position").cast("int").alias("position"), "data_type",
                      "null_count", "none_count", missing.alias("missing_count"),
                      pct(F.col("null_count")).alias("null_pct"),
                      pct(F.col("none_count")).alias("none_pct"),
                      pct(missing).alias("missing_pct"))
    ranked = out.withColumn("missing_rank", F.row_number().over(w).cast("int"))
    return ranked.withColumn("in_top15", F.col("missing_rank") <= top)


def missing_by_row(df: DataFrame) -> DataFrame:
    """Rows with at least one null, and with at least one 'none' text."""
    fields = df.schema.fields
    any_null = F.lit(False)
    for f in fields:
        any_null = any_null | F.col(f.name).isNull()
    any_none = F.lit(False)
    for f in fields:
        if isinstance(f.dataType, StringType):
            any_none = any_none | _is_none(F.col(f.name))
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(any_null).alias("rows_with_null"),
                 F.count_if(any_none).alias("rows_with_none"))

    def pct(c):
        return F.when(F.col("rows") > 0, round_half_up(F.lit(100.0) * F.col(c) / F.col("rows"), 2)) \
            .otherwise(F.lit(0.0))
    return agg.select("rows", "rows_with_null", pct("rows_with_null").alias("null_row_pct"),
                      "rows_with_none", pct("rows_with_none").alias("none_row_pct"))


def distinct_values(df: DataFrame, exclude=("booking_id", "client_email")) -> DataFrame:
    """Every stored value of each column (null included) with its frequency."""
    cols = [c for c in df.columns if c not in exclude]
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         F.col(c).cast("string").alias("value")) for c in cols]))
    return (df.select(pairs.alias("p")).select("p.*")
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))


def missingness_chi2(df: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Chi-squared test of each column's null flag against every other text column.

    One exploded aggregate gives, per (other column, value), the row count and
    the null count of every column; contingency statistics follow from those
    counts (zero cells included, Yates correction at one degree of freedom).
    The p-value is the regularised upper incomplete gamma Q(dof/2, chi2/2),
    evaluated on the JVM by commons-math3, which ships with Spark.
    """
    columns = df.columns
    others = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    pairs = F.explode(F.array(*[F.struct(F.lit(o).alias("other_column"),
                                         F.col(o).alias("value")) for o in others])).alias("p")
    flags = [F.col(c).isNull().alias(f"_null_{i}") for i, c in enumerate(columns)]
    exploded = df.select(*flags, pairs).select(*[f"_null_{i}" for i in range(len(columns))],
                                               "p.other_column", "p.value")
    per_value = (exploded.where(F.col("value").isNotNull())
                 .groupBy("other_column", "value")
                 .agg(F.count(F.lit(1)).alias("n_v"),
                      *[F.count_if(f"_null_{i}").alias(f"_k{i}") for i in range(len(columns))]))
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_k{i}").alias("k_v"))
                                for i, c in enumerate(columns)])).alias("c")
    long = (per_value.select("other_column", "value", "n_v", cells)
            .select("c.column_name", "other_column", "value", "n_v", "c.k_v")
            .where(F.col("column_name") != F.col("other_column")))
    totals = long.groupBy("column_name", "other_column").agg(
        F.sum("n_v").alias("n"), F.sum("k_v").alias("k"), F.count(F.lit(1)).alias("n_values"))
    n_rows = F.when(F.col("k") > 0, 1).otherwise(0) + F.when(F.col("n") - F.col("k") > 0, 1).otherwise(0)
    totals = (totals.withColumn("_n_rows", n_rows)
              .where((F.col("_n_rows") >= 2) & (F.col("n_values") >= 2))
              .withColumn("dof", ((F.col("_n_rows") - 1) * (F.col("n_values") - 1)).cast("bigint")))
    joined = long.join(totals, ["column_name", "other_column"])
    n, k, nv, kv = F.col("n").cast("double"), F.col("k").cast("double"), \
        F.col("n_v").cast("double"), F.col("k_v").cast("double")

    def term(observed, expected):
        diff = F.abs(observed - expected)
        corr = F.when(F.col("dof") == 1, F.least(F.lit(0.5), diff)).otherwise(F.lit(0.0))
        return F.pow(diff - corr, 2) / expected
    e_true = k * nv / n
    e_false = (n - k) * nv / n
    stat = joined.select("column_name", "other_column", "dof",
                         (term(kv, e_true) + term(nv - kv, e_false)).alias("_t"))
    chi = stat.groupBy("column_name", "other_column", "dof").agg(F.sum("_t").alias("chi2"))
    p = F.expr("CAST(reflect('org.apache.commons.math3.special.Gamma', 'regularizedGammaQ', "
               "CAST(dof AS DOUBLE) / 2.0, chi2 / 2.0) AS DOUBLE)")
    return chi.select("column_name", "other_column", "chi2", "dof", p.alias("p_value")) \
        .withColumn("non_random", F.col("p_value") < alpha)


def chi2_verdicts(tests: DataFrame) -> DataFrame:
    """Per column, how many tests found non-random and random missingness."""
    return tests.groupBy("column_name").agg(F.count_if("non_random").alias("non_random"),
                                            F.count_if(~F.col("non_random")).alias("random"))


def title_case(c: F.Column) -> F.Column:
    """Python-style title case: first letter of each run of letters upper, rest lower."""
    chars = F.split(c, "")
    return F.array_join(F.transform(chars, lambda x, i: F.when(
        (i == 0) | ~F.element_at(chars, i).rlike(r"\p{L}"), F.upper(x)).otherwise(F.lower(x))), "")


def category_domain(bookings: DataFrame,
                    fields=("hotel", "meal", "market_segment", "distribution_channel",
                            "deposit_type", "customer_type", "reservation_status", "country")) -> DataFrame:
    """Values a scoring form may offer per field, with display labels."""
    spark = bookings.sparkSession
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), L.canonical(f).alias("value"))
                                for f in fields])).alias("p")
    t = utrim(F.col("value"))
    usable = (F.col("value").isNotNull() & (t != "")
              & ~F.lower(t).isin("nan", "none", "null") & ~t.rlike(NUMBER_PATTERN))
    seen = bookings.select(pairs).select("p.*").where(usable).distinct() \
        .withColumn("from_data", F.lit(True))
    fallback_rows = [(f, v) for f in fields for v in presets.LABEL_CODES.get(f, [])]
    fallback = spark.createDataFrame(fallback_rows, "field string, value string") \
        .withColumn("from_data", F.lit(False))
    fallback = fallback.join(seen.select("field").distinct(), "field", "left_anti")
    out = seen.unionByName(fallback)
    return out.select("field", "value", title_case(F.col("value")).alias("label"), "from_data")


def numeric_long(bookings: DataFrame, columns=presets.NUMERIC_COLUMNS) -> DataFrame:
    """(column_name, value) pairs of parsed, non-null numeric values."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         parse_number(F.col(c)).alias("v")) for c in columns]))
    return bookings.select(pairs.alias("p")).select("p.*").where(F.col("v").isNotNull())


def density_histogram(bookings: DataFrame, columns=presets.NUMERIC_COLUMNS,
                      bins: int = N_BINS) -> DataFrame:
    """Equal-width density histogram of each numeric column, empty bins included."""
    values = numeric_long(bookings, columns)
    stats = values.groupBy("column_name").agg(F.min("v").alias("_lo0"), F.max("v").alias("_hi0"),
                                              F.count(F.lit(1)).alias("_n"))
    same = F.col("_lo0") == F.col("_hi0")
    stats = stats.select(
        "column_name", "_n",
        F.when(same, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(same, F.col("_lo0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"))
    stats = stats.withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    # One stats row per column: bounded by the number of columns, safe to broadcast.
    v = values.join(F.broadcast(stats), "column_name")
    raw = F.floor((F.col("v") - F.col("_lo")) / F.col("_w")).cast("int")
    idx = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    # Correct float rounding against the explicit edges lo + i·w.
    lower_edge = F.col("_lo") + F.col("_i") * F.col("_w")
    upper_edge = F.when(F.col("_i") == bins - 1, F.col("_hi")).otherwise(
        F.col("_lo") + (F.col("_i") + 1) * F.col("_w"))
    v = v.withColumn("_i", idx)
    v = v.withColumn("_i", F.when(F.col("v") < lower_edge, F.col("_i") - 1)
                     .when((F.col("v") >= upper_edge) & (F.col("_i") < bins - 1), F.col("_i") + 1)
                     .otherwise(F.col("_i")))
    counts = v.groupBy("column_name", F.col("_i").alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    grid = stats.select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, ["column_name", "bin"], "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    return out.select("column_name", F.col("bin").cast("int").alias("bin"),
                      (F.col("_lo") + (F.col("bin") + 0.5) * F.col("_w")).alias("center"),
                      rows.alias("rows"),
                      (rows / (F.col("_n") * F.col("_w"))).alias("density"))


def gaussian_weights(sigma: float = 1.5, radius: int = 6) -> list[float]:
    raw = [math.exp(-(k * k) / (2 * sigma * sigma)) for k in range(-radius, radius + 1)]
    total = sum(raw)
    return [w / total for w in raw]


def smoothed_density(histogram: DataFrame, sigma: float = 1.5, radius: int = 6,
                     bins: int = N_BINS) -> DataFrame:
    """Gaussian smoothing of each histogram, edges reflected (edge bin repeated).

    Each column's densities form one array of ``bins`` values (bounded), and
    the smoothed value of a bin is a weighted sum over that array.
    """
    weights = gaussian_weights(sigma, radius)
    per_col = histogram.groupBy("column_name").agg(
        F.array_sort(F.collect_list(F.struct("bin", "density"))).alias("_h"))
    dens = F.transform("_h", lambda s: s["density"])
    w = F.array(*[F.lit(x) for x in weights])

    def reflect(j):
        return F.when(j < 0, -j - 1).when(j >= bins, 2 * bins - j - 1).otherwise(j)

    def smooth(i):
        ks = F.sequence(F.lit(0), F.lit(2 * radius))
        return F.aggregate(ks, F.lit(0.0), lambda acc, k: acc + F.element_at(w, k + 1)
                           * F.element_at(dens, reflect(i + k - radius) + 1))
    smoothed = per_col.select("column_name", F.transform(
        F.sequence(F.lit(0), F.lit(bins - 1)), lambda i: F.struct(
            i.alias("bin"), smooth(i).alias("smoothed"))).alias("_s"))
    flat = smoothed.select("column_name", F.explode("_s").alias("s")).select(
        "column_name", F.col("s.bin").cast("int").alias("bin"), "s.smoothed")
    return histogram.join(flat, ["column_name", "bin"]).select(
        "column_name", "bin", "center", "density", "smoothed")
