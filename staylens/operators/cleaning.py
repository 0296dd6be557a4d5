"""Cleaning operators over raw booking and review tables.

Every operator is a ``DataFrame -> DataFrame`` function built from column
expressions, so Catalyst fuses them into one projection and prunes columns at
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from staylens import presets
from staylens.functions import labels as L
from staylens.functions.numeric import clip, parse_number, round_half_up
from staylens.functions.text import norm_text, utrim

CANONICAL_COLUMNS = ["hotel", "meal", "market_segment", "distribution_channel", "deposit_type",
                     "customer_type", "reservation_status", "country", "arrival_date_month",
                     "is_canceled"]


def dedup_rows(df: DataFrame) -> DataFrame:
    """Distinct rows as stored (nulls equal), with the number of copies of each."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def normalize_text(df: DataFrame, keep=("source_db",), numeric=presets.NUMERIC_COLUMNS) -> DataFrame:
    """Trim and lowercase every text column; numbers stored as text are only trimmed."""
    cols = []
    for field in df.schema.fields:
        name = field.name
        if not isinstance(field.dataType, StringType) or name in keep:
            cols.append(F.col(name))
        elif name in numeric:
            cols.append(utrim(F.col(name)).alias(name))
        else:
            cols.append(norm_text(F.col(name)).alias(name))
    return df.select(*cols)


def canonical_columns(columns=CANONICAL_COLUMNS) -> list:
    return [L.canonical(c).alias(c) for c in columns]


def canonicalize_values(df: DataFrame) -> DataFrame:
    """Canonical labels of the booking label columns (idempotent)."""
    return df.select("booking_id", "source_db", *canonical_columns())


def coerce_numeric(df: DataFrame, columns=presets.NUMERIC_COLUMNS) -> DataFrame:
    """The numeric booking columns parsed from text, absolute, as doubles."""
    return df.select("booking_id", "source_db",
                     *[parse_number(F.col(c)).alias(c) for c in columns])


def validate_rating(reviews: DataFrame) -> DataFrame:
    """Rating 0–6 as an integer; out-of-range numbers are rejected and nulled."""
    rating, rejected = L.valid_rating(F.col("rating"))
    return reviews.select("review_id", F.col("rating").alias("rating_raw"),
                          rating.alias("rating"), rejected.alias("rejected"))


def rejected_ratings(validated: DataFrame) -> DataFrame:
    """Number of rejected rows per rejected stored value."""
    return (validated.where("rejected").groupBy("rating_raw")
            .agg(F.count(F.lit(1)).alias("rows")))


def _incomplete(df: DataFrame) -> F.Column:
    conds = []
    for field in df.schema.fields:
        c = F.col(field.name)
        conds.append(c.isNull())
        if isinstance(field.dataType, StringType):
            conds.append(norm_text(c) == "none")
    out = conds[0]
    for cond in conds[1:]:
        out = out | cond
    return F.coalesce(out, F.lit(True))


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows without any null or 'none' value."""
    return df.where(~_incomplete(df))


def drop_incomplete_report(df: DataFrame) -> DataFrame:
    """Rows before and after dropping incomplete ones, and the share lost."""
    agg = df.agg(F.count(F.lit(1)).alias("rows_before"),
                 F.count_if(~_incomplete(df)).alias("rows_after"))
    dropped = F.col("rows_before") - F.col("rows_after")
    pct = F.when(F.col("rows_before") > 0,
                 round_half_up(F.lit(100.0) * dropped / F.col("rows_before"), 2)).otherwise(0.0)
    return agg.select("rows_before", "rows_after", dropped.alias("rows_dropped"),
                      pct.alias("dropped_pct"))


def encode_fixed(df: DataFrame) -> DataFrame:
    """Fixed codes of the seven coded labels; unknown labels get −1."""
    return df.select("booking_id", "source_db", *[
        L.encode(c, L.canonical(c)).alias(f"{c}_code") for c in presets.CODED_COLUMNS])


def encode_learned(df: DataFrame, columns=presets.CODED_COLUMNS) -> DataFrame:
    """Learned label dictionary: distinct canonical values (null as 'missing')
    sorted by code point and numbered 0…n−1, with their row counts."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.coalesce(L.canonical(c), F.lit("missing")).alias("value"))
        for c in columns])).alias("kv")).select("kv.*")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    from pyspark.sql.window import Window
    w = Window.partitionBy("column_name").orderBy("value")
    return counts.select("column_name", "value",
                         (F.row_number().over(w) - 1).cast("int").alias("code"), "rows")


def clip_code(code: F.Column, n: int) -> F.Column:
    """Round a code to the nearest integer and clip it into 0…n−1 (null stays)."""
    r = F.bround(code.cast("double"), 0)
    return F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(0.0)), F.lit(float(n - 1)))).cast("int")


def decode_labels(df: DataFrame) -> DataFrame:
    """Long table of (row, column, code, clipped code, label) for the coded columns."""
    entries = []
    for c in presets.CODED_COLUMNS:
        labels = presets.LABEL_CODES[c]
        code = L.encode(c, L.canonical(c))
        clipped = clip_code(code, len(labels))
        entries.append(F.struct(F.lit(c).alias("column_name"), code.alias("code"),
                                clipped.alias("clipped_code"),
                                L.indexed_label(labels, clipped).alias("label")))
    return (df.select("booking_id", "source_db", F.explode(F.array(*entries)).alias("e"))
            .select("booking_id", "source_db", "e.*"))


def fill_constant(merged: DataFrame, columns=presets.CONSTANT_FILL_COLUMNS,
                  value: str = "nan") -> DataFrame:
    """True nulls of the given columns become a fixed text."""
    return merged.select("source_db", "booking_id", "review_id",
                         *[F.coalesce(F.col(c), F.lit(value)).alias(c) for c in columns])


def exact_median(rows: DataFrame, column: str) -> float:
    """The middle value, or the mean of the two middle ones; 0 without values.  Nulls don't count.

    Equal values are counted first, so only distinct ones meet in one aggregate.
    """
    counts = rows.where(F.col(column).isNotNull()).groupBy(column).count()
    return counts.agg(F.percentile(column, F.lit(0.5), F.col("count"))).first()[0] or 0.0


def fill_median_clip(requests: DataFrame, median: float) -> DataFrame:
    """``client_bad_rate`` of each request as a number from 0 to 1; missing and unparsable ones become ``median``."""
    rate = parse_number(F.col("client_bad_rate"), absolute=False)
    return requests.dropDuplicates(["request_id"]).select(
        "request_id", clip(F.coalesce(rate, F.lit(median)), 0.0, 1.0).alias("client_bad_rate"), rate.isNull().alias("filled"))
