"""Reading the exported tables and enforcing their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens import presets

# Declared raw schemas: everything arrives as text except ids and the file tag.
BOOKINGS_SCHEMA = {c: "string" for c in presets.BOOKING_COLUMNS}
BOOKINGS_SCHEMA["booking_id"] = "bigint"
BOOKINGS_SCHEMA["source_db"] = "string"
REVIEWS_SCHEMA = {"review_id": "bigint", "client_email": "string", "rating": "string",
                  "comments": "string", "source_db": "string"}
REQUIRED = {"bookings": ["booking_id", "client_email", "source_db"],
            "reviews": ["review_id", "client_email", "source_db"]}


class MissingColumnError(ValueError):
    """A required column is absent from an input table."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One exported table, stored as Parquet below data_dir."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def conform(df: DataFrame, schema: dict[str, str], required: list[str],
            renames: dict[str, str] | None = None) -> DataFrame:
    """Rename, reject missing required columns, add absent optional ones as
    null, and cast every column to its declared type, in declared order."""
    if renames:
        df = df.withColumnsRenamed({k: v for k, v in renames.items() if k in df.columns})
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnError(f"missing required columns: {missing}")
    cols = []
    for name, dtype in schema.items():
        if name in df.columns:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(read_table(spark, data_dir, "bookings"), BOOKINGS_SCHEMA, REQUIRED["bookings"])


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(read_table(spark, data_dir, "reviews"), REVIEWS_SCHEMA, REQUIRED["reviews"])
