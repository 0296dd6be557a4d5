"""Rooms and revenue sold and lost, for every hotel and night."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens import presets
from staylens.functions import labels as L
from staylens.functions.numeric import parse_number
from staylens.functions.text import norm_text

LONGEST_STAY = 365
STATE_ORDER = ["reservation_status", "is_canceled", "client_email"]


def current_bookings(bookings: DataFrame, source_files: DataFrame) -> DataFrame:
    """One row per booking_id: the version of the newest file, ties by the greatest raw values, nulls lowest."""
    files = source_files.groupBy(F.col("db_file").alias("source_db")).agg(F.max("mtime").alias("_mtime"))
    rest = [c for c in bookings.columns if c not in ("booking_id", "source_db", *STATE_ORDER)]
    newest = (bookings.join(files, "source_db", "left").groupBy("booking_id")
              .agg(F.max(F.struct("_mtime", "source_db", *STATE_ORDER, *rest)).alias("_v")))
    return newest.select(*(F.col("booking_id") if c == "booking_id" else F.col(f"_v.{c}") for c in bookings.columns))


def stays(bookings: DataFrame) -> DataFrame:
    """Hotel, arrival, nights, rate and whether the stay is lost; ``reason`` says why a booking can't be counted."""
    month = L.lookup({m: i + 1 for i, m in enumerate(presets.MONTHS)}, L.canonical("arrival_date_month"))
    year, day = parse_number(F.col("arrival_date_year")), parse_number(F.col("arrival_date_day_of_month"))
    whole = year.between(1, 9999) & day.between(1, 31) & (year == F.floor(year)) & (day == F.floor(day))
    written_date = F.concat_ws("-", F.lpad(year.try_cast("int").cast("string"), 4, "0"), month.cast("string"),
                               day.try_cast("int").cast("string"))
    lost = (L.canonical("is_canceled") == "1")
    lost_status = norm_text(F.col("reservation_status")).isin("canceled", "no-show")
    rows = bookings.select(
        "booking_id", "source_db", norm_text(F.col("hotel")).alias("hotel"),
        F.when(whole & month.isNotNull(), written_date.try_cast("date")).alias("arrival"),
        (parse_number(F.col("stays_in_weekend_nights")) + parse_number(F.col("stays_in_week_nights"))).alias("nights"),
        parse_number(F.col("adr")).alias("adr"),
        (F.coalesce(lost, F.lit(False)) | F.coalesce(lost_status, F.lit(False))).alias("lost"))
    reason = (F.when(F.coalesce(F.col("hotel") == "", F.lit(True)), "no hotel")
              .when(F.col("arrival").isNull(), "no valid arrival date")
              .when(F.col("nights").isNull(), "no number of nights")
              .when(F.col("nights") != F.floor("nights"), "fractional nights")
              .when(F.col("nights") > LONGEST_STAY, "too many nights"))
    return rows.withColumn("reason", reason)


def nightly_occupancy(counted: DataFrame) -> DataFrame:
    """Rooms and revenue per hotel and night; a stay of n nights gives n rows before they are summed."""
    nights = F.sequence(F.lit(0), F.col("nights").cast("int") - 1)
    per_night = (counted.where("reason IS NULL AND nights > 0")
                 .select("hotel", "arrival", "adr", "lost", F.explode(nights).alias("_n"))
                 .withColumn("night", F.date_add("arrival", F.col("_n"))))
    return per_night.groupBy("hotel", "night").agg(
        F.count_if(~F.col("lost")).alias("rooms_sold"), F.count_if("lost").alias("rooms_lost"),
        F.coalesce(F.sum(F.when(~F.col("lost"), F.col("adr"))), F.lit(0.0)).alias("revenue_sold"),
        F.coalesce(F.sum(F.when(F.col("lost"), F.col("adr"))), F.lit(0.0)).alias("revenue_lost"))
