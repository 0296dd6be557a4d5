"""Hand-worked cases for cleaning, bands, tags, client rules and scoring rules."""

import pytest
from pyspark.sql import functions as F

from staylens.functions import labels as L
from staylens.functions.text import clean_comment, is_valid_comment, tag_issues
from staylens.ml import metrics
from staylens.operators import cleaning, customers, features


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("o")).first()["o"]


@pytest.mark.parametrize("raw,expected", [(" BB ", "BB (Bed & Breakfast)"), ("n/a", "SC (Self Catering)"),
                                          ("-", None), ("bb (bed & breakfast)", "BB (Bed & Breakfast)")])
def test_meal_canonical_is_idempotent(spark, raw, expected):
    assert one(spark, lambda c: L.canonical("meal", c), raw) == expected
    twice = one(spark, lambda c: L.canonical("meal", L.canonical("meal", c)), raw)
    assert twice == expected


@pytest.mark.parametrize("raw,region", [("Japan", "north_asia"), ("HKG", "north_asia"), ("fra", "others"),
                                        (None, "others")])
def test_country_region(spark, raw, region):
    assert one(spark, lambda c: L.country_group(L.canonical("country", c)), raw) == region


@pytest.mark.parametrize("raw,rating,rejected", [("0", 0, False), ("6", 6, False), ("7", None, True),
                                                 ("4.5", None, True), ("x", None, False), (" 3.0 ", 3, False)])
def test_rating_validation(spark, raw, rating, rejected):
    df = spark.createDataFrame([(raw,)], "v string")
    r, j = L.valid_rating(F.col("v"))
    row = df.select(r.alias("r"), j.alias("j")).first()
    assert (row["r"], row["j"]) == (rating, rejected)


def test_encode_unknown_and_missing(spark):
    df = spark.createDataFrame([(None, None), ("resort", "bb")], "hotel string, meal string")
    rows = df.select(L.encode("hotel", L.canonical("hotel")).alias("h"),
                     L.encode("meal", L.canonical("meal")).alias("m")).collect()
    assert [(r["h"], r["m"]) for r in rows] == [(-1, 4), (-1, 0)]


@pytest.mark.parametrize("text,valid", [("a b c", True), ("very good", False), ("nan", False), (None, False)])
def test_valid_comment(spark, text, valid):
    assert one(spark, is_valid_comment, text) is valid


@pytest.mark.parametrize("adr,label", [("100", "Low value (≤100)"), ("100.01", "Mid value (100–500)"),
                                       ("1000", "High value (500–1k)"), ("1000.01", "Premium (1K+)"),
                                       (None, "Unknown"), ("7d", "Unknown")])
def test_adr_band_edges(spark, adr, label):
    df = spark.createDataFrame([(1, "x", adr, "july", "0", "0", "0")],
                               "booking_id long, source_db string, adr string, arrival_date_month string, "
                               "previous_cancellations string, days_in_waiting_list string, adults string")
    assert features.stay_bands(df).first()["adr_group"] == label


@pytest.mark.parametrize("guests,total,group", [(("2", "0", "0"), 2.0, "Couple"), (("0", "1", "0"), 1.0, "Family"),
                                                (("2", None, "0"), 2.0, "Unknown"), (("0", "0", "0"), 0.0, "Unknown")])
def test_guest_group(spark, guests, total, group):
    df = spark.createDataFrame([(1, "x", *guests)], "booking_id long, source_db string, adults string, "
                                                    "children string, babies string")
    row = features.guest_group(df).first()
    assert (row["total_guests"], row["guest_group"]) == (total, group)


def test_revenue_exposure_example(spark):
    df = spark.createDataFrame([(1, "x", "120", "2", "3", "1", "3"), (2, "x", "120", "2", "3", "0", "0")],
                               "booking_id long, source_db string, adr string, stays_in_weekend_nights string, "
                               "stays_in_week_nights string, previous_cancellations string, "
                               "previous_bookings_not_canceled string")
    rows = {r["booking_id"]: r for r in features.revenue_exposure(df).collect()}
    assert rows[1]["potential_revenue"] == 600.0
    assert rows[1]["cancellation_history_rate"] == 0.25 and rows[1]["revenue_at_risk"] == 150.0
    assert rows[2]["cancellation_history_rate"] == 0.0 and rows[2]["revenue_at_risk"] == 0.0


def test_clean_and_tag(spark):
    df = spark.createDataFrame([("Dirty room!! Rude staff",), ("a clean space",), ("wi-fi",)], "c string")
    rows = df.select(clean_comment(F.col("c")).alias("t")).select("t", tag_issues(F.col("t")).alias("i")).collect()
    assert rows[0]["t"] == "dirty room rude staff"
    assert rows[0]["i"] == ["Room Cleanliness Issue", "Staff / Service Issue"]
    assert rows[1]["i"] == ["Room Condition / Maintenance Issue", "Facilities / Amenities Issue"]
    assert rows[2]["i"] == ["Other / Acceptable Stay"]


def test_client_profile_examples(spark):
    # Made-up clients for the test.
    rows = [(1, "a@x", "2", "c", "f"), (2, "a@x", "3", "c", "f"), (3, "b@x", "3", "c", "f"), (4, "b@x", "3", "d", "f"),
            (5, "c@x", "0", "c", "f"), (6, " C@X ", "2", "c", "f"), (7, "c@x", None, "c", "f")]
    df = spark.createDataFrame(rows, "review_id long, client_email string, rating string, comments string, "
                                     "source_db string")
    out = {r["client_email"]: r for r in customers.client_review_profile(df).collect()}
    assert (out["a@x"]["client_segment"], out["a@x"]["bad_rate"]) == ("Client - good review", 0.5)
    assert (out["b@x"]["client_segment"], out["b@x"]["bad_rate"]) == ("Client - neutral review", 0.0)
    assert (out["c@x"]["client_segment"], out["c@x"]["bad_rate"]) == ("Client - bad review", 1.0)


def test_auc_with_ties(spark):
    rows = [("m", "t", "s", 1, [0.2, 0.8]), ("m", "t", "s", 1, [0.5, 0.5]),
            ("m", "t", "s", 0, [0.5, 0.5]), ("m", "t", "s", 0, [0.8, 0.2])]
    df = spark.createDataFrame(rows, "model string, target string, split string, label int, probs array<double>")
    out = metrics.weighted_auc(df.withColumn("prediction", metrics.argmax(F.col("probs")))).first()
    assert out["weighted_auc"] == pytest.approx(0.875)


def test_missing_rates_become_the_exact_median(spark):
    # Made-up rates: an even count, nulls, and a value that most rows share.
    rates = spark.createDataFrame([(x,) for x in [0.2, None, 0.5, 0.9, 0.1, None, 0.1, 0.9]], "rate double")
    assert cleaning.exact_median(rates, "rate") == pytest.approx(0.35)
    assert cleaning.exact_median(rates.where("rate > 0.4"), "rate") == pytest.approx(0.9)
    assert cleaning.exact_median(rates.limit(0), "rate") == 0.0
    requests = spark.createDataFrame([(1, " 0.25 "), (1, " 0.25 "), (2, None), (3, "x"), (4, "1.04"), (5, "-0.5"), (6, "5e-1"), (7, "")],
                                     "request_id long, client_bad_rate string")
    found = {tuple(r) for r in cleaning.fill_median_clip(requests, 0.35).collect()}
    assert found == {(1, 0.25, False), (2, 0.35, True), (3, 0.35, True), (4, 1.0, False), (5, 0.0, False), (6, 0.5, False), (7, 0.35, True)}
