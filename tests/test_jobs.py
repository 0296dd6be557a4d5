"""Jobs against hand-worked rows and brute-force versions; the tables they write for other jobs."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from staylens.ml import metrics
from staylens.operators import customers, occupancy, reports
from staylens.plans import core, models, pipelines
from staylens.session import  saved_table


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_customer_index_by_hand(spark):
    # Made-up clients: one with two bookings and a bad review, one without reviews, one row without email.
    merged = spark.createDataFrame([(" A@x.org", "1", "yes"), ("a@x.org", None, None), ("b@x.org", "5", "0"),
                                    (None, "3", "1")], "client_email string, rating string, is_canceled string")
    reviews = spark.createDataFrame([(1, "a@x.org", "1"), (2, "a@x.org", "4"), (3, "c@x.org", "6")],
                                    "review_id long, client_email string, rating string")
    got = {r["client_email"]: tuple(r)[1:] for r in customers.customer_index(merged, reviews, n_top=1).collect()}
    assert got == {"a@x.org": (2, 1.0, 0.5, 1.0, 0.5), "b@x.org": (1, 0.0, 0.0, 5.0, 0.0)}


def test_top_bad_clients_count_exact_copies_once(spark):
    reviews = spark.createDataFrame([(1, "a@x.org", "0")], "review_id long, client_email string, rating string")
    bookings = spark.createDataFrame([(1, "A@x.org"), (1, "A@x.org"), (1, "a@x.org"), (2, "b@x.org")],
                                     "booking_id long, client_email string")
    assert [tuple(r) for r in customers.top_bad_clients(reviews, bookings).collect()] == [(1, "a@x.org", 1.0, 1, 2)]


def test_weighted_auc_matches_all_pairs(spark):
    # Made-up scores with many ties, and a few classes.
    rng = np.random.default_rng(5)
    labels = rng.integers(0, 3, 400)
    probs = np.round(rng.random((400, 3)) ** 3, 2)
    scored = spark.createDataFrame([("m", "t", "s", int(y), [float(x) for x in p]) for y, p in zip(labels, probs)],
                                   "model string, target string, split string, label int, probs array<double>")
    want = 0.0
    for c in range(3):
        pos, neg = probs[labels == c, c], probs[labels != c, c]
        want += ((pos[:, None] > neg).mean() + (pos[:, None] == neg).mean() / 2) * len(pos) / 400
    for ranges in (2, 64):
        row = metrics.weighted_auc(scored, ranges=ranges).first()
        assert row["rows"] == 400 and row["weighted_auc"] == pytest.approx(want)


def test_dashboard_uses_target_and_filters(spark, odd):
    rows = reports.service_rows(core._merged(spark, odd)).cache()
    hotel = rows.where("hotel != ''").groupBy("hotel").count().orderBy(F.desc("count"), "hotel").first()["hotel"]
    for target, column in (("rating", "rating"), ("reservation_status", "value")):
        parts = reports.dashboard(rows, target, hotels=[hotel.upper()])
        own = rows.where(F.col("hotel") == hotel)
        assert parts["kpis"].first()["total_rows"] == own.count()
        assert column in parts["spread"].columns
        assert {r["hotel"] for r in parts["by_branch"].collect()} == {hotel}
        assert target in parts["by_dimension"].columns
        issues = reports.issue_reach(own.withColumnRenamed("comment", "comments"))
        assert sorted(parts["issue_reach"].collect()) == sorted(issues.collect())
    with pytest.raises(ValueError):
        reports.dashboard(rows, "adr")


def test_tables_for_other_jobs_can_be_read(spark, odd):
    merged = core.ingest_sources(spark, odd)
    assert saved_table(spark, odd, "merged_rows").count() == merged.count() == core._merged(spark, odd).count()
    assert saved_table(spark, odd, "merge_issues").where("issue is null").count() == 0
    rejected = core.validate_rating(spark, odd).where("rejected").count()
    assert (saved_table(spark, odd, "rejected_ratings").agg(F.sum("rows")).first()[0] or 0) == rejected
    complete = core.drop_incomplete(spark, odd).first()["rows_after"]
    assert saved_table(spark, odd, "complete_bookings").count() == complete
    bookings = spark.read.parquet(f"{odd}/bookings.parquet")
    top = [r["client_email"] for r in core.top_bad_clients(spark, odd).collect()]
    flagged = saved_table(spark, odd, "flagged_bookings")
    assert flagged.count() == bookings.count()
    assert flagged.where("is_top_bad_client = 1").count() == bookings.where(
        F.lower(F.trim("client_email")).isin(top)).count()
    tests = core.missingness_chi2(spark, odd)
    verdicts = saved_table(spark, odd, "missingness_verdicts").agg(F.sum("non_random"), F.sum("random")).first()
    assert sum(verdicts) == tests.count()
    assert models.stratified_split_rows(spark, odd).count() == saved_table(spark, odd, "split_rows").count()


def test_second_embedding_run_adds_nothing(spark, odd):
    first = pipelines.embed_comments(spark, odd).toPandas()
    again = pipelines.embed_comments(spark, odd)
    assert again.count() == len(first)
    own = first[first["model_version"].str.startswith("topics-")]
    assert not own["comment"].duplicated().any()
    assert np.allclose([np.linalg.norm(v) for v in own["embedding"]], 1)


def test_reviews_carry_their_cluster(spark, odd):
    assigned = {r["comment"]: r["cluster_id"] for r in pipelines.assign_comment_clusters(spark, odd).collect()}
    rows = saved_table(spark, odd, "clustered_reviews").collect()
    assert len(rows) == spark.read.parquet(f"{odd}/reviews.parquet").count()
    assert all(r["cluster_id"] == assigned.get(r["comments"], -1) for r in rows)


def test_files_are_accounted_for(spark, odd):
    got = core.ingest_reconciliation(spark, odd).toPandas().set_index("db_file")
    files, b, r = (pd.read_parquet(f"{odd}/{t}.parquet") for t in ("source_files", "bookings", "reviews"))
    lists = {t: {f for f, names in zip(files["db_file"], files["table_names"]) if names is not None and t in names}
             for t in ("bookings", "reviews")}
    assert set(got.index) == set(files["db_file"].dropna()) | set(b["source_db"].dropna()) | set(r["source_db"].dropna())
    for frame in (b, r):
        frame["key"] = frame["client_email"].str.strip().str.lower().replace("", None)
    for name, row in got.iterrows():
        own_b, own_r = b[b["source_db"] == name], r[r["source_db"] == name]
        assert (row["bookings_rows"], row["reviews_rows"]) == (len(own_b), len(own_r))
        read_b = own_b if name in lists["bookings"] else own_b[:0]
        read_r = own_r if name in lists["reviews"] else own_r[:0]
        assert row["skipped_rows"] == len(own_b) + len(own_r) - len(read_b) - len(read_r)
        pairs = read_b.dropna(subset="key")[["key"]].merge(read_r.dropna(subset="key")[["key"]], on="key")
        matched = read_b["key"].isin(pairs["key"]).sum(), read_r["key"].isin(pairs["key"]).sum()
        assert (row["matched_bookings"], row["matched_reviews"]) == matched
        assert row["merged_rows"] == len(pairs) + len(read_b) + len(read_r) - sum(matched)
    assert got["kept_rows"].sum() == core._merged(spark, odd).count()


def test_occupancy_by_hand(spark):
    names = ["booking_id", "source_db", "hotel", "arrival_date_year", "arrival_date_month", "arrival_date_day_of_month",
             "stays_in_weekend_nights", "stays_in_week_nights", "adr", "is_canceled", "reservation_status", "client_email"]
    # Made-up bookings: a superseded version, a lost stay over a leap day, no nights, and four that can't be counted.
    rows = [(1, "old", "City", "2016", "feb", "28", "1", "1", "50", "yes", None, None),
            (1, "new", " City ", "2016", "feb", "28", "1", "1", "100", "0", "Check-Out", None),
            (2, "new", "city", "2016", "February", "29.0", "0", "2", None, None, "No-Show", None),
            (3, "new", "city", "2016", "march", "1", "0", "0", "70", "0", None, None),
            (4, "new", "city", "2015", "feb", "29", "0", "1", "70", "0", None, None),
            (5, "new", "", "2016", "feb", "2", "0", "1", "70", "0", None, None),
            (6, "new", "city", "2016", "feb", "2", "0.5", "1", "70", "0", None, None),
            (7, "new", "city", "2016", "feb", "2", "0", "400", "70", "0", None, None)]
    bookings = spark.createDataFrame(rows, ", ".join(f"{n} {'long' if n == 'booking_id' else 'string'}" for n in names))
    files = spark.createDataFrame([("old", 1), ("new", 2)], "db_file string, mtime long")
    stays = occupancy.stays(occupancy.current_bookings(bookings, files))
    reasons = {r["booking_id"]: r["reason"] for r in stays.where("reason IS NOT NULL").collect()}
    assert reasons == {4: "no valid arrival date", 5: "no hotel", 6: "fractional nights", 7: "too many nights"}
    got = [(str(r["night"]), *tuple(r)[2:]) for r in occupancy.nightly_occupancy(stays).orderBy("night").collect()]
    assert got == [("2016-02-28", 1, 0, 100.0, 0.0), ("2016-02-29", 1, 1, 100.0, 0.0), ("2016-03-01", 0, 1, 0.0, 0.0)]


def test_feature_table_is_built_once(spark, odd):
    table = pipelines.build_feature_table(spark, odd)
    assert table.count() == core._merged(spark, odd).count()
    assert pipelines.build_feature_table(spark, odd).inputFiles() == table.inputFiles()
    assert table.where("season_group IS NULL OR guest_group IS NULL OR cluster_id IS NULL").count() == 0
