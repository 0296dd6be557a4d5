"""Bookings of one client who made half of them are spread over tasks when client features are joined."""

import pytest
from pyspark.sql import functions as F

from staylens.operators.customers import attach_client_features
from staylens.sources.ingest import merge_file_rows
from staylens import presets

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def small_tasks(spark):
    before = {name: spark.conf.get(name, None) for name in SETTINGS}
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _tables(spark):
    """Made-up clients: half of 40,000 bookings belong to one."""
    email = F.when(F.col("id") % 2 == 0, F.lit("desk@corp.example")).otherwise(F.concat("id", F.lit("@x.example")))
    bookings = spark.range(0, 40_000, 1, 8).select(
        F.col("id").alias("booking_id"), email.alias("client_email"), F.lit("a.db").alias("source_db"),
        *(F.sha2(F.concat("id", F.lit(c)), 256).alias(c) for c in presets.BOOKING_COLUMNS
          if c not in ("booking_id", "client_email", "source_db")))
    reviews = spark.range(0, 3000).select(
        F.col("id").alias("review_id"), F.when(F.col("id") < 9, F.lit("desk@corp.example"))
        .otherwise(F.concat("id", F.lit("@x.example"))).alias("client_email"), F.lit("1").alias("rating"),
        F.lit("late").alias("comments"), F.lit("a.db").alias("source_db"))
    return bookings, reviews


def test_client_features_are_joined_in_parts(spark, small_tasks):
    joined = attach_client_features(*_tables(spark))
    assert len(joined.collect()) == 40_000
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def test_files_are_merged_in_parts(spark, small_tasks):
    merged = merge_file_rows(*_tables(spark))
    rows = merged.collect()
    assert sum(r.booking_id is not None for r in rows) == 40_000
    assert {r.review_id for r in rows if r.client_email == "desk@corp.example"} == {0}
    assert "skew=true" in merged._jdf.queryExecution().executedPlan().toString()


def test_reviews_bring_the_cluster_of_their_comment(spark):
    bookings, reviews = _tables(spark)
    clustered = reviews.withColumn("cluster_id", (F.col("review_id") % 5).cast("int"))
    merged = merge_file_rows(bookings.where("booking_id < 50"), clustered.where("review_id < 60"), of_comment=("cluster_id",))
    for r in merged.collect():
        assert r.cluster_id == (None if r.review_id is None else r.review_id % 5)
