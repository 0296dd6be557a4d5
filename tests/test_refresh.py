"""Stored state across runs: files of any name, files that are exported again, and saved models."""

import datetime as dt

from pyspark.sql import functions as F
from staylens.plans import models
from staylens.sources import incremental, ingest, manifest

NAMES = ["a:1 b.db", "007", "x%20y=z.db", "é/ü.db", "1e5"]


def test_refresh_keeps_files_of_any_name(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    files = [r["db_file"] for r in spark.read.parquet(f"{source}/source_files.parquet").orderBy("db_file").collect()]
    renamed = F.create_map(*[F.lit(x) for pair in zip(files, [*NAMES, *files[len(NAMES):]]) for x in pair])
    for table, column in (("source_files", "db_file"), ("bookings", "source_db"), ("reviews", "source_db"), ("manifest_history", "db_file")):
        rows = spark.read.parquet(f"{source}/{table}.parquet")
        rows.withColumn(column, F.coalesce(renamed[F.col(column)], F.col(column))).write.parquet(f"{tmp_path}/data/{table}.parquet")
    want = sorted(map(str, ingest.ingest_sources(spark, f"{tmp_path}/data").collect()))
    for _ in range(2):
        assert sorted(map(str, incremental.refresh(spark, f"{tmp_path}/data", f"{tmp_path}/state").collect())) == want
    assert "007" in "".join(want)


def test_refresh_writes_few_part_files_per_source_file(spark, data_root, tmp_path):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "40"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        incremental.refresh(spark, f"{data_root}/sf0.001", f"{tmp_path}/state")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    folders = [*(tmp_path / "state" / "runs").glob("*/files/file=*")]
    assert folders and max(len([*f.glob("*.parquet")]) for f in folders) <= incremental.PARTS_PER_FILE


def test_file_exported_again_brings_its_versions_forward(spark, tmp_path):
    # Made-up bookings: the same rows in both runs, the older file exported anew before the second.
    columns = "booking_id long, client_email string, reservation_status string, is_canceled string, source_db string"
    versions = manifest.booking_versions(spark.createDataFrame(
        [(1, "a@x.org", "Canceled", "1", "old.db"), (1, "a@x.org", "Check-Out", "0", "new.db")], columns))
    times = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]

    def winner(**mtimes):
        files = spark.createDataFrame([(f"{n}.db", t) for n, t in mtimes.items()], "db_file string, mtime timestamp_ntz")
        row = manifest.booking_state(versions, files).first()
        return row.source_db, row.file_mtime, row.versions

    assert winner(old=times[0], new=times[1]) == ("new.db", times[1], 2)
    assert winner(old=times[2], new=times[1]) == ("old.db", times[2], 2)
