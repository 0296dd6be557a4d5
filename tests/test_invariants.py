"""Laws of the jobs without an exact SQL statement, checked against
brute-force versions on small inputs or on the given tables."""

import os

import numpy as np
import pandas as pd
import pytest

from staylens.ml.impute import fit_iterative_imputer
from staylens.operators import reports
from staylens.plans import core, pipelines


def test_imputer_keeps_observed_and_recovers_relation(spark):
    # Made-up rows: y = 2x + 1 exactly, with some y removed.
    rows = [(float(x), None if x % 5 == 0 else 2.0 * x + 1.0) for x in range(1, 101)]
    df = spark.createDataFrame(rows, "x double, y double")
    model = fit_iterative_imputer(df, ["x", "y"], max_rounds=5)
    out = model.transform(df).toPandas()
    base = pd.DataFrame(rows, columns=["x", "y"])
    observed = base["y"].notna()
    assert np.allclose(out.loc[observed, "y"], base.loc[observed, "y"])
    assert np.allclose(out.loc[~observed, "y"], 2.0 * out.loc[~observed, "x"] + 1.0, atol=1e-2)


def test_imputer_writes_its_rows_once_for_all_rounds(spark):
    def tables():
        found = spark.sparkContext.getCheckpointDir().removeprefix("file:")
        return sum(name.startswith(("rdd-", "table-")) for name in os.listdir(found))

    # Made-up rows whose columns are loosely related, so that several rounds are needed.
    rows = [(float(x), None if x % 5 == 0 else x % 7 + 0.1 * x, None if x % 3 == 0 else x % 11 - 0.1 * x) for x in range(1, 101)]
    df = spark.createDataFrame(rows, "x double, y double, z double")
    before = tables()
    model = fit_iterative_imputer(df, ["x", "y", "z"], max_rounds=5, tol=0.0)
    assert len(model.steps) == 5
    assert model.transform(df).where("y IS NULL OR z IS NULL").count() == 0
    assert tables() == before + 1


def _late_brute_force(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["received_at", "request_id"]).reset_index(drop=True)
    seen, best, out = set(), None, []
    for r in pdf.itertuples():
        if r.request_id in seen:
            best = max(best, r.submitted_at) if best is not None else r.submitted_at
            continue
        seen.add(r.request_id)
        late = best is not None and r.submitted_at < best - pd.Timedelta(hours=1)
        out.append((r.request_id, late))
        best = max(best, r.submitted_at) if best is not None else r.submitted_at
    return pd.DataFrame(out, columns=["request_id", "late"])


def test_hourly_stream_counts_each_request_once(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    out = pipelines.hourly_request_counts_stream(spark, data_dir).toPandas()
    again = pipelines.hourly_request_counts_stream(spark, data_dir).toPandas()
    distinct = spark.read.parquet(os.path.join(data_dir, "score_requests.parquet")).select("request_id").distinct().count()
    assert int(out["on_time"].sum() + out["late"].sum()) == distinct
    assert out.sort_values("window_start").reset_index(drop=True).equals(
        again.sort_values("window_start").reset_index(drop=True))


def test_approx_reach_within_five_percent(spark, data_root):
    rev = spark.read.parquet(os.path.join(data_root, "sf0.01", "reviews.parquet"))
    exact = {r["issue"]: r["clients"] for r in reports.issue_reach(rev).collect()}
    approx = {r["issue"]: r["clients_estimate"] for r in reports.approx_issue_reach(rev).collect()}
    assert set(exact) == set(approx)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_adr_quantiles_rank_tolerance(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = core.adr_quantiles(spark, data_dir).toPandas()
    parsed = core.coerce_numeric(spark, data_dir).select("adr").toPandas()
    raw = spark.read.parquet(os.path.join(data_dir, "bookings.parquet")).select("hotel").toPandas()
    frame = pd.DataFrame({"hotel": raw["hotel"].str.strip().str.lower(), "adr": parsed["adr"]}).dropna()
    for r in got.itertuples():
        values = np.sort(frame.loc[frame["hotel"] == r.hotel, "adr"].to_numpy())
        n = len(values)
        lo, hi = np.searchsorted(values, r.adr_value, "left"), np.searchsorted(values, r.adr_value, "right")
        target = r.quantile * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_centroids_match_numpy(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = {r["cluster_id"]: np.array(r["centroid"]) for r in pipelines.cluster_centroids(spark, data_dir).collect()}
    cl = pd.read_parquet(os.path.join(data_dir, "comment_clusters.parquet")).drop_duplicates("comment")
    emb = pd.read_parquet(os.path.join(data_dir, "comment_embeddings.parquet")).drop_duplicates("comment")
    m = cl.merge(emb, on="comment")
    for cid, g in m.groupby("cluster_id"):
        mean = np.mean(np.stack(g["embedding"].to_numpy()).astype(float), axis=0)
        assert np.allclose(got[cid], mean / np.linalg.norm(mean), atol=1e-6)


def test_refresh_rerun_gives_same_table(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    first = pipelines.incremental_refresh(spark, data_dir).count()
    second = pipelines.incremental_refresh(spark, data_dir)
    assert second.count() == first == core.ingest_sources(spark, data_dir).count()
    assert second.exceptAll(core.ingest_sources(spark, data_dir)).count() == 0
