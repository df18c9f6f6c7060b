"""Jobs without exact SQL, checked against brute force on the same tables."""

import os

import numpy as np
import pandas as pd
import pytest

from trailcast.plans import posts, stations, training


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_pca_matches_numpy(spark, folder):
    out = training.weather_pca(spark, folder).toPandas().sort_values(["trail", "day"])
    rows = training.training_rows(*training._inputs(spark, folder)).toPandas().sort_values(
        ["trail", "day"])
    for cols, pc, evr in [(["awnd", "tmax", "prcp"], "pc1_1d", "evr_1d"),
                          (["tmax_5d", "prcp_5d"], "pc1_5d", "evr_5d")]:
        X = rows[cols].fillna(0.0).to_numpy()
        sd = X.std(0)
        Z = np.where(sd > 0, (X - X.mean(0)) / np.where(sd > 0, sd, 1), 0.0)
        vals, vecs = np.linalg.eigh(np.cov(Z.T, bias=True))
        v = vecs[:, -1]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert np.allclose(out[pc].to_numpy(), Z @ v, atol=1e-6)
        assert np.allclose(out[evr].to_numpy(), vals[-1] / vals.sum(), atol=1e-9)


def test_quantiles_within_rank_tolerance(spark, folder):
    got = stations.station_precip_quantiles_approx(spark, folder).toPandas()
    rows = stations._stations(spark, folder).toPandas()
    wet = rows[rows.prcp > 0]
    assert set(got.station) == set(wet.station)
    for _, r in got.iterrows():
        vals = np.sort(wet[wet.station == r.station].prcp.to_numpy())
        n = len(vals)
        assert r.wet_days == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            pos = np.flatnonzero(vals == r[col]) + 1
            assert len(pos) and np.any(np.abs(pos - q * n) <= 0.01 * n + 1)


def test_distinct_trails_within_error(spark, folder):
    got = posts.approx_distinct_trails_per_day(spark, folder).toPandas().set_index("day").trails
    raw = posts._posts(spark, folder)
    exact = (posts.P.valid_posts(raw).select("day", "trail").distinct().groupBy("day").count()
             .toPandas().set_index("day")["count"])
    assert set(got.index) == set(exact.index)
    err = (got.reindex(exact.index) - exact).abs() / exact
    assert (err <= 0.05).mean() >= 0.95 and err.max() <= 0.15


def test_arrival_lag_against_brute_force(spark, folder):
    got = posts.post_arrival_lag(spark, folder).toPandas().set_index("source")
    raw = posts._posts(spark, folder).toPandas().drop_duplicates("post_id")
    day = pd.to_datetime(raw.posted_at.str[:10], format="%Y-%m-%d", errors="coerce")
    recv = pd.to_datetime(raw.received_at).dt.tz_localize(None).dt.normalize()
    raw["lag"] = (recv - day).dt.days
    raw = raw[raw.lag.notna()]
    for src, g in raw.groupby("source"):
        row = got.loc[src]
        vals = np.sort(g.lag.to_numpy())
        n = len(vals)
        assert row.posts == n and row.max_lag_days == vals[-1]
        assert abs(row.late_share - (vals >= 2).mean()) < 1e-12
        for q, col in [(0.5, "p50_lag_days"), (0.95, "p95_lag_days"), (0.99, "p99_lag_days")]:
            pos = np.flatnonzero(vals == row[col]) + 1
            assert len(pos) and np.any(np.abs(pos - q * n) <= 0.01 * n + 1)
