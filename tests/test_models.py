"""Model jobs: closed forms, invariants and held-out accuracy (rows invented here)."""

import datetime as dt
import math
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from trailcast.operators import boosting
from trailcast.plans import models as M
from trailcast.sources.registry import ModelRegistry


@pytest.fixture(scope="module")
def planted(spark):
    """Two trails, 900 days each: closed after rainy spells, with 10% of labels flipped."""
    rng = np.random.default_rng(7)
    rows = []
    for trail in ["North Loop", "South Ridge"]:
        rain = np.where(rng.random(900) < 0.3, rng.integers(1, 64, 900) / 64.0, 0.0)
        tmax = 30.0 + rng.integers(0, 61, 900)
        for i in range(900):
            p3 = rain[max(0, i - 2):i + 1].sum()
            p5 = rain[max(0, i - 4):i + 1].sum()
            t5 = tmax[max(0, i - 4):i + 1].mean()
            y = int((p3 < 0.75) != (rng.random() < 0.1))
            rows.append((trail, dt.date(2020, 1, 1) + dt.timedelta(days=i), y,
                         float(rain[i]), float(p3), float(p5), float(t5)))
    return spark.createDataFrame(
        rows, "trail string, day date, target int, prcp double, prcp_3d double, prcp_5d double, "
              "tmax_5d double").cache()


def test_stump_has_closed_form():
    X = np.array([[0.0], [0.0], [1.0], [1.0], [1.0]])
    y = np.array([1.0, 1.0, 0.0, 0.0, 1.0])
    cuts = [boosting.make_cuts(X[:, 0])]
    setting = pd.DataFrame([{"n_trees": 1, "max_depth": 1, "min_child_weight": 0.1,
                             "learning_rate": 1.0, "l2": 0.0, "l1": 0.0}])
    margin, _, trees = boosting.boost(boosting.to_bins(X, cuts), y, np.ones(5), setting,
                                      cuts=cuts, keep_trees=True)
    # With margin 0 every hessian is 1/4, so a leaf is 4 * (mean label - 1/2).
    assert np.allclose(margin[0], [2.0, 2.0, 4 * (1 / 3 - 0.5), 4 * (1 / 3 - 0.5), 4 * (1 / 3 - 0.5)])
    nodes = trees[0]
    assert nodes.loc[nodes.node == 0, "threshold"].item() == 0.0


def test_models_reproduce_margins_and_explain_them(spark, planted):
    models = M.fit_by_key(planted, pos_weight=0.5).toPandas()
    pdf = planted.toPandas()
    for trail, rows in pdf.groupby("trail"):
        nodes = models[models.trail == trail]
        X = rows[M.FEATURES].to_numpy()
        margin = boosting.predict_margin(nodes, X)
        phi, expected = boosting.shapley_values(nodes, X)
        assert np.allclose(phi.sum(1) + expected, margin, atol=1e-9)
    imp = M.importance(spark.createDataFrame(models)).toPandas()
    assert np.allclose(imp.groupby("trail").importance.sum(), 1.0)
    top = imp[imp["rank"] == 1]
    assert set(top.feature) <= {"prcp_3d", "prcp_5d"}


def test_scores_only_trails_with_models(spark, planted):
    models = M.fit_by_key(planted.where(F.col("trail") == "North Loop"))
    scored = M.score_by_key(planted, models)
    assert {r.trail for r in scored.select("trail").distinct().collect()} == {"North Loop"}


def test_date_split_beats_base_rate(spark, planted):
    out = M.date_split_scores(planted, "2021-07-01").toPandas()
    fit = planted.where(F.col("day") < dt.date(2021, 7, 1)).toPandas()
    base = fit.groupby("trail").target.mean()
    y, p = out.target.to_numpy(), out.chance_open.to_numpy()
    pos, neg = p[y == 1], p[y == 0]
    auc = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (
        len(pos) * len(neg))
    clip = lambda q: np.clip(q, 1e-15, 1 - 1e-15)
    loss = -np.mean(y * np.log(clip(p)) + (1 - y) * np.log(1 - clip(p)))
    b = clip(out.trail.map(base).to_numpy())
    base_loss = -np.mean(y * np.log(b) + (1 - y) * np.log(1 - b))
    assert auc >= 0.75 and loss < base_loss


def test_rows_from_a_join_by_trail_are_spread_too(spark, planted):
    """Spark merges the tasks of a join by the size of its rows, which says nothing about the fits."""
    tasks_before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        models = M.fit_by_key(M.rows_before(planted, "2021-07-01"))
        assert models.rdd.getNumPartitions() > 30
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", tasks_before)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_splits_folds_and_candidates(spark, planted):
    split = M.assign_splits(planted).toPandas()
    n = len(split)
    for name, share in [("test", 0.25), ("validation", 0.1875), ("train", 0.5625)]:
        got = (split.split == name).mean()
        assert abs(got - share) <= 3 * math.sqrt(share * (1 - share) / n) + 0.005
    again = M.assign_splits(planted.repartition(7)).toPandas()
    assert split.sort_values(["trail", "day"]).split.tolist() == \
        again.sort_values(["trail", "day"]).split.tolist()
    folds = M.assign_folds(planted).toPandas()
    sizes = folds.groupby(["trail", "target", "fold"]).size().unstack()
    assert (sizes.max(1) - sizes.min(1)).max() <= 1
    cands = M.candidate_settings_table()
    assert len(cands) == 700 and len(cands.drop_duplicates(M.SETTING_COLUMNS)) == 700
    assert cands.equals(M.candidate_settings_table())
    per = M.candidates_per_trail(planted).toPandas()
    assert len(per) == 1400 and per.groupby("trail").candidate_id.nunique().eq(700).all()


def test_search_picks_lowest_fold_loss(spark, planted):
    small = planted.where(F.col("day") < dt.date(2021, 1, 1))
    settings = M.candidate_settings_table(6)
    folds = M.assign_folds(small)
    scores = M.mean_over_folds(M.fold_losses(folds, settings, 1.0, batch=4)).toPandas()
    assert scores.folds.eq(5).all() and len(scores) == 12
    best = M.best_settings(spark.createDataFrame(scores), settings, spark).toPandas()
    for trail, g in scores.groupby("trail"):
        want = g.sort_values(["cv_log_loss", "candidate_id"]).candidate_id.iloc[0]
        assert best.loc[best.trail == trail, "candidate_id"].item() == want


def test_merged_rows_give_the_same_model():
    """Rows in the same bins are fitted as one: doubling every row equals doubling the weights."""
    rng = np.random.default_rng(3)
    X = rng.integers(0, 4, (200, 2)) / 2.0
    y = (X[:, 0] + rng.random(200) > 1).astype(float)
    cuts = [boosting.make_cuts(X[:, f]) for f in range(2)]
    setting = pd.DataFrame([{**M.DEFAULT_SETTING, "min_child_weight": 1}])
    once, _, _ = boosting.boost(boosting.to_bins(X, cuts), y, np.full(200, 2.0), setting)
    twice, _, _ = boosting.boost(boosting.to_bins(np.vstack([X, X]), cuts), np.tile(y, 2), np.ones(400), setting)
    assert np.allclose(once[0], twice[0, :200]) and np.allclose(once[0], twice[0, 200:])


def test_rows_are_told_apart_only_by_cuts_that_can_split(monkeypatch):
    """A high minimum child weight leaves few such cuts, and few distinct rows to fit; the model is the same."""
    rng = np.random.default_rng(11)
    X = np.round(rng.exponential(1.0, (600, 3)), 2)
    y = (X[:, 0] + rng.random(600) > 1).astype(float)
    cuts = [boosting.make_cuts(X[:, f]) for f in range(3)]
    bins = boosting.to_bins(X, cuts)
    fitted, grow = [], boosting._boost
    monkeypatch.setattr(boosting, "_boost", lambda bins, *rest: fitted.append(len(bins)) or grow(bins, *rest))
    fit = lambda: boosting.boost(bins, y, np.ones(600), pd.DataFrame([{**M.DEFAULT_SETTING, "min_child_weight": 50}]),
                                 cuts=cuts, keep_trees=True)
    margin, _, trees = fit()
    assert fitted[0] < len(boosting.alike(bins)[0]) / 4
    monkeypatch.setattr(boosting, "useful_cuts", lambda *_: [np.arange(len(c)) for c in cuts])
    plain, _, plain_trees = fit()
    assert np.allclose(margin, plain)
    pd.testing.assert_frame_equal(trees[0], plain_trees[0])


def test_equally_good_splits_go_to_the_lower_feature():
    """Sums of gradients are exact, whatever order the rows of a side come in."""
    rng = np.random.default_rng(13)
    up = rng.integers(0, 12, 500)
    y = (up + rng.normal(0, 3, 500) > 6).astype(float)
    setting = pd.DataFrame([{**M.DEFAULT_SETTING, "min_child_weight": 1}])
    cuts = [np.arange(11.0)] * 2
    _, _, trees = boosting.boost(np.stack([11 - up, up], axis=1), y, rng.random(500), setting, cuts=cuts, keep_trees=True)
    assert set(trees[0].feature) == {-1, 0}


def test_models_on_parts_of_the_rows_grow_side_by_side():
    """A line of weights per setting fits each model as if it had only the rows that carry weight."""
    rng = np.random.default_rng(5)
    X = rng.integers(0, 6, (400, 2)) / 2.0
    y = (X[:, 0] + rng.random(400) > 1.5).astype(float)
    cuts = [boosting.make_cuts(X[:, f]) for f in range(2)]
    bins, parts = boosting.to_bins(X, cuts), np.arange(400) % 3 != np.arange(3)[:, None]
    setting = pd.DataFrame([{**M.DEFAULT_SETTING, "min_child_weight": 2}])
    together, _, _ = boosting.boost(bins, y, parts, pd.concat([setting] * 3))
    for line, part in zip(together, parts):
        alone, _, _ = boosting.boost(bins[part], y[part], np.ones(part.sum()), setting)
        assert np.allclose(line[part], alone[0])


def test_trails_fitted_together_get_their_own_models(planted):
    rows = planted.toPandas().sort_values(["trail", "day"], ignore_index=True).assign(**M.DEFAULT_SETTING)
    batches = lambda: (rows[i:i + 250] for i in range(0, len(rows), 250))
    assert [len(t) for t in M.whole_trails(batches(), 1)] == [900, 900]
    fit = M._fit_trails(M.FEATURES, 0.5)
    together = pd.concat(fit(batches()), ignore_index=True)
    alone = pd.concat([m for _, own in rows.groupby("trail") for m in fit(iter([own]))], ignore_index=True)
    assert together.trail.nunique() == 2
    pd.testing.assert_frame_equal(together, alone)


def test_contributions_need_no_memory_for_rows_alike():
    """Rows between the same thresholds are explained once, however many there are."""
    rng = np.random.default_rng(9)
    X = rng.integers(0, 4, (40_000, 2)) / 2.0
    y = (X[:, 0] + rng.random(len(X)) > 1).astype(float)
    cuts = [boosting.make_cuts(X[:, f]) for f in range(2)]
    _, _, trees = boosting.boost(boosting.to_bins(X, cuts), y, np.ones(len(y)), pd.DataFrame([M.DEFAULT_SETTING]),
                                 cuts=cuts, keep_trees=True)
    tracemalloc.start()
    phi, expected = boosting.shapley_values(trees[0], X)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20e6
    assert np.allclose(phi[:500].sum(1) + expected, boosting.predict_margin(trees[0], X[:500]))


def test_stored_models_answer_only_for_their_own_rows(spark, planted):
    small = planted.where(F.col("day") < dt.date(2020, 7, 1))
    files = M.stored_models(small).inputFiles()
    assert M.stored_models(small.repartition(3)).inputFiles() == files
    changed = small.withColumn("target", F.when(F.col("day") == dt.date(2020, 3, 1), 1 - F.col("target"))
                               .otherwise(F.col("target")))
    assert not set(M.stored_models(changed).inputFiles()) & set(files)


def test_missing_feature_is_named_for_each_trail(spark, planted):
    models = M.fit_by_key(planted.where(F.col("day") < dt.date(2020, 7, 1)))
    report = M.missing_features(models, planted.drop("prcp_5d").columns).collect()
    assert len(report) == 2 and all(r.missing == ["prcp_5d"] and not r.ready for r in report)


def test_retrain_from_start_to_end_with_few_settings(spark, planted, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    summary = M.retrain_and_publish(planted, registry, n_candidates=3).toPandas()
    assert registry.current().select("trail").distinct().count() == 2
    assert set(summary.trail) == {"North Loop", "South Ridge"}
    assert summary.log_loss_val.between(0, math.log(2)).all() and (summary.roc_auc_test > 0.7).all()
    assert summary.candidate_id.between(0, 2).all()
