"""Per-trail open-or-closed models: splits, folds, candidate settings, fitting,
tuning, scoring, metrics and explanations.

The key is a grouping column, so one Spark job fits every trail: each
trail's training rows (one per day, so bounded by the calendar) meet in one
task, where a small NumPy booster fits the trail's model.  Models are
stored as a long table with one row per (trail, tree, node).  Jobs that score or
explain use the published models; only fitting, retraining and promoting publish others.
Comparisons of models over time store theirs under their training rows instead.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import itertools
import random
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailcast.functions.dates import as_date
from trailcast.functions.report import (confidence_class, grade_color, loss_grade,
                                        round_half_even)
from trailcast.operators import boosting
from trailcast.operators.metrics import log_loss_by, roc_auc_by
from trailcast.operators.relational import spread, union_all
from trailcast.plans.forecasts import RUN_DAY, scoring_features
from trailcast.plans.training import FEATURES, TRAINING_STATION, class_ratios, training_set
from trailcast.session import run_dir, ship_package, tables_root
from trailcast.sources.registry import ModelRegistry
from trailcast.sources.sinks import fingerprint, stored_once, write_table
from trailcast.sources.tables import read_table

SEED = 42
# Search grid of the boosted trees: number of trees, depth, minimum child
# hessian, learning rate, L2 and L1 regularisation.
SEARCH_GRID = {
    "n_trees": [50, 100, 150],
    "max_depth": [2, 3, 4],
    "min_child_weight": list(range(10, 50)),
    "learning_rate": [0.01, 0.03, 0.05],
    "l2": [2.0, 3.0],
    "l1": [1.0, 2.0, 3.0],
}
N_CANDIDATES = 700
N_FOLDS = 5
# Test share, then the validation share of what remains.
TEST_SHARE = 0.25
VALIDATION_SHARE = 0.25
# Setting used when a model is fitted without a search.
DEFAULT_SETTING = {"n_trees": 100, "max_depth": 3, "min_child_weight": 10,
                   "learning_rate": 0.05, "l2": 2.0, "l1": 1.0}
SETTING_COLUMNS = list(SEARCH_GRID)
DATE_SPLIT_DAY = "2023-01-01"
BATCH = 234  # settings per task of the search: about those of one depth
FITTED_TOGETHER = 24  # trails whose models grow side by side in one task

MODEL_SCHEMA = ("trail string, tree int, node int, feature int, feature_name string, "
                "threshold double, left int, right int, value double, gain double, cover double, "
                "features array<string>")
NODE_COLUMNS = ["trail", *boosting.NODE_COLUMNS]


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "trail_posts"), read_table(spark, folder, "station_daily")


def training_table(spark: SparkSession, folder: str, station: str | None = TRAINING_STATION) -> DataFrame:
    """The training table, stored once for the posts and station rows it is built from."""
    posts, weather = _inputs(spark, folder)
    read = posts.select("post_id", "trail", "posted_at", "status"), weather
    return stored_once(spark, f"{tables_root(spark)}/training/{fingerprint(*read, station=station)}",
                       lambda: training_set(posts, weather, station))


# ---------------------------------------------------------------- splits

def unit_hash(*cols: str, seed: int = SEED):
    """A reproducible number in [0, 1) from the given columns and the seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))


def assign_splits(rows: DataFrame, keys=("trail", "day"), seed: int = SEED) -> DataFrame:
    """``split`` from a hash of the row key: a quarter to test, then a quarter of
    the rest to validation, the remainder to train.  Row order, partitioning
    and other rows play no part."""
    u = unit_hash(*keys, seed=seed)
    val_edge = TEST_SHARE + (1 - TEST_SHARE) * VALIDATION_SHARE
    return rows.withColumn("split", F.when(u < TEST_SHARE, F.lit("test"))
                           .when(u < val_edge, F.lit("validation")).otherwise(F.lit("train")))


def _split(rows: DataFrame, name: str) -> DataFrame:
    return assign_splits(rows).where(F.col("split") == name).drop("split")


def split_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Train, validation or test for every training row."""
    return assign_splits(training_set(*_inputs(spark, folder))).select("trail", "day", "split")


def assign_folds(rows: DataFrame, k: int = N_FOLDS, seed: int = SEED) -> DataFrame:
    """``fold`` in 0..k-1, dealt round-robin within each (trail, target) group in
    hash order, so every fold keeps the group's class balance (sizes differ by
    at most one).  A group is one trail's days of one class."""
    w = Window.partitionBy("trail", "target").orderBy(unit_hash("trail", "day", seed=seed), "day")
    return rows.withColumn("fold", ((F.row_number().over(w) - 1) % k).cast("int"))


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Five class-balanced folds over the training split."""
    return assign_folds(_split(training_set(*_inputs(spark, folder)), "train")).select("trail", "day", "target", "fold")


# ---------------------------------------------------------------- candidates

def candidate_settings_table(n: int = N_CANDIDATES, seed: int = SEED) -> pd.DataFrame:
    """``n`` distinct settings of the search grid drawn uniformly without
    replacement with ``seed``, numbered 0..n-1.  The grid is a parameter, not
    data, so it is drawn on the driver."""
    grid = list(itertools.product(*SEARCH_GRID.values()))
    picked = random.Random(seed).sample(range(len(grid)), n)
    out = pd.DataFrame([grid[i] for i in picked], columns=SETTING_COLUMNS)
    out.insert(0, "candidate_id", np.arange(n, dtype=np.int32))
    return out


SETTINGS_TYPE = ("array<struct<candidate_id:int, n_trees:int, max_depth:int, min_child_weight:int, "
                 "learning_rate:double, l2:double, l1:double>>")


def _settings_column(settings: pd.DataFrame):
    """The settings as one constant array of structs (a JSON literal folded at planning)."""
    return F.from_json(F.lit(settings.to_json(orient="records")), SETTINGS_TYPE)


def candidates_per_trail(train: DataFrame, n: int = N_CANDIDATES, seed: int = SEED) -> DataFrame:
    """The same ``n`` settings, under the same ids, for every trail of the table.
    Each trail row expands the fixed settings list; no join is involved."""
    trails = train.select("trail").distinct()
    return trails.select("trail", F.inline(_settings_column(candidate_settings_table(n, seed))))


def candidate_settings(spark: SparkSession, folder: str) -> DataFrame:
    """The 700 settings tried for every trail of the training table."""
    return candidates_per_trail(training_set(*_inputs(spark, folder)))


# ---------------------------------------------------------------- fitting

def _xy(pdf: pd.DataFrame, features: list[str]):
    X = pdf[features].to_numpy(dtype=float)
    y = pdf["target"].to_numpy(dtype=float)
    return X, y


def whole_trails(batches: Iterator[pd.DataFrame], together: int) -> Iterator[pd.DataFrame]:
    """Rows sorted by trail as tables of at least ``together`` whole trails each, but for the last."""
    waiting = None
    for batch in batches:
        waiting = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
        done = waiting["trail"] != waiting["trail"].iloc[-1:].squeeze()  # the last trail may go on
        if waiting.loc[done, "trail"].nunique() >= together:
            yield waiting[done]
            waiting = waiting[~done]
    if waiting is not None and len(waiting):
        yield waiting


def _fit_trails(features: list[str], pos_weight: float):
    names = np.array([*features, None], dtype=object)

    def fit(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        X, y = _xy(rows, features)
        trail, trails = pd.factorize(rows["trail"])
        cuts = [boosting.make_cuts(X[:, f]) for f in range(X.shape[1])]
        bins = boosting.to_bins(X, cuts)
        if len(trails) > 1 and len(boosting.alike(bins)[0]) > 2 * len(rows) / len(trails):
            # fitting together only pays for trails with much the same weather
            for _, own in rows.groupby("trail", sort=False):
                yield from fit(own)
            return
        w = np.where(trail == np.arange(len(trails))[:, None], np.where(y == 1, pos_weight, 1.0), 0.0)
        settings = rows.drop_duplicates("trail")[SETTING_COLUMNS]
        _, _, trees = boosting.boost(bins, y, w, settings, cuts=cuts, keep_trees=True)
        for name, nodes in zip(trails, trees):
            nodes.insert(0, "trail", name)
            nodes.insert(4, "feature_name", names[nodes["feature"]])
            nodes["features"] = [features] * len(nodes)
            yield nodes

    def fit_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_trails(batches, FITTED_TOGETHER):
            yield from fit(rows)
    return fit_all


def fit_by_key(train: DataFrame, settings: DataFrame | dict | None = None,
               pos_weight: float = 1.0, features: list[str] = FEATURES) -> DataFrame:
    """One boosted model per trail; returns the node table.

    ``settings`` is one setting for all trails (a dict) or a table with one
    setting per trail.  ``pos_weight`` weights open rows.
    """
    ship_package(train.sparkSession)
    settings = DEFAULT_SETTING if settings is None else settings
    rows = train.select("trail", "day", "target", *features)
    if isinstance(settings, dict):
        rows = rows.withColumns({c: F.lit(v) for c, v in settings.items()})
    else:
        rows = rows.join(settings.select("trail", *SETTING_COLUMNS), "trail", "inner")
    return spread(rows, "trail").sortWithinPartitions("trail", "day").mapInPandas(
        _fit_trails(features, pos_weight), MODEL_SCHEMA)


def global_pos_weight(train: DataFrame) -> float:
    """Closed rows / open rows over all trails: the weight of an open row."""
    row = class_ratios(train).where(F.col("trail").isNull()).select("ratio").first()
    return float(row["ratio"]) if row and row["ratio"] is not None else 1.0


def _models_root(train: DataFrame) -> str:
    return f"{tables_root(train.sparkSession)}/models/{fingerprint(train.select('day', 'trail', 'target', *FEATURES))}"


def stored_models(train: DataFrame, weighted: bool = True) -> DataFrame:
    """The newest models stored for exactly these training rows; fitted and stored if there are none.

    With ``weighted``, open rows weigh as much as closed ones in total; without, chances
    stay calibrated.  The two kinds are stored apart.
    """
    root = _models_root(train) + ("" if weighted else "-calibrated")
    return stored_once(train.sparkSession, root,
                       lambda: fit_by_key(train, pos_weight=global_pos_weight(train) if weighted else 1.0))


def model_registry(spark: SparkSession, folder: str, station: str | None = TRAINING_STATION) -> ModelRegistry:
    """The registry of the models for the tables in ``folder`` and the weather of ``station``."""
    tag = hashlib.sha1(repr((folder.rstrip("/"), station)).encode()).hexdigest()[:12]
    return ModelRegistry(spark, f"{tables_root(spark)}/models_in_use/{tag}")


def models_in_use(spark: SparkSession, folder: str, station: str | None = TRAINING_STATION) -> DataFrame:
    """The published models; where none ever were, those for the present training rows are
    fitted and published."""
    registry = model_registry(spark, folder, station)
    current = registry.current()
    if current is None:
        current = registry.publish(stored_models(training_table(spark, folder, station)), "first models")
    return current


def fit_site_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fit one class-weighted model per trail on its training rows; publish and return the node table."""
    train = training_table(spark, folder)
    return model_registry(spark, folder).publish(fit_by_key(train, pos_weight=global_pos_weight(train)), "fitted")


# ---------------------------------------------------------------- scoring

def _score_group(features: list[str], ids: list[str]):
    def score(rows: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or nodes.empty:
            return rows.iloc[0:0][["trail", *ids]].assign(chance_open=np.array([], dtype=float))
        X = rows[features].to_numpy(dtype=float)
        margin = boosting.predict_margin(nodes, X)
        return rows[["trail", *ids]].assign(chance_open=1.0 / (1.0 + np.exp(-margin)))
    return score


def score_by_key(rows: DataFrame, models: DataFrame, features: list[str] = FEATURES,
                 ids: tuple[str, ...] = ("day",)) -> DataFrame:
    """Chance of open from each row's own trail model; trails without a model or
    without rows give nothing.  ``ids`` are the dates that tell a trail's rows apart.
    Rows and nodes of one trail meet in one task."""
    ship_package(rows.sparkSession)
    left = rows.select("trail", *ids, *features)
    right = models.select(*NODE_COLUMNS)
    schema = f"trail string, {''.join(f'{i} date, ' for i in ids)}chance_open double"
    return (spread(left, "trail").groupBy("trail").cogroup(spread(right, "trail").groupBy("trail"))
            .applyInPandas(_score_group(features, list(ids)), schema))


def score_forecast(features_df: DataFrame, models: DataFrame) -> DataFrame:
    """Chance of open and confidence class per trail and forecast day."""
    scored = score_by_key(features_df, models)
    return scored.select("trail", F.col("day").alias("forecast_day"), "chance_open",
                         confidence_class("chance_open").alias("class"))


def score_forecast_features(spark: SparkSession, folder: str, as_of: str = RUN_DAY) -> DataFrame:
    """Score the run day's forecast features with each trail's model in use."""
    models = models_in_use(spark, folder)
    feats = scoring_features(read_table(spark, folder, "day_summaries"),
                             read_table(spark, folder, "forecast_payloads"), as_of)
    return score_forecast(feats, models)


def missing_features(models: DataFrame, feature_columns: list[str]) -> DataFrame:
    """Per trail with a model: the features it was trained on and those that ``feature_columns`` lacks."""
    have = F.array(*[F.lit(c) for c in feature_columns]).cast("array<string>")
    trained = models.select("trail", F.col("features").alias("expected")).distinct()
    return (trained.withColumn("missing", F.array_except("expected", have))
            .withColumn("ready", F.size("missing") == 0))


def check_model_features(spark: SparkSession, folder: str, as_of: str = RUN_DAY) -> DataFrame:
    """Before scoring: per trail, model features missing from the scoring table."""
    models = models_in_use(spark, folder)
    feats = scoring_features(read_table(spark, folder, "day_summaries"),
                             read_table(spark, folder, "forecast_payloads"), as_of)
    return missing_features(models, feats.columns)


def rows_before(train: DataFrame, day: str | dt.date) -> DataFrame:
    """Training rows before ``day`` of the trails that had both open and closed days by then."""
    rows = train.where(F.col("day") < as_date(day))
    both = rows.groupBy("trail").agg(F.count_distinct("target").alias("_k")).where("_k = 2").select("trail")
    return rows.join(both, "trail", "left_semi")


def date_split_scores(train: DataFrame, split_day: str | dt.date = DATE_SPLIT_DAY,
                      settings: dict | None = None) -> DataFrame:
    """Fit per trail on days before ``split_day`` (trails with both classes there)
    and score the later days; unweighted, so chances stay calibrated."""
    models = fit_by_key(rows_before(train, split_day), settings, pos_weight=1.0)
    later = train.where(F.col("day") >= as_date(split_day))
    scored = score_by_key(later, models)
    return later.select("trail", "day", "target").join(scored, ["trail", "day"], "inner")


def date_split_open_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit per trail on older days and predict the chance of open on later days."""
    return date_split_scores(training_table(spark, folder))


# ---------------------------------------------------------------- search

def _search_group(features: list[str], settings: pd.DataFrame, pos_weight: float,
                  batch: int):
    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day", kind="stable")
        held = int(pdf["_heldout"].iloc[0])
        b = int(pdf["_batch"].iloc[0])
        cand = settings.iloc[b * batch:(b + 1) * batch]
        X, y = _xy(pdf, features)
        cuts = [boosting.make_cuts(X[:, f]) for f in range(X.shape[1])]
        mask = (pdf["fold"] == held).to_numpy()
        w = np.where(mask, 0.0, np.where(y == 1, pos_weight, 1.0))
        shape = [c for c in SETTING_COLUMNS if c != "n_trees"]
        # One fit per distinct shape, grown to the most trees any of its candidates needs.
        uniq = cand.groupby(shape, as_index=False, sort=False)["n_trees"].max()
        record = tuple(sorted(set(int(v) for v in cand["n_trees"])))
        _, losses, _ = boosting.boost(boosting.to_bins(X, cuts), y, w, uniq, record=record,
                                      eval_mask=mask)
        table = uniq[shape].copy()
        for r in record:
            table[f"_l{r}"] = losses[r]
        merged = cand.merge(table, on=shape, how="left")
        loss = np.array([merged.at[i, f"_l{int(nt)}"] for i, nt in enumerate(merged["n_trees"])])
        return pd.DataFrame({"trail": pdf["trail"].iloc[0], "heldout": held,
                             "candidate_id": merged["candidate_id"].to_numpy(np.int32),
                             "log_loss": loss, "n_val": int(mask.sum())})
    return search


def fold_losses(train_folds: DataFrame, settings: pd.DataFrame, pos_weight: float,
                held_out: list[int] | None = None, features: list[str] = FEATURES,
                batch: int = BATCH) -> DataFrame:
    """Log loss of every (trail, candidate) on each fold of ``held_out`` (default: all), fitted on the others.

    Each trail's rows are replicated once per (held-out fold, batch of
    settings), so a task fits one batch on four folds and scores the fifth;
    tasks are independent and spread over the cluster.  Settings that differ
    only in tree count share one fit (50 and 100 trees are prefixes of 150).
    """
    ship_package(train_folds.sparkSession)
    # alike settings share a batch, and with it fits and tree depth
    settings = settings.sort_values(["max_depth", "learning_rate", "l2", "l1", "min_child_weight", "n_trees"])
    n_batches = (len(settings) + batch - 1) // batch
    pairs = pd.DataFrame([(f, b) for f in held_out or range(N_FOLDS) for b in range(n_batches)],
                         columns=["_heldout", "_batch"])
    plan = F.from_json(F.lit(pairs.to_json(orient="records")),
                       "array<struct<_heldout:int, _batch:int>>")
    rows = train_folds.select("trail", "day", "target", "fold", *features, F.inline(plan))
    schema = "trail string, heldout int, candidate_id int, log_loss double, n_val bigint"
    return spread(rows, "trail", "_heldout", "_batch", per_core=16).groupBy("trail", "_heldout", "_batch").applyInPandas(
        _search_group(features, settings, pos_weight, batch), schema)


def mean_over_folds(losses: DataFrame) -> DataFrame:
    """Mean held-out log loss and number of folds per trail and candidate."""
    return losses.groupBy("trail", "candidate_id").agg(
        F.avg("log_loss").alias("cv_log_loss"), F.count(F.lit(1)).alias("folds"))


def best_settings(scores: DataFrame, settings: pd.DataFrame, spark: SparkSession) -> DataFrame:
    """Per trail, the candidate with the lowest mean fold loss (ties: lowest id), with its setting."""
    best = scores.groupBy("trail").agg(
        F.min_by("candidate_id", F.struct("cv_log_loss", "candidate_id")).alias("candidate_id"),
        F.min("cv_log_loss").alias("cv_log_loss"))
    table = spark.createDataFrame(settings)
    return best.join(F.broadcast(table), "candidate_id", "inner")


def tune(train: DataFrame, n_candidates: int = N_CANDIDATES) -> tuple[DataFrame, DataFrame]:
    """Search the candidates per trail on five folds of ``train`` and refit the
    best on all of it; returns (best settings per trail, node table).

    The losses of each fold are stored as soon as it is done, under the training rows'
    fingerprint: a search that was stopped goes on from there, and later jobs over the same rows reuse it.
    """
    spark = train.sparkSession
    settings = candidate_settings_table(n_candidates)
    pos_weight = global_pos_weight(train)
    folds = assign_folds(train).checkpoint()
    root = f"{tables_root(spark)}/search/{fingerprint(train, settings=settings.to_json(), pos_weight=pos_weight)}"
    losses = [stored_once(spark, f"{root}/fold-{k}", lambda k=k: fold_losses(folds, settings, pos_weight, [k]))
              for k in range(N_FOLDS)]
    best = best_settings(mean_over_folds(union_all(*losses)), settings, spark).checkpoint()
    return best, stored_once(spark, f"{root}/models", lambda: fit_by_key(train, best, pos_weight))


def tune_site_models(spark: SparkSession, folder: str) -> DataFrame:
    """Per trail, the best of 700 settings by five-fold log loss over the training
    split, refitted on it; stores the models and returns the chosen settings."""
    best, _ = tune(_split(training_table(spark, folder), "train"))
    return best.select("trail", "candidate_id", "cv_log_loss", *SETTING_COLUMNS)


# ---------------------------------------------------------------- explanations

def importance(models: DataFrame) -> DataFrame:
    """Per trail and feature: mean split gain, as a share of the trail's total (sums to 1;
    all are 0 for a trail whose model has no split)."""
    splits = models.where(F.col("feature") >= 0).select("trail", F.col("feature_name").alias("feature"), "gain")
    # one row of no gain for each feature, so that those never split on are reported too
    known = models.where("tree = 0 AND node = 0").select("trail", F.explode("features").alias("feature"),
                                                         F.lit(None).cast("double").alias("gain"))
    per = splits.unionByName(known).groupBy("trail", "feature").agg(F.coalesce(F.avg("gain"), F.lit(0.0)).alias("_g"))
    w = Window.partitionBy("trail")
    out = per.withColumn("importance", F.coalesce(F.try_divide("_g", F.sum("_g").over(w)), F.lit(0.0)))
    return out.select("trail", "feature", "importance",
                      F.rank().over(w.orderBy(F.col("importance").desc(), "feature"))
                      .cast("int").alias("rank"))


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Each feature's share of its trail model's split gain."""
    return importance(models_in_use(spark, folder))


def _shap_group(features: list[str]):
    def explain(rows: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or nodes.empty:
            return rows.iloc[0:0][["trail", "day"]].assign(shap=[], expected=np.array([], dtype=float))
        X = rows[features].to_numpy(dtype=float)
        phi, expected = boosting.shapley_values(nodes, X)
        return rows[["trail", "day"]].assign(shap=list(phi), expected=expected)
    return explain


def shapley_by_key(rows: DataFrame, models: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Per trail, row and feature, the exact Shapley contribution (log-odds) and
    the model's expected output; contributions plus expected equal the margin."""
    ship_package(rows.sparkSession)
    left = rows.select("trail", "day", *features)
    right = models.select(*NODE_COLUMNS)
    found = (spread(left, "trail").groupBy("trail").cogroup(spread(right, "trail").groupBy("trail"))
             .applyInPandas(_shap_group(features), "trail string, day date, shap array<double>, expected double"))
    each = F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col("shap")[i].alias("shap"))
                              for i, f in enumerate(features)]))
    return found.select("trail", "day", each, "expected")


def shap_values(spark: SparkSession, folder: str) -> DataFrame:
    """Shapley contributions of each feature on each trail's training rows."""
    return shapley_by_key(training_table(spark, folder), models_in_use(spark, folder))


def rank_by_contribution(contribs: DataFrame) -> DataFrame:
    """Features ranked per trail by mean absolute contribution."""
    per = contribs.groupBy("trail", "feature").agg(F.avg(F.abs("shap")).alias("mean_abs_shap"))
    w = Window.partitionBy("trail").orderBy(F.col("mean_abs_shap").desc(), "feature")
    return per.withColumn("rank", F.rank().over(w).cast("int"))


def shap_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Features of each trail ranked by mean absolute Shapley contribution."""
    return rank_by_contribution(shap_values(spark, folder))


# ---------------------------------------------------------------- end to end

def retrain(train: DataFrame, n_candidates: int = N_CANDIDATES) -> dict[str, DataFrame]:
    """Split, fold, tune and fit every trail, then score validation and test rows.

    Returns the tables: ``models``, ``best``, ``scorecard``, ``importance``
    and ``shap_summary``.
    """
    fit_rows = _split(train, "train").checkpoint()
    best, models = tune(fit_rows, n_candidates)
    judged = assign_splits(train).where(F.col("split") != "train")
    scored = judged.select("trail", "day", "target", "split").join(score_by_key(judged, models), ["trail", "day"])
    scored = scored.checkpoint()
    loss = log_loss_by(scored.where(F.col("split") == "validation"), ["trail"], "target", "chance_open")
    auc = roc_auc_by(scored.where(F.col("split") == "test"), ["trail"], "target", "chance_open")
    card = loss.join(auc.select("trail", F.col("roc_auc").alias("roc_auc_test")), "trail", "left")
    card = card.select("trail", F.col("log_loss").alias("log_loss_val"),
                       round_half_even("log_loss", 2).alias("log_loss_2dp"), "roc_auc_test")
    card = card.select("*", loss_grade("log_loss_2dp").alias("grade"),
                       grade_color("log_loss_2dp").alias("grade_color"))
    return {"models": models, "best": best, "scorecard": card,
            "importance": importance(models),
            "shap_summary": rank_by_contribution(shapley_by_key(fit_rows, models))}


def retrain_and_publish(train: DataFrame, registry: ModelRegistry, n_candidates: int = N_CANDIDATES) -> DataFrame:
    """Retrain, store settings, scorecard and explanations in a new run folder, and publish the new
    models in ``registry``; returns the per-trail summary."""
    spark = train.sparkSession
    out = retrain(train, n_candidates)
    run = run_dir(spark, "retrain")
    for name in ["best", "importance", "shap_summary", "scorecard"]:
        write_table(out[name], f"{run}/{name}")
    registry.publish(out["models"], "retrained")
    best = out["best"].select("trail", "candidate_id", "cv_log_loss", *SETTING_COLUMNS)
    return spark.read.parquet(f"{run}/scorecard").join(best, "trail", "left")


def train_site_models(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain end to end on the training table and publish the models."""
    return retrain_and_publish(training_table(spark, folder), model_registry(spark, folder))


def model_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per trail: validation log loss, its grade and colour, and test ROC AUC of the
    tuned model.  A search already done over the same training rows is reused."""
    card = retrain(training_table(spark, folder))["scorecard"]
    return card.select("trail", "log_loss_val", "log_loss_2dp", "grade", "grade_color",
                       "roc_auc_test").orderBy(F.col("log_loss_2dp").desc())
