"""Jobs over the prediction history: newest outlook, report cells, run
summaries and backtests against what trails later posted."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcast.functions.dates import as_date, day_label
from trailcast.functions.report import (cell_text, confidence_class, floor_to, grade_color,
                                        heat_band, loss_grade, percent, round_half_even,
                                        text_color)
from trailcast.operators import panel as P
from trailcast.plans.posts import _PANEL_SQL
from trailcast.operators.metrics import log_loss_by, roc_auc_by
from trailcast.operators.relational import filter_keys, newest_per_key
from trailcast.session import run_dir
from trailcast.sources.sinks import read_if_stored
from trailcast.sources.tables import read_table

HISTORY_KEYS = ["trail", "forecast_day", "run_ts"]


def _chance_ok():
    return ~F.isnan("chance_open")


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "prediction_history")


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trail_posts")


# ---------------------------------------------------------------- newest prediction

def newest_predictions(history: DataFrame) -> DataFrame:
    """Per trail and forecast day, the row of the latest run (NaN chances kept).

    Rows sharing trail, day and run are copies, so ``max_by`` over the run
    time is exact; it aggregates map-side, one row per key per task.
    """
    return newest_per_key(history, ["trail", "forecast_day"], ["run_ts", _chance_ok(), "chance_open"],
                          ["chance_open", "run_ts", "run_date"])


def distinct_history(history: DataFrame) -> DataFrame:
    """One row per (trail, forecast_day, run_ts).

    Stored copies are identical; should a key still carry two chances, a
    number beats NaN and the larger number wins, so the pick never depends
    on row order.
    """
    best = history.groupBy(*HISTORY_KEYS).agg(
        F.max_by(F.struct("chance_open", "run_date"),
                 F.struct(_chance_ok(), F.col("chance_open"))).alias("_r"))
    return best.select(*HISTORY_KEYS, "_r.chance_open", "_r.run_date")


def latest_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The newest prediction for every trail and forecast day."""
    return newest_predictions(_history(spark, folder))


LATEST_PREDICTIONS_SQL = """
SELECT trail, forecast_day, arg_max(chance_open, {'t': run_ts, 'ok': NOT isnan(chance_open::VARCHAR::DOUBLE), 'c': chance_open}) AS chance_open,
       max(run_ts) AS run_ts, arg_max(run_date, run_ts) AS run_date
FROM prediction_history GROUP BY trail, forecast_day
"""


def outlook(history: DataFrame, as_of: str | dt.date, excluded=None, step: int = 10) -> DataFrame:
    """Report cells for ``as_of``: newest chance among runs up to ``as_of`` per trail
    and coming day, floored to ``step``, with band, text, text colour and label."""
    d = as_date(as_of)
    runs = history.where(F.col("run_date") <= d)
    newest = newest_predictions(runs).where(F.col("forecast_day") >= d)
    newest = filter_keys(newest, "trail", exclude=excluded)
    pct = percent("chance_open")
    cells = newest.select("trail", "forecast_day", day_label("forecast_day").alias("day_label"),
                          "chance_open", "run_ts", pct.alias("pct"))
    cells = cells.withColumn("pct_floor", floor_to("pct", step))
    return cells.select("*", heat_band("pct_floor").alias("band"),
                        F.when(F.col("pct_floor").isNotNull(), cell_text("pct_floor")).alias("cell_text"),
                        text_color("pct_floor").alias("text_color"))


def current_outlook(spark: SparkSession, folder: str, as_of: str = "2023-09-20",
                    excluded=None) -> DataFrame:
    """The outlook report rows for ``as_of``."""
    return outlook(_history(spark, folder), as_of, excluded)


CURRENT_OUTLOOK_SQL = """
WITH n AS (
  SELECT trail, forecast_day, arg_max(chance_open, {'t': run_ts, 'ok': NOT isnan(chance_open::VARCHAR::DOUBLE), 'c': chance_open}) AS chance_open,
         max(run_ts) AS run_ts
  FROM prediction_history WHERE run_date <= DATE '2023-09-20'
  GROUP BY trail, forecast_day),
c AS (
  SELECT *, CASE WHEN isnan(chance_open::VARCHAR::DOUBLE) THEN NULL ELSE chance_open * 100.0 END AS pct
  FROM n WHERE forecast_day >= DATE '2023-09-20'),
f AS (SELECT *, (10 * floor(pct / 10))::INT AS pct_floor FROM c)
SELECT trail, forecast_day, strftime(forecast_day, '%A, %m-%d') AS day_label, chance_open, run_ts,
       pct, pct_floor,
       CASE WHEN pct_floor IS NULL THEN NULL WHEN pct_floor >= 90 THEN 'darkgreen'
            WHEN pct_floor >= 75 THEN 'lightgreen' WHEN pct_floor >= 25 THEN 'lightyellow'
            WHEN pct_floor >= 10 THEN 'lightcoral' ELSE 'darkred' END AS band,
       CASE WHEN pct_floor IS NULL THEN NULL ELSE pct_floor::VARCHAR || '%' END AS cell_text,
       CASE WHEN pct_floor IS NULL THEN NULL WHEN pct_floor <= 10 OR pct_floor >= 90 THEN 'white'
            ELSE 'black' END AS text_color
FROM f
"""


def pivot_outlook(cells: DataFrame, value: str = "pct", trails: list[str] | None = None) -> DataFrame:
    """One row per forecast day and one column for each of ``trails``, in ascending order.

    Without a list, a first job finds all trails of the outlook, however many there are: Spark limits
    only the columns that it has to find itself.
    """
    if not trails:
        trails = [row.trail for row in cells.select("trail").distinct().collect()]
    return (cells.groupBy("forecast_day").pivot("trail", sorted(trails)).agg(F.max(value))
            .withColumnRenamed("forecast_day", "day"))


def outlook_matrix(spark: SparkSession, folder: str, as_of: str = "2023-09-20",
                   excluded=None, trails: list[str] | None = None) -> DataFrame:
    """The published outlook matrix: day rows, one percentage column per trail (of ``trails``, if given)."""
    return pivot_outlook(current_outlook(spark, folder, as_of, excluded), trails=trails)


OUTLOOK_MATRIX_SQL = f"""
WITH cells AS ({CURRENT_OUTLOOK_SQL})
PIVOT (SELECT forecast_day AS day, trail, pct FROM cells) ON trail USING max(pct) GROUP BY day
"""


def blend(history: DataFrame) -> DataFrame:
    """Mean chance per trail and forecast day over its distinct runs with a number."""
    runs = distinct_history(history)
    ok = ~F.isnan("chance_open")
    return runs.groupBy("trail", "forecast_day").agg(
        F.count_if(ok).alias("runs"),
        F.avg(F.when(ok, F.col("chance_open"))).alias("mean_chance"))


def blended_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Mean chance of open per trail and day across all runs that predicted it."""
    return blend(_history(spark, folder))


BLENDED_OUTLOOK_SQL = """
WITH r AS (SELECT trail, forecast_day, run_ts,
                  arg_max(chance_open, {'ok': NOT isnan(chance_open::VARCHAR::DOUBLE), 'c': chance_open}) AS c
           FROM prediction_history GROUP BY ALL)
SELECT trail, forecast_day, count(*) FILTER (WHERE NOT isnan(c::VARCHAR::DOUBLE))::BIGINT AS runs,
       avg(c) FILTER (WHERE NOT isnan(c::VARCHAR::DOUBLE)) AS mean_chance
FROM r GROUP BY trail, forecast_day
"""


def summarize_runs(history: DataFrame) -> DataFrame:
    """One line per run: trails, rows, day range, mean chance and NaN rows."""
    rows = distinct_history(history)
    nan = F.isnan("chance_open")
    return rows.groupBy("run_ts").agg(
        F.min("run_date").alias("run_date"), F.count_distinct("trail").alias("trails"),
        F.count(F.lit(1)).alias("rows"), F.min("forecast_day").alias("first_day"),
        F.max("forecast_day").alias("last_day"),
        F.avg(F.when(~nan, F.col("chance_open"))).alias("mean_chance"),
        F.count_if(nan).alias("nan_rows"))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One line per scoring run."""
    return summarize_runs(_history(spark, folder))


RUN_SUMMARY_SQL = """
WITH r AS (SELECT trail, forecast_day, run_ts,
                  arg_max(chance_open, {'ok': NOT isnan(chance_open::VARCHAR::DOUBLE), 'c': chance_open}) AS c,
                  any_value(run_date) AS run_date
           FROM prediction_history GROUP BY ALL)
SELECT run_ts, min(run_date) AS run_date, count(DISTINCT trail)::BIGINT AS trails,
       count(*)::BIGINT AS rows, min(forecast_day) AS first_day, max(forecast_day) AS last_day,
       avg(c) FILTER (WHERE NOT isnan(c::VARCHAR::DOUBLE)) AS mean_chance,
       count(*) FILTER (WHERE isnan(c::VARCHAR::DOUBLE))::BIGINT AS nan_rows
FROM r GROUP BY run_ts
"""


def revisions(history: DataFrame) -> DataFrame:
    """First and last non-NaN chance of each trail-day with at least two runs."""
    ok = history.where(~F.isnan("chance_open"))
    pair = F.struct("run_ts", "chance_open")
    out = ok.groupBy("trail", "forecast_day").agg(
        F.count_distinct("run_ts").alias("runs"), F.min(pair).alias("_f"), F.max(pair).alias("_l"))
    return out.where(F.col("runs") >= 2).select(
        "trail", "forecast_day", "runs",
        F.col("_f.run_ts").alias("first_run_ts"), F.col("_f.chance_open").alias("first_chance"),
        F.col("_l.run_ts").alias("last_run_ts"), F.col("_l.chance_open").alias("last_chance"),
        (F.col("_l.chance_open") - F.col("_f.chance_open")).alias("change"))


def forecast_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """How each trail-day's chance moved from its first to its last run."""
    return revisions(_history(spark, folder))


FORECAST_REVISIONS_SQL = """
WITH g AS (
  SELECT trail, forecast_day,
         count(DISTINCT CASE WHEN NOT isnan(chance_open::VARCHAR::DOUBLE) THEN run_ts END)::BIGINT AS runs,
         min({'t': run_ts, 'c': chance_open}) FILTER (WHERE NOT isnan(chance_open::VARCHAR::DOUBLE)) AS f,
         max({'t': run_ts, 'c': chance_open}) FILTER (WHERE NOT isnan(chance_open::VARCHAR::DOUBLE)) AS l
  FROM prediction_history GROUP BY trail, forecast_day)
SELECT trail, forecast_day, runs, f.t AS first_run_ts, f.c AS first_chance,
       l.t AS last_run_ts, l.c AS last_chance, l.c - f.c AS change
FROM g WHERE runs >= 2
"""


# ---------------------------------------------------------------- history sink

def with_class(preds: DataFrame) -> DataFrame:
    """Predictions in history layout with their confidence class."""
    return preds.select("trail", "forecast_day", "chance_open",
                        confidence_class("chance_open").alias("class"), "run_ts", "run_date")


def append_history(spark: SparkSession, preds: DataFrame, path: str) -> str:
    """Append runs to the history at ``path``, creating it if absent.

    Stored by ``run_date``.  Rows whose (trail, forecast_day, run_ts) is
    already stored, or repeated in the input, are not appended again, so
    re-appending a run after a stop adds nothing.  Only the stored partitions
    of the incoming run dates are read for that check.  Returns ``path``.
    """
    rows = with_class(distinct_history(preds))
    stored = read_if_stored(spark, path)
    if stored is not None:
        # one value per calendar day of runs: as literals they select the folders to read
        dates = [r.run_date for r in preds.select("run_date").distinct().collect()]
        seen = stored.where(F.col("run_date").isin(dates)).select(*HISTORY_KEYS)
        rows = rows.join(seen, HISTORY_KEYS, "left_anti")
    rows.write.mode("append").partitionBy("run_date").parquet(path)
    return path


def append_prediction_history(spark: SparkSession, folder: str) -> DataFrame:
    """Append the runs of the given history into a new stored history, then append
    them again as a restart would; return the stored history."""
    path = run_dir(spark, "prediction_history")
    runs = _history(spark, folder)
    append_history(spark, runs, path)
    append_history(spark, runs, path)
    return spark.read.parquet(path).select(
        "trail", "forecast_day", "chance_open", "class", "run_ts", "run_date")


APPEND_PREDICTION_HISTORY_SQL = """
WITH h AS (
  SELECT trail, forecast_day, run_ts, any_value(run_date) AS run_date,
         arg_max(chance_open, {'ok': NOT isnan(chance_open::VARCHAR::DOUBLE), 'c': chance_open}) AS chance_open
  FROM prediction_history GROUP BY trail, forecast_day, run_ts)
SELECT trail, forecast_day, chance_open,
       CASE WHEN chance_open IS NULL OR isnan(chance_open::VARCHAR::DOUBLE) THEN 'ERROR'
            WHEN chance_open >= 0.90 THEN 'OPEN - VERY LIKELY'
            WHEN chance_open >= 0.75 THEN 'OPEN - LIKELY'
            WHEN chance_open >= 0.50 THEN 'UNSURE - LEANING OPEN'
            WHEN chance_open >= 0.25 THEN 'UNSURE - LEANING CLOSED'
            WHEN chance_open >= 0.10 THEN 'CLOSED - LIKELY'
            ELSE 'CLOSED - VERY LIKELY' END AS class,
       run_ts, run_date
FROM h
"""


# ---------------------------------------------------------------- backtests

def outcomes(preds: DataFrame, panel: DataFrame) -> DataFrame:
    """Predictions joined to the posted label of their trail and day; NaN chances
    and unknown labels dropped."""
    labels = panel.where(F.col("label").isNotNull()).select(
        "trail", F.col("day").alias("forecast_day"), "label")
    ok = preds.where(F.col("chance_open").isNotNull() & ~F.isnan("chance_open"))
    return ok.join(labels, ["trail", "forecast_day"], "inner")


def outcome_panel(history: DataFrame, posts: DataFrame) -> DataFrame:
    """The status panel from the first predicted day on (earlier days cannot be joined)."""
    return P.daily_status_panel(posts, since=history.select(F.min("forecast_day")).scalar())


def newest_outcomes(history: DataFrame, posts: DataFrame) -> DataFrame:
    """Newest prediction per trail and day, with its posted outcome."""
    return outcomes(newest_predictions(history), outcome_panel(history, posts))


def backtest_log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Log loss per trail of the newest prediction for each past day."""
    joined = newest_outcomes(_history(spark, folder), _posts(spark, folder))
    return log_loss_by(joined, ["trail"], "label", "chance_open")


def backtest_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """ROC AUC per trail of the newest prediction for each past day."""
    joined = newest_outcomes(_history(spark, folder), _posts(spark, folder))
    return roc_auc_by(joined, ["trail"], "label", "chance_open")


def scorecard(loss: DataFrame, auc: DataFrame) -> DataFrame:
    """Rounded log loss, its grade and colour, and ROC AUC per trail, worst first."""
    rounded = loss.select("trail", round_half_even("log_loss", 2).alias("log_loss_2dp"))
    out = rounded.join(auc.select("trail", "roc_auc"), "trail", "inner")
    return out.select("trail", "log_loss_2dp", loss_grade("log_loss_2dp").alias("grade"),
                      grade_color("log_loss_2dp").alias("grade_color"),
                      "roc_auc").orderBy(F.col("log_loss_2dp").desc())


def backtest_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per-trail scorecard of the stored outlook."""
    joined = newest_outcomes(_history(spark, folder), _posts(spark, folder))
    return scorecard(log_loss_by(joined, ["trail"], "label", "chance_open"),
                     roc_auc_by(joined, ["trail"], "label", "chance_open"))


def backtest_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Per confidence class: rows, mean chance and the share that opened."""
    joined = newest_outcomes(_history(spark, folder), _posts(spark, folder))
    return joined.groupBy(confidence_class("chance_open").alias("class")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("chance_open").alias("mean_chance"),
        F.avg(F.col("label").cast("double")).alias("open_rate"))


def backtest_by_lead(spark: SparkSession, folder: str) -> DataFrame:
    """Log loss and ROC AUC of every distinct stored prediction, by days ahead."""
    history = _history(spark, folder)
    rows = distinct_history(history)
    rows = rows.withColumn("lead_days", F.date_diff("forecast_day", "run_date").cast("int"))
    joined = outcomes(rows, outcome_panel(history, _posts(spark, folder)))
    loss = log_loss_by(joined, ["lead_days"], "label", "chance_open")
    auc = roc_auc_by(joined, ["lead_days"], "label", "chance_open")
    return loss.join(auc.select("lead_days", "roc_auc"), "lead_days").select(
        "lead_days", "n", "log_loss", "roc_auc")


_CLIP = "greatest(least(p, 1 - 1e-15), 1e-15)"
_NEWEST_JOINED_SQL = f"""
WITH {_PANEL_SQL},
n AS (SELECT trail, forecast_day,
             arg_max(chance_open, {{'t': run_ts, 'ok': NOT isnan(chance_open::VARCHAR::DOUBLE), 'c': chance_open}}) AS p
      FROM prediction_history GROUP BY trail, forecast_day),
j AS (SELECT n.trail, n.p, l.label FROM n JOIN labelled l ON n.trail = l.trail AND n.forecast_day = l.day
      WHERE NOT isnan(n.p::VARCHAR::DOUBLE) AND l.label IS NOT NULL)"""

BACKTEST_LOG_LOSS_SQL = f"""
{_NEWEST_JOINED_SQL}
SELECT trail, count(*)::BIGINT AS n,
       -avg(label * ln({_CLIP}) + (1 - label) * ln(1 - {_CLIP})) AS log_loss
FROM j GROUP BY trail
"""

_AUC_SQL = """
auc AS (
  SELECT a.{k} AS {k}, sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0 END) AS wins
  FROM j a JOIN j b ON a.{k} = b.{k} AND a.label = 1 AND b.label = 0 GROUP BY a.{k}),
cnt AS (SELECT {k}, count(*) FILTER (WHERE label = 1)::BIGINT AS positives,
               count(*) FILTER (WHERE label = 0)::BIGINT AS negatives FROM j GROUP BY {k})"""

BACKTEST_ROC_AUC_SQL = f"""
{_NEWEST_JOINED_SQL},
{_AUC_SQL.format(k="trail")}
SELECT c.trail, positives, negatives,
       CASE WHEN positives * negatives > 0 THEN coalesce(wins, 0) / (positives * negatives) END AS roc_auc
FROM cnt c LEFT JOIN auc a ON c.trail = a.trail
"""

BACKTEST_SCORECARD_SQL = f"""
{_NEWEST_JOINED_SQL},
{_AUC_SQL.format(k="trail")},
ll AS (SELECT trail, round_even(-avg(label * ln({_CLIP}) + (1 - label) * ln(1 - {_CLIP})), 2) AS l
       FROM j GROUP BY trail)
SELECT ll.trail, l AS log_loss_2dp,
       CASE WHEN l <= 0.3 THEN 'Great' WHEN l <= 0.4 THEN 'Good' WHEN l <= 0.5 THEN 'Average'
            WHEN l <= 0.6 THEN 'Below Average' ELSE 'Poor' END AS grade,
       CASE WHEN l <= 0.3 THEN 'g' WHEN l <= 0.4 THEN 'lightgreen' WHEN l <= 0.5 THEN 'grey'
            WHEN l <= 0.6 THEN 'orange' ELSE 'r' END AS grade_color,
       CASE WHEN positives * negatives > 0 THEN coalesce(wins, 0) / (positives * negatives) END AS roc_auc
FROM ll JOIN cnt c ON ll.trail = c.trail LEFT JOIN auc a ON ll.trail = a.trail
"""

BACKTEST_CALIBRATION_SQL = f"""
{_NEWEST_JOINED_SQL}
SELECT CASE WHEN p >= 0.90 THEN 'OPEN - VERY LIKELY' WHEN p >= 0.75 THEN 'OPEN - LIKELY'
            WHEN p >= 0.50 THEN 'UNSURE - LEANING OPEN' WHEN p >= 0.25 THEN 'UNSURE - LEANING CLOSED'
            WHEN p >= 0.10 THEN 'CLOSED - LIKELY' ELSE 'CLOSED - VERY LIKELY' END AS class,
       count(*)::BIGINT AS n, avg(p) AS mean_chance, avg(label) AS open_rate
FROM j GROUP BY class
"""

BACKTEST_BY_LEAD_SQL = f"""
WITH {_PANEL_SQL},
r AS (SELECT trail, forecast_day, run_ts,
             arg_max(chance_open, {{'ok': NOT isnan(chance_open::VARCHAR::DOUBLE), 'c': chance_open}}) AS p,
             any_value(run_date) AS run_date
      FROM prediction_history GROUP BY ALL),
j AS (SELECT date_diff('day', r.run_date, r.forecast_day)::INT AS lead_days, r.p, l.label
      FROM r JOIN labelled l ON r.trail = l.trail AND r.forecast_day = l.day
      WHERE NOT isnan(r.p::VARCHAR::DOUBLE) AND l.label IS NOT NULL),
{_AUC_SQL.format(k="lead_days")},
ll AS (SELECT lead_days, count(*)::BIGINT AS n,
              -avg(label * ln({_CLIP}) + (1 - label) * ln(1 - {_CLIP})) AS log_loss
       FROM j GROUP BY lead_days)
SELECT ll.lead_days, n, log_loss,
       CASE WHEN positives * negatives > 0 THEN coalesce(wins, 0) / (positives * negatives) END AS roc_auc
FROM ll JOIN cnt c ON ll.lead_days = c.lead_days LEFT JOIN auc a ON ll.lead_days = a.lead_days
"""
