"""The daily run: get the day's weather, build features, optionally retrain,
score every trail, append the predictions to the history and publish the
outlook."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcast.functions.dates import as_date, on_day, until_day
from trailcast.plans import models as M
from trailcast.plans.forecasts import RUN_DAY, scoring_features
from trailcast.plans.predictions import append_history, outlook
from trailcast.plans.sites import forecastable_sites
from trailcast.session import tables_root
from trailcast.sources.fetch import daily_snapshot
from trailcast.sources.sinks import children, fingerprint, write_run_table
from trailcast.sources.tables import read_table


def stored_responses(sites: DataFrame, forecasts: DataFrame, summaries: DataFrame,
                     as_of: str | dt.date = RUN_DAY, past_days: int = 7):
    """The weather responses of the run for ``as_of``, answered from stored
    responses: the forecasts fetched on ``as_of`` and the observed-day
    responses for the ``past_days`` days before it, fetched by ``as_of``, for
    every forecastable trail.  A semi-join on the trail list, no Python."""
    d = as_date(as_of)
    trails = forecastable_sites(sites).select("trail")
    fc = forecasts.where(on_day("fetched_at", d)).join(trails, "trail", "left_semi")
    day = F.try_to_date("summary_date", "yyyy-MM-dd")
    sm = (summaries.where((day >= F.date_sub(d, past_days)) & (day < d)
                          & until_day("fetched_at", d))
          .join(trails, "trail", "left_semi"))
    return fc, sm


def _snapshot_root(spark: SparkSession, folder: str) -> str:
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{tables_root(spark)}/weather_snapshots/{tag}"


def weather_snapshot(spark: SparkSession, folder: str, as_of: str = RUN_DAY):
    """The day's forecast and observed-day responses, stored once per run day and
    reused by later calls that day."""
    sites = read_table(spark, folder, "trail_sites")
    fc, sm = stored_responses(sites, read_table(spark, folder, "forecast_payloads"),
                              read_table(spark, folder, "day_summaries"), as_of)
    root = f"{_snapshot_root(spark, folder)}/as_of={as_of}"
    return (daily_snapshot(spark, root + "/forecasts", lambda: fc),
            daily_snapshot(spark, root + "/day_summaries", lambda: sm))


def fetch_weather_snapshot(spark: SparkSession, folder: str, as_of: str = RUN_DAY) -> DataFrame:
    """Weather responses of the run day, one row per response, from the day's snapshot."""
    fc, sm = weather_snapshot(spark, folder, as_of)
    return fc.select("trail", F.lit("forecast").alias("kind"),
                     F.lit(as_of).cast("date").alias("day"),
                     F.col("fetch_id").alias("response_id"), "fetched_at", "payload").unionByName(
        sm.select("trail", F.lit("day_summary").alias("kind"),
                  F.to_date("summary_date").alias("day"),
                  F.col("summary_id").alias("response_id"), "fetched_at", "payload"))


def run_daily(spark: SparkSession, folder: str, history_path: str, as_of: str = RUN_DAY,
              run_ts: str | None = None, retrain: bool = False,
              models: DataFrame | None = None, excluded=None) -> DataFrame:
    """One daily run; publishes and returns the outlook for ``as_of``.

    Scores with ``models`` when given, else with the published models; ``retrain`` searches
    their settings anew and publishes the result first.  Predictions carry ``run_ts``
    (default: ``as_of`` 12:00) and are appended to the history at
    ``history_path`` (created if absent, never duplicated).  Errors propagate.
    """
    run_ts = run_ts or f"{as_of} 12:00:00"
    fc, sm = weather_snapshot(spark, folder, as_of)
    feats = scoring_features(sm, fc, as_of)
    if models is None:
        if retrain:
            M.train_site_models(spark, folder)
        models = M.models_in_use(spark, folder)
    preds = M.score_forecast(feats, models).select(
        "trail", "forecast_day", "chance_open",
        F.to_timestamp_ntz(F.lit(run_ts)).alias("run_ts"),
        F.to_date(F.lit(run_ts)).alias("run_date")).checkpoint()
    append_history(spark, preds, history_path)
    cells = outlook(spark.read.parquet(history_path), as_of, excluded)
    _, published = write_run_table(spark, cells, "published_outlook")
    return published


def daily_forecast_run(spark: SparkSession, folder: str, as_of: str = RUN_DAY) -> DataFrame:
    """The daily entry point over the given tables: today's run is appended to the lasting history,
    which the first run fills with the given one, and the outlook is returned."""
    given = read_table(spark, folder, "prediction_history")
    root, name = f"{tables_root(spark)}/lasting_history", fingerprint(given)
    history = f"{root}/{name}"
    if not any(path.endswith(f"/{name}") for path in children(spark, root, having="_SUCCESS")):
        append_history(spark, given, history)
    return run_daily(spark, folder, history, as_of)
