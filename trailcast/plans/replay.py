"""Past daily runs made again, to judge a change of rule or model before it goes live."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcast.functions.dates import utc_day
from trailcast.operators.panel import daily_status_panel
from trailcast.plans.forecasts import rolled_features
from trailcast.plans.models import missing_features, rows_before, score_by_key, stored_models, training_table
from trailcast.plans.training import FEATURES
from trailcast.sources import payloads
from trailcast.sources.sinks import write_run_table
from trailcast.sources.tables import read_table


def features_by_run(summaries: DataFrame, forecasts: DataFrame, past_days: int = 7, power: float = 1.0) -> DataFrame:
    """The scoring features of every run date on which forecasts were fetched, all in one plan.

    Each run sees what was known on its day: the responses fetched by then for the
    ``past_days`` days before it, the newest first, and the forecasts of the day.  ``power``
    is that of the expected-rain rule.  With the usual rule, a run's rows are those of
    ``forecasts.scoring_features`` for its date.
    """
    fetched = forecasts.withColumn("run_date", utc_day("fetched_at"))
    runs = fetched.select("run_date").distinct()
    entries, _ = payloads.parse_forecasts(forecasts, power=power)
    entries = entries.withColumn("run_date", utc_day("fetched_at"))
    rows, _ = payloads.parse_day_summaries(summaries)
    # a response serves the runs from its fetch on, as long as its day is one of the last days
    first, last = F.greatest(F.date_add("day", 1), utc_day("fetched_at")), F.date_add("day", past_days)
    served = rows.where(first <= last).withColumn("run_date", F.explode(F.sequence(first, last)))
    feats = rolled_features(served.join(runs, "run_date", "left_semi"), entries, ["run_date", "trail"])
    return feats.where(F.col("day") >= F.col("run_date"))


def replay(feats: DataFrame, models: DataFrame, posts: DataFrame) -> DataFrame:
    """Chance of open of each run's rows, with the label that the day got later, if it did."""
    scored = feats.join(score_by_key(feats, models, ids=("run_date", "day")), ["run_date", "trail", "day"])
    labels = daily_status_panel(posts, since=feats.select(F.min("day")).scalar()).select("trail", "day", "label")
    return scored.join(labels, ["trail", "day"], "left").select(
        "run_date", "trail", "day", *FEATURES, "chance_open", "label")


def replay_forecast_runs(spark: SparkSession, folder: str, power: float = 2.0, station: str | None = None) -> DataFrame:
    """Every past daily run with one set of models and the expected-rain rule of ``power``.

    The models are those stored for the training rows before the first run, with the weather of
    ``station`` or else of the most complete one.  Features that a trail's model expects and the
    runs lack are stored as ``replay_missing_features``.  The prediction history stays as it is.
    """
    posts, forecasts = read_table(spark, folder, "trail_posts"), read_table(spark, folder, "forecast_payloads")
    feats = features_by_run(read_table(spark, folder, "day_summaries"), forecasts, power=power).checkpoint()
    first = forecasts.select(F.min(utc_day("fetched_at"))).scalar()
    models = stored_models(rows_before(training_table(spark, folder, station), first).checkpoint())
    write_run_table(spark, missing_features(models, feats.columns), "replay_missing_features")
    return replay(feats, models, posts)
