"""Parsers for raw weather-service responses stored as JSON text.

Parsing is ``from_json`` against a declared layout, so it runs inside
whole-stage code generation; malformed text yields NULL fields, never an
error.  Each parser returns the parsed rows and the rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcast.functions.dates import epoch_to_day
from trailcast.functions.weather import expected_precip, mm_to_inches
from trailcast.schemas import DAY_SUMMARY_JSON, FORECAST_JSON

FORECAST_TZ = "America/New_York"


def parse_forecasts(raw: DataFrame, tz: str = FORECAST_TZ, power: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """One row per ``daily[]`` entry of each response that has any.

    ``day`` is the local date of ``dt`` in ``tz``; ``rain_in`` is rain in
    inches with absent rain as 0; ``expected_rain_in`` weights it by the chance
    of rain (capped at 1, to the ``power``), with results below 0.01 set to 0.  Responses that
    are NULL, not JSON or without daily entries are rejected with their
    ``message`` (NULL if absent).
    """
    parsed = raw.withColumn("_j", F.from_json("payload", FORECAST_JSON))
    has_daily = F.coalesce(F.size("_j.daily") > 0, F.lit(False))
    rows = parsed.where(has_daily).select(
        "fetch_id", "trail", "fetched_at", F.inline("_j.daily"))
    rain_in = mm_to_inches(F.coalesce(F.col("rain"), F.lit(0.0)))
    rows = rows.select(
        "fetch_id", "trail", "fetched_at", epoch_to_day("dt", tz).alias("day"),
        F.col("temp.max").alias("tmax"), "wind_speed", "pop", rain_in.alias("rain_in"))
    rows = rows.withColumn("expected_rain_in", expected_precip("rain_in", "pop", power=power))
    rejects = parsed.where(~has_daily).select(
        "fetch_id", "trail", F.get_json_object("payload", "$.message").alias("message"))
    return rows, rejects


def parse_day_summaries(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Maximum temperature, maximum wind and total rain (inches) per response.

    A response is kept only when all three are present; the rest are rejected
    with the service's ``message`` as text, or ``Unknown error``.  The wind is
    the day's maximum speed, which the project uses where it says average
    wind.
    """
    parsed = raw.withColumn("_j", F.from_json("payload", DAY_SUMMARY_JSON))
    tmax = F.col("_j.temperature.max")
    wind = F.col("_j.wind.max.speed")
    total = F.col("_j.precipitation.total")
    ok = F.coalesce(tmax.isNotNull() & wind.isNotNull() & total.isNotNull(), F.lit(False))
    rows = parsed.where(ok).select(
        "summary_id", "trail", "fetched_at",
        F.try_to_date("summary_date", "yyyy-MM-dd").alias("day"),
        tmax.alias("tmax"), wind.alias("wind_speed"), mm_to_inches(total).alias("rain_in"))
    rejects = parsed.where(~ok).select(
        "summary_id", "trail", "summary_date", "fetched_at",
        F.coalesce(F.get_json_object("payload", "$.message"), F.lit("Unknown error")).alias("message"))
    return rows, rejects
