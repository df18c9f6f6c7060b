"""Completing each trail's observed weather from the weather service.

Every day still lacking is requested, again after each bad response, until a response is good
or the service has no answer.  Responses are stored as they come, so a run that was stopped goes
on with the requests that have none yet.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailcast.functions.dates import as_date
from trailcast.operators.nearest import with_valid_place
from trailcast.session import new_run_name, tables_root
from trailcast.sources import payloads
from trailcast.sources.fetch import fetch_json
from trailcast.sources.sinks import children, write_table
from trailcast.sources.tables import read_table

PART = 1_000_000  # requests whose responses are stored together
RESPONSES = "trail string, day date, attempt int, payload string"
# Answers requests (trail, latitude, longitude, day, attempt) with a payload each; no row means no answer.
WeatherSource = Callable[[DataFrame], DataFrame]


def live_source(fetcher: Callable[[dict], str | None], partitions: int | None = None) -> WeatherSource:
    """Asks a service: ``fetcher`` takes one request and returns the JSON text, or None for no answer."""

    def answer(requests: DataFrame) -> DataFrame:
        asked = requests.withColumn("kind", F.lit("day_summary"))
        return fetch_json(asked, fetcher, partitions).where("payload IS NOT NULL").select("trail", "day", "payload")

    return answer


def stored_source(summaries: DataFrame) -> WeatherSource:
    """Answers from stored responses: the first request for a trail and day gets the one fetched first,
    every further request the next (ties: the smaller id)."""
    order = Window.partitionBy("trail", "day").orderBy("fetched_at", "summary_id")
    kept = summaries.withColumn("day", F.try_to_date("summary_date", "yyyy-MM-dd")).where("day IS NOT NULL")
    kept = kept.select("trail", "day", "payload", F.row_number().over(order).alias("attempt"))

    def answer(requests: DataFrame) -> DataFrame:
        return requests.select("trail", "day", "attempt").join(kept, ["trail", "day", "attempt"]).select("trail", "day", "payload")

    return answer


def stored_responses(spark: SparkSession, path: str) -> DataFrame:
    """All responses stored below ``path``: trail, day, attempt and payload as given."""
    parts = children(spark, path, having="_SUCCESS")
    return spark.read.parquet(*parts) if parts else spark.createDataFrame([], RESPONSES)


def outcomes(responses: DataFrame) -> DataFrame:
    """Per trail and day with a response: how many there are, and the last one, parsed if it is ``good``."""
    raw = responses.select("trail", "payload", F.col("attempt").alias("summary_id"),
                           F.col("day").cast("string").alias("summary_date"), F.lit(None).cast("timestamp").alias("fetched_at"))
    rows, rejects = payloads.parse_day_summaries(raw)
    judged = rows.withColumn("good", F.lit(True)).unionByName(
        rejects.withColumn("day", F.to_date("summary_date")).withColumn("good", F.lit(False)).drop("summary_date"),
        allowMissingColumns=True)
    last = F.max_by(F.struct("good", "tmax", "wind_speed", "rain_in", "message"), "summary_id")
    return judged.groupBy("trail", "day").agg(F.count(F.lit(1)).cast("int").alias("responses"), last.alias("last"))


def backfill(wanted: DataFrame, source: WeatherSource, path: str) -> DataFrame:
    """Request every ``trail`` and ``day`` of ``wanted`` until it has a good response or there is no answer.

    Responses are stored below ``path``, ``PART`` requests at a time, and are never requested
    again; days without any are asked for anew by the next run.  Returns one row per wanted
    trail and day: complete, failed or missing.
    """
    spark = wanted.sparkSession
    known = outcomes(stored_responses(spark, path))
    pending = wanted.join(known, ["trail", "day"], "left").where("last.good IS NOT TRUE")
    while True:
        asked = pending.select(*wanted.columns, (F.coalesce("responses", F.lit(0)) + 1).alias("attempt")).checkpoint()
        parts, stored = asked.count() // PART + 1, []
        for part in range(parts):
            some = asked.where(F.pmod(F.hash("trail", "day"), F.lit(parts)) == part)
            answers = source(some).join(some.select("trail", "day", "attempt"), ["trail", "day"])
            stored.append(write_table(answers.select("trail", "day", "attempt", "payload"), f"{path}/{new_run_name()}"))
        answered = spark.read.parquet(*stored)
        known = outcomes(stored_responses(spark, path))
        if answered.isEmpty():
            break
        again = known.join(answered.select("trail", "day"), ["trail", "day"], "left_semi").where("NOT last.good")
        pending = wanted.join(again, ["trail", "day"])
    status = F.when(F.col("last.good"), "complete").when(F.col("last").isNotNull(), "failed").otherwise("missing")
    return wanted.select("trail", "day").join(known, ["trail", "day"], "left").select(
        "trail", "day", F.coalesce("responses", F.lit(0)).alias("responses"), status.alias("status"),
        "last.tmax", "last.wind_speed", "last.rain_in", "last.message")


def wanted_days(sites: DataFrame, first_day: str | dt.date, last_day: str | dt.date) -> DataFrame:
    """Every day of the range for every trail that weather can be requested for."""
    days = F.explode(F.sequence(as_date(first_day), as_date(last_day))).alias("day")
    return with_valid_place(sites).select("trail", "latitude", "longitude", days)


def backfill_observed_weather(spark: SparkSession, folder: str, first_day: str = "2023-08-29",
                              last_day: str = "2023-09-24", source: WeatherSource | None = None) -> DataFrame:
    """Observed weather of every trail and day of the range, with what became of its requests.

    Without a ``source`` the stored responses stand in for the service.
    """
    wanted = wanted_days(read_table(spark, folder, "trail_sites"), first_day, last_day)
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    source = source or stored_source(read_table(spark, folder, "day_summaries"))
    return backfill(wanted, source, f"{tables_root(spark)}/observed_weather/{tag}")


BACKFILL_OBSERVED_WEATHER_SQL = """
WITH w AS (
  SELECT trail, unnest(generate_series(DATE '2023-08-29', DATE '2023-09-24', INTERVAL 1 DAY))::DATE AS day
  FROM trail_sites
  WHERE NOT isnan(latitude::VARCHAR::DOUBLE) AND NOT isnan(longitude::VARCHAR::DOUBLE)
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
j AS (
  SELECT trail, try_strptime(summary_date, '%Y-%m-%d')::DATE AS day,
         row_number() OVER (PARTITION BY trail, summary_date ORDER BY fetched_at, summary_id) AS attempt,
         CASE WHEN json_valid(payload) THEN payload END AS j
  FROM day_summaries),
x AS (
  SELECT *, json_extract(j, '$.temperature.max')::DOUBLE AS tmax, json_extract(j, '$.wind.max.speed')::DOUBLE AS wind_speed,
         json_extract(j, '$.precipitation.total')::DOUBLE / 25.4 AS rain_in,
         coalesce(json_extract_string(j, '$.message'), 'Unknown error') AS message
  FROM j),
g AS (SELECT *, tmax IS NOT NULL AND wind_speed IS NOT NULL AND rain_in IS NOT NULL AS good FROM x),
f AS (SELECT trail, day, min(attempt) FILTER (WHERE good) AS first_good, max(attempt) AS attempts FROM g GROUP BY ALL)
SELECT w.trail AS trail, w.day AS day, coalesce(f.first_good, f.attempts, 0)::INT AS responses,
       CASE WHEN f.first_good IS NOT NULL THEN 'complete' WHEN f.attempts IS NOT NULL THEN 'failed' ELSE 'missing' END AS status,
       CASE WHEN good THEN tmax END AS tmax, CASE WHEN good THEN wind_speed END AS wind_speed,
       CASE WHEN good THEN rain_in END AS rain_in, CASE WHEN NOT good THEN message END AS message
FROM w LEFT JOIN f ON w.trail = f.trail AND w.day = f.day
LEFT JOIN g ON g.trail = w.trail AND g.day = w.day AND g.attempt = coalesce(f.first_good, f.attempts)
"""
