"""Jobs over the trail registry."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcast.functions.dates import as_date
from trailcast.sources.sinks import write_run_table
from trailcast.sources.tables import BOM, read_table, with_nan_as_null


def site_table(sites: DataFrame) -> DataFrame:
    """Registry rows with a stray byte-order mark removed from the name and
    ``forecastable``: both coordinates present and in range."""
    sites = with_nan_as_null(sites, ["latitude", "longitude"])
    lat, lon = F.col("latitude"), F.col("longitude")
    ok = (lat.isNotNull() & lon.isNotNull() & lat.between(-90, 90) & lon.between(-180, 180))
    return sites.select(
        F.regexp_replace("trail", "^" + BOM, "").alias("trail"), "latitude", "longitude",
        "opened_on", F.coalesce(ok, F.lit(False)).alias("forecastable"))


def ingest_trail_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Read the registry with its declared schema, write this run's site table, return it."""
    _, stored = write_run_table(spark, site_table(read_table(spark, folder, "trail_sites")),
                                "trail_sites")
    return stored


INGEST_TRAIL_SITES_SQL = """
SELECT regexp_replace(trail, '^' || chr(65279), '') AS trail,
       CASE WHEN isnan(latitude::VARCHAR::DOUBLE) THEN NULL ELSE latitude END AS latitude,
       CASE WHEN isnan(longitude::VARCHAR::DOUBLE) THEN NULL ELSE longitude END AS longitude,
       opened_on,
       coalesce(latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude::VARCHAR::DOUBLE)
                AND NOT isnan(longitude::VARCHAR::DOUBLE) AND latitude BETWEEN -90 AND 90
                AND longitude BETWEEN -180 AND 180, false) AS forecastable
FROM trail_sites
"""


def forecastable_sites(sites: DataFrame) -> DataFrame:
    """Registry trails with both coordinates present: the ones weather is fetched for."""
    return sites.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def request_plan(sites: DataFrame, as_of: str | dt.date, past_days: int = 7) -> DataFrame:
    """One forecast request per forecastable trail for ``as_of`` and one observed-day
    request for each of the ``past_days`` days before it."""
    d = as_date(as_of)
    kinds = F.array(
        F.struct(F.lit("forecast").alias("kind"), F.lit(0).alias("back")),
        *[F.struct(F.lit("day_summary").alias("kind"), F.lit(i).alias("back"))
          for i in range(1, past_days + 1)])
    req = forecastable_sites(sites).select("trail", "latitude", "longitude",
                                           F.inline(kinds))
    return req.select("trail", "kind", F.date_sub(d, F.col("back")).alias("day"),
                      "latitude", "longitude")


def weather_request_plan(spark: SparkSession, folder: str, as_of: str = "2023-09-25") -> DataFrame:
    """The weather requests of the daily run for ``as_of``."""
    return request_plan(read_table(spark, folder, "trail_sites"), as_of)


WEATHER_REQUEST_PLAN_SQL = """
SELECT trail, 'forecast' AS kind, DATE '2023-09-25' AS day, latitude, longitude
FROM trail_sites WHERE latitude IS NOT NULL AND longitude IS NOT NULL
UNION ALL
SELECT trail, 'day_summary', (DATE '2023-09-25' - b::INT)::DATE, latitude, longitude
FROM trail_sites, range(1, 8) t(b) WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""
