"""Jobs over daily station weather: ingest, completeness, coverage and rolling features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailcast.operators.quality import (is_missing, missing_day_runs, null_counts,
                                         null_counts_by, pick_min)
from trailcast.operators.relational import rows_at_latest
from trailcast.operators.rolling import rolling_columns
from trailcast.sources.sinks import write_run_table
from trailcast.sources.tables import read_table, with_nan_as_null

MEASURES = ["awnd", "prcp", "snow", "tavg", "tmax", "tmin"]
# Measures judged when choosing a station (average temperature and minimum are not used).
COMPLETENESS_MEASURES = ["awnd", "prcp", "snow", "tmax"]


def distinct_station_rows(station_daily: DataFrame) -> DataFrame:
    """One row per (station, obs_date), NaN read as NULL.

    Repeated rows are copies; should two rows of one station and day still
    differ, the one with the fewest missing measures wins, then the larger
    values in column order, so the pick never depends on row order.
    """
    rows = with_nan_as_null(station_daily)
    low = F.lit(-1.0e308)
    missing = sum((F.col(m).isNull().cast("int") for m in MEASURES[1:]),
                  F.col(MEASURES[0]).isNull().cast("int"))
    order = F.struct(-missing, F.coalesce("name", F.lit("")),
                     *[F.coalesce(F.col(m), low) for m in MEASURES])
    cols = ["name"] + MEASURES
    best = rows.groupBy("station", "obs_date").agg(
        F.max_by(F.struct(*cols), order).alias("_r"))
    return best.select("station", "_r.name", "obs_date", *[f"_r.{m}" for m in MEASURES])


def _stations(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_station_rows(read_table(spark, folder, "station_daily"))


_DISTINCT_SQL = """
sn AS (
  SELECT station, name, obs_date,
         CASE WHEN isnan(awnd::VARCHAR::DOUBLE) THEN NULL ELSE awnd END AS awnd,
         CASE WHEN isnan(prcp::VARCHAR::DOUBLE) THEN NULL ELSE prcp END AS prcp,
         CASE WHEN isnan(snow::VARCHAR::DOUBLE) THEN NULL ELSE snow END AS snow,
         CASE WHEN isnan(tavg::VARCHAR::DOUBLE) THEN NULL ELSE tavg END AS tavg,
         CASE WHEN isnan(tmax::VARCHAR::DOUBLE) THEN NULL ELSE tmax END AS tmax,
         CASE WHEN isnan(tmin::VARCHAR::DOUBLE) THEN NULL ELSE tmin END AS tmin
  FROM station_daily),
sk AS (
  SELECT *, {'m': -((awnd IS NULL)::INT + (prcp IS NULL)::INT + (snow IS NULL)::INT
                    + (tavg IS NULL)::INT + (tmax IS NULL)::INT + (tmin IS NULL)::INT),
             'n': coalesce(name, ''), 'a': coalesce(awnd, -1e308), 'p': coalesce(prcp, -1e308),
             's': coalesce(snow, -1e308), 'v': coalesce(tavg, -1e308),
             'x': coalesce(tmax, -1e308), 'i': coalesce(tmin, -1e308)} AS k
  FROM sn),
sr AS (
  SELECT station, obs_date,
         arg_max({'name': name, 'awnd': awnd, 'prcp': prcp, 'snow': snow, 'tavg': tavg,
                  'tmax': tmax, 'tmin': tmin}, k) AS r
  FROM sk GROUP BY station, obs_date),
sd AS (
  SELECT station, r.name AS name, obs_date, r.awnd AS awnd, r.prcp AS prcp, r.snow AS snow,
         r.tavg AS tavg, r.tmax AS tmax, r.tmin AS tmin
  FROM sr)"""


def weather_table(station_daily: DataFrame) -> DataFrame:
    """Distinct station rows with ``missing``, the number of NULL measures (0 to 6)."""
    rows = distinct_station_rows(station_daily)
    missing = sum((F.col(m).isNull().cast("int") for m in MEASURES[1:]),
                  F.col(MEASURES[0]).isNull().cast("int"))
    return rows.withColumn("missing", missing.cast("int"))


def ingest_station_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Read station weather with its declared schema, write this run's weather table, return it."""
    _, stored = write_run_table(spark, weather_table(read_table(spark, folder, "station_daily")),
                                "station_weather")
    return stored


INGEST_STATION_DAILY_SQL = f"""
WITH {_DISTINCT_SQL}
SELECT *, ((awnd IS NULL)::INT + (prcp IS NULL)::INT + (snow IS NULL)::INT
           + (tavg IS NULL)::INT + (tmax IS NULL)::INT + (tmin IS NULL)::INT)::INT AS missing
FROM sd
"""


def station_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of the station table, over distinct rows."""
    rows = _stations(spark, folder)
    return null_counts(rows, ["station", "name", "obs_date"] + MEASURES)


STATION_NULL_COUNTS_SQL = f"""
WITH {_DISTINCT_SQL}
SELECT column_name, nulls, (SELECT count(*) FROM sd)::BIGINT AS rows FROM (
  SELECT 'station' AS column_name, count(*) FILTER (WHERE station IS NULL)::BIGINT AS nulls FROM sd
  UNION ALL SELECT 'name', count(*) FILTER (WHERE name IS NULL) FROM sd
  UNION ALL SELECT 'obs_date', count(*) FILTER (WHERE obs_date IS NULL) FROM sd
  UNION ALL SELECT 'awnd', count(*) FILTER (WHERE awnd IS NULL) FROM sd
  UNION ALL SELECT 'prcp', count(*) FILTER (WHERE prcp IS NULL) FROM sd
  UNION ALL SELECT 'snow', count(*) FILTER (WHERE snow IS NULL) FROM sd
  UNION ALL SELECT 'tavg', count(*) FILTER (WHERE tavg IS NULL) FROM sd
  UNION ALL SELECT 'tmax', count(*) FILTER (WHERE tmax IS NULL) FROM sd
  UNION ALL SELECT 'tmin', count(*) FILTER (WHERE tmin IS NULL) FROM sd)
"""


def station_completeness(rows: DataFrame) -> DataFrame:
    """Per station: name, distinct rows and NULL counts of the judged measures with their total."""
    return null_counts_by(rows, "station", COMPLETENESS_MEASURES,
                          extra=[F.min("name").alias("name")])


def station_null_counts_by_station(spark: SparkSession, folder: str) -> DataFrame:
    """Missing wind, rain, snow and maximum temperature per station, with the total."""
    return station_completeness(_stations(spark, folder)).select(
        "station", "name", "rows", "awnd_nulls", "prcp_nulls", "snow_nulls", "tmax_nulls",
        "total_nulls")


STATION_NULL_COUNTS_BY_STATION_SQL = f"""
WITH {_DISTINCT_SQL}
SELECT station, min(name) AS name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE awnd IS NULL)::BIGINT AS awnd_nulls,
       count(*) FILTER (WHERE prcp IS NULL)::BIGINT AS prcp_nulls,
       count(*) FILTER (WHERE snow IS NULL)::BIGINT AS snow_nulls,
       count(*) FILTER (WHERE tmax IS NULL)::BIGINT AS tmax_nulls,
       (count(*) FILTER (WHERE awnd IS NULL) + count(*) FILTER (WHERE prcp IS NULL)
        + count(*) FILTER (WHERE snow IS NULL) + count(*) FILTER (WHERE tmax IS NULL))::BIGINT AS total_nulls
FROM sd GROUP BY station
"""


def most_complete(rows: DataFrame, latest_only: bool = False) -> DataFrame:
    """The station with the fewest NULLs among the judged measures.

    Judged on all its rows, or with ``latest_only`` on its row of the table's
    latest day.  Ties go to the smallest name, then the smallest station id.
    The pick is an aggregate (``min_by``), never a global sort.
    """
    if latest_only:
        rows = rows_at_latest(rows, "obs_date")
        per = rows.select(
            "station", "name", "obs_date",
            sum((is_missing(rows, m).cast("bigint") for m in COMPLETENESS_MEASURES[1:]),
                is_missing(rows, COMPLETENESS_MEASURES[0]).cast("bigint")).alias("total_nulls"))
    else:
        per = station_completeness(rows).select(
            "station", "name", F.col("rows").alias("days"), "total_nulls")
    return pick_min(per, [F.col("total_nulls"), F.col("name"), F.col("station")])


def most_complete_station(spark: SparkSession, folder: str) -> DataFrame:
    """The most complete station over its whole history."""
    return most_complete(_stations(spark, folder))


MOST_COMPLETE_STATION_SQL = f"""
WITH {_DISTINCT_SQL},
per AS (SELECT station, min(name) AS name, count(*)::BIGINT AS days,
               (count(*) FILTER (WHERE awnd IS NULL) + count(*) FILTER (WHERE prcp IS NULL)
                + count(*) FILTER (WHERE snow IS NULL)
                + count(*) FILTER (WHERE tmax IS NULL))::BIGINT AS total_nulls
        FROM sd GROUP BY station)
SELECT * FROM per ORDER BY total_nulls, name, station LIMIT 1
"""


def most_complete_station_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The most complete station on the latest observation day."""
    return most_complete(_stations(spark, folder), latest_only=True)


MOST_COMPLETE_STATION_LATEST_SQL = f"""
WITH {_DISTINCT_SQL}
SELECT station, name, obs_date,
       ((awnd IS NULL)::INT + (prcp IS NULL)::INT + (snow IS NULL)::INT + (tmax IS NULL)::INT)::BIGINT
         AS total_nulls
FROM sd WHERE obs_date = (SELECT max(obs_date) FROM sd)
ORDER BY total_nulls, name, station LIMIT 1
"""


def station_rows_at_latest(spark: SparkSession, folder: str) -> DataFrame:
    """All station observations on the table's most recent day."""
    return rows_at_latest(_stations(spark, folder), "obs_date")


STATION_ROWS_AT_LATEST_SQL = f"""
WITH {_DISTINCT_SQL}
SELECT * FROM sd WHERE obs_date = (SELECT max(obs_date) FROM sd)
"""


def date_coverage(station_daily: DataFrame) -> DataFrame:
    """Per station: first and last day, distinct observed days and missing days in that range."""
    per = station_daily.groupBy("station").agg(
        F.min("name").alias("name"), F.min("obs_date").alias("first_day"),
        F.max("obs_date").alias("last_day"), F.count_distinct("obs_date").alias("days"))
    span = F.date_diff(F.col("last_day"), F.col("first_day")) + 1
    return per.withColumn("missing_days", (span - F.col("days")).cast("bigint"))


def station_date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Observation range and day counts per station."""
    return date_coverage(read_table(spark, folder, "station_daily"))


STATION_DATE_BOUNDS_SQL = """
SELECT station, min(name) AS name, min(obs_date) AS first_day, max(obs_date) AS last_day,
       count(DISTINCT obs_date)::BIGINT AS days,
       (date_diff('day', min(obs_date), max(obs_date)) + 1 - count(DISTINCT obs_date))::BIGINT AS missing_days
FROM station_daily GROUP BY station
"""


def station_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing observation days per station."""
    present = read_table(spark, folder, "station_daily").select("station", "obs_date").distinct()
    return missing_day_runs(present, "station", "obs_date")


STATION_COVERAGE_GAPS_SQL = """
WITH d AS (SELECT DISTINCT station, obs_date FROM station_daily),
n AS (SELECT station, obs_date, lead(obs_date) OVER (PARTITION BY station ORDER BY obs_date) AS nxt FROM d)
SELECT station, obs_date + 1 AS gap_start, nxt - 1 AS gap_end,
       (date_diff('day', obs_date, nxt) - 1)::INT AS gap_days
FROM n WHERE date_diff('day', obs_date, nxt) > 1
"""


def station_rolling(rows: DataFrame, windows=(2, 3, 5)) -> DataFrame:
    """Trailing row-frame rain totals and temperature means per station."""
    cols = {**rolling_columns("station", "obs_date", "prcp", "sum", windows),
            **rolling_columns("station", "obs_date", "tmax", "avg", windows)}
    return rows.select("station", "obs_date", *[c.alias(n) for n, c in cols.items()])


def rolling_station_features(spark: SparkSession, folder: str) -> DataFrame:
    """The model's rolling features for every station."""
    return station_rolling(_stations(spark, folder))


ROLLING_STATION_FEATURES_SQL = f"""
WITH {_DISTINCT_SQL}
SELECT station, obs_date,
  sum(prcp) OVER (PARTITION BY station ORDER BY obs_date ROWS 1 PRECEDING) AS prcp_2d,
  sum(prcp) OVER (PARTITION BY station ORDER BY obs_date ROWS 2 PRECEDING) AS prcp_3d,
  sum(prcp) OVER (PARTITION BY station ORDER BY obs_date ROWS 4 PRECEDING) AS prcp_5d,
  avg(tmax) OVER (PARTITION BY station ORDER BY obs_date ROWS 1 PRECEDING) AS tmax_2d,
  avg(tmax) OVER (PARTITION BY station ORDER BY obs_date ROWS 2 PRECEDING) AS tmax_3d,
  avg(tmax) OVER (PARTITION BY station ORDER BY obs_date ROWS 4 PRECEDING) AS tmax_5d
FROM sd
"""


def wettest_days(rows: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` wettest days per station (ties: later day first)."""
    w = Window.partitionBy("station").orderBy(F.col("prcp").desc(), F.col("obs_date").desc())
    ranked = rows.where(F.col("prcp").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "station", F.col("rank").cast("int").alias("rank"), "obs_date", "prcp")


def wettest_station_days(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The three wettest observation days of each station."""
    return wettest_days(_stations(spark, folder), k)


WETTEST_STATION_DAYS_SQL = f"""
WITH {_DISTINCT_SQL},
r AS (SELECT station, obs_date, prcp,
             row_number() OVER (PARTITION BY station ORDER BY prcp DESC, obs_date DESC) AS rank
      FROM sd WHERE prcp IS NOT NULL)
SELECT station, rank::INT AS rank, obs_date, prcp FROM r WHERE rank <= 3
"""


def wet_day_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of wet-day rain per station.

    ``percentile_approx`` keeps a bounded summary per group (rank error about
    ``1 / accuracy``) that merges map-side, so no group is ever collected.
    """
    wet = rows.where(F.col("prcp") > 0)
    q = F.percentile_approx("prcp", [0.5, 0.9, 0.99], accuracy)
    out = wet.groupBy("station").agg(F.count(F.lit(1)).alias("wet_days"), q.alias("_q"))
    return out.select("station", "wet_days", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def station_precip_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate wet-day rain percentiles per station."""
    return wet_day_quantiles(_stations(spark, folder))


def daily_best_station(rows: DataFrame) -> DataFrame:
    """Per observation day, the reporting station with the fewest NULLs among the
    judged measures (ties: smallest name, then station id), with its rain and
    maximum temperature.  One aggregate per day, no global sort."""
    nulls = sum((F.col(m).isNull().cast("int") for m in COMPLETENESS_MEASURES[1:]),
                F.col(COMPLETENESS_MEASURES[0]).isNull().cast("int"))
    per = rows.select("obs_date", "station", "name", "prcp", "tmax", nulls.alias("nulls"))
    best = per.groupBy("obs_date").agg(
        F.count(F.lit(1)).alias("stations"),
        F.min_by(F.struct("station", "name", "nulls", "prcp", "tmax"),
                 F.struct("nulls", "name", "station")).alias("_b"))
    return best.select("obs_date", "stations", "_b.station", "_b.name",
                       F.col("_b.nulls").cast("int").alias("nulls"), "_b.prcp", "_b.tmax")


def fallback_station_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """The most complete reporting station of each day: the source for days the
    training station misses."""
    return daily_best_station(_stations(spark, folder))


FALLBACK_STATION_BY_DAY_SQL = f"""
WITH {_DISTINCT_SQL},
n AS (SELECT *, ((awnd IS NULL)::INT + (prcp IS NULL)::INT + (snow IS NULL)::INT
                 + (tmax IS NULL)::INT) AS nulls FROM sd),
b AS (
  SELECT obs_date, count(*)::BIGINT AS stations,
         arg_min({{'station': station, 'name': name, 'nulls': nulls, 'prcp': prcp, 'tmax': tmax}},
                 {{'n': nulls, 'm': name, 's': station}}) AS r
  FROM n GROUP BY obs_date)
SELECT obs_date, stations, r.station AS station, r.name AS name, r.nulls::INT AS nulls,
       r.prcp AS prcp, r.tmax AS tmax
FROM b
"""
