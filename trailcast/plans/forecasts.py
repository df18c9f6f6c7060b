"""Jobs over weather responses: parsing, scoring features, coverage and the
expected-rain rule checked against observed rain."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcast.functions.dates import as_date, on_day, until_day, utc_day
from trailcast.operators.metrics import roc_auc_by
from trailcast.operators.relational import newest_per_key, union_prefer
from trailcast.operators.rolling import rolling_columns
from trailcast.plans.predictions import _AUC_SQL
from trailcast.plans.sites import forecastable_sites
from trailcast.sources import payloads
from trailcast.sources.sinks import write_run_table
from trailcast.sources.tables import read_table

RUN_DAY = "2023-09-25"
HORIZON_DAYS = 8


def _forecasts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "forecast_payloads")


def _summaries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "day_summaries")


def parse_forecast_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten forecast responses; write parsed rows and rejects; return the parsed rows."""
    rows, rejects = payloads.parse_forecasts(_forecasts(spark, folder))
    _, stored = write_run_table(spark, rows, "forecast_entries")
    write_run_table(spark, rejects, "forecast_rejects")
    return stored


_FORECAST_ROWS_SQL = """
fj AS (
  SELECT fetch_id, trail, fetched_at,
         CASE WHEN json_valid(payload) THEN json_extract(payload, '$.daily') END AS daily
  FROM forecast_payloads),
fe AS (
  SELECT fetch_id, trail, fetched_at, unnest(from_json(daily, '[{"dt": "BIGINT", "temp": {"max": "DOUBLE"},
         "wind_speed": "DOUBLE", "pop": "DOUBLE", "rain": "DOUBLE"}]')) AS e
  FROM fj WHERE json_type(daily) = 'ARRAY'),
fr AS (
  SELECT fetch_id, trail, fetched_at,
         (to_timestamp(e.dt) AT TIME ZONE 'America/New_York')::DATE AS day,
         e.temp.max AS tmax, e.wind_speed AS wind_speed, e.pop AS pop,
         coalesce(e.rain, 0) / 25.4 AS rain_in
  FROM fe),
fx AS (
  SELECT *, CASE WHEN rain_in * (CASE WHEN pop > 1 THEN 1 ELSE pop END) < 0.01 THEN 0.0
                 ELSE rain_in * (CASE WHEN pop > 1 THEN 1 ELSE pop END) END AS expected_rain_in
  FROM fr)"""

PARSE_FORECAST_PAYLOADS_SQL = f"""
WITH {_FORECAST_ROWS_SQL}
SELECT * FROM fx
"""


NEWEST_FORECAST_SQL = f"""
WITH {_FORECAST_ROWS_SQL},
n AS (
  SELECT trail, day,
         arg_max({{'i': fetch_id, 'f': fetched_at, 't': tmax, 'w': wind_speed, 'p': pop, 'r': rain_in,
                  'e': expected_rain_in}}, {{'f': fetched_at, 'i': fetch_id}}) AS v
  FROM fx GROUP BY trail, day)
SELECT trail, day, v.i AS fetch_id, v.f AS fetched_at, v.t AS tmax, v.w AS wind_speed, v.p AS pop,
       v.r AS rain_in, v.e AS expected_rain_in
FROM n
"""


def newest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Per trail and forecast day, the entry of the newest fetch (ties: larger fetch id)."""
    rows, _ = payloads.parse_forecasts(forecasts)
    return newest_per_key(rows, ["trail", "day"], ["fetched_at", "fetch_id"],
                          ["fetch_id", "fetched_at", "tmax", "wind_speed", "pop", "rain_in",
                           "expected_rain_in"])


def parse_day_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Extract observed-day measures; write parsed rows and rejects; return the parsed rows."""
    rows, rejects = payloads.parse_day_summaries(_summaries(spark, folder))
    _, stored = write_run_table(spark, rows, "day_summary_rows")
    write_run_table(spark, rejects, "day_summary_rejects")
    return stored


def day_summary_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Observed-day responses lacking temperature, wind or precipitation, with the message."""
    return payloads.parse_day_summaries(_summaries(spark, folder))[1]


_SUMMARY_ROWS_SQL = """
sj AS (
  SELECT summary_id, trail, summary_date, fetched_at, payload,
         CASE WHEN json_valid(payload) THEN payload END AS j
  FROM day_summaries),
sx AS (
  SELECT *, json_extract(j, '$.temperature.max')::DOUBLE AS tmax,
         json_extract(j, '$.wind.max.speed')::DOUBLE AS wind_speed,
         json_extract(j, '$.precipitation.total')::DOUBLE AS total
  FROM sj),
sv AS (SELECT * FROM sx WHERE tmax IS NOT NULL AND wind_speed IS NOT NULL AND total IS NOT NULL)"""

PARSE_DAY_SUMMARIES_SQL = f"""
WITH {_SUMMARY_ROWS_SQL}
SELECT summary_id, trail, fetched_at, try_strptime(summary_date, '%Y-%m-%d')::DATE AS day,
       tmax, wind_speed, total / 25.4 AS rain_in
FROM sv
"""

DAY_SUMMARY_REJECTS_SQL = f"""
WITH {_SUMMARY_ROWS_SQL}
SELECT summary_id, trail, summary_date, fetched_at,
       coalesce(json_extract_string(j, '$.message'), 'Unknown error') AS message
FROM sx WHERE NOT (tmax IS NOT NULL AND wind_speed IS NOT NULL AND total IS NOT NULL)
"""


def observed_days(summaries: DataFrame) -> DataFrame:
    """Per trail and day, the newest valid observed-day row (ties: larger id)."""
    rows, _ = payloads.parse_day_summaries(summaries)
    return newest_per_key(rows, ["trail", "day"], ["fetched_at", "summary_id"])


def scoring_features(summaries: DataFrame, forecasts: DataFrame,
                     as_of: str | dt.date = RUN_DAY, past_days: int = 7) -> DataFrame:
    """Scoring features for ``as_of``.

    The ``past_days`` observed days before ``as_of`` (fetched by then; newest
    fetch wins) are stacked with the entries of the trail's newest forecast
    fetched on ``as_of``; an observed day beats a forecast day.  Rolling rain
    totals and the temperature mean run over both, and only then are past
    days dropped, so the first forecast days keep their history.
    """
    d = as_date(as_of)
    # filtered before any JSON is parsed
    asked = F.try_to_date("summary_date", "yyyy-MM-dd")
    rows, _ = payloads.parse_day_summaries(summaries.where(
        until_day("fetched_at", d) & (asked >= F.date_sub(d, past_days)) & (asked < d)))
    fc = forecasts.where(on_day("fetched_at", d))
    entries, _ = payloads.parse_forecasts(fc)
    return rolled_features(rows, entries, ["trail"]).where(F.col("day") >= d)


def rolled_features(observed: DataFrame, entries: DataFrame, keys: list[str]) -> DataFrame:
    """Features of every observed and forecast day, from the parsed responses known to each run.

    ``keys`` tell the runs apart: the trail, or the trail and the run date.
    """
    observed = newest_per_key(observed, [*keys, "day"], ["fetched_at", "summary_id"], ["rain_in", "tmax"])
    observed = observed.select(*keys, "day", F.col("rain_in").alias("rain"), "tmax")
    newest_fetch = newest_per_key(entries.select(*keys, "fetched_at", "fetch_id").distinct(),
                                  keys, ["fetched_at", "fetch_id"], ["fetch_id"])
    forecast = entries.join(newest_fetch, [*keys, "fetch_id"], "left_semi").select(
        *keys, "day", F.col("expected_rain_in").alias("rain"), "tmax")
    both = union_prefer([observed, forecast], [*keys, "day"])
    cols = {**rolling_columns(keys, "day", "rain", "sum", (3, 5), name="prcp"),
            **rolling_columns(keys, "day", "tmax", "avg", (5,))}
    feats = both.select(*keys, "day", F.col("rain").alias("prcp"),
                        *[c.alias(n) for n, c in cols.items()])
    return feats.select("day", *keys, *[F.coalesce(F.col(c), F.lit(0.0)).alias(c)
                                        for c in ["prcp", "prcp_3d", "prcp_5d", "tmax_5d"]])


def build_forecast_features(spark: SparkSession, folder: str, as_of: str = RUN_DAY) -> DataFrame:
    """Build the scoring features for ``as_of``, write them for this run and return them."""
    feats = scoring_features(_summaries(spark, folder), _forecasts(spark, folder), as_of)
    _, stored = write_run_table(spark, feats, "forecast_features")
    return stored


_FEATURES_SQL = f"""
{_SUMMARY_ROWS_SQL},
{_FORECAST_ROWS_SQL},
obs AS (
  SELECT trail, try_strptime(summary_date, '%Y-%m-%d')::DATE AS day,
         arg_max(total / 25.4, {{'f': fetched_at, 'i': summary_id}}) AS rain,
         arg_max(tmax, {{'f': fetched_at, 'i': summary_id}}) AS tmax
  FROM sv
  WHERE try_strptime(summary_date, '%Y-%m-%d')::DATE BETWEEN DATE '2023-09-25' - 7 AND DATE '2023-09-25' - 1
    AND (fetched_at AT TIME ZONE 'UTC')::DATE <= DATE '2023-09-25'
  GROUP BY ALL),
lf AS (
  SELECT trail, arg_max(fetch_id, {{'f': fetched_at, 'i': fetch_id}}) AS fetch_id
  FROM fx WHERE (fetched_at AT TIME ZONE 'UTC')::DATE = DATE '2023-09-25' GROUP BY trail),
fc AS (SELECT fx.trail, fx.day, fx.expected_rain_in AS rain, fx.tmax FROM fx JOIN lf USING (trail, fetch_id)),
u AS (
  SELECT * FROM obs
  UNION ALL
  SELECT * FROM fc WHERE NOT EXISTS (SELECT 1 FROM obs WHERE obs.trail = fc.trail AND obs.day = fc.day)),
r AS (
  SELECT day, trail, coalesce(rain, 0) AS prcp,
         coalesce(sum(rain) OVER (PARTITION BY trail ORDER BY day ROWS 2 PRECEDING), 0) AS prcp_3d,
         coalesce(sum(rain) OVER (PARTITION BY trail ORDER BY day ROWS 4 PRECEDING), 0) AS prcp_5d,
         coalesce(avg(tmax) OVER (PARTITION BY trail ORDER BY day ROWS 4 PRECEDING), 0) AS tmax_5d
  FROM u),
feat AS (SELECT * FROM r WHERE day >= DATE '2023-09-25')"""

BUILD_FORECAST_FEATURES_SQL = f"""
WITH {_FEATURES_SQL}
SELECT * FROM feat
"""


def coverage(sites: DataFrame, feats: DataFrame, as_of: str | dt.date = RUN_DAY,
             horizon: int = HORIZON_DAYS) -> DataFrame:
    """Per forecastable trail: feature rows, first and last day and whether every
    day of the horizon is present."""
    d = as_date(as_of)
    in_range = F.col("day").between(d, F.date_add(d, horizon - 1))
    per = feats.groupBy("trail").agg(
        F.count(F.lit(1)).alias("days"), F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count_distinct(F.when(in_range, F.col("day"))).alias("_in"))
    joined = forecastable_sites(sites).select("trail").join(per, "trail", "left")
    return joined.select("trail", F.coalesce("days", F.lit(0)).cast("bigint").alias("days"),
                         "first_day", "last_day",
                         (F.coalesce(F.col("_in"), F.lit(0)) == horizon).alias("complete"))


def forecast_coverage(spark: SparkSession, folder: str, as_of: str = RUN_DAY) -> DataFrame:
    """Whether each forecastable trail has scoring features for the whole horizon."""
    feats = scoring_features(_summaries(spark, folder), _forecasts(spark, folder), as_of)
    return coverage(read_table(spark, folder, "trail_sites"), feats, as_of)


FORECAST_COVERAGE_SQL = f"""
WITH {_FEATURES_SQL},
per AS (SELECT trail, count(*) AS days, min(day) AS first_day, max(day) AS last_day,
               count(DISTINCT day) FILTER (WHERE day BETWEEN DATE '2023-09-25' AND DATE '2023-09-25' + 7) AS n_in
        FROM feat GROUP BY trail)
SELECT s.trail, coalesce(days, 0)::BIGINT AS days, first_day, last_day, coalesce(n_in, 0) = 8 AS complete
FROM trail_sites s LEFT JOIN per ON s.trail = per.trail
WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL
"""


def rain_error(forecasts: DataFrame, summaries: DataFrame) -> DataFrame:
    """Forecast and chance-weighted rain against the later observed rain, per
    trail, day and lead (newest fetch per lead)."""
    entries, _ = payloads.parse_forecasts(forecasts)
    entries = entries.withColumn(
        "lead_days", F.date_diff(F.col("day"), utc_day("fetched_at")).cast("int"))
    newest = newest_per_key(entries, ["trail", "day", "lead_days"], ["fetched_at", "fetch_id"],
                            ["rain_in", "expected_rain_in", "pop"])
    observed = observed_days(summaries).select(
        "trail", "day", F.col("rain_in").alias("observed_rain_in"))
    joined = newest.join(observed, ["trail", "day"], "inner")
    return joined.select(
        "trail", "day", "lead_days", F.col("rain_in").alias("forecast_rain_in"),
        "expected_rain_in", "pop", "observed_rain_in",
        (F.col("expected_rain_in") - F.col("observed_rain_in")).alias("error"))


def forecast_rain_error(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the expected-rain rule against observed rain, by forecast lead."""
    return rain_error(_forecasts(spark, folder), _summaries(spark, folder))


FORECAST_RAIN_ERROR_SQL = f"""
WITH {_SUMMARY_ROWS_SQL},
{_FORECAST_ROWS_SQL},
fl AS (
  SELECT trail, day, date_diff('day', (fetched_at AT TIME ZONE 'UTC')::DATE, day)::INT AS lead_days,
         arg_max({{'r': rain_in, 'e': expected_rain_in, 'p': pop}}, {{'f': fetched_at, 'i': fetch_id}}) AS v
  FROM fx GROUP BY ALL),
ob AS (
  SELECT trail, try_strptime(summary_date, '%Y-%m-%d')::DATE AS day,
         arg_max(total / 25.4, {{'f': fetched_at, 'i': summary_id}}) AS observed_rain_in
  FROM sv GROUP BY ALL)
SELECT fl.trail, fl.day, lead_days, v.r AS forecast_rain_in, v.e AS expected_rain_in, v.p AS pop,
       observed_rain_in, v.e - observed_rain_in AS error
FROM fl JOIN ob ON fl.trail = ob.trail AND fl.day = ob.day
"""


WET_DAY_INCHES = 0.1


def skill_by_lead(errors: DataFrame, wet: float = WET_DAY_INCHES) -> DataFrame:
    """Per forecast lead: compared days, share observed wet (rain of ``wet`` inches or
    more), mean absolute error of expected rain, and ROC AUC of expected rain
    against wet days (exact, ties half)."""
    rows = errors.withColumn("wet", (F.col("observed_rain_in") >= wet).cast("int"))
    rows = rows.where(F.col("expected_rain_in").isNotNull())
    stats = rows.groupBy("lead_days").agg(
        F.count(F.lit(1)).alias("days"), F.avg("wet").alias("wet_share"),
        F.avg(F.abs("error")).alias("mean_abs_error"))
    auc = roc_auc_by(rows.withColumn("_score", F.col("expected_rain_in") / F.lit(10.0)),
                     ["lead_days"], "wet", "_score")
    return stats.join(auc.select("lead_days", "roc_auc"), "lead_days", "left")


def forecast_skill_by_lead(spark: SparkSession, folder: str) -> DataFrame:
    """How well the chance-weighted forecast rain ranks wet days, by days ahead."""
    return skill_by_lead(rain_error(_forecasts(spark, folder), _summaries(spark, folder)))


FORECAST_SKILL_BY_LEAD_SQL = f"""
WITH e AS ({FORECAST_RAIN_ERROR_SQL}),
j AS (SELECT lead_days, expected_rain_in AS p, (observed_rain_in >= 0.1)::INT AS label, error
      FROM e WHERE expected_rain_in IS NOT NULL),
{_AUC_SQL.format(k="lead_days")},
s AS (SELECT lead_days, count(*)::BIGINT AS days, avg(label) AS wet_share,
             avg(abs(error)) AS mean_abs_error FROM j GROUP BY lead_days)
SELECT s.lead_days, days, wet_share, mean_abs_error,
       CASE WHEN positives * negatives > 0 THEN coalesce(wins, 0) / (positives * negatives) END AS roc_auc
FROM s JOIN cnt c ON s.lead_days = c.lead_days LEFT JOIN auc a ON s.lead_days = a.lead_days
"""
