"""Declared schemas of the raw tables the jobs read.

Readers bind these by column name, so a file with extra columns or another
column order still loads, and a missing column fails early.
"""

from pyspark.sql import types as T

TRAIL_SITES = T.StructType([
    T.StructField("trail", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("opened_on", T.DateType()),
])

TRAIL_POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("trail", T.StringType()),
    T.StructField("posted_at", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("note", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

STATION_DAILY = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("obs_date", T.DateType()),
    T.StructField("awnd", T.DoubleType()),
    T.StructField("prcp", T.DoubleType()),
    T.StructField("snow", T.DoubleType()),
    T.StructField("tavg", T.DoubleType()),
    T.StructField("tmax", T.DoubleType()),
    T.StructField("tmin", T.DoubleType()),
])

STATION_SITES = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

FORECAST_PAYLOADS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("trail", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

DAY_SUMMARIES = T.StructType([
    T.StructField("summary_id", T.LongType()),
    T.StructField("trail", T.StringType()),
    T.StructField("summary_date", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

PREDICTION_HISTORY = T.StructType([
    T.StructField("trail", T.StringType()),
    T.StructField("forecast_day", T.DateType()),
    T.StructField("chance_open", T.DoubleType()),
    T.StructField("run_ts", T.TimestampNTZType()),
    T.StructField("run_date", T.DateType()),
])

# JSON layout of one forecast response: a daily array of 8 entries.
FORECAST_JSON = T.StructType([
    T.StructField("timezone", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("daily", T.ArrayType(T.StructType([
        T.StructField("dt", T.LongType()),
        T.StructField("temp", T.StructType([T.StructField("max", T.DoubleType())])),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("pop", T.DoubleType()),
        T.StructField("rain", T.DoubleType()),
    ]))),
])

# JSON layout of one observed-day response.
DAY_SUMMARY_JSON = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("temperature", T.StructType([T.StructField("max", T.DoubleType())])),
    T.StructField("wind", T.StructType([
        T.StructField("max", T.StructType([T.StructField("speed", T.DoubleType())])),
    ])),
    T.StructField("precipitation", T.StructType([T.StructField("total", T.DoubleType())])),
    T.StructField("message", T.StringType()),
])

RAW_TABLES = {
    "trail_sites": TRAIL_SITES,
    "trail_posts": TRAIL_POSTS,
    "station_daily": STATION_DAILY,
    "station_sites": STATION_SITES,
    "forecast_payloads": FORECAST_PAYLOADS,
    "day_summaries": DAY_SUMMARIES,
    "prediction_history": PREDICTION_HISTORY,
}
