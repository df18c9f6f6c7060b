"""The three streams: newest prediction, daily last status, newest forecast.

Each keeps state only for days that rows may still change.  A day is forgotten once the
newest day seen lies ``late_days`` after it; its result stays in the stored table, and rows
that come later still are left out.  None keeps every day.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trailcast.functions.labels import status_label
from trailcast.operators.panel import latest_non_null, valid_posts
from trailcast.schemas import RAW_TABLES
from trailcast.session import prepare, run_dir
from trailcast.sources import payloads
from trailcast.sources.keyed import KeyedTable
from trailcast.sources.tables import table_path


# Posts come up to 41 days after their day, and runs predict a day from 7 days before it;
# the rest allows for files that arrive out of order.
LATE_DAYS = 60


def read_stream(spark: SparkSession, folder: str, name: str,
                max_files: int | None = None) -> DataFrame:
    """Read table ``name`` of ``folder`` as a stream with its declared schema.

    The table's files (``<name>.parquet``, a file or folder) are picked up as
    they appear; a single file is watched through its folder with a name
    filter.
    """
    prepare(spark)
    path = table_path(folder, name)
    reader = spark.readStream.schema(RAW_TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(place).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def run_to_table(updates: DataFrame, table: KeyedTable, checkpoint: str) -> StreamingQuery:
    """Run the aggregation ``updates`` (update mode) until the input is drained,
    merging each micro-batch's changed keys into ``table``; return the finished query.

    The batch id tags the merged rows, so a batch replayed after a restart
    rewrites the same versions.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id)

    query = (updates.writeStream.outputMode("update").foreachBatch(merge)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def _with_watermark(df: DataFrame, day_col: str, late_days: int | None) -> DataFrame:
    if late_days is None:
        return df
    return (df.withColumn("_event", F.col(day_col).cast("timestamp"))
            .withWatermark("_event", f"{late_days} days"))


# ---------------------------------------------------------------- predictions

def newest_prediction_updates(history: DataFrame, late_days: int | None = LATE_DAYS) -> DataFrame:
    """Streaming aggregate: newest prediction per trail and forecast day (NaN kept;
    a number beats NaN within one run)."""
    rows = _with_watermark(history, "forecast_day", late_days)
    keys = ["trail", "forecast_day"] + (["_event"] if late_days is not None else [])
    order = F.struct("run_ts", ~F.isnan("chance_open"), "chance_open")
    agg = rows.groupBy(*keys).agg(
        F.max_by(F.struct("chance_open", "run_ts", "run_date"), order).alias("_r"))
    return agg.select("trail", "forecast_day", "_r.chance_open", "_r.run_ts", "_r.run_date")


def current_predictions_stream(spark: SparkSession, folder: str, late_days: int | None = LATE_DAYS,
                               out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Keep the newest prediction per trail and day from the history read as a stream;
    return the stored table once the stream has caught up.

    ``out`` holds the stored table and the stream checkpoint (a new run folder
    by default); running again with the same ``out`` resumes where the last
    run stopped.
    """
    out = out or run_dir(spark, "current_predictions")
    table = KeyedTable(spark, out + "/table", ["trail", "forecast_day"])
    run_to_table(newest_prediction_updates(read_stream(spark, folder, "prediction_history", max_files),
                                           late_days),
                 table, out + "/checkpoint")
    return table.current_or_empty(
        "trail string, forecast_day date, chance_open double, run_ts timestamp_ntz, run_date date")


# ---------------------------------------------------------------- posts

def last_status_updates(posts: DataFrame, late_days: int | None = LATE_DAYS) -> DataFrame:
    """Streaming aggregate: per trail and post day, the last non-null status and
    the distinct post count.  Re-delivered posts are dropped by id first (state
    keeps seen ids), so each post counts once across repeats and restarts."""
    valid = valid_posts(posts)
    if late_days is not None:
        # a post dated far ahead by mistake must not end the time of the others
        in_time = F.col("day") <= F.date_add(F.to_date("received_at"), late_days)
        valid = _with_watermark(valid.withColumn("_dated", F.when(in_time, F.col("day"))), "_dated", late_days)
    dedupe = ["post_id", "day"] + (["_event"] if late_days is not None else [])
    once = valid.dropDuplicates(dedupe)
    keys = ["trail", "day"] + (["_event"] if late_days is not None else [])
    agg = once.groupBy(*keys).agg(latest_non_null("status", "tod", "post_id").alias("last_status"),
                                  F.count(F.lit(1)).alias("posts"))
    return agg.select("trail", "day", "last_status", status_label("last_status").alias("label"),
                      "posts")


def daily_status_stream(spark: SparkSession, folder: str, late_days: int | None = LATE_DAYS,
                        out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Keep each trail's last status per day from the post feed read as a stream."""
    out = out or run_dir(spark, "daily_status_stream")
    table = KeyedTable(spark, out + "/table", ["trail", "day"])
    run_to_table(last_status_updates(read_stream(spark, folder, "trail_posts", max_files), late_days),
                 table, out + "/checkpoint")
    return table.current_or_empty("trail string, day date, last_status string, label int, posts bigint")


# ---------------------------------------------------------------- forecasts

def newest_forecast_updates(raw: DataFrame, late_days: int | None = LATE_DAYS) -> DataFrame:
    """Streaming aggregate: per trail and forecast day, the entry of the newest
    fetch (ties: larger fetch id).  Error and null responses add nothing."""
    rows, _ = payloads.parse_forecasts(raw)
    rows = _with_watermark(rows, "day", late_days)
    keys = ["trail", "day"] + (["_event"] if late_days is not None else [])
    fields = ["fetch_id", "fetched_at", "tmax", "wind_speed", "pop", "rain_in", "expected_rain_in"]
    agg = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*fields), F.struct("fetched_at", "fetch_id")).alias("_r"))
    return agg.select("trail", "day", *[F.col(f"_r.{c}").alias(c) for c in fields])


def forecast_payload_stream(spark: SparkSession, folder: str, late_days: int | None = LATE_DAYS,
                            out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Keep the newest forecast per trail and day from the responses read as a stream."""
    out = out or run_dir(spark, "forecast_stream")
    table = KeyedTable(spark, out + "/table", ["trail", "day"])
    run_to_table(newest_forecast_updates(read_stream(spark, folder, "forecast_payloads", max_files),
                                         late_days),
                 table, out + "/checkpoint")
    return table.current_or_empty(
        "trail string, day date, fetch_id bigint, fetched_at timestamp, tmax double, wind_speed double, "
        "pop double, rain_in double, expected_rain_in double")
