"""Edge cases on small tables built here (all rows are invented for the tests)."""

import datetime as dt
import math

from pyspark.sql import functions as F

from trailcast.functions.labels import status_label
from trailcast.functions.weather import expected_precip, total_precip
from trailcast.operators import panel as P
from trailcast.operators.quality import day_runs, missing_day_runs
from trailcast.operators.relational import union_prefer
from trailcast.operators.rolling import rolling_sum
from trailcast.plans.predictions import newest_predictions, outlook
from trailcast.plans.stations import most_complete
from trailcast.sources import payloads

POSTS = "post_id bigint, trail string, posted_at string, status string"


def d(s):
    return dt.date.fromisoformat(s)


def test_day_takes_last_post_and_carries_forward(spark):
    posts = spark.createDataFrame([
        (1, "A", "2023-01-01 08:00:00", "open"),
        (2, "A", "2023-01-01 17:00:00", "closed"),
        (3, "B", "2023-01-03 09:00:00", "open"),
    ], POSTS)
    rows = {(r.trail, r.day): r for r in P.daily_status_panel(posts).collect()}
    assert rows[("A", d("2023-01-01"))].status == "closed"
    assert rows[("A", d("2023-01-02"))].status == "closed"
    assert rows[("A", d("2023-01-02"))].posts == 0
    assert rows[("A", d("2023-01-01"))].posts == 2
    # B starts on its own first day: no status leaks from A.
    assert ("B", d("2023-01-01")) not in rows and ("B", d("2023-01-02")) not in rows
    assert rows[("B", d("2023-01-03"))].label == 1
    assert rows[("A", d("2023-01-03"))].label == 0


def test_null_status_does_not_erase_the_day(spark):
    posts = spark.createDataFrame([
        (1, "A", "2023-01-01 08:00:00", "caution"),
        (2, "A", "2023-01-01 09:00:00", None),
        (3, "A", "2023-01-01 09:00:00", None),
        (4, "A", "n/a", "closed"),
        (4, "A", "n/a", "closed"),
    ], POSTS)
    (row,) = P.last_status_per_day(posts).collect()
    assert row.last_status == "caution" and row.label == 1 and row.posts == 3


def test_equal_times_break_ties_by_post_id(spark):
    posts = spark.createDataFrame([
        (7, "A", "2023-01-01 08:00:00", "open"),
        (9, "A", "2023-01-01T08:00:00-04:00", "closed"),
    ], POSTS)
    (row,) = P.last_status_per_day(posts).collect()
    assert row.last_status == "closed"


def test_asof_join_backward_with_equal_dates(spark):
    left = spark.createDataFrame([("A", d("2023-01-01")), ("A", d("2023-01-02")),
                                  ("A", d("2023-01-04"))], "k string, day date")
    right = spark.createDataFrame([("A", d("2023-01-02"), 1, "x"), ("A", d("2023-01-02"), 2, None),
                                   ("A", d("2023-01-03"), 1, "z")],
                                  "k string, day date, seq int, v string")
    got = {r.day: r.v for r in P.asof_join(left, right, "k", "day", ["v"], ["seq"]).collect()}
    assert got[d("2023-01-01")] is None
    assert got[d("2023-01-02")] is None   # the newest row's NULL is kept, not filled
    assert got[d("2023-01-04")] == "z"


def test_rolling_sum_skips_nulls_and_stays_in_key(spark):
    df = spark.createDataFrame(
        [("A", 1, 1.0), ("A", 2, None), ("A", 3, 3.0), ("A", 4, None), ("A", 5, None),
         ("B", 1, 0.0)], "k string, t int, r double")
    out = {(x.k, x.t): x.r_2d for x in rolling_sum(df, "k", "t", "r", (2,)).collect()}
    assert [out[("A", t)] for t in range(1, 6)] == [1.0, 1.0, 3.0, 3.0, None]
    assert out[("B", 1)] == 0.0


def test_label_and_weather_expressions(spark):
    row = spark.range(1).select(
        status_label(F.lit("freeze")).alias("a"), status_label(F.lit("closed")).alias("b"),
        status_label(F.lit("unknown")).alias("c"), status_label(F.lit("Open")).alias("e"),
        total_precip(F.lit(1.0), F.lit(None).cast("double")).alias("f"),
        expected_precip(F.lit(0.5), F.lit(0.01)).alias("g1"),
        expected_precip(F.lit(0.02), F.lit(0.5)).alias("g2"),
        expected_precip(F.lit(1.0), F.lit(1.2)).alias("g3"),
        expected_precip(F.lit(1.0), F.lit(None).cast("double")).alias("g4"),
    ).first()
    assert (row.a, row.b, row.c, row.e, row.f) == (1, 0, None, None, None)
    assert (row.g1, row.g2, row.g3, row.g4) == (0.0, 0.01, 1.0, None)


def test_newest_run_wins_not_the_mean(spark):
    hist = spark.createDataFrame([
        ("A", d("2023-09-21"), 0.2, dt.datetime(2023, 9, 19, 7), d("2023-09-19")),
        ("A", d("2023-09-21"), 0.8, dt.datetime(2023, 9, 20, 7), d("2023-09-20")),
    ], "trail string, forecast_day date, chance_open double, run_ts timestamp_ntz, run_date date")
    (row,) = outlook(hist, "2023-09-20").collect()
    assert row.pct_floor == 80 and row.band == "lightgreen"
    (latest,) = newest_predictions(hist).collect()
    assert latest.chance_open == 0.8


def test_observed_beats_forecast(spark):
    obs = spark.createDataFrame([("A", d("2023-09-24"), 0.3)], "trail string, day date, rain double")
    fc = spark.createDataFrame([("A", d("2023-09-24"), 0.9), ("A", d("2023-09-25"), 0.1)],
                               "trail string, day date, rain double")
    got = {r.day: r.rain for r in union_prefer([obs, fc], ["trail", "day"]).collect()}
    assert got == {d("2023-09-24"): 0.3, d("2023-09-25"): 0.1}


def test_payload_parsers(spark):
    # Invented weather responses: one without rain, one error, one not JSON.
    raw = spark.createDataFrame([
        (1, "A", dt.datetime(2023, 9, 25, 10), '{"daily":[{"dt":1695657600,"temp":{"max":70.0},'
                                               '"wind_speed":3.0,"pop":0.5}]}'),
        (2, "A", dt.datetime(2023, 9, 25, 11), '{"cod": 429, "message": "slow down"}'),
        (3, "A", dt.datetime(2023, 9, 25, 12), "not json"),
    ], "fetch_id bigint, trail string, fetched_at timestamp, payload string")
    rows, rejects = payloads.parse_forecasts(raw)
    (r,) = rows.collect()
    assert r.rain_in == 0.0 and r.expected_rain_in == 0.0 and r.day == d("2023-09-25")
    assert sorted((x.fetch_id, x.message) for x in rejects.collect()) == [(2, "slow down"), (3, None)]
    days = spark.createDataFrame([
        (1, "A", "2023-09-20", dt.datetime(2023, 9, 25), '{"message": "bad day"}'),
        (2, "A", "2023-09-21", dt.datetime(2023, 9, 25),
         '{"temperature":{"max":60.0},"wind":{"max":{"speed":5.0}},"precipitation":{"total":25.4}}'),
    ], "summary_id bigint, trail string, summary_date string, fetched_at timestamp, payload string")
    ok, bad = payloads.parse_day_summaries(days)
    assert [x.rain_in for x in ok.collect()] == [1.0]
    assert [x.message for x in bad.collect()] == ["bad day"]


def test_most_complete_ties_go_to_first_name(spark):
    rows = spark.createDataFrame([
        ("S2", "BETA", d("2023-01-01"), None, 1.0, 0.0, 50.0),
        ("S1", "ALPHA", d("2023-01-01"), None, 1.0, 0.0, 50.0),
    ], "station string, name string, obs_date date, awnd double, prcp double, snow double, tmax double")
    assert most_complete(rows).first().station == "S1"


def test_runs_and_gaps(spark):
    days = spark.createDataFrame([("A", d(x)) for x in
                                  ["2023-01-01", "2023-01-02", "2023-01-05", "2023-01-06", "2023-01-09"]],
                                 "k string, day date")
    runs = sorted((r.start_day.day, r.days) for r in day_runs(days, "k", "day").collect())
    assert runs == [(1, 2), (5, 2), (9, 1)]
    gaps = sorted((r.gap_start.day, r.gap_days) for r in missing_day_runs(days, "k", "day").collect())
    assert gaps == [(3, 2), (7, 2)]


def test_panel_since_equals_tail_of_full_panel(spark, data_root):
    import os
    from trailcast.sources.tables import read_table
    posts = read_table(spark, os.path.join(data_root, "odd"), "trail_posts")
    start = F.to_date(F.lit("2023-06-01"))
    full = P.daily_status_panel(posts).where(F.col("day") >= start)
    part = P.daily_status_panel(posts, since=start)
    assert full.exceptAll(part).count() == 0 and part.exceptAll(full).count() == 0


def test_fetch_json_calls_the_given_fetcher_and_snapshot_is_reused(spark):
    import tempfile
    from trailcast.plans.sites import request_plan
    from trailcast.sources.fetch import daily_snapshot, fetch_json

    sites = spark.createDataFrame([("A", 39.0, -84.0), ("B", None, None)],
                                  "trail string, latitude double, longitude double")
    requests = request_plan(sites, "2023-09-25")

    def fake_fetcher(req):
        # A made-up service answer: echoes the request.
        return f'{{"trail": "{req["trail"]}", "kind": "{req["kind"]}"}}'

    got = fetch_json(requests, fake_fetcher, partitions=3).collect()
    assert len(got) == 8 and {r.trail for r in got} == {"A"}
    assert all(r.payload.startswith('{"trail": "A"') for r in got)
    path = tempfile.mkdtemp(prefix="trailcast-test-") + "/as_of=2023-09-25"
    calls = []

    def build():
        calls.append(1)
        return fetch_json(requests, fake_fetcher)

    first = daily_snapshot(spark, path, build).count()
    second = daily_snapshot(spark, path, build).count()
    assert first == second == 8 and len(calls) == 1


def test_csv_reader_binds_by_name_and_drops_index(spark):
    import tempfile
    from pyspark.sql import types as T
    from trailcast.sources.tables import read_csv

    path = tempfile.mkdtemp(prefix="trailcast-test-") + "/sites.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\ufeffTrail,Longitude,Latitude\nRidge Loop,-84.1,39.3\nCreek Run,-83.9,39.5\n")
    schema = T.StructType([T.StructField("Trail", T.StringType()),
                           T.StructField("Latitude", T.DoubleType()),
                           T.StructField("Longitude", T.DoubleType())])
    rows = read_csv(spark, path, schema).orderBy("Trail").collect()
    assert [tuple(r) for r in rows] == [("Creek Run", 39.5, -83.9), ("Ridge Loop", 39.3, -84.1)]


def test_grid_fill_and_relational_helpers(spark):
    from trailcast.operators import relational as R

    df = spark.createDataFrame([("A", d("2023-01-02"), "x"), ("B", d("2023-01-04"), None),
                                ("B", d("2023-01-05"), "y")], "k string, day date, v string")
    assert [r.day.day for r in P.date_spine(df).orderBy("day").collect()] == [2, 3, 4, 5]
    grid = {(r.k, r.day.day) for r in P.key_day_grid(df, "k").collect()}
    assert len(grid) == 8 and ("B", 2) in grid
    own = {(r.k, r.day.day) for r in P.key_day_grid(df, "k", per_key=True).collect()}
    assert own == {("A", 2), ("A", 3), ("A", 4), ("A", 5), ("B", 4), ("B", 5)}
    full = P.key_day_grid(df, "k").join(df, ["k", "day"], "left")
    filled = {(r.k, r.day.day): r.v for r in P.forward_fill(full, "k", ["day"], ["v"]).collect()}
    assert filled[("A", 5)] == "x" and filled[("B", 4)] is None and filled[("B", 5)] == "y"
    assert R.select_existing(df, ["v", "nope", "k"]).columns == ["v", "k"]
    assert "value" in R.rename(df, {"v": "value", "nope": "x"}).columns
    assert R.filter_keys(df, "k", include=["B"], exclude=["A"]).count() == 2
    assert R.filter_days(df, "day", "2023-01-03", "2023-01-05").count() == 1
    assert [r.k for r in R.rows_at_latest(df, "day").collect()] == ["B"]
    first = R.first_per_key(df, ["k"], [F.col("day").desc()]).collect()
    assert sorted((r.k, r.day.day) for r in first) == [("A", 2), ("B", 5)]
    assert [r.day.day for r in R.top_n(df, 2, F.col("day").desc()).collect()] == [5, 4]
    assert R.union_all(df, df.drop("v")).where(F.col("v").isNull()).count() == 4


def test_forecasts_without_entries_are_rejected(spark):
    from trailcast.sources.payloads import parse_forecasts
    raw = spark.createDataFrame([(1, "a", None, '{"daily": []}'), (2, "a", None, "no json"), (3, "a", None, None)],
                                "fetch_id long, trail string, fetched_at timestamp, payload string")
    rows, rejects = parse_forecasts(raw)
    assert rows.count() == 0 and {r.fetch_id for r in rejects.collect()} == {1, 2, 3}


def test_stream_reads_a_folder_table_by_uri(spark, data_root, tmp_path):
    from trailcast.streaming.jobs import daily_status_stream
    source = spark.read.parquet(f"{data_root}/sf0.001/trail_posts.parquet").limit(500)
    source.write.parquet(str(tmp_path / "trail_posts.parquet"))
    assert daily_status_stream(spark, f"file://{tmp_path}").count() > 0


def test_cut_points_do_not_depend_on_the_number_of_rows():
    import numpy as np
    from trailcast.operators.boosting import make_cuts
    values = np.array([0.0, 0.02, 1.1, np.nan])
    assert make_cuts(values).tolist() == make_cuts(np.repeat(values, 500)).tolist()


def test_training_weather_of_the_most_complete_station(spark, data_root):
    from trailcast.plans.stations import most_complete_station
    from trailcast.plans.training import station_weather
    folder = f"{data_root}/sf0.001"
    rows = spark.read.parquet(f"{folder}/station_daily.parquet")
    best = most_complete_station(spark, folder).first().station
    assert station_weather(rows, None).count() == station_weather(rows, best).count() > 0


def test_few_posts_that_stand_for_many_days_are_spread(spark):
    """Two posts of each of 50 trails, years apart: the tasks follow the days, not the size of the posts."""
    posts = spark.range(100).select(
        F.col("id").alias("post_id"), F.concat(F.lit("trail "), (F.col("id") % 50).cast("string")).alias("trail"),
        F.when(F.col("id") < 50, "2017-01-01 08:00:00").otherwise("2023-01-01 08:00:00").alias("posted_at"), F.lit("open").alias("status"))
    days = P.daily_status_panel(posts).groupBy(F.spark_partition_id()).count().collect()
    assert len(days) > 5 and sum(r["count"] for r in days) == 50 * 2192
