"""Replays, intervals, blocked validation, nearest places, backfill and CSV tables (rows made up here)."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of
from trailcast.plans import backfill as B
from trailcast.plans import replay as R
from trailcast.plans import stations
from trailcast.plans.forecasts import scoring_features
from trailcast.sources.sinks import write_table
from trailcast.sources.tables import read_table


def test_replayed_runs_equal_the_runs_of_their_day(spark, data_root):
    for sf in ["odd", "sf0.001"]:
        summaries, forecasts = (read_table(spark, f"{data_root}/{sf}", name) for name in ("day_summaries", "forecast_payloads"))
        every = R.features_by_run(summaries, forecasts).checkpoint()
        for day in ["2023-09-05", "2023-09-25"]:
            want = scoring_features(summaries, forecasts, day)
            got = every.where(F.col("run_date") == day).select(want.columns)
            assert rows_of(got.toPandas(), want.columns) == rows_of(want.toPandas(), want.columns)


def test_a_higher_power_expects_less_rain_and_heavy_rain_closes(spark, data_root):
    folder = f"{data_root}/sf0.001"
    replayed = R.replay_forecast_runs(spark, folder).toPandas()
    plain = R.features_by_run(read_table(spark, folder, "day_summaries"), read_table(spark, folder, "forecast_payloads")).toPandas()
    both = replayed.merge(plain, on=["run_date", "trail", "day"])
    assert len(both) == len(replayed) and (both.prcp_x <= both.prcp_y).all() and (both.prcp_x < both.prcp_y).any()
    heavy = (replayed.prcp >= 0.5) | (replayed.prcp_3d >= 2.25)
    high, low = replayed.chance_open[~heavy].to_numpy(), replayed.chance_open[heavy].to_numpy()
    assert ((low[:, None] < high) + 0.5 * (low[:, None] == high)).mean() >= 0.9


def test_backfill_repeats_no_answered_request(spark, tmp_path):
    good = '{"temperature": {"max": 70.0}, "wind": {"max": {"speed": 5.0}}, "precipitation": {"total": 25.4}}'
    bad = '{"cod": "400", "message": "try later"}'
    answers = {("A", 1): [good], ("A", 2): [bad, good], ("B", 1): [bad, bad], ("B", 2): []}
    kept = [(i, t, f"2023-09-0{d}", dt.datetime(2023, 9, 9, i), p)
            for i, (t, d, p) in enumerate((t, d, p) for (t, d), ps in answers.items() for p in ps)]
    service = B.stored_source(spark.createDataFrame(
        kept, "summary_id long, trail string, summary_date string, fetched_at timestamp, payload string"))
    asked = []

    def watched(requests):
        asked.extend((r.trail, r.day.day, r.attempt) for r in requests.collect())
        if len(asked) == 6:
            raise ConnectionError("made up: the service stops during the second round")
        return service(requests)

    sites = spark.createDataFrame([("A", 40.0, -80.0), ("B", 41.0, -81.0), ("C", None, None)],
                                  "trail string, latitude double, longitude double")
    wanted = B.wanted_days(sites, "2023-09-01", "2023-09-02")
    with pytest.raises(ConnectionError):
        B.backfill(wanted, watched, str(tmp_path))
    rows = {(r.trail, r.day.day): r for r in B.backfill(wanted, watched, str(tmp_path)).collect()}
    assert [(rows[k].status, rows[k].responses) for k in answers] == [("complete", 1), ("complete", 2), ("failed", 2), ("missing", 0)]
    assert rows["A", 2].rain_in == 1.0 and rows["B", 1].message == "try later" and rows["A", 1].message is None
    assert asked.count(("A", 1, 1)) == asked.count(("A", 2, 1)) == asked.count(("B", 1, 1)) == 1
    live = B.live_source(lambda request: good if request["trail"] == "A" else None)
    assert {(r.trail, r.status) for r in B.backfill(wanted, live, f"{tmp_path}/live").collect()} == {("A", "complete"), ("B", "missing")}


def test_job_reads_tables_from_csv(spark, data_root, tmp_path):
    write_table(read_table(spark, f"{data_root}/odd", "station_daily"), f"{tmp_path}/station_daily.csv", fmt="csv")
    for job in [stations.most_complete_station, stations.rolling_station_features]:
        want = job(spark, f"{data_root}/odd")
        assert rows_of(job(spark, str(tmp_path)).toPandas(), want.columns) == rows_of(want.toPandas(), want.columns)
