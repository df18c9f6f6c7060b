"""Physical plans of the main jobs: no cartesian products, no nested-loop joins,
no row-at-a-time Python, every window partitioned, filters and columns pushed
to the scans."""

import os
import re

import pytest

from trailcast.operators import panel as P
from trailcast.plans import forecasts, posts, predictions, stations, training
from trailcast.sources.tables import read_table


def _plan(df):
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def _builders(spark, folder):
    t = lambda name: read_table(spark, folder, name)
    return {
        "panel": P.daily_status_panel(t("trail_posts")),
        "quality": posts.post_quality(t("trail_posts"), t("trail_sites")),
        "training": training.training_set(t("trail_posts"), t("station_daily")),
        "features": forecasts.scoring_features(t("day_summaries"), t("forecast_payloads")),
        "rain_error": forecasts.rain_error(t("forecast_payloads"), t("day_summaries")),
        "rolling": stations.station_rolling(stations.distinct_station_rows(t("station_daily"))),
        "outlook": predictions.outlook(t("prediction_history"), "2023-09-20"),
        "backtest": predictions.newest_outcomes(t("prediction_history"), t("trail_posts")),
    }


def test_plans_avoid_quadratic_and_row_wise_operators(spark, folder):
    for name, df in _builders(spark, folder).items():
        plan = _plan(df)
        for bad in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]:
            assert bad not in plan, (name, bad)
        for args in re.findall(r"\(\d+\) Window\n(?:.*\n)*?Arguments: (.*)", plan):
            # Window arguments: [functions], [partition keys], [order]
            assert ", []," not in args, (name, args)


def test_scans_read_only_needed_columns(spark, folder):
    plan = _plan(training.training_set(read_table(spark, folder, "trail_posts"),
                                       read_table(spark, folder, "station_daily")))
    assert "ReadSchema: struct<post_id:bigint,trail:string,posted_at:string,status:string>" in plan
    assert "EqualTo(station,ZZW00093001)" in plan
    assert "note" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_fetch_time_range_reaches_the_scans(spark, folder):
    plan = _plan(forecasts.scoring_features(read_table(spark, folder, "day_summaries"),
                                            read_table(spark, folder, "forecast_payloads")))
    pushed = [line for line in plan.split("\n") if "PushedFilters" in line]
    assert any("LessThan(fetched_at" in p and "GreaterThanOrEqual(fetched_at" in p for p in pushed)
    assert all("LessThan(fetched_at" in p for p in pushed)


def test_outlook_matrix_has_a_column_for_each_of_many_trails(spark):
    limit = "spark.sql.pivotMaxValues"
    before = spark.conf.get(limit)
    cells = spark.createDataFrame([("C", 1, 30.0), ("A", 1, 10.0), ("B", 2, 20.0)], "trail string, forecast_day int, pct double")
    spark.conf.set(limit, "2")
    try:
        found = predictions.pivot_outlook(cells).orderBy("day")
        assert found.columns == ["day", "A", "B", "C"]
        assert [tuple(r) for r in found.collect()] == [(1, 10.0, None, 30.0), (2, None, 20.0, None)]
        assert predictions.pivot_outlook(cells.limit(0)).columns == ["day"]
    finally:
        spark.conf.set(limit, before)
