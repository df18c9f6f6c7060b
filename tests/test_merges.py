"""Incremental merges over several calls: late posts, stops half-way, feeds without valid posts."""

import datetime as dt

import pytest

from tests.compare import rows_of
from trailcast.operators.panel import daily_status_panel, last_status_per_day
from trailcast.plans import incremental as I
from trailcast.plans.training import TRAINING_STATION, station_weather, training_set
from trailcast.schemas import RAW_TABLES
from trailcast.sources.keyed import KeyedTable
from trailcast.sources.tables import read_table
from trailcast.streaming import jobs as streams

# made-up posts: id, trail, text time, status, day received
FIRST = [(1, "A", "2023-03-01 08:00:00", "open", 1), (2, "B", "2023-03-02 08:00:00", "closed", 2),
         (3, "A", "2023-03-05 08:00:00", "open", 5)]
LATE = [(4, "A", "2023-03-02 09:00:00", "closed", 6), (5, "A", "2023-03-05 07:00:00", "closed", 7),
        (6, "C", "2023-03-08 07:00:00", "open", 8), (1, "A", "2023-03-01 08:00:00", "open", 9)]


@pytest.fixture
def feed(spark, tmp_path):
    """Appends posts to a feed and returns its folder, which also holds one station's weather."""
    days = [(TRAINING_STATION, "S", dt.date(2023, 3, d), 5.0, 0.1 * (d % 3), 0.0, 50.0, 60.0 + d, 40.0)
            for d in range(1, 11)]
    spark.createDataFrame(days, RAW_TABLES["station_daily"]).write.parquet(f"{tmp_path}/station_daily.parquet")

    def add(posts):
        rows = [(i, trail, at, status, None, "web", dt.datetime(2023, 3, day)) for i, trail, at, status, day in posts]
        spark.createDataFrame(rows, RAW_TABLES["trail_posts"]).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/trail_posts.parquet")
        return str(tmp_path)
    return add


def same(got, want):
    assert rows_of(got.toPandas(), want.columns) == rows_of(want.toPandas(), want.columns)


def test_later_call_merges_late_posts(spark, feed, tmp_path):
    for posts in [FIRST, LATE]:
        folder = feed(posts)
        panel = I.upsert_daily_status(spark, folder, n_batches=2, out=f"{tmp_path}/panel")
        train = I.refresh_training_set(spark, folder, n_batches=2, out=f"{tmp_path}/train")
        stored = read_table(spark, folder, "trail_posts")
        same(panel, daily_status_panel(stored))
        same(train, training_set(stored, read_table(spark, folder, "station_daily")))


def test_a_late_post_opens_only_the_months_it_can_change(spark, feed, tmp_path, monkeypatch):
    folder = feed([(100 + m, "A", f"2022-{m:02}-15 08:00:00", "open", 1) for m in range(1, 13)])
    out = f"{tmp_path}/panel"
    I.upsert_daily_status(spark, folder, n_batches=1, out=out)
    feed([(200, "A", "2022-11-20 08:00:00", "closed", 2)])
    log = KeyedTable.log

    def watched(table, *args, **kwargs):
        rows = log(table, *args, **kwargs)
        if rows is not None and table.day:
            plan = rows._jdf.queryExecution().executedPlan().toString()
            assert "PartitionFilters: [" in plan and "month" in plan.partition("PartitionFilters: [")[2].partition("]")[0]
        return rows

    monkeypatch.setattr(KeyedTable, "log", watched)
    state = I.StatusState(spark, out)
    changed = I.merge_posts(state, state.new_posts(read_table(spark, folder, "trail_posts")).where("post_id = 200"))
    assert changed.agg({"day": "min"}).first()[0] == dt.date(2022, 11, 20)


def test_a_late_post_reads_only_the_training_days_it_can_change(spark, feed, tmp_path, monkeypatch):
    folder, out = feed([(1, "A", "2022-01-15 08:00:00", "open", 1), (2, "A", "2023-03-09 08:00:00", "open", 9)]), f"{tmp_path}/train"
    I.refresh_training_set(spark, folder, n_batches=1, out=out)
    feed([(3, "A", "2023-03-07 08:00:00", "closed", 10)])
    log, read = KeyedTable.log, []

    def watched(table, before=None, since=None):
        read.extend([since] if table.day else [])
        return log(table, before, since)

    posts, days = read_table(spark, folder, "trail_posts"), read_table(spark, folder, "station_daily")
    weather, state = station_weather(days, TRAINING_STATION), I.StatusState(spark, out)
    with monkeypatch.context() as patched:
        patched.setattr(KeyedTable, "log", watched)
        I.refresh_training_rows(state, weather, I.merge_posts(state, posts.where("post_id = 3")))
    # the rolling features of the 7th reach back four days
    assert None not in read and min(read) == dt.date(2023, 3, 3)
    same(state.training.current_or_empty(I.TRAINING_SCHEMA), training_set(posts, days))


def test_merge_that_stopped_half_way_is_done_again(spark, feed, tmp_path):
    folder, out = feed(FIRST), f"{tmp_path}/panel"
    I.upsert_daily_status(spark, folder, n_batches=1, out=out)
    feed(LATE)
    # posts and panel are written, but the merge is never recorded as finished
    I.merge_posts(I.StatusState(spark, out), read_table(spark, folder, "trail_posts").where("post_id = 6"))
    same(I.upsert_daily_status(spark, folder, n_batches=2, out=out),
         daily_status_panel(read_table(spark, folder, "trail_posts")))


def test_feed_without_valid_posts_gives_empty_tables(spark, feed, tmp_path):
    folder = feed([])
    for job in [I.upsert_daily_status, I.refresh_training_set, streams.daily_status_stream]:
        assert job(spark, folder).count() == 0
    out = f"{tmp_path}/panel"
    feed([(7, "A", "no date", "open", 1)])
    assert I.upsert_daily_status(spark, folder, out=out).count() == 0
    feed(FIRST)
    same(I.upsert_daily_status(spark, folder, out=out), daily_status_panel(read_table(spark, folder, "trail_posts")))


def test_stream_reads_a_folder_named_by_uri(spark, feed):
    folder = feed(FIRST)
    assert streams.daily_status_stream(spark, f"file://{folder}").count() == 3


def test_streams_forget_days_that_nothing_can_change(spark, tmp_path):
    """A post every day for 300 days in six files, one of them dated centuries ahead by mistake."""
    start, table = dt.date(2022, 1, 1), KeyedTable(spark, f"{tmp_path}/table", ["trail", "day"])
    for part in range(6):
        days = [start + dt.timedelta(days=i) for i in range(50 * part, 50 * part + 50)]
        rows = [(d.toordinal(), "A", f"{d} 08:00:00", "open", None, "web", dt.datetime(d.year, d.month, d.day, 9)) for d in days]
        if part == 1:
            rows.append((1, "A", "2922-01-01 08:00:00", "open", None, "web", dt.datetime(2022, 3, 1)))
        spark.createDataFrame(rows, RAW_TABLES["trail_posts"]).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/trail_posts.parquet")
    feed = streams.read_stream(spark, str(tmp_path), "trail_posts", max_files=1)
    query = streams.run_to_table(streams.last_status_updates(feed), table, f"{tmp_path}/checkpoint")
    kept = [state["numRowsTotal"] for state in query.lastProgress["stateOperators"]]
    assert kept and all(streams.LATE_DAYS <= n <= streams.LATE_DAYS + 52 for n in kept)
    same(table.current(), last_status_per_day(read_table(spark, str(tmp_path), "trail_posts")))
