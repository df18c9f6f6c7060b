"""Streams and incremental merges: restart, replay and arrival order."""

import os
import tempfile

from pyspark.sql import functions as F

from tests.compare import rows_of
from trailcast.operators import panel as P
from trailcast.plans import incremental as I
from trailcast.plans.predictions import append_history, newest_predictions
from trailcast.sources.tables import read_table
from trailcast.streaming import jobs as S


def _same(a, b):
    cols = a.columns
    assert rows_of(a.toPandas(), cols) == rows_of(b.select(*cols).toPandas(), cols)


def _split_table(spark, src, name, column, folder, parts):
    """Copy table ``name`` into ``folder`` as several files, newest first."""
    df = read_table(spark, src, name)
    bounds = sorted(r[0] for r in df.select(column).distinct().collect())
    step = max(1, len(bounds) // parts)
    chunks = [bounds[i:i + step] for i in range(0, len(bounds), step)]
    paths = []
    for i, chunk in enumerate(reversed(chunks)):
        p = os.path.join(folder, f"part{i}")
        df.where(F.col(column).isin(chunk)).coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def test_prediction_stream_restarts_and_ignores_arrival_order(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="trailcast-test-")
    staged = os.path.join(work, "staged")
    parts = _split_table(spark, src, "prediction_history", "run_date", staged, 3)
    live = os.path.join(work, "live")
    table = os.path.join(live, "prediction_history.parquet")
    out = os.path.join(work, "out")
    # First run sees two files (newest runs first), second run the rest.
    for p in parts[:2]:
        spark.read.parquet(p).write.mode("append").parquet(table)
    S.current_predictions_stream(spark, live, out=out, max_files=1)
    spark.read.parquet(parts[2]).write.mode("append").parquet(table)
    got = S.current_predictions_stream(spark, live, out=out, max_files=1)
    want = newest_predictions(read_table(spark, src, "prediction_history"))
    _same(got, want)
    # A run with nothing new leaves the table as it is.
    _same(S.current_predictions_stream(spark, live, out=out), want)


def test_status_stream_counts_redelivered_posts_once(spark, data_root):
    src = os.path.join(data_root, "odd")
    work = tempfile.mkdtemp(prefix="trailcast-test-")
    live = os.path.join(work, "live")
    table = os.path.join(live, "trail_posts.parquet")
    posts = read_table(spark, src, "trail_posts")
    posts.write.parquet(table)
    out = os.path.join(work, "out")
    S.daily_status_stream(spark, live, out=out)
    # The whole feed arrives again after a restart.
    posts.write.mode("append").parquet(table)
    got = S.daily_status_stream(spark, live, out=out)
    _same(got, P.last_status_per_day(posts))


def test_incremental_panel_replay_gives_same_table(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="trailcast-test-")
    first = I.upsert_daily_status(spark, src, n_batches=3, out=out)
    want = P.daily_status_panel(read_table(spark, src, "trail_posts"))
    _same(first, want)
    # Replaying every batch (as after a stop) leaves the same stored panel.
    _same(I.upsert_daily_status(spark, src, n_batches=3, out=out), want)


def test_history_append_is_idempotent(spark, data_root):
    src = os.path.join(data_root, "odd")
    path = os.path.join(tempfile.mkdtemp(prefix="trailcast-test-"), "history")
    hist = read_table(spark, src, "prediction_history")
    append_history(spark, hist.where(F.col("run_date") < "2023-09-15"), path)
    append_history(spark, hist, path)
    append_history(spark, hist, path)
    stored = spark.read.parquet(path)
    keys = ["trail", "forecast_day", "run_ts"]
    assert stored.count() == stored.select(*keys).distinct().count() == \
        hist.select(*keys).distinct().count()


def test_bounded_state_streams_match_batch_within_the_allowance(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    hist = read_table(spark, src, "prediction_history")
    _same(S.current_predictions_stream(spark, src, late_days=20), newest_predictions(hist))
    posts = read_table(spark, src, "trail_posts")
    _same(S.daily_status_stream(spark, src, late_days=60), P.last_status_per_day(posts))


def test_second_daily_run_supersedes_the_first(spark, data_root):
    import datetime as dt
    from trailcast.plans import daily, models
    from trailcast.plans.training import training_set

    src = os.path.join(data_root, "sf0.001")
    history = os.path.join(tempfile.mkdtemp(prefix="trailcast-test-"), "history")
    train = training_set(read_table(spark, src, "trail_posts"), read_table(spark, src, "station_daily"))
    shallow = models.fit_by_key(train, {**models.DEFAULT_SETTING, "max_depth": 2, "n_trees": 20})
    deep = models.fit_by_key(train, models.DEFAULT_SETTING)
    first = daily.run_daily(spark, src, history, "2023-09-25", "2023-09-25 08:00:00", models=shallow)
    second = daily.run_daily(spark, src, history, "2023-09-25", "2023-09-25 09:00:00", models=deep)
    later = dt.datetime(2023, 9, 25, 9)
    rows = second.collect()
    assert rows and all(r.run_ts == later for r in rows)
    stored = spark.read.parquet(history)
    assert stored.where(F.col("run_ts") == dt.datetime(2023, 9, 25, 8)).count() == first.count()
    assert stored.count() == 2 * len(rows)
