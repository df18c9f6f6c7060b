"""Keeping the daily status panel and the training table current by merging
newly received posts instead of rebuilding.

State lives in keyed tables below one folder: the distinct valid posts seen
so far, the panel and the training rows.  A table of merges gets a row when a
batch is in all of them.  Later calls go on from there: they merge the posts
that are not stored yet, however late they arrived, under new batch numbers,
and pass over rows that a merge left when it stopped half-way.  A folder
belongs to one job, ``upsert_daily_status`` or ``refresh_training_set``.

Only what a batch can change is recomputed: for each trail with new posts,
the panel from its earliest new post day onward (a late post changes its
day and the carried-forward days after it); for every other trail, only
the days added when the latest post day moves.  Training rows follow the
changed panel rows, with the rolling frames warmed up by each trail's four
stored rows before the change.

The tables are stored by month, and a merge opens only the months from the earliest
day on that its batch can change.  How long the history before it is makes no difference.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailcast.functions.labels import status_label
from trailcast.operators import panel as P
from trailcast.operators.relational import sized_broadcast
from trailcast.plans.training import TRAINING_STATION, FEATURES, labelled_rows, station_weather
from trailcast.session import run_dir
from trailcast.sources.keyed import KeyedTable
from trailcast.sources.tables import read_table

OVERLAP = dt.timedelta(days=1)  # posts of one day may reach the feed in any order
POST_COLS = ["trail", "day", "tod", "status"]
PANEL_SCHEMA = "trail string, day date, status string, label int, posts bigint"
TRAINING_SCHEMA = ("day date, trail string, target int, prcp double, prcp_3d double, prcp_5d double, "
                   "tmax_5d double")


class StatusState:
    """The tables below ``folder`` and the number of the batch to merge next."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.posts = KeyedTable(spark, folder + "/posts", ["post_id"], day="day")
        self.panel = KeyedTable(spark, folder + "/panel", ["trail", "day"], day="day")
        self.training = KeyedTable(spark, folder + "/training", ["trail", "day"], day="day")
        self.merges = KeyedTable(spark, folder + "/merges", ["merged"])
        tables = [self.posts, self.panel, self.training]
        written = set().union(*(t.batches() for t in tables))
        finished = self.merges.batches()
        for t in tables:
            t.skipped = sorted(written - finished)
        self.batch = max(written | finished, default=-1) + 1

        recorded = self.merges.log()
        # latest post day and latest arrival among the merged posts
        self.end, self.arrived = (None, None) if recorded is None else recorded.agg(F.max("end"), F.max("arrived")).first()

    def finish(self) -> None:
        """Record that the current batch is in every table, and go on to the next."""
        done = self.spark.createDataFrame([(self.batch, self.end, self.arrived)],
                                          "merged long, end date, arrived timestamp")
        self.merges.merge(done, self.batch)
        self.batch += 1

    def new_posts(self, posts: DataFrame) -> DataFrame:
        """The posts that may not be stored yet: those that arrived since shortly before the last merged one."""
        if self.arrived is None:
            return posts
        return posts.where(F.col("received_at").isNull() | (F.col("received_at") >= F.lit(self.arrived - OVERLAP)))


def merge_posts(state: StatusState, new_posts: DataFrame) -> DataFrame | None:
    """Merge one batch of raw posts; returns the panel rows this batch rewrote, None if it
    holds no new valid post."""
    batch, old_end = state.batch, state.end
    incoming = P.valid_posts(new_posts).select("post_id", *POST_COLS, "received_at").dropDuplicates(["post_id"]).checkpoint()
    first, arrived = incoming.agg(F.min("day"), F.max("received_at")).first()
    if first is None:
        return None
    state.arrived = max(filter(None, (state.arrived, arrived)), default=None)
    incoming = incoming.drop("received_at")
    # copies of a post have its day, so they are among the days from the first one on
    seen = state.posts.log(before=batch, since=first)
    fresh = incoming if seen is None else incoming.join(seen.select("post_id"), "post_id", "left_anti").checkpoint()
    first, last = fresh.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return None
    state.posts.merge(fresh, batch)
    new_end = state.end = last if old_end is None else max(old_end, last)

    # Trails with new posts: rebuild from their earliest new post day, or from
    # the first day past the old end if that is earlier.
    starts = fresh.groupBy("trail").agg(F.min("day").alias("_d0"))
    at_end = (None if old_end is None else
              state.panel.current(before=batch, since=old_end, where=lambda log: log.where(F.col("day") == F.lit(old_end))))
    if at_end is not None:
        known = at_end.select("trail", F.lit(True).alias("_known"))
        starts = starts.join(known, "trail", "left").select(
            "trail", F.when(F.col("_known"), F.least("_d0", F.date_add(F.lit(old_end), 1)))
            .otherwise(F.col("_d0")).alias("_d0"))
    starts = starts.checkpoint()
    first = starts.agg(F.min("_d0")).first()[0]
    posts_log = state.posts.log(before=batch + 1, since=first)
    touched = (posts_log.join(starts, "trail").where(F.col("day") >= F.col("_d0"))
               .drop("_d0", "batch", "_deleted").dropDuplicates(["post_id"]))
    daily = P.last_per_day(touched).select("trail", "day", "last_status", "posts")
    before_start = state.panel.current(
        before=batch, since=first - dt.timedelta(days=1), where=lambda log: log.join(starts, "trail")
        .where(F.col("day") == F.date_sub(F.col("_d0"), 1)).drop("_d0"))
    if before_start is not None:
        carry = before_start.select("trail", "day", F.col("status").alias("last_status"),
                                    F.lit(0).cast("bigint").alias("posts"))
        daily = daily.unionByName(carry)
    rebuilt = P.carry_forward_days(daily, F.lit(new_end)).join(starts, "trail") \
        .where(F.col("day") >= F.col("_d0")).drop("_d0")
    changed = rebuilt
    # Other trails: extend to the new latest day with their last status.
    if at_end is not None and new_end > old_end:
        tails = (at_end.join(starts, "trail", "left_anti")
                 .select("trail", "status",
                         F.explode(F.sequence(F.date_add(F.lit(old_end), 1), F.lit(new_end)))
                         .alias("day"),
                         F.lit(0).cast("bigint").alias("posts")))
        changed = changed.unionByName(tails)
    changed = changed.select("trail", "day", "status", status_label("status").alias("label"),
                             "posts").checkpoint()
    state.panel.merge(changed, batch)
    return changed


def batch_bounds(posts: DataFrame, n_batches: int) -> list:
    """Received-time cut points splitting the feed into ``n_batches`` arrival batches."""
    qs = [i / n_batches for i in range(1, n_batches)]
    if not qs:
        return []
    cuts = posts.select(F.percentile_approx(F.unix_micros("received_at"), qs, 10_000)).first()[0]
    return sorted(set(int(c) for c in cuts or []))


def arrival_batches(posts: DataFrame, n_batches: int) -> list[DataFrame]:
    """The feed split by received time into consecutive batches."""
    cuts = batch_bounds(posts, n_batches)
    t = F.unix_micros("received_at")
    edges = [None] + cuts + [None]
    out = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (t >= F.lit(lo))
        if hi is not None:
            cond = cond & (t < F.lit(hi))
        out.append(posts.where(cond))
    return out


def upsert_daily_status(spark: SparkSession, folder: str, n_batches: int = 4,
                        out: str | None = None) -> DataFrame:
    """Merge the posts that are new since the last call with this ``out`` into the stored panel,
    batch by batch (by received time), and return it; it then equals the panel built
    from all posts.  Without a valid post it is empty."""
    state = StatusState(spark, out or run_dir(spark, "status_state"))
    posts = state.new_posts(read_table(spark, folder, "trail_posts"))
    for batch in arrival_batches(posts, n_batches):
        merge_posts(state, batch)
        state.finish()
    return state.panel.current_or_empty(PANEL_SCHEMA)


# ---------------------------------------------------------------- training table

def warm_up_days(weather: DataFrame, end: dt.date) -> DataFrame:
    """For each day ``_d0`` up to ``end`` with weather before it: the day ``_from`` on which the rolling
    frames of ``_d0`` may begin, four days with weather earlier or else the first of them."""
    order = Window.partitionBy(F.lit(1)).orderBy("day")  # at most one row per calendar day
    next_day = F.date_add("day", 1)
    spans = weather.select(
        F.coalesce(F.lag("day", 3).over(order), F.first("day").over(order)).alias("_from"),
        next_day.alias("_after"), F.coalesce(F.lead("day").over(order), F.greatest(next_day, F.lit(end))).alias("_to"))
    return spans.select("_from", F.explode(F.sequence("_after", "_to")).alias("_d0"))


def refresh_training_rows(state: StatusState, weather: DataFrame, changed_panel: DataFrame) -> None:
    """Recompute the training rows the changed panel rows can affect and merge them.

    For each trail, rows from its earliest changed day are rebuilt, with the
    four stored panel-and-weather rows before that day as warm-up for the
    rolling frames; older rows are not read.  Rows that no longer qualify (unknown
    status, or a day now without a row) are removed.
    """
    training, batch = state.training, state.batch
    starts = changed_panel.groupBy("trail").agg(F.min("day").alias("_d0"))
    starts = starts.join(sized_broadcast(warm_up_days(weather, state.end)), "_d0", "left").select(
        "trail", "_d0", F.coalesce("_from", "_d0").alias("_from")).checkpoint()
    first, first_read = starts.agg(F.min("_d0"), F.min("_from")).first()
    panel = state.panel.current(before=batch + 1, since=first_read, where=lambda log: log.join(starts, "trail")
                                .where(F.col("day") >= F.col("_from")).drop("_d0", "_from"))
    starts = starts.drop("_from")
    rows = labelled_rows(panel, weather).join(starts, "trail").where(F.col("day") >= F.col("_d0"))
    fresh = rows.select("day", "trail", "target", *FEATURES).checkpoint()
    old = training.current(before=batch, since=first, where=lambda log: log.join(starts, "trail")
                           .where(F.col("day") >= F.col("_d0")).drop("_d0"))
    deletes = None
    if old is not None:
        stale = old.select("trail", "day")
        deletes = stale.join(fresh.select("trail", "day"), ["trail", "day"], "left_anti")
    training.merge(fresh, batch, deletes)


def refresh_training_set(spark: SparkSession, folder: str, n_batches: int = 4,
                         station: str = TRAINING_STATION, out: str | None = None) -> DataFrame:
    """Keep a stored training table current while posts arrive in batches (weather
    is all present); return it, equal to the table built from all posts.  A later call with
    the same ``out`` merges what is new since."""
    state = StatusState(spark, out or run_dir(spark, "training_state"))
    weather = station_weather(read_table(spark, folder, "station_daily"), station).checkpoint()
    posts = state.new_posts(read_table(spark, folder, "trail_posts"))
    for batch in arrival_batches(posts, n_batches):
        changed = merge_posts(state, batch)
        if changed is not None:
            refresh_training_rows(state, weather, changed)
        state.finish()
    return state.training.current_or_empty(TRAINING_SCHEMA)
