"""Jobs over the trail status feed: ingest, quality, daily status and spells."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcast.functions.dates import as_date, to_day, utc_day, wall_time
from trailcast.functions.labels import CLOSED_STATUSES, OPEN_STATUSES, status_label
from trailcast.operators import panel as P
from trailcast.operators.quality import day_runs
from trailcast.sources.sinks import write_run_table
from trailcast.sources.tables import read_table

KNOWN_STATUSES = OPEN_STATUSES + CLOSED_STATUSES


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trail_posts")


def _sites(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trail_sites")


# ---------------------------------------------------------------- ingest

def clean_posts(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw posts into the clean post table and the quarantine.

    Clean: one row per post id with a valid date in its first 10 characters,
    with ``day``, ``post_time`` (wall time, NULL when the clock part fails) and
    the exact-match ``label``.  Quarantine: one row per post id whose date
    does not parse, with its raw ``posted_at``.  Copies share a post id and
    are identical, so one row per id is kept.
    """
    once = posts.dropDuplicates(["post_id"])
    dated = once.withColumn("day", to_day("posted_at"))
    clean = dated.where(F.col("day").isNotNull()).select(
        "post_id", "trail", "day", wall_time("posted_at").alias("post_time"), "status",
        status_label("status").alias("label"), "note", "source", "received_at")
    quarantine = dated.where(F.col("day").isNull()).select("post_id", "posted_at")
    return clean, quarantine


def ingest_trail_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the feed with its declared schema, write the clean and quarantine tables
    for this run and return the clean table."""
    clean, quarantine = clean_posts(_posts(spark, folder))
    _, stored = write_run_table(spark, clean, "clean_posts")
    write_run_table(spark, quarantine, "quarantined_posts")
    return stored


# ---------------------------------------------------------------- quality

def post_quality(posts: DataFrame, sites: DataFrame) -> DataFrame:
    """Per trail value: rows, distinct posts, repeats, bad dates, off-list
    statuses, late arrivals (received two or more UTC days after the post
    day) and whether the name is in the registry.

    Copies are collapsed per (trail, post id) first, with map-side partial
    aggregation, so a heavy trail is spread over many tasks before the
    per-trail totals are summed.
    """
    day = to_day("posted_at")
    per_post = posts.groupBy("trail", "post_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.any_value(day.isNull()).alias("bad_date"),
        F.any_value(F.col("status").isNull() | ~F.col("status").isin(*KNOWN_STATUSES))
        .alias("bad_status"),
        F.any_value(F.date_diff(utc_day("received_at"), day) >= 2).alias("late"))
    per_trail = per_post.groupBy("trail").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("bad_date")).alias("bad_date"),
        F.count_if(F.col("bad_status")).alias("bad_status"),
        F.count_if(F.coalesce(F.col("late"), F.lit(False))).alias("late"))
    registry = sites.select("trail").distinct().withColumn("in_registry", F.lit(True))
    joined = per_trail.join(registry, "trail", "left")
    return joined.select(
        "trail", "rows", "posts", (F.col("rows") - F.col("posts")).alias("repeats"),
        "bad_date", "bad_status", "late",
        F.coalesce(F.col("in_registry"), F.lit(False)).alias("in_registry"))


def post_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Validation report of the status feed, one row per trail value."""
    return post_quality(_posts(spark, folder), _sites(spark, folder))


POST_QUALITY_REPORT_SQL = """
WITH p AS (
  SELECT trail, post_id, count(*) AS copies,
         any_value(try_strptime(substr(posted_at, 1, 10), '%Y-%m-%d')::DATE) AS day,
         any_value(status) AS status, any_value(received_at) AS received_at
  FROM trail_posts GROUP BY trail, post_id)
SELECT p.trail, sum(copies)::BIGINT AS rows, count(*)::BIGINT AS posts,
       (sum(copies) - count(*))::BIGINT AS repeats,
       count(*) FILTER (WHERE day IS NULL)::BIGINT AS bad_date,
       count(*) FILTER (WHERE status IS NULL
                        OR status NOT IN ('open', 'caution', 'freeze', 'closed'))::BIGINT AS bad_status,
       count(*) FILTER (WHERE day IS NOT NULL
                        AND date_diff('day', day, (received_at AT TIME ZONE 'UTC')::DATE) >= 2)::BIGINT AS late,
       bool_or(s.trail IS NOT NULL) AS in_registry
FROM p LEFT JOIN (SELECT DISTINCT trail FROM trail_sites) s ON p.trail = s.trail
GROUP BY p.trail
"""


def approx_distinct_trails(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per post day, the HyperLogLog++ estimate of distinct trails (relative
    standard deviation ``rsd``).  Sketches merge map-side, so the cost is one
    small shuffle of sketches per day."""
    valid = posts.select("trail", to_day("posted_at").alias("day")).where(F.col("day").isNotNull())
    return valid.groupBy("day").agg(F.approx_count_distinct("trail", rsd).alias("trails"))


def approx_distinct_trails_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct reporting trails per day over the full feed."""
    return approx_distinct_trails(_posts(spark, folder))


def arrival_lag(posts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per source: distinct dated posts, days between post day and arrival (UTC
    day of ``received_at``) as median, 95th and 99th percentile (approximate,
    merged map-side) and maximum, and the share arriving two or more days late.
    The maximum bounds the late-data allowance a stream of the feed needs."""
    per_post = posts.groupBy("post_id").agg(
        F.any_value("source").alias("source"),
        F.any_value(F.date_diff(utc_day("received_at"), to_day("posted_at"))).alias("lag"))
    dated = per_post.where(F.col("lag").isNotNull())
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    out = dated.groupBy("source").agg(
        F.count(F.lit(1)).alias("posts"), q.alias("_q"), F.max("lag").alias("max_lag_days"),
        F.avg((F.col("lag") >= 2).cast("double")).alias("late_share"))
    return out.select("source", "posts", F.col("_q")[0].alias("p50_lag_days"),
                      F.col("_q")[1].alias("p95_lag_days"), F.col("_q")[2].alias("p99_lag_days"),
                      F.col("max_lag_days").cast("int").alias("max_lag_days"), "late_share")


def post_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How many days posts take to arrive, per source."""
    return arrival_lag(_posts(spark, folder))


# ---------------------------------------------------------------- daily status

def last_status_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Last status of each trail and posted day, with label and distinct post count."""
    return P.last_status_per_day(_posts(spark, folder))


_VALID_POSTS_SQL = """
v AS (
  SELECT DISTINCT post_id, trail, posted_at, status,
         try_strptime(substr(posted_at, 1, 10), '%Y-%m-%d')::DATE AS day
  FROM trail_posts),
vp AS (SELECT * FROM v WHERE day IS NOT NULL),
daily AS (
  SELECT trail, day,
         arg_max(status, substr(posted_at, 12, 8) || lpad(post_id::VARCHAR, 20, '0'))
           FILTER (WHERE status IS NOT NULL) AS last_status,
         count(DISTINCT post_id)::BIGINT AS posts
  FROM vp GROUP BY trail, day)"""

LAST_STATUS_PER_DAY_SQL = f"""
WITH {_VALID_POSTS_SQL}
SELECT trail, day, last_status,
       CASE WHEN last_status IN ('open', 'caution', 'freeze') THEN 1
            WHEN last_status = 'closed' THEN 0 END::INT AS label,
       posts
FROM daily
"""

_PANEL_SQL = f"""
{_VALID_POSTS_SQL},
bounds AS (SELECT trail, min(day) AS first_day FROM vp GROUP BY trail),
grid AS (
  SELECT trail, unnest(generate_series(first_day, (SELECT max(day) FROM vp), INTERVAL 1 DAY))::DATE AS day
  FROM bounds),
panel AS (
  SELECT g.trail, g.day,
         last_value(d.last_status IGNORE NULLS) OVER (
           PARTITION BY g.trail ORDER BY g.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS status,
         coalesce(d.posts, 0)::BIGINT AS posts
  FROM grid g LEFT JOIN daily d ON g.trail = d.trail AND g.day = d.day),
labelled AS (
  SELECT trail, day, status,
         CASE WHEN status IN ('open', 'caution', 'freeze') THEN 1
              WHEN status = 'closed' THEN 0 END::INT AS label,
         posts
  FROM panel)"""

DAILY_STATUS_PANEL_SQL = f"""
WITH {_PANEL_SQL}
SELECT trail, day, status, label, posts FROM labelled
"""


def daily_status_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dense trail-by-day status panel, write it for this run and return it."""
    panel = P.daily_status_panel(_posts(spark, folder))
    _, stored = write_run_table(spark, panel, "daily_status_panel")
    return stored


def post_bounds(posts: DataFrame) -> DataFrame:
    """Per trail with valid posts: first and last post day, active days, distinct posts."""
    valid = P.valid_posts(posts)
    per_day = valid.groupBy("trail", "day").agg(F.count_distinct("post_id").alias("_p"))
    return per_day.groupBy("trail").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("active_days"), F.sum("_p").cast("bigint").alias("posts"))


def trail_post_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """First and last reporting day, active days and posts per trail."""
    return post_bounds(_posts(spark, folder))


TRAIL_POST_BOUNDS_SQL = f"""
WITH {_VALID_POSTS_SQL}
SELECT trail, min(day) AS first_day, max(day) AS last_day,
       count(DISTINCT day)::BIGINT AS active_days, count(DISTINCT post_id)::BIGINT AS posts
FROM vp GROUP BY trail
"""


def stale(posts: DataFrame, sites: DataFrame, as_of: str | dt.date,
          max_age_days: int) -> DataFrame:
    """Registry trails whose newest valid post on or before ``as_of`` is older
    than ``max_age_days``, or that never posted."""
    d = as_date(as_of)
    valid = posts.select("trail", to_day("posted_at").alias("day")).where(
        F.col("day").isNotNull() & (F.col("day") <= d))
    last = valid.groupBy("trail").agg(F.max("day").alias("last_day"))
    joined = sites.select("trail").join(last, "trail", "left")
    return (joined.where(F.col("last_day").isNull()
                         | (F.col("last_day") < F.date_sub(d, max_age_days)))
            .select("trail", "last_day",
                    F.date_diff(d, F.col("last_day")).cast("int").alias("age_days")))


def stale_trails(spark: SparkSession, folder: str, as_of: str = "2023-09-25",
                 max_age_days: int = 14) -> DataFrame:
    """Registry trails with a stale or missing latest status post."""
    return stale(_posts(spark, folder), _sites(spark, folder), as_of, max_age_days)


STALE_TRAILS_SQL = """
WITH v AS (
  SELECT trail, try_strptime(substr(posted_at, 1, 10), '%Y-%m-%d')::DATE AS day FROM trail_posts),
last AS (SELECT trail, max(day) AS last_day FROM v
         WHERE day IS NOT NULL AND day <= DATE '2023-09-25' GROUP BY trail)
SELECT s.trail, l.last_day, date_diff('day', l.last_day, DATE '2023-09-25')::INT AS age_days
FROM trail_sites s LEFT JOIN last l ON s.trail = l.trail
WHERE l.last_day IS NULL OR l.last_day < DATE '2023-09-25' - INTERVAL 14 DAY
"""


def closed_spells(panel: DataFrame) -> DataFrame:
    """Maximal runs of consecutive closed (label 0) days per trail."""
    closed = panel.where(F.col("label") == 0).select("trail", "day")
    return day_runs(closed, "trail", "day")


def closure_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Spells of consecutive closed days per trail, from the daily panel."""
    return closed_spells(P.daily_status_panel(_posts(spark, folder)))


CLOSURE_SPELLS_SQL = f"""
WITH {_PANEL_SQL},
c AS (SELECT trail, day, day - (row_number() OVER (PARTITION BY trail ORDER BY day))::INT AS g
      FROM labelled WHERE label = 0)
SELECT trail, min(day) AS start_day, max(day) AS end_day,
       (date_diff('day', min(day), max(day)) + 1)::INT AS days
FROM c GROUP BY trail, g
"""


def monthly_status_mix(panel: DataFrame) -> DataFrame:
    """Per trail and month: open, closed and unknown days and the open share."""
    out = panel.groupBy("trail", F.trunc("day", "month").alias("month")).agg(
        F.count_if(F.col("label") == 1).alias("open_days"),
        F.count_if(F.col("label") == 0).alias("closed_days"),
        F.count_if(F.col("label").isNull()).alias("unknown_days"))
    return out.withColumn("open_share", F.try_divide(
        F.col("open_days").cast("double"), (F.col("open_days") + F.col("closed_days")).cast("double")))


def status_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly open, closed and unknown day counts per trail, with the open share."""
    return monthly_status_mix(P.daily_status_panel(_posts(spark, folder)))


STATUS_MIX_BY_MONTH_SQL = f"""
WITH {_PANEL_SQL}
SELECT trail, date_trunc('month', day)::DATE AS month,
       count(*) FILTER (WHERE label = 1)::BIGINT AS open_days,
       count(*) FILTER (WHERE label = 0)::BIGINT AS closed_days,
       count(*) FILTER (WHERE label IS NULL)::BIGINT AS unknown_days,
       CASE WHEN count(*) FILTER (WHERE label IN (0, 1)) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE label = 1))::DOUBLE
                 / (count(*) FILTER (WHERE label IN (0, 1))) END AS open_share
FROM labelled GROUP BY trail, month
"""
