"""How rain closes trails: how long they take to dry, and whether the heavy-rain limits are well set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailcast.functions.labels import RAIN_OVERRIDE
from trailcast.operators.panel import last_status_per_day, valid_posts
from trailcast.plans.posts import _PANEL_SQL
from trailcast.plans.stations import _DISTINCT_SQL
from trailcast.plans.training import _TRAINING_SQL, EXACT, TRAINING_STATION, station_weather, training_rows
from trailcast.sources.tables import read_table

HEAVY = RAIN_OVERRIDE["prcp"]


def open_after_rain(posts: DataFrame, weather: DataFrame, heavy: float = HEAVY) -> DataFrame:
    """Per trail and days since the last day of heavy rain: posted days and how many of them were open.

    ``weather`` has one row per day with exact ``prcp``.  Days that only carry an old status
    forward don't count, nor do days before the first heavy rain.
    """
    posted = last_status_per_day(posts).where("label IS NOT NULL").checkpoint()
    wet = weather.where(F.col("prcp") >= F.lit(heavy).cast(EXACT)).select(
        F.col("day").alias("rain_day"), F.lead("day").over(Window.orderBy("day")).alias("next"))
    # one row for every day from the first heavy rain on, a calendar's worth
    end = posted.select(F.max("day")).scalar()
    last = F.coalesce(F.date_sub("next", 1), F.greatest(end, F.col("rain_day")))
    calendar = wet.select("rain_day", F.explode(F.sequence("rain_day", last)).alias("day"))
    since = F.date_diff("day", "rain_day").cast("int").alias("days_since")
    return posted.join(calendar, "day").groupBy("trail", since).agg(
        F.count(F.lit(1)).alias("posted_days"), F.count_if(F.col("label") == 1).alias("open_days"),
        F.avg(F.col("label").cast("double")).alias("open_share"))


def drying_curve(spark: SparkSession, folder: str, station: str = TRAINING_STATION, heavy: float = HEAVY) -> DataFrame:
    """How long after heavy rain each trail reopens."""
    return open_after_rain(read_table(spark, folder, "trail_posts"),
                           station_weather(read_table(spark, folder, "station_daily"), station), heavy)


DRYING_CURVE_SQL = f"""
WITH {_PANEL_SQL},
{_DISTINCT_SQL},
h AS (SELECT obs_date FROM sd WHERE station = 'ZZW00093001' AND prcp::DECIMAL(24,6) + snow::DECIMAL(24,6) >= 0.5),
p AS (SELECT trail, day, arg_max(status, {{'t': tod, 'i': post_id}}) FILTER (WHERE status IS NOT NULL) AS status
      FROM (SELECT post_id, trail, status, try_strptime(posted_at[1:10], '%Y-%m-%d')::DATE AS day, posted_at[12:19] AS tod
            FROM trail_posts) WHERE day IS NOT NULL GROUP BY trail, day),
s AS (SELECT trail, (status <> 'closed')::INT AS label, day - (SELECT max(obs_date) FROM h WHERE obs_date <= day) AS days_since
      FROM p WHERE status IN ('open', 'caution', 'freeze', 'closed'))
SELECT trail, days_since::INT AS days_since, count(*)::BIGINT AS posted_days, sum(label)::BIGINT AS open_days,
       avg(label) AS open_share
FROM s WHERE days_since IS NOT NULL GROUP BY ALL
"""


def review_limits(rows: DataFrame, limits: dict[str, float] = RAIN_OVERRIDE) -> DataFrame:
    """Per trail and rain measure: how well the set limit tells closed from open days, and the best limit.

    ``rows`` has the measures and the posted ``label`` of each day.  The skill of a limit is the
    share of closed days at or above it less that of open days.  Limits of one trail are compared
    by whole numbers, so equal skills are equal; the largest of them is the best.
    """
    measures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"), F.lit(limit).alias("set_limit"))
                         for m, limit in limits.items()])
    values = rows.select("trail", "label", F.inline(measures)).groupBy("trail", "measure", "set_limit", "value").agg(
        F.count_if(F.col("label") == 1).alias("open"), F.count_if(F.col("label") == 0).alias("closed"))
    whole = Window.partitionBy("trail", "measure")
    above = whole.orderBy(F.col("value").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    called = values.select(
        "*", F.sum("open").over(whole).alias("open_days"), F.sum("closed").over(whole).alias("closed_days"),
        F.sum("open").over(above).alias("open_called"), F.sum("closed").over(above).alias("closed_called"))
    margin = F.col("closed_called") * F.col("open_days") - F.col("open_called") * F.col("closed_days")
    set_margin = F.when(F.col("value") >= F.col("set_limit"), F.col("closed") * F.col("open_days") - F.col("open") * F.col("closed_days"))
    best = called.where("open_days > 0 AND closed_days > 0").groupBy(
        "trail", "measure", "open_days", "closed_days", "set_limit").agg(
        F.coalesce(F.sum(set_margin), F.lit(0)).alias("set"), F.max(F.struct(margin.alias("margin"), "value")).alias("best"))
    skill = lambda m: F.col(m) / (F.col("open_days").cast("double") * F.col("closed_days"))
    return best.select("trail", "measure", "open_days", "closed_days", "set_limit", skill("set").alias("set_skill"),
                       F.col("best.value").alias("best_limit"), skill("best.margin").alias("best_skill"))


def rain_limit_review(spark: SparkSession, folder: str, station: str = TRAINING_STATION) -> DataFrame:
    """Whether other heavy-rain limits would separate each trail's closed days better."""
    posts = read_table(spark, folder, "trail_posts")
    rows = training_rows(posts, read_table(spark, folder, "station_daily"), station)
    return review_limits(rows.join(valid_posts(posts).select("trail", "day"), ["trail", "day"], "left_semi"))


RAIN_LIMIT_REVIEW_SQL = f"""
WITH {_TRAINING_SQL},
d AS (SELECT DISTINCT trail, try_strptime(posted_at[1:10], '%Y-%m-%d')::DATE AS day FROM trail_posts),
f2 AS (SELECT f.trail, (f.status <> 'closed')::INT AS label, f.prcp, f.prcp_2d, f.prcp_3d FROM f JOIN d USING (trail, day)
       WHERE f.status IN ('open', 'caution', 'freeze', 'closed')),
m AS (SELECT trail, label, 'prcp' AS measure, prcp AS v, 0.50 AS l FROM f2
      UNION ALL SELECT trail, label, 'prcp_2d', prcp_2d, 1.25 FROM f2
      UNION ALL SELECT trail, label, 'prcp_3d', prcp_3d, 2.25 FROM f2),
t2 AS (SELECT trail, measure, l, count(*) FILTER (WHERE label = 1) AS o, count(*) FILTER (WHERE label = 0) AS c,
              count(*) FILTER (WHERE label = 1 AND v >= l) AS so, count(*) FILTER (WHERE label = 0 AND v >= l) AS sc
       FROM m GROUP BY ALL),
c AS (SELECT a.trail, a.measure, a.v, count(*) FILTER (WHERE m.label = 1) AS vo, count(*) FILTER (WHERE m.label = 0) AS vc
      FROM (SELECT DISTINCT trail, measure, v FROM m) a JOIN m ON m.trail = a.trail AND m.measure = a.measure AND m.v >= a.v
      GROUP BY ALL)
SELECT trail, measure, o::BIGINT AS open_days, c::BIGINT AS closed_days, l::DOUBLE AS set_limit,
       (sc * o - so * c)::DOUBLE / (o * c) AS set_skill, b.v::DOUBLE AS best_limit, b.k::DOUBLE / (o * c) AS best_skill
FROM (SELECT t2.trail, t2.measure, l, o, t2.c AS c, so, sc, max({{'k': vc * o - vo * t2.c, 'v': v}}) AS b
      FROM t2 JOIN c ON t2.trail = c.trail AND t2.measure = c.measure WHERE o > 0 AND t2.c > 0 GROUP BY ALL)
"""
