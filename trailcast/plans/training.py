"""The labelled training table and the statistics derived from it."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailcast.functions.dates import as_date
from trailcast.functions.labels import OPEN_STATUSES, CLOSED_STATUSES, heavy_rain, status_label
from trailcast.functions.weather import total_precip
from trailcast.operators import panel as P
from trailcast.operators.relational import sized_broadcast
from trailcast.plans.posts import _PANEL_SQL
from trailcast.sources.sinks import write_run_table
from trailcast.plans.stations import _DISTINCT_SQL, distinct_station_rows, most_complete
from trailcast.sources.tables import read_table

TRAINING_STATION = "ZZW00093001"
FEATURES = ["prcp", "prcp_3d", "prcp_5d", "tmax_5d"]
# Rain is summed as exact decimals so the heavy-rain thresholds are met exactly.
EXACT = "decimal(24,6)"


def station_weather(station_daily: DataFrame, station: str,
                    cutoff: str | dt.date | None = None) -> DataFrame:
    """One station's distinct daily rows before ``cutoff``: day, total precipitation
    (rain plus snow, NULL when either is missing, exact decimal), maximum
    temperature and wind.  Without a named station the most complete one is used."""
    if station is None:
        station = most_complete(station_daily).select("station").scalar()
    rows = station_daily.where(F.col("station") == station)
    if cutoff is not None:
        rows = rows.where(F.col("obs_date") < as_date(cutoff))
    rows = distinct_station_rows(rows)
    return rows.select(
        F.col("obs_date").alias("day"),
        total_precip(F.col("prcp").cast(EXACT), F.col("snow").cast(EXACT)).alias("prcp"),
        "tmax", "awnd")


def _exact_frame(n: int):
    return Window.partitionBy("trail").orderBy("day").rowsBetween(1 - n, 0)


def labelled_rows(panel: DataFrame, weather: DataFrame) -> DataFrame:
    """Panel days joined to the day's weather with rolling features, nulls filled,
    and the posted label before the heavy-rain rule (``label``) and after it
    (``target``).  Rows whose status is not a known one are dropped after the
    rolling features, so they still count in the frames.

    The weather of one station has at most one row per calendar day; it is
    broadcast only after its row count is checked.
    """
    joined = panel.join(sized_broadcast(weather), "day", "inner")
    sums = {f"prcp_{n}d": F.sum("prcp").over(_exact_frame(n)) for n in (2, 3, 5)}
    feats = joined.select(
        "day", "trail", "status", "prcp", "awnd", "tmax",
        *[c.alias(n) for n, c in sums.items()],
        F.avg("tmax").over(_exact_frame(5)).alias("tmax_5d"))
    zero = F.lit(0).cast(EXACT)
    filled = feats.select(
        "day", "trail", "status", "awnd", "tmax",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ["prcp", "prcp_2d", "prcp_3d", "prcp_5d"]],
        F.coalesce(F.col("tmax_5d"), F.lit(0.0)).alias("tmax_5d"))
    known = filled.where(F.col("status").isin(*(OPEN_STATUSES + CLOSED_STATUSES)))
    label = status_label("status")
    return known.select(
        "day", "trail", label.alias("label"),
        F.when(heavy_rain(), F.lit(0)).otherwise(label).cast("int").alias("target"),
        heavy_rain().alias("heavy_rain"),
        *[F.col(c).cast("double").alias(c) for c in ["prcp", "prcp_2d", "prcp_3d", "prcp_5d"]],
        "tmax_5d", "awnd", "tmax")


def training_rows(posts: DataFrame, station_daily: DataFrame,
                  station: str = TRAINING_STATION, cutoff=None) -> DataFrame:
    """Labelled rows with every intermediate column (see ``labelled_rows``)."""
    return labelled_rows(P.daily_status_panel(posts),
                         station_weather(station_daily, station, cutoff))


def training_set(posts: DataFrame, station_daily: DataFrame,
                 station: str = TRAINING_STATION, cutoff=None) -> DataFrame:
    """The training table: day, trail, target and the four model features."""
    return training_rows(posts, station_daily, station, cutoff).select(
        "day", "trail", "target", *FEATURES)


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "trail_posts"), read_table(spark, folder, "station_daily")


def build_training_set(spark: SparkSession, folder: str, station: str = TRAINING_STATION,
                       cutoff: str | None = None) -> DataFrame:
    """Build the labelled training table, write it for this run and return it."""
    _, stored = write_run_table(spark, training_set(*_inputs(spark, folder), station, cutoff),
                                "training_set")
    return stored


_TRAINING_SQL = f"""
{_PANEL_SQL},
{_DISTINCT_SQL},
w AS (
  SELECT obs_date AS day, prcp::DECIMAL(24,6) + snow::DECIMAL(24,6) AS prcp, tmax
  FROM sd WHERE station = 'ZZW00093001'),
j AS (SELECT l.day, l.trail, l.status, w.prcp, w.tmax FROM labelled l JOIN w ON l.day = w.day),
f AS (
  SELECT day, trail, status,
         coalesce(prcp, 0) AS prcp,
         coalesce(sum(prcp) OVER (PARTITION BY trail ORDER BY day ROWS 1 PRECEDING), 0) AS prcp_2d,
         coalesce(sum(prcp) OVER (PARTITION BY trail ORDER BY day ROWS 2 PRECEDING), 0) AS prcp_3d,
         coalesce(sum(prcp) OVER (PARTITION BY trail ORDER BY day ROWS 4 PRECEDING), 0) AS prcp_5d,
         coalesce(avg(tmax) OVER (PARTITION BY trail ORDER BY day ROWS 4 PRECEDING), 0) AS tmax_5d
  FROM j),
t AS (
  SELECT day, trail,
         CASE WHEN status IN ('open', 'caution', 'freeze') THEN 1 ELSE 0 END AS label,
         (prcp >= 0.50 OR prcp_2d >= 1.25 OR prcp_3d >= 2.25) AS heavy,
         prcp::DOUBLE AS prcp, prcp_3d::DOUBLE AS prcp_3d, prcp_5d::DOUBLE AS prcp_5d, tmax_5d
  FROM f WHERE status IN ('open', 'caution', 'freeze', 'closed'))"""

BUILD_TRAINING_SET_SQL = f"""
WITH {_TRAINING_SQL}
SELECT day, trail, (CASE WHEN heavy THEN 0 ELSE label END)::INT AS target,
       prcp, prcp_3d, prcp_5d, tmax_5d
FROM t
"""


def override_counts(rows: DataFrame) -> DataFrame:
    """Per trail: training rows, posted-open rows and those the heavy-rain rule closes."""
    out = rows.groupBy("trail").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 1).alias("posted_open"),
        F.count_if((F.col("label") == 1) & F.col("heavy_rain")).alias("overridden"))
    return out.withColumn("override_share", F.try_divide(
        F.col("overridden").cast("double"), F.col("posted_open").cast("double")))


def label_override_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many posted-open training days per trail the heavy-rain rule closes."""
    return override_counts(training_rows(*_inputs(spark, folder)))


LABEL_OVERRIDE_COUNTS_SQL = f"""
WITH {_TRAINING_SQL}
SELECT trail, count(*)::BIGINT AS rows, count(*) FILTER (WHERE label = 1)::BIGINT AS posted_open,
       count(*) FILTER (WHERE label = 1 AND heavy)::BIGINT AS overridden,
       CASE WHEN count(*) FILTER (WHERE label = 1) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE label = 1 AND heavy))::DOUBLE
                 / count(*) FILTER (WHERE label = 1) END AS override_share
FROM t GROUP BY trail
"""


def class_ratios(train: DataFrame, label: str = "target") -> DataFrame:
    """Negatives / positives over all rows (trail NULL) and per trail, in one pass (rollup)."""
    out = train.rollup("trail").agg(
        F.count_if(F.col(label) == 0).alias("negatives"),
        F.count_if(F.col(label) == 1).alias("positives"))
    return out.withColumn("ratio", F.try_divide(F.col("negatives").cast("double"),
                                                F.col("positives").cast("double")))


def class_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """The weight of open rows: closed / open training rows, overall and per trail."""
    return class_ratios(training_set(*_inputs(spark, folder)))


CLASS_RATIO_SQL = f"""
WITH {_TRAINING_SQL},
s AS (SELECT trail, (CASE WHEN heavy THEN 0 ELSE label END) AS target FROM t)
SELECT trail, count(*) FILTER (WHERE target = 0)::BIGINT AS negatives,
       count(*) FILTER (WHERE target = 1)::BIGINT AS positives,
       CASE WHEN count(*) FILTER (WHERE target = 1) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE target = 0))::DOUBLE / count(*) FILTER (WHERE target = 1) END AS ratio
FROM s GROUP BY ROLLUP (trail)
"""


def column_stats(df: DataFrame, cols: list[str]) -> Column:
    """A scalar subquery holding mean and population deviation of each column,
    computed once for all rows and read by every row without a join."""
    fields = []
    for c in cols:
        fields += [F.avg(c).alias(f"{c}_mean"), F.stddev_pop(c).alias(f"{c}_sd")]
    return df.agg(F.struct(*fields).alias("s")).scalar()


def z_score(c: str, stats: Column) -> Column:
    """``(c - mean) / deviation``, 0 for a constant column."""
    sd = stats.getField(f"{c}_sd")
    return F.when(sd == 0, F.lit(0.0)).otherwise((F.col(c) - stats.getField(f"{c}_mean")) / sd)


def standardize(df: DataFrame, cols: list[str], keys: list[str]) -> DataFrame:
    """Z-scores ``z_<col>`` over all rows, with population deviations."""
    stats = column_stats(df, cols)
    return df.select(*keys, *[z_score(c, stats).alias(f"z_{c}") for c in cols])


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """The four model features as z-scores over the whole training table."""
    return standardize(training_set(*_inputs(spark, folder)), FEATURES, ["trail", "day"])


STANDARDIZE_FEATURES_SQL = f"""
WITH {_TRAINING_SQL},
s AS (SELECT avg(prcp) AS m1, stddev_pop(prcp) AS s1, avg(prcp_3d) AS m2, stddev_pop(prcp_3d) AS s2,
             avg(prcp_5d) AS m3, stddev_pop(prcp_5d) AS s3, avg(tmax_5d) AS m4, stddev_pop(tmax_5d) AS s4
      FROM t)
SELECT trail, day,
       CASE WHEN s1 = 0 THEN 0 ELSE (prcp - m1) / s1 END AS z_prcp,
       CASE WHEN s2 = 0 THEN 0 ELSE (prcp_3d - m2) / s2 END AS z_prcp_3d,
       CASE WHEN s3 = 0 THEN 0 ELSE (prcp_5d - m3) / s3 END AS z_prcp_5d,
       CASE WHEN s4 = 0 THEN 0 ELSE (tmax_5d - m4) / s4 END AS z_tmax_5d
FROM t, s
"""


def first_component(df: DataFrame, cols: list[str]) -> tuple[list[float], float, Column]:
    """First principal component of the standardized ``cols``.

    Means, deviations and cross-products are one distributed aggregate; only
    the small ``k x k`` covariance reaches the driver for the eigen
    decomposition.  The eigenvector is signed so its largest-magnitude loading
    is positive (the first on ties).  Returns the loadings, the explained
    variance ratio and the projection as a column expression.
    """
    k = len(cols)
    aggs = [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    aggs += [F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]
    aggs += [F.avg(F.col(a) * F.col(b)).alias(f"p{i}_{j}")
             for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i]
    r = df.agg(*aggs).first().asDict()
    m = np.array([r[f"m{i}"] or 0.0 for i in range(k)])
    s = np.array([r[f"s{i}"] or 0.0 for i in range(k)])
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            if s[i] > 0 and s[j] > 0:
                cov[i, j] = cov[j, i] = (r[f"p{i}_{j}"] - m[i] * m[j]) / (s[i] * s[j])
    vals, vecs = np.linalg.eigh(cov)
    top = int(np.argmax(vals))
    vec = vecs[:, top]
    lead = int(np.argmax(np.round(np.abs(vec), 12)))
    if vec[lead] < 0:
        vec = -vec
    total = float(vals.sum())
    evr = float(vals[top] / total) if total > 0 else float("nan")
    proj = F.lit(0.0)
    for i, c in enumerate(cols):
        if s[i] > 0:
            proj = proj + F.lit(float(vec[i])) * (F.col(c) - F.lit(float(m[i]))) / F.lit(float(s[i]))
    return [float(v) for v in vec], evr, proj


def weather_components(rows: DataFrame) -> DataFrame:
    """Same-day (wind, temperature, rain) and five-day (temperature, rain)
    principal components of the training rows, fitted once on all rows."""
    base = rows.select("trail", "day", F.coalesce("awnd", F.lit(0.0)).alias("awnd"),
                       F.coalesce("tmax", F.lit(0.0)).alias("tmax"), "prcp", "tmax_5d", "prcp_5d")
    base = base.checkpoint()
    _, evr_a, pc_a = first_component(base, ["awnd", "tmax", "prcp"])
    _, evr_b, pc_b = first_component(base, ["tmax_5d", "prcp_5d"])
    return base.select("trail", "day", pc_a.alias("pc1_1d"), pc_b.alias("pc1_5d"),
                       F.lit(evr_a).alias("evr_1d"), F.lit(evr_b).alias("evr_5d"))


def weather_pca(spark: SparkSession, folder: str) -> DataFrame:
    """First principal components of standardized same-day and five-day weather."""
    return weather_components(training_rows(*_inputs(spark, folder)))
