"""Change logs to dense daily panels.

A change log holds irregular posts per key, several a day.  These operators
collapse it to one row per key and day, carry the last known value forward
over the days without posts, and join such logs to a grid as of a day.

All windows are partitioned by the key.  Heavy keys are collapsed to one row
per day (with map-side partial aggregation) before any window runs, so a
window partition holds at most one row per calendar day of the key's range,
however many posts the key has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailcast.functions.dates import time_of_day_text, to_day
from trailcast.functions.labels import status_label
from trailcast.operators.relational import spread


def valid_posts(posts: DataFrame, text_col: str = "posted_at") -> DataFrame:
    """Posts whose text begins with a valid ``yyyy-MM-dd`` date, with that ``day``
    and the post's clock time as text (``tod``)."""
    return (posts.withColumn("day", to_day(text_col))
            .where(F.col("day").isNotNull())
            .withColumn("tod", time_of_day_text(text_col)))


def latest_non_null(value: str, *order: str | Column) -> Column:
    """Aggregate: ``value`` of the row with the greatest ``order`` among rows where it is non-null.

    ``max_by`` alone would return the newest row's value even when that value
    is NULL; nulling the ordering of such rows skips them.
    """
    keys = [F.col(o) if isinstance(o, str) else o for o in order]
    ordering = F.struct(*keys) if len(keys) > 1 else keys[0]
    return F.max_by(F.col(value), F.when(F.col(value).isNotNull(), ordering))


def last_per_day(posts: DataFrame, key: str = "trail", day: str = "day",
                 value: str = "status", order: tuple[str, ...] = ("tod", "post_id"),
                 id_col: str = "post_id") -> DataFrame:
    """One row per key and day: the day's last non-null ``value`` and its distinct post count.

    Posts are first combined where they are read, so a busy trail's day reaches its
    task as a few partial results.
    """
    return (posts.groupBy(key, day)
            .agg(latest_non_null(value, *order).alias(f"last_{value}"),
                 F.count_distinct(id_col).alias("posts")))


def last_status_per_day(posts: DataFrame) -> DataFrame:
    """Last posted status of each trail and day with a valid post, its label and post count."""
    daily = last_per_day(valid_posts(posts))
    return daily.select("trail", "day", "last_status",
                        status_label("last_status").alias("label"), "posts")


def carry_forward_days(daily: DataFrame, end: Column, key: str = "trail", day: str = "day",
                       value: str = "last_status", out: str = "status",
                       counts: tuple[str, ...] = ("posts",)) -> DataFrame:
    """Dense panel from one row per key and posted day.

    Each key gets every calendar day from its first posted day to ``end``
    (a scalar column such as a scalar subquery), carrying its last non-null
    ``value`` forward.  Each posted day fans out to the days until the key's
    next posted day, so no grid is built and joined back; ``counts`` columns
    keep their value on the posted day and are 0 on filled days.
    """
    w = Window.partitionBy(key).orderBy(day)
    carried = daily.select(
        key, day, *counts,
        F.last(value, ignorenulls=True).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(out),
        F.lead(day).over(w).alias("_next"),
    )
    last_day = F.coalesce(F.date_sub(F.col("_next"), 1), end)
    fanned = carried.select(
        key, F.col(day).alias("_posted"), out, *counts,
        F.explode(F.sequence(F.col(day), last_day)).alias(day))
    on_posted = F.col(day) == F.col("_posted")
    return fanned.select(
        key, day, out,
        *[F.when(on_posted, F.col(c)).otherwise(F.lit(0)).cast("bigint").alias(c) for c in counts])


def daily_status_panel(posts: DataFrame, since: Column | None = None) -> DataFrame:
    """Trail-by-day panel: per trail every day from its first valid post day to the
    latest valid post day of all trails, with the carried-forward status, its
    label and the day's distinct post count.  A status never passes between trails.

    With ``since`` (a date column, e.g. a scalar subquery) only the panel's
    rows from that day on are built: posts before it are reduced to each
    trail's last non-null status (one aggregate), which is carried in, so
    the days before ``since`` are never generated.
    """
    valid = valid_posts(posts)
    end = valid.select(F.max("day")).scalar()
    if since is None:
        daily = last_per_day(valid)
    else:
        daily = last_per_day(valid.where(F.col("day") >= since))
        prior = (valid.where(F.col("day") < since).groupBy("trail")
                 .agg(latest_non_null("status", "day", "tod", "post_id").alias("last_status"))
                 .select("trail", F.date_sub(since, 1).alias("day"), "last_status",
                         F.lit(0).cast("bigint").alias("posts")))
        daily = daily.unionByName(prior)
    panel = carry_forward_days(spread(daily, "trail"), end)  # a post may stand for hundreds of days
    if since is not None:
        panel = panel.where(F.col("day") >= since)
    return panel.select("trail", "day", "status", status_label("status").alias("label"), "posts")


def date_spine(df: DataFrame, day: str = "day") -> DataFrame:
    """Every day from the table's first to its last ``day``, inclusive, one row each."""
    bounds = df.agg(F.min(day).alias("lo"), F.max(day).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias(day))


def key_day_grid(df: DataFrame, key: str, day: str = "day", per_key: bool = False) -> DataFrame:
    """Every (key, day) pair of the table's day range, generated on the executors.

    With ``per_key`` each key's range starts at its own first day instead of
    the table's.  The range end is a scalar subquery, not a join.
    """
    end = df.select(F.max(day)).scalar()
    starts = df.groupBy(key).agg(F.min(day).alias("_lo"))
    lo = F.col("_lo") if per_key else df.select(F.min(day)).scalar()
    return starts.select(key, F.explode(F.sequence(lo, end)).alias(day))


def asof_join(left: DataFrame, right: DataFrame, by: str, on: str,
              payload: list[str], tiebreak: list[str] | None = None) -> DataFrame:
    """Backward as-of left join without tolerance.

    Each left row gets the payload of the newest right row of the same ``by``
    value whose ``on`` is at or before its own (equal values match).  Among
    right rows with the same ``on``, the greatest ``tiebreak`` wins.  Left and
    right are stacked and swept in one sorted window per ``by`` value; the
    payload travels as one struct so a NULL field is never filled from an
    older right row.
    """
    tiebreak = tiebreak or []
    pay = F.struct(*[F.col(c) for c in payload])
    right_rows = right.select(
        F.col(by), F.col(on), F.lit(0).alias("_side"),
        *[F.col(t).alias(f"_tb{i}") for i, t in enumerate(tiebreak)],
        pay.alias("_pay"))
    left_cols = left.columns
    left_rows = left.select(
        F.col(by), F.col(on), F.lit(1).alias("_side"),
        *[F.lit(None).cast(right.schema[t].dataType).alias(f"_tb{i}")
          for i, t in enumerate(tiebreak)],
        F.lit(None).cast(pay_type(right, payload)).alias("_pay"),
        F.struct(*[F.col(c) for c in left_cols]).alias("_left"))
    stacked = left_rows.unionByName(right_rows, allowMissingColumns=True)
    order = [F.col(on), F.col("_side")] + [F.col(f"_tb{i}") for i in range(len(tiebreak))]
    w = (Window.partitionBy(by).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    swept = stacked.withColumn("_hit", F.last("_pay", ignorenulls=True).over(w))
    out = swept.where(F.col("_side") == 1)
    return out.select(*[F.col("_left").getField(c).alias(c) for c in left_cols],
                      *[F.col("_hit").getField(c).alias(c) for c in payload])


def pay_type(df: DataFrame, cols: list[str]):
    """Struct type of the given columns of ``df``."""
    return df.select(F.struct(*[F.col(c) for c in cols]).alias("s")).schema["s"].dataType


def forward_fill(df: DataFrame, key: str, order: list[str], cols: list[str]) -> DataFrame:
    """Last non-null value of each column carried forward within each key."""
    w = (Window.partitionBy(key).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})
