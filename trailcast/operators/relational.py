"""Projections, filters, unions, deduplication and newest-row selection."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailcast.functions.dates import as_date

# Rows above which a side is never broadcast, whatever its estimated size.
BROADCAST_ROW_LIMIT = 2_000_000


def select_existing(df: DataFrame, cols: list[str]) -> DataFrame:
    """The listed columns that exist, in list order."""
    return df.select(*[c for c in cols if c in df.columns])


def rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns that exist."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def filter_keys(df: DataFrame, key: str, include=None, exclude=None) -> DataFrame:
    """Keep rows whose key is in ``include`` (when given) and not in ``exclude``."""
    if include is not None:
        df = df.where(F.col(key).isin(list(include)))
    if exclude:
        df = df.where(~F.col(key).isin(list(exclude)))
    return df


def filter_days(df: DataFrame, day: str, start: str | dt.date | None = None,
                end: str | dt.date | None = None) -> DataFrame:
    """Half-open day range ``[start, end)``; either bound may be omitted."""
    if start is not None:
        df = df.where(F.col(day) >= as_date(start))
    if end is not None:
        df = df.where(F.col(day) < as_date(end))
    return df


def rows_at_latest(df: DataFrame, day: str) -> DataFrame:
    """All rows on the table's greatest ``day`` (a scalar subquery, no join)."""
    return df.where(F.col(day) == df.select(F.max(day)).scalar())


def newest_per_key(df: DataFrame, keys: list[str], order: list[str | Column],
                   cols: list[str] | None = None) -> DataFrame:
    """For each key, the row with the greatest ``order`` (an aggregate, so the
    map side keeps one row per key before shuffling).

    Only for tables whose rows are unique on ``keys + order`` or whose ties are
    identical rows.
    """
    cols = [c for c in (cols or df.columns) if c not in keys]
    ordering = [F.col(o) if isinstance(o, str) else o for o in order]
    ordkey = F.struct(*ordering) if len(ordering) > 1 else ordering[0]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), ordkey).alias("_row"))
    return best.select(*keys, *[F.col("_row").getField(c).alias(c) for c in cols])


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """``row_number() == 1`` per key under ``order`` (planned as a group limit)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Stack tables by column name; absent columns become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_prefer(dfs: list[DataFrame], keys: list[str]) -> DataFrame:
    """Stack tables; for each key the row from the earliest table in the list wins."""
    tagged = [d.withColumn("_priority", F.lit(i)) for i, d in enumerate(dfs)]
    stacked = union_all(*tagged)
    cols = [c for c in stacked.columns if c not in keys and c != "_priority"]
    best = stacked.groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("_priority")).alias("_row"))
    return best.select(*keys, *[F.col("_row").getField(c).alias(c) for c in cols])


def top_n(df: DataFrame, n: int, *order: Column) -> DataFrame:
    """First ``n`` rows of the sorted table."""
    return df.orderBy(*order).limit(n)


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast only if it has at most ``max_rows`` rows.

    The count runs first, so the hint is given only behind a measured bound;
    larger inputs are left to a shuffle join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def spread(rows: DataFrame, *keys: str, per_core: int = 4) -> DataFrame:
    """Rows grouped by ``keys`` over enough tasks for all cores, for rows that are few for the work
    or the rows they make, so that their size, by which Spark would merge tasks, says nothing about it.
    Groups that each take seconds need more tasks ``per_core``, or the cores finish at different times.

    There is one task fewer than a join or an aggregate by the same keys makes.  With as many, Spark
    would take such rows as spread already, and merge their tasks after all."""
    spark = rows.sparkSession
    tasks = max(per_core * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return rows.repartition(tasks - 1, *keys)
