"""Data-quality profiles: missing values, coverage and completeness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_missing(df: DataFrame, c: str) -> Column:
    """NULL, or NaN for floating-point columns."""
    dtype = df.schema[c].dataType
    col = F.col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def null_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per column: ``column_name`` (lower case), ``nulls`` and total ``rows``; one pass."""
    cols = cols or df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(is_missing(df, c)).alias(f"_n{i}") for i, c in enumerate(cols)])
    pairs = ", ".join(f"'{c.lower()}', _n{i}" for i, c in enumerate(cols))
    return wide.selectExpr(f"stack({len(cols)}, {pairs}) as (column_name, nulls)", "_rows as rows")


def null_counts_by(df: DataFrame, key: str | list[str], cols: list[str],
                   extra: list[Column] | None = None) -> DataFrame:
    """Per key: ``rows``, ``<col>_nulls`` for each column and their ``total_nulls``."""
    keys = [key] if isinstance(key, str) else list(key)
    counts = [F.count_if(is_missing(df, c)).alias(f"{c}_nulls") for c in cols]
    out = df.groupBy(*keys).agg(*(extra or []), F.count(F.lit(1)).alias("rows"), *counts)
    total = sum((F.col(f"{c}_nulls") for c in cols[1:]), F.col(f"{cols[0]}_nulls"))
    return out.withColumn("total_nulls", total)


def pick_min(df: DataFrame, order: list[Column]) -> DataFrame:
    """The single first row under ``order`` (an aggregate, not a global sort)."""
    cols = df.columns
    best = df.agg(F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order)).alias("_r"))
    return best.select(*[F.col("_r").getField(c).alias(c) for c in cols])


def date_bounds(df: DataFrame, day: str, by: list[str] | None = None) -> DataFrame:
    """First and last ``day`` per group (or overall)."""
    aggs = [F.min(day).alias("first_day"), F.max(day).alias("last_day")]
    return df.groupBy(*(by or [])).agg(*aggs)


def missing_day_runs(present: DataFrame, key: str, day: str) -> DataFrame:
    """Runs of calendar days absent between a key's first and last present day.

    ``present`` has one row per key and present day.  A run starts after a
    present day whose successor is more than one day later, so only one
    window (``lead``) per key is needed and no calendar is materialised.
    """
    w = Window.partitionBy(key).orderBy(day)
    nxt = present.select(key, day, F.lead(day).over(w).alias("_next"))
    gaps = nxt.where(F.date_diff(F.col("_next"), F.col(day)) > 1)
    return gaps.select(
        key,
        F.date_add(F.col(day), 1).alias("gap_start"),
        F.date_sub(F.col("_next"), 1).alias("gap_end"),
        (F.date_diff(F.col("_next"), F.col(day)) - 1).cast("int").alias("gap_days"))


def day_runs(df: DataFrame, key: str, day: str, start: str = "start_day",
             end: str = "end_day", length: str = "days") -> DataFrame:
    """Maximal runs of consecutive days per key (gaps and islands).

    Consecutive days share ``day - row_number``; each island becomes one row.
    """
    w = Window.partitionBy(key).orderBy(day)
    grouped = df.select(key, day, (F.unix_date(F.col(day)) - F.row_number().over(w)).alias("_g"))
    return (grouped.groupBy(key, "_g")
            .agg(F.min(day).alias(start), F.max(day).alias(end))
            .select(key, start, end,
                    (F.date_diff(F.col(end), F.col(start)) + 1).cast("int").alias(length)))
