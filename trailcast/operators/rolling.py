"""Trailing-window features over keyed daily rows.

Frames count rows, not calendar days: a missing day stretches the frame,
matching how the features were defined for training.  ``calendar=True``
switches to calendar-day frames.  All frames of one call share one sort and
one window operator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WINDOWS = (2, 3, 5)


def _frame(key: str | list[str], order: str, n: int, calendar: bool):
    keys = [key] if isinstance(key, str) else list(key)
    if calendar:
        return (Window.partitionBy(*keys).orderBy(F.unix_date(F.col(order)))
                .rangeBetween(1 - n, 0))
    return Window.partitionBy(*keys).orderBy(order).rowsBetween(1 - n, 0)


def rolling_columns(key: str | list[str], order: str, col: str | Column, agg: str,
                    windows=DEFAULT_WINDOWS, name: str | None = None,
                    calendar: bool = False) -> dict[str, Column]:
    """``{name}_{n}d`` columns: trailing ``agg`` (sum or avg) over the current and ``n - 1`` previous rows.

    NULLs are skipped; a frame with no value gives NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    name = name or (col if isinstance(col, str) else "value")
    fn = {"sum": F.sum, "avg": F.avg, "mean": F.avg}[agg]
    return {f"{name}_{n}d": fn(c).over(_frame(key, order, n, calendar)) for n in windows}


def rolling_sum(df: DataFrame, key: str | list[str], order: str, col: str,
                windows=DEFAULT_WINDOWS, calendar: bool = False) -> DataFrame:
    """Trailing sums ``{col}_{n}d`` per key."""
    return df.withColumns(rolling_columns(key, order, col, "sum", windows, calendar=calendar))


def rolling_mean(df: DataFrame, key: str | list[str], order: str, col: str,
                 windows=DEFAULT_WINDOWS, calendar: bool = False) -> DataFrame:
    """Trailing means ``{col}_{n}d`` per key."""
    return df.withColumns(rolling_columns(key, order, col, "avg", windows, calendar=calendar))
