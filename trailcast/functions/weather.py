"""Weather unit conversions and derived measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MM_PER_INCH = 25.4


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mm_to_inches(c: Column | str) -> Column:
    """Millimetres to inches."""
    return _col(c) / F.lit(MM_PER_INCH)


def total_precip(rain: Column | str, snow: Column | str) -> Column:
    """Rain plus snowfall; NULL when either is NULL (a missing snow reading erases the day's rain)."""
    return _col(rain) + _col(snow)


def expected_precip(amount: Column | str, prob: Column | str, gain: float = 1.0,
                    floor: float = 0.01, power: float = 1.0) -> Column:
    """``amount * min(prob * gain, 1) ** power``, with results below ``floor`` set to 0.

    A ``power`` above 1 trusts low chances of rain less.
    A NULL probability gives NULL.  ``least`` is avoided on purpose: it would
    turn a NULL probability into 1.
    """
    p = _col(prob) * F.lit(gain)
    capped = F.when(p > 1, F.lit(1.0)).otherwise(p)
    value = _col(amount) * (capped if power == 1 else F.pow(capped, F.lit(float(power))))
    return F.when(value < F.lit(floor), F.lit(0.0)).otherwise(value)
