"""Status labels and the heavy-rain override."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Posted statuses that count as rideable (label 1) and as closed (label 0).
OPEN_STATUSES = ("open", "caution", "freeze")
CLOSED_STATUSES = ("closed",)

# Heavy-rain rule: a day is labelled closed when the day's rain, the 2-day
# total or the 3-day total reaches these inches.
RAIN_OVERRIDE = {"prcp": 0.50, "prcp_2d": 1.25, "prcp_3d": 2.25}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def status_label(c: Column | str) -> Column:
    """1 for an open status, 0 for closed, NULL otherwise; the match is exact."""
    s = _col(c)
    return (F.when(s.isin(*OPEN_STATUSES), F.lit(1))
            .when(s.isin(*CLOSED_STATUSES), F.lit(0))
            .otherwise(F.lit(None)).cast("int"))


def heavy_rain(rules: dict[str, float] | None = None) -> Column:
    """True when any rule column reaches its threshold (NULL never triggers)."""
    rules = RAIN_OVERRIDE if rules is None else rules
    cond = F.lit(False)
    for name, limit in rules.items():
        cond = cond | F.coalesce(F.col(name) >= F.lit(limit), F.lit(False))
    return cond


def override_label(label: Column | str, rules: dict[str, float] | None = None) -> Column:
    """``label`` forced to 0 on heavy-rain days."""
    return F.when(heavy_rain(rules), F.lit(0)).otherwise(_col(label)).cast("int")
