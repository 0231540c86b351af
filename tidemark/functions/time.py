"""Time grains: the period a date falls in and the period's last day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("day", "week", "month", "quarter", "year")


def grain_column(grain: str) -> str:
    """Result column name of a period key, such as ``metric_time__month``."""
    check_grain(grain)
    return f"metric_time__{grain}"


def check_grain(grain: str) -> None:
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; valid grains: {', '.join(GRAINS)}")


def period_start(date: Column | str, grain: str) -> Column:
    """First day of the period holding ``date``; weeks start on Monday."""
    check_grain(grain)
    d = F.col(date) if isinstance(date, str) else date
    if grain == "day":
        return d
    return F.trunc(d, grain)


def period_end(start: Column | str, grain: str) -> Column:
    """Last calendar day of the period starting on ``start``."""
    check_grain(grain)
    s = F.col(start) if isinstance(start, str) else start
    if grain == "day":
        return s
    if grain == "week":
        return F.date_add(s, 6)
    months = {"month": 1, "quarter": 3, "year": 12}[grain]
    return F.date_sub(F.add_months(s, months), 1)
