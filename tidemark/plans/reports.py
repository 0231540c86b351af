"""Reports over the market workspace: scorecards, cross-asset summaries and
the ranked volatility and growth reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import grain_column, period_start
from tidemark.operators.extremes import CROSS_ASSET, PRICE_GROWTH, VOLATILITY, cross_asset
from tidemark.operators.metrics import SCORECARD, period_metrics
from tidemark.plans.workspace import Market


def scorecard(m: Market, grain: str) -> DataFrame:
    """All fourteen per-asset metrics per registry asset and period."""
    key = grain_column(grain)
    return period_metrics(m.anchored, m.registry, m.dates, grain).select("asset", key, *SCORECARD)


def market_summary(m: Market, grain: str, metrics: list[str] = CROSS_ASSET) -> DataFrame:
    """Cross-asset extremes per period, every registry asset taking part."""
    key = grain_column(grain)
    per_asset = period_metrics(m.anchored, m.registry, m.dates, grain)
    return cross_asset(per_asset, [key], metrics)


def latest_periods(df: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` newest periods, newest first (a top-k: one sort of at most
    ``n`` rows per task)."""
    return df.orderBy(F.col(key).desc()).limit(n)


def volatility_report(m: Market, months: int = 10) -> DataFrame:
    """Price and market-cap volatility extremes and holders for the newest
    months holding an anchor date, newest first. Earlier history is not read."""
    key = grain_column("month")
    newest = latest_periods(m.dates.select(period_start("date", "month").alias(key)).distinct(), key, months)
    recent = m.since(newest.agg(F.min(key)).scalar())
    return latest_periods(market_summary(recent, "month", VOLATILITY), key, months)


def growth_report(m: Market, weeks: int = 24) -> DataFrame:
    """Weekly price growth extremes and holders for the newest weeks holding
    an anchor date, newest first."""
    key = grain_column("week")
    return latest_periods(market_summary(m, "week", PRICE_GROWTH), key, weeks)
