"""Calendar spine, running means and trailing windows per asset.

Windows are always partitioned by asset: after deduplication an asset holds
at most one row per day, so a partition is bounded by the calendar however
many raw rows the asset has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.time import grain_column, period_start
from tidemark.operators.panel import asset_grid


def time_spine(spark: SparkSession, as_of, back: int = 3650, ahead: int = 30) -> DataFrame:
    """Daily calendar from ``as_of - back`` through ``as_of + ahead``.

    ``as_of`` is a date, ISO text or a DATE column expression (such as a
    scalar subquery over the data). Columns: date_day, metric_time (the
    same day) and almost_fiscal_quarter (the calendar quarter's first day).
    """
    day = as_of if isinstance(as_of, Column) else F.lit(str(as_of)).cast("date")
    start = F.date_sub(day, back)
    days = spark.range(0, back + ahead + 1).select(F.date_add(start, F.col("id").cast("int")).alias("date_day"))
    return days.select("date_day", F.col("date_day").alias("metric_time"), F.trunc("date_day", "quarter").alias("almost_fiscal_quarter"))


def expanding_mean(anchored: DataFrame, registry: DataFrame, spine: DataFrame) -> DataFrame:
    """Running all-history mean price and market cap per asset for every
    spine day; 0 before the asset's first value."""
    days = spine.select(F.col("date_day").alias("date")).distinct()
    grid = asset_grid(registry, days, "date", "day").select(
        "asset", "date", F.lit(None).cast("double").alias("price"),
        F.lit(None).cast("double").alias("market_cap"), F.lit(1).alias("_grid"),
    )
    data = anchored.select("asset", "date", "price", "market_cap", F.lit(0).alias("_grid"))
    upto = (
        Window.partitionBy("asset")
        .orderBy("date", "_grid")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rows = grid.unionByName(data).select(
        "asset",
        "date",
        "_grid",
        F.coalesce(F.try_divide(F.sum("price").over(upto), F.count("price").over(upto)), F.lit(0.0)).alias(
            "cumulative_price"
        ),
        F.coalesce(
            F.try_divide(F.sum("market_cap").over(upto), F.count("market_cap").over(upto)), F.lit(0.0)
        ).alias("cumulative_market_cap"),
    )
    return rows.filter(F.col("_grid") == 1).select(
        "asset", F.col("date").alias("metric_time__day"), "cumulative_price", "cumulative_market_cap"
    )


def trailing_mean_days(dates: DataFrame, days: int = 7) -> DataFrame:
    """Days whose trailing window of ``days`` days holds at least one of ``dates``."""
    return dates.select(
        F.explode(F.sequence(F.col("date"), F.date_add("date", days - 1))).alias("date")
    ).distinct()


def moving_average(anchored: DataFrame, registry: DataFrame, dates: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day mean price per registry asset for every day whose
    window holds an anchor date; NULL without values, no zero fill."""
    out_days = trailing_mean_days(dates, days)
    grid = asset_grid(registry, out_days, "date", "day").select(
        "asset", "date", F.lit(None).cast("double").alias("price"), F.lit(1).alias("_grid")
    )
    data = anchored.select("asset", "date", "price", F.lit(0).alias("_grid"))
    trailing = (
        Window.partitionBy("asset").orderBy(F.unix_date("date")).rangeBetween(-(days - 1), Window.currentRow)
    )
    rows = grid.unionByName(data).select("asset", "date", "_grid", F.avg("price").over(trailing).alias("ma"))
    return rows.filter(F.col("_grid") == 1).select(
        "asset", F.col("date").alias("metric_time__day"), F.col("ma").alias(f"price_moving_average_{days}d")
    )


def moving_average_by_grain(daily: DataFrame, grain: str, value: str = "price_moving_average_7d") -> DataFrame:
    """Daily moving-average rows reported at a coarser grain: the value of
    the period's earliest daily row (NULL if that value is NULL)."""
    key = grain_column(grain)
    return daily.groupBy("asset", period_start("metric_time__day", grain).alias(key)).agg(
        F.min_by(F.struct(F.col(value).alias("v")), "metric_time__day")["v"].alias(value)
    )
