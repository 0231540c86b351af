"""Largest markets by capitalisation and their seven-day price change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOP_COLUMNS = ["coin_id", "coin_name", "current_price", "market_cap", "price_change_7d"]


def _change(now: Column, before: Column) -> Column:
    """Percentage change; NULL when either price is NULL or the earlier one is 0."""
    return F.try_divide(now - before, before) * 100.0


def _candidates(panel: DataFrame, typed: DataFrame, registry: DataFrame, days: int) -> DataFrame:
    """Panel rows with a market cap, their registry id and ordinal, typed name
    and the price ``days`` days earlier."""
    earlier = panel.select("asset", F.date_add("date", days).alias("date"), F.col("price").alias("_before"))
    return (
        panel.filter(F.col("market_cap").isNotNull())
        .join(registry.select("asset", "api_id", "ordinal"), "asset")
        .join(typed.select("asset", "date", "name"), ["asset", "date"], "left")
        .join(earlier, ["asset", "date"], "left")
        .select(
            "asset",
            "date",
            "ordinal",
            F.col("api_id").alias("coin_id"),
            F.col("name").alias("coin_name"),
            F.col("price").alias("current_price"),
            "market_cap",
            _change(F.col("price"), F.col("_before")).alias("price_change_7d"),
        )
    )


def latest_day(rows: DataFrame, registry: DataFrame) -> Column:
    """The last ``date`` on which ``rows`` has a listed asset; reads key columns alone."""
    return rows.join(registry.select("asset"), "asset", "left_semi").agg(F.max("date")).scalar()


def top_markets(typed: DataFrame, registry: DataFrame, as_of: Column, k: int = 5, days: int = 7) -> DataFrame:
    """The ``k`` listed assets with the greatest market cap on ``as_of`` (ties
    by lowest ordinal), with the ``days``-day price change.

    Only the two days compared are read and parsed, and one aggregate by asset
    puts them side by side.
    """
    now, before = F.col("date") == as_of, F.col("date") == F.date_sub(as_of, days)
    listed = typed.filter(now | before).join(registry.select("asset", "api_id", "ordinal"), "asset")
    sides = listed.groupBy("asset", "api_id", "ordinal").agg(
        F.max(F.when(now, F.struct("market_cap_usd", "current_price_usd", "name"))).alias("now"),
        F.max(F.when(before, F.col("current_price_usd"))).alias("before"),
    )
    rows = sides.filter("now.market_cap_usd is not null").select(
        "ordinal",
        F.col("api_id").alias("coin_id"),
        F.col("now.name").alias("coin_name"),
        F.col("now.current_price_usd").alias("current_price"),
        F.col("now.market_cap_usd").alias("market_cap"),
        _change(F.col("now.current_price_usd"), F.col("before")).alias("price_change_7d"),
    )
    return rows.orderBy(F.col("market_cap").desc(), "ordinal").limit(k).select(*TOP_COLUMNS)


def top_markets_by_run(panel: DataFrame, typed: DataFrame, registry: DataFrame, runs: DataFrame, requested: DataFrame, k: int = 5, days: int = 7) -> DataFrame:
    """For each run, the ``k`` greatest market caps on its ``as_of`` day among
    the ids it asked for (``requested``: run_id, api_id), ranked 1..k."""
    asked = requested.select("run_id", F.col("api_id").alias("coin_id")).distinct().join(runs.select("run_id", F.col("as_of").alias("date")), "run_id")
    rows = _candidates(panel, typed, registry, days).join(asked, ["coin_id", "date"])
    rank = F.row_number().over(Window.partitionBy("run_id").orderBy(F.col("market_cap").desc(), "ordinal"))
    return rows.withColumn("market_rank", rank).filter(F.col("market_rank") <= k).select("run_id", F.col("market_rank").cast("int").alias("market_rank"), *TOP_COLUMNS)


def daily_top_markets(panel: DataFrame, typed: DataFrame, registry: DataFrame, k: int = 5, days: int = 7) -> DataFrame:
    """For every panel date, the ``k`` greatest market caps (ties by lowest
    ordinal) ranked 1..k. The rank filter runs as a per-partition group limit
    before the shuffle."""
    rows = _candidates(panel, typed, registry, days)
    rank = F.row_number().over(Window.partitionBy("date").orderBy(F.col("market_cap").desc(), "ordinal"))
    return (
        rows.withColumn("market_rank", rank)
        .filter(F.col("market_rank") <= k)
        .select("date", F.col("market_rank").cast("int").alias("market_rank"), *TOP_COLUMNS)
    )


def best_mover(top: DataFrame) -> DataFrame:
    """The coin name with the greatest mean seven-day change among ``top``
    (ties by name in code-point order); no row when every mean is NULL."""
    means = top.groupBy("coin_name").agg(F.avg("price_change_7d").alias("avg_price_change_7d"))
    return (
        means.filter(F.col("avg_price_change_7d").isNotNull())
        .orderBy(F.col("avg_price_change_7d").desc(), "coin_name")
        .limit(1)
    )
