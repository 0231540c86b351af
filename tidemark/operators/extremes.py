"""Cross-asset metrics: the extreme value across assets and the asset holding it.

Per-asset metric rows are reduced with ``groupBy(period)``. Every aggregate
here (min, max, min_by) has a partial step, so a period holding many assets
is reduced on the map side before its single group is finished.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.choice import arg_greatest, arg_least_nonzero, least_nonzero


def _x(asset: str = "asset", ordinal: str = "ordinal") -> dict[str, Column]:
    a, o = F.col(asset), F.col(ordinal)
    pv, mcv = F.col("price_volatility"), F.col("market_cap_volatility")
    pg, mcg = F.col("price_growth_rate"), F.col("market_cap_growth_rate")
    ap = F.col("average_price_usd")
    return {
        "max_price_all_coins": F.max(ap),
        "min_price_all_coins": F.min(ap),
        "min_price_volatility_all_coins": F.min(pv),
        "max_price_volatility_all_coins": F.max(pv),
        "min_market_cap_volatility_all_coins": least_nonzero(mcv),
        "max_market_cap_volatility_all_coins": F.max(mcv),
        "coin_with_max_market_cap_volatility": arg_greatest(a, mcv, o),
        "coin_with_max_price_volatility": arg_greatest(a, pv, o),
        "coin_with_min_price_volatility": arg_least_nonzero(a, pv, o),
        "coin_with_min_market_cap_volatility": arg_least_nonzero(a, mcv, o),
        "max_market_cap_growth_rate": F.max(mcg),
        "coin_with_max_market_cap_growth_rate": arg_greatest(a, mcg, o),
        "min_market_cap_growth_rate": F.min(mcg),
        "coin_with_min_market_cap_growth_rate": arg_least_nonzero(a, mcg, o),
        "max_price_growth_rate": F.max(pg),
        "coin_with_max_price_growth_rate": arg_greatest(a, pg, o),
        "min_price_growth_rate": F.min(pg),
        "coin_with_min_price_growth_rate": arg_least_nonzero(a, pg, o),
    }


# The eighteen cross-asset metrics, in report order.
CROSS_ASSET = [
    "max_price_all_coins",
    "min_price_all_coins",
    "min_price_volatility_all_coins",
    "max_price_volatility_all_coins",
    "min_market_cap_volatility_all_coins",
    "max_market_cap_volatility_all_coins",
    "coin_with_max_market_cap_volatility",
    "coin_with_max_price_volatility",
    "coin_with_min_price_volatility",
    "coin_with_min_market_cap_volatility",
    "max_market_cap_growth_rate",
    "coin_with_max_market_cap_growth_rate",
    "min_market_cap_growth_rate",
    "coin_with_min_market_cap_growth_rate",
    "max_price_growth_rate",
    "coin_with_max_price_growth_rate",
    "min_price_growth_rate",
    "coin_with_min_price_growth_rate",
]

# Which per-asset metric each cross-asset metric reads.
CROSS_ASSET_INPUT = {
    name: (
        "average_price_usd" if "price_all" in name
        else "price_volatility" if "price_volatility" in name
        else "market_cap_volatility" if "market_cap_volatility" in name
        else "market_cap_growth_rate" if "market_cap_growth" in name
        else "price_growth_rate"
    )
    for name in CROSS_ASSET
}

VOLATILITY = [
    "min_price_volatility_all_coins",
    "max_price_volatility_all_coins",
    "min_market_cap_volatility_all_coins",
    "max_market_cap_volatility_all_coins",
    "coin_with_max_market_cap_volatility",
    "coin_with_max_price_volatility",
    "coin_with_min_price_volatility",
    "coin_with_min_market_cap_volatility",
]
PRICE = ["max_price_all_coins", "min_price_all_coins"]
MARKET_CAP_GROWTH = [
    "max_market_cap_growth_rate",
    "coin_with_max_market_cap_growth_rate",
    "min_market_cap_growth_rate",
    "coin_with_min_market_cap_growth_rate",
]
PRICE_GROWTH = [
    "max_price_growth_rate",
    "coin_with_max_price_growth_rate",
    "min_price_growth_rate",
    "coin_with_min_price_growth_rate",
]


def cross_asset_columns(metrics: list[str]) -> list[Column]:
    """Aggregate columns of the named cross-asset metrics (see ``cross_asset``)."""
    catalog = _x()
    unknown = [m for m in metrics if m not in catalog]
    if unknown:
        raise ValueError(f"unknown cross-asset metrics {unknown}; valid: {', '.join(CROSS_ASSET)}")
    return [catalog[m].alias(m) for m in metrics]


def cross_asset(per_asset: DataFrame, keys: list[str], metrics: list[str]) -> DataFrame:
    """Reduce per-asset metric rows (with ``asset`` and ``ordinal``) to one
    row per ``keys`` holding the requested cross-asset metrics.

    Rules: maxima and plain minima skip NULLs and count zeros; the least
    market-cap volatility skips zeros (0 if none); holders of a maximum count
    zeros, holders of a minimum skip NULLs and zeros (NULL if none), so a
    minimum and its holder can disagree. Ties go to the lowest ordinal.
    """
    return per_asset.groupBy(*keys).agg(*cross_asset_columns(metrics))


def zero_filled(per_asset: DataFrame, keys: list[str]) -> DataFrame:
    """Cross-asset extremes where a missing value counts as 0."""
    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0.0))

    return per_asset.groupBy(*keys).agg(
        F.max(z("average_price_usd")).alias("max_price_all_coins"),
        F.min(z("average_price_usd")).alias("min_price_all_coins"),
        F.min(z("price_volatility")).alias("min_price_volatility_all_coins"),
        F.max(z("price_volatility")).alias("max_price_volatility_all_coins"),
        F.max(z("market_cap_volatility")).alias("max_market_cap_volatility_all_coins"),
    )


def daily_leaders(anchored: DataFrame, registry: DataFrame) -> DataFrame:
    """Per anchor date, the asset with the greatest price and the one with
    the greatest market cap (NULLs skipped, zeros counted)."""
    rows = anchored.join(registry.select("asset", "ordinal"), "asset")
    a, o = F.col("asset"), F.col("ordinal")
    return rows.groupBy("date").agg(
        arg_greatest(a, "price", o).alias("top_price_asset"),
        F.max("price").alias("top_price"),
        arg_greatest(a, "market_cap", o).alias("top_market_cap_asset"),
        F.max("market_cap").alias("top_market_cap"),
    )


def daily_least_nonzero(anchored: DataFrame, registry: DataFrame) -> DataFrame:
    """Per anchor date, the least price that is neither NULL nor 0 (0 if
    none) and its holder (NULL if none)."""
    rows = anchored.join(registry.select("asset", "ordinal"), "asset")
    return rows.groupBy("date").agg(
        arg_least_nonzero("asset", "price", "ordinal").alias("least_price_asset"),
        least_nonzero("price").alias("least_nonzero_price"),
    )
