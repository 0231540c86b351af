"""Unnesting chart downloads (JSON arrays of [epoch_ms, value] pairs) into points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SERIES = "array<array<double>>"


def _epoch() -> F.Column:
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'")


def epoch_ms_to_second(ms) -> F.Column:
    """Epoch milliseconds -> TIMESTAMP_NTZ rounded to the nearest second, halves to even."""
    seconds = F.bround(ms.cast("decimal(20,0)") / F.lit(1000), 0).cast("long")
    return F.timestamp_add("SECOND", seconds, _epoch())


def explode_market_chart(chart: DataFrame, drop_last: bool = True) -> DataFrame:
    """One point per (asset, second): price, market cap and volume at the
    same position of the three arrays.

    Time comes from ``prices``. With ``drop_last`` the final (live) point of
    each download is left out. When downloads overlap, the one fetched last
    (then the highest chart_id) wins, and within it the lowest position.
    """
    parsed = chart.select(
        "asset",
        "chart_id",
        "fetched_at",
        F.from_json("prices", SERIES).alias("p"),
        F.from_json("market_caps", SERIES).alias("m"),
        F.from_json("total_volumes", SERIES).alias("v"),
    )
    points = parsed.select("*", F.posexplode("p").alias("pos", "pair"))
    if drop_last:
        points = points.filter(F.col("pos") < F.size("p") - 1)
    points = points.select(
        "asset",
        epoch_ms_to_second(F.col("pair")[0]).alias("date"),
        "fetched_at",
        "chart_id",
        (-F.col("pos")).alias("npos"),
        F.col("pair")[1].alias("price"),
        F.get(F.get("m", F.col("pos")), 1).alias("market_cap"),
        F.get(F.get("v", F.col("pos")), 1).alias("total_volume"),
    ).filter(F.col("date").isNotNull())
    best = F.max(F.struct("fetched_at", "chart_id", "npos", "price", "market_cap", "total_volume")).alias("b")
    return points.groupBy("asset", "date").agg(best).select(
        "asset", "date", "b.price", "b.market_cap", "b.total_volume"
    )
