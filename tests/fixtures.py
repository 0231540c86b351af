"""Small tables built by the tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.tables import SCHEMAS

D = dt.date.fromisoformat


def registry(spark: SparkSession, assets: list[str], anchor: str) -> DataFrame:
    rows = [
        (1000 + i, a.replace("_", "-"), a, a[:3], a.title(), i * 10, a == anchor, D("2020-01-01"))
        for i, a in enumerate(assets)
    ]
    return spark.createDataFrame(rows, SCHEMAS["coin_registry"])


def history(spark: SparkSession, prices: dict[str, dict[str, float | None]], cap_factor: float = 100.0) -> DataFrame:
    """Raw snapshots: one row per asset and day, market cap = factor x price."""
    rows = []
    t0 = dt.datetime(2024, 3, 1)
    for asset, series in prices.items():
        for i, (day, p) in enumerate(sorted(series.items())):
            md = json.dumps({"current_price": {"usd": p, "eur": 1.0}, "market_cap": {"usd": None if p is None else p * cap_factor}})
            rows.append((asset, D(day), asset.replace("_", "-"), asset[:3], asset.title(), md, None, None,
                         t0 + dt.timedelta(seconds=i)))
    return spark.createDataFrame(rows, SCHEMAS["coin_history"])


# The hand-worked panel: alpha is the anchor; a missing key means no row.
HAND_PRICES = {
    "alpha": {"2024-01-30": 10, "2024-01-31": 30, "2024-02-01": 20, "2024-02-02": 60},
    "beta": {"2024-01-30": 5, "2024-01-31": 5, "2024-02-01": 5, "2024-02-02": 5},
    "gamma": {"2024-02-01": 8, "2024-02-02": 4, "2024-02-03": 100},
}
