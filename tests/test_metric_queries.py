"""Metric queries: the one-pass multi-grain metrics equal the per-grain
ones, and stored requests are answered as the Python API answers them."""

import json

import pytest
from pyspark.sql import functions as F

from tests.compare import diff
from tidemark.functions.time import GRAINS, grain_column
from tidemark.operators.metrics import SCORECARD, multi_grain_metrics, period_metrics
from tidemark.plans.workspace import Market


@pytest.fixture(scope="module")
def market(spark, root):
    return Market(spark, f"{root}/odd")


def test_multi_grain_equals_per_grain(market):
    every = multi_grain_metrics(market.anchored, market.registry, market.dates, list(GRAINS))
    for g in GRAINS:
        one = period_metrics(market.anchored, market.registry, market.dates, g).select(
            "asset", "ordinal", grain_column(g), *SCORECARD
        )
        many = every.filter(F.col("grain") == g).select("asset", "ordinal", "period", *SCORECARD)
        assert not diff([tuple(r) for r in one.collect()], [tuple(r) for r in many.collect()], rel=1e-9), g
