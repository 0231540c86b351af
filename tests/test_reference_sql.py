"""Every job with reference SQL returns what its SQL states."""

import pytest

from tests.compare import assert_same, duck
from tidemark import jobs
from tidemark.reference_sql import REFERENCE_SQL

ORDERED = {"volatility_report", "growth_report", "yearly_stats", "top_markets"}

# Jobs checked on the full sf0.01 tables as well as on the odd tables.
HEADLINE = [
    "build_typed_history",
    "asset_moments_monthly",
    "monthly_asset_scorecard",
    "market_summary_weekly",
    "volatility_report",
    "growth_report",
    "correlation_table",
    "land_history_responses",
]


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_odd_tables(spark, root, name):
    folder = f"{root}/odd"
    assert_same(getattr(jobs, name)(spark, folder), duck(folder), REFERENCE_SQL[name], name in ORDERED, rel=1e-8)


@pytest.mark.parametrize("name", [n for n in HEADLINE if n in REFERENCE_SQL])
def test_sf001_tables(spark, root, name):
    folder = f"{root}/sf0.01"
    assert_same(getattr(jobs, name)(spark, folder), duck(folder), REFERENCE_SQL[name], name in ORDERED, rel=1e-8)
