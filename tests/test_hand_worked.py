"""The hand-worked three-asset panel: every metric checked against values
worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.fixtures import HAND_PRICES, history, registry
from tidemark.operators.correlation import correlations
from tidemark.operators.cumulative import moving_average, moving_average_by_grain
from tidemark.operators.extremes import CROSS_ASSET, cross_asset
from tidemark.operators.markets import latest_day, top_markets
from tidemark.operators.metrics import observed_growth, period_metrics, yearly_stats
from tidemark.operators.typed import build_typed_history
from tidemark.plans.workspace import Market

JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


@pytest.fixture(scope="module")
def market(spark):
    return Market(spark, "", raw=history(spark, HAND_PRICES), registry=registry(spark, ["alpha", "beta", "gamma"], "alpha"))


@pytest.fixture(scope="module")
def monthly(market):
    rows = period_metrics(market.anchored, market.registry, market.dates, "month").collect()
    return {(r["asset"], r["metric_time__month"]): r for r in rows}


def test_anchor_drops_gamma_only_day(market):
    assert market.anchored.filter(F.col("date") == "2024-02-03").count() == 0
    assert market.anchored.count() == 10


@pytest.mark.parametrize(
    "asset,month,m1,m5,m7,m8,m13,m14,m15",
    [
        ("alpha", JAN, 20, 100, 0.5, 0.5, 0, 20, 0),
        ("alpha", FEB, 40, 400, 0.5, 0.5, 20, 30, 50),
        ("beta", JAN, 5, 0, 0, 0, 0, 5, 0),
        ("beta", FEB, 5, 0, 0, 0, 5, 5, 0),
        ("gamma", JAN, None, None, None, 0, 0, 0, 0),
        ("gamma", FEB, 6, 4, 1 / 3, 1 / 3, 8, 6, -25),
    ],
)
def test_monthly_metrics(monthly, asset, month, m1, m5, m7, m8, m13, m14, m15):
    r = monthly[(asset, month)]
    got = [r["average_price_usd"], r["price_variance"], r["price_volatility"], r["market_cap_volatility"],
           r["first_price_usd"], r["last_price_usd"], r["price_growth_rate"]]
    for g, want in zip(got, [m1, m5, m7, m8, m13, m14, m15]):
        assert (g is None and want is None) or g == pytest.approx(want)


def test_cross_asset(market):
    per_asset = period_metrics(market.anchored, market.registry, market.dates, "month")
    rows = {r["metric_time__month"]: r for r in cross_asset(per_asset, ["metric_time__month"], CROSS_ASSET).collect()}
    jan, feb = rows[JAN], rows[FEB]
    assert (jan["min_price_volatility_all_coins"], jan["coin_with_min_price_volatility"]) == (0, "alpha")
    assert (jan["max_price_volatility_all_coins"], jan["coin_with_max_price_volatility"]) == (0.5, "alpha")
    assert jan["min_market_cap_volatility_all_coins"] == 0.5
    assert (jan["max_price_growth_rate"], jan["coin_with_max_price_growth_rate"]) == (0, "alpha")
    assert (jan["min_price_growth_rate"], jan["coin_with_min_price_growth_rate"]) == (0, None)
    assert (feb["min_price_volatility_all_coins"], feb["coin_with_min_price_volatility"]) == (0, "gamma")
    assert (feb["max_price_volatility_all_coins"], feb["coin_with_max_price_volatility"]) == (0.5, "alpha")
    assert feb["min_market_cap_volatility_all_coins"] == pytest.approx(1 / 3)
    assert (feb["max_price_growth_rate"], feb["coin_with_max_price_growth_rate"]) == (pytest.approx(50), "alpha")
    assert (feb["min_price_growth_rate"], feb["coin_with_min_price_growth_rate"]) == (pytest.approx(-25), "gamma")


def test_observed_growth(market):
    rows = observed_growth(market.anchored, market.registry, market.dates, "month").collect()
    got = {(r["asset"], r["metric_time__month"]): r["price_growth_rate"] for r in rows}
    assert got[("alpha", FEB)] == pytest.approx(200)
    assert got[("gamma", JAN)] == 0


def test_moving_average(market):
    daily = moving_average(market.anchored, market.registry, market.dates, 7)
    alpha = {r["metric_time__day"]: r["price_moving_average_7d"] for r in daily.filter("asset = 'alpha'").collect()}
    assert alpha[dt.date(2024, 2, 2)] == pytest.approx(30)
    assert alpha[dt.date(2024, 2, 6)] == pytest.approx(110 / 3)
    assert alpha[dt.date(2024, 2, 8)] == pytest.approx(60)
    assert dt.date(2024, 2, 9) not in alpha
    gamma = {r["metric_time__day"]: r["price_moving_average_7d"] for r in daily.filter("asset = 'gamma'").collect()}
    assert gamma[dt.date(2024, 1, 30)] is None
    weekly = moving_average_by_grain(daily, "week").filter("asset = 'gamma'").orderBy("metric_time__week").collect()
    assert weekly[0]["metric_time__week"] == dt.date(2024, 1, 29) and weekly[0]["price_moving_average_7d"] is None


def test_yearly_stats_not_anchored(market):
    rows = {r["asset"]: r for r in yearly_stats(market.typed, market.registry).collect()}
    assert rows["alpha"]["record_count"] == 4
    assert rows["alpha"]["avg_current_price_usd"] == pytest.approx(30)
    assert rows["alpha"]["current_price_variance"] == pytest.approx(1400 / 3)
    assert rows["gamma"]["record_count"] == 3


def test_correlation_table(market):
    rows = correlations(market.anchored, market.registry, market.dates).collect()
    assert len(rows) == 27
    by = {(r["coin1"], r["coin2"], r["time_period"]): r["correlation"] for r in rows}
    assert by[("alpha_current_price_usd", "gamma_current_price_usd", None)] == pytest.approx(-1)
    assert all(r["correlation"] is None for r in rows if "beta" in r["coin1"] or "beta" in r["coin2"])
    assert by[("alpha_current_price_usd", "alpha_current_price_usd", "2024")] == pytest.approx(1)


def test_top_markets_of_a_day_and_of_chosen_assets(spark):
    prices = {
        "alpha": {"2024-01-01": 10.0, "2024-01-08": 15.0, "2024-01-09": 1.0},
        "beta": {"2024-01-01": 20.0, "2024-01-08": 10.0, "2024-01-09": 5.0},
        "gamma": {"2024-01-02": 1.0, "2024-01-08": 15.0},
        "delta": {"2024-01-01": 7.0, "2024-01-08": None},
        "unlisted": {"2024-01-10": 99.0},
    }
    listed = registry(spark, ["alpha", "beta", "gamma", "delta"], "alpha")
    raw = history(spark, prices)
    typed = build_typed_history(raw)

    def top(listed, day, **how):
        return [(r.coin_id, r.market_cap, r.price_change_7d) for r in top_markets(typed, listed, day, **how).collect()]

    day = F.lit(dt.date(2024, 1, 8))
    assert top(listed, day) == [("alpha", 1500.0, 50.0), ("gamma", 1500.0, None), ("beta", 1000.0, -50.0)]
    assert top(listed, day, k=1) == [("alpha", 1500.0, 50.0)]
    assert top(listed.filter("api_id in ('beta', 'delta')"), day) == [("beta", 1000.0, -50.0)]
    assert top(listed, latest_day(raw, listed)) == [("beta", 500.0, None), ("alpha", 100.0, None)]
    assert top(listed, latest_day(raw, listed.limit(0))) == []
