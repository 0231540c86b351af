"""Laws the jobs must keep: idempotent loads, symmetric correlations,
round trips, brute-force agreement and independence from partitioning."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import diff
from tests.fixtures import history, registry
from tidemark import jobs
from tidemark.operators import correlation
from tidemark.operators.correlation import correlations, quarter_moments
from tidemark.operators.forecast import fit_trend, forecast
from tidemark.operators.ingest import after_watermark
from tidemark.operators.panel import PRICE_SUFFIX, price_series_long, select_series, to_wide
from tidemark.operators.typed import build_typed_history
from tidemark.plans.workspace import Market
from tidemark.session import job_dir
from tidemark.sources.commits import AppendOnlyTable

TYPED = ("asset STRING, date DATE, id STRING, symbol STRING, name STRING, current_price_usd DOUBLE, "
         "market_cap_usd DOUBLE, forks INT, stars INT, alexa_rank INT")


@pytest.fixture(scope="module")
def market(spark, root):
    return Market(spark, f"{root}/sf0.01")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_incremental_load_reruns_change_nothing(spark, market):
    cut = F.col("loaded_at") < F.lit("2025-12-17 00:00:00").cast("timestamp_ntz")
    table = AppendOnlyTable(spark, job_dir(spark, "test_incremental"), TYPED)
    first = build_typed_history(market.raw.filter(cut))
    assert table.append("1", first)
    before = rows(table.read())
    # A run that stopped after writing its rows but before committing them.
    first.limit(5).withColumn("run", F.lit("2")).write.mode("append").partitionBy("run").parquet(table.data_path)
    assert not diff(rows(table.read()), before)
    second = after_watermark(build_typed_history(market.raw.filter(~cut)), table.read())
    assert table.append("2", second)
    after = rows(table.read())
    assert not table.append("2", second) and not table.append("1", first)
    assert not diff(rows(table.read()), after)
    assert len(after) == len(before) + second.count()


def test_loading_twice_equals_loading_once(spark, market):
    once = build_typed_history(market.raw)
    twice = build_typed_history(market.raw.unionByName(market.raw))
    assert not diff(rows(once), rows(twice))


def test_correlations_are_symmetric_and_match_pandas(spark, market):
    out = correlations(market.anchored, market.registry, market.dates, ("overall",), block_size=3).collect()
    by = {(r["coin1"], r["coin2"]): r["correlation"] for r in out}
    n = market.registry.count()
    assert len(by) == n * n
    for (a, b), v in by.items():
        w = by[(b, a)]
        assert (v is None and w is None) or v == pytest.approx(w, abs=1e-12)
        if a == b:
            assert v is None or v == pytest.approx(1.0)
    wide = market.anchored.toPandas().pivot(index="date", columns="asset", values="price")
    ref = wide.corr(min_periods=2)
    for (a, b), v in by.items():
        x, y = a[: -len(PRICE_SUFFIX)], b[: -len(PRICE_SUFFIX)]
        want = ref.loc[x, y] if x in ref.index and y in ref.columns else float("nan")
        if v is None:
            assert want is None or math.isnan(want) or abs(want) > 1 - 1e-9 and x == y
        else:
            assert v == pytest.approx(want, abs=1e-9)


def test_correlations_use_a_task_for_each_quarter(spark, market):
    moments = quarter_moments(market.anchored, market.registry)
    n_quarters = market.dates.selectExpr("trunc(date, 'quarter') AS q").distinct().count()
    assert n_quarters > 1 and moments.select("quarter").distinct().count() == n_quarters
    merged = moments.groupBy("asset1", "asset2").agg(F.sum("n").alias("n")).where("asset1 = asset2")
    days = market.anchored.groupBy("asset").agg(F.count("price").alias("n")).where("n > 0")
    assert sorted((r.asset1, r.n) for r in merged.collect()) == sorted((r.asset, r.n) for r in days.collect())


def test_moments_come_from_products_unless_days_are_far_from_the_mean(monkeypatch):
    rnd, alone = np.random.default_rng(4), []
    exact = correlation._pair_moments
    monkeypatch.setattr(correlation, "_pair_moments", lambda x, y: alone.append(y.shape[1]) or exact(x, y))
    prices = np.exp(np.cumsum(rnd.normal(0, 0.03, (90, 12)), axis=0))
    prices[rnd.random(prices.shape) < 0.05] = np.nan
    prices[:, 10] = 0.1
    odd = prices.copy()
    odd[2:, 3], odd[1:, 4], odd[:, 5], odd[3:, 6] = np.nan, 7.0, np.nan, 1e9
    odd[:3, 7] = np.nan
    for values, by_themselves in ((prices, False), (odd, True)):
        alone.clear()
        series = correlation._Series(values)
        got = correlation._product_moments(series, series)
        assert bool(alone) == by_themselves
        for i in range(12):
            want = dict(zip(correlation.MOMENTS, exact(values[:, i], values), strict=True))
            found = {m: v[i] for m, v in got.items()}
            for m in ("n", "mean_x", "mean_y", "sxx", "syy"):
                assert found[m] == pytest.approx(want[m], rel=1e-9, abs=1e-12)
            r, known = (correlation.merged_correlation({m: v[None] for m, v in x.items()}) for x in (found, want))
            assert r == pytest.approx(known, abs=1e-9, nan_ok=True)


def test_wide_panel_round_trip(spark, market):
    assets = [r["asset"] for r in market.registry.orderBy("ordinal").collect()]
    wide = to_wide(market.anchored, assets)
    assert wide.columns[:3] == ["date", assets[0] + PRICE_SUFFIX, assets[0] + "_market_cap_usd"]
    back = select_series(wide).select("asset", "date", "series", "price")
    assert not diff(rows(back), rows(price_series_long(market.anchored, market.registry, market.dates)))


def test_forecast_matches_numpy_fit(spark, market):
    fit = {r["asset"]: r for r in fit_trend(market.panel, half_life=60).collect()}
    pdf = market.panel.toPandas()
    for asset, g in pdf[pdf.price > 0].groupby("asset"):
        x = pd.to_datetime(g.date).map(lambda d: d.toordinal() - 719163).to_numpy(dtype=float)
        weight = 60 / (60 + x.max() - x)
        slope, intercept = np.polyfit(x, np.log(g.price.to_numpy()), 1, w=np.sqrt(weight))
        assert fit[asset]["slope"] == pytest.approx(slope, rel=1e-6, abs=1e-12)
        assert fit[asset]["intercept"] == pytest.approx(intercept, rel=1e-9)


def test_forecast_extends_an_exact_trend(spark):
    # Made-up prices growing exactly 1% a day.
    prices = {"alpha": {f"2024-01-{d:02d}": 100 * 1.01 ** (d - 1) for d in range(1, 21)}}
    m = Market(spark, "", raw=history(spark, prices), registry=registry(spark, ["alpha"], "alpha"))
    out = {r["horizon"]: r for r in forecast(m.panel, horizon=3).collect()}
    assert out[1]["date"].isoformat() == "2024-01-21"
    assert out[3]["forecast_price"] == pytest.approx(100 * 1.01 ** 22, rel=1e-9)
    assert out[3]["lower_price"] == pytest.approx(out[3]["upper_price"], rel=1e-6)


def test_results_do_not_depend_on_partitioning(spark, root):
    folder = f"{root}/odd"
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows(jobs.market_summary_monthly(spark, folder))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows(jobs.market_summary_monthly(spark, folder))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert not diff(one, many)


def test_wide_row_leaders_equal_long_form_leaders(spark, root):
    from tidemark.functions.choice import arg_greatest_by_suffix, greatest_by_suffix

    folder = f"{root}/odd"
    wide = jobs.build_wide_panel(spark, folder)
    from_wide = wide.select(
        "date",
        arg_greatest_by_suffix(wide, PRICE_SUFFIX).alias("top_price_asset"),
        greatest_by_suffix(wide, PRICE_SUFFIX).alias("top_price"),
        arg_greatest_by_suffix(wide, "_market_cap_usd").alias("top_market_cap_asset"),
        greatest_by_suffix(wide, "_market_cap_usd").alias("top_market_cap"),
    )
    assert not diff(rows(from_wide), rows(jobs.daily_price_leader(spark, folder)))


def test_writing_jobs_rerun_to_the_same_table(spark, root):
    folder = f"{root}/odd"
    for job in (jobs.incremental_typed_load, jobs.land_history_responses, jobs.stream_typed_history):
        first = rows(job(spark, folder))
        again = rows(job(spark, folder))
        assert first and not diff(first, again), job.__name__


def test_rows_that_arrive_later_are_loaded_by_the_next_call(spark, root, tmp_path):
    raw = Market(spark, f"{root}/sf0.001").raw
    # The arrival times are made up for this test.
    day = lambda n: F.lit("2025-12-17").cast("timestamp_ntz") + F.expr(f"INTERVAL {n} DAYS")
    arrived = lambda n: F.to_date("date") < F.date_sub(F.lit("2025-12-17").cast("date"), 30 - 10 * n)
    loads = [raw.filter(arrived(0)).withColumn("loaded_at", day(-1))]
    loads += [raw.filter(arrived(n) & ~arrived(n - 1)).withColumn("loaded_at", day(min(n, 2))) for n in (1, 2, 3)]  # the last file's rows have the time of the one before
    counts = []
    for load in (loads[0].unionByName(loads[1]), loads[2], loads[3]):
        load.write.mode("append").parquet(f"{tmp_path}/coin_history.parquet")
        table = rows(jobs.incremental_typed_load(spark, str(tmp_path)))
        assert not diff(table, rows(build_typed_history(Market(spark, str(tmp_path)).raw)))
        assert not diff(table, rows(jobs.incremental_typed_load(spark, str(tmp_path))))
        counts.append(len(table))
    assert counts[0] < counts[1] < counts[2]


def test_holdout_error_of_an_exact_trend_is_zero(spark):
    from tidemark.operators.forecast import holdout_error

    # Made-up prices shrinking exactly 2% a day, plus an odd NULL and a zero day.
    series = {f"2024-01-{d:02d}": 50 * 0.98 ** (d - 1) for d in range(1, 31)}
    series["2024-01-05"] = None
    series["2024-01-06"] = 0.0
    m = Market(spark, "", raw=history(spark, {"alpha": series}), registry=registry(spark, ["alpha"], "alpha"))
    r = holdout_error(m.panel, holdout=7).first()
    assert r["asset"] == "alpha" and r["days"] == 7
    assert r["mape"] == pytest.approx(0.0, abs=1e-6)


def test_old_prices_count_and_gaps_drop_no_day(spark):
    from tidemark.operators.forecast import holdout_error

    # Made-up prices: a year without data lies before the last two days; beta has a single day.
    old = {f"2022-01-{d:02d}": 10.0 * 1.01 ** d for d in range(1, 21)}
    new = {"2023-03-01": 50.0, "2023-03-02": 51.0}

    def market_of(first):
        prices = {"alpha": {**old, **new, "2022-01-01": first}, "beta": {"2023-03-02": 5.0}}
        return Market(spark, "", raw=history(spark, prices), registry=registry(spark, ["alpha", "beta"], "alpha"))

    price = [forecast(market_of(first).panel, horizon=1).filter("asset = 'alpha'").first()["forecast_price"] for first in (10.0, 20.0)]
    assert price[0] != price[1]
    errors = {r["asset"]: (r["days"], r["mape"] is None) for r in holdout_error(market_of(10.0).panel).collect()}
    assert errors == {"alpha": (2, False), "beta": (1, True)}
