"""Per-asset metrics at a time grain.

All metrics of one grain come from a single aggregation over the union of the
anchored panel and the asset-by-period grid (grid rows carry NULL values, so
they add a row per key without changing any aggregate), followed by one
window per asset over its periods for the running ("first"/"last") means. The
aggregation has a map-side partial step, so each task ships one row per
(asset, period) it saw; the window partitions hold one row per period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.choice import safe_divide
from tidemark.functions.time import grain_column, period_start
from tidemark.operators.panel import asset_grid

MOMENTS = [
    "average_price_usd",
    "average_price_usd_sq",
    "average_market_cap_usd",
    "average_market_cap_usd_sq",
    "price_variance",
    "market_cap_variance",
    "price_volatility",
    "market_cap_volatility",
]

FIRST_LAST = ["first_market_cap_usd", "last_market_cap_usd", "first_price_usd", "last_price_usd"]
GROWTH = ["market_cap_growth_rate", "price_growth_rate"]

# The fourteen per-asset metrics, in report order.
SCORECARD = MOMENTS + [
    "first_market_cap_usd",
    "last_market_cap_usd",
    "market_cap_growth_rate",
    "first_price_usd",
    "last_price_usd",
    "price_growth_rate",
]


def moment_aggs(price: Column, cap: Column) -> list[Column]:
    """Means, mean squares, population variances and coefficients of variation.

    Variances use Spark's streaming central-moment aggregate, which stays
    accurate for large values where E[x^2] - E[x]^2 cancels. price_volatility
    is NULL without values or with a zero mean; market_cap_volatility is 0
    then.
    """
    return [
        F.avg(price).alias("average_price_usd"),
        F.avg(price * price).alias("average_price_usd_sq"),
        F.avg(cap).alias("average_market_cap_usd"),
        F.avg(cap * cap).alias("average_market_cap_usd_sq"),
        F.var_pop(price).alias("price_variance"),
        F.var_pop(cap).alias("market_cap_variance"),
        F.try_divide(F.stddev_pop(price), F.avg(price)).alias("price_volatility"),
        F.coalesce(F.try_divide(F.stddev_pop(cap), F.avg(cap)), F.lit(0.0)).alias("market_cap_volatility"),
    ]


def growth(first: Column, last: Column) -> Column:
    """Percentage change from first to last; 0 when first is 0 or either is NULL."""
    return safe_divide(last - first, first, 0.0) * 100.0


def period_metrics(anchored: DataFrame, registry: DataFrame, dates: DataFrame, grain: str) -> DataFrame:
    """All fourteen per-asset metrics for every registry asset and every
    period (of ``grain``) holding an anchor date.

    first_* and last_* are running means of all the asset's values dated on or
    before the period's first and last calendar day (0 before any data);
    growth rates compare them. Columns: asset, ordinal, metric_time__<grain>,
    then ``SCORECARD``.
    """
    key = grain_column(grain)
    periods = dates.select(period_start("date", grain).alias(key)).distinct()
    grid = asset_grid(registry, periods, key, grain).select(
        "asset",
        "ordinal",
        key,
        F.lit(None).cast("double").alias("price"),
        F.lit(None).cast("double").alias("market_cap"),
        F.lit(False).alias("on_start"),
    )
    data = anchored.select(
        "asset",
        F.lit(None).cast("int").alias("ordinal"),
        period_start("date", grain).alias(key),
        "price",
        "market_cap",
        (F.col("date") == period_start("date", grain)).alias("on_start"),
    )
    p, c, s = F.col("price"), F.col("market_cap"), F.col("on_start")
    per_period = grid.unionByName(data).groupBy("asset", key).agg(
        F.max("ordinal").alias("ordinal"),
        *moment_aggs(p, c),
        F.sum(p).alias("_sp"),
        F.count(p).alias("_np"),
        F.sum(F.when(s, p)).alias("_sp0"),
        F.count(F.when(s, p)).alias("_np0"),
        F.sum(c).alias("_sc"),
        F.count(c).alias("_nc"),
        F.sum(F.when(s, c)).alias("_sc0"),
        F.count(F.when(s, c)).alias("_nc0"),
    )
    upto = Window.partitionBy("asset").orderBy(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("asset").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)

    def running(total: str, n: str, total0: str, n0: str, stem: str) -> list[Column]:
        last = F.try_divide(F.sum(total).over(upto), F.sum(n).over(upto))
        prev_total = F.coalesce(F.sum(total).over(before), F.lit(0.0))
        prev_n = F.coalesce(F.sum(n).over(before), F.lit(0))
        first = F.try_divide(prev_total + F.coalesce(F.col(total0), F.lit(0.0)), prev_n + F.col(n0))
        return [
            F.coalesce(first, F.lit(0.0)).alias(f"first_{stem}"),
            F.coalesce(last, F.lit(0.0)).alias(f"last_{stem}"),
        ]

    out = per_period.select(
        "asset",
        "ordinal",
        key,
        *MOMENTS,
        *running("_sp", "_np", "_sp0", "_np0", "price_usd"),
        *running("_sc", "_nc", "_sc0", "_nc0", "market_cap_usd"),
    )
    return out.select(
        "asset",
        "ordinal",
        key,
        *MOMENTS,
        "first_market_cap_usd",
        "last_market_cap_usd",
        growth(F.col("first_market_cap_usd"), F.col("last_market_cap_usd")).alias("market_cap_growth_rate"),
        "first_price_usd",
        "last_price_usd",
        growth(F.col("first_price_usd"), F.col("last_price_usd")).alias("price_growth_rate"),
    )


def overall_moments(anchored: DataFrame, registry: DataFrame) -> DataFrame:
    """The eight moments per registry asset over all its anchored values."""
    grid = registry.select(
        "asset", "ordinal", F.lit(None).cast("double").alias("price"), F.lit(None).cast("double").alias("market_cap")
    )
    data = anchored.select("asset", F.lit(None).cast("int").alias("ordinal"), "price", "market_cap")
    return (
        grid.unionByName(data)
        .groupBy("asset")
        .agg(F.max("ordinal").alias("ordinal"), *moment_aggs(F.col("price"), F.col("market_cap")))
    )


def observed_growth(anchored: DataFrame, registry: DataFrame, dates: DataFrame, grain: str) -> DataFrame:
    """Growth from the first to the last non-NULL observed value in each period.

    0 when there is no value, a single value, or a zero first value.
    """
    key = grain_column(grain)
    periods = dates.select(period_start("date", grain).alias(key)).distinct()
    grid = asset_grid(registry, periods, key, grain).select(
        "asset",
        key,
        F.lit(None).cast("date").alias("date"),
        F.lit(None).cast("double").alias("price"),
        F.lit(None).cast("double").alias("market_cap"),
    )
    data = anchored.select("asset", period_start("date", grain).alias(key), "date", "price", "market_cap")
    p, c, d = F.col("price"), F.col("market_cap"), F.col("date")
    return (
        grid.unionByName(data)
        .groupBy("asset", key)
        .agg(
            growth(F.min_by(p, F.when(p.isNotNull(), d)), F.max_by(p, F.when(p.isNotNull(), d))).alias(
                "price_growth_rate"
            ),
            growth(F.min_by(c, F.when(c.isNotNull(), d)), F.max_by(c, F.when(c.isNotNull(), d))).alias(
                "market_cap_growth_rate"
            ),
        )
    )


def metrics_by_symbol(typed: DataFrame, registry: DataFrame, dates: DataFrame) -> DataFrame:
    """Mean price, population variance and volatility per asset, month and
    reported symbol (as stored; NULL is its own group), on anchor dates."""
    rows = typed.join(registry.select("asset"), "asset", "left_semi").join(F.broadcast(dates), "date", "left_semi")
    p = F.col("current_price_usd")
    return rows.groupBy("asset", period_start("date", "month").alias("metric_time__month"), "symbol").agg(
        F.avg(p).alias("average_price_usd"),
        F.var_pop(p).alias("price_variance"),
        F.try_divide(F.stddev_pop(p), F.avg(p)).alias("price_volatility"),
    )


def metrics_by_name(typed: DataFrame, registry: DataFrame, dates: DataFrame) -> DataFrame:
    """Per asset and name it was listed under, on anchor dates: first and last
    day, days, mean price and market cap, and volatilities. White space around
    a name doesn't count; NULL is a group of its own."""
    rows = typed.join(registry.select("asset"), "asset", "left_semi").join(F.broadcast(dates), "date", "left_semi")
    own = rows.groupBy("asset", F.btrim("name", F.lit(" \t\n\r\f\v")).alias("name"))
    moments = own.agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("days"),
        *moment_aggs(F.col("current_price_usd"), F.col("market_cap_usd")),
    )
    return moments.select("asset", "name", "first_date", "last_date", "days", "average_price_usd", "average_market_cap_usd", "price_volatility", "market_cap_volatility")


def yearly_stats(typed: DataFrame, registry: DataFrame) -> DataFrame:
    """Per asset and calendar year over the full typed history: row count
    (NULL prices included), means and sample variances (NULL below two
    values), ordered by asset and year."""
    rows = typed.join(registry.select("asset"), "asset", "left_semi")
    return (
        rows.groupBy("asset", F.year("date").alias("analysis_date"))
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            F.avg("current_price_usd").alias("avg_current_price_usd"),
            F.var_samp("current_price_usd").alias("current_price_variance"),
            F.avg("market_cap_usd").alias("avg_market_cap_usd"),
            F.var_samp("market_cap_usd").alias("market_cap_variance"),
        )
        .orderBy("asset", "analysis_date")
    )


def fill_on_spine(anchored: DataFrame, registry: DataFrame, spine: DataFrame, grain: str = "month") -> DataFrame:
    """Mean price of every registry asset for every period of the time spine,
    0 where the asset has no anchored value in the period."""
    key = grain_column(grain)
    periods = spine.select(period_start("date_day", grain).alias(key)).distinct()
    grid = asset_grid(registry, periods, key, grain).select(
        "asset", key, F.lit(None).cast("double").alias("price")
    )
    data = anchored.select("asset", period_start("date", grain).alias(key), "price").join(
        F.broadcast(periods), key, "left_semi"
    )
    return (
        grid.unionByName(data)
        .groupBy("asset", key)
        .agg(F.coalesce(F.avg("price"), F.lit(0.0)).alias("average_price_usd"))
    )


def multi_grain_metrics(anchored: DataFrame, registry: DataFrame, dates: DataFrame, grains: list[str]) -> DataFrame:
    """``period_metrics`` for several grains in one pass.

    Every anchored row and every (asset, anchor date) grid row is tagged
    with its period under each grain, so one aggregation keyed by (grain,
    asset, period) and one window partitioned by (grain, asset) compute all
    grains together. Columns: grain, asset, ordinal, period, then
    ``SCORECARD``; equal, grain by grain, to ``period_metrics``.
    """
    grid = asset_grid(registry, dates, "date", "day").select(
        "asset", "ordinal", "date",
        F.lit(None).cast("double").alias("price"), F.lit(None).cast("double").alias("market_cap"),
    )
    data = anchored.select("asset", F.lit(None).cast("int").alias("ordinal"), "date", "price", "market_cap")
    tags = F.array(*[
        F.struct(
            F.lit(g).alias("grain"),
            period_start("date", g).alias("period"),
            (F.col("date") == period_start("date", g)).alias("on_start"),
        )
        for g in grains
    ])
    rows = grid.unionByName(data).select("asset", "ordinal", "price", "market_cap", F.explode(tags).alias("t")).select(
        "asset", "ordinal", "price", "market_cap", "t.grain", "t.period", "t.on_start"
    )
    p, c, s = F.col("price"), F.col("market_cap"), F.col("on_start")
    per_period = rows.groupBy("grain", "asset", "period").agg(
        F.max("ordinal").alias("ordinal"),
        *moment_aggs(p, c),
        F.sum(p).alias("_sp"), F.count(p).alias("_np"),
        F.sum(F.when(s, p)).alias("_sp0"), F.count(F.when(s, p)).alias("_np0"),
        F.sum(c).alias("_sc"), F.count(c).alias("_nc"),
        F.sum(F.when(s, c)).alias("_sc0"), F.count(F.when(s, c)).alias("_nc0"),
    )
    upto = Window.partitionBy("grain", "asset").orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("grain", "asset").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)

    def running(total: str, n: str, total0: str, n0: str) -> tuple[Column, Column]:
        last = F.try_divide(F.sum(total).over(upto), F.sum(n).over(upto))
        prev_total = F.coalesce(F.sum(total).over(before), F.lit(0.0))
        prev_n = F.coalesce(F.sum(n).over(before), F.lit(0))
        first = F.try_divide(prev_total + F.coalesce(F.col(total0), F.lit(0.0)), prev_n + F.col(n0))
        return F.coalesce(first, F.lit(0.0)), F.coalesce(last, F.lit(0.0))

    fp, lp = running("_sp", "_np", "_sp0", "_np0")
    fc, lc = running("_sc", "_nc", "_sc0", "_nc0")
    out = per_period.select(
        "grain", "asset", "ordinal", "period", *MOMENTS,
        fc.alias("first_market_cap_usd"), lc.alias("last_market_cap_usd"),
        fp.alias("first_price_usd"), lp.alias("last_price_usd"),
    )
    return out.select(
        "grain", "asset", "ordinal", "period", *MOMENTS,
        "first_market_cap_usd", "last_market_cap_usd",
        growth(F.col("first_market_cap_usd"), F.col("last_market_cap_usd")).alias("market_cap_growth_rate"),
        "first_price_usd", "last_price_usd",
        growth(F.col("first_price_usd"), F.col("last_price_usd")).alias("price_growth_rate"),
    )
