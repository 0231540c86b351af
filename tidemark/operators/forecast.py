"""Per-asset price forecasts from a log-linear trend.

For each asset, ``ln(price)`` is regressed on the day number over its whole
history. A day's weight falls with its age: it is halved ``half_life`` days
before the last positive price, and no day's is zero. Each of the next
``horizon`` days gets the fitted price and a band of ``z`` residual standard
deviations in log space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FORECAST_COLUMNS = ["asset", "date", "horizon", "forecast_price", "lower_price", "upper_price", "fit_days"]


def fit_trend(panel: DataFrame, half_life: int = 30) -> DataFrame:
    """Per asset: slope and intercept of ln(price) on day number, the
    residual standard deviation, the number of fitted days and the last day."""
    usable = panel.filter(F.col("price") > 0).select("asset", F.ln("price").alias("y"), F.unix_date("date").alias("day"))
    last = usable.groupBy("asset").agg(F.max("day").alias("last_x"))
    x, y = F.col("day") - F.col("last_x"), F.col("y")
    aged = usable.join(last, "asset").select("asset", "last_x", x.alias("x"), "y", (half_life / (half_life - x)).alias("w"))
    w, x = F.col("w"), F.col("x")
    sums = aged.groupBy("asset").agg(
        F.max("last_x").alias("last_x"), F.count("y").alias("fit_days"), F.sum(w).alias("w"), (F.sum(w * x) / F.sum(w)).alias("mx"), (F.sum(w * y) / F.sum(w)).alias("my"),
        F.sum(w * x * x).alias("xx"), F.sum(w * x * y).alias("xy"), F.sum(w * y * y).alias("yy"),
    )
    sxx, sxy, syy = (F.col(both) - F.col("w") * F.col(a) * F.col(b) for both, a, b in (("xx", "mx", "mx"), ("xy", "mx", "my"), ("yy", "my", "my")))
    # A single day has no slope: carry the level flat.
    fit = sums.withColumn("slope", F.when(F.col("fit_days") > 1, F.coalesce(F.try_divide(sxy, sxx), F.lit(0.0))).otherwise(F.lit(0.0)))
    spread = F.greatest(F.lit(0.0), syy - F.col("slope") * sxy) / F.col("w") * F.col("fit_days")
    return fit.select(
        "asset", "last_x", "fit_days", "slope",
        (F.col("my") - F.col("slope") * (F.col("mx") + F.col("last_x"))).alias("intercept"),
        F.when(F.col("fit_days") > 2, F.sqrt(F.try_divide(spread, F.col("fit_days") - 2))).otherwise(F.lit(0.0)).alias("sigma"),
    )


def forecast(panel: DataFrame, horizon: int = 30, half_life: int = 30, z: float = 1.96) -> DataFrame:
    """Forecast each asset's price for the ``horizon`` days after its last
    positive price."""
    fit = fit_trend(panel, half_life)
    steps = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    x = F.col("last_x") + F.col("horizon")
    log_p = F.col("intercept") + F.col("slope") * x
    return steps.select(
        "asset",
        F.date_from_unix_date(x.cast("int")).alias("date"),
        F.col("horizon").cast("int").alias("horizon"),
        F.exp(log_p).alias("forecast_price"),
        F.exp(log_p - z * F.col("sigma")).alias("lower_price"),
        F.exp(log_p + z * F.col("sigma")).alias("upper_price"),
        "fit_days",
    )


def holdout_error(panel: DataFrame, holdout: int = 14, half_life: int = 30) -> DataFrame:
    """Mean absolute percentage error per asset when the days with a price
    among the last ``holdout`` days are predicted from all days before.

    The trend is read at each held-out day's own date, however long a gap lies
    before it. An asset without earlier prices keeps its row, with a NULL error.
    """
    prices = panel.filter(F.col("price") > 0)
    last = prices.groupBy("asset").agg(F.max("date").alias("_last"))
    placed = prices.join(last, "asset").withColumn("_held", F.col("date") > F.date_sub("_last", holdout))
    fit = fit_trend(placed.filter(~F.col("_held")), half_life)
    predicted = F.exp(F.col("intercept") + F.col("slope") * F.unix_date("date"))
    return placed.filter("_held").join(fit, "asset", "left").groupBy("asset").agg(
        (F.avg(F.abs(predicted - F.col("price")) / F.col("price")) * 100.0).alias("mape"),
        F.count(F.lit(1)).alias("days"),
    )
