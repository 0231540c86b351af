"""Long and wide daily panels, the anchor calendar and asset-by-period grids.

The canonical form is the long panel ``(asset, date, price, market_cap)``: one
DataFrame keyed by asset and day, so every metric is computed once with
``asset`` as a grouping key. The wide panel (two columns per asset) exists
only as a presentation output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import check_grain

PRICE_SUFFIX = "_current_price_usd"
CAP_SUFFIX = "_market_cap_usd"

_STEP = {
    "day": "interval 1 day",
    "week": "interval 7 days",
    "month": "interval 1 month",
    "quarter": "interval 3 months",
    "year": "interval 12 months",
}


def long_panel(typed: DataFrame, registry: DataFrame) -> DataFrame:
    """Typed rows of listed assets as ``(asset, date, price, market_cap)``.

    Rows of assets missing from the registry are dropped; NULL, zero and
    negative values are kept. The registry semi-join is planned as a
    broadcast only when Spark's size estimate allows it.
    """
    listed = registry.select("asset")
    return typed.join(listed, "asset", "left_semi").select(
        "asset",
        "date",
        F.col("current_price_usd").alias("price"),
        F.col("market_cap_usd").alias("market_cap"),
    )


def anchor_assets(registry: DataFrame) -> DataFrame:
    """The anchor asset(s): registry rows with ``is_anchor`` true."""
    return registry.filter(F.col("is_anchor")).select("asset")


def anchor_dates(panel: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct dates on which the anchor has a panel row, whatever its values.

    At most one row per calendar day, so the result is bounded by the calendar
    and not by the number of assets or rows.
    """
    return panel.join(anchor_assets(registry), "asset", "left_semi").select("date").distinct()


def align_to_anchor(panel: DataFrame, dates: DataFrame) -> DataFrame:
    """Restrict the panel to the anchor calendar (``dates``).

    ``dates`` holds at most one row per calendar day, a bound that does not
    grow with the data, so it is broadcast.
    """
    return panel.join(F.broadcast(dates), "date", "left_semi").select(*panel.columns)


def with_ordinal(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Attach each asset's registry ``ordinal`` (list position, tie order)."""
    return df.join(registry.select("asset", "ordinal"), "asset", "inner")


def asset_grid(registry: DataFrame, periods: DataFrame, key: str, grain: str) -> DataFrame:
    """Every registry asset paired with every period of ``periods``.

    ``periods`` holds distinct period starts in column ``key``, bounded by the
    calendar. Each registry row expands a date sequence from the first to the
    last period locally (no join, no shuffle); a broadcast semi-join then keeps
    the periods that occur. The result is exactly the asset-by-period grid a
    complete report needs, with ``asset`` and ``ordinal``.
    """
    check_grain(grain)
    bounds = periods.agg(F.min(key).alias("lo"), F.max(key).alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    grid = registry.select(
        "asset", "ordinal", F.explode(F.sequence(lo, hi, F.expr(_STEP[grain]))).alias(key)
    )
    return grid.join(F.broadcast(periods), key, "left_semi")


def to_wide(panel: DataFrame, assets: list[str], price_suffix: str = PRICE_SUFFIX, cap_suffix: str = CAP_SUFFIX) -> DataFrame:
    """Long panel -> ``date`` plus ``<asset><price_suffix>`` and
    ``<asset><cap_suffix>`` per asset, in list order. Gaps are NULL.

    The column list is schema, so the asset names are passed in.
    """
    pivoted = (
        panel.groupBy("date")
        .pivot("asset", assets)
        .agg(F.first("price", ignorenulls=True).alias("p"), F.first("market_cap", ignorenulls=True).alias("c"))
    )
    cols = [F.col("date")]
    for a in assets:
        cols.append(F.col(f"`{a}_p`").alias(a + price_suffix))
        cols.append(F.col(f"`{a}_c`").alias(a + cap_suffix))
    return pivoted.select(*cols)


def fill_from_charts(panel: DataFrame, points: DataFrame, registry: DataFrame) -> DataFrame:
    """The long panel with its gaps filled from chart points (asset, date as a
    timestamp, price, market_cap), and where each value came from.

    A day's chart value is its earliest point; assets that aren't listed give
    none. A stored value counts whatever it is, zero or below included; price
    and market cap are filled apart. Every panel row stays, and days that only a
    chart knows are added.
    """
    first = F.min_by(F.struct("price", "market_cap"), "date").alias("chart")
    charts = points.join(registry.select("asset"), "asset", "left_semi").groupBy("asset", F.to_date("date").alias("date")).agg(first)
    joined = panel.join(charts, ["asset", "date"], "full")

    def filled(value: str) -> list[Column]:
        stored, drawn = panel[value], F.col("chart")[value]
        source = F.when(stored.isNotNull(), "snapshot").when(drawn.isNotNull(), "chart")
        return [F.coalesce(stored, drawn).alias(value), source.alias(f"{value}_source")]

    return joined.select("asset", "date", *filled("price"), *filled("market_cap"))


def select_series(wide: DataFrame, suffix: str = PRICE_SUFFIX, value: str = "price") -> DataFrame:
    """Wide panel -> long ``(asset, date, series, value)`` from the columns ending in ``suffix``.

    ``date`` is coerced to DATE, a bad value becoming NULL.
    """
    series = [c for c in wide.columns if c.endswith(suffix)]
    long = wide.unpivot(
        ids=[F.col("date").cast("string").alias("_d")],
        values=[F.col(f"`{c}`").cast("double") for c in series],
        variableColumnName="series",
        valueColumnName=value,
    )
    return long.select(
        F.expr(f"substring(series, 1, length(series) - {len(suffix)})").alias("asset"),
        F.try_to_date("_d").alias("date"),
        "series",
        value,
    )


def stack_assets(frames: dict[str, DataFrame]) -> DataFrame:
    """``UNION ALL`` of per-asset tables, each labelled with its asset name."""
    out = None
    for name, df in frames.items():
        labelled = df.select(F.lit(name).alias("asset"), *df.columns)
        out = labelled if out is None else out.unionByName(labelled)
    return out


def price_series_long(anchored: DataFrame, registry: DataFrame, dates: DataFrame) -> DataFrame:
    """Every registry asset on every anchor date with its price (NULL if none).

    The long-form equivalent of reading the wide panel's price columns back,
    built without pivoting: the asset-by-day grid left-joined to the panel.
    """
    grid = asset_grid(registry, dates, "date", "day")
    return grid.join(anchored.select("asset", "date", "price"), ["asset", "date"], "left").select(
        "asset",
        "date",
        F.concat(F.col("asset"), F.lit(PRICE_SUFFIX)).alias("series"),
        "price",
    )


def coalesce0(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))
