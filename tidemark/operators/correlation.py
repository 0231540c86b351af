"""Pairwise Pearson correlation of daily prices, overall, per year and per quarter.

This is a blocked matrix product, not a self-join. Each asset's prices become one
row, as long as the calendar, and assets are hashed into blocks of at most
``block_size`` (expected). Each (block i, block j) group with i <= j receives the
rows of both blocks, and one task computes every pair of them with NumPy, in all
periods. So what is shuffled are prices, never anything for a pair.

Within a pair, each quarter gives the number of common days, both means and the
sums of squares and products around them. Such moments merge exactly into years
and the whole period. Most come from matrix products of all series at once; a pair
whose common days lie far from a series' own mean is computed by itself.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.shipping import ship_with_tasks
from tidemark.functions.time import period_start
from tidemark.operators.panel import PRICE_SUFFIX

OUTPUT_SCHEMA = "coin1 STRING, coin2 STRING, correlation DOUBLE, time_period_type STRING, time_period STRING"

PERIOD_TYPES = ("overall", "yearly", "quarterly")

#: Assets of a block that are paired with another block at a time.
SLAB = 32
#: The least share of a sum of squares that may be left when it is moved to another mean, so that nine digits and more stay right.
LEAST_LEFT = 1e-3
#: Assets of a block, and the blocks that a small registry is cut into all the same, so that its pairs are several groups.
BLOCK_SIZE, LEAST_BLOCKS = 256, 8


def period_label(kind: str, date: Column) -> Column:
    """Period text of a date: NULL overall, '2024' yearly, '2024Q1' quarterly."""
    if kind == "overall":
        return F.lit(None).cast("string")
    if kind == "yearly":
        return F.year(date).cast("string")
    if kind == "quarterly":
        return F.concat(F.year(date).cast("string"), F.lit("Q"), F.quarter(date).cast("string"))
    raise ValueError(f"unknown period type {kind!r}; valid: {', '.join(PERIOD_TYPES)}")


#: What the common days of a pair say: their number, means, sums around them, and extremes.
MOMENTS = ("n", "mean_x", "mean_y", "sxx", "syy", "sxy", "min_x", "max_x", "min_y", "max_y")
MOMENT_SCHEMA = "asset1 STRING, asset2 STRING, quarter DATE, n BIGINT, " + ", ".join(f"{m} DOUBLE" for m in MOMENTS[1:])


def _pair_moments(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, ...]:
    """Moments of one series (days) with each column of y (days, series) over
    the days where both have a value. Means are taken over the common days, so
    the sums are centred before anything is squared."""
    common = ~np.isnan(x)[:, None] & ~np.isnan(y)
    n = common.sum(axis=0)
    xs, ys = np.where(common, x[:, None], 0.0), np.where(common, y, 0.0)
    mean_x, mean_y = xs.sum(axis=0) / np.maximum(n, 1), ys.sum(axis=0) / np.maximum(n, 1)
    dx, dy = np.where(common, xs - mean_x, 0.0), np.where(common, ys - mean_y, 0.0)
    low, high = (lambda v: np.where(common, v, np.inf).min(axis=0)), (lambda v: np.where(common, v, -np.inf).max(axis=0))
    return n, mean_x, mean_y, (dx * dx).sum(axis=0), (dy * dy).sum(axis=0), (dx * dy).sum(axis=0), low(xs), high(xs), low(ys), high(ys)


class _Series:
    """Series (days, series) of one quarter: where they have values, the
    values' distance from their own mean (0 elsewhere), and extremes. A constant series is
    centred on its value, so that all its distances are 0."""

    def __init__(self, values: np.ndarray):
        self.values, known = values, ~np.isnan(values)
        self.low, self.high = np.where(known, values, np.inf).min(axis=0), np.where(known, values, -np.inf).max(axis=0)
        self.known, self.constant = known.astype(float), self.low >= self.high
        mean = np.where(known, values, 0.0).sum(axis=0) / np.maximum(known.sum(axis=0), 1)
        self.centre = np.where(self.low == self.high, self.low, mean)
        self.away = np.where(known, values - self.centre, 0.0)

    def __getitem__(self, chosen: slice | np.ndarray) -> _Series:
        out = object.__new__(_Series)
        out.__dict__.update({k: v[..., chosen] for k, v in self.__dict__.items()})
        return out


def _product_moments(x: _Series, y: _Series) -> dict[str, np.ndarray]:
    """MOMENTS of each series of x with each of y, of shape (x, y). The extremes
    are those of all days of a series, which differ just if those of the common days do."""
    with np.errstate(all="ignore"):
        n = x.known.T @ y.known
        sx, sy = x.away.T @ y.known, x.known.T @ y.away
        all_x, all_y = (x.away * x.away).T @ y.known, x.known.T @ (y.away * y.away)
        some = np.maximum(n, 1)
        sxx, syy, sxy = all_x - sx * sx / some, all_y - sy * sy / some, x.away.T @ y.away - sx * sy / some
        sure = (x.constant[:, None] | (sxx > LEAST_LEFT * all_x)) & (y.constant | (syy > LEAST_LEFT * all_y))
        none = n == 0
        low, high = (lambda v: np.where(none, np.inf, v)), (lambda v: np.where(none, -np.inf, v))
        out = (n, np.where(none, 0.0, x.centre[:, None] + sx / some), np.where(none, 0.0, y.centre + sy / some), sxx, syy, sxy,
               low(x.low[:, None]), high(x.high[:, None]), low(y.low), high(y.high))
    for i in np.flatnonzero((~sure & ~none).any(axis=1)):
        own = np.flatnonzero(~sure[i] & ~none[i])
        for moment, exact in zip(out, _pair_moments(x.values[:, i], y.values[:, own]), strict=True):
            moment[i, own] = exact
    return dict(zip(MOMENTS, out, strict=True))


def merged_correlation(moments: dict[str, np.ndarray]) -> np.ndarray:
    """The correlation over several quarters, from moments of shape (quarters, pairs).

    NaN below two common days, or if either side is constant on them. The means
    come first, and each quarter's sums are then moved to them: no large squares
    are subtracted from each other.
    """
    m = moments
    with np.errstate(all="ignore"):
        n = m["n"].sum(axis=0)
        dx, dy = (m[k] - (m["n"] * m[k]).sum(axis=0) / n for k in ("mean_x", "mean_y"))
        sxx, syy, sxy = ((m[k] + m["n"] * d).sum(axis=0) for k, d in (("sxx", dx * dx), ("syy", dy * dy), ("sxy", dx * dy)))
        varies = (m["min_x"].min(axis=0) < m["max_x"].max(axis=0)) & (m["min_y"].min(axis=0) < m["max_y"].max(axis=0))
        r = sxy / (np.sqrt(sxx) * np.sqrt(syy))
    return np.where((n >= 2) & varies & np.isfinite(r), np.clip(r, -1.0, 1.0), np.nan)


def _block_series(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Names of a group's assets, the places of those in block i and in block j,
    the quarters, and each quarter's prices (days, assets)."""
    group = group.sort_by("asset").combine_chunks()
    names, block = group.column("asset").to_numpy(), group.column("block").to_numpy()
    i, j = group.column("bi")[0].as_py(), group.column("bj")[0].as_py()
    dates, values = (group.column(c).combine_chunks() for c in ("dates", "prices"))
    days, day = np.unique(dates.flatten().to_numpy(zero_copy_only=False).astype("datetime64[D]"), return_inverse=True)
    prices = np.full((len(days), len(names)), np.nan)
    prices[day, np.repeat(np.arange(len(names)), dates.value_lengths().to_numpy(zero_copy_only=False))] = values.flatten().to_numpy(zero_copy_only=False)
    quarters, begin = np.unique(days.astype("datetime64[M]").astype(np.int64) // 3, return_index=True)
    quarters = (quarters * 3).astype("datetime64[M]").astype("datetime64[D]")
    return names, np.flatnonzero(block == i), np.flatnonzero(block == j), quarters, [prices[s:e] for s, e in zip(begin, [*begin[1:], len(days)], strict=True)] if len(days) else []


def _moment_rows(group: pa.Table) -> pa.Table:
    columns = [c.split(" ")[0] for c in MOMENT_SCHEMA.split(", ")]
    out = [pa.table([pa.array([], t) for t in (pa.string(), pa.string(), pa.date32(), pa.int64(), *[pa.float64()] * (len(MOMENTS) - 1))], names=columns)]
    names, left, right, quarters, prices = _block_series(group)
    within = np.array_equal(left, right)
    for k, a in enumerate(left if prices else []):
        others = right[k:] if within else right  # within a block each pair once
        moments = [np.stack(m) for m in zip(*(_pair_moments(p[:, a], p[:, others]) for p in prices), strict=True)]
        q, b = np.nonzero(moments[0])
        out.append(pa.table([pa.array([names[a]] * len(q), pa.string()), pa.array(names[others[b]], pa.string()), pa.array(quarters[q]), *(pa.array(m[q, b]) for m in moments)], names=columns))
    return pa.concat_tables(out)


def _correlation_rows(group: pa.Table) -> pa.Table:
    """Each pair's correlations in the periods that column ``periods`` lists by their quarters."""
    periods = [np.array(p, "datetime64[D]") for p in group.column("periods")[0].as_py()]
    names, left, right, quarters, prices = _block_series(group)
    within = np.array_equal(left, right)
    inside = [np.isin(quarters, p) for p in periods]
    series = [_Series(p) for p in prices]
    out = [pa.table({"asset1": pa.array([], pa.string()), "asset2": pa.array([], pa.string()), "correlations": pa.array([], pa.list_(pa.float64()))})]
    for begin in range(0, len(left) if len(right) else 0, SLAB):
        own = left[begin : begin + SLAB]
        others = right[begin:] if within else right
        a, b = np.nonzero(own[:, None] <= others if within else np.ones((len(own), len(others)), bool))  # within a block each pair once
        cut = [_product_moments(s[own], s[others]) for s in series]
        moments = {m: np.stack([c[m][a, b] for c in cut]) for m in MOMENTS} if cut else {}
        r = np.full((len(a), len(periods)), np.nan)
        for p, chosen in enumerate(inside):
            if chosen.any():
                r[:, p] = merged_correlation({m: v[chosen] for m, v in moments.items()})
        lists = pa.ListArray.from_arrays(np.arange(len(a) + 1, dtype=np.int32) * len(periods), pa.array(r.ravel(), from_pandas=True))
        out.append(pa.table([pa.array(names[own[a]], pa.string()), pa.array(names[others[b]], pa.string()), lists], names=["asset1", "asset2", "correlations"]))
    return pa.concat_tables(out)


def _for_block_pairs(anchored: DataFrame, registry: DataFrame, block_size: int, rows: Callable[[pa.Table], pa.Table], schema: str, **constants: Column) -> DataFrame:
    """``rows`` of each group (bi, bj) of two blocks of assets. A group has one
    row for each asset, with its ``dates`` and ``prices``, and the ``constants``."""
    assets = registry.select("asset").distinct()
    n_assets = assets.agg(F.count(F.lit(1))).scalar()
    n_blocks = F.greatest(F.lit(1), F.ceil(n_assets / F.lit(block_size)), F.least(n_assets, F.lit(LEAST_BLOCKS))).cast("int")
    series = anchored.where("price is not null").groupBy("asset").agg(F.collect_list(F.struct("date", "price")).alias("days"))
    # Assets without prices take part, since their pairs keep their rows.
    none = F.array().cast("array<struct<date: date, price: double>>")
    series = assets.join(series, "asset", "left").withColumn("days", F.coalesce("days", none))
    blocks = series.select("asset", F.col("days.date").alias("dates"), F.col("days.price").alias("prices"), F.pmod(F.xxhash64("asset"), n_blocks).cast("int").alias("block"))
    # Send each asset to every block pair that its block takes part in.
    spread = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
    spread = spread.select("asset", "dates", "prices", "block", F.least("block", "other").alias("bi"), F.greatest("block", "other").alias("bj"))
    return spread.withColumns(constants).groupBy("bi", "bj").applyInArrow(rows, schema)


def quarter_moments(anchored: DataFrame, registry: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Moments of each asset pair and quarter with common days, in one order of the pair."""
    return _for_block_pairs(anchored, registry, block_size, _moment_rows, MOMENT_SCHEMA)


def correlations(
    anchored: DataFrame,
    registry: DataFrame,
    dates: DataFrame,
    kinds: tuple[str, ...] = PERIOD_TYPES,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Pearson correlation of prices for every ordered pair of registry
    assets in each period of ``kinds`` holding an anchor date.

    NULL when the two series share fewer than two dates with non-NULL
    prices, or either is constant on them. coin1 and coin2 carry the
    ``_current_price_usd`` suffix.
    """
    # The quarters of an anchor date, and the periods they make up: bounded by the calendar.
    quarters = dates.select(period_start("date", "quarter").alias("quarter")).distinct()
    kind = F.explode(F.array(*(F.struct(F.lit(k).alias("time_period_type"), period_label(k, F.col("quarter")).alias("time_period")) for k in kinds)))
    periods = quarters.select("quarter", kind.alias("p")).groupBy("p").agg(F.sort_array(F.collect_list("quarter")).alias("quarters"))
    periods = periods.agg(F.sort_array(F.collect_list(F.struct("p", "quarters")))).scalar()
    pairs = _for_block_pairs(anchored, registry, block_size, _correlation_rows, "asset1 STRING, asset2 STRING, correlations ARRAY<DOUBLE>", periods=periods["quarters"])
    both = F.when(F.col("asset1") == F.col("asset2"), F.array(F.struct("asset1", "asset2"))).otherwise(
        F.array(F.struct("asset1", "asset2"), F.struct(F.col("asset2").alias("asset1"), F.col("asset1").alias("asset2"))))
    ordered = pairs.select(F.explode(both).alias("pair"), "correlations").select(
        F.concat("pair.asset1", F.lit(PRICE_SUFFIX)).alias("coin1"), F.concat("pair.asset2", F.lit(PRICE_SUFFIX)).alias("coin2"), "correlations")
    placed = ordered.select("coin1", "coin2", F.posexplode("correlations").alias("at", "correlation"))
    return placed.select("coin1", "coin2", "correlation", *(F.get(periods, F.col("at"))["p"][c].alias(c) for c in ("time_period_type", "time_period")))


ship_with_tasks(__name__)
