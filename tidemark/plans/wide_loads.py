"""The wide price table, grown load by load straight from raw snapshots.

A load is a calendar month of arrivals. It adds one row for each anchor day
later than all days that the table holds, with every listed asset's values as
known at the end of that month. Rows never change afterwards.

All loads that are due run as one pass. A load's table always reaches to the
latest anchor day that had arrived, so which load adds a day follows from the
anchor's keys alone; raw rows then meet their day's load and only versions that
had arrived by then take part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ingest import RAW_COLUMNS
from tidemark.operators.panel import anchor_assets, long_panel, to_wide
from tidemark.operators.typed import build_typed_history
from tidemark.sources.table_set import TableSet, month_part

WIDE = "wide_panel"
PRICE, CAP = "_price", "_market_cap"


def listed_assets(registry: DataFrame) -> list[str]:
    """Asset names in list order; they name columns, so they are read here."""
    return [r["asset"] for r in registry.select("asset", "ordinal").distinct().orderBy("ordinal", "asset").collect()]


def added_days(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """(date, load_month) for each anchor day that a load adds.

    A day enters with the first month in which it had arrived, if it is later
    than every day that had arrived in earlier months. One row a day at most.
    """
    anchor = raw.select("asset", "date", F.trunc("loaded_at", "month").alias("month")).join(anchor_assets(registry), "asset", "left_semi")
    days = anchor.groupBy("date").agg(F.min("month").alias("load_month"))
    reached = days.groupBy("load_month").agg(F.max("date").alias("latest")).agg(F.collect_list(F.struct("load_month", "latest")).alias("r"))
    # One entry a month, short enough to go along with every day.
    days = days.withColumn("_reached", reached.scalar())
    earlier = F.filter("_reached", lambda r: r["load_month"] < F.col("load_month"))
    mark = F.array_max(F.transform(earlier, lambda r: r["latest"]))
    return days.where(mark.isNull() | (F.col("date") > mark)).select("date", "load_month")


def wide_rows(raw: DataFrame, registry: DataFrame, days: DataFrame) -> DataFrame:
    """One wide row for each of ``days`` (date, load_month), as its load saw the
    raw history: ``date``, ``<asset>_price`` and ``<asset>_market_cap`` for each
    listed asset, ``load_month``."""
    days = F.broadcast(days)  # one row a calendar day
    known = raw.join(days, "date").where(F.trunc("loaded_at", "month") <= F.col("load_month")).select(*RAW_COLUMNS)
    wide = to_wide(long_panel(build_typed_history(known), registry), listed_assets(registry), PRICE, CAP)
    return wide.join(days, "date")


def load_wide(tables: TableSet, raw: DataFrame, registry: DataFrame) -> bool:
    """Run the loads that are due: the months of arrival after the last one that
    added rows. Each becomes a part of the stored table, all in one commit.
    False if there is nothing to add, as when a load is repeated."""
    days = added_days(raw, registry)
    stored = tables.parts.get(WIDE, {})
    if any(p.n_rows for p in stored.values()):
        latest = tables.read(WIDE).agg(F.max("date").alias("date"), F.max("load_month").alias("month"))
        days = days.where((F.col("load_month") > latest.select("month").scalar()) & (F.col("date") > latest.select("date").scalar()))
    staged = tables.stage(WIDE, wide_rows(raw, registry, days), month_part("load_month"))
    return tables.commit({WIDE: staged})


def read_wide(tables: TableSet, registry: DataFrame) -> DataFrame:
    """The stored wide table as one row per date and listed asset, assets
    without values (or listed since) included."""
    wide = tables.read(WIDE)
    columns = set(wide.columns)

    def value(name: str):
        return F.col(f"`{name}`") if name in columns else F.lit(None).cast("double")

    cells = [F.struct(F.lit(a).alias("asset"), value(a + PRICE).alias("price"), value(a + CAP).alias("market_cap")) for a in listed_assets(registry)]
    if not cells:
        return wide.select("date", F.lit("").alias("asset"), F.lit(0.0).alias("price"), F.lit(0.0).alias("market_cap"), "load_month").limit(0)
    return wide.select("date", "load_month", F.inline(F.array(*cells))).select("date", "asset", "price", "market_cap", "load_month")
