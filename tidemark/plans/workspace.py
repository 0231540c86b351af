"""The chain every market report starts from, built lazily from one folder.

raw history -> typed history -> long panel -> anchor calendar -> anchored
panel. Each step is a DataFrame, so a report that reads several of them is
one plan and Spark reuses the shared exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.panel import align_to_anchor, anchor_dates, long_panel
from tidemark.operators.typed import build_typed_history
from tidemark.sources.tables import read_table


class Market:
    """Lazy views of one folder of stored tables."""

    def __init__(self, spark: SparkSession, root: str, raw: DataFrame | None = None, registry: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self._raw = raw
        self._registry = registry

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def registry(self) -> DataFrame:
        return self._registry if self._registry is not None else self.table("coin_registry")

    @cached_property
    def raw(self) -> DataFrame:
        return self._raw if self._raw is not None else self.table("coin_history")

    @cached_property
    def typed(self) -> DataFrame:
        return build_typed_history(self.raw)

    @cached_property
    def panel(self) -> DataFrame:
        return long_panel(self.typed, self.registry)

    @cached_property
    def dates(self) -> DataFrame:
        # The typed history holds exactly one row per stored (asset, date), so
        # the anchor's panel dates are the dates of its raw rows: read the two
        # key columns alone, without deduplicating or parsing payloads.
        return anchor_dates(self.raw.select("asset", "date"), self.registry)

    @cached_property
    def anchored(self) -> DataFrame:
        return align_to_anchor(self.panel, self.dates)

    @classmethod
    def of_tables(cls, registry: DataFrame, raw: DataFrame, typed: DataFrame, panel: DataFrame) -> "Market":
        """A workspace over tables that are already made from each other."""
        out = cls(registry.sparkSession, "", raw=raw, registry=registry)
        out.__dict__.update(typed=typed, panel=panel)
        return out

    def since(self, first: Column) -> "Market":
        """The same workspace without the days before ``first``, for metrics
        that look at no earlier day."""
        return Market(self.spark, self.root, raw=self.raw.filter(F.col("date") >= first), registry=self.registry)

    def of_assets(self, assets: DataFrame) -> "Market":
        """The same workspace for some ``assets`` only, still on the anchor's calendar."""
        out = Market(self.spark, self.root, raw=self.raw, registry=self.registry.join(assets, "asset", "left_semi"))
        out.__dict__["dates"] = self.dates
        return out

    def checkpointed(self) -> "Market":
        """A workspace whose registry, anchor dates and anchored panel are
        checkpointed to the shared folder (``spark.checkpoint.dir``).

        For plans that read the anchored panel many times (one per grain),
        the raw history is then deduplicated and parsed once, and each plan
        starts from small stored tables instead of the full lineage.
        """
        out = Market(self.spark, self.root, raw=self._raw, registry=self._registry)
        out.__dict__["registry"] = self.registry.checkpoint()
        out.__dict__["dates"] = self.dates.checkpoint()
        out.__dict__["anchored"] = self.anchored.checkpoint()
        return out
