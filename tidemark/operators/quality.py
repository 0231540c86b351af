"""Data-quality reports over the stored raw history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.json import is_empty_object, is_json, json_number, parse_strict, strict_object


def payload_quality(raw: DataFrame) -> DataFrame:
    """Per asset, over every raw row (repeats included): rows, missing or
    empty market data, market data that is not strict JSON, unusable,
    non-positive and text-typed USD prices."""
    # Values as VARIANT keep a number apart from a string that holds one.
    parsed = raw.select("asset", "market_data", parse_strict("market_data", {"current_price": "map<string,variant>"}).alias("_md"))
    picked = parsed.select(
        "asset",
        "market_data",
        is_json("market_data", "_md").alias("_json"),
        F.try_element_at(strict_object("_md")["current_price"], F.lit("usd")).alias("_usd"),
    )
    rows = picked.select(
        "asset",
        (F.col("market_data").isNull() | is_empty_object(F.col("market_data"))).alias("null_md"),
        (F.col("market_data").isNotNull() & ~F.col("_json")).alias("invalid_md"),
        json_number(F.col("_usd").cast("string")).alias("price"),
        (F.schema_of_variant("_usd") == "STRING").alias("text"),
    )
    return rows.groupBy("asset").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if("null_md").alias("null_market_data"),
        F.count_if("invalid_md").alias("invalid_market_data"),
        F.count_if(F.col("price").isNull()).alias("null_price"),
        F.count_if(F.col("price") <= 0).alias("nonpositive_price"),
        F.count_if(F.coalesce(F.col("text"), F.lit(False))).alias("text_price"),
    )


def id_mismatches(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Per (asset, stored id) where the stored provider id differs from the
    registry's ``api_id`` (exactly; a NULL id differs): rows and distinct days."""
    rows = raw.select("asset", "id", "date").join(registry.select("asset", "api_id"), "asset")
    rows = rows.filter(~F.col("id").eqNullSafe(F.col("api_id")))
    return rows.groupBy("asset", "id", "api_id").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("date").alias("days")
    ).select("asset", "id", "api_id", "row_count", "days")


PAYLOAD_TUPLE = ["id", "symbol", "name", "market_data", "developer_data", "public_interest_stats"]


def duplicate_snapshots(raw: DataFrame) -> DataFrame:
    """Every (asset, date) stored more than once: copies, distinct payload
    tuples (NULL equal to NULL), first and last load time.

    Keys are counted first on the key columns alone; only keys stored twice
    or more go on to the exact distinct count over the payload text.
    """
    counts = raw.groupBy("asset", "date").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    ).filter(F.col("copies") >= 2)
    repeated = raw.join(counts.select("asset", "date"), ["asset", "date"], "left_semi")
    distinct = repeated.select("asset", "date", F.struct(*PAYLOAD_TUPLE).alias("p")).distinct()
    payloads = distinct.groupBy("asset", "date").agg(F.count(F.lit(1)).alias("distinct_payloads"))
    return counts.join(payloads, ["asset", "date"]).select(
        "asset", "date", "copies", "distinct_payloads", "first_loaded", "last_loaded"
    )
