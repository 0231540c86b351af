"""Typed history: one row per (asset, date) parsed from raw snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.json import OBJECT, json_int, json_number, parse_strict, strict_object

TYPED_COLUMNS = [
    "asset", "date", "id", "symbol", "name",
    "current_price_usd", "market_cap_usd", "forks", "stars", "alexa_rank",
]

PAYLOADS = ["market_data", "developer_data", "public_interest_stats"]


def latest_snapshot(raw: DataFrame) -> DataFrame:
    """Keep one raw row per (asset, date): the latest ``loaded_at``.

    Equal ``loaded_at`` values are broken by the greatest ``market_data``, then
    ``developer_data``, then ``public_interest_stats`` as text, NULL lowest.
    A single ``max`` over a struct ordered exactly that way keeps the choice
    in one hash aggregate with a map-side partial step, so repeated inserts of
    a hot asset collapse before the shuffle.
    """
    best = F.max(
        F.struct(
            "loaded_at", *PAYLOADS, "id", "symbol", "name",
        )
    ).alias("s")
    return raw.groupBy("asset", "date").agg(best).select("asset", "date", "s.*")


def extract_fields(snapshots: DataFrame) -> DataFrame:
    """Add the typed fields read from the JSON payloads.

    current_price_usd and market_cap_usd come from ``market_data``
    (``$.current_price.usd``, ``$.market_cap.usd``) as DOUBLE; forks and stars
    from ``developer_data`` and alexa_rank from ``public_interest_stats`` as
    INT, rounded half to even and NULL outside the 32-bit range. A missing
    path, JSON null, a boolean or non-numeric text gives NULL, and so does
    every field of a document that is not strict JSON.
    """
    # Three projections: parse each document once, keep the strict ones, convert.
    parsed = snapshots.select(
        "*",
        parse_strict("market_data", {"current_price": OBJECT, "market_cap": OBJECT}).alias("_md"),
        parse_strict("developer_data", {"forks": "string", "stars": "string"}).alias("_dd"),
        parse_strict("public_interest_stats", {"alexa_rank": "string"}).alias("_ps"),
    )
    docs = parsed.select(*snapshots.columns, *(strict_object(c).alias(c) for c in ("_md", "_dd", "_ps")))
    return docs.select(
        *snapshots.columns,
        json_number(F.try_element_at("_md.current_price", F.lit("usd"))).alias("current_price_usd"),
        json_number(F.try_element_at("_md.market_cap", F.lit("usd"))).alias("market_cap_usd"),
        json_int("_dd.forks").alias("forks"),
        json_int("_dd.stars").alias("stars"),
        json_int("_ps.alexa_rank").alias("alexa_rank"),
    )


#: Column of the currency panel to the object of ``market_data`` that holds its values.
CURRENCY_VALUES = {"price": "current_price", "market_cap": "market_cap", "total_volume": "total_volume"}


def build_currency_panel(raw: DataFrame, values: dict[str, str] = CURRENCY_VALUES) -> DataFrame:
    """One row per asset, day and currency with one column for each of ``values``.

    The snapshot of a day is chosen as in the typed history. A currency is any
    key of one of the objects, exactly as stored; an object without that key,
    or with a value that is no number, gives NULL. A part that is missing or no
    object adds no currencies, and a document that is not strict JSON no rows.
    Each document unfolds where it lies: nothing is shuffled after the choice.
    """
    chosen = latest_snapshot(raw).select("asset", "date", parse_strict("market_data", {part: OBJECT for part in values.values()}).alias("_md"))
    docs = chosen.select("asset", "date", strict_object("_md").alias("_md"))
    none = F.array().cast("array<string>")
    keys = none
    for part in values.values():
        keys = F.array_union(keys, F.coalesce(F.map_keys(f"_md.{part}"), none))
    return docs.select("asset", "date", "_md", F.explode(keys).alias("currency")).select(
        "asset", "date", "currency", *(json_number(F.try_element_at(f"_md.{part}", F.col("currency"))).alias(name) for name, part in values.items())
    )


def build_typed_history(raw: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Raw snapshots -> typed history keyed by (asset, date).

    ``repeated`` has the days (asset, date) with several rows, if they are known:
    then the long payloads of all other days stay where they are.
    """
    if repeated is None:
        return extract_fields(latest_snapshot(raw)).select(*TYPED_COLUMNS)
    same = raw["asset"].eqNullSafe(repeated["asset"]) & raw["date"].eqNullSafe(repeated["date"])
    chosen = latest_snapshot(raw.join(repeated, same, "left_semi"))
    alone = raw.join(repeated, same, "left_anti").select(*chosen.columns)
    return extract_fields(chosen.unionByName(alone)).select(*TYPED_COLUMNS)


def entity_keys(typed: DataFrame) -> DataFrame:
    """Primary entity key of each typed row: id, '_', ISO date.

    A NULL id counts as empty text.
    """
    key = F.concat(F.coalesce(F.col("id"), F.lit("")), F.lit("_"), F.date_format("date", "yyyy-MM-dd"))
    return typed.select("asset", "date", key.alias("entity_key"))
