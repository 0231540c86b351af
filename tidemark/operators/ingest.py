"""Ingestion: asset lists, the fetch work list, fetching, landing responses
into the raw history, and watermark-based incremental loads."""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.json import END, is_empty_object, is_json, parse_strict, strict_object
from tidemark.functions.shipping import ship_with_tasks
from tidemark.operators.typed import TYPED_COLUMNS, extract_fields, latest_snapshot

RAW_COLUMNS = [
    "asset", "date", "id", "symbol", "name",
    "market_data", "developer_data", "public_interest_stats", "loaded_at",
]


WHITE_SPACE = " \t\n\r\f\v"


def table_name(api_id: Column) -> Column:
    """Provider id -> table-safe asset name: every '-' becomes '_'."""
    return F.translate(api_id, "-", "_")


def normalize_asset_lists(runs: DataFrame) -> DataFrame:
    """Each run's comma-separated list as ordered ``(run_id, position, api_id, asset)``.

    Items are trimmed, empty ones dropped, case kept; a repeated item keeps
    one row per occurrence. Positions count the kept items from 1.
    """
    items = F.filter(F.transform(F.split("coins_arg", ","), lambda s: F.btrim(s, F.lit(WHITE_SPACE))), lambda s: s != "")
    return runs.select("run_id", F.posexplode(items).alias("pos", "api_id")).select(
        "run_id", (F.col("pos") + 1).cast("int").alias("position"), "api_id", table_name(F.col("api_id")).alias("asset")
    )


def plan_missing_days(runs: DataFrame, raw: DataFrame) -> DataFrame:
    """Per run, every requested id's day in ``as_of - days .. as_of`` with no
    stored row carrying that date and exactly that id (as the downloader
    checks it, so an asset stored under another id is always missing)."""
    requested = normalize_asset_lists(runs).select("run_id", F.col("api_id").alias("requested_id")).distinct()
    windows = runs.select(
        "run_id", F.explode(F.sequence(F.date_sub("as_of", F.col("days")), F.col("as_of"))).alias("date")
    )
    wanted = requested.join(windows, "run_id")
    stored = raw.select(F.col("id").alias("requested_id"), "date")
    missing = wanted.join(stored, ["requested_id", "date"], "left_anti")
    return missing.select("run_id", "requested_id", table_name(F.col("requested_id")).alias("asset"), "date")


def run_outcomes(responses: DataFrame) -> DataFrame:
    """Per downloader run: requests by outcome, tries spent, retried
    requests and days fetched successfully. Copies of a response count once."""
    one = responses.groupBy("response_id").agg(
        F.first("run_id").alias("run_id"),
        F.first("status").alias("status"),
        F.first("attempts").alias("attempts"),
        F.first("requested_id").alias("requested_id"),
        F.first("requested_date").alias("requested_date"),
    )
    s = F.col("status")
    ok_day = F.when(s == 200, F.struct("requested_id", "requested_date"))
    return one.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(s == 200).alias("ok"),
        F.count_if(s == 429).alias("rate_limited"),
        F.count_if(s == 404).alias("not_found"),
        F.count_if(s.between(500, 599)).alias("server_error"),
        F.count_if(s.isNull()).alias("failed"),
        F.count_if(s.isNotNull() & ~s.isin(200, 429, 404) & ~s.between(500, 599)).alias("other"),
        F.sum("attempts").cast("long").alias("attempts"),
        F.count_if(F.col("attempts") > 1).alias("retried"),
        F.count_distinct(ok_day).alias("days_ok"),
    )


def latest_run_assets(runs: DataFrame) -> DataFrame:
    """Asset names listed by the run with the latest ``started_at`` (then highest run_id)."""
    latest = runs.agg(F.max(F.struct("started_at", "run_id")).alias("k")).select(F.col("k.run_id").alias("run_id"))
    return normalize_asset_lists(runs).join(latest, "run_id", "left_semi").select("asset").distinct()


def read_selected_history(raw: DataFrame, assets: DataFrame) -> DataFrame:
    """Raw rows of the named assets, unchanged and with repeats.

    ``assets`` is one run's asset list (the items of a single argument
    string), and Spark broadcasts it where it is small.
    """
    return raw.join(assets, "asset", "left_semi")


def after_watermark(source: DataFrame, target: DataFrame) -> DataFrame:
    """Source rows strictly later than the target's latest date for the same
    asset; every row of an asset the target lacks."""
    marks = target.groupBy("asset").agg(F.max("date").alias("_mark"))
    return (
        source.join(marks, "asset", "left")
        .filter(F.col("_mark").isNull() | (F.col("date") > F.col("_mark")))
        .drop("_mark")
    )


# Landing fetched responses ---------------------------------------------------

BODY_FIELDS = ["id", "symbol", "name", "market_data", "developer_data", "public_interest_stats"]


def fresh_rows(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run and requested (id, day), the fresh raw row its answers give:
    the status-200 response with a strictly valid JSON body and the latest
    fetched_at (then highest response_id). Copies of a response collapse in
    the same ``max``. Empty, null or absent sub-documents become NULL, and so
    does every field of a body that is JSON but no object.

    Columns: the raw columns plus ``run_key`` (the run's apply order) and
    ``eligible`` (the day is on or after the run's as_of minus one day).
    """
    ok = responses.filter((F.col("status") == 200) & F.col("body").isNotNull()).select(
        "run_id", "requested_id", "requested_date", "fetched_at", "response_id", "body", parse_strict("body", dict.fromkeys(BODY_FIELDS, "string")).alias("b")
    ).filter(is_json("body", "b")).withColumn("b", strict_object("b").dropFields(END)).drop("body")
    best = ok.groupBy("run_id", "requested_id", "requested_date").agg(
        F.max(F.struct("fetched_at", "response_id", "b")).alias("r")
    )

    def doc(c: str) -> Column:
        v = F.col(f"r.b.{c}")
        return F.when(~is_empty_object(v), v)

    return best.join(runs.select("run_id", "started_at", "as_of"), "run_id").select(
        table_name(F.col("requested_id")).alias("asset"),
        F.col("requested_date").alias("date"),
        F.col("r.b.id").alias("id"),
        F.col("r.b.symbol").alias("symbol"),
        F.col("r.b.name").alias("name"),
        doc("market_data").alias("market_data"),
        doc("developer_data").alias("developer_data"),
        doc("public_interest_stats").alias("public_interest_stats"),
        F.col("r.fetched_at").alias("loaded_at"),
        F.struct("started_at", "run_id").alias("run_key"),
        F.struct(F.col("r.fetched_at").alias("t"), F.col("r.response_id").alias("id")).alias("fetch_key"),
        (F.col("requested_date") >= F.date_sub("as_of", 1)).alias("eligible"),
    )


def landing_state(fresh: DataFrame) -> DataFrame:
    """Per (asset, date): the first fresh row in run order, and the last
    fresh row of a run whose refresh window holds the day.

    Within one run the latest fetch (then highest response_id) counts. Both
    are order statistics, so the state of all responses equals the merge of
    states of any split of them (streaming relies on this).
    """
    row = F.struct(*RAW_COLUMNS[2:])
    later_first = F.struct(
        (-F.timestamp_diff("MICROSECOND", F.expr("timestamp_ntz'1970-01-01 00:00:00'"), F.col("fetch_key.t"))).alias("t"),
        (-F.col("fetch_key.id")).alias("id"),
    )
    return fresh.groupBy("asset", "date").agg(
        F.min(F.struct("run_key", later_first.alias("fetch"), row.alias("row"))).alias("first"),
        F.max(F.when(F.col("eligible"), F.struct("run_key", F.col("fetch_key").alias("fetch"), row.alias("row")))).alias(
            "last_eligible"
        ),
    )


def merge_landing_states(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two landing states (min of firsts, max of eligible lasts)."""
    return a.unionByName(b).groupBy("asset", "date").agg(
        F.min("first").alias("first"), F.max("last_eligible").alias("last_eligible")
    )


def landing_rows(stored: DataFrame, state: DataFrame) -> DataFrame:
    """The rows that landed days take in the raw table, one for each day.

    ``stored`` has the days (asset, date) stored before. A day that isn't
    stored takes its first fresh row, unless a later run refreshes it; a stored
    day only the last fresh row of a run whose window holds it.
    """
    days = stored.select("asset", "date").distinct().withColumn("_stored", F.lit(True))
    row = F.coalesce(F.col("last_eligible.row"), F.when(F.col("_stored").isNull(), F.col("first.row")))
    resolved = state.join(days, ["asset", "date"], "left").select("asset", "date", row.alias("row"))
    return resolved.filter(F.col("row").isNotNull()).select("asset", "date", "row.*").select(*RAW_COLUMNS)


def without_stored(rows: DataFrame, raw: DataFrame) -> DataFrame:
    """Those of ``rows`` that aren't, alone for their day, in ``raw`` already."""
    digest = F.xxhash64(*RAW_COLUMNS)
    days = raw.join(rows.select("asset", "date"), ["asset", "date"], "left_semi").groupBy("asset", "date")
    alone = days.agg(F.count(F.lit(1)).alias("_n"), F.max(digest).alias("_digest")).where("_n = 1").drop("_n")
    return rows.withColumn("_digest", digest).join(alone, ["asset", "date", "_digest"], "left_anti").select(*RAW_COLUMNS)


def put_rows(raw: DataFrame, rows: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """``raw`` with ``rows`` in place of all rows of their ``days`` (asset, date)."""
    days = rows.select("asset", "date") if days is None else days
    kept = raw.join(days, ["asset", "date"], "left_anti").select(*RAW_COLUMNS)
    return kept.unionByName(rows)


def land_responses(raw: DataFrame, responses: DataFrame, runs: DataFrame) -> DataFrame:
    """The raw history with fetched responses landed, run after run."""
    return put_rows(raw, landing_rows(raw, landing_state(fresh_rows(responses, runs))))


# Fetching --------------------------------------------------------------------

FETCH_SCHEMA = (
    "run_id BIGINT, requested_id STRING, requested_date DATE, fetched_at TIMESTAMP_NTZ, "
    "status INT, attempts INT, body STRING"
)

Transport = Callable[[dict], tuple[int | None, str | None]]


def fetch_with_retry(
    transport: Transport,
    request: dict,
    retries: int = 5,
    delay: float = 5.0,
    sleep: Callable[[float], None] = time.sleep,
) -> tuple[int | None, int, str | None]:
    """Call ``transport`` once, retrying HTTP 429 up to ``retries`` times,
    ``delay`` seconds apart. Any other status ends the tries; an exception
    ends them with no status. Returns (status, attempts, body)."""
    attempts = 0
    while True:
        attempts += 1
        try:
            status, body = transport(request)
        except Exception:
            return None, attempts, None
        if status == 429 and attempts <= retries:
            sleep(delay)
            continue
        return status, attempts, (body if status == 200 else None)


def fetch_history(
    work: DataFrame,
    make_transport: Callable[[], Transport],
    retries: int = 5,
    delay: float = 5.0,
    pause: float = 1.0,
    partitions: int | None = None,
) -> DataFrame:
    """Fetch one snapshot per work row ``(run_id, requested_id, date, ...)``.

    Work is spread over ``partitions`` tasks; each builds its own transport
    on the executor (a provider rate limit is shared, so size ``partitions``
    and ``pause`` to stay under it). Rows carry every work column to the
    transport. Output follows the stored response layout, so it can be
    written once and landed with ``land_responses``; a retried task refetches
    only its own rows.
    """
    if partitions:
        work = work.repartition(partitions, "requested_id", "date")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = make_transport()
        for pdf in batches:
            out = []
            for req in pdf.to_dict("records"):
                status, attempts, body = fetch_with_retry(transport, req, retries, delay)
                out.append(
                    (req["run_id"], req["requested_id"], req["date"], dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), status, attempts, body)
                )
                if pause:
                    time.sleep(pause)
            yield pd.DataFrame(
                out, columns=["run_id", "requested_id", "requested_date", "fetched_at", "status", "attempts", "body"]
            )

    return work.mapInPandas(run, FETCH_SCHEMA)


# Incremental typed loads -------------------------------------------------------


def latest_day_before(raw: DataFrame) -> DataFrame:
    """Per (asset, loaded_at): the greatest date among the asset's rows loaded
    earlier (``_mark``, NULL for the first load).

    The running maximum is computed in two levels so a heavily loaded asset
    is never one window partition: a prefix over days of loading (one row per
    asset and load day), then a prefix within each asset and load day over
    its distinct load times.
    """
    chunk = F.to_date("loaded_at")
    by_time = raw.groupBy("asset", chunk.alias("_chunk"), "loaded_at").agg(F.max("date").alias("_dmax"))
    by_chunk = by_time.groupBy("asset", "_chunk").agg(F.max("_dmax").alias("_cmax"))
    earlier_chunks = Window.partitionBy("asset").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = by_chunk.select("asset", "_chunk", F.max("_cmax").over(earlier_chunks).alias("_pmax"))
    earlier_times = Window.partitionBy("asset", "_chunk").orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
    within = by_time.select("asset", "_chunk", "loaded_at", F.max("_dmax").over(earlier_times).alias("_tmax"))
    return within.join(prefix, ["asset", "_chunk"]).select("asset", "loaded_at", F.greatest("_pmax", "_tmax").alias("_mark"))


def candidate_snapshots(raw: DataFrame) -> DataFrame:
    """Raw rows whose date is strictly later than every date of the same asset
    among rows loaded earlier (smaller loaded_at): what an in-order loader
    with a per-asset high-water mark keeps."""
    return (
        raw.join(latest_day_before(raw), ["asset", "loaded_at"])
        .filter(F.col("_mark").isNull() | (F.col("date") > F.col("_mark")))
        .select(*RAW_COLUMNS)
    )


def monthly_loads(raw: DataFrame, after: str = "") -> DataFrame:
    """Typed history after one load for every month of arrivals, with the
    month that added each row (``load_month``), for the months later than
    ``after`` (such as ``2024-05``).

    A load adds the days later than all that earlier loads held for the asset.
    Earlier loads always hold the latest day that arrived with them, so that
    day is known from the keys alone, and one pass replaces the loop of loads.
    """
    month = F.trunc("loaded_at", "month")
    latest = raw.groupBy("asset", month.alias("_month")).agg(F.max("date").alias("_latest"))
    earlier = Window.partitionBy("asset").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    marks = latest.select("asset", "_month", F.max("_latest").over(earlier).alias("_mark"))
    added = raw.withColumn("_month", month).join(marks, ["asset", "_month"]).filter(F.col("_mark").isNull() | (F.col("date") > F.col("_mark")))
    added = added.where(F.date_format("_month", "yyyy-MM") > after)
    typed = extract_fields(latest_snapshot(added.select(*RAW_COLUMNS)))
    return typed.select(*TYPED_COLUMNS, F.trunc("loaded_at", "month").alias("load_month"))


ship_with_tasks(__name__)
