"""Keeping the stored market tables up to date with what has been fetched.

Raw history, typed history and the long panel are cut by the month of their
dates. New responses change few months: those alone are read, landed, typed and
written again. Reports over the whole panel follow from it, and one commit makes
all tables current together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.correlation import correlations
from tidemark.operators.ingest import RAW_COLUMNS, fresh_rows, landing_rows, landing_state, put_rows, without_stored
from tidemark.operators.metrics import yearly_stats
from tidemark.operators.panel import long_panel
from tidemark.operators.typed import build_typed_history
from tidemark.plans.reports import market_summary
from tidemark.plans.workspace import Market
from tidemark.session import job_dir
from tidemark.sources.sinks import materialize
from tidemark.sources.table_set import Part, TableSet, digest_of, month_part

RAW, TYPED, PANEL = "coin_history", "typed_history", "long_panel"
CORRELATIONS, YEARLY, SUMMARY = "correlation_table", "yearly_stats", "market_summary_monthly"

#: So many days (asset, date) are sent to every executor at most; more are joined by a shuffle.
FEW_DAYS = 500_000


def are_few(days: DataFrame) -> bool:
    """Whether a stored table of days can be sent to every executor."""
    return days.limit(FEW_DAYS + 1).count() <= FEW_DAYS


def typed_rows(raw: DataFrame) -> DataFrame:
    """The typed history of a stored ``raw`` table. Most days have one row, and
    only the payloads of the others are shuffled to choose among them."""
    repeated = raw.groupBy("asset", "date").count().where("count > 1").select("asset", "date")
    repeated = materialize(repeated, job_dir(raw.sparkSession, "repeated_days"))
    return build_typed_history(raw, F.broadcast(repeated) if are_few(repeated) else None)


def rows_digest(df: DataFrame) -> str:
    """A text that changes with the rows of ``df``."""
    return "-".join(str(v) for v in df.agg(*digest_of(*df.columns)).first())


def months_of(rows: DataFrame) -> set[str]:
    """The months that ``rows`` fall in, a number bounded by the calendar."""
    return {r[0] for r in rows.select(month_part()).distinct().collect()}


def replace_days(tables: TableSet, rows: DataFrame) -> dict[str, Part]:
    """Stage the months of the raw table in which ``rows`` (a stored table with
    one row for each of their days) change something."""
    touched = months_of(rows)
    if not touched:
        return {}
    new = materialize(without_stored(rows, tables.read(RAW, touched)), job_dir(rows.sparkSession, "landing_rows"))
    changed = months_of(new)
    return tables.stage(RAW, put_rows(tables.read(RAW, changed), new), month_part()) if changed else {}


def land(tables: TableSet, responses: DataFrame, runs: DataFrame, start: DataFrame | None = None) -> dict[str, Part]:
    """Stage the months of the raw table that the responses change, or with
    ``start`` all months of that history with the responses landed on it.

    The landing state, one row for each day that was answered, is written once
    and read by every step.
    """
    spark = responses.sparkSession
    state = materialize(landing_state(fresh_rows(responses, runs)), job_dir(spark, "landing_state"))
    if start is not None:
        rows = materialize(landing_rows(start, state), job_dir(spark, "landing_rows"))
        days = rows.select("asset", "date")
        return tables.stage(RAW, put_rows(start.select(*RAW_COLUMNS), rows, F.broadcast(days) if are_few(days) else days), month_part())
    rows = landing_rows(tables.read(RAW, months_of(state)), state)
    return replace_days(tables, materialize(rows, job_dir(spark, "landing_rows")))


def landed_history(tables: TableSet, history: DataFrame, responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Land ``responses`` in the table set's raw history, which starts as
    ``history``; when that has changed since, it starts again."""
    source = rows_digest(history.select("asset", "date", "loaded_at"))
    begins = tables.source != source
    tables.commit({RAW: land(tables, responses, runs, history if begins else None)}, source, whole=begins)
    return tables.read(RAW)


def refresh_tables(tables: TableSet, history: DataFrame, responses: DataFrame, runs: DataFrame, registry: DataFrame) -> bool:
    """Carry new responses through the raw history, typed history, long panel,
    correlations, yearly statistics and monthly summary; False if nothing
    changes.

    ``history`` is the raw history to start from. When it or the registry has
    changed since the last refresh, all tables are made again; parts that come
    out the same keep their files. The set's own raw table is a history like any
    other: landing the same responses on it changes no table.
    """
    source = f"{rows_digest(history.select('asset', 'date', 'loaded_at'))}/{rows_digest(registry)}"
    begins = tables.source != source
    raw_parts = land(tables, responses, runs, history if begins else None)
    months = set(raw_parts) if begins else tables.changed(RAW, raw_parts)
    if not months:
        return False

    def now(table: str, parts: dict[str, Part]) -> DataFrame:
        return tables.read(table, set(parts) if begins else None, parts)

    typed_parts = tables.stage(TYPED, typed_rows(tables.read(RAW, months, raw_parts)), month_part())
    panel_parts = tables.stage(PANEL, long_panel(tables.read(TYPED, months, typed_parts), registry), month_part())
    market = Market.of_tables(registry, now(RAW, raw_parts), now(TYPED, typed_parts), now(PANEL, panel_parts))
    staged = {RAW: raw_parts, TYPED: typed_parts, PANEL: panel_parts}
    staged[CORRELATIONS] = tables.stage(CORRELATIONS, correlations(market.anchored, registry, market.dates))
    staged[YEARLY] = tables.stage(YEARLY, yearly_stats(market.typed, registry))
    staged[SUMMARY] = tables.stage(SUMMARY, market_summary(market, "month"))
    return tables.commit(staged, source, whole=begins)
