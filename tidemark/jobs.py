"""Runnable jobs: each takes a SparkSession and the folder holding the
stored tables, and returns the job's result as a DataFrame.

Jobs that publish something (a written table, a view, exported records) do
so below the shared folder named by ``spark.checkpoint.dir`` and return what
they published.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import grain_column
from tidemark.operators import cumulative, extremes, metrics, panel, typed
from tidemark.plans import reports
from tidemark.plans.workspace import Market
from tidemark.session import job_dir
from tidemark.sources.sinks import export_json_records, materialize

# The spine of daily-calendar metrics ends here by default: the last day of
# the stored data.
SPINE_AS_OF = "2025-12-31"


# Typed history and panels --------------------------------------------------


def build_typed_history(spark: SparkSession, root: str) -> DataFrame:
    """Parse raw snapshots into one typed row per (asset, date) and write the typed table."""
    m = Market(spark, root)
    return materialize(m.typed, job_dir(spark, "typed_history", root))


def entity_keys(spark: SparkSession, root: str) -> DataFrame:
    """Primary entity key (id, '_', ISO date) of every typed row."""
    return typed.entity_keys(Market(spark, root).typed)


def build_currency_panel(spark: SparkSession, root: str) -> DataFrame:
    """Price, market cap and volume of every asset and day in every currency, written as a table."""
    panels = typed.build_currency_panel(Market(spark, root).raw)
    return materialize(panels, job_dir(spark, "currency_panel", root))


def build_long_panel(spark: SparkSession, root: str) -> DataFrame:
    """Long daily panel of listed assets, written as a fully rebuilt table."""
    return materialize(Market(spark, root).panel, job_dir(spark, "long_panel", root))


def align_to_anchor(spark: SparkSession, root: str) -> DataFrame:
    """Long panel restricted to the anchor asset's calendar."""
    return Market(spark, root).anchored


def select_price_series(spark: SparkSession, root: str) -> DataFrame:
    """Every registry asset's price on every anchor date, as long rows."""
    m = Market(spark, root)
    return panel.price_series_long(m.anchored, m.registry, m.dates)


def anchor_coverage_by_asset(spark: SparkSession, root: str) -> DataFrame:
    """Per registry asset: anchor dates, anchor dates it covers with a price,
    and its first and last panel day."""
    m = Market(spark, root)
    total = m.dates.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    covered = m.anchored.groupBy("asset").agg(F.count("price").alias("covered"))
    span = m.panel.groupBy("asset").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    return (
        m.registry.select("asset")
        .join(covered, "asset", "left")
        .join(span, "asset", "left")
        .select(
            "asset",
            total.alias("anchor_dates"),
            F.coalesce("covered", F.lit(0)).alias("covered"),
            "first_date",
            "last_date",
        )
    )


# Per-asset metrics -----------------------------------------------------------


def _moments(spark: SparkSession, root: str, grain: str) -> DataFrame:
    m = Market(spark, root)
    key = grain_column(grain)
    return metrics.period_metrics(m.anchored, m.registry, m.dates, grain).select("asset", key, *metrics.MOMENTS)


def asset_moments_daily(spark: SparkSession, root: str) -> DataFrame:
    """Eight price and market-cap moments per registry asset and anchor date."""
    return _moments(spark, root, "day")


def asset_moments_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Eight moments per registry asset and week (Monday) holding an anchor date."""
    return _moments(spark, root, "week")


def asset_moments_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Eight moments per registry asset and month holding an anchor date."""
    return _moments(spark, root, "month")


def asset_moments_quarterly(spark: SparkSession, root: str) -> DataFrame:
    """Eight moments per registry asset and quarter holding an anchor date."""
    return _moments(spark, root, "quarter")


def asset_moments_yearly(spark: SparkSession, root: str) -> DataFrame:
    """Eight moments per registry asset and year holding an anchor date."""
    return _moments(spark, root, "year")


def asset_moments_overall(spark: SparkSession, root: str) -> DataFrame:
    """Eight moments per registry asset over all anchor dates."""
    m = Market(spark, root)
    return metrics.overall_moments(m.anchored, m.registry).select("asset", *metrics.MOMENTS)


def metrics_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Mean price, variance and volatility per asset, month and reported symbol."""
    m = Market(spark, root)
    return metrics.metrics_by_symbol(m.typed, m.registry, m.dates)


def rebrand_report(spark: SparkSession, root: str) -> DataFrame:
    """For every name an asset has been listed under: when, and its price, market cap and volatility."""
    m = Market(spark, root)
    return metrics.metrics_by_name(m.typed, m.registry, m.dates)


def yearly_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per asset and year over the full typed history, published as the view ``yearly_stats``."""
    m = Market(spark, root)
    return materialize(metrics.yearly_stats(m.typed, m.registry), "yearly_stats", kind="view")


def period_first_last_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Running mean price and market cap as of each month's first and last day."""
    m = Market(spark, root)
    return metrics.period_metrics(m.anchored, m.registry, m.dates, "month").select(
        "asset", "metric_time__month", "first_price_usd", "last_price_usd", "first_market_cap_usd", "last_market_cap_usd"
    )


def growth_rates_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly growth of each asset's running mean price and market cap."""
    m = Market(spark, root)
    return metrics.period_metrics(m.anchored, m.registry, m.dates, "month").select(
        "asset", "metric_time__month", "price_growth_rate", "market_cap_growth_rate"
    )


def growth_rates_observed_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly growth from the first to the last observed value."""
    m = Market(spark, root)
    return metrics.observed_growth(m.anchored, m.registry, m.dates, "month").select(
        "asset", "metric_time__month", "price_growth_rate", "market_cap_growth_rate"
    )


def monthly_asset_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """All fourteen per-asset metrics by month."""
    return reports.scorecard(Market(spark, root), "month")


def weekly_asset_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """All fourteen per-asset metrics by week starting Monday."""
    return reports.scorecard(Market(spark, root), "week")


# Calendar metrics ------------------------------------------------------------


def expanding_mean_daily(spark: SparkSession, root: str, as_of: str = SPINE_AS_OF) -> DataFrame:
    """Running all-history mean price and market cap per asset for every spine day."""
    m = Market(spark, root)
    return cumulative.expanding_mean(m.anchored, m.registry, cumulative.time_spine(spark, as_of))


def fill_on_spine(spark: SparkSession, root: str, as_of: str = SPINE_AS_OF) -> DataFrame:
    """Monthly mean price of every asset for every spine month, 0 without data."""
    m = Market(spark, root)
    return metrics.fill_on_spine(m.anchored, m.registry, cumulative.time_spine(spark, as_of), "month")


def price_moving_average_7d(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day trailing mean price per asset for days whose window holds an anchor date."""
    m = Market(spark, root)
    return cumulative.moving_average(m.anchored, m.registry, m.dates, 7)


def price_moving_average_weekly(spark: SparkSession, root: str) -> DataFrame:
    """The seven-day trailing mean reported at week grain."""
    return cumulative.moving_average_by_grain(price_moving_average_7d(spark, root), "week")


# Cross-asset metrics -----------------------------------------------------------


def _summary(spark: SparkSession, root: str, grain: str, cols: list[str]) -> DataFrame:
    return reports.market_summary(Market(spark, root), grain, cols)


def volatility_extremes_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per month, least and greatest price and market-cap volatility and their holders."""
    return _summary(spark, root, "month", extremes.VOLATILITY)


def price_extremes_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per month, the greatest and least mean price across assets."""
    return _summary(spark, root, "month", extremes.PRICE)


def market_cap_growth_extremes_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per month, market-cap growth extremes and their holders."""
    return _summary(spark, root, "month", extremes.MARKET_CAP_GROWTH)


def price_growth_extremes_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per month, price growth extremes and their holders."""
    return _summary(spark, root, "month", extremes.PRICE_GROWTH)


def market_summary_weekly(spark: SparkSession, root: str) -> DataFrame:
    """All eighteen cross-asset metrics per week."""
    return _summary(spark, root, "week", extremes.CROSS_ASSET)


def market_summary_monthly(spark: SparkSession, root: str) -> DataFrame:
    """All eighteen cross-asset metrics per month."""
    return _summary(spark, root, "month", extremes.CROSS_ASSET)


def market_summary_quarterly(spark: SparkSession, root: str) -> DataFrame:
    """All eighteen cross-asset metrics per quarter."""
    return _summary(spark, root, "quarter", extremes.CROSS_ASSET)


def market_summary_yearly(spark: SparkSession, root: str) -> DataFrame:
    """All eighteen cross-asset metrics per year."""
    return _summary(spark, root, "year", extremes.CROSS_ASSET)


def zero_filled_extremes_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly extremes of mean price and volatility, a missing value counting as 0."""
    m = Market(spark, root)
    per_asset = metrics.period_metrics(m.anchored, m.registry, m.dates, "month")
    return extremes.zero_filled(per_asset, ["metric_time__month"])


def daily_price_leader(spark: SparkSession, root: str) -> DataFrame:
    """Per anchor date, the asset with the highest price and the one with the highest market cap."""
    m = Market(spark, root)
    return extremes.daily_leaders(m.anchored, m.registry)


def daily_least_nonzero_price(spark: SparkSession, root: str) -> DataFrame:
    """Per anchor date, the least non-zero price and its holder."""
    m = Market(spark, root)
    return extremes.daily_least_nonzero(m.anchored, m.registry)


def volatility_report(spark: SparkSession, root: str, months: int = 10) -> DataFrame:
    """The ten newest months of volatility extremes, newest first, exported as JSON records."""
    report = reports.volatility_report(Market(spark, root), months)
    return export_json_records(report, job_dir(spark, "volatility_report", root), [F.col("metric_time__month").desc()])


def growth_report(spark: SparkSession, root: str, weeks: int = 24) -> DataFrame:
    """The 24 newest weeks of price growth extremes, newest first, exported as JSON records."""
    report = reports.growth_report(Market(spark, root), weeks)
    return export_json_records(report, job_dir(spark, "growth_report", root), [F.col("metric_time__week").desc()])


# Correlations ----------------------------------------------------------------


def _correlation(spark: SparkSession, root: str, kinds: tuple[str, ...]) -> DataFrame:
    from tidemark.operators.correlation import correlations

    m = Market(spark, root)
    return correlations(m.anchored, m.registry, m.dates, kinds)


def correlation_overall(spark: SparkSession, root: str) -> DataFrame:
    """Price correlation of every ordered asset pair over all anchor dates."""
    return _correlation(spark, root, ("overall",))


def correlation_yearly(spark: SparkSession, root: str) -> DataFrame:
    """Price correlation of every ordered asset pair per calendar year."""
    return _correlation(spark, root, ("yearly",))


def correlation_quarterly(spark: SparkSession, root: str) -> DataFrame:
    """Price correlation of every ordered asset pair per calendar quarter."""
    return _correlation(spark, root, ("quarterly",))


def correlation_table(spark: SparkSession, root: str) -> DataFrame:
    """Overall, yearly and quarterly correlations in one table, written out."""
    table = _correlation(spark, root, ("overall", "yearly", "quarterly"))
    return materialize(table, job_dir(spark, "correlation_table", root))


# Data quality ----------------------------------------------------------------


def payload_quality_by_asset(spark: SparkSession, root: str) -> DataFrame:
    """Per asset, counts of raw rows with missing, invalid or unusable price payloads."""
    from tidemark.operators.quality import payload_quality

    return payload_quality(Market(spark, root).raw)


def id_mismatch_report(spark: SparkSession, root: str) -> DataFrame:
    """Assets whose stored snapshots carry a provider id other than the requested one."""
    from tidemark.operators.quality import id_mismatches

    m = Market(spark, root)
    return id_mismatches(m.raw, m.registry)


def duplicate_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every asset and day stored more than once, with copies and distinct payloads."""
    from tidemark.operators.quality import duplicate_snapshots as dups

    return dups(Market(spark, root).raw)


# Markets ---------------------------------------------------------------------


def top_markets(spark: SparkSession, root: str, as_of: date | None = None, ids: list[str] | None = None) -> DataFrame:
    """The five largest assets by market cap on ``as_of`` (the latest panel
    date if not given), among the provider's ``ids`` if given."""
    from tidemark.operators.markets import latest_day
    from tidemark.operators.markets import top_markets as top

    m = Market(spark, root)
    registry = m.registry if ids is None else m.registry.filter(F.col("api_id").isin(ids))
    return top(m.typed, registry, latest_day(m.raw, registry) if as_of is None else F.lit(as_of))


def top_markets_by_run(spark: SparkSession, root: str) -> DataFrame:
    """For each downloader run, the five largest of the assets it asked for on its own day."""
    from tidemark.operators.ingest import normalize_asset_lists as requested
    from tidemark.operators.markets import top_markets_by_run as top

    m = Market(spark, root)
    runs = m.table("fetch_runs")
    return top(m.panel, m.typed, m.registry, runs, requested(runs))


def best_mover(spark: SparkSession, root: str) -> DataFrame:
    """The coin name with the highest mean seven-day change among the top markets."""
    from tidemark.operators.markets import best_mover as best

    return best(top_markets(spark, root))


def daily_top_markets(spark: SparkSession, root: str) -> DataFrame:
    """For every panel day, the five largest assets by market cap."""
    from tidemark.operators.markets import daily_top_markets as daily

    m = Market(spark, root)
    return daily(m.panel, m.typed, m.registry)


# Chart downloads -------------------------------------------------------------


def explode_market_chart(spark: SparkSession, root: str) -> DataFrame:
    """Chart downloads as points, each download's live last point dropped."""
    from tidemark.operators.chart import explode_market_chart as explode

    return explode(Market(spark, root).table("market_chart"), drop_last=True)


def explode_market_chart_all_points(spark: SparkSession, root: str) -> DataFrame:
    """Chart downloads as points, every point kept."""
    from tidemark.operators.chart import explode_market_chart as explode

    return explode(Market(spark, root).table("market_chart"), drop_last=False)


# Ingestion -------------------------------------------------------------------

INCREMENTAL_CUTOFF = "2025-12-17 00:00:00"

# Columns of the typed history table.
TYPED_SCHEMA = (
    "asset STRING, date DATE, id STRING, symbol STRING, name STRING, current_price_usd DOUBLE, "
    "market_cap_usd DOUBLE, forks INT, stars INT, alexa_rank INT"
)


def normalize_asset_lists(spark: SparkSession, root: str) -> DataFrame:
    """Each downloader run's asset list as ordered provider ids and asset names."""
    from tidemark.operators import ingest

    return ingest.normalize_asset_lists(Market(spark, root).table("fetch_runs"))


def plan_missing_days(spark: SparkSession, root: str) -> DataFrame:
    """The work list of (run, requested id, day) without a stored snapshot, written out."""
    from tidemark.operators import ingest

    m = Market(spark, root)
    work = ingest.plan_missing_days(m.table("fetch_runs"), m.raw)
    return materialize(work, job_dir(spark, "missing_days", root))


def fetch_run_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per downloader run: successes, give-ups, not-found, failures and tries."""
    from tidemark.operators import ingest

    return ingest.run_outcomes(Market(spark, root).table("history_responses"))


def read_selected_history(spark: SparkSession, root: str) -> DataFrame:
    """Raw history of the assets named by the latest downloader run."""
    from tidemark.operators import ingest

    m = Market(spark, root)
    return ingest.read_selected_history(m.raw, ingest.latest_run_assets(m.table("fetch_runs")))


def land_history_responses(spark: SparkSession, root: str) -> DataFrame:
    """The raw history after landing all fetched responses. It is stored by
    month, and only months that the responses change are written."""
    from tidemark.plans.market_tables import landed_history
    from tidemark.sources.table_set import TableSet

    m = Market(spark, root)
    tables = TableSet(spark, job_dir(spark, "landed_history", root))
    return landed_history(tables, m.raw, m.table("history_responses"), m.table("fetch_runs"))


def refresh_market_tables(spark: SparkSession, root: str) -> DataFrame:
    """Carry fetched responses through raw history, typed history, long panel,
    correlations, yearly statistics and monthly summary, which all change in
    one commit; returns the summary."""
    from tidemark.plans.market_tables import SUMMARY, refresh_tables
    from tidemark.sources.table_set import TableSet

    m = Market(spark, root)
    tables = TableSet(spark, job_dir(spark, "market_tables", root))
    refresh_tables(tables, m.raw, m.table("history_responses"), m.table("fetch_runs"), m.registry)
    return tables.read(SUMMARY)


def load_wide_panel(spark: SparkSession, root: str) -> DataFrame:
    """The wide price and market-cap table after a load for every month of
    arrivals, read back as one row per date and asset."""
    from tidemark.plans.wide_loads import load_wide, read_wide
    from tidemark.sources.table_set import TableSet

    m = Market(spark, root)
    tables = TableSet(spark, job_dir(spark, "wide_panel", root))
    load_wide(tables, m.raw, m.registry)
    return read_wide(tables, m.registry)


def backfill_panel_from_charts(spark: SparkSession, root: str) -> DataFrame:
    """The long panel with missing days and values taken from chart downloads,
    each value with its source, written as a table."""
    from tidemark.operators.chart import explode_market_chart as explode

    m = Market(spark, root)
    filled = panel.fill_from_charts(m.panel, explode(m.table("market_chart")), m.registry)
    return materialize(filled, job_dir(spark, "filled_panel", root))


def rows_after_watermark(spark: SparkSession, root: str, cutoff: str = INCREMENTAL_CUTOFF) -> DataFrame:
    """Typed rows loaded at or after ``cutoff`` that lie past the per-asset
    watermark of the rows loaded before it."""
    from tidemark.operators import ingest
    from tidemark.operators.typed import build_typed_history as typed_of

    raw = Market(spark, root).raw
    before = F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz")
    return ingest.after_watermark(typed_of(raw.filter(~before)), typed_of(raw.filter(before)))


def incremental_typed_load(spark: SparkSession, root: str, cutoff: str = INCREMENTAL_CUTOFF) -> DataFrame:
    """Typed history loaded in committed runs: rows that arrived before
    ``cutoff``, those since, and at each later call what has arrived after the
    last run. All but the first append only rows past each asset's watermark."""
    from tidemark.operators import ingest
    from tidemark.operators.typed import build_typed_history as typed_of
    from tidemark.sources.commits import AppendOnlyTable

    raw = Market(spark, root).raw
    before = F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz")
    table = AppendOnlyTable(spark, job_dir(spark, "typed_incremental", f"{root}|{cutoff}"), TYPED_SCHEMA)
    newest, n_rows = raw.agg(F.max("loaded_at"), F.count(F.lit(1))).first()
    table.append("1", typed_of(raw.filter(before)))
    if not table.is_committed("2"):
        table.append("2", ingest.after_watermark(typed_of(raw.filter(~before)), table.read()), newest, n_rows)
        return table.read()
    last, seen = table.progress()
    if n_rows > seen:
        # A later file can bring rows of the last arrival time, so these are read again; the watermark drops those that are loaded.
        later = F.col("loaded_at") >= F.lit(str(last)).cast("timestamp_ntz") if last else ~before
        table.append(str(n_rows), ingest.after_watermark(typed_of(raw.filter(later)), table.read()), newest, n_rows)
    return table.read()


def replay_typed_loads(spark: SparkSession, root: str) -> DataFrame:
    """Typed history loaded month by month of arrival. Each load is a part of
    the stored table: months loaded before are neither read nor written again."""
    from tidemark.operators import ingest
    from tidemark.sources.table_set import TableSet, month_part

    tables = TableSet(spark, job_dir(spark, "typed_by_month", root))
    loaded = max((name for name, p in tables.parts.get("typed_history", {}).items() if p.n_rows), default="")
    loads = ingest.monthly_loads(Market(spark, root).raw, loaded)
    tables.commit({"typed_history": tables.stage("typed_history", loads, month_part("load_month"))})
    return tables.read("typed_history")


# Metric queries ----------------------------------------------------------------


def validate_metric_requests(spark: SparkSession, root: str) -> DataFrame:
    """One verdict per stored metric request."""
    from tidemark.plans.metric_query import validate_requests

    m = Market(spark, root)
    return validate_requests(m.table("metric_requests"), m.registry)


def answer_metric_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every valid stored metric request answered, sorted and limited as asked."""
    from tidemark.plans.metric_query import answer_requests

    m = Market(spark, root)
    return answer_requests(m.table("metric_requests"), m)


# Streaming -------------------------------------------------------------------


def stream_validate_metric_requests(spark: SparkSession, root: str) -> DataFrame:
    """Validate metric requests from the request stream, each verdict written once."""
    from tidemark.sources.tables import stream_table
    from tidemark.streaming.requests import validate_stream

    out = job_dir(spark, "request_verdicts", root)
    m = Market(spark, root)
    return validate_stream(stream_table(spark, root, "metric_requests"), m.registry, f"{out}/verdicts", f"{out}/_checkpoint")


def stream_typed_history(spark: SparkSession, root: str) -> DataFrame:
    """Typed history maintained from the raw snapshot stream."""
    from tidemark.sources.tables import stream_table
    from tidemark.streaming.typed import typed_stream

    out = job_dir(spark, "typed_stream", root)
    return typed_stream(stream_table(spark, root, "coin_history"), out, f"{out}/_checkpoint")


def stream_land_responses(spark: SparkSession, root: str) -> DataFrame:
    """Raw history with fetch responses landed from the response stream."""
    from tidemark.sources.tables import stream_table
    from tidemark.streaming.landing import land_stream

    out = job_dir(spark, "landing_stream", root)
    m = Market(spark, root)
    return land_stream(m.raw, stream_table(spark, root, "history_responses"), m.table("fetch_runs"), out, f"{out}/_checkpoint")


# Forecasts ---------------------------------------------------------------------


def forecast_prices(spark: SparkSession, root: str, horizon: int = 30, half_life: int = 30) -> DataFrame:
    """Price forecasts for the 30 days after each listed asset's last price."""
    from tidemark.operators.forecast import forecast

    return forecast(Market(spark, root).panel, horizon=horizon, half_life=half_life)


def forecast_holdout_error(spark: SparkSession, root: str, holdout: int = 14) -> DataFrame:
    """Forecast error per asset on its own last ``holdout`` days."""
    from tidemark.operators.forecast import holdout_error

    return holdout_error(Market(spark, root).panel, holdout=holdout)


# Presentation panels -------------------------------------------------------------


def build_wide_panel(spark: SparkSession, root: str) -> DataFrame:
    """Anchored panel as one row per anchor date and two columns per asset.

    The column list is schema, so the registry's asset names (one short
    row per asset) are read on the driver to name the columns.
    """
    from tidemark.plans.wide_loads import listed_assets

    m = Market(spark, root)
    return panel.to_wide(m.anchored, listed_assets(m.registry))


def build_time_spine(spark: SparkSession, root: str) -> DataFrame:
    """The daily calendar of the metrics, ending 30 days after the last stored day."""
    last = Market(spark, root).raw.agg(F.max("date")).scalar()
    return cumulative.time_spine(spark, last)
