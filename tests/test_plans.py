"""Plan checks: Python runs only where a job needs it (correlation blocks,
fetching), every window is partitioned, and scans read only needed columns."""

import re

import pytest

from tidemark import jobs
from tidemark.operators.correlation import correlations
from tidemark.plans.workspace import Market
from tidemark.sources.sinks import materialize

PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF")
PYTHON_JOBS = {"correlation_overall", "correlation_yearly", "correlation_quarterly"}

PLANNED = [
    "asset_moments_monthly", "asset_moments_daily", "monthly_asset_scorecard", "weekly_asset_scorecard",
    "market_summary_quarterly", "expanding_mean_daily", "price_moving_average_weekly", "fill_on_spine",
    "daily_top_markets", "top_markets", "metrics_by_symbol", "payload_quality_by_asset", "duplicate_snapshots",
    "explode_market_chart", "plan_missing_days", "fetch_run_outcomes", "validate_metric_requests",
    "answer_metric_requests", "forecast_prices", "correlation_overall",
    "rows_after_watermark", "anchor_coverage_by_asset",
]


def plan_text(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("name", PLANNED)
def test_plan_shape(spark, root, capsys, name):
    text = plan_text(getattr(jobs, name)(spark, f"{root}/sf0.001"), capsys)
    if name not in PYTHON_JOBS:
        assert not PYTHON_NODES.search(text), name
    for line in text.splitlines():
        if line.strip().lstrip("+-: ").startswith("Window ["):
            assert "], [], [" not in line, f"unpartitioned window in {name}: {line[:200]}"


def test_key_only_scans_for_anchor_dates(spark, root, capsys):
    text = plan_text(jobs.asset_moments_monthly(spark, f"{root}/sf0.001"), capsys)
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert "struct<asset:string,date:date>" in schemas
    assert sum("market_data" in s for s in schemas) == 1


def test_window_lines_are_found(spark, root, capsys):
    text = plan_text(jobs.expanding_mean_daily(spark, f"{root}/sf0.001"), capsys)
    windows = [l for l in text.splitlines() if l.strip().lstrip("+-: ").startswith("Window [")]
    assert windows and all("], [asset#" in l for l in windows)


def nodes_after_pairing(text):
    nodes = [l for l in text.splitlines() if not l.strip().startswith(":")]  # without subqueries and other inputs
    return "\n".join(nodes[: next(i for i, l in enumerate(nodes) if "FlatMapGroupsIn" in l)])


def test_no_row_of_an_asset_pair_is_shuffled(spark, root, capsys):
    m = Market(spark, f"{root}/sf0.001")
    text = plan_text(correlations(m.anchored, m.registry, m.dates), capsys)
    assert not re.search("Exchange|Join", nodes_after_pairing(text))


def test_yearly_correlations_shuffle_no_row_of_a_pair(spark, root, capsys):
    text = plan_text(jobs.correlation_yearly(spark, f"{root}/sf0.001"), capsys)
    assert not re.search("Exchange|Join", nodes_after_pairing(text))


def test_correlations_of_stored_tables_shuffle_no_row_of_a_pair(spark, root, capsys, tmp_path):
    m = Market(spark, f"{root}/sf0.001")
    stored = Market.of_tables(m.registry, m.raw, m.typed, materialize(m.panel, str(tmp_path / "panel")))
    text = plan_text(correlations(stored.anchored, stored.registry, stored.dates), capsys)
    assert not re.search("Exchange|Join", nodes_after_pairing(text))
