"""Tables that change by months and together, against plain Python loops over the same steps."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.compare import diff, rows_of_spark
from tidemark.operators import ingest, typed
from tidemark.operators.panel import fill_from_charts, long_panel
from tidemark.operators.typed import build_typed_history
from tidemark.plans import market_tables, wide_loads
from tidemark.plans.reports import market_summary
from tidemark.plans.workspace import Market
from tidemark.sources.table_set import TableSet, month_part
from tidemark.sources.tables import SCHEMAS, read_table

DAYS = "date DATE, v INT"


def days(spark, *rows):
    return spark.createDataFrame([(dt.date.fromisoformat(d), v) for d, v in rows], DAYS)


def values(df):
    return sorted((str(r.date), r.v) for r in df.collect())


def test_tables_change_together_or_not_at_all(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    first = {t: tables.stage(t, days(spark, ("2024-01-05", 1), ("2024-02-05", 1)), month_part()) for t in ("a", "b")}
    assert tables.commit(first) and tables.version == 1
    # A writer that stops after it has staged one table of two.
    tables.stage("a", days(spark, ("2024-02-05", 2)), month_part())
    reader = TableSet(spark, str(tmp_path))
    assert values(reader.read("a")) == values(reader.read("b")) == [("2024-01-05", 1), ("2024-02-05", 1)]
    tables.commit({t: tables.stage(t, days(spark, ("2024-02-05", 2)), month_part()) for t in ("a", "b")})
    assert reader.version == 1 and values(reader.read("b"))[1] == ("2024-02-05", 1)
    reader.refresh()
    assert values(reader.read("a")) == values(reader.read("b")) == [("2024-01-05", 1), ("2024-02-05", 2)]
    assert reader.parts["a"]["2024-01"] == first["a"]["2024-01"]
    assert not tables.commit({"a": tables.stage("a", days(spark, ("2024-02-05", 2)), month_part())}) and tables.version == 2


def test_empty_tables_and_new_columns_can_be_read(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    tables.commit({"none": tables.stage("none", days(spark)), "some": tables.stage("some", days(spark, ("2024-01-05", 1)), month_part())})
    assert tables.read("none").columns == ["date", "v"] and tables.read("none").count() == 0
    wider = days(spark, ("2024-02-05", 2)).withColumn("w", F.lit("x"))
    tables.commit({"some": tables.stage("some", wider, month_part())})
    assert sorted((r.v, r.w) for r in tables.read("some").collect()) == [(1, None), (2, "x")]
    tables.commit({"none": tables.stage("none", days(spark))})
    assert tables.version == 2


def landed_by_loop(raw, responses, runs):
    """Rows (asset, date, payload, loaded_at) after landing run after run."""
    stored = {}
    for r in raw.collect():
        stored.setdefault((r.asset, r.date), []).append((r.market_data, r.loaded_at))
    answers = {r.response_id: r for r in responses.collect()}.values()
    for run in sorted(runs.collect(), key=lambda r: (r.started_at, r.run_id)):
        fresh = {}
        for r in sorted((r for r in answers if r.run_id == run.run_id and r.status == 200 and r.body), key=lambda r: (r.fetched_at, r.response_id)):
            try:
                body = json.loads(r.body, parse_constant=lambda _: 1 / 0)
            except (ValueError, ZeroDivisionError):
                continue
            fresh[r.requested_id.replace("-", "_"), r.requested_date] = (json.dumps(body.get("market_data") or None), r.fetched_at)
        for key, row in fresh.items():
            if key not in stored or key[1] >= run.as_of - dt.timedelta(1):
                stored[key] = [row]
    return sorted((a, d, t, normal(md)) for (a, d), rows in stored.items() for md, t in rows)


def normal(payload):
    """A payload in one form, whatever its white space and number format."""
    try:
        return json.dumps(json.loads(payload), sort_keys=True) if payload and payload != "null" else ""
    except ValueError:
        return payload


def landed_rows(df):
    return sorted((r.asset, r.date, r.loaded_at, normal(r.market_data)) for r in df.collect())


@pytest.fixture(scope="module")
def odd_tables(spark, root):
    return {n: read_table(spark, f"{root}/odd", n) for n in ("coin_history", "history_responses", "fetch_runs", "coin_registry", "market_chart")}


def test_landing_by_month_equals_a_loop_over_the_runs(spark, odd_tables, tmp_path):
    raw, responses, runs = (odd_tables[n] for n in ("coin_history", "history_responses", "fetch_runs"))
    tables = TableSet(spark, str(tmp_path))
    last = runs.orderBy(F.desc("started_at"), F.desc("run_id")).first().run_id
    market_tables.landed_history(tables, raw, responses.where(F.col("run_id") != last), runs)
    before = dict(tables.parts["coin_history"])
    landed = market_tables.landed_history(tables, raw, responses, runs)
    assert landed_rows(landed) == landed_by_loop(raw, responses, runs)
    touched = {m for (m,) in responses.where(F.col("run_id") == last).select(month_part("requested_date")).distinct().collect()}
    assert touched and set(before) - touched and all(tables.parts["coin_history"][m] == before[m] for m in set(before) - touched)
    version = tables.version
    market_tables.landed_history(tables, raw, responses, runs)
    assert tables.version == version


def test_refreshed_tables_agree_and_a_rerun_changes_none(spark, odd_tables, tmp_path, monkeypatch):
    raw, responses, runs, registry = (odd_tables[n] for n in ("coin_history", "history_responses", "fetch_runs", "coin_registry"))
    tables = TableSet(spark, str(tmp_path))
    runs_of = [r.run_id for r in runs.orderBy("started_at", "run_id").collect()]
    assert market_tables.refresh_tables(tables, raw, responses.where(F.col("run_id").isin(runs_of[:-1])), runs, registry)
    first = tables.parts

    with monkeypatch.context() as stop:
        stop.setattr(market_tables, "market_summary", lambda *_: 1 / 0)  # a stop after most tables are written
        with pytest.raises(ZeroDivisionError):
            market_tables.refresh_tables(tables, raw, responses, runs, registry)
    assert TableSet(spark, str(tmp_path)).parts == first

    assert market_tables.refresh_tables(tables, raw, responses, runs, registry)
    market = Market(spark, "", raw=ingest.land_responses(raw, responses, runs), registry=registry)
    assert not diff(rows_of_spark(tables.read("typed_history"))[1], rows_of_spark(market.typed)[1])
    assert not diff(rows_of_spark(tables.read("long_panel"))[1], rows_of_spark(market.panel)[1])
    assert not diff(rows_of_spark(tables.read("market_summary_monthly"))[1], rows_of_spark(market_summary(market, "month"))[1])
    second = tables.parts
    assert not market_tables.refresh_tables(tables, raw, responses, runs, registry)
    market_tables.refresh_tables(tables, tables.read("coin_history"), responses, runs, registry)
    for name in ("coin_history", "typed_history", "long_panel"):
        assert tables.parts[name] == second[name]


def wide_by_loop(raw, registry):
    """(date, asset) -> (price, market cap, load month), one load after another."""
    rows = raw.withColumn("month", F.trunc("loaded_at", "month"))
    assets = [r.asset for r in registry.collect()]
    anchor = registry.where("is_anchor").first().asset
    table = {}
    for (month,) in sorted(rows.select("month").distinct().collect()):
        typed = {(r.asset, r.date): r for r in build_typed_history(rows.where(F.col("month") <= F.lit(month)).drop("month")).collect()}
        latest = max((d for d, _ in table), default=dt.date.min)
        for d in {d for a, d in typed if a == anchor and d > latest}:
            for a in assets:
                r = typed.get((a, d))
                table[d, a] = (r and r.current_price_usd, r and r.market_cap_usd, month)
    return table


def snapshot(asset, day, loaded, price):
    return (asset, dt.date.fromisoformat(day), asset, asset, asset, json.dumps({"current_price": {"usd": price}, "market_cap": {"usd": price * 10}}), None, None, dt.datetime.fromisoformat(loaded))


@pytest.fixture(scope="module")
def arrivals(spark):
    """Made-up arrivals: late anchor days, later corrections, and an asset that begins late."""
    return spark.createDataFrame([
        snapshot("alpha", "2024-01-02", "2024-01-03", 1.0), snapshot("beta", "2024-01-02", "2024-01-03", 5.0), snapshot("alpha", "2024-01-04", "2024-01-05", 2.0),
        snapshot("alpha", "2024-01-03", "2024-02-01", 9.0), snapshot("beta", "2024-01-04", "2024-02-01", 6.0), snapshot("alpha", "2024-01-31", "2024-02-02", 3.0),
        snapshot("beta", "2024-01-31", "2024-02-02", 7.0), snapshot("beta", "2024-01-31", "2024-02-09", 8.0), snapshot("beta", "2024-02-20", "2024-02-21", 8.0),
        snapshot("alpha", "2024-01-31", "2024-03-01", 4.0), snapshot("gamma", "2024-01-31", "2024-03-01", 4.0), snapshot("alpha", "2024-03-01", "2024-03-02", 4.5),
        snapshot("alpha", "2024-02-20", "2024-04-02", 4.5),
    ], SCHEMAS["coin_history"])


@pytest.mark.parametrize("few", [0, 100])
def test_only_days_with_several_rows_are_chosen_from(spark, arrivals, monkeypatch, few):
    chosen = []
    choose = typed.latest_snapshot
    monkeypatch.setattr(typed, "latest_snapshot", lambda raw: chosen.append(raw.count()) or choose(raw))
    monkeypatch.setattr(market_tables, "FEW_DAYS", few)
    unnamed = arrivals.withColumn("asset", F.when(F.col("asset") != "alpha", F.col("asset")))
    got = market_tables.typed_rows(unnamed)
    assert not diff(rows_of_spark(got)[1], rows_of_spark(build_typed_history(unnamed))[1])
    several = unnamed.groupBy("asset", "date").count().where("count > 1").agg(F.sum("count")).first()[0]
    assert chosen[0] == (several if few else unnamed.count()) and several < unnamed.count()


def test_wide_loads_equal_a_loop_over_the_loads(spark, odd_tables, arrivals, tmp_path):
    from tests.fixtures import registry

    for i, (raw, listed) in enumerate([(arrivals, registry(spark, ["alpha", "beta", "gamma"], "alpha")), (odd_tables["coin_history"], odd_tables["coin_registry"])]):
        tables = TableSet(spark, f"{tmp_path}/{i}")
        months = sorted(m for (m,) in raw.select(F.trunc("loaded_at", "month")).distinct().collect())
        for until in (months[0], months[-2], months[-1]):  # one load, then several at once, then the last
            wide_loads.load_wide(tables, raw.where(F.trunc("loaded_at", "month") <= F.lit(until)), listed)
        got = {(r.date, r.asset): (r.price, r.market_cap, r.load_month) for r in wide_loads.read_wide(tables, listed).collect()}
        assert got == wide_by_loop(raw, listed)
        version = tables.version
        assert not wide_loads.load_wide(tables, raw, listed) and tables.version == version
    assert tables.read("wide_panel").columns[0] == "date"


def test_assets_listed_later_have_no_values_in_stored_rows(spark, arrivals, tmp_path):
    from tests.fixtures import registry

    tables = TableSet(spark, str(tmp_path))
    wide_loads.load_wide(tables, arrivals.where("loaded_at < '2024-03-01'"), registry(spark, ["alpha", "beta"], "alpha"))
    listed = registry(spark, ["alpha", "beta", "gamma", "delta"], "alpha")
    wide_loads.load_wide(tables, arrivals, listed)
    got = {(str(r.date), r.asset): r.price for r in wide_loads.read_wide(tables, listed).collect()}
    assert got["2024-01-31", "gamma"] is None and got["2024-03-01", "alpha"] == 4.5 and len(got) == 4 * 4


def test_charts_fill_only_what_is_missing(spark, odd_tables):
    from tests.fixtures import registry

    panel = spark.createDataFrame([("a", dt.date(2024, 1, d), p, c) for d, p, c in ((1, None, 50.0), (2, 0.0, None), (3, None, None), (4, -1.0, 2.0))], "asset STRING, date DATE, price DOUBLE, market_cap DOUBLE")
    at = lambda day, hour: dt.datetime(2024, 1, day, hour)
    points = spark.createDataFrame([("a", at(1, 5), 9.0, 9.0), ("a", at(1, 0), 2.0, 60.0), ("a", at(2, 0), 3.0, 4.0), ("a", at(5, 0), 7.0, None), ("b", at(5, 0), 7.0, 7.0)], "asset STRING, date TIMESTAMP_NTZ, price DOUBLE, market_cap DOUBLE")
    filled = {r.date.day: tuple(r)[2:] for r in fill_from_charts(panel, points, registry(spark, ["a"], "a")).collect()}
    assert filled == {
        1: (2.0, "chart", 50.0, "snapshot"), 2: (0.0, "snapshot", 4.0, "chart"), 3: (None, None, None, None),
        4: (-1.0, "snapshot", 2.0, "snapshot"), 5: (7.0, "chart", None, None),
    }
    empty = long_panel(build_typed_history(odd_tables["coin_history"]), odd_tables["coin_registry"])
    assert fill_from_charts(empty, points.limit(0), odd_tables["coin_registry"]).where("price_source = 'chart'").isEmpty()
