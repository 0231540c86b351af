"""Edge cases of parsing, selection rules, ingestion and queries.

Every row here is made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.fixtures import D, registry
from tests.replay import ReplayTransport
from tidemark.functions.choice import (
    arg_greatest, arg_least_nonzero, array_arg_greatest, array_arg_least_nonzero, array_least_nonzero, least_nonzero,
    pairs, safe_divide,
)
from tidemark.operators import ingest
from tidemark.operators.chart import explode_market_chart
from tidemark.operators.metrics import moment_aggs
from tidemark.operators.typed import build_typed_history
from tidemark.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 3, 1)


def raw_rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["coin_history"])


def test_integer_fields_round_half_even_and_drop_overflow(spark):
    values = ["12", '"12"', "12.7", "3000000000", "null", "true", '"abc"', "12.5", "13.5"]
    rows = [("a", D("2024-01-01") + dt.timedelta(days=i), "a", "A", "A", None, f'{{"forks": {v}}}', None, T0)
            for i, v in enumerate(values)]
    got = [r["forks"] for r in build_typed_history(raw_rows(spark, rows)).orderBy("date").collect()]
    assert got == [12, 12, 13, None, None, None, None, 12, 14]


def test_invalid_documents_give_null_fields(spark):
    docs = ['{"current_price": {"usd": 5}, "x": NaN}', 'NaN', '{"current_price": {"usd": 5}, "mark',
            '{"current_price": {"usd": 5}}', '{"current_price": {"usd": "7.5"}}', '{"current_price": 5}', "{}", None]
    rows = [("a", D("2024-01-01") + dt.timedelta(days=i), "a", "A", "A", d, None, None, T0) for i, d in enumerate(docs)]
    got = [r["current_price_usd"] for r in build_typed_history(raw_rows(spark, rows)).orderBy("date").collect()]
    assert got == [None, None, None, 5.0, 7.5, None, None, None]


def test_latest_load_then_greatest_payload_wins(spark):
    day = D("2024-01-01")
    rows = [
        ("a", day, "a", "A", "A", '{"current_price": {"usd": 1}}', None, None, T0),
        ("a", day, "a", "A", "A", '{"current_price": {"usd": 2}}', None, None, T0 + dt.timedelta(hours=1)),
        ("a", day, "a", "A", "A", '{"current_price": {"usd": 3}}', None, None, T0 + dt.timedelta(hours=1)),
        ("a", day, "a", "A", "A", None, None, None, T0 + dt.timedelta(hours=1)),
    ]
    got = build_typed_history(raw_rows(spark, rows)).collect()
    assert len(got) == 1 and got[0]["current_price_usd"] == 3.0


def test_pick_rules_aggregate_and_array_forms(spark):
    data = [("a", 0.0, 0), ("b", None, 1), ("c", -2.0, 2), ("d", 3.0, 3), ("e", 3.0, 4)]
    df = spark.createDataFrame(data, "asset STRING, v DOUBLE, o INT")
    r = df.agg(arg_greatest("asset", "v", "o").alias("g"), arg_least_nonzero("asset", "v", "o").alias("l"),
               least_nonzero("v").alias("n")).first()
    assert (r["g"], r["l"], r["n"]) == ("d", "c", -2.0)
    r = df.filter(F.col("asset").isin("a", "b")).agg(
        arg_greatest("asset", "v", "o").alias("g"), arg_least_nonzero("asset", "v", "o").alias("l"),
        least_nonzero("v").alias("n")).first()
    assert (r["g"], r["l"], r["n"]) == ("a", None, 0.0)
    row = spark.range(1).select(
        pairs(["a", "b", "c", "d", "e"], [F.lit(0.0), F.lit(None), F.lit(-2.0), F.lit(3.0), F.lit(3.0)]).alias("p"),
        F.array(F.lit(0.0), F.lit(None).cast("double"), F.lit(-2.0)).alias("vals"),
    )
    r = row.select(array_arg_greatest(F.col("p")).alias("g"), array_arg_least_nonzero(F.col("p")).alias("l"),
                   array_least_nonzero(F.col("vals")).alias("n")).first()
    assert (r["g"], r["l"], r["n"]) == ("d", "c", -2.0)


def test_safe_divide(spark):
    df = spark.createDataFrame([(1.0, 0.0), (None, 1.0), (4.0, 2.0)], "n DOUBLE, d DOUBLE")
    assert [r[0] for r in df.select(safe_divide("n", "d", 7)).collect()] == [7.0, 7.0, 2.0]


def test_variance_is_accurate_for_large_values(spark):
    df = spark.createDataFrame([(1e12 + 1,), (1e12 + 2,), (1e12 + 3,)], "x DOUBLE")
    r = df.agg(*moment_aggs(F.col("x"), F.col("x"))).first()
    assert r["market_cap_variance"] == pytest.approx(2 / 3, rel=1e-9)


def test_asset_lists_are_trimmed_and_renumbered(spark):
    runs = spark.createDataFrame([(1, T0, " nova-ledger, ,quill,", D("2024-03-01"), 1)], SCHEMAS["fetch_runs"])
    got = [tuple(r) for r in ingest.normalize_asset_lists(runs).orderBy("position").collect()]
    assert got == [(1, 1, "nova-ledger", "nova_ledger"), (1, 2, "quill", "quill")]


def test_missing_days_compare_the_stored_id(spark):
    runs = spark.createDataFrame([(1, T0, "a-b,c", D("2024-03-03"), 2)], SCHEMAS["fetch_runs"])
    stored = raw_rows(spark, [
        ("a_b", D("2024-03-02"), "a-b", "A", "A", None, None, None, T0),
        ("c", D("2024-03-02"), "cc", "C", "C", None, None, None, T0),
    ])
    got = sorted((r["requested_id"], r["date"].isoformat()) for r in ingest.plan_missing_days(runs, stored).collect())
    assert got == [("a-b", "2024-03-01"), ("a-b", "2024-03-03"),
                   ("c", "2024-03-01"), ("c", "2024-03-02"), ("c", "2024-03-03")]


def test_chart_points(spark):
    prices = "[[1709251200000,1],[1709251200400,2],[1709337600000,3],[1709424000000,4]]"
    chart = spark.createDataFrame(
        [(1, "a", "usd", 3, T0, prices, "[[1709251200000,10],[1709251200400,20]]", None),
         (2, "b", "usd", 3, T0, "[]", "[]", None),
         (3, "c", "usd", 3, T0, "[[1709251200000,1]]", "[]", None)],
        SCHEMAS["market_chart"],
    )
    dropped = [(r["asset"], r["date"], r["price"], r["market_cap"]) for r in explode_market_chart(chart).orderBy("asset", "date").collect()]
    assert dropped == [("a", dt.datetime(2024, 3, 1), 1.0, 10.0), ("a", dt.datetime(2024, 3, 2), 3.0, None)]
    kept = [(r["asset"], r["date"], r["price"]) for r in explode_market_chart(chart, drop_last=False).orderBy("asset", "date").collect()]
    assert kept == [("a", dt.datetime(2024, 3, 1), 1.0), ("a", dt.datetime(2024, 3, 2), 3.0),
                    ("a", dt.datetime(2024, 3, 3), 4.0), ("c", dt.datetime(2024, 3, 1), 1.0)]


def _response(rid, run, day, fetched, body, status=200):
    return (rid, run, "a-b", D(day), fetched, status, 1, json.dumps(body) if isinstance(body, dict) else body)


def test_landing_refreshes_only_the_last_two_days(spark):
    stored = raw_rows(spark, [
        ("a_b", D(d), "a-b", "A", "A", '{"old": 1}', None, None, T0) for d in ["2024-03-01", "2024-03-02", "2024-03-03"]
    ] + [("a_b", D("2024-03-03"), "a-b", "A", "A", '{"old": 2}', None, None, T0)])
    runs = spark.createDataFrame([(7, T0, "a-b", D("2024-03-03"), 2)], SCHEMAS["fetch_runs"])
    fresh = {"id": "a-b", "symbol": "A", "name": "A", "market_data": {"new": 1}, "developer_data": {}, "public_interest_stats": None}
    responses = spark.createDataFrame(
        [_response(i, 7, d, T0 + dt.timedelta(days=2), fresh) for i, d in enumerate(["2024-03-01", "2024-03-02", "2024-03-03", "2024-03-04"])]
        + [_response(9, 7, "2024-03-04", T0, "{not json"), _response(10, 7, "2024-03-05", T0, None, 429)],
        SCHEMAS["history_responses"],
    )
    out = ingest.land_responses(stored, responses, runs)
    got = sorted((r["date"].isoformat(), json.loads(r["market_data"]), r["developer_data"]) for r in out.collect())
    assert got == [
        ("2024-03-01", {"old": 1}, None),
        ("2024-03-02", {"new": 1}, None),
        ("2024-03-03", {"new": 1}, None),
        ("2024-03-04", {"new": 1}, None),
    ]


def test_after_watermark(spark):
    target = spark.createDataFrame([("a", D("2024-02-01"))], "asset STRING, date DATE")
    source = spark.createDataFrame([("a", D(d)) for d in ["2024-01-31", "2024-02-01", "2024-02-02"]] + [("b", D("2024-01-01"))],
                                   "asset STRING, date DATE")
    got = sorted((r["asset"], r["date"].isoformat()) for r in ingest.after_watermark(source, target).collect())
    assert got == [("a", "2024-02-02"), ("b", "2024-01-01")]


def test_fetch_retries_rate_limits(spark):
    calls = {}

    def transport(req):
        n = calls[req["requested_id"]] = calls.get(req["requested_id"], 0) + 1
        plan = {"ok-after-5": [429] * 5 + [200], "gives-up": [429] * 10, "gone": [404]}.get(req["requested_id"])
        if plan is None:
            raise ConnectionError("refused")
        return plan[min(n, len(plan)) - 1], '{"id": "x"}'

    waits = []
    assert ingest.fetch_with_retry(transport, {"requested_id": "ok-after-5"}, sleep=waits.append)[:2] == (200, 6)
    assert len(waits) == 5 and set(waits) == {5.0}
    assert ingest.fetch_with_retry(transport, {"requested_id": "gives-up"}, sleep=waits.append) == (429, 6, None)
    assert ingest.fetch_with_retry(transport, {"requested_id": "gone"}, sleep=waits.append) == (404, 1, None)
    assert ingest.fetch_with_retry(transport, {"requested_id": "down"}, sleep=waits.append) == (None, 1, None)


def test_fetch_history_runs_on_executors(spark):
    work = spark.createDataFrame(
        [(1, "a", D("2024-01-01"), 200, 3, '{"id": "a"}'), (1, "b", D("2024-01-01"), None, None, None)],
        "run_id BIGINT, requested_id STRING, date DATE, recorded_status INT, recorded_attempts INT, recorded_body STRING",
    )
    out = ingest.fetch_history(work, ReplayTransport, delay=0.0, pause=0.0, partitions=2)
    got = {r["requested_id"]: (r["status"], r["attempts"], r["body"]) for r in out.collect()}
    assert got == {"a": (200, 3, '{"id": "a"}'), "b": (None, 1, None)}


def test_stack_assets_labels_each_table(spark):
    from tidemark.operators.panel import stack_assets

    a = spark.createDataFrame([(D("2024-01-01"), 1.0)], "date DATE, price DOUBLE")
    b = spark.createDataFrame([(D("2024-01-01"), 2.0), (D("2024-01-02"), 3.0)], "date DATE, price DOUBLE")
    got = sorted(tuple(r) for r in stack_assets({"a": a, "b": b}).collect())
    assert got == [("a", D("2024-01-01"), 1.0), ("b", D("2024-01-01"), 2.0), ("b", D("2024-01-02"), 3.0)]


def test_exports_round_trip(spark):
    from tidemark.session import job_dir
    from tidemark.sources.sinks import export_csv, export_json_records

    df = spark.createDataFrame([(D("2024-02-01"), 0.5, "x"), (D("2024-01-01"), None, None)], "m DATE, v DOUBLE, s STRING")
    back = export_json_records(df, job_dir(spark, "test_export_json"), [F.col("m").desc()])
    assert [tuple(r) for r in back.collect()] == [(D("2024-02-01"), 0.5, "x"), (D("2024-01-01"), None, None)]
    csv = export_csv(df, job_dir(spark, "test_export_csv"))
    assert sorted(r["m"] for r in csv.collect()) == [D("2024-01-01"), D("2024-02-01")]


def test_time_spine_bounds(spark):
    from tidemark.operators.cumulative import time_spine

    spine = time_spine(spark, "2025-12-31")
    r = spine.agg(F.min("date_day"), F.max("date_day"), F.count(F.lit(1))).first()
    assert (r[0], r[1], r[2]) == (D("2016-01-03"), D("2026-01-30"), 3681)
    q = spine.filter(F.col("date_day") == "2025-11-15").first()
    assert q["almost_fiscal_quarter"] == D("2025-10-01") and q["metric_time"] == D("2025-11-15")
