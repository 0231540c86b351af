"""Documents and requests that are nearly JSON, and loads in several steps."""

import datetime as dt

import pytest

from tidemark.functions.json import is_json, parse_strict, strict_object
from tidemark.operators import ingest
from tidemark.operators.quality import payload_quality
from tidemark.operators.typed import build_currency_panel, build_typed_history

RAW = "asset STRING, date DATE, id STRING, symbol STRING, name STRING, market_data STRING, developer_data STRING, public_interest_stats STRING, loaded_at TIMESTAMP_NTZ"


# Deliberately broken documents, made up for the test: text, what field "a" reads as, whether the text is JSON.
@pytest.mark.parametrize(("doc", "a", "json"), [
    ('{"a": 1}', "1", True), (' {"a": "x"} ', "x", True), ("{}", None, True), ("[1]", None, True), ("7", None, True), ("null", None, True),
    ('{"a": 1} xyz', None, False), ('{"a": 1}}', None, False), ('{"a": 1}{"a": 2}', None, False), ("", None, False), (None, None, False),
    ('{"a": NaN}', None, False), ('{"b": NaN, "a": 1}', None, False), ('{"a": 1', None, False), ('{"a": 1},"b": 2', None, False), ('{"a": 1},{"b": 2}', None, False),
    ("{'a': 1}", None, False), ('{"a": 01}', None, False), ('{"a": 1,}', None, False), ("[1],2", None, False), ("['a']", None, False),
])
def test_only_whole_documents_are_read(spark, doc, a, json):
    df = spark.createDataFrame([(doc,)], "doc STRING").withColumn("p", parse_strict("doc", {"a": "string"}))
    row = df.select(strict_object("p")["a"].alias("a"), is_json("doc", "p").alias("json")).first()
    assert (row.a, row.json) == (a, json)


def snapshot(day, loaded, payload='{"current_price": {"usd": 1.5}, "market_cap": {"usd": 9}}'):
    return ("nova", dt.date(2024, 5, day), "nova", "n", "Nova", payload, None, None, loaded)


def test_text_and_endless_numbers_are_no_prices(spark):
    at = dt.datetime(2024, 5, 9)
    raw = spark.createDataFrame([
        snapshot(1, at), snapshot(2, at, '{"current_price": "{\\"usd\\": 3}"}'), snapshot(3, at, '{"current_price": {"usd": "1e400"}}'), snapshot(4, at, '{"current_price": {"usd": 2}} {}'),
        snapshot(5, at, '{"current_price": {"usd": 3}},"x": 1'), snapshot(6, at, '{"old": {"current_price": "n/a"}, "current_price": {"usd": 2}}'), snapshot(7, at, '{"current_price": {"usd": "4"}, "market_cap": 5}'),
    ], RAW)
    prices = {r.date.day: r.current_price_usd for r in build_typed_history(raw).collect()}
    assert prices == {1: 1.5, 2: None, 3: None, 4: None, 5: None, 6: 2.0, 7: 4.0}
    quality = payload_quality(raw).first()
    assert (quality.row_count, quality.invalid_market_data, quality.null_price, quality.text_price) == (7, 2, 4, 2)


def test_currencies_are_the_keys_of_all_three_objects(spark):
    at = dt.datetime(2024, 5, 9)
    mixed = '{"current_price": {"usd": 2, " EUR": "3.5"}, "market_cap": {"usd": null, "btc": "much"}, "total_volume": {"eur": 1}}'
    raw = spark.createDataFrame([
        snapshot(1, at, mixed), snapshot(2, at, '{"current_price": [1], "total_volume": {"usd": 8}}'), snapshot(3, at, "{}"), snapshot(4, at, None),
        snapshot(5, at, mixed + ',"x": 1'), snapshot(6, at, mixed), snapshot(6, at + dt.timedelta(1), '{"market_cap": {"usd": 4}}'),
    ], RAW)
    got = {(r.date.day, r.currency): (r.price, r.market_cap, r.total_volume) for r in build_currency_panel(raw).collect()}
    assert got == {
        (1, "usd"): (2.0, None, None), (1, " EUR"): (3.5, None, None), (1, "btc"): (None, None, None), (1, "eur"): (None, None, 1.0),
        (2, "usd"): (None, None, 8.0), (6, "usd"): (None, 4.0, None),
    }
    volumes = build_currency_panel(raw, {"volume": "total_volume"})
    assert volumes.columns == ["asset", "date", "currency", "volume"] and volumes.count() == 2


def test_us_dollars_equal_the_typed_history(spark, root):
    raw = spark.read.parquet(f"{root}/odd/coin_history.parquet")
    typed = build_typed_history(raw).select("asset", "date", "current_price_usd", "market_cap_usd").where("current_price_usd is not null or market_cap_usd is not null")
    dollars = build_currency_panel(raw).where("currency = 'usd' and (price is not null or market_cap is not null)").select("asset", "date", "price", "market_cap")
    assert dollars.count() > 0 and dollars.exceptAll(typed).isEmpty() and typed.exceptAll(dollars).isEmpty()


def test_a_body_of_any_json_lands(spark):
    at = dt.datetime(2024, 5, 9)
    bodies = ['{"id": "n"}', "[1]", '{"id": "n"},"x": 1', "oops"]
    responses = spark.createDataFrame(
        [(i, 1, "nova", dt.date(2024, 5, i + 1), at, 200, 1, body) for i, body in enumerate(bodies)],
        "response_id BIGINT, run_id BIGINT, requested_id STRING, requested_date DATE, fetched_at TIMESTAMP_NTZ, status INT, attempts INT, body STRING")
    runs = spark.createDataFrame([(1, at, "nova", dt.date(2024, 5, 4), 9)], "run_id BIGINT, started_at TIMESTAMP_NTZ, coins_arg STRING, as_of DATE, days INT")
    landed = ingest.land_responses(spark.createDataFrame([], RAW), responses, runs)
    assert sorted((r.date.day, r.id) for r in landed.collect()) == [(1, "n"), (2, None)]


def test_each_month_adds_later_days_only(spark):
    may, june, july = (dt.datetime(2024, m, 2) for m in (5, 6, 7))
    raw = spark.createDataFrame([snapshot(d, t) for d, t in ((1, may), (3, may), (2, june), (3, june), (4, june), (4, july), (9, july))], RAW)
    got = sorted((r.date.day, r.load_month.month) for r in ingest.monthly_loads(raw).collect())
    assert got == [(1, 5), (3, 5), (4, 6), (9, 7)]


def test_white_space_around_ids_goes(spark):
    runs = spark.createDataFrame([(1, "\tnova-ledger\n, ,quill ")], "run_id BIGINT, coins_arg STRING")
    assert [r.api_id for r in ingest.normalize_asset_lists(runs).orderBy("position").collect()] == ["nova-ledger", "quill"]


def test_a_load_cut_by_a_batch_gives_one_row(spark, tmp_path):
    from tidemark.operators.ingest import candidate_snapshots
    from tidemark.sources.tables import SCHEMAS
    from tidemark.streaming.typed import typed_stream

    first, second = dt.datetime(2024, 5, 3), dt.datetime(2024, 5, 4)
    price = '{"current_price": {"usd": %d}}'
    batches = [
        [snapshot(1, first, price % 1), snapshot(2, second, price % 5)],
        [snapshot(2, second, price % 7), snapshot(3, second, price % 3), snapshot(1, second, price % 9)],
        [snapshot(2, second, price % 6)],
    ]
    for rows in batches:
        spark.createDataFrame(rows, RAW).coalesce(1).write.mode("append").parquet(f"{tmp_path}/raw")
    stream = spark.readStream.schema(SCHEMAS["coin_history"]).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/raw")
    got = sorted(map(tuple, typed_stream(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint").collect()))
    whole = spark.createDataFrame([r for rows in batches for r in rows], RAW)
    assert got == sorted(map(tuple, build_typed_history(candidate_snapshots(whole)).collect()))
    assert [(r[1].day, r[5]) for r in got] == [(1, 1.0), (2, 7.0), (3, 3.0)]
