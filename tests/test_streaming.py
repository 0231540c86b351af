"""Streaming jobs equal their batch counterparts, whatever the micro-batch
boundaries, and resume after a stop without duplicates or losses."""

import os
import time

import pyarrow.parquet as pq
import pytest

from tests.compare import diff
from tidemark.operators import ingest
from tidemark.operators.typed import build_typed_history
from tidemark.sources.tables import SCHEMAS, read_table
from tidemark.streaming.landing import land_stream
from tidemark.streaming.typed import typed_stream


def split_table(root, name, order_col, parts, dest):
    """Write ``name`` sorted by ``order_col`` as ``parts`` files, oldest first."""
    table = pq.read_table(f"{root}/{name}.parquet").sort_by(order_col)
    os.makedirs(dest, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{dest}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (time.time() + i, time.time() + i))
        paths.append(path)
    return paths


def stream_of(spark, name, folder):
    return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", "1").parquet(folder)


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def odd(root):
    return f"{root}/odd"


def test_typed_stream_matches_batch_and_resumes(spark, odd, tmp_path):
    src = str(tmp_path / "raw")
    paths = split_table(odd, "coin_history", "loaded_at", 4, src)
    hidden = [p + ".later" for p in paths[2:]]
    for p, h in zip(paths[2:], hidden):
        os.rename(p, h)
    out, ckpt = str(tmp_path / "typed"), str(tmp_path / "ckpt")
    typed_stream(stream_of(spark, "coin_history", src), out, ckpt)
    for p, h in zip(paths[2:], hidden):
        os.rename(h, p)
    result = typed_stream(stream_of(spark, "coin_history", src), out, ckpt)
    raw = read_table(spark, odd, "coin_history")
    expected = build_typed_history(ingest.candidate_snapshots(raw))
    assert not diff(rows(result), rows(expected))
    assert result.count() == result.select("asset", "date").distinct().count()


def test_candidates_match_brute_force(spark, odd):
    raw = read_table(spark, odd, "coin_history").select("asset", "date", "loaded_at").toPandas()
    keep = []
    for _, r in raw.iterrows():
        earlier = raw[(raw.asset == r.asset) & (raw.loaded_at < r.loaded_at)]
        if earlier.empty or r.date > earlier.date.max():
            keep.append((r.asset, r.date, r.loaded_at))
    got = ingest.candidate_snapshots(read_table(spark, odd, "coin_history")).select("asset", "date", "loaded_at").toPandas()
    assert sorted(map(tuple, got.itertuples(index=False))) == sorted(keep)


def test_landing_stream_matches_batch(spark, odd, tmp_path):
    src = str(tmp_path / "responses")
    split_table(odd, "history_responses", "fetched_at", 3, src)
    raw = read_table(spark, odd, "coin_history")
    runs = read_table(spark, odd, "fetch_runs")
    streamed = land_stream(raw, stream_of(spark, "history_responses", src), runs, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    batch = ingest.land_responses(raw, read_table(spark, odd, "history_responses"), runs)
    assert not diff(rows(streamed), rows(batch))
