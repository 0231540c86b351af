"""Landing fetch responses as they arrive.

The landed table starts as the stored history, cut by month. Each micro-batch
writes its own landing state: per (asset, day), the first fresh row in run order
and the last fresh row of a run whose refresh window holds the day. The states
of all batches so far, merged for the days that the batch touches, say which row
each of these days takes, and only the months in which one changes are written.

The state holds order statistics, so the table doesn't depend on where batches
split the responses. A replayed batch writes the same state again and finds its
rows already there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ingest import RAW_COLUMNS, fresh_rows, landing_rows, landing_state, merge_landing_states
from tidemark.plans.market_tables import RAW, replace_days
from tidemark.session import job_dir
from tidemark.sources.sinks import materialize
from tidemark.sources.table_set import TableSet, month_part
from tidemark.streaming.batches import run_available, write_batch


def land_stream(raw: DataFrame, responses: DataFrame, runs: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Land each micro-batch of ``responses`` on the stored history ``raw``;
    returns the landed table. ``raw`` must stay as it is between calls."""
    spark = raw.sparkSession
    state_path = f"{out}/_landing_state"
    tables = TableSet(spark, f"{out}/tables")
    if RAW not in tables.parts:
        tables.commit({RAW: tables.stage(RAW, raw.select(*RAW_COLUMNS), month_part())})

    def handle(batch: DataFrame, batch_id: int) -> None:
        own = landing_state(fresh_rows(batch, runs))
        write_batch(own, state_path, batch_id)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in own.schema.fields)
        states = spark.read.schema(f"{columns}, batch_id BIGINT").parquet(state_path)
        own = states.where(F.col("batch_id") == batch_id).drop("batch_id")
        earlier = states.where(F.col("batch_id") < batch_id).drop("batch_id").join(own.select("asset", "date"), ["asset", "date"], "left_semi")
        rows = landing_rows(raw, merge_landing_states(own, earlier))
        tables.commit({RAW: replace_days(tables, materialize(rows, job_dir(spark, "landing_rows")))})

    run_available(responses, handle, checkpoint)
    return tables.read(RAW)
