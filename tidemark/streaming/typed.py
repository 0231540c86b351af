"""Maintaining typed history from the raw snapshot stream.

A raw row is kept when its date is strictly later than every date of the
same asset among rows loaded earlier; later rows for a kept day and late
rows are dropped. The per-asset high-water mark is carried from batch to
batch as a small versioned state table (one row per asset), and so are the
raw rows of each asset's latest load: if more rows with that load's time
arrive in a later batch, the load is typed again as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ingest import RAW_COLUMNS, latest_day_before
from tidemark.operators.typed import TYPED_COLUMNS, build_typed_history
from tidemark.sources.tables import SCHEMAS
from tidemark.streaming.batches import newest_rows, previous_state, run_available, write_batch

TYPED_SCHEMA = (
    "asset STRING, date DATE, id STRING, symbol STRING, name STRING, current_price_usd DOUBLE, "
    "market_cap_usd DOUBLE, forks INT, stars INT, alexa_rank INT"
)

# Per asset: greatest date seen, greatest loaded_at seen, and the greatest
# date among rows loaded strictly before that loaded_at.
MARK_SCHEMA = "asset STRING, max_date DATE, max_loaded TIMESTAMP_NTZ, max_date_before DATE"


def candidates_after(batch: DataFrame, marks: DataFrame) -> DataFrame:
    """Rows of ``batch`` past the high-water mark of everything loaded
    before them: the carried ``marks`` plus earlier rows of the batch."""
    inner = latest_day_before(batch).withColumnRenamed("_mark", "_inner")
    with_marks = inner.join(marks, "asset", "left").select(
        "asset",
        "loaded_at",
        F.greatest(
            "_inner",
            F.when(F.col("loaded_at") == F.col("max_loaded"), F.col("max_date_before")).otherwise(F.col("max_date")),
        ).alias("_mark"),
    )
    keep = batch.join(with_marks.select("asset", "loaded_at", "_mark"), ["asset", "loaded_at"]).filter(
        F.col("_mark").isNull() | (F.col("date") > F.col("_mark"))
    )
    return keep.select(*RAW_COLUMNS)


def advance_marks(batch: DataFrame, marks: DataFrame) -> DataFrame:
    """High-water marks after ``batch``."""
    rows = batch.select("asset", "date", "loaded_at").unionByName(
        marks.select("asset", F.col("max_date").alias("date"), F.col("max_loaded").alias("loaded_at"))
    ).unionByName(
        marks.select("asset", F.col("max_date_before").alias("date"), F.lit(None).cast("timestamp_ntz").alias("loaded_at"))
    )
    top = rows.groupBy("asset").agg(F.max("loaded_at").alias("max_loaded"), F.max("date").alias("max_date"))
    before = (
        rows.join(top.select("asset", "max_loaded"), "asset")
        .filter(F.col("loaded_at").isNull() | (F.col("loaded_at") < F.col("max_loaded")))
        .groupBy("asset")
        .agg(F.max("date").alias("max_date_before"))
    )
    return top.join(before, "asset", "left").select("asset", "max_date", "max_loaded", "max_date_before")


def typed_stream(raw: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Append each micro-batch's kept rows, typed, under its batch id and
    carry the marks forward; returns the typed table."""
    spark = raw.sparkSession
    table, state, loads = f"{out}/typed", f"{out}/_marks", f"{out}/_latest_loads"

    def handle(batch: DataFrame, batch_id: int) -> None:
        marks = previous_state(spark, state, MARK_SCHEMA, batch_id)
        carried = previous_state(spark, loads, SCHEMAS["coin_history"], batch_id).select(*RAW_COLUMNS)
        rows = batch.select(*RAW_COLUMNS).unionByName(carried)
        kept = candidates_after(rows, marks)
        write_batch(build_typed_history(kept).select(*TYPED_COLUMNS), table, batch_id)
        after = advance_marks(batch, marks)
        write_batch(after, state, batch_id)
        latest = after.select("asset", F.col("max_loaded").alias("loaded_at"))
        write_batch(rows.join(latest, ["asset", "loaded_at"], "left_semi"), loads, batch_id)

    run_available(raw, handle, checkpoint)
    return newest_rows(spark, table, TYPED_SCHEMA, ["asset", "date"])
