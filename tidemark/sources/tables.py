"""Fixed schemas of the stored tables and readers that apply them.

Reading with a declared schema keeps scans cheap (no inference) and lets the
same definitions drive streaming reads, which require a schema up front.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # One row per asset of the universe; ordinal gives the list order.
    "coin_registry": (
        "asset_key BIGINT, api_id STRING, asset STRING, symbol STRING, name STRING, "
        "ordinal INT, is_anchor BOOLEAN, listed_on DATE"
    ),
    # One row per stored fetch of (asset, day), payloads as JSON text.
    "coin_history": (
        "asset STRING, date DATE, id STRING, symbol STRING, name STRING, "
        "market_data STRING, developer_data STRING, public_interest_stats STRING, "
        "loaded_at TIMESTAMP_NTZ"
    ),
    # One row per response of the snapshot provider.
    "history_responses": (
        "response_id BIGINT, run_id BIGINT, requested_id STRING, requested_date DATE, "
        "fetched_at TIMESTAMP_NTZ, status INT, attempts INT, body STRING"
    ),
    # One row per downloader invocation.
    "fetch_runs": (
        "run_id BIGINT, started_at TIMESTAMP_NTZ, coins_arg STRING, as_of DATE, days INT"
    ),
    # One row per chart download: JSON arrays of [epoch_ms, value] pairs.
    "market_chart": (
        "chart_id BIGINT, asset STRING, vs_currency STRING, days INT, "
        "fetched_at TIMESTAMP_NTZ, prices STRING, market_caps STRING, total_volumes STRING"
    ),
    # One row per metric query sent by a client.
    "metric_requests": (
        "request_id BIGINT, received_at TIMESTAMP_NTZ, tool STRING, arguments STRING"
    ),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Open one stored table as a file stream with its declared schema.

    A table stored as a folder of files is streamed from that folder; a
    table stored as one file is streamed from its parent folder, filtered
    to that file name (the file source watches folders, not files).
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    path = table_path(root, name)
    files = spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + path.rstrip("/").rsplit("/", 1)[-1]):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


class Tables:
    """The tables of one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
