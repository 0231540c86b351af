"""Publishing results: written tables, views and JSON record exports.

Writing a table and reading it back also cuts the lineage: later stages read
the stored files instead of recomputing the plan, and a lost executor costs a
re-read, not a recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def materialize(df: DataFrame, path: str, kind: str = "table", partition_by: list[str] | None = None) -> DataFrame:
    """Publish ``df`` as a fully rebuilt Parquet table at ``path`` (``kind``
    ``'table'``) or as a temporary view named ``path`` (``kind`` ``'view'``),
    and return what was published."""
    if kind == "view":
        df.createOrReplaceTempView(path)
        return df.sparkSession.table(path)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def export_json_records(df: DataFrame, path: str, order_by: list | None = None) -> DataFrame:
    """Write ``df`` as JSON records (one object per line) and return the
    records read back with the same schema.

    For ordered reports (a bounded top-k) the rows go to one file in order.
    """
    if order_by:
        df.orderBy(*order_by).coalesce(1).write.mode("overwrite").json(path)
        return df.sparkSession.read.schema(df.schema).json(path).orderBy(*order_by)
    df.write.mode("overwrite").json(path)
    return df.sparkSession.read.schema(df.schema).json(path)


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV with a header row."""
    df.write.mode("overwrite").option("header", True).csv(path)
    return df.sparkSession.read.schema(df.schema).option("header", True).csv(path)
