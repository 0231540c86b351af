"""An append-only Parquet table with a commit log.

Each load run writes its rows into its own partition ``run=<id>`` and then
appends its id to the commit log. Readers see committed runs only, so a run
stopped before its commit leaves the table as it was; rerunning that run
overwrites its partial partition (dynamic partition overwrite); rerunning a
committed run changes nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: A run's id, the latest arrival among the source rows that it has seen, and their number.
LOG_SCHEMA = "run STRING, loaded_to TIMESTAMP_NTZ, seen BIGINT"


class AppendOnlyTable:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.data_path = f"{self.path}/data"
        self.log_path = f"{self.path}/_commits"

    def committed(self) -> DataFrame:
        """The commit log (empty before the first commit)."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException:
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def is_committed(self, run: str) -> bool:
        return bool(self.committed().filter(F.col("run") == run).limit(1).count())

    def progress(self) -> tuple[datetime | None, int]:
        """The latest arrival that committed runs have seen, and how many source rows."""
        last = self.committed().agg(F.max("loaded_to"), F.max("seen")).first()
        return last[0], last[1] or 0

    def read(self) -> DataFrame:
        """The rows of committed runs.

        The committed run ids (one short row per load run) select the
        partitions to scan, so files of an uncommitted run are never listed,
        even while a rerun of that run is replacing them.
        """
        runs = [r["run"] for r in self.committed().collect()]
        if not runs:
            return self.spark.createDataFrame([], self.schema)
        data = self.spark.read.schema(f"{self.schema}, run STRING").parquet(self.data_path)
        return data.filter(F.col("run").isin(runs)).drop("run")

    def append(self, run: str, rows: DataFrame, loaded_to: datetime | None = None, seen: int = 0) -> bool:
        """Write ``rows`` as run ``run`` and commit it; False if already committed."""
        if self.is_committed(run):
            return False
        (
            rows.withColumn("run", F.lit(run))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run")
            .parquet(self.data_path)
        )
        self.spark.createDataFrame([(run, loaded_to, seen)], LOG_SCHEMA).write.mode("append").parquet(self.log_path)
        return True
