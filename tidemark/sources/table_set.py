"""Several Parquet tables that change together.

A table set holds named tables, each cut into parts (such as the months of its
dates) that lie in folders of their own. Writers stage new parts beside the old
ones, and one commit names the parts that make up every table from then on. So

- readers see all tables of one commit, never a mix,
- a writer that stops before its commit leaves every table as it was,
- parts that a change doesn't touch keep their files, and
- a staged part with the same rows as the one it would replace gives way to it,
  so repeating a change commits nothing.

The log has one row for each part, a number bounded by the calendar. One writer
at a time is assumed; should two commit at once, one commit wins as a whole.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOG_SCHEMA = "version BIGINT, commit STRING, source STRING, table STRING, part STRING, folder STRING, columns STRING, n_rows BIGINT, digest STRING"

#: The part of a table that isn't cut.
WHOLE = "all"


@dataclass(frozen=True)
class Part:
    """One folder of a table: its columns (DDL), the number of its rows and a
    digest of them in any order."""

    folder: str
    columns: str
    n_rows: int
    digest: str


def digest_of(*columns: str) -> list[Column]:
    """Aggregates that tell two tables apart whatever the order of their rows."""
    hashes = F.xxhash64(*columns).cast("decimal(38,0)")
    return [F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum(hashes), F.lit(0)).cast("string").alias("digest")]


def month_part(day: str = "date") -> Column:
    """The part of a table cut by month: ``2024-05``."""
    return F.date_format(day, "yyyy-MM")


class TableSet:
    """The tables below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log_path = f"{self.path}/_log"
        self.refresh()

    def refresh(self) -> None:
        """See what has been committed since."""
        try:
            log = self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
            newest = log.agg(F.max(F.struct("version", "commit")).alias("k")).select("k.*").first()
            rows = log.where((F.col("version") == newest[0]) & (F.col("commit") == newest[1])).collect() if newest[0] is not None else []
        except AnalysisException:
            rows = []
        self.version: int = rows[0].version if rows else 0
        #: What the committed tables were made from, as their writer named it.
        self.source: str | None = rows[0].source if rows else None
        self.parts: dict[str, dict[str, Part]] = {}
        for r in rows:
            self.parts.setdefault(r.table, {})[r.part] = Part(r.folder, r.columns, r.n_rows, r.digest)

    def read(self, table: str, only: set[str] | None = None, staged: dict[str, Part] | None = None) -> DataFrame:
        """The committed table, or the parts named in ``only``. ``staged`` parts
        take the place of committed ones of the same name. Columns that only
        some parts have are NULL in the others."""
        parts = {**self.parts.get(table, {}), **(staged or {})}
        if not parts:
            raise KeyError(f"no table {table!r} in {self.path}")
        fields = {f.name: f for p in parts.values() for f in StructType.fromDDL(p.columns)}
        schema = StructType(list(fields.values()))
        folders = [p.folder for name, p in sorted(parts.items()) if p.n_rows and (only is None or name in only)]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def stage(self, table: str, rows: DataFrame, part: Column | None = None) -> dict[str, Part]:
        """Write ``rows`` as new parts, one for each value of the text ``part``.
        A committed part with the same rows is returned in place of a new one."""
        folder = f"{self.path}/{table}/{uuid.uuid4().hex}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
        cut = rows.withColumn("_part", F.lit(WHOLE) if part is None else part)
        if part is not None:
            cut = cut.hint("rebalance", "_part")  # few files for each part, and a large part split
        cut.write.partitionBy("_part").parquet(folder)
        written = self.spark.read.schema(f"{columns}, _part STRING").parquet(folder)
        sums = written.groupBy("_part").agg(*digest_of(*rows.columns)).collect()
        new = {r["_part"]: Part(f"{folder}/_part={r['_part']}", columns, r.n_rows, r.digest) for r in sums}
        old = self.parts.get(table, {})
        if not new and (part is None or not old):
            new = {WHOLE: Part("", columns, 0, "0")}
        return {name: old[name] if name in old and (old[name].n_rows, old[name].digest) == (p.n_rows, p.digest) else p for name, p in new.items()}

    def changed(self, table: str, staged: dict[str, Part]) -> set[str]:
        """Names of the staged parts that aren't committed."""
        return {name for name, p in staged.items() if self.parts.get(table, {}).get(name) != p}

    def commit(self, staged: dict[str, dict[str, Part]], source: str | None = None, whole: bool = False) -> bool:
        """Make the ``staged`` parts of all tables current at once, beside the
        committed parts or, if they are the ``whole`` set, instead of them.
        False if that changes nothing."""
        tables = staged if whole else {t: {**self.parts.get(t, {}), **staged.get(t, {})} for t in self.parts | staged}
        if tables == self.parts and source == self.source:
            return False
        commit = uuid.uuid4().hex
        log = [(self.version + 1, commit, source, t, name, p.folder, p.columns, p.n_rows, p.digest) for t, parts in tables.items() for name, p in parts.items()]
        # One file, so that the commit appears as a whole.
        self.spark.createDataFrame(log, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
        self.refresh()
        return True
