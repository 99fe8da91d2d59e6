"""A namespace of Parquet tables with an atomic, versioned table list.

A namespace is a folder.  Table data lives in write-once locations
``data/<table>/run=<run id>`` (and ``staging/...`` for staging tables), and
the set of tables that make up the namespace is a small catalog written as
a new generation for every change: ``_catalog/generation=<n>/run=<run id>``.

Spark's file commit protocol moves task output into place only when a job
commits, so a writer stopped part-way leaves no visible files: an
interrupted table write is ignored, and an interrupted catalog write leaves
the previous generation current.  Publishing several tables is therefore
one catalog write, and readers never see a half-published set.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CATALOG_SCHEMA = "table_name string, kind string, location string"

FINAL = "final"
STAGING = "staging"


def new_run_id() -> str:
    """A fresh, unique id for one run of a job."""
    return uuid.uuid4().hex


# Locations of table data that this process wrote; nothing else is ever deleted.
_made_here: set[str] = set()


def delete_path(spark: SparkSession, path: str) -> bool:
    """Deletes table data that this process wrote, through the cluster's file system (local, HDFS or object store).

    Data that another process wrote is left alone; returns whether it was deleted.
    """
    if path not in _made_here:
        return False
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(jpath, True)
    _made_here.discard(path)
    return True


@dataclass(frozen=True)
class Namespace:
    """A folder of tables whose membership is given by its latest catalog generation."""

    spark: SparkSession
    root: str

    @property
    def catalog_dir(self) -> str:
        return f"{self.root.rstrip('/')}/_catalog"

    def location(self, kind: str, table: str, run_id: str) -> str:
        folder = "data" if kind == FINAL else kind
        return f"{self.root.rstrip('/')}/{folder}/{table}/run={run_id}"

    def _catalog_rows(self) -> tuple[int, list[dict]]:
        try:
            df = self.spark.read.schema(CATALOG_SCHEMA + ", generation bigint, run string").json(self.catalog_dir)
        except AnalysisException:
            return 0, []
        latest = df.select("generation", "run").distinct().orderBy(F.desc("generation"), F.desc("run")).first()
        if latest is None:
            return 0, []
        rows = (df.where((F.col("generation") == latest["generation"]) & (F.col("run") == latest["run"]))
                .where(F.col("table_name").isNotNull()).collect())
        return int(latest["generation"]), [r.asDict() for r in rows]

    def generation(self) -> int:
        """The number of the current catalog generation (0 when there is none)."""
        return self._catalog_rows()[0]

    def entries(self) -> dict[str, dict]:
        """``{table name: {kind, location}}`` of the current generation."""
        return {r["table_name"]: {"kind": r["kind"], "location": r["location"]} for r in self._catalog_rows()[1]}

    def tables(self, kind: str | None = None) -> list[str]:
        """Names of the tables in the namespace, optionally of one kind, sorted."""
        return sorted(n for n, e in self.entries().items() if kind is None or e["kind"] == kind)

    def commit(self, entries: dict[str, dict], run_id: str) -> None:
        """Writes ``entries`` as the next catalog generation (an empty dict empties the namespace)."""
        gen = self.generation() + 1
        rows = [(n, e["kind"], e["location"]) for n, e in sorted(entries.items())]
        if not rows:
            rows = [(None, None, None)]
        (self.spark.createDataFrame(rows, CATALOG_SCHEMA).coalesce(1).write.mode("errorifexists")
         .json(f"{self.catalog_dir}/generation={gen}/run={run_id}"))

    def read(self, table: str) -> DataFrame:
        """A table of the namespace."""
        entry = self.entries()[table]
        return self.spark.read.parquet(entry["location"])

    def write(self, df: DataFrame, kind: str, table: str, run_id: str) -> str:
        """Writes a table's data to its write-once location and returns the location."""
        path = self.location(kind, table, run_id)
        _made_here.add(path)
        df.write.mode("errorifexists").parquet(path)
        return path
