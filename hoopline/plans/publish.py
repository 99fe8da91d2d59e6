"""Loading staging tables, validating the final tables and publishing them together.

``publish`` runs the whole warehouse build:

1. the raw feeds are written unchanged as staging tables of this run;
2. the six final tables are built from the staging tables, each later one from
   those already written, and written to run-private locations that no reader
   of the namespace sees;
3. key, reference and column checks run on those written tables;
4. only when no gating check finds a violation, one catalog write replaces
   the published versions of all six tables at once; otherwise the earlier
   published tables stay as they are and this run's final files are removed;
5. the staging tables of this run are dropped.

A run stopped at any point leaves the published tables untouched: its
files are invisible until the catalog commit, so running again on the same
inputs gives exactly the tables of one uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.operators.quality import check_made_le_attempted
from hoopline.plans.box_scores import SHOT_PAIRS
from hoopline.plans.players import DEFAULT_AS_OF_YEAR
from hoopline.plans.validation import FinalTables, column_violations, key_violations, reference_violations
from hoopline.schemas import (
    BOX_SCORE_SCHEMA,
    FINAL_TABLES,
    GAME_SCHEMA,
    PLAYER_ID_SCHEMA,
    TEAM_SCHEMA,
)
from hoopline.sources.namespace import FINAL, STAGING, Namespace, delete_path, new_run_id
from hoopline.sources.tables import RawInputs

# The staged feeds and their declared layouts; arrival times travel along.
STAGED_FEEDS = {
    "teams": (TEAM_SCHEMA, False),
    "games": (GAME_SCHEMA, True),
    "game_details": (BOX_SCORE_SCHEMA, True),
    "player_ids": (PLAYER_ID_SCHEMA, False),
}

SUMMARY_SCHEMA = ("table_name string, row_count bigint, key_violations bigint, "
                  "reference_violations bigint, column_violations bigint, published boolean")

Progress = Callable[[str, str], None]


def bind_declared(df: DataFrame, schema, keep_arrival: bool) -> DataFrame:
    """Binds a feed's columns by position to the declared names and types."""
    cols = [F.col(f"`{src}`").cast(field.dataType).alias(field.name)
            for src, field in zip(df.columns, schema.fields)]
    if keep_arrival and "ingested_at" in df.columns:
        cols.append(F.col("ingested_at"))
    return df.select(*cols)


def load_staging(spark: SparkSession, raw: RawInputs, ns: Namespace, run_id: str,
                 progress: Progress | None = None) -> dict[str, dict]:
    """Writes the four feeds unchanged as staging tables of this run and registers them.

    Staging tables are listed as ``staging_<feed>``, so they never replace a
    published table of the same name.  Returns their entries by feed name.
    """
    entries = {}
    for name, (schema, keep_arrival) in STAGED_FEEDS.items():
        path = ns.write(bind_declared(raw.as_delivered(name), schema, keep_arrival), STAGING, name, run_id)
        entries[name] = {"kind": STAGING, "location": path}
        if progress:
            progress("staged", name)
    before = ns.entries()
    current = {n: e for n, e in before.items() if e["kind"] != STAGING}
    ns.commit({**current, **{staging_name(n): e for n, e in entries.items()}}, run_id)
    for e in before.values():
        if e["kind"] == STAGING:  # replaced by this run's
            delete_path(spark, e["location"])
    return entries


def staging_name(feed: str) -> str:
    """The namespace name of a staged feed, apart from the final table of the same feed."""
    return f"staging_{feed}"


def staged_row_counts(spark: SparkSession, entries: dict[str, dict]) -> DataFrame:
    """``table_name, row_count`` of staged feeds (counts come from Parquet footers)."""
    rows = [(n, spark.read.parquet(entries[n]["location"]).count()) for n in STAGED_FEEDS]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def _violation_sums(df: DataFrame, name: str) -> dict[str, int]:
    return {r["table_name"]: int(r[name]) for r in
            df.groupBy("table_name").agg(F.sum("rows").alias(name)).collect()}


def publish(
    spark: SparkSession,
    raw: RawInputs,
    ns: Namespace,
    as_of_year: int = DEFAULT_AS_OF_YEAR,
    progress: Progress | None = None,
    report_dir: str | None = None,
) -> DataFrame:
    """Builds, validates and (when clean) publishes the six final tables; returns the summary."""
    run_id = new_run_id()
    staged = load_staging(spark, raw, ns, run_id, progress)
    stage = {n: spark.read.parquet(e["location"]) for n, e in staged.items()}
    written: dict[str, str] = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        written[name] = ns.write(df, FINAL, name, run_id)
        if progress:
            progress("written", name)
        return spark.read.parquet(written[name])

    tables = FinalTables.build(stage["teams"], raw.seasons, stage["games"], stage["game_details"], raw.corrections,
                               stage["player_ids"], raw.player_responses, as_of_year, write)

    keys = _violation_sums(key_violations(tables), "k")
    refs = _violation_sums(reference_violations(tables), "r")
    cols = _violation_sums(column_violations(tables), "c")
    if report_dir:
        check_made_le_attempted(tables.player_game_stats, SHOT_PAIRS).write.mode("errorifexists").parquet(
            f"{report_dir.rstrip('/')}/made_exceeds_attempted/run={run_id}")
    counts = {n: tables.get(n).count() for n in FINAL_TABLES}
    ok = all(sum(d.values()) == 0 for d in (keys, refs, cols))

    current = {n: e for n, e in ns.entries().items() if e["kind"] != STAGING}
    if ok:
        current.update({n: {"kind": FINAL, "location": written[n]} for n in FINAL_TABLES})
    ns.commit(current, run_id)
    if progress:
        progress("published" if ok else "rejected", "all")
    for e in staged.values():
        delete_path(spark, e["location"])
    if not ok:
        for p in written.values():
            delete_path(spark, p)

    rows = [(n, counts[n], keys.get(n, 0), refs.get(n, 0), cols.get(n, 0), ok) for n in FINAL_TABLES]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def drop_tables(ns: Namespace, kind: str | None = None) -> list[str]:
    """Drops the tables of one kind, or all, and their data.

    The list without them is written first, so a stopped run leaves files that
    no table names, never a table without files.  Returns the locations of
    dropped data that is still there because another process wrote it.
    """
    entries = ns.entries()
    dropped = {n: e for n, e in entries.items() if kind is None or e["kind"] == kind}
    ns.commit({n: e for n, e in entries.items() if n not in dropped}, new_run_id())
    return [e["location"] for e in dropped.values() if not delete_path(ns.spark, e["location"])]


def reset_namespace(ns: Namespace) -> list[str]:
    """Drops every table; returns the locations of data that another process wrote, for an operator to delete."""
    return drop_tables(ns)


def drop_staging(ns: Namespace) -> None:
    """Drops every staging table."""
    drop_tables(ns, STAGING)


def remaining_tables(spark: SparkSession, ns: Namespace) -> DataFrame:
    """``table_name`` of every table left in the namespace."""
    return spark.createDataFrame([(n,) for n in ns.tables()], "table_name string")


# Jobs over a folder of raw inputs and a target namespace folder.


def publish_all_tables(spark: SparkSession, source_dir: str, namespace_root: str,
                       as_of_year: int = DEFAULT_AS_OF_YEAR, progress: Progress | None = None) -> DataFrame:
    """Builds every clean table, validates them and publishes the six only when all checks pass."""
    ns = Namespace(spark, namespace_root)
    return publish(spark, RawInputs(spark, source_dir), ns, as_of_year, progress,
                   report_dir=f"{namespace_root.rstrip('/')}/reports")


def load_staging_tables(spark: SparkSession, source_dir: str, namespace_root: str) -> DataFrame:
    """Loads the four raw feeds as staging tables and reports the rows loaded per input."""
    ns = Namespace(spark, namespace_root)
    entries = load_staging(spark, RawInputs(spark, source_dir), ns, new_run_id())
    return staged_row_counts(spark, entries)


def namespace_reset_and_cleanup(spark: SparkSession, source_dir: str, namespace_root: str,
                                as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Empties the namespace, publishes into it, drops staging and lists the tables left."""
    ns = Namespace(spark, namespace_root)
    reset_namespace(ns)
    publish(spark, RawInputs(spark, source_dir), ns, as_of_year,
            report_dir=f"{namespace_root.rstrip('/')}/reports")
    drop_staging(ns)
    return remaining_tables(spark, ns)
