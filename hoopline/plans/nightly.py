"""Bringing the published tables up to date with what arrived since the last run.

Nothing is rebuilt that the new rows cannot have changed:

- players are rebuilt if one of their profile responses is new;
- new game rows are labelled and added, as equal rows count once;
- box scores are rebuilt for the (game, player) pairs with new rows, and for
  players who had no profile before, whose old box scores return;
- season statistics are rebuilt for the players whose box scores were, and for
  those in games that are new or have new labels.

The six new versions are written beside the old ones and listed together by
one catalog write, so readers see all of the update or nothing of it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.plans.games import GAME_TABLE_COLUMNS, build_games
from hoopline.plans.incremental import merge_player_games, rows_after
from hoopline.plans.players import DEFAULT_AS_OF_YEAR, build_players
from hoopline.plans.season_stats import season_stats
from hoopline.plans.validation import FinalTables
from hoopline.schemas import BOX_SCORE_COLUMNS, FINAL_TABLES, SEASON_STATS_COLUMNS
from hoopline.session import written
from hoopline.sources.namespace import FINAL, Namespace, new_run_id
from hoopline.sources.tables import RawInputs


@dataclass(frozen=True)
class Arrivals:
    """What arrived since the last run."""

    games: DataFrame
    details: DataFrame
    responses: DataFrame

    @classmethod
    def since(cls, raw: RawInputs, feed_cutoff: str, profile_cutoff: str) -> Arrivals:
        """The rows of both feeds after ``feed_cutoff`` and the profile responses after ``profile_cutoff``."""
        return cls(rows_after(raw.games, feed_cutoff), rows_after(raw.game_details, feed_cutoff),
                   rows_after(raw.player_responses, profile_cutoff, "fetched_at"))


def _replaced(old: DataFrame, new: DataFrame, touched: DataFrame, key: str) -> DataFrame:
    """``old`` with the rows of the touched keys replaced by those of ``new``."""
    return old.join(touched, key, "left_anti").select(old.columns).unionByName(new.select(old.columns))


def updated_tables(before: FinalTables, raw: RawInputs, new: Arrivals, as_of_year: int = DEFAULT_AS_OF_YEAR) -> FinalTables:
    """The six tables after an update; ``raw`` holds all rows received so far, the new ones included.

    Taking in the same rows again changes nothing.
    """
    fetched = new.responses.select("player_id").distinct()
    responses = raw.player_responses.join(fetched, "player_id", "left_semi")
    players = written(_replaced(before.players, build_players(raw.player_ids, responses, as_of_year), fetched, "player_id"), "players")

    labelled = build_games(new.games, before.seasons)
    games = written(before.games.unionByName(labelled).select(*GAME_TABLE_COLUMNS).distinct(), "games")

    regained = players.select("player_id").join(before.players, "player_id", "left_anti")
    batch = written(new.details.select("game_id", "player_id").unionByName(
        raw.game_details.join(regained, "player_id", "left_semi").select("game_id", "player_id")).distinct(), "changed-pairs")
    player_games = written(merge_player_games(before.player_game_stats, raw.game_details.select(*BOX_SCORE_COLUMNS), batch,
                                              raw.corrections, players), "player-games")

    relabelled = player_games.join(labelled.select("game_id").distinct(), "game_id", "left_semi").select("player_id")
    touched = written(batch.select("player_id").union(relabelled).distinct(), "changed-players")
    stats = season_stats(player_games.join(touched, "player_id", "left_semi"), games, before.teams)
    return FinalTables(before.teams, before.seasons, players, games, player_games,
                       _replaced(before.season_stats, stats, touched, "player_id").select(*SEASON_STATS_COLUMNS))


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """How many rows two versions of a table have, and how many only one of them has, repeats counted."""
    sides = before.withColumn("_side", F.lit(-1)).unionByName(after.withColumn("_side", F.lit(1)))
    rows = sides.groupBy(*before.columns).agg(F.sum("_side").alias("more"), F.count_if(F.col("_side") < 0).alias("old"))

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("bigint")

    return rows.agg(total(F.col("old")).alias("rows_before"), total(F.greatest(-F.col("more"), F.lit(0))).alias("rows_removed"),
                    total(F.greatest("more", F.lit(0))).alias("rows_added"), total(F.col("old") + F.col("more")).alias("rows_after"))


def update_namespace(ns: Namespace, raw: RawInputs, new: Arrivals, as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Updates the six tables of a namespace and returns what changed, a row per table.

    Columns: ``table_name, rows_before, rows_removed, rows_added, rows_after``.
    A changed row counts as removed and as added.
    """
    run_id = new_run_id()
    before = FinalTables(**{n: ns.read(n) for n in FINAL_TABLES})
    written_to = {n: ns.write(df, FINAL, n, run_id) for n, df in updated_tables(before, raw, new, as_of_year).items()}
    ns.commit({**ns.entries(), **{n: {"kind": FINAL, "location": path} for n, path in written_to.items()}}, run_id)
    report = None
    for name, path in written_to.items():
        own = row_changes(before.get(name), ns.spark.read.parquet(path)).select(F.lit(name).alias("table_name"), "*")
        report = own if report is None else report.union(own)
    return report


def nightly_warehouse_update(spark: SparkSession, source_dir: str, namespace_root: str, feed_cutoff: str,
                             profile_cutoff: str) -> DataFrame:
    """Updates a warehouse with the rows of a folder of raw inputs that arrived after the two instants."""
    raw = RawInputs(spark, source_dir)
    return update_namespace(Namespace(spark, namespace_root), raw, Arrivals.since(raw, feed_cutoff, profile_cutoff))
