"""Per player, team and season period: rounded per-game means and shooting percentages.

A game the player sat out counts as zeros and stays in the denominator;
minutes count by their leading number (``'34:12'`` is 34).  The three
percentages divide means that are already rounded, so 9 of 23 shots over
four games gives 2.2 / 5.8 = ``'37.9'``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.functions.numbers import leading_number
from hoopline.operators.aggregates import leaderboard, ratio_of_means, top_k_per_group, zero_filled_means
from hoopline.operators.joins import fact_join, lookup_join
from hoopline.plans import sql_text
from hoopline.plans.box_scores import player_games_from
from hoopline.plans.games import build_games, clean_teams
from hoopline.schemas import SEASON_MEASURES, SEASON_PERCENTS, SEASON_STATS_COLUMNS
from hoopline.sources.tables import RawInputs

SEASON_KEYS = ["player_id", "season", "season_type", "team_id", "abbreviation"]


def with_periods(player_games: DataFrame, game_table: DataFrame) -> DataFrame:
    """Player rows joined to every period row of their game (NULL season when absent).

    A game labelled twice counts in both periods.  Both sides grow with the
    data, so this is a shuffle join on ``game_id`` chosen at run time; only
    the three needed game columns travel.
    """
    periods = game_table.select("game_id", "season", "season_type")
    return fact_join(player_games, periods, "game_id", ["season", "season_type"])


def season_stats(player_games: DataFrame, game_table: DataFrame, teams: DataFrame) -> DataFrame:
    """The season statistics table: 16 rounded means and 3 percentages per group."""
    rows = with_periods(player_games, game_table)
    rows = lookup_join(rows, teams, "team_id", ["abbreviation"])
    measures = {m: (leading_number("min") if m == "min" else F.col(m).cast("double")) for m in SEASON_MEASURES}
    means = zero_filled_means(rows, SEASON_KEYS, measures, scale=1)
    pct = {name: ratio_of_means(made, att, 1) for name, made, att in SEASON_PERCENTS}
    return means.select(*[pct[c].alias(c) if c in pct else F.col(c) for c in SEASON_STATS_COLUMNS])


def season_stats_from(t: RawInputs) -> DataFrame:
    """The season statistics of a raw load."""
    return season_stats(player_games_from(t), build_games(t.games, t.seasons), clean_teams(t.teams))


def scoring_leaderboard(stats: DataFrame, seasons: list[str], k: int = 20) -> DataFrame:
    """The ``k`` highest per-game scoring rows of the given seasons, all types and teams."""
    order = [F.desc("pts"), F.asc("player_id"), F.asc("season"), F.asc_nulls_first("season_type"),
             F.asc_nulls_first("team_id")]
    return leaderboard(stats, order, k, where=F.col("season").isin(*seasons))


# Jobs over a folder of raw inputs.


def player_team_season_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Season statistics per player, team, season and season type."""
    return season_stats_from(RawInputs(spark, source_dir))


def season_scoring_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 highest per-game scoring rows of seasons 2020 and 2021."""
    return scoring_leaderboard(player_team_season_stats(spark, source_dir), ["2020", "2021"], 20)


def season_type_leaderboards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten scorers by points per game in every labelled season and season type."""
    stats = player_team_season_stats(spark, source_dir).where(F.col("season").isNotNull())
    ranked = top_k_per_group(
        stats, ["season", "season_type"],
        [F.desc("pts"), F.asc("player_id"), F.asc_nulls_first("team_id")], 10,
    )
    return ranked.select("season", "season_type", F.col("rank").cast("int"), "player_id", "team_id", "pts")


def team_scoring_leaders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The top scorer of every team in every labelled season period (ties to the smaller id)."""
    stats = player_team_season_stats(spark, source_dir).where(F.col("season").isNotNull())
    best = stats.groupBy("team_id", "season", "season_type").agg(
        F.max(F.struct(F.col("pts"), (-F.col("player_id")).alias("neg_id"))).alias("b")
    )
    return best.select("team_id", "season", "season_type", (-F.col("b.neg_id")).alias("player_id"),
                       F.col("b.pts").alias("pts"))


# The same results stated in SQL over the raw tables, for comparison in tests.

SEASON_STATS_SQL = sql_text.with_ctes(sql_text.SEASON_STATS_CHAIN, "SELECT * FROM season_stats")

SCORING_LEADERBOARD_SQL = sql_text.with_ctes(sql_text.SEASON_STATS_CHAIN, """
SELECT * FROM season_stats WHERE season IN ('2020', '2021')
ORDER BY pts DESC, player_id, season, season_type NULLS FIRST, team_id NULLS FIRST LIMIT 20""")

SEASON_TYPE_LEADERBOARDS_SQL = sql_text.with_ctes(sql_text.SEASON_STATS_CHAIN, """
SELECT season, season_type, CAST(rank AS INTEGER) AS rank, player_id, team_id, pts FROM (
  SELECT *, row_number() OVER (PARTITION BY season, season_type
                               ORDER BY pts DESC, player_id, team_id NULLS FIRST) AS rank
  FROM season_stats WHERE season IS NOT NULL)
WHERE rank <= 10""")

TEAM_SCORING_LEADERS_SQL = sql_text.with_ctes(sql_text.SEASON_STATS_CHAIN, """
SELECT team_id, season, season_type, player_id, pts FROM (
  SELECT *, row_number() OVER (PARTITION BY team_id, season, season_type ORDER BY pts DESC, player_id) AS rn
  FROM season_stats WHERE season IS NOT NULL)
WHERE rn = 1""")
