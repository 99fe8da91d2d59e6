"""Comparisons of a team with itself: tired and rested, with and without a player."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.plans import sql_text
from hoopline.plans.box_scores import player_games_from
from hoopline.plans.games import build_games, scored_games
from hoopline.plans.team_analytics import team_sides
from hoopline.sources.tables import RawInputs

PERIOD_TEAM = ["season", "season_type", "team_id"]


def back_to_back_scoring(game_table: DataFrame) -> DataFrame:
    """Points per game of each team on the day after another game, and on all other days.

    Sides without a team id are left out.  Without games of a kind its mean,
    and the difference, are NULL.
    """
    sides = team_sides(scored_games(game_table).where("game_date_est is not null"), ["game_date_est"]).where("team_id is not null")
    day_after = sides.select("team_id", F.date_add("game_date_est", 1).alias("game_date_est")).distinct().withColumn("tired", F.lit(True))
    tired = F.col("tired").isNotNull()
    means = sides.join(day_after, ["team_id", "game_date_est"], "left").groupBy("team_id").agg(
        F.count_if(tired).alias("back_to_back_games"), F.avg(F.when(tired, F.col("points_for"))).alias("back_to_back_ppg"),
        F.count_if(~tired).alias("rested_games"), F.avg(F.when(~tired, F.col("points_for"))).alias("rested_ppg"))
    return means.withColumn("difference", F.col("back_to_back_ppg") - F.col("rested_ppg"))


def record_with_and_without(game_table: DataFrame, player_games: DataFrame) -> DataFrame:
    """Each team's record in the games of a period that a player played, and in its other games.

    The games without a player are the team's total less those with the
    player, so no row is made for a game that a player missed.
    """
    rows = game_table.where("season is not null and pts_home is not null and pts_away is not null")
    sides = team_sides(rows, ["season", "season_type", "game_id"]).withColumn(
        "won", (F.col("points_for") > F.col("points_against")).cast("bigint"))
    totals = sides.groupBy(*PERIOD_TEAM).agg(F.count(F.lit(1)).alias("games"), F.sum("won").alias("wins"))
    played = player_games.where("min is not null").select("game_id", "team_id", "player_id").distinct()
    present = sides.join(played, ["game_id", "team_id"]).groupBy(*PERIOD_TEAM, "player_id").agg(
        F.count(F.lit(1)).alias("games_with"), F.sum("won").alias("wins_with"))
    games_without, wins_without = F.col("games") - F.col("games_with"), F.col("wins") - F.col("wins_with")
    return present.join(totals, PERIOD_TEAM).select(
        *PERIOD_TEAM, "player_id", "games_with", "wins_with", (F.col("wins_with") / F.col("games_with")).alias("win_pct_with"),
        games_without.alias("games_without"), wins_without.alias("wins_without"),
        F.try_divide(wins_without, games_without).alias("win_pct_without"))


# Jobs over a folder of raw inputs.


def team_back_to_back_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each team's scoring on the second night of back-to-back games against its rested average."""
    t = RawInputs(spark, source_dir)
    return back_to_back_scoring(build_games(t.games, t.seasons))


def team_record_with_and_without_player(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each team's results with and without each of its players, per season period."""
    t = RawInputs(spark, source_dir)
    return record_with_and_without(build_games(t.games, t.seasons), player_games_from(t))


# The same results stated in SQL over the raw tables, for comparison in tests.

BACK_TO_BACK_SQL = sql_text.with_ctes([sql_text.GAME_TABLE_CTE, sql_text.SCORED_GAMES_CTE, """
sides AS (
  SELECT game_date_est AS day, home_team_id AS team_id, pts_home AS pts FROM scored_games
  UNION ALL SELECT game_date_est, visitor_team_id, pts_away FROM scored_games),
marked AS (
  SELECT s.*, EXISTS (SELECT 1 FROM sides p WHERE p.team_id = s.team_id AND p.day + 1 = s.day) AS tired
  FROM sides s WHERE team_id IS NOT NULL AND day IS NOT NULL)"""], """
SELECT team_id, count(*) FILTER (WHERE tired) AS back_to_back_games, avg(pts) FILTER (WHERE tired) AS back_to_back_ppg,
       count(*) FILTER (WHERE NOT tired) AS rested_games, avg(pts) FILTER (WHERE NOT tired) AS rested_ppg,
       avg(pts) FILTER (WHERE tired) - avg(pts) FILTER (WHERE NOT tired) AS difference
FROM marked GROUP BY team_id""")

WITH_AND_WITHOUT_SQL = sql_text.with_ctes([sql_text.GAME_TABLE_CTE, *sql_text.PLAYER_GAMES_CHAIN, """
sides AS (
  SELECT season, season_type, game_id, home_team_id AS team_id, pts_home > pts_away AS won FROM game_table
  WHERE season IS NOT NULL AND pts_home IS NOT NULL AND pts_away IS NOT NULL
  UNION ALL
  SELECT season, season_type, game_id, visitor_team_id, pts_away > pts_home FROM game_table
  WHERE season IS NOT NULL AND pts_home IS NOT NULL AND pts_away IS NOT NULL),
played AS (SELECT DISTINCT game_id, team_id, player_id FROM player_game_stats WHERE min IS NOT NULL),
members AS (
  SELECT DISTINCT s.season, s.season_type, s.team_id, p.player_id
  FROM sides s JOIN played p ON p.game_id = s.game_id AND p.team_id = s.team_id),
marked AS (
  SELECT m.*, s.won, p.player_id IS NOT NULL AS present
  FROM members m
  JOIN sides s ON s.season = m.season AND s.season_type = m.season_type AND s.team_id = m.team_id
  LEFT JOIN played p ON p.game_id = s.game_id AND p.team_id = s.team_id AND p.player_id = m.player_id)"""], """
SELECT season, season_type, team_id, player_id, count(*) FILTER (WHERE present) AS games_with,
       count(*) FILTER (WHERE present AND won) AS wins_with,
       count(*) FILTER (WHERE present AND won) / count(*) FILTER (WHERE present) AS win_pct_with,
       count(*) FILTER (WHERE NOT present) AS games_without,
       count(*) FILTER (WHERE NOT present AND won) AS wins_without,
       count(*) FILTER (WHERE NOT present AND won) / nullif(count(*) FILTER (WHERE NOT present), 0) AS win_pct_without
FROM marked GROUP BY season, season_type, team_id, player_id""")
