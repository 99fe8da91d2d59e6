"""Results of games that the game feed lacks, rebuilt from their box scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.plans import sql_text
from hoopline.plans.box_scores import build_player_games_unprofiled
from hoopline.sources.tables import RawInputs


def rebuilt_results(details: DataFrame, corrections: DataFrame, games: DataFrame) -> DataFrame:
    """Points, players and opponent of each team in games that are not in ``games``.

    Date and home side cannot be told from box scores.  A team has an opponent
    only if exactly two teams have rows for the game.
    """
    unknown = details.join(games.select("game_id").distinct(), "game_id", "left_anti")
    teams = build_player_games_unprofiled(unknown, corrections).groupBy("game_id", "team_id").agg(
        F.sum(F.coalesce("pts", F.lit(0))).alias("points"),
        F.count_distinct(F.when(F.col("min").isNotNull(), F.col("player_id"))).alias("players"))
    arrivals = unknown.groupBy("game_id").agg(F.min("ingested_at").alias("first_arrival_at"))
    side = F.struct("team_id", "points")
    both = teams.groupBy("game_id").agg(F.count(F.lit(1)).alias("teams"), F.min(side).alias("a"), F.max(side).alias("b"))
    other = F.when(F.col("teams") == 2, F.when(F.col("team_id") == F.col("a.team_id"), F.col("b")).otherwise(F.col("a")))
    return (teams.join(both, "game_id").join(arrivals, "game_id").withColumn("other", other)
            .select("game_id", "team_id", "points", "players", F.col("other.team_id").alias("opponent_id"),
                    F.col("other.points").alias("opponent_points"),
                    F.when(F.col("points") != F.col("other.points"), F.col("points") > F.col("other.points")).alias("won"),
                    "first_arrival_at"))


def missing_games_from_box_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results of the games of a raw load that only its box scores know."""
    t = RawInputs(spark, source_dir)
    return rebuilt_results(t.game_details, t.corrections, t.games)


# The same result stated in SQL over the raw tables, for comparison in tests.

REBUILT_RESULTS_SQL = sql_text.with_ctes(
    [sql_text.UNIFIED_ROWS_CTE, sql_text.CORRECTED_ROWS_CTE, sql_text.UNPROFILED_PLAYER_GAMES_CTE, """
teams_of AS (
  SELECT game_id, team_id, CAST(sum(coalesce(pts, 0)) AS BIGINT) AS points,
         count(DISTINCT player_id) FILTER (WHERE min IS NOT NULL) AS players,
         count(*) OVER (PARTITION BY game_id) AS teams
  FROM unprofiled_player_games WHERE game_id NOT IN (SELECT game_id FROM games) GROUP BY game_id, team_id)"""], """
SELECT t.game_id, t.team_id, t.points, t.players, o.team_id AS opponent_id, o.points AS opponent_points,
       CASE WHEN t.points > o.points THEN true WHEN t.points < o.points THEN false END AS won, a.first_arrival_at
FROM teams_of t LEFT JOIN teams_of o ON t.teams = 2 AND o.game_id = t.game_id AND o.team_id <> t.team_id
JOIN (SELECT game_id, min(ingested_at) AS first_arrival_at FROM game_details GROUP BY game_id) a ON a.game_id = t.game_id""")
