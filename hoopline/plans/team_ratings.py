"""Team strength (PageRank of wins, least-squares margin ratings) and the graph of teammates.

Ratings read the scored games: the distinct game rows with both scores,
so a game labelled with two periods counts once.  A game that lacks a team's
id links no two teams and rates none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.operators.graph import group_components, pagerank, shortest_paths
from hoopline.operators.ratings import least_squares_ratings
from hoopline.plans.box_scores import player_games_from
from hoopline.plans.games import build_games, scored_games
from hoopline.session import materialize
from hoopline.sources.tables import RawInputs


def rated_games(game_table: DataFrame) -> DataFrame:
    """Scored games: ``game_id, game_date, home, visitor, pts_home, pts_away``."""
    return scored_games(game_table).select(
        "game_id", F.col("game_date_est").alias("game_date"), F.col("home_team_id").alias("home"),
        F.col("visitor_team_id").alias("visitor"), "pts_home", "pts_away")


def win_graph_ranks(game_table: DataFrame) -> DataFrame:
    """PageRank over the graph in which each loss adds weight 1 from the loser to the winner."""
    home_won = F.col("pts_home") > F.col("pts_away")
    edges = rated_games(game_table).where("pts_home <> pts_away").select(
        F.when(home_won, F.col("visitor")).otherwise(F.col("home")).alias("src"),
        F.when(home_won, F.col("home")).otherwise(F.col("visitor")).alias("dst"),
        F.lit(1.0).alias("weight"),
    )
    return pagerank(edges).select(F.col("node").alias("team_id"), "rank")


def margin_ratings(game_table: DataFrame) -> DataFrame:
    """Least-squares ratings and common home advantage from score margins."""
    games = rated_games(game_table).select("home", "visitor", (F.col("pts_home") - F.col("pts_away")).alias("margin"))
    return least_squares_ratings(games).withColumnRenamed("team", "team_id")


def teammates(player_games: DataFrame) -> DataFrame:
    """Connected components of players linked by playing for the same team in the same game."""
    return group_components(player_games.select("player_id", "game_id", "team_id"), "player_id",
                            ["game_id", "team_id"])


def busiest_player(player_games: DataFrame) -> int | None:
    """The player with the most rows, the smallest id of several."""
    first = player_games.groupBy("player_id").count().orderBy(F.desc("count"), "player_id").first()
    return first and first["player_id"]


def teammate_chains(player_games: DataFrame, from_player: int | None = None) -> DataFrame:
    """The shortest chain of teammates from one player (by default the busiest one) to every player."""
    rows = materialize(player_games.select("player_id", "game_id", "team_id"))
    start = busiest_player(rows) if from_player is None else from_player
    return shortest_paths(rows, "player_id", ["game_id", "team_id"], start).toDF("player_id", "links", "chain")


# Jobs over a folder of raw inputs.


def _game_table(spark: SparkSession, source_dir: str) -> DataFrame:
    t = RawInputs(spark, source_dir)
    return build_games(t.games, t.seasons)


def team_win_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    return win_graph_ranks(_game_table(spark, source_dir))


def margin_based_team_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    return margin_ratings(_game_table(spark, source_dir))


def teammate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return teammates(player_games_from(RawInputs(spark, source_dir)))


def shortest_teammate_chains(spark: SparkSession, source_dir: str, from_player: int | None = None) -> DataFrame:
    return teammate_chains(player_games_from(RawInputs(spark, source_dir)), from_player)
