"""Player seasons with similar statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.operators.neighbours import nearest_neighbours
from hoopline.plans.box_scores import player_games_from
from hoopline.plans.games import build_games
from hoopline.session import materialize
from hoopline.sources.tables import RawInputs

MEASURES = ["pts", "reb", "ast", "stl", "blk", "tos", "fg3a"]


def season_profiles(player_games: DataFrame, game_table: DataFrame) -> DataFrame:
    """``player_id, season, profile``: mean measures of every regular season, in standard deviations.

    A measure whose mean is the same in all seasons is left out.
    """
    regular = game_table.where("season_type = 'regular'").select("game_id", "season")
    means = materialize(player_games.where("min is not null").join(regular, "game_id").groupBy("player_id", "season").agg(
        *[F.avg(F.coalesce(m, F.lit(0))).alias(m) for m in MEASURES]))
    facts = means.agg(*[F.stddev_pop(m).alias(m) for m in MEASURES], *[(F.min(m) < F.max(m)).alias(f"{m}_varies") for m in MEASURES]).first()
    used = [m for m in MEASURES if facts[f"{m}_varies"]]
    return means.select("player_id", "season", F.array(*[F.col(m) / facts[m] for m in used]).cast("array<double>").alias("profile"))


def similar_seasons(profiles: DataFrame, k: int = 5) -> DataFrame:
    """For every profile, the ``k`` nearest ones of other players, which are found exactly."""
    named = materialize(profiles.withColumn("id", F.monotonically_increasing_id()))
    found = nearest_neighbours(named.select("id", F.col("player_id").alias("owner"), F.col("profile").alias("point")), k)
    other = named.select(F.col("id").alias("other"), F.col("player_id").alias("similar_player_id"), F.col("season").alias("similar_season"))
    return found.join(named, "id").join(other, "other").select(
        "player_id", "season", "rank", "similar_player_id", "similar_season", "distance")


def similar_player_seasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every player's regular season of a raw load, the five most similar ones of other players."""
    t = RawInputs(spark, source_dir)
    return similar_seasons(season_profiles(player_games_from(t), build_games(t.games, t.seasons)))
