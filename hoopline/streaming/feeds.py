"""Streaming jobs over the game feed and the stored profile responses.

Both keep one row per key as a running aggregate (the first arrival of a
game, the newest usable profile of a player) and write the changed keys
per micro-batch; readers resolve the latest row of every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.functions.dates import reference_year
from hoopline.operators.cleaning import activity_status, career_span
from hoopline.operators.joins import keep_keys
from hoopline.plans.players import DEFAULT_AS_OF_YEAR, decode_responses
from hoopline.schemas import PROFILE_TEXT_FIELDS
from hoopline.streaming.sinks import read_latest, start_changes

FIRST_ARRIVAL_COLUMNS = ["game_id", "game_date_est", "home_team_id", "visitor_team_id", "pts_home",
                         "pts_away", "ingested_at"]


def first_arrival_stream(games: DataFrame) -> DataFrame:
    """Per game id, the earliest arrival; ties go to the smallest date and scores as text, NULL first."""
    first = games.groupBy("game_id").agg(F.min(F.struct(
        "ingested_at", "game_date_est", "pts_home", "pts_away", "home_team_id", "visitor_team_id")).alias("f"))
    return first.select("game_id", *[F.col(f"f.{c}").alias(c) for c in FIRST_ARRIVAL_COLUMNS[1:]])


def run_first_arrivals(games: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    return start_changes(first_arrival_stream(games), output, checkpoint, available_now)


def read_first_arrivals(spark: SparkSession, output: str) -> DataFrame:
    return read_latest(spark, output, ["game_id"]).select(*FIRST_ARRIVAL_COLUMNS)


def latest_profile_stream(responses: DataFrame, player_ids: DataFrame) -> DataFrame:
    """Per listed player, the newest usable response seen so far (older ones never replace it)."""
    usable = keep_keys(decode_responses(responses), player_ids, "player_id")
    return usable.groupBy("player_id").agg(
        F.max(F.struct("fetched_at", "from_year", "to_year", *PROFILE_TEXT_FIELDS)).alias("p"))


def run_profile_upsert(responses: DataFrame, player_ids: DataFrame, output: str, checkpoint: str,
                       available_now: bool = True):
    return start_changes(latest_profile_stream(responses, player_ids), output, checkpoint, available_now)


def read_profiles(spark: SparkSession, output: str, as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """The player table held by the upsert stream."""
    latest = read_latest(spark, output, ["player_id"])
    return latest.select(
        "player_id",
        *[F.col(f"p.{f}").alias(f) for f in PROFILE_TEXT_FIELDS],
        career_span(F.col("p.from_year"), F.col("p.to_year")).alias("experience"),
        activity_status(F.col("p.to_year"), reference_year(as_of_year)).alias("status"),
    )
