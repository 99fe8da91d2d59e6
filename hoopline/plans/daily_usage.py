"""Player usage of every team over any range of days, answered from one stored summary per team and game date.

A summary holds the number of rows, a sketch of the players and a sketch of
their points.  Sketches of several days can be merged, so a range of any
length is answered without reading the box scores again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.plans.box_scores import player_games_from
from hoopline.plans.games import build_games, game_dates
from hoopline.session import written
from hoopline.sources.tables import RawInputs

DISTINCT_LOG_SIZE = 14  # distinct counts with a standard error below 1 %
QUANTILE_SIZE = 1600  # ranks within about 0.2 % of the rows


def daily_summaries(player_games: DataFrame, game_table: DataFrame) -> DataFrame:
    """``team_id, day, rows, players, points``: a summary of each team's rows with minutes, per game date."""
    rows = player_games.where("min is not null").select("team_id", "game_id", "player_id", F.coalesce("pts", F.lit(0)).alias("pts"))
    return (rows.join(game_dates(game_table).where("game_date is not null"), "game_id")
            .groupBy("team_id", F.col("game_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg("player_id", DISTINCT_LOG_SIZE).alias("players"),
                 F.kll_sketch_agg_bigint(F.col("pts").cast("bigint"), QUANTILE_SIZE).alias("points")))


def usage(summaries: DataFrame, keys: list[str]) -> DataFrame:
    """Merges summaries per ``keys``: the number of rows, about how many players, and about their median points."""
    merged = summaries.groupBy(*keys).agg(F.sum("rows").alias("rows"), F.hll_union_agg("players").alias("players"),
                                          F.kll_merge_agg_bigint("points").alias("points"))
    return merged.select(*keys, "rows", F.hll_sketch_estimate("players").cast("double").alias("players_estimate"),
                         F.kll_sketch_get_quantile_bigint("points", F.lit(0.5).cast("double")).cast("int").alias("median_pts"))


def usage_between(summaries: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """The usage of every team over the days from ``first_day`` to ``last_day``, both included."""
    return usage(summaries.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))), ["team_id"])


def usage_by_day(summaries: DataFrame, days: int = 30) -> DataFrame:
    """For every team and day, the usage over that day and the ``days - 1`` before it.

    Days run to the last one with a summary.  A summary is sent to each day
    whose range holds it; teams without a row in the range give none.
    """
    last = summaries.agg(F.max("day").alias("last"))
    ends = F.sequence("day", F.least(F.date_add("day", days - 1), "last"))
    return usage(summaries.join(F.broadcast(last)).withColumn("day", F.explode(ends)), ["team_id", "day"])


def team_player_usage_last_30_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the daily summaries of a raw load, and answers the last 30 days of every day from them."""
    t = RawInputs(spark, source_dir)
    return usage_by_day(written(daily_summaries(player_games_from(t), build_games(t.games, t.seasons)), "daily-usage"))
