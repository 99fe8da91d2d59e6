"""Plus-minus leaders: the players whose team did best while they were on the floor.

Per labelled season period, each player's mean plus-minus over the games
they played (counted once per team), among players with enough games; the
top ten per period are kept with a window-group limit, which trims every
period to ten rows on each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.operators.aggregates import top_k_per_group
from hoopline.plans.box_scores import player_games_from
from hoopline.plans.games import build_games
from hoopline.plans.season_stats import with_periods
from hoopline.plans.sql_text import PERIOD_ROWS_CHAIN, with_ctes
from hoopline.sources.tables import RawInputs

MIN_GAMES = 10
TOP = 10


def plus_minus_leaders(rows_with_periods: DataFrame, min_games: int = MIN_GAMES, k: int = TOP) -> DataFrame:
    """Top ``k`` players by mean plus-minus per labelled period, over games played with a plus-minus."""
    played = rows_with_periods.where(F.col("season").isNotNull() & F.col("min").isNotNull()
                                     & F.col("plus_minus").isNotNull())
    agg = played.groupBy("season", "season_type", "player_id").agg(
        F.count(F.lit(1)).alias("games"), F.avg("plus_minus").alias("mean_plus_minus"))
    ranked = top_k_per_group(agg.where(F.col("games") >= min_games), ["season", "season_type"],
                             [F.desc("mean_plus_minus"), F.asc("player_id")], k)
    return ranked.select("season", "season_type", F.col("rank").cast("int"), "player_id", "games",
                         "mean_plus_minus")


def player_plus_minus_leaders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best mean plus-minus players of every labelled season period (ten games or more)."""
    t = RawInputs(spark, source_dir)
    return plus_minus_leaders(with_periods(player_games_from(t), build_games(t.games, t.seasons)))


# The same result stated in SQL over the raw tables, for comparison in tests.

PLUS_MINUS_LEADERS_SQL = with_ctes(PERIOD_ROWS_CHAIN, f"""
SELECT season, season_type, CAST(rank AS INTEGER) AS rank, player_id, games, mean_plus_minus FROM (
  SELECT *, row_number() OVER (PARTITION BY season, season_type ORDER BY mean_plus_minus DESC, player_id) AS rank
  FROM (SELECT season, season_type, player_id, count(*) AS games, avg(plus_minus) AS mean_plus_minus
        FROM rows_with_periods
        WHERE season IS NOT NULL AND min IS NOT NULL AND plus_minus IS NOT NULL
        GROUP BY season, season_type, player_id)
  WHERE games >= {MIN_GAMES})
WHERE rank <= {TOP}""")
