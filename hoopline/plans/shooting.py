"""Shooting efficiency per player and labelled season period.

True shooting weighs free throws into the attempts a scoring possession
costs; effective field-goal percentage credits three-pointers with the
extra point they bring.  Both are ratios of sums over the games played, so
they are computed with one partial-plus-final aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.plans.box_scores import player_games_from
from hoopline.plans.games import build_games
from hoopline.plans.season_stats import with_periods
from hoopline.plans.sql_text import PERIOD_ROWS_CHAIN, with_ctes
from hoopline.sources.tables import RawInputs

# Share of free-throw attempts that end a scoring possession, in true shooting.
FREE_THROW_WEIGHT = 0.44


def _sum(c: str):
    return F.sum(F.coalesce(F.col(c), F.lit(0)))


def shooting_efficiency(rows_with_periods: DataFrame) -> DataFrame:
    """Per player and labelled period: games played, points, attempts and the two efficiency ratios.

    ``true_shooting`` is points / (2 * (fga + 0.44 * fta)) and
    ``effective_fg`` is (fgm + 0.5 * fg3m) / fga, both over games played
    (NULL counts as 0); a ratio with no attempts is NULL.
    """
    played = rows_with_periods.where(F.col("season").isNotNull() & F.col("min").isNotNull())
    agg = played.groupBy("player_id", "season", "season_type").agg(
        F.count(F.lit(1)).alias("games_played"),
        _sum("pts").cast("bigint").alias("points"),
        _sum("fgm").cast("bigint").alias("fgm"),
        _sum("fga").cast("bigint").alias("fga"),
        _sum("fg3m").cast("bigint").alias("fg3m"),
        _sum("fta").cast("bigint").alias("fta"),
    )
    attempts = F.col("fga") + F.lit(FREE_THROW_WEIGHT) * F.col("fta")
    return agg.select(
        "player_id", "season", "season_type", "games_played", "points", "fga", "fta",
        F.when(attempts > 0, F.col("points") / (F.lit(2.0) * attempts)).alias("true_shooting"),
        F.when(F.col("fga") > 0, (F.col("fgm") + F.lit(0.5) * F.col("fg3m")) / F.col("fga")).alias("effective_fg"),
    )


def player_shooting_efficiency(spark: SparkSession, source_dir: str) -> DataFrame:
    """True shooting and effective field-goal percentage per player and labelled period."""
    t = RawInputs(spark, source_dir)
    return shooting_efficiency(with_periods(player_games_from(t), build_games(t.games, t.seasons)))


# The same result stated in SQL over the raw tables, for comparison in tests.

SHOOTING_EFFICIENCY_SQL = with_ctes(PERIOD_ROWS_CHAIN, f"""
SELECT player_id, season, season_type, count(*) AS games_played,
       CAST(sum(coalesce(pts, 0)) AS BIGINT) AS points, CAST(sum(coalesce(fga, 0)) AS BIGINT) AS fga,
       CAST(sum(coalesce(fta, 0)) AS BIGINT) AS fta,
       CASE WHEN sum(coalesce(fga, 0)) + {FREE_THROW_WEIGHT} * sum(coalesce(fta, 0)) > 0
            THEN sum(coalesce(pts, 0)) / (2.0 * (sum(coalesce(fga, 0)) + {FREE_THROW_WEIGHT} * sum(coalesce(fta, 0))))
       END AS true_shooting,
       CASE WHEN sum(coalesce(fga, 0)) > 0
            THEN (sum(coalesce(fgm, 0)) + 0.5 * sum(coalesce(fg3m, 0))) / sum(coalesce(fga, 0)) END AS effective_fg
FROM rows_with_periods
WHERE season IS NOT NULL AND min IS NOT NULL
GROUP BY player_id, season, season_type""")
