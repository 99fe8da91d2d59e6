"""Scoring totals at every level of a report: team in a period, period, season, team, and everything.

Box-score rows are first added up per team and period.  All higher levels are
sums of those few rows, so the fact table is shuffled once however many
levels the report has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.plans import sql_text
from hoopline.plans.box_scores import player_games_from
from hoopline.plans.games import build_games
from hoopline.plans.season_stats import with_periods
from hoopline.sources.tables import RawInputs

PERIOD = ["season", "season_type", "team_id"]
# What a row adds up, by which of season, season type and team it leaves out (a bit each).
LEVELS = {0: "team in period", 1: "period", 3: "season", 6: "team", 7: "all"}


def scoring_totals(rows: DataFrame) -> DataFrame:
    """Totals and subtotals of player rows with their periods attached.

    Returns ``level, season, season_type, team_id, team_games, appearances,
    points, points_per_team_game``.  Columns that a level adds up are NULL; so
    are the season columns of games outside every labelled period, which
    ``level`` tells apart.  A game labelled twice counts in both periods, and
    an appearance is a row with points, be they zero.
    """
    per_game = rows.groupBy(*PERIOD, "game_id").agg(F.count("pts").alias("appearances"), F.sum("pts").alias("points"))
    per_team = per_game.groupBy(*PERIOD).agg(
        F.count(F.lit(1)).alias("team_games"), F.sum("appearances").alias("appearances"), F.sum("points").alias("points"))
    season, season_type, team = (F.col(c) for c in PERIOD)
    sets = [[season, season_type, team], [season, season_type], [season], [team], []]
    sums = per_team.groupingSets(sets, season, season_type, team).agg(
        F.grouping_id().alias("left_out"), *[F.sum(c).alias(c) for c in ("team_games", "appearances", "points")])
    level = F.coalesce(*[F.when(F.col("left_out") == bits, F.lit(name)) for bits, name in LEVELS.items()])
    return sums.select(level.alias("level"), *PERIOD, "team_games", "appearances", "points",
                       (F.col("points") / F.col("team_games")).alias("points_per_team_game"))


def scoring_totals_by_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scoring totals by team and period, with subtotals up to the whole league."""
    t = RawInputs(spark, source_dir)
    return scoring_totals(with_periods(player_games_from(t), build_games(t.games, t.seasons)))


# The same result stated in SQL over the raw tables, for comparison in tests.

SCORING_TOTALS_SQL = sql_text.with_ctes(sql_text.PERIOD_ROWS_CHAIN, """
SELECT CASE grouping(season, season_type, team_id)
         WHEN 0 THEN 'team in period' WHEN 1 THEN 'period' WHEN 3 THEN 'season' WHEN 6 THEN 'team' ELSE 'all' END AS level,
       season, season_type, team_id,
       count(DISTINCT (season, season_type, team_id, game_id)) AS team_games,
       count(pts) AS appearances, CAST(sum(pts) AS BIGINT) AS points,
       sum(pts) / count(DISTINCT (season, season_type, team_id, game_id)) AS points_per_team_game
FROM rows_with_periods
GROUP BY GROUPING SETS ((season, season_type, team_id), (season, season_type), (season), (team_id), ())""")
