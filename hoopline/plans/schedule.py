"""Schedule effects: how rest before a game relates to the home team's results.

A team's rest before a game is the number of days since its previous scored
game, home or away.  Games are first reduced to one row per team and date,
and a window over each team's dates finds the previous one, so the window
sees one row per day a team played, never the box-score rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoopline.plans.games import build_games, scored_games
from hoopline.plans.sql_text import GAME_TABLE_CTE, SCORED_GAMES_CTE, with_ctes
from hoopline.sources.tables import RawInputs


def rest_days(games: DataFrame) -> DataFrame:
    """``team_id, game_date, rest_days``: days since the team's previous playing date (NULL for its first)."""
    days = (games.select(F.col("home_team_id").alias("team_id"), F.col("game_date_est").alias("game_date"))
            .union(games.select(F.col("visitor_team_id").alias("team_id"), F.col("game_date_est").alias("game_date")))
            .distinct())
    w = Window.partitionBy("team_id").orderBy("game_date")
    return days.select("team_id", "game_date",
                       F.datediff("game_date", F.lag("game_date").over(w)).alias("rest_days"))


def rest_bucket(days) -> F.Column:
    """``'first'`` for no earlier game, else ``'0'``, ``'1'``, ``'2'`` or ``'3+'`` days of rest."""
    return (F.when(days.isNull(), F.lit("first")).when(days >= 3, F.lit("3+"))
            .otherwise(days.cast("string")))


def home_rest_win_rate(game_table: DataFrame) -> DataFrame:
    """Per rest bucket of the home team: scored games, home wins and the home win rate."""
    g = scored_games(game_table)
    rest = rest_days(g).select(F.col("team_id").alias("home_team_id"),
                               F.col("game_date").alias("game_date_est"), "rest_days")
    rows = g.join(rest, ["home_team_id", "game_date_est"])
    agg = rows.groupBy(rest_bucket(F.col("rest_days")).alias("home_rest")).agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("pts_home") > F.col("pts_away")).alias("home_wins"))
    return agg.select("home_rest", "games", "home_wins", (F.col("home_wins") / F.col("games")).alias("home_win_rate"))


def team_rest_days_win_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Home win rate by the home team's days of rest before the game."""
    t = RawInputs(spark, source_dir)
    return home_rest_win_rate(build_games(t.games, t.seasons))


# The same result stated in SQL over the raw tables, for comparison in tests.

HOME_REST_WIN_RATE_SQL = with_ctes([GAME_TABLE_CTE, SCORED_GAMES_CTE, """
team_days AS (
  SELECT DISTINCT team_id, game_date FROM (
    SELECT home_team_id AS team_id, game_date_est AS game_date FROM scored_games
    UNION ALL SELECT visitor_team_id, game_date_est FROM scored_games)
),
rest AS (
  SELECT team_id, game_date,
         date_diff('day', lag(game_date) OVER (PARTITION BY team_id ORDER BY game_date), game_date) AS rest_days
  FROM team_days
)"""], """
SELECT CASE WHEN r.rest_days IS NULL THEN 'first' WHEN r.rest_days >= 3 THEN '3+'
            ELSE CAST(r.rest_days AS VARCHAR) END AS home_rest,
       count(*) AS games, count(*) FILTER (WHERE g.pts_home > g.pts_away) AS home_wins,
       count(*) FILTER (WHERE g.pts_home > g.pts_away) / count(*) AS home_win_rate
FROM scored_games g JOIN rest r ON r.team_id = g.home_team_id AND r.game_date = g.game_date_est
GROUP BY 1""")
