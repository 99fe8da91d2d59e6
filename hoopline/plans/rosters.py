"""Who played for which team: team histories and line-ups of three, derived from the box scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoopline.operators.running import with_running_totals
from hoopline.plans import sql_text
from hoopline.plans.box_scores import player_games_from
from hoopline.plans.games import build_games, game_dates, scored_games
from hoopline.plans.team_form import sides
from hoopline.session import written
from hoopline.sources.tables import RawInputs


def appearances(player_games: DataFrame) -> DataFrame:
    """The distinct ``player_id, game_id, team_id`` of players with minutes."""
    return player_games.where("min is not null").select("player_id", "game_id", "team_id").distinct()


def team_history(player_games: DataFrame, game_table: DataFrame) -> DataFrame:
    """Each player's spells: longest runs of games for one team, in order of date, game and team.

    A player's games are ordered month by month.  The first game of a month is
    compared with the last one of the player's month before it.
    """
    rows = (appearances(player_games).join(game_dates(game_table).where("game_date is not null"), "game_id")
            .withColumn("month", F.trunc("game_date", "month")))
    place = F.struct("game_date", "game_id", "team_id")
    earlier = Window.partitionBy("player_id").orderBy("month")
    before = (rows.groupBy("player_id", "month").agg(F.max(place).alias("last"))
              .select("player_id", "month", F.lag("last.team_id").over(earlier).alias("team_before")))
    within = Window.partitionBy("player_id", "month").orderBy(place)
    moved = (rows.join(before, ["player_id", "month"])
             .withColumn("moved", (~F.coalesce(F.lag("team_id").over(within), "team_before").eqNullSafe(F.col("team_id"))).cast("int")))
    spells = with_running_totals(moved, "player_id", F.col("month"), [place], {"spell": F.col("moved")})
    return spells.groupBy("player_id", F.col("spell").cast("int").alias("spell"), "team_id").agg(
        F.min("game_date").alias("from_date"), F.max("game_date").alias("to_date"), F.count(F.lit(1)).alias("games"))


def threes(players: Column) -> Column:
    """Every set of three of a sorted array of ids, as structs ``player_a < player_b < player_c``."""
    def after(x: Column) -> Column:
        return F.filter(players, lambda y: y > x)

    return F.flatten(F.transform(players, lambda a: F.flatten(F.transform(after(a), lambda b: F.transform(
        after(b), lambda c: F.struct(a.alias("player_a"), b.alias("player_b"), c.alias("player_c")))))))


def combinations_of_three(player_games: DataFrame, game_table: DataFrame) -> DataFrame:
    """How often any three players appeared together for a team, and how the team did.

    The results of a game are summed up per team first, so its line-ups are
    listed once and add up to the totals before they are shuffled.
    """
    margin = F.when(F.col("is_home"), F.col("pts_home") - F.col("pts_away")).otherwise(F.col("pts_away") - F.col("pts_home"))
    results = sides(scored_games(game_table), "pts_home", "pts_away").groupBy("game_id", "team_id").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(margin > 0).alias("wins"), F.sum(margin).alias("margins"))
    line_ups = appearances(player_games).groupBy("game_id", "team_id").agg(F.array_sort(F.collect_set("player_id")).alias("players"))
    return (line_ups.join(results, ["game_id", "team_id"])
            .select("team_id", "games", "wins", "margins", F.explode(threes(F.col("players"))).alias("p"))
            .groupBy("team_id", "p.player_a", "p.player_b", "p.player_c")
            .agg(F.sum("games").alias("games"), F.sum("wins").alias("wins"), (F.sum("margins") / F.sum("games")).alias("mean_margin")))


# Jobs over a folder of raw inputs.


def player_team_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes which team each player played for and when into the shared folder, and returns it."""
    t = RawInputs(spark, source_dir)
    return written(team_history(player_games_from(t), build_games(t.games, t.seasons)), "team-history")


def three_player_combinations(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often any three players appeared together for a team, and how the team did in those games."""
    t = RawInputs(spark, source_dir)
    return combinations_of_three(player_games_from(t), build_games(t.games, t.seasons))


# The same results stated in SQL over the raw tables, for comparison in tests.

TEAM_HISTORY_SQL = sql_text.with_ctes(sql_text.DATED_CHAIN, """
SELECT player_id, CAST(spell AS INTEGER) AS spell, team_id, min(game_date) AS from_date, max(game_date) AS to_date,
       count(DISTINCT game_id) AS games
FROM (
  SELECT *, sum(CASE WHEN team_id IS DISTINCT FROM team_before THEN 1 ELSE 0 END)
              OVER (PARTITION BY player_id ORDER BY game_date, game_id, team_id) AS spell
  FROM (
    SELECT *, lag(team_id) OVER (PARTITION BY player_id ORDER BY game_date, game_id, team_id) AS team_before
    FROM (SELECT DISTINCT p.player_id, p.game_id, p.team_id, d.game_date
          FROM player_game_stats p JOIN game_dates d ON p.game_id = d.game_id
          WHERE p.min IS NOT NULL AND d.game_date IS NOT NULL)))
GROUP BY player_id, spell, team_id""")

COMBINATIONS_OF_THREE_SQL = sql_text.with_ctes(
    [sql_text.GAME_TABLE_CTE, *sql_text.PLAYER_GAMES_CHAIN, sql_text.SCORED_GAMES_CTE], """
SELECT r.team_id, a.player_id AS player_a, b.player_id AS player_b, c.player_id AS player_c, count(*) AS games,
       count(*) FILTER (WHERE margin > 0) AS wins, avg(margin) AS mean_margin
FROM (SELECT game_id, home_team_id AS team_id, pts_home - pts_away AS margin FROM scored_games
      UNION ALL SELECT game_id, visitor_team_id, pts_away - pts_home FROM scored_games) r
JOIN (SELECT DISTINCT game_id, team_id, player_id FROM player_game_stats WHERE min IS NOT NULL) a
  ON a.game_id = r.game_id AND a.team_id = r.team_id
JOIN (SELECT DISTINCT game_id, team_id, player_id FROM player_game_stats WHERE min IS NOT NULL) b
  ON b.game_id = r.game_id AND b.team_id = r.team_id AND b.player_id > a.player_id
JOIN (SELECT DISTINCT game_id, team_id, player_id FROM player_game_stats WHERE min IS NOT NULL) c
  ON c.game_id = r.game_id AND c.team_id = r.team_id AND c.player_id > b.player_id
GROUP BY ALL""")
