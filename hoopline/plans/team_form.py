"""Each team's record and form before a game, from what was known when its day began.

A result counts for a game when it was played before the game's day and had
arrived by midnight UTC at the start of that day, so a row never learns from
results that came later.  As both limits are days, a result simply starts to
count on one day and leaves the recent ones on another: per team and day, its
changes are summed up, and a running total over the team's days answers every
game of the day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoopline.functions.dates import SECONDS_PER_DAY
from hoopline.plans import sql_text
from hoopline.plans.games import typed_games
from hoopline.sources.tables import RawInputs

GAME = ["game_id", "game_date_est", "home_team_id", "visitor_team_id"]
RECENT_DAYS = 30
TOTALS = ["known_games", "known_wins", "recent_games", "recent_margins"]


def sides(games: DataFrame, *carried: str) -> DataFrame:
    """A row per game and side: ``is_home, team_id, opponent_id`` beside the game and ``carried`` columns."""
    side = F.explode(F.array(*[
        F.struct(F.lit(home).alias("is_home"), F.col(own).alias("team_id"), F.col(other).alias("opponent_id"))
        for home, own, other in ((True, "home_team_id", "visitor_team_id"), (False, "visitor_team_id", "home_team_id"))]))
    return (games.select("game_id", F.col("game_date_est").alias("game_date"), side.alias("s"), *carried)
            .select("game_id", "game_date", "s.*", *carried).where("team_id is not null"))


def daily_changes(games: DataFrame, recent_days: int = RECENT_DAYS) -> DataFrame:
    """Per team and day, by how much its known and recent results change: ``team_id, day`` and the totals."""
    results = (typed_games(games, "ingested_at").where("pts_home is not null and pts_away is not null")
               .groupBy(*GAME, "pts_home", "pts_away").agg(F.min(F.unix_micros("ingested_at")).alias("arrived")))
    margin = F.when(F.col("is_home"), F.col("pts_home") - F.col("pts_away")).otherwise(F.col("pts_away") - F.col("pts_home"))
    arrival_day = F.date_from_unix_date(F.floor(F.col("arrived") / (SECONDS_PER_DAY * 1_000_000)).cast("int"))
    known = sides(results, "pts_home", "pts_away", "arrived").select(
        "team_id", margin.alias("margin"), F.date_add(F.greatest("game_date", arrival_day), 1).alias("from_day"),
        F.date_add("game_date", recent_days + 1).alias("until_day"))
    still_recent = F.col("from_day") < F.col("until_day")
    change = F.explode(F.array(
        F.struct(F.col("from_day").alias("day"), F.lit(1).alias("known_games"), (F.col("margin") > 0).cast("int").alias("known_wins"),
                 still_recent.cast("int").alias("recent_games"), F.when(still_recent, F.col("margin")).otherwise(0).alias("recent_margins")),
        F.struct(F.col("until_day").alias("day"), F.lit(0).alias("known_games"), F.lit(0).alias("known_wins"),
                 (-still_recent.cast("int")).alias("recent_games"), F.when(still_recent, -F.col("margin")).otherwise(0).alias("recent_margins"))))
    return (known.select("team_id", change.alias("c")).select("team_id", "c.*")
            .groupBy("team_id", "day").agg(*[F.sum(t).alias(t) for t in TOTALS]))


def pregame_form(games: DataFrame) -> DataFrame:
    """Every game and side with its team's record and recent form as known when the day began.

    Games without a date have no earlier results.
    """
    asked = sides(typed_games(games).select(*GAME).distinct())
    days = asked.select("team_id", F.col("game_date").alias("day"), *[F.lit(0).cast("bigint").alias(t) for t in TOTALS]).distinct()
    changes = daily_changes(games).unionByName(days).groupBy("team_id", "day").agg(*[F.sum(t).alias(t) for t in TOTALS])
    # One row per team and calendar day, however many games there are.
    so_far = Window.partitionBy("team_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    form = changes.where("day is not null").select(
        "team_id", F.col("day").alias("game_date"), *[F.sum(t).over(so_far).alias(t) for t in TOTALS])
    zero = F.lit(0).cast("bigint")
    return asked.join(form, ["team_id", "game_date"], "left").select(
        "game_id", "game_date", "is_home", "team_id", "opponent_id",
        F.coalesce("known_games", zero).alias("known_games"), F.coalesce("known_wins", zero).alias("known_wins"),
        F.try_divide(F.col("known_wins"), F.col("known_games")).alias("win_pct"),
        F.coalesce("recent_games", zero).alias("recent_games"),
        F.try_divide(F.col("recent_margins"), F.col("recent_games")).alias("recent_margin"))


def pregame_team_form(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each team's record and form before every game of a raw load."""
    return pregame_form(RawInputs(spark, source_dir).games)


# The same result stated in SQL over the raw tables, for comparison in tests.

PREGAME_FORM_SQL = f"""
WITH typed AS (
  SELECT game_id, TRY_CAST(game_date_est AS DATE) AS game_date, home_team_id, visitor_team_id, ingested_at,
         {sql_text.decimal_int(sql_text.missing_to_null('pts_home'))} AS pts_home,
         {sql_text.decimal_int(sql_text.missing_to_null('pts_away'))} AS pts_away
  FROM games),
sides AS (
  SELECT *, true AS is_home, home_team_id AS team_id, visitor_team_id AS opponent_id, pts_home - pts_away AS margin FROM typed
  UNION ALL
  SELECT *, false, visitor_team_id, home_team_id, pts_away - pts_home FROM typed),
asked AS (SELECT DISTINCT game_id, game_date, is_home, team_id, opponent_id FROM sides WHERE team_id IS NOT NULL),
results AS (
  SELECT game_id, game_date, is_home, team_id, opponent_id, pts_home, pts_away, margin, min(epoch_us(ingested_at)) AS arrived
  FROM sides WHERE pts_home IS NOT NULL AND pts_away IS NOT NULL GROUP BY ALL)
SELECT a.game_id, a.game_date, a.is_home, a.team_id, a.opponent_id, count(r.margin) AS known_games,
       count(*) FILTER (WHERE r.margin > 0) AS known_wins,
       count(*) FILTER (WHERE r.margin > 0) / nullif(count(r.margin), 0) AS win_pct,
       count(*) FILTER (WHERE r.game_date >= a.game_date - {RECENT_DAYS}) AS recent_games,
       avg(r.margin) FILTER (WHERE r.game_date >= a.game_date - {RECENT_DAYS}) AS recent_margin
FROM asked a LEFT JOIN results r ON r.team_id = a.team_id AND r.game_date < a.game_date
  AND r.arrived < epoch_us(CAST(a.game_date AS TIMESTAMP))
GROUP BY ALL"""
