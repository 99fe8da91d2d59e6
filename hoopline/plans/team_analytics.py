"""Team and league analytics over the game table and the clean box scores.

A game row counts once for each side: the two sides are unpivoted with a
narrow ``explode`` (no shuffle) and then aggregated per team, so every
report is one partial-plus-final aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.functions.dates import month_text
from hoopline.functions.numbers import decimal_to_int, round_half_even
from hoopline.functions.text import null_if_missing
from hoopline.plans.box_scores import build_player_games_unprofiled, player_games_from
from hoopline.plans.games import build_games, scored_games
from hoopline.plans.season_stats import with_periods
from hoopline.sources.tables import RawInputs

TEAM_SUM_COLUMNS = ["pts", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb", "ast",
                    "stl", "blk", "tos", "pf"]


def team_sides(game_rows: DataFrame, keep: list[str]) -> DataFrame:
    """Each game row once per side: ``keep`` columns plus ``team_id, points_for, points_against``."""
    sides = F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("pts_home").alias("points_for"),
                 F.col("pts_away").alias("points_against")),
        F.struct(F.col("visitor_team_id").alias("team_id"), F.col("pts_away").alias("points_for"),
                 F.col("pts_home").alias("points_against")),
    )
    return game_rows.select(*keep, F.explode(sides).alias("s")).select(*keep, "s.*")


def _both_scores() -> Column:
    return F.col("pts_home").isNotNull() & F.col("pts_away").isNotNull()


def standings(game_table: DataFrame) -> DataFrame:
    """Wins, losses and win percentage per team in each labelled season period."""
    rows = game_table.where(F.col("season").isNotNull() & _both_scores())
    sides = team_sides(rows, ["season", "season_type"])
    agg = sides.groupBy("season", "season_type", "team_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("points_for") > F.col("points_against")).alias("wins"),
        F.count_if(F.col("points_for") < F.col("points_against")).alias("losses"),
    )
    return agg.select("season", "season_type", "team_id", "games", "wins", "losses",
                      round_half_even(F.col("wins") / F.col("games"), 3).alias("win_pct"))


def scoring_by_season(game_table: DataFrame) -> DataFrame:
    """Points scored and allowed per game for each team in each labelled season period."""
    rows = game_table.where(F.col("season").isNotNull() & _both_scores())
    sides = team_sides(rows, ["season", "season_type"])
    agg = sides.groupBy("season", "season_type", "team_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("points_for").cast("bigint").alias("points_for"),
        F.sum("points_against").cast("bigint").alias("points_against"),
    )
    return agg.select("*", (F.col("points_for") / F.col("games")).alias("avg_for"),
                      (F.col("points_against") / F.col("games")).alias("avg_against"))


def home_advantage(game_table: DataFrame) -> DataFrame:
    """Home win rate and mean home margin per season period (unlabelled games as one group)."""
    agg = game_table.where(_both_scores()).groupBy("season", "season_type").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("pts_home") > F.col("pts_away")).alias("home_wins"),
        F.avg(F.col("pts_home") - F.col("pts_away")).alias("mean_margin"),
    )
    return agg.select("season", "season_type", "games", "home_wins",
                      (F.col("home_wins") / F.col("games")).alias("home_win_rate"), "mean_margin")


def head_to_head(game_table: DataFrame) -> DataFrame:
    """All-time record of every pair of teams that met, whoever was at home.

    Games that lack a team's id are left out.
    """
    g = scored_games(game_table).where(F.col("home_team_id").isNotNull() & F.col("visitor_team_id").isNotNull())
    home_is_a = F.col("home_team_id") <= F.col("visitor_team_id")
    a_pts = F.when(home_is_a, F.col("pts_home")).otherwise(F.col("pts_away"))
    b_pts = F.when(home_is_a, F.col("pts_away")).otherwise(F.col("pts_home"))
    pairs = g.select(
        F.least("home_team_id", "visitor_team_id").alias("team_a"),
        F.greatest("home_team_id", "visitor_team_id").alias("team_b"),
        a_pts.alias("a"), b_pts.alias("b"),
    )
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("a") > F.col("b")).alias("team_a_wins"),
        F.count_if(F.col("a") < F.col("b")).alias("team_b_wins"),
        F.sum("a").cast("bigint").alias("team_a_points"),
        F.sum("b").cast("bigint").alias("team_b_points"),
    )


def scoring_by_month(game_table: DataFrame) -> DataFrame:
    """Games and mean combined points per calendar month."""
    g = (game_table.where(_both_scores())
         .select("game_id", "game_date_est", "pts_home", "pts_away").distinct())
    return g.groupBy(month_text("game_date_est").alias("month")).agg(
        F.count(F.lit(1)).alias("games"),
        F.avg(F.col("pts_home") + F.col("pts_away")).alias("avg_total_points"),
    )


def unlabelled_by_month(game_table: DataFrame) -> DataFrame:
    """Distinct games outside every calendar period, per month."""
    return (game_table.where(F.col("season").isNull())
            .groupBy(month_text("game_date_est").alias("month"))
            .agg(F.count_distinct("game_id").alias("games")))


def game_totals(player_games: DataFrame) -> DataFrame:
    """Team box-score totals per game, summed from the clean player rows (NULL as 0)."""
    agg = player_games.groupBy("game_id", "team_id").agg(
        F.count(F.lit(1)).alias("players"),
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c) for c in TEAM_SUM_COLUMNS],
    )
    return agg.select("*", F.when(F.col("fga") != 0, F.col("fgm") / F.col("fga")).alias("fg_pct"))


def total_mismatches(games: DataFrame, box_rows: DataFrame) -> DataFrame:
    """Sides whose feed point total differs from the sum of their box-score points."""
    box = box_rows.groupBy("game_id", "team_id").agg(
        F.sum(F.coalesce(F.col("pts"), F.lit(0))).cast("bigint").alias("box_points"))
    feed = games.select(
        "game_id", "home_team_id", "visitor_team_id",
        decimal_to_int(null_if_missing(F.col("pts_home"))).alias("pts_home"),
        decimal_to_int(null_if_missing(F.col("pts_away"))).alias("pts_away"),
    ).distinct()
    sides = F.array(
        F.struct(F.lit("home").alias("side"), F.col("home_team_id").alias("team_id"),
                 F.col("pts_home").alias("team_points")),
        F.struct(F.lit("away").alias("side"), F.col("visitor_team_id").alias("team_id"),
                 F.col("pts_away").alias("team_points")),
    )
    s = feed.select("game_id", F.explode(sides).alias("s")).select("game_id", "s.*")
    s = s.where(F.col("team_points").isNotNull())
    joined = s.join(box, ["game_id", "team_id"], "left")
    return joined.select(
        "game_id", "side", "team_id", "team_points",
        F.coalesce(F.col("box_points"), F.lit(0)).cast("bigint").alias("box_points"),
    ).where(F.col("team_points") != F.col("box_points"))


def roster_sizes(rows_with_periods: DataFrame) -> DataFrame:
    """Distinct players, and distinct players who played, per team and labelled period."""
    rows = rows_with_periods.where(F.col("season").isNotNull())
    return rows.groupBy("team_id", "season", "season_type").agg(
        F.count_distinct("player_id").alias("players"),
        F.count_distinct(F.when(F.col("min").isNotNull(), F.col("player_id"))).alias("players_who_played"),
    )


def abbreviation_mismatches(details: DataFrame, teams: DataFrame) -> DataFrame:
    """Box-score rows whose team abbreviation differs from the team table's (exact comparison)."""
    t = teams.select("team_id", F.col("abbreviation").alias("expected"))
    rows = details.select("team_id", "team_abbreviation").join(t, "team_id", "inner")
    rows = rows.where(~F.col("team_abbreviation").eqNullSafe(F.col("expected")))
    return rows.groupBy("team_id", "team_abbreviation", "expected").agg(F.count(F.lit(1)).alias("rows"))


# Jobs over a folder of raw inputs.


def _game_table(spark: SparkSession, source_dir: str) -> DataFrame:
    t = RawInputs(spark, source_dir)
    return build_games(t.games, t.seasons)


def team_season_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    return standings(_game_table(spark, source_dir))


def team_scoring_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    return scoring_by_season(_game_table(spark, source_dir))


def home_court_advantage(spark: SparkSession, source_dir: str) -> DataFrame:
    return home_advantage(_game_table(spark, source_dir))


def head_to_head_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return head_to_head(_game_table(spark, source_dir))


def league_scoring_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return scoring_by_month(_game_table(spark, source_dir))


def unlabelled_games_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return unlabelled_by_month(_game_table(spark, source_dir))


def team_game_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return game_totals(player_games_from(RawInputs(spark, source_dir)))


def team_total_vs_box_score_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    t = RawInputs(spark, source_dir)
    return total_mismatches(t.games, build_player_games_unprofiled(t.game_details, t.corrections))


def roster_sizes_by_team_season(spark: SparkSession, source_dir: str) -> DataFrame:
    t = RawInputs(spark, source_dir)
    return roster_sizes(with_periods(player_games_from(t), build_games(t.games, t.seasons)))


def team_abbreviation_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    t = RawInputs(spark, source_dir)
    return abbreviation_mismatches(t.game_details, t.teams)
