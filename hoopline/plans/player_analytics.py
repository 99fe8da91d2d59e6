"""Player analytics over the clean box scores, the game table and the player dimension.

Streaks and rolling means order each player's games in blocks; everything
else is a partial-plus-final aggregation.  Where a join meets an aggregate, the larger side is
aggregated first so the join sees one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.functions.dates import hours_after_midnight_utc
from hoopline.functions.numbers import leading_number, round_half_even
from hoopline.functions.text import is_missing
from hoopline.operators.aggregates import top_k_per_group
from hoopline.operators.running import moving, with_running_totals
from hoopline.plans.box_scores import player_games_from
from hoopline.plans.games import build_games, feed_game_dates, game_dates
from hoopline.plans.players import build_players
from hoopline.plans.season_stats import with_periods
from hoopline.schemas import BOX_SCORE_COLUMNS
from hoopline.session import materialize, written
from hoopline.sources.tables import RawInputs

CAREER_SUMS = ["pts", "reb", "ast", "stl", "blk", "fgm", "fga", "fg3m", "ftm", "fta"]
# The categories of a double-double and a triple-double.
DOUBLE_CATEGORIES = ["pts", "reb", "ast", "stl", "blk"]


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0))


def game_sides(game_table: DataFrame) -> DataFrame:
    """One row per game: date and teams from its earliest-dated (then smallest home id) row."""
    pick = game_table.groupBy("game_id").agg(
        F.min(F.struct("game_date_est", "home_team_id", "visitor_team_id")).alias("g"))
    return pick.select("game_id", F.col("g.game_date_est").alias("game_date"),
                       F.col("g.home_team_id").alias("home_team_id"),
                       F.col("g.visitor_team_id").alias("visitor_team_id"))


def game_log(player_games: DataFrame, game_table: DataFrame) -> DataFrame:
    """Every clean row with its date, home or away flag and opponent."""
    rows = player_games.select("player_id", "game_id", "team_id", "min", "pts", "reb", "ast")
    j = rows.join(game_sides(game_table), "game_id", "left")
    home = F.col("team_id") == F.col("home_team_id")
    away = F.col("team_id") == F.col("visitor_team_id")
    return j.select(
        "player_id", "game_id", "game_date", "team_id",
        F.when(home, F.lit(True)).when(away, F.lit(False)).alias("is_home"),
        F.when(home, F.col("visitor_team_id")).when(away, F.col("home_team_id")).alias("opponent_id"),
        "min", "pts", "reb", "ast",
    )


def vs_opponent(log: DataFrame) -> DataFrame:
    """Games and points per game of each player against each opponent."""
    agg = log.where(F.col("opponent_id").isNotNull()).groupBy("player_id", "opponent_id").agg(
        F.count(F.lit(1)).alias("games"), F.sum(_zero("pts")).cast("bigint").alias("points"))
    return agg.select("*", (F.col("points") / F.col("games")).alias("pts_per_game"))


def season_totals_all_teams(rows_with_periods: DataFrame) -> DataFrame:
    """Per player and season period, over all teams: teams, games, points and points per game."""
    agg = rows_with_periods.groupBy("player_id", "season", "season_type").agg(
        F.count_distinct("team_id").alias("teams"),
        F.count(F.lit(1)).alias("games"),
        F.sum(_zero("pts")).cast("bigint").alias("points"),
    )
    return agg.select("*", round_half_even(F.col("points") / F.col("games"), 1).alias("pts_per_game"))


def career_totals(player_games: DataFrame) -> DataFrame:
    """Career totals per player over every clean row."""
    return player_games.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("min").isNotNull()).alias("games_played"),
        F.sum(F.coalesce(leading_number("min"), F.lit(0.0))).alias("minutes"),
        *[F.sum(_zero(c)).cast("bigint").alias(c) for c in CAREER_SUMS],
    )


def dated_rows(player_games: DataFrame, game_table: DataFrame, how: str = "inner") -> DataFrame:
    """Clean rows with ``game_date``, the earliest date of their game in the game table."""
    return player_games.join(game_dates(game_table), "game_id", how)


def best_games(player_games: DataFrame, game_table: DataFrame, k: int = 3) -> DataFrame:
    """Each player's ``k`` highest-scoring games with their dates."""
    rows = dated_rows(player_games.where(F.col("pts").isNotNull()), game_table, "left")
    ranked = top_k_per_group(
        rows, ["player_id"],
        [F.desc("pts"), F.asc_nulls_last("game_date"), F.asc("game_id"), F.asc("team_id")], k,
    )
    return ranked.select("player_id", F.col("rank").cast("int"), "game_id", "game_date", "pts")


def doubles(rows_with_periods: DataFrame) -> DataFrame:
    """Double-doubles and triple-doubles per player and season period."""
    tens = sum(F.when(F.col(c) >= 10, F.lit(1)).otherwise(F.lit(0)) for c in DOUBLE_CATEGORIES)
    rows = rows_with_periods.select("player_id", "season", "season_type", tens.alias("tens"))
    return rows.groupBy("player_id", "season", "season_type").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("tens") >= 2).alias("double_doubles"),
        F.count_if(F.col("tens") >= 3).alias("triple_doubles"),
    )


def traded_players(rows_with_periods: DataFrame) -> DataFrame:
    """Players who appeared for two or more teams within one labelled season period.

    The distinct (player, period, team) rows are formed first, so each
    player's list holds at most one entry per team.
    """
    keys = (rows_with_periods.where(F.col("season").isNotNull())
            .select("player_id", "season", "season_type", "team_id").distinct())
    agg = keys.groupBy("player_id", "season", "season_type").agg(
        F.count(F.lit(1)).alias("teams"), F.array_sort(F.collect_list("team_id")).alias("team_ids"))
    return agg.where(F.col("teams") >= 2)


def games_played(rows_with_periods: DataFrame) -> DataFrame:
    """Games listed, games played and starts per player, team and season period."""
    return rows_with_periods.groupBy("player_id", "team_id", "season", "season_type").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("min").isNotNull()).alias("games_played"),
        F.count_if(F.col("start_position").isNotNull()).alias("starts"),
    )


def starters_bench(rows_with_periods: DataFrame) -> DataFrame:
    """Rows, mean minutes and mean points of starters and bench players per season period."""
    role = F.when(F.col("start_position").isNotNull(), F.lit("starter")).otherwise(F.lit("bench"))
    return rows_with_periods.groupBy("season", "season_type", role.alias("role")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.coalesce(leading_number("min"), F.lit(0.0))).alias("avg_minutes"),
        F.avg(_zero("pts")).alias("avg_points"),
    )


def _player_order():
    return [F.asc("game_date"), F.asc("game_id"), F.desc_nulls_last("pts"), F.asc("team_id")]


def _numbered(player_games: DataFrame, game_table: DataFrame, totals: dict[str, Column]) -> DataFrame:
    """Dated rows with their place ``rn`` in the player's games and other running totals, ordered month by month."""
    rows = dated_rows(player_games.select("player_id", "game_id", "team_id", "pts"), game_table)
    return with_running_totals(rows, "player_id", F.trunc("game_date", "month"), _player_order(), {"rn": F.lit(1), **totals})


def scoring_streaks_of(player_games: DataFrame, game_table: DataFrame, threshold: int = 20) -> DataFrame:
    """Each player's longest run of consecutive games with ``threshold`` or more points.

    Games of one run have the same number of other games before them; the
    longest run (earliest on ties) is then picked with a partial aggregation.
    """
    good = F.coalesce(F.col("pts") >= threshold, F.lit(False))
    marked = _numbered(player_games, game_table, {"island": F.when(good, F.lit(0)).otherwise(F.lit(1))}).withColumn("good", good)
    runs = marked.where("good").groupBy("player_id", "island").agg(
        F.count(F.lit(1)).alias("length"), F.min(F.struct("rn", "game_id")).alias("first"))
    best = runs.groupBy("player_id").agg(
        F.max(F.struct(F.col("length"), (-F.col("first.rn")).alias("neg_rn"),
                       F.col("first.game_id").alias("game_id"))).alias("b"))
    players = marked.select("player_id").distinct()
    out = players.join(best, "player_id", "left")
    return out.select(
        "player_id",
        F.coalesce(F.col("b.length"), F.lit(0)).cast("int").alias("longest_streak"),
        F.col("b.game_id").alias("streak_start_game_id"),
    )


def rolling_scoring(player_games: DataFrame, game_table: DataFrame, window_games: int = 10) -> DataFrame:
    """For every dated player game, the mean points over it and the nine games before it."""
    return moving(_numbered(player_games, game_table, {}), "player_id", "rn", window_games, {
        "games_in_window": F.count(F.lit(1)), "rolling_pts": F.avg(_zero("pts")),
    }).select("player_id", "game_id", "game_date", F.col("games_in_window").cast("int").alias("games_in_window"), "rolling_pts")


def draft_class(players: DataFrame, player_games: DataFrame) -> DataFrame:
    """Points per game by draft year; box scores are summed per player before the join."""
    per_player = player_games.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("games"), F.sum(_zero("pts")).alias("points"))
    j = per_player.join(players.select("player_id", "draft_year"), "player_id", "inner")
    agg = j.groupBy("draft_year").agg(
        F.count(F.lit(1)).alias("players"), F.sum("games").cast("bigint").alias("games"),
        F.sum("points").alias("points"))
    return agg.select("draft_year", "players", "games", (F.col("points") / F.col("games")).alias("pts_per_game"))


def name_variants(details: DataFrame) -> DataFrame:
    """Players whose trimmed name is spelled more than one way, with the sorted spellings."""
    trimmed = F.regexp_replace(F.col("player_name"), r"^\s+|\s+$", "")
    names = details.select("player_id", trimmed.alias("name")).distinct()
    agg = names.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("variants"), F.array_sort(F.collect_list("name")).alias("names"))
    return agg.where(F.col("variants") >= 2)


def did_not_play(details: DataFrame) -> DataFrame:
    """How often each comment occurs among distinct rows without minutes."""
    rows = details.select(*BOX_SCORE_COLUMNS).distinct().where(is_missing("min"))
    return rows.groupBy("comment").agg(F.count(F.lit(1)).alias("rows"))


def late_arrivals(details: DataFrame, games: DataFrame, max_days: int = 7) -> DataFrame:
    """Per game: rows that arrived more than ``max_days`` after the game date, and the longest delay."""
    dates = feed_game_dates(games)
    rows = details.select("game_id", "ingested_at").join(dates, "game_id", "inner")
    delay = hours_after_midnight_utc("ingested_at", "game_date")
    agg = rows.groupBy("game_id").agg(
        F.count_if(delay > max_days * 24).alias("late_rows"), F.max(delay).alias("max_delay_hours"))
    return agg.where(F.col("late_rows") > 0)


def quarantine(details: DataFrame, players: DataFrame, games: DataFrame, teams: DataFrame) -> DataFrame:
    """Every raw row with the first reason that rejects it, or NULL when it is accepted."""
    def marker(df: DataFrame, key: str, name: str) -> DataFrame:
        return df.select(key).where(F.col(key).isNotNull()).distinct().withColumn(name, F.lit(True))

    rows = details.select("game_id", "player_id", "team_id", "ingested_at", "min", "fgm", "fga",
                          "fg3m", "fg3a", "ftm", "fta")
    rows = rows.join(marker(players, "player_id", "_known_player"), "player_id", "left")
    rows = rows.join(marker(games, "game_id", "_known_game"), "game_id", "left")
    rows = rows.join(marker(teams, "team_id", "_known_team"), "team_id", "left")

    def num(c: str):
        return F.regexp_extract(F.col(c), r"^\s*([+-]?(?:\d+\.?\d*|\.\d+))\s*$", 1).try_cast("double")

    over = F.lit(False)
    for made, att in [("fgm", "fga"), ("fg3m", "fg3a"), ("ftm", "fta")]:
        over = over | F.coalesce(num(made) > num(att), F.lit(False))
    bad_minutes = ~is_missing("min") & ~F.col("min").rlike(r"^\s*\d")
    reason = (
        F.when(F.col("_known_player").isNull(), F.lit("unknown_player"))
        .when(F.col("_known_game").isNull(), F.lit("unknown_game"))
        .when(F.col("_known_team").isNull(), F.lit("unknown_team"))
        .when(bad_minutes, F.lit("bad_minutes"))
        .when(over, F.lit("made_over_attempted"))
    )
    return rows.select("game_id", "player_id", "team_id", "ingested_at", reason.alias("reason"))


def write_quarantine(split: DataFrame) -> DataFrame:
    """Writes accepted and quarantined rows as two tables into the shared folder and returns the rows of both."""
    split = materialize(split)
    accepted = written(split.where("reason is null").drop("reason"), "accepted-box-scores")
    quarantined = written(split.where("reason is not null"), "quarantined-box-scores")
    return accepted.withColumn("reason", F.lit(None).cast("string")).unionByName(quarantined)


# Jobs over a folder of raw inputs.


def _with_periods(t: RawInputs) -> DataFrame:
    return with_periods(player_games_from(t), build_games(t.games, t.seasons))


def player_game_log(spark: SparkSession, source_dir: str) -> DataFrame:
    t = RawInputs(spark, source_dir)
    return game_log(player_games_from(t), build_games(t.games, t.seasons))


def player_vs_opponent_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    return vs_opponent(player_game_log(spark, source_dir))


def player_season_totals_all_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    return season_totals_all_teams(_with_periods(RawInputs(spark, source_dir)))


def player_career_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return career_totals(player_games_from(RawInputs(spark, source_dir)))


def player_best_scoring_games(spark: SparkSession, source_dir: str) -> DataFrame:
    t = RawInputs(spark, source_dir)
    return best_games(player_games_from(t), build_games(t.games, t.seasons))


def double_and_triple_doubles(spark: SparkSession, source_dir: str) -> DataFrame:
    return doubles(_with_periods(RawInputs(spark, source_dir)))


def traded_players_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    return traded_players(_with_periods(RawInputs(spark, source_dir)))


def player_games_played(spark: SparkSession, source_dir: str) -> DataFrame:
    return games_played(_with_periods(RawInputs(spark, source_dir)))


def starters_vs_bench(spark: SparkSession, source_dir: str) -> DataFrame:
    return starters_bench(_with_periods(RawInputs(spark, source_dir)))


def scoring_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    t = RawInputs(spark, source_dir)
    return scoring_streaks_of(player_games_from(t), build_games(t.games, t.seasons))


def rolling_ten_game_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    t = RawInputs(spark, source_dir)
    return rolling_scoring(player_games_from(t), build_games(t.games, t.seasons))


def draft_class_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    t = RawInputs(spark, source_dir)
    return draft_class(build_players(t.player_ids, t.player_responses), player_games_from(t))


def player_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return name_variants(RawInputs(spark, source_dir).game_details)


def did_not_play_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    return did_not_play(RawInputs(spark, source_dir).game_details)


def late_box_score_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    t = RawInputs(spark, source_dir)
    return late_arrivals(t.game_details, t.games)


def quarantine_bad_box_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Splits raw box scores into accepted and quarantined rows, written apart."""
    t = RawInputs(spark, source_dir)
    return write_quarantine(quarantine(t.game_details, build_players(t.player_ids, t.player_responses), t.games, t.teams))
