"""How season statistics change: from year to year, by late box scores, and when the calendar grows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.functions.numbers import round_half_even
from hoopline.operators.joins import range_join
from hoopline.plans import sql_text
from hoopline.plans.box_scores import build_player_games
from hoopline.plans.games import GAME_TABLE_COLUMNS, build_games, clean_teams
from hoopline.plans.incremental import rows_until
from hoopline.plans.player_analytics import player_season_totals_all_teams
from hoopline.plans.player_analytics_sql import SEASON_TOTALS_ALL_TEAMS_SQL
from hoopline.plans.players import build_players
from hoopline.plans.season_stats import SEASON_KEYS, season_stats
from hoopline.schemas import SEASON_STATS_COLUMNS
from hoopline.session import written
from hoopline.sources.tables import RawInputs

CUTOFF = "2021-01-01T00:00:00+00:00"
LABEL = ["season", "season_type"]


def scoring_improvement(totals: DataFrame) -> DataFrame:
    """Each player's regular-season scoring beside that of the year before.

    ``totals`` has a row per player, season and type.  A season without one
    for the year before gives no row.
    """
    regular = totals.where((F.col("season_type") == "regular") & F.col("season").rlike("^[0-9]{4}$")).select(
        "player_id", "season", "games", "pts_per_game", F.col("season").cast("int").alias("year"))
    before = regular.select("player_id", (F.col("year") + 1).alias("year"), F.col("games").alias("previous_games"),
                            F.col("pts_per_game").alias("previous_pts_per_game"))
    change = round_half_even(F.col("pts_per_game") - F.col("previous_pts_per_game"), 1)
    return regular.join(before, ["player_id", "year"]).select(
        "player_id", "season", "games", "previous_games", "pts_per_game", "previous_pts_per_game", change.alias("change"))


def change_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows of two versions of the season statistics that differ or that only one of them has.

    Both versions are brought together by one grouping on the key, where
    NULLs are equal, so neither has to be joined with the other.
    """
    values = [c for c in SEASON_STATS_COLUMNS if c not in SEASON_KEYS]

    def side(df: DataFrame, own: str, other: str) -> DataFrame:
        packed = F.struct(*values)
        return df.select(*SEASON_KEYS, packed.alias(own), F.when(F.lit(False), packed).alias(other))

    both = (side(before, "b", "a").unionByName(side(after, "a", "b")).groupBy(*SEASON_KEYS)
            .agg(F.first("b", ignorenulls=True).alias("b"), F.first("a", ignorenulls=True).alias("a")))
    change = F.when(F.col("b").isNull(), "added").when(F.col("a").isNull(), "removed").otherwise("changed")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in sorted(values)]))
    return (both.where(~F.col("a").eqNullSafe(F.col("b")))
            .select(*SEASON_KEYS, change.alias("change"),
                    F.when(change == "changed", differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
                    F.col("b.pts").alias("pts_before"), F.col("a.pts").alias("pts_after")))


@dataclass(frozen=True)
class LabelledTables:
    """The tables that depend on the season calendar, and the calendar."""

    seasons: DataFrame
    games: DataFrame
    season_stats: DataFrame

    def written(self) -> LabelledTables:
        """Writes the three tables into the shared folder and reads them back."""
        return LabelledTables(written(self.seasons, "seasons"), written(self.games, "games"),
                              written(self.season_stats, "season-stats"))


def extend_calendar(tables: LabelledTables, periods: DataFrame, player_games: DataFrame, teams: DataFrame) -> LabelledTables:
    """The tables after ``periods`` were added to the calendar.

    Only games inside an added period are labelled anew: they gain its label
    and lose a NULL one.  Season statistics are computed anew for the added
    labels and for games without any; all others are kept.  Periods that the
    calendar already has change nothing.
    """
    added = periods.select(*tables.seasons.columns).subtract(tables.seasons)
    row = [c for c in GAME_TABLE_COLUMNS if c not in LABEL]
    gained = range_join(tables.games.select(*row).distinct(), added, "game_date_est", "season_start", "season_end",
                        LABEL).where("season is not null")
    found = gained.select(*[F.col(c).alias(f"_{c}") for c in row]).distinct()
    same = F.lit(True)
    for c in row:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    unlabelled = tables.games.where("season is null").join(found, same, "left_anti")
    games = (tables.games.where("season is not null").unionByName(unlabelled)
             .unionByName(gained).select(*GAME_TABLE_COLUMNS).distinct())

    labels = added.select(*LABEL).distinct()
    unnamed = labels.limit(1).select(*[F.lit(None).cast("string").alias(c) for c in LABEL])
    touched = labels.union(unnamed).select(*[F.col(c).alias(f"_{c}") for c in LABEL])
    in_touched = F.col("season").eqNullSafe(F.col("_season")) & F.col("season_type").eqNullSafe(F.col("_season_type"))
    stats = (tables.season_stats.join(touched, in_touched, "left_anti")
             .unionByName(season_stats(player_games, games, teams).join(touched, in_touched, "left_semi")))
    return LabelledTables(tables.seasons.unionByName(added), games, stats.select(*SEASON_STATS_COLUMNS))


# Jobs over a folder of raw inputs.


def player_scoring_improvement(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each player's regular-season scoring changed from one season to the next."""
    return scoring_improvement(player_season_totals_all_teams(spark, source_dir))


def season_stats_change_report(spark: SparkSession, source_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Season statistics that box scores arriving after ``cutoff`` changed, added or removed."""
    t = RawInputs(spark, source_dir)
    players, games, teams = build_players(t.player_ids, t.player_responses), build_games(t.games, t.seasons), clean_teams(t.teams)
    before, after = (season_stats(build_player_games(rows, t.corrections, players), games, teams)
                     for rows in (rows_until(t.game_details, cutoff), t.game_details))
    return change_report(before, after)


# The same results stated in SQL over the raw tables, for comparison in tests.

SCORING_IMPROVEMENT_SQL = f"""
WITH regular AS (
  SELECT * FROM ({SEASON_TOTALS_ALL_TEAMS_SQL})
  WHERE season_type = 'regular' AND regexp_full_match(season, '[0-9]{{4}}'))
SELECT a.player_id, a.season, a.games, b.games AS previous_games, a.pts_per_game,
       b.pts_per_game AS previous_pts_per_game, {sql_text.half_even('a.pts_per_game - b.pts_per_game', 1)} AS change
FROM regular a JOIN regular b ON a.player_id = b.player_id AND CAST(a.season AS INTEGER) = CAST(b.season AS INTEGER) + 1"""
