"""Dimension and game tables: clean teams, the season calendar and typed, labelled games.

A game's season comes from the calendar, never from the feed's own season
column: its date is matched to every period whose inclusive date range
contains it.  A game outside every period keeps a NULL season, and a date
inside two overlapping periods yields one row per period (the key check
reports it; no period is picked).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.functions.dates import as_date
from hoopline.functions.numbers import decimal_to_int
from hoopline.functions.text import null_if_empty, null_if_missing
from hoopline.operators.aggregates import distinct_rows, most_repeated_keys, preview
from hoopline.operators.joins import range_join
from hoopline.plans import sql_text
from hoopline.session import written
from hoopline.sources.tables import RawInputs

GAME_TABLE_COLUMNS = ["game_id", "game_date_est", "home_team_id", "visitor_team_id", "pts_home",
                      "pts_away", "home_team_wins", "season", "season_type"]

# Columns that identify one scored game, whatever its labels.
SCORED_GAME_COLUMNS = ["game_id", "game_date_est", "home_team_id", "visitor_team_id", "pts_home",
                       "pts_away"]


def clean_teams(teams: DataFrame) -> DataFrame:
    """Drops the league id and turns an empty arena capacity into NULL; nothing else changes."""
    return teams.drop("league_id").withColumn("arena_capacity", null_if_empty(F.col("arena_capacity")))


def calendar(seasons: DataFrame) -> DataFrame:
    """Typed period rows, each flagged ``valid`` when both dates exist and are in order."""
    start = F.col("season_start").cast("date")
    end = F.col("season_end").cast("date")
    return seasons.select(
        "season",
        "season_type",
        start.alias("season_start"),
        end.alias("season_end"),
        F.coalesce(start <= end, F.lit(False)).alias("valid"),
    )


def label_games(games: DataFrame, seasons: DataFrame) -> DataFrame:
    """Each game row (copies kept) with every period containing its date, or NULLs."""
    g = games.select("game_id", as_date("game_date_est").alias("game_date"))
    periods = seasons.select("season", "season_type",
                             F.col("season_start").cast("date").alias("season_start"),
                             F.col("season_end").cast("date").alias("season_end"))
    return range_join(g, periods, "game_date", "season_start", "season_end", ["season", "season_type"])


def typed_games(games: DataFrame, *carried: str) -> DataFrame:
    """The feed's games with dates and integer scores, and the ``carried`` columns as they are."""
    return games.select(
        "game_id",
        as_date("game_date_est").alias("game_date_est"),
        "home_team_id",
        "visitor_team_id",
        decimal_to_int(null_if_missing(F.col("pts_home"))).alias("pts_home"),
        decimal_to_int(null_if_missing(F.col("pts_away"))).alias("pts_away"),
        "home_team_wins",
        *carried,
    )


def build_games(games: DataFrame, seasons: DataFrame) -> DataFrame:
    """Typed game rows labelled by the calendar; rows equal in all nine columns appear once.

    Scores such as ``'112.0'`` become integers and a missing score (NULL,
    ``''`` or ``'None'``) becomes NULL.  The feed's season column and the
    arrival time play no part.
    """
    periods = seasons.select("season", "season_type",
                             F.col("season_start").cast("date").alias("season_start"),
                             F.col("season_end").cast("date").alias("season_end"))
    labelled = range_join(typed_games(games), periods, "game_date_est", "season_start", "season_end",
                          ["season", "season_type"])
    return distinct_rows(labelled, GAME_TABLE_COLUMNS)


def scored_games(game_table: DataFrame) -> DataFrame:
    """Distinct games with both scores, one row per game however many periods label it."""
    return (
        game_table.where(F.col("pts_home").isNotNull() & F.col("pts_away").isNotNull())
        .select(*SCORED_GAME_COLUMNS)
        .distinct()
    )


def game_dates(game_table: DataFrame) -> DataFrame:
    """``game_id, game_date``: the earliest date of every game in the game table."""
    return game_table.groupBy("game_id").agg(F.min("game_date_est").alias("game_date"))


def feed_game_dates(games: DataFrame) -> DataFrame:
    """``game_id, game_date``: the earliest feed date of every game in the raw feed."""
    return games.groupBy("game_id").agg(F.min(as_date("game_date_est")).alias("game_date"))


# Jobs over a folder of raw inputs.


def clean_team_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean team table."""
    return clean_teams(RawInputs(spark, source_dir).teams)


def season_calendar_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the season calendar, typed and with a validity flag, into the shared folder and returns it."""
    return written(calendar(RawInputs(spark, source_dir).seasons), "calendar")


def label_games_by_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw game row labelled with each calendar period containing its date."""
    t = RawInputs(spark, source_dir)
    return label_games(t.games, t.seasons)


def build_game_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed, labelled game table."""
    t = RawInputs(spark, source_dir)
    return build_games(t.games, t.seasons)


def most_repeated_game_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five game ids with the most rows in the game table (labelled twice or repeated)."""
    return most_repeated_keys(build_game_table(spark, source_dir), ["game_id"], k=5)


def season_games_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first ten games of season 2020 in the game table, by game id then season type."""
    return preview(
        build_game_table(spark, source_dir),
        n=10,
        where=F.col("season") == "2020",
        order=[F.asc("game_id"), F.asc_nulls_first("season_type")],
    )


# The same results stated in SQL over the raw tables, for comparison in tests.

LABELLED_GAMES_SQL = """
SELECT g.game_id, TRY_CAST(g.game_date_est AS DATE) AS game_date, s.season, s.season_type
FROM games g LEFT JOIN seasons s
  ON TRY_CAST(g.game_date_est AS DATE) BETWEEN CAST(s.season_start AS DATE) AND CAST(s.season_end AS DATE)
"""

GAME_TABLE_SQL = sql_text.with_ctes([sql_text.GAME_TABLE_CTE], "SELECT * FROM game_table")

CLEAN_TEAMS_SQL = """
SELECT team_id, min_year, max_year, abbreviation, nickname, yearfounded, city, arena,
       CASE WHEN arena_capacity = '' THEN NULL ELSE arena_capacity END AS arena_capacity,
       owner, general_manager, head_coach, league_affiliation
FROM teams
"""

CALENDAR_SQL = """
SELECT season, season_type, CAST(season_start AS DATE) AS season_start,
       CAST(season_end AS DATE) AS season_end,
       coalesce(CAST(season_start AS DATE) <= CAST(season_end AS DATE), false) AS valid
FROM seasons
"""

MOST_REPEATED_GAME_IDS_SQL = sql_text.with_ctes(
    [sql_text.GAME_TABLE_CTE],
    "SELECT game_id, count(*) AS dup FROM game_table GROUP BY game_id ORDER BY dup DESC, game_id LIMIT 5",
)

SEASON_2020_PREVIEW_SQL = sql_text.with_ctes(
    [sql_text.GAME_TABLE_CTE],
    "SELECT * FROM game_table WHERE season = '2020' ORDER BY game_id, season_type NULLS FIRST LIMIT 10",
)
