"""The clean player-game table, built from raw box scores.

Order of work, which decides the results:

1. keep 24 of the 29 columns; NULL, ``''`` and ``'None'`` become NULL;
   a present percentage is rounded half-even to 3 decimals and written with
   exactly 3; where minutes are missing all 20 stat columns are NULL;
2. rows equal in all 24 values (still text) appear once;
3. rows named by a correction rule (key plus one column's exact text) go;
4. rows of players without a profile go;
5. counts become integers.

Steps 3 and 4 are per-row predicates, so they commute with step 2.  The
distinct runs first, on rows shuffled by game and player, which no hot player
or team can skew.  The rules join on the same two keys and need no other
shuffle; the join to the players is a broadcast when they are few and otherwise
a shuffle join that adaptive execution can split when one key is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.functions.numbers import decimal_text_rounded, decimal_to_int, leading_number
from hoopline.functions.text import is_missing, null_if_missing, sentinel_fill, strip_apostrophes
from hoopline.operators.aggregates import count_duplicate_keys, duplicate_keys
from hoopline.operators.cleaning import delete_matching
from hoopline.operators.joins import keep_keys, orphan_keys
from hoopline.operators.quality import check_made_le_attempted
from hoopline.plans import sql_text
from hoopline.plans.players import DEFAULT_AS_OF_YEAR, build_players
from hoopline.schemas import (
    BOX_SCORE_COLUMNS,
    COUNT_COLUMNS,
    PERCENT_COLUMNS,
    PLAYER_GAME_COLUMNS,
    STAT_COLUMNS,
)
from hoopline.sources.tables import RawInputs

SHOT_PAIRS = [("fgm", "fga"), ("fg3m", "fg3a"), ("ftm", "fta")]


def clean_rows(details: DataFrame) -> DataFrame:
    """Step 1: the 24 kept columns of every row, missing values NULL, percentages formatted.

    One projection: the minutes test reads the original value for all 20
    stat columns.
    """
    played = ~is_missing(F.col("min"))
    cols = []
    for c in PLAYER_GAME_COLUMNS:
        if c in ("game_id", "team_id", "player_id"):
            cols.append(F.col(c))
            continue
        value = null_if_missing(F.col(c))
        if c in PERCENT_COLUMNS:
            value = decimal_text_rounded(value, 3)
        if c in STAT_COLUMNS:
            value = F.when(played, value)
        cols.append(value.alias(c))
    return details.select(*cols)


def unified_rows(details: DataFrame) -> DataFrame:
    """Steps 1 and 2: clean rows, with equal rows once (counts still text).

    Equal rows share game and player.  Shuffling by these first keeps scans from
    holding all rows of a large file split in memory to compare them.
    """
    return clean_rows(details).repartition("game_id", "player_id").distinct()


def typed_columns() -> list[Column]:
    """Step 5: counts as integers of their numeric value; minutes and percentages stay text."""
    return [decimal_to_int(c).alias(c) if c in COUNT_COLUMNS else F.col(c) for c in PLAYER_GAME_COLUMNS]


def typed_rows(df: DataFrame) -> DataFrame:
    """The columns of step 5 alone."""
    return df.select(*typed_columns())


def build_player_games(details: DataFrame, corrections: DataFrame, players: DataFrame) -> DataFrame:
    """The clean, typed player-game table (steps 1 to 5)."""
    unified = unified_rows(details)
    corrected = delete_matching(unified, corrections, ["game_id", "player_id"],
                                PLAYER_GAME_COLUMNS)
    profiled = keep_keys(corrected, players, "player_id")
    return typed_rows(profiled)


def build_player_games_unprofiled(details: DataFrame, corrections: DataFrame) -> DataFrame:
    """Steps 1, 2, 3 and 5: the clean table with players without a profile kept."""
    unified = unified_rows(details)
    corrected = delete_matching(unified, corrections, ["game_id", "player_id"],
                                PLAYER_GAME_COLUMNS)
    return typed_rows(corrected)


def apply_corrections(details: DataFrame, corrections: DataFrame) -> DataFrame:
    """Raw box-score rows minus those named by a correction rule; everything else unchanged."""
    cols = details.columns
    value_cols = [c for c in cols if c != "ingested_at"]
    return delete_matching(details, corrections, ["game_id", "player_id"], value_cols).select(*cols)


def sanitize_box_scores(details: DataFrame) -> DataFrame:
    """The loader's text sanitising: NULL and ``''`` become ``'None'``; apostrophes become spaces."""
    text = [f.name for f in details.schema.fields if f.dataType.simpleString() == "string"]
    return details.select(*[strip_apostrophes(sentinel_fill(F.col(c))).alias(c) if c in text else F.col(c)
                            for c in details.columns])


def minutes_numeric(details: DataFrame) -> DataFrame:
    """The minutes text of every row and its leading number (``'34:12'`` is 34.0)."""
    return details.select("game_id", "player_id", "min", leading_number("min").alias("minutes"))


def counts_to_int(details: DataFrame) -> DataFrame:
    """The 16 count columns of every row as integers."""
    return details.select("game_id", "player_id", *[decimal_to_int(c).alias(c) for c in COUNT_COLUMNS])


# Jobs over a folder of raw inputs.


def _players(t: RawInputs, as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    return build_players(t.player_ids, t.player_responses, as_of_year)


def player_games_from(t: RawInputs, as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """The clean player-game table of a raw load."""
    return build_player_games(t.game_details, t.corrections, _players(t, as_of_year))


def build_player_game_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean, typed player-game table."""
    return player_games_from(RawInputs(spark, source_dir))


def apply_box_score_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw box scores with the rows named by correction rules deleted."""
    t = RawInputs(spark, source_dir)
    return apply_corrections(t.game_details, t.corrections)


def orphan_player_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Player ids in box scores with no row in the player dimension."""
    t = RawInputs(spark, source_dir)
    return orphan_keys(t.game_details, _players(t), "player_id")


def duplicate_player_game_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """(player, game) pairs with several rows after copies are unified, before corrections."""
    unified = unified_rows(RawInputs(spark, source_dir).game_details)
    return duplicate_keys(unified, ["player_id", "game_id"])


def duplicate_player_game_key_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """The number of such pairs, as exactly one row."""
    unified = unified_rows(RawInputs(spark, source_dir).game_details)
    return count_duplicate_keys(unified, ["player_id", "game_id"])


def made_exceeds_attempted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean rows where made shots exceed attempts in any shot type (a report)."""
    return check_made_le_attempted(build_player_game_stats(spark, source_dir), SHOT_PAIRS)


def sentinel_fill_and_strip_apostrophes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw box scores with the loader's text sanitising applied."""
    return sanitize_box_scores(RawInputs(spark, source_dir).game_details)


def minutes_played_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """The minutes of every raw box-score row as a number."""
    return minutes_numeric(RawInputs(spark, source_dir).game_details)


def stat_text_to_integer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 16 raw count columns of every box-score row as integers."""
    return counts_to_int(RawInputs(spark, source_dir).game_details)


BOX_SCORE_TEXT_COLUMNS = [c for c in BOX_SCORE_COLUMNS if c not in ("game_id", "team_id", "player_id")]


# The same results stated in SQL over the raw tables, for comparison in tests.

PLAYER_GAME_STATS_SQL = sql_text.with_ctes(sql_text.PLAYER_GAMES_CHAIN, "SELECT * FROM player_game_stats")

_RAW_RULE_VALUE = "CASE k.column_name " + " ".join(
    f"WHEN '{c}' THEN CAST(r.{c} AS VARCHAR)" for c in BOX_SCORE_COLUMNS) + " END"

CORRECTED_BOX_SCORES_SQL = f"""
SELECT * FROM game_details r
WHERE NOT EXISTS (
  SELECT 1 FROM corrections k
  WHERE k.game_id = r.game_id AND k.player_id = r.player_id AND ({_RAW_RULE_VALUE}) = k.bad_value)
"""

ORPHAN_PLAYER_IDS_SQL = sql_text.with_ctes([sql_text.PLAYERS_CTE], """
SELECT DISTINCT player_id FROM game_details
WHERE player_id NOT IN (SELECT player_id FROM players)""")

DUPLICATE_PLAYER_GAME_KEYS_SQL = sql_text.with_ctes([sql_text.UNIFIED_ROWS_CTE], """
SELECT player_id, game_id, count(*) AS dup FROM unified_rows
GROUP BY player_id, game_id HAVING count(*) > 1""")

DUPLICATE_PLAYER_GAME_KEY_COUNT_SQL = sql_text.with_ctes([sql_text.UNIFIED_ROWS_CTE], """
SELECT count(*) AS dup_keys FROM (
  SELECT player_id, game_id FROM unified_rows GROUP BY player_id, game_id HAVING count(*) > 1)""")

MADE_EXCEEDS_ATTEMPTED_SQL = sql_text.with_ctes(sql_text.PLAYER_GAMES_CHAIN, """
SELECT * FROM player_game_stats WHERE fgm > fga OR fg3m > fg3a OR ftm > fta""")


def _sanitized(c: str) -> str:
    return f"replace(CASE WHEN {c} IS NULL OR {c} = '' THEN 'None' ELSE {c} END, '''', ' ') AS {c}"


SANITIZED_BOX_SCORES_SQL = "SELECT " + ", ".join(
    c if c in ("game_id", "team_id", "player_id") else _sanitized(c) for c in BOX_SCORE_COLUMNS
) + ", ingested_at FROM game_details"

MINUTES_NUMERIC_SQL = f"SELECT game_id, player_id, min, {sql_text.leading_num('min')} AS minutes FROM game_details"

COUNTS_AS_INTEGERS_SQL = "SELECT game_id, player_id, " + ", ".join(
    f"{sql_text.decimal_int(c)} AS {c}" for c in COUNT_COLUMNS) + " FROM game_details"
