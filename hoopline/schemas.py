"""Declared layouts of the warehouse: input columns, widths, keys and references.

Ids are 64-bit integers; every other raw feed column is text exactly as the
source spells it.  Widths are in characters and come from the staging and
final table declarations.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw team feed, in file order.
TEAM_COLUMNS = [
    "league_id", "team_id", "min_year", "max_year", "abbreviation", "nickname",
    "yearfounded", "city", "arena", "arena_capacity", "owner", "general_manager",
    "head_coach", "league_affiliation",
]

# Raw game feed, in file order (ingested_at is the arrival instant).
GAME_COLUMNS = [
    "game_date_est", "game_id", "game_status_text", "home_team_id", "visitor_team_id",
    "season", "team_id_home", "pts_home", "fg_pct_home", "ft_pct_home", "fg3_pct_home",
    "ast_home", "reb_home", "team_id_away", "pts_away", "fg_pct_away", "ft_pct_away",
    "fg3_pct_away", "ast_away", "reb_away", "home_team_wins",
]

# The 16 count columns of a box score, and its three per-game percentages.
COUNT_COLUMNS = [
    "fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb", "ast", "stl",
    "blk", "tos", "pf", "pts", "plus_minus",
]
PERCENT_COLUMNS = ["fg_pct", "fg3_pct", "ft_pct"]

# Raw box-score feed, in file order (ingested_at is the arrival instant).
BOX_SCORE_COLUMNS = [
    "game_id", "team_id", "team_abbreviation", "team_city", "player_id", "player_name",
    "nickname", "start_position", "comment", "min", "fgm", "fga", "fg_pct", "fg3m",
    "fg3a", "fg3_pct", "ftm", "fta", "ft_pct", "oreb", "dreb", "reb", "ast", "stl",
    "blk", "tos", "pf", "pts", "plus_minus",
]

ID_COLUMNS = {"game_id", "team_id", "player_id", "home_team_id", "visitor_team_id",
              "team_id_home", "team_id_away"}


def text_schema(columns: list[str]) -> T.StructType:
    """A staging schema: ids as bigint, every other column as text."""
    return T.StructType(
        [T.StructField(c, T.LongType() if c in ID_COLUMNS else T.StringType()) for c in columns]
    )


TEAM_SCHEMA = text_schema(TEAM_COLUMNS)
GAME_SCHEMA = text_schema(GAME_COLUMNS)
BOX_SCORE_SCHEMA = text_schema(BOX_SCORE_COLUMNS)
PLAYER_ID_SCHEMA = T.StructType([T.StructField("player_id", T.LongType())])

# Clean player-game table: the 24 columns kept from a box score.
PLAYER_GAME_COLUMNS = [
    "game_id", "team_id", "player_id", "start_position", "min", "fgm", "fga", "fg_pct",
    "fg3m", "fg3a", "fg3_pct", "ftm", "fta", "ft_pct", "oreb", "dreb", "reb", "ast",
    "stl", "blk", "tos", "pf", "pts", "plus_minus",
]
# The 20 stat columns blanked together when a player has no minutes.
STAT_COLUMNS = ["min", "fgm", "fga", "fg_pct", "fg3m", "fg3a", "fg3_pct", "ftm", "fta",
                "ft_pct", "oreb", "dreb", "reb", "ast", "stl", "blk", "tos", "pf", "pts",
                "plus_minus"]

# Profile fields copied as text into the player dimension, in output order.
PROFILE_TEXT_FIELDS = ["first_name", "last_name", "jersey", "birthdate", "school", "country",
                       "height", "weight", "draft_year", "draft_round", "draft_number",
                       "position"]

# The 16 measures averaged per player, team and season, in output order
# (``reb`` is read but never averaged).
SEASON_MEASURES = ["min", "pts", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb",
                   "ast", "stl", "blk", "tos", "pf", "plus_minus"]
# Season percentages: (output column, made mean, attempted mean).
SEASON_PERCENTS = [("fg_pct", "fgm", "fga"), ("fg3_pct", "fg3m", "fg3a"),
                   ("ft_pct", "ftm", "fta")]
SEASON_STATS_COLUMNS = [
    "player_id", "season", "season_type", "team_id", "abbreviation", "min", "pts", "fgm",
    "fga", "fg_pct", "fg3m", "fg3a", "fg3_pct", "ftm", "fta", "ft_pct", "oreb", "dreb",
    "ast", "stl", "blk", "tos", "pf", "plus_minus",
]

# The six published tables, in publishing order.
FINAL_TABLES = ["teams", "seasons", "players", "games", "player_game_stats", "season_stats"]

# Primary keys of the keyed final tables.
PRIMARY_KEYS = {
    "teams": ["team_id"],
    "seasons": ["season", "season_type"],
    "players": ["player_id"],
    "games": ["game_id"],
    "player_game_stats": ["game_id", "player_id"],
}

# References between final tables: (child, child columns, parent, parent columns).
FOREIGN_KEYS = [
    ("games", ["season", "season_type"], "seasons", ["season", "season_type"]),
    ("games", ["home_team_id"], "teams", ["team_id"]),
    ("games", ["visitor_team_id"], "teams", ["team_id"]),
    ("player_game_stats", ["game_id"], "games", ["game_id"]),
    ("player_game_stats", ["player_id"], "players", ["player_id"]),
    ("player_game_stats", ["team_id"], "teams", ["team_id"]),
]

# Required (NOT NULL) columns of the final tables.
FINAL_REQUIRED = {
    "teams": ["team_id"],
    "seasons": ["season", "season_type"],
    "players": ["player_id"],
    "games": ["game_id"],
    "player_game_stats": ["game_id", "team_id", "player_id"],
    "season_stats": ["player_id", "team_id"],
}

# Declared widths of final text columns that differ from the default of 64.
DEFAULT_WIDTH = 64
FINAL_WIDTHS = {
    "teams": {"min_year": 4, "max_year": 4, "yearfounded": 4, "abbreviation": 3,
              "nickname": 32, "arena_capacity": 8, "league_affiliation": 128},
    "seasons": {"season": 16, "season_type": 16},
    "players": {"birthdate": 128},
    "games": {"season": 16, "season_type": 16},
    "player_game_stats": {"min": 8},
    "season_stats": {"season": 16, "season_type": 16, "abbreviation": 3},
}

# Staging declarations: required columns and widths that differ from 64.
STAGING_REQUIRED = {
    "games": ["game_date_est", "game_id"],
    "game_details": ["game_id", "team_id", "team_abbreviation", "player_id", "player_name"],
    "teams": ["team_id"],
}
STAGING_WIDTHS = {
    "games": {},
    "game_details": {"comment": 256, "min": 8, **{c: 8 for c in COUNT_COLUMNS}},
    "teams": {"league_id": 1, "min_year": 4, "max_year": 4, "yearfounded": 4,
              "abbreviation": 3, "nickname": 32, "arena_capacity": 8,
              "league_affiliation": 128},
}
