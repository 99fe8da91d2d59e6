"""The validation reports stated in SQL over the raw tables, for comparison in tests."""

from __future__ import annotations

from hoopline.plans.sql_text import SEASON_STATS_CHAIN, key_text, with_ctes
from hoopline.schemas import (
    BOX_SCORE_COLUMNS,
    DEFAULT_WIDTH,
    FINAL_REQUIRED,
    FINAL_WIDTHS,
    FOREIGN_KEYS,
    GAME_COLUMNS,
    PRIMARY_KEYS,
    STAGING_REQUIRED,
    STAGING_WIDTHS,
    TEAM_COLUMNS,
)

_CLEAN_TEAMS = """
clean_teams AS (
  SELECT team_id, min_year, max_year, abbreviation, nickname, yearfounded, city, arena,
         CASE WHEN arena_capacity = '' THEN NULL ELSE arena_capacity END AS arena_capacity,
         owner, general_manager, head_coach, league_affiliation FROM teams
)"""

# The relation holding each final table in the statements below.
_FINAL_RELATION = {"teams": "clean_teams", "seasons": "seasons", "players": "players",
                   "games": "game_table", "player_game_stats": "player_game_stats",
                   "season_stats": "season_stats"}

# Text columns of each final table.
_FINAL_TEXT = {
    "teams": [c for c in TEAM_COLUMNS if c not in ("league_id", "team_id")],
    "seasons": ["season", "season_type"],
    "players": ["first_name", "last_name", "jersey", "birthdate", "school", "country", "height", "weight",
                "draft_year", "draft_round", "draft_number", "position", "status"],
    "games": ["home_team_wins", "season", "season_type"],
    "player_game_stats": ["start_position", "min", "fg_pct", "fg3_pct", "ft_pct"],
    "season_stats": ["season", "season_type", "abbreviation", "fg_pct", "fg3_pct", "ft_pct"],
}

_CHAIN = [_CLEAN_TEAMS, *SEASON_STATS_CHAIN]


def _pk(table: str, keys: list[str]) -> str:
    rel = _FINAL_RELATION[table]
    nulls = " OR ".join(f"{k} IS NULL" for k in keys)
    return (f"SELECT '{table}' AS table_name, {key_text(*keys)} AS key_value, count(*) AS rows, "
            f"bool_or({nulls}) AS has_null FROM {rel} GROUP BY {', '.join(keys)}")


KEY_VIOLATIONS_SQL = with_ctes(_CHAIN, "SELECT table_name, key_value, rows FROM (" + " UNION ALL ".join(
    _pk(t, k) for t, k in PRIMARY_KEYS.items()) + ") WHERE rows > 1 OR has_null")


def _fk(child: str, ccols: list[str], parent: str, pcols: list[str]) -> str:
    c, p = _FINAL_RELATION[child], _FINAL_RELATION[parent]
    present = " AND ".join(f"c.{x} IS NOT NULL" for x in ccols)
    match = " AND ".join(f"q.{b} = c.{a}" for a, b in zip(ccols, pcols))
    return (f"SELECT '{child}' AS table_name, '{','.join(ccols)}' AS reference, "
            f"{key_text(*[f'c.{x}' for x in ccols])} AS key_value, count(*) AS rows FROM {c} c "
            f"WHERE {present} AND NOT EXISTS (SELECT 1 FROM {p} q WHERE {match}) "
            f"GROUP BY {', '.join(f'c.{x}' for x in ccols)}")


REFERENCE_VIOLATIONS_SQL = with_ctes(_CHAIN, " UNION ALL ".join(_fk(*fk) for fk in FOREIGN_KEYS))


def _rules(table: str, rel: str, required: list[str], text: list[str], widths: dict[str, int]) -> list[str]:
    out = [f"SELECT '{table}' AS table_name, '{c}' AS column_name, 'null' AS rule, "
           f"count(*) FILTER (WHERE {c} IS NULL) AS rows FROM {rel}" for c in required]
    out += [f"SELECT '{table}', '{c}', 'too_long', count(*) FILTER (WHERE length({c}) > "
            f"{widths.get(c, DEFAULT_WIDTH)}) FROM {rel}" for c in text]
    return out


COLUMN_VIOLATIONS_SQL = with_ctes(_CHAIN, "SELECT * FROM (" + " UNION ALL ".join(
    q for t in _FINAL_RELATION for q in _rules(t, _FINAL_RELATION[t], FINAL_REQUIRED.get(t, []),
                                                _FINAL_TEXT[t], FINAL_WIDTHS.get(t, {}))
) + ") WHERE rows > 0")

_STAGING_TEXT = {
    "games": [c for c in GAME_COLUMNS if c not in ("game_id", "home_team_id", "visitor_team_id",
                                                   "team_id_home", "team_id_away")],
    "game_details": [c for c in BOX_SCORE_COLUMNS if c not in ("game_id", "team_id", "player_id")],
    "teams": [c for c in TEAM_COLUMNS if c != "team_id"],
}

STAGING_VIOLATIONS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    q for t in ("games", "game_details", "teams")
    for q in _rules(t, t, STAGING_REQUIRED[t], _STAGING_TEXT[t], STAGING_WIDTHS[t])
) + ") WHERE rows > 0"


def _profile(table: str, c: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(*) FILTER (WHERE {c} = '') AS empty_count, "
            f"count(*) FILTER (WHERE {c} = 'None') AS none_count, "
            f"count(*) FILTER (WHERE {c} != '' AND regexp_replace({c}, '\\s', '', 'g') = '') AS blank_count "
            f"FROM {table}")


MISSING_PROFILE_SQL = " UNION ALL ".join(
    [_profile("games", c) for c in _STAGING_TEXT["games"]]
    + [_profile("game_details", c) for c in _STAGING_TEXT["game_details"]])
