"""The warehouse's clean tables written as plain SQL common table expressions.

These statements restate, in portable SQL (DuckDB dialect) over the raw
tables, what the DataFrame jobs compute.  Tests run them beside the jobs and
compare the results, so each job has an independent statement of its
result.  The fragments are joined into ``WITH`` clauses by the queries that
need them.
"""

from __future__ import annotations

from hoopline.schemas import COUNT_COLUMNS, PERCENT_COLUMNS, PLAYER_GAME_COLUMNS, STAT_COLUMNS


def missing_to_null(x: str) -> str:
    """NULL where the text is NULL, ``''`` or ``'None'``."""
    return f"(CASE WHEN {x} IN ('', 'None') THEN NULL ELSE {x} END)"


def decimal_int(x: str) -> str:
    """A text that is one decimal number, rounded half away from zero to an integer."""
    return (f"CAST(round(TRY_CAST(regexp_extract({x}, '^\\s*([+-]?(?:\\d+\\.?\\d*|\\.\\d+))\\s*$', 1)"
            f" AS DECIMAL(38,9))) AS INTEGER)")


def leading_num(x: str) -> str:
    """The leading number of a text as a double, 0 when none, NULL for NULL."""
    return (f"(CASE WHEN {x} IS NULL THEN NULL ELSE coalesce(TRY_CAST(regexp_extract({x}, "
            f"'^\\s*([+-]?(?:\\d+\\.?\\d*|\\.\\d+)(?:[eE][+-]?\\d+)?)', 1) AS DOUBLE), 0.0) END)")


def half_even(x: str, scale: int) -> str:
    """Half-even rounding of a double, with negative zero cleared."""
    return f"(round_even({x}, {scale}) + 0.0)"


def key_text(*parts: str) -> str:
    """Key parts as text joined by '|', NULL as empty text."""
    return " || '|' || ".join(f"coalesce(CAST({p} AS VARCHAR), '')" for p in parts)


GAME_TABLE_CTE = f"""
game_rows AS (
  SELECT game_id, TRY_CAST(game_date_est AS DATE) AS game_date_est, home_team_id, visitor_team_id,
         {decimal_int(missing_to_null('pts_home'))} AS pts_home,
         {decimal_int(missing_to_null('pts_away'))} AS pts_away,
         home_team_wins
  FROM games
),
game_table AS (
  SELECT DISTINCT r.game_id, r.game_date_est, r.home_team_id, r.visitor_team_id, r.pts_home,
         r.pts_away, r.home_team_wins, s.season, s.season_type
  FROM game_rows r LEFT JOIN seasons s
    ON r.game_date_est BETWEEN CAST(s.season_start AS DATE) AND CAST(s.season_end AS DATE)
)"""

_PROFILE_FIELDS = ["first_name", "last_name", "jersey", "birthdate", "school", "country", "height",
                   "weight", "draft_year", "draft_round", "draft_number", "position"]


def _field(name: str) -> str:
    return (f"nullif(CASE WHEN list_position(list_reverse(h[1:n]), '{name}') > 0 THEN "
            f"list_reverse(v[1:n])[list_position(list_reverse(h[1:n]), '{name}')] END, '')")


PLAYERS_CTE = f"""
response_json AS (
  SELECT player_id, fetched_at, CAST(payload AS JSON) AS j
  FROM player_responses WHERE json_valid(payload)
),
response_rows AS (
  SELECT player_id, fetched_at,
         CAST(json_extract(j, '$.resultSets[0].headers') AS VARCHAR[]) AS h,
         list_transform(CAST(json_extract(j, '$.resultSets[0].rowSet[0]') AS JSON[]),
                        lambda x: json_extract_string(x, '$')) AS v
  FROM response_json
  WHERE coalesce(json_array_length(j, '$.resultSets'), 0) >= 1
    AND coalesce(json_array_length(j, '$.resultSets[0].rowSet'), 0) >= 1
),
response_fields AS (
  SELECT player_id, fetched_at,
         {', '.join(f"{_field(f.upper())} AS {f}" for f in _PROFILE_FIELDS)},
         {decimal_int(_field('PERSON_ID'))} AS person_id,
         {decimal_int(_field('FROM_YEAR'))} AS from_year,
         {decimal_int(_field('TO_YEAR'))} AS to_year
  FROM (SELECT *, least(len(h), len(v)) AS n FROM response_rows)
),
listed_responses AS (
  SELECT * FROM response_fields
  WHERE player_id IN (SELECT player_id FROM player_ids)
),
players AS (
  SELECT player_id, {', '.join(_PROFILE_FIELDS)},
         CAST(CASE WHEN from_year IS NOT NULL AND to_year IS NOT NULL THEN to_year - from_year ELSE 0 END
              AS INTEGER) AS experience,
         CASE WHEN to_year = 2023 THEN 'active' ELSE 'retired' END AS status
  FROM listed_responses
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY fetched_at DESC) = 1
)"""

_PLAYED = "(min IS NOT NULL AND min NOT IN ('', 'None'))"


def _clean_col(c: str) -> str:
    if c in ("game_id", "team_id", "player_id"):
        return c
    value = missing_to_null(c)
    if c in PERCENT_COLUMNS:
        value = f"CAST(round_even(TRY_CAST(trim({value}) AS DECIMAL(38,18)), 3) AS DECIMAL(38,3))::VARCHAR"
    if c in STAT_COLUMNS:
        value = f"(CASE WHEN {_PLAYED} THEN {value} END)"
    return f"{value} AS {c}"


_RULE_VALUE = "CASE k.column_name " + " ".join(
    f"WHEN '{c}' THEN CAST(r.{c} AS VARCHAR)" for c in PLAYER_GAME_COLUMNS) + " END"

UNIFIED_ROWS_CTE = f"""
unified_rows AS (
  SELECT DISTINCT {', '.join(_clean_col(c) for c in PLAYER_GAME_COLUMNS)}
  FROM game_details
)"""

CORRECTED_ROWS_CTE = f"""
corrected_rows AS (
  SELECT * FROM unified_rows r
  WHERE NOT EXISTS (
    SELECT 1 FROM corrections k
    WHERE k.game_id = r.game_id AND k.player_id = r.player_id AND ({_RULE_VALUE}) = k.bad_value)
)"""


def _typed_col(c: str) -> str:
    return f"{decimal_int(c)} AS {c}" if c in COUNT_COLUMNS else c


PLAYER_GAME_STATS_CTE = f"""
player_game_stats AS (
  SELECT {', '.join(_typed_col(c) for c in PLAYER_GAME_COLUMNS)}
  FROM corrected_rows WHERE player_id IN (SELECT player_id FROM players)
)"""

UNPROFILED_PLAYER_GAMES_CTE = f"""
unprofiled_player_games AS (
  SELECT {', '.join(_typed_col(c) for c in PLAYER_GAME_COLUMNS)} FROM corrected_rows
)"""

_MEASURES = ["min", "pts", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "ast", "stl",
             "blk", "tos", "pf", "plus_minus"]


def _mean(m: str) -> str:
    x = leading_num("p.min") if m == "min" else f"p.{m}"
    return f"{half_even(f'avg(coalesce({x}, 0))', 1)} AS {m}"


def _pct(made: str, att: str) -> str:
    return (f"format('{{:,.1f}}', {half_even(f'{made} / (CASE WHEN {att} != 0 THEN {att} ELSE 1 END) * 100', 1)})")


SEASON_STATS_CTE = f"""
season_means AS (
  SELECT p.player_id, gt.season, gt.season_type, p.team_id, t.abbreviation,
         {', '.join(_mean(m) for m in _MEASURES)}
  FROM player_game_stats p
  LEFT JOIN (SELECT game_id, season, season_type FROM game_table) gt ON p.game_id = gt.game_id
  LEFT JOIN teams t ON p.team_id = t.team_id
  GROUP BY p.player_id, gt.season, gt.season_type, p.team_id, t.abbreviation
),
season_stats AS (
  SELECT player_id, season, season_type, team_id, abbreviation, min, pts, fgm, fga,
         {_pct('fgm', 'fga')} AS fg_pct, fg3m, fg3a, {_pct('fg3m', 'fg3a')} AS fg3_pct,
         ftm, fta, {_pct('ftm', 'fta')} AS ft_pct, oreb, dreb, ast, stl, blk, tos, pf, plus_minus
  FROM season_means
)"""

# The CTE chain that ends in the clean player-game table.
PLAYER_GAMES_CHAIN = [PLAYERS_CTE, UNIFIED_ROWS_CTE, CORRECTED_ROWS_CTE, PLAYER_GAME_STATS_CTE]
# The CTE chain that ends in the season statistics table.
SEASON_STATS_CHAIN = [GAME_TABLE_CTE, *PLAYER_GAMES_CHAIN, SEASON_STATS_CTE]


def with_ctes(ctes: list[str], select: str) -> str:
    """A statement ``WITH <ctes> <select>``."""
    return "WITH " + ",".join(ctes) + "\n" + select

ROWS_WITH_PERIODS_CTE = """
rows_with_periods AS (
  SELECT p.*, gt.season, gt.season_type
  FROM player_game_stats p
  LEFT JOIN (SELECT game_id, season, season_type FROM game_table) gt ON p.game_id = gt.game_id
)"""

GAME_DATES_CTE = """
game_dates AS (SELECT game_id, min(game_date_est) AS game_date FROM game_table GROUP BY game_id)"""

# Clean rows with periods attached, on top of the game table.
PERIOD_ROWS_CHAIN = [GAME_TABLE_CTE, *PLAYER_GAMES_CHAIN, ROWS_WITH_PERIODS_CTE]
# Clean rows and the earliest date of every game.
DATED_CHAIN = [GAME_TABLE_CTE, *PLAYER_GAMES_CHAIN, GAME_DATES_CTE]

SCORED_GAMES_CTE = """
scored_games AS (
  SELECT DISTINCT game_id, game_date_est, home_team_id, visitor_team_id, pts_home, pts_away
  FROM game_table WHERE pts_home IS NOT NULL AND pts_away IS NOT NULL
)"""
