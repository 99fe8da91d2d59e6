"""The player reports stated in SQL over the raw tables, for comparison in tests."""

from __future__ import annotations

from hoopline.plans.sql_text import (
    DATED_CHAIN,
    GAME_TABLE_CTE,
    PERIOD_ROWS_CHAIN,
    PLAYER_GAMES_CHAIN,
    PLAYERS_CTE,
    half_even,
    leading_num,
    with_ctes,
)
from hoopline.schemas import BOX_SCORE_COLUMNS

GAME_LOG_CTE = """
game_sides AS (
  SELECT game_id, game_date_est, home_team_id, visitor_team_id
  FROM (SELECT DISTINCT game_id, game_date_est, home_team_id, visitor_team_id FROM game_table)
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY game_date_est NULLS FIRST,
                             home_team_id NULLS FIRST, visitor_team_id NULLS FIRST) = 1
),
game_log AS (
  SELECT p.player_id, p.game_id, s.game_date_est AS game_date, p.team_id,
         CASE WHEN p.team_id = s.home_team_id THEN true WHEN p.team_id = s.visitor_team_id THEN false END AS is_home,
         CASE WHEN p.team_id = s.home_team_id THEN s.visitor_team_id
              WHEN p.team_id = s.visitor_team_id THEN s.home_team_id END AS opponent_id,
         p.min, p.pts, p.reb, p.ast
  FROM player_game_stats p LEFT JOIN game_sides s ON p.game_id = s.game_id
)"""

GAME_LOG_SQL = with_ctes([GAME_TABLE_CTE, *PLAYER_GAMES_CHAIN, GAME_LOG_CTE], "SELECT * FROM game_log")

VS_OPPONENT_SQL = with_ctes([GAME_TABLE_CTE, *PLAYER_GAMES_CHAIN, GAME_LOG_CTE], """
SELECT player_id, opponent_id, count(*) AS games, CAST(sum(coalesce(pts, 0)) AS BIGINT) AS points,
       sum(coalesce(pts, 0)) / count(*) AS pts_per_game
FROM game_log WHERE opponent_id IS NOT NULL GROUP BY player_id, opponent_id""")

SEASON_TOTALS_ALL_TEAMS_SQL = with_ctes(PERIOD_ROWS_CHAIN, f"""
SELECT player_id, season, season_type, count(DISTINCT team_id) AS teams, count(*) AS games,
       CAST(sum(coalesce(pts, 0)) AS BIGINT) AS points,
       {half_even('sum(coalesce(pts, 0)) / count(*)', 1)} AS pts_per_game
FROM rows_with_periods GROUP BY player_id, season, season_type""")

_CAREER = ["pts", "reb", "ast", "stl", "blk", "fgm", "fga", "fg3m", "ftm", "fta"]

CAREER_TOTALS_SQL = with_ctes(PLAYER_GAMES_CHAIN, f"""
SELECT player_id, count(*) AS games, count(*) FILTER (WHERE min IS NOT NULL) AS games_played,
       sum(coalesce({leading_num('min')}, 0.0)) AS minutes, """ + ", ".join(
    f"CAST(sum(coalesce({c}, 0)) AS BIGINT) AS {c}" for c in _CAREER) + """
FROM player_game_stats GROUP BY player_id""")

BEST_GAMES_SQL = with_ctes(DATED_CHAIN, """
SELECT player_id, CAST(rank AS INTEGER) AS rank, game_id, game_date, pts FROM (
  SELECT p.player_id, p.game_id, d.game_date, p.pts,
         row_number() OVER (PARTITION BY p.player_id
                            ORDER BY p.pts DESC, d.game_date ASC NULLS LAST, p.game_id, p.team_id) AS rank
  FROM player_game_stats p LEFT JOIN game_dates d ON p.game_id = d.game_id
  WHERE p.pts IS NOT NULL)
WHERE rank <= 3""")

_TENS = " + ".join(f"(CASE WHEN {c} >= 10 THEN 1 ELSE 0 END)" for c in ["pts", "reb", "ast", "stl", "blk"])

DOUBLES_SQL = with_ctes(PERIOD_ROWS_CHAIN, f"""
SELECT player_id, season, season_type, count(*) AS games,
       count(*) FILTER (WHERE tens >= 2) AS double_doubles, count(*) FILTER (WHERE tens >= 3) AS triple_doubles
FROM (SELECT *, {_TENS} AS tens FROM rows_with_periods)
GROUP BY player_id, season, season_type""")

TRADED_PLAYERS_SQL = with_ctes(PERIOD_ROWS_CHAIN, """
SELECT player_id, season, season_type, count(DISTINCT team_id) AS teams,
       list_sort(list(DISTINCT team_id)) AS team_ids
FROM rows_with_periods WHERE season IS NOT NULL
GROUP BY player_id, season, season_type HAVING count(DISTINCT team_id) >= 2""")

GAMES_PLAYED_SQL = with_ctes(PERIOD_ROWS_CHAIN, """
SELECT player_id, team_id, season, season_type, count(*) AS games,
       count(*) FILTER (WHERE min IS NOT NULL) AS games_played,
       count(*) FILTER (WHERE start_position IS NOT NULL) AS starts
FROM rows_with_periods GROUP BY player_id, team_id, season, season_type""")

STARTERS_BENCH_SQL = with_ctes(PERIOD_ROWS_CHAIN, f"""
SELECT season, season_type, CASE WHEN start_position IS NOT NULL THEN 'starter' ELSE 'bench' END AS role,
       count(*) AS rows, avg(coalesce({leading_num('min')}, 0.0)) AS avg_minutes,
       avg(coalesce(pts, 0)) AS avg_points
FROM rows_with_periods GROUP BY 1, 2, 3""")

_DATED_ROWS = """
dated AS (
  SELECT p.player_id, p.game_id, p.team_id, p.pts, d.game_date
  FROM player_game_stats p JOIN game_dates d ON p.game_id = d.game_id
)"""

STREAKS_SQL = with_ctes([*DATED_CHAIN, _DATED_ROWS, """
marked AS (
  SELECT player_id, game_id, coalesce(pts >= 20, false) AS good,
         row_number() OVER (PARTITION BY player_id ORDER BY game_date, game_id, pts DESC NULLS LAST, team_id) AS rn,
         sum(CASE WHEN coalesce(pts >= 20, false) THEN 0 ELSE 1 END) OVER (
           PARTITION BY player_id ORDER BY game_date, game_id, pts DESC NULLS LAST, team_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM dated
),
runs AS (
  SELECT player_id, island, count(*) AS length, min(rn) AS first_rn FROM marked WHERE good
  GROUP BY player_id, island
),
best AS (
  SELECT r.player_id, r.length, m.game_id FROM runs r JOIN marked m ON m.player_id = r.player_id AND m.rn = r.first_rn
  QUALIFY row_number() OVER (PARTITION BY r.player_id ORDER BY r.length DESC, r.first_rn) = 1
)"""], """
SELECT pl.player_id, CAST(coalesce(b.length, 0) AS INTEGER) AS longest_streak, b.game_id AS streak_start_game_id
FROM (SELECT DISTINCT player_id FROM dated) pl LEFT JOIN best b ON pl.player_id = b.player_id""")

ROLLING_SQL = with_ctes([*DATED_CHAIN, _DATED_ROWS], """
SELECT player_id, game_id, game_date, CAST(count(*) OVER w AS INTEGER) AS games_in_window,
       avg(coalesce(pts, 0)) OVER w AS rolling_pts
FROM dated
WINDOW w AS (PARTITION BY player_id ORDER BY game_date, game_id, pts DESC NULLS LAST, team_id
             ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)""")

DRAFT_CLASS_SQL = with_ctes(PLAYER_GAMES_CHAIN, """
SELECT pl.draft_year, count(*) AS players, CAST(sum(pp.games) AS BIGINT) AS games,
       sum(pp.points) / sum(pp.games) AS pts_per_game
FROM (SELECT player_id, count(*) AS games, sum(coalesce(pts, 0)) AS points
      FROM player_game_stats GROUP BY player_id) pp
JOIN players pl ON pp.player_id = pl.player_id
GROUP BY pl.draft_year""")

NAME_VARIANTS_SQL = r"""
SELECT player_id, count(*) AS variants, list_sort(list(name)) AS names
FROM (SELECT DISTINCT player_id, regexp_replace(player_name, '^\s+|\s+$', '', 'g') AS name FROM game_details)
GROUP BY player_id HAVING count(*) >= 2"""

DID_NOT_PLAY_SQL = f"""
SELECT comment, count(*) AS rows
FROM (SELECT DISTINCT {', '.join(BOX_SCORE_COLUMNS)} FROM game_details)
WHERE min IS NULL OR min IN ('', 'None')
GROUP BY comment"""

LATE_ARRIVALS_SQL = """
WITH d AS (SELECT game_id, min(TRY_CAST(game_date_est AS DATE)) AS game_date FROM games GROUP BY game_id),
r AS (SELECT g.game_id,
             (epoch_us(g.ingested_at) - epoch_us(CAST(d.game_date AS TIMESTAMP))) / 3600000000.0 AS delay
      FROM game_details g JOIN d ON g.game_id = d.game_id)
SELECT game_id, count(*) FILTER (WHERE delay > 168) AS late_rows, max(delay) AS max_delay_hours
FROM r GROUP BY game_id HAVING count(*) FILTER (WHERE delay > 168) > 0"""


def _num(c: str) -> str:
    return f"TRY_CAST(regexp_extract({c}, '^\\s*([+-]?(?:\\d+\\.?\\d*|\\.\\d+))\\s*$', 1) AS DOUBLE)"


QUARANTINE_SQL = with_ctes([PLAYERS_CTE], f"""
SELECT d.game_id, d.player_id, d.team_id, d.ingested_at,
  CASE WHEN d.player_id NOT IN (SELECT player_id FROM players) THEN 'unknown_player'
       WHEN d.game_id NOT IN (SELECT game_id FROM games WHERE game_id IS NOT NULL) THEN 'unknown_game'
       WHEN d.team_id NOT IN (SELECT team_id FROM teams WHERE team_id IS NOT NULL) THEN 'unknown_team'
       WHEN d.min IS NOT NULL AND d.min NOT IN ('', 'None') AND NOT regexp_matches(d.min, '^\\s*\\d')
         THEN 'bad_minutes'
       WHEN coalesce({_num('d.fgm')} > {_num('d.fga')}, false) OR coalesce({_num('d.fg3m')} > {_num('d.fg3a')}, false)
            OR coalesce({_num('d.ftm')} > {_num('d.fta')}, false) THEN 'made_over_attempted'
  END AS reason
FROM game_details d""")
