"""The team and league reports stated in SQL over the raw tables, for comparison in tests."""

from __future__ import annotations

from hoopline.plans.sql_text import (
    CORRECTED_ROWS_CTE,
    GAME_TABLE_CTE,
    PERIOD_ROWS_CHAIN,
    PLAYER_GAMES_CHAIN,
    SCORED_GAMES_CTE,
    UNIFIED_ROWS_CTE,
    UNPROFILED_PLAYER_GAMES_CTE,
    decimal_int,
    half_even,
    missing_to_null,
    with_ctes,
)

_LABELLED_SIDES = """
sides AS (
  SELECT season, season_type, home_team_id AS team_id, pts_home AS pf, pts_away AS pa
  FROM game_table WHERE season IS NOT NULL AND pts_home IS NOT NULL AND pts_away IS NOT NULL
  UNION ALL
  SELECT season, season_type, visitor_team_id AS team_id, pts_away AS pf, pts_home AS pa
  FROM game_table WHERE season IS NOT NULL AND pts_home IS NOT NULL AND pts_away IS NOT NULL
)"""

STANDINGS_SQL = with_ctes([GAME_TABLE_CTE, _LABELLED_SIDES], f"""
SELECT season, season_type, team_id, count(*) AS games,
       count(*) FILTER (WHERE pf > pa) AS wins, count(*) FILTER (WHERE pf < pa) AS losses,
       {half_even('count(*) FILTER (WHERE pf > pa) / count(*)', 3)} AS win_pct
FROM sides GROUP BY season, season_type, team_id""")

SCORING_BY_SEASON_SQL = with_ctes([GAME_TABLE_CTE, _LABELLED_SIDES], """
SELECT season, season_type, team_id, count(*) AS games, CAST(sum(pf) AS BIGINT) AS points_for,
       CAST(sum(pa) AS BIGINT) AS points_against, sum(pf) / count(*) AS avg_for,
       sum(pa) / count(*) AS avg_against
FROM sides GROUP BY season, season_type, team_id""")

HOME_ADVANTAGE_SQL = with_ctes([GAME_TABLE_CTE], """
SELECT season, season_type, count(*) AS games, count(*) FILTER (WHERE pts_home > pts_away) AS home_wins,
       count(*) FILTER (WHERE pts_home > pts_away) / count(*) AS home_win_rate,
       avg(pts_home - pts_away) AS mean_margin
FROM game_table WHERE pts_home IS NOT NULL AND pts_away IS NOT NULL
GROUP BY season, season_type""")

HEAD_TO_HEAD_SQL = with_ctes([GAME_TABLE_CTE, SCORED_GAMES_CTE], """
SELECT team_a, team_b, count(*) AS games, count(*) FILTER (WHERE a > b) AS team_a_wins,
       count(*) FILTER (WHERE a < b) AS team_b_wins, CAST(sum(a) AS BIGINT) AS team_a_points,
       CAST(sum(b) AS BIGINT) AS team_b_points
FROM (
  SELECT least(home_team_id, visitor_team_id) AS team_a, greatest(home_team_id, visitor_team_id) AS team_b,
         CASE WHEN home_team_id <= visitor_team_id THEN pts_home ELSE pts_away END AS a,
         CASE WHEN home_team_id <= visitor_team_id THEN pts_away ELSE pts_home END AS b
  FROM scored_games
  WHERE home_team_id IS NOT NULL AND visitor_team_id IS NOT NULL)
GROUP BY team_a, team_b""")

SCORING_BY_MONTH_SQL = with_ctes([GAME_TABLE_CTE], """
SELECT strftime(game_date_est, '%Y-%m') AS month, count(*) AS games,
       avg(pts_home + pts_away) AS avg_total_points
FROM (SELECT DISTINCT game_id, game_date_est, pts_home, pts_away FROM game_table
      WHERE pts_home IS NOT NULL AND pts_away IS NOT NULL)
GROUP BY 1""")

UNLABELLED_BY_MONTH_SQL = with_ctes([GAME_TABLE_CTE], """
SELECT strftime(game_date_est, '%Y-%m') AS month, count(DISTINCT game_id) AS games
FROM game_table WHERE season IS NULL GROUP BY 1""")

_SUMS = ["pts", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb", "ast", "stl", "blk",
         "tos", "pf"]

GAME_TOTALS_SQL = with_ctes(PLAYER_GAMES_CHAIN, "SELECT game_id, team_id, count(*) AS players, " + ", ".join(
    f"CAST(sum(coalesce({c}, 0)) AS BIGINT) AS {c}" for c in _SUMS) + """,
       CASE WHEN sum(coalesce(fga, 0)) != 0 THEN sum(coalesce(fgm, 0)) / sum(coalesce(fga, 0)) END AS fg_pct
FROM player_game_stats GROUP BY game_id, team_id""")

TOTAL_MISMATCHES_SQL = with_ctes([UNIFIED_ROWS_CTE, CORRECTED_ROWS_CTE, UNPROFILED_PLAYER_GAMES_CTE, f"""
box AS (SELECT game_id, team_id, sum(coalesce(pts, 0)) AS box_points
        FROM unprofiled_player_games GROUP BY game_id, team_id),
feed AS (SELECT DISTINCT game_id, home_team_id, visitor_team_id,
                {decimal_int(missing_to_null('pts_home'))} AS pts_home,
                {decimal_int(missing_to_null('pts_away'))} AS pts_away FROM games),
sides AS (SELECT game_id, 'home' AS side, home_team_id AS team_id, pts_home AS team_points FROM feed
          UNION ALL SELECT game_id, 'away', visitor_team_id, pts_away FROM feed)"""], """
SELECT s.game_id, s.side, s.team_id, s.team_points, CAST(coalesce(b.box_points, 0) AS BIGINT) AS box_points
FROM sides s LEFT JOIN box b ON s.game_id = b.game_id AND s.team_id = b.team_id
WHERE s.team_points IS NOT NULL AND s.team_points != coalesce(b.box_points, 0)""")

ROSTER_SIZES_SQL = with_ctes(PERIOD_ROWS_CHAIN, """
SELECT team_id, season, season_type, count(DISTINCT player_id) AS players,
       count(DISTINCT CASE WHEN min IS NOT NULL THEN player_id END) AS players_who_played
FROM rows_with_periods WHERE season IS NOT NULL GROUP BY team_id, season, season_type""")

ABBREVIATION_MISMATCHES_SQL = """
SELECT d.team_id, d.team_abbreviation, t.abbreviation AS expected, count(*) AS rows
FROM game_details d JOIN teams t ON d.team_id = t.team_id
WHERE d.team_abbreviation IS DISTINCT FROM t.abbreviation
GROUP BY d.team_id, d.team_abbreviation, t.abbreviation"""
