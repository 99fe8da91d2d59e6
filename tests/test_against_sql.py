"""Every exact job agrees with its SQL statement, on a small scale and on the odd tables."""

import os

import pytest

from compare import assert_same_rows, run_sql
from hoopline.plans import (
    box_score_audit,
    box_scores,
    games,
    missing_games,
    player_analytics,
    player_analytics_sql,
    players,
    plus_minus,
    rosters,
    schedule,
    scoring_totals,
    season_changes,
    season_stats,
    shooting,
    team_analytics,
    team_analytics_sql,
    team_comparisons,
    team_form,
    validation,
    validation_sql,
)

CASES = [
    (box_scores.apply_box_score_corrections, box_scores.CORRECTED_BOX_SCORES_SQL),
    (games.label_games_by_calendar, games.LABELLED_GAMES_SQL),
    (box_scores.orphan_player_ids, box_scores.ORPHAN_PLAYER_IDS_SQL),
    (box_scores.duplicate_player_game_keys, box_scores.DUPLICATE_PLAYER_GAME_KEYS_SQL),
    (box_scores.duplicate_player_game_key_count, box_scores.DUPLICATE_PLAYER_GAME_KEY_COUNT_SQL),
    (games.most_repeated_game_ids, games.MOST_REPEATED_GAME_IDS_SQL),
    (games.season_games_preview, games.SEASON_2020_PREVIEW_SQL),
    (validation.primary_key_violations, validation_sql.KEY_VIOLATIONS_SQL),
    (validation.foreign_key_violations, validation_sql.REFERENCE_VIOLATIONS_SQL),
    (validation.column_rule_violations, validation_sql.COLUMN_VIOLATIONS_SQL),
    (box_scores.made_exceeds_attempted, box_scores.MADE_EXCEEDS_ATTEMPTED_SQL),
    (validation.staging_width_violations, validation_sql.STAGING_VIOLATIONS_SQL),
    (players.build_player_dimension, players.PLAYER_DIMENSION_SQL),
    (games.clean_team_dimension, games.CLEAN_TEAMS_SQL),
    (games.build_game_table, games.GAME_TABLE_SQL),
    (box_scores.build_player_game_stats, box_scores.PLAYER_GAME_STATS_SQL),
    (season_stats.player_team_season_stats, season_stats.SEASON_STATS_SQL),
    (season_stats.season_scoring_leaderboard, season_stats.SCORING_LEADERBOARD_SQL),
    (player_analytics.player_game_log, player_analytics_sql.GAME_LOG_SQL),
    (team_analytics.team_game_totals, team_analytics_sql.GAME_TOTALS_SQL),
    (player_analytics.player_vs_opponent_averages, player_analytics_sql.VS_OPPONENT_SQL),
    (season_stats.season_type_leaderboards, season_stats.SEASON_TYPE_LEADERBOARDS_SQL),
    (season_stats.team_scoring_leaders, season_stats.TEAM_SCORING_LEADERS_SQL),
    (player_analytics.player_season_totals_all_teams, player_analytics_sql.SEASON_TOTALS_ALL_TEAMS_SQL),
    (team_analytics.team_total_vs_box_score_mismatch, team_analytics_sql.TOTAL_MISMATCHES_SQL),
    (player_analytics.did_not_play_reasons, player_analytics_sql.DID_NOT_PLAY_SQL),
    (player_analytics.starters_vs_bench, player_analytics_sql.STARTERS_BENCH_SQL),
    (team_analytics.unlabelled_games_by_month, team_analytics_sql.UNLABELLED_BY_MONTH_SQL),
    (player_analytics.late_box_score_arrivals, player_analytics_sql.LATE_ARRIVALS_SQL),
    (player_analytics.player_name_variants, player_analytics_sql.NAME_VARIANTS_SQL),
    (team_analytics.team_abbreviation_mismatch, team_analytics_sql.ABBREVIATION_MISMATCHES_SQL),
    (players.player_id_list_scan, players.PLAYER_ID_LIST_SQL),
    (games.season_calendar_load, games.CALENDAR_SQL),
    (players.decode_player_responses, players.DECODED_RESPONSES_SQL),
    (box_scores.sentinel_fill_and_strip_apostrophes, box_scores.SANITIZED_BOX_SCORES_SQL),
    (validation.staging_missing_value_profile, validation_sql.MISSING_PROFILE_SQL),
    (players.player_profile_history, players.PROFILE_HISTORY_SQL),
    (box_scores.minutes_played_numeric, box_scores.MINUTES_NUMERIC_SQL),
    (box_scores.stat_text_to_integer, box_scores.COUNTS_AS_INTEGERS_SQL),
    (team_analytics.team_season_standings, team_analytics_sql.STANDINGS_SQL),
    (team_analytics.head_to_head_records, team_analytics_sql.HEAD_TO_HEAD_SQL),
    (team_analytics.home_court_advantage, team_analytics_sql.HOME_ADVANTAGE_SQL),
    (team_analytics.team_scoring_by_season, team_analytics_sql.SCORING_BY_SEASON_SQL),
    (player_analytics.player_career_totals, player_analytics_sql.CAREER_TOTALS_SQL),
    (player_analytics.player_best_scoring_games, player_analytics_sql.BEST_GAMES_SQL),
    (player_analytics.double_and_triple_doubles, player_analytics_sql.DOUBLES_SQL),
    (player_analytics.traded_players_by_season, player_analytics_sql.TRADED_PLAYERS_SQL),
    (player_analytics.quarantine_bad_box_scores, player_analytics_sql.QUARANTINE_SQL),
    (player_analytics.player_games_played, player_analytics_sql.GAMES_PLAYED_SQL),
    (team_analytics.league_scoring_by_month, team_analytics_sql.SCORING_BY_MONTH_SQL),
    (team_analytics.roster_sizes_by_team_season, team_analytics_sql.ROSTER_SIZES_SQL),
    (player_analytics.scoring_streaks, player_analytics_sql.STREAKS_SQL),
    (player_analytics.rolling_ten_game_scoring, player_analytics_sql.ROLLING_SQL),
    (player_analytics.draft_class_scoring, player_analytics_sql.DRAFT_CLASS_SQL),
    (shooting.player_shooting_efficiency, shooting.SHOOTING_EFFICIENCY_SQL),
    (schedule.team_rest_days_win_rate, schedule.HOME_REST_WIN_RATE_SQL),
    (plus_minus.player_plus_minus_leaders, plus_minus.PLUS_MINUS_LEADERS_SQL),
    (box_score_audit.box_score_arithmetic_violations, box_score_audit.ARITHMETIC_VIOLATIONS_SQL),
    (box_score_audit.conflicting_box_score_values, box_score_audit.CONFLICTING_VALUES_SQL),
    (season_changes.player_scoring_improvement, season_changes.SCORING_IMPROVEMENT_SQL),
    (team_comparisons.team_back_to_back_scoring, team_comparisons.BACK_TO_BACK_SQL),
    (team_comparisons.team_record_with_and_without_player, team_comparisons.WITH_AND_WITHOUT_SQL),
    (team_form.pregame_team_form, team_form.PREGAME_FORM_SQL),
    (rosters.player_team_history, rosters.TEAM_HISTORY_SQL),
    (rosters.three_player_combinations, rosters.COMBINATIONS_OF_THREE_SQL),
    (scoring_totals.scoring_totals_by_level, scoring_totals.SCORING_TOTALS_SQL),
    (missing_games.missing_games_from_box_scores, missing_games.REBUILT_RESULTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, scale, job, sql):
    source = os.path.join(data_root, scale)
    assert_same_rows(job(spark, source), run_sql(source, sql))
