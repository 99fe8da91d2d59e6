"""Plan shapes and invariants of the core jobs."""

import os

from hoopline.plans import box_scores, games, season_stats
from hoopline.sources.literals import default_calendar
from hoopline.sources.tables import RAW_SCHEMAS


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_jobs_run_no_python_and_top_k_has_no_global_sort(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    board = season_stats.season_scoring_leaderboard(spark, source)
    plan = board._jdf.queryExecution().sparkPlan().toString()
    assert "TakeOrderedAndProject" in plan
    for df in (board, box_scores.build_player_game_stats(spark, source), games.build_game_table(spark, source)):
        text = _plan(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_calendar_days_join_by_broadcast_hash(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    plan = games.build_game_table(spark, source)._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan


def test_equal_rows_are_compared_only_after_the_shuffle(spark):
    details = spark.createDataFrame([], RAW_SCHEMAS["game_details"])
    plan = box_scores.unified_rows(details)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan[plan.index("Exchange"):]


def test_results_do_not_depend_on_the_number_of_partitions(spark, data_root):
    source = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(tuple, season_stats.player_team_season_stats(spark, source).collect()),
                                  key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_cleaning_twice_equals_cleaning_once(spark, data_root):
    source = os.path.join(data_root, "odd")
    details = box_scores.RawInputs(spark, source).game_details
    once = box_scores.unified_rows(details)
    twice = box_scores.unified_rows(once.withColumns({c: once[c] for c in once.columns}))
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_default_calendar_has_the_overlapping_periods(spark):
    rows = {(r["season"], r["season_type"]): r for r in default_calendar(spark).collect()}
    assert len(rows) == 8
    inner, outer = rows[("2021", "allstar")], rows[("2020", "regular")]
    assert outer["season_start"] <= inner["season_start"] and inner["season_end"] <= outer["season_end"]
