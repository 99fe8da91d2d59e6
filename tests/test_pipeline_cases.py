"""The cleaning and roll-up rules on small hand-built tables."""

import datetime

from pyspark.sql import functions as F

from hoopline.operators.cleaning import delete_matching, null_columns_where
from hoopline.operators.joins import range_join
from hoopline.operators.quality import check_columns, check_foreign_keys, check_primary_key
from hoopline.plans.box_scores import build_player_games
from hoopline.plans.games import build_games
from hoopline.plans.season_stats import season_stats
from hoopline.schemas import BOX_SCORE_COLUMNS

D = datetime.date

# A calendar of eight periods in which 7 to 9 March 2021 lies in two of them.
CALENDAR = [
    ("2020", "allstar", D(2020, 2, 14), D(2020, 2, 16)),
    ("2020", "playoffs", D(2020, 8, 17), D(2020, 10, 11)),
    ("2020", "preseason", D(2020, 12, 11), D(2020, 12, 19)),
    ("2020", "regular", D(2020, 12, 22), D(2021, 5, 16)),
    ("2021", "allstar", D(2021, 3, 7), D(2021, 3, 9)),
    ("2021", "playoffs", D(2021, 5, 22), D(2021, 7, 20)),
    ("2021", "preseason", D(2021, 10, 3), D(2021, 10, 15)),
    ("2021", "regular", D(2021, 10, 19), D(2022, 4, 10)),
]
SEASONS_SCHEMA = "season string, season_type string, season_start date, season_end date"


def _box(game_id, min_, fgm, fga, ftm, fta, pts, pm, player_id=10, team_id=1, **extra):
    row = {c: None for c in BOX_SCORE_COLUMNS}
    row.update(game_id=game_id, team_id=team_id, team_abbreviation="AAA", player_id=player_id,
               player_name="Made Up", min=min_, fgm=fgm, fga=fga, ftm=ftm, fta=fta, pts=pts,
               plus_minus=pm)
    for c in ("fg_pct", "fg3m", "fg3a", "fg3_pct", "ft_pct", "oreb", "dreb", "reb", "ast", "stl",
              "blk", "tos", "pf"):
        row[c] = "None" if min_ == "None" else "0.0"
    row.update(extra)
    return row


def _games_df(spark, rows):
    cols = ["game_date_est", "game_id", "home_team_id", "visitor_team_id", "pts_home", "pts_away",
            "home_team_wins"]
    return spark.createDataFrame(rows, ", ".join(
        f"{c} {'bigint' if c.endswith('_id') else 'string'}" for c in cols))


def _details_df(spark, rows):
    schema = ", ".join(f"{c} {'bigint' if c in ('game_id', 'team_id', 'player_id') else 'string'}"
                       for c in BOX_SCORE_COLUMNS)
    return spark.createDataFrame([tuple(r[c] for c in BOX_SCORE_COLUMNS) for r in rows], schema)


def test_season_roll_up_of_one_player(spark):
    seasons = spark.createDataFrame(CALENDAR, SEASONS_SCHEMA)
    games = _games_df(spark, [
        ("2020-12-22", 1, 1, 2, "100.0", "90.0", "1"),
        ("2021-01-10", 2, 1, 2, "100.0", "90.0", "1"),
        ("2021-02-01", 3, 1, 2, "100.0", "90.0", "1"),
        ("2021-05-16", 4, 1, 2, "100.0", "90.0", "1"),
        ("2021-05-18", 5, 1, 2, "100.0", "90.0", "1"),
    ])
    details = _details_df(spark, [
        _box(1, "30:59", "5.0", "10.0", "2.0", "2.0", "12.0", "-1.0"),
        _box(2, "20:30", "4.0", "9.0", "1.0", "2.0", "9.0", "None"),
        _box(3, "None", "None", "None", "None", "None", "None", "None", comment="DNP"),
        _box(4, "11:00", "0.0", "4.0", "0.0", "1.0", "0.0", "0.0"),
        _box(5, "10:00", "1.0", "2.0", "0.0", "0.0", "2.0", "3.0"),
    ])
    teams = spark.createDataFrame([(1, "AAA")], "team_id bigint, abbreviation string")
    players = spark.createDataFrame([(10,)], "player_id bigint")
    rules = spark.createDataFrame([], "game_id bigint, player_id bigint, column_name string, bad_value string")
    pgs = build_player_games(details, rules, players)
    stats = season_stats(pgs, build_games(games, seasons), teams)
    got = {r["season"]: r.asDict() for r in stats.collect()}
    assert set(got) == {"2020", None}
    reg = got["2020"]
    assert reg["season_type"] == "regular"
    assert (reg["min"], reg["pts"], reg["fgm"], reg["fga"], reg["ftm"], reg["fta"], reg["plus_minus"]) == (
        15.2, 5.2, 2.2, 5.8, 0.8, 1.2, -0.2)
    assert (reg["fg_pct"], reg["fg3_pct"], reg["ft_pct"]) == ("37.9", "0.0", "66.7")
    gap = got[None]
    assert (gap["min"], gap["pts"], gap["fg_pct"], gap["ft_pct"], gap["plus_minus"]) == (10.0, 2.0, "50.0", "0.0", 3.0)


def test_overlapping_periods_give_two_rows_and_a_key_violation(spark):
    seasons = spark.createDataFrame(CALENDAR, SEASONS_SCHEMA)
    games = _games_df(spark, [("2021-03-08", 7, 1, 2, "100.0", "90.0", "1"),
                              ("2021-03-08", 7, 1, 2, "100.0", "90.0", "1"),
                              ("2019-01-01", 8, 1, 2, "None", "", "0")])
    table = build_games(games, seasons)
    labels = sorted((r["game_id"], r["season"], r["season_type"]) for r in table.collect())
    assert labels == [(7, "2020", "regular"), (7, "2021", "allstar"), (8, None, None)]
    violations = check_primary_key(table, ["game_id"], "games").collect()
    assert [(r["key_value"], r["rows"]) for r in violations] == [("7", 2)]
    assert table.where("game_id = 8").first()["pts_home"] is None


def test_copies_collapse_after_formatting_and_rules_keep_null_values(spark):
    players = spark.createDataFrame([(10,)], "player_id bigint")
    rules = spark.createDataFrame([(1, 10, "fga", "20.0")], "game_id bigint, player_id bigint, column_name string, bad_value string")
    details = _details_df(spark, [
        _box(1, "30:00", "5.0", "20.0", "0.0", "0.0", "10.0", "1.0", fg_pct="0.4286"),
        _box(1, "30:00", "5.0", "19.0", "0.0", "0.0", "10.0", "1.0", fg_pct="0.4286"),
        _box(1, "30:00", "5.0", "19.0", "0.0", "0.0", "10.0", "1.0", fg_pct="0.429", comment="late"),
        _box(1, "30:00", "5.0", None, "0.0", "0.0", "10.0", "1.0"),
        _box(2, "12:00", "1.0", "2.0", "0.0", "0.0", "2.0", "1.0", player_id=99),
    ])
    out = build_player_games(details, rules, players).collect()
    assert sorted((r["fga"], r["fg_pct"]) for r in out if r["fga"] is not None) == [(19, "0.429")]
    assert len([r for r in out if r["fga"] is None]) == 1
    assert {r["player_id"] for r in out} == {10}


def test_blanking_reads_the_original_minutes(spark):
    df = spark.createDataFrame([(None, "4.0"), ("10:00", "4.0")], "min string, pts string")
    out = null_columns_where(df, F.col("min").isNull(), ["min", "pts"]).collect()
    assert [tuple(r) for r in out] == [(None, None), ("10:00", "4.0")]


def test_delete_matching_compares_text_exactly(spark):
    df = spark.createDataFrame([(1, 1, "20.0"), (1, 1, "20"), (1, 1, None), (1, 2, "20.0")],
                               "game_id bigint, player_id bigint, fga string")
    rules = spark.createDataFrame([(1, 1, "fga", "20.0"), (5, 5, "fga", "1.0")],
                                  "game_id bigint, player_id bigint, column_name string, bad_value string")
    out = delete_matching(df, rules, ["game_id", "player_id"], ["fga"]).collect()
    assert sorted((r["player_id"], r["fga"] or "") for r in out) == [(1, ""), (1, "20"), (2, "20.0")]


def test_range_join_ignores_reversed_and_missing_periods(spark):
    periods = spark.createDataFrame(
        [("a", D(2021, 1, 1), D(2021, 1, 3)), ("bad", D(2021, 1, 5), D(2021, 1, 1)), ("none", None, D(2021, 1, 2))],
        "label string, s date, e date")
    df = spark.createDataFrame([(D(2021, 1, 1),), (D(2021, 1, 3),), (D(2021, 1, 4),)], "d date")
    out = sorted((r["d"].day, r["label"]) for r in range_join(df, periods, "d", "s", "e", ["label"]).collect())
    assert out == [(1, "a"), (3, "a"), (4, None)]


def test_foreign_key_with_a_null_part_passes(spark):
    child = spark.createDataFrame([("2020", None), ("2030", "regular"), ("2030", "regular"), ("2020", "regular")],
                                  "season string, season_type string")
    parent = spark.createDataFrame([("2020", "regular")], "season string, season_type string")
    out = check_foreign_keys(child, [(["season", "season_type"], parent, ["season", "season_type"])], "games").collect()
    assert [(r["reference"], r["key_value"], r["rows"]) for r in out] == [("season,season_type", "2030|regular", 2)]


def test_column_rules_count_nulls_and_over_wide_text(spark):
    df = spark.createDataFrame([(None, "ABCD"), (1, "AB"), (2, None)], "team_id bigint, abbreviation string")
    out = check_columns(df, "teams", ["team_id"], {"abbreviation": 3}).collect()
    assert sorted((r["column_name"], r["rule"], r["rows"]) for r in out) == [
        ("abbreviation", "too_long", 1), ("team_id", "null", 1)]
