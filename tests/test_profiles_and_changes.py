"""Player documents, the report of changed statistics, and positions predicted from box scores."""

import os

from pyspark.sql import functions as F

from compare import assert_same_rows, run_sql
from hoopline.plans.profile_exports import DOCUMENT_ENTRIES_SQL, fetch_status, player_profile_documents
from hoopline.plans.season_changes import change_report, season_stats_change_report
from hoopline.schemas import SEASON_STATS_COLUMNS
from hoopline.sources.csv import read_csv_inferred, read_key_list


def test_documents_hold_every_season_in_order(spark, data_root):
    source = os.path.join(data_root, "odd")
    documents = player_profile_documents(spark, source)
    assert documents.where("seasons is null").isEmpty()
    entries = documents.select("player_id", "first_name", "last_name", "position", "status",
                               F.posexplode_outer("seasons").alias("place", "s")).select("*", "s.*").drop("s")
    assert_same_rows(entries, run_sql(source, DOCUMENT_ENTRIES_SQL))


def test_changes_are_told_apart(spark):
    def row(player, season, **values):
        return tuple({"player_id": player, "season": season, "pts": 1.0, **values}.get(c) for c in SEASON_STATS_COLUMNS)

    types = ", ".join(c + (" bigint" if c in ("player_id", "team_id") else " string" if c in (
        "season", "season_type", "abbreviation", "fg_pct", "fg3_pct", "ft_pct") else " double") for c in SEASON_STATS_COLUMNS)
    before = spark.createDataFrame([row(1, None), row(2, "2020"), row(3, "2020", ast=2.0)], types)
    after = spark.createDataFrame([row(1, None), row(3, "2020", pts=4.0), row(4, "2021")], types)
    got = sorted(change_report(before, after).select("player_id", "change", "changed_columns", "pts_before", "pts_after").collect())
    assert [tuple(r) for r in got] == [
        (2, "removed", [], 1.0, None), (3, "changed", ["ast", "pts"], 1.0, 4.0), (4, "added", [], None, 1.0)]


def test_nothing_changes_after_the_last_arrival(spark, data_root):
    assert season_stats_change_report(spark, os.path.join(data_root, "sf0.001"), cutoff="2100-01-01").isEmpty()


def test_ids_are_found_by_their_header(spark, tmp_path):
    (tmp_path / "ids.csv").write_text("NOTE,PLAYER_ID\na,7\nb,8\nc,7\n")
    listed = read_key_list(spark, str(tmp_path / "ids.csv"))
    assert sorted(r["player_id"] for r in listed.collect()) == [7, 7, 8]
    responses = spark.createDataFrame([(7, "<html>made-up error page</html>", None)], "player_id bigint, payload string, fetched_at timestamp")
    assert sorted(map(tuple, fetch_status(listed, responses).collect())) == [(7, True, 0, None), (8, True, 0, None)]


def test_an_inferred_scan_finds_types_and_keeps_values(spark, tmp_path):
    (tmp_path / "games.csv").write_text(
        'GAME_DATE,GAME_ID,PTS,PCT,NOTE,AT,WON\n2021-01-10,7,101.0,0.5,"a ""b"",\nc",2021-01-10 03:00:00,true\n,22000000000,,1,,,\n')
    found = read_csv_inferred(spark, str(tmp_path / "games.csv"))
    assert dict(found.dtypes) == {"GAME_DATE": "date", "GAME_ID": "bigint", "PTS": "double", "PCT": "double", "NOTE": "string",
                                  "AT": "timestamp", "WON": "boolean"}
    first, second = found.collect()
    assert (str(first["GAME_DATE"]), first["GAME_ID"], first["PTS"], first["NOTE"], first["WON"]) == (
        "2021-01-10", 7, 101.0, 'a "b",\nc', True)
    assert second["GAME_ID"] == 22_000_000_000 and second["PTS"] is None and second["GAME_DATE"] is None
