"""Publishing on small clean tables: a clean load publishes, a dirty one leaves the tables as they were."""

import datetime
import json
import tempfile
from pathlib import Path

from hoopline.plans import publish
from hoopline.plans.publish import publish_all_tables
from hoopline.plans.validation import FinalTables
from hoopline.schemas import BOX_SCORE_COLUMNS, FINAL_TABLES, GAME_COLUMNS, TEAM_COLUMNS
from hoopline.sources import namespace
from hoopline.sources.namespace import Namespace
from hoopline.sources.tables import RAW_SCHEMAS, RawInputs

UTC = datetime.timezone.utc


def _payload(pid, first, last):
    # A made-up profile response for the test.
    headers = ["PERSON_ID", "FIRST_NAME", "LAST_NAME", "POSITION", "FROM_YEAR", "TO_YEAR", "DRAFT_YEAR"]
    return json.dumps({"resultSets": [{"headers": headers, "rowSet": [[pid, first, last, "Guard", 2015, 2023, "2014"]]}]})


def _write_raw(spark, folder, home_points="101.0"):
    teams = [tuple(["0", t, "1990", "2100", abbr, "Nick", "1990", "City", "Arena", "18000", "O", "G", "H", ""])
             for t, abbr in ((1, "AAA"), (2, "BBB"))]
    spark.createDataFrame(teams, RAW_SCHEMAS["teams"]).write.parquet(f"{folder}/teams.parquet")
    spark.createDataFrame([("2020", "regular", datetime.date(2020, 12, 22), datetime.date(2021, 5, 16))],
                          RAW_SCHEMAS["seasons"]).write.parquet(f"{folder}/seasons.parquet")
    arrived = datetime.datetime(2021, 1, 11, 3, tzinfo=UTC)
    game = {c: None for c in GAME_COLUMNS}
    game.update(game_date_est="2021-01-10", game_id=7, game_status_text="Final", home_team_id=1, visitor_team_id=2,
                season="2020", pts_home=home_points, pts_away="99.0", home_team_wins="1")
    rows = [tuple(game[c] for c in GAME_COLUMNS) + (arrived,)]
    if home_points != "101.0":
        other = dict(game, game_date_est="2021-01-11")
        rows.append(tuple(other[c] for c in GAME_COLUMNS) + (arrived,))
    spark.createDataFrame(rows, RAW_SCHEMAS["games"]).write.parquet(f"{folder}/games.parquet")
    details = []
    for pid, team in ((10, 1), (20, 2)):
        row = {c: "0.0" for c in BOX_SCORE_COLUMNS}
        row.update(game_id=7, team_id=team, team_abbreviation="AAA" if team == 1 else "BBB", team_city="City",
                   player_id=pid, player_name="Made Up", nickname=None, start_position="G", comment=None,
                   min="30:00", fg_pct="0.5", fg3_pct="0.0", ft_pct="0.0", pts="10.0", fgm="5.0", fga="10.0")
        details.append(tuple(row[c] for c in BOX_SCORE_COLUMNS) + (arrived,))
    spark.createDataFrame(details, RAW_SCHEMAS["game_details"]).write.parquet(f"{folder}/game_details.parquet")
    spark.createDataFrame([], RAW_SCHEMAS["corrections"]).write.parquet(f"{folder}/corrections.parquet")
    spark.createDataFrame([(10,), (20,)], RAW_SCHEMAS["player_ids"]).write.parquet(f"{folder}/player_ids.parquet")
    fetched = datetime.datetime(2023, 7, 1, tzinfo=UTC)
    spark.createDataFrame([(10, _payload(10, "Ann", "One"), fetched), (20, _payload(20, "Bo", "Two"), fetched)],
                          RAW_SCHEMAS["player_responses"]).write.parquet(f"{folder}/player_responses.parquet")


def test_clean_load_publishes_and_a_dirty_one_changes_nothing(spark):
    clean, dirty = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    warehouse = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/warehouse"
    _write_raw(spark, clean)
    _write_raw(spark, dirty, home_points="120.0")

    first = {r["table_name"]: r for r in publish_all_tables(spark, clean, warehouse).collect()}
    assert all(r["published"] for r in first.values()), first
    ns = Namespace(spark, warehouse)
    assert ns.tables() == sorted(["teams", "seasons", "players", "games", "player_game_stats", "season_stats"])
    before = {t: sorted(map(tuple, ns.read(t).collect()), key=repr) for t in ns.tables()}
    assert first["season_stats"]["row_count"] == 2

    second = {r["table_name"]: r for r in publish_all_tables(spark, dirty, warehouse).collect()}
    assert not any(r["published"] for r in second.values())
    assert second["games"]["key_violations"] == 2
    after = {t: sorted(map(tuple, ns.read(t).collect()), key=repr) for t in ns.tables()}
    assert after == before

    again = {r["table_name"]: r for r in publish_all_tables(spark, clean, warehouse).collect()}
    assert all(r["published"] for r in again.values())
    assert {t: sorted(map(tuple, ns.read(t).collect()), key=repr) for t in ns.tables()} == before


def test_reset_leaves_exactly_the_six_tables_and_a_stopped_run_changes_nothing(spark):
    from hoopline.plans.publish import namespace_reset_and_cleanup

    clean = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    warehouse = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/warehouse"
    _write_raw(spark, clean)
    names = sorted(r["table_name"] for r in namespace_reset_and_cleanup(spark, clean, warehouse).collect())
    assert names == sorted(["teams", "seasons", "players", "games", "player_game_stats", "season_stats"])
    ns = Namespace(spark, warehouse)
    before = {t: sorted(map(tuple, ns.read(t).collect()), key=repr) for t in names}

    class Stop(Exception):
        pass

    def stop(step, table):
        if step == "written" and table == "games":
            raise Stop()

    try:
        publish_all_tables(spark, clean, warehouse, progress=stop)
    except Stop:
        pass
    assert {t: sorted(map(tuple, ns.read(t).collect()), key=repr) for t in names} == before
    rerun = publish_all_tables(spark, clean, warehouse).collect()
    assert all(r["published"] for r in rerun)
    assert ns.tables() == names
    assert {t: sorted(map(tuple, ns.read(t).collect()), key=repr) for t in names} == before


def _runs(warehouse):
    """The folders of table data in a namespace, by table."""
    return sorted(str(p.relative_to(warehouse).parent) for p in Path(warehouse).glob("*/*/run=*") if p.parts[-3] in ("data", "staging"))


def test_a_reset_deletes_the_data_of_the_tables_it_drops(spark, monkeypatch):
    clean = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    warehouse = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/warehouse"
    _write_raw(spark, clean)
    six = sorted(f"data/{t}" for t in ("teams", "seasons", "players", "games", "player_game_stats", "season_stats"))
    for _ in range(2):
        publish.namespace_reset_and_cleanup(spark, clean, warehouse)
        assert _runs(warehouse) == six
    publish.load_staging_tables(spark, clean, warehouse)
    publish.load_staging_tables(spark, clean, warehouse)
    assert _runs(warehouse) == sorted([*six, *(f"staging/{t}" for t in ("teams", "games", "game_details", "player_ids"))])
    ns = Namespace(spark, warehouse)
    publish.drop_staging(ns)
    assert _runs(warehouse) == six
    monkeypatch.setattr(namespace, "_made_here", set())  # as if another process had written the tables
    left = publish.reset_namespace(ns)
    assert ns.tables() == [] and len(left) == 6 and _runs(warehouse) == six


def test_staging_counts_every_row_of_each_feed(spark):
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write_raw(spark, source)
    for table, copies in (("player_ids", 3), ("game_details", 2)):  # repeated rows count
        rows = spark.createDataFrame(spark.read.parquet(f"{source}/{table}.parquet").collect() * copies, RAW_SCHEMAS[table])
        rows.write.mode("append").parquet(f"{source}/{table}.parquet")
    warehouse = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/warehouse"
    counts = dict(map(tuple, publish.load_staging_tables(spark, source, warehouse).collect()))
    assert counts == {"teams": 2, "games": 1, "game_details": 6, "player_ids": 8}
    staged = Namespace(spark, warehouse).read("staging_player_ids")
    assert sorted(r["player_id"] for r in staged.collect()) == [10] * 4 + [20] * 4


def test_later_tables_are_built_from_those_already_written(spark):
    source, kept = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write_raw(spark, source)
    reads = {}

    def write(name, table):
        reads[name] = {Path(f).parent.name for f in table.inputFiles()}
        table.write.parquet(f"{kept}/{name}")
        return spark.read.parquet(f"{kept}/{name}")

    tables = FinalTables.from_raw(RawInputs(spark, source), keep=write)
    assert list(reads) == FINAL_TABLES
    assert reads["season_stats"] == {"player_game_stats", "games", "teams"}
    assert "players" in reads["player_game_stats"] and "player_responses.parquet" not in reads["player_game_stats"]
    assert tables.season_stats.count() == 2
