"""A nightly update equals a full rebuild; games settle whatever the order of their feeds.

The games and points of the small cases are made up for the tests.
"""

import os
import tempfile

from compare import assert_same_rows, run_sql
from hoopline.plans.incremental import rows_until
from hoopline.plans.nightly import nightly_warehouse_update, row_changes
from hoopline.plans.validation import FinalTables
from hoopline.sources.namespace import FINAL, Namespace, new_run_id
from hoopline.sources.tables import RawInputs
from hoopline.streaming.settlement import SETTLEMENT_SQL, game_arrivals, settled_since, settlements

FEED, PROFILES = "2021-01-01", "2023-07-15"


def test_an_update_equals_a_full_rebuild_and_repeats_nothing(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    raw, run_id = RawInputs(spark, source), new_run_id()
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/warehouse"
    ns = Namespace(spark, root)
    early = FinalTables.build(raw.teams, raw.seasons, rows_until(raw.games, FEED), rows_until(raw.game_details, FEED),
                              raw.corrections, raw.player_ids, rows_until(raw.player_responses, PROFILES, "fetched_at"))
    ns.commit({n: {"kind": FINAL, "location": ns.write(df, FINAL, n, run_id)} for n, df in early.items()}, run_id)
    first = {r["table_name"]: r for r in nightly_warehouse_update(spark, source, root, FEED, PROFILES).collect()}
    assert all(first[n]["rows_added"] > 0 for n in ("players", "games", "player_game_stats", "season_stats"))
    for name, rebuilt in FinalTables.from_raw(raw).items():
        before, removed, added, after = row_changes(ns.read(name), rebuilt).first()
        assert removed == added == 0 and before == after == first[name]["rows_after"], name
    again = nightly_warehouse_update(spark, source, root, FEED, PROFILES).collect()
    assert all(r["rows_removed"] == r["rows_added"] == 0 for r in again) and len(again) == 6


def _score(at, home, away, home_team=1, visitor=2):
    return {"at": at, "pts_home": home, "pts_away": away, "home_team_id": home_team, "visitor_team_id": visitor}


def _points(at, team, player, pts):
    return {"at": at, "team_id": team, "player_id": player, "pts": pts}


def test_a_game_is_settled_while_both_teams_add_up():
    points = [_points(1, 1, 10, 50), _points(2, 2, 20, 40), _points(5, 1, 11, 3)]
    assert settled_since([_score(3, 50, 40)], points[:2]) == 3
    assert settled_since([_score(3, 50, 40)], points) is None
    assert settled_since([_score(3, 50, 40), _score(9, 53, 40)], points) == 9
    assert settled_since([_score(3, 50, 40), _score(5, 53, 40)], points) == 3  # both change at once, so there is no break
    assert settled_since([_score(3, 50, 40, None)], points[:2]) is None
    assert settled_since([_score(3, 50, 40), _score(3, 49, 60)], points[:2]) == 3  # the highest of a tie
    assert settled_since([_score(3, 50, 40)], [*points[:2], _points(6, 1, 10, 49), _points(8, 1, 10, 50)]) == 8


def test_settlements_equal_sql(spark, data_root):
    source = os.path.join(data_root, "odd")
    t = RawInputs(spark, source)
    assert_same_rows(settlements(game_arrivals(t.games, t.game_details)), run_sql(source, SETTLEMENT_SQL))
