"""Shortest chains, nearest neighbours and mergeable summaries against plain loops."""

import math
import os
import random
from collections import defaultdict, deque

import numpy as np
import pytest

from compare import run_sql
from hoopline.operators.graph import shortest_paths
from hoopline.operators.neighbours import nearest_neighbours
from hoopline.plans import daily_usage, sql_text
from hoopline.plans.similar_seasons import MEASURES, similar_player_seasons
from hoopline.plans.team_ratings import shortest_teammate_chains


def _levels(members, start):
    groups, nodes = defaultdict(set), defaultdict(set)
    for node, group in members:
        groups[group].add(node)
        nodes[node].add(group)
    links, queue = {start: 0}, deque([start])
    while queue:
        at = queue.popleft()
        for other in set().union(*(groups[g] for g in nodes[at])) - links.keys():
            links[other] = links[at] + 1
            queue.append(other)
    return links, nodes


def _check_paths(rows, members, start):
    links, nodes = _levels(members, start)
    assert {r[0] for r in rows} == set(nodes) and len(rows) == len(nodes)
    for node, length, path in rows:
        assert length == links.get(node), node
        if path is None:
            assert length is None
        else:
            assert len(path) == length + 1 and path[0] == start and path[-1] == node
            assert all(nodes[a] & nodes[b] for a, b in zip(path, path[1:]))


def test_shortest_paths_equal_a_breadth_first_search(spark):
    rng = random.Random(8)
    members = [(rng.randrange(60), rng.randrange(40)) for _ in range(90)] + [(i, 1000 + i) for i in range(60, 75)]
    members += [(i + 1, 1000 + i) for i in range(60, 75)] + [(5, 1060), (200, 7000)]  # a long chain, and a node alone
    df = spark.createDataFrame(members + members[:5], "node bigint, team bigint")
    _check_paths(list(map(tuple, shortest_paths(df, "node", ["team"], 5).collect())), members, 5)
    assert all(r["links"] is None for r in shortest_paths(df, "node", ["team"], 99_999).collect())


def test_teammate_chains_start_at_the_busiest_player(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    rows = run_sql(source, sql_text.with_ctes(sql_text.PLAYER_GAMES_CHAIN, "SELECT player_id, game_id, team_id FROM player_game_stats"))
    counts = rows.groupby("player_id").size()
    start = int(counts[counts == counts.max()].index.min())
    members = [(int(p), (g, t)) for p, g, t in rows.itertuples(index=False)]
    _check_paths(list(map(tuple, shortest_teammate_chains(spark, source).collect())), members, start)


@pytest.mark.parametrize("cell", [4096, 40])
def test_neighbours_equal_all_distances(spark, cell):
    rng = np.random.default_rng(2)
    points = np.round(rng.normal(0, 1, (500, 3)), 1)
    points[:150] = 0  # a value that many share
    owners = rng.integers(0, 60, 500)
    owners[:80] = 3
    df = spark.createDataFrame([(i, int(o), p.tolist()) for i, (o, p) in enumerate(zip(owners, points))],
                               "id bigint, owner bigint, point array<double>")
    got = defaultdict(list)
    for r in nearest_neighbours(df, 5, cell).orderBy("id", "rank").collect():
        got[r["id"]].append((r["other"], r["distance"]))
    for i in range(500):
        distances = np.sqrt(((points - points[i]) ** 2).sum(axis=1))
        expected = np.sort(distances[owners != owners[i]])[:5]
        assert np.allclose([d for _, d in got[i]], expected) and len({o for o, _ in got[i]}) == 5
        assert all(owners[o] != owners[i] and math.isclose(d, distances[o], abs_tol=1e-12) for o, d in got[i])


def test_few_points_have_few_neighbours(spark):
    schema = "id bigint, owner bigint, point array<double>"
    assert nearest_neighbours(spark.createDataFrame([], schema), 5).count() == 0
    three = spark.createDataFrame([(1, 1, [0.0]), (2, 1, [1.0]), (3, 2, [5.0])], schema)
    assert sorted((r["id"], r["rank"], r["other"], r["distance"]) for r in nearest_neighbours(three, 5).collect()) == [
        (1, 1, 3, 5.0), (2, 1, 3, 4.0), (3, 1, 2, 4.0), (3, 2, 1, 5.0)]


def test_similar_seasons_are_the_nearest(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    rows = run_sql(source, sql_text.with_ctes([sql_text.GAME_TABLE_CTE, *sql_text.PLAYER_GAMES_CHAIN], f"""
        SELECT player_id, season, {', '.join(f'avg(coalesce({m}, 0)) AS {m}' for m in MEASURES)}
        FROM player_game_stats p JOIN game_table g ON p.game_id = g.game_id
        WHERE min IS NOT NULL AND season_type = 'regular' GROUP BY ALL"""))
    means = rows[MEASURES].to_numpy(float)
    spread = means.std(axis=0)
    points, owners = means[:, spread > 0] / spread[spread > 0], rows["player_id"].to_numpy()
    place = {(p, s): i for i, (p, s) in enumerate(zip(rows["player_id"], rows["season"]))}
    got = similar_player_seasons(spark, source).collect()
    assert len({(r["player_id"], r["season"], r["rank"]) for r in got}) == len(got) == 5 * len(rows)
    for r in got:
        a, b = place[r["player_id"], r["season"]], place[r["similar_player_id"], r["similar_season"]]
        distances = np.sqrt(((points - points[a]) ** 2).sum(axis=1))
        assert math.isclose(r["distance"], distances[b], abs_tol=1e-9)
        assert math.isclose(r["distance"], np.sort(distances[owners != owners[a]])[r["rank"] - 1], abs_tol=1e-9)


def test_usage_is_answered_from_daily_summaries(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    rows = run_sql(source, sql_text.with_ctes(sql_text.DATED_CHAIN, """
        SELECT team_id, game_date, player_id, coalesce(pts, 0) AS pts FROM player_game_stats p JOIN game_dates d ON p.game_id = d.game_id
        WHERE min IS NOT NULL AND game_date IS NOT NULL"""))
    rows["day"] = rows["game_date"].dt.date
    got = daily_usage.team_player_usage_last_30_days(spark, source).toPandas()
    last, by_team = rows["day"].max(), {t: g for t, g in rows.groupby("team_id")}
    covered = {(t, d + n * np.timedelta64(1, "D").item()) for t, d in set(zip(rows["team_id"], rows["day"])) for n in range(30)}
    assert set(zip(got["team_id"], got["day"])) == {(t, d) for t, d in covered if d <= last}
    for r in got.sample(300, random_state=1).itertuples():
        team = by_team[r.team_id]
        own = team[(team["day"] <= r.day) & (team["day"] > r.day - 30 * np.timedelta64(1, "D").item())]
        players, points, n = own["player_id"].nunique(), np.sort(own["pts"]), len(own)
        assert r.rows == n and abs(r.players_estimate - players) <= 0.05 * players
        low, high = np.searchsorted(points, r.median_pts) + 1, np.searchsorted(points, r.median_pts, "right")
        assert low <= high and low - 0.01 * n <= math.ceil(n / 2) <= high + 0.01 * n
