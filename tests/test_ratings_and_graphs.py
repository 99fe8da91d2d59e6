"""Ratings and graph jobs against brute-force computations on the smallest scale."""

import math
import os

import numpy as np

from hoopline.plans import team_ratings
from hoopline.plans.box_scores import build_player_game_stats
from hoopline.plans.games import build_game_table, scored_games


def _scored(spark, source):
    rows = scored_games(build_game_table(spark, source)).collect()
    return sorted(rows, key=lambda r: (r["game_date_est"], r["game_id"]))


def test_pagerank_matches_dense_power_iteration(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    edges = {}
    for g in _scored(spark, source):
        if g["pts_home"] == g["pts_away"]:
            continue
        win, lose = ((g["home_team_id"], g["visitor_team_id"]) if g["pts_home"] > g["pts_away"]
                     else (g["visitor_team_id"], g["home_team_id"]))
        edges[(lose, win)] = edges.get((lose, win), 0) + 1
    nodes = sorted({n for e in edges for n in e})
    ix = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    m = np.zeros((n, n))
    for (u, v), w in edges.items():
        m[ix[v], ix[u]] += w
        out[ix[u]] += w
    rank = np.full(n, 1 / n)
    for _ in range(2000):
        flow = m @ np.where(out > 0, rank / np.where(out > 0, out, 1), 0)
        rank = 0.15 / n + 0.85 * (flow + rank[out == 0].sum() / n)
    got = {r["team_id"]: r["rank"] for r in team_ratings.team_win_pagerank(spark, source).collect()}
    assert set(got) == set(nodes)
    for t in nodes:
        assert math.isclose(got[t], rank[ix[t]], rel_tol=1e-6)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)


def test_margin_ratings_minimise_the_squared_residuals(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    games = _scored(spark, source)
    got = team_ratings.margin_based_team_ratings(spark, source).collect()
    r = {row["team_id"]: row["rating"] for row in got}
    h = got[0]["home_advantage"]
    teams = sorted(r)
    ix = {t: i for i, t in enumerate(teams)}
    x = np.zeros((len(games), len(teams) + 1))
    y = np.zeros(len(games))
    for k, g in enumerate(games):
        x[k, ix[g["home_team_id"]]] += 1
        x[k, ix[g["visitor_team_id"]]] -= 1
        x[k, -1] = 1
        y[k] = g["pts_home"] - g["pts_away"]
    best = np.linalg.lstsq(x, y, rcond=None)[0]
    ours = np.array([*(r[t] for t in teams), h])
    assert math.isclose(np.sum((x @ ours - y) ** 2), np.sum((x @ best - y) ** 2), rel_tol=1e-9)
    # The smallest-norm solution centres each connected group, as the constraint asks.
    assert np.allclose(ours, best, rtol=1e-6, atol=1e-6)


def test_teammate_components_match_union_find(spark, data_root):
    source = os.path.join(data_root, "odd")
    rows = build_player_game_stats(spark, source).select("player_id", "game_id", "team_id").collect()
    parent = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    first = {}
    for r in rows:
        find(r["player_id"])
        key = (r["game_id"], r["team_id"])
        if key in first:
            a, b = find(first[key]), find(r["player_id"])
            parent[max(a, b)] = min(a, b)
        else:
            first[key] = r["player_id"]
    groups = {}
    for p in parent:
        groups.setdefault(find(p), []).append(p)
    expected = {p: (min(g), len(g)) for g in groups.values() for p in g}
    got = {r["player_id"]: (r["component_id"], r["component_size"])
           for r in team_ratings.teammate_components(spark, source).collect()}
    assert got == expected
