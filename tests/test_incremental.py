"""Merging a late batch gives the table that a full build gives."""

from hoopline.plans.box_scores import build_player_games
from hoopline.plans.incremental import merge_player_games
from hoopline.schemas import BOX_SCORE_COLUMNS

SCHEMA = ", ".join(f"{c} {'bigint' if c in ('game_id', 'team_id', 'player_id') else 'string'}" for c in BOX_SCORE_COLUMNS)


def _row(game_id, player_id, pts):
    values = {"game_id": game_id, "team_id": 1, "player_id": player_id, "min": "30:00", "pts": pts}
    return tuple(values.get(c) for c in BOX_SCORE_COLUMNS)


def test_copies_spelled_differently_survive_a_merge_as_in_a_full_build(spark):
    early = spark.createDataFrame([_row(1, 7, "20"), _row(2, 7, "11"), _row(None, 7, "3")], SCHEMA)
    late = spark.createDataFrame([_row(1, 7, "20.0"), _row(1, 8, "5"), _row(None, 7, "3")], SCHEMA)
    players = spark.createDataFrame([(7,), (8,)], "player_id bigint")
    rules = spark.createDataFrame([], "game_id bigint, player_id bigint, column_name string, bad_value string")
    everything = early.union(late)

    def rows(df):
        return sorted(map(str, df.collect()))

    full = rows(build_player_games(everything, rules, players))
    merged = merge_player_games(build_player_games(early, rules, players), everything, late, rules, players)
    assert rows(merged) == full and len(full) == 5
    assert rows(merge_player_games(merged, everything, late, rules, players)) == full
