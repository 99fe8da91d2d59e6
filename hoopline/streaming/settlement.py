"""Since when each game's score agrees with its players' points, as games and box scores stream in.

Both feeds go into one running aggregate per game, which keeps what arrived
and when.  The state of a game is then replayed in order of arrival, so
results do not depend on how the feeds were cut into batches, or on which
of them ran ahead.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.functions.numbers import decimal_to_int
from hoopline.functions.text import null_if_missing
from hoopline.plans import sql_text
from hoopline.streaming.sinks import read_latest, start_changes

SCORE = ["pts_home", "pts_away", "home_team_id", "visitor_team_id"]


def game_arrivals(games: DataFrame, details: DataFrame) -> DataFrame:
    """Per game, when its first row of the game feed arrived, and every score and players' points with their arrival.

    Works on streams and on tables.  Rows without points say nothing.
    """
    def points(c: str):
        return decimal_to_int(null_if_missing(F.col(c)))

    score = games.select("game_id", F.unix_micros("ingested_at").alias("at"), points("pts_home").alias("pts_home"),
                         points("pts_away").alias("pts_away"), "home_team_id", "visitor_team_id")
    player = details.select("game_id", F.unix_micros("ingested_at").alias("at"), "team_id", "player_id", points("pts").alias("pts"))
    rows = score.select("game_id", F.col("at").alias("seen"), F.when(
        F.col("pts_home").isNotNull() & F.col("pts_away").isNotNull(), F.struct("at", *SCORE)).alias("score")).unionByName(
        player.where("pts is not null").select("game_id", F.struct("at", "team_id", "player_id", "pts").alias("points")),
        allowMissingColumns=True)
    return rows.groupBy("game_id").agg(F.min("seen").alias("first_seen"), F.collect_set("score").alias("scores"),
                                       F.collect_set("points").alias("points"))


def settled_since(scores: Iterable[dict], points: Iterable[dict]) -> int | None:
    """The arrival since which both teams' points have added up to the latest score without a break, or None.

    Of scores, or points of a player, that arrived together the highest counts, a missing team being lowest.
    """
    def height(event: dict) -> list:
        return [(event[c] is not None, event[c] or 0) for c in (SCORE if "pts_home" in event else ("pts",))]

    events = sorted([*scores, *points], key=lambda e: (e["at"], height(e)))
    of_player, of_team, score, since = {}, defaultdict(int), None, None
    for at, together in groupby(events, key=lambda e: e["at"]):
        for event in together:
            if "pts_home" in event:
                score = event
            else:
                key = event["team_id"], event["player_id"]
                of_team[event["team_id"]] += event["pts"] - of_player.get(key, 0)
                of_player[key] = event["pts"]
        settled = score is not None and all(
            score[team] is not None and of_team[score[team]] == score[pts]
            for team, pts in (("home_team_id", "pts_home"), ("visitor_team_id", "pts_away")))
        since = (at if since is None else since) if settled else None
    return since


def settlements(arrivals: DataFrame) -> DataFrame:
    """``game_id, first_seen_at, settled, settled_at`` of every game that has a score."""
    @F.pandas_udf("bigint")
    def replay(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for scores, points in batches:
            yield pd.Series([settled_since(s, p) for s, p in zip(scores, points)], dtype="Int64")

    since = F.timestamp_micros("since")
    return (arrivals.where(F.size("scores") > 0).select("game_id", "first_seen", replay("scores", "points").alias("since"))
            .select("game_id", F.timestamp_micros("first_seen").alias("first_seen_at"), F.col("since").isNotNull().alias("settled"),
                    since.alias("settled_at")))


def run_settlement(games: DataFrame, details: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Starts the stream over both feeds; games with new arrivals are written per batch."""
    return start_changes(game_arrivals(games, details), output, checkpoint, available_now)


def read_settlements(spark: SparkSession, output: str) -> DataFrame:
    return settlements(read_latest(spark, output, ["game_id"]))


# The same result stated in SQL over the raw tables, for comparison in tests.

SETTLEMENT_SQL = f"""
WITH s AS (
  SELECT game_id, epoch_us(ingested_at) AS came, home_team_id, visitor_team_id,
         {sql_text.decimal_int(sql_text.missing_to_null('pts_home'))} AS pts_home,
         {sql_text.decimal_int(sql_text.missing_to_null('pts_away'))} AS pts_away FROM games),
scores AS (SELECT * FROM s WHERE pts_home IS NOT NULL AND pts_away IS NOT NULL),
points AS (
  SELECT * FROM (SELECT game_id, team_id, player_id, epoch_us(ingested_at) AS came,
                        {sql_text.decimal_int(sql_text.missing_to_null('pts'))} AS pts FROM game_details)
  WHERE pts IS NOT NULL),
instants AS (SELECT game_id, came FROM scores UNION SELECT p.game_id, p.came FROM points p SEMI JOIN scores USING (game_id)),
score_then AS (
  SELECT i.game_id, i.came, s.home_team_id, s.visitor_team_id, s.pts_home, s.pts_away
  FROM instants i JOIN scores s ON s.game_id = i.game_id AND s.came <= i.came
  QUALIFY row_number() OVER (PARTITION BY i.game_id, i.came ORDER BY s.came DESC, s.pts_home DESC, s.pts_away DESC,
                             s.home_team_id DESC NULLS LAST, s.visitor_team_id DESC NULLS LAST) = 1),
totals_then AS (
  SELECT game_id, came, team_id, sum(pts) AS pts FROM (
    SELECT i.game_id, i.came, p.team_id, p.player_id, p.pts FROM instants i JOIN points p ON p.game_id = i.game_id AND p.came <= i.came
    QUALIFY row_number() OVER (PARTITION BY i.game_id, i.came, p.team_id, p.player_id ORDER BY p.came DESC, p.pts DESC) = 1)
  GROUP BY ALL),
agreed AS (
  SELECT i.game_id, i.came, coalesce(s.home_team_id IS NOT NULL AND s.visitor_team_id IS NOT NULL
    AND coalesce(h.pts, 0) = s.pts_home AND coalesce(v.pts, 0) = s.pts_away, false) AS ok
  FROM instants i LEFT JOIN score_then s ON s.game_id = i.game_id AND s.came = i.came
  LEFT JOIN totals_then h ON h.game_id = i.game_id AND h.came = i.came AND h.team_id = s.home_team_id
  LEFT JOIN totals_then v ON v.game_id = i.game_id AND v.came = i.came AND v.team_id = s.visitor_team_id),
since AS (
  SELECT a.game_id, min(a.came) AS came FROM agreed a
  WHERE a.came > coalesce((SELECT max(b.came) FROM agreed b WHERE b.game_id = a.game_id AND NOT b.ok), -1) GROUP BY a.game_id)
SELECT g.game_id, make_timestamp(g.first_seen) AS first_seen_at, since.came IS NOT NULL AS settled, make_timestamp(since.came) AS settled_at
FROM (SELECT game_id, min(came) AS first_seen, count(pts_home + pts_away) AS scored FROM s GROUP BY game_id) g
LEFT JOIN since ON since.game_id = g.game_id WHERE g.scored > 0"""
