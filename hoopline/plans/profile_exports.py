"""Player profiles for other systems: nested documents, and the ids still to be fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.plans import sql_text
from hoopline.plans.players import build_players, decode_responses
from hoopline.plans.season_stats import season_stats_from
from hoopline.session import fresh_path
from hoopline.sources.tables import RawInputs

PROFILE_FIELDS = ["player_id", "first_name", "last_name", "position", "status"]
SEASON_FIELDS = ["season", "season_type", "team_id", "abbreviation", "min", "pts", "ast", "fg_pct"]


def profile_documents(players: DataFrame, stats: DataFrame) -> DataFrame:
    """One row per player with the list of their season statistics, empty for a player without any.

    The list is ordered by season, season type and team, NULLs last.  A
    player has as many entries as seasons and teams, so a list stays short.
    """
    def last(c: str) -> list:
        return [F.col(c).isNull().alias(f"no_{c}"), F.col(c)]

    entry = F.struct(*last("season"), *last("season_type"), *last("team_id"),
                     *[c for c in SEASON_FIELDS if c not in ("season", "season_type", "team_id")])
    lists = stats.groupBy("player_id").agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    seasons = F.transform("entries", lambda e: F.struct(*[e[c].alias(c) for c in SEASON_FIELDS]))
    return players.select(*PROFILE_FIELDS).join(lists, "player_id", "left").select(
        *PROFILE_FIELDS, F.coalesce(seasons, F.array()).alias("seasons"))


def write_documents(documents: DataFrame, path: str) -> DataFrame:
    """Writes one JSON document per row to a new folder and returns what was written."""
    documents.write.mode("errorifexists").json(path)
    return documents.sparkSession.read.schema(documents.schema).json(path)


def fetch_status(listed: DataFrame, responses: DataFrame) -> DataFrame:
    """Per distinct listed id: whether a usable response is still missing, and the attempts so far.

    Several responses stored for one moment are one attempt.
    """
    attempts = (decode_responses(responses, keep_unusable=True)
                .groupBy("player_id", "fetched_at").agg(F.max(F.coalesce("usable", F.lit(False))).alias("usable"))
                .groupBy("player_id").agg(F.max("usable").alias("usable"), F.count("fetched_at").alias("attempts"),
                                          F.max("fetched_at").alias("last_attempt_at")))
    return listed.select("player_id").distinct().join(attempts, "player_id", "left").select(
        "player_id", (~F.coalesce("usable", F.lit(False))).alias("needs_fetch"),
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"), "last_attempt_at")


# Jobs over a folder of raw inputs.


def player_profile_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes a JSON document per player into the shared folder and returns the documents."""
    t = RawInputs(spark, source_dir)
    documents = profile_documents(build_players(t.player_ids, t.player_responses), season_stats_from(t))
    return write_documents(documents, fresh_path(spark, "player-documents"))


# The same results stated in SQL over the raw tables, for comparison in tests.

FETCH_STATUS_SQL = sql_text.with_ctes([sql_text.PLAYERS_CTE], """
SELECT i.player_id, i.player_id NOT IN (SELECT player_id FROM players) AS needs_fetch,
       count(DISTINCT r.fetched_at) AS attempts, max(r.fetched_at) AS last_attempt_at
FROM (SELECT DISTINCT player_id FROM player_ids) i LEFT JOIN player_responses r ON r.player_id = i.player_id
GROUP BY i.player_id""")

# The documents with a row per list entry: its place in the list and its values.
DOCUMENT_ENTRIES_SQL = sql_text.with_ctes(sql_text.SEASON_STATS_CHAIN, """
SELECT p.player_id, p.first_name, p.last_name, p.position, p.status,
       CASE WHEN s.player_id IS NOT NULL THEN row_number() OVER (
         PARTITION BY p.player_id ORDER BY s.season NULLS LAST, s.season_type NULLS LAST, s.team_id NULLS LAST) - 1
       END AS place,
       s.season, s.season_type, s.team_id, s.abbreviation, s.min, s.pts, s.ast, s.fg_pct
FROM players p LEFT JOIN season_stats s ON s.player_id = p.player_id""")
