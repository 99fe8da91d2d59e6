"""The player dimension, built from stored profile responses.

Each listed player was fetched from a profile service; the stored response
bodies are decoded by header name with native JSON expressions.  A body that
is no JSON, is truncated or has an empty row set is unusable and skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoopline.functions.dates import reference_year
from hoopline.functions.documents import field_of_pairs, first_result_set, has_first_row, paired_fields, parse_result_sets
from hoopline.functions.numbers import decimal_to_int, decimal_to_long
from hoopline.functions.text import null_if_empty
from hoopline.operators.cleaning import activity_status, career_span
from hoopline.operators.joins import keep_keys
from hoopline.plans import sql_text
from hoopline.schemas import PROFILE_TEXT_FIELDS
from hoopline.session import written
from hoopline.sources.tables import RawInputs

DEFAULT_AS_OF_YEAR = 2023

# Text fields of a decoded response, in output order (PERSON_ID, FROM_YEAR
# and TO_YEAR are typed separately).
DECODED_TEXT_FIELDS = ["first_name", "last_name", "birthdate", "school", "country", "height",
                       "weight", "jersey", "position", "draft_year", "draft_round",
                       "draft_number"]


def decode_responses(responses: DataFrame, keep_unusable: bool = False) -> DataFrame:
    """Stored responses turned into named profile columns.

    Returns ``player_id, fetched_at, usable, person_id, <text fields>,
    from_year, to_year``.  Unusable responses are dropped unless
    ``keep_unusable`` is set.  A field that is absent, JSON null or ``''``
    is NULL.
    """
    parsed = responses.select(
        "player_id", "fetched_at", first_result_set(parse_result_sets(F.col("payload"))).alias("rs"))
    paired = parsed.select("player_id", "fetched_at", has_first_row(F.col("rs")).alias("usable"),
                           paired_fields(F.col("rs")).alias("p"))
    p = F.col("p")
    decoded = paired.select(
        "player_id",
        "fetched_at",
        "usable",
        *[null_if_empty(field_of_pairs(p, f.upper())).alias(f) for f in DECODED_TEXT_FIELDS],
        null_if_empty(field_of_pairs(p, "PERSON_ID")).alias("_person_id"),
        null_if_empty(field_of_pairs(p, "FROM_YEAR")).alias("_from_year"),
        null_if_empty(field_of_pairs(p, "TO_YEAR")).alias("_to_year"),
    )
    decoded = decoded.select(
        "player_id",
        "fetched_at",
        "usable",
        decimal_to_long("_person_id").alias("person_id"),
        *DECODED_TEXT_FIELDS,
        decimal_to_int("_from_year").alias("from_year"),
        decimal_to_int("_to_year").alias("to_year"),
    )
    return decoded if keep_unusable else decoded.where("usable")


def decoded_response_columns(decoded: DataFrame) -> DataFrame:
    """The published column order of decoded responses."""
    return decoded.select(
        "player_id", "fetched_at", "person_id", "first_name", "last_name", "birthdate", "school",
        "country", "height", "weight", "jersey", "position", "from_year", "to_year",
        "draft_year", "draft_round", "draft_number",
    )


def listed_usable_responses(player_ids: DataFrame, responses: DataFrame) -> DataFrame:
    """Usable decoded responses of players on the list."""
    return keep_keys(decode_responses(responses), player_ids, "player_id")


def build_players(
    player_ids: DataFrame,
    responses: DataFrame,
    as_of_year: int | None = DEFAULT_AS_OF_YEAR,
) -> DataFrame:
    """One profile row per listed player with a usable response, from the latest one.

    ``experience`` is the last minus the first year (0 when either is
    missing) and ``status`` is ``'active'`` when the last year equals
    ``as_of_year``.  The latest response is picked with a partial
    aggregation (``max`` of a struct led by ``fetched_at``), so a player
    fetched many times costs one row per task before the shuffle.
    """
    usable = listed_usable_responses(player_ids, responses)
    carried = ["from_year", "to_year", *PROFILE_TEXT_FIELDS]
    latest = usable.groupBy("player_id").agg(
        F.max(F.struct("fetched_at", *carried)).alias("p")
    )
    year = reference_year(as_of_year)
    return latest.select(
        "player_id",
        *[F.col(f"p.{f}").alias(f) for f in PROFILE_TEXT_FIELDS],
        career_span(F.col("p.from_year"), F.col("p.to_year")).alias("experience"),
        activity_status(F.col("p.to_year"), year).alias("status"),
    )


def profile_history(
    player_ids: DataFrame,
    responses: DataFrame,
    as_of_year: int | None = DEFAULT_AS_OF_YEAR,
) -> DataFrame:
    """Every version of each listed player's profile with its validity interval.

    A version is one distinct ``(player_id, fetched_at)`` of usable
    responses; it is valid until the player's next version.
    """
    versions = (
        listed_usable_responses(player_ids, responses)
        .groupBy("player_id", "fetched_at")
        .agg(F.max(F.struct("from_year", "to_year")).alias("y"))
    )
    w = Window.partitionBy("player_id").orderBy("fetched_at")
    return versions.select(
        "player_id",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(w).alias("valid_to"),
        F.col("y.from_year").alias("from_year"),
        F.col("y.to_year").alias("to_year"),
        activity_status(F.col("y.to_year"), reference_year(as_of_year)).alias("status"),
    )


# Jobs over a folder of raw inputs.


def decode_player_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every usable stored response as named columns (stored repeats give repeated rows)."""
    return decoded_response_columns(decode_responses(RawInputs(spark, source_dir).player_responses))


def build_player_dimension(spark: SparkSession, source_dir: str, as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """The player dimension of a raw load."""
    t = RawInputs(spark, source_dir)
    return build_players(t.player_ids, t.player_responses, as_of_year)


def player_profile_history(spark: SparkSession, source_dir: str, as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Writes all profile versions with their validity into the shared folder and returns them."""
    t = RawInputs(spark, source_dir)
    return written(profile_history(t.player_ids, t.player_responses, as_of_year), "profile-history")


def player_id_list_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The list of player ids to profile, repeats kept."""
    return RawInputs(spark, source_dir).player_ids.select(F.col("player_id").cast("bigint"))


# The same results stated in SQL over the raw tables, for comparison in tests.

PLAYER_DIMENSION_SQL = sql_text.with_ctes([sql_text.PLAYERS_CTE], "SELECT * FROM players")

DECODED_RESPONSES_SQL = sql_text.with_ctes([sql_text.PLAYERS_CTE], """
SELECT player_id, fetched_at, person_id, first_name, last_name, birthdate, school, country, height,
       weight, jersey, position, from_year, to_year, draft_year, draft_round, draft_number
FROM response_fields""")

PROFILE_HISTORY_SQL = sql_text.with_ctes([sql_text.PLAYERS_CTE], """
SELECT player_id, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY player_id ORDER BY fetched_at) AS valid_to,
       from_year, to_year, CASE WHEN to_year = 2023 THEN 'active' ELSE 'retired' END AS status
FROM (SELECT DISTINCT player_id, fetched_at, from_year, to_year FROM listed_responses)""")

PLAYER_ID_LIST_SQL = "SELECT player_id FROM player_ids"
