"""Reports that help to find and correct wrong box-score rows.

Nothing here changes a row: one report lists rows whose totals do not add
up, the other shows where the conflicting rows of a player and game differ,
which is what a correction rule has to name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.functions.numbers import leading_digits
from hoopline.functions.text import null_if_missing
from hoopline.operators.aggregates import duplicate_keys
from hoopline.plans import sql_text
from hoopline.plans.box_scores import unified_rows
from hoopline.schemas import PLAYER_GAME_COLUMNS
from hoopline.sources.tables import RawInputs

PAIR = ["game_id", "player_id"]


def arithmetic_violations(details: DataFrame) -> DataFrame:
    """Raw rows whose points or rebounds differ from the counts they are made of.

    Field goals include three-pointers, so points are ``2 * fgm + fg3m + ftm``.
    A sum with a missing part is NULL and violates nothing.
    """
    def count(c: str) -> Column:
        return leading_digits(null_if_missing(F.col(c)))

    rows = details.select(
        "game_id", "team_id", "player_id", "ingested_at",
        count("pts").alias("pts"), (2 * count("fgm") + count("fg3m") + count("ftm")).alias("expected_pts"),
        count("reb").alias("reb"), (count("oreb") + count("dreb")).alias("expected_reb"))
    return rows.where((F.col("pts") != F.col("expected_pts")) | (F.col("reb") != F.col("expected_reb")))


def conflicting_values(unified: DataFrame, corrections: DataFrame) -> DataFrame:
    """Every value of the columns in which the rows of a (player, game) pair disagree.

    ``unified`` holds clean rows, equal ones once.  A column in which all
    rows of a pair agree has one value with as many copies as the pair has
    rows, so counting values is enough to leave it out.  ``has_rule`` says
    whether a correction rule names the value.
    """
    repeated = unified.join(duplicate_keys(unified, PAIR), PAIR)
    values = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in PLAYER_GAME_COLUMNS if c not in PAIR]))
    counted = (repeated.select(*PAIR, "dup", values.alias("v"))
               .groupBy(*PAIR, "dup", "v.column_name", "v.value").agg(F.count(F.lit(1)).alias("copies"))
               .where("copies < dup"))
    rules = (corrections.select(*PAIR, "column_name", F.col("bad_value").alias("value")).distinct()
             .withColumn("has_rule", F.lit(True)))
    return counted.join(rules, [*PAIR, "column_name", "value"], "left").select(
        *PAIR, "column_name", "value", "copies", F.coalesce("has_rule", F.lit(False)).alias("has_rule"))


# Jobs over a folder of raw inputs.


def box_score_arithmetic_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows whose points or rebounds do not add up."""
    return arithmetic_violations(RawInputs(spark, source_dir).game_details)


def conflicting_box_score_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the conflicting rows of each player and game differ, and which values a rule already names."""
    t = RawInputs(spark, source_dir)
    return conflicting_values(unified_rows(t.game_details), t.corrections)


# The same results stated in SQL over the raw tables, for comparison in tests.


def _count_sql(c: str) -> str:
    return (f"(CASE WHEN {c} IS NULL OR {c} IN ('', 'None') THEN NULL "
            f"ELSE coalesce(TRY_CAST(regexp_extract({c}, '^[0-9]+') AS BIGINT), 0) END)")


ARITHMETIC_VIOLATIONS_SQL = f"""
SELECT * FROM (
  SELECT game_id, team_id, player_id, ingested_at, {_count_sql('pts')} AS pts,
         2 * {_count_sql('fgm')} + {_count_sql('fg3m')} + {_count_sql('ftm')} AS expected_pts,
         {_count_sql('reb')} AS reb, {_count_sql('oreb')} + {_count_sql('dreb')} AS expected_reb
  FROM game_details)
WHERE pts <> expected_pts OR reb <> expected_reb"""

_VALUES = " UNION ALL ".join(
    f"SELECT game_id, player_id, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM unified_rows"
    for c in PLAYER_GAME_COLUMNS if c not in PAIR)

CONFLICTING_VALUES_SQL = sql_text.with_ctes([sql_text.UNIFIED_ROWS_CTE], f"""
SELECT v.game_id, v.player_id, v.column_name, v.value, count(*) AS copies,
       EXISTS (SELECT 1 FROM corrections k WHERE k.game_id = v.game_id AND k.player_id = v.player_id
               AND k.column_name = v.column_name AND k.bad_value = v.value) AS has_rule
FROM ({_VALUES}) v
WHERE (v.game_id, v.player_id, v.column_name) IN (
  SELECT (game_id, player_id, column_name) FROM ({_VALUES})
  GROUP BY game_id, player_id, column_name
  HAVING count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) > 1)
GROUP BY v.game_id, v.player_id, v.column_name, v.value""")
