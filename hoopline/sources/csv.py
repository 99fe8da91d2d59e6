"""CSV sources: box-score files, the team bulk load, inferred scans and id lists.

Files are read by Spark's CSV source, bound to the declared columns by
position (header names are ignored).  Quoted fields may hold separators,
doubled quotes and line breaks, which needs ``multiLine``: each file is
then read by one task, so large feeds should arrive as many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.functions.text import null_if_empty
from hoopline.schemas import BOX_SCORE_SCHEMA, TEAM_SCHEMA

# A null marker that never occurs in data, so that empty fields stay empty text.
NO_NULL_MARKER = "\u0000<null>\u0000"


def read_box_score_csv(spark: SparkSession, path: str) -> DataFrame:
    """Box-score CSV files with a header into the 29 declared columns, bound by position.

    Both an empty field and an empty quoted field come back as NULL; every
    other value is kept exactly (white space, case, accents, apostrophes).
    """
    df = (spark.read.schema(BOX_SCORE_SCHEMA)
          .option("header", True).option("enforceSchema", True).option("multiLine", True)
          .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE")
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .csv(path))
    text = [f.name for f in BOX_SCORE_SCHEMA.fields if f.dataType.simpleString() == "string"]
    return df.select(*[null_if_empty(F.col(c)).alias(c) if c in text else F.col(c) for c in df.columns])


def bulk_load_teams(spark: SparkSession, path: str) -> DataFrame:
    """A teams file in the bulk-load dialect into the declared 14-column team table.

    Fields are separated by ``,``, enclosed in ``"`` and lines end with a line
    feed; the header line is skipped.  Empty fields stay ``''`` (never NULL)
    and values longer than their declared width are kept whole.
    """
    df = (spark.read.schema(TEAM_SCHEMA)
          .option("header", True).option("enforceSchema", True).option("multiLine", True)
          .option("sep", ",").option("quote", '"').option("escape", '"').option("lineSep", "\n")
          .option("nullValue", NO_NULL_MARKER).option("emptyValue", "")
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .csv(path))
    text = [f.name for f in TEAM_SCHEMA.fields if f.dataType.simpleString() == "string"]
    # The dialect has no NULL: an empty field at the end of a line is empty text too.
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) if c in text else F.col(c)
                       for c in df.columns])


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file with a header, column types inferred from its values (for inspection)."""
    return (spark.read.option("header", True).option("inferSchema", True).option("multiLine", True)
            .option("escape", '"').csv(path))


def read_key_list(spark: SparkSession, path: str, key: str = "PLAYER_ID") -> DataFrame:
    """One id column of a CSV file, found by its header name; repeated ids are kept."""
    df = spark.read.option("header", True).csv(path)
    return df.select(F.col(key).cast("bigint").alias(key.lower()))


def write_table(df: DataFrame, path: str) -> None:
    """Writes a table as Parquet at a new location (refuses to overwrite)."""
    df.write.mode("errorifexists").parquet(path)
