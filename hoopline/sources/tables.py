"""Reading the raw warehouse inputs from a folder of Parquet tables.

Each input is one Parquet dataset named ``<table>.parquet`` under the folder.
Reads are lazy: Catalyst prunes the columns and pushes the filters of every
query down to the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hoopline.schemas import BOX_SCORE_COLUMNS, GAME_COLUMNS, ID_COLUMNS, TEAM_COLUMNS

# The growing fact feeds, whose per-row work is worth spreading over all cores.
SPREAD_TABLES = ("game_details", "games")

RAW_TABLES = ("teams", "seasons", "games", "game_details", "corrections", "player_ids",
              "player_responses")


def spread(df: DataFrame) -> DataFrame:
    """Spreads a scan over all cores when its files give fewer tasks than that.

    A Parquet file is split at row-group boundaries, so a feed delivered as
    one large row group is read by a single task, and every per-row
    expression after it would run on one core.  Only then are the rows
    spread round-robin (one exchange of the columns the query reads);
    inputs made of many files or row groups are left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 <= cores:
        return df.repartition(cores)
    return df


def _declared(columns: list[str], types: dict[str, str], default: str = "string") -> str:
    return ", ".join(f"`{c}` {types.get(c, default)}" for c in columns)


_IDS = {c: "bigint" for c in ID_COLUMNS}

# Declared layouts of the raw tables; reading with them skips schema inference.
RAW_SCHEMAS = {
    "teams": _declared(TEAM_COLUMNS, _IDS),
    "seasons": "season string, season_type string, season_start date, season_end date",
    "games": _declared([*GAME_COLUMNS, "ingested_at"], {**_IDS, "ingested_at": "timestamp"}),
    "game_details": _declared([*BOX_SCORE_COLUMNS, "ingested_at"], {**_IDS, "ingested_at": "timestamp"}),
    "corrections": "game_id bigint, player_id bigint, column_name string, bad_value string",
    "player_ids": "player_id bigint",
    "player_responses": "player_id bigint, payload string, fetched_at timestamp",
    "prospect_responses": "player_id bigint, payload string, fetched_at timestamp",
}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw input table of a source folder, read with its declared layout when it has one."""
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class RawInputs:
    """The raw inputs of one load, as lazily read DataFrames."""

    spark: SparkSession
    source_dir: str

    def table(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.source_dir, name)
        return spread(df) if name in SPREAD_TABLES else df

    def as_delivered(self, name: str) -> DataFrame:
        """An input with the column names of its own files, for binding by position."""
        return self.spark.read.parquet(f"{self.source_dir.rstrip('/')}/{name}.parquet")

    @property
    def teams(self) -> DataFrame:
        return self.table("teams")

    @property
    def seasons(self) -> DataFrame:
        return self.table("seasons")

    @property
    def games(self) -> DataFrame:
        return self.table("games")

    @property
    def game_details(self) -> DataFrame:
        return self.table("game_details")

    @property
    def corrections(self) -> DataFrame:
        return self.table("corrections")

    @property
    def player_ids(self) -> DataFrame:
        return self.table("player_ids")

    @property
    def player_responses(self) -> DataFrame:
        return self.table("player_responses")
