"""The six final tables and the checks that gate their publication.

Keys, references and column rules are checked on the built tables; each
check returns the violations, and a clean table contributes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from hoopline.operators.quality import check_columns, check_foreign_keys, check_primary_key, missing_value_profile, text_columns
from hoopline.plans.box_scores import build_player_games
from hoopline.plans.games import build_games, clean_teams
from hoopline.plans.players import DEFAULT_AS_OF_YEAR, build_players
from hoopline.plans.season_stats import season_stats
from hoopline.schemas import (
    DEFAULT_WIDTH,
    FINAL_REQUIRED,
    FINAL_TABLES,
    FINAL_WIDTHS,
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    STAGING_REQUIRED,
    STAGING_WIDTHS,
)
from hoopline.sources.tables import RawInputs


Keep = Callable[[str, DataFrame], DataFrame]


def as_planned(name: str, table: DataFrame) -> DataFrame:
    """Leaves a table unwritten."""
    return table


@dataclass
class KeyedTables:
    """The five final tables that have keys; all that the key and reference checks need."""

    teams: DataFrame
    seasons: DataFrame
    players: DataFrame
    games: DataFrame
    player_game_stats: DataFrame

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    @classmethod
    def build(cls, teams: DataFrame, seasons: DataFrame, games: DataFrame, details: DataFrame,
              corrections: DataFrame, player_ids: DataFrame, responses: DataFrame,
              as_of_year: int = DEFAULT_AS_OF_YEAR, keep: Keep = as_planned) -> Self:
        """Hands every table to ``keep`` by name and builds the later ones from what that returns.

        A ``keep`` that writes a table and reads it back saves building it again for each table that needs it.
        """
        teams, seasons = keep("teams", clean_teams(teams)), keep("seasons", seasons)
        players = keep("players", build_players(player_ids, responses, as_of_year))
        return cls(teams=teams, seasons=seasons, players=players,
                   games=keep("games", build_games(games, seasons)),
                   player_game_stats=keep("player_game_stats", build_player_games(details, corrections, players)))

    @classmethod
    def from_raw(cls, raw: RawInputs, as_of_year: int = DEFAULT_AS_OF_YEAR, keep: Keep = as_planned) -> Self:
        return cls.build(raw.teams, raw.seasons, raw.games, raw.game_details, raw.corrections,
                         raw.player_ids, raw.player_responses, as_of_year, keep)


@dataclass
class FinalTables(KeyedTables):
    """The six final tables of one build."""

    season_stats: DataFrame

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(n, self.get(n)) for n in FINAL_TABLES]

    @classmethod
    def build(cls, teams: DataFrame, seasons: DataFrame, games: DataFrame, details: DataFrame,
              corrections: DataFrame, player_ids: DataFrame, responses: DataFrame,
              as_of_year: int = DEFAULT_AS_OF_YEAR, keep: Keep = as_planned) -> Self:
        keyed = KeyedTables.build(teams, seasons, games, details, corrections, player_ids, responses, as_of_year, keep)
        stats = season_stats(keyed.player_game_stats, keyed.games, keyed.teams)
        return cls(**vars(keyed), season_stats=keep("season_stats", stats))


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)


def key_violations(tables: KeyedTables) -> DataFrame:
    """Repeated or NULL primary keys of the five keyed final tables."""
    return _union([check_primary_key(tables.get(n), keys, n) for n, keys in PRIMARY_KEYS.items()])


def reference_violations(tables: KeyedTables) -> DataFrame:
    """Child rows of the final tables whose reference has no parent row."""
    references: dict[str, list[tuple[list[str], DataFrame, list[str]]]] = {}
    for child, child_cols, parent, parent_cols in FOREIGN_KEYS:
        references.setdefault(child, []).append((child_cols, tables.get(parent), parent_cols))
    return _union([check_foreign_keys(tables.get(child), found, child) for child, found in references.items()])


def column_violations(tables: FinalTables) -> DataFrame:
    """NULLs in required columns and over-wide text in the six final tables."""
    return _union([
        check_columns(df, n, FINAL_REQUIRED.get(n, []), FINAL_WIDTHS.get(n, {}), DEFAULT_WIDTH)
        for n, df in tables.items()
    ])


def staging_violations(teams: DataFrame, games: DataFrame, details: DataFrame) -> DataFrame:
    """Raw values longer than the staging declarations, or NULL where required."""
    inputs = {"games": games, "game_details": details, "teams": teams}
    return _union([
        check_columns(df, n, STAGING_REQUIRED[n], STAGING_WIDTHS[n], DEFAULT_WIDTH)
        for n, df in inputs.items()
    ])


def staging_missing_profile(games: DataFrame, details: DataFrame) -> DataFrame:
    """Per text column of the raw games and box scores: counts of each missing spelling."""
    return _union([
        missing_value_profile(games, "games", text_columns(games)),
        missing_value_profile(details, "game_details", text_columns(details)),
    ])


# Jobs over a folder of raw inputs.


def primary_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return key_violations(KeyedTables.from_raw(RawInputs(spark, source_dir)))


def foreign_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return reference_violations(KeyedTables.from_raw(RawInputs(spark, source_dir)))


def column_rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return column_violations(FinalTables.from_raw(RawInputs(spark, source_dir)))


def staging_width_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    t = RawInputs(spark, source_dir)
    return staging_violations(t.teams, t.games, t.game_details)


def staging_missing_value_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    t = RawInputs(spark, source_dir)
    return staging_missing_profile(t.games, t.game_details)
