"""Merging late box-score rows into an existing clean player-game table.

The clean table is a function of the rows of each (game, player) pair
alone: copies unify within a pair, and correction rules and the player
dimension act row by row.  A batch therefore only touches the pairs it
carries: those pairs are rebuilt from all their raw rows, and every other
pair is kept as it is.  Merging the same batch again changes nothing.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.plans.box_scores import build_player_games
from hoopline.schemas import PLAYER_GAME_COLUMNS

PAIR = ["game_id", "player_id"]


def merge_player_games(existing: DataFrame, raw: DataFrame, batch: DataFrame, corrections: DataFrame,
                       players: DataFrame) -> DataFrame:
    """The clean table after a batch of raw rows has arrived, per (game_id, player_id) pair.

    ``raw`` holds every raw row received so far, the batch included.  Pairs
    that the batch does not carry keep their rows; carried pairs are rebuilt
    from their raw rows, as copies are unified by their text (``'20'`` and
    ``'20.0'`` differ), which the clean table no longer has.
    """
    touched = batch.select(*[F.col(c).alias(f"touched_{c}") for c in PAIR]).distinct()
    same = F.col("game_id").eqNullSafe(F.col("touched_game_id")) & F.col("player_id").eqNullSafe(F.col("touched_player_id"))
    rebuilt = build_player_games(raw.join(touched, same, "left_semi"), corrections, players)
    return existing.join(touched, same, "left_anti").unionByName(rebuilt).select(*PLAYER_GAME_COLUMNS)


def cutoff_micros(cutoff: str | datetime.datetime) -> int:
    """An instant as epoch microseconds; a text or naive value is read as UTC."""
    value = datetime.datetime.fromisoformat(cutoff) if isinstance(cutoff, str) else cutoff
    if value.tzinfo is None:
        value = value.replace(tzinfo=datetime.timezone.utc)
    delta = value - datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def rows_until(details: DataFrame, cutoff: str | datetime.datetime, arrival: str = "ingested_at") -> DataFrame:
    """Raw rows that arrived at or before ``cutoff``."""
    return details.where(F.unix_micros(arrival) <= F.lit(cutoff_micros(cutoff)))


def rows_after(details: DataFrame, cutoff: str | datetime.datetime, arrival: str = "ingested_at") -> DataFrame:
    """Raw rows that arrived after ``cutoff``."""
    return details.where(F.unix_micros(arrival) > F.lit(cutoff_micros(cutoff)))
