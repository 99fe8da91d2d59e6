"""Streaming jobs over the box-score feed, read in arrival order.

Every job takes the feed as a streaming DataFrame, the static tables it
joins, and where to keep its output and checkpoint.  Cleaning rules are the
batch ones: per-row rules and stream-static joins run per micro-batch, and
every batch is compared with the rows that arrived before it, so a copy
arriving weeks later never adds a row and a restart neither loses nor
doubles rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.functions.dates import SECONDS_PER_DAY, epoch_seconds, midnight_utc_seconds
from hoopline.functions.numbers import leading_number, round_half_even
from hoopline.operators.aggregates import ratio_of_means
from hoopline.operators.cleaning import delete_matching
from hoopline.operators.joins import keep_keys
from hoopline.plans.box_scores import clean_rows, typed_columns
from hoopline.plans.games import feed_game_dates
from hoopline.schemas import BOX_SCORE_COLUMNS, PLAYER_GAME_COLUMNS, SEASON_MEASURES, SEASON_PERCENTS, SEASON_STATS_COLUMNS
from hoopline.session import written
from hoopline.streaming.sinks import read_batches, start_batches, write_batch, write_new_rows

SEASON_KEYS = ["player_id", "season", "season_type", "team_id", "abbreviation"]
# Rows equal in these are copies.
ROW_KEYS = ["game_id", "player_id", "digest"]


def row_digest(columns: list[str]) -> Column:
    """A 64-bit hash of the values of a row that also tells which of them are missing."""
    return F.xxhash64(*[part for c in columns for part in (F.col(c), F.col(c).isNull())])


def clean_box_score_stream(feed: DataFrame, corrections: DataFrame, players: DataFrame) -> DataFrame:
    """The clean, typed player-game rows of a streaming box-score feed, with the digest of their text.

    Copies are still there: they are equal in all columns, the digest included,
    while rows that only look equal once typed (``'20'`` and ``'20.0'``) differ in it.
    """
    rows = clean_rows(feed)
    rows = delete_matching(rows, corrections, ["game_id", "player_id"], PLAYER_GAME_COLUMNS)
    rows = keep_keys(rows, players, "player_id").withColumn("digest", row_digest(PLAYER_GAME_COLUMNS))
    return rows.select(*typed_columns(), "digest")


def run_clean_box_scores(feed: DataFrame, corrections: DataFrame, players: DataFrame, output: str,
                         checkpoint: str, available_now: bool = True):
    """Starts the clean-table stream; each batch appends the rows that had not arrived before."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_new_rows(batch, ROW_KEYS, output, batch_id)

    listed = written(players.select("player_id").distinct(), "profiled-players")
    return start_batches(clean_box_score_stream(feed, corrections, listed), write, checkpoint, available_now)


def read_clean_box_scores(spark: SparkSession, output: str) -> DataFrame:
    """The clean table written by the stream (only finished batches)."""
    return read_batches(spark, output).select(*PLAYER_GAME_COLUMNS)


def season_sums(rows: DataFrame, periods: DataFrame, teams: DataFrame) -> DataFrame:
    """Per group of the season statistics, the sums and the number of some clean rows."""
    rows = rows.join(periods, "game_id", "left").join(teams, "team_id", "left")
    measures = {m: (leading_number("min") if m == "min" else F.col(m).cast("double")) for m in SEASON_MEASURES}
    return rows.groupBy(*SEASON_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(F.coalesce(e, F.lit(0.0))).alias(f"sum_{m}") for m, e in measures.items()],
    )


def season_stats_from_sums(sums: DataFrame) -> DataFrame:
    """The season statistics table from per-group sums and counts."""
    means = sums.select(*SEASON_KEYS, *[round_half_even(F.col(f"sum_{m}") / F.col("rows"), 1).alias(m)
                                        for m in SEASON_MEASURES])
    pct = {name: ratio_of_means(made, att, 1) for name, made, att in SEASON_PERCENTS}
    return means.select(*[pct[c].alias(c) if c in pct else F.col(c) for c in SEASON_STATS_COLUMNS])


def run_season_stats(feed: DataFrame, corrections: DataFrame, players: DataFrame, game_table: DataFrame,
                     teams: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Starts the season-sums stream; each batch appends what its new rows add to their groups.

    The rows that have arrived are kept in the checkpoint folder, so that later copies add nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        new = write_new_rows(batch, ROW_KEYS, f"{checkpoint.rstrip('/')}/arrived", batch_id)
        write_batch(season_sums(new, periods, abbreviations), output, batch_id)

    listed = written(players.select("player_id").distinct(), "profiled-players")
    periods = written(game_table.select("game_id", "season", "season_type"), "game-periods")
    abbreviations = teams.select("team_id", "abbreviation")
    return start_batches(clean_box_score_stream(feed, corrections, listed), write, checkpoint, available_now)


def read_season_stats(spark: SparkSession, output: str) -> DataFrame:
    """The season statistics of all rows that have arrived."""
    totals = ["rows", *[f"sum_{m}" for m in SEASON_MEASURES]]
    return season_stats_from_sums(read_batches(spark, output).groupBy(*SEASON_KEYS).agg(*[F.sum(c).alias(c) for c in totals]))


def rows_on_time(feed: DataFrame, games: DataFrame, allowance_days: int = 14) -> DataFrame:
    """The rows of known games that arrive within the allowance, with the game date and the points as a number."""
    on_time = (epoch_seconds("ingested_at") - midnight_utc_seconds("game_date")) <= allowance_days * SECONDS_PER_DAY
    rows = feed.withColumn("digest", row_digest([*BOX_SCORE_COLUMNS, "ingested_at"])).join(games, "game_id", "inner").where(on_time)
    return rows.select(*ROW_KEYS, "team_id", "game_date", F.coalesce(leading_number("pts"), F.lit(0.0)).alias("points"))


def run_daily_points(feed: DataFrame, games: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Starts the stream of rows and points per team and game date; each batch appends what its new rows add.

    Rows of unknown games and rows that arrive after the allowance are
    dropped; exact copies count once, for which the rows that have arrived are
    kept in the checkpoint folder.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        new = write_new_rows(batch, ROW_KEYS, f"{checkpoint.rstrip('/')}/arrived", batch_id)
        write_batch(new.groupBy("team_id", "game_date").agg(F.count(F.lit(1)).alias("rows"), F.sum("points").alias("points")),
                    output, batch_id)

    dates = written(feed_game_dates(games), "game-dates")
    return start_batches(rows_on_time(feed, dates), write, checkpoint, available_now)


def read_daily_points(spark: SparkSession, output: str) -> DataFrame:
    """``team_id, game_date, rows, points`` of all rows that have arrived."""
    return read_batches(spark, output).groupBy("team_id", "game_date").agg(
        F.sum("rows").alias("rows"), F.sum("points").cast("bigint").alias("points"))


def hourly_ingest_stream(feed: DataFrame, games: DataFrame, late_hours: int = 48) -> DataFrame:
    """Rows and late rows per arrival hour and game; hour state expires with the watermark."""
    dates = feed_game_dates(games)
    rows = feed.withWatermark("ingested_at", "1 day").join(dates, "game_id", "left")
    late = (epoch_seconds("ingested_at") - midnight_utc_seconds("game_date")) > late_hours * 3600
    return rows.groupBy(F.window("ingested_at", "1 hour").alias("w"), "game_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
    ).select(F.col("w.start").alias("hour"), "game_id", "rows", "late_rows")


def hourly_counts(per_game: DataFrame) -> DataFrame:
    """Rows, distinct games and late rows per hour, from per-hour-and-game counts."""
    return per_game.groupBy("hour").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("games"),
        F.sum("late_rows").cast("bigint").alias("late_rows"),
    )
