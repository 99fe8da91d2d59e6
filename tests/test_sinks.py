"""What batches of a stream leave behind when rows return, batches are repeated and writes stop part-way."""

from hoopline.schemas import BOX_SCORE_COLUMNS
from hoopline.session import fresh_path
from hoopline.streaming import box_scores
from hoopline.streaming.sinks import read_batches, read_latest, write_changes, write_new_rows


def _rows(spark, *rows):
    return spark.createDataFrame(rows, "game_id bigint, player_id bigint, pts string").withColumn(
        "digest", box_scores.row_digest(["game_id", "player_id", "pts"]))


def _kept(spark, path):
    return sorted((r["game_id"] or 0, r["player_id"], r["pts"]) for r in read_batches(spark, path).collect())


def test_rows_that_return_in_a_later_batch_count_once(spark):
    path = fresh_path(spark, "rows")
    write_new_rows(_rows(spark, (1, 1, "20"), (1, 1, "20"), (None, 2, "7")), box_scores.ROW_KEYS, path, 0)
    second = _rows(spark, (1, 1, "20"), (1, 1, "20.0"), (None, 2, "7"), (3, 1, "20"))
    new = write_new_rows(second, box_scores.ROW_KEYS, path, 1)
    assert new.count() == 2
    write_new_rows(second, box_scores.ROW_KEYS, path, 1)  # the same batch again
    assert _kept(spark, path) == [(0, 2, "7"), (1, 1, "20"), (1, 1, "20.0"), (3, 1, "20")]


def test_files_of_a_stopped_write_are_not_read(spark):
    path = fresh_path(spark, "rows")
    write_new_rows(_rows(spark, (1, 1, "20")), box_scores.ROW_KEYS, path, 0)
    _rows(spark, (2, 2, "5")).write.parquet(f"{path}/batch=1/attempt=0")
    write_new_rows(_rows(spark, (2, 2, "5"), (2, 3, "6")), box_scores.ROW_KEYS, path, 1)
    assert _kept(spark, path) == [(1, 1, "20"), (2, 2, "5"), (2, 3, "6")]


def test_the_latest_batch_of_a_key_counts(spark):
    path = fresh_path(spark, "rows")
    write = write_changes(path)
    for batch, rows in enumerate(([(1, 1, "2"), (2, 1, "3")], [(1, 1, "4")])):
        write(_rows(spark, *rows), batch)
    assert sorted((r["game_id"], r["pts"]) for r in read_latest(spark, path, ["game_id"]).collect()) == [(1, "4"), (2, "3")]


def test_a_stream_without_batches_has_no_latest_rows(spark):
    latest = read_latest(spark, fresh_path(spark, "rows"), ["game_id"], "game_id bigint, pts string")
    assert latest.columns == ["game_id", "pts"] and latest.count() == 0


def test_missing_values_change_the_digest(spark):
    rows = spark.createDataFrame([("a", None), (None, "a")], "x string, y string")
    assert rows.select(box_scores.row_digest(["x", "y"])).distinct().count() == 2


def test_late_rows_and_rows_of_unknown_games_give_no_daily_points(spark):
    feed = spark.createDataFrame([(1, 5, "20", "2021-01-02"), (1, 6, None, "2021-01-15"), (1, 7, "9", "2021-01-16"), (2, 5, "4", "2021-01-02")],
                                 "game_id bigint, player_id bigint, pts string, ingested_at string")
    feed = feed.selectExpr("*", "timestamp(ingested_at) as at").drop("ingested_at").withColumnRenamed("at", "ingested_at").selectExpr(
        "*", *[f"cast(null as string) as {c}" for c in BOX_SCORE_COLUMNS if c not in ("game_id", "player_id", "pts")])
    games = spark.sql("select 1L as game_id, date'2021-01-01' as game_date")
    found = box_scores.rows_on_time(feed, games).collect()
    assert sorted((r["player_id"], r["points"]) for r in found) == [(5, 20.0), (6, 0.0)]
