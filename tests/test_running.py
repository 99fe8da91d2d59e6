"""Running totals and moving means in blocks, for one player with very many games; renamed feeds."""

import os

from pyspark.sql import functions as F

from hoopline.operators.running import moving, with_running_totals
from hoopline.plans.publish import load_staging
from hoopline.sources.namespace import Namespace, new_run_id
from hoopline.sources.tables import RawInputs


def test_blocks_change_nothing(spark):
    df = spark.range(1000).select((F.col("id") % 50 == 0).cast("int").alias("k"), "id", (F.col("id") * 7 % 13).alias("x"))
    totals = with_running_totals(df, "k", F.floor(F.col("id") / 90), [F.asc("id")], {"rn": F.lit(1), "total": F.col("x")})
    got = moving(totals, "k", "rn", 10, {"n": F.count(F.lit(1)), "mean": F.avg("x")}, stretch=25).collect()
    assert len(got) == 1000
    rows = {k: sorted((r for r in got if r["k"] == k), key=lambda r: r["id"]) for k in (0, 1)}
    for own in rows.values():
        for i, r in enumerate(own):
            last = [q["x"] for q in own[max(0, i - 9):i + 1]]
            assert (r["rn"], r["total"], r["n"]) == (i + 1, sum(q["x"] for q in own[:i + 1]), len(last))
            assert abs(r["mean"] - sum(last) / len(last)) < 1e-9


def test_staging_binds_columns_by_position(spark, data_root, tmp_path):
    for name in ("teams", "games", "game_details", "player_ids"):
        df = spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
        df.toDF(*[c if c == "ingested_at" else f"other_{i}" for i, c in enumerate(df.columns)]).write.parquet(f"{tmp_path}/{name}.parquet")
    entries = load_staging(spark, RawInputs(spark, str(tmp_path)), Namespace(spark, f"{tmp_path}/warehouse"), new_run_id())
    for name, entry in entries.items():
        raw = spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
        assert raw.exceptAll(spark.read.parquet(entry["location"]).select(*raw.columns)).isEmpty()
