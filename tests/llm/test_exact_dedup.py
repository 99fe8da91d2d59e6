"""Exact duplicates against plain grouping.  All texts are made up for the tests."""

import os
import re
import uuid

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from hoopline.llm import exact_dedup
from hoopline.session import shared_dir

ROWS = [(1, "a b"), (2, "ab"), (3, "a  b"), (4, None), (5, ""), (6, " \t\n\r\x0b\x0c"), (7, " ab"), (8, "É"), (9, "É "),
        (8, "É"), (None, "É "), (10, "word " * 200_000), (11, "word" * 200_000), (12, "x\x00y"), (13, "xy")]


def _expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((doc_id, text or ""))
    out = []
    for members in groups.values():
        first = min(members, key=lambda m: (-len(m[1]), m[0] is None, m[0] or 0))
        out += [(doc_id, first[0], len(members)) for doc_id, _ in members]
    return sorted(out, key=str)


def _written(spark, rows):
    path = f"{shared_dir(spark)}/documents-{uuid.uuid4().hex}"
    spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, digest string").repartition(3).write.parquet(path)
    return path


def _found(df):
    rows = df.collect()
    assert len({(r["keep_id"], r["digest"], r["group_size"]) for r in rows if r["kept"]}) == sum(r["kept"] for r in rows)
    return sorted(((r["doc_id"], r["keep_id"], r["group_size"]) for r in rows), key=str)


def test_groups_equal_plain_grouping(spark):
    assert _found(exact_dedup.find_copies(spark, _written(spark, ROWS))) == _expected(ROWS)


def test_texts_that_share_a_digest_are_told_apart_by_their_bytes(spark):
    def weak(text):
        return F.pmod(F.crc32(text.cast("binary")), F.lit(3)).cast("string")

    path, folder = _written(spark, ROWS), f"{shared_dir(spark)}/seen-{uuid.uuid4().hex}"
    exact_dedup.take_in(spark, path, folder, weak)
    rows = exact_dedup.copies(spark, path, folder).collect()
    assert sorted(((r["doc_id"], r["keep_id"], r["group_size"]) for r in rows), key=str) == _expected(ROWS)


def test_later_documents_join_the_groups_of_earlier_ones(spark):
    path, folder = _written(spark, ROWS[:6]), f"{shared_dir(spark)}/seen-{uuid.uuid4().hex}"
    exact_dedup.take_in(spark, path, folder, files_per_batch=1)
    assert _found(exact_dedup.copies(spark, path, folder)) == _expected(ROWS[:6])
    spark.createDataFrame(ROWS[6:], "doc_id bigint, text string").write.mode("append").parquet(path)
    for _ in range(2):  # nothing is taken in twice
        exact_dedup.take_in(spark, path, folder, files_per_batch=1)
        assert _found(exact_dedup.copies(spark, path, folder)) == _expected(ROWS)


def test_no_documents_give_no_rows(spark):
    assert exact_dedup.find_copies(spark, _written(spark, [])).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_copies_equal_sql(spark, data_root, corpus_sql, scale):
    source = os.path.join(data_root, scale)
    got = exact_dedup.find_copies(spark, f"{source}/documents.parquet").withColumnRenamed("digest", "text_sha256")
    assert_same_rows(got, corpus_sql(source, exact_dedup.COPIES_SQL))
