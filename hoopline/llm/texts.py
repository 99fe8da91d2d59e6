"""Running a Python function over every whole text of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def per_text(start: Callable[[], Callable[[str | None], tuple]], schema: str) -> Callable[[Column], Column]:
    """A column function that maps each text to a struct of ``schema``.

    ``start`` runs once in every task and returns the function of one text,
    so that what is costly to set up is set up once.  The column is marked as
    nondeterministic only to keep the optimizer from evaluating it twice.
    """
    names = StructType.fromDDL(schema).names

    @F.pandas_udf(schema)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        each = start()
        for texts in batches:
            yield pd.DataFrame([each(t) for t in texts], columns=names)

    return run.asNondeterministic()


def in_blocks(items: Iterable[Any], size: int) -> Iterator[list[Any]]:
    """Cuts a series into lists of ``size`` items, the last one shorter."""
    block: list[Any] = []
    for item in items:
        block.append(item)
        if len(block) == size:
            yield block
            block = []
    if block:
        yield block


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents table of a source folder."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` parts, chosen by the CRC-32 of its id as text.

    A document without an id belongs to none.
    """
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))
