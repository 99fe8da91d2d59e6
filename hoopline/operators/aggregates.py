"""Grouping, counting and top-k operators.

Every aggregate here is algebraic (sum, count, min/max), so Spark computes
it partially before the shuffle and a hot key costs one partial row per
task rather than all of its rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopline.functions.numbers import format_fixed, guarded_percent, round_half_even


def distinct_rows(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Rows equal after projection onto ``cols`` appear once."""
    return (df.select(*cols) if cols is not None else df).distinct()


def zero_filled_means(
    df: DataFrame,
    keys: list[str],
    measures: dict[str, Column],
    scale: int = 1,
) -> DataFrame:
    """Per group: the mean of each measure with NULL counted as 0, rounded half-even.

    NULL key values form their own groups.  ``measures`` maps an output name
    to a numeric expression.
    """
    aggs = [round_half_even(F.avg(F.coalesce(expr, F.lit(0.0))), scale).alias(name)
            for name, expr in measures.items()]
    return df.groupBy(*keys).agg(*aggs)


def ratio_of_means(made: str, attempted: str, scale: int = 1) -> Column:
    """A percentage of two already rounded means, written with ``scale`` decimals.

    An attempted mean of 0 is replaced by 1, so no attempts and no makes give
    ``'0.0'`` rather than NULL.
    """
    return format_fixed(round_half_even(guarded_percent(F.col(made), F.col(attempted)), scale), scale)


def key_counts(df: DataFrame, keys: list[str], name: str = "dup") -> DataFrame:
    """Rows per key value."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def duplicate_keys(df: DataFrame, keys: list[str], name: str = "dup") -> DataFrame:
    """Key values carried by more than one row, with their row counts."""
    return key_counts(df, keys, name).where(F.col(name) > 1)


def count_duplicate_keys(df: DataFrame, keys: list[str], name: str = "dup_keys") -> DataFrame:
    """Exactly one row: the number of repeated key values (not surplus rows)."""
    return duplicate_keys(df, keys).agg(F.count(F.lit(1)).alias(name))


def most_repeated_keys(df: DataFrame, keys: list[str], k: int = 5, name: str = "dup") -> DataFrame:
    """The ``k`` most frequent key values, keys seen once included; ties by key ascending."""
    return key_counts(df, keys, name).orderBy(F.desc(name), *[F.asc(c) for c in keys]).limit(k)


def leaderboard(df: DataFrame, order: list[Column], k: int, where: Column | None = None) -> DataFrame:
    """The first ``k`` rows in a total order, optionally after a filter (a top-k, no global sort)."""
    if where is not None:
        df = df.where(where)
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame,
    groups: list[str],
    order: list[Column],
    k: int,
    rank_name: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of every group in a total order, numbered 1 to ``k``.

    Spark plans this as a window-group limit, which keeps only ``k`` rows per
    group on each task before the shuffle, so a large group never travels
    whole.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def preview(df: DataFrame, n: int = 10, where: Column | None = None, order: list[Column] | None = None) -> DataFrame:
    """The first ``n`` rows of a table, optionally filtered and ordered."""
    if where is not None:
        df = df.where(where)
    if order:
        df = df.orderBy(*order)
    return df.limit(n)
