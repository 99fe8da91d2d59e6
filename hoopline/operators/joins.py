"""Join operators: date-range labelling, dimension lookups and key-set filters.

The range join turns each period into its days and equi-joins on the date,
so the join is a hash join whatever the number of periods, and the large
side is never shuffled when the day table is small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def period_days(periods: DataFrame, start: str, end: str, day: str = "_day") -> DataFrame:
    """One row per day of each period, both ends inclusive.

    A period with a missing or reversed date range has no days, exactly as
    ``day BETWEEN start AND end`` matches no day for it.
    """
    days = F.when(
        F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) <= F.col(end)),
        F.sequence(F.col(start), F.col(end), F.expr("INTERVAL 1 DAY")),
    )
    return periods.withColumn(day, F.explode(days))


def range_join(
    df: DataFrame,
    periods: DataFrame,
    on: str,
    start: str,
    end: str,
    carry: list[str],
) -> DataFrame:
    """Left join of a date column to every period that contains it (ends inclusive).

    Each row of ``df`` appears once per matching period, carrying the
    period's ``carry`` columns, or once with NULLs there when no period
    contains its date.  A date inside two overlapping periods yields two
    rows; no period is picked.
    """
    days = period_days(periods.select(start, end, *carry), start, end, "_range_day").select(
        "_range_day", *carry
    )
    return df.join(days, F.col(on) == F.col("_range_day"), "left").drop("_range_day")


def lookup_join(df: DataFrame, dim: DataFrame, on: str, cols: list[str]) -> DataFrame:
    """Left equi-join to a small dimension, adding ``cols`` (NULL when absent).

    Spark broadcasts the dimension when its size is under its threshold.
    """
    return df.join(dim.select(on, *cols), on, "left")


def fact_join(df: DataFrame, other: DataFrame, on: str, cols: list[str]) -> DataFrame:
    """Left equi-join of two growing tables; adaptive execution picks the algorithm."""
    return df.join(other.select(on, *cols), on, "left")


def orphan_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Distinct child keys absent from the parent; a NULL child key is an orphan."""
    keys = child.select(key).distinct()
    parents = parent.select(key).where(F.col(key).isNotNull())
    return keys.join(parents, keys[key].eqNullSafe(parents[key]), "left_anti")


def keep_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` appears in ``keys`` (a semi join).

    The key set grows with the data, so Spark picks the strategy from its
    measured size (a broadcast under the threshold, else a shuffle join,
    which adaptive execution splits when one key is hot).
    """
    return df.join(keys.select(key).distinct(), key, "left_semi")
