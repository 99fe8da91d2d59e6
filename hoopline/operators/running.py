"""Running totals and moving windows over a key's ordered rows, cut into blocks.

An ordinary window gives all rows of a key to one task.  Here each task
orders one block of a key, and what lies before a block is added from the
blocks' own totals, so a key with very many rows is shared by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRETCH = 10_000


def with_running_totals(df: DataFrame, key: str, block: Column, order: list[Column], totals: dict[str, Column]) -> DataFrame:
    """Adds the running sum of each of ``totals`` over the rows of ``key`` in ``order``.

    ``block`` cuts the rows of a key; it has to rise with the order.  Rows
    without a key or block are left out.
    """
    cut = df.withColumn("_block", block)
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = (cut.groupBy(key, "_block").agg(*[F.sum(value).alias(f"_{name}") for name, value in totals.items()])
              .select(key, "_block", *[F.coalesce(F.sum(f"_{name}").over(earlier), F.lit(0)).alias(f"_{name}") for name in totals]))
    within = Window.partitionBy(key, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return cut.join(before, [key, "_block"]).select(
        *df.columns, *[(F.sum(value).over(within) + F.col(f"_{name}")).alias(name) for name, value in totals.items()])


def moving(df: DataFrame, key: str, place: str, rows: int, values: dict[str, Column], stretch: int = STRETCH) -> DataFrame:
    """Adds aggregates over each row and the ``rows - 1`` rows before it.

    ``place`` numbers the rows of a key from 1.  They are cut into stretches,
    and each stretch borrows the last rows of the one before it.
    """
    own = F.floor((F.col(place) - 1) / stretch)
    borrowed = (F.col(place) - 1) % stretch >= stretch - rows + 1
    to = F.explode(F.when(borrowed, F.array(own, own + 1)).otherwise(F.array(own)))
    window = Window.partitionBy(key, "_to").orderBy(place).rowsBetween(1 - rows, Window.currentRow)
    return (df.withColumn("_to", to).select(*df.columns, "_to", *[value.over(window).alias(name) for name, value in values.items()])
            .where(F.col("_to") == own).drop("_to"))
