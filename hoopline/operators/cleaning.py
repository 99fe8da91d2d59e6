"""Row-preserving cleaning operators: NULL repair and rule-based deletes.

In-place UPDATE and DELETE statements become transformations that return a
new DataFrame.  All of them are narrow (no shuffle) except
:func:`delete_matching`, a join against the rule table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_columns_where(df: DataFrame, predicate: Column, cols: Iterable[str]) -> DataFrame:
    """Blanks several columns together where ``predicate`` holds; the row stays.

    All columns are rewritten in one projection, so the predicate is always
    evaluated on the original values (a chain of ``withColumn`` calls would
    see the columns it has already blanked).
    """
    return df.withColumns({c: F.when(~F.coalesce(predicate, F.lit(False)), F.col(c)) for c in cols})


def rule_value(row_cols: Iterable[str], column_name: Column, prefix: str = "") -> Column:
    """The text of the row column whose name is held in ``column_name`` (NULL if none)."""
    return F.coalesce(
        *[F.when(column_name == F.lit(c), F.col(f"{prefix}{c}").cast("string")) for c in row_cols],
        F.lit(None).cast("string"),
    )


def delete_matching(
    df: DataFrame,
    rules: DataFrame,
    keys: list[str],
    value_columns: Iterable[str],
    column_name: str = "column_name",
    bad_value: str = "bad_value",
) -> DataFrame:
    """Deletes the rows named by rules ``(keys..., column_name, bad_value)``.

    A row goes when a rule has its key values and the row's column named by
    the rule holds exactly ``bad_value`` as text.  A row whose named column is
    NULL is kept, as a DELETE keeps rows whose predicate is NULL; stale rules
    delete nothing.  The rule table grows with the data, so no broadcast is
    forced: Spark broadcasts it when its measured size is under
    ``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles both sides
    on the keys.
    """
    value_columns = list(value_columns)
    r = rules.select(*[F.col(k).alias(f"_rule_{k}") for k in keys],
                     F.col(column_name).alias("_rule_column"),
                     F.col(bad_value).alias("_rule_value"))
    cond = [F.col(k) == F.col(f"_rule_{k}") for k in keys]
    cond.append(rule_value(value_columns, F.col("_rule_column")) == F.col("_rule_value"))
    out = df.join(r, on=_and_all(cond), how="left_anti")
    return out


def _and_all(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def career_span(first_year: Column, last_year: Column) -> Column:
    """Last minus first year when both are present, else 0."""
    return F.coalesce(last_year - first_year, F.lit(0)).cast("int")


def activity_status(last_year: Column, as_of_year: Column) -> Column:
    """``'active'`` when the last year equals the given year, else ``'retired'``."""
    return F.when(F.coalesce(last_year == as_of_year, F.lit(False)), F.lit("active")).otherwise(F.lit("retired"))
