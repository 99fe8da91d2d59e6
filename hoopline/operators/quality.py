"""Validation operators: keys, references, required columns, widths and domain rules.

Parquet tables cannot declare constraints, so each check returns the rows
or key values that break one.  Column checks scan a table once and count
every rule in a single aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoopline.functions.text import key_text

VIOLATION_SCHEMA = "table_name string, column_name string, rule string, rows bigint"


def check_primary_key(df: DataFrame, keys: list[str], table_name: str) -> DataFrame:
    """Key values carried by more than one row or with a NULL part.

    Returns ``table_name, key_value, rows``; ``key_value`` joins the parts as
    text with ``'|'``, a NULL part as empty text.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return counted.where((F.col("rows") > 1) | any_null).select(
        F.lit(table_name).alias("table_name"), key_text(*keys).alias("key_value"), "rows"
    )


def check_foreign_keys(
    child: DataFrame,
    references: list[tuple[list[str], DataFrame, list[str]]],
    table_name: str,
) -> DataFrame:
    """Child rows whose reference has no parent row, counted per reference and key value.

    ``references`` lists ``(child columns, parent, parent columns)``.  A
    reference with any NULL part passes.  Returns ``table_name, reference,
    key_value, rows``.  All references are checked in one pass over the
    child, which is pre-aggregated per key value, so the anti join sees one
    row per distinct reference.
    """
    def key(cols: list[str]) -> Column:
        return F.array(*[F.col(c).cast("string") for c in cols])

    def whole(cols: list[str]) -> Column:
        return reduce(and_, [F.col(c).isNotNull() for c in cols])

    named = [F.when(whole(cols), F.struct(F.lit(",".join(cols)).alias("reference"), key(cols).alias("key")))
             for cols, _, _ in references]
    refs = (child.select(F.explode(F.array_compact(F.array(*named))).alias("r"))
            .groupBy("r.reference", "r.key").agg(F.count(F.lit(1)).alias("rows")))
    parents = reduce(DataFrame.union, [
        parent.where(whole(parent_cols)).select(F.lit(",".join(cols)).alias("reference"), key(parent_cols).alias("key"))
        for cols, parent, parent_cols in references])
    return refs.join(parents, ["reference", "key"], "left_anti").select(
        F.lit(table_name).alias("table_name"), "reference", F.array_join("key", "|").alias("key_value"), "rows")


def text_columns(df: DataFrame) -> list[str]:
    """Names of the string columns of a DataFrame."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def check_columns(
    df: DataFrame,
    table_name: str,
    required: Iterable[str],
    widths: Mapping[str, int],
    default_width: int | None = 64,
) -> DataFrame:
    """NULLs in required columns and text longer than its declared width.

    Every text column gets ``default_width`` unless ``widths`` names another.
    One row per ``(table_name, column_name, rule)`` with at least one
    violation, ``rule`` being ``'null'`` or ``'too_long'`` and ``rows`` the
    violating rows.  NULL is never too long.
    """
    rules: list[tuple[str, str, Column]] = []
    for c in required:
        rules.append((c, "null", F.col(c).isNull()))
    for c in text_columns(df):
        width = widths.get(c, default_width)
        if width is not None:
            rules.append((c, "too_long", F.coalesce(F.length(F.col(c)) > width, F.lit(False))))
    if not rules:
        return df.sparkSession.createDataFrame([], VIOLATION_SCHEMA)
    counts = df.agg(*[F.count_if(cond).alias(f"r{i}") for i, (_, _, cond) in enumerate(rules)])
    entries = F.array(
        *[
            F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"r{i}").alias("rows"))
            for i, (col, rule, _) in enumerate(rules)
        ]
    )
    return (
        counts.select(F.explode(entries).alias("e"))
        .select(F.lit(table_name).alias("table_name"), "e.column_name", "e.rule",
                F.col("e.rows").cast("bigint").alias("rows"))
        .where(F.col("rows") > 0)
    )


def made_exceeds_attempted(pairs: list[tuple[str, str]]) -> Column:
    """True where made exceeds attempted in any pair; a NULL side is no violation."""
    cond = F.lit(False)
    for made, attempted in pairs:
        cond = cond | F.coalesce(F.col(made) > F.col(attempted), F.lit(False))
    return cond


def check_made_le_attempted(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Rows where made exceeds attempted in any pair (a report; nothing is removed)."""
    return df.where(made_exceeds_attempted(pairs))


def missing_value_profile(df: DataFrame, table_name: str, cols: Iterable[str]) -> DataFrame:
    """Per text column: all rows, NULLs, exact ``''``, exact ``'None'`` and blank-only values."""
    cols = list(cols)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        v = F.col(c)
        aggs += [
            F.count_if(v.isNull()).alias(f"n{i}"),
            F.count_if(v == "").alias(f"e{i}"),
            F.count_if(v == "None").alias(f"s{i}"),
            F.count_if((v != "") & (F.regexp_replace(v, r"\s", "") == "")).alias(f"b{i}"),
        ]
    totals = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").alias("null_count"),
                F.col(f"e{i}").alias("empty_count"),
                F.col(f"s{i}").alias("none_count"),
                F.col(f"b{i}").alias("blank_count"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return totals.select(F.col("_rows"), F.explode(entries).alias("e")).select(
        F.lit(table_name).alias("table_name"),
        "e.column_name",
        F.col("_rows").cast("bigint").alias("row_count"),
        *[F.col(f"e.{c}").cast("bigint").alias(c)
          for c in ("null_count", "empty_count", "none_count", "blank_count")],
    )
