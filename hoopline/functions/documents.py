"""Expressions over stored JSON responses made of result sets.

A response body holds ``resultSets``: a list of objects, each with
``headers`` (field names) and ``rowSet`` (rows of values parallel to the
headers).  Values are read by header name from the first row of the first
result set, entirely with native expressions: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoopline.functions.text import _col

# Numbers and strings alike are read as text, so ids and years keep the
# digits they were sent with; a body that is no JSON gives a NULL list.
RESULT_SETS_SCHEMA = T.StructType(
    [
        T.StructField(
            "resultSets",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("headers", T.ArrayType(T.StringType())),
                        T.StructField("rowSet", T.ArrayType(T.ArrayType(T.StringType()))),
                    ]
                )
            ),
        )
    ]
)


def parse_result_sets(payload: Column | str) -> Column:
    """The response body parsed into ``struct<resultSets: array<...>>``."""
    return F.from_json(_col(payload), RESULT_SETS_SCHEMA, {"mode": "PERMISSIVE"})


def first_result_set(parsed: Column) -> Column:
    """The first result set, or NULL when there is none."""
    return F.try_element_at(parsed["resultSets"], F.lit(1))


def has_first_row(result_set: Column) -> Column:
    """True when the result set has at least one row (never NULL)."""
    return F.coalesce(F.size(result_set["rowSet"]) > 0, F.lit(False))


def paired_fields(result_set: Column) -> Column:
    """The first row of a result set as ``struct<names, values>``, reversed and cut to equal length.

    Computing this once per row lets every field lookup be one
    ``array_position`` (see :func:`field_of_pairs`).
    """
    headers = result_set["headers"]
    values = F.try_element_at(result_set["rowSet"], F.lit(1))
    n = F.least(F.size(headers), F.size(values))
    return F.struct(F.reverse(F.slice(headers, 1, n)).alias("names"),
                    F.reverse(F.slice(values, 1, n)).alias("values"))


def field_of_pairs(pairs: Column, name: str) -> Column:
    """The value named ``name`` in :func:`paired_fields` (the last one when a name repeats)."""
    position = F.array_position(pairs["names"], F.lit(name))
    return F.when(position > 0, F.try_element_at(pairs["values"], position.cast("int")))


def field_by_header(result_set: Column, name: str) -> Column:
    """The value named ``name`` in the first row of a result set.

    Headers and values are paired by position up to the shorter of the two
    lists; when a name repeats, its last value wins; a missing name gives
    NULL.  Header order never matters.
    """
    headers = result_set["headers"]
    values = F.try_element_at(result_set["rowSet"], F.lit(1))
    n = F.least(F.size(headers), F.size(values))
    paired_headers = F.reverse(F.slice(headers, 1, n))
    paired_values = F.reverse(F.slice(values, 1, n))
    position = F.array_position(paired_headers, F.lit(name))
    return F.when(position > 0, F.try_element_at(paired_values, position.cast("int")))
