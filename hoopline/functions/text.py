"""Column expressions for the text values that raw feeds deliver.

Raw feeds spell a missing value three ways: SQL NULL, the empty string and
the literal text ``'None'``.  Every expression here is a native Spark
``Column`` so that it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two non-NULL spellings of a missing value in the raw feeds.
MISSING_TEXTS = ("", "None")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True where the value is NULL, ``''`` or ``'None'`` (never NULL itself)."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TEXTS)


def null_if_missing(c: Column | str, sentinels: tuple[str, ...] = MISSING_TEXTS) -> Column:
    """The value, or NULL where it is one of the sentinel spellings."""
    c = _col(c)
    return F.when(~c.isin(*sentinels), c)


def null_if_empty(c: Column | str) -> Column:
    """The value, or NULL where it is exactly the empty string."""
    return null_if_missing(c, ("",))


def strip_apostrophes(c: Column | str) -> Column:
    """Replaces every apostrophe (U+0027) with one space."""
    return F.translate(_col(c), "'", " ")


def sentinel_fill(c: Column | str, sentinel: str = "None") -> Column:
    """NULL and ``''`` become the sentinel text; other values are kept."""
    c = _col(c)
    return F.when(c.isNull() | (c == ""), F.lit(sentinel)).otherwise(c)


def key_text(*parts: Column | str) -> Column:
    """Key parts as text joined by ``'|'``, a NULL part written as empty text."""
    return F.concat_ws("|", *[F.coalesce(_col(p).cast("string"), F.lit("")) for p in parts])
