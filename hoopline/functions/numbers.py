"""Column expressions that read numbers out of text, and that round them.

Spark runs with ANSI mode on, where ``cast('34:12' as double)`` throws.  The
readers below therefore pick the numeric part out with a regular expression
and use ``try_cast``, so a bad value yields NULL (or 0) instead of failing a
task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoopline.functions.text import _col

# Leading number of a text: optional blanks, sign, digits with an optional
# decimal part (or a bare decimal part), and an optional exponent.
LEADING_NUMBER_PATTERN = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)"



def leading_number(c: Column | str) -> Column:
    """The numeric prefix of a text as a double; 0.0 when there is none; NULL stays NULL.

    ``'34:12'`` gives 34.0 (the seconds are dropped), ``'31.000000:12'`` gives
    31.0 and ``'None'`` gives 0.0.  This is how loose string-to-number
    coercion reads a minutes value.
    """
    c = _col(c)
    digits = F.regexp_extract(c, LEADING_NUMBER_PATTERN, 1)
    return F.when(c.isNotNull(), F.coalesce(F.nullif(digits, F.lit("")).try_cast("double"), F.lit(0.0)))


def _plain_decimal(c: Column) -> Column:
    """The text as a decimal, NULL unless it is one plain decimal number (no exponent).

    Of long texts only the first decimal digit is kept, which decides the
    rounding; casting all digits would round once before that.
    """
    short = F.when(F.length(c) > 10, F.regexp_replace(c, r"(\.\d)\d+", "$1")).otherwise(c)
    return F.when(~(c.contains("e") | c.contains("E")), short.try_cast("decimal(38,9)"))


def decimal_to_int(c: Column | str) -> Column:
    """A text that is one decimal number as an integer, rounded half away from zero.

    ``'20.0'`` gives 20 and ``'-7.0'`` gives -7; surrounding white space is
    ignored.  NULL, ``''``, ``'None'`` and any other text that is not a
    plain decimal number (``'1e3'``, ``'NaN'``, ``'1,000'``) give NULL.
    """
    return F.round(_plain_decimal(_col(c)), 0).try_cast("int")


def decimal_to_long(c: Column | str) -> Column:
    """Like :func:`decimal_to_int`, for 64-bit values such as ids held as text."""
    return F.round(_plain_decimal(_col(c)), 0).try_cast("bigint")


def leading_digits(c: Column | str) -> Column:
    """The leading digits of a text as a long, or 0 when there are none (an unsigned cast)."""
    c = _col(c)
    digits = F.regexp_extract(c, r"^\s*\+?(\d+)", 1)
    return F.when(c.isNotNull(), F.coalesce(F.nullif(digits, F.lit("")).try_cast("bigint"), F.lit(0)))


def zero_if_null(c: Column | str) -> Column:
    """COALESCE with 0."""
    return F.coalesce(_col(c), F.lit(0))


def round_half_even(c: Column | str, scale: int) -> Column:
    """Rounds a double half to even at ``scale`` decimals; ``-0.0`` becomes ``0.0``."""
    return F.bround(_col(c), scale) + F.lit(0.0)


def decimal_text_rounded(c: Column | str, scale: int) -> Column:
    """A numeric text rounded half-even on its exact decimal value, written with ``scale`` decimals.

    ``'0.5'`` gives ``'0.500'`` at scale 3 and ``'0.42857142857142855'``
    gives ``'0.429'``.  Rounding the decimal text rather than a double keeps
    ties such as ``'0.0625'`` exact.
    """
    c = _col(c)
    value = F.trim(c).try_cast("decimal(38,18)")
    return F.bround(value, scale).cast(f"decimal(38,{scale})").cast("string")


def guarded_percent(made: Column | str, attempted: Column | str) -> Column:
    """``made / attempted * 100`` with an attempted value of 0 replaced by 1."""
    attempted = _col(attempted)
    return _col(made) / F.when(attempted != 0, attempted).otherwise(F.lit(1.0)) * 100


def format_fixed(c: Column | str, scale: int) -> Column:
    """Text with ``scale`` decimals and thousands separators; NULL stays NULL."""
    return F.format_number(_col(c), scale)
