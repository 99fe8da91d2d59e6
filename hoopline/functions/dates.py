"""Date and instant expressions that do not depend on the session time zone.

Timestamps in the feeds are instants (UTC).  Comparisons against "midnight
UTC of a date" are done in epoch seconds, so that results are the same
whatever ``spark.sql.session.timeZone`` a cluster runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoopline.functions.text import _col

SECONDS_PER_DAY = 86400


def as_date(c: Column | str) -> Column:
    """A ``'YYYY-MM-DD'`` text as a date; text that is no date gives NULL."""
    return _col(c).try_cast("date")


def epoch_seconds(ts: Column | str) -> Column:
    """An instant as fractional seconds since the epoch (time-zone free)."""
    return F.unix_micros(_col(ts)) / F.lit(1_000_000.0)


def midnight_utc_seconds(d: Column | str) -> Column:
    """Epoch seconds of midnight UTC at the start of a date."""
    return F.unix_date(_col(d)).cast("bigint") * F.lit(SECONDS_PER_DAY)


def hours_after_midnight_utc(ts: Column | str, d: Column | str) -> Column:
    """Hours from midnight UTC of date ``d`` to instant ``ts``, as a double."""
    return (epoch_seconds(ts) - midnight_utc_seconds(d)) / F.lit(3600.0)


def month_text(d: Column | str) -> Column:
    """The month of a date written ``'YYYY-MM'``."""
    return F.date_format(_col(d), "yyyy-MM")


def reference_year(as_of_year: int | None = None) -> Column:
    """The given year, or the current calendar year when none is given."""
    if as_of_year is None:
        return F.year(F.current_date())
    return F.lit(int(as_of_year))
