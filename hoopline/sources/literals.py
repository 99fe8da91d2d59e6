"""Small tables given as literal rows, such as a default season calendar."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

CALENDAR_SCHEMA = "season string, season_type string, season_start date, season_end date"

D = datetime.date

# The default calendar of eight periods (season, type, first day, last day; both ends inclusive).
# The 2021 allstar period lies inside the 2020 regular period.
DEFAULT_CALENDAR = [
    ("2020", "allstar", D(2020, 2, 14), D(2020, 2, 16)),
    ("2020", "playoffs", D(2020, 8, 17), D(2020, 10, 11)),
    ("2020", "preseason", D(2020, 12, 11), D(2020, 12, 19)),
    ("2020", "regular", D(2020, 12, 22), D(2021, 5, 16)),
    ("2021", "allstar", D(2021, 3, 7), D(2021, 3, 9)),
    ("2021", "playoffs", D(2021, 5, 22), D(2021, 7, 20)),
    ("2021", "preseason", D(2021, 10, 3), D(2021, 10, 15)),
    ("2021", "regular", D(2021, 10, 19), D(2022, 4, 10)),
]


def literal_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table built from literal rows with a declared schema."""
    return spark.createDataFrame(rows, schema)


def default_calendar(spark: SparkSession) -> DataFrame:
    """The default season calendar, for loads that bring no calendar table of their own."""
    return literal_table(spark, DEFAULT_CALENDAR, CALENDAR_SCHEMA)
