"""Column expressions on small hand-built rows, odd values included."""

import datetime

from pyspark.sql import functions as F

from hoopline.functions import (
    decimal_text_rounded,
    decimal_to_int,
    field_by_header,
    first_result_set,
    has_first_row,
    hours_after_midnight_utc,
    leading_number,
    null_if_missing,
    parse_result_sets,
    round_half_even,
    sentinel_fill,
    strip_apostrophes,
)


def _values(spark, rows, expr, schema="v string"):
    df = spark.createDataFrame([(r,) for r in rows], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_leading_number_reads_minutes_like_loose_coercion(spark):
    rows = ["34:12", "31.000000:12", "31.0", "-7.0", " 12", "None", "", None, "abc", "1e2x"]
    assert _values(spark, rows, leading_number) == [34.0, 31.0, 31.0, -7.0, 12.0, 0.0, 0.0, None, 0.0, 100.0]


def test_decimal_to_int_rounds_half_away_from_zero(spark):
    rows = ["20.0", "-7.0", "2.5", "-2.5", " 3 ", "None", "", None, "1e3", "12:30"]
    assert _values(spark, rows, decimal_to_int) == [20, -7, 3, -3, 3, None, None, None, None, None]


def test_percent_text_rounds_half_even_on_the_decimal_value(spark):
    rows = ["0.5", "0.42857142857142855", "0.0625", "0.0635", "1", None]
    assert _values(spark, rows, lambda c: decimal_text_rounded(c, 3)) == [
        "0.500", "0.429", "0.062", "0.064", "1.000", None]


def test_round_half_even_and_negative_zero(spark):
    rows = [12.25, 12.35, 2.25, -0.04, 5.75]
    got = _values(spark, rows, lambda c: round_half_even(c, 1), "v double")
    assert got == [12.2, 12.4, 2.2, 0.0, 5.8]
    assert str(got[3]) == "0.0"


def test_missing_spellings(spark):
    rows = ["None", "", None, "x", " "]
    assert _values(spark, rows, null_if_missing) == [None, None, None, "x", " "]
    assert _values(spark, rows, sentinel_fill) == ["None", "None", "None", "x", " "]


def test_strip_apostrophes_only_touches_u0027(spark):
    # Made-up names for the test.
    rows = ["O'Neil", "D’Angelo", "Zoë", None]
    assert _values(spark, rows, strip_apostrophes) == ["O Neil", "D’Angelo", "Zoë", None]


def test_field_by_header_pairs_by_position_and_keeps_the_last_repeat(spark):
    # Made-up response bodies for the test.
    payloads = [
        '{"resultSets": [{"headers": ["A", "B", "A"], "rowSet": [[1, "x", 3]]}]}',
        '{"resultSets": [{"headers": ["B", "A", "C"], "rowSet": [["y", 2]]}]}',
        '{"resultSets": [{"headers": ["A"], "rowSet": []}]}',
        '<html><body>error</body></html>',
        '{"resultSets": [{"headers": ["A"], "rowSet": [[1]',
        '{"resultSets": [{"headers": ["A", "B"], "rowSet": [[null, "\\u00e9"]]}]}',
    ]
    df = spark.createDataFrame([(p,) for p in payloads], "payload string")
    rs = first_result_set(parse_result_sets(F.col("payload")))
    got = df.select(has_first_row(rs).alias("ok"), field_by_header(rs, "A").alias("a"),
                    field_by_header(rs, "B").alias("b"), field_by_header(rs, "C").alias("c")).collect()
    assert [tuple(r) for r in got] == [
        (True, "3", "x", None),
        (True, "2", "y", None),
        (False, None, None, None),
        (False, None, None, None),
        (False, None, None, None),
        (True, None, "é", None),
    ]


def test_hours_after_midnight_is_time_zone_free(spark):
    df = spark.createDataFrame(
        [(datetime.date(2021, 1, 1), datetime.datetime(2021, 1, 9, 0, 0, tzinfo=datetime.timezone.utc))],
        "d date, ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        values = []
        for tz in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            values.append(df.select(hours_after_midnight_utc("ts", "d")).first()[0])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert values == [192.0, 192.0]


def test_long_decimals_are_rounded_once(spark):
    rows = ["2.4999999999", "2.5000000000", "-2.49999999999999", "1.2.3456789012"]
    assert _values(spark, rows, decimal_to_int) == [2, 3, -2, None]
