"""Native Spark column expressions used by the operators and jobs."""

from hoopline.functions.dates import (
    as_date,
    epoch_seconds,
    hours_after_midnight_utc,
    midnight_utc_seconds,
    month_text,
    reference_year,
)
from hoopline.functions.documents import (
    field_by_header,
    first_result_set,
    has_first_row,
    parse_result_sets,
)
from hoopline.functions.numbers import (
    decimal_text_rounded,
    decimal_to_int,
    decimal_to_long,
    format_fixed,
    guarded_percent,
    leading_digits,
    leading_number,
    round_half_even,
    zero_if_null,
)
from hoopline.functions.text import (
    is_missing,
    key_text,
    null_if_empty,
    null_if_missing,
    sentinel_fill,
    strip_apostrophes,
)

__all__ = [
    "as_date",
    "decimal_text_rounded",
    "decimal_to_int",
    "decimal_to_long",
    "epoch_seconds",
    "field_by_header",
    "first_result_set",
    "format_fixed",
    "guarded_percent",
    "has_first_row",
    "hours_after_midnight_utc",
    "is_missing",
    "key_text",
    "leading_digits",
    "leading_number",
    "midnight_utc_seconds",
    "month_text",
    "null_if_empty",
    "null_if_missing",
    "parse_result_sets",
    "reference_year",
    "round_half_even",
    "sentinel_fill",
    "strip_apostrophes",
    "zero_if_null",
]
