"""Column expressions used by the operators; all are built-in Spark SQL."""

from pedalstream.functions.convert import (
    parse_utc_time,
    truncate_2,
    utc_date,
    utc_year,
    strict_int,
)
from pedalstream.functions.text import (
    decode_utf8,
    repair_line,
    split_line,
    trim_controls,
    trimmed_field,
)
from pedalstream.functions.windows import (
    arrival_slot,
    check_window,
    window_struct,
)

__all__ = [
    "arrival_slot",
    "check_window",
    "decode_utf8",
    "parse_utc_time",
    "repair_line",
    "split_line",
    "strict_int",
    "trim_controls",
    "trimmed_field",
    "truncate_2",
    "utc_date",
    "utc_year",
    "window_struct",
]
