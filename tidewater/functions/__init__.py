"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from tidewater.functions.numbers import (
    DECIMAL_TEXT,
    INTEGER_TEXT,
    is_readable_count,
    mid_price,
    percent,
    ratio,
    read_count,
    read_money,
)
from tidewater.functions.text import (
    MAX_NAME_PARTS,
    after_first,
    before_first,
    name_parts,
    part_from_right,
    recode,
    text_length,
)
from tidewater.functions.time import (
    bucket_end,
    bucket_start_micros,
    calendar_day,
    day_start,
    interval_micros,
    parse_time,
    shift,
)

__all__ = [
    "DECIMAL_TEXT", "INTEGER_TEXT", "MAX_NAME_PARTS", "after_first",
    "before_first", "bucket_end", "bucket_start_micros", "calendar_day", "day_start",
    "interval_micros", "is_readable_count", "mid_price", "name_parts",
    "part_from_right", "percent", "ratio", "read_count", "read_money", "recode",
    "parse_time", "shift", "text_length",
]
