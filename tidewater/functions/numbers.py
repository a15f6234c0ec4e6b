"""Number parsing and arithmetic that stay inside Spark's generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions._cols import as_col

# An integer count stored as text: optional surrounding white space, an
# optional sign and one or more ASCII digits.
INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"
# The same with thousands separators or a fraction of zeros.
WRITTEN_COUNT = r"^\s*([+-]?(?:[0-9]+|[0-9]{1,3}(?:,[0-9]{3})+))(?:\.0+)?\s*$"
# A money amount stored as text: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$"


def read_count(c) -> Column:
    """Read an integer stored as text as a 64-bit integer.

    White space around the number is ignored.  Anything that is not an
    optional sign followed by digits (``''``, ``'12.0'``, ``'1,234'``) and any
    value that does not fit 64 bits becomes NULL.
    """
    digits = F.regexp_extract(as_col(c), INTEGER_TEXT, 1)
    return F.nullif(digits, F.lit("")).try_cast("bigint")


def read_written_count(c) -> Column:
    """As :func:`read_count`, but thousands separators (``'1,234'``) and a
    fraction of zeros (``'12.0'``) are readable too."""
    digits = F.replace(F.regexp_extract(as_col(c), WRITTEN_COUNT, 1), F.lit(","), F.lit(""))
    return F.nullif(digits, F.lit("")).try_cast("bigint")


def is_readable_count(c) -> Column:
    """True when :func:`read_count` gives a value, false otherwise (never NULL)."""
    return read_count(c).isNotNull()


def read_money(c) -> Column:
    """Read a decimal amount of any length stored as text as a double, else NULL."""
    digits = F.regexp_extract(as_col(c), DECIMAL_TEXT, 1)
    return F.nullif(digits, F.lit("")).try_cast("double")


def ratio(num, den) -> Column:
    """``num / den`` as a double; NULL when either is NULL or ``den`` is 0."""
    return F.try_divide(as_col(num).cast("double"), as_col(den).cast("double"))


def percent(num, den) -> Column:
    """``num / den * 100`` as a double; NULL when either is NULL or ``den`` is 0."""
    return ratio(num, den) * F.lit(100.0)


def mid_price(bid, ask) -> Column:
    """Mid quote ``(ask + bid) / 2``; NULL when either side is NULL."""
    return (as_col(ask) + as_col(bid)) / F.lit(2.0)
