"""String functions for splitting and normalising address and flag fields."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions._cols import as_col

# Highest number of dot-separated parts a name may have before every part is
# treated as missing, as in the four-part object names the cleaning follows.
MAX_NAME_PARTS = 4


def before_first(s, sep: str = ",") -> Column:
    """Text before the first ``sep``; NULL when ``sep`` does not occur."""
    s = as_col(s)
    pos = F.instr(s, sep)
    return F.when(pos > 0, F.substring_index(s, sep, 1))


def after_first(s, sep: str = ",") -> Column:
    """Text after the first ``sep`` (later separators kept); all of ``s`` when
    ``sep`` does not occur."""
    s = as_col(s)
    pos = F.instr(s, sep)
    return F.when(pos > 0, F.substr(s, pos + F.lit(len(sep)))).otherwise(s)


def name_parts(s, sep: str = ",", split_on_dots: bool = True) -> Column:
    """Split ``s`` into parts at ``sep`` and, by default, at dots as well."""
    s = as_col(s)
    if split_on_dots:
        return F.split(F.replace(s, F.lit(sep), F.lit(".")), r"[.]", -1)
    return F.split(s, "[" + "\\" + sep + "]", -1)


def part_from_right(parts, n: int, max_parts: int = MAX_NAME_PARTS) -> Column:
    """The ``n``-th part counted from the right (1 = last).

    A missing or empty part is NULL, and so is every part when there are more
    than ``max_parts`` parts.
    """
    parts = as_col(parts)
    value = F.nullif(F.try_element_at(parts, F.lit(-n)), F.lit(""))
    return F.when(F.size(parts) <= max_parts, value)


def recode(c, mapping: Mapping[str, str]) -> Column:
    """Map flag values, comparing ``upper(rtrim(value))`` with the keys.

    Values that match no key, and NULL, pass through unchanged.
    """
    c = as_col(c)
    key = F.upper(F.rtrim(c))
    out = None
    for src, dst in mapping.items():
        cond = key == F.lit(src.upper())
        out = F.when(cond, F.lit(dst)) if out is None else out.when(cond, F.lit(dst))
    return c if out is None else out.otherwise(c)


def text_length(s) -> Column:
    """Length ignoring trailing spaces, as a fixed-width text length is counted."""
    return F.length(F.rtrim(as_col(s)))
