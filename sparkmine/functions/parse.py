"""Lenient parsing of raw text columns into typed values.

Raw inputs keep numbers as text, with dirt such as "NA", "?", "-", "" or
padding.  These expressions turn such text into typed values, giving NULL
for anything that does not read as a plain decimal number, so a bad cell
never fails a job (Spark runs in ANSI mode, where a plain cast would).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c) -> Column:
    """Strip leading and trailing white space (spaces, tabs, line ends)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def as_number(c, trim: bool = True) -> Column:
    """The text as a double when it reads as a decimal number, else NULL."""
    text = trim_space(c) if trim else _col(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def day_month_year_time(date_col, time_col) -> Column:
    """A timestamp from a "d/m/yyyy" date and an "hh:mm:ss" time; NULL if either does not parse."""
    text = F.concat_ws(" ", _col(date_col), _col(time_col))
    return F.try_to_timestamp(text, F.lit("d/M/yyyy H:m:s"))
