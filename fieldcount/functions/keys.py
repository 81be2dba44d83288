"""Decoding of the fixed-width survey key and of typed counts.

A survey key is ``SSSSYYYYMDD``: a four-character site code, a four-digit year, a
**one-digit** month and a two-digit day.  October keys are one character longer
and therefore read as month ``'1'``; that quirk is part of the data model and is
kept on purpose.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Value that marks a header line repeated inside a readings export.
HEADER_RECORD_ID = "RecordID"

# Month digit that is labelled July; every other month digit is labelled August.
JULY_DIGIT = "7"
JULY = "July"
AUGUST = "August"

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), and an optional exponent.  Checked after trimming blanks.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_site(record_id: Column | str = "record_id") -> Column:
    """Characters 1-4 of the key: the site code the key was issued for."""
    return F.substring(_col(record_id), 1, 4)


def key_year(record_id: Column | str = "record_id") -> Column:
    """Characters 5-8 of the key, as text."""
    return F.substring(_col(record_id), 5, 4)


def key_month(record_id: Column | str = "record_id") -> Column:
    """Character 9 of the key, as text (one digit)."""
    return F.substring(_col(record_id), 9, 1)


def key_day(record_id: Column | str = "record_id") -> Column:
    """Characters 10-11 of the key, as text."""
    return F.substring(_col(record_id), 10, 2)


def month_label(month: Column | str = "month") -> Column:
    """'July' for month '7', 'August' for any other non-NULL month, else NULL."""
    m = _col(month)
    return F.when(m == F.lit(JULY_DIGIT), F.lit(JULY)).when(m.isNotNull(), F.lit(AUGUST))


def survey_date(
    year: Column | str = "year", month: Column | str = "month", day: Column | str = "day"
) -> Column:
    """Calendar date year-month-day; NULL when no such date exists (day 00,
    June 31, February 29 outside leap years, malformed text)."""
    return F.try_to_date(F.concat_ws("-", _col(year), _col(month), _col(day)), "yyyy-M-d")


# A key with a month of one or two digits: four characters of site code, then digits only.
FULL_KEY_PATTERN = r"(?s)\A.{4}[0-9]{7,8}\z"


def true_survey_date(record_id: Column | str = "record_id") -> Column:
    """The date of a key whose month has one or two digits, so ``20151004`` is 4 October 2015.
    NULL if the key has another form or names no real day."""
    key = _col(record_id)
    month = F.substr(key, F.lit(9), F.char_length(key) - 10)
    date = F.concat_ws("-", key_year(key), month, F.right(key, F.lit(2))).try_cast("date")
    return F.when(key.rlike(FULL_KEY_PATTERN) & (key_year(key) != "0000"), date)


def is_decimal_text(text: Column | str) -> Column:
    """True when the text, blanks trimmed, is a plain decimal number (exponent
    allowed); false for words, 'NA', empty text; NULL for NULL."""
    return F.trim(_col(text)).rlike(DECIMAL_PATTERN)


def parse_count(text: Column | str) -> Column:
    """Typed count as a double: a decimal number (blanks around it ignored,
    exponent allowed) or NULL for anything else.  Never raises."""
    t = F.trim(_col(text))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
