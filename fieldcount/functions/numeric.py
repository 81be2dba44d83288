"""Rounding and number-to-text rules used by the site summaries and map labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, digits: int) -> Column:
    """Round to ``digits`` decimals, sending exact ties to the even neighbour.

    The value is first scaled and rounded to 6 decimals so that summation noise
    (e.g. 62.49999999999999 for 62.5) does not decide the tie, then rounded to an
    integer half-to-even by ``rint`` and scaled back.
    """
    k = float(10**digits)
    return F.rint(F.round(x * F.lit(k), 6)) / F.lit(k)


def plain_decimal_text(x: Column, scale: int = 18) -> Column:
    """Number as plain decimal text: no exponent, no grouping, no '+' sign, no
    trailing zeros or trailing decimal point ('3', '49.25', '-123', '0').

    The double's shortest decimal form is converted exactly to a DECIMAL and
    printed; values too large for DECIMAL(38, scale) give NULL.
    """
    dec = x.cast("string").try_cast(f"decimal(38,{scale})").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(dec, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.when(trimmed == "-0", F.lit("0")).otherwise(trimmed)
