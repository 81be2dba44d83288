"""Column expressions shared by the operators: survey-key decoding, number parsing,
rounding, plain-decimal text and spherical geometry.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from fieldcount.functions.keys import (
    HEADER_RECORD_ID,
    is_decimal_text,
    key_day,
    key_month,
    key_site,
    key_year,
    month_label,
    parse_count,
    survey_date,
)
from fieldcount.functions.numeric import plain_decimal_text, round_half_even
from fieldcount.functions.geo import (
    EARTH_RADIUS_KM,
    haversine_km,
    mercator_cell_x,
    mercator_cell_y,
)

__all__ = [
    "HEADER_RECORD_ID",
    "is_decimal_text",
    "key_day",
    "key_month",
    "key_site",
    "key_year",
    "month_label",
    "parse_count",
    "survey_date",
    "plain_decimal_text",
    "round_half_even",
    "EARTH_RADIUS_KM",
    "haversine_km",
    "mercator_cell_x",
    "mercator_cell_y",
]
