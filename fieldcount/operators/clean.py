"""Cleaning of the raw exports: projections and row filters applied on entry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcount.functions.keys import (
    HEADER_RECORD_ID,
    key_day,
    key_month,
    key_site,
    key_year,
    month_label,
    parse_count,
    survey_date,
)


def has_site_code(site_id="site_id"):
    """A listed site code: neither NULL nor the empty string (blanks are kept)."""
    c = F.col(site_id)
    return c.isNotNull() & (c != F.lit(""))


def clean_sites(sites: DataFrame) -> DataFrame:
    """Site listings with a code, keeping code, name and coordinates unchanged.

    Repeated rows and repeated codes are kept: a code listed twice matches twice.
    """
    return sites.filter(has_site_code()).select("site_id", "site_name", "latitude", "longitude")


def is_header_row():
    """A header line repeated inside a readings export."""
    return F.col("record_id").eqNullSafe(F.lit(HEADER_RECORD_ID))


def non_header_readings(counts: DataFrame) -> DataFrame:
    """Readings without the repeated header lines (NULL counts kept)."""
    return counts.filter(~is_header_row())


def usable_readings(counts: DataFrame) -> DataFrame:
    """Readings that carry a count: no header lines, no NULL counts, repeats kept."""
    return counts.filter(
        F.col("record_id").isNotNull()
        & (F.col("record_id") != F.lit(HEADER_RECORD_ID))
        & F.col("count").isNotNull())


def clean_counts(counts: DataFrame) -> DataFrame:
    """Usable readings with key, reading number, typed site and count."""
    return usable_readings(counts).select("record_id", "obs_id", "site_id", "count")


def with_key_parts(df: DataFrame, record_id: str = "record_id") -> DataFrame:
    """Add year, month and day decoded from the survey key."""
    return df.withColumns({
        "year": key_year(record_id),
        "month": key_month(record_id),
        "day": key_day(record_id),
    })


def clean_sightings(sightings: DataFrame) -> DataFrame:
    """Sightings with the typed count parsed and the survey key decoded."""
    rid = F.col("record_id")
    year, month, day = key_year(rid), key_month(rid), key_day(rid)
    return sightings.select(
        "record_id",
        "site_id",
        F.col("count").alias("count_text"),
        parse_count("count").alias("count"),
        key_site(rid).alias("key_site"),
        year.alias("year"),
        month.alias("month"),
        day.alias("day"),
        survey_date(year, month, day).alias("survey_date"),
    )


def decode_survey_log(survey_log: DataFrame) -> DataFrame:
    """The survey log with each key decoded into calendar parts, label and date."""
    rid = F.col("record_id")
    year, month, day = key_year(rid), key_month(rid), key_day(rid)
    return survey_log.select(
        "x",
        "record_id",
        "site_id",
        year.alias("year"),
        month.alias("month"),
        day.alias("day"),
        month_label(month).alias("month_name"),
        survey_date(year, month, day).alias("survey_date"),
    )
