"""Readers for the four raw survey exports and helpers for written tables."""

from fieldcount.sources.readers import (
    COUNTS_SCHEMA,
    SIGHTINGS_SCHEMA,
    SITES_SCHEMA,
    SURVEY_LOG_SCHEMA,
    SurveyInputs,
    load_inputs,
    read_counts,
    read_sightings,
    read_sites,
    read_survey_log,
)
from fieldcount.sources.tables import output_root, read_table, write_table

__all__ = [
    "COUNTS_SCHEMA",
    "SIGHTINGS_SCHEMA",
    "SITES_SCHEMA",
    "SURVEY_LOG_SCHEMA",
    "SurveyInputs",
    "load_inputs",
    "read_counts",
    "read_sightings",
    "read_sites",
    "read_survey_log",
    "output_root",
    "read_table",
    "write_table",
]
