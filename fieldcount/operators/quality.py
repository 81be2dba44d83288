"""Data-quality reports over the raw exports: every known defect counted, and
the offending rows listed where a person has to look at them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcount.functions.keys import (
    is_decimal_text,
    key_day,
    key_month,
    key_site,
    key_year,
    survey_date,
)
from fieldcount.operators.clean import has_site_code, is_header_row, non_header_readings
from fieldcount.sources.readers import SurveyInputs


def key_date(record_id: str = "record_id"):
    rid = F.col(record_id)
    return survey_date(key_year(rid), key_month(rid), key_day(rid))


def site_mismatch(site_id: str = "site_id", record_id: str = "record_id"):
    """The typed code is NULL or differs from the key's code (exact comparison)."""
    typed = F.col(site_id)
    return typed.isNull() | (typed != key_site(record_id))


def _flag_count(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def _rows_on_repeated_key(df: DataFrame, key: str, keep=None) -> DataFrame:
    """Rows whose ``key`` occurs on two or more rows (a count per key, then a sum):
    one shuffle of partial counts, never a collection of rows per key."""
    src = df if keep is None else df.filter(keep)
    return (src.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
            .agg(F.sum(F.when(F.col("n") >= 2, F.col("n"))).alias("n")))


def _long(df: DataFrame, source: str) -> DataFrame:
    cols = [c for c in df.columns]
    stack = ", ".join(f"'{c}', CAST(`{c}` AS BIGINT)" for c in cols)
    return df.select(F.lit(source).alias("source"),
                     F.expr(f"stack({len(cols)}, {stack}) AS (issue, n_rows)"))


def quality_summary(inputs: SurveyInputs) -> DataFrame:
    """One row per (source, issue) with the number of affected rows; every issue
    is always reported, with 0 when none is found.  Issues may overlap."""
    sites, log, counts, sightings = (inputs.sites, inputs.survey_log, inputs.counts,
                                     inputs.sightings)
    zero = F.lit(0).cast("bigint")

    site_flags = sites.agg(
        _flag_count(~has_site_code()).alias("blank_site_id"),
        _flag_count(F.col("latitude").isNull() | F.col("longitude").isNull()).alias("missing_coordinates"),
        _flag_count((F.abs("latitude") > 90) | (F.abs("longitude") > 180)).alias("coordinates_out_of_range"))
    repeated_sites = _rows_on_repeated_key(sites, "site_id", has_site_code())
    site_rows = site_flags.select(
        "blank_site_id", "missing_coordinates", "coordinates_out_of_range",
        F.coalesce(repeated_sites.select("n").scalar(), zero).alias("repeated_site_id"))

    repeated_log = _rows_on_repeated_key(log, "record_id")
    log_rows = log.agg(
        _flag_count(site_mismatch()).alias("site_mismatch"),
        _flag_count(key_date().isNull()).alias("invalid_date")).select(
        F.coalesce(repeated_log.select("n").scalar(), zero).alias("repeated_record_id"),
        "site_mismatch", "invalid_date")

    distinct_rows = counts.distinct().agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    count_rows = counts.agg(
        _flag_count(is_header_row()).alias("header_row"),
        _flag_count(~is_header_row() & F.col("count").isNull()).alias("null_count"),
        F.count(F.lit(1)).alias("_all"),
        _flag_count(~is_header_row() & site_mismatch()).alias("site_mismatch"),
    ).select("header_row", "null_count", (F.col("_all") - distinct_rows).alias("repeated_row"),
             "site_mismatch")

    known = (log.select("record_id")
             .unionByName(counts.filter(~is_header_row() & F.col("count").isNotNull())
                          .select("record_id"))
             .distinct())
    unknown = (sightings.select("record_id")
               .join(known, on="record_id", how="left_anti")
               .agg(F.count(F.lit(1)).alias("n")).select("n").scalar())
    sighting_rows = sightings.agg(
        _flag_count(F.col("count").isNull() | ~is_decimal_text("count")).alias("unreadable_count"),
        _flag_count(site_mismatch()).alias("site_mismatch"),
    ).select("unreadable_count", "site_mismatch", unknown.alias("unknown_survey"))

    return (_long(site_rows, "sites").unionByName(_long(log_rows, "survey_log"))
            .unionByName(_long(count_rows, "counts")).unionByName(_long(sighting_rows, "sightings")))


def mismatch_records(inputs: SurveyInputs) -> DataFrame:
    """Rows of the log, readings (no header lines) and sightings whose typed site
    code is NULL or differs from the key's code."""
    def rows(df: DataFrame, source: str) -> DataFrame:
        return df.filter(site_mismatch()).select(
            F.lit(source).alias("source"), "record_id", "site_id",
            key_site("record_id").alias("key_site"))
    return (rows(inputs.survey_log, "survey_log")
            .unionByName(rows(non_header_readings(inputs.counts), "counts"))
            .unionByName(rows(inputs.sightings, "sightings")))


def duplicate_log_surveys(survey_log: DataFrame) -> DataFrame:
    """Survey keys logged more than once."""
    return (survey_log.groupBy("record_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("site_id").alias("n_site_ids"),
                 F.min("x").alias("first_x"))
            .filter(F.col("n_rows") >= 2))


def invalid_dates(inputs: SurveyInputs) -> DataFrame:
    """Distinct keys whose embedded date is no calendar date, with where each
    occurs.  Keys are filtered row by row first, so only bad keys are shuffled."""
    def bad(df: DataFrame, flag: str) -> DataFrame:
        return (df.select("record_id").filter(key_date().isNull())
                .distinct().withColumn(flag, F.lit(True)))
    log = bad(inputs.survey_log, "in_log")
    cnt = bad(non_header_readings(inputs.counts), "in_counts")
    sig = bad(inputs.sightings, "in_sightings")
    keys = (log.select("record_id").unionByName(cnt.select("record_id"))
            .unionByName(sig.select("record_id")).distinct())
    out = (keys.join(log, "record_id", "left").join(cnt, "record_id", "left")
           .join(sig, "record_id", "left"))
    rid = F.col("record_id")
    return out.select(
        "record_id", key_year(rid).alias("year"), key_month(rid).alias("month"),
        key_day(rid).alias("day"),
        F.coalesce(F.col("in_log"), F.lit(False)).alias("in_log"),
        F.coalesce(F.col("in_counts"), F.lit(False)).alias("in_counts"),
        F.coalesce(F.col("in_sightings"), F.lit(False)).alias("in_sightings"))


def duplicate_site_codes(sites: DataFrame) -> DataFrame:
    """Codes listed more than once, with how far their listed positions spread."""
    both = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return (sites.filter(has_site_code()).groupBy("site_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(F.when(both, F.struct("latitude", "longitude"))).alias("n_locations"),
                 (F.max("latitude") - F.min("latitude")).alias("lat_span"),
                 (F.max("longitude") - F.min("longitude")).alias("lon_span"))
            .filter(F.col("n_rows") >= 2))


def late_readings(counts: DataFrame, min_days: int = 365) -> DataFrame:
    """Readings entered more than ``min_days`` after their survey date (UTC)."""
    sd = key_date()
    lag = F.datediff(F.to_date(F.col("loaded_at")), F.col("survey_date"))
    return (non_header_readings(counts)
            .select("record_id", "obs_id", "count", sd.alias("survey_date"), "loaded_at")
            .filter(F.col("survey_date").isNotNull() & F.col("loaded_at").isNotNull())
            .withColumn("lag_days", lag.cast("int"))
            .filter(F.col("lag_days") > min_days))


def repeated_readings(counts: DataFrame) -> DataFrame:
    """Exact copies among the readings, with the number of copies."""
    cols = ["record_id", "obs_id", "site_id", "count", "loaded_at"]
    return (non_header_readings(counts).groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("n_copies"))
            .filter(F.col("n_copies") >= 2))


def orphan_sightings(sightings: DataFrame, surveys: DataFrame) -> DataFrame:
    """Sightings whose (record_id, site_id) matches no survey (NULL equal to
    NULL), with the reason: an unknown survey key, or a site mismatch."""
    keys = surveys.select(F.col("record_id").alias("_k_rid"), F.col("site_id").alias("_k_sid")).distinct()
    cond = F.col("record_id").eqNullSafe(F.col("_k_rid")) & F.col("site_id").eqNullSafe(F.col("_k_sid"))
    orphans = sightings.join(keys, cond, "left_anti")
    known = surveys.select(F.col("record_id").alias("_known")).distinct()
    return (orphans.join(known, F.col("record_id") == F.col("_known"), "left")
            .select("record_id", "site_id", "count", "loaded_at",
                    F.when(F.col("_known").isNull(), F.lit("unknown_survey"))
                     .otherwise(F.lit("site_mismatch")).alias("reason")))


def code_corrections(inputs: SurveyInputs) -> DataFrame:
    """Typed site codes (log, readings, sightings) that are not listed but match a
    listed code once case and surrounding blanks are ignored, with the listed
    code they most likely mean and how many rows carry them.

    The listed codes are keyed by their normalised form; typed codes are
    aggregated per (source, code) before the join, so the join sees one row per
    distinct typed code."""
    listed = clean_listed_codes(inputs.sites)
    norm_listed = (listed.groupBy(F.upper(F.trim("site_id")).alias("_norm"))
                   .agg(F.min("site_id").alias("listed_site_id"),
                        F.count(F.lit(1)).alias("n_candidates")))

    def typed(df: DataFrame, source: str) -> DataFrame:
        return (df.filter(F.col("site_id").isNotNull()).groupBy("site_id")
                .agg(F.count(F.lit(1)).alias("n_rows"))
                .select(F.lit(source).alias("source"), "site_id", "n_rows"))
    rows = (typed(inputs.survey_log, "survey_log")
            .unionByName(typed(non_header_readings(inputs.counts), "counts"))
            .unionByName(typed(inputs.sightings, "sightings")))
    unlisted = rows.join(listed, on="site_id", how="left_anti")
    return (unlisted.join(norm_listed, F.upper(F.trim(F.col("site_id"))) == F.col("_norm"))
            .select("source", F.col("site_id").alias("typed_site_id"), "listed_site_id",
                    "n_candidates", "n_rows"))


def clean_listed_codes(sites: DataFrame) -> DataFrame:
    """Distinct listed site codes."""
    return sites.filter(has_site_code()).select("site_id").distinct()
