"""Curated surveys and sites: one row each, with what is wrong set aside.

The fact tables follow the exports closely and keep their repeats.  The functions here give
analyses a clean base instead: a survey counts once, on its true date, and a site has one
place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldcount.functions.keys import FULL_KEY_PATTERN, key_site, true_survey_date
from fieldcount.operators.clean import clean_sites, is_header_row, usable_readings

QUARANTINE_COLUMNS = ["source", "reason", "record_id", "site_id", "obs_id", "count", "site_name", "x", "loaded_at"]


def curated_surveys(counts: DataFrame, survey_log: DataFrame, sightings: DataFrame) -> DataFrame:
    """One row per survey with a real date that was logged or has a usable reading.

    Exact repeats of a reading count once.  All three inputs are cut down to keys and added
    up in one grouping, so nothing is joined and a busy survey is combined before the
    shuffle."""
    nothing = F.lit(None).cast("double")
    readings = usable_readings(counts).filter(true_survey_date().isNotNull()).distinct()
    rows = readings.select("record_id", "count", F.lit(1).alias("surveyed"), F.lit(0).alias("detected"))
    for other, surveyed in ((survey_log, 1), (sightings, 0)):
        rows = rows.unionByName(other.filter(true_survey_date().isNotNull()).select(
            "record_id", nothing.alias("count"), F.lit(surveyed).alias("surveyed"), F.lit(1 - surveyed).alias("detected")))
    return (rows.groupBy("record_id")
            .agg(F.count("count").alias("n_readings"), F.coalesce(F.max("count"), F.lit(0.0)).alias("peak_count"),
                 F.coalesce(F.avg("count"), F.lit(0.0)).alias("mean_count"), F.max("detected").alias("detected"),
                 F.max("surveyed").alias("surveyed"))
            .filter("surveyed = 1")
            .select("record_id", key_site().alias("site_id"), true_survey_date().alias("survey_date"), "n_readings",
                    "peak_count", "mean_count", "detected"))


def _key_fault() -> Column:
    return (F.when(F.col("record_id").isNull(), "no survey key")
            .when(~F.col("record_id").rlike(FULL_KEY_PATTERN), "malformed survey key")
            .when(true_survey_date().isNull(), "no such day"))


def quarantined_rows(counts: DataFrame, survey_log: DataFrame, sightings: DataFrame, surveys: DataFrame) -> DataFrame:
    """The rows of all three inputs that the curated surveys do not use, each with its reason.
    Exact repeats of usable rows are not among them, as nothing of them is lost."""
    faults = {
        "counts": (counts, F.when(is_header_row(), "repeated header").when(F.col("count").isNull(), "no count").otherwise(_key_fault())),
        "survey_log": (survey_log, _key_fault()),
        "sightings": (sightings, _key_fault()),
    }
    parts = [df.withColumn("reason", reason).filter(F.col("reason").isNotNull()).withColumn("source", F.lit(name))
             for name, (df, reason) in faults.items()]
    unknown = sightings.filter(true_survey_date().isNotNull()).join(surveys.select("record_id"), "record_id", "left_anti")
    parts.append(unknown.withColumn("reason", F.lit("no such survey")).withColumn("source", F.lit("sightings")))
    every = None
    for part in parts:
        text = part.withColumn("count", F.col("count").cast("string")) if "count" in part.columns else part
        every = text if every is None else every.unionByName(text, allowMissingColumns=True)
    return every.select(*QUARANTINE_COLUMNS)


def _within(latitude: Column, longitude: Column) -> Column:
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def site_registry(sites: DataFrame, surveys: DataFrame) -> DataFrame:
    """One row per listed or surveyed site code, with one name, one place, and the numbers of
    its different listings and of its surveys.

    Coordinates that make sense only when exchanged are exchanged back; a listing that has
    them right goes first.  Both inputs are reduced to a few rows per code, then grouped
    together, so no site is lost or multiplied by a join."""
    lat, lon = F.col("latitude"), F.col("longitude")
    place = (F.when(_within(lat, lon), F.struct(F.lit(False).alias("exchanged"), lat.alias("latitude"), lon.alias("longitude")))
             .when(_within(lon, lat), F.struct(F.lit(True).alias("exchanged"), lon.alias("latitude"), lat.alias("longitude"))))
    listed = clean_sites(sites).distinct().select("site_id", "site_name", place.alias("place"), F.lit(1).alias("listing"), F.lit(0).alias("n"))
    surveyed = surveys.groupBy("site_id").agg(F.count("*").alias("n"))
    return (listed.unionByName(surveyed.withColumn("listing", F.lit(0)), allowMissingColumns=True)
            .groupBy("site_id")
            .agg(F.min("site_name").alias("site_name"), F.min("place").alias("place"),
                 F.sum("listing").alias("n_listings"), F.sum("n").alias("n_surveys"))
            .select("site_id", "site_name", "place.latitude", "place.longitude", "n_listings", "n_surveys"))
