"""Ingest and fact-building jobs over a folder of raw exports.

Each job takes the session and the folder holding ``sites``, ``survey_log``,
``counts`` and ``sightings`` and returns a DataFrame.  Jobs whose purpose is to
persist a table write it (overwrite mode, so reruns replace it) under the
session's shared output folder and return the table as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcount.operators import clean, facts as ops
from fieldcount.operators.facts import SurveyFacts
from fieldcount.plans.reference_sql import MONTH_NAME, key_date, parsed, with_facts
from fieldcount.sources.readers import load_inputs
from fieldcount.sources.tables import read_table, source_tag, table_location, write_table


def survey_facts(spark: SparkSession, data_dir: str, **options) -> SurveyFacts:
    """Lazily built facts over the exports in ``data_dir``."""
    return SurveyFacts(load_inputs(spark, data_dir), **options)


def persist(spark: SparkSession, data_dir: str, df: DataFrame, name: str,
            partition_by: list[str] | None = None) -> DataFrame:
    """``df`` written as the table ``name`` of these exports, and read back."""
    path = table_location(spark, name, source_tag(data_dir))
    write_table(df, path, partition_by)
    return read_table(spark, path, df.schema).select(*df.columns)


# --- ingest -----------------------------------------------------------------

CLEAN_SITES_SQL = """
SELECT site_id, site_name, latitude, longitude FROM sites
WHERE site_id IS NOT NULL AND site_id <> ''
"""


def clean_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site listings that carry a code, written as the cleaned sites table."""
    sites = load_inputs(spark, data_dir).sites
    return persist(spark, data_dir, clean.clean_sites(sites), "clean/sites")


CLEAN_COUNTS_SQL = """
SELECT record_id, obs_id, site_id, count FROM counts
WHERE record_id IS NOT NULL AND record_id <> 'RecordID' AND count IS NOT NULL
"""


def clean_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings without header lines or NULL counts, written as a table."""
    counts = load_inputs(spark, data_dir).counts
    return persist(spark, data_dir, clean.clean_counts(counts), "clean/counts")


CLEAN_SIGHTINGS_SQL = f"""
SELECT record_id, site_id, count AS count_text, {parsed('count')} AS count,
       substr(record_id,1,4) AS key_site, substr(record_id,5,4) AS year,
       substr(record_id,9,1) AS month, substr(record_id,10,2) AS day,
       {key_date('record_id')} AS survey_date
FROM sightings
"""


def clean_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings with parsed counts and decoded keys, written as a table."""
    sightings = load_inputs(spark, data_dir).sightings
    return persist(spark, data_dir, clean.clean_sightings(sightings), "clean/sightings")


SURVEY_LOG_DECODED_SQL = f"""
SELECT x, record_id, site_id, substr(record_id,5,4) AS year, substr(record_id,9,1) AS month,
       substr(record_id,10,2) AS day, {MONTH_NAME} AS month_name,
       {key_date('record_id')} AS survey_date
FROM survey_log
"""


def survey_log_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survey log with calendar parts, month label and date of each key."""
    return clean.decode_survey_log(load_inputs(spark, data_dir).survey_log)


# --- survey-level building blocks -------------------------------------------

SURVEY_STATS_SQL = with_facts(
    "SELECT record_id, site_id, max_count, avg_count, sd_count, total_count, n_readings FROM stats")


def survey_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per counted survey: peak, mean, sd, total and number of usable readings."""
    return survey_facts(spark, data_dir).stats


COUNTED_SURVEYS_SQL = with_facts("SELECT DISTINCT record_id FROM usable")


def counted_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct keys of surveys with at least one usable reading."""
    return ops.counted_surveys(survey_facts(spark, data_dir).usable)


MISSING_SURVEYS_SQL = with_facts("""
SELECT l.x, l.record_id, l.site_id FROM survey_log l
WHERE NOT EXISTS (SELECT 1 FROM usable u WHERE u.record_id = l.record_id)""")


def missing_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged surveys without a usable reading: the future zero rows."""
    return survey_facts(spark, data_dir).missing


SIGHTING_STATS_SQL = with_facts("""
SELECT record_id, site_id, n_sightings, mean_sighted, 1 AS observed FROM sighting_groups""")


def sighting_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per survey key and typed site: sighting rows, mean falcons seen, observed."""
    return survey_facts(spark, data_dir).sighting_groups


SURVEY_SPINE_SQL = with_facts(f"""
SELECT record_id, site_id, year, month, day, {key_date('record_id')} AS survey_date
FROM abundance_fact""")


def survey_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every abundance row's keys and calendar date, repeats kept."""
    return survey_facts(spark, data_dir).spine()


# --- fact tables --------------------------------------------------------------

ABUNDANCE_FACT_SQL = with_facts("SELECT * FROM abundance_fact")


def abundance_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-survey abundance table (counted and zero surveys), written as a table."""
    return persist(spark, data_dir, survey_facts(spark, data_dir).abundance, "facts/abundance")


ABUNDANCE_FACT_WITHOUT_LOG_SQL = with_facts(
    "SELECT * FROM abundance_fact WHERE n_readings IS NOT NULL")


def abundance_fact_without_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The abundance table from readings and sites alone (no zero rows), written."""
    built = survey_facts(spark, data_dir, zero_fill=False).abundance
    return persist(spark, data_dir, built, "facts/abundance_without_log")


PRESENCE_FACT_SQL = with_facts("SELECT * FROM presence_fact")


def presence_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-survey falcon presence table, written as a table."""
    return persist(spark, data_dir, survey_facts(spark, data_dir).presence, "facts/presence")


SURVEY_FACTS_BUILD_SQL = with_facts("""
SELECT 'abundance' AS fact, year, month_name, CAST(count(*) AS BIGINT) AS n_rows
FROM abundance_fact GROUP BY year, month_name
UNION ALL
SELECT 'presence' AS fact, year, month_name, CAST(count(*) AS BIGINT) AS n_rows
FROM presence_fact GROUP BY year, month_name""")


def survey_facts_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both fact tables, write each partitioned by year and month label
    (replacing any earlier output), and report rows per fact, year and month.

    Presence is built from the abundance table as written, so the readings are
    aggregated once for both facts."""
    built = survey_facts(spark, data_dir)
    abundance_path = table_location(spark, "survey_facts", "abundance", source_tag(data_dir))
    write_table(built.abundance, abundance_path, partition_by=["year", "month_name"])
    abundance = read_table(spark, abundance_path, built.abundance.schema)
    presence = ops.presence_from_abundance(abundance, built.sighting_groups, built.located_sites)
    presence_path = table_location(spark, "survey_facts", "presence", source_tag(data_dir))
    write_table(presence, presence_path, partition_by=["year", "month_name"])
    written = {"abundance": abundance,
               "presence": read_table(spark, presence_path, presence.schema)}
    reports = [df.groupBy("year", "month_name").agg(F.count(F.lit(1)).alias("n_rows"))
               .select(F.lit(name).alias("fact"), "year", "month_name", "n_rows")
               for name, df in written.items()]
    return reports[0].unionByName(reports[1])
