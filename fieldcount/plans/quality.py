"""Data-quality jobs: defect counts and the rows a person has to look at."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldcount.operators import quality, trends
from fieldcount.plans.facts import survey_facts
from fieldcount.plans.reference_sql import DECIMAL_RE, key_date, with_facts
from fieldcount.sources.readers import load_inputs
from fieldcount.sources.tables import read_table, source_tag, table_location, write_table

_MISMATCH = "(site_id IS NULL OR site_id <> substr(record_id,1,4))"

INPUT_QUALITY_SUMMARY_SQL = f"""
WITH site_rep AS (SELECT site_id, count(*) AS n FROM sites
                  WHERE site_id IS NOT NULL AND site_id <> '' GROUP BY site_id),
log_rep AS (SELECT record_id, count(*) AS n FROM survey_log GROUP BY record_id),
known AS (SELECT record_id FROM survey_log UNION
          SELECT record_id FROM counts WHERE record_id <> 'RecordID' AND count IS NOT NULL)
SELECT 'sites' AS source, 'blank_site_id' AS issue,
       CAST((SELECT count(*) FROM sites WHERE site_id IS NULL OR site_id = '') AS BIGINT) AS n_rows
UNION ALL SELECT 'sites', 'missing_coordinates',
       (SELECT count(*) FROM sites WHERE latitude IS NULL OR longitude IS NULL)
UNION ALL SELECT 'sites', 'coordinates_out_of_range',
       (SELECT count(*) FROM sites WHERE abs(latitude) > 90 OR abs(longitude) > 180)
UNION ALL SELECT 'sites', 'repeated_site_id',
       (SELECT coalesce(sum(n), 0) FROM site_rep WHERE n >= 2)
UNION ALL SELECT 'survey_log', 'repeated_record_id',
       (SELECT coalesce(sum(n), 0) FROM log_rep WHERE n >= 2)
UNION ALL SELECT 'survey_log', 'site_mismatch', (SELECT count(*) FROM survey_log WHERE {_MISMATCH})
UNION ALL SELECT 'survey_log', 'invalid_date',
       (SELECT count(*) FROM survey_log WHERE {key_date('record_id')} IS NULL)
UNION ALL SELECT 'counts', 'header_row',
       (SELECT count(*) FROM counts WHERE record_id IS NOT DISTINCT FROM 'RecordID')
UNION ALL SELECT 'counts', 'null_count',
       (SELECT count(*) FROM counts WHERE record_id IS DISTINCT FROM 'RecordID' AND count IS NULL)
UNION ALL SELECT 'counts', 'repeated_row',
       (SELECT count(*) FROM counts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM counts))
UNION ALL SELECT 'counts', 'site_mismatch',
       (SELECT count(*) FROM counts WHERE record_id IS DISTINCT FROM 'RecordID' AND {_MISMATCH})
UNION ALL SELECT 'sightings', 'unreadable_count',
       (SELECT count(*) FROM sightings
        WHERE count IS NULL OR NOT regexp_full_match(trim(count), '{DECIMAL_RE}'))
UNION ALL SELECT 'sightings', 'site_mismatch', (SELECT count(*) FROM sightings WHERE {_MISMATCH})
UNION ALL SELECT 'sightings', 'unknown_survey',
       (SELECT count(*) FROM sightings s WHERE NOT EXISTS
          (SELECT 1 FROM known k WHERE k.record_id = s.record_id))"""


def input_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows showing each known defect in each raw input."""
    return quality.quality_summary(load_inputs(spark, data_dir))


SITE_MISMATCH_RECORDS_SQL = f"""
SELECT 'survey_log' AS source, record_id, site_id, substr(record_id,1,4) AS key_site
FROM survey_log WHERE {_MISMATCH}
UNION ALL
SELECT 'counts', record_id, site_id, substr(record_id,1,4) FROM counts
WHERE record_id IS DISTINCT FROM 'RecordID' AND {_MISMATCH}
UNION ALL
SELECT 'sightings', record_id, site_id, substr(record_id,1,4) FROM sightings WHERE {_MISMATCH}"""


def site_mismatch_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose typed site code disagrees with the code inside the survey key."""
    return quality.mismatch_records(load_inputs(spark, data_dir))


DUPLICATE_LOG_SURVEYS_SQL = """
SELECT record_id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT site_id) AS BIGINT) AS n_site_ids, min(x) AS first_x
FROM survey_log GROUP BY record_id HAVING count(*) >= 2"""


def duplicate_log_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey keys logged more than once."""
    return quality.duplicate_log_surveys(load_inputs(spark, data_dir).survey_log)


INVALID_SURVEY_DATES_SQL = f"""
WITH k AS (
  SELECT record_id, 'log' AS src FROM survey_log
  UNION ALL SELECT record_id, 'counts' FROM counts WHERE record_id IS DISTINCT FROM 'RecordID'
  UNION ALL SELECT record_id, 'sightings' FROM sightings)
SELECT record_id, substr(record_id,5,4) AS year, substr(record_id,9,1) AS month,
       substr(record_id,10,2) AS day,
       bool_or(src = 'log') AS in_log, bool_or(src = 'counts') AS in_counts,
       bool_or(src = 'sightings') AS in_sightings
FROM k WHERE {key_date('record_id')} IS NULL GROUP BY record_id"""


def invalid_survey_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey keys whose embedded date is not a real date, and where each appears."""
    return quality.invalid_dates(load_inputs(spark, data_dir))


DUPLICATE_SITE_CODES_SQL = """
SELECT site_id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL
                                THEN (latitude, longitude) END) AS BIGINT) AS n_locations,
       max(latitude) - min(latitude) AS lat_span, max(longitude) - min(longitude) AS lon_span
FROM sites WHERE site_id IS NOT NULL AND site_id <> ''
GROUP BY site_id HAVING count(*) >= 2"""


def duplicate_site_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site codes listed more than once in the site list."""
    return quality.duplicate_site_codes(load_inputs(spark, data_dir).sites)


LATE_READINGS_SQL = f"""
SELECT * FROM (
  SELECT record_id, obs_id, count, {key_date('record_id')} AS survey_date, loaded_at,
         CAST(date_diff('day', {key_date('record_id')}, CAST(loaded_at AS DATE)) AS INTEGER) AS lag_days
  FROM counts WHERE record_id IS DISTINCT FROM 'RecordID')
WHERE survey_date IS NOT NULL AND loaded_at IS NOT NULL AND lag_days > 365"""


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings entered more than a year after their survey."""
    return quality.late_readings(load_inputs(spark, data_dir).counts)


REPEATED_READINGS_SQL = """
SELECT record_id, obs_id, site_id, count, loaded_at, CAST(count(*) AS BIGINT) AS n_copies
FROM counts WHERE record_id IS DISTINCT FROM 'RecordID'
GROUP BY ALL HAVING count(*) >= 2"""


def repeated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings entered more than once as exact copies."""
    return quality.repeated_readings(load_inputs(spark, data_dir).counts)


ORPHAN_SIGHTINGS_SQL = with_facts("""
SELECT s.record_id, s.site_id, s.count, s.loaded_at,
       CASE WHEN NOT EXISTS (SELECT 1 FROM abundance_fact a WHERE a.record_id = s.record_id)
            THEN 'unknown_survey' ELSE 'site_mismatch' END AS reason
FROM sightings s
WHERE NOT EXISTS (SELECT 1 FROM abundance_fact a
                  WHERE a.record_id IS NOT DISTINCT FROM s.record_id
                    AND a.site_id IS NOT DISTINCT FROM s.site_id)""")


def orphan_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings the presence table drops, with the reason, written to a
    quarantine table."""
    facts = survey_facts(spark, data_dir)
    orphans = quality.orphan_sightings(facts.inputs.sightings, facts.surveys)
    path = table_location(spark, "quarantine", "orphan_sightings", source_tag(data_dir))
    write_table(orphans, path)
    return read_table(spark, path, orphans.schema).select(*orphans.columns)


UNKNOWN_SITE_SURVEYS_SQL = with_facts("""
SELECT site_id, CAST(count(*) AS BIGINT) AS n_surveys,
       CAST(count(*) FILTER (WHERE n_readings IS NULL) AS BIGINT) AS n_zero,
       min(year) AS first_year, max(year) AS last_year
FROM abundance_fact a
WHERE site_id IS NULL OR NOT EXISTS (SELECT 1 FROM located_sites s WHERE s.site_id = a.site_id)
GROUP BY site_id""")


def unknown_site_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surveys whose site code is not listed, grouped by code."""
    facts = survey_facts(spark, data_dir)
    return trends.unknown_site_surveys(facts.groups, facts.located_sites)


MISLABELLED_MONTH_SURVEYS_SQL = with_facts("""
SELECT record_id, month, CAST(length(record_id) AS INTEGER) AS key_length, month_name,
       CAST(count(*) AS BIGINT) AS n_rows
FROM abundance_fact WHERE month NOT IN ('7', '8')
GROUP BY record_id, month, month_name""")


def mislabelled_month_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surveys outside July and August that the month rule files under August."""
    return trends.mislabelled_month_surveys(survey_facts(spark, data_dir).abundance)


SITE_CODE_CORRECTIONS_SQL = """
WITH listed AS (SELECT DISTINCT site_id FROM sites WHERE site_id IS NOT NULL AND site_id <> ''),
norm AS (SELECT upper(trim(site_id)) AS k, min(site_id) AS listed_site_id,
                CAST(count(*) AS BIGINT) AS n_candidates FROM listed GROUP BY 1),
typed AS (
  SELECT 'survey_log' AS source, site_id, CAST(count(*) AS BIGINT) AS n_rows FROM survey_log
  WHERE site_id IS NOT NULL GROUP BY site_id
  UNION ALL SELECT 'counts', site_id, count(*) FROM counts
  WHERE site_id IS NOT NULL AND record_id IS DISTINCT FROM 'RecordID' GROUP BY site_id
  UNION ALL SELECT 'sightings', site_id, count(*) FROM sightings
  WHERE site_id IS NOT NULL GROUP BY site_id)
SELECT t.source, t.site_id AS typed_site_id, n.listed_site_id, n.n_candidates, t.n_rows
FROM typed t JOIN norm n ON upper(trim(t.site_id)) = n.k
WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.site_id = t.site_id)"""


def site_code_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlisted typed site codes that match a listed code up to case and blanks."""
    return quality.code_corrections(load_inputs(spark, data_dir))
