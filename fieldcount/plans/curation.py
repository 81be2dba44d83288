"""Jobs that curate surveys and sites, and analyses of the curated surveys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldcount.operators import breaks, curation, population, seasons
from fieldcount.plans.facts import persist
from fieldcount.sources.readers import load_inputs


def surveys_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated surveys of a folder of exports, not yet written."""
    inputs = load_inputs(spark, data_dir)
    return curation.curated_surveys(inputs.counts, inputs.survey_log, inputs.sightings)


_CURATED_CTES = """
keyed AS (
  SELECT DISTINCT record_id, substr(record_id, 1, 4) AS site_id,
         TRY_CAST(substr(record_id, 5, 4) || '-' || lpad(substr(record_id, 9, length(record_id) - 10), 2, '0')
                  || '-' || right(record_id, 2) AS DATE) AS survey_date
  FROM (SELECT record_id FROM counts UNION SELECT record_id FROM survey_log)
  WHERE regexp_full_match(record_id, '(?s).{4}[0-9]{7,8}') AND substr(record_id, 5, 4) <> '0000'),
readings AS (
  SELECT record_id, count(*) AS n, max(count) AS peak, avg(count) AS mean
  FROM (SELECT DISTINCT * FROM counts WHERE count IS NOT NULL AND record_id <> 'RecordID') GROUP BY record_id),
curated AS (
  SELECT k.record_id, k.site_id, k.survey_date, CAST(coalesce(r.n, 0) AS BIGINT) AS n_readings,
         coalesce(r.peak, 0.0) AS peak_count, coalesce(r.mean, 0.0) AS mean_count,
         CAST(k.record_id IN (SELECT record_id FROM sightings) AS INTEGER) AS detected
  FROM keyed k LEFT JOIN readings r ON r.record_id = k.record_id
  WHERE k.survey_date IS NOT NULL
    AND (r.n IS NOT NULL OR k.record_id IN (SELECT record_id FROM survey_log)))"""


def _with_curated(select: str, ctes: str = "") -> str:
    return f"WITH {_CURATED_CTES}{',' if ctes else ''}\n{ctes}\n{select}"


CURATED_SURVEYS_SQL = _with_curated("SELECT * FROM curated")


def curated_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per survey on its true date, written as a table.  The rows that it cannot use
    are written beside it, each with a reason (see ``quarantine``)."""
    surveys = persist(spark, data_dir, surveys_of(spark, data_dir), "curated/surveys")
    inputs = load_inputs(spark, data_dir)
    persist(spark, data_dir, curation.quarantined_rows(inputs.counts, inputs.survey_log, inputs.sightings, surveys), QUARANTINE)
    return surveys


#: Table of the rows set aside by ``curated_surveys``.
QUARANTINE = "curated/quarantine"

SITE_REGISTRY_SQL = _with_curated("""
SELECT coalesce(l.site_id, v.site_id) AS site_id, l.site_name, l.place.b AS latitude, l.place.c AS longitude,
       CAST(coalesce(l.n, 0) AS BIGINT) AS n_listings, CAST(coalesce(v.n, 0) AS BIGINT) AS n_surveys
FROM (SELECT site_id, min(site_name) AS site_name, min(place) AS place, count(*) AS n FROM placed GROUP BY site_id) l
FULL JOIN (SELECT site_id, count(*) AS n FROM curated GROUP BY site_id) v ON l.site_id = v.site_id""", """
placed AS (
  SELECT site_id, site_name,
         CASE WHEN latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
              THEN {'a': 0, 'b': latitude, 'c': longitude}
              WHEN longitude BETWEEN -90 AND 90 AND latitude BETWEEN -180 AND 180
              THEN {'a': 1, 'b': longitude, 'c': latitude} END AS place
  FROM (SELECT DISTINCT * FROM sites WHERE site_id <> ''))""")


def site_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """One authoritative row per site code, written as a table."""
    registry = curation.site_registry(load_inputs(spark, data_dir).sites, surveys_of(spark, data_dir))
    return persist(spark, data_dir, registry, "curated/sites")


PASSAGE_TIMING_SQL = _with_curated("""
SELECT subject, year, CAST(sum(n) AS BIGINT) AS n_surveys,
       min(survey_date) FILTER (total > 0 AND reached >= 0.1 * total * (1 - 1e-9)) AS date_10,
       min(survey_date) FILTER (total > 0 AND reached >= 0.5 * total * (1 - 1e-9)) AS date_50,
       min(survey_date) FILTER (total > 0 AND reached >= 0.9 * total * (1 - 1e-9)) AS date_90
FROM (SELECT *, sum(value) OVER (PARTITION BY subject, year) AS total,
             sum(value) OVER (PARTITION BY subject, year ORDER BY survey_date) AS reached FROM daily)
GROUP BY subject, year""", """
valued AS (
  SELECT 'abundance' AS subject, site_id, survey_date, peak_count AS value FROM curated
  UNION ALL SELECT 'presence', site_id, survey_date, detected FROM curated),
daily AS (
  SELECT subject, strftime(survey_date, '%Y') AS year, survey_date, avg(value / mean) AS value, count(*) AS n
  FROM valued JOIN (SELECT subject, site_id, avg(value) AS mean FROM valued GROUP BY ALL) USING (subject, site_id)
  WHERE mean > 0 GROUP BY subject, survey_date)""")


def passage_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the dates by which 10, 50 and 90 % of the shorebird and the falcon passage
    had happened."""
    return seasons.passage_timing(surveys_of(spark, data_dir))


SEASON_BIRD_DAYS_SQL = _with_curated("""
SELECT a.site_id, a.year, CAST(count(*) AS BIGINT) AS n_dates, min(a.survey_date) AS first_date,
       max(a.survey_date) AS last_date, sum((a.level + b.level) / 2 * (a.survey_date - b.survey_date)) AS bird_days
FROM levels a LEFT JOIN levels b ON b.site_id = a.site_id AND b.year = a.year AND b.survey_date = (
  SELECT max(c.survey_date) FROM levels c WHERE c.site_id = a.site_id AND c.year = a.year AND c.survey_date < a.survey_date)
GROUP BY a.site_id, a.year""", """
levels AS (
  SELECT site_id, strftime(survey_date, '%Y') AS year, survey_date, avg(peak_count) AS level FROM curated GROUP BY ALL)""")


def season_bird_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and year, how heavily shorebirds used the site, in bird-days."""
    return seasons.season_bird_days(surveys_of(spark, data_dir))


DAYS_SINCE_FALCON_SQL = _with_curated("""
SELECT s.record_id, any_value(s.site_id) AS site_id, any_value(s.survey_date) AS survey_date,
       any_value(s.peak_count) AS peak_count, max(f.survey_date) AS last_falcon_date,
       CAST(any_value(s.survey_date) - max(f.survey_date) AS INTEGER) AS days_since
FROM curated s LEFT JOIN curated f ON f.site_id = s.site_id AND f.detected = 1 AND f.survey_date < s.survey_date
GROUP BY s.record_id""")


def days_since_falcon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per survey, when a falcon was last seen at the site before it."""
    return seasons.days_since_falcon(surveys_of(spark, data_dir).checkpoint())


def population_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly population index over all sites, corrected for which were surveyed."""
    return population.population_index(surveys_of(spark, data_dir).checkpoint())


def population_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the population rises or falls: its yearly factor with a 95 % interval."""
    return population.population_trend(surveys_of(spark, data_dir).checkpoint())


ABUNDANCE_HISTORY_SQL = """
WITH entered AS (
  SELECT record_id, loaded_at, count FROM counts WHERE count IS NOT NULL AND record_id <> 'RecordID'),
moments AS (
  SELECT DISTINCT record_id, loaded_at AS t FROM entered UNION SELECT record_id, NULL FROM survey_log),
peaks AS (
  SELECT m.record_id, m.t, coalesce(max(e.count), 0.0) AS peak
  FROM moments m LEFT JOIN entered e ON e.record_id = m.record_id AND (e.loaded_at IS NULL OR e.loaded_at <= m.t)
  GROUP BY m.record_id, m.t),
changes AS (
  SELECT record_id, t, peak FROM (
    SELECT *, lag(peak) OVER (PARTITION BY record_id ORDER BY t NULLS FIRST) AS before FROM peaks)
  WHERE before IS DISTINCT FROM peak)
SELECT record_id, peak AS peak_count, t AS valid_from, lead(t) OVER (PARTITION BY record_id ORDER BY t NULLS FIRST) AS valid_to
FROM changes"""


def abundance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every survey's past peak counts with the time each was valid, written as a table."""
    inputs = load_inputs(spark, data_dir)
    return persist(spark, data_dir, seasons.abundance_history(inputs.counts, inputs.survey_log), "curated/history")


def site_mean_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, the mean peak count with a 95 % interval."""
    return seasons.site_mean_intervals(surveys_of(spark, data_dir))


def site_level_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, the year from which counts settled at another level, and how likely chance alone
    explains it."""
    return breaks.site_level_breaks(surveys_of(spark, data_dir))
