"""Analysis jobs over distinct surveys: comparisons across years and months,
trends, rankings, timing, predator effects, outliers and density."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldcount.operators import summaries as S, trends
from fieldcount.plans.facts import survey_facts
from fieldcount.plans.reference_sql import key_date, selected, with_facts

SITE_YEAR_ABUNDANCE_SQL = with_facts("""
SELECT site_id, year, CAST(count(*) AS BIGINT) AS n_surveys,
       CAST(count(*) FILTER (WHERE n_readings IS NULL) AS BIGINT) AS n_zero,
       sum(max_count) AS total_peak, avg(max_count) AS mean_peak
FROM surveys GROUP BY site_id, year""")


def site_year_abundance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and year: surveys, zero surveys, total and mean peak count."""
    return trends.site_year_abundance(survey_facts(spark, data_dir).surveys)


_YEARLY = """yearly AS (
  SELECT site_id, year, avg(max_count) AS yearly_mean FROM surveys
  WHERE site_id IS NOT NULL GROUP BY site_id, year)"""

SITE_ABUNDANCE_TREND_SQL = with_facts("""
SELECT site_id, CAST(count(*) AS BIGINT) AS n_years,
       regr_slope(yearly_mean, CAST(year AS DOUBLE) - 2013) AS slope,
       regr_intercept(yearly_mean, CAST(year AS DOUBLE) - 2013) AS intercept_2013
FROM yearly GROUP BY site_id HAVING count(*) >= 3""", _YEARLY)


def site_abundance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, the linear trend of yearly mean peak count (3+ years)."""
    return trends.abundance_trend(survey_facts(spark, data_dir).surveys)


_DETECTIONS = """det AS (
  SELECT s.*, CASE WHEN g.n_sightings IS NULL THEN 0 ELSE 1 END AS detected,
         coalesce(g.mean_sighted, 0.0) AS sighting_count
  FROM surveys s LEFT JOIN sighting_groups g
    ON s.record_id IS NOT DISTINCT FROM g.record_id AND s.site_id IS NOT DISTINCT FROM g.site_id)"""

YEAR_MONTH_OVERVIEW_SQL = with_facts("""
SELECT year, month, CAST(count(*) AS BIGINT) AS n_surveys,
       CAST(count(DISTINCT site_id) AS BIGINT) AS n_sites,
       CAST(count(*) FILTER (WHERE n_readings IS NULL) AS BIGINT) AS n_zero,
       sum(max_count) AS total_peak,
       CAST(count(DISTINCT (record_id, site_id)) FILTER (WHERE detected = 1) AS BIGINT) AS n_detected
FROM det GROUP BY year, month""", _DETECTIONS)


def year_month_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey effort and results per year and month digit."""
    facts = survey_facts(spark, data_dir)
    return trends.year_month_overview(facts.surveys, facts.survey_detections)


SITE_MONTH_PIVOT_SQL = with_facts("""
SELECT site_id,
       CAST(count(*) FILTER (WHERE month_name = 'July') AS BIGINT) AS july_surveys,
       CAST(count(*) FILTER (WHERE month_name = 'August') AS BIGINT) AS august_surveys,
       sum(max_count) FILTER (WHERE month_name = 'July') AS july_total,
       sum(max_count) FILTER (WHERE month_name = 'August') AS august_total
FROM surveys GROUP BY site_id""")


def site_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """July and August totals side by side, per site, across all years."""
    return trends.site_month_pivot(survey_facts(spark, data_dir).surveys)


SITE_RANK_WITHIN_YEAR_SQL = with_facts("""
SELECT year, site_id, total_peak,
       CAST(dense_rank() OVER (PARTITION BY year ORDER BY total_peak DESC) AS INTEGER) AS site_rank
FROM (SELECT year, site_id, sum(max_count) AS total_peak FROM surveys
      WHERE site_id IS NOT NULL GROUP BY year, site_id)""")


def site_rank_within_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites ranked within each year by total peak count."""
    return trends.site_rank_within_year(survey_facts(spark, data_dir).surveys)


ROLLING_THREE_YEAR_MEAN_SQL = with_facts("""
SELECT site_id, year, yearly_mean,
       avg(yearly_mean) OVER w AS rolling_mean,
       CAST(count(*) OVER w AS INTEGER) AS n_years_in_window
FROM yearly
WINDOW w AS (PARTITION BY site_id ORDER BY CAST(year AS INTEGER)
             RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)""", _YEARLY)


def rolling_three_year_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and year, the mean of yearly mean peaks over three years."""
    return trends.rolling_three_year_mean(survey_facts(spark, data_dir).surveys)


SITE_SURVEY_SPAN_SQL = with_facts(f"""
SELECT site_id, min({key_date('record_id')}) AS first_date,
       max({key_date('record_id')}) AS last_date,
       CAST(count(DISTINCT year) AS BIGINT) AS n_years, CAST(count(*) AS BIGINT) AS n_surveys
FROM surveys WHERE site_id IS NOT NULL GROUP BY site_id""")


def site_survey_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: first and last valid survey date, years surveyed, surveys."""
    return trends.site_survey_span(survey_facts(spark, data_dir).surveys)


PEAK_SURVEY_PER_SITE_YEAR_SQL = with_facts(f"""
SELECT site_id, year, record_id, max_count, survey_date FROM (
  SELECT site_id, year, record_id, max_count, {key_date('record_id')} AS survey_date,
         row_number() OVER (PARTITION BY site_id, year ORDER BY max_count DESC,
                            {key_date('record_id')} ASC NULLS LAST, record_id ASC) AS rn
  FROM surveys WHERE site_id IS NOT NULL)
WHERE rn = 1""")


def peak_survey_per_site_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and year, the survey with the highest peak count and its date."""
    return trends.peak_survey_per_site_year(survey_facts(spark, data_dir).surveys)


FALCON_EFFECT_ON_ABUNDANCE_SQL = with_facts("""
SELECT site_id, n_with, n_without, mean_peak_with, mean_peak_without,
       CASE WHEN mean_peak_without <> 0 THEN mean_peak_with / mean_peak_without END AS ratio
FROM (SELECT site_id,
             CAST(count(*) FILTER (WHERE detected = 1) AS BIGINT) AS n_with,
             CAST(count(*) FILTER (WHERE detected = 0) AS BIGINT) AS n_without,
             avg(max_count) FILTER (WHERE detected = 1) AS mean_peak_with,
             avg(max_count) FILTER (WHERE detected = 0) AS mean_peak_without
      FROM det WHERE site_id IS NOT NULL GROUP BY site_id)""", _DETECTIONS)


def falcon_effect_on_abundance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, mean peak count on surveys with and without a falcon."""
    return trends.falcon_effect(survey_facts(spark, data_dir).survey_detections)


DETECTION_BY_SITE_MONTH_SQL = with_facts("""
SELECT site_id, month_name, CAST(count(*) AS BIGINT) AS n_surveys,
       CAST(sum(detected) AS BIGINT) AS n_detected, sum(detected) / count(*) AS rate,
       avg(sighting_count) AS mean_seen
FROM presence_surveys GROUP BY site_id, month_name""")


def detection_by_site_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Falcon detection rate per site and month label across all years."""
    det = survey_facts(spark, data_dir).survey_detections
    return trends.detection_rates(det, ["site_id", "month_name"], with_mean=True)


SITE_YEAR_PRESENCE_SQL = with_facts("""
SELECT site_id, year, CAST(count(*) AS BIGINT) AS n_surveys,
       CAST(sum(detected) AS BIGINT) AS n_detected, sum(detected) / count(*) AS rate
FROM presence_surveys GROUP BY site_id, year""")


def site_year_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and year: surveys, surveys with a detection and the rate."""
    det = survey_facts(spark, data_dir).survey_detections
    return trends.detection_rates(det, ["site_id", "year"])


SURVEY_OUTLIERS_SQL = with_facts("""
SELECT s.record_id, s.site_id, s.max_count, m.site_median, s.max_count / m.site_median AS ratio
FROM surveys s JOIN (SELECT site_id, quantile_cont(max_count, 0.5) AS site_median FROM surveys
                     WHERE site_id IS NOT NULL GROUP BY site_id) m ON s.site_id = m.site_id
WHERE m.site_median > 0 AND s.max_count > 10 * m.site_median""")


def survey_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surveys whose peak is over ten times their site's median peak."""
    return trends.survey_outliers(survey_facts(spark, data_dir).surveys)


GRID_CELL_ABUNDANCE_SQL = with_facts(f"""
SELECT CAST(floor(latitude * 10) AS BIGINT) AS cell_lat, CAST(floor(longitude * 10) AS BIGINT) AS cell_lon,
       CAST(count(*) AS BIGINT) AS n_surveys, CAST(count(DISTINCT site_id) AS BIGINT) AS n_sites,
       sum(max_count) AS total_peak
FROM (SELECT DISTINCT record_id, site_id, latitude, longitude, max_count
      FROM {selected('abundance_fact', S.DEFAULT_YEARS, S.DEFAULT_MONTHS)}
        AND latitude IS NOT NULL AND longitude IS NOT NULL)
GROUP BY 1, 2""")


def grid_cell_abundance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total peak count and surveys per 0.1-degree cell, default selection."""
    facts = survey_facts(spark, data_dir)
    surveys = S.filter_period(facts.surveys, S.DEFAULT_YEARS, S.DEFAULT_MONTHS)
    return trends.grid_cell_abundance(surveys, facts.located_sites)


ZERO_SURVEY_SHARE_SQL = with_facts("""
SELECT site_id, CAST(count(*) AS BIGINT) AS n_surveys,
       CAST(count(*) FILTER (WHERE n_readings IS NULL) AS BIGINT) AS n_zero,
       count(*) FILTER (WHERE n_readings IS NULL) / count(*) AS zero_share
FROM surveys GROUP BY site_id""")


def zero_survey_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, the share of surveys recorded as zeros."""
    return trends.zero_survey_share(survey_facts(spark, data_dir).surveys)


SURVEY_EFFORT_GAPS_SQL = with_facts("""
SELECT site_id, CAST(count(*) AS BIGINT) AS n_missing_years,
       list_sort(list(CAST(y AS VARCHAR))) AS missing_years
FROM (SELECT s.site_id, y.y FROM (SELECT DISTINCT site_id FROM surveys WHERE site_id IS NOT NULL) s,
             range(2013, 2020) y(y)
      WHERE NOT EXISTS (SELECT 1 FROM surveys v WHERE v.site_id = s.site_id
                        AND TRY_CAST(v.year AS INTEGER) = y.y))
GROUP BY site_id""")


def survey_effort_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, the years of 2013-2019 without any survey."""
    return trends.effort_gaps(survey_facts(spark, data_dir).surveys)
