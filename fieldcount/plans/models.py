"""Jobs for approximate dashboards, occupancy estimates and learned models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldcount.operators import models, occupancy, sketches
from fieldcount.plans.facts import survey_facts
from fieldcount.sources.readers import load_inputs

TRAIN_YEARS = ("2013", "2014", "2015", "2016", "2017")
SCORE_YEARS = ("2018", "2019")


def approx_distinct_surveys_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct surveys with readings, per key site."""
    return sketches.approx_distinct_surveys(load_inputs(spark, data_dir).counts)


def approx_median_peak_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median peak count per site over all its surveys."""
    return sketches.approx_median_peak(survey_facts(spark, data_dir).surveys)


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th/90th/99th percentiles of single readings per month label."""
    return sketches.approx_reading_quantiles(load_inputs(spark, data_dir).counts)


APPROX_FREQUENT_SITES_SQL = """
SELECT key_site, approx_share FROM (
  SELECT substr(record_id,1,4) AS key_site,
         count(*) / (SELECT count(*) FROM counts WHERE record_id IS DISTINCT FROM 'RecordID')
           AS approx_share
  FROM counts WHERE record_id IS DISTINCT FROM 'RecordID' GROUP BY 1)
WHERE approx_share >= 0.01"""


def approx_frequent_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key sites holding at least 1% of all readings."""
    return sketches.frequent_sites(load_inputs(spark, data_dir).counts)


def occupancy_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, falcon occupancy and per-survey detection probability."""
    return occupancy.occupancy(survey_facts(spark, data_dir).survey_detections)


def detection_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detection probability of 2018-2019 surveys from a model fit on 2013-2017."""
    # Feature indexing, fitting and scoring each read the examples; they are
    # checkpointed once so the fact build behind them runs once.
    examples = models.detection_examples(survey_facts(spark, data_dir).presence)
    return models.detection_model(examples.checkpoint(eager=True), TRAIN_YEARS, SCORE_YEARS)


def peak_count_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted peak count of every survey, with implausible peaks flagged."""
    facts = survey_facts(spark, data_dir)
    located = facts.abundance.select(
        "record_id", "site_id", "year", "month", "day", "latitude", "longitude",
        "max_count", "n_readings").distinct()
    return models.peak_count_model(located.checkpoint(eager=True))


def reading_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly score of every usable reading given its survey, site and season."""
    return models.reading_anomaly_scores(load_inputs(spark, data_dir).counts)
