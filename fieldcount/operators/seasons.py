"""Surveys in time: passage timing, use of a site in bird-days, the last falcon, past peaks and
how sure a site's mean is.

Most take curated surveys and first reduce a site to one row per date.  The calendar bounds
how many there can be, so even the busiest site fits into one window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldcount.operators.clean import usable_readings

#: Sums of shares may differ by this much, relatively, and still count as equal.
ROUNDING = 1e-9


def year_of(date: str = "survey_date") -> Column:
    """The year of a date as four digits."""
    return F.date_format(date, "yyyy")


def passage_timing(surveys: DataFrame, shares: tuple[int, ...] = (10, 50, 90)) -> DataFrame:
    """Per subject and year, the first dates on which the running sum of daily values reaches
    ``shares`` per cent of the year's total.

    A value is divided by its site's mean over all years, so large sites count no more than
    small ones; a day's value is the mean over its surveys.  Sites without birds (or without
    falcons) say nothing about timing and are left out."""
    subjects = F.array(F.struct(F.lit("abundance").alias("subject"), F.col("peak_count").alias("value")),
                       F.struct(F.lit("presence").alias("subject"), F.col("detected").cast("double").alias("value")))
    daily = surveys.select("site_id", "survey_date", F.inline(subjects)).groupBy("subject", "site_id", "survey_date").agg(
        F.sum("value").alias("value"), F.count("*").alias("n"))
    site = Window.partitionBy("subject", "site_id")
    mean = F.sum("value").over(site) / F.sum("n").over(site)
    relative = daily.withColumn("mean", mean).filter("mean > 0").groupBy("subject", "survey_date").agg(
        (F.sum(F.col("value") / F.col("mean")) / F.sum("n")).alias("value"), F.sum("n").alias("n"))
    year = Window.partitionBy("subject", "year")
    summed = relative.withColumn("year", year_of()).withColumn("total", F.sum("value").over(year)).withColumn(
        "reached", F.sum("value").over(year.orderBy("survey_date")))
    dates = [F.min(F.when((F.col("total") > 0) & (F.col("reached") >= F.col("total") * (share / 100 * (1 - ROUNDING))),
                          F.col("survey_date"))).alias(f"date_{share}") for share in shares]
    return summed.groupBy("subject", "year").agg(F.sum("n").alias("n_surveys"), *dates)


def season_bird_days(surveys: DataFrame) -> DataFrame:
    """Per site and year, the area under the straight lines between the mean peak counts of
    successive survey dates, in birds times days; NULL if there is one date only."""
    levels = surveys.groupBy("site_id", year_of().alias("year"), "survey_date").agg(F.avg("peak_count").alias("level"))
    season = Window.partitionBy("site_id", "year").orderBy("survey_date")
    days = F.datediff("survey_date", F.lag("survey_date").over(season))
    area = (F.col("level") + F.lag("level").over(season)) / 2 * days
    return levels.withColumn("area", area).groupBy("site_id", "year").agg(
        F.count("*").alias("n_dates"), F.min("survey_date").alias("first_date"), F.max("survey_date").alias("last_date"),
        F.sum("area").alias("bird_days"))


def days_since_falcon(surveys: DataFrame) -> DataFrame:
    """Each survey with the last earlier date on which a survey of its site saw a falcon.

    The dates of a site are put in order, not its surveys; these then look up their date."""
    dates = surveys.groupBy("site_id", "survey_date").agg(F.max(F.when(F.col("detected") == 1, F.col("survey_date"))).alias("seen"))
    earlier = Window.partitionBy("site_id").orderBy("survey_date").rowsBetween(Window.unboundedPreceding, -1)
    last = dates.select("site_id", "survey_date", F.max("seen").over(earlier).alias("last_falcon_date"))
    return surveys.join(last, ["site_id", "survey_date"]).select(
        "record_id", "site_id", "survey_date", "peak_count", "last_falcon_date",
        F.datediff("survey_date", "last_falcon_date").alias("days_since"))


def abundance_history(counts: DataFrame, survey_log: DataFrame) -> DataFrame:
    """Every peak count that a survey ever had, with the period in which it was the current one.

    A logged survey starts with a peak of 0; readings raise it as they are entered.  A period
    without a known beginning or end has NULL there."""
    logged = survey_log.filter(F.col("record_id").isNotNull()).select(
        "record_id", F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.lit(None).cast("double").alias("count"))
    entered = usable_readings(counts).select("record_id", F.col("loaded_at").alias("valid_from"), "count").unionByName(logged)
    survey = Window.partitionBy("record_id").orderBy(F.asc_nulls_first("valid_from"))
    peaks = entered.groupBy("record_id", "valid_from").agg(F.max("count").alias("count")).select(
        "record_id", "valid_from", F.coalesce(F.max("count").over(survey), F.lit(0.0)).alias("peak_count"))
    changes = peaks.withColumn("before", F.lag("peak_count").over(survey)).filter("before IS NULL OR before <> peak_count")
    return changes.select("record_id", "peak_count", "valid_from", F.lead("valid_from").over(survey).alias("valid_to"))


def site_mean_intervals(surveys: DataFrame, draws: int = 4000) -> DataFrame:
    """Per site, the mean peak count with the bounds of its 95 % interval over resampled surveys.

    A resample only depends on how often each peak count occurs, so a site is reduced to its
    different counts first, and how many surveys it has does not matter."""
    peaks = surveys.groupBy("site_id", "peak_count").agg(F.count("*").alias("n"))

    def interval(table: pa.Table) -> pa.Table:
        values, n = table["peak_count"].to_numpy(), table["n"].to_numpy()
        total = int(n.sum())
        random = np.random.default_rng(total)
        at_once = max(1, 1_000_000 // len(n))
        means = np.concatenate([random.multinomial(total, n / total, size=min(at_once, draws - first)) @ values / total
                                for first in range(0, draws, at_once)])
        mean = float(values @ n) / total
        lower, upper = (mean, mean) if len(n) == 1 else np.quantile(means, [0.025, 0.975], method="inverted_cdf")
        return pa.table({"site_id": table["site_id"][:1], "n_surveys": [total], "mean_peak": [mean],
                         "lower": [float(lower)], "upper": [float(upper)]})

    return peaks.groupBy("site_id").applyInArrow(interval, "site_id string, n_surveys long, mean_peak double, lower double, upper double")
