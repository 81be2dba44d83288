"""Analyses over distinct surveys: year-to-year comparisons, trends, rankings,
timing, predator effects and outliers.

Inputs are the distinct-survey view of the abundance table (repeats from the log
or from repeated site listings counted once) and, where falcons matter, the same
surveys with their detection flag.  Everything is a grouped aggregate, a window
partitioned by site, or a join on site -- no step gathers all rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldcount.functions.keys import survey_date
from fieldcount.operators.ordering import dense_rank_within


def _zero():
    """A zero survey: no usable reading, so no number of readings."""
    return F.col("n_readings").isNull()


def _count():
    return F.count(F.lit(1))


def site_year_abundance(surveys: DataFrame) -> DataFrame:
    """Per site and year: surveys, zero surveys, total and mean peak count."""
    return (surveys.groupBy("site_id", "year")
            .agg(_count().alias("n_surveys"), F.count(F.when(_zero(), 1)).alias("n_zero"),
                 F.sum("max_count").alias("total_peak"), F.avg("max_count").alias("mean_peak")))


def yearly_means(surveys: DataFrame) -> DataFrame:
    """Mean peak per (non-NULL site, year)."""
    return (surveys.filter(F.col("site_id").isNotNull()).groupBy("site_id", "year")
            .agg(F.avg("max_count").alias("yearly_mean")))


def abundance_trend(surveys: DataFrame, min_years: int = 3, origin: int = 2013) -> DataFrame:
    """Per site, the least-squares slope of yearly mean peak on year and the fitted
    value at ``origin``, for sites with at least ``min_years`` years.  Years are
    centred on ``origin`` so the intercept is read off without cancellation."""
    ym = yearly_means(surveys).withColumn("t", F.col("year").try_cast("double") - F.lit(float(origin)))
    return (ym.groupBy("site_id")
            .agg(F.count(F.lit(1)).alias("n_years"),
                 F.regr_slope("yearly_mean", "t").alias("slope"),
                 F.regr_intercept("yearly_mean", "t").alias("intercept_2013"))
            .filter(F.col("n_years") >= min_years))


def year_month_overview(surveys: DataFrame, detections: DataFrame) -> DataFrame:
    """Per year and month digit: surveys, sites, zero surveys, total peak count
    and surveys with a falcon detection."""
    return (detections.groupBy("year", "month")
            .agg(_count().alias("n_surveys"), F.count_distinct("site_id").alias("n_sites"),
                 F.count(F.when(_zero(), 1)).alias("n_zero"), F.sum("max_count").alias("total_peak"),
                 F.sum("detected").cast("bigint").alias("n_detected")))


def site_month_pivot(surveys: DataFrame) -> DataFrame:
    """July and August survey numbers and total peaks side by side, per site.
    Conditional aggregation: one pass, no pivot-value discovery job."""
    july = F.col("month_name") == F.lit("July")
    aug = F.col("month_name") == F.lit("August")
    return (surveys.groupBy("site_id")
            .agg(F.count(F.when(july, 1)).alias("july_surveys"),
                 F.count(F.when(aug, 1)).alias("august_surveys"),
                 F.sum(F.when(july, F.col("max_count"))).alias("july_total"),
                 F.sum(F.when(aug, F.col("max_count"))).alias("august_total")))


def site_rank_within_year(surveys: DataFrame) -> DataFrame:
    """Dense rank of sites within each year by total peak count (largest first).

    There are only a handful of years, so a window partitioned by year would put
    each year's sites in one task; the rank is instead the position of a site's
    total among the year's distinct totals, computed over range partitions."""
    totals = (surveys.filter(F.col("site_id").isNotNull()).groupBy("year", "site_id")
              .agg(F.sum("max_count").alias("total_peak")))
    return dense_rank_within(totals, ["year"], "total_peak", "site_rank").select(
        "year", "site_id", "total_peak", "site_rank")


def rolling_three_year_mean(surveys: DataFrame) -> DataFrame:
    """Yearly mean peak per site and its mean over the year and the two before it
    (years without surveys skipped), with how many years were in the window."""
    ym = yearly_means(surveys).withColumn("_y", F.col("year").try_cast("int"))
    w = Window.partitionBy("site_id").orderBy("_y").rangeBetween(-2, 0)
    return ym.select("site_id", "year", "yearly_mean",
                     F.avg("yearly_mean").over(w).alias("rolling_mean"),
                     F.count(F.lit(1)).over(w).cast("int").alias("n_years_in_window"))


def with_survey_date(surveys: DataFrame) -> DataFrame:
    return surveys.withColumn("survey_date", survey_date("year", "month", "day"))


def site_survey_span(surveys: DataFrame) -> DataFrame:
    """First and last valid survey date, years surveyed and surveys, per site."""
    return (with_survey_date(surveys).filter(F.col("site_id").isNotNull()).groupBy("site_id")
            .agg(F.min("survey_date").alias("first_date"), F.max("survey_date").alias("last_date"),
                 F.count_distinct("year").alias("n_years"), _count().alias("n_surveys")))


def peak_survey_per_site_year(surveys: DataFrame) -> DataFrame:
    """Per site and year, the survey with the highest peak (ties: earliest date,
    NULL dates last, then smallest key).  A min over a struct ordered by the
    ranking keys: a partial aggregate, no window sort per group."""
    s = with_survey_date(surveys).filter(F.col("site_id").isNotNull())
    best = F.min(F.struct(
        (-F.col("max_count")).alias("neg_peak"), F.col("survey_date").isNull().alias("no_date"),
        F.col("survey_date").alias("survey_date"), F.col("record_id").alias("record_id"),
        F.col("max_count").alias("max_count")))
    return (s.groupBy("site_id", "year").agg(best.alias("b"))
            .select("site_id", "year", "b.record_id", "b.max_count", "b.survey_date"))


def falcon_effect(detections: DataFrame) -> DataFrame:
    """Per site: mean peak on surveys with and without a falcon detection."""
    with_f = F.col("detected") == 1
    out = (detections.filter(F.col("site_id").isNotNull()).groupBy("site_id")
           .agg(F.count(F.when(with_f, 1)).alias("n_with"),
                F.count(F.when(~with_f, 1)).alias("n_without"),
                F.avg(F.when(with_f, F.col("max_count"))).alias("mean_peak_with"),
                F.avg(F.when(~with_f, F.col("max_count"))).alias("mean_peak_without")))
    ratio = F.when(F.col("mean_peak_without") != 0,
                   F.col("mean_peak_with") / F.col("mean_peak_without"))
    return out.withColumn("ratio", ratio)


def detection_rates(detections: DataFrame, by: list[str], with_mean: bool = False) -> DataFrame:
    """Surveys, detections and detection rate per group."""
    aggs = [_count().alias("n_surveys"), F.sum("detected").cast("bigint").alias("n_detected")]
    if with_mean:
        aggs.append(F.avg("sighting_count").alias("mean_seen"))
    out = detections.groupBy(*by).agg(*aggs).withColumn(
        "rate", F.col("n_detected") / F.col("n_surveys"))
    cols = [*by, "n_surveys", "n_detected", "rate"] + (["mean_seen"] if with_mean else [])
    return out.select(*cols)


def survey_outliers(surveys: DataFrame, factor: float = 10.0, parts: int = 64) -> DataFrame:
    """Surveys whose peak exceeds ``factor`` times their site's median peak.

    The exact median per site (``percentile``) keeps one counter per distinct peak
    value, so its memory is bounded by distinct values, not by the number of
    surveys of a busy site.  Medians are joined back on site and part: each site's
    surveys are dealt over ``parts`` parts by their key, so a busy site fills no task."""
    s = surveys.filter(F.col("site_id").isNotNull())
    med = s.groupBy("site_id").agg(F.percentile("max_count", 0.5).alias("site_median"))
    med = (med.filter(F.col("site_median") > 0)
           .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    dealt = s.withColumn("part", F.pmod(F.hash("record_id"), F.lit(parts)))
    return (dealt.join(med, on=["site_id", "part"])
            .filter(F.col("max_count") > F.lit(factor) * F.col("site_median"))
            .select("record_id", "site_id", "max_count", "site_median",
                    (F.col("max_count") / F.col("site_median")).alias("ratio")))


def grid_cell_abundance(surveys: DataFrame, located_sites: DataFrame,
                        cells_per_degree: int = 10) -> DataFrame:
    """Total peak count, surveys and sites per grid cell of 1/cells_per_degree
    degrees, over distinct surveys.  A site listed at several places counts at each."""
    k = float(cells_per_degree)
    places = (located_sites.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
              .select("site_id", "latitude", "longitude").distinct())
    per_site = surveys.groupBy("site_id").agg(_count().alias("n"), F.sum("max_count").alias("total"))
    return (per_site.join(places, on="site_id")
            .groupBy(F.floor(F.col("latitude") * k).cast("bigint").alias("cell_lat"),
                     F.floor(F.col("longitude") * k).cast("bigint").alias("cell_lon"))
            .agg(F.sum("n").alias("n_surveys"), F.count_distinct("site_id").alias("n_sites"),
                 F.sum("total").alias("total_peak")))


def zero_survey_share(surveys: DataFrame) -> DataFrame:
    """Per site: surveys, zero surveys and their share."""
    return (surveys.groupBy("site_id")
            .agg(_count().alias("n_surveys"), F.count(F.when(_zero(), 1)).alias("n_zero"))
            .withColumn("zero_share", F.col("n_zero") / F.col("n_surveys")))


def unknown_site_surveys(groups: DataFrame, located_sites: DataFrame) -> DataFrame:
    """Abundance rows whose site code is NULL or not listed, grouped by code."""
    rows = F.col("n_rows")
    per_site = (groups.groupBy("site_id")
                .agg(F.sum(rows).alias("n_surveys"),
                     F.sum(F.when(_zero(), rows).otherwise(0)).alias("n_zero"),
                     F.min("year").alias("first_year"), F.max("year").alias("last_year")))
    # An anti join would be moved below the grouping, onto single surveys.
    listed = located_sites.select("site_id").distinct().withColumn("listed", F.lit(True))
    return per_site.join(listed, on="site_id", how="left").filter(F.col("listed").isNull()).drop("listed")


def mislabelled_month_surveys(abundance: DataFrame) -> DataFrame:
    """Keys whose month digit is neither 7 nor 8 -- filed under August by the
    one-digit month rule -- with the number of fact rows of each."""
    m = F.col("month")
    return (abundance.filter(~m.isin("7", "8"))
            .groupBy("record_id", "month", "month_name")
            .agg(_count().alias("n_rows"))
            .select("record_id", "month", F.length("record_id").alias("key_length"),
                    "month_name", "n_rows"))


def effort_gaps(surveys: DataFrame, first_year: int = 2013, last_year: int = 2019) -> DataFrame:
    """Per site, the years of [first_year, last_year] in which it has no survey
    at all (counted or logged), and how many such years there are.

    Each site expands to the fixed span of years (a bounded explode per site),
    then an anti join removes the years that have surveys."""
    surveyed = (surveys.filter(F.col("site_id").isNotNull())
                .select("site_id", F.col("year").try_cast("int").alias("y")).distinct())
    span = (surveyed.select("site_id").distinct()
            .select("site_id", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("y")))
    gaps = span.join(surveyed, on=["site_id", "y"], how="left_anti")
    return (gaps.groupBy("site_id")
            .agg(F.count(F.lit(1)).alias("n_missing_years"),
                 F.array_sort(F.collect_list(F.col("y").cast("string"))).alias("missing_years")))
