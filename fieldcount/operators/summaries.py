"""Per-site summaries of a period selection and the metric registry.

A selection is a set of years and a set of month labels.  The abundance summary
gives, per site and coordinates, the number of surveys, the total and mean peak
count and each site's share of the selection's total; the presence summary gives
falcons seen, surveys with a detection, surveys and the detection probability.

``site_abundance`` and ``site_presence`` summarise a stored fact table.
``survey_abundance`` and ``survey_presence`` give the same from survey groups: they
add up each site first and join the site list to one row per site, so a busy site
never meets a join.

The selection total is a scalar subquery: Spark computes it once, as a tiny
aggregate over the per-site rows, and substitutes the value -- no global window
(which would pull every row into one partition) and no join.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldcount.functions.numeric import round_half_even

SITE_KEYS = ["site_id", "latitude", "longitude"]

# The years and month labels offered by the survey map, and its default selection.
ALL_YEARS = ("2013", "2014", "2015", "2016", "2017")
ALL_MONTHS = ("July", "August")
DEFAULT_YEARS = ALL_YEARS
DEFAULT_MONTHS = ("July",)

# Registered metrics with their display labels, per subject.
ABUNDANCE_METRICS = {
    "n_counts": "Number of Counts",
    "sum_count": "Total number counted",
    "mean_count": "Average number counted",
    "prop_count": "Percentage of Monthly Total",
}
PRESENCE_METRICS = {
    "probs": "Probability of observation",
    "total_observed": "Total Number Counted",
    "mean_observed": "Average Number Counted",
}
METRICS = {"abundance": ABUNDANCE_METRICS, "presence": PRESENCE_METRICS}
DEFAULT_METRIC = {"abundance": "n_counts", "presence": "probs"}
METRIC_LABELS = {**ABUNDANCE_METRICS, **PRESENCE_METRICS}


def filter_period(fact: DataFrame, years: Iterable[str], months: Iterable[str]) -> DataFrame:
    """Rows whose year and month label are in the chosen sets (exact text).
    An empty set selects nothing."""
    years, months = list(years), list(months)
    if not years or not months:
        return fact.filter(F.lit(False))
    return fact.filter(F.col("year").isin(years) & F.col("month_name").isin(months))


def drop_unmeasured(fact: DataFrame) -> DataFrame:
    """Surveys without a peak count (none exist after cleaning; kept as a guard)."""
    return fact.filter(F.col("max_count").isNotNull())


def selection_total(df: DataFrame, column: str) -> Column:
    """Sum of ``column`` over all rows of ``df`` (NULLs skipped), as a scalar."""
    return df.agg(F.sum(column)).scalar()


def with_grand_total(fact: DataFrame, column: str = "max_count",
                     name: str = "selection_total") -> DataFrame:
    """Every row with the total of ``column`` over all rows attached."""
    return fact.withColumn(name, selection_total(fact, column))


def share_of_total(summary: DataFrame, column: str = "sum_count", percent: bool = True,
                   name: str = "prop_count") -> DataFrame:
    """Each row's share of the column total: a percentage or a fraction; NULL when
    the total is 0."""
    total = selection_total(summary, column)
    share = F.when(total != F.lit(0.0), F.col(column) / total)
    if percent:
        share = F.lit(100.0) * F.col(column) / F.when(total != F.lit(0.0), total)
    return summary.withColumn(name, share)


def abundance_metrics(per_site: DataFrame, rounded: bool = True, percent: bool = True) -> DataFrame:
    """Surveys, total and mean of each site with its share of the total."""
    out = share_of_total(per_site, "sum_count", percent=percent)
    if rounded:
        out = out.withColumns({
            "mean_count": round_half_even(F.col("mean_count"), 2),
            "prop_count": round_half_even(F.col("prop_count"), 2),
        })
    return out.select(*SITE_KEYS, "n_counts", "sum_count", "mean_count", "prop_count")


def site_abundance(selected: DataFrame, rounded: bool = True, percent: bool = True) -> DataFrame:
    """Per site and coordinates: surveys, total, mean and share of peak counts."""
    per_site = (drop_unmeasured(selected)
                .groupBy(*SITE_KEYS)
                .agg(F.count(F.lit(1)).alias("n_counts"),
                     F.sum("max_count").alias("sum_count"),
                     F.avg("max_count").alias("mean_count")))
    return abundance_metrics(per_site, rounded, percent)


def presence_metrics(per_site: DataFrame, rounded: bool = True) -> DataFrame:
    """Falcons seen and surveys of each site with the detection probability."""
    out = per_site.withColumn("probs", F.col("n_obs") / F.col("n_days"))
    if rounded:
        out = out.withColumns({
            "total_observed": round_half_even(F.col("total_observed"), 2),
            "mean_observed": round_half_even(F.col("mean_observed"), 2),
            "probs": round_half_even(F.col("probs"), 3),
        })
    return out


def site_presence(selected: DataFrame, rounded: bool = True) -> DataFrame:
    """Per site and coordinates: falcons seen (total, mean), surveys with a
    detection, surveys, and the detection probability."""
    per_site = (selected.groupBy(*SITE_KEYS)
                .agg(F.sum("sighting_count").alias("total_observed"),
                     F.avg("sighting_count").alias("mean_observed"),
                     F.sum("detected").cast("bigint").alias("n_obs"),
                     F.count(F.lit(1)).alias("n_days")))
    return presence_metrics(per_site, rounded)


def place_sites(per_site: DataFrame, located_sites: DataFrame) -> DataFrame:
    """One row per location of each summarised site; NULL coordinates if unlisted.

    ``n_here`` is the number of listings of the code at that location and ``n_listed``
    that of all its listings (1 if unlisted): the factors by which joining single
    surveys to the site list would multiply them.
    """
    places = (located_sites.groupBy(*SITE_KEYS).agg(F.count(F.lit(1)).alias("n_here"))
              .withColumn("n_listed", F.sum("n_here").over(Window.partitionBy("site_id"))))
    return per_site.join(places, on="site_id", how="left").fillna(1, ["n_here", "n_listed"])


def survey_abundance(groups: DataFrame, located_sites: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Surveys, total and mean of peak counts per site location (and ``by``), as the
    abundance table of these survey groups has them."""
    rows = F.col("n_rows")
    per_site = (drop_unmeasured(groups).groupBy(*by, "site_id")
                .agg(F.sum(rows).alias("n"), F.sum(F.col("max_count") * rows).alias("total")))
    return place_sites(per_site, located_sites).select(
        *by, *SITE_KEYS, (F.col("n") * F.col("n_here")).alias("n_counts"),
        (F.col("total") * F.col("n_here")).alias("sum_count"),
        (F.col("total") / F.col("n")).alias("mean_count"))


def survey_presence(groups: DataFrame, located_sites: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Falcons seen, detections and surveys per site location (and ``by``), as the
    presence table of these survey groups has them."""
    rows, times = F.col("n_rows"), F.col("n_here") * F.col("n_listed")
    per_site = (groups.groupBy(*by, "site_id")
                .agg(F.sum(F.col("sighting_count") * rows).alias("seen"),
                     F.sum(F.col("detected") * rows).alias("found"), F.sum(rows).alias("n")))
    return place_sites(per_site, located_sites).select(
        *by, *SITE_KEYS, (F.col("seen") * times).alias("total_observed"),
        (F.col("seen") / F.col("n")).alias("mean_observed"),
        (F.col("found") * times).alias("n_obs"), (F.col("n") * times).alias("n_days"))


def resolve_metric(subject: str, metric: str | None) -> str:
    """The registered metric name for a subject; unknown names are rejected,
    never evaluated as expressions."""
    if subject not in METRICS:
        raise ValueError(f"unknown subject {subject!r}; expected one of {sorted(METRICS)}")
    if metric is None:
        return DEFAULT_METRIC[subject]
    if metric not in METRICS[subject]:
        raise ValueError(
            f"metric {metric!r} is not registered for {subject!r}; "
            f"expected one of {sorted(METRICS[subject])}")
    return metric


def select_metric(summary: DataFrame, metric: str) -> DataFrame:
    """The chosen metric of a site summary as one ``value`` column."""
    return summary.select(*SITE_KEYS, F.lit(metric).alias("metric"),
                          F.col(metric).cast("double").alias("value"))
