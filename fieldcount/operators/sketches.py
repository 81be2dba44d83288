"""Approximate aggregates for dashboards over the full reading history.

Each uses a mergeable sketch that Spark combines map-side before the shuffle:
HyperLogLog for distinct counts, which starts as a short list of values, and the Greenwald-Khanna summary behind
``percentile_approx`` for quantiles, so memory per group is bounded however many
rows a busy site holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcount.functions.keys import key_month, key_site, month_label
from fieldcount.operators.clean import non_header_readings, usable_readings

# Relative accuracy parameter of percentile_approx: rank error about n / ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_surveys(counts: DataFrame, log2_registers: int = 13) -> DataFrame:
    """Per key site, the approximate number of distinct survey keys with readings.
    The relative error is about 0.8 / sqrt(2 ** ``log2_registers``)."""
    return (non_header_readings(counts).groupBy(key_site("record_id").alias("key_site"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("record_id", log2_registers)).alias("distinct"))
            .select("key_site", F.greatest(F.lit(1), "distinct").cast("bigint").alias("approx_surveys")))


def approx_median_peak(surveys: DataFrame) -> DataFrame:
    """Per site, the exact number of surveys and an approximate median peak."""
    return (surveys.filter(F.col("site_id").isNotNull()).groupBy("site_id")
            .agg(F.count(F.lit(1)).alias("n_surveys"),
                 F.percentile_approx("max_count", 0.5, QUANTILE_ACCURACY).alias("approx_median")))


def approx_reading_quantiles(counts: DataFrame) -> DataFrame:
    """Per month label, approximate 50th, 90th and 99th percentiles of readings."""
    q = F.percentile_approx("count", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (usable_readings(counts)
            .groupBy(month_label(key_month("record_id")).alias("month_name"))
            .agg(F.count(F.lit(1)).alias("n_readings"), q.alias("q"))
            .select("month_name", "n_readings", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def frequent_sites(counts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Key sites holding at least ``min_share`` of all readings (heavy hitters).

    Counting per key site is a partial aggregate (one counter per site per
    partition), so the exact shares cost no more than a sketch would."""
    rows = non_header_readings(counts).select(key_site("record_id").alias("key_site"))
    per_site = rows.groupBy("key_site").agg(F.count(F.lit(1)).alias("n"))
    total = rows.agg(F.count(F.lit(1))).scalar()
    return (per_site.select("key_site", (F.col("n") / total).alias("approx_share"))
            .filter(F.col("approx_share") >= F.lit(min_share)))
