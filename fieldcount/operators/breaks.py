"""Years from which a site's counts settled at another level, with a permutation test.

A survey is a site and a day, so the calendar bounds the surveys of a site, and one task
can hold those of even the busiest.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The rearrangements are all products of so many random ones with as many others.
FACTORS = 100
#: Values handled at once.
BLOCK_VALUES = 1 << 20

SCHEMA = "site_id string, n_surveys long, break_year string, mean_before double, mean_after double, p_value double"


def _split_scores(before: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """For each year after the first, how far the means before and from that year on are apart, squared
    and weighted by the surveys of both.  ``before`` has the sums of the centred counts before that year."""
    return before**2 * (n / (starts[1:] * (n - starts[1:])))


def _share_reaching(centred: np.ndarray, starts: np.ndarray, least: float, random: np.random.Generator) -> float:
    """The share of random rearrangements of the counts whose best split scores ``least`` or more.

    Every product of two independent random rearrangements is as random as either, and any two
    different products are independent of each other.  So FACTORS**2 products estimate the share with the same
    variance as that many single ones, but the sums of all of them are one matrix product."""
    n, splits = len(centred), len(starts) - 1
    counts = random.permuted(np.tile(centred, (FACTORS, 1)), axis=1)
    places = np.arange(n)
    reached = 0
    rows = max(BLOCK_VALUES // (n * splits), 1)
    for first in range(0, FACTORS, rows):
        shuffled = random.permuted(np.tile(places, (min(rows, FACTORS - first), 1)), axis=1)
        earlier = (shuffled[:, None, :] < starts[1:, None]).astype(np.float64)
        before = (counts @ earlier.reshape(-1, n).T).reshape(-1, splits)
        reached += int((_split_scores(before, starts, n).max(axis=1) >= least).sum())
    return reached / FACTORS**2


def _site_break(surveys: pd.DataFrame) -> pd.DataFrame:
    surveys = surveys.sort_values(["year", "peak_count"])
    site, n = surveys["site_id"].iloc[0], len(surveys)
    years, starts = np.unique(surveys["year"].to_numpy(dtype=str), return_index=True)
    peaks = surveys["peak_count"].to_numpy()
    columns = ["site_id", "n_surveys", "break_year", "mean_before", "mean_after", "p_value"]
    if len(years) < 2:
        return pd.DataFrame(columns=columns)
    if peaks.min() == peaks.max():
        return pd.DataFrame([(site, n, None, None, None, 1.0)], columns=columns)
    # Multiplied by n, deviations of whole numbers are exact, and equal scores stay equal.
    centred = n * peaks - peaks.sum()
    scores = _split_scores(np.add.reduceat(centred, starts).cumsum()[:-1], starts, n)
    least = scores.max() * (1 - 1e-9) - 1e-27 * np.abs(centred).max() ** 2
    split = int(np.argmax(scores >= least)) + 1
    share = _share_reaching(centred, starts, least, np.random.default_rng(zlib.crc32(site.encode())))
    at = starts[split]
    return pd.DataFrame([(site, n, str(years[split]), peaks[:at].mean(), peaks[at:].mean(), share)],
                        columns=columns)


def site_level_breaks(surveys: DataFrame) -> DataFrame:
    """Per site with surveys in two or more years, the year that best divides its peak counts into
    two levels, the mean before it and from it on, and ``p_value``: the share of random
    rearrangements of the counts among the surveys that divide at least as well.

    Of equally good years the earliest counts.  Where all counts are equal there is no such year,
    and ``p_value`` is 1.  The rearrangements depend on the site code only, so a run can be repeated.
    """
    yearly = surveys.select("site_id", F.date_format("survey_date", "yyyy").alias("year"), "peak_count")
    return yearly.groupBy("site_id").applyInPandas(_site_break, SCHEMA)
