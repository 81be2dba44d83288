"""Site-occupancy model for falcon detections (single season, constant
occupancy ``psi`` and per-survey detection probability ``p``).

A site with ``n`` surveys and ``d`` detections contributes
``log(psi * p^d * (1-p)^(n-d) + (1 - psi) * [d = 0])`` to the log-likelihood.
Sites with a detection only contribute through three sums, and sites without one
only through how many of them had ``n`` surveys, so Spark reduces each year to
these sufficient statistics -- a few dozen rows whatever the number of sites --
and a small per-year fit in pandas maximises the likelihood.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import functions as F

# The per-year fit runs in Python workers; ship this module's code with the
# task so executors need no installed copy of the package.
register_pickle_by_value(sys.modules[__name__])

RESULT_SCHEMA = ("year string, n_sites long, psi double, p double, log_likelihood double, "
                 "naive_rate double")


def site_year_detections(detections: DataFrame) -> DataFrame:
    """Per (site, year): n surveys and d surveys with a detection."""
    rows = (detections.filter(F.col("site_id").isNotNull())
            .select("record_id", "site_id", "year", "detected").distinct())
    return (rows.groupBy("site_id", "year")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("detected").cast("long").alias("d")))


def sufficient_statistics(per_site: DataFrame) -> DataFrame:
    """Per year and survey count n: sites without a detection (``zero_sites``);
    plus, on every row of the year, the detected sites' totals."""
    detected = (per_site.filter(F.col("d") > 0).groupBy("year")
                .agg(F.count(F.lit(1)).alias("pos_sites"), F.sum("d").alias("sum_d"),
                     F.sum(F.col("n") - F.col("d")).alias("sum_miss")))
    zero = (per_site.filter(F.col("d") == 0).groupBy("year", "n")
            .agg(F.count(F.lit(1)).alias("zero_sites")))
    years = per_site.select("year").distinct()
    return (years.join(detected, "year", "left").join(zero, "year", "left")
            .select("year", F.coalesce("pos_sites", F.lit(0)).cast("long").alias("pos_sites"),
                    F.coalesce("sum_d", F.lit(0)).cast("long").alias("sum_d"),
                    F.coalesce("sum_miss", F.lit(0)).cast("long").alias("sum_miss"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    F.coalesce("zero_sites", F.lit(0)).cast("long").alias("zero_sites")))


def _xlogy(x, y):
    return np.where(x == 0, 0.0, x * np.log(np.where(y > 0, y, 1.0)))


def _profile(p: np.ndarray, pos: float, sd: float, sm: float, ns: np.ndarray, cs: np.ndarray):
    """Best psi and log-likelihood for each p (vectorised over p)."""
    q = (1.0 - p)[:, None] ** ns[None, :]                 # P(no detection | occupied, n)
    miss = 1.0 - q
    # d/dpsi of the log-likelihood, decreasing in psi.
    def grad(psi):
        return pos / psi - (cs[None, :] * miss / (1.0 - psi[:, None] * miss)).sum(axis=1)
    at_one = pos - (cs[None, :] * miss / np.maximum(q, 1e-300)).sum(axis=1)
    lo, hi = np.full(p.shape, 1e-12), np.ones(p.shape)
    for _ in range(100):
        mid = (lo + hi) / 2
        up = grad(mid) > 0
        lo, hi = np.where(up, mid, lo), np.where(up, hi, mid)
    psi = np.where(at_one >= 0, 1.0, (lo + hi) / 2)
    ll = (_xlogy(pos, psi) + _xlogy(sd, p) + _xlogy(sm, 1.0 - p)
          + (cs[None, :] * np.log(np.maximum(psi[:, None] * q + 1.0 - psi[:, None], 1e-300)))
          .sum(axis=1))
    return psi, ll


def fit_year(stats: pd.DataFrame) -> pd.DataFrame:
    """Maximum-likelihood psi and p for one year's sufficient statistics."""
    year = stats["year"].iloc[0]
    pos = float(stats["pos_sites"].iloc[0])
    sd, sm = float(stats["sum_d"].iloc[0]), float(stats["sum_miss"].iloc[0])
    zero = stats[stats["zero_sites"] > 0]
    ns, cs = zero["n"].to_numpy(float), zero["zero_sites"].to_numpy(float)
    n_sites = int(pos + cs.sum())
    naive = pos / n_sites if n_sites else None
    if pos == 0:
        psi, p, ll = None, 0.0, 0.0
    elif cs.sum() == 0:
        psi, p = 1.0, sd / (sd + sm)
        ll = float(_xlogy(sd, p) + _xlogy(sm, 1.0 - p))
    else:
        grid = np.linspace(1e-6, 1 - 1e-6, 2001)
        _, ll_grid = _profile(grid, pos, sd, sm, ns, cs)
        i = int(np.argmax(ll_grid))
        a, b = grid[max(i - 1, 0)], grid[min(i + 1, len(grid) - 1)]
        g = (math.sqrt(5) - 1) / 2
        for _ in range(80):                                  # golden-section refinement
            c, d = b - g * (b - a), a + g * (b - a)
            fc = _profile(np.array([c]), pos, sd, sm, ns, cs)[1][0]
            fd = _profile(np.array([d]), pos, sd, sm, ns, cs)[1][0]
            a, b = (a, d) if fc >= fd else (c, b)
        p = (a + b) / 2
        psi_arr, ll_arr = _profile(np.array([p]), pos, sd, sm, ns, cs)
        psi, ll = float(psi_arr[0]), float(ll_arr[0])
    return pd.DataFrame([{"year": year, "n_sites": n_sites, "psi": psi, "p": p,
                          "log_likelihood": ll, "naive_rate": naive}])


def occupancy_from_counts(per_site: DataFrame) -> DataFrame:
    """Fit per year from (site_id, year, n, d) rows."""
    stats = sufficient_statistics(per_site)
    return stats.groupBy("year").applyInPandas(fit_year, RESULT_SCHEMA)


def occupancy(detections: DataFrame) -> DataFrame:
    """Per year: sites, occupancy psi, detection probability p, maximised
    log-likelihood and the naive share of sites with a detection."""
    return occupancy_from_counts(site_year_detections(detections))
