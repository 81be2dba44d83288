"""Sketches, the occupancy fit and the learned models, checked against exact
answers, brute force or held-out accuracy."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldcount.operators import models, occupancy
from fieldcount.plans import models as jobs
from fieldcount.plans.facts import survey_facts
from tests.conftest import data_dir, duck


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def _rank_ok(values, v, q, tol):
    lo, hi = bisect_left(values, v) + 1, bisect_right(values, v)
    target = q * len(values)
    return lo <= hi and (min(abs(r - target) for r in (lo, hi)) <= tol
                         or lo <= target <= hi)


def test_approx_distinct_surveys(spark, folder):
    got = {r.key_site: r.approx_surveys
           for r in jobs.approx_distinct_surveys_per_site(spark, folder).collect()}
    exact = dict(duck(folder).execute(
        "SELECT substr(record_id,1,4), count(DISTINCT record_id) FROM counts "
        "WHERE record_id IS DISTINCT FROM 'RecordID' GROUP BY 1").fetchall())
    assert got.keys() == exact.keys()
    good = sum(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    assert good >= 0.95 * len(exact) and min(got.values()) >= 1


def test_approx_reading_quantiles(spark, folder):
    con = duck(folder)
    for r in jobs.approx_reading_quantiles(spark, folder).collect():
        vals = sorted(v for (v,) in con.execute(
            "SELECT count FROM counts WHERE record_id <> 'RecordID' AND count IS NOT NULL AND "
            f"(CASE WHEN substr(record_id,9,1)='7' THEN 'July' ELSE 'August' END) = '{r.month_name}'"
        ).fetchall())
        assert r.n_readings == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q, 0.001 * len(vals) + 1)


def test_approx_median_peak(spark, folder):
    surveys = survey_facts(spark, folder).surveys.filter(F.col("site_id").isNotNull())
    peaks = {}
    for r in surveys.select("site_id", "max_count").collect():
        peaks.setdefault(r.site_id, []).append(r.max_count)
    for r in jobs.approx_median_peak_per_site(spark, folder).collect():
        vals = sorted(peaks[r.site_id])
        assert r.n_surveys == len(vals)
        lo, hi = bisect_left(vals, r.approx_median) + 1, bisect_right(vals, r.approx_median)
        mid = (len(vals) + 1) / 2
        assert lo - (0.01 * len(vals) + 1) <= mid <= hi + (0.01 * len(vals) + 1)


def test_frequent_sites(spark, folder):
    got = {r.key_site: r.approx_share for r in jobs.approx_frequent_sites(spark, folder).collect()}
    rows = duck(folder).execute(
        "SELECT substr(record_id,1,4), count(*) * 1.0 / sum(count(*)) OVER () FROM counts "
        "WHERE record_id IS DISTINCT FROM 'RecordID' GROUP BY 1").fetchall()
    for site, share in rows:
        if share >= 0.01:
            assert abs(got[site] - share) <= 0.001
        if share < 0.009:
            assert site not in got


def test_occupancy_fit_matches_brute_force(spark):
    # Made-up (n, d) per site for two years, including a year without detections.
    rows = ([("s%d" % i, "2001", n, d) for i, (n, d) in enumerate(
        [(3, 0), (3, 1), (4, 0), (2, 2), (5, 0), (3, 0), (4, 3), (1, 0), (6, 1), (2, 0)])]
        + [("t%d" % i, "2002", 3, 0) for i in range(4)])
    per_site = spark.createDataFrame(rows, "site_id string, year string, n long, d long")
    got = {r.year: r for r in occupancy.occupancy_from_counts(per_site).collect()}
    ns = np.array([r[2] for r in rows if r[1] == "2001"], float)
    ds = np.array([r[3] for r in rows if r[1] == "2001"], float)
    best = (-math.inf, None, None)
    for psi in np.linspace(0.001, 1, 400):
        for p in np.linspace(0.001, 0.999, 400):
            ll = np.sum(np.log(psi * p ** ds * (1 - p) ** (ns - ds) + (1 - psi) * (ds == 0)))
            if ll > best[0]:
                best = (ll, psi, p)
    r = got["2001"]
    assert r.log_likelihood >= best[0] - 1e-9
    assert abs(r.psi - best[1]) < 5e-3 and abs(r.p - best[2]) < 5e-3
    assert r.n_sites == 10 and math.isclose(r.naive_rate, 0.4)
    assert got["2002"].psi is None and got["2002"].p == 0 and got["2002"].log_likelihood == 0


def test_occupancy_job_runs(spark, folder):
    rows = jobs.occupancy_estimates(spark, folder).collect()
    assert rows and all(0 <= r.psi <= 1 and 0 <= r.p <= 1 and r.psi >= r.naive_rate - 1e-9
                        for r in rows)


def test_detection_model_beats_base_rate(spark, folder):
    facts = survey_facts(spark, folder)
    examples = models.detection_examples(facts.presence)
    scored = jobs.detection_model(spark, folder)
    labels = examples.filter(F.col("year").isin("2018", "2019")).select(
        "record_id", "site_id", "detected").distinct()
    train_rate = (examples.filter(F.col("year").isin(*jobs.TRAIN_YEARS))
                  .agg(F.avg("detected")).first()[0])
    joined = scored.join(labels, ["record_id", "site_id"]).toPandas()
    assert len(joined) == scored.count() > 0
    p, y = joined["probability"].to_numpy(), joined["detected"].to_numpy()
    assert ((p > 0) & (p < 1)).all()
    loss = -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))
    base = -np.mean(y * np.log(train_rate) + (1 - y) * np.log(1 - train_rate))
    assert loss <= 0.98 * base


def test_peak_model_beats_mean_on_held_out_years(spark, folder):
    facts = survey_facts(spark, folder)
    located = facts.abundance.select("record_id", "site_id", "year", "month", "day", "latitude",
                                     "longitude", "max_count", "n_readings").distinct()
    train_years = ["2013", "2014", "2015", "2016", "2017"]
    out = models.peak_count_model(located, train_years=train_years).toPandas()
    held = out[~out["year"].isin(train_years) & out["n_readings"].notna()]
    train = out[out["year"].isin(train_years) & out["n_readings"].notna()]
    y = np.log1p(held["max_count"])
    rmse_model = np.sqrt(np.mean((y - np.log1p(held["predicted_peak"])) ** 2))
    rmse_mean = np.sqrt(np.mean((y - np.log1p(train["max_count"]).mean()) ** 2))
    assert rmse_model < 0.9 * rmse_mean


def test_reading_anomaly_flags_entry_error(spark):
    # Made-up readings: one survey with a reading a hundred times the others,
    # a survey with only NULL counts, and a repeated header line.
    rows = [("AAAA2015715", i, "AAAA", float(c), None) for i, c in enumerate([10, 12, 11, 9, 10, 1100])]
    rows += [("AAAA2015716", 10 + i, "AAAA", float(c), None) for i, c in enumerate([8, 9, 10, 11, 12])]
    rows += [("AAAA2015717", 20, "AAAA", None, None), ("RecordID", None, "SiteID", 0.0, None)]
    counts = spark.createDataFrame(
        rows, "record_id string, obs_id long, site_id string, count double, loaded_at timestamp_ntz")
    out = {r.obs_id: r.is_anomaly for r in models.reading_anomaly_scores(counts).collect()}
    assert out.pop(5) is True
    assert not any(out.values()) and len(out) == 10
