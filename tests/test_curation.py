"""Laws of the curated tables, and estimates held against direct calculations.  The small
surveys are made up for the tests."""

from __future__ import annotations

from datetime import date
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldcount.functions.keys import true_survey_date
from fieldcount.operators import breaks, curation, population, seasons
from fieldcount.plans import curation as jobs
from fieldcount.sources.readers import load_inputs
from fieldcount.sources.tables import source_tag, table_location
from tests.conftest import data_dir

SURVEYS = "record_id string, site_id string, survey_date date, n_readings long, peak_count double, mean_count double, detected int"


def made_up(spark, rows):
    """Surveys from (site, year, peak)."""
    return spark.createDataFrame([(f"{s}{y}7{i:02}", s, date(y, 7, 1 + i % 28), 1, float(p), float(p), 0)
                                  for i, (s, y, p) in enumerate(rows)], SURVEYS)


def test_true_dates(spark):
    keys = {"GKDB20151004": date(2015, 10, 4), "GKDB2015718": date(2015, 7, 18), "GKDB20150718": date(2015, 7, 18),
            "GKDB2015631": None, "GKDB2015700": None, "GKDB201571": None, "RecordID": None, None: None, "GKDB2015718\n": None,
            "ÄÖ\nß2015718": date(2015, 7, 18), "GKDB0000718": None, "GKDB20151304": None}
    rows = spark.createDataFrame([(k,) for k in keys], "k string").select("k", true_survey_date("k").alias("d")).collect()
    assert {r.k: r.d for r in rows} == keys


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def test_every_reading_is_used_repeated_or_quarantined(spark, folder):
    surveys = jobs.curated_surveys(spark, folder)
    counts = load_inputs(spark, folder).counts
    aside = spark.read.parquet(table_location(spark, jobs.QUARANTINE, source_tag(folder)))
    used = surveys.agg(F.sum("n_readings")).first()[0]
    repeats = curation.usable_readings(counts).filter(true_survey_date().isNotNull())
    n_aside = aside.filter("source = 'counts'").count()
    assert used == repeats.distinct().count()
    assert repeats.count() + n_aside == counts.count()
    assert aside.filter("reason IS NULL").count() == 0


def test_loading_twice_changes_nothing(spark, folder):
    inputs = load_inputs(spark, folder)
    tables = inputs.counts, inputs.survey_log, inputs.sightings
    once = curation.curated_surveys(*tables)
    twice = curation.curated_surveys(*[t.unionAll(t) for t in tables])
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()


def test_registry_has_each_surveyed_code_once(spark, folder):
    registry, surveys = jobs.site_registry(spark, folder), jobs.surveys_of(spark, folder)
    assert registry.count() == registry.select("site_id").distinct().count()
    assert surveys.select("site_id").distinct().join(registry, "site_id", "left_anti").isEmpty()
    assert registry.agg(F.sum("n_surveys")).first()[0] == surveys.count()


def test_exchanged_coordinates(spark):
    sites = spark.createDataFrame([("A", "a", -123.0, 49.0), ("A", None, -123.0, 49.0), ("B", "b", 200.0, 95.0),
                                   ("C", "c", 48.0, None), ("", "d", 1.0, 2.0)], "site_id string, site_name string, latitude double, longitude double")
    got = {r.site_id: tuple(r)[1:] for r in curation.site_registry(sites, made_up(spark, [("D", 2015, 1)])).collect()}
    assert got == {"A": ("a", 49.0, -123.0, 2, 0), "B": ("b", None, None, 1, 0), "C": ("c", None, None, 1, 0), "D": (None, None, None, 0, 1)}


def fitted(cells):
    """Year effects by alternating fits of both margins, relative to the first year."""
    visits, birds = np.array([c[0] for c in cells], float), np.array([c[1] for c in cells], float)
    years = np.ones(visits.shape[1])
    for _ in range(5000):
        sites = birds.sum(axis=1) / (visits @ years)
        years = birds.sum(axis=0) / (sites @ visits)
    return years / years[0]


def test_population_index(spark):
    rows = [("A", 2013, 10), ("A", 2014, 30), ("A", 2014, 10), ("B", 2013, 500), ("B", 2015, 900), ("C", 2014, 7), ("C", 2015, 0),
            ("C", 2015, 9), ("E", 2016, 50), ("F", 2017, 0), ("A", 2017, 0), ("G", 2015, 70)]
    got = {r.year: tuple(r)[1:] for r in population.population_index(made_up(spark, rows)).collect()}
    want = fitted([([1, 2, 0], [10, 40, 0]), ([1, 0, 1], [500, 0, 900]), ([0, 1, 2], [0, 7, 9]), ([0, 0, 1], [0, 0, 70])])
    assert [got[y][2] for y in ("2013", "2014", "2015")] == pytest.approx(list(want), rel=1e-6)
    assert got["2016"] == (1, 1, None) and got["2017"] == (2, 2, 0.0)


def test_population_without_birds_at_first(spark):
    surveys = made_up(spark, [("A", 2013, 0), ("A", 2014, 3), ("A", 2015, 3)])
    assert {r.population_index for r in population.population_index(surveys).collect()} == {None}
    assert tuple(population.population_trend(surveys).first()) == (1, 3, None, None, None, None)
    assert tuple(population.population_trend(surveys.limit(0)).first()) == (0, 0, None, None, None, None)


def test_population_trend_interval_over_resampled_sites(spark):
    random = np.random.default_rng(4)
    growth = random.normal(1.1, 0.2, 6)
    rows = [(f"S{s}", 2013 + y, round(100 * g**y)) for s, g in enumerate(growth) for y in range(3)]
    got = population.population_trend(made_up(spark, rows)).first()
    birds = np.array([[round(100 * g**y) for y in range(3)] for g in growth], float)
    factors = []
    for _ in range(20_000):
        index = birds[random.integers(0, 6, 6)].sum(axis=0)
        factors.append(np.exp(np.polyfit(range(3), np.log(index), 1)[0]))
    for bound, side in ((got.lower, np.less), (got.upper, np.greater)):
        assert side(factors, bound * (1 - 1e-7 if side is np.less else 1 + 1e-7)).mean() < 0.05
        assert side(factors, bound * (1 + 1e-7 if side is np.less else 1 - 1e-7)).mean() > 0.01


def test_site_mean_intervals(spark):
    random = np.random.default_rng(8)
    peaks = {"A": [5], "B": [7, 7, 7], "C": [0, 1, 100], "D": list(random.integers(0, 50, 40))}
    got = {r.site_id: r for r in seasons.site_mean_intervals(made_up(spark, [(s, 2015, p) for s, x in peaks.items() for p in x])).collect()}
    assert (got["A"].lower, got["A"].mean_peak, got["A"].upper) == (5, 5, 5)
    assert (got["B"].lower, got["B"].mean_peak, got["B"].upper) == (7, 7, 7)
    for site in "CD":
        means = random.choice(peaks[site], (50_000, len(peaks[site]))).mean(axis=1)
        r = got[site]
        assert r.n_surveys == len(peaks[site]) and r.mean_peak == pytest.approx(np.mean(peaks[site]))
        assert (means < r.lower - 1e-7).mean() < 0.05 and (means <= r.lower + 1e-7).mean() > 0.01
        assert (means > r.upper + 1e-7).mean() < 0.05 and (means >= r.upper - 1e-7).mean() > 0.01


def best_split(years, peaks):
    """(score, year) of the best division, the earliest of equal ones."""
    best = (-1.0, None)
    for year in sorted(set(years))[1:]:
        a, b = [p for y, p in zip(years, peaks) if y < year], [p for y, p in zip(years, peaks) if y >= year]
        score = (np.mean(a) - np.mean(b)) ** 2 * len(a) * len(b) / len(peaks)
        if score > best[0] * (1 + 1e-9) + 1e-12:
            best = (score, year)
    return best


def test_site_level_breaks(spark):
    sites = {"A": [(2013, 5), (2013, 6), (2014, 5), (2015, 50), (2015, 40), (2016, 45), (2017, 60)],
             "B": [(2013, 1), (2014, 0), (2015, 1), (2015, 0), (2016, 1)], "C": [(2013, 7), (2014, 7)],
             "D": [(2013, 7), (2013, 9)], "E": [(2013, 1), (2013, 3), (2014, 3), (2014, 1)], "F": [(2014, 0), (2016, 8)]}
    for factor in (1, 0.3):
        rows = [(s, y, p * factor) for s, x in sites.items() for y, p in x]
        got = {r.site_id: r for r in breaks.site_level_breaks(made_up(spark, rows)).collect()}
        assert set(got) == set("ABCEF")
        assert tuple(got["C"])[1:] == (2, None, None, None, 1.0)
        for site in "ABEF":
            years, peaks = zip(*sites[site])
            score, year = best_split(years, peaks)
            share = np.mean([best_split(years, p)[0] >= score * (1 - 1e-9) - 1e-12 for p in permutations(peaks)])
            r = got[site]
            assert (r.n_surveys, r.break_year) == (len(peaks), str(year))
            assert r.mean_before == pytest.approx(factor * np.mean([p for y, p in sites[site] if y < year]))
            assert r.mean_after == pytest.approx(factor * np.mean([p for y, p in sites[site] if y >= year]))
            assert abs(r.p_value - share) <= 0.01 + share / 10


def test_rearrangements_come_from_few_shuffles():
    class Counting:
        def __init__(self):
            self.random, self.values = np.random.default_rng(4), 0

        def permuted(self, x, axis):
            self.values += x.size
            return self.random.permuted(x, axis=axis)

    counts = np.random.default_rng(5).integers(0, 50, 60).astype(float)
    centred, starts = 60 * counts - counts.sum(), np.arange(0, 60, 12)
    single = np.random.default_rng(6).permuted(np.tile(centred, (40_000, 1)), axis=1)
    sums = np.add.reduceat(single, starts, axis=1).cumsum(axis=1)[:, :-1]
    best = (sums**2 * 60 / (starts[1:] * (60 - starts[1:]))).max(axis=1)
    for share in (0.02, 0.3):
        random = Counting()
        assert abs(breaks._share_reaching(centred, starts, np.quantile(best, 1 - share), random) - share) <= 0.01 + share / 10
        assert random.values == 2 * breaks.FACTORS * 60
