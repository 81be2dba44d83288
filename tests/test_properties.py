"""Laws the jobs must obey whatever the data, checked on the test tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fieldcount.operators import geo
from fieldcount.plans import facts, geography, selections
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_presence_bounds(spark, folder):
    rows = selections.site_presence_summary(spark, folder).collect()
    assert rows
    assert all(0 <= r.probs <= 1 and r.n_obs <= r.n_days for r in rows)


def test_unrounded_shares_sum_to_one(spark, folder):
    rows = selections.site_abundance_unrounded(spark, folder).collect()
    assert math.isclose(sum(r.prop_count for r in rows), 1.0, rel_tol=1e-9)


def test_zero_fill_keeps_sums(spark, folder):
    a = {(r.site_id, r.latitude, r.longitude): r
         for r in selections.site_abundance_unrounded(spark, folder).collect()}
    b = {(r.site_id, r.latitude, r.longitude): r
         for r in selections.site_abundance_without_zero_fill(spark, folder).collect()}
    for k, r in b.items():
        assert a[k].sum_count == r.sum_count and a[k].n_counts >= r.n_counts


def test_pareto_share_rises_to_one(spark, folder):
    rows = sorted(selections.site_pareto_share(spark, folder).collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    shares = [r.cum_share for r in rows]
    assert all(a <= b + 1e-12 for a, b in zip(shares, shares[1:]))
    assert math.isclose(shares[-1], 1.0, rel_tol=1e-9)
    sums = [r.sum_count for r in rows]
    assert sums == sorted(sums, reverse=True)


def test_result_independent_of_partitions(spark, folder):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(selections.site_abundance_summary(spark, folder).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = sorted(selections.site_abundance_summary(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_scaled_values_and_legends(spark, folder):
    rows = selections.metric_scaled_values(spark, folder).collect()
    vals = [r.value for r in rows if r.value is not None]
    lo, hi = min(vals), max(vals)
    for r in rows:
        assert 0 <= r.scaled <= 1
        if r.value == lo:
            assert r.scaled == 0
        if r.value == hi:
            assert r.scaled == 1
    ticks = selections.metric_legend_continuous(spark, folder).collect()
    assert ticks and all(0 <= t.position <= 1 + 1e-9 for t in ticks)
    legend = selections.metric_legend_bins(spark, folder).orderBy("bin").collect()
    n_values = selections.site_abundance_summary(spark, folder).count()
    assert sum(r.n_sites for r in legend) == n_values
    assert all(a.upper == b.lower for a, b in zip(legend, legend[1:]))


def test_kmeans_fixed_point(spark, folder):
    rows = geography.site_kmeans_regions(spark, folder).collect()
    centres = {r.region: (r.center_latitude, r.center_longitude) for r in rows}
    assert sorted(centres) == list(range(len(centres))) and len(centres) == 8
    for k, (clat, clon) in centres.items():
        members = [r for r in rows if r.region == k]
        assert abs(sum(r.latitude for r in members) / len(members) - clat) < 1e-6
        assert abs(sum(r.longitude for r in members) / len(members) - clon) < 1e-6
    for r in rows:
        d = {k: (r.latitude - c[0]) ** 2 + (r.longitude - c[1]) ** 2 for k, c in centres.items()}
        assert d[r.region] <= min(d.values()) + 1e-9
    sse = sum((r.latitude - r.center_latitude) ** 2 + (r.longitude - r.center_longitude) ** 2
              for r in rows)
    assert sse <= 1.5 * _best_random_start_sse([(r.latitude, r.longitude) for r in rows], 8)


def _best_random_start_sse(points, k, starts=10, iters=300):
    """Plain Lloyd iterations from ten random starts (brute force for the test)."""
    import numpy as np
    x = np.array(points)
    rng = np.random.default_rng(7)
    best = np.inf
    for _ in range(starts):
        c = x[rng.choice(len(x), k, replace=False)]
        for _ in range(iters):
            lab = ((x[:, None, :] - c[None, :, :]) ** 2).sum(-1).argmin(1)
            new = np.array([x[lab == j].mean(0) if (lab == j).any() else c[j] for j in range(k)])
            if np.allclose(new, c):
                break
            c = new
        best = min(best, ((x - c[lab]) ** 2).sum())
    return best


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin((math.radians(b[1]) - math.radians(a[1])) / 2) ** 2)
    return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(h)))


def test_proximity_groups_match_brute_force(spark):
    # Made-up site list: a chain of three sites about 1.5 km apart, a pair that
    # is 2.5 km apart (not linked), a code listed twice, and a lower-case code.
    rows = [("AAAA", "a", 49.0, -123.0), ("BBBB", "b", 49.0135, -123.0),
            ("CCCC", "c", 49.027, -123.0), ("DDDD", "d", 50.0, -124.0),
            ("EEEE", "e", 50.0225, -124.0), ("AAAA", "a2", 49.0, -123.0),
            ("aaaa", "lower", 49.001, -123.001), ("FFFF", None, None, -120.0)]
    sites = spark.createDataFrame(rows, "site_id string, site_name string, latitude double, longitude double")
    groups = {r.site_id: (r.group_id, r.group_size)
              for r in geo.proximity_groups(geo.site_locations(sites)).collect()}
    locs = {(r[0], r[2], r[3]) for r in rows if r[2] is not None and r[3] is not None}
    codes = sorted({c for c, _, _ in locs})
    parent = {c: c for c in codes}

    def find(c):
        while parent[c] != c:
            c = parent[c]
        return c
    for a in locs:
        for b in locs:
            if a[0] != b[0] and _haversine(a[1:], b[1:]) <= 2.0:
                ra, rb = find(a[0]), find(b[0])
                parent[max(ra, rb)] = min(ra, rb)
    expected = {}
    for c in codes:
        members = [m for m in codes if find(m) == find(c)]
        expected[c] = (min(members), len(members))
    assert groups == expected
    pairs = {(r.site_a, r.site_b): r.distance_km
             for r in geo.nearby_pairs(geo.site_locations(sites)).collect()}
    brute = {}
    for a in locs:
        for b in locs:
            d = _haversine(a[1:], b[1:])
            if a[0] < b[0] and d <= 2.0:
                brute[(a[0], b[0])] = min(d, brute.get((a[0], b[0]), d))
    assert pairs.keys() == brute.keys() and ("AAAA", "BBBB") in pairs
    assert all(math.isclose(pairs[k], brute[k], rel_tol=1e-9) for k in brute)


def test_survey_facts_build_rerun_replaces(spark, folder):
    first = sorted(facts.survey_facts_build(spark, folder).collect())
    second = sorted(facts.survey_facts_build(spark, folder).collect())
    assert first == second
    n_abundance = facts.abundance_fact(spark, folder).count()
    assert sum(r.n_rows for r in first if r.fact == "abundance") == n_abundance


def test_incremental_merge_is_idempotent(spark, folder):
    from datetime import datetime
    from fieldcount.operators.facts import SurveyFacts
    from fieldcount.sources.readers import load_inputs
    inputs = load_inputs(spark, folder)
    early = selections.entered_before(datetime(2018, 1, 1))
    base = SurveyFacts(inputs, readings_filter=early).abundance
    full = SurveyFacts(inputs)
    once = selections.merge_late_readings(base, inputs.counts.filter(~early), full)
    twice = selections.merge_late_readings(once, inputs.counts.filter(~early), full)
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(full.abundance.collect())


def test_facts_equal_a_build_by_anti_join_and_union(spark):
    from fieldcount.operators.clean import clean_sites, usable_readings
    from fieldcount.operators.facts import (ABUNDANCE_COLUMNS, SurveyFacts, attach_sites, missing_surveys,
                                            presence_from_abundance, sighting_stats, survey_stats,
                                            with_calendar)
    from fieldcount.sources.readers import load_inputs
    from collections import Counter

    def rows(df):
        return Counter(tuple(r) for r in df.collect())

    inputs = load_inputs(spark, data_dir("odd"))
    sites, stats = clean_sites(inputs.sites), survey_stats(usable_readings(inputs.counts))
    zeros = missing_surveys(inputs.survey_log, stats).selectExpr(
        "record_id", "site_id", "0D max_count", "0D avg_count", "CAST(NULL AS DOUBLE) sd_count",
        "0D total_count", "CAST(NULL AS BIGINT) n_readings")

    def fact(df):
        return attach_sites(with_calendar(df), sites).select(*ABUNDANCE_COLUMNS)
    built, abundance = SurveyFacts(inputs), fact(stats.unionByName(zeros))
    assert rows(built.abundance) == rows(abundance)
    assert rows(built.presence) == rows(
        presence_from_abundance(abundance, sighting_stats(inputs.sightings), sites))
    assert rows(SurveyFacts(inputs, zero_fill=False).abundance) == rows(fact(stats))


def test_grouped_positions_and_dense_rank_match_brute_force(spark):
    from fieldcount.operators.ordering import dense_rank_within, with_positions
    # Made-up rows: three groups (one NULL) with ties, spread over many ranges.
    rows = [(g, f"s{i:03d}", float((i * 37) % 11)) for i, g in
            enumerate(["2013"] * 40 + ["2014"] * 25 + [None] * 6)]
    df = spark.createDataFrame(rows, "year string, site string, total double")
    ranked = {(r.year, r.site): r.rank for r in
              dense_rank_within(df, ["year"], "total", "rank").collect()}
    positioned = {(r.year, r.site): (r.position, r.running) for r in
                  with_positions(df, [F.col("total").desc(), F.col("site")], "total",
                                 group_by=["year"], n_ranges=7).collect()}
    for g in ("2013", "2014", None):
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))
        distinct = sorted({r[2] for r in members}, reverse=True)
        running = 0.0
        for pos, (_, site, total) in enumerate(members, start=1):
            running += total
            assert ranked[(g, site)] == distinct.index(total) + 1
            assert positioned[(g, site)] == (pos, running)


def test_late_data_restatement_matches_two_summaries(spark):
    import os
    from tests.conftest import duck
    folder = data_dir("sf0.01")
    got = {(r.site_id, r.latitude, r.longitude): r
           for r in selections.late_data_restatement(spark, folder).collect()}
    after = duck(folder)
    before = duck(folder)
    before.execute(
        "CREATE OR REPLACE VIEW counts AS SELECT * FROM read_parquet("
        f"'{os.path.join(folder, 'counts.parquet')}') "
        "WHERE loaded_at IS NULL OR loaded_at < TIMESTAMP '2018-01-01 00:00:00'")

    def summary(con):
        return {(r[0], r[1], r[2]): (r[3], r[4])
                for r in con.execute(selections.SITE_ABUNDANCE_UNROUNDED_SQL).fetchall()}
    b, a = summary(before), summary(after)
    assert set(got) == set(a) | set(b)
    for k, r in got.items():
        assert (r.n_counts_before, r.sum_count_before) == b.get(k, (None, None))
        assert (r.n_counts_after, r.sum_count_after) == a.get(k, (None, None))
        assert r.changed == (b.get(k) != a.get(k))
    assert any(r.changed for r in got.values())


def test_cutoff_ignores_session_time_zone(spark):
    from datetime import datetime
    from fieldcount.sources.readers import read_counts
    counts = read_counts(spark, data_dir("sf0.01") + "/counts.parquet")
    early = selections.entered_before(datetime(2018, 1, 1))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        n_utc = counts.filter(early).count()
        spark.conf.set("spark.sql.session.timeZone", "America/Vancouver")
        n_local = counts.filter(early).count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert n_utc == n_local


def test_partitioned_fact_tables_have_few_files_per_folder(spark, folder):
    import os
    from fieldcount.sources.tables import source_tag, table_location
    facts.survey_facts_build(spark, folder)
    root = table_location(spark, "survey_facts", "abundance", source_tag(folder))
    folders = [d for d, _, files in os.walk(root) if any(f.endswith(".parquet") for f in files)]
    assert folders and all("month_name=" in d for d in folders)
    for d in folders:
        assert len([f for f in os.listdir(d) if f.endswith(".parquet")]) <= 2, d


def test_connected_groups_converge_on_a_long_chain(spark):
    # Made-up graph: a 300-node chain, a separate pair and an isolated node.
    ids = [f"n{i:03d}" for i in range(300)] + ["p1", "p2", "zz"]
    nodes = spark.createDataFrame([(i,) for i in ids], "id string")
    edges = spark.createDataFrame(
        [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(299)] + [("p2", "p1")], "src string, dst string")
    got = {r.id: r.group_id for r in geo.connected_groups(nodes, edges).collect()}
    assert all(got[f"n{i:03d}"] == "n000" for i in range(300))
    assert got["p1"] == got["p2"] == "p1" and got["zz"] == "zz"
