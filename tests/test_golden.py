"""A hand-made fixture with worked-out answers.

The rows are invented for the test: five listed sites (one without a code),
readings with a repeated header line, NULL counts, a typed site that disagrees
with the key and a month outside July and August; a survey log with a repeated
row; sightings with an unreadable count.  The files use the legacy CSV headers
of older exports, so the CSV readers are exercised too."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fieldcount.operators import summaries as S
from fieldcount.operators.facts import SurveyFacts
from fieldcount.sources.readers import load_inputs

SITES = """SITEID,Name,lat,lon
AAAA,Alpha Flats,49.0,-123.0
BBBB,Bravo Bay,49.25,-123.25
CCCC,Charlie Spit,50.0,-125.5
DDDD,Delta Marsh,48.5,-124.0
,Unnamed,10.0,10.0
"""
COUNTS = """RecordID,ID,SiteID,counts.cleaned
AAAA2013715,1,AAAA,10
AAAA2013715,2,AAAA,30
AAAA2013715,3,AAAA,20
RecordID,NA,SiteID,0
AAAA2014720,4,XXXX,5
AAAA2014815,5,AAAA,100
BBBB2013715,6,BBBB,124
BBBB2013715,7,BBBB,NA
BBBB2014720,8,BBBB,NA
BBBB2014901,9,BBBB,7
BBBB2018701,10,BBBB,999
ZZZZ2015732,11,ZZZZ,1
"""
SURVEY_LOG = """X,RecordID,SiteID,SiteName
1,AAAA2013715,AAAA,Alpha Flats
2,AAAA2015718,AAAA,Alpha Flats
3,BBBB2014720,BBBB,Bravo Bay
4,CCCC2016716,CCCC,Charlie Spit
5,CCCC2016716,CCCC,Charlie Spit
"""
SIGHTINGS = """RecordID,SiteID,Count
AAAA2013715,AAAA,1
AAAA2013715,AAAA,2
AAAA2015718,AAAA,unk
BBBB2013715,BBBB,0
BBBB2014720,AAAA,4
DDDD2013715,DDDD,3
ZZZZ2015732,ZZZZ,2
"""


@pytest.fixture(scope="module")
def golden(spark):
    folder = tempfile.mkdtemp(prefix="golden-")
    for name, text in (("sites", SITES), ("counts", COUNTS), ("survey_log", SURVEY_LOG),
                       ("sightings", SIGHTINGS)):
        with open(os.path.join(folder, f"{name}.csv"), "w") as fh:
            fh.write(text)
    return SurveyFacts(load_inputs(spark, folder))


def by_key(rows, key):
    return {r[key]: r for r in rows}


def test_abundance_and_presence_rows(golden):
    ab = golden.abundance.collect()
    pr = golden.presence.collect()
    assert len(ab) == 11 and len(pr) == 11
    got = sorted((r.record_id, r.max_count, r.avg_count, r.sd_count, r.total_count, r.n_readings)
                 for r in ab)
    assert got == sorted([
        ("AAAA2013715", 30, 20, 10, 60, 3), ("AAAA2014720", 5, 5, None, 5, 1),
        ("AAAA2014815", 100, 100, None, 100, 1), ("AAAA2015718", 0, 0, None, 0, None),
        ("BBBB2013715", 124, 124, None, 124, 1), ("BBBB2014720", 0, 0, None, 0, None),
        ("BBBB2014901", 7, 7, None, 7, 1), ("BBBB2018701", 999, 999, None, 999, 1),
        ("CCCC2016716", 0, 0, None, 0, None), ("CCCC2016716", 0, 0, None, 0, None),
        ("ZZZZ2015732", 1, 1, None, 1, 1)])
    assert by_key(ab, "record_id")["AAAA2014720"].site_id == "AAAA"
    assert by_key(ab, "record_id")["BBBB2014901"].month_name == "August"
    det = sorted((r.record_id, r.detected, r.sighting_count) for r in pr)
    assert det == sorted([
        ("AAAA2013715", 1, 1.5), ("AAAA2014720", 0, 0), ("AAAA2014815", 0, 0),
        ("AAAA2015718", 1, 0), ("BBBB2013715", 1, 0), ("BBBB2014720", 0, 0),
        ("BBBB2014901", 0, 0), ("BBBB2018701", 0, 0), ("CCCC2016716", 0, 0),
        ("CCCC2016716", 0, 0), ("ZZZZ2015732", 1, 2)])
    zzzz = by_key(pr, "record_id")["ZZZZ2015732"]
    assert zzzz.survey_date is None and zzzz.latitude is None


def test_default_site_summaries(golden):
    ab = by_key(S.site_abundance(S.filter_period(golden.abundance, S.DEFAULT_YEARS,
                                                 S.DEFAULT_MONTHS)).collect(), "site_id")
    assert set(ab) == {"AAAA", "BBBB", "CCCC", "ZZZZ"}
    assert (ab["AAAA"].n_counts, ab["AAAA"].sum_count, ab["AAAA"].mean_count,
            ab["AAAA"].prop_count) == (3, 35, 11.67, 21.88)
    assert (ab["BBBB"].n_counts, ab["BBBB"].sum_count, ab["BBBB"].mean_count,
            ab["BBBB"].prop_count) == (2, 124, 62, 77.5)
    assert (ab["CCCC"].n_counts, ab["CCCC"].sum_count, ab["CCCC"].prop_count) == (2, 0, 0)
    assert ab["ZZZZ"].prop_count == 0.62 and ab["ZZZZ"].latitude is None
    pr = by_key(S.site_presence(S.filter_period(golden.presence, S.DEFAULT_YEARS,
                                                S.DEFAULT_MONTHS)).collect(), "site_id")
    assert (pr["AAAA"].total_observed, pr["AAAA"].mean_observed, pr["AAAA"].n_obs,
            pr["AAAA"].n_days, pr["AAAA"].probs) == (1.5, 0.5, 2, 3, 0.667)
    assert (pr["BBBB"].n_obs, pr["BBBB"].n_days, pr["BBBB"].probs) == (1, 2, 0.5)
    assert (pr["CCCC"].n_obs, pr["CCCC"].probs) == (0, 0)
    assert (pr["ZZZZ"].total_observed, pr["ZZZZ"].probs) == (2, 1)


def test_other_selections(golden):
    aug = by_key(S.site_abundance(S.filter_period(golden.abundance, S.DEFAULT_YEARS,
                                                  ["August"])).collect(), "site_id")
    assert {k: (r.sum_count, r.prop_count) for k, r in aug.items()} == {
        "AAAA": (100, 93.46), "BBBB": (7, 6.54)}
    y2016 = S.site_abundance(S.filter_period(golden.abundance, ["2016"], ["July"])).collect()
    assert [(r.site_id, r.sum_count, r.prop_count) for r in y2016] == [("CCCC", 0, None)]
    empty = S.site_abundance(S.filter_period(golden.abundance, [], ["July"]))
    assert empty.count() == 0 and "prop_count" in empty.columns
    no_fill = SurveyFacts(golden.inputs, zero_fill=False)
    nf = by_key(S.site_abundance(S.filter_period(no_fill.abundance, S.DEFAULT_YEARS,
                                                 S.DEFAULT_MONTHS), rounded=False,
                                 percent=False).collect(), "site_id")
    assert {k: r.n_counts for k, r in nf.items()} == {"AAAA": 2, "BBBB": 1, "ZZZZ": 1}
    assert nf["AAAA"].mean_count == 17.5


def test_unknown_metric_is_rejected():
    with pytest.raises(ValueError):
        S.resolve_metric("abundance", "probs")
    with pytest.raises(ValueError):
        S.resolve_metric("abundance", "sum_count + 1")
    assert S.resolve_metric("presence", None) == "probs"


def test_parse_count_rules(spark):
    from fieldcount.functions.keys import parse_count
    texts = [" 2", "2 ", "1e0", "0.5", "NA", "", "unk", "NaN", "Infinity", "1d", "0x10", None, "-3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_count(F.col("t")).alias("v")).collect()]
    assert got == [2.0, 2.0, 1.0, 0.5, None, None, None, None, None, None, None, None, -3.0]
