"""Exports as users deliver them: CSV quirks, missing tables, several folders."""

from __future__ import annotations

from fieldcount.plans import facts, selections
from fieldcount.sources import readers
from fieldcount.sources.tables import source_tag
from tests.conftest import data_dir


def test_csv_with_line_breaks_and_missing_codes(spark, tmp_path):
    # Made-up site list with a line break inside a name and an NA code.
    (tmp_path / "sites.csv").write_text(
        'site_id,site_name,latitude,longitude\nAAAA,"North\nspit",49.5,-123.5\nNA,Nowhere,NA,NA\n')
    (tmp_path / "sightings.csv").write_text("record_id,site_id,count\nAAAA2015718,AAAA,NA\n")
    inputs = readers.load_inputs(spark, str(tmp_path))
    rows = {r.site_name: r for r in inputs.sites.collect()}
    assert rows["North\nspit"].latitude == 49.5
    assert rows["Nowhere"].site_id is None and rows["Nowhere"].latitude is None
    assert [r["count"] for r in inputs.sightings.collect()] == ["NA"]


def test_results_of_two_folders_live_side_by_side(spark):
    small, odd = data_dir("sf0.001"), data_dir("odd")
    first = facts.clean_sites(spark, small)
    n = first.count()
    facts.clean_sites(spark, odd)
    assert first.count() == n


def test_source_tags_follow_the_full_address():
    assert source_tag("s3a://bucket/x/") == source_tag("s3a://bucket/x") != source_tag("bucket/x")


def test_presence_markers_have_every_metric_once(spark):
    rows = selections.site_presence_markers(spark, data_dir("sf0.001")).collect()
    assert {r.metric for r in rows} == {"probs", "total_observed", "mean_observed"}
    assert len(rows) % 3 == 0 and all(r.latitude is not None for r in rows)
    assert all(r.label.startswith(f"Site:  {r.site_id} <br/> ") for r in rows)
