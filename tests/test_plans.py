"""Plan shape and source round trips: the core jobs stay inside the JVM (no
Python evaluation), filters and column pruning reach the Parquet scan, and the
CSV readers return what the Parquet readers return."""

from __future__ import annotations

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from fieldcount.plans import analyses, facts, quality, selections
from fieldcount.sources import readers
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "PythonUDF")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    selections.site_abundance_summary, selections.site_presence_summary,
    selections.site_metric_selection, analyses.year_month_overview,
    analyses.survey_outliers, facts.survey_spine])
def test_core_jobs_have_no_python_nodes(spark, job):
    plan = physical(job(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_period_filter_and_pruning_reach_the_scan(spark):
    df = selections.site_abundance_summary(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    counts_scan = [line for line in plan.splitlines() if "counts.parquet" in line]
    assert counts_scan
    assert any("PushedFilters" in line and "record_id" in line for line in counts_scan)
    assert all("loaded_at" not in line and "obs_id" not in line for line in counts_scan)


def run_lines(df) -> list[str]:
    """Lines of the plan that ran, without the first drafts that it also prints."""
    lines, draft = [], None
    for line in physical(df).splitlines():
        indent = len(line) - len(line.lstrip(" :+-"))
        if draft is not None and indent >= draft:
            continue
        draft = indent if "== Initial Plan ==" in line else None
        lines.append(line)
    return lines


@pytest.mark.parametrize("job", [
    selections.site_abundance_summary, selections.site_presence_summary,
    selections.site_metric_selection, analyses.grid_cell_abundance, quality.unknown_site_surveys])
def test_readings_are_read_once_and_summed_by_site_before_the_site_join(spark, job):
    df = job(spark, data_dir("sf0.001"))
    joins = re.findall(r"Join \w+, \(site_id.*\n.*", df._jdf.queryExecution().optimizedPlan().toString())
    assert joins and all(re.search(r":- Aggregate \[site_id", j) for j in joins), joins
    df.collect()
    assert sum("FileScan" in line and "counts.parquet" in line for line in run_lines(df)) == 1


def test_windows_are_partitioned(spark):
    # The ranking windows are partitioned by year or site; the only global
    # ordering runs on range-partitioned rows with per-range offsets.
    plan = physical(analyses.rolling_three_year_mean(spark, data_dir("sf0.001")))
    assert "Window" in plan and "SinglePartition" not in plan


def test_abundance_and_presence_have_equal_rows_when_codes_are_unique(spark):
    from fieldcount.operators.facts import SurveyFacts
    inputs = readers.load_inputs(spark, data_dir("sf0.01"))
    unique_sites = inputs.sites.dropDuplicates(["site_id"])
    built = SurveyFacts(readers.SurveyInputs(unique_sites, inputs.survey_log, inputs.counts,
                                             inputs.sightings))
    assert built.abundance.count() == built.presence.count()


def test_csv_round_trip(spark):
    folder = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="csv-round-trip-")
    parquet = readers.load_inputs(spark, folder)
    for name in ("sites", "survey_log", "counts", "sightings"):
        df = getattr(parquet, name)
        if "loaded_at" in df.columns:
            df = df.withColumn("loaded_at", F.date_format("loaded_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
        (df.coalesce(1).write.option("header", True).option("nullValue", "")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(os.path.join(out, f"{name}_parts")))
        part = [p for p in os.listdir(os.path.join(out, f"{name}_parts")) if p.endswith(".csv")][0]
        os.replace(os.path.join(out, f"{name}_parts", part), os.path.join(out, f"{name}.csv"))
    from_csv = readers.load_inputs(spark, out)

    def norm(rows):
        # CSV cannot tell an empty text field from a missing one.
        return sorted((tuple(None if v == "" else v for v in r) for r in rows), key=repr)
    for name in ("sites", "survey_log", "counts", "sightings"):
        a = norm(getattr(parquet, name).drop("loaded_at").collect())
        b = norm(getattr(from_csv, name).drop("loaded_at").collect())
        assert a == b, name
    assert from_csv.counts.schema["loaded_at"].dataType.typeName() == "timestamp_ntz"
