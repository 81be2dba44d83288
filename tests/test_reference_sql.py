"""Every job that has reference SQL returns the same rows as that SQL run by
DuckDB over the same tables, on a small scale and on the copy with odd rows
(NULLs, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from fieldcount.plans import analyses, curation, facts, geography, models, quality, selections
from tests.conftest import assert_same_rows, data_dir, duck

MODULES = (curation, facts, selections, geography, quality, analyses, models)
CASES = [
    (m, name[: -len("_SQL")].lower())
    for m in MODULES
    for name in dir(m)
    if name.endswith("_SQL") and not name.startswith("_")
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize("module,job", CASES, ids=[j for _, j in CASES])
def test_job_matches_reference_sql(spark, folder, module, job):
    con = duck(folder)
    df = getattr(module, job)(spark, folder)
    assert_same_rows(df, con, getattr(module, f"{job.upper()}_SQL"))


CORE_JOBS = [(facts, "abundance_fact"), (facts, "presence_fact"),
             (selections, "site_abundance_summary"), (selections, "site_presence_summary"),
             (quality, "input_quality_summary")]


@pytest.mark.parametrize("module,job", CORE_JOBS, ids=[j for _, j in CORE_JOBS])
def test_core_jobs_match_reference_sql_at_larger_scale(spark, module, job):
    folder = data_dir("sf0.01")
    assert_same_rows(getattr(module, job)(spark, folder), duck(folder),
                     getattr(module, f"{job.upper()}_SQL"))
