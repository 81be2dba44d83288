"""Streaming jobs: readings laid out as entry-ordered files arrive in two
deliveries; the job is run, stopped, and resumed on the second delivery.  The
final tables must equal the batch answer over all rows -- nothing lost, nothing
counted twice -- and every site must raise exactly one first-detection alert."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fieldcount.streaming import sessions
from tests.conftest import assert_same_rows, data_dir, duck


def deliver(df, landing: str, part: str, n_files: int) -> None:
    """Write ``df`` into ``landing`` as ``n_files`` files ordered by entry time."""
    (df.repartitionByRange(n_files, "loaded_at").sortWithinPartitions("loaded_at")
     .write.mode("overwrite").parquet(os.path.join(landing, part)))
    for name in sorted(os.listdir(os.path.join(landing, part))):
        if name.endswith(".parquet"):
            os.replace(os.path.join(landing, part, name), os.path.join(landing, f"{part}-{name}"))


@pytest.fixture(scope="module")
def deliveries(spark):
    folder = data_dir("odd")
    out = {}
    for table in ("counts", "sightings"):
        df = spark.read.parquet(os.path.join(folder, f"{table}.parquet"))
        cut = F.col("loaded_at") < F.lit("2017-01-01")
        first = df.filter(cut | F.col("loaded_at").isNull())
        second = df.filter(~cut)
        out[table] = (first, second)
    return folder, out


def run_twice(spark, deliveries, table, maintain):
    folder, parts = deliveries
    first, second = parts[table]
    landing = tempfile.mkdtemp(prefix=f"landing-{table}-")
    location = tempfile.mkdtemp(prefix=f"stream-{table}-")
    deliver(first, landing, "a", 3)
    maintain(spark, landing, location)
    deliver(second, landing, "b", 3)
    return maintain(spark, landing, location), folder


def test_entry_sessions_joined_by_late_rows(spark, deliveries):
    table, folder = run_twice(spark, deliveries, "counts", sessions.maintain_entry_days)
    assert_same_rows(sessions.entry_sessions(table.current()), duck(folder), sessions.ENTRY_SESSIONS_STREAM_SQL)
