"""Shared fixtures: a local Spark session, the test tables and a comparison of a
Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("sites", "survey_log", "counts", "sightings")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    """Folder of one scale ('sf0.001', 'sf0.01', 'sf0.1') or of the copy with odd
    rows ('odd'), all inside TEST_DATA_DIR."""
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="fieldcount-test-")
    session = (SparkSession.builder.master("local[4]")
               .appName("fieldcount-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("fieldcount.output.dir", os.path.join(scratch, "tables"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set("fieldcount.output.dir", os.path.join(scratch, "tables"))
    yield session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_df, con, sql, columns=None):
    """The Spark result and the SQL result hold the same multiset of rows (floats
    compared to 9 significant digits) under the same column names."""
    res = con.execute(sql)
    sql_cols = [d[0] for d in res.description]
    got_cols = spark_df.columns
    assert got_cols == sql_cols, (got_cols, sql_cols)
    expected = Counter(tuple(_norm(v) for v in r) for r in res.fetchall())
    got = Counter(rows_of_spark(spark_df))
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
