"""Scans of the raw survey exports.

Exports arrive as Parquet tables or as CSV files.  Columns are always found by
name, never by position, so extra columns or a different column order do not
matter; only the columns a job needs are selected, which lets Spark prune the
rest at the scan.  CSV exports may carry the legacy headers of older
exports (``SITEID``, ``RecordID``, ``counts.cleaned`` ...); they are mapped to
the canonical names on entry.  Numbers in CSV text that are not numbers (such as
``NA``) become NULL instead of failing the job.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SITES_SCHEMA = StructType([
    StructField("site_id", StringType()),
    StructField("site_name", StringType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
])

SURVEY_LOG_SCHEMA = StructType([
    StructField("x", LongType()),
    StructField("record_id", StringType()),
    StructField("site_id", StringType()),
    StructField("site_name", StringType()),
])

COUNTS_SCHEMA = StructType([
    StructField("record_id", StringType()),
    StructField("obs_id", LongType()),
    StructField("site_id", StringType()),
    StructField("count", DoubleType()),
    StructField("loaded_at", TimestampNTZType()),
])

# The typed falcon count stays text: it is parsed by the operators, which keep
# the raw value for quality reports.
SIGHTINGS_SCHEMA = StructType([
    StructField("record_id", StringType()),
    StructField("site_id", StringType()),
    StructField("count", StringType()),
    StructField("loaded_at", TimestampNTZType()),
])

# Legacy CSV headers of older exports, mapped to canonical names.
LEGACY_HEADERS = {
    "SITEID": "site_id",
    "Name": "site_name",
    "lat": "latitude",
    "lon": "longitude",
    "X": "x",
    "RecordID": "record_id",
    "SiteID": "site_id",
    "SiteName": "site_name",
    "ID": "obs_id",
    "counts.cleaned": "count",
    "Count": "count",
}


def _is_csv(path: str) -> bool:
    return path.rstrip("/").lower().endswith(".csv")


def _read(spark: SparkSession, path: str, schema: StructType,
          columns: list[str] | None) -> DataFrame:
    wanted = [f for f in schema.fields if columns is None or f.name in columns]
    if not _is_csv(path):
        df = spark.read.parquet(path)
        present = set(df.columns)
        return df.select(*[
            (F.col(f.name).cast(f.dataType) if f.name in present
             else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in wanted
        ])
    # CSV: everything is read as text, then renamed and converted by name.  'NA' means
    # missing in codes and names; typed counts keep it as text.  Numeric columns turn it
    # (and any non-number) into NULL on conversion.  Quoted values may hold line breaks.
    raw = spark.read.csv(path, header=True, inferSchema=False, escape='"', multiLine=True,
                         ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    by_name: dict[str, str] = {}
    for c in raw.columns:
        canonical = LEGACY_HEADERS.get(c, c)
        by_name.setdefault(canonical, c)
    out = []
    for f in wanted:
        src = by_name.get(f.name)
        if src is None:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        c = F.col(f"`{src}`")
        if f.name in CODES_AND_NAMES:
            c = F.when(c != "NA", c)
        out.append(_convert(c, f.dataType).alias(f.name))
    return raw.select(*out)


CODES_AND_NAMES = frozenset({"record_id", "site_id", "site_name"})


def _convert(c, dtype: DataType):
    if isinstance(dtype, StringType):
        return c
    if isinstance(dtype, DoubleType):
        d = F.trim(c).try_cast("double")
        return F.when(~F.isnan(d), d)
    if isinstance(dtype, LongType):
        return F.trim(c).try_cast("bigint")
    return c.try_cast(dtype)


def read_sites(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Site list: one row per listing of a site code with name and coordinates."""
    return _read(spark, path, SITES_SCHEMA, columns)


def read_survey_log(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Log of surveys carried out, one row per logged survey."""
    return _read(spark, path, SURVEY_LOG_SCHEMA, columns)


def read_counts(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Shorebird count readings, several per survey."""
    return _read(spark, path, COUNTS_SCHEMA, columns)


def read_sightings(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Falcon sightings, with the count kept as typed text."""
    return _read(spark, path, SIGHTINGS_SCHEMA, columns)


@dataclass(frozen=True)
class SurveyInputs:
    """The four raw inputs of the survey database."""

    sites: DataFrame
    survey_log: DataFrame
    counts: DataFrame
    sightings: DataFrame


def _exists(path: str) -> bool:
    """Whether a file or folder exists, on the local disk or on storage that Spark reaches."""
    if "://" not in path:
        return os.path.exists(path)
    context = SparkSession.active().sparkContext
    remote = context._jvm.org.apache.hadoop.fs.Path(path)
    return remote.getFileSystem(context._jsc.hadoopConfiguration()).exists(remote)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder of exports (Parquet preferred)."""
    parquet = os.path.join(data_dir, f"{name}.parquet")
    csv = os.path.join(data_dir, f"{name}.csv")
    if not _exists(parquet) and _exists(csv):
        return csv
    return parquet


class FolderInputs:
    """The exports found in one folder, each opened when it is first used."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._data_dir = spark, data_dir

    @cached_property
    def sites(self) -> DataFrame:
        return read_sites(self._spark, table_path(self._data_dir, "sites"))

    @cached_property
    def survey_log(self) -> DataFrame:
        return read_survey_log(self._spark, table_path(self._data_dir, "survey_log"))

    @cached_property
    def counts(self) -> DataFrame:
        return read_counts(self._spark, table_path(self._data_dir, "counts"))

    @cached_property
    def sightings(self) -> DataFrame:
        return read_sightings(self._spark, table_path(self._data_dir, "sightings"))


def load_inputs(spark: SparkSession, data_dir: str) -> FolderInputs:
    """The exports in ``data_dir``; tables that a job does not use may be absent."""
    return FolderInputs(spark, data_dir)
