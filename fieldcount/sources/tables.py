"""Where written tables live, and how they are written and read back.

Jobs that persist results write Parquet tables under a shared folder that every
executor can reach.  The folder is taken from the session: ``fieldcount.output.dir``
when set, otherwise a ``fieldcount`` folder inside ``spark.checkpoint.dir``.  Tables
are always written in overwrite mode, so rerunning a job replaces its output
instead of appending to it, and reading a written table back cuts the lineage of
the plan that produced it.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

OUTPUT_DIR_CONF = "fieldcount.output.dir"


def output_root(spark: SparkSession) -> str:
    """Shared folder for written tables (see module docstring)."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if not ckpt:
        ckpt = spark.sparkContext.getCheckpointDir()
    if not ckpt:
        raise RuntimeError(
            "No shared output folder: set spark.checkpoint.dir or "
            f"{OUTPUT_DIR_CONF} on the session")
    return ckpt.rstrip("/") + "/fieldcount"


def table_location(spark: SparkSession, *parts: str) -> str:
    """Path of a named table under the output root."""
    return "/".join([output_root(spark), *parts])


def source_tag(source: str) -> str:
    """A short, stable name for a folder of inputs, so that results of different inputs
    never share a table.  A local path counts as absolute; a URI is taken as it is."""
    full = source if "://" in source else os.path.abspath(source)
    return hashlib.sha256(full.rstrip("/").encode()).hexdigest()[:16]


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing whatever was there.

    A partitioned table is rebalanced on its partition columns first: adaptive
    execution groups each partition's rows into advisory-size tasks, splitting a
    large partition (such as a busy month) and merging small ones, so each
    folder gets a few right-sized files instead of one file per upstream task."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a written table back.  With ``schema``, partition columns keep their
    declared types (a year folder stays text instead of being inferred as int)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
