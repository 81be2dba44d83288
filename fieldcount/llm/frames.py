"""Small helpers for plans over document tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of df has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def without(df: DataFrame, *names: str) -> DataFrame:
    """df without the columns that a result is about to add under the same names."""
    gone = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in gone])


def shared_folder(spark: SparkSession) -> str:
    """The folder of spark.checkpoint.dir, which the driver and all executors share."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return folder.rstrip("/")


def written(df: DataFrame, rows_per_file: int = 0) -> DataFrame:
    """df written once as a table in the shared folder and read back, so that several
    readers see the same rows and a lost executor costs no recomputation.

    Parquet files are written and read many rows at a time; where single rows are very large,
    ``rows_per_file`` keeps what a task holds small.  With 0, files have no such limit."""
    path = f"{shared_folder(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _id_ranges(docs: DataFrame, id_col: str, text_col: str, most_bytes: int) -> DataFrame:
    """(first, bytes): ranges of ids with about ``most_bytes`` of text at most, or one document."""
    sizes = docs.select(F.coalesce(F.col(id_col).cast("double"), F.lit(float("inf"))).alias("id"),
                        F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)).cast("long").alias("bytes"))

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                size = batch["bytes"].to_numpy()
                _, starts = np.unique((np.cumsum(size) - size) // most_bytes, return_index=True)
                yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(starts)), pa.array(np.add.reduceat(size, starts))],
                                                 names=["first", "bytes"])

    return sizes.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(ranges, "first double, bytes long")


def with_chunks(docs: DataFrame, name: str, id_col: str, text_col: str, chunk_bytes: int) -> tuple[DataFrame, int]:
    """Add column ``name``: the number of the document's range of ids.  Ranges follow
    id order and hold about ``chunk_bytes`` of text each, or one longer document; documents
    that share an id stay together.  The driver adds up the sizes of finer ranges, a few for
    each chunk and one for each batch of rows.  A missing id counts as the largest.  Also
    returns the total size of the texts in bytes."""
    ranges = _id_ranges(docs, id_col, text_col, max(chunk_bytes // 8, 1)).toArrow().sort_by("first")
    first, size = ranges["first"].to_numpy(), ranges["bytes"].to_numpy()
    total = int(size.sum())
    n = total // chunk_bytes + 1
    # A range goes to the chunk in whose equal part of all bytes it begins.
    chunk = (np.cumsum(size) - size) // (total / n) if total else np.zeros(len(size))
    borders = np.unique(first[1:][np.diff(chunk) > 0])

    @F.pandas_udf("int")
    def chunk_of(ids: pd.Series) -> pd.Series:
        at = np.searchsorted(borders, ids.to_numpy(dtype="float64", na_value=np.inf), side="right")
        return pd.Series(at.astype("int32"))

    return docs.withColumn(name, chunk_of(F.col(id_col).cast("double"))), total
