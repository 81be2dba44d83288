"""A training corpus from raw documents, in five stages.

Each stage takes (spark, documents, folder of tables) and works on all that the one before
has kept.  Results are written in between, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcount.llm.decontamination import decontaminate
from fieldcount.llm.frames import written
from fieldcount.llm.near_duplicates import drop_near_duplicates
from fieldcount.llm.packing import TOKENIZER, pack_documents
from fieldcount.llm.quality_rules import judge_quality
from fieldcount.llm.repeated_windows import remove_repeated_windows


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return judge_quality(docs).filter("kept").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has, and drop documents left without text."""
    cut = remove_repeated_windows(docs).filter("n_removed < n_words")
    return _with_length(cut.select(*docs.columns))


def cut_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of the benchmark."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _with_length(decontaminate(docs, benchmark).select(*docs.columns))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise and pack.  The tokenizer is read from the folder TOKENIZER_DIR names."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("benchmark text", cut_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder))
    return docs
