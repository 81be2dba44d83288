"""Removal of long byte strings that occur more than once in a corpus.

A string of 400 bytes is repeated if it also starts anywhere else.  Comparing the strings
of all positions would move many times the corpus, so a first pass settles most of them:
each string is represented by its smallest 32-byte hash, which equal strings share.  Few
distinct hashes represent a whole corpus, and where one occurs once, none of its strings
is repeated.  A second pass compares the hashes of the strings that are left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from fieldcount.llm.frames import free_name, with_chunks, without
from fieldcount.llm.hash_exchange import Buckets
from fieldcount.llm.text_arrays import BLOCK, Texts, covered, window_hashes

STRING_BYTES = 400
GRAM_BYTES = 32
CHUNK_BYTES = 2 << 20
BUCKET_BYTES = 24 << 20


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    n = len(values) - width + 1
    out = np.empty(n, values.dtype)
    block = max(BLOCK, 4 * width)
    for first in range(0, n, block):
        least, reach = values[first:first + block + width - 1], 1
        while reach < width:
            step = min(reach, width - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        out[first:first + block] = least
    return out


def _heads(values: np.ndarray) -> np.ndarray:
    """Where runs of equal neighbours begin."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)


def _distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    ordered = np.sort(values)
    return ordered[_heads(ordered)]


def _strings(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where strings of ``size`` bytes inside one text start, the smallest gram hash of
    each, and the hashes of the few grams low enough to be the smallest near their place."""
    gram = min(GRAM_BYTES, size)
    if len(texts.data) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    width = size - gram + 1
    grams = window_hashes(texts.data, gram)
    smallest = sliding_minimum(grams, width)
    # A gram lies in strings that start in its own stretch of ``width`` places or the one before.
    highest = np.pad(np.maximum.reduceat(smallest, np.arange(0, len(smallest), width)), 1)
    low = grams[grams <= np.repeat(np.maximum(highest[:-1], highest[1:]), width)[:len(grams)]]
    room = np.maximum(np.diff(texts.offsets) - size + 1, 0)
    starts = np.repeat(texts.offsets[:-1] - np.cumsum(room) + room, room) + np.arange(room.sum())
    return starts, smallest[starts], low


def _often(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which of the ascending distinct ``values`` occur at least twice in ``among``."""
    if not len(values):
        return np.zeros(0, dtype=bool)
    likely = np.zeros(1 << 20, dtype=bool)
    likely[values & np.uint64((1 << 20) - 1)] = True
    rest = among[likely[among & np.uint64((1 << 20) - 1)]]
    at = np.minimum(np.searchsorted(values, rest), len(values) - 1)
    return np.bincount(at[values[at] == rest], minlength=len(values)) > 1


def remove_repeated_bytes(docs: DataFrame, *, size: int = STRING_BYTES, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``docs`` with the text as bytes without repeated strings, plus ``n_bytes``,
    ``n_removed`` and ``n_spans`` (removed runs).

    A byte goes if a string of ``size`` bytes that covers it also starts elsewhere, in
    another document or in the same one, overlaps included.  No occurrence is spared.
    Strings never cross documents and are judged on the input.  The result is binary, as a
    cut can fall inside a character.  A missing text counts as empty.  Input columns with
    the names of added ones are replaced.
    """
    docs = without(docs, "n_bytes", "n_removed", "n_spans")
    chunk = free_name(docs, "chunk")
    schema = StructType([f if f.name != text_col else type(f)(text_col, BinaryType()) for f in docs.schema.fields])
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, LongType())
    chunked, total = with_chunks(docs, chunk, id_col, text_col, CHUNK_BYTES)
    few, many = Buckets(total // (50 * BUCKET_BYTES) + 1), Buckets(total // BUCKET_BYTES + 1)

    def texts_of(table: pa.Table) -> tuple[pa.Table, Texts]:
        table = table.sort_by([(id_col, "ascending"), (text_col, "ascending")])
        return table, Texts.from_arrow(table[text_col])

    def post_grams(table: pa.Table) -> pa.Table:
        _, smallest, _ = _strings(texts_of(table)[1], size)
        return few.post(table[chunk][0].as_py(), _distinct(smallest[_heads(smallest)]))

    def suspects(texts: Texts, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the strings whose smallest gram occurs elsewhere."""
        starts, smallest, grams = _strings(texts, size)
        heads = _heads(smallest)  # Neighbouring strings mostly share their smallest gram.
        distinct = _distinct(smallest[heads])
        again = few.found(distinct, answers) | _often(distinct, grams)
        runs = again[np.searchsorted(distinct, smallest[heads])]
        starts = starts[np.repeat(runs, np.diff(heads, append=len(smallest)))]
        return starts, window_hashes(texts.data, size, starts)

    def post_strings(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return many.post(0, np.zeros(0, np.uint64))
        _, hashes = suspects(texts_of(table)[1], answers)
        return many.post(table[chunk][0].as_py(), _distinct(hashes))

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        table, texts = texts_of(table)
        of_grams = answers.filter(pa.compute.equal(answers["strings"], False))
        starts, hashes = suspects(texts, of_grams)
        order = np.argsort(hashes)
        ordered = hashes[order]
        heads = _heads(ordered)
        counts = np.diff(heads, append=len(hashes))
        again = many.found(ordered[heads], answers.filter(answers["strings"])) | (counts > 1)
        repeated = np.empty(len(hashes), dtype=bool)
        repeated[order] = np.repeat(again, counts)
        gone = covered(len(texts.data), starts[repeated], size)
        sums = np.append(0, np.cumsum(gone))[texts.offsets]
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        edges = texts.offsets[:-1][np.diff(texts.offsets) > 0]
        opens[edges] = gone[edges]
        spans = np.append(0, np.cumsum(opens))[texts.offsets]
        left = Texts(texts.data[~gone], texts.offsets - sums)
        columns = {c: table[c] for c in table.column_names if c != chunk}
        columns[text_col] = left.to_arrow().cast(pa.large_binary()).cast(pa.binary()) if len(left) else pa.array([], pa.binary())
        for name, values in (("n_bytes", texts.offsets), ("n_removed", sums), ("n_spans", spans)):
            columns[name] = pa.array(np.diff(values), pa.int64())
        return pa.table(columns)

    groups = chunked.groupBy(chunk)
    grams = few.answers(groups.applyInArrow(post_grams, "bucket int, number int, hashes binary"), earlier=False)
    posted = groups.cogroup(grams.groupBy("number")).applyInArrow(post_strings, "bucket int, number int, hashes binary")
    strings = many.answers(posted, earlier=False)
    answers = grams.withColumn("strings", F.lit(False)).unionByName(strings.withColumn("strings", F.lit(True)))
    return groups.cogroup(answers.groupBy("number")).applyInArrow(cut, schema)


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``documents``: its bytes, those in strings of 400 bytes that occur
    elsewhere too, the runs they form, and the SHA-256 of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_bytes(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))
