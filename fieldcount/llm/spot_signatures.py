"""Fingerprints of documents from the words that follow common words.

Common words are spread evenly over prose, but not over menus, headers and lists.  So they
mark the spots that describe a document: each starts a chain with the next two other words,
and the distinct chains are its signatures.  The beginning of a text starts a chain too.

A fingerprint is the sorted set of signatures, eight hexadecimal digits each.  The likeness
of two documents is the share of signatures they have in common (Jaccard).  Sets whose
sizes differ too much cannot be alike, so a search compares only those in neighbouring
classes of size, and only if they share one of their rarest signatures.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldcount.llm.frames import written
from fieldcount.llm.text_arrays import Texts, mix, separator_table

#: Common words in English, French, German and Spanish.
COMMON_WORDS = (
    "a an and are as at be by for from he in is it of on or that the this to was were will with "
    "au aux ce dans de des du elle en est et il la le les mais ne pas par pour que qui sur un une "
    "auf aus das dem den der die ein eine er es für ist mit nicht sich sie und von zu "
    "al como con del el las lo los más no por se su y").split()
CHAIN = 2
SIMILARITY = 0.8
#: Text handled at once, in bytes.
SLICE_BYTES = 1 << 20

_SEPARATORS = separator_table(bytes(b for b in range(128) if not chr(b).isalnum()))
_TURNS = np.random.default_rng(12).integers(1, 1 << 63, CHAIN + 1, dtype=np.uint64) | np.uint64(1)
_START = np.uint64(0x5D07516)


def _common_hashes() -> np.ndarray:
    return np.unique(Texts.from_arrow(pa.array(COMMON_WORDS)).words(_SEPARATORS).hashes())


_COMMON = _common_hashes()


def signature_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct signatures of each text in turn, ascending, and where each text's begin."""
    words = texts.words(_SEPARATORS)
    n, first = len(words), words.first
    hashes = words.hashes()
    text = np.repeat(np.arange(len(texts)), words.counts)
    common = np.isin(hashes, _COMMON)
    # In a text with nothing but common words, or without any, every word has both roles.
    n_common = np.bincount(text[common], minlength=len(texts))
    uniform = ((n_common == 0) | (n_common == words.counts))[text]
    content = np.flatnonzero(~common | uniform)
    spots = np.flatnonzero(common | uniform)
    starts = np.flatnonzero(words.counts)
    # The places of the next words, counted among those that chains are made of.
    after = np.append(np.searchsorted(content, spots, side="right"), np.searchsorted(content, first[starts]))
    owner = np.append(text[spots], starts)
    total = np.append(hashes[spots], np.full(len(starts), _START)) * _TURNS[0]
    whole = np.ones(len(owner), dtype=bool)
    for i in range(CHAIN):
        at = np.append(content, n)[np.minimum(after + i, len(content))]
        inside = at < first[owner + 1]
        total += np.where(inside, np.append(hashes, np.uint64(0))[np.minimum(at, n)], np.uint64(0)) * _TURNS[i + 1]
        whole &= inside
    # Only the chain from the beginning may be cut short by the end of the text.
    whole[len(spots):] = True
    keys = np.unique(owner[whole].astype(np.uint64) << np.uint64(32) | mix(total[whole]) >> np.uint64(32))
    return keys.astype(np.uint32), np.searchsorted(keys >> np.uint64(32), np.arange(len(texts) + 1))


def _fingerprints(column: pa.Array) -> pa.Array:
    parts = []
    for _, _, part in Texts.from_arrow(pc.utf8_lower(column)).slices(SLICE_BYTES):
        signatures, offsets = signature_sets(part)
        digits = signatures.astype(">u4").tobytes().hex().encode()
        parts.append(pa.Array.from_buffers(pa.large_string(), len(part), [
            None, pa.py_buffer((offsets * 8).astype(np.int64)), pa.py_buffer(digits)]).cast(pa.string()))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.string())


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text.  Equal texts have equal fingerprints, in every corpus.  A text
    that is missing or has no words has an empty one."""

    @F.arrow_udf("string")
    def print_of(column: pa.Array) -> pa.Array:
        return _fingerprints(column)

    return print_of(text)


def _keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, signature) as one number for each signature, and the signatures per row."""
    texts = Texts.from_arrow(column)
    signatures = np.frombuffer(bytes.fromhex(texts.data.tobytes().decode()), ">u4").astype(np.uint64)
    sizes = np.diff(texts.offsets) // 8
    return np.repeat(np.arange(len(texts), dtype=np.uint64), sizes) << np.uint64(32) | signatures, sizes


def likeness(one: Column, other: Column, least: float = 0.0) -> Column:
    """The share of signatures that two fingerprints have in common, from 0 to 1; two empty
    ones are alike.  Pairs that cannot reach ``least`` by their sizes count as 0 unseen."""

    @F.arrow_udf("double")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        (keys_a, size_a), (keys_b, size_b) = _keys(a), _keys(b)
        possible = np.minimum(size_a, size_b) >= least * np.maximum(size_a, size_b)
        keys_a = keys_a[np.repeat(possible, size_a)]
        keys_b = keys_b[np.repeat(possible, size_b)]
        both = np.intersect1d(keys_a, keys_b, assume_unique=True)
        shared = np.bincount((both >> np.uint64(32)).astype(np.int64), minlength=len(a))
        union = size_a + size_b - shared
        return pa.array(np.where(union > 0, shared / np.maximum(union, 1), 1.0))

    return compare(one, other)


def _classes(size: Column, least: float) -> Column:
    """Classes of size: alike sets lie in the same class or in neighbouring ones."""
    return F.floor(F.ln(size) / math.log(1 / least) + 1e-9).cast("int")


def alike(docs: DataFrame, queries: DataFrame, *, least: float = SIMILARITY, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """(query, match, copies, likeness): what is at least ``least`` alike to each of ``queries``.

    Documents with equal fingerprints are one match, named by the smallest id, with their
    number as ``copies``.  Texts without words match nothing.  No document is compared with all
    others: ``queries`` is meant to be a chosen part of a corpus."""

    def prints(df: DataFrame) -> DataFrame:
        return df.select(F.col(f"`{id_col}`").alias("id"), fingerprint(F.col(f"`{text_col}`")).alias("print")).filter("print != ''")

    known = written(prints(docs).groupBy("print").agg(F.min("id").alias("match"), F.count("*").alias("copies")))
    asked = written(prints(queries).groupBy("print").agg(F.collect_set("id").alias("queries")))
    size = F.length("print") / 8

    def spots(df: DataFrame) -> DataFrame:
        each = F.transform(F.sequence(F.lit(0), size.cast("int") - 1), lambda i: F.substr("print", i * 8 + 1, F.lit(8)))
        return df.select(F.xxhash64("print").alias("key"), size.alias("size"), F.explode(each).alias("spot"))

    # Two alike sets share one of these: the rarest signatures, one more than may differ.
    held = spots(known).groupBy("spot").count()
    rarest = Window.partitionBy("key").orderBy("count", "spot")

    def posted(df: DataFrame) -> DataFrame:
        ranked = spots(df).join(held, "spot", "left").na.fill(0, ["count"]).withColumn("turn", F.row_number().over(rarest))
        return ranked.filter(F.col("turn") <= F.floor(F.col("size") * (1 - least) + 1e-9) + 1).select(
            "key", "spot", _classes(F.col("size"), least).alias("class"))

    near = posted(asked).withColumn("class", F.explode(F.array(*[F.col("class") + i for i in (-1, 0, 1)])))
    pairs = near.withColumnRenamed("key", "asked_key").join(posted(known), ["spot", "class"]).select("asked_key", "key").distinct()
    compared = pairs.join(asked.select(F.xxhash64("print").alias("asked_key"), F.col("print").alias("asked_print"), "queries"),
                          "asked_key").join(known.withColumn("key", F.xxhash64("print")), "key")
    found = compared.withColumn("likeness", likeness(F.col("asked_print"), F.col("print"), least)).filter(F.col("likeness") >= least)
    return found.select(F.explode("queries").alias("query"), "match", "copies", "likeness")
