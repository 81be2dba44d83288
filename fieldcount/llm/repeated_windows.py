"""Removal of word passages that stand earlier in the corpus.

Every window of ``size`` consecutive words gets a Rabin-Karp hash.  Documents are
grouped into ranges of ids; a range sends each distinct hash once, however often the
passage repeats in it, packed into one binary value per bucket of hashes.  A bucket
sees the hashes of all ranges in order and answers with one bit per hash: whether an
earlier range has it.  Back at the documents, the windows found earlier merge into
maximal runs of words, which are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from fieldcount.llm.frames import free_name, with_chunks, without
from fieldcount.llm.hash_exchange import Buckets
from fieldcount.llm.text_arrays import Texts, covered, first_places

WINDOW_WORDS = 20
CHUNK_BYTES = 8 << 20
BUCKET_BYTES = 24 << 20


def _windows(table: pa.Table, id_col: str, text_col: str, size: int):
    """The table in id order, the words of its texts, and each window's first word
    and hash."""
    table = table.sort_by([(id_col, "ascending"), (text_col, "ascending")])
    texts = Texts.from_arrow(table[text_col])
    parts, places, hashes, n = [], [], [], 0
    for _, _, part in texts.slices():
        words = part.words()
        at, found = words.windows(size)
        parts.append(words)
        places.append(at + n)
        hashes.append(found)
        n += len(words)
    if not parts:
        return table, [], np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return table, parts, np.concatenate(places), np.concatenate(hashes)


def remove_repeated_windows(docs: DataFrame, *, size: int = WINDOW_WORDS, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut out of the text, plus ``n_words`` (words of
    the whole text) and ``n_removed``.

    A word goes if a window that covers it also begins earlier: in a document with a
    smaller id, or further up in the same one.  Windows are judged on the input, not on
    what is left.  A removed word takes the white space after it along; other text stays
    as it was.  Texts without a repeat are returned unchanged; a missing text stays
    missing, with 0 words.  Rows that share an id count in order of their texts; a
    missing id counts as the largest.  Input columns named ``n_words`` or ``n_removed``
    are replaced.
    """
    docs = without(docs, "n_words", "n_removed")
    chunk = free_name(docs, "chunk")
    schema = StructType(list(docs.schema.fields)).add("n_words", LongType()).add("n_removed", LongType())
    chunked, total = with_chunks(docs, chunk, id_col, text_col, CHUNK_BYTES)
    buckets = Buckets(total // BUCKET_BYTES + 1)

    def post(table: pa.Table) -> pa.Table:
        number = table[chunk][0].as_py()
        _, _, _, hashes = _windows(table, id_col, text_col, size)
        return buckets.post(number, first_places(hashes)[0])

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        table, parts, places, hashes = _windows(table, id_col, text_col, size)
        distinct, firsts = first_places(hashes)
        repeated = np.ones(len(hashes), dtype=bool)
        repeated[firsts] = False
        repeated[firsts[buckets.found(distinct, answers)]] = True
        gone = covered(sum(map(len, parts)), places[repeated], size)
        kept, n_words, n_removed, n = [], [], [], 0
        for words in parts:
            own = gone[n:n + len(words)]
            n += len(words)
            sums = np.append(0, np.cumsum(own))
            kept.append(words.keep(~own).to_arrow())
            n_words.append(words.counts)
            n_removed.append(np.diff(sums[words.first]))
        missing = table[text_col].combine_chunks().is_null()
        text = pa.chunked_array(kept, pa.large_string()).combine_chunks() if kept else pa.array([], pa.large_string())
        text = pa.compute.if_else(missing, pa.scalar(None, pa.large_string()), text).cast(pa.string())
        table = table.drop_columns([chunk])
        table = table.set_column(table.column_names.index(text_col), text_col, text)
        for name, values in (("n_words", n_words), ("n_removed", n_removed)):
            table = table.append_column(name, pa.array(np.concatenate(values), pa.int64()))
        return table

    posted = chunked.groupBy(chunk).applyInArrow(post, "bucket int, number int, hashes binary")
    answers = buckets.answers(posted, earlier=True)
    return chunked.groupBy(chunk).cogroup(answers.groupBy("number")).applyInArrow(cut, schema)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``documents``: its words, how many of them stand in a passage of
    20 words seen earlier, and the SHA-256 of the others joined by single spaces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_windows(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.encode(words, "UTF-8"), 256).alias("kept_sha256"))
