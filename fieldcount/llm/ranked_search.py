"""Ranked full-text search: the best documents for each of many queries, exactly.

Documents are indexed in shards of bounded size.  A shard keeps one posting list per term:
the documents that hold it, in ascending order of id, and how often.  For a search, a sparse
table over the impacts of each list answers range-maximum queries: which document in this
interval gains most from the term?

The sum of these maxima over the terms of a query bounds the score of every document in
the interval.  The search takes the intervals with the highest bounds first, splits each at
the document with the largest single impact, scores that document, and bounds the two
remaining parts.  Intervals that cannot reach the best documents found are dropped, so
the result is the same as if all documents had been scored.

Only the best of each shard are sorted by query in the end.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from fieldcount.llm.frames import written

BEST = 50
#: Text indexed together, in bytes; a longer document is a shard of its own.
SHARD_BYTES = 24 << 20
#: Most documents in a shard.
SHARD_DOCS = 8192
#: Terms of queries sent to all tasks at once; further queries follow in further blocks.
BLOCK_TERMS = 200_000
#: Intervals split in one step.
STEP = 128

# Terms consist of digits, letters and everything beyond ASCII; A to Z count as lower case.
_KEPT = bytes([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])
_LOW = (1 << 32) - 1
_FOLD = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b in _KEPT else 0x20 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in turn, as UTF-8; none if it is missing."""
    return text.encode().translate(_FOLD).split() if text else []


def _index_schema(id_field: StructField) -> StructType:
    ints = ArrayType(IntegerType())
    return StructType([
        StructField("n_docs", LongType()), StructField("n_terms", LongType()),
        StructField("terms", ArrayType(StringType())), StructField("holders", ints),
        StructField("doc", ints), StructField("tf", ints),
        StructField("ids", ArrayType(id_field.dataType)), StructField("lengths", ArrayType(LongType()))])


def _shard(ids: pa.Array, texts: list[str | None], schema: pa.Schema) -> pa.RecordBatch:
    """One index row for these documents."""
    order = pc.sort_indices(ids)
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    found = []
    for i in order.to_pylist():
        terms = terms_of(texts[i])
        found.append(np.fromiter(map(numbers.__getitem__, terms), np.int64, len(terms)))
    lengths = np.array([len(x) for x in found], np.int64)
    n = len(found)
    pairs, tf = np.unique(np.concatenate(found) * n + np.repeat(np.arange(n), lengths), return_counts=True)
    holders = np.bincount(pairs // n, minlength=len(numbers))
    columns = [int((lengths > 0).sum()), int(lengths.sum()), [t.decode() for t in numbers], holders, pairs % n, tf,
               ids.take(order), lengths]
    arrays = [pa.array([c], f.type) if isinstance(c, (int, list)) else pa.ListArray.from_arrays(
        pa.array([0, len(c)], pa.int32()), pa.array(c).cast(f.type.value_type)).cast(f.type) for c, f in zip(columns, schema)]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def build_index(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                shard_bytes: int = SHARD_BYTES, shard_docs: int = SHARD_DOCS) -> DataFrame:
    """The index of all documents, one row per shard, written to the shared folder.

    A document without terms counts nowhere and is never found.  Rows that share an id
    are documents of their own; a missing id comes last in order."""
    schema = _index_schema(docs.select(F.col(f"`{id_col}`")).schema[0])
    arrow_schema = pa.schema([(f.name, to_arrow_type(f.dataType)) for f in schema])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
            first = 0
            while first < len(batch):
                used = ends[first - 1] if first else 0
                end = max(int(np.searchsorted(ends, used + shard_bytes - size, side="right")), first if texts else first + 1)
                end = min(end, first + shard_docs - len(texts))
                if end > first:
                    ids.append(batch["id"].slice(first, end - first))
                    texts += batch["text"].slice(first, end - first).to_pylist()
                    size += int(ends[end - 1] - used)
                if end < len(batch):
                    yield _shard(pa.concat_arrays(ids), texts, arrow_schema)
                    ids, texts, size = [], [], 0
                first = end
        if texts:
            yield _shard(pa.concat_arrays(ids), texts, arrow_schema)

    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return written(texts.mapInArrow(index, schema), rows_per_file=1)


class ShardSearch:
    """Posting lists of one shard, for the terms of all queries at hand."""

    def __init__(self, doc: np.ndarray, value: np.ndarray, starts: np.ndarray, n_docs: int):
        """``doc`` and ``value`` hold the lists one after another, list i from ``starts[i]``."""
        self.doc, self.starts, self.n_docs = doc, starts, n_docs
        self.value = np.append(value, 0)
        sizes = np.arange(int(np.diff(starts).max(initial=1)) + 1)
        self.level = np.frexp(np.maximum(sizes, 1).astype(np.float64))[1].astype(np.int64) - 1
        # best[j, i] is the largest value among the 2**j from place i on, and in the low
        # half of its bits that place, turned round so that the first of equals is largest.
        self.best = np.empty((self.level[-1] + 1, len(self.value)), np.int64)
        self.best[0] = self.value << 32 | _LOW - np.arange(len(self.value))
        for above, row, j in zip(self.best, self.best[1:], range(len(self.best))):
            row[:] = above
            np.maximum(above[:-1 << j], above[1 << j:], out=row[:-1 << j])

    def _ranks(self, lists: np.ndarray) -> np.ndarray:
        """Row p holds, for each list, where its documents from p on begin."""
        sizes = self.starts[lists + 1] - self.starts[lists]
        steps = np.zeros((self.n_docs + 1, len(lists)), np.int64)
        steps[0] = self.starts[lists]
        for i, (start, size) in enumerate(zip(self.starts[lists], sizes)):
            steps[self.doc[start:start + size] + 1, i] += 1
        return np.cumsum(steps, axis=0, out=steps)

    def top(self, lists: np.ndarray, weights: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """The k best documents for a query and their scores, none below ``least``; of equal
        scores the first documents."""
        ranks = self._ranks(lists)
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        last = self.n_docs

        def bounded(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            """Columns: an interval of documents, its bound, and the document to split it at."""
            begin, end = ranks[low], ranks[high]
            level = self.level[end - begin]
            row = level * len(self.value)
            best = np.maximum(self.best.take(row + begin), self.best.take(row + end - (1 << level), mode="wrap"))
            gain = np.where(end > begin, best >> 32, 0) * weights
            place = _LOW - (best[np.arange(len(low)), gain.argmax(axis=1)] & _LOW)
            return np.stack([low, high, gain.sum(axis=1), self.doc[place]])

        intervals = bounded(np.zeros(1, np.int64), np.full(1, self.n_docs))
        while True:
            low, _, bound, _ = intervals
            intervals = intervals[:, (bound > least) | ((bound == least) & (low <= last))]
            low, _, bound, _ = intervals
            if not len(low):
                return docs, scores
            order = np.argpartition(low - bound * self.n_docs, STEP) if len(low) > STEP else np.arange(len(low))
            low, high, _, middle = intervals[:, order[:STEP]]
            at = ranks[middle]
            docs = np.append(docs, middle)
            scores = np.append(scores, (np.where(ranks[middle + 1] > at, self.value[at], 0) * weights).sum(axis=1))
            kept = np.lexsort((docs, -scores))[:k]
            kept = kept[scores[kept] >= least]
            docs, scores = docs[kept], scores[kept]
            if len(docs) == k:
                least, last = int(scores[-1]), int(docs[-1])
            parts = np.append(low, middle + 1), np.append(middle, high)
            some = parts[0] < parts[1]
            intervals = np.append(intervals[:, order[STEP:]], bounded(parts[0][some], parts[1][some]), axis=1)


def _weighted_queries(index: DataFrame, queries: DataFrame, id_col: str, text_col: str, n_docs: int) -> DataFrame:
    """(item, terms): the distinct terms of each query that the index has, with their weights."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = F.split(F.translate(F.col(f"`{text_col}`"), capitals, capitals.lower()), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    asked = queries.select(F.col(f"`{id_col}`").alias("item"), F.explode(words).alias("term")).filter("term != ''").distinct()
    held = index.select(F.explode(F.arrays_zip("terms", "holders")).alias("t")).select("t.terms", "t.holders")
    df = held.join(asked.select(F.col("term").alias("terms")).distinct(), "terms", "left_semi").groupBy(
        F.col("terms").alias("term")).agg(F.sum("holders").alias("df"))
    weight = F.floor(1000 * F.ln(F.lit(float(2 * n_docs + 2)) / (2 * F.col("df") + 1))).cast("long")
    return asked.join(df, "term").select("item", "term", weight.alias("weight")).filter("weight > 0").groupBy("item").agg(
        F.collect_list(F.struct("term", "weight")).alias("terms"))


def search(index: DataFrame, queries: DataFrame, *, k: int = BEST, id_col: str = "item_id", text_col: str = "text",
           block_terms: int = BLOCK_TERMS) -> DataFrame:
    """(item, rank, doc, score): the k best documents for each query, best first.

    Of equal scores, the smaller id comes first.  Documents without a term of the query are
    not listed, so there can be fewer than k.  Queries that share an id count as one with the
    terms of all; one without terms has no rows."""
    totals = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    n_docs, n_terms = totals
    weighted = written(_weighted_queries(index, queries, id_col, text_col, n_docs))
    asked = weighted.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()[0]
    n_blocks = asked // block_terms + 1
    item, doc = weighted.schema["item"], index.schema["ids"].dataType.elementType
    schema = StructType([StructField("number", IntegerType()), StructField("doc", doc), StructField("score", LongType())])
    found = []
    for block in range(n_blocks):
        rows = weighted.filter(F.pmod(F.xxhash64("item"), F.lit(n_blocks)) == block).collect()
        names = weighted.sparkSession.createDataFrame(
            [(i, r["item"]) for i, r in enumerate(rows)], StructType([StructField("number", IntegerType()), item]))
        best = index.select("terms", "holders", "doc", "tf", "ids", "lengths").mapInArrow(
            _searcher([[tuple(t) for t in r["terms"]] for r in rows], n_docs, n_terms, k, to_arrow_type(doc)), schema)
        found.append(best.join(F.broadcast(names), "number").select("item", "doc", "score"))
    every = found[0]
    for more in found[1:]:
        every = every.unionAll(more)
    ranked = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    return every.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k).select("item", "rank", "doc", "score")


def _searcher(queries: list[list[tuple[str, int]]], n_docs: int, n_terms: int, k: int, id_type: pa.DataType):
    """A function that finds the best documents of index shards for each query."""
    vocabulary = sorted({t for terms in queries for t, _ in terms})
    place = {t: i for i, t in enumerate(vocabulary)}
    lists = [np.array([place[t] for t, _ in terms], np.int64) for terms in queries]
    weights = [np.array([w for _, w in terms], np.int64) for terms in queries]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(vocabulary, pa.string())
        # The k-th best score so far in this task; later shards need not look below it.
        least = np.ones(len(queries), np.int64)
        best = [np.zeros(0, np.int64) for _ in queries]
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch[name][i].values for name in batch.schema.names}
                own = pc.fill_null(pc.index_in(row["terms"].cast(pa.string()), known), -1).to_numpy()
                holders = row["holders"].to_numpy()
                begins = np.cumsum(holders) - holders
                used = np.flatnonzero(own >= 0)
                if not len(used):
                    continue
                used = used[np.argsort(own[used])]
                sizes = np.zeros(len(vocabulary), np.int64)
                sizes[own[used]] = holders[used]
                starts = np.append(0, np.cumsum(sizes))
                at = np.arange(starts[-1]) + np.repeat(begins[used] - starts[:-1][own[used]], holders[used])
                tf, docs = row["tf"].to_numpy()[at].astype(np.int64), row["doc"].to_numpy()[at].astype(np.int64)
                norm = np.array([50 + 50 * n * n_docs // n_terms for n in row["lengths"].to_pylist()], np.int64)
                shard = ShardSearch(docs, 1_000_000_000 * tf // (1000 * tf + 20 * norm[docs]), starts, len(norm))
                for q in range(len(queries)):
                    some = sizes[lists[q]] > 0
                    if not some.any():
                        continue
                    top, scores = shard.top(lists[q][some], weights[q][some], k, int(least[q]))
                    if len(top):
                        best[q] = np.sort(np.append(best[q], scores))[-k:]
                        if len(best[q]) == k:
                            least[q] = best[q][0]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(top), q, np.int32)), row["ids"].take(pa.array(top)).cast(id_type),
                             pa.array(scores)], names=["number", "doc", "score"])

    return run


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best of ``documents`` for each item of ``benchmark``."""
    index = build_index(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    found = search(index, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")
