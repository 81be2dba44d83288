"""Removal of benchmark passages from training documents.

Benchmark items are cut into windows of ten normalised words; a shorter item is one
window.  A document is first checked at every few words only: any occurrence of a window
contains a run of words that begins at such a place, and the hashes of these runs form a
set that is sent to all tasks.  Only documents that pass have all their windows compared,
word by word.  Everything happens inside the row, so documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcount.llm.frames import free_name, without, written

WINDOW_WORDS = 10
#: Benchmarks with more windows than this are joined instead of sent to all tasks.
MOST_WINDOWS = 200_000

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The same before lower-casing: capitals belong to words.
_PIECE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"


def _words(text: Column) -> Column:
    """Words of a text, with A to Z in lower case."""
    return F.array_remove(F.split(F.translate(text, _CAPITALS, _CAPITALS.lower()), _SEPARATORS), "")


def _folded_words(text: Column) -> Column:
    """As many words, with all letters in lower case: equal words stay equal.  This is
    much faster, and good enough to find candidates.  The two forms of small sigma depend
    on the neighbouring letters, so they count as one."""
    return F.array_remove(F.split(F.replace(F.lower(text), F.lit("ς"), F.lit("σ")), _SEPARATORS), "")


def _run(words: Column, at: Column, size: int) -> list[Column]:
    return [F.get(words, at + i) for i in range(size)]


def _places(words: Column, size: int, step: int = 1) -> Column:
    """Where runs of ``size`` words can begin."""
    return F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size, F.lit(step))).otherwise(
        F.array().cast("array<int>"))


def benchmark_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(item, size, window): the windows of each item as words joined by blanks."""
    items = benchmark.select(F.col(f"`{id_col}`").alias("item"), _words(F.col(f"`{text_col}`")).alias("words"))
    size = F.least(F.size("words"), F.lit(WINDOW_WORDS))
    windows = F.transform(F.sequence(F.lit(0), F.size("words") - size),
                          lambda i: F.array_join(F.slice("words", i + 1, size), " "))
    return items.filter(F.size("words") > 0).select("item", size.alias("size"), F.explode(windows).alias("window")).distinct()


def _anchor(size: int) -> tuple[int, int]:
    """(length, step) of the runs checked first: every window of ``size`` words contains a
    run of that length that begins at a multiple of the step."""
    length = (size + 1) // 2
    return length, size - length + 1


def _has_run(words: Column, length: int, step: int, hashes: list[int]) -> Column:
    """Whether a run that begins at a multiple of ``step`` has one of the hashes."""
    return F.exists(_places(words, length, step), lambda i: F.xxhash64(*_run(words, i, length)).isin(hashes))


def _finder(size: int, windows: list[str]) -> Callable[[Column], Column]:
    """A function from words to the places of ``windows`` among them."""

    def find(words: Column) -> Column:
        every = F.transform(_places(words, size), lambda i: F.struct(
            i.alias("at"), F.lit(size).alias("size"), F.concat_ws(" ", *_run(words, i, size)).alias("window")))
        return F.filter(every, lambda w: w["window"].isin(windows))

    return find


def with_hits(docs: DataFrame, windows: DataFrame, text_col: str = "text", name: str = "hits") -> DataFrame:
    """``docs`` with the array ``name`` of (at, size, window): where benchmark windows
    occur, and with ``n_words``."""
    words, n_words = free_name(docs, "words"), "n_words"
    text = F.col(f"`{text_col}`")
    docs = without(docs, n_words, name)
    split = docs.withColumn(words, _folded_words(text)).withColumn(
        n_words, F.when(text.isNull(), 0).otherwise(F.size(words)).cast("long"))
    known = windows.select("size", "window").distinct().limit(MOST_WINDOWS + 1).collect()
    if len(known) > MOST_WINDOWS:
        return _joined_hits(split.drop(words), windows, text_col, name)
    sizes = sorted({w["size"] for w in known})
    kind = "array<struct<at:int,size:int,window:string>>"
    hits = F.array().cast(kind)
    for size in sizes:
        own = windows.filter(F.col("size") == size)
        length, step = _anchor(size)
        folded = own.select(_folded_words(F.col("window")).alias("w"))
        runs = folded.select(F.explode(_places(F.col("w"), length)).alias("i"), "w").select(
            F.xxhash64(*_run(F.col("w"), F.col("i"), length)).alias("h")).distinct()
        anchors = [r["h"] for r in runs.collect()]
        exact = [w["window"] for w in known if w["size"] == size]
        candidate = _has_run(F.col(words), length, step, anchors)
        # The words are bound once by a one-element array, not split again at each use.
        inside = F.flatten(F.transform(F.array(_words(text)), _finder(size, exact)))
        hits = F.concat(hits, F.when(candidate, inside).otherwise(F.array().cast(kind)).cast(kind))
    return split.withColumn(name, hits).drop(words)


def _joined_hits(docs: DataFrame, windows: DataFrame, text_col: str, name: str) -> DataFrame:
    """The same for a benchmark of any size: document windows are joined with it."""
    key = free_name(docs, "text_key")
    keyed = docs.withColumn(key, F.sha2(F.col(f"`{text_col}`").cast("binary"), 256))
    sizes = [r["size"] for r in windows.select("size").distinct().collect()]
    texts = keyed.select(key, _words(F.col(f"`{text_col}`")).alias("words")).filter(F.col(key).isNotNull())
    every = reduce(DataFrame.unionAll, [
        texts.select(key, F.explode(_places(F.col("words"), n)).alias("at"), "words").select(
            key, "at", F.lit(n).alias("size"), F.concat_ws(" ", *_run(F.col("words"), F.col("at"), n)).alias("window"))
        for n in sizes])
    found = every.join(windows.select("size", "window").distinct(), ["size", "window"]).groupBy(key).agg(
        F.collect_set(F.struct("at", "size", "window")).alias(name))
    empty = F.array().cast("array<struct<at:int,size:int,window:string>>")
    return keyed.join(found, key, "left").withColumn(name, F.coalesce(name, empty)).drop(key)


def _hit_words(hits: Column) -> Column:
    """The words, counted from 0, that lie in a window found."""
    return F.array_distinct(F.flatten(F.transform(hits, lambda w: F.sequence(w["at"], w["at"] + w["size"] - 1))))


def decontaminate(docs: DataFrame, benchmark: DataFrame, *, whole_documents: bool = False, id_col: str = "item_id",
                  text_col: str = "text") -> DataFrame:
    """``docs`` without benchmark text, with the same columns.

    By default only the words found go, each with the separators after it; texts without
    a find stay exactly as they were.  With ``whole_documents``, documents with a find are
    left out.  A missing text stays missing.  Items without words match nothing.
    """
    hits = free_name(docs, "hits")
    spare = free_name(docs, "n_words")
    found = with_hits(docs.withColumnRenamed("n_words", spare), benchmark_windows(benchmark, id_col, "text"), text_col, hits)
    found = found.drop("n_words").withColumnRenamed(spare, "n_words")
    if whole_documents:
        return found.filter(F.size(hits) == 0).drop(hits)
    text = F.col(f"`{text_col}`")
    gone = _hit_words(F.col(hits))
    pieces = F.regexp_extract_all(text, F.lit(_PIECE), F.lit(0))
    lead = F.regexp_extract(text, r"^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*", 0)
    kept = F.transform(F.array(gone), lambda g: F.array_join(
        F.filter(pieces, lambda _, i: ~F.array_contains(g, i)), ""))[0]
    cleaned = F.when(F.size(hits) == 0, text).otherwise(F.concat(lead, kept))
    return found.withColumn(text_col, cleaned).drop(hits)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``documents``: its words, those inside benchmark windows, and the
    benchmark items found."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    windows = benchmark_windows(spark.read.parquet(f"{folder}/benchmark.parquet"))
    found = written(with_hits(docs, windows).select(
        "doc_id", "n_words", F.size(_hit_words(F.col("hits"))).cast("long").alias("n_hit"),
        F.array_distinct(F.transform("hits", lambda w: w["window"])).alias("windows")))
    # Documents with the same id and the same windows have the same items.
    key = ["doc_id", "windows"]
    items = found.filter("n_hit > 0").select(*key).distinct().select(
        *key, F.explode("windows").alias("window")).join(windows, "window").groupBy(*key).agg(
        F.sort_array(F.collect_set(F.col("item").cast("string"))).alias("items"))
    joined = found.filter("n_hit > 0").alias("f").join(
        items.alias("i"), F.col("f.doc_id").eqNullSafe(F.col("i.doc_id")) & (F.col("f.windows") == F.col("i.windows")))
    columns = ["f.doc_id", "f.n_words", "f.n_hit", "i.items"]
    rows = joined.select(*columns).unionByName(
        found.filter("n_hit = 0").select("doc_id", "n_words", "n_hit", F.array().cast("array<string>").alias("items")))
    return rows.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))
