"""Groups of near-duplicate documents, by MinHash and an inverted index of its bands.

A document is the set of its two-word shingles, and documents are linked if their sets
have a Jaccard similarity of at least 0.8.  Equal sets are grouped first and count as one
from then on.  Each distinct set gets a MinHash signature, cut into bands of three values, and
is posted under each band that another set has too.  Linked sets share a band almost surely.
Sets that only have some common word pairs agree in single values, but hardly ever in a whole
band, so most sets are not posted at all, however many documents there are.

Only connections matter, so the sets of a posting first meet a few of them only, its hubs.
A set counts the values that it shares with each hub and is compared with the best; if they
are not linked, it tries others.  What is still apart then is compared in full, if enough of
all values agree.  All of this is decided from the signatures; texts are read only for sets
with a candidate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcount.llm.components import linked_groups
from fieldcount.llm.frames import free_name, written
from fieldcount.llm.text_arrays import Texts, first_places, mix

SIMILARITY_PERCENT = 80
#: Sets with a similarity of 0.8 share no band with a probability of 6e-7.
BANDS, BAND_VALUES = 20, 3
#: Values that a sketch has a byte of.
COORDINATES = 32
#: Sets with a similarity of 0.8 agree in fewer of these with a probability of 1e-6.
LEAST_MATCHES = 14
#: Hubs of a posting, and hubs that a set tries at most.
HUBS = 3
#: Most sets on each side of a full comparison, about.
BLOCK = 1000
#: Text compared at once, in bytes; a longer text is compared alone.
SLICE_BYTES = 1 << 20
#: Bits for each set whose text is wanted, and at most.
KEY_BITS, MOST_BITS = 64, 1 << 28
#: Bits in one value of Spark's bitmap functions.
BITMAP_BITS = 8 * 4096

STRIDE = np.uint64(0x9E3779B97F4A7C15)

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_SEEDS = np.random.default_rng(5).integers(1, 1 << 63, BANDS * BAND_VALUES, dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct two-word shingles of each text in turn, and how many each
    has.  A text of one word has that word as its only shingle."""
    words = Texts(_FOLD[texts.data], texts.offsets).words()
    places, hashes = words.windows(2)
    text = np.repeat(np.arange(len(texts)), words.counts)
    single = np.flatnonzero(words.counts == 1)
    text = np.concatenate([text[places], single])
    hashes = np.concatenate([hashes, words.hashes()[words.first[single]]])
    _, first = first_places(mix(hashes + text.astype(np.uint64) * STRIDE))
    first = first[np.argsort(text[first], kind="stable")]
    return hashes[first], np.bincount(text[first], minlength=len(texts))


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.col(f"`{text_col}`")
    return docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), text.alias("text"), F.xxhash64(text).alias("text_key"))


def _set_hashes(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One hash for each whole set that is not empty."""
    return np.add.reduceat(mix(hashes), (np.cumsum(counts) - counts)[counts > 0])


def _describe(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, text_key, n_shingles, node, bands, sketch): ``node`` is a hash of the whole set, NULL for
    an empty one.  The sketch has one byte of each of the first MinHash values, eight to a number."""
    rows = _rows(docs, id_col, text_col)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, part in Texts.from_arrow(batch["text"]).slices(SLICE_BYTES):
                hashes, counts = shingle_sets(part)
                some = np.flatnonzero(counts)
                node = np.zeros(len(part), np.uint64)
                signature = np.zeros((len(part), BANDS * BAND_VALUES), np.uint64)
                if len(some):
                    starts = (np.cumsum(counts) - counts)[some]
                    node[some] = _set_hashes(hashes, counts)
                    for i, seed in enumerate(_SEEDS):
                        values = mix(hashes * seed)
                        signature[some, i] = np.minimum.reduceat(values, starts)
                bands = np.zeros((len(part), BANDS), np.uint64)
                for i in range(BAND_VALUES):
                    bands = mix(bands + signature[:, i::BAND_VALUES])
                sketch = np.ascontiguousarray(signature[:, :COORDINATES].astype(np.uint8)).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    *[batch[c].slice(first, end - first) for c in ("id", "text_key")], pa.array(counts, pa.int64()),
                    pa.array(node.view(np.int64), mask=counts == 0),
                    *[pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.int64()))
                      for x in (bands.view(np.int64), sketch)]],
                    names=["id", "text_key", "n_shingles", "node", "bands", "sketch"])

    return rows.mapInArrow(
        describe, "id long, text_key long, n_shingles long, node long, bands array<long>, sketch array<long>")


def _distinct_sets(described: DataFrame) -> DataFrame:
    """(node, bands, sketch, id, text_key): each set once, with a row that has it."""
    source = F.min(F.struct(F.col("id").isNull(), "id", "text_key"))
    return described.filter("node IS NOT NULL").groupBy("node").agg(
        F.first("bands").alias("bands"), F.first("sketch").alias("sketch"), source.alias("s")).select(
        "node", "bands", "sketch", "s.id", "s.text_key")


def _postings(sets: DataFrame) -> DataFrame:
    """(value, node, sketch): each set under the bands that it shares.

    The sketch is enough to count how many values agree: equal ones always do, and others rarely."""
    bands = sets.select("node", F.explode("bands").alias("value"))
    shared = bands.groupBy("value").count().filter("count > 1").select("value")
    return bands.join(shared, "value").join(sets.select("node", "sketch"), "node").select("value", "node", "sketch")


def _agreeing(a: Column, b: Column) -> Column:
    """In how many bytes two sketches agree."""
    differing = F.lit(0)
    for i in range(COORDINATES // 8):
        bits = F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))
        for step in (4, 2, 1):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, step))
        # The lowest bit of each byte now tells whether any of its bits was set.
        differing = differing + F.bit_count(bits.bitwiseAND(F.lit(0x0101010101010101)))
    return F.lit(COORDINATES) - differing


def _hub_pairs(postings: DataFrame) -> DataFrame:
    """(node, hub, turn): each set with up to ``HUBS`` hubs that agree with it in enough values,
    the one that agrees most in turn 0."""
    turns = range(HUBS)
    hubs = postings.groupBy("value").agg(*[
        F.min_by(F.struct("node", "sketch"), F.xxhash64("node", F.lit(t))).alias(f"hub_{t}") for t in turns])
    agreeing = [_agreeing(F.col("sketch"), F.col(f"hub_{t}.sketch")) for t in turns]
    met = postings.join(hubs, "value").select("node", *[
        F.when((F.col("node") != F.col(f"hub_{t}.node")) & (n >= LEAST_MATCHES),
               F.struct(n.alias("agreeing"), F.col(f"hub_{t}.node").alias("hub"))).alias(f"met_{t}")
        for t, n in enumerate(agreeing)])
    best = met.groupBy("node").agg(*[F.max(f"met_{t}").alias(f"met_{t}") for t in turns])
    tries = F.sort_array(F.array_distinct(F.array_compact(F.array(*[f"met_{t}" for t in turns]))), asc=False)
    return best.select("node", F.posexplode(tries).alias("turn", "met")).select("node", "met.hub", "turn")


def _crossing_pairs(postings: DataFrame, clusters: DataFrame) -> DataFrame:
    """(src, dst): sets of one posting in different clusters that agree in enough values.  They
    have little in common with its hubs."""
    placed = postings.join(clusters, "node", "left").withColumn("cluster", F.coalesce("cluster", "node"))
    sizes = placed.groupBy("value", "cluster").count().groupBy("value").agg(
        F.max(F.struct("count", "cluster"))["cluster"].alias("largest"), F.count("*").alias("clusters")).filter("clusters > 1")
    apart = placed.join(sizes, "value")
    others = apart.filter(F.col("cluster") != F.col("largest")).select(
        "value", *[F.col(c).alias(f"other_{c}") for c in ("node", "cluster", "sketch")])
    return _pairs(others.join(apart, "value").filter(
        (F.col("cluster") != F.col("other_cluster")) & (_agreeing(F.col("sketch"), F.col("other_sketch")) >= LEAST_MATCHES)),
        "node", "other_node")


def _pairs(rows: DataFrame, a: str, b: str) -> DataFrame:
    return rows.select(F.least(a, b).alias("src"), F.greatest(a, b).alias("dst")).distinct()


def _row_key() -> Column:
    return F.xxhash64("id", "text_key")


def _key_bits(keys: DataFrame) -> np.ndarray:
    """A table of bits, one of them set for each ``key``.  It takes ``MOST_BITS`` at most."""
    size = min(max(1 << (KEY_BITS * keys.count()).bit_length(), BITMAP_BITS), MOST_BITS)
    place = F.pmod("key", F.lit(size))
    found = keys.groupBy(F.floor(place / BITMAP_BITS).alias("part")).agg(
        F.bitmap_construct_agg(F.pmod(place, F.lit(BITMAP_BITS))).alias("bits")).toArrow()
    bits = np.zeros((size // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for part, some in zip(found["part"].to_pylist(), found["bits"].to_pylist()):
        bits[part] = np.frombuffer(some, np.uint8)
    return bits.ravel()


def _marked(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bit of each key is set; it is for all keys of the table, and for few others."""
    place = keys.view(np.uint64) & np.uint64(8 * len(bits) - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _texts(nodes: DataFrame, sets: DataFrame, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(node, text): one text for each set, and a few of others.

    Each task picks its texts by a table of bits, so that no other text is shuffled."""
    bits = _key_bits(written(nodes.join(sets, "node").select(_row_key().alias("key"))))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch["text"].filter(pa.array(_marked(bits, batch["key"].to_numpy())))
            for first, end, part in Texts.from_arrow(text).slices(SLICE_BYTES):
                hashes, counts = shingle_sets(part)
                if len(hashes):
                    yield pa.RecordBatch.from_arrays([
                        pa.array(_set_hashes(hashes, counts).view(np.int64)),
                        text.slice(first, end - first).filter(pa.array(counts > 0))], names=["node", "text"])

    rows = _rows(docs, id_col, text_col).select("text", _row_key().alias("key"))
    return rows.mapInArrow(pick, "node long, text string").dropDuplicates(["node"])


def _sets_of(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """As ``shingle_sets``, a bounded part of the texts at a time."""
    parts = [shingle_sets(part) for _, _, part in Texts.from_arrow(column).slices(SLICE_BYTES)]
    return tuple(np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def _similar(common: np.ndarray, total: np.ndarray) -> np.ndarray:
    return 100 * common >= SIMILARITY_PERCENT * (total - common)


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (src, dst) of sets whose full sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, _ in Texts.from_arrow(pc.binary_join_element_wise(batch["a"], batch["b"], "")).slices(SLICE_BYTES):
                rows = batch.slice(first, end - first)
                (a, n_a), (b, n_b) = [_sets_of(rows[t]) for t in ("a", "b")]
                pair_a, pair_b = [np.repeat(np.arange(len(rows)), n).astype(np.uint64) * STRIDE for n in (n_a, n_b)]
                shared = np.isin(mix(a + pair_a), mix(b + pair_b))
                common = np.bincount(np.repeat(np.arange(len(rows)), n_a)[shared], minlength=len(rows))
                yield rows.select(["src", "dst"]).filter(pa.array(_similar(common, n_a + n_b)))

    both = pairs.join(texts.select(F.col("node").alias("dst"), F.col("text").alias("b")), "dst").join(
        texts.select(F.col("node").alias("src"), F.col("text").alias("a")), "src")
    return both.select("src", "dst", "a", "b").mapInArrow(compare, "src long, dst long").distinct()


def _links_within(clusters: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between the groups of each cluster (node, group, cluster).

    Sets outside a cluster's largest group are compared with all its sets, in blocks of
    bounded size.  The result connects what links connect, with one row per block and set."""
    groups = clusters.groupBy("cluster", "group").count().groupBy("cluster").agg(
        F.max(F.struct("count", "group"))["group"].alias("largest"), F.sum("count").alias("sets"),
        F.max("count").alias("most"), F.count("*").alias("groups")).filter("groups > 1")
    rows = clusters.join(groups, "cluster").join(texts, "node")
    blocks, other_blocks = F.ceil(F.col("sets") / BLOCK), F.ceil((F.col("sets") - F.col("most")) / BLOCK)
    turn = F.xxhash64("node")
    others = rows.filter(F.col("group") != F.col("largest")).select(
        "cluster", F.pmod(turn, other_blocks).alias("i"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("j"),
        "node", "group", "text")
    every = rows.select(
        F.explode(F.sequence(F.lit(0).cast("long"), other_blocks - 1)).alias("i"), F.pmod(turn, blocks).alias("j"),
        *[F.col(c).alias(f"all_{c}") for c in ("cluster", "node", "group", "text")])

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        sides = []
        right = right.select(["all_node", "all_group", "all_text"]).rename_columns(["node", "group", "text"])
        for side in (left, right):
            hashes, counts = _sets_of(side["text"])
            sides.append((hashes, np.repeat(np.arange(len(side)), counts), counts))
        (a, row_a, n_a), (b, row_b, n_b) = sides
        known = np.intersect1d(a, b)
        common = np.zeros((len(left), len(right)), np.float32)
        in_a, in_b = np.isin(a, known), np.isin(b, known)
        (at_a, row_a), (at_b, row_b) = [(np.searchsorted(known, h[m]), r[m]) for h, m, r in ((a, in_a, row_a), (b, in_b, row_b))]
        for first in range(0, len(known), 2048):
            marks = []
            for at, row, n in ((at_a, row_a, len(left)), (at_b, row_b, len(right))):
                some = (at >= first) & (at < first + 2048)
                mark = np.zeros((n, 2048), np.float32)
                mark[row[some], at[some] - first] = 1
                marks.append(mark)
            common += marks[0] @ marks[1].T
        group_a, group_b = left["group"].to_numpy(), right["group"].to_numpy()
        linked = _similar(common, n_a[:, None] + n_b) & (group_a[:, None] != group_b)
        # Only connections matter: each set names the first one that links lead to.
        label = np.arange(len(left))
        while True:
            reached = np.where(linked, label[:, None], len(left)).min(axis=0, initial=len(left))
            lower = np.minimum(label, np.where(linked, reached, len(left)).min(axis=1, initial=len(left)))
            if (lower == label).all():
                break
            label = lower
        nodes, moved, met = left["node"].to_numpy(), label < np.arange(len(left)), reached < len(left)
        return pa.table({"src": np.append(nodes[moved], right["node"].to_numpy()[met]),
                         "dst": np.append(nodes[label[moved]], nodes[reached[met]])})

    return others.groupBy("cluster", "i", "j").cogroup(every.groupBy("all_cluster", "i", "j")).applyInArrow(compare, "src long, dst long")


def _members(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, text_key, n_shingles, group) of each document; ``group`` is NULL for a text without words."""
    described = written(_describe(docs, id_col, text_col))
    sets = written(_distinct_sets(described))
    postings = written(_postings(sets))
    met = written(_hub_pairs(postings))
    near = _pairs(met, "node", "hub")
    # Sets that meet, directly or through others, form a cluster.
    clusters = linked_groups(near).withColumnRenamed("group", "cluster")
    crossing = written(_crossing_pairs(postings, clusters))
    texts = written(_texts(_nodes(near.unionAll(crossing)), sets, docs, id_col, text_col))

    links = written(_links(_pairs(met.filter("turn = 0"), "node", "hub").unionAll(crossing), texts))
    alone = met.filter("turn > 0").join(_nodes(links), "node", "left_anti")
    links = links.unionAll(written(_links(_pairs(alone, "node", "hub"), texts)))

    # The sets of a cluster can be linked without their hubs, so what these left apart is
    # compared in full.
    grouped = clusters.join(linked_groups(links), "node", "left").withColumn("group", F.coalesce("group", "node"))
    groups = linked_groups(links.unionByName(written(_links_within(grouped, texts))))

    return described.join(groups, "node", "left").select("id", "text_key", "n_shingles", F.coalesce("group", "node").alias("group"))


def near_duplicate_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` (the smallest id that
    links lead to, its own included) and ``kept`` (whether that is its own).

    A-Z count as lower case.  A text that is missing or has no words has no shingles, no
    links and is kept.  Rows that share an id belong to one group only if their texts are
    linked, and a missing id never names a group that has another.
    """
    named = _members(docs, id_col, text_col)
    smallest = named.filter("group IS NOT NULL").groupBy("group").agg(F.min("id").alias("smallest"))
    component = F.coalesce(F.col("smallest"), F.col("id"))
    return named.join(smallest, "group", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"))


def _nodes(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("src", "dst")).alias("node")).distinct()


def drop_near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.  Of rows that
    share this id, all stay.  If all ids of a group are missing, one of its rows stays."""
    rows = _members(docs, id_col, text_col).filter("group IS NOT NULL").groupBy("group", "id", "text_key").count()
    firsts = rows.groupBy("group").agg(F.min("id").alias("smallest"), F.min("text_key").alias("first_key"),
                                       F.sum("count").alias("rows")).filter("rows > 1")
    stays = F.coalesce(F.col("id") == F.col("smallest"), F.col("smallest").isNull() & (F.col("text_key") == F.col("first_key")))
    id_name, key_name = free_name(docs, "kept_id"), free_name(docs, "kept_key")
    # What goes, and what stays once only, as nothing tells its rows apart.
    named = written(rows.join(firsts, "group").filter(~stays | F.col("smallest").isNull()).select(
        F.col("id").alias(id_name), F.col("text_key").alias(key_name), stays.alias("once")))
    bits = _key_bits(named.select(F.xxhash64(id_name, key_name).alias("key")))

    @F.pandas_udf("boolean")
    def marked(keys: pd.Series) -> pd.Series:
        return pd.Series(_marked(bits, keys.to_numpy()))

    once = named.filter("once").drop("once")
    own_id, own_key = F.col(f"`{id_col}`").cast("long"), F.xxhash64(F.col(f"`{text_col}`"))
    same = own_id.eqNullSafe(F.col(id_name)) & (own_key == F.col(key_name))
    # Only documents that may be named take part in the joins; all others stay where they are.
    suspected = marked(F.xxhash64(own_id, own_key))
    doubtful = docs.filter(suspected)
    kept = docs.filter(~suspected).union(doubtful.join(named.drop("once"), same, "left_anti"))
    return kept if once.isEmpty() else kept.union(doubtful.join(once, same, "left_semi").dropDuplicates([text_col]))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of each row of ``documents``."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
