"""Ranked search, fingerprints and whitening against direct calculations.  All texts and
vectors are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldcount.llm import ranked_search, spot_signatures, whitening

_random = random.Random(9)
_WORDS = ["".join(_random.choices("abcdeéß7", k=_random.randint(1, 4))) for _ in range(150)] + ["the", "of", "and"] * 20


def prose(n: int) -> str:
    return " ".join(_random.choice(_WORDS) for _ in range(n))


SAME = prose(30)
DOCS = [(i, prose(_random.randint(1, 80))) for i in range(150)] + [(i, SAME) for i in range(150, 230)] + [
    (300, None), (301, ""), (302, ";-)"), (303, "É The THE"), (None, SAME), (304, prose(20_000)), (5, SAME)]
QUERIES = [(1, SAME), (2, prose(12)), (3, prose(9)), (3, prose(9)), (4, None), (5, "unheard-of"), (6, "..."), (None, "the of"), (7, "THE É")]


def _terms(text):
    fold = {i: i + 32 for i in range(65, 91)}
    return [t.translate(fold) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def _ranked(k):
    """Scores of all documents, sorted."""
    docs = [(i, Counter(_terms(t))) for i, t in DOCS]
    n_docs, n_terms = sum(1 for _, c in docs if c), sum(c.total() for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    queries = {}
    for i, text in QUERIES:
        queries.setdefault(i, set()).update(_terms(text))
    out = []
    for item, terms in queries.items():
        scores = []
        for i, c in docs:
            norm = 50 + 50 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * norm))
                        for t in terms & c.keys())
            if score:
                scores.append((-score, i is None, i))
        out += [(item, rank + 1, i, -s) for rank, (s, _, i) in enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:k])]
    return Counter(out)


@pytest.mark.parametrize("size", [{}, {"shard_docs": 7}, {"shard_bytes": 300}])
def test_ranked_search_equals_scoring_all(spark, size):
    docs = spark.createDataFrame([(i, t, "x") for i, t in DOCS], "doc_id long, text string, terms string").repartition(3)
    queries = spark.createDataFrame(QUERIES, "item_id long, text string")
    index = ranked_search.build_index(docs, **size)
    assert Counter(tuple(r) for r in ranked_search.search(index, queries, k=10).collect()) == _ranked(10)
    assert Counter(tuple(r) for r in ranked_search.search(index, queries, k=10, block_terms=5).collect()) == _ranked(10)


def test_large_index_rows_have_files_of_their_own(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").coalesce(1)
    index = ranked_search.build_index(docs, shard_docs=20)
    files = index.groupBy(F.input_file_name()).count().collect()
    assert len(files) > 10 and {r["count"] for r in files} == {1}


def test_ranked_search_of_empty_tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    queries = spark.createDataFrame(QUERIES, "item_id long, text string")
    assert ranked_search.search(ranked_search.build_index(docs.limit(0)), queries).count() == 0
    assert ranked_search.search(ranked_search.build_index(docs), queries.limit(0)).count() == 0


def _signatures(text):
    """Chains as tuples of words; the beginning counts as the common word None."""
    words = re.findall(r"[^\W_]+", (text or "").lower())
    common = set(spot_signatures.COMMON_WORDS)
    if all(w in common for w in words) or not any(w in common for w in words):
        spots, content = range(len(words)), list(range(len(words)))
    else:
        spots, content = [i for i, w in enumerate(words) if w in common], [i for i, w in enumerate(words) if w not in common]
    chains = {(words[i], *[words[j] for j in [c for c in content if c > i][:2]]) for i in spots}
    return {c for c in chains if len(c) == 3} | ({(None, *[words[j] for j in content[:2]])} if words else set())


def test_fingerprints(spark):
    texts = [t for _, t in DOCS if not t or len(t) < 3000] + ["the of and", "of", "qx", "qx xq qx xq"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").withColumn(
        "print", spot_signatures.fingerprint(F.col("text")))
    other = rows.select((F.col("i") - 1).alias("i"), F.col("print").alias("other"))
    got = rows.join(other, "i").withColumn("near", spot_signatures.likeness(F.col("print"), F.col("other"))).collect()
    for r in got:
        a, b = _signatures(texts[r.i]), _signatures(texts[r.i + 1])
        assert len(r.print) == 8 * len(a)
        assert r.near == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)


def test_alike_documents(spark):
    texts = {i: t for i, t in DOCS if i is not None and i != 5}
    texts.update({400 + i: SAME + " the " + prose(i) for i in range(6)})
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {(r.query, r.match): r for r in spot_signatures.alike(docs, docs.filter("doc_id % 5 = 0")).collect()}
    prints = {}
    for i, t in sorted(texts.items()):
        prints.setdefault(frozenset(_signatures(t)), []).append(i)
    want = {(q, ids[0]): (len(ids), len(a & b) / len(a | b)) for a, queries in prints.items() for q in queries if q % 5 == 0
            for b, ids in prints.items() if a and b and len(a & b) >= 0.8 * len(a | b)}
    assert {k: (r.copies, pytest.approx(r.likeness)) for k, r in got.items()} == want


@pytest.mark.parametrize("n, size, k", [(400, 70, 20), (300, 6, 32), (5, 9, 4)])
def test_whitening_equals_dense_eigenvectors(spark, n, size, k):
    values = np.random.default_rng(n).standard_normal((n, size)) * np.linspace(1, 3, size) + 1e6
    odd = [None, [], [1.0], [float("nan")] * size, [float("inf")] * size, [None] * size]
    rows = spark.createDataFrame([(i, list(map(float, v))) for i, v in enumerate(values)] + [(-1, v) for v in odd],
                                 "whitened int, v array<double>").repartition(3)
    got, model = whitening.whiten(rows, vector_col="v", k=k)
    table = sorted((r.whitened, r.whitened_) for r in got.collect())
    centred = values - values.mean(axis=0)
    variances, vectors = np.linalg.eigh(centred.T @ centred / n)
    some = min(k, size, n - 1)
    want = (centred @ vectors / np.sqrt(np.abs(variances)))[:, ::-1][:, :some]
    assert [i for i, _ in table] == list(range(n)) and model.identity_error < 1e-6
    assert np.abs(np.abs([w for _, w in table]) - np.abs(want)).max() < 1e-5
    assert model.explained == pytest.approx(variances[::-1][:some] / variances.sum(), rel=1e-6)


def test_whitening_without_vectors(spark):
    empty = spark.createDataFrame([(1, None)], "vec_id long, v array<double>")
    rows, model = whitening.whiten(empty, vector_col="v")
    assert rows.count() == 0 and model is None
