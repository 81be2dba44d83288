"""Language identification with hashed subword embeddings.

A text is the average of the embeddings of its character runs (three and four bytes,
hashed into a fixed number of rows), and a linear softmax names the language.  Both are
trained together by stochastic gradient descent on a bounded sample.  As the score is
linear in the average, tasks only need one small table of scores per hashed run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructType

from fieldcount.llm.frames import free_name, without
from fieldcount.llm.text_arrays import WHITE_SPACE, Texts

BUCKETS = 8192
DIMENSIONS = 16
#: Most documents, and longest texts in bytes, that the fit reads.
SAMPLE_DOCUMENTS = 3000
SAMPLE_TEXT_BYTES = 20_000
UNKNOWN = "und"

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[list(WHITE_SPACE)] = 32
_LATIN = np.zeros(256, dtype=bool)
_LATIN[[*range(65, 91), *range(97, 123)]] = True


def subwords(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character runs of each text in turn, and how many each text has."""
    folded = _FOLD[texts.data]
    places, rows = [], []
    for size in (3, 4):
        n = len(folded) - size + 1
        if n < 1:
            continue
        run = np.zeros(n, dtype=np.uint32)
        for i in range(size):
            run |= folded[i:i + n] << np.uint32(8 * i)
        row = ((run * np.uint32(0x9E3779B1)) ^ np.uint32(size * 0x3BD1E995 % 2**32)) >> np.uint32(19)
        text = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))[:n]
        inside = np.arange(size, n + size) <= texts.offsets[1:][text]
        places.append(text[inside])
        rows.append(row[inside])
    if not rows:
        return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
    text = np.concatenate(places)
    order = np.argsort(text, kind="stable")
    return np.concatenate(rows)[order], np.bincount(text, minlength=len(texts))


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    """``table`` holds each run's score per language.  ``scale`` calibrates the
    probabilities; below ``least`` a prediction counts as rejected."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    scale: float = 1.0
    least: float = 0.0

    def scores(self, texts: Texts) -> np.ndarray:
        runs, counts = subwords(texts)
        out = np.tile(self.bias, (len(texts), 1))
        some = np.flatnonzero(counts)
        if len(some):
            starts = (np.cumsum(counts) - counts)[some]
            out[some] += np.add.reduceat(self.table[runs], starts, axis=0) / counts[some, None]
        return out

    def probabilities(self, texts: Texts) -> np.ndarray:
        return _softmax(self.scores(texts) * self.scale)


def fit_languages(texts: list[str], labels: list[str], *, epochs: int = 12, rate: float = 20.0, seed: int = 7) -> LanguageModel:
    """Train on labelled texts.  A tenth of them is held back to calibrate: one factor for
    all scores, then the rejection threshold that leaves 99 % of accepted ones right."""
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    batch = Texts.from_arrow(pa.array(texts, pa.string()))
    runs, counts = subwords(batch)
    ends = np.cumsum(counts)
    random = np.random.default_rng(seed)
    order = random.permutation(len(texts))
    held, used = order[:len(order) // 10], order[len(order) // 10:]
    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = np.zeros((DIMENSIONS, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)

    def shares(some: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(runs[ends[i] - counts[i]:ends[i]], minlength=BUCKETS) / max(counts[i], 1)
                         for i in some]).astype(np.float32)

    steps = [part for _ in range(epochs) for part in np.array_split(random.permutation(used), len(used) // 32 + 1)]
    for step, part in enumerate(steps):
        if not len(part):
            continue
        x = shares(part)
        average = x @ embeddings
        error = _softmax(average @ weights + bias)
        error[np.arange(len(part)), target[part]] -= 1
        error *= rate * (1 - step / len(steps)) / len(part)
        back = error @ weights.T
        weights -= average.T @ error
        bias -= 0.01 * error.sum(axis=0)
        embeddings -= x.T @ back
    model = LanguageModel(languages, embeddings @ weights, bias)
    if len(held):
        own = Texts.from_arrow(pa.array([texts[i] for i in held], pa.string()))
        scores = model.scores(own)
        at = np.arange(len(held))
        model.scale = float(min(np.geomspace(0.1, 10, 41), key=lambda s: -np.log(
            _softmax(scores * s)[at, target[held]] + 1e-12).mean()))
        sure = _softmax(scores * model.scale)
        best, right = sure.max(axis=1), sure.argmax(axis=1) == target[held]
        falling = np.argsort(-best)
        good = np.flatnonzero(np.cumsum(right[falling]) >= 0.99 * np.arange(1, len(held) + 1))
        model.least = float(best[falling[good[-1]]]) if len(good) else 1.0
    return model


def sample_languages(docs: DataFrame, usable: Column, *, id_col: str = "doc_id", text_col: str = "text",
                     lang_col: str = "lang") -> tuple[list[str], list[str]]:
    """Texts and labels of at most SAMPLE_DOCUMENTS usable documents, chosen by a hash of
    id and text; missing labels, empty and very long texts are not used.  Rows are counted
    first, so that tasks send the driver little more than the sample, however many they are."""
    place = free_name(docs, "place")
    rows = docs.filter(usable & F.col(lang_col).isNotNull() & F.octet_length(text_col).between(1, SAMPLE_TEXT_BYTES))
    share = min(1.0, 1.2 * SAMPLE_DOCUMENTS / max(rows.count(), 1))
    rows = rows.select(text_col, lang_col, F.xxhash64(id_col, text_col).alias(place)).filter(
        F.col(place) / 2.0**63 <= 2 * share - 1)
    chosen = rows.orderBy(place).limit(SAMPLE_DOCUMENTS).collect()
    return [r[0] for r in chosen], [r[1] for r in chosen]


def predict_languages(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (its probability) and ``accepted`` (whether
    that is enough).  Texts that are missing or have no letter get ``und`` with score 0; so
    do all texts if there is no model.  Input columns with these names are replaced."""
    docs = without(docs, "lang_pred", "score", "accepted")
    schema = StructType(list(docs.schema.fields)).add("lang_pred", StringType()).add("score", DoubleType()).add(
        "accepted", BooleanType())

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, part in Texts.from_arrow(batch[text_col]).slices(1 << 20):
                rows = batch.slice(first, end - first)
                latin = np.diff(np.append(0, np.cumsum(_LATIN[part.data]))[part.offsets]) > 0
                written = latin.copy()
                for i in np.flatnonzero(~latin):
                    written[i] = any(c.isalpha() for c in rows[text_col][i].as_py() or "")
                if model is None:
                    written[:] = False
                    sure = np.zeros((len(part), 1))
                else:
                    sure = model.probabilities(part)
                names = np.array(model.languages if model else [UNKNOWN], dtype=object)[sure.argmax(axis=1)]
                score = np.where(written, sure.max(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays([
                    *rows.columns, pa.array(np.where(written, names, UNKNOWN), pa.string()), pa.array(score, pa.float64()),
                    pa.array(written & (score >= (model.least if model else 1)))], names=schema.names)

    return docs.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each row of ``documents``.  A quarter of the ids, chosen by their
    CRC-32, is held out from training to measure accuracy on."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    texts, labels = sample_languages(docs, ~held_out)
    model = fit_languages(texts, labels) if texts else None
    return predict_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
