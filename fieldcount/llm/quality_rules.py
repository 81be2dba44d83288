"""Document quality by weak supervision.

Simple rules look at counts taken from the whole text and vote "good", vote "bad" or
abstain.  No rule decides alone: expectation-maximisation over the vote patterns of all
documents estimates how far each rule can be trusted, and a document's votes then give
the probability that it is good.  There are at most 3 ** rules patterns, so Spark counts
documents per pattern and the driver fits the model on that small table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from fieldcount.llm.frames import without
from fieldcount.llm.text_arrays import Texts, covered, mix, separator_table

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters",
          "n_odd_words", "n_capitals", "n_exclamations", "n_sentence_ends")


def _share(part: str, of: str) -> Column:
    return F.col(part) / F.greatest(F.col(of), F.lit(1))


def _less_is_good(share: Column, good: float, bad: float) -> Column:
    """1 up to ``good``, -1 beyond ``bad``, otherwise 0: no vote."""
    return F.when(share <= good, 1).when(share > bad, -1).otherwise(0)


def rules() -> dict[str, Column]:
    """Each rule's vote: 1 good, -1 bad, 0 abstains."""
    word_length = _share("word_chars", "n_words")
    sentence = F.col("n_words") / F.greatest(F.col("n_sentence_ends"), F.lit(1))
    return {
        "word_length": F.when(word_length.between(3, 10), 1).when((word_length < 2) | (word_length > 20), -1)
        .otherwise(0),
        "symbols": _less_is_good(_share("n_symbols", "n_words"), 0.02, 0.1),
        "letters": F.when(_share("n_letters", "word_chars") >= 0.85, 1)
        .when(_share("n_letters", "word_chars") < 0.75, -1).otherwise(0),
        "odd_words": _less_is_good(_share("n_odd_words", "n_words"), 0.05, 0.15),
        "duplicate_lines": _less_is_good(_share("n_dup_lines", "n_lines"), 0.05, 0.3),
        "repeated_words": _less_is_good(_share("n_repeat_words", "n_words"), 0.05, 0.2),
        "capitals": _less_is_good(_share("n_capitals", "word_chars"), 0.15, 0.4),
        "exclamations": _less_is_good(_share("n_exclamations", "n_words"), 0.02, 0.1),
        "sentence_length": F.when(sentence.between(3, 60), 1).when((sentence > 150) | (sentence < 1.5), -1)
        .otherwise(0),
    }


def _repeats(hashes: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items occur again in the same text, and which of them are not the first."""
    keys = mix(hashes + texts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    again, later = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later[order[1:]] = same
    again[order[1:]] = same
    again[order[:-1]] |= same
    return again, later


_SYMBOL = separator_table(SYMBOLS)
_CAPITAL = separator_table(bytes(range(65, 91)))
_SPACE = separator_table(bytes([32, *range(9, 14)]))
_BREAK = separator_table(b"\n")
_END = separator_table(b".?!")
_EXCLAMATION = separator_table(b"!")
_LETTER = separator_table(bytes([*range(65, 91), *range(97, 123), *range(0xC3, 0xF5)]))
_PUNCTUATION = separator_table(bytes([*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]))


def text_counts(texts: Texts) -> dict[str, np.ndarray]:
    """The counts that the rules use, per text."""
    data, offsets = texts.data, texts.offsets

    def sums(marks: np.ndarray) -> np.ndarray:
        out = np.zeros(len(marks) + 1, dtype=np.int64)
        np.cumsum(marks, out=out[1:])
        return out

    def total(table: np.ndarray) -> np.ndarray:
        return np.diff(sums(table[data])[offsets])

    words = texts.words()
    text_of_word = np.repeat(np.arange(len(texts)), words.counts)
    places, hashes = words.windows(REPEAT_WINDOW)
    again, _ = _repeats(hashes, text_of_word[places])
    repeated = sums(covered(len(words), places[again], REPEAT_WINDOW))[words.first]

    lines = texts.words(_BREAK)
    with_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    text_of_line = np.repeat(np.arange(len(texts)), lines.counts)[with_word]
    _, later = _repeats(texts.span_hashes(lines.starts[with_word], lines.ends[with_word]), text_of_line)

    characters = ((data & 0xC0) != 0x80) & ~_SPACE[data]
    letters, marks = sums(_LETTER[data]), sums(_PUNCTUATION[data])
    # Without a letter, or with more than one punctuation mark.
    odd = (letters[words.ends] == letters[words.starts]) | (marks[words.ends] - marks[words.starts] > 1)
    return {
        "n_words": words.counts,
        "word_chars": np.diff(sums(characters)[offsets]),
        "n_symbols": total(_SYMBOL),
        "n_dup_lines": np.bincount(text_of_line[later], minlength=len(texts)),
        "n_repeat_words": np.diff(repeated),
        "n_lines": np.bincount(text_of_line, minlength=len(texts)),
        "n_letters": np.diff(letters[offsets]),
        "n_odd_words": np.diff(sums(odd)[words.first]),
        "n_capitals": total(_CAPITAL),
        "n_exclamations": total(_EXCLAMATION),
        "n_sentence_ends": total(_END),
    }


def with_text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with one column per count.  A missing text counts as empty.  Input
    columns with the names of counts are replaced."""
    docs = without(docs, *COUNTS)
    schema = StructType(list(docs.schema.fields))
    for name in COUNTS:
        schema = schema.add(name, LongType())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, part in Texts.from_arrow(batch[text_col]).slices():
                counts = text_counts(part)
                rows = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, *[pa.array(counts[n], pa.int64()) for n in COUNTS]],
                    names=[*rows.schema.names, *COUNTS])

    return docs.mapInArrow(count, schema)


def fit_rules(votes: np.ndarray, weights: np.ndarray, tolerance: float = 1e-9) -> tuple[float, np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns.

    ``votes`` has a row per pattern and a column per rule; ``weights`` holds the documents
    per pattern.  Returns the share of good documents; how often each rule votes -1, 0 and
    1 on bad and on good documents (class, rule, vote); and each pattern's probability of
    being good.  Most votes are "good" on nearly every document and so weigh little, while
    a rule that rarely speaks against a good document weighs much when it does.  The first
    guess takes patterns without a "bad" vote for good.  Stops when no probability moves by
    more than ``tolerance``.
    """
    cast = np.stack([votes == v for v in (-1, 0, 1)], axis=2).astype(float)
    # One document of each class on which the rule was right, and a little of the rest.
    prior = np.array([[1.0, 0.2, 0.2], [0.02, 0.2, 1.0]])[:, None, :]
    good = np.where((votes < 0).any(axis=1), 0.2, 0.95)
    while True:
        members = np.stack([(1 - good) * weights, good * weights])
        counts = np.einsum("cp,prv->crv", members, cast) + prior
        rates = counts / counts.sum(axis=2, keepdims=True)
        share = (members[1].sum() + 1) / (weights.sum() + 2)
        score = np.einsum("prv,crv->cp", cast, np.log(rates)) + np.log([1 - share, share])[:, None]
        updated = 1 / (1 + np.exp(np.clip(score[0] - score[1], -700, 700)))
        if np.abs(updated - good).max() <= tolerance:
            return share, rates, updated
        good = updated


def judge_quality(docs: DataFrame, *, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """``docs`` with the text counts, ``base_failed``, ``quality`` (the probability that
    the document is good) and ``kept``.

    ``base_failed`` marks texts with fewer than 10 words, or with over a fifth of their
    words in repeated 5-word windows; they are never kept.  Others are kept if ``quality``
    is at least ``least``.  A missing or empty text has base_failed.  Equal texts get equal
    verdicts.  Input columns with the names of added ones are replaced.
    """
    docs = without(docs, "base_failed", "quality", "kept")
    counted = with_text_counts(docs, text_col)
    votes = F.array(*[vote.cast("int") for vote in rules().values()])
    patterns = counted.groupBy(votes.alias("votes")).count().collect()
    if patterns:
        _, _, posterior = fit_rules(np.array([p["votes"] for p in patterns]), np.array([p["count"] for p in patterns]))
        known = F.create_map(*[x for p, q in zip(patterns, posterior)
                               for x in (F.lit("".join(map(str, p["votes"]))), F.lit(float(q)))])
        quality = known[F.array_join(votes.cast("array<string>"), "")]
    else:
        quality = F.lit(None).cast("double")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (counted.withColumn("base_failed", failed).withColumn("quality", quality)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and verdict for each row of ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return judge_quality(docs).drop("text")
