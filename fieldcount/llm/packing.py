"""Packing of tokenised documents into training sequences of power-of-two lengths.

A document's token count is written as a sum of powers of two, and the document is cut
into pieces of these lengths, longest first.  Every piece is a sequence of its own, so no
sequence holds text of two documents and none needs padding.  Training batches then take
sequences of one length, which column ``length`` groups them by.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcount.llm.frames import free_name
from fieldcount.llm.text_arrays import Texts, separator_table

# The ranks of the same vocabulary as byte_bpe_50k.json, and how it splits texts.
TOKENIZER = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
END_ID = 1
SEQUENCE_TOKENS = 2048

# A blank before one of these bytes always begins a new word of byte-level BPE.  Left out
# are white space, control characters and the first bytes of white space beyond ASCII.
_WORD_BYTE = np.ones(256, dtype=bool)
_WORD_BYTE[:33] = False
_WORD_BYTE[[0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = False
_LETTER = separator_table(bytes([*range(65, 91), *range(97, 123)]))
# Apostrophes can open an ending such as 's, and bars belong to the end-of-text marker.
_MARK = separator_table(b'!"#$%&()*+,-./:;<=>?@[]^_{}~')
_PRINTED = separator_table(bytes(range(33, 127)))


def read_encoding(file: str) -> tiktoken.Encoding:
    """A byte-level BPE from its rank file; the end-of-text marker has the next free id."""
    with open(file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


class WordwiseTokenizer:
    """Token ids of many texts, by tokenising each distinct word once.

    Byte-level BPE never joins a blank to the word before it, a punctuation mark to the
    letter before it, or a single line break to the letter after it, so texts can be cut there.
    Words seen are remembered with their ids, up to ``most_ids`` ids in all, then
    forgotten; this changes the time taken, not the result.
    """

    def __init__(self, file: str, most_ids: int = 4_000_000):
        self.encoding, self.most_ids = read_encoding(file), most_ids
        self._forget()

    def _forget(self) -> None:
        self.known, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.start = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, texts: Texts, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        data = texts.data.tobytes()
        words = [data[a:b].decode("utf-8") for a, b in zip(starts.tolist(), ends.tolist())]
        plain = self.encoding.encode_ordinary
        found = [plain(w) if END_OF_TEXT not in w else self.encoding.encode(w, allowed_special="all") for w in words]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        place = np.arange(len(self.start) - 1, len(self.start) - 1 + len(found))
        self.start = np.append(self.start, self.start[-1] + np.cumsum(sizes))
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())))
        at = np.searchsorted(self.known, hashes)
        self.known, self.place = np.insert(self.known, at, hashes), np.insert(self.place, at, place)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and where each text's ids begin (one more than texts)."""
        data, offsets = texts.data, texts.offsets
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        begins = np.zeros(len(data), dtype=bool)
        letters = _LETTER[data]
        begins[:-1] = (data[:-1] == 0x20) & _WORD_BYTE[data[1:]]
        begins[offsets[1:][offsets[1:] > 0] - 1] = False
        begins[1:] |= letters[:-1] & _MARK[data[1:]]
        begins[2:] |= _PRINTED[data[:-2]] & (data[1:-1] == 0x0A) & letters[2:]
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        hashes = texts.span_hashes(starts, ends)
        order = np.argsort(hashes)
        ordered = hashes[order]
        heads = np.append(True, ordered[1:] != ordered[:-1])
        distinct, sample = ordered[heads], order[heads]
        if len(self.ids) > self.most_ids:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        new = np.append(self.known, np.uint64(0))[at] != distinct
        new |= at == len(self.known)
        if new.any():
            self._learn(texts, distinct[new], starts[sample[new]], ends[sample[new]])
            at = np.searchsorted(self.known, distinct)
        word = np.empty(len(starts), np.int64)
        word[order] = self.place[at][np.cumsum(heads) - 1]
        sizes = self.start[word + 1] - self.start[word]
        sums = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.repeat(self.start[word] - sums[:-1], sizes) + np.arange(sums[-1])]
        return ids, sums[np.searchsorted(starts, offsets)]


def binary_lengths(counts: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut counts into powers of two up to ``longest``, largest first.  Returns each
    piece's item and length."""
    powers = longest >> np.arange(longest.bit_length())
    times = (counts[:, None] & powers) // powers
    times[:, 0] = counts // longest
    times = times.ravel()
    at = np.repeat(np.arange(len(times)), times)
    return at // len(powers), powers[at % len(powers)]


def pack_documents(docs: DataFrame, tokenizer_file: str, *, longest: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per sequence: the document's id, ``start`` (its document's tokens before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (always 0, as a sequence is a single piece).

    ``longest`` is a power of two.  Each document ends with ``end_id``, which counts as one
    of its tokens, so an empty or missing text gives one sequence of one token.  Other
    columns are left out.  ``sequence_id`` is unique within one run and has gaps.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError("longest must be a power of two")
    key = "doc_id" if id_col == "text" else id_col
    rows = docs.select(F.col(f"`{id_col}`").alias(key), F.col(f"`{text_col}`").alias(free_name(docs, "text")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordwiseTokenizer(tokenizer_file)
        for batch in batches:
            for first, _, part in Texts.from_arrow(batch.column(1)).slices():
                ids, begins = tokenizer.encode(part)
                ids = np.insert(ids, begins[1:], end_id)
                begins = begins + np.arange(len(begins))
                counts = np.diff(begins)
                item, length = binary_lengths(counts, longest)
                ends = np.cumsum(length)
                packed = pa.Array.from_buffers(pa.large_binary(), len(length), [
                    None, pa.py_buffer(np.append(0, ends) * 4), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(first + item)), pa.array(ends - length - begins[item]),
                    pa.array(length, pa.int64()), packed.cast(pa.binary()), pa.array(counts[item], pa.int64()),
                ], names=[key, "start", "length", "ids", "doc_tokens"])

    kind = rows.schema[0].dataType.simpleString()
    pieces = rows.mapInArrow(pack, f"`{key}` {kind}, start long, length long, ids binary, doc_tokens long")
    return pieces.select("*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of ``documents`` went, with the CRC-32 of its token ids.  The
    tokenizer is read from the folder that TOKENIZER_DIR names."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
