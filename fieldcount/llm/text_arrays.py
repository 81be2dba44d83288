"""Vectorised handling of many texts at once, as UTF-8 bytes in numpy arrays.

A ``Texts`` holds the concatenated bytes of a batch and each text's offsets.  Words
are found and hashed for the whole batch in a few array operations, so no Python
code runs per word.  Hashes are polynomials over byte (or word) values modulo 2**64,
which prefix sums give for any span, followed by a bit mixer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Work on a slice takes some fifty times its size in memory.
SLICE_BYTES = 1 << 20
#: Steps over all bytes go by blocks of so many places, which stay in the processor's cache.
BLOCK = 1 << 15

_BASE = 0x9E3779B97F4A7C15 | 1
_ROOT = 0xD1342543DE82EF95
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def separator_table(separators: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(separators)] = True
    return table


_SPACES = separator_table(WHITE_SPACE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers_of(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base and of its inverse, modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known[0]) < n:
        size = max(n, 1 << 16)
        pair = []
        for b in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, b, dtype=np.uint64)
            steps[0] = 1
            pair.append(np.multiply.accumulate(steps))
        known = _powers[base] = (pair[0], pair[1])
    return known[0][:n], known[1][:n]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values, out=out[1:])
    return out


class Texts:
    """A batch of texts: ``data`` (all bytes) and ``offsets`` (one more than texts)."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @classmethod
    def from_arrow(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Texts of an Arrow string column; a missing text counts as empty."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
        column = column.cast(pa.large_string()).fill_null("")
        _, offsets, data = column.buffers()
        at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        return cls(raw[at[0]:at[-1]], at - at[0])

    def to_arrow(self) -> pa.Array:
        return pa.Array.from_buffers(
            pa.large_string(), len(self),
            [None, pa.py_buffer(np.ascontiguousarray(self.offsets, dtype=np.int64)),
             pa.py_buffer(np.ascontiguousarray(self.data))])

    def slices(self, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
        """Cut the batch between texts into parts of about ``size`` bytes; a longer
        text is a part of its own.  Yields (first text, end, part)."""
        first = 0
        while first < len(self):
            end = int(np.searchsorted(self.offsets, self.offsets[first] + size, side="right")) - 1
            end = min(max(end, first + 1), len(self))
            at = self.offsets[first:end + 1]
            yield first, end, Texts(self.data[at[0]:at[-1]], at - at[0])
            first = end

    def words(self, separators: np.ndarray = _SPACES) -> Words:
        """Maximal runs of bytes that are no separators; no run crosses texts."""
        inside = ~separators[self.data]
        begins, closes = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(inside))]
        begins[edges] = inside[edges]
        closes[edges - 1] = inside[edges - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
        return Words(self, starts, ends, np.searchsorted(starts, self.offsets))

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span, the same wherever they stand."""
        powers, inverses = _powers_of(_BASE, len(self.data) + 1)
        sums = prefix_sums(_BYTE_VALUES[self.data] * powers[:-1])
        return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


class Words:
    """Words of a batch: byte spans, and ``first``, where each text's words begin."""

    def __init__(self, texts: Texts, starts: np.ndarray, ends: np.ndarray, first: np.ndarray):
        self.texts, self.starts, self.ends, self.first = texts, starts, ends, first

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return self.texts.span_hashes(self.starts, self.ends)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and Rabin-Karp hash of every run of ``size`` words of one text."""
        n = len(self)
        if n < size:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        powers, inverses = _powers_of(_ROOT | 1, n)
        sums = prefix_sums(self.hashes() * powers)
        hashes = mix((sums[size:] - sums[:-size]) * inverses[:n - size + 1])
        room = np.repeat(self.first[1:], self.counts)[:n - size + 1]
        at = np.flatnonzero(np.arange(size, n + 1) <= room)
        return at, hashes[at]

    def keep(self, kept: np.ndarray) -> Texts:
        """The texts without the other words.  A word goes with the separators after
        it, so the rest of a text stays as it was."""
        if kept.all():
            return self.texts
        data, offsets = self.texts.data, self.texts.offsets
        follows = np.append(self.starts[1:], len(data))
        last = self.first[1:][self.counts > 0] - 1
        follows[last] = offsets[1:][self.counts > 0]
        gone = ~kept
        change = np.zeros(len(data) + 1, dtype=np.int8)
        np.add.at(change, self.starts[gone], 1)
        np.subtract.at(change, follows[gone], 1)
        stays = np.cumsum(change[:-1], dtype=np.int8) == 0
        sums = np.zeros(len(data) + 1, dtype=np.int64)
        np.cumsum(stays, out=sums[1:])
        return Texts(data[stays], sums[offsets])


def covered(n: int, starts: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """Which of n places lie in a run that begins at one of ``starts``."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(starts + size, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def first_places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes in ascending order, and the first place of each."""
    if not len(hashes):
        return hashes, np.zeros(0, np.int64)
    order = np.argsort(hashes)
    ordered = hashes[order]
    heads = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    return ordered[heads], np.minimum.reduceat(order, heads)


def window_hashes(data: np.ndarray, size: int, starts: np.ndarray | None = None) -> np.ndarray:
    """The hash of every run of ``size`` bytes, or of those at the ascending ``starts``."""
    n = max(len(data) - size + 1, 0)
    hashes = np.empty(n if starts is None else len(starts), dtype=np.uint64)
    block = max(BLOCK, 4 * size)
    powers, inverses = _powers_of(_BASE, block + size)
    for first in range(0, n, block):
        end = min(first + block, n)
        at, to = slice(0, end - first), slice(first, end)
        if starts is not None:
            to = slice(*np.searchsorted(starts, (first, end)))
            at = starts[to] - first
            if not len(at):
                continue
        part = data[first:end + size - 1]
        sums = prefix_sums(_BYTE_VALUES.take(part, mode="clip") * powers[:len(part)])
        hashes[to] = mix((sums[size:] - sums[:-size])[at] * inverses[at])
    return hashes
