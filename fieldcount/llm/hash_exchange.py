"""Which hashes of one group of documents do other groups have too?

A group sends its distinct hashes in ascending order, packed into one binary value per
bucket of the hash range.  A bucket compares what all groups sent and answers each with
one bit per hash.  However often a hash repeats within a group, it travels once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

ANSWER = "number int, bucket int, found binary"


def pack(hashes: np.ndarray, base: int) -> bytes:
    """Ascending hashes from ``base`` on, as differences of as few bytes as they need."""
    gaps = np.diff(hashes, prepend=np.uint64(base))
    width = max(1, (int(gaps.max()).bit_length() + 7) // 8)
    return bytes([width]) + gaps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpack(packed: bytes, base: int) -> np.ndarray:
    width = packed[0]
    gaps = np.frombuffer(packed, dtype=np.uint8, offset=1).reshape(-1, width)
    full = np.zeros((len(gaps), 8), dtype=np.uint8)
    full[:, :width] = gaps
    return np.cumsum(full.view("<u8")[:, 0], dtype=np.uint64) + np.uint64(base)


class Buckets:
    """``n`` equal parts of the range of 64-bit hashes."""

    def __init__(self, n: int):
        self.bases = [-(-(i << 64) // n) for i in range(n)]

    def _cuts(self, distinct: np.ndarray) -> np.ndarray:
        return np.append(np.searchsorted(distinct, np.array(self.bases, dtype=np.uint64)), len(distinct))

    def post(self, number: int, distinct: np.ndarray) -> pa.Table:
        """Rows (bucket, number, hashes) for the ascending hashes of group ``number``."""
        cuts = self._cuts(distinct)
        full = np.flatnonzero(np.diff(cuts))
        return pa.table({
            "bucket": pa.array(full, pa.int32()),
            "number": pa.array([number] * len(full), pa.int32()),
            "hashes": pa.array([pack(distinct[cuts[b]:cuts[b + 1]], self.bases[b]) for b in full], pa.binary()),
        })

    def answers(self, posted: DataFrame, *, earlier: bool) -> DataFrame:
        """Per group and bucket, a bit for each hash: whether another group has it, or with
        ``earlier`` whether a group with a smaller number has it."""
        bases = self.bases

        def answer(table: pa.Table) -> pa.Table:
            table = table.sort_by("number")
            bucket = table["bucket"][0].as_py()
            sent = [unpack(x.as_py(), bases[bucket]) for x in table["hashes"]]
            hashes = np.concatenate(sent)
            order = np.argsort(hashes, kind="stable")
            ordered = hashes[order]
            same = ordered[1:] == ordered[:-1]
            found = np.zeros(len(hashes), dtype=bool)
            found[order[1:]] = same
            if not earlier:
                found[order[:-1]] |= same
            parts = np.split(found, np.cumsum([len(x) for x in sent])[:-1])
            some = [i for i, x in enumerate(parts) if x.any()]
            return pa.table({
                "number": table["number"].combine_chunks().take(pa.array(some, pa.int64())),
                "bucket": pa.array([bucket] * len(some), pa.int32()),
                "found": pa.array([np.packbits(parts[i]).tobytes() for i in some], pa.binary()),
            })

        return posted.groupBy("bucket").applyInArrow(answer, ANSWER)

    def found(self, distinct: np.ndarray, answers: pa.Table) -> np.ndarray:
        """The answered bits, one for each of the hashes that were posted."""
        cuts = self._cuts(distinct)
        out = np.zeros(len(distinct), dtype=bool)
        for bucket, bits in zip(answers["bucket"].to_pylist(), answers["found"].to_pylist()):
            n = cuts[bucket + 1] - cuts[bucket]
            out[cuts[bucket]:cuts[bucket + 1]] = np.unpackbits(np.frombuffer(bits, np.uint8), count=n).astype(bool)
        return out
