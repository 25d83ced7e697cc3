"""Two Bloom filters over hashes: those seen at all, and those seen in two documents.

A filter grows with the number of hashes expected, up to a size that may be broadcast whatever
the input.  When a corpus outgrows that, more hashes look repeated than are: callers
confirm them exactly, so results never depend on the size of the filter.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SEGMENT_BYTES = 1 << 18
# Bounds of a filter's size: the largest has 537 million bits.
MIN_BYTES, MAX_BYTES = 1 << 23, 1 << 26


def filter_bytes(expected: int) -> int:
    """The size of a filter for that many hashes: a power of two with eight bits or more for each, within the bounds."""
    return min(max(1 << max(expected - 1, 0).bit_length(), MIN_BYTES), MAX_BYTES)


def _bits(hashes: np.ndarray, n_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions and masks of the two bits of each hash."""
    both = np.concatenate([hashes, hashes >> np.uint64(32)]) % np.uint64(n_bytes * 8)
    return (both >> np.uint64(3)).astype(np.int64), np.uint8(1) << (both & np.uint64(7)).astype(np.uint8)


def contains(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the filter (never False for one that is)."""
    at, mask = _bits(hashes, len(bitmap))
    found = (bitmap[at] & mask) != 0
    return found[:len(hashes)] & found[len(hashes):]


def add(bitmap: np.ndarray, hashes: np.ndarray) -> None:
    np.bitwise_or.at(bitmap, *_bits(hashes, len(bitmap)))


def seen_filters(df: DataFrame, hashes: Callable[..., list[np.ndarray]],
                 n_bytes: int = MIN_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """The filters ``once`` and ``twice`` over all rows of ``df``.

    ``hashes`` gets the columns of a batch as lists and returns one array of
    distinct uint64 hashes per row; ``once`` holds every hash, ``twice`` every
    hash of two rows or more.  Each task fills its own pair; the pairs are
    merged segment by segment on the executors, a hash in two tasks' ``once``
    filters counting as seen twice.  ``n_bytes`` is a multiple of 262,144.
    """
    schema = pa.schema([("segment", pa.int32()), ("once", pa.binary()), ("twice", pa.binary())])

    def rows(segments: dict[int, tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for k, pair in segments.items():
            yield pa.RecordBatch.from_pylist(
                [{"segment": k, "once": zlib.compress(pair[0], 1),
                  "twice": zlib.compress(pair[1], 1)}], schema)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros((2, n_bytes), np.uint8)
        for batch in batches:
            found = hashes(*(c.to_pylist() for c in batch.columns))
            if found:
                values, count = np.unique(np.concatenate(found), return_counts=True)
                add(twice, values[(count > 1) | contains(once, values)])
                add(once, values)
        yield from rows({i // SEGMENT_BYTES: (once[i:i + SEGMENT_BYTES], twice[i:i + SEGMENT_BYTES])
                         for i in range(0, n_bytes, SEGMENT_BYTES)
                         if once[i:i + SEGMENT_BYTES].any()})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                once, twice = (np.frombuffer(zlib.decompress(row[c]), np.uint8)
                               for c in ("once", "twice"))
                had = merged.get(row["segment"], np.zeros((2, SEGMENT_BYTES), np.uint8))
                merged[row["segment"]] = (had[0] | once, had[1] | twice | (had[0] & once))
        yield from rows(merged)

    ddl = "segment int, once binary, twice binary"
    once, twice = np.zeros((2, n_bytes), np.uint8)
    merged = (df.mapInArrow(fill, ddl).repartition(n_bytes // SEGMENT_BYTES, "segment")
              .mapInArrow(merge, ddl))
    for row in merged.collect():
        at = slice(row["segment"] * SEGMENT_BYTES, (row["segment"] + 1) * SEGMENT_BYTES)
        once[at] = np.frombuffer(zlib.decompress(row["once"]), np.uint8)
        twice[at] = np.frombuffer(zlib.decompress(row["twice"]), np.uint8)
    return once, twice
