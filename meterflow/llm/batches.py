"""Text rows as Arrow batches, and the word hashes that several operators share.

Texts travel to Python as UTF-8 bytes (``binary``), so no operator depends on
every string being valid text, and nothing is decoded without need.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from xxhash import xxh3_64_intdigest

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_rows(df: DataFrame, *columns: str | Column, text: str = "text") -> DataFrame:
    """The named columns with the text column as bytes (a null text stays null)."""
    return df.select(*columns, F.col(text).cast("binary").alias("text"))


def numbered(df: DataFrame, key: str) -> DataFrame:
    """``df`` with a number for each row as ``key``, whose own values go to ``own_key``.

    For operators that need unique ids, where rows may be repeated or have none.  ``df`` must be
    a stored table: its rows then get the same numbers whenever they are read.
    """
    return df.withColumn("own_key", F.col(key)).withColumn(key, F.monotonically_increasing_id())


def map_rows(df: DataFrame, rows: Callable[[list], Iterator[tuple] | list[tuple]],
             schema: str) -> DataFrame:
    """``rows`` applied to each Arrow batch's columns (as Python lists).

    ``rows`` gets one list per column of ``df`` and returns tuples in the
    order of ``schema``.
    """
    target = T.StructType.fromDDL(schema)
    arrow = to_arrow_schema(target)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = list(rows(*(c.to_pylist() for c in batch.columns)))
            columns = list(zip(*out)) if out else [[] for _ in arrow]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return df.mapInArrow(run, target)


def word_hashes(text: bytes | None) -> np.ndarray:
    """64-bit hashes of the words of ``text``, A-Z lower-cased, split at ASCII white space."""
    words = text.lower().split() if text else []
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """``values`` (uint64) with every input bit spread over all output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of ``width`` consecutive word hashes, in order."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.full(n, width, np.uint64)
    for i in range(width):
        total = total * MULTIPLIER + hashes[i:i + n]
    return mix(total)
