"""Near-duplicate documents by min-max hashing of word shingles.

Every document is a set of shingles.  Under each random permutation of the
hash space both the smallest and the largest member are kept, so one hash
evaluation gives two signature values.  Bands of the signature propose groups
of documents; every link inside a proposed group is then decided on the full
sets, and the links' connected components are the result.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from meterflow.llm.batches import map_rows, mix, ngram_hashes, text_rows, word_hashes
from meterflow.llm.components import connected_components
from meterflow.sources.storage import materialized

#: 32 bands of 5 values from 80 permutations: two sets with similarity 0.8 share no
#: band with probability (1 - 0.8^5)^32, about three in a million.
BANDS, ROWS = 32, 5
PERMUTATIONS = BANDS * ROWS // 2
#: A block of documents that are compared with one another holds about so many
#: shingles and documents; larger groups are spread over pairs of blocks.
BLOCK_SHINGLES, BLOCK_DOCS = 2_000_000, 4_000

_random = np.random.default_rng(20_240_229)
_FACTOR = _random.integers(0, 2**31, (PERMUTATIONS, 1), np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSET = _random.integers(0, 2**32, (PERMUTATIONS, 1), np.uint32)


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct shingle hashes; a text of fewer words has its whole sequence as one."""
    words = word_hashes(text)
    return np.unique(ngram_hashes(words, min(width, len(words)))) if len(words) else words


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of the min-max signature of a non-empty set."""
    values = shingles.astype(np.uint32)
    low = np.full(PERMUTATIONS, 2**32 - 1, np.uint32)
    high = np.zeros(PERMUTATIONS, np.uint32)
    for start in range(0, len(values), 1024):
        hashed = values[start:start + 1024] * _FACTOR + _OFFSET
        np.minimum(low, hashed.min(1), out=low)
        np.maximum(high, hashed.max(1), out=high)
    rows = np.concatenate([low, high]).reshape(BANDS, ROWS).astype(np.uint64)
    keys = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        keys = mix(keys * np.uint64(31) + rows[:, i])
    return keys


def _sketches(width: int, ids: list, texts: list):
    for doc_id, text in zip(ids, texts):
        shingles = shingle_set(text, width)
        yield (doc_id, len(shingles), xxh3_128_digest(shingles.tobytes()),
               band_keys(shingles).view(np.int64) if len(shingles) else None)


def linked_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join every two of ``sets`` whose similarity reaches ``percent``.

    Shared shingles are counted exactly for all sets at once: frequent shingles
    by a matrix product, the others through the list of sets that hold them.
    Returned is one link per row to the first set it is linked with and one to
    every further set not yet connected, so the links stay fewer than the sets.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    dense = held > max(8, n // 8)
    matrix = np.zeros((n, int(dense.sum())), np.float32)
    inside = dense[column]
    matrix[owner[inside], (np.cumsum(dense) - 1)[column[inside]]] = 1
    rare = ~inside & (held[column] > 1)
    order = np.argsort(column[rare], kind="stable")
    by_shingle, holders = column[rare][order], owner[rare][order]
    first = np.searchsorted(by_shingle, np.arange(len(held)))
    rare_owner, rare_column = owner[rare], column[rare]
    root = np.arange(n)
    links = []
    step = max(1, 4_000_000 // n)
    for start in range(0, n, step):
        stop = min(n, start + step)
        shared = matrix[start:stop] @ matrix.T
        lo, hi = np.searchsorted(rare_owner, (start, stop))
        for at in range(lo, hi, 200_000):
            columns = rare_column[at:min(hi, at + 200_000)]
            times = held[columns]
            begins = np.repeat(first[columns] - np.cumsum(times) + times, times)
            others = holders[begins + np.arange(times.sum())]
            rows = np.repeat(rare_owner[at:min(hi, at + 200_000)] - start, times)
            shared += np.bincount(rows * n + others, minlength=shared.size).reshape(shared.shape)
        union = sizes[start:stop, None] + sizes[None, :] - shared
        close = 100 * shared >= percent * union
        for i in range(start, stop):
            partners = np.flatnonzero(close[i - start])
            new = np.unique(root[partners])
            if len(new) > 1:
                links += [(int(new[0]), int(r)) for r in new[1:]]
                root[np.isin(root, new)] = new[0]
    return links


def _links(width: int, percent: int, group: pd.DataFrame) -> pd.DataFrame:
    sets = [shingle_set(t, width) for t in group["text"]]
    ids = group["doc_id"].to_numpy()
    pairs = np.array(linked_pairs(sets, percent), np.int64).reshape(-1, 2)
    return pd.DataFrame({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Each document's near-duplicate group.

    ``docs`` has ``doc_id`` (unique, long) and ``text``; other columns are
    ignored.  Two documents are linked when their sets of ``width``-word shingles
    share at least ``percent`` hundredths of their union.  Returned per document:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id reachable
    over links, itself included) and ``kept`` (it is that smallest one).

    A document without words (null, empty or blank text) has no shingles and is
    linked with nothing.  Documents with equal sets form one class at once and
    only its smallest doc_id takes part in the search, so any number of exact
    copies costs one comparison.  An empty table gives an empty result.
    """
    sketches = materialized(map_rows(
        text_rows(docs, "doc_id"), partial(_sketches, width),
        "doc_id long, n_shingles long, set_key binary, bands array<long>"), "near-duplicates")
    classes = materialized(
        sketches.where("n_shingles > 0").groupBy("set_key")
        .agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("first"))
        .select("set_key", "first.*"), "near-duplicates")

    banded = classes.select("doc_id", F.explode("bands").alias("band"))
    shared = (banded.groupBy("band").agg(F.min("doc_id").alias("pivot"), F.count("*").alias("n"))
              .where("n > 1").select("band", "pivot"))
    proposed = connected_components(
        banded.join(shared, "band").select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")))

    members = classes.select("doc_id", "n_shingles").join(
        proposed.withColumnRenamed("node", "doc_id"), "doc_id")
    blocks = members.groupBy("component").agg(
        F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES,
                          F.count("*") / BLOCK_DOCS)).cast("int").alias("blocks"))
    placed = (members.join(blocks, "component")
              .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
              .select("doc_id", "component", F.least("block", "other").alias("low"),
                      F.greatest("block", "other").alias("high")))
    links = (text_rows(docs, "doc_id").join(placed, "doc_id")
             .groupBy("component", "low", "high")
             .applyInPandas(lambda group: _links(width, percent, group), "a long, b long"))
    groups = connected_components(links)

    grouped = classes.select("set_key", "doc_id").join(
        groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "set_key", F.coalesce("component", "doc_id").alias("component"))
    return (sketches.join(grouped, "set_key", "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
