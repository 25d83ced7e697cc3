"""Finding benchmark passages in documents by winnowing.

Of every nine consecutive five-word hashes the smallest is a fingerprint, so
any run of thirteen words shared by two texts holds a fingerprint of both.
Document fingerprints that also occur in the benchmark are extended to the
thirteen-word windows around them, and those windows are joined with the items'.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from meterflow.llm.batches import map_rows, ngram_hashes, text_rows
from meterflow.llm.bitmaps import contains, seen_filters
from meterflow.sources.storage import materialized

WINDOW, GRAM = 13, 5
#: Bytes of words once A-Z are lower-cased: digits, a to z and all of non-ASCII text.
_WORD_BYTES = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b > 127 else b + 32 if 65 <= b < 91
                    else 32 for b in range(256))


def item_words(text: bytes | None) -> np.ndarray:
    words = text.translate(_WORD_BYTES).split() if text else []
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _slide(best: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """``best`` of each run of ``size`` values."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = best(values[:-step], values[step:])
        done += step
    return values


def fingerprints(grams: np.ndarray, size: int) -> np.ndarray:
    """Positions of the values that are the smallest of some run of ``size`` values."""
    if len(grams) < size:
        return np.empty(0, np.int64)
    lowest = np.pad(_slide(np.minimum, grams, size), size - 1)
    return np.flatnonzero(_slide(np.maximum, lowest, size) == grams)


def item_windows(words: np.ndarray) -> np.ndarray:
    """Hashes of an item's windows; an item of fewer words is one window."""
    return np.unique(ngram_hashes(words, min(WINDOW, len(words)))) if len(words) else words


def _item_hashes(texts: list) -> list[np.ndarray]:
    found = []
    for text in texts:
        words = item_words(text)
        grams = ngram_hashes(words, GRAM)
        marks = grams[fingerprints(grams, WINDOW - GRAM + 1)]
        found.append(np.unique(np.concatenate([item_windows(words), marks])))
    return found


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which benchmark items each document holds passages of.

    ``docs`` has ``doc_id`` (unique) and ``text``, ``benchmark`` has ``item_id``
    and ``text``; other columns are ignored.  Words are runs of ASCII letters
    and digits and of non-ASCII characters, A-Z lower-cased.  An item's windows are
    its runs of 13 words, or all of a shorter item.  Returned per document:
    ``doc_id``, ``n_words``, ``n_hit`` (words inside an occurrence of a window),
    ``items`` (sorted item ids with a window in the document) and
    ``contaminated`` (at least one word in twenty is hit).

    Texts without words hit nothing.  An item without an id still counts towards
    ``n_hit``.  An empty benchmark leaves every document clean.
    """
    items = text_rows(benchmark, "item_id")
    known, _ = seen_filters(items.select("text"), _item_hashes)
    shared = docs.sparkSession.sparkContext.broadcast(known)
    windows = materialized(map_rows(
        items, lambda ids, texts: (
            (i, int(w), min(WINDOW, len(words))) for i, text in zip(ids, texts)
            for words in [item_words(text)] for w in item_windows(words).view(np.int64)),
        f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, window long, width int"),
        "decontamination")
    short = [r.width for r in windows.where(F.col("width") < WINDOW)
             .select("width").distinct().collect()]

    def search(ids: list, texts: list):
        for doc_id, text in zip(ids, texts):
            words = item_words(text)
            grams = ngram_hashes(words, GRAM)
            marks = fingerprints(grams, WINDOW - GRAM + 1)
            marks = marks[contains(shared.value, grams[marks])]
            starts = np.unique(marks[:, None] - np.arange(WINDOW - GRAM + 1))
            starts = starts[(starts >= 0) & (starts <= len(words) - WINDOW)]
            found = [(WINDOW, starts, ngram_hashes(words, WINDOW)[starts])] if len(starts) else []
            found += [(n, np.arange(len(words) - n + 1), ngram_hashes(words, n))
                      for n in short if n <= len(words)]
            hits = []
            for width, starts, hashes in found:
                inside = contains(shared.value, hashes)
                hits += [{"window": w, "start": s, "width": width} for w, s in
                         zip(hashes[inside].view(np.int64).tolist(), starts[inside].tolist())]
            yield doc_id, len(words), hits

    searched = materialized(map_rows(
        text_rows(docs, "doc_id"), search,
        "doc_id long, n_words long, hits array<struct<window:long,start:int,width:int>>"),
        "decontamination")
    by_window = windows.groupBy("window").agg(F.collect_set("item_id").alias("items"))
    hit = (searched.select(F.col("doc_id").alias("hit_id"), F.inline("hits"))
           .join(by_window, "window").groupBy("hit_id")
           .agg(F.collect_list(F.struct("start", "width")).alias("spans"),
                F.collect_set("items").alias("items")))
    covered = F.expr("size(array_distinct(flatten(transform("
                     "spans, s -> sequence(s.start, s.start + s.width - 1)))))")
    return (searched.join(hit, searched["doc_id"] == hit["hit_id"], "left")
            .select("doc_id", "n_words",
                    F.when(F.col("spans").isNull(), 0).otherwise(covered).cast("long").alias("n_hit"),
                    F.coalesce(F.sort_array(F.array_distinct(F.flatten("items"))),
                               F.array().cast(windows.groupBy().agg(F.collect_set("item_id"))
                                              .schema[0].dataType)).alias("items"))
            .withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words")))
