"""Groups the words of a corpus that are one letter apart under the most common spelling.

A word is spelled by a node of the trie of all words and one of the trie of all
reversed words, in one way for each place to cut it.  Skipping a letter between
the two nodes gives further pairs.  Words that share a pair are exactly one
letter apart: both skip a letter there (replaced), or one does (inserted).
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.batches import map_rows, text_rows
from meterflow.sources.storage import materialized

#: About so many words are numbered in one call.
BUCKET = 1 << 14
_FLUSH = 200_000
#: Runs of letters of Western European languages.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")


def count_words(docs: DataFrame) -> DataFrame:
    """How often each ``word``, a longest run of letters with A-Z lower-cased, is in the texts (``n``)."""
    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])
    flush = lambda words: pa.RecordBatch.from_arrays(
        [pa.array(list(words), pa.string()), pa.array(list(words.values()), pa.int64())], schema=schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                words.update(LETTERS.findall((text or b"").lower().decode("utf-8", "replace")))
                if len(words) > _FLUSH:
                    yield flush(words)
                    words.clear()
        yield flush(words)

    return (text_rows(docs).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def trie_paths(words: list[str], bucket: int, shared: dict[str, int]) -> Iterator[list[int]]:
    """The number of the trie node of every prefix of each word, the empty one first.

    ``words`` are sorted and belong to one ``bucket`` of all words.  Prefixes of the
    words that divide the buckets can occur in several; ``shared`` has their numbers,
    all negative.
    """
    last, path, new = "", [shared[""]], bucket << 32
    for word in words:
        same = 0
        for a, b in zip(last, word):
            if a != b:
                break
            same += 1
        del path[same + 1:]
        for end in range(same + 1, len(word) + 1):
            node = shared.get(word[:end]) if path[-1] < 0 else None
            if node is None:
                node, new = new, new + 1
            path.append(node)
        yield path
        last = word


def _divide(sample: list[str], buckets: int) -> tuple[list[str], dict[str, int]]:
    """Words that divide all words into buckets of about one size, and numbers for their prefixes."""
    sample = sorted(sample)
    cuts = sorted({sample[len(sample) * i // buckets] for i in range(1, buckets)} if sample else [])
    prefixes = {""}.union(*({cut[:end] for end in range(len(cut) + 1)} for cut in cuts))
    return cuts, {prefix: -1 - i for i, prefix in enumerate(sorted(prefixes))}


def spelling_keys(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``words`` with an ``id`` in alphabetical order, and the node pairs that spell each id.

    ``words`` has ``word`` (unique) and ``n``.  A pair (``prefix``, ``suffix``) is ``whole`` if
    it spells the word itself, else it skips a letter; ``repeat`` marks a letter equal to the
    one before, as skipping either gives the same word.  Some 30 words a bucket go to the driver.
    """
    buckets = words.count() // BUCKET + 1
    picked = words.where(F.pmod(F.xxhash64("word"), F.lit(BUCKET // 32)) == 0) if buckets > 1 else words.limit(0)
    sample = [r.word for r in picked.select("word").collect()]
    forward, backward = _divide(sample, buckets), _divide([w[::-1] for w in sample], buckets)
    shared = words.sparkSession.sparkContext.broadcast((forward, backward))

    def place(names: list, counts: list):
        cuts = shared.value[0][0]
        return ((bisect_right(cuts, word), word, n) for word, n in zip(names, counts))

    def number(key: tuple, table: pa.Table) -> pa.Table:
        (_, known), (cuts, _) = shared.value
        bucket = key[0].as_py()
        rows = sorted(zip(table["word"].to_pylist(), table["n"].to_pylist()))
        names = [word for word, _ in rows]
        return pa.table({
            "id": pa.array(range(bucket << 32, (bucket << 32) + len(rows)), pa.int64()),
            "word": pa.array(names, pa.string()), "n": pa.array([n for _, n in rows], pa.int64()),
            "nodes": pa.array(map(list, trie_paths(names, bucket, known)), pa.list_(pa.int64())),
            "back": pa.array([bisect_right(cuts, word[::-1]) for word in names], pa.int64())})

    def spell(key: tuple, table: pa.Table) -> pa.Table:
        rows = sorted((word[::-1], *row) for word, *row in
                      zip(*(table[c].to_pylist() for c in ("word", "id", "n", "nodes"))))
        columns = [array("q") for _ in range(4)]
        whole, repeat = bytearray(), bytearray()
        paths = trie_paths([r[0] for r in rows], key[0].as_py(), shared.value[1][1])
        for (word, own, n, nodes), path in zip(rows, paths):
            size = len(word)
            for column, values in zip(columns, (nodes + nodes[:-1], path[::-1] + path[-2::-1],
                                                [own] * (2 * size + 1), [n] * (2 * size + 1))):
                column.extend(values)
            whole += b"\1" * (size + 1) + bytes(size)
            repeat += bytes(size + 2)
            repeat += bytes(a == b for a, b in zip(word[-2::-1], word[::-1]))
        flags = {"whole": whole, "repeat": repeat}
        return pa.table({c: np.frombuffer(x, np.int64) for c, x in zip(("prefix", "suffix", "id", "n"), columns)}
                        | {c: np.frombuffer(x, bool) for c, x in flags.items()})

    placed = map_rows(words.select("word", "n"), place, "bucket long, word string, n long")
    numbered = materialized(placed.groupBy("bucket").applyInArrow(
        number, "id long, word string, n long, nodes array<long>, back long"), "spelling")
    return (numbered.select("id", "word", "n"),
            numbered.groupBy("back").applyInArrow(
                spell, "prefix long, suffix long, id long, n long, whole boolean, repeat boolean"))


def near_words(keys: DataFrame) -> DataFrame:
    """Per ``id`` with near words: how many (``n_near``), and the ``best``: its negated ``n`` and ``id``.

    Words that share a pair differ in one letter, so there are never more than letters.
    """
    own = F.col("own")
    other = lambda x: ((x.id != own.id) & ~(x.whole & own.repeat) & ~(x.repeat & own.whole))
    return (keys.groupBy("prefix", "suffix")
            .agg(F.collect_list(F.struct("id", "n", "whole", "repeat")).alias("words"))
            .where(F.size("words") > 1).select(F.explode("words").alias("own"), "words")
            .select(own.id.alias("id"), F.filter("words", other).alias("near")).where(F.size("near") > 0)
            .select("id", F.size("near").alias("n_near"),
                    F.array_min(F.transform("near", lambda x: F.struct((-x.n).alias("n"), x.id.alias("id"))))
                    .alias("best"))
            .groupBy("id").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best")))


def last_forms(forms: DataFrame) -> DataFrame:
    """The ``root`` that each ``id`` reaches by following ``form`` to the end; no chain may loop."""
    roots = materialized(forms.select("id", F.col("form").alias("root")), "spelling")
    while True:
        after = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        if not roots.join(after, "root", "left_semi").limit(1).count():
            return roots
        roots = materialized(roots.join(after, "root", "left")
                             .select("id", F.coalesce("next", "root").alias("root")), "spelling")


def spelling_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2,
                      times: int = 10) -> DataFrame:
    """Every word of the texts with the more common spelling that it is a variant of.

    ``docs`` has ``text``; other columns are ignored and null texts have no words.  Words
    are runs of letters, A-Z lower-cased, with at least ``min_length`` letters and
    ``min_count`` occurrences (``n``).  A word's ``form`` is the most common of the words
    that differ from it by one inserted, deleted or replaced letter (ties: the first in code-point order), if
    at least ``times`` as common (more than once), else null; ``form_n`` is its count and ``n_near`` the number of such
    words.  ``root`` follows forms to the last and is the word itself if it has none.
    """
    counts = materialized(count_words(docs).where(
        (F.col("n") >= min_count) & (F.length("word") >= min_length)), "spelling")
    words, keys = spelling_keys(counts)
    is_form = -F.col("best.n") >= times * F.col("n")
    found = materialized(
        words.join(near_words(keys), "id", "left")
        .select("id", "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                F.when(is_form, F.col("best.id")).alias("form"),
                F.when(is_form, -F.col("best.n")).alias("form_n")), "spelling")
    named = lambda name: words.select(F.col("id").alias(f"{name}_id"), F.col("word").alias(name))
    variants = (found.where("form is not null").select("id", F.col("form").alias("form_id"))
                .join(last_forms(found.where("form is not null")).withColumnRenamed("root", "root_id"), "id")
                .join(named("form"), "form_id").join(named("root"), "root_id").select("id", "form", "root"))
    return (found.drop("form").join(variants, "id", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
