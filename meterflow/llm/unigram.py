"""Smoothed unigram scores of documents, with counts of every word of a corpus.

Frequent words are broadcast; as each has a fixed least share of all tokens,
their number is bounded whatever the corpus.  All other words are joined by
key, and none of those is frequent enough to make a partition hot.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from meterflow.llm.batches import map_rows, text_rows, word_hashes
from meterflow.sources.storage import materialized

#: Words with at least this share of all tokens are broadcast: 2.5 million at most.
FREQUENT = 4e-7
#: Stands for the end of a text; no word contains a space.
END = xxh3_64_intdigest(b" end of text ")
_FLUSH = 500_000


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word hash (``token``) occurs in the texts, ends of texts included."""
    schema = pa.schema([("token", pa.int64()), ("n", pa.int64())])

    def flush(words: Counter, ends: int) -> pa.RecordBatch:
        hashes = [*map(xxh3_64_intdigest, words), END]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array(hashes, np.uint64).view(np.int64)),
             pa.array([*words.values(), ends], pa.int64())], schema=schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        ends = 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                words.update(text.lower().split() if text else ())
                ends += 1
                if len(words) > _FLUSH:
                    yield flush(words, ends)
                    words.clear()
                    ends = 0
        if ends:
            yield flush(words, ends)

    return (text_rows(docs).mapInArrow(count, "token long, n long")
            .groupBy("token").agg(F.sum("n").alias("n")))


def unigram_scores(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probability of each text under add-one smoothed word frequencies.

    Both tables have ``text`` (null counts as empty), ``docs`` also ``doc_id``
    (unique).  Tokens are words split at ASCII white space, A-Z lower-cased, and
    one end per text.  Returned are ``doc_id``, ``n_tokens``, ``n_known`` (tokens
    that occur in training), ``train_tokens`` and ``base_score``.  With an empty
    training table every token is unknown and scores log10(1/1) = 0.
    """
    counts = materialized(count_words(training), "unigram")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    often = counts.where(F.col("n") >= FREQUENT * total).toPandas().sort_values("token")
    shared = docs.sparkSession.sparkContext.broadcast(
        (often["token"].to_numpy(np.int64), np.log10(often["n"].to_numpy(np.float64) + 1)))

    def score(ids: list, texts: list):
        known, logs = shared.value
        for doc_id, text in zip(ids, texts):
            tokens = np.append(word_hashes(text), np.uint64(END)).view(np.int64)
            at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
            found = known[at] == tokens if len(known) else np.zeros(len(tokens), bool)
            rest, n = np.unique(tokens[~found], return_counts=True)
            yield (doc_id, len(tokens), int(found.sum()), float(logs[at[found]].sum()), rest, n)

    scored = materialized(map_rows(
        text_rows(docs, "doc_id"), score, "doc_id long, n_tokens long, n_frequent long, "
        "frequent_sum double, rest array<long>, n_rest array<long>"), "unigram")
    rare = (scored.select(F.col("doc_id").alias("rare_id"),
                          F.explode(F.arrays_zip("rest", "n_rest")).alias("word"))
            .select("rare_id", F.col("word.rest").alias("token"), "word.n_rest")
            .join(counts.where(F.col("n") < FREQUENT * total), "token")
            .groupBy("rare_id").agg(F.sum("n_rest").alias("n_rare"),
                                    F.sum(F.col("n_rest") * F.log10(F.col("n") + 1)).alias("rare_sum")))
    zero = F.lit(0)
    return (scored.join(rare, scored["doc_id"] == rare["rare_id"], "left")
            .select("doc_id", "n_tokens",
                    (F.col("n_frequent") + F.coalesce("n_rare", zero)).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"),
                    (F.col("frequent_sum") + F.coalesce("rare_sum", zero)
                     - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1))))
                    .alias("base_score")))
