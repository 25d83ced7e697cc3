"""Language-model scores by prediction by partial matching over bytes.

Each byte is predicted from the five before it.  A byte not seen after that
context is predicted from the next shorter one: an escape, whose probability is
estimated from the number of different bytes seen, and whose shorter context
excludes all bytes that the longer one would have predicted.

What followed each context is counted in a distributed table that grows with the
corpus.  There every run of six bytes in the texts to score gets its probability
once.  Common runs are broadcast; as each has a fixed least share of all bytes,
their number is bounded whatever the corpus.  All other runs are joined by key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.batches import map_rows, text_rows
from meterflow.sources.storage import materialized

#: Bytes of context.
DEPTH = 5
#: Fills the context before a text and ends it; never part of UTF-8.
EDGE = 0xFF
#: Runs with at least this share of all bytes are broadcast: 10 million at most.
COMMON = 1e-7
_FLUSH = 1 << 23
#: About so many runs are given their probabilities in one call.
_AT_ONCE = 1 << 14


def runs(text: bytes) -> np.ndarray:
    """Each byte of a text, and its end, as one number with the five bytes before it."""
    data = np.frombuffer(bytes([EDGE]) * DEPTH + text + bytes([EDGE]), np.uint8)
    code = np.zeros(len(text) + 1, np.int64)
    for i in range(DEPTH + 1):
        code <<= 8
        code |= data[i:i + len(code)]
    return code


def count_runs(docs: DataFrame) -> DataFrame:
    """How often each run occurs in the texts, in parts: a ``run`` can have several rows."""
    schema = pa.schema([("run", pa.int64()), ("n", pa.int64())])

    def flush(waiting: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [*map(pa.array, np.unique(np.concatenate(waiting), return_counts=True))], schema=schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                waiting.append(runs(text or b""))
                size += len(waiting[-1])
                if size >= _FLUSH:
                    yield flush(waiting)
                    waiting, size = [], 0
        if waiting:
            yield flush(waiting)

    return text_rows(docs).mapInArrow(count, "run long, n long")


def predict(run: np.ndarray, n: np.ndarray, depths: Iterable[int],
            shorter: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    """The probability of each run's last byte after contexts of growing ``depths``.

    ``run`` has all runs that share a context of the first depth, and ``n`` how often
    training has each.  ``shorter`` has, for the context one byte shorter than that: the
    byte's probability, how often it followed, and how often any byte or an escape did.
    The same three are returned for the last depth.
    """
    p, followed, size = shorter
    for depth in depths:
        _, first, at = np.unique(run & ((1 << 8 * depth + 8) - 1), return_index=True,
                                 return_inverse=True)
        _, context = np.unique((run[first] >> 8) & ((1 << 8 * depth) - 1), return_inverse=True)
        count = np.bincount(at, n)
        seen = count > 0
        kinds = np.bincount(context, seen)
        escapes = np.where(kinds < 256, kinds, 0)
        total = np.bincount(context, count) + escapes
        excluded = np.bincount(context, seen * followed[first])
        own = context[at]
        with np.errstate(divide="ignore", invalid="ignore"):
            escaped = escapes[own] / total[own] * p * size / (size - excluded[own])
            p = np.where(count[at] > 0, count[at] / total[own], np.where(total[own] > 0, escaped, p))
        followed, size = count[at], total[own]
    return p, followed, size


def run_scores(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Each ``run`` in the texts of ``docs``, its number of ``uses`` there and its ``log_p``."""
    none = F.lit(0).cast("long")
    counts = materialized(
        count_runs(training).select("run", "n", none.alias("uses"))
        .unionAll(count_runs(docs).select("run", none, "n"))
        .groupBy("run").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses")), "byte_contexts")
    short = (counts.groupBy(F.col("run").bitwiseAND((1 << 24) - 1).alias("run"))
             .agg(F.sum("n").alias("n")).toPandas().sort_values("run"))
    known = short["run"].to_numpy(np.int64)
    ones = np.ones(len(known))
    shared = docs.sparkSession.sparkContext.broadcast(
        (known, predict(known, short["n"].to_numpy(np.int64), range(3), (ones / 256, ones, ones * 256))))

    def deepen(table: pa.Table) -> pa.Table:
        known, shorter = shared.value
        run, n = (table[c].to_numpy() for c in ("run", "n"))
        at = np.searchsorted(known, run & ((1 << 24) - 1))
        p, _, _ = predict(run, n, range(3, DEPTH + 1), tuple(x[at] for x in shorter))
        return pa.table({"run": table["run"], "uses": table["uses"], "log_p": np.log10(p)})

    context = F.shiftright("run", 8).bitwiseAND((1 << 24) - 1)
    parts = counts.count() // _AT_ONCE + 1
    return (counts.groupBy(F.pmod(F.xxhash64(context), F.lit(parts)))
            .applyInArrow(deepen, "run long, uses long, log_p double"))


def model_scores(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``doc_id`` and ``score``, the log10 probability of each whole text after ``training``.

    Both tables have ``text``, ``docs`` also ``doc_id`` (unique); a null text counts as
    empty, whose probability is that of ending at once.  Without training texts every
    byte has the same probability.
    """
    scores = materialized(run_scores(docs, training), "byte_contexts")
    least = COMMON * (scores.agg(F.sum("uses")).first()[0] or 0)
    often = scores.where(F.col("uses") >= least).select("run", "log_p").toPandas().sort_values("run")
    shared = docs.sparkSession.sparkContext.broadcast(
        (often["run"].to_numpy(np.int64), often["log_p"].to_numpy(np.float64)))

    def score(ids: list, texts: list):
        known, logs = shared.value
        for doc_id, text in zip(ids, texts):
            own = np.sort(runs(text or b""))
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            found = known[at] == own if len(known) else np.zeros(len(own), bool)
            rest, n = np.unique(own[~found], return_counts=True)
            yield doc_id, float(logs[at[found]].sum()), rest, n

    scored = materialized(map_rows(text_rows(docs, "doc_id"), score,
                                   "doc_id long, common_sum double, rest array<long>, "
                                   "n_rest array<long>"), "byte_contexts")
    rare = (scored.select(F.col("doc_id").alias("rare_id"), F.inline(F.arrays_zip("rest", "n_rest")))
            .join(scores.where(F.col("uses") < least), F.col("rest") == F.col("run"))
            .groupBy("rare_id").agg(F.sum(F.col("n_rest") * F.col("log_p")).alias("rare_sum")))
    return (scored.join(rare, scored["doc_id"] == rare["rare_id"], "left")
            .select("doc_id", (F.col("common_sum") + F.coalesce("rare_sum", F.lit(0.0)))
                    .alias("score")))
