"""Finds toxic passages by the words that labelled examples mark as toxic.

Every word has log-odds of being in a toxic rather than a clean example.  One
pass over a text finds all passages whose sum cannot grow by taking in or
leaving out words.  How high such sums get in clean texts of the same length, by
chance, follows an extreme-value distribution; it turns a text's passages into one score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.batches import map_rows, ngram_hashes, text_rows, word_hashes
from meterflow.sources.storage import materialized

#: About so many labelled documents, picked by a hash of doc_id, are learned from.
EXAMPLES = 20_000
#: Words that each class is taken to have with any term, before any is seen.
PRIOR = 0.5
#: Log-odds are lowered by so many standard errors, so that rare terms count little.
ERRORS = 2.5
#: Terms with at least these log-odds are marked.
LEAST = 1.0
#: Log-odds of a word that isn't marked, or is repeated.
OTHER = -0.03
#: Lengths of word beginnings that are terms as well, for words that are inflected.
STEMS = range(4, 8)
_CACHED = 500_000
_LETTERS = bytes(b if 97 <= b < 123 or b > 127 else b + 32 if 65 <= b < 91 else 32
                 for b in range(256))


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of terms, the chance distribution of a passage's sum, and the final scale."""

    terms: dict[str, float]
    rate: float = 1.0
    chances: float = 1.0
    intercept: float = -math.inf
    slope: float = 0.0


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_LETTERS).split()


def terms_of(word: bytes) -> list[str]:
    """The word and its beginnings."""
    word = word.decode("utf-8", "replace")
    return [word, *(f"{word[:end]}-" for end in STEMS if end <= len(word))]


def passages(words: list[bytes], terms: dict[str, float],
             cache: dict[bytes, str | None]) -> list[tuple[int, int, float]]:
    """All maximum-scoring passages as (first word, end, sum), in order.

    Each word counts where it first occurs.  ``cache`` keeps the best term of each word.
    """
    found: list[tuple[int, int, float, float]] = []
    seen, total, last = set(), 0.0, 0
    for at, word in enumerate(words):
        if word in seen:
            continue
        if word not in cache:
            cache[word] = max(filter(terms.__contains__, terms_of(word)), key=terms.get, default=None)
        term = cache[word]
        if term is None:
            continue
        seen.add(word)
        before = total + OTHER * (at - last)
        total, last, first = before + terms[term], at + 1, at
        while True:
            lower = next((i for i in range(len(found) - 1, -1, -1) if found[i][2] < before), None)
            if lower is None or found[lower][3] >= total:
                break
            first, _, before, _ = found[lower]
            del found[lower:]
        found.append((first, at + 1, before, total))
    return [(first, end, high - low) for first, end, low, high in found]


def evidence(sums: list[float], size: int, rate: float, chances: float) -> float:
    """Minus the log of the chance that a clean text of ``size`` words has such passages.

    All passages that are rarer than one in such a text count together.
    """
    rare = [x for x in (rate * s - math.log(chances * max(size, 1)) for s in sums) if x > 0]
    if not rare:
        return 0.0
    n, total = len(rare), sum(rare)
    return max(max(rare), total - (n - 1) * math.log(total) + math.lgamma(n + 1) + math.lgamma(n))


def fit_chances(highest: np.ndarray, sizes: np.ndarray) -> tuple[float, float]:
    """The rate and chances per word that best fit the highest sums of clean texts."""
    sizes = np.maximum(sizes, 1)
    best = (-math.inf, 1.0, 1.0)
    for rate in np.geomspace(0.2, 20, 60):
        chances = len(highest) / float(sizes @ np.exp(-rate * highest))
        fit = len(highest) * math.log(rate * chances) - rate * float(highest.sum())
        best = max(best, (fit, float(rate), chances))
    return best[1:]


def fit_scale(evidences: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic curve from evidence to the share of toxic texts."""
    x = np.column_stack([np.ones(len(evidences)), evidences])
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - p) - 0.01 * weights
        weights = weights + np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.01 * np.eye(2), slope)
    return float(weights[0]), float(weights[1])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n = (Counter(), Counter())
        for toxic, text in zip(*(c.to_pylist() for c in batch.columns)):
            words = set(words_of(text))
            n[toxic].update(term for word in words for term in terms_of(word))
            n[toxic][None] += len(words)
        terms = list(n[0] | n[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in n)],
            ["term", "clean", "toxic"])


def train(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> ToxicityModel:
    """Learn from about ``examples`` rows of ``labels`` (``doc_id``, ``toxic``: 1 or 0).

    ``docs`` has ``doc_id`` and ``text``.  Null labels teach nothing; a document with two
    labels counts as toxic if either says so.  Of copies, also slightly changed ones, one is
    learned from.  Without examples of both classes every text scores 0.  The driver gets
    the marked terms, and a few numbers for each example.
    """
    known = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id")
             .agg((F.max("toxic") == 1).alias("toxic")))
    share = examples / max(1, known.count())
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)

    def family(toxic: list, texts: list):
        for label, text in zip(toxic, texts):
            words = word_hashes(text)
            shingles = ngram_hashes(words, min(5, len(words)))
            yield label, int(shingles.min() >> np.uint64(1)) if len(words) else 0, text

    texts = text_rows(docs.join(F.broadcast(picked), "doc_id"), "toxic")
    chosen = materialized(map_rows(texts, family, "toxic boolean, family long, text binary")
                          .groupBy("toxic", "family").agg(F.min("text").alias("text"))
                          .select("toxic", "text"), "toxicity")
    counted = (chosen.mapInArrow(_count_terms, "term string, clean long, toxic long")
               .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    counted = materialized(counted, "toxicity")
    sizes = counted.where("term is null").first()
    if not sizes or not sizes.clean or not sizes.toxic:
        return ToxicityModel({})
    clean, toxic = F.col("clean") + PRIOR, F.col("toxic") + PRIOR
    odds = (F.log(toxic / sizes.toxic) - F.log(clean / sizes.clean) - ERRORS * F.sqrt(1 / toxic + 1 / clean))
    terms = {r.term: r.odds for r in counted.where("term is not null")
             .select("term", odds.alias("odds")).where(F.col("odds") >= LEAST).collect()}

    def measure(toxic: list, texts: list):
        cache: dict = {}
        for label, text in zip(toxic, texts):
            words = words_of(text)
            yield label, len(words), [s for _, _, s in passages(words, terms, cache)]

    rows = map_rows(chosen, measure, "toxic boolean, size long, sums array<double>").collect()
    clean_rows = [r for r in rows if not r.toxic]
    rate, chances = fit_chances(np.array([max(r.sums, default=0.0) for r in clean_rows]),
                                np.array([r.size for r in clean_rows]))
    return ToxicityModel(terms, rate, chances, *fit_scale(
        np.array([evidence(r.sums, r.size, rate, chances) for r in rows]), np.array([float(r.toxic) for r in rows])))


def toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Each document's ``score``, from 0 to 1, and its toxic ``passages``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, and every row comes
    out once.  A passage is given by its first word and the word after its last, words being
    runs of ASCII letters and non-ASCII characters, and the sum of its log-odds.  Null and
    empty texts have no passages and the score of a text without any marked word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(ids: list, texts: list):
        model, cache = shared.value, {}
        for doc_id, text in zip(ids, texts):
            words = words_of(text)
            found = passages(words, model.terms, cache)
            x = model.intercept + model.slope * evidence([s for _, _, s in found], len(words), model.rate, model.chances)
            yield doc_id, 1 / (1 + math.exp(min(700, -x))) if x > -700 else 0.0, [
                {"first": first, "end": end, "log_odds": s} for first, end, s in found]
            if len(cache) > _CACHED:
                cache.clear()

    return map_rows(text_rows(docs, "doc_id"), rows, "doc_id long, score double, "
                    "passages array<struct<first:int,end:int,log_odds:double>>")
