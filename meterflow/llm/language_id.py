"""Language identification that allows for documents in several languages.

Each word's likelihood under every language comes from byte trigrams.
Expectation-maximisation estimates what share of a document's words each
language has, and a penalised likelihood decides how many languages to accept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.batches import map_rows, text_rows

BUCKETS = 1 << 16
#: Share of the probability that any language leaves to trigrams it was not trained on.
UNSEEN = 0.01
MAX_LANGUAGES = 512
UNKNOWN = "und"

#: ASCII letters in lower case; other ASCII characters separate words.
_LETTERS = bytes(b if 97 <= b < 123 or b > 127 else b + 32 if 65 <= b < 91 else 32
                 for b in range(256))
_ASCII_LETTER = re.compile(rb"[A-Za-z]")


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of trigram buckets, one column per language."""

    languages: list[str]
    log_p: np.ndarray


def has_letter(text: bytes | None) -> bool:
    return bool(text) and (_ASCII_LETTER.search(text) is not None
                           or any(map(str.isalpha, text.decode("utf-8", "replace"))))


def trigrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The trigram bucket around each byte of a word, and where each word starts."""
    data = np.frombuffer(b" " + text.translate(_LETTERS) + b" ", np.uint8)
    letter = data != 32
    code = data.astype(np.uint32)
    code = (code[:-2] << np.uint32(16)) | (code[1:-1] << np.uint32(8)) | code[2:]
    inside = letter[1:-1]
    buckets = (code[inside] * np.uint32(2654435761)) >> np.uint32(16)
    return buckets, np.flatnonzero(~letter[:-2][inside])


def train(labelled: DataFrame) -> LanguageModel:
    """Learn every ``lang`` of ``labelled`` (``text``, ``lang``) from all its rows.

    Rows without a text or label teach nothing.  Counts are summed on the
    executors; the driver gets at most 65,536 per language.  A column with more
    than 512 labels is refused, as it does not hold languages.
    """
    rows = text_rows(labelled.where("lang is not null and text is not null"), "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                if lang not in totals and len(totals) > MAX_LANGUAGES:
                    raise ValueError(f"more than {MAX_LANGUAGES} languages")
                np.add.at(totals.setdefault(lang, np.zeros(BUCKETS, np.int64)),
                          trigrams(text)[0], 1)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()),
                 pa.array(total[seen], pa.int64())], ["lang", "bucket", "n"])

    counts = (rows.mapInArrow(count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    table = np.zeros((BUCKETS, len(languages)))
    table[counts["bucket"], np.searchsorted(languages, counts["lang"])] = counts["n"]
    share = table / np.maximum(table.sum(0), 1)
    return LanguageModel(languages, np.log((1 - UNSEEN) * share + UNSEEN / BUCKETS)
                         .astype(np.float32))


def mixture(words: np.ndarray) -> tuple[np.ndarray, float]:
    """Language shares that fit ``words`` (log-likelihoods, a row each), and the fit."""
    top = words.max(1, keepdims=True)
    likelihood = np.exp(words - top)
    share = np.full(words.shape[1], 1 / words.shape[1])
    for _ in range(50):
        joint = likelihood * share
        total = joint.sum(1, keepdims=True)
        new = (joint / total).mean(0)
        done = np.abs(new - share).max() < 1e-3
        share = new
        if done:
            break
    return share, float((np.log(likelihood @ share + 1e-30) + top[:, 0]).sum())


def languages_of(text: bytes, log_p: np.ndarray) -> list[tuple[int, float]]:
    """Accepted languages of a text with letters, as (column, share), largest share first."""
    buckets, starts = trigrams(text)
    words = np.add.reduceat(log_p[buckets], starts, axis=0)
    share, _ = mixture(words)
    order = np.argsort(-share, kind="stable")
    chosen, best = [(int(order[0]), 1.0)], float(words[:, order[0]].sum())
    for size in range(2, len(order) + 1):
        if share[order[size - 1]] < 0.01:
            break
        shares, fit = mixture(words[:, order[:size]])
        fit -= (size - 1) * np.log(len(words) + 1)
        if fit <= best:
            break
        best = fit
        chosen = sorted(((int(c), float(s)) for c, s in zip(order, shares)), key=lambda x: -x[1])
    return chosen


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The languages of each document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returned are
    ``doc_id``, ``lang_pred`` (the language with the largest share of words),
    ``score`` (that share) and ``languages`` (all accepted ones with their shares).
    A null text, one without any letter, and every text under a model without
    languages have ``und``, score 0 and no languages.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(ids: list, texts: list):
        names, log_p = shared.value.languages, shared.value.log_p
        for doc_id, text in zip(ids, texts):
            if not names or not has_letter(text):
                yield doc_id, UNKNOWN, 0.0, []
                continue
            found = languages_of(text, log_p)
            yield (doc_id, names[found[0][0]], min(1.0, found[0][1]),
                   [{"lang": names[c], "share": s} for c, s in found])

    return map_rows(text_rows(docs, "doc_id"), rows,
                    "doc_id long, lang_pred string, score double, "
                    "languages array<struct<lang:string,share:double>>")
