"""Corpus reports against brute force over a small folder with null ids and repeated rows."""

import base64
import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from meterflow.llm import queries

SHARED = "Every page of this invented site ends with this line"
TEXTS = [(i, f"Own words number{i} of text {i}\n {SHARED.upper()}\t\nlast") for i in range(7)]
TEXTS += [(7, None), (8, ""), (9, "a b a b a b a b a b # $"), (10, "same\nsame\n\nother" * 30)]
REPEATED = [(None, "nobody knows"), (None, "nobody knows"), (None, "another"), (3, "again"), (3, "again")]
PAGES = [(1, "<p>one</p>"), (2, "<p>one</p>"), (2, "<p>one</p>"), (3, None), (4, ""), (None, "<p>one</p>"),
         (None, "alone"), (5, "é" * 70_000)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    docs = "doc_id long, text string, lang string, source string"
    for name, rows in (("unique", TEXTS), ("repeated", TEXTS + REPEATED), ("empty", [])):
        spark.createDataFrame([(i, t, "en", "s") for i, t in rows], docs).write.parquet(f"{root}/{name}/documents.parquet")
        spark.createDataFrame([(i, f"http://h/{i}", h) for i, h in PAGES if rows], "page_id long, url string, html string"
                              ).write.parquet(f"{root}/{name}/pages.parquet")
    return root


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def in_order(rows):
    return sorted(rows, key=str)


def test_archived_pages(spark, folder):
    payloads = [(i, (h or "").encode()) for i, h in PAGES]
    stored = {p: max((i for i, q in payloads if p == q), key=lambda i: i or -1) for _, p in payloads}
    want, left = [], dict.fromkeys(stored, True)
    for page_id, payload in in_order(payloads):
        first = page_id == stored[payload] and left[payload]
        left[payload] = left[payload] and not first
        want.append((page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                     "response" if first else "revisit", None if first else stored[payload], None))
    assert in_order(map(tuple, queries.archived_pages(spark, f"{folder}/repeated").collect())) == in_order(want)


def test_shared_lines(spark, folder):
    strip = lambda line: re.sub("[A-Z]", lambda c: c[0].lower(), line.strip(" \t\n\v\f\r"))
    lines = {i: (t or "").split("\n") for i, t in TEXTS}
    holders = {}
    for i, own in lines.items():
        for key in {strip(line) for line in own}:
            holders.setdefault(key, []).append(i)
    gone = lambda i, key: len(key) >= 40 and len(holders[key]) >= 5 and i != max(holders[key])
    want = []
    for i, own in lines.items():
        kept = [line for line in own if not gone(i, strip(line))]
        want.append((i, len(own), len(own) - len(kept), sha256("\n".join(kept))))
    found = in_order(map(tuple, queries.shared_lines(spark, f"{folder}/unique").collect()))
    assert found == in_order(want) and sum(row[2] for row in want) == 6


def test_language_model_scores(spark, folder):
    rows = TEXTS + REPEATED
    held = lambda i: zlib.crc32(str("" if i is None else i).encode()) % 7 == 2
    tokens = lambda t: [w.lower() for w in (t or "").split()] + [None]
    counts = Counter(w for i, t in rows if not held(i) for w in tokens(t))
    size, kinds = sum(counts.values()), len(counts)
    want = [(i, held(i), len(tokens(t)), sum(w in counts for w in tokens(t)), size,
             round(sum(math.log10((counts[w] + 1) / (size + kinds + 1)) for w in tokens(t)), 6)) for i, t in rows]
    found = queries.language_model_scores(spark, f"{folder}/repeated").collect()
    assert in_order((*r[:5], round(r.base_score, 6)) for r in found) == in_order(want)
    assert all(r.score < 0 for r in found) and {r.held_out for r in found} == {True, False}


@pytest.mark.parametrize("query", [queries.archived_pages, queries.shared_lines, queries.languages,
                                   queries.language_model_scores, queries.source_wording, queries.near_duplicates])
def test_empty_tables_give_no_rows(spark, folder, query):
    assert query(spark, f"{folder}/empty").count() == 0
