"""The comparison of sources against brute force over invented texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from meterflow.llm import source_divergence
from meterflow.llm.k2_tree import K2Tree, joint_leaves

SCHEMA = "text string, lang string, source string, term string, n long, value string"


def lower(text):
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text)


def brute_force(rows, min_docs, top):
    counts, doc_counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = list(map(lower, re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")))
        counts[lang or "", source or ""].update(terms)
        doc_counts[lang or ""].update(set(terms))
    differ = lambda p, q: (p - q) ** 2 // q
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in doc_counts[lang].items() if n >= min_docs]
        own = {source: n for (own, source), n in counts.items() if own == lang}

        def shares(n):
            size = sum(n[t] for t in kept) + len(kept)
            return {t: 1 + 10 ** 9 * (n[t] + 1) // size for t in kept}

        p, q = {s: shares(n) for s, n in own.items()}, shares(sum(own.values(), Counter()))
        for source, n in own.items():
            parts = {"pair": [(o, sum(differ(p[source][t], p[o][t]) for t in kept)) for o in own if o != source],
                     "term": [(t, differ(p[source][t], q[t])) for t in kept if n[t] and p[source][t] > q[t]]}
            for part, items in parts.items():
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))
                for rank, (item, value) in enumerate(ranked[:top if part == "term" else None], 1):
                    yield lang, source, part, item, value, rank


@pytest.mark.parametrize("rows, entries", [(32, 1 << 15), (3, 40)])
def test_audit_equals_brute_force(spark, monkeypatch, rows, entries):
    monkeypatch.setattr(source_divergence, "ROWS", rows)
    monkeypatch.setattr(source_divergence, "ENTRIES", entries)
    draw = random.Random(7)
    words = [a + b for a in ("Ka", "lo", "mi", "é", "STRAẞE", "ß") for b in ("", "n", "R", "x-y", "9z")]
    docs = [(" ".join(draw.choices(words[source % 5:], k=draw.randrange(60))), lang, f"s{source}")
            for lang in ("en", None) for source in range(9) for _ in range(4)]
    docs += [(None, "en", None), ("", "en", "empty"), ("only once", "xx", "a"), ("12 !", "xx", "b"),
             ("long " * 40_000, "en", "s1"), ("same row", "yy", "a")] + [("same row", "yy", "a")] * 3
    table = spark.createDataFrame([(*d, "t", 1, "v") for d in docs], SCHEMA)
    found = source_divergence.audit(table, top=6)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(docs, 3, 6))
    assert source_divergence.audit(table.limit(0)).count() == 0


def test_joint_leaves_are_the_columns_with_a_value_in_either_row():
    draw = np.random.default_rng(1)
    a, b = (draw.integers(1, 9, (n, 21)) * (draw.random((n, 21)) < 0.15) for n in (5, 3))
    trees = [K2Tree(len(m), *np.nonzero(m), m[np.nonzero(m)], 5) for m in (a, b)]
    want = sorted((i, j, a[i, c], b[j, c]) for i in range(5) for j in range(3) for c in range(21)
                  if a[i, c] or b[j, c])
    assert sorted(zip(*(x.tolist() for x in joint_leaves(*trees)))) == want
