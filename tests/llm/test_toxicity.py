"""Toxic passages: the search against all possible ones, and held-out accuracy on invented texts."""

import itertools
import random

import pytest

from meterflow.llm import toxicity

WORDS = [a + b + c for a, b, c in itertools.product("ka lo mi su ter ven".split(), repeat=3)]


def maximal(scores):
    """The best run of ``scores``, then those left and right of it, while their sum is above 0."""
    runs = [(sum(scores[i:j]), -i, -j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
    best, first, end = max(runs, default=(0, 0, 0))
    if best <= 0:
        return []
    first, end = -first, -end
    return (maximal(scores[:first]) + [(first, end, best)]
            + [(end + i, end + j, s) for i, j, s in maximal(scores[end:])])


def test_passages_are_all_maximal_ones(monkeypatch):
    monkeypatch.setattr(toxicity, "OTHER", -1.0)
    draw = random.Random(2)
    terms = {word: draw.uniform(0.5, 4) for word in WORDS[:40]}
    for _ in range(200):
        words = draw.sample(WORDS[:draw.choice([45, 80, 200])], draw.randrange(30))
        want = maximal([terms.get(word, -1.0) for word in words])
        got = toxicity.passages([w.encode() for w in words], terms, {})
        assert [(i, j) for i, j, _ in got] == [(i, j) for i, j, _ in want]
        assert [s for *_, s in got] == pytest.approx([s for *_, s in want])


def test_held_out_texts(spark, make_docs):
    """The marked words are invented for the test; ``grumb`` takes endings."""
    draw = random.Random(4)
    rows = []
    for i in range(900):
        words = draw.choices(WORDS, k=draw.randrange(20, 300))
        if i % 5 == 0:
            for _ in range(4):
                words[draw.randrange(len(words))] = draw.choice(["Blasted", "grumb" + draw.choice(WORDS)])
        rows.append((i, " ".join(words)))
    docs = make_docs(rows + [(900, None), (901, ""), (902, "1 2"), (903, rows[0][1]), (904, "ka " * 200_000)])
    labels = spark.createDataFrame([(i, int(i % 5 == 0), "x") for i in range(600)] + [(0, 1, "x"), (1, None, "x")],
                                   "doc_id long, toxic int, text string")
    model = toxicity.train(docs, labels)
    found = {r.doc_id: r for r in toxicity.toxicity(docs, model).collect()}
    wrong = sum((found[i].score >= 0.5) != (i % 5 == 0) for i in range(600, 900))
    assert wrong <= 6
    assert found[0].score == found[903].score >= 0.5 and found[0].passages
    assert all(found[i].score < 0.5 and not found[i].passages for i in (900, 901, 902, 904))


def test_without_examples_or_documents(spark, make_docs, odd_docs):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    clean = spark.createDataFrame([(4, 0), (5, 0)], none.schema)
    for labels in (none, clean):
        scored = toxicity.toxicity(odd_docs, toxicity.train(odd_docs, labels)).collect()
        assert len(scored) == 9 and {r.score for r in scored} == {0.0}
    repeated = make_docs([(None, "a"), (None, "a"), (1, "b"), (1, "b")])
    assert toxicity.toxicity(repeated, toxicity.ToxicityModel({})).count() == 4
    assert toxicity.toxicity(odd_docs.limit(0), toxicity.train(odd_docs.limit(0), none)).count() == 0
