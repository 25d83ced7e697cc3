"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from meterflow.llm import spelling


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def brute_force(words):
    near = {w: [v for v in words if one_apart(v, w)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if words[v] >= 10 * words[w]}
    for word, n in words.items():
        root = word
        while root in form:
            root = form[root]
        yield word, form.get(word), root, n, len(near[word]), words.get(form.get(word))


@pytest.mark.parametrize("bucket", [1 << 14, 64])
def test_variants_equal_comparison_of_all_pairs(make_docs, monkeypatch, bucket):
    monkeypatch.setattr(spelling, "BUCKET", bucket)
    draw = random.Random(11)
    words = Counter()
    for i in range(12):
        word = "".join(draw.choices("abéß"[:2 + i % 3], k=7 + i % 4))
        words[word] += 3000
        for times in (250, 20, 2, 2, 2):
            at = draw.randrange(len(word) + 1)
            word = word[:at] + draw.choice(["", "a", "ü"]) + word[at + draw.randrange(2):]
            words[word] += times
    words["x" * 3000] += 20
    words["x" * 2999] += 2
    text = "\n".join(f"{word.replace('a', 'A')} 1" * n for word, n in words.items())
    docs = make_docs([(1, text), (2, "singles onceonly short short"), (3, None), (4, "")])
    found = spelling.spelling_variants(docs)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    key = lambda row: row[0]
    assert sorted(map(tuple, found.collect()), key=key) == sorted(brute_force(
        {w: n for w, n in words.items() if len(w) >= 7}), key=key)


def test_no_words_and_repeated_rows(make_docs):
    docs = make_docs([(1, "harbour"), (1, "harbour"), (2, "harbor")])
    assert [tuple(r) for r in spelling.spelling_variants(docs).collect()] == [
        ("harbour", None, "harbour", 2, 0, None)]
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
