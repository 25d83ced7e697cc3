"""Operators on documents against brute force over invented texts."""

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.llm import language_id, licenses, ppm, quality_rules, toxic_words
from meterflow.llm.bitmaps import MAX_BYTES, MIN_BYTES, add, contains, filter_bytes
from meterflow.llm.decontamination import benchmark_hits
from meterflow.llm.line_dedup import drop_repeated_lines
from meterflow.llm.near_duplicates import linked_pairs, near_duplicate_groups
from meterflow.llm.unigram import unigram_scores

VOCABULARY = [a + b for a, b in itertools.product("ka lo mi su ter ven".split(), repeat=2)]


def prose(draw, n):
    return [draw.choice(VOCABULARY) + draw.choice(["", "s", "a", "en"]) for _ in range(n)]


def edited(draw, words, share):
    return [draw.choice(VOCABULARY) + "x" if draw.random() < share else w for w in words]


def shingles(text, width):
    words = (text or "").split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_brute_force(make_docs, width):
    draw = random.Random(3)
    bases = [prose(draw, n) for n in (4, 60, 200, 200)]
    texts = [" ".join(edited(draw, b, share)) for b in bases
             for share in (0, 0, 0.01, 0.02, 0.05, 0.1) for _ in range(4)]
    sets = {i: shingles(t, width) for i, t in enumerate(texts)}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = near_duplicate_groups(make_docs(enumerate(texts)), width).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_near_duplicates_of_odd_rows(odd_docs):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(odd_docs).collect()}
    assert got == {1: (0, 1), 2: (0, 2), 3: (0, 3), 4: (1, 4), 5: (1, 4), 6: (1, 6), 7: (1, 7),
                   8: (0, 8), 9: (1, 9)}
    assert near_duplicate_groups(odd_docs.limit(0)).count() == 0


def test_links_reach_the_threshold_exactly():
    import numpy as np
    of = lambda *values: np.array(values, np.uint64)
    assert linked_pairs([of(1, 2, 3, 4), of(1, 2, 3, 4, 5), of(1, 2, 3, 9)], 80) == [(0, 1)]


def test_filters_grow_with_what_they_hold():
    assert [filter_bytes(n) for n in (0, 1, MIN_BYTES + 1, 10 ** 12)] == [MIN_BYTES, MIN_BYTES, 2 * MIN_BYTES, MAX_BYTES]
    hashes = np.random.default_rng(1).integers(0, 2 ** 64, 400_000, np.uint64)
    bitmap = np.zeros(1 << 18, np.uint8)
    add(bitmap, hashes[:200_000])
    assert contains(bitmap, hashes[:200_000]).all() and contains(bitmap, hashes[200_000:]).mean() < 0.12


def test_shared_lines_stay_in_one_document(make_docs, odd_docs):
    notice = "All visitors of this page must sign the book"
    docs = make_docs([(i, f"own {i}\n  {notice.upper()} \nshort") for i in range(6)])
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(docs).collect()}
    assert got[0] == (f"own 0\n  {notice.upper()} \nshort", 3, 0)
    assert all(got[i] == (f"own {i}\nshort", 3, 1) for i in range(1, 6))
    last = drop_repeated_lines(docs, keep="last").where("n_dropped = 0").collect()
    assert [r.doc_id for r in last] == [5]
    assert drop_repeated_lines(docs, min_docs=7).where("n_dropped > 0").count() == 0
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    cut = drop_repeated_lines(odd_docs)
    assert {r.doc_id: r.text for r in cut.collect()} == texts
    assert cut.columns == [*odd_docs.columns, "n_lines", "n_dropped"]
    assert drop_repeated_lines(odd_docs.limit(0)).count() == 0


def test_benchmark_hits_equal_brute_force(spark, make_docs, odd_docs):
    draw = random.Random(5)
    items = [prose(draw, n) for n in (3, 13, 20, 40)] + [[]]
    texts = [prose(draw, 30) + items[k][a:b] + prose(draw, 25)
             for k, a, b in ((1, 0, 13), (2, 3, 16), (2, 0, 12), (3, 5, 40), (0, 0, 3), (4, 0, 0))]
    benchmark = spark.createDataFrame(
        [(i, " ".join(w).title()) for i, w in enumerate(items)] + [(9, None)], "item_id long, text string")
    got = {r.doc_id: r for r in benchmark_hits(
        make_docs((i, ", ".join(t)) for i, t in enumerate(texts)), benchmark).collect()}
    for i, words in enumerate(texts):
        hit, found = set(), set()
        for k, item in enumerate(items):
            n = min(13, len(item))
            for a, b in itertools.product(range(len(item) - n + 1), range(len(words) - n + 1)):
                if n and item[a:a + n] == words[b:b + n]:
                    hit.update(range(b, b + n))
                    found.add(k)
        assert (got[i].n_words, got[i].n_hit, got[i].items) == (len(words), len(hit), sorted(found))
        assert got[i].contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))
    assert benchmark_hits(odd_docs, benchmark).where("contaminated").count() == 0
    assert benchmark_hits(odd_docs, benchmark.limit(0)).count() == 9


def test_language_mixtures(spark, make_docs, odd_docs):
    """Two invented languages; the held-out texts use words that training never saw."""
    draw = random.Random(7)
    parts = {"aa": "tor mun kel dra gor".split(), "bb": "isi oya eli umi awe".split()}
    text = lambda lang, n: " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(n))
    labelled = spark.createDataFrame(
        [(text(lang, 50), lang) for lang in parts for _ in range(40)] + [(None, "aa"), ("isi", None)],
        "text string, lang string")
    model = language_id.train(labelled)
    docs = make_docs([(i, text("aa" if i % 2 else "bb", 20)) for i in range(40)]
                     + [(99, text("aa", 60) + " " + text("bb", 30))])
    got = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert all(got[i].lang_pred == ("aa" if i % 2 else "bb") and got[i].score == 1 for i in range(40))
    assert [x.lang for x in got[99].languages] == ["aa", "bb"] and 0.6 < got[99].score < 0.73
    odd = {r.doc_id: r.lang_pred for r in language_id.identify(odd_docs, model).collect()}
    assert [i for i, lang in odd.items() if lang == "und"] == [1, 2, 3, 8]
    empty = language_id.identify(odd_docs, language_id.train(labelled.limit(0)))
    assert {r.lang_pred for r in empty.collect()} == {"und"}


def test_quality_measurements_equal_brute_force(make_docs, odd_docs):
    draw = random.Random(9)
    texts = [" ".join(draw.choices("a b c d".split(), k=n)) + "\n" + "x # y\n" * k
             for n, k in ((5, 0), (8, 2), (40, 3), (200, 0), (3_000, 1))]
    got = {r.doc_id: r for r in quality_rules.measure(make_docs(enumerate(texts))).collect()}
    for i, text in enumerate(texts):
        words = text.split()
        runs = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        repeated = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if line.strip()]
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines,
                got[i].n_repeat_words) == (
            len(words), len(re.sub(r"\s", "", text)), text.count("#"), len(lines) - len(set(lines)),
            len(repeated))
    ledger = quality_rules.measure(odd_docs)
    assert {r.doc_id for r in ledger.where(~quality_rules.fails("base")).collect()} == set()
    assert ledger.where("doc_id = 7").first().n_repeat_words == 30_000
    report = {r.rule: (r.failing, r.dropped_by_it_alone)
              for r in quality_rules.ablation(ledger, "base").collect()}
    assert report == {"too_few_words": (8, 8), "repeated_windows": (1, 1)}


def test_toxic_words_are_learned_from_labels(spark, make_docs, odd_docs):
    """The insults "grobnik" and "fulzam" are made up for this test; one toxic text has 30 copies."""
    draw = random.Random(13)
    insult = {i: ["grobnik", "fulzam"][i % 2] for i in range(0, 100, 5)}
    texts = {i: " ".join(prose(draw, 40) + ([f"{insult[i].upper()}!"] if i in insult else []))
             for i in range(100)}
    copied = " ".join(["grobnik", *(f"plain{c}" for c in "abcdefgh")])
    texts |= {i: copied for i in range(100, 130)}
    labels = spark.createDataFrame(
        [(i, int(i in insult or i >= 100)) for i in texts] + [(500, None), (501, 1)],
        "doc_id long, toxic int")
    words = toxic_words.learn(make_docs(texts.items()), labels)
    assert {"grobnik", "fulzam"} <= set(words) and len(words) <= 3
    new = make_docs([(1, f"{'good words ' * 20}, you Fulzam."), (2, "good words " * 20), (3, None)])
    ledger = quality_rules.measure(new, words)
    assert {r.doc_id: r.n_toxic_words for r in ledger.collect()} == {1: 1, 2: 0, 3: 0}
    assert ledger.where("doc_id = 1").where(quality_rules.fails("v2")).count() == 1
    assert toxic_words.learn(odd_docs, labels.limit(0)) == []


def test_licenses_in_new_surroundings(make_docs, odd_docs):
    draw = random.Random(11)
    plain = [(i, "\n".join(" ".join(prose(draw, 12)) for _ in range(5))) for i in range(100)]
    notices = {200: ("Released under the MIT License.", "MIT"),
               201: ("  licensed under the APACHE license, version 2.0", "Apache"),
               202: ("Licensed under CC BY-NC 4.0.", "CC-BY-NC")}
    docs = make_docs(plain + [(i, f"{plain[0][1]}\n{n}\nmore text") for i, (n, _) in notices.items()])
    model = licenses.train(docs)
    got = {r.doc_id: r.license for r in licenses.find_licenses(docs, model).collect()}
    assert got == {i: None for i, _ in plain} | {i: family for i, (_, family) in notices.items()}
    assert licenses.find_licenses(odd_docs, model).where("license is not null").count() == 0


def test_licenses_that_many_documents_repeat(make_docs):
    """Notices without the word license are no examples of plain text."""
    draw = random.Random(19)
    notices = {"MIT": licenses.CLAUSES["MIT"][0], "BSD": licenses.CLAUSES["BSD"][0]}
    family = {i: [None, None, None, None, "MIT", "BSD"][i % 6] for i in range(600)}
    docs = make_docs([(i, "\n".join([" ".join(prose(draw, 12)), notices.get(f, "more text")]))
                      for i, f in family.items()])
    found = licenses.find_licenses(docs, licenses.train(docs)).collect()
    assert {r.doc_id: r.license for r in found} == family


def test_licenses_learn_plain_text_from_every_document(make_docs, monkeypatch):
    """Wording that one document of thousands has is an example too."""
    rare = "person software files purpose fee conditions forms binary source products".split()
    docs = make_docs([(i, f"her rights {rare[i]}" if i < len(rare) else "all is well") for i in range(8_000)])
    learned = []
    monkeypatch.setattr(licenses, "materialized", lambda plain, job: learned.append(plain.cache()) or learned[0])
    licenses.train(docs)
    assert learned[0].count() == len(rare) + 1


def test_every_part_of_a_clause_may_be_a_notice(spark):
    words = [clause.split() for family, own in licenses.CLAUSES.items() if family != "none" for clause in own]
    parts = [(i, " ".join(w[k:k + n])) for i, w in enumerate(words) for n in (1, 3, 8, 15) for k in range(0, len(w), 2)]
    clauses = licenses._clauses(spark)
    wordings = F.array(*(F.array(*map(F.lit, pairs)) for _, pairs in clauses))
    alike = licenses._paragraphs(spark.createDataFrame(parts, "doc_id long, text string")).where(
        licenses._overlap(wordings) >= licenses.OVERLAP)
    assert alike.count() > 100 and alike.where(~licenses._may_be_notice(clauses)).count() == 0


def test_licenses_in_wording_of_no_template(make_docs):
    draw = random.Random(23)
    notices = {
        200: ("License: EUPL", "unknown"), 201: ("Code is under the MIT licence", "MIT"),
        202: ("distributed under the 2-clause BSD license", "BSD"),
        203: ("You may use it under the terms of the GNU Lesser General Public License, version 2.1", "LGPL"),
        204: ("Permission to use, copy, modify, and distribute this software for any purpose without fee is "
              "hereby granted, provided that the above copyright notice appears in all copies", "ISC"),
        205: ("Published under the Nokia Open Source License", "unknown"),
        206: ("dedicated to the public under CC0 1.0", "CC0"), 207: ("He renewed his fishing license in May.", None),
        208: ("It is made available under the Mozilla Public License 1.1", "MPL"),
        209: ("You can copy it under the GNU GPL, version 2 or later", "GPL")}
    docs = make_docs([(i, " ".join(prose(draw, 12))) for i in range(100)] + [(i, n) for i, (n, _) in notices.items()])
    found = licenses.find_licenses(docs, licenses.train(docs)).where("doc_id >= 200 or license is not null").collect()
    assert {r.doc_id: r.license for r in found} == {i: family for i, (_, family) in notices.items()}


def test_language_model_scores(make_docs, odd_docs):
    import math
    from collections import Counter
    train = make_docs([(1, "the cat The dog"), (2, "the end"), (3, None)])
    counts = Counter("the cat the dog the end".split()) + Counter({None: 3})
    got = {r.doc_id: r for r in unigram_scores(make_docs([(1, "the bird"), (2, None)]), train).collect()}
    of = lambda *words: sum(math.log10((counts[w] + 1) / (9 + len(counts) + 1)) for w in words)
    assert got[1].base_score == pytest.approx(of("the", "bird", None))
    assert (got[1].n_tokens, got[1].n_known, got[1].train_tokens) == (3, 2, 9)
    assert got[2].base_score == pytest.approx(of(None))
    texts = make_docs(enumerate(["the cat", "tac eht", "zq#9!~}"]))
    scores = {r.doc_id: r.score for r in ppm.model_scores(texts, train).collect()}
    assert scores[0] > scores[1] > scores[2]
    assert ppm.model_scores(odd_docs, train).where("score < 0").count() == 9
    assert unigram_scores(odd_docs, train.limit(0)).where("n_known = 0").count() == 9


def test_byte_contexts_equal_brute_force(make_docs, monkeypatch):
    import math
    from collections import Counter
    draw = random.Random(17)
    known = [" ".join(prose(draw, 30)) for _ in range(20)] + [None, "é ß 漢字"]
    follow = {}
    for text in known:
        data = b"\xff" * 5 + (text or "").encode() + b"\xff"
        for i in range(5, len(data)):
            for depth in range(6):
                follow.setdefault(data[i - depth:i], Counter())[data[i]] += 1

    def following(context):
        """The probability of each byte after a context."""
        shorter = following(context[1:]) if context else [1 / 256] * 256
        if context not in follow:
            return shorter
        seen = follow[context]
        size = seen.total() + len(seen)
        rest = sum(p for byte, p in enumerate(shorter) if byte not in seen)
        return [seen[b] / size if b in seen else len(seen) / size * shorter[b] / rest
                for b in range(256)]

    def score(text):
        data = b"\xff" * 5 + (text or "").encode() + b"\xff"
        return sum(math.log10(following(data[i - 5:i])[data[i]]) for i in range(5, len(data)))

    assert sum(following(b"kalom")) == pytest.approx(1)
    texts = [*known[-4:], " ".join(prose(draw, 20)), "lomi 漢ß zq", ""]
    docs, training = make_docs(enumerate(texts)), make_docs(enumerate(known))
    for share in (ppm.COMMON, 0.01):
        monkeypatch.setattr(ppm, "COMMON", share)
        got = {r.doc_id: r.score for r in ppm.model_scores(docs, training).collect()}
        assert got == pytest.approx({i: score(t) for i, t in enumerate(texts)})
    untrained = ppm.model_scores(docs, training.limit(0)).where("doc_id = 6").first()
    assert untrained.score == pytest.approx(-math.log10(256))
