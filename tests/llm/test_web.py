"""URL verdicts, archives and token ids over invented pages."""

import os
import struct

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from meterflow.llm import url_filter, warc
from meterflow.llm.sentencepiece_bpe import PieceEncoder, encode_documents, read_vocabulary

RULES = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}


def test_url_parts_and_rules(spark):
    cases = {"HTTP://WWW.Example.NET/en/a?b": ("www.example.net", "/en/a", "example.net/en/"),
             "http://example.net/EN/": ("example.net", "/EN/", "net/"),
             "x://net#/a": ("net", "", None), "ftp://a.org/fr/": ("a.org", "/fr/", "org/fr/"),
             "http://morg/fr/": ("morg", "/fr/", None), "no scheme": ("", "", None), None: ("", "", None)}
    host, path = url_filter.url_parts(F.col("url"))
    rows = (spark.createDataFrame([(u,) for u in cases], "url string")
            .select("url", host.alias("host"), path.alias("path"))
            .withColumn("rule", url_filter.rule_for(F.col("host"), F.col("path"), RULES)).collect())
    assert {r.url: (r.host, r.path, r.rule) for r in rows} == cases


def test_words_decide_where_no_rule_fits(spark):
    """Invented hosts; the last ones were not in training."""
    clean = [f"{a}{b}.example.com" for a in ("green", "river", "stone") for b in ("garden", "house", "bridge")]
    bad = ["casinogarden.example.com", "bestcasino.example.com", "pokerhouse.example.com", "bestpoker.example.com"]
    plain, full = "green river stone garden house bridge best reels lucky html " * 5, "casino bonus now " * 9
    pages = [(f"http://{h}/a/{i}.html", plain) for h in clean * 3 + bad for i in range(2)]
    pages += [(f"http://{h}.example.com/", full) for h in ("luckyreels", "greenreels", "reelshouse")]
    pages = spark.createDataFrame(pages + [(None, None), ("http://empty.example.com", None)], "url string, html string")
    words = url_filter.page_words(pages)
    shares = url_filter.word_shares(words)
    known = url_filter.known_hosts(words, shares)
    by_text = {r.host for r in known.where("by_text").collect()}
    assert by_text == {f"{h}.example.com" for h in ("luckyreels", "greenreels", "reelshouse")}
    assert {r.host for r in known.where("block").collect()} == by_text | set(bad)
    host, path = url_filter.url_parts(F.col("url"))
    model = url_filter.train(pages.select(host.alias("host"), path.alias("path")), known, shares)
    assert url_filter.Segmenter(model.shares).split("bestcasinobridge") == ("best", "casino", "bridge")
    new = [("bestcasinopoker.example.com", "/"), ("bestcasinopoker.example.com", "/a/77.html"),
           ("bestreels.example.com", "/a/1.html"), ("stonegreen.example.com", "/"), ("", ""), ("poker.net", "/")]
    got = url_filter.judge(spark.createDataFrame(new, "host string, path string"), RULES, model).collect()
    assert [r.verdict for r in got] == ["block", "block", "block", "allow", "allow", "block"]


def test_words_of_page_texts(spark):
    words = url_filter.page_words(spark.createDataFrame(
        [("http://a/", "<p>One two<script>three</script> one"), (None, None)], "url string, html string"))
    assert url_filter.word_shares(words) == pytest.approx({"one": 2 / 3, "two": 1 / 3})


def test_archives_round_trip(spark, scratch_dir):
    payloads = [b"", "é\r\n\r\n".encode() * 50, bytes(range(256)) * 100, b"WARC/1.1\r\n\r\n"]
    rows = [(f"urn:p:{i}", f"http://a/ {i}\r\nX: y" if i else None, p, None) for i, p in enumerate(payloads)]
    rows += [("urn:p:9", "http://a/9", payloads[1], "urn:p:1")]
    dictionary = warc.train_dictionary([f"<html><body>page {i} of {i * 7} in the book".encode() * 9 for i in range(300)])
    assert dictionary
    path = f"{scratch_dir}/archives"
    warc.write_archives(spark.createDataFrame(rows, "record_id string, uri string, payload binary, refers_to string"),
                        path, dictionary, archive_bytes=20_000)
    got = {r.record_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(got) == 5 and all(r.error is None for r in got.values())
    for name, _, payload, refers_to in rows:
        assert got[name].payload_bytes == len(payload) and got[name].refers_to == refers_to
        assert got[name].payload == (None if refers_to else payload)
    assert got["urn:p:1"].uri == "http://a/%201%0D%0AX:%20y"


def test_damaged_archives_are_reported(spark, scratch_dir):
    """Deliberately damaged records, made up for the test."""
    good = warc.record("urn:p:1", None, b"text", None, "2024-01-01T00:00:00Z")
    pack = zstandard.ZstdCompressor().compress
    os.makedirs(f"{scratch_dir}/in")
    with open(f"{scratch_dir}/in/a.warc.zst", "wb") as out:
        out.write(struct.pack("<II", warc.DICTIONARY_MAGIC, 0) + pack(good) + pack(good.replace(b"text", b"texts"))
                  + pack(good.replace(b"text\r", b"TEXT\r")) + pack(b"nothing") + pack(good)[:-3])
    errors = [r.error for r in warc.read_archives(spark, f"{scratch_dir}/in").collect()]
    assert errors == [None, "wrong record length", "wrong payload digest", "no WARC header", "archive is cut off"]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_token_ids_equal_the_library(model_file):
    library, own = SentencePieceProcessor(model_file=model_file), PieceEncoder(read_vocabulary(model_file))
    letters = st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" \n\taeiouthnlr▁éß."))

    @settings(max_examples=1_000, deadline=None)
    @given(st.text(letters, max_size=60), st.lists(st.integers(0, 31_999), max_size=8))
    def same(text, ids):
        assert own.encode(text) == library.encode(text)
        assert own.decode(ids) == library.decode(ids)

    same()


def test_encoding_odd_documents(odd_docs, model_file):
    got = {r.doc_id: r for r in encode_documents(odd_docs, model_file).collect()}
    assert all(got[r.doc_id].decoded == (r.text or "") for r in odd_docs.collect())
    assert got[1].ids == got[2].ids == []
