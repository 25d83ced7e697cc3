"""Corpus reports over a folder of Parquet tables, one function per report."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.batches import numbered
from meterflow.llm.decontamination import benchmark_hits
from meterflow.llm.language_id import identify, train
from meterflow.llm.line_dedup import drop_repeated_lines
from meterflow.llm.near_duplicates import near_duplicate_groups
from meterflow.llm import licenses, ppm, quality_rules, source_divergence, toxic_words, toxicity, url_filter
from meterflow.llm.sentencepiece_bpe import encode_documents
from meterflow.llm.unigram import unigram_scores
from meterflow.llm.warc import read_archives, train_dictionary, write_archives
from meterflow.sources.storage import new_run_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fold(folds: int) -> Column:
    """A document's fold: its doc_id as text (none counts as empty), hashed by CRC-32."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def text_sha256(text: str) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by their two-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), width=2)


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many lines it loses because other documents repeat them."""
    cut = drop_repeated_lines(read_table(spark, data_dir, "documents"), keep="last")
    return cut.select("doc_id", "n_lines", "n_dropped",
                      text_sha256("text").alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much of it repeats benchmark items, and which ones."""
    hits = benchmark_hits(read_table(spark, data_dir, "documents"),
                          read_table(spark, data_dir, "benchmark"))
    ids = F.sort_array(F.col("items").cast("array<string>"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"),
                       "contaminated")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four folds of five."""
    docs = read_table(spark, data_dir, "documents")
    found = identify(docs, train(docs.where(fold(5) != 0)))
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score",
                        "languages")


def token_ids(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_documents(read_table(spark, data_dir, "documents"), model_file)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                          text_sha256("decoded").alias("decoded_sha256"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-frequency and byte-context scores of every document, learned from six folds of seven.

    Each row comes out once, also if its doc_id is null or repeated.
    """
    docs = read_table(spark, data_dir, "documents")
    training, rows = docs.where(fold(7) != 2), numbered(docs.select("doc_id", "text"), "doc_id")
    return (unigram_scores(rows, training)
            .join(ppm.model_scores(rows, training), "doc_id").join(rows.select("doc_id", "own_key"), "doc_id")
            .drop("doc_id").withColumnRenamed("own_key", "doc_id")
            .select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known",
                    "train_tokens", "base_score", "score"))


#: About so many pages make the archives' compression dictionary (less than twice), and the bytes used of each.
SAMPLE_PAGES, SAMPLE_BYTES = 200, 1 << 16


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from WARC archives in which equal payloads are stored once.

    Each row has a record of its own, named by its number and page_id, so pages without an id
    and repeated ones come back as they are.  Of equal payloads that with the largest page_id is stored.
    """
    pages = numbered(read_table(spark, data_dir, "pages"), "page_id").select(
        F.col("page_id").alias("row"), F.col("own_key").alias("page_id"), "url",
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    digests = pages.select("row", "page_id", F.sha1("payload").alias("digest"))
    newest = (digests.groupBy("digest")
              .agg(F.max(F.struct("page_id", "row")).alias("newest"), F.count("*").alias("n"))
              .where("n > 1").select("digest", "newest"))
    revisits = digests.join(newest, "digest").where("row <> newest.row").select("row", "newest")
    name = lambda row, page_id: F.concat_ws(":", F.lit("urn:page"), row, page_id)
    records = pages.join(revisits, "row", "left").select(
        name(F.col("row"), F.col("page_id")).alias("record_id"), F.col("url").alias("uri"), "payload",
        F.when(F.col("newest").isNotNull(), name(F.col("newest.row"), F.col("newest.page_id"))).alias("refers_to"))
    one_in = max(1, pages.count() // SAMPLE_PAGES)
    samples = (pages.where(F.pmod(F.xxhash64("page_id", "row"), F.lit(one_in)) == 0)
               .select(F.substring("payload", 1, SAMPLE_BYTES).alias("start")).collect())
    path = f"{new_run_dir(spark, 'warc')}/archives"
    write_archives(records, path, train_dictionary([bytes(r.start) for r in samples]))
    page_id = lambda record: F.try_element_at(F.split(record, ":"), F.lit(4)).cast("long")
    return read_archives(spark, path).select(
        page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_id("refers_to").alias("refers_to"), "error")


#: Hosts with paths that are always blocked or allowed; the longest that fits decides.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block",
             "org/fr/": "allow"}


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block every page, by host rules or else by the words in its URL."""
    pages = read_table(spark, data_dir, "pages")
    host, path = url_filter.url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    words = url_filter.page_words(pages)
    shares = url_filter.word_shares(words)
    model = url_filter.train(urls, url_filter.known_hosts(words, shares), shares)
    return url_filter.judge(urls, URL_RULES, model).select(
        "page_id", "host", "path", "rule", "verdict", "block_odds")


def url_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which hosts are known to be unwanted, by their pages' texts or by name.

    One host of five is ``held_out``, to judge a classifier that learned from the others.
    """
    words = url_filter.page_words(read_table(spark, data_dir, "pages"))
    held_out = F.crc32(F.col("host").cast("binary")) % 5 == 0
    return url_filter.known_hosts(words, url_filter.word_shares(words)).withColumn("held_out", held_out)


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measurements of every document and whether the current policy keeps it.

    What makes a text toxic is learned from the folder's ``labels``.
    """
    docs = read_table(spark, data_dir, "documents")
    ledger = quality_rules.measure(docs, toxic_words.learn(docs, read_table(spark, data_dir, "labels")))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", quality_rules.fails("base").alias("base_failed"),
                         (~quality_rules.fails("v2")).alias("kept"), "failed")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence families that every document names."""
    docs = read_table(spark, data_dir, "documents")
    return licenses.find_licenses(docs, licenses.train(docs))


def source_wording(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each source's wording differs from the other sources of its language."""
    return source_divergence.audit(read_table(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from the labels of four folds of five."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train(docs, read_table(spark, data_dir, "labels").where(fold(5) != 0))
    return toxicity.toxicity(docs, model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
