"""A training-data pipeline over ``documents``: each stage filters or rewrites what the last one kept.

``run`` applies the stages in order.  Every stage gets the documents that its
predecessor stored, and all but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.batches import numbered
from meterflow.llm.decontamination import benchmark_hits
from meterflow.llm.language_id import UNKNOWN, identify, train
from meterflow.llm.line_dedup import drop_repeated_lines
from meterflow.llm.near_duplicates import near_duplicate_groups
from meterflow.llm.sentencepiece_bpe import encode_documents
from meterflow.sources.storage import materialized


def _only(docs: DataFrame, ids: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``ids`` picks by their ``doc_id``, which is a number of the row there.

    Documents without an id or with that of another are thus judged like all others.
    """
    rows = numbered(docs, "doc_id")
    picked = ids(rows).select("doc_id")
    return rows.join(picked, "doc_id", "left_semi").withColumn("doc_id", F.col("own_key")).select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; those without any letter go.

    Without any label there is no language to tell, and all texts with a letter stay.
    """
    model = train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return _only(docs, lambda rows: identify(rows, model).where(f"lang_pred <> '{UNKNOWN}'"))


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long lines that five or more share; one document keeps each.

    Those without an id keep all their lines, and repeated rows count as one document.
    """
    return drop_repeated_lines(docs).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest doc_id, of each group of near duplicates.

    Repeated rows are such a group; a document without an id stays only where none has one.
    """
    def smallest(rows: DataFrame) -> DataFrame:
        own = F.struct(F.col("own_key").isNull(), "own_key", "doc_id")
        return (near_duplicate_groups(rows).join(rows.select("doc_id", "own_key"), "doc_id")
                .groupBy("component_id").agg(F.min(own).alias("own")).select("own.doc_id"))

    return _only(docs, smallest)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not contaminated with benchmark items."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return _only(docs, lambda rows: benchmark_hits(rows, benchmark).where("not contaminated"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with its text as decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(docs, model)


STAGES = [("language", known_language), ("lines", without_shared_lines),
          ("near_duplicates", one_of_each), ("benchmark", without_benchmark),
          ("tokens", encoded)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``; each result is stored before the next stage."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir), f"pipeline/{name}")
    return docs
