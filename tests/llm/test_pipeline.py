"""The document pipeline, stage by stage, over invented documents."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_takes_effect(spark, scratch_dir):
    draw = random.Random(2)
    word = lambda: "".join(draw.choices(["tor", "mun", "kel", "dra", "gor", "pli"], k=3))
    text = lambda n: " ".join(word() for _ in range(n))
    notice, question = text(10), text(20)
    rows = [(i, f"{text(80)}\n{notice}") for i in range(8)]
    rows += [(10, rows[3][1]), (11, f"{text(30)} {question} {text(30)}"), (12, "123 ..."), (13, None)]
    docs = spark.createDataFrame([(i, t, "aa", "s", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(
        f"{scratch_dir}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert sorted(got) == list(range(8))
    assert got[0].decoded == rows[0][1] and got[5].decoded == rows[5][1].split("\n")[0]
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "language", "lines", "near_duplicates", "benchmark", "tokens"]


def test_documents_without_language_labels_stay(spark, make_docs):
    docs = make_docs([(1, "some words"), (2, "漢字"), (3, "12 ..."), (4, None)]).withColumn(
        "lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_rows_without_an_id_are_judged_like_others(spark, make_docs, scratch_dir):
    rows = [(None, "tor mun kel dra gor pli"), (None, "12 ..."), (5, "one two three four five six"),
            (5, "one two three four five six"), (None, "one two three four five seven eight")]
    make_docs(rows).write.parquet(f"{scratch_dir}/docs")
    docs = spark.read.parquet(f"{scratch_dir}/docs")
    letters = corpus_pipeline.known_language(spark, docs, "")
    assert sorted(map(str, (r.doc_id for r in letters.collect()))) == ["5", "5", "None", "None"]
    assert corpus_pipeline.without_shared_lines(spark, docs, "").count() == 5
    single = corpus_pipeline.one_of_each(spark, docs, "")
    assert single.columns == docs.columns
    assert sorted(map(str, (r.doc_id for r in single.collect()))) == ["5", "None", "None", "None"]
