"""Words that mark toxic texts, learned from labelled documents.

Copies of one toxic text share all of its words, so frequency alone would also
pick harmless ones.  Instead each toxic example elects the words that are
most widespread among toxic examples, and words elected often enough are taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.sources.storage import materialized

#: About so many labelled documents, picked by a hash of doc_id, are learned from.
EXAMPLES = 100_000
#: Least share of toxic texts among the examples that hold a word.
PRECISION = 0.8
#: Words that each toxic example elects, and the votes that a word needs.
ELECTED, VOTES = 2, 2


def letter_words(text: Column) -> Column:
    """The lower-case words of ``text``, split at everything but letters."""
    return F.split(F.lower(text), r"\P{L}+")


def learn(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> list[str]:
    """Toxic words, sorted: at most one for each of the ``examples``.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (1 or 0).
    Null texts and labels teach nothing; without toxic examples there are no words.
    The picked ids are broadcast, so that no text is shuffled.
    """
    known = labels.where("toxic is not null").select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    share = examples / max(1, known.count())
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    words = materialized(
        docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
        .select("doc_id", "toxic", F.explode(F.array_distinct(letter_words(F.col("text")))).alias("word"))
        .where("word <> ''"), "toxic_words")
    likely = (words.groupBy("word").agg(F.count_if("toxic").alias("n_toxic"), F.count("*").alias("n"))
              .where((F.col("n_toxic") >= VOTES) & (F.col("n_toxic") >= PRECISION * F.col("n"))))
    ranked = F.sort_array(F.collect_list(F.struct("n_toxic", "word")), asc=False)
    elected = (words.where("toxic").join(likely, "word").groupBy("doc_id")
               .agg(F.slice(ranked, 1, ELECTED).alias("best"))
               .select(F.explode("best.word").alias("word")))
    return sorted(r.word for r in elected.groupBy("word").count().where(F.col("count") >= VOTES).collect())
