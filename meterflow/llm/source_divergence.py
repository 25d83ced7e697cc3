"""How the wording of a corpus's sources differs, language by language.

A source's smoothed term shares are compared with those of every other source of
its language, and with the language's own.  Shares are integers in billionths, so
results are exact and don't depend on the order of work.

The matrix of sources by terms is mostly empty.  It is cut into blocks of bounded
size, each a quadtree; a pair of sources walks two trees at once.  Terms that
neither source has all cost the same, so they are counted and priced in one step.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql import types as T

from meterflow.llm.batches import text_rows
from meterflow.llm.k2_tree import K2Tree, joint_leaves
from meterflow.sources.storage import materialized

#: Shares are counted in parts of this.
SCALE = 10 ** 9
#: Sources in a block, and about so many of their term counts.
ROWS, ENTRIES = 32, 1 << 15
_FLUSH = 500_000
#: ASCII letters in lower case and all bytes of other characters; the rest separates terms.
_TERMS = bytes(b if 97 <= b < 123 or b > 127 else b + 32 if 65 <= b < 91 else 32
               for b in range(256))


def count_terms(docs: DataFrame) -> DataFrame:
    """Terms per ``lang`` and ``source``: occurrences ``n`` and documents ``n_docs``, in parts.

    A null text, language or source counts as empty.  Every group also has a row
    with a null term, so that one without any term is known.
    """
    out = T.StructType.fromDDL("lang string, source string, term string, n long, n_docs long")
    schema = to_arrow_schema(out)
    groups = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]

    def flush(found: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, n_docs) in found.items():
            terms = [None, *n]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                 pa.array([t and t.decode("utf-8", "replace") for t in terms], pa.string()),
                 pa.array([0, *n.values()], pa.int64()), pa.array([0, *(n_docs[t] for t in n)], pa.int64())],
                schema=schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict = defaultdict(lambda: (Counter(), Counter()))
        size = 0
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                n, n_docs = found[lang, source]
                terms = (text or b"").translate(_TERMS).split()
                size -= len(n)
                n.update(terms)
                n_docs.update(set(terms))
                size += len(n)
                if size > _FLUSH:
                    yield from flush(found)
                    found.clear()
                    size = 0
        yield from flush(found)

    return text_rows(docs, *groups).mapInArrow(count, out)


def share(count: Column, size: Column) -> Column:
    """The smoothed share of a term: ``size`` is all occurrences plus the number of terms."""
    return F.expr("1") + F.call_function(
        "div", (count + 1).cast("decimal(20,0)") * F.lit(SCALE), size.cast("decimal(20,0)"))


def difference(p: Column, q: Column) -> Column:
    """The squared difference of two shares, relative to the second."""
    return F.call_function("div", (p - q) * (p - q), q)


def _compare(key: tuple, table: pa.Table) -> pa.Table:
    """The pairs of sources of two tiles, over one block of terms."""
    lang, tile, other = (k.as_py() for k in key[:3])
    data = {c: table[c].to_numpy() for c in ("tile", "p", "unseen")}
    source = table["source"].to_pandas().to_numpy()
    cell = data["p"] > 0
    terms = table["term"].combine_chunks().filter(pa.array(cell)).dictionary_encode()
    column = terms.indices.to_numpy().astype(np.int64)
    levels = max(len(terms.dictionary) - 1, 1).bit_length()
    sides = []
    for side in (tile, other):
        own = data["tile"] == side
        head = own & ~cell
        names, at = np.unique(source[head], return_index=True)
        levels = max(levels, (len(names) - 1).bit_length())
        sides.append((own, names, data["unseen"][head][at]))
    trees = [K2Tree(len(names), np.searchsorted(names, source[own & cell]), column[own[cell]],
                    data["p"][own & cell], levels) for own, names, _ in sides]
    (_, names_a, unseen_a), (_, names_b, unseen_b) = sides
    a, b, p, q = joint_leaves(*trees)
    p, q = np.where(p > 0, p, unseen_a[a]), np.where(q > 0, q, unseen_b[b])
    pair, pairs = a * len(names_b) + b, len(names_a) * len(names_b)
    n_seen = np.bincount(pair, minlength=pairs)
    all_a, all_b = np.repeat(np.arange(len(names_a)), len(names_b)), np.tile(np.arange(len(names_b)), len(names_a))
    out = []
    for first, second, names, items, p, q, p0, q0 in (
            (all_a, all_b, names_a, names_b, p, q, unseen_a, unseen_b),
            (all_b, all_a, names_b, names_a, q, p, unseen_b, unseen_a)):
        value = np.zeros(pairs, np.int64)
        np.add.at(value, pair, (p - q) ** 2 // q)
        p0, q0 = p0[first], q0[second]
        out.append(pa.table({
            "lang": pa.array([lang] * pairs, pa.string()), "source": pa.array(names[first], pa.string()),
            "item": pa.array(items[second], pa.string()), "value": value, "n_seen": n_seen,
            "unseen": (p0 - q0) ** 2 // np.maximum(q0, 1)}))
        if tile == other:
            break
    return pa.concat_tables(out)


def audit(docs: DataFrame, min_docs: int = 3, top: int = 200) -> DataFrame:
    """How every source's wording differs from its language's other sources, and by which terms.

    ``docs`` has ``text``, ``lang`` and ``source``; other columns are ignored.  Terms are
    runs of ASCII letters and non-ASCII characters, A-Z lower-cased; a language keeps
    those in at least ``min_docs`` of its documents.  Nulls count as empty texts and
    names, and every row counts, repeated or not; an empty table gives an empty result.

    Returned are ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1
    per source and part, the greatest difference first, ties by item).  In part ``pair``
    an item is another source and the value the sum of the differences over all kept
    terms; in part ``term`` it is one of the ``top`` terms that the source has more of than its language.
    """
    by_term = Window.partitionBy("lang", "term")
    counted = materialized(
        count_terms(docs).repartition("lang", "term").groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
        .withColumn("in_lang", F.sum("n").over(by_term))
        .withColumn("leads", F.col("source") == F.min("source").over(by_term))
        .withColumn("n_docs", F.sum("n_docs").over(by_term))
        .where((F.col("n_docs") >= min_docs) | F.col("term").isNull()), "source_terms")
    is_term = F.col("term").isNotNull()
    by_lang = Window.partitionBy("lang")
    groups = materialized(
        counted.groupBy("lang", "source")
        .agg(F.sum("n").alias("n"), F.count("term").alias("entries"),
             F.count_if(is_term & F.col("leads")).alias("first_here"))
        .select("lang", "source", F.sum("first_here").over(by_lang).alias("n_terms"), "n",
                F.sum("n").over(by_lang).alias("lang_n"),
                F.sum("entries").over(by_lang).alias("entries"),
                F.ceil(F.count("*").over(by_lang) / ROWS).alias("tiles"))
        .select("lang", "source", "n_terms", "tiles",
                (F.col("n") + F.col("n_terms")).alias("size"),
                (F.col("lang_n") + F.col("n_terms")).alias("lang_size"),
                F.ceil((F.col("entries") + 1) / (F.col("tiles") * ENTRIES)).alias("blocks"),
                F.pmod(F.xxhash64("source"), "tiles").alias("tile")), "source_terms")
    terms = (counted.where(is_term).join(groups, ["lang", "source"])
             .withColumn("p", share(F.col("n"), F.col("size"))))

    q = share(F.col("in_lang"), F.col("lang_size"))
    telling = (terms.where(F.col("p") > q)
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                       difference(F.col("p"), q).alias("value")))

    none = F.lit(0).cast("long")
    cells = terms.select("lang", "source", "tile", "tiles",
                         F.pmod(F.xxhash64("term"), "blocks").alias("block"), "term", "p", none.alias("unseen"))
    heads = groups.select(
        "lang", "source", "tile", "tiles", F.explode(F.sequence(none, F.col("blocks") - 1)).alias("block"),
        F.lit(None).cast("string").alias("term"), none.alias("p"),
        F.when(F.col("n_terms") > 0, share(none, F.col("size"))).otherwise(0).alias("unseen"))
    partner = F.explode(F.sequence(none, F.col("tiles") - 1))
    pairs = (cells.unionByName(heads).withColumn("partner", partner)
             .withColumn("low", F.least("tile", "partner")).withColumn("high", F.greatest("tile", "partner"))
             .groupBy("lang", "low", "high", "block")
             .applyInArrow(_compare, "lang string, source string, item string, value long, n_seen long, unseen long")
             .where("source <> item").groupBy("lang", "source", "item")
             .agg(F.sum("value").alias("value"), F.sum("n_seen").alias("n_seen"), F.max("unseen").alias("unseen"))
             .join(groups.select("lang", "source", "n_terms"), ["lang", "source"])
             .select("lang", "source", F.lit("pair").alias("part"), "item",
                     (F.col("value") + (F.col("n_terms") - F.col("n_seen")) * F.col("unseen")).alias("value")))

    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return (telling.withColumn("rank", rank).where(F.col("rank") <= top)
            .unionByName(pairs.withColumn("rank", rank)))
