"""Removal of lines that many documents share, such as menus and notices.

One pass fills two Bloom filters, of line hashes seen once and seen twice.
Only lines that the second filter suspects are shuffled; they are counted
exactly, and one document keeps each confirmed line.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from meterflow.llm.batches import map_rows, text_rows
from meterflow.llm.bitmaps import contains, filter_bytes, seen_filters
from meterflow.sources.storage import materialized


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """A line without surrounding ASCII white space, A-Z lower-cased; None if shorter."""
    key = line.strip().lower()
    if len(key) < min_chars or len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return key


def line_keys(text: bytes | None, min_chars: int) -> list[bytes]:
    """The distinct keys of a text's lines."""
    keys = {line_key(line, min_chars) for line in (text or b"").split(b"\n")}
    return list(keys - {None})


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5,
                        keep: str = "first") -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents share.

    Lines are compared by ``line_key``; those of fewer than ``min_chars``
    characters always stay.  A shared line loses all its copies except those in
    one document, that with the smallest (``keep="first"``) or largest
    (``keep="last"``) doc_id.

    ``docs`` has ``doc_id`` (unique) and ``text``; all columns are returned, with
    the text cut and two counts added, ``n_lines`` (before the cut) and
    ``n_dropped``; input columns of these names are replaced.  A null text stays
    null and an empty one empty; both count as one line.
    """
    texts = text_rows(docs, "doc_id")
    long_lines = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // max(min_chars, 1)
    _, twice = seen_filters(
        texts.select("text"), lambda column: [_hashes(line_keys(t, min_chars)) for t in column],
        filter_bytes(long_lines))
    repeated = docs.sparkSession.sparkContext.broadcast(twice)

    def suspects(ids: list, column: list):
        for doc_id, text in zip(ids, column):
            keys = line_keys(text, min_chars)
            if keys:
                for i in np.flatnonzero(contains(repeated.value, _hashes(keys))):
                    yield doc_id, xxh3_128_digest(keys[i])

    found = materialized(map_rows(texts, suspects, "doc_id long, line binary"), "line-dedup")
    keeper = F.min("doc_id") if keep == "first" else F.max("doc_id")
    shared = (found.groupBy("line").agg(F.count("*").alias("n"), keeper.alias("keeper"))
              .where(F.col("n") >= min_docs).select("line", "keeper"))
    cuts = (found.join(shared, "line").where("doc_id <> keeper")
            .groupBy(F.col("doc_id").alias("cut_id")).agg(F.collect_list("line").alias("cuts")))

    @F.arrow_udf("struct<text:string,n_lines:bigint,n_dropped:bigint>")
    def cut(column: pa.Array, dropped: pa.Array) -> pa.Array:
        out = []
        for text, drop in zip(column.to_pylist(), dropped.to_pylist()):
            lines = (text or b"").split(b"\n")
            kept = lines
            if drop:
                drop = set(drop)
                kept = [x for x in lines if (key := line_key(x, min_chars)) is None
                        or xxh3_128_digest(key) not in drop]
            out.append((None if text is None else b"\n".join(kept), len(lines),
                        len(lines) - len(kept)))
        parts = list(zip(*out)) or [(), (), ()]
        return pa.StructArray.from_arrays(
            [pa.array(parts[0], pa.binary()).view(pa.string()), pa.array(parts[1], pa.int64()),
             pa.array(parts[2], pa.int64())], ["text", "n_lines", "n_dropped"])

    added = ("n_lines", "n_dropped")
    return (docs.join(cuts, docs["doc_id"] == cuts["cut_id"], "left")
            .select(*(docs[c] for c in docs.columns if c not in ("text", *added)),
                    cut(docs["text"].cast("binary"), cuts["cuts"]).alias("cut"))
            .select(*(F.col("cut.text").alias("text") if c == "text" else F.col(c)
                      for c in docs.columns if c not in added),
                    *(F.col(f"cut.{c}").alias(c) for c in added)))
