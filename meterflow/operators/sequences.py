"""Order-dependent steps (next row, running values) without one task per site.

A window over a whole site puts every reading of that site into one task,
and one site may hold a large share of all rows.  These helpers cut each
sequence into *chunks* (a day of readings, or a block of file lines), run the
window inside each chunk, and carry values across chunk boundaries with a
second window over one summary row per chunk.  Results are exact.  The
chunk windows are as large as one chunk; the summary windows hold one row
per chunk of a site (a day, or a block of lines).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Lines per block when a sequence is ordered by file line.
LINE_BLOCK = 1 << 16


def _names(cols: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in cols]


def chunked_next(df: DataFrame, keys: Sequence[str], chunk: str, order: Sequence[str],
                 carry: Sequence[str], out: str = "_next") -> DataFrame:
    """Add ``out``: a struct of ``order + carry`` of the next row in order.

    Rows are ordered by ``order`` within ``keys``; ``chunk`` must be a column
    whose values increase with the order (for example the day of the time).
    NULL for the last row of each key.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    row = F.struct(*_names(order), *_names(carry))
    w = Window.partitionBy(*keys, chunk).orderBy(*_names(order))
    inner = df.withColumn("_in_next", F.lead(row).over(w))
    firsts = df.groupBy(*keys, chunk).agg(F.min(row).alias("_first"))
    wc = Window.partitionBy(*keys).orderBy(chunk)
    nxt = firsts.select(*keys, chunk, F.lead("_first").over(wc).alias("_chunk_next"))
    return (inner.join(nxt, [*keys, chunk], "left")
                 .withColumn(out, F.coalesce("_in_next", "_chunk_next"))
                 .drop("_in_next", "_chunk_next"))


def chunked_running(df: DataFrame, keys: Sequence[str], chunk: str, order: Sequence[str],
                    value: str, how: str, out: str, inclusive: bool = True) -> DataFrame:
    """Add ``out``, a running aggregate of ``value`` along the order.

    ``how`` is ``"sum"``, ``"max"`` or ``"last"`` (the last non-NULL value).
    ``inclusive`` includes the current row; otherwise only earlier rows count.
    """
    keys, order = list(keys), list(order)
    upto = 0 if inclusive else -1
    w = (Window.partitionBy(*keys, chunk).orderBy(*_names(order))
         .rowsBetween(Window.unboundedPreceding, upto))
    wc = (Window.partitionBy(*keys).orderBy(chunk)
          .rowsBetween(Window.unboundedPreceding, -1))
    v = F.col(value)
    if how == "sum":
        inner = F.sum(v).over(w)
        summary = F.sum(v)
        carry = F.sum("_s").over(wc)
        combine = _add_or_zero
    elif how == "max":
        inner = F.max(v).over(w)
        summary = F.max(v)
        carry = F.max("_s").over(wc)
        combine = F.greatest
    elif how == "last":
        inner = F.last(v, ignorenulls=True).over(w)
        summary = F.max_by(v, F.when(v.isNotNull(), F.struct(*_names(order))))
        carry = F.last("_s", ignorenulls=True).over(wc)
        combine = F.coalesce
    else:
        raise ValueError(f"unknown running aggregate: {how}")
    inner_df = df.withColumn("_in", inner)
    sums = (df.groupBy(*keys, chunk).agg(summary.alias("_s"))
            .select(*keys, chunk, carry.alias("_before")))
    joined = inner_df.join(sums, [*keys, chunk], "left")
    if how == "last":
        result = F.coalesce(F.col("_in"), F.col("_before"))
    else:
        result = combine(F.col("_before"), F.col("_in"))
    return joined.withColumn(out, result).drop("_in", "_before")


def _add_or_zero(a: Column, b: Column) -> Column:
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


def line_block(line_no: str = "line_no") -> Column:
    """Block number of a file line, the chunk for sequences in file order."""
    return F.floor(F.col(line_no) / LINE_BLOCK)
