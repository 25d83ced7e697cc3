"""The latest observation at or before each row's time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.timestamps import epoch_seconds


def latest_before(rows: DataFrame, observations: DataFrame, key: str, time: str, observed: str,
                  block_hours: int = 1) -> DataFrame:
    """``rows`` with the columns of the last of ``observations`` of their key up to their ``time``.

    ``observations`` has one row per ``key`` and ``observed``, and no column name of
    ``rows`` but ``key``.  A row without a key or an earlier observation keeps NULL.

    An observation holds until the next one.  It is listed under every block of hours in
    between, so the rows of a key are matched by key and block, in as many tasks as there are
    blocks, and never sorted by time.  A key's last observation has no end and is joined apart.
    """
    def block(of: Column | str) -> Column:
        return F.floor(epoch_seconds(of) / (3600 * block_hours))

    names = [c for c in observations.columns if c != key]
    following = F.lead(observed).over(Window.partitionBy(key).orderBy(observed))
    spans = observations.select(F.col(key).alias("_key"), F.struct(*names).alias("_found"),
                                F.col(observed).alias("_from"), following.alias("_until"))
    blocks = F.sequence(block("_from"), block("_until"))
    closed = spans.where("_until IS NOT NULL").withColumn("_block", F.explode(blocks))
    last = spans.where("_until IS NULL").select(F.col("_key").alias("_last_key"), F.col("_found").alias("_last"),
                                                F.col("_from").alias("_last_from"))
    in_span = ((F.col(key) == F.col("_key")) & (block(time) == F.col("_block"))
               & (F.col(time) >= F.col("_from")) & (F.col(time) < F.col("_until")))
    after = (F.col(key) == F.col("_last_key")) & (F.col(time) >= F.col("_last_from"))
    found = F.coalesce("_found", "_last")
    return (rows.join(closed, in_span, "left").join(last, after, "left")
            .select(*rows.columns, *(found[name].alias(name) for name in names)))
