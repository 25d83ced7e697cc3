"""Exact percentiles and robust spreads per group.

Exact percentiles are computed in two aggregation steps.  First the rows are
counted per (group, value): this shuffle is keyed on the value as well, so a
hot group is spread over many tasks and its repeated values collapse
map-side.  Then each group's distinct values and their counts are combined by
Spark's weighted ``percentile`` aggregate.  The final per-group state is
therefore bounded by the number of *distinct* values of the group, not by its
number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str,
                      outputs: dict[str, float], count_col: str | None = None,
                      pre_aggregate: bool = True) -> DataFrame:
    """Exact, linearly interpolated percentiles of ``value`` per group.

    ``outputs`` maps output column name -> fraction in [0, 1]; 0.5 is the
    median, with the mean of the two middle values for even counts.  NULL
    values are ignored and a group whose values are all NULL gives NULL.
    ``count_col``, when given, names an output column with the number of
    non-NULL values.  ``pre_aggregate`` collapses equal values first (see the
    module notes); turn it off for inputs already unique per group and value.
    """
    keys = list(keys)
    if pre_aggregate:
        counted = (df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n")))
        weight: Column = F.col("_n")
    else:
        counted = df
        weight = F.lit(1)
    nn = F.when(F.col(value).isNotNull(), weight)
    aggs = [F.percentile(F.col(value), frac, nn).alias(name) for name, frac in outputs.items()]
    if count_col:
        aggs.append(F.coalesce(F.sum(nn), F.lit(0)).cast("bigint").alias(count_col))
    return counted.groupBy(*keys).agg(*aggs)


def exact_median(df: DataFrame, keys: Sequence[str], value: str, name: str,
                 count_col: str | None = None, pre_aggregate: bool = True) -> DataFrame:
    """Exact median of ``value`` per group; see :func:`exact_percentiles`."""
    return exact_percentiles(df, keys, value, {name: 0.5}, count_col, pre_aggregate)


def median_and_mad(df: DataFrame, keys: Sequence[str], value: str,
                   pre_aggregate: bool = False) -> DataFrame:
    """Per group: ``m``, the exact median, and ``mad``, the exact median of |value - m|.

    Two exact-median passes joined on the group keys (one row per group on
    the small side).
    """
    keys = list(keys)
    med = exact_median(df, keys, value, "m", pre_aggregate=pre_aggregate)
    dev = (df.join(med, keys).select(*keys, F.abs(F.col(value) - F.col("m")).alias("_dev")))
    mad = exact_median(dev, keys, "_dev", "mad", pre_aggregate=True)
    return med.join(mad, keys)
