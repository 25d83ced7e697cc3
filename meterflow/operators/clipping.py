"""Iterative three-sigma clipping per group, one shuffle for all rounds.

Each round computes the mean and the population standard deviation ``s`` of the kept
values and removes every kept value with ``|x - mean| > sigmas * s``; a group stops at
the first round that removes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_RESULT = [T.StructField("rounds", T.IntegerType()), T.StructField("kept", T.LongType()),
           T.StructField("removed", T.LongType()), T.StructField("mean", T.DoubleType()),
           T.StructField("std", T.DoubleType())]


def _clip(values: np.ndarray, sigmas: float) -> tuple[int, int, int, float, float]:
    kept, rounds = np.sort(values), 0
    while True:
        rounds += 1
        mean, std = kept.mean(), kept.std()
        inside = np.abs(kept - mean) <= sigmas * std
        if inside.all():
            return rounds, len(kept), len(values) - len(kept), mean, std
        kept = kept[inside]


def sigma_clip(df: DataFrame, keys: Sequence[str], value: str,
               sigmas: float = 3.0) -> DataFrame:
    """Iterative sigma clipping of ``value`` per group of ``keys``.

    Returns ``keys`` plus ``rounds`` (rounds run, the last one removing
    nothing), ``kept``, ``removed``, ``mean`` and ``std`` (population) of the
    kept values at the end.  NULL values are ignored.  A group's values are held in
    one task, so use keys whose groups are bounded.
    """
    rows = df.where(F.col(value).isNotNull()).select(*keys, value)
    schema = T.StructType([*rows.select(*keys).schema.fields, *_RESULT])

    def clip_group(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(*key, *_clip(group[value].to_numpy(), sigmas))], columns=schema.names)

    return rows.groupBy(*keys).applyInPandas(clip_group, schema)


def iterative_sigma_clip(clean: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Clip each site's readings per hour of day (see :func:`sigma_clip`).

    Clean readings hold one value per site and time, so a group has at most some 4,400 a
    year for a 5-minute meter.

    Columns: ``nmi_id, hour, rounds, kept, removed, mean_kwh, std_kwh``.
    """
    rows = clean.select("nmi_id", F.hour("aest_time").alias("hour"), "kwh")
    out = sigma_clip(rows, ["nmi_id", "hour"], "kwh", sigmas)
    return out.select("nmi_id", "hour", "rounds", "kept", "removed",
                      F.col("mean").alias("mean_kwh"), F.col("std").alias("std_kwh"))
