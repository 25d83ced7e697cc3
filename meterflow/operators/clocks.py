"""Meters whose clock is off, found by shifting a week's load shape against the site's usual one."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.quantiles import exact_median

SLOTS = 48
# Shifts in half hours, in the order in which equal correlations are preferred: 0, 1, -1, 2, ..., 24.
SHIFTS = np.array(sorted(range(-SLOTS // 2 + 1, SLOTS // 2 + 1), key=lambda k: (abs(k), -k)))


def _standardised(shapes: pd.Series) -> np.ndarray:
    values = np.array(shapes.tolist(), float).reshape(-1, SLOTS)
    values -= values.mean(1, keepdims=True)
    return values / values.std(1, keepdims=True)


def best_shifts(shape: pd.Series, usual: pd.Series) -> pd.DataFrame:
    """By how many half hours each ``shape`` runs after ``usual``, and the correlation at that shift.

    All shifts of a pair are correlated at once, as a product of Fourier transforms; they are
    compared at nine decimals.
    """
    spectrum = np.fft.rfft(_standardised(shape)) * np.fft.rfft(_standardised(usual)).conj()
    correlation = np.fft.irfft(spectrum, SLOTS)[:, SHIFTS] / SLOTS
    best = np.round(correlation, 9).argmax(1)
    return pd.DataFrame({"shift": SHIFTS[best],
                         "correlation": correlation[np.arange(len(best)), best].clip(-1, 1)})


def _daily_shapes(half_hours: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Median day of each group as an array, for groups with all half hours and some variation."""
    medians = exact_median(half_hours, [*keys, "half_hour"], "energy_kwh", "v")
    return (medians.groupBy(*keys)
            .agg(F.array_sort(F.collect_list(F.struct("half_hour", "v"))).alias("day"),
                 (F.max("v") - F.min("v")).alias("spread"))
            .where((F.size("day") == SLOTS) & (F.col("spread") >= 1e-6))
            .select(*keys, F.col("day.v").alias(name)))


def clock_shifts(half_hours: DataFrame, min_correlation: float = 0.8) -> DataFrame:
    """Each site's weeks with the shift at which their load shape fits the site's usual one best.

    ``half_hours`` has ``nmi_id``, ``slot_start`` and ``energy_kwh``, and is read twice.  A positive shift means
    readings stamped too late.  Weeks start on Monday; those without a reading in some
    half hour of the day, or without any variation, have no row.
    """
    rows = half_hours.select(
        "nmi_id", "energy_kwh", F.trunc(F.to_date("slot_start"), "week").alias("week_start"),
        (F.hour("slot_start") * 2 + F.floor(F.minute("slot_start") / 30)).cast("int").alias("half_hour"))
    found = F.pandas_udf(best_shifts, "shift int, correlation double")("shape", "usual")
    weeks = _daily_shapes(rows, ["nmi_id", "week_start"], "shape").join(
        _daily_shapes(rows, ["nmi_id"], "usual"), "nmi_id")
    off = (F.col("found.shift") != 0) & (F.col("found.correlation") >= min_correlation)
    return weeks.select("nmi_id", "week_start", found.alias("found")).select(
        "nmi_id", "week_start", (F.col("found.shift") * 30).alias("shift_minutes"), "found.correlation",
        off.alias("clock_off"))
