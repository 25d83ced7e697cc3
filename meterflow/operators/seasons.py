"""Daily energy split into a slow trend, a weekly season and a remainder."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

# Days on either side that a day's local regression sees.
REACH = 70


def typical_weights(day: np.ndarray, energy: np.ndarray) -> np.ndarray:
    """Weight of each day from 1 (usual) to almost 0 (far from what its neighbours suggest).

    Same weekdays up to eight weeks away, taken in pairs, each predict the day by a straight line; the
    median of these predictions does not follow single odd days.
    """
    known = pd.Series(energy, day)
    at = {weeks: known.reindex(day + 7 * weeks).to_numpy() for weeks in range(-8, 9)}
    predictions = pd.DataFrame([line for k in range(1, 5) for line in (
        (at[-k] + at[k]) / 2, 2 * at[k] - at[2 * k], 2 * at[-k] - at[-2 * k])])
    off = np.abs(energy - predictions.median().to_numpy())
    if np.isnan(off).all():
        return np.ones(len(day))
    scale = max(6 * np.nanmedian(off), 1e-9 * np.abs(energy).max(), 1e-12)
    return np.maximum((1 - np.minimum(np.nan_to_num(off) / scale, 1) ** 2) ** 2, 1e-6)


def trend_and_season(day: np.ndarray, energy: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Trend and season of each day; ``day`` counts days, ascending and without repeats.

    Around each day a straight line and seven weekday amounts that add up to 0 are fitted by
    least squares, nearer and more usual days counting more.  With fewer than 14 days only the line is fitted.
    """
    n, usual = len(day), typical_weights(day, energy)
    # One column per weekday but the last, which takes the negative sum of the others.
    weekdays = np.vstack([np.eye(6), -np.ones(6)])[day % 7] if n >= 14 else np.zeros((n, 0))
    trend, season = np.empty(n), np.empty(n)
    for start in range(0, n, 1000):
        here = np.arange(start, min(start + 1000, n))
        near = here[:, None] + np.arange(-REACH, REACH + 1)
        inside, near = (near >= 0) & (near < n), near.clip(0, n - 1)
        distance = (day[near] - day[here, None]) / REACH
        weight = inside * usual[near] * (1 - np.minimum(np.abs(distance), 1) ** 3) ** 3
        terms = np.concatenate([np.ones((*near.shape, 1)), distance[..., None], weekdays[near]], axis=2)
        weighted = (terms * weight[..., None]).transpose(0, 2, 1)
        # What the days around cannot tell, such as a weekday without readings, comes out as 0.
        fitted = np.linalg.pinv(weighted @ terms, rcond=1e-5, hermitian=True) @ (weighted @ energy[near][..., None])
        trend[here] = fitted[:, 0, 0]
        season[here] = (weekdays[here] * fitted[:, 2:, 0]).sum(1)
    return trend, season


def decompose(daily: DataFrame) -> DataFrame:
    """``trend_kwh``, ``season_kwh`` and ``remainder_kwh`` of each site's days, which add up to the energy.

    ``daily`` has ``nmi_id``, ``reading_date`` and ``energy_kwh``, one row per day; days without
    readings are not zeros.  A site's days are split in one call.
    """
    def split(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("reading_date")
        day = pd.to_datetime(days["reading_date"]).to_numpy().astype("datetime64[D]").astype(np.int64)
        trend, season = trend_and_season(day, days["energy_kwh"].to_numpy())
        return days.assign(trend_kwh=trend, season_kwh=season, remainder_kwh=days["energy_kwh"] - trend - season)

    return daily.select("nmi_id", "reading_date", "energy_kwh").groupBy("nmi_id").applyInPandas(
        split, "nmi_id string, reading_date date, energy_kwh double, trend_kwh double, season_kwh double, "
               "remainder_kwh double")
