"""Lasting changes in the level of a site's daily energy."""

from __future__ import annotations

from bisect import insort
from statistics import median

import pandas as pd
from pyspark.sql import DataFrame


class _Segment:
    """Values with their summed distance from their median, as values are added."""

    def __init__(self):
        self.values: list[float] = []
        self.cost = 0.0

    def add(self, value: float) -> None:
        # Every point between the two middle values is a best centre, so a new value costs its way there.
        if self.values:
            low, high = self.values[(len(self.values) - 1) // 2], self.values[len(self.values) // 2]
            self.cost += max(low - value, value - high, 0.0)
        insort(self.values, value)


def segment_starts(values: list[float], penalty: float, min_size: int) -> list[int]:
    """Where the segments of the cheapest division of ``values`` start.

    A segment costs the distances of its values from their median, and ``penalty``; it has at
    least ``min_size`` values, unless all are one segment.  Of equal divisions (to six decimals) that
    with the fewest segments is taken, then that with the earliest starts.

    The best division up to each value follows from earlier ones.  A start is given up once a
    new segment could begin without adding to its cost: no later end can make it best again.
    """
    if len(values) < 2 * min_size:
        return [0]
    best: dict[int, tuple[float, int, tuple[int, ...]]] = {0: (0.0, 0, ())}
    open_segments: dict[int, _Segment] = {}
    given_up: dict[int, int] = {}
    for end, value in enumerate(values, 1):
        if end - 1 in best:
            open_segments[end - 1] = _Segment()
        for segment in open_segments.values():
            segment.add(value)
        options = [(best[start][0] + segment.cost + penalty, best[start][1] + 1, (*best[start][2], start))
                   for start, segment in open_segments.items() if end - start >= min_size]
        if not options:
            continue
        best[end] = min(options, key=lambda option: (round(option[0], 6), *option[1:]))
        for start, segment in open_segments.items():
            if best[start][0] + segment.cost > best[end][0] + 1e-5:
                given_up.setdefault(start, end + min_size)
        for start in [s for s, last in given_up.items() if last <= end + 1]:
            del open_segments[start], given_up[start]
    return list(best[len(values)][2])


def level_changes(daily: DataFrame, min_days: int = 7, weight: float = 10.0) -> DataFrame:
    """Each site's daily energy divided into segments of one level, at least ``min_days`` long.

    ``daily`` has ``nmi_id``, ``reading_date`` and ``energy_kwh``; days without readings are skipped.
    Another segment must lower the summed distance from the median by ``weight`` times the
    median change from day to day, and by 1 kWh at least.  A site's days, one row each, are divided in one call.
    """
    def divide(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("reading_date")
        values, dates = days["energy_kwh"].tolist(), days["reading_date"].tolist()
        changes = [abs(b - a) for a, b in zip(values, values[1:])]
        penalty = max(1.0, weight * median(changes)) if changes else 1.0
        starts = segment_starts(values, penalty, min_days)
        ends = [*starts[1:], len(values)]
        levels = [float(median(values[start:end])) for start, end in zip(starts, ends)]
        return pd.DataFrame({
            "nmi_id": days["nmi_id"].iat[0], "start_date": [dates[s] for s in starts],
            "end_date": [dates[e - 1] for e in ends], "days": [e - s for s, e in zip(starts, ends)],
            "median_kwh": levels,
            "change_kwh": pd.array([None, *(b - a for a, b in zip(levels, levels[1:]))], "Float64")})

    return daily.groupBy("nmi_id").applyInPandas(
        divide, "nmi_id string, start_date date, end_date date, days long, median_kwh double, change_kwh double")
