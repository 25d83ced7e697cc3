"""The most repeated and the most unusual week of each site's load, wherever in the series they start."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

SLOT = np.timedelta64(30, "m")
WEEK = 336
#: Waves by which blocks of stretches are told apart before their values are compared.
WAVES = 16


class Stretches:
    """All stretches of ``length`` successive values, compared by shape.

    A shape is the values less their mean, divided by their standard deviation; that of a flat stretch is all 0.
    Stretches with a missing value (NaN) match nothing.
    """

    def __init__(self, values: np.ndarray, length: int):
        self.length, self.n = length, len(values) - length + 1
        missing = np.isnan(values)
        self.values = np.where(missing, 0.0, values - np.nanmean(values))
        parts = [slice(k, k + self.n) for k in range(length)]
        self.absent = np.where(sum(missing[p].astype(int) for p in parts) > 0, np.inf, 0.0)
        self.mean = sum(self.values[p] for p in parts) / length
        deviation = np.sqrt(sum((self.values[p] - self.mean) ** 2 for p in parts) / length)
        varies = deviation >= 1e-6
        self.scale = np.where(varies, 1 / np.where(varies, deviation, 1.0), 0.0)
        self.square = np.where(varies, float(length), 0.0)
        self.block = max(1, length // 7)
        #: Squared distance to the nearest stretch found so far.  Load repeats by the day, so whole days apart come first.
        self.nearest = np.full(self.n, np.inf)
        for apart in range(-(-length // self.block) * self.block, self.n, self.block):
            self.compare(apart)

    def shape(self, start: int) -> np.ndarray:
        return (self.values[start:start + self.length] - self.mean[start]) * self.scale[start]

    def squared(self, first, second, products: np.ndarray) -> np.ndarray:
        """Squared distances of the stretches at ``first`` and ``second``, given the summed products of their values."""
        products = products - self.length * self.mean[first] * self.mean[second]
        return (self.square[first] + self.square[second] + self.absent[first] + self.absent[second]
                - 2 * products * self.scale[first] * self.scale[second])

    def compare(self, apart: int) -> None:
        """Compare all pairs that lie ``apart``: the products of their values are running sums along the series."""
        sums = np.concatenate([[0.0], np.cumsum(self.values[:-apart] * self.values[apart:])])
        first, second = slice(None, -apart), slice(apart, None)
        distance = self.squared(first, second, sums[self.length:] - sums[:-self.length])
        np.minimum(self.nearest[first], distance, out=self.nearest[first])
        np.minimum(self.nearest[second], distance, out=self.nearest[second])

    def compare_blocks(self, starts: np.ndarray, apart: np.ndarray) -> None:
        """Compare the ``block`` stretches from each of ``starts`` with those ``apart`` later."""
        width = self.length + self.block - 1
        parts = np.lib.stride_tricks.sliding_window_view(np.pad(self.values, (0, width)), width)
        for k in range(0, len(starts), 2048):
            at, later = starts[k:k + 2048], starts[k:k + 2048] + apart[k:k + 2048]
            products = parts[at] * parts[later]
            sums = np.cumsum(np.column_stack([products[:, :self.length].sum(axis=1),
                                              products[:, self.length:] - products[:, :-self.length]]), axis=1)
            second = later[:, None] + np.arange(self.block)
            inside = second < self.n
            first, second = (at[:, None] + np.arange(self.block))[inside], second[inside]
            distance = self.squared(first, second, sums[inside])
            close = distance <= self.nearest.min() + 1e-6
            np.minimum.at(self.nearest, first[close], distance[close])
            np.minimum.at(self.nearest, second[close], distance[close])

    def outline(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The strongest waves of the series, and the middle and radius of each block of stretches in them.

        A wave's phase counts from the start of the series, so that successive stretches differ little.
        """
        weeks = self.values[:len(self.values) // self.length * self.length].reshape(-1, self.length)
        strength = (np.abs(np.fft.rfft(weeks)[:, 1:(self.length + 1) // 2]) * self.scale[::self.length][:len(weeks), None])
        waves = 2 * np.pi / self.length * (1 + np.argsort(-(strength ** 2).sum(axis=0), kind="stable")[:WAVES])
        turned = self.values[:, None] * np.exp(-1j * np.arange(len(self.values))[:, None] * waves)
        sums = np.concatenate([np.zeros((1, len(waves))), np.cumsum(turned, axis=0)])
        parts = (sums[self.length:] - sums[:-self.length]) * (self.scale * np.sqrt(2 / self.length))[:, None]
        blocks = parts[np.minimum(np.arange(-(-self.n // self.block) * self.block), self.n - 1)]
        blocks = blocks.reshape(-1, self.block, len(waves))
        middle = blocks.mean(axis=1)
        return waves, middle, np.sqrt((np.abs(blocks - middle[:, None]) ** 2).sum(axis=2).max(axis=1))

    def repeated(self) -> int:
        """The earliest stretch of the closest pair.

        Distances in a few waves are never above those of the full shapes.  Pairs of blocks that lie further
        apart in them than the closest pair found so far are left out; all others are compared in full.
        """
        waves, middle, radius = self.outline()
        power = (np.abs(middle) ** 2).sum(axis=1)
        for later in range(self.length // self.block, len(middle)):
            apart = np.arange(max(self.length, later * self.block), min(self.n, (later + 1) * self.block))
            apart = apart[apart % self.block > 0]  # whole blocks apart: compared before
            closest = self.nearest.min()
            live = np.zeros((len(middle) - later, len(apart)), bool)
            turn = np.exp(-1j * waves[:, None] * apart)
            for other in (later, later + 1):  # a block's partners lie in two blocks
                a, b = slice(0, max(0, len(middle) - other)), slice(other, None)
                both = middle[a] * middle[b].conj()
                squared = (power[a] + power[b])[:, None] - 2 * (both.real @ turn.real - both.imag @ turn.imag)
                reach = np.sqrt(max(closest, 0) + 1e-5) + radius[a] + radius[b]
                live[a] |= squared <= (reach ** 2)[:, None] + 1e-6
            if closest < 5e-7:  # none can be closer, only earlier
                live[int((np.round(self.nearest, 6) <= 0).argmax()) // self.block + 1:] = False
            many = live.mean(axis=0) > 0.125
            for k in apart[many]:
                self.compare(k)
            block, k = np.nonzero(live & ~many)
            self.compare_blocks(block * self.block, apart[k])
        return int(np.round(self.nearest, 6).argmin())

    def unusual(self) -> int:
        """The earliest of the stretches farthest from their nearest.

        What is known of a stretch's nearest can only come down, so only the farthest has to be compared with all.
        """
        known = np.where(np.isinf(self.absent), -1.0, np.round(self.nearest, 6))
        final = np.isinf(self.absent)
        while not final[start := int(known.argmax())]:
            nearest = self.distances(start).min()
            known[start], final[start] = -1.0 if np.isinf(nearest) else nearest, True
        return start

    def distances(self, start: int) -> np.ndarray:
        """Squared distance of the stretch at ``start`` to all that share no value with it, to six decimals."""
        products = np.correlate(self.values, self.shape(start), "valid") * self.scale
        distance = np.round(self.square + self.square[start] - 2 * products + self.absent, 6)
        distance[max(0, start - self.length + 1):start + self.length] = np.inf
        return distance


def repeated_and_unusual(values: np.ndarray, length: int) -> list[tuple[str, int, int, float]]:
    """Kind, start, start of the match and distance: the closest pair, and the stretch farthest from all others."""
    if len(values) < 2 * length:
        return []
    stretches = Stretches(values, length)
    whole = np.flatnonzero(stretches.absent == 0)
    if not len(whole) or whole[-1] - whole[0] < length:
        return []
    starts = {"repeated": stretches.repeated(), "unusual": stretches.unusual()}
    return [(kind, start, match, float(np.linalg.norm(stretches.shape(start) - stretches.shape(match))))
            for kind, start in starts.items() for match in [int(stretches.distances(start).argmin())]]


def telling_weeks(half_hours: DataFrame, length: int = WEEK) -> DataFrame:
    """Up to two rows per site: its ``repeated`` pair of weeks and its most ``unusual`` week.

    ``half_hours`` has ``nmi_id``, ``slot_start`` and ``energy_kwh``, one row per half hour (17,520 a year).  A
    site's weeks are compared in one call, whose memory grows with the years.  Its time grows with the square of
    the years, but most pairs of weeks are ruled out without comparing their values.  Sites without two separate weeks that lack no half hour have no row.
    """
    def find(slots: pd.DataFrame) -> pd.DataFrame:
        times = slots["slot_start"].to_numpy()
        first = times.min()
        at = ((times - first) / SLOT).astype(int)
        values = np.full(at.max() + 1, np.nan)
        values[at] = slots["energy_kwh"]
        found = repeated_and_unusual(values, length)
        return pd.DataFrame([(slots["nmi_id"].iat[0], kind, first + start * SLOT, first + match * SLOT, distance)
                             for kind, start, match, distance in found],
                            columns=["nmi_id", "kind", "week_start", "match_start", "distance"])

    return half_hours.select("nmi_id", "slot_start", "energy_kwh").groupBy("nmi_id").applyInPandas(
        find, "nmi_id string, kind string, week_start timestamp_ntz, match_start timestamp_ntz, distance double")
