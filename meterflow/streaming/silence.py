"""Alerts for sites that fall silent, kept right while reading lines arrive in any order.

The state of a site is the list of its spans: times at which it was heard of, as long
as no two in a row are more than the allowed silence apart.  Every gap between two
spans is an alert that is over; the end of the last span is an open one once the
clock, the latest time of any site, has moved on.  A late line can split a gap or close it, so an
alert may be changed or withdrawn; the job publishes each change once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from meterflow.functions.paths import site_id_from_path
from meterflow.functions.timestamps import epoch_seconds, from_epoch_seconds
from meterflow.operators import readings as R
from meterflow.streaming.jobs import _run, reading_stream

#: Seconds without a reading after which a site counts as silent.
ALLOWED = 24 * 3600
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: One change of an alert; times are seconds since 1970 of the wall clock.
CHANGES = "nmi_id string, silent_since long, resumed_at long, withdrawn boolean, version long"

Spans = list[tuple[int, int]]


def joined(spans: Iterable[tuple[int, int]], allowed: int) -> Spans:
    """``spans`` in order, with those at most ``allowed`` seconds apart as one."""
    out: Spans = []
    for first, last in sorted(spans):
        if out and first - out[-1][1] <= allowed:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


class SilenceWatch(StatefulProcessor):
    """Keeps the spans of each site and returns the changes of its alerts."""

    def __init__(self, allowed: int):
        self.allowed = allowed

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState(
            "spans", "firsts array<long>, lasts array<long>, is_open boolean, version long")

    def _expiry(self, last: int) -> int:
        """Half a second after the silence is up, as it must be longer than allowed."""
        return (last + self.allowed) * 1000 + 500

    def _alerts(self, spans: Spans, is_open: bool) -> dict[int, int | None]:
        """When each alert's silence began and ended."""
        alerts: dict[int, int | None] = {a[1]: b[0] for a, b in zip(spans, spans[1:])}
        if is_open:
            alerts[spans[-1][1]] = None
        return alerts

    def _publish(self, site: str, old: dict[int, int | None], spans: Spans, is_open: bool,
                 version: int) -> Iterator[Row]:
        new = self._alerts(spans, is_open)
        for since in sorted(old.keys() | new.keys()):
            if since not in new or since not in old or old[since] != new[since]:
                version += 1
                yield Row(nmi_id=site, silent_since=since, resumed_at=new.get(since),
                          withdrawn=since not in new, version=version)
        self.state.update(([a for a, _ in spans], [b for _, b in spans], is_open, version))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        spans, old, version, was_open = [], {}, 0, False
        if self.state.exists():
            firsts, lasts, was_open, version = self.state.get()
            spans = list(zip(firsts, lasts))
            old = self._alerts(spans, was_open)
        before = spans[-1][1] if spans else None
        spans = joined([*spans, *((r.first_second, r.last_second) for r in rows)], self.allowed)
        last = spans[-1][1]
        is_open = was_open and last == before
        if last != before:
            if before is not None and not was_open:
                self.handle.deleteTimer(self._expiry(before))
            is_open = timerValues.getCurrentWatermarkInMs() > self._expiry(last)
            if not is_open:
                self.handle.registerTimer(self._expiry(last))
        yield from self._publish(key[0], old, spans, is_open, version)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        firsts, lasts, was_open, version = self.state.get()
        if not was_open and expiredTimerInfo.getExpiryTimeInMs() == self._expiry(lasts[-1]):
            spans = list(zip(firsts, lasts))
            yield from self._publish(key[0], self._alerts(spans, False), spans, True, version)

    def close(self) -> None:
        pass


def silent_site_stream(spark: SparkSession, landing_dir: str, changes_path: str, checkpoint_path: str,
                       allowed: int = ALLOWED, max_files_per_trigger: int | None = None,
                       stop_after_batches: int | None = None) -> None:
    """Publish the changes of alerts under ``changes_path`` while reading files land.

    Every line with a time counts, however late.  The watermark only tells the time: its
    column is dropped before the sites' state, so no line is turned away.  Lines are reduced to spans before they are
    dealt out by site.  The file sink and the checkpoint keep a stopped job from losing or repeating a change.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    stream = reading_stream(session, landing_dir, max_files_per_trigger)
    timed = (R.select_timed(stream, site_id_from_path("source_file_name").alias("nmi_id"))
             .select("nmi_id", F.timestamp_seconds(epoch_seconds("aest_time")).alias("clock"))
             .withWatermark("clock", "0 seconds").select("nmi_id", F.unix_seconds("clock").alias("second")))

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for site, seconds in batch.groupby("nmi_id")["second"]:
                seconds = np.unique(seconds.to_numpy())
                cuts = np.flatnonzero(np.diff(seconds) > allowed)
                yield pd.DataFrame({"nmi_id": site, "first_second": seconds[np.r_[0, cuts + 1]],
                                    "last_second": seconds[np.r_[cuts, len(seconds) - 1]]})

    changes = (timed.mapInPandas(reduce, "nmi_id string, first_second long, last_second long").groupBy("nmi_id")
               .transformWithState(SilenceWatch(allowed), CHANGES, "Append", "EventTime"))
    writer = (changes.writeStream.format("parquet").option("path", changes_path)
              .option("checkpointLocation", checkpoint_path).outputMode("append"))
    _run(writer, True, stop_after_batches)


def silent_site_alerts(changes: DataFrame, allowed: int = ALLOWED) -> DataFrame:
    """The alerts that hold now: the last change of each, without those withdrawn."""
    latest = (changes.groupBy("nmi_id", "silent_since")
              .agg(F.max_by(F.struct("resumed_at", "withdrawn"), "version").alias("last")))
    return latest.where("NOT last.withdrawn").select(
        "nmi_id", from_epoch_seconds("silent_since").alias("silent_since"),
        from_epoch_seconds(F.col("silent_since") + allowed).alias("alert_time"),
        from_epoch_seconds("last.resumed_at").alias("resumed_at"))
