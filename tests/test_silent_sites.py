"""Alerts for silent sites: lines in random order, batches and restarts against sorted times."""

import datetime as dt
import random

import pytest

from meterflow.sources.schemas import METER_READINGS
from meterflow.streaming.silence import CHANGES, joined, silent_site_alerts, silent_site_stream

START = dt.datetime(2024, 5, 1)


def expected(times):
    clock = max(t for _, t in times)
    for site in {s for s, _ in times}:
        own = sorted({t for s, t in times if s == site})
        for a, b in zip(own, [*own[1:], None]):
            if (b or clock) - a > 24:
                since = START + dt.timedelta(hours=a)
                yield site, since, since + dt.timedelta(days=1), b and START + dt.timedelta(hours=b)


def test_spans_join_up_to_the_allowed_silence():
    assert joined([(10, 12), (0, 4), (7, 8), (1, 2)], 2) == [(0, 4), (7, 12)]
    assert joined([(10, 12), (0, 4), (7, 8)], 3) == [(0, 12)]


@pytest.mark.parametrize("seed", [1, 2])
def test_alerts_do_not_depend_on_order_or_restarts(spark, scratch_dir, seed):
    draw = random.Random(seed)
    times = [(site, hour) for site in "abcd" for hour in range(0, 500, 12) if draw.random() < 0.45]
    times += [("e", 0), ("f", 0), ("f", 24), ("f", 49)] + times[:5]
    draw.shuffle(times)
    args = (spark, f"{scratch_dir}/landing", f"{scratch_dir}/changes", f"{scratch_dir}/checkpoint")
    for part in range(3):
        rows = [(f"file:/r/{site}.csv", i, str(START + dt.timedelta(hours=hour)), 1.0, "kWh")
                for i, (site, hour) in enumerate(times[part::3])] + [("file:/r/a.csv", 99, "n/a", 1.0, "kWh")]
        spark.createDataFrame(rows, METER_READINGS).repartition(2).write.mode("append").parquet(args[1])
        silent_site_stream(*args, max_files_per_trigger=1, stop_after_batches=1 if part == 1 else None)
    found = silent_site_alerts(spark.read.schema(CHANGES).parquet(args[2]))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected(times), key=str)
