"""Reports on sites and the network around them, against SQL, brute force and planted cases."""

import datetime as dt
import itertools
import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from meterflow.operators.asof import latest_before
from meterflow.operators.battery import battery_size
from meterflow.operators.levels import level_changes, segment_starts
from meterflow.operators.outages import simultaneous
from meterflow.plans import network_reports as N

from compare import assert_same

CASES = [
    (N.readings_with_weather, N.READINGS_WITH_WEATHER_SQL),
    (N.simultaneous_outages, N.SIMULTANEOUS_OUTAGES_SQL),
    (N.battery_size_per_site, N.BATTERY_SIZE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_matches_sql(spark, odd, query, sql):
    assert_same(query(spark, odd), odd, sql)


def at(hours):
    return dt.datetime(2024, 3, 1) + dt.timedelta(hours=hours)


def test_latest_observation_may_be_old_and_may_be_of_that_moment(spark):
    seen = spark.createDataFrame([("A", at(1), 1.0), ("A", at(1.5), 2.0), ("A", at(60), 3.0), ("B", at(5), 4.0)],
                                 "k string, seen timestamp_ntz, temp double")
    times = [("A", 0.5), ("A", 1), ("A", 1.4), ("A", 1.5), ("A", 59.9), ("A", 60), ("A", 900), ("B", 4), (None, 9), ("C", 9)]
    rows = spark.createDataFrame([(k, at(h), i) for i, (k, h) in enumerate(times)],
                                 "k string, t timestamp_ntz, i int")
    found = latest_before(rows, seen, "k", "t", "seen")
    assert found.columns == ["k", "t", "i", "seen", "temp"]
    assert [r.temp for r in found.orderBy("i").collect()] == [None, 1, 1, 2, 2, 3, 3, None, None, None]


def test_stretches_go_on_when_sites_take_turns(spark):
    periods = [("a", "X", 0, 10), ("b", "X", 2, 5), ("c", "X", 5, 7), ("b", "X", 6, 30), ("b", "X", 8, 12),
               ("d", "Y", 0, 10), ("e", None, 0, 10)]
    table = spark.createDataFrame([(n, s, at(a), at(b)) for n, s, a, b in periods],
                                  "nmi_id string, State string, start_time timestamp_ntz, end_time timestamp_ntz")
    found = simultaneous(table).orderBy("start_time").collect()
    assert [tuple(r) for r in found] == [("X", at(2), at(6), 2), ("X", at(6), at(7), 3), ("X", at(7), at(10), 2)]
    assert simultaneous(table.limit(0)).count() == 0


def test_battery_is_the_smallest_that_never_runs_empty(spark):
    draw = random.Random(6)
    kwh = [draw.choice([0.0, 1.0, 4.0, 5.0, 9.0, 10.0]) for _ in range(60)]
    rows = spark.createDataFrame([("a", at(i / 2), v, 30.0) for i, v in enumerate(kwh)]
                                 + [("flat", at(i), -1.0, 30.0) for i in range(3)],
                                 "nmi_id string, aest_time timestamp_ntz, kwh double, step double")
    found = {r.nmi_id: r for r in battery_size(rows).collect()}
    assert (found["flat"].capacity_kwh, found["flat"].power_kw) == (0, 0)

    def lowest(capacity):
        charge = low = capacity
        for v in kwh:
            charge = min(capacity, charge - (v - max(kwh) * 0.8))
            low = min(low, charge)
        return low

    assert found["a"].cap_kw == pytest.approx(16)
    assert lowest(found["a"].capacity_kwh) == pytest.approx(0, abs=1e-9)


def divisions(n, size):
    for k in range(n // size + 1):
        for inner in itertools.combinations(range(size, n - size + 1), k):
            starts = [0, *inner]
            if all(b - a >= size for a, b in zip(starts, [*inner, n])):
                yield starts


def test_segments_equal_the_best_of_all_divisions():
    draw = random.Random(8)
    for _ in range(150):
        size, n = draw.choice([2, 3]), draw.randrange(1, 14)
        values = [float(draw.choice([0, 1, 5, 6, 20])) for _ in range(n)]
        cost = lambda part: sum(abs(v - median(part)) for v in part)
        penalty = draw.choice([0.5, 2.0, 6.0])
        best = min(divisions(n, size), default=[0], key=lambda starts: (
            sum(cost(values[a:b]) + penalty for a, b in zip(starts, [*starts[1:], n])), len(starts), starts))
        assert segment_starts(values, penalty, size) == (best if n >= 2 * size else [0])


def test_planted_level_changes_are_found(spark):
    draw = random.Random(9)
    level = lambda day: 50 if day < 120 else 90 if day < 200 else 70
    days = [("a", dt.date(2024, 1, 1) + dt.timedelta(day), level(day) + draw.gauss(0, 3) + 200 * (day == 60))
            for day in range(300)] + [("short", dt.date(2024, 1, d), float(100 * d)) for d in range(1, 10)]
    found = level_changes(spark.createDataFrame(days, "nmi_id string, reading_date date, energy_kwh double"))
    rows = found.orderBy("nmi_id", "start_date").collect()
    assert [(r.nmi_id, r.days) for r in rows] == [("a", 120), ("a", 80), ("a", 100), ("short", 9)]
    assert [r.change_kwh is None for r in rows] == [True, False, False, True]
    assert rows[1].change_kwh == pytest.approx(40, abs=2) and rows[3].median_kwh == 500


def test_level_segments_cover_every_day(spark, odd):
    segments = N.energy_level_changes(spark, odd)
    daily = N.daily_energy_per_site(spark, odd).groupBy("nmi_id").agg(F.count("*").alias("n"))
    assert segments.groupBy("nmi_id").agg(F.sum("days").alias("n")).exceptAll(daily).count() == 0
