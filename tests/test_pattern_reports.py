"""Reports on recurring patterns, against SQL, exact ranks and planted cases."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.operators import weeks
from meterflow.operators.clocks import clock_shifts
from meterflow.operators.demand_summaries import combined, estimated_quantiles, summarise_demand
from meterflow.operators.forecasts import weekly_forecasts
from meterflow.operators.seasons import decompose, trend_and_season
from meterflow.operators.weeks import repeated_and_unusual, telling_weeks
from meterflow.plans import common
from meterflow.plans import pattern_reports as P

from compare import assert_same


def test_clock_shifts_match_sql(spark, odd):
    assert_same(P.meter_clock_shifts(spark, odd), odd, P.METER_CLOCK_SHIFTS_SQL, digits=6)


def test_planted_clock_shifts_are_found(spark):
    shape = [1 + (16 <= h < 34) * 5 + (h == 20) * 3 for h in range(48)]
    start = dt.datetime(2024, 1, 1)  # a Monday
    late = {3: 2, 5: -4}  # weeks with readings stamped an hour late, and two hours early
    rows = [("a", start + dt.timedelta(days=day, minutes=30 * h), float(shape[(h - late.get(day // 7, 0)) % 48]))
            for day in range(70) for h in range(48)]
    rows += [("flat", start + dt.timedelta(minutes=30 * h), 2.0) for h in range(48)]
    rows += [("short", start + dt.timedelta(minutes=30 * h), float(h)) for h in range(47)]
    found = clock_shifts(spark.createDataFrame(rows, "nmi_id string, slot_start timestamp_ntz, energy_kwh double"))
    weeks = found.orderBy("week_start").collect()
    assert {r.nmi_id for r in weeks} == {"a"}
    assert [r.shift_minutes for r in weeks] == [30 * late.get(week, 0) for week in range(10)]
    assert [r.clock_off for r in weeks] == [week in late for week in range(10)]
    assert all(r.correlation == pytest.approx(1) for r in weeks)


WEEKDAYS = np.array([5.0, 3, -1, 0, 2, -4, -5])


@pytest.mark.parametrize("weeks", [20, 45])
def test_line_and_weekday_amounts_are_told_apart(weeks):
    day = np.arange(19000, 19000 + 7 * weeks)
    line, season = 40 + 0.3 * (day - 19000), WEEKDAYS[day % 7]
    trend, weekly = trend_and_season(day, line + season)
    assert np.allclose(trend, line, atol=1e-6) and np.allclose(weekly, season, atol=1e-6)
    for at in (28, 60, 7 * weeks - 29):
        for amount in (0.01, 30.0, 1e6):
            raised = line + season + amount * (np.arange(len(day)) == at)
            others = np.arange(len(day)) != at
            for before, after in zip((trend, weekly), trend_and_season(day, raised)):
                assert np.abs(after - before)[others].max() < 0.05 * amount


def test_parts_add_up_whatever_the_days(spark, odd):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    draw = random.Random(4)
    rows = ([("one", day(0), 7.0)] + [("short", day(n), float(n * n)) for n in range(13)]
            + [("zero", day(n), 0.0) for n in range(30)] + [("gaps", day(n * n), draw.random()) for n in range(40)])
    table = spark.createDataFrame(rows, "nmi_id string, reading_date date, energy_kwh double")
    for found, n in ((decompose(table), len(rows)), (P.energy_trend_and_season(spark, odd), None)):
        parts = found.toPandas()
        total = parts["trend_kwh"] + parts["season_kwh"] + parts["remainder_kwh"]
        assert np.allclose(total, parts["energy_kwh"]) and n in (None, len(parts))
        assert (parts["season_kwh"][parts["nmi_id"].isin(["one", "short", "zero"])].abs() < 1e-9).all()
    assert decompose(table.limit(0)).count() == 0


QUANTILES = {"p50_kw": 0.5, "p90_kw": 0.9, "p99_kw": 0.99}


def assert_ranks(values, row):
    for name, q in QUANTILES.items():
        assert np.sum(values <= row[name]) >= (q - 0.005) * len(values) - 1
        assert np.sum(values < row[name]) <= (q + 0.005) * len(values) + 1


def test_stored_demand_quantiles_keep_their_error_bound(spark, sf001):
    readings = common.clean_with_step(spark, sf001, keep=("State",)).select(
        "State", F.trunc("aest_time", "quarter").alias("quarter"), (F.col("kwh") * 60 / F.col("step")).alias("kw"))
    exact = {key: group["kw"].to_numpy() for key, group in readings.fillna("none", "State").toPandas()
             .groupby(["State", "quarter"])}
    found = P.stored_demand_quantiles(spark, sf001).collect()
    assert len(found) == len(exact)
    for row in found:
        values = exact[row.State or "none", row.quarter]
        assert row.readings == len(values)
        assert_ranks(values, row)


def test_summaries_combine_in_any_grouping(spark):
    start = dt.datetime(2024, 1, 1)
    rows = spark.range(200_000).select(
        (F.col("id") % 7).cast("string").alias("nmi_id"), F.lit("X").alias("State"), F.lit(60.0).alias("step"),
        (F.lit(start).cast("timestamp_ntz") + F.make_dt_interval(days=(F.col("id") % 300).cast("int"))).alias("aest_time"),
        (F.col("id") * 7919 % 200_000).cast("double").alias("kwh"))
    summaries = summarise_demand(rows)
    stepwise = combined(combined(combined(summaries, ["State", "month", "nmi_id"]), ["State", "month"]), ["State"])
    for merged in (combined(summaries, ["State"]), stepwise):
        row = estimated_quantiles(merged, QUANTILES).first()
        assert row.readings == 200_000
        assert_ranks(np.arange(200_000.0), row)


def short_series(draw):
    m = draw.choice([3, 4])
    return m, np.array([draw.choice([0.0, 0, 1, 2, 5, np.nan if draw.random() < 0.2 else 3])
                        for _ in range(draw.randrange(1, 30))])


def series_with_days(draw):
    m = draw.choice([14, 21, 30])
    noise, gaps = draw.choice([0, 0.3, 3]), draw.choice([0, 0.01])
    return m, np.array([np.nan if draw.random() < gaps else round(3 * np.sin(i * 14 * np.pi / m) + draw.gauss(0, noise), 3)
                        for i in range(draw.randrange(m, 10 * m))])


@pytest.mark.parametrize("series", [short_series, series_with_days])
def test_weeks_equal_a_comparison_of_all_pairs(series):
    draw = random.Random(3)
    for _ in range(200):
        m, values = series(draw)
        shapes = {}
        for i in range(len(values) - m + 1):
            part = values[i:i + m]
            if not np.isnan(part).any():
                shapes[i] = (part - part.mean()) / part.std() if part.std() >= 1e-6 else 0 * part
        matches = {i: min((round(np.sum((a - b) ** 2), 6), j) for j, b in shapes.items() if abs(i - j) >= m)
                   for i, a in shapes.items() if any(abs(i - j) >= m for j in shapes)}
        want = []
        if matches:
            low = min(matches, key=lambda i: (matches[i][0], i))
            high = min(matches, key=lambda i: (-matches[i][0], i))
            want = [("repeated", low, matches[low][1]), ("unusual", high, matches[high][1])]
        found = repeated_and_unusual(values, m) if not np.isnan(values).all() else []
        assert [f[:3] for f in found] == want, (values, m)
        assert all(f[3] ** 2 == pytest.approx(matches[f[1]][0], abs=2e-6) for f in found)


def test_most_pairs_of_weeks_are_ruled_out_unseen(monkeypatch):
    draw, seen = np.random.default_rng(6), []
    load = np.tile(np.repeat([1.0, 6, 2], [16, 20, 12]), 7 * 26) + draw.normal(0, 0.5, 336 * 26)
    squared = weeks.Stretches.squared
    monkeypatch.setattr(weeks.Stretches, "squared", lambda self, first, second, products:
                        seen.append(products.size) or squared(self, first, second, products))
    assert len(repeated_and_unusual(load, 336)) == 2
    pairs = (len(load) - 671) * (len(load) - 670) / 2
    assert 0 < sum(seen) < pairs / 5


def test_planted_weeks_are_found(spark):
    draw = np.random.default_rng(5)
    load = 5 + 3 * np.sin(np.arange(336 * 8) * np.pi / 24) + draw.normal(0, 0.4, 336 * 8)
    load[1500:1836] = load[100:436] * 2 + 1  # the same shape at another level
    load[2200:2400] = 5 + draw.normal(0, 3, 200)
    start = dt.datetime(2024, 1, 3)
    when = lambda slot: start + dt.timedelta(minutes=30 * slot)
    rows = [("a", when(i), float(v)) for i, v in enumerate(load)] + [("short", when(i), 1.0) for i in range(671)]
    found = telling_weeks(spark.createDataFrame(rows, "nmi_id string, slot_start timestamp_ntz, energy_kwh double"))
    repeated, unusual = found.orderBy("kind").collect()
    assert (repeated.week_start, repeated.match_start) == (when(100), when(1500))
    assert repeated.distance == pytest.approx(0, abs=1e-6)
    assert when(2200 - 140) < unusual.week_start < when(2200 + 10)


def test_weeks_of_given_readings(spark, odd):
    rows = P.repeated_and_unusual_weeks(spark, odd).collect()
    assert len({(r.nmi_id, r.kind) for r in rows}) == len(rows) > 0
    assert all(abs(r.match_start - r.week_start) >= dt.timedelta(7) for r in rows)


def test_forecasts_add_up_and_beat_the_week_before(spark, sf001):
    rows = P.reconciled_energy_forecast(spark, sf001).toPandas()
    assert rows["forecast_kwh"].notna().all() and not rows.duplicated(["State", "nmi_id", "forecast_date"]).any()
    sites, states = rows[rows["nmi_id"].notna()], rows[rows["nmi_id"].isna()]
    both = sites.groupby(["State", "forecast_date"])["forecast_kwh"].sum().reset_index().merge(
        states, on=["State", "forecast_date"])
    assert len(both) == len(states) and np.allclose(both["forecast_kwh_x"], both["forecast_kwh_y"])
    daily = P.daily_energy_per_site(spark, sf001).toPandas()
    daily["forecast_date"] = daily["reading_date"] + dt.timedelta(7)
    judged = sites[sites["week"] == "held_out"].merge(daily, on=["nmi_id", "forecast_date"]).dropna(subset="actual_kwh")
    error = (judged["forecast_kwh"] - judged["actual_kwh"]).abs().median()
    naive = (judged["energy_kwh"] - judged["actual_kwh"]).abs().median()
    print("median error", error, "week before", naive, len(judged))
    assert error <= naive


def test_forecasts_use_earlier_days_of_active_sites_only(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    rows = [("X", "a", day(n), 10.0 + n % 7) for n in range(28)] + [("X", "b", day(20), 5.0), ("X", "new", day(27), 9.0),
                                                                    ("X", "gone", day(1), 7.0)]
    table = spark.createDataFrame(rows, "State string, nmi_id string, reading_date date, energy_kwh double")
    found = {(r.nmi_id, r.forecast_date): (r.week, r.forecast_kwh, r.actual_kwh) for r in weekly_forecasts(table).collect()}
    assert {key[0] for key in found} == {"a", "b", "new", None} and len(found) == 14 + 7 + 7 + 14
    assert found["a", day(21)] == ("held_out", 10, 10) and found["a", day(34)] == ("next", 16, None)
    assert found["b", day(22)] == ("held_out", 5, None) and found["new", day(30)] == ("next", 9, None)
    assert found[None, day(22)] == ("held_out", 16, 11)
    assert weekly_forecasts(table.limit(0)).count() == 0
