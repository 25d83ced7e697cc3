"""Hand-worked cases built by the tests: made-up readings with known answers."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from meterflow.functions.timestamps import epoch_roundtrip, epoch_seconds
from meterflow.operators import energy, models, profiles, series, similarity

READINGS = "nmi_id string, aest_time timestamp_ntz, kwh double"


@pytest.fixture(params=["UTC", "Australia/Sydney", "America/New_York"])
def zoned(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def hourly(site, start, values):
    return [(site, start + timedelta(hours=i), float(v)) for i, v in enumerate(values)]


def test_times_do_not_depend_on_the_session_zone(zoned):
    """02:30 on these days does not exist in Sydney and in New York."""
    texts = ["2023-10-01 02:30:00", "2024-03-10 02:30:00"]
    df = zoned.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(epoch_roundtrip("t")).collect()] == texts
    seconds = df.select(epoch_seconds(F.to_timestamp_ntz("t"))).collect()
    assert [r[0] for r in seconds] == [1696127400, 1710037800]


def test_gap_fill_over_a_skipped_hour(zoned):
    timed = zoned.createDataFrame(
        [("f", 2, "A", datetime(2023, 10, 1, 1, 30), 1.0),
         ("f", 3, "A", datetime(2023, 10, 1, 3, 30), 2.0)],
        "source_file_name string, line_no long, nmi_id string, aest_time timestamp_ntz, "
        "quantity_kwh double")
    resolved = zoned.createDataFrame([("A", "NSW", 30.0)], "Nmi string, State string, Interval double")
    slots = sorted(r.slot_time for r in series.gap_fill(timed, resolved).collect())
    assert slots == [datetime(2023, 10, 1, 1, 30) + timedelta(minutes=30 * k) for k in range(5)]


def test_profile_of_a_site_registered_twice(spark):
    readings = spark.createDataFrame(
        [(9, "A", 1.0), (9, "A", 5.0), (9, "A", 2.0), (None, "A", 9.0), (9, "B", 4.0)],
        "hour int, nmi_id string, quantity_kwh double")
    registry = spark.createDataFrame(
        [("A", "NSW", 30.0), ("A", "NSW", 15.0), ("A", "QLD", 30.0)],
        "Nmi string, State string, Interval double")
    got = {tuple(r) for r in profiles.hourly_median(readings, registry).collect()}
    assert got == {(9, "A", "NSW", 2.0), (9, "A", "QLD", 2.0), (9, "B", None, 4.0)}


def test_closure_is_a_schedule_change(spark):
    open_day, closed = [1] * 8 + [9] * 10 + [1] * 6, [1] * 24
    monday = datetime(2024, 1, 1)
    rows = [r for d in range(28)
            for r in hourly("A", monday + timedelta(days=d), open_day if d < 14 else closed)]
    windows = profiles.daily_operating_window(spark.createDataFrame(rows, READINGS))
    got = {(r.day_type, r.change_date, r.old_open, r.old_close, r.new_open)
           for r in models.schedule_changes(windows).collect()}
    assert got == {("weekday", date(2024, 1, 15), 8, 18, None),
                   ("weekend", date(2024, 1, 20), 8, 18, None)}


def test_spike_over_a_constant_load_is_an_anomaly(spark):
    rows = [r for d in range(10) for r in hourly("A", datetime(2024, 1, 1) + timedelta(days=d), [0] * 24)]
    rows[50] = (*rows[50][:2], 99_999.0)
    got = models.load_anomaly_scores(spark.createDataFrame(rows, READINGS)).collect()
    assert [r.kwh for r in got if r.is_anomaly] == [99_999.0]
    assert all(r.score is not None for r in got) and len(got) == 240


def test_forecast_has_every_hour(spark):
    """Hour 5 was reported only long ago, hour 6 never."""
    rows = [r for d in range(60) for r in hourly("A", datetime(2024, 1, 1) + timedelta(days=d), range(24))
            if r[1].hour != 6 and (r[1].hour != 5 or d < 10)]
    got = {r.hour: r.forecast_kwh
           for r in models.next_day_load_forecast(spark.createDataFrame(rows, READINGS)).collect()}
    assert sorted(got) == list(range(24)) and got[5] == 5.0 and got[7] == 7.0 and got[6] > 0


def test_similar_pairs_find_close_shapes_among_few_candidates(spark):
    """Made-up sites in 40 families of one shape each."""
    import random
    draw = random.Random(1)
    base = [[draw.random() ** 3 for _ in range(24)] for _ in range(40)]
    sites = [(f"S{i:03d}", [x + draw.random() * 0.02 for x in base[i % 40]]) for i in range(200)]
    vectors = (spark.createDataFrame(sites, "nmi_id string, vec array<double>")
               .withColumn("norm", similarity._norm(F.col("vec"))))
    got = {(r.nmi_id, r.other_nmi_id) for r in similarity.similar_pairs(vectors).collect()}
    expected = {(a[0], b[0]) for i, a in enumerate(sites) for b in sites[i + 1:]
                if sum(x * y for x, y in zip(a[1], b[1]))
                >= 0.95 * sum(x * x for x in a[1]) ** .5 * sum(y * y for y in b[1]) ** .5}
    assert got <= expected and len(got) >= 0.97 * len(expected) > 0


def test_weather_effect_is_taken_off(spark):
    """A site that uses 100 kWh a day, 5 more per degree of heating and 2 more per degree of cooling."""
    temps = [12.0, 15.0, 18.0, 21.0, 24.0, 30.0]
    days = [(date(2024, 1, 1) + timedelta(days=i), t) for i, t in enumerate(temps)]
    daily = spark.createDataFrame(
        [("A", d, 100 + 5 * max(18 - t, 0) + 2 * max(t - 18, 0)) for d, t in days]
        + [("A", date(2024, 2, 1), 110.0)], "nmi_id string, reading_date date, energy_kwh double")
    resolved = spark.createDataFrame([("A", "NSW")], "Nmi string, State string")
    weather = spark.createDataFrame(
        [(1, "NSW", datetime(d.year, d.month, d.day, h), t) for d, t in days for h in (3, 9)],
        "station_id long, state string, observed_at timestamp_ntz, air_temp double")
    got = {r.reading_date: r.normalised_kwh
           for r in energy.weather_normalised(daily, resolved, weather).collect()}
    assert got.pop(date(2024, 2, 1)) is None
    assert len(got) == 6 and all(abs(v - 100) < 1e-6 for v in got.values())
