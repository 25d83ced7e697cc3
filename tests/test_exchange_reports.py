"""Shared solar energy and interval records, against SQL and small worked cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterflow.operators.interval_records import interval_records, read_interval_records, write_interval_records
from meterflow.operators.solar import settle_shared_energy
from meterflow.plans import exchange_reports as X

from compare import assert_same

CASES = [(X.shared_solar_settlement, X.SHARED_SOLAR_SQL), (X.interval_data_export, X.INTERVAL_DATA_SQL)]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_matches_sql(spark, odd, query, sql):
    assert_same(query(spark, odd), odd, sql)


def at(minutes):
    return dt.datetime(2024, 3, 1) + dt.timedelta(minutes=minutes)


def test_exports_go_to_importers_of_the_same_half_hour(spark):
    rows = [("sun", "X", 0, -6.0), ("roof", "X", 0, -2.0), ("shop", "X", 0, 1.0), ("shop", "X", 15, 2.0), ("home", "X", 0, 1.0),
            ("sun", "X", 30, -1.0), ("shop", "X", 30, 4.0), ("away", "Y", 0, 5.0), ("nowhere", None, 0, -5.0)]
    table = spark.createDataFrame([(n, s, at(m), v) for n, s, m, v in rows],
                                  "nmi_id string, State string, aest_time timestamp_ntz, kwh double")
    found = {r.nmi_id: (r.import_kwh, r.export_kwh, r.given_kwh, r.received_kwh)
             for r in settle_shared_energy(table).collect()}
    assert found == {"sun": (0, 7, 4, 0), "roof": (0, 2, 1, 0), "shop": (7, 0, 0, 4), "home": (1, 0, 0, 1),
                     "away": (5, 0, 0, 0)}


def test_given_and_received_energy_agree(spark, sf001):
    totals = X.shared_solar_settlement(spark, sf001).groupBy("State", "month").agg(
        F.sum("given_kwh").alias("given"), F.sum("received_kwh").alias("received")).collect()
    assert totals and all(r.given == pytest.approx(r.received, abs=1e-6) for r in totals)


def test_records_hold_each_row_in_one_slot(spark, scratch_dir):
    rows = [("a", at(0), 1.0, False), ("a", at(479), 2.0, False), ("a", at(960), 4.0, True), ("a", at(1440), 8.0, False)]
    table = spark.createDataFrame([(*r, 480.0) for r in rows] + [("b", at(7), 1.0, False, 1000.0)],
                                  "nmi_id string, slot_time timestamp_ntz, kwh double, is_interpolated boolean, step double")
    write_interval_records(interval_records(table), f"{scratch_dir}/records")
    found = read_interval_records(spark, f"{scratch_dir}/records").orderBy("nmi_id", "reading_date").collect()
    assert [tuple(r)[2:] for r in found] == [
        (480.0, [3.0, None, 4.0], 7.0, 1, 1, "missing"), (480.0, [8.0, None, None], 8.0, 0, 2, "missing"),
        (1000.0, [1.0, None], 1.0, 0, 1, "missing")]
