import pytest

from meterflow.plans import series_reports as S

from compare import assert_same

CASES = [
    (S.next_reading_time, S.NEXT_READING_TIME_SQL),
    (S.forward_fill, S.FORWARD_FILL_SQL),
    (S.gap_fill, S.GAP_FILL_SQL),
    (S.slot_sequence, S.SLOT_SEQUENCE_SQL),
    (S.resample_15min_mean, S.RESAMPLE_15MIN_SQL),
    (S.resample_hourly_mean, S.RESAMPLE_HOURLY_SQL),
    (S.interpolate_gaps_linear, S.INTERPOLATE_GAPS_SQL),
    (S.gap_runs, S.GAP_RUNS_SQL),
    (S.outage_periods, S.OUTAGE_PERIODS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_series_report_matches_sql(spark, odd, query, sql):
    assert_same(query(spark, odd), odd, sql)
