import pytest

from meterflow.plans import energy_reports as E

from compare import assert_same

CASES = [
    (E.daily_energy_per_site, E.DAILY_ENERGY_SQL),
    (E.rolling_7day_energy, E.ROLLING_7DAY_ENERGY_SQL),
    (E.month_over_month_change, E.MONTH_OVER_MONTH_SQL),
    (E.top_sites_by_energy_per_state, E.TOP_SITES_SQL),
    (E.night_load_ratio_rank, E.NIGHT_LOAD_RATIO_SQL),
    (E.peak_demand_per_site_month, E.PEAK_DEMAND_SQL),
    (E.load_factor_per_site, E.LOAD_FACTOR_SQL),
    (E.baseload_per_site, E.BASELOAD_SQL),
    (E.demand_duration_curve, E.DEMAND_DURATION_SQL),
    (E.negative_export_energy, E.NEGATIVE_EXPORT_SQL),
    (E.monthly_energy_by_state_rollup, E.MONTHLY_ROLLUP_SQL),
    (E.state_hour_cube, E.STATE_HOUR_CUBE_SQL),
    (E.demand_histogram_by_state, E.DEMAND_HISTOGRAM_SQL),
    (E.site_coverage_summary, E.SITE_COVERAGE_SQL),
    (E.site_day_completeness, E.SITE_DAY_COMPLETENESS_SQL),
    (E.half_hourly_aligned_series, E.HALF_HOURLY_SQL),
    (E.off_grid_readings, E.OFF_GRID_SQL),
    (E.anomalous_days, E.ANOMALOUS_DAYS_SQL),
    (E.value_outliers_mad, E.VALUE_OUTLIERS_SQL),
    (E.coincident_peak_contribution, E.COINCIDENT_PEAK_SQL),
    (E.weather_normalised_load, E.WEATHER_NORMALISED_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_energy_report_matches_sql(spark, odd, query, sql):
    assert_same(query(spark, odd), odd, sql)
