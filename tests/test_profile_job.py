from meterflow.plans import profile_jobs as J

from compare import assert_same


def test_hourly_median_profile_matches_sql(spark, sf001):
    assert_same(J.hourly_median_profile(spark, sf001), sf001, J.HOURLY_MEDIAN_PROFILE_SQL)


def test_hourly_median_profile_odd_rows(spark, odd):
    assert_same(J.hourly_median_profile(spark, odd), odd, J.HOURLY_MEDIAN_PROFILE_SQL)


def test_clean_readings_matches_sql(spark, sf001):
    assert_same(J.clean_readings_table(spark, sf001), sf001, J.CLEAN_READINGS_SQL)


def test_enriched_readings_matches_sql(spark, odd):
    assert_same(J.enriched_readings_table(spark, odd), odd, J.ENRICHED_READINGS_SQL)


def test_profile_size_check(spark, sf001):
    assert_same(J.profile_size_check(spark, sf001), sf001, J.PROFILE_SIZE_CHECK_SQL)


def test_job_steps(spark, odd):
    from meterflow.plans import job_steps as JS
    assert_same(JS.convert_to_kwh(spark, odd), odd, JS.CONVERT_TO_KWH_SQL)
    assert_same(JS.relabel_unit(spark, odd), odd, JS.RELABEL_UNIT_SQL)
    assert_same(JS.hour_of_day(spark, odd), odd, JS.HOUR_OF_DAY_SQL)
