"""Load-shape reports: hour-of-day profiles and operating hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import clipping
from meterflow.operators import profiles as P
from meterflow.operators import readings as R
from meterflow.plans import common
from meterflow.plans.profile_jobs import HOURLY_MEDIAN_PROFILE_SQL
from meterflow.plans.sql import JOB_KWH, PARSED_TIME, SITE_ID, operating_rule, with_clean
from meterflow.sources.tables import read_table


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean of each site's timed readings by hour of day (job units)."""
    return P.hour_of_day_profile(R.timed_readings(common.raw_readings(spark, data_dir)))


HOUR_OF_DAY_PROFILE_SQL = f"""
SELECT nmi_id, CAST(hour(aest_time) AS INTEGER) AS hour, count(*) AS readings,
       avg(quantity_kwh) AS mean_kwh
FROM (SELECT {SITE_ID} AS nmi_id, {PARSED_TIME} AS aest_time, {JOB_KWH} AS quantity_kwh
      FROM meter_readings)
WHERE aest_time IS NOT NULL GROUP BY ALL"""


def profile_pivot_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's mean kWh per hour of day as one wide row."""
    return P.profile_pivot_24h(common.clean(spark, data_dir))


PROFILE_PIVOT_SQL = with_clean(
    "SELECT nmi_id, "
    + ", ".join(f"avg(CASE WHEN hour(aest_time) = {h} THEN kwh END) AS h{h:02d}" for h in range(24))
    + ", count(*) AS readings FROM clean GROUP BY nmi_id")


def weekday_weekend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median kWh per site and hour, weekdays and weekends apart."""
    return P.weekday_weekend_profile(common.clean(spark, data_dir))


WEEKDAY_WEEKEND_SQL = with_clean("""
SELECT nmi_id, CASE WHEN isodow(aest_time) IN (6, 7) THEN 'weekend' ELSE 'weekday' END AS day_type,
       CAST(hour(aest_time) AS INTEGER) AS hour, median(kwh) AS median_kwh, count(*) AS readings
FROM clean GROUP BY ALL""")


def local_time_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median kWh per registered site and hour of its own local civil time."""
    return P.local_time_hourly_profile(common.clean_with_state(spark, data_dir))


LOCAL_TIME_PROFILE_SQL = with_clean("""
, c AS (SELECT c.nmi_id, reg.State, kwh,
          timezone(CASE reg.State WHEN 'QLD' THEN 'Australia/Brisbane'
                                  WHEN 'NSW' THEN 'Australia/Sydney'
                                  WHEN 'VIC' THEN 'Australia/Melbourne'
                                  WHEN 'WA' THEN 'Australia/Perth' END,
                   timezone('UTC', aest_time - INTERVAL 10 HOUR)) AS local_time
        FROM clean c JOIN reg ON c.nmi_id = reg.Nmi
        WHERE reg.State IN ('QLD', 'NSW', 'VIC', 'WA'))
SELECT nmi_id, State, CAST(hour(local_time) AS INTEGER) AS local_hour, median(kwh) AS median_kwh,
       count(*) AS readings
FROM c GROUP BY ALL""", registry=True)


def state_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median across each state's sites of their hourly median kWh."""
    return P.state_hourly_profile(common.clean_with_state(spark, data_dir))


STATE_HOURLY_PROFILE_SQL = with_clean("""
, s AS (SELECT c.nmi_id, reg.State, hour(aest_time) AS hour, median(kwh) AS m
        FROM clean c JOIN reg ON c.nmi_id = reg.Nmi WHERE reg.State IS NOT NULL GROUP BY ALL)
SELECT State, CAST(hour AS INTEGER) AS hour, median(m) AS median_of_sites_kwh, count(*) AS sites
FROM s GROUP BY ALL""", registry=True)


OPERATING_HOURS_SQL = operating_rule(HOURLY_MEDIAN_PROFILE_SQL, ["nmi_id", "State"],
                                     "median_energy_consumption_per_hour")


def operating_hours_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operating hours per site and ISO weekday."""
    return P.operating_hours_by_weekday(common.clean(spark, data_dir))


OPERATING_HOURS_BY_WEEKDAY_SQL = operating_rule(with_clean("""
SELECT nmi_id, CAST(isodow(aest_time) AS INTEGER) AS weekday, hour(aest_time) AS hour,
       median(kwh) AS median_kwh
FROM clean GROUP BY ALL"""), ["nmi_id", "weekday"], "median_kwh")


def holiday_adjusted_operating_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operating hours per site for business days and for weekends with public holidays."""
    return P.holiday_adjusted_hours(common.clean(spark, data_dir), common.resolved(spark, data_dir),
                                    read_table(spark, data_dir, "public_holidays"))


HOLIDAY_ADJUSTED_HOURS_SQL = operating_rule(with_clean("""
SELECT nmi_id, CASE WHEN isodow(aest_time) >= 6 OR (State, CAST(aest_time AS DATE)) IN
                         (SELECT (state, holiday_date) FROM public_holidays)
                    THEN 'weekend' ELSE 'weekday' END AS day_type,
       hour(aest_time) AS hour, median(kwh) AS median_kwh
FROM clean LEFT JOIN reg ON nmi_id = Nmi GROUP BY ALL""", registry=True), ["nmi_id", "day_type"],
                                            "median_kwh")


def daily_operating_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operating hours per site and calendar day."""
    return P.daily_operating_window(common.clean(spark, data_dir))


DAILY_OPERATING_WINDOW_SQL = operating_rule(with_clean("""
SELECT nmi_id, CAST(aest_time AS DATE) AS reading_date, hour(aest_time) AS hour,
       avg(kwh) AS mean_kwh
FROM clean GROUP BY ALL"""), ["nmi_id", "reading_date"], "mean_kwh")


def iterative_sigma_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable mean per site and hour after repeated three-sigma clipping."""
    return clipping.iterative_sigma_clip(common.clean(spark, data_dir))
