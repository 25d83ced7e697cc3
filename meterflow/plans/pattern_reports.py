"""Reports on recurring patterns of sites: clocks, seasons, typical demand and weeks, and what follows from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import clocks, demand_summaries, forecasts, seasons, weeks
from meterflow.operators import energy as E
from meterflow.operators import readings as R
from meterflow.operators import series as S
from meterflow.plans import common
from meterflow.plans.energy_reports import HALF_HOURLY_SQL, daily_energy_per_site, half_hourly_aligned_series
from meterflow.sources.storage import materialized, new_run_dir


def meter_clock_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which a site's load shape is shifted against its usual one, as by a wrong clock."""
    return clocks.clock_shifts(materialized(half_hourly_aligned_series(spark, data_dir), "clock_shifts"))


METER_CLOCK_SHIFTS_SQL = f"""
WITH v AS (SELECT nmi_id, CAST(date_trunc('week', slot_start) AS DATE) AS week_start,
                  hour(slot_start) * 2 + minute(slot_start) // 30 AS h, energy_kwh FROM ({HALF_HOURLY_SQL}))
, u AS (SELECT nmi_id, h, median(energy_kwh) AS u FROM v GROUP BY ALL)
, s AS (SELECT nmi_id, week_start, h, median(energy_kwh) AS s FROM v GROUP BY ALL)
, uu AS (SELECT nmi_id FROM u GROUP BY ALL HAVING count(*) = 48 AND max(u) - min(u) >= 1e-6)
, ss AS (SELECT nmi_id, week_start FROM s GROUP BY ALL HAVING count(*) = 48 AND max(s) - min(s) >= 1e-6)
, c AS (SELECT nmi_id, week_start, k, round(corr(s, u), 9) AS c
        FROM s JOIN ss USING (nmi_id, week_start) JOIN uu USING (nmi_id), range(-23, 25) r(k)
        JOIN u ON u.nmi_id = s.nmi_id AND u.h = (s.h - k + 48) % 48 GROUP BY ALL)
, b AS (SELECT nmi_id, week_start, CAST(30 * arg_min(k, (-c, abs(k), -k)) AS INTEGER) AS shift_minutes,
               max(c) AS correlation FROM c GROUP BY ALL)
SELECT *, shift_minutes <> 0 AND correlation >= 0.8 AS clock_off FROM b"""


def energy_trend_and_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's daily energy as a slow trend, a weekly season and a remainder."""
    return seasons.decompose(daily_energy_per_site(spark, data_dir))


def stored_demand_quantiles(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Typical and peak demand per state and quarter, from summaries stored per site and month.

    The summaries stay under ``path`` (a new one in the shared folder if not given) for other questions.
    """
    path = path or f"{new_run_dir(spark, 'demand_summaries')}/table"
    demand_summaries.summarise_demand(common.clean_with_step(spark, data_dir, keep=("State",))).write.parquet(path)
    stored = spark.read.parquet(path).withColumn("quarter", F.to_date(F.trunc("month", "quarter")))
    return demand_summaries.estimated_quantiles(demand_summaries.combined(stored, ["State", "quarter"]),
                                                {"p50_kw": 0.5, "p90_kw": 0.9, "p99_kw": 0.99})


def repeated_and_unusual_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's most repeated and most unusual week of load; spikes are left out and gaps filled."""
    readings = (E.scored_readings(common.clean(spark, data_dir))
                .where(~F.col("is_outlier") | (F.col("kwh") <= F.col("m"))))
    filled = S.interpolate_gaps_linear(R.with_site_step(readings, common.resolved(spark, data_dir)))
    return weeks.telling_weeks(E.half_hourly_energy(filled.withColumnRenamed("slot_time", "aest_time")))


def reconciled_energy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next week's daily energy of every site and state, and that of a held-out week to judge it by."""
    daily = R.with_site_state(daily_energy_per_site(spark, data_dir), common.resolved(spark, data_dir))
    return forecasts.weekly_forecasts(daily.where("State is not null"))
