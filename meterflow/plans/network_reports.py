"""Reports on sites and the network around them: weather, shared outages, batteries and lasting changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import asof, battery, levels, outages
from meterflow.operators import energy as E
from meterflow.operators import readings as R
from meterflow.operators import series as S
from meterflow.plans import common
from meterflow.plans.energy_reports import VALUE_OUTLIERS_SQL, daily_energy_per_site
from meterflow.plans.series_reports import OUTAGE_PERIODS_SQL
from meterflow.plans.sql import REGISTRY_RESOLVED, with_clean
from meterflow.sources.tables import read_table


def readings_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean reading with the latest temperature measured in its state by then."""
    weather = (read_table(spark, data_dir, "weather_observations").where("air_temp IS NOT NULL")
               .groupBy(F.col("state").alias("State"), "observed_at")
               .agg(F.min(F.struct("station_id", "air_temp")).alias("first"))
               .select("State", "first.station_id", "observed_at", "first.air_temp"))
    readings = common.clean_with_state(spark, data_dir).select("nmi_id", "aest_time", "kwh", "State")
    return asof.latest_before(readings, weather, "State", "aest_time", "observed_at")


READINGS_WITH_WEATHER_SQL = with_clean("""
, w AS (SELECT state, observed_at, min(station_id) AS station_id, arg_min(air_temp, station_id) AS air_temp
        FROM weather_observations WHERE air_temp IS NOT NULL GROUP BY ALL)
, c AS (SELECT nmi_id, aest_time, kwh, State FROM clean LEFT JOIN reg ON nmi_id = Nmi)
SELECT nmi_id, aest_time, kwh, c.State, station_id, observed_at, air_temp
FROM c ASOF LEFT JOIN w ON c.State = w.state AND c.aest_time >= w.observed_at""", registry=True)


def simultaneous_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """When at least two sites of a state were out at once, and how many."""
    periods = R.with_site_step(S.outage_periods(common.clean(spark, data_dir)),
                               common.resolved(spark, data_dir), keep=("State",))
    return outages.simultaneous(periods.select(
        "nmi_id", "State", F.col("first_time").alias("start_time"),
        (F.col("last_time") + F.make_dt_interval(secs=(F.col("step") * 60).cast("decimal(18,6)")))
        .alias("end_time")))


SIMULTANEOUS_OUTAGES_SQL = f"""
WITH reg AS ({REGISTRY_RESOLVED})
, o AS (SELECT nmi_id, State, first_time AS a, last_time + to_seconds(coalesce(Interval, 30.0) * 60) AS b
        FROM ({OUTAGE_PERIODS_SQL}) JOIN reg ON nmi_id = Nmi WHERE State IS NOT NULL)
, t AS (SELECT State, a AS t FROM o UNION SELECT State, b FROM o)
, n AS (SELECT t.State, t.t, count(DISTINCT nmi_id) AS n
        FROM t LEFT JOIN o ON o.State = t.State AND a <= t.t AND t.t < b GROUP BY ALL)
, c AS (SELECT *, n IS DISTINCT FROM lag(n) OVER (PARTITION BY State ORDER BY t) AS changed FROM n)
, s AS (SELECT State, t AS start_time, lead(t) OVER (PARTITION BY State ORDER BY t) AS end_time, n AS sites_out
        FROM c WHERE changed)
SELECT * FROM s WHERE sites_out >= 2"""


def battery_size_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest battery that keeps each site at or below 80% of its peak, spikes left out."""
    readings = (E.scored_readings(common.clean(spark, data_dir))
                .where(~F.col("is_outlier") | (F.col("kwh") <= F.col("m"))))
    return battery.battery_size(R.with_site_step(readings, common.resolved(spark, data_dir)))


BATTERY_SIZE_SQL = with_clean(f"""
, r AS (SELECT nmi_id, aest_time, kwh, coalesce(Interval, 30.0) AS step FROM clean LEFT JOIN reg ON nmi_id = Nmi
        WHERE (nmi_id, aest_time) NOT IN
              (SELECT (nmi_id, aest_time) FROM ({VALUE_OUTLIERS_SQL}) WHERE kwh > median_kwh))
, d AS (SELECT *, 0.8 * max(kwh * 60 / step) OVER (PARTITION BY nmi_id) AS cap_kw FROM r)
, s AS (SELECT *, sum(kwh - cap_kw * step / 60) OVER (PARTITION BY nmi_id ORDER BY aest_time) AS drawn FROM d)
, m AS (SELECT *, drawn - least(0, min(drawn) OVER (PARTITION BY nmi_id ORDER BY aest_time)) AS missing FROM s)
SELECT nmi_id, cap_kw, max(missing) AS capacity_kwh, greatest(0, max(kwh * 60 / step - cap_kw)) AS power_kw
FROM m GROUP BY nmi_id, cap_kw""", registry=True)


def energy_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's days divided where its level of daily energy changed for a week or more."""
    return levels.level_changes(daily_energy_per_site(spark, data_dir))
