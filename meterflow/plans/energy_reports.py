"""Energy and demand reports over a data folder.

Each report reads the landed tables of ``data_dir`` and returns a DataFrame.
The ``*_SQL`` texts state the same results in DuckDB SQL over the landed
tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import energy as E
from meterflow.operators import readings as R
from meterflow.plans import common
from meterflow.plans.profile_jobs import operating_hours
from meterflow.plans.sql import with_clean
from meterflow.sources.tables import read_table

# Step of a site in SQL: resolved interval, else 30 minutes.
_STEP = "coalesce(reg.Interval, 30.0)"


def daily_energy_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy per site and calendar day from the clean readings."""
    return E.daily_energy(common.clean(spark, data_dir))


DAILY_ENERGY_SQL = with_clean("""
SELECT nmi_id, CAST(aest_time AS DATE) AS reading_date, sum(kwh) AS energy_kwh,
       count(*) AS readings
FROM clean GROUP BY ALL""")


def rolling_7day_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-day energy per site, for every day with readings."""
    return E.rolling_7day_energy(daily_energy_per_site(spark, data_dir))


ROLLING_7DAY_ENERGY_SQL = f"""
WITH d AS ({DAILY_ENERGY_SQL})
SELECT a.nmi_id, a.reading_date, sum(b.energy_kwh) AS energy_7d_kwh,
       CAST(count(*) AS INTEGER) AS days_with_data
FROM d a JOIN d b ON a.nmi_id = b.nmi_id
 AND b.reading_date BETWEEN a.reading_date - INTERVAL 6 DAY AND a.reading_date
GROUP BY a.nmi_id, a.reading_date"""


def month_over_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly energy per site against the preceding calendar month."""
    return E.month_over_month_change(common.clean(spark, data_dir))


MONTH_OVER_MONTH_SQL = with_clean("""
, m AS (SELECT nmi_id, CAST(date_trunc('month', aest_time) AS DATE) AS month,
               sum(kwh) AS energy_kwh FROM clean GROUP BY ALL)
SELECT a.nmi_id, a.month, a.energy_kwh, b.energy_kwh AS prev_energy_kwh,
       CASE WHEN b.energy_kwh <> 0 THEN (a.energy_kwh - b.energy_kwh) / b.energy_kwh END
         AS change_ratio
FROM m a LEFT JOIN m b ON a.nmi_id = b.nmi_id AND b.month = a.month - INTERVAL 1 MONTH""")


def top_sites_by_energy_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten largest energy users per state (ties share a rank)."""
    totals = R.with_site_state(E.site_energy(common.clean(spark, data_dir)),
                               common.resolved(spark, data_dir))
    return E.top_sites_by_energy_per_state(totals.where("State IS NOT NULL"))


TOP_SITES_SQL = with_clean("""
, t AS (SELECT c.nmi_id, reg.State, sum(kwh) AS energy_kwh
        FROM clean c JOIN reg ON c.nmi_id = reg.Nmi WHERE reg.State IS NOT NULL GROUP BY ALL)
SELECT * FROM (SELECT State, nmi_id, energy_kwh,
       CAST(rank() OVER (PARTITION BY State ORDER BY energy_kwh DESC) AS INTEGER) AS rank FROM t)
WHERE rank <= 10""", registry=True)


def night_load_ratio_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites ranked by overnight over midday mean load."""
    return E.night_load_ratio_rank(common.clean(spark, data_dir))


NIGHT_LOAD_RATIO_SQL = with_clean("""
, s AS (SELECT nmi_id,
          avg(CASE WHEN hour(aest_time) BETWEEN 0 AND 5 THEN kwh END) AS night_mean,
          avg(CASE WHEN hour(aest_time) BETWEEN 10 AND 15 THEN kwh END) AS day_mean
        FROM clean GROUP BY nmi_id)
, r AS (SELECT *, CASE WHEN day_mean > 0 THEN night_mean / day_mean END AS ratio FROM s)
SELECT nmi_id, night_mean, day_mean, ratio,
       CAST(rank() OVER (ORDER BY ratio DESC) AS INTEGER) AS rank
FROM r WHERE ratio IS NOT NULL""")


def peak_demand_per_site_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly peak demand per site and when it first occurred."""
    return E.peak_demand_per_month(common.clean_with_step(spark, data_dir))


PEAK_DEMAND_SQL = with_clean(f"""
, d AS (SELECT c.nmi_id, CAST(date_trunc('month', aest_time) AS DATE) AS month, aest_time,
               kwh * 60 / {_STEP} AS demand_kw
        FROM clean c LEFT JOIN reg ON c.nmi_id = reg.Nmi)
SELECT nmi_id, month, max(demand_kw) AS peak_kw,
       arg_min(aest_time, (-demand_kw, aest_time)) AS peak_time, count(*) AS readings
FROM d GROUP BY ALL""", registry=True)


def load_factor_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average over peak demand per site."""
    return E.load_factor(common.clean_with_step(spark, data_dir))


LOAD_FACTOR_SQL = with_clean(f"""
, d AS (SELECT c.nmi_id, kwh * 60 / {_STEP} AS demand_kw FROM clean c
        LEFT JOIN reg ON c.nmi_id = reg.Nmi)
SELECT nmi_id, avg(demand_kw) AS avg_kw, max(demand_kw) AS peak_kw,
       CASE WHEN max(demand_kw) > 0 THEN avg(demand_kw) / max(demand_kw) END AS load_factor,
       count(*) AS readings
FROM d GROUP BY nmi_id""", registry=True)


def baseload_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base load (10th percentile of demand) and median demand per site."""
    return E.baseload(common.clean_with_step(spark, data_dir))


BASELOAD_SQL = with_clean(f"""
, d AS (SELECT c.nmi_id, kwh * 60 / {_STEP} AS demand_kw FROM clean c
        LEFT JOIN reg ON c.nmi_id = reg.Nmi)
SELECT nmi_id, quantile_cont(demand_kw, 0.1) AS base_kw, quantile_cont(demand_kw, 0.5) AS median_kw,
       count(*) AS readings
FROM d GROUP BY nmi_id""", registry=True)


def demand_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand at every tenth percentile per site."""
    return E.demand_duration_curve(common.clean_with_step(spark, data_dir))


DEMAND_DURATION_SQL = with_clean(f"""
, d AS (SELECT c.nmi_id, kwh * 60 / {_STEP} AS demand_kw FROM clean c
        LEFT JOIN reg ON c.nmi_id = reg.Nmi)
SELECT nmi_id, CAST(unnest(range(0, 101, 10)) AS INTEGER) AS pct,
       unnest(quantile_cont(demand_kw, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))
         AS demand_kw
FROM d GROUP BY nmi_id""", registry=True)


def negative_export_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported and imported energy per site and month, for months with exports."""
    return E.negative_export_energy(common.clean(spark, data_dir))


NEGATIVE_EXPORT_SQL = with_clean("""
SELECT nmi_id, CAST(date_trunc('month', aest_time) AS DATE) AS month,
       -sum(CASE WHEN kwh < 0 THEN kwh END) AS export_kwh,
       coalesce(sum(CASE WHEN kwh > 0 THEN kwh END), 0.0) AS import_kwh,
       count(CASE WHEN kwh < 0 THEN 1 END) AS export_readings
FROM clean GROUP BY ALL HAVING count(CASE WHEN kwh < 0 THEN 1 END) > 0""")


def monthly_energy_by_state_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy by state and month, with state subtotals and a grand total."""
    return E.monthly_energy_by_state_rollup(common.clean_with_state(spark, data_dir))


MONTHLY_ROLLUP_SQL = with_clean("""
, c AS (SELECT c.nmi_id, reg.State, CAST(date_trunc('month', aest_time) AS DATE) AS month, kwh
        FROM clean c LEFT JOIN reg ON c.nmi_id = reg.Nmi)
SELECT CAST(CASE grouping(State, month) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       State, month, sum(kwh) AS energy_kwh, count(DISTINCT nmi_id) AS sites, count(*) AS readings
FROM c GROUP BY ROLLUP (State, month)""", registry=True)


def state_hour_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy over every combination of state and hour of day, with subtotals."""
    return E.state_hour_cube(common.clean_with_state(spark, data_dir))


STATE_HOUR_CUBE_SQL = with_clean("""
, c AS (SELECT reg.State, CAST(hour(aest_time) AS INTEGER) AS hour, kwh
        FROM clean c LEFT JOIN reg ON c.nmi_id = reg.Nmi)
SELECT State, hour, grouping(State) = 1 AS all_states, grouping(hour) = 1 AS all_hours,
       sum(kwh) AS energy_kwh, count(*) AS readings
FROM c GROUP BY CUBE (State, hour)""", registry=True)


def demand_histogram_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and sites per state in 1 kW demand bins."""
    return E.demand_histogram_by_state(common.clean_with_step(spark, data_dir, keep=("State",)))


DEMAND_HISTOGRAM_SQL = with_clean(f"""
SELECT reg.State, CAST(floor(kwh * 60 / {_STEP}) AS BIGINT) AS bin_kw, count(*) AS readings,
       count(DISTINCT c.nmi_id) AS sites
FROM clean c LEFT JOIN reg ON c.nmi_id = reg.Nmi GROUP BY ALL""", registry=True)


def site_coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage of each site's data: span, days with data and share of expected slots."""
    return E.site_coverage(common.clean_with_step(spark, data_dir))


SITE_COVERAGE_SQL = with_clean(f"""
, s AS (SELECT c.nmi_id, min(aest_time) AS first_time, max(aest_time) AS last_time,
               count(*) AS readings, count(DISTINCT CAST(aest_time AS DATE)) AS days_with_data,
               any_value({_STEP}) AS step
        FROM clean c LEFT JOIN reg ON c.nmi_id = reg.Nmi GROUP BY c.nmi_id)
SELECT nmi_id, first_time, last_time, readings, days_with_data,
       CAST(floor(epoch(last_time - first_time) / (step * 60)) + 1 AS BIGINT) AS expected,
       readings / (floor(epoch(last_time - first_time) / (step * 60)) + 1) AS coverage
FROM s""", registry=True)


def site_day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings against expected readings for every day of each site's active period."""
    return E.site_day_completeness(common.clean_with_step(spark, data_dir))


SITE_DAY_COMPLETENESS_SQL = with_clean(f"""
, c AS (SELECT c.nmi_id, CAST(aest_time AS DATE) AS d, {_STEP} AS step
        FROM clean c LEFT JOIN reg ON c.nmi_id = reg.Nmi)
, s AS (SELECT nmi_id, min(d) AS d0, max(d) AS d1, any_value(step) AS step FROM c GROUP BY nmi_id)
, cal AS (SELECT nmi_id, step, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS reading_date
          FROM s)
, n AS (SELECT nmi_id, d, count(*) AS readings FROM c GROUP BY ALL)
SELECT cal.nmi_id, cal.reading_date, coalesce(n.readings, 0) AS readings,
       CAST(floor(1440 / step) AS INTEGER) AS expected,
       coalesce(n.readings, 0) / floor(1440 / step) AS completeness
FROM cal LEFT JOIN n ON cal.nmi_id = n.nmi_id AND cal.reading_date = n.d""", registry=True)


def half_hourly_aligned_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy per site on a common 30-minute grid."""
    return E.half_hourly_aligned(common.clean_with_step(spark, data_dir))


HALF_HOURLY_SQL = with_clean(f"""
SELECT c.nmi_id, time_bucket(INTERVAL 30 MINUTE, aest_time) AS slot_start, sum(kwh) AS energy_kwh,
       count(*) AS readings,
       CAST(greatest(floor(30 / any_value({_STEP})), 1) AS INTEGER) AS expected,
       count(*) = greatest(floor(30 / any_value({_STEP})), 1) AS complete
FROM clean c LEFT JOIN reg ON c.nmi_id = reg.Nmi GROUP BY ALL""", registry=True)


def off_grid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose time is off the site's metering grid."""
    return E.off_grid_readings(common.clean_with_step(spark, data_dir))


OFF_GRID_SQL = with_clean(f"""
SELECT c.nmi_id, aest_time, CAST(floor({_STEP}) AS INTEGER) AS step_minutes
FROM clean c LEFT JOIN reg ON c.nmi_id = reg.Nmi
WHERE second(aest_time) <> 0
   OR (hour(aest_time) * 60 + minute(aest_time)) % CAST(floor({_STEP}) AS INTEGER) <> 0""",
                          registry=True)


def anomalous_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose energy departs strongly from the site's typical day."""
    return E.anomalous_days(daily_energy_per_site(spark, data_dir))


ANOMALOUS_DAYS_SQL = f"""
WITH d AS ({DAILY_ENERGY_SQL})
, m AS (SELECT nmi_id, median(energy_kwh) AS m FROM d GROUP BY nmi_id)
, a AS (SELECT d.nmi_id, median(abs(energy_kwh - m)) AS mad FROM d JOIN m USING (nmi_id)
        GROUP BY d.nmi_id)
SELECT d.nmi_id, reading_date, energy_kwh, m AS median_daily_kwh, (energy_kwh - m) / mad AS deviation
FROM d JOIN m USING (nmi_id) JOIN a USING (nmi_id)
WHERE mad > 0 AND abs(energy_kwh - m) > 3 * mad"""


def value_outliers_mad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings far from their site-hour median, by the median absolute deviation."""
    return E.value_outliers_mad(common.clean(spark, data_dir))


VALUE_OUTLIERS_SQL = with_clean("""
, c AS (SELECT nmi_id, aest_time, hour(aest_time) AS hour, kwh FROM clean)
, m AS (SELECT nmi_id, hour, median(kwh) AS m FROM c GROUP BY ALL)
, a AS (SELECT c.nmi_id, c.hour, median(abs(kwh - m)) AS mad FROM c JOIN m USING (nmi_id, hour)
        GROUP BY ALL)
SELECT nmi_id, aest_time, kwh, m AS median_kwh, mad AS mad_kwh, abs(kwh - m) / mad AS score
FROM c JOIN m USING (nmi_id, hour) JOIN a USING (nmi_id, hour)
WHERE mad > 0 AND abs(kwh - m) > 5 * mad""")


def after_hours_energy_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each site's energy used outside its estimated operating hours."""
    return E.after_hours_energy_share(common.clean(spark, data_dir),
                                      operating_hours(spark, data_dir))


def coincident_peak_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's monthly peak and every site's share of it."""
    return E.coincident_peaks(common.clean(spark, data_dir), common.resolved(spark, data_dir))


COINCIDENT_PEAK_SQL = with_clean(f"""
, s AS (SELECT State, nmi_id, time_bucket(INTERVAL 30 MINUTE, aest_time) AS slot, sum(kwh) * 2 AS site_kw
        FROM clean JOIN reg ON nmi_id = Nmi
        WHERE State IS NOT NULL
          AND (nmi_id, aest_time) NOT IN (SELECT (nmi_id, aest_time) FROM ({VALUE_OUTLIERS_SQL}))
        GROUP BY ALL)
, t AS (SELECT State, slot, CAST(date_trunc('month', slot) AS DATE) AS month, sum(site_kw) AS state_kw
        FROM s GROUP BY ALL)
, p AS (SELECT * FROM t
        QUALIFY row_number() OVER (PARTITION BY State, month ORDER BY round(state_kw, 9) DESC, slot) = 1)
SELECT State, month, nmi_id, slot AS peak_slot, site_kw, state_kw,
       CASE WHEN state_kw > 0 THEN site_kw / state_kw END AS share
FROM p JOIN s USING (State, slot)""", registry=True)


def weather_normalised_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily energy per site with the effect of heating and cooling taken off."""
    return E.weather_normalised(daily_energy_per_site(spark, data_dir), common.resolved(spark, data_dir),
                                read_table(spark, data_dir, "weather_observations"))


WEATHER_NORMALISED_SQL = f"""
WITH g AS (SELECT Nmi, min(State) AS State FROM site_registry GROUP BY Nmi)
, w AS (SELECT state, CAST(observed_at AS DATE) AS reading_date, round(avg(CAST(air_temp AS DECIMAL(12,6))), 3) AS mean_temp
        FROM (SELECT DISTINCT * FROM weather_observations) GROUP BY ALL)
, d AS (SELECT e.nmi_id, e.reading_date, energy_kwh, mean_temp, greatest(18 - mean_temp, 0) AS h,
               greatest(mean_temp - 18, 0) AS c
        FROM ({DAILY_ENERGY_SQL}) e LEFT JOIN g ON g.Nmi = e.nmi_id
        LEFT JOIN w ON w.state = g.State AND w.reading_date = e.reading_date)
, f AS (SELECT nmi_id, count(DISTINCT mean_temp) AS temps, max(h) AS mh, max(c) AS mc,
               regr_sxx(h, h) AS hh, regr_sxx(c, c) AS cc, regr_sxy(h, c) AS hc,
               regr_sxy(energy_kwh, h) AS hy, regr_sxy(energy_kwh, c) AS cy
        FROM d WHERE mean_temp IS NOT NULL
          AND (nmi_id, reading_date) NOT IN (SELECT (nmi_id, reading_date) FROM ({ANOMALOUS_DAYS_SQL}))
        GROUP BY nmi_id)
, b AS (SELECT nmi_id,
               CASE WHEN temps < 3 OR mh = 0 THEN 0 WHEN mc = 0 THEN hy / hh
                    ELSE (hy * cc - cy * hc) / (hh * cc - hc * hc) END AS bh,
               CASE WHEN temps < 3 OR mc = 0 THEN 0 WHEN mh = 0 THEN cy / cc
                    ELSE (cy * hh - hy * hc) / (hh * cc - hc * hc) END AS bc FROM f)
SELECT d.nmi_id, reading_date, energy_kwh, mean_temp,
       CASE WHEN mean_temp IS NOT NULL
            THEN energy_kwh - coalesce(bh, 0) * h - coalesce(bc, 0) * c END AS normalised_kwh
FROM d LEFT JOIN b USING (nmi_id)"""
