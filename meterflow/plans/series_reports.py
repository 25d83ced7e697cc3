"""Time-series reports over a data folder: next readings, fills, resamples, runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import readings as R
from meterflow.operators import series as S
from meterflow.plans import common
from meterflow.plans.sql import (
    JOB_KWH,
    PARSED_TIME,
    REGISTRY_RESOLVED,
    SITE_ID,
    with_clean,
)

# Readings with a parsed time, the job unit rule and the site's step.
_TIMED = f"""
SELECT source_file_name, line_no, {SITE_ID} AS nmi_id, {PARSED_TIME} AS aest_time,
       {JOB_KWH} AS quantity_kwh
FROM meter_readings"""

_TIMED_STEP = f"""
WITH reg AS ({REGISTRY_RESOLVED})
, t AS (SELECT r.*, coalesce(reg.Interval, 30.0) AS step
        FROM ({_TIMED}) r LEFT JOIN reg ON r.nmi_id = reg.Nmi
        WHERE r.aest_time IS NOT NULL)"""


def _timed_and_resolved(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (R.timed_readings(common.raw_readings(spark, data_dir)),
            common.resolved(spark, data_dir))


def next_reading_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each timed reading with the time of its site's next reading."""
    return S.next_reading_time(*_timed_and_resolved(spark, data_dir))


NEXT_READING_TIME_SQL = _TIMED_STEP + """
SELECT source_file_name, line_no, nmi_id, aest_time,
       coalesce(lead(aest_time) OVER (PARTITION BY nmi_id
                                     ORDER BY aest_time, source_file_name, line_no),
                aest_time + to_seconds(step * 60)) AS next_time
FROM t"""


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line with unparseable times filled from earlier lines of the site."""
    rows = (common.raw_readings(spark, data_dir).transform(R.with_site_id)
            .transform(R.with_reading_time))
    return S.forward_fill(rows)


FORWARD_FILL_SQL = f"""
SELECT source_file_name, line_no, nmi_id, aest_time,
       last_value(aest_time IGNORE NULLS) OVER (
         PARTITION BY nmi_id ORDER BY source_file_name, line_no
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled_time
FROM ({_TIMED})"""


def gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular per-site series with every reading repeated over its missing slots."""
    return S.gap_fill(*_timed_and_resolved(spark, data_dir))


GAP_FILL_SQL = _TIMED_STEP + """
, n AS (SELECT *, lead(aest_time) OVER (PARTITION BY nmi_id
                                       ORDER BY aest_time, source_file_name, line_no) AS nt
        FROM t)
SELECT nmi_id, source_file_name, line_no, aest_time, quantity_kwh, aest_time AS slot_time,
       false AS is_filled FROM n
UNION ALL
SELECT nmi_id, source_file_name, line_no, aest_time, quantity_kwh,
       aest_time + to_seconds(step * 60 * k) AS slot_time, true AS is_filled
FROM (SELECT *, unnest(range(1, CAST(ceil(epoch(nt - aest_time) / (step * 60)) AS BIGINT))) AS k
      FROM n WHERE nt > aest_time)"""


def slot_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metering slots covered by each distinct site time up to the next time."""
    return S.slot_sequence(*_timed_and_resolved(spark, data_dir))


SLOT_SEQUENCE_SQL = _TIMED_STEP + """
, d AS (SELECT DISTINCT nmi_id, aest_time, step FROM t)
, n AS (SELECT *, coalesce(lead(aest_time) OVER (PARTITION BY nmi_id ORDER BY aest_time),
                           aest_time + to_seconds(step * 60)) AS nt FROM d)
, s AS (SELECT nmi_id, aest_time,
               list_transform(range(0, greatest(CAST(ceil(epoch(nt - aest_time) / (step * 60))
                                                     AS BIGINT), 1)),
                              lambda k: aest_time + to_seconds(step * 60 * k)) AS slots
        FROM n)
SELECT nmi_id, aest_time, CAST(len(slots) AS INTEGER) AS n_slots, slots[1] AS first_slot,
       slots[-1] AS last_slot, slots
FROM s"""


def _timed(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.timed_readings(common.raw_readings(spark, data_dir))


def resample_15min_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reading per site and 15-minute bin, empty bins included."""
    return S.resample_mean(_timed(spark, data_dir), 15)


def resample_hourly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reading per site and calendar hour, empty hours included."""
    return S.resample_mean(_timed(spark, data_dir), 60)


def _resample_sql(minutes: int) -> str:
    return f"""
WITH t AS ({_TIMED})
, a AS (SELECT nmi_id, time_bucket(INTERVAL {minutes} MINUTE, aest_time) AS bin_start,
               count(*) AS readings, avg(quantity_kwh) AS mean_kwh
        FROM t WHERE aest_time IS NOT NULL GROUP BY ALL)
, g AS (SELECT nmi_id, unnest(generate_series(min(bin_start), max(bin_start),
                                              INTERVAL {minutes} MINUTE)) AS bin_start
        FROM a GROUP BY nmi_id)
SELECT g.nmi_id, g.bin_start, coalesce(a.readings, 0) AS readings, a.mean_kwh
FROM g LEFT JOIN a USING (nmi_id, bin_start)"""


RESAMPLE_15MIN_SQL = _resample_sql(15)
RESAMPLE_HOURLY_SQL = _resample_sql(60)


def interpolate_gaps_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings with missing inner slots filled by linear interpolation."""
    return S.interpolate_gaps_linear(common.clean_with_step(spark, data_dir))


_CLEAN_STEP = """
, cs AS (SELECT c.*, coalesce(reg.Interval, 30.0) AS step FROM clean c
         LEFT JOIN reg ON c.nmi_id = reg.Nmi)
, n AS (SELECT *, lead(aest_time) OVER w AS nt, lead(kwh) OVER w AS nk FROM cs
        WINDOW w AS (PARTITION BY nmi_id ORDER BY aest_time))"""

INTERPOLATE_GAPS_SQL = with_clean(_CLEAN_STEP + """
SELECT nmi_id, aest_time AS slot_time, kwh, false AS is_interpolated FROM n
UNION ALL
SELECT nmi_id, aest_time + to_seconds(step * 60 * k) AS slot_time,
       kwh + (nk - kwh) * (k * step * 60) / epoch(nt - aest_time) AS kwh, true
FROM (SELECT *, unnest(range(1, CAST(ceil(epoch(nt - aest_time) / (step * 60)) AS BIGINT))) AS k
      FROM n WHERE epoch(nt - aest_time) > step * 60)""", registry=True)


def gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's runs of missing slots between consecutive readings."""
    return S.gap_runs(common.clean_with_step(spark, data_dir))


GAP_RUNS_SQL = with_clean(_CLEAN_STEP + """
SELECT nmi_id, aest_time + to_seconds(step * 60) AS gap_start, nt AS gap_end,
       CAST(ceil(epoch(nt - aest_time) / (step * 60)) - 1 AS BIGINT) AS missing_slots
FROM n WHERE epoch(nt - aest_time) > step * 60""", registry=True)


def outage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of four or more consecutive zero readings per site."""
    return S.outage_periods(common.clean(spark, data_dir))


OUTAGE_PERIODS_SQL = with_clean("""
, r AS (SELECT *, sum(CASE WHEN kwh <> 0 THEN 1 ELSE 0 END)
                    OVER (PARTITION BY nmi_id ORDER BY aest_time) AS run FROM clean)
SELECT nmi_id, min(aest_time) AS first_time, max(aest_time) AS last_time, count(*) AS readings
FROM r WHERE kwh = 0 GROUP BY nmi_id, run HAVING count(*) >= 4""")
