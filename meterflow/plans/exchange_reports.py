"""Data and energy that sites exchange with others: records to hand over and shared solar energy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import energy as E
from meterflow.operators import interval_records, solar
from meterflow.operators import readings as R
from meterflow.plans import common
from meterflow.plans.energy_reports import VALUE_OUTLIERS_SQL
from meterflow.plans.series_reports import INTERPOLATE_GAPS_SQL, interpolate_gaps_linear
from meterflow.plans.sql import REGISTRY_RESOLVED, with_clean
from meterflow.sources.storage import new_run_dir


def shared_solar_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported energy credited to the sites of the same state that draw energy in the same half hour."""
    readings = (E.scored_readings(common.clean(spark, data_dir))
                .where(~F.col("is_outlier") | (F.col("kwh") <= F.col("m"))))
    return solar.settle_shared_energy(R.with_site_state(readings, common.resolved(spark, data_dir)))


SHARED_SOLAR_SQL = with_clean(f"""
, n AS (SELECT State, nmi_id, time_bucket(INTERVAL 30 MINUTE, aest_time) AS slot, sum(kwh) AS net
        FROM clean JOIN reg ON nmi_id = Nmi WHERE State IS NOT NULL AND (nmi_id, aest_time) NOT IN
             (SELECT (nmi_id, aest_time) FROM ({VALUE_OUTLIERS_SQL}) WHERE kwh > median_kwh) GROUP BY ALL)
, t AS (SELECT *, sum(greatest(net, 0)) OVER s AS imports, sum(greatest(-net, 0)) OVER s AS exports
        FROM n WINDOW s AS (PARTITION BY State, slot))
SELECT nmi_id, CAST(date_trunc('month', slot) AS DATE) AS month, State,
       sum(greatest(net, 0)) AS import_kwh, sum(greatest(-net, 0)) AS export_kwh,
       sum(CASE WHEN net < 0 THEN least(imports, exports) * -net / exports ELSE 0 END) AS given_kwh,
       sum(CASE WHEN net > 0 THEN least(imports, exports) * net / imports ELSE 0 END) AS received_kwh
FROM t GROUP BY ALL""", registry=True)


def interval_data_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Each site's days as records with all interval values, written as JSON lines and read back.

    The files are under ``path``, or in a new place in the shared folder if it is not given.
    """
    path = path or f"{new_run_dir(spark, 'interval_data')}/records"
    filled = R.with_site_step(interpolate_gaps_linear(spark, data_dir), common.resolved(spark, data_dir))
    interval_records.write_interval_records(interval_records.interval_records(filled), path)
    return interval_records.read_interval_records(spark, path)


INTERVAL_DATA_SQL = f"""
WITH f AS (SELECT f.*, coalesce(Interval, 30.0) AS step
           FROM ({INTERPOLATE_GAPS_SQL}) f LEFT JOIN ({REGISTRY_RESOLVED}) ON nmi_id = Nmi)
, s AS (SELECT nmi_id, CAST(slot_time AS DATE) AS reading_date, step,
               CAST(floor(epoch(slot_time - date_trunc('day', slot_time)) / (step * 60)) AS BIGINT) AS i,
               sum(kwh) AS kwh, bool_or(is_interpolated) AS estimated FROM f GROUP BY ALL)
, d AS (SELECT nmi_id, reading_date, step, unnest(range(CAST(ceil(1440 / step) AS BIGINT))) AS i
        FROM (SELECT DISTINCT nmi_id, reading_date, step FROM s))
SELECT nmi_id, reading_date, step AS interval_minutes, list(kwh ORDER BY i) AS interval_kwh, sum(kwh) AS total_kwh,
       CAST(count(*) FILTER (estimated) AS INTEGER) AS estimated_slots,
       CAST(count(*) FILTER (kwh IS NULL) AS INTEGER) AS missing_slots,
       CASE WHEN missing_slots > 0 THEN 'missing' WHEN estimated_slots > 0 THEN 'estimated' ELSE 'actual' END AS quality
FROM d LEFT JOIN s USING (nmi_id, reading_date, step, i) GROUP BY ALL"""
