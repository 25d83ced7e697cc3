"""Approximate summaries, similarity searches, samples and load-shape models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import approx as A
from meterflow.operators import models as M
from meterflow.operators import profiles as P
from meterflow.operators import similarity as SIM
from meterflow.operators.quantiles import exact_median
from meterflow.plans import common
from meterflow.plans.profile_reports import PROFILE_PIVOT_SQL
from meterflow.plans.sql import SITE_ID, with_clean


def approx_hourly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile reading per site and hour."""
    return A.approx_hourly_quantiles(common.clean(spark, data_dir))


def approx_distinct_sites_per_state_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reporting sites per state and day."""
    return A.approx_distinct_sites(common.clean_with_state(spark, data_dir))


def approx_heavy_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites holding at least 1% of all landed lines."""
    return A.heavy_sites(common.raw_readings(spark, data_dir))


HEAVY_SITES_SQL = f"""
WITH s AS (SELECT {SITE_ID} AS nmi_id, count(*) AS approx_lines FROM meter_readings GROUP BY ALL)
SELECT nmi_id, approx_lines, approx_lines / (SELECT count(*) FROM meter_readings) AS share
FROM s WHERE approx_lines >= 0.01 * (SELECT count(*) FROM meter_readings)"""


def stratified_site_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """All clean readings of about 10% of sites, drawn within each state."""
    return A.stratified_site_sample(common.clean_with_state(spark, data_dir))


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return SIM.site_vectors(P.profile_pivot_24h(common.clean(spark, data_dir)))


def approx_similar_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of sites with nearly identical daily load shapes (LSH candidates)."""
    return SIM.similar_pairs(_vectors(spark, data_dir))


def nearest_profile_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's most similar other site by cosine of hourly mean profiles."""
    return SIM.nearest_site(_vectors(spark, data_dir))


_VECTORS_SQL = f"""
WITH p AS ({PROFILE_PIVOT_SQL})
, v AS (SELECT nmi_id, [{", ".join(f"h{h:02d}" for h in range(24))}] AS vec FROM p)
, s AS (SELECT nmi_id, vec, sqrt(list_sum(list_transform(vec, lambda x: x * x))) AS norm FROM v
        WHERE list_bool_and(list_transform(vec, lambda x: x IS NOT NULL))
          AND list_bool_or(list_transform(vec, lambda x: x <> 0)))
, pairs AS (SELECT a.nmi_id, b.nmi_id AS other,
                   list_sum(list_transform(list_zip(a.vec, b.vec), lambda t: t[1] * t[2]))
                     / (a.norm * b.norm) AS similarity
            FROM s a JOIN s b ON a.nmi_id <> b.nmi_id)"""

NEAREST_PROFILE_SQL = _VECTORS_SQL + """
SELECT nmi_id, arg_min(other, (-similarity, other)) AS nearest_nmi_id, max(similarity) AS similarity
FROM pairs GROUP BY nmi_id"""

SIMILAR_PAIRS_SQL = _VECTORS_SQL + """
SELECT nmi_id, other AS other_nmi_id, similarity FROM pairs
WHERE nmi_id < other AND similarity >= 0.95"""


def site_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites grouped into load-shape clusters, each cluster named by its shape."""
    hourly = common.clean(spark, data_dir).withColumn("hour", F.hour("aest_time"))
    medians = exact_median(hourly, ["nmi_id", "hour"], "kwh", "median_kwh", pre_aggregate=False)
    return M.site_profile_clusters(SIM.median_vectors(medians))


def next_day_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly energy forecast for the day after each site's last reading."""
    return M.next_day_load_forecast(common.clean(spark, data_dir))


def load_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean reading scored against its site's normal hour and day-type load."""
    return M.load_anomaly_scores(common.clean(spark, data_dir))


def schedule_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates where a site's daily operating window changes and holds."""
    return M.schedule_changes(P.daily_operating_window(common.clean(spark, data_dir)))


LOAD_ANOMALY_SQL = with_clean("""
, c AS (SELECT nmi_id, aest_time, kwh, hour(aest_time) AS hour,
                  CASE WHEN isodow(aest_time) IN (6, 7) THEN 'weekend' ELSE 'weekday' END AS day_type
           FROM clean)
, m AS (SELECT nmi_id, day_type, hour, median(kwh) AS m FROM c GROUP BY ALL)
, a AS (SELECT c.nmi_id, c.day_type, c.hour, median(abs(kwh - m)) AS mad
        FROM c JOIN m USING (nmi_id, day_type, hour) GROUP BY ALL)
SELECT nmi_id, aest_time, kwh, m AS expected_kwh,
       abs(kwh - m) / spread AS score, abs(kwh - m) / spread > 5 AS is_anomaly
FROM (SELECT *, CASE WHEN mad > 0 THEN 1.4826 * mad ELSE greatest(abs(m) * 0.05, 0.01) END AS spread
      FROM c JOIN m USING (nmi_id, day_type, hour) JOIN a USING (nmi_id, day_type, hour))""")
