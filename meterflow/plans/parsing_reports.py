"""Row-level parsing reports: reading times, dates, site ids, units, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions import timestamps as T
from meterflow.operators import readings as R
from meterflow.plans import common
from meterflow.plans.sql import JOB_KWH, JOB_UNIT, PARSED_TIME, REGISTRY_RESOLVED, SITE_ID

_YEAR_FIRST = """CASE WHEN regexp_full_match(AESTTime,
  '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
  THEN try_strptime(AESTTime, '%Y-%m-%d %H:%M:%S') END"""
_DAY_FIRST = """CASE WHEN regexp_full_match(AESTTime,
  '[0-9]{2}/[0-9]{2}/[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
  THEN try_strptime(AESTTime, '%d/%m/%Y %H:%M:%S') END"""


def _distinct_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (common.raw_readings(spark, data_dir).select("AESTTime")
            .where(F.col("AESTTime").isNotNull()).distinct())


def parse_mixed_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line with its time text parsed under either accepted layout."""
    return (common.raw_readings(spark, data_dir)
            .select("source_file_name", "line_no", "AESTTime",
                    T.parse_reading_time("AESTTime").alias("aest_time")))


PARSE_MIXED_SQL = f"""
SELECT source_file_name, line_no, AESTTime, {PARSED_TIME} AS aest_time FROM meter_readings"""


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct time text parsed with the day-first layout only."""
    return _distinct_texts(spark, data_dir).select(
        "AESTTime", T.parse_day_first("AESTTime").alias("parsed"))


PARSE_TIMESTAMP_SQL = f"""
SELECT AESTTime, {_DAY_FIRST} AS parsed
FROM (SELECT DISTINCT AESTTime FROM meter_readings WHERE AESTTime IS NOT NULL)"""


def epoch_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct year-first time text through epoch seconds and back to text."""
    return _distinct_texts(spark, data_dir).select(
        "AESTTime", T.epoch_roundtrip("AESTTime").alias("new_time"))


EPOCH_ROUNDTRIP_SQL = f"""
SELECT AESTTime, strftime(make_timestamp(CAST(epoch({_YEAR_FIRST}) * 1000000 AS BIGINT)),
                          '%Y-%m-%d %H:%M:%S') AS new_time
FROM (SELECT DISTINCT AESTTime FROM meter_readings WHERE AESTTime IS NOT NULL)"""


def timestamp_format_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each distinct time text looks year-first or day-first (loose patterns)."""
    return _distinct_texts(spark, data_dir).select(
        "AESTTime", T.looks_year_first("AESTTime").alias("year_first"),
        T.looks_day_first("AESTTime").alias("day_first"))


TIMESTAMP_FORMAT_MATCH_SQL = """
SELECT AESTTime,
       regexp_matches(AESTTime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ \t\n\x0B\f\r]+[0-9]{2}:[0-9]{2}:[0-9]{2}')
         AS year_first,
       regexp_matches(AESTTime, '[0-9]{2}/[0-9]{2}/[0-9]{4}[ \t\n\x0B\f\r]+[0-9]{2}:[0-9]{2}:[0-9]{2}')
         AS day_first
FROM (SELECT DISTINCT AESTTime FROM meter_readings WHERE AESTTime IS NOT NULL)"""


def format_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct reading date with its day-first ``dd/MM/yyyy`` label."""
    dates = (common.raw_readings(spark, data_dir)
             .select(F.to_date(T.parse_reading_time("AESTTime")).alias("reading_date"))
             .where(F.col("reading_date").isNotNull()).distinct())
    return dates.select("reading_date", T.day_first_label("reading_date").alias("label"))


FORMAT_DATE_SQL = f"""
SELECT reading_date, strftime(reading_date, '%d/%m/%Y') AS label
FROM (SELECT DISTINCT CAST({PARSED_TIME} AS DATE) AS reading_date FROM meter_readings)
WHERE reading_date IS NOT NULL"""


def site_id_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site id of each distinct reading file URI."""
    files = common.raw_readings(spark, data_dir).select("source_file_name").distinct()
    return files.transform(R.with_site_id)


SITE_ID_SQL = f"""
SELECT source_file_name, {SITE_ID} AS nmi_id
FROM (SELECT DISTINCT source_file_name FROM meter_readings)"""


def interval_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slot one metering interval before and after each distinct site time."""
    timed = R.timed_readings(common.raw_readings(spark, data_dir))
    d = timed.select("nmi_id", "aest_time").distinct()
    s = R.with_site_step(d, common.resolved(spark, data_dir))
    step = F.floor("step").cast("int")
    return s.select("nmi_id", "aest_time", step.alias("step_minutes"),
                    T.shift_minutes("aest_time", -step).alias("prev_slot"),
                    T.shift_minutes("aest_time", step).alias("next_slot"))


INTERVAL_SHIFT_SQL = f"""
WITH reg AS ({REGISTRY_RESOLVED})
, d AS (SELECT DISTINCT {SITE_ID} AS nmi_id, {PARSED_TIME} AS aest_time FROM meter_readings)
SELECT nmi_id, aest_time, CAST(floor(coalesce(reg.Interval, 30.0)) AS INTEGER) AS step_minutes,
       aest_time - to_minutes(CAST(floor(coalesce(reg.Interval, 30.0)) AS BIGINT)) AS prev_slot,
       aest_time + to_minutes(CAST(floor(coalesce(reg.Interval, 30.0)) AS BIGINT)) AS next_slot
FROM d LEFT JOIN reg ON d.nmi_id = reg.Nmi WHERE aest_time IS NOT NULL"""


def distinct_count(spark: SparkSession, data_dir: str,
                   columns: tuple[str, ...] = ("nmi_id", "new_Unit", "quantity_kwh")) -> DataFrame:
    """Distinct values of chosen columns of the job's cleaned lines, NULL counting once.

    Meant to show whether units were harmonised: with the job's unit rule
    several spellings of kWh remain.
    """
    rows = (common.raw_readings(spark, data_dir).transform(R.with_site_id)
            .transform(R.with_job_units))
    aggs = []
    for c in columns:
        aggs.append((F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))).alias(c))
    wide = rows.agg(*aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                           F.col(c).cast("bigint").alias("distinct_values"))
                                  for c in columns]))
    return wide.select(stacked.alias("s")).select("s.column_name", "s.distinct_values")


DISTINCT_COUNT_SQL = f"""
WITH r AS (SELECT {SITE_ID} AS nmi_id, {JOB_UNIT} AS new_Unit, {JOB_KWH} AS quantity_kwh
           FROM meter_readings)
SELECT 'nmi_id' AS column_name, count(DISTINCT nmi_id) + max(CAST(nmi_id IS NULL AS INT))
         AS distinct_values FROM r
UNION ALL SELECT 'new_Unit', count(DISTINCT new_Unit) + max(CAST(new_Unit IS NULL AS INT)) FROM r
UNION ALL SELECT 'quantity_kwh', count(DISTINCT quantity_kwh) + max(CAST(quantity_kwh IS NULL AS INT))
  FROM r"""


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reading in kWh (job unit rule) over all landed lines, and how many counted."""
    rows = common.raw_readings(spark, data_dir).transform(R.with_job_units)
    return rows.agg(F.avg("quantity_kwh").alias("mean_quantity_kwh"),
                    F.count("quantity_kwh").alias("readings"))


GLOBAL_MEAN_SQL = f"""
SELECT avg({JOB_KWH}) AS mean_quantity_kwh, count({JOB_KWH}) AS readings FROM meter_readings"""
