"""The profile job and the tables it writes.

The job turns raw per-site reading files and the site registry into each
site's median reading per hour of day, and stores the result.  The same
profile can be computed from the landed readings table, and the operating
hours of each site are estimated from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import profiles as P
from meterflow.operators import readings as R
from meterflow.plans import common
from meterflow.plans.sql import CLEAN_READINGS, JOB_KWH, JOB_UNIT, PARSED_TIME, SITE_ID
from meterflow.sources import files, storage


def profile_from_readings(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Hourly median profile from readings tagged with their file URI."""
    return P.hourly_median(R.job_readings(readings), registry)


def run_profile_job(spark: SparkSession, readings_path: str, registry_path: str,
                    output_path: str, csv_path: str | None = None,
                    file_format: str = "csv") -> DataFrame:
    """Run the profile job over files and store the profile.

    Reads every reading file (CSV unless ``file_format`` says otherwise) under
    ``readings_path`` with the fixed reading schema, tagging each row with its file URI, and the registry CSV at
    ``registry_path`` with its fixed schema.  Writes the profile as Parquet
    at ``output_path``, replacing what was there, and, when ``csv_path`` is
    given, also as one CSV file with a header.  Returns the stored profile.
    """
    readings = files.read_reading_files(spark, readings_path, file_format)
    registry = files.read_registry_file(spark, registry_path)
    profile = P.hourly_median(
        readings.transform(R.with_reading_time).transform(R.with_job_units).transform(R.with_hour),
        registry)
    files.write_parquet(profile, output_path)
    stored = spark.read.parquet(output_path)
    if csv_path:
        files.write_csv(stored, csv_path, single_file=True)
    return stored


def hourly_median_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job's hourly median profile, computed from the landed readings table."""
    return profile_from_readings(common.raw_readings(spark, data_dir),
                                 common.raw_registry(spark, data_dir))


HOURLY_MEDIAN_PROFILE_SQL = f"""
SELECT CAST(hour(aest_time) AS INTEGER) AS hour, nmi_id, State,
       median(quantity_kwh) AS median_energy_consumption_per_hour
FROM (SELECT {SITE_ID} AS nmi_id, {PARSED_TIME} AS aest_time, {JOB_KWH} AS quantity_kwh
      FROM meter_readings) r
LEFT JOIN site_registry g ON r.nmi_id = g.Nmi
WHERE aest_time IS NOT NULL
GROUP BY ALL"""


def enriched_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines with job cleaning, joined to every matching registry line."""
    rows = R.job_readings(common.raw_readings(spark, data_dir))
    joined = R.enrich_with_sites(rows, common.raw_registry(spark, data_dir))
    return joined.select("source_file_name", "line_no", "AESTTime", "nmi_id", "aest_time",
                         "quantity_kwh", "new_Unit", "hour", "Nmi", "State", "Interval")


def enriched_readings_table(spark: SparkSession, data_dir: str,
                            output_path: str | None = None) -> DataFrame:
    """Store the enriched readings as a Parquet table for later analyses.

    The landed tables are read with their fixed schemas.  The table is
    partitioned by nothing (site-level partitions would make one folder per
    site); callers may re-partition it by date for pruning.  Returns the
    stored table.
    """
    path = output_path or storage.new_run_dir(spark, "enriched_readings")
    files.write_parquet(enriched_readings(spark, data_dir), path)
    return spark.read.parquet(path)


ENRICHED_READINGS_SQL = f"""
SELECT source_file_name, line_no, AESTTime, nmi_id, aest_time, quantity_kwh, new_Unit,
       CAST(hour(aest_time) AS INTEGER) AS hour, Nmi, State, Interval
FROM (SELECT source_file_name, line_no, AESTTime, {SITE_ID} AS nmi_id,
             {PARSED_TIME} AS aest_time, {JOB_KWH} AS quantity_kwh, {JOB_UNIT} AS new_Unit
      FROM meter_readings) r
LEFT JOIN site_registry g ON r.nmi_id = g.Nmi"""


def clean_readings_table(spark: SparkSession, data_dir: str,
                         output_path: str | None = None) -> DataFrame:
    """Store one canonical kWh reading per site and time as a Parquet table.

    This is the base table of the energy reports; writing it once cuts the
    lineage that every later analysis would otherwise recompute.  Returns the
    stored table.
    """
    path = output_path or storage.new_run_dir(spark, "clean_readings")
    files.write_parquet(common.clean(spark, data_dir), path)
    return spark.read.parquet(path)


CLEAN_READINGS_SQL = CLEAN_READINGS


def operating_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operating hours per (site, state) from the hourly median profile."""
    return P.operating_hours(hourly_median_profile(spark, data_dir))


def operating_hours_table(spark: SparkSession, data_dir: str,
                          output_path: str | None = None) -> DataFrame:
    """Store the operating hours table as Parquet and return it."""
    path = output_path or storage.new_run_dir(spark, "operating_hours")
    files.write_parquet(operating_hours(spark, data_dir), path)
    return spark.read.parquet(path)


def profile_size_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of the hourly profile: rows, columns, sites and whether each site has 24 hours."""
    prof = hourly_median_profile(spark, data_dir)
    n_cols = len(prof.columns)
    stats = prof.agg(F.count(F.lit(1)).alias("profile_rows"),
                     F.count_distinct(F.struct("nmi_id", "State")).alias("sites"))
    return stats.select("profile_rows", F.lit(n_cols).cast("int").alias("profile_columns"),
                        "sites", (F.col("profile_rows") == F.col("sites") * 24).alias("complete"))


PROFILE_SIZE_CHECK_SQL = f"""
WITH p AS ({HOURLY_MEDIAN_PROFILE_SQL})
SELECT count(*) AS profile_rows, CAST(4 AS INTEGER) AS profile_columns,
       count(DISTINCT (nmi_id, State)) AS sites,
       count(*) = count(DISTINCT (nmi_id, State)) * 24 AS complete
FROM p"""
