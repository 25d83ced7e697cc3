"""Single steps of the profile job, each as a report over the landed readings.

These expose the job's row-level rules on their own: the unit conversion
and label of the job's unit rule, and the hour of day of each parsed time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.functions import timestamps as T
from meterflow.functions import units as U
from meterflow.plans import common
from meterflow.plans.sql import JOB_KWH, JOB_UNIT, PARSED_TIME


def convert_to_kwh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed line's quantity in kWh under the job's unit rule."""
    return common.raw_readings(spark, data_dir).select(
        "source_file_name", "line_no", "Quantity", "Unit",
        U.job_quantity_kwh("Quantity", "Unit").alias("quantity_kwh"))


CONVERT_TO_KWH_SQL = f"""
SELECT source_file_name, line_no, Quantity, Unit, {JOB_KWH} AS quantity_kwh FROM meter_readings"""


def relabel_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed line's unit label under the job's rule."""
    return common.raw_readings(spark, data_dir).select(
        "source_file_name", "line_no", "Unit", U.job_unit_label("Unit").alias("new_Unit"))


RELABEL_UNIT_SQL = f"""
SELECT source_file_name, line_no, Unit, {JOB_UNIT} AS new_Unit FROM meter_readings"""


def hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed line's parsed time and its hour of day (NULL when unparsed)."""
    t = T.parse_reading_time("AESTTime")
    return common.raw_readings(spark, data_dir).select(
        "source_file_name", "line_no", t.alias("aest_time"), T.hour_of_day(t).alias("hour"))


HOUR_OF_DAY_SQL = f"""
SELECT source_file_name, line_no, aest_time, CAST(hour(aest_time) AS INTEGER) AS hour
FROM (SELECT source_file_name, line_no, {PARSED_TIME} AS aest_time FROM meter_readings)"""
