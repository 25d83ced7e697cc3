"""Readers for the landed Parquet tables of a data folder.

A data folder holds ``meter_readings.parquet``, ``site_registry.parquet`` and
``landing_files.parquet``, for billing ``site_tariffs.parquet`` and
``tariffs.parquet``, and for comparisons ``public_holidays.parquet`` and
``weather_observations.parquet``.  Each is read with its fixed schema, so the scan
prunes columns and pushes filters down to Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.sources.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table ``<data_dir>/<name>.parquet`` with its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed reading lines."""
    return read_table(spark, data_dir, "meter_readings")


def site_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw site registry lines."""
    return read_table(spark, data_dir, "site_registry")


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery notifications of reading files."""
    return read_table(spark, data_dir, "landing_files")
