"""Shared inputs of the plans: the landed tables of a data folder and the
derived tables most reports start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import readings as R
from meterflow.sources import tables


def raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.meter_readings(spark, data_dir)


def raw_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.site_registry(spark, data_dir)


def landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.landing_files(spark, data_dir)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One canonical kWh reading per site and time."""
    return R.clean_readings(raw_readings(spark, data_dir))


def resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """One registry row per exact key."""
    return R.registry_resolved(raw_registry(spark, data_dir))


def clean_with_step(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean readings with the site's metering ``step`` in minutes (30 when unknown)."""
    return R.with_site_step(clean(spark, data_dir), resolved(spark, data_dir), keep=keep)


def clean_with_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings with the site's resolved ``State`` (NULL when unregistered)."""
    return R.with_site_state(clean(spark, data_dir), resolved(spark, data_dir))
