"""Fixed schemas of the landed tables and of the raw reading files.

Reading with a fixed schema keeps column types stable whatever the data looks
like, and saves the extra pass that schema inference costs.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Landed reading lines: one row per line of a reading file.
METER_READINGS = T.StructType([
    T.StructField("source_file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("AESTTime", T.StringType()),
    T.StructField("Quantity", T.DoubleType()),
    T.StructField("Unit", T.StringType()),
])

# Site registry: one row per registry line.
SITE_REGISTRY = T.StructType([
    T.StructField("Nmi", T.StringType()),
    T.StructField("State", T.StringType()),
    T.StructField("Interval", T.DoubleType()),
])

# Delivery notifications of reading files.
LANDING_FILES = T.StructType([
    T.StructField("source_file_name", T.StringType()),
    T.StructField("delivery_id", T.LongType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("line_count", T.LongType()),
])

# Tariff agreements: one row per site and first day.
SITE_TARIFFS = T.StructType([
    T.StructField("Nmi", T.StringType()),
    T.StructField("tariff_id", T.LongType()),
    T.StructField("valid_from", T.DateType()),
])

# Price lines: one row per tariff, weekday (1 Monday to 7 Sunday) and hour.
TARIFFS = T.StructType([
    T.StructField("tariff_id", T.LongType()),
    T.StructField("network_id", T.LongType()),
    T.StructField("weekday", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("band", T.StringType()),
    T.StructField("energy_rate", T.DoubleType()),
    T.StructField("demand_rate", T.DoubleType()),
])

# Public holidays: one row per day and state that keeps it.
PUBLIC_HOLIDAYS = T.StructType([
    T.StructField("holiday_date", T.DateType()),
    T.StructField("state", T.StringType()),
    T.StructField("name", T.StringType()),
])

# Weather: one row per station and hour.
WEATHER_OBSERVATIONS = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("state", T.StringType()),
    T.StructField("observed_at", T.TimestampNTZType()),
    T.StructField("air_temp", T.DoubleType()),
])

# Stored bills: one row per site and month.
BILLS = T.StructType([
    T.StructField("nmi_id", T.StringType()),
    T.StructField("month", T.DateType()),
    T.StructField("status", T.StringType()),
    *[T.StructField(c, T.DoubleType()) for c in
      ("energy_kwh", "estimated_kwh", "energy_cost", "demand_charge", "total_cost")],
])

# Columns of one raw reading CSV file, in file order.
READING_FILE = T.StructType([
    T.StructField("AESTTime", T.StringType()),
    T.StructField("Quantity", T.DoubleType()),
    T.StructField("Unit", T.StringType()),
])

# Columns of the raw registry CSV file.
REGISTRY_FILE = SITE_REGISTRY

TABLE_SCHEMAS = {
    "meter_readings": METER_READINGS,
    "site_registry": SITE_REGISTRY,
    "landing_files": LANDING_FILES,
    "site_tariffs": SITE_TARIFFS,
    "tariffs": TARIFFS,
    "public_holidays": PUBLIC_HOLIDAYS,
    "weather_observations": WEATHER_OBSERVATIONS,
}
