"""Interval data as one record per site and day, to hand over to others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.timestamps import epoch_seconds

INTERVAL_RECORD = ("nmi_id string, reading_date date, interval_minutes double, interval_kwh array<double>, "
                   "total_kwh double, estimated_slots int, missing_slots int, quality string")


def interval_records(filled: DataFrame) -> DataFrame:
    """One record per site and day with a value for each of the day's slots, in order.

    ``filled`` has ``nmi_id``, ``slot_time``, ``kwh``, ``is_interpolated`` and ``step`` (minutes), one row per
    reading or estimate.  Slots start at midnight and every ``step`` after it; each adds up its
    rows, so readings off the grid count in the slot they lie in, and a slot without any is NULL.
    """
    second = F.pmod(epoch_seconds("slot_time"), F.lit(86400))
    slots = (filled.groupBy("nmi_id", F.to_date("slot_time").alias("reading_date"),
                            F.col("step").alias("interval_minutes"),
                            F.floor(second / (F.col("step") * 60)).cast("int").alias("slot"))
             .agg(F.sum("kwh").alias("kwh"), F.bool_or("is_interpolated").alias("estimated")))
    days = slots.groupBy("nmi_id", "reading_date", "interval_minutes").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "kwh"))).alias("by_slot"),
        F.sum("kwh").alias("total_kwh"), F.count_if("estimated").cast("int").alias("estimated_slots"))
    last_slot = (F.ceil(1440 / F.col("interval_minutes")) - 1).cast("int")
    values = F.transform(F.sequence(F.lit(0), last_slot), lambda slot: F.try_element_at("by_slot", slot))
    missing = last_slot + 1 - F.size("by_slot")
    quality = F.when(missing > 0, "missing").when(F.col("estimated_slots") > 0, "estimated").otherwise("actual")
    return days.select("nmi_id", "reading_date", "interval_minutes", values.alias("interval_kwh"), "total_kwh",
                       "estimated_slots", missing.alias("missing_slots"), quality.alias("quality"))


def write_interval_records(records: DataFrame, path: str) -> None:
    """Write records as compressed JSON lines, a folder per month; NULL values stay in their place."""
    (records.withColumn("month", F.date_format("reading_date", "yyyy-MM")).write.partitionBy("month")
     .option("compression", "gzip").option("ignoreNullFields", False).json(path))


def read_interval_records(spark: SparkSession, path: str) -> DataFrame:
    """The records that :func:`write_interval_records` wrote."""
    return spark.read.schema(INTERVAL_RECORD).json(path).drop("month")
