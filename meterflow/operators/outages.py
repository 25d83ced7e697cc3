"""Outages that several sites of a state have at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.operators.sequences import chunked_next, chunked_running
from meterflow.sources.storage import materialized


def merged_periods(periods: DataFrame) -> DataFrame:
    """Each site's periods (``nmi_id, State, start_time, end_time``) with those that overlap as one."""
    earlier = (Window.partitionBy("nmi_id").orderBy("start_time", "end_time")
               .rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col("start_time") > F.max("end_time").over(earlier), F.lit(True))
    upto = earlier.rowsBetween(Window.unboundedPreceding, 0)
    return (periods.withColumn("_new", new).withColumn("_period", F.count_if("_new").over(upto))
            .groupBy("nmi_id", "State", "_period")
            .agg(F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"))
            .drop("_period"))


def simultaneous(periods: DataFrame, min_sites: int = 2) -> DataFrame:
    """The longest stretches of time in which as many sites of a state are out.

    ``periods`` has ``nmi_id``, ``State``, ``start_time`` and ``end_time`` (not part of it).
    The sites out at a time are a running sum of those that go out less those that return.
    Changes of one moment are added up first; where they cancel out, the stretch goes on.  The sum
    runs by day and carries over, so no task holds all changes of a state.
    """
    merged = merged_periods(periods.where("State IS NOT NULL"))
    change = lambda time, by: F.struct(F.col(time).alias("start_time"), F.lit(by).alias("change"))
    changes = materialized(
        merged.select("State", F.inline(F.array(change("start_time", 1), change("end_time", -1))))
        .groupBy("State", "start_time").agg(F.sum("change").alias("change")).where("change <> 0")
        .withColumn("_day", F.to_date("start_time")), "simultaneous_outages")
    counted = chunked_running(changes, ["State"], "_day", ["start_time"], "change", "sum", "sites_out")
    return (chunked_next(counted, ["State"], "_day", ["start_time"], []).where(F.col("sites_out") >= min_sites)
            .select("State", "start_time", F.col("_next.start_time").alias("end_time"),
                    F.col("sites_out").cast("bigint").alias("sites_out")))
