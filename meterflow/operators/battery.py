"""The battery that a site needs to keep its grid demand below a cap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.operators.energy import demand_kw


def battery_size(clean_step: DataFrame, share: float = 0.8) -> DataFrame:
    """The smallest battery with which no reading of a site draws more than ``share`` of its peak.

    ``clean_step`` has ``nmi_id``, ``aest_time``, ``kwh`` and ``step`` (minutes).  The battery
    starts full, gives what a reading has above the cap and takes what others leave below it.
    What is missing from it is the running sum of both, counted from the lowest point so far (when it was
    last full); the greatest amount ever missing is the ``capacity_kwh``.
    """
    site = Window.partitionBy("nmi_id")
    upto = site.orderBy("aest_time").rowsBetween(Window.unboundedPreceding, 0)
    drawn = F.col("kwh") - F.col("cap_kw") * F.col("step") / 60
    return (clean_step.withColumn("demand_kw", demand_kw())
            .withColumn("cap_kw", share * F.max("demand_kw").over(site))
            .withColumn("drawn", F.sum(drawn).over(upto))
            .withColumn("missing", F.col("drawn") - F.least(F.lit(0.0), F.min("drawn").over(upto)))
            .groupBy("nmi_id", "cap_kw")
            .agg(F.max("missing").alias("capacity_kwh"),
                 F.greatest(F.lit(0.0), F.max(F.col("demand_kw") - F.col("cap_kw"))).alias("power_kw")))
