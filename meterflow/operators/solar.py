"""Settlement of solar energy that sites of one state share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.timestamps import epoch_seconds, from_epoch_seconds
from meterflow.operators.energy import month_start
from meterflow.sources.storage import materialized


def settle_shared_energy(readings: DataFrame) -> DataFrame:
    """What each site imports, exports, gives to others and receives from them, per month.

    ``readings`` has ``nmi_id``, ``aest_time``, ``kwh`` (negative for exports) and ``State``; rows without
    a state are left out.  In every half hour a state's exports go to its importing sites, as
    far as these draw that much: exporters give, and importers receive, in proportion to
    their own net energy.
    """
    slot = from_epoch_seconds(F.floor(epoch_seconds("aest_time") / 1800) * 1800)
    net = (readings.where("State is not null").groupBy("State", "nmi_id", slot.alias("slot"))
           .agg(F.sum("kwh").alias("net")))
    # Read twice: for the totals of a state's half hours and for the sites' parts in them.
    sites = materialized(net.select("State", "nmi_id", "slot", F.greatest("net", F.lit(0.0)).alias("import"),
                                    F.greatest(-F.col("net"), F.lit(0.0)).alias("export")), "shared_solar")
    totals = sites.groupBy("State", "slot").agg(F.sum("import").alias("imports"), F.sum("export").alias("exports"))
    shared = F.least("imports", "exports")
    given = F.when(F.col("export") > 0, shared * F.col("export") / F.col("exports")).otherwise(0.0)
    received = F.when(F.col("import") > 0, shared * F.col("import") / F.col("imports")).otherwise(0.0)
    return (sites.join(totals, ["State", "slot"])
            .groupBy("nmi_id", month_start("slot").alias("month"), "State")
            .agg(F.sum("import").alias("import_kwh"), F.sum("export").alias("export_kwh"),
                 F.sum(given).alias("given_kwh"), F.sum(received).alias("received_kwh")))
