"""Energy cost and demand charges under each site's tariff.

Tariff prices change by the hour at most, so readings are first reduced to one
row per site and hour; only those rows meet the tariff tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.operators.readings import with_site_step
from meterflow.sources.monthly import finish_run, new_run, newest, read_runs, store_months
from meterflow.sources.schemas import BILLS
from meterflow.sources.storage import materialized

# Costs are ranked to a millionth of a dollar, so that equal ones tie whatever
# the order in which their parts were added.
COST_DECIMALS = 6


def _hour_of_reading() -> list[Column]:
    return [F.to_date("aest_time").alias("reading_date"), F.hour("aest_time").alias("hour")]


def _highest() -> Column:
    """The largest reading and its time, the earliest of equal ones, as a struct to minimise."""
    return F.min(F.struct((-F.col("kwh")).alias("neg"), F.col("aest_time").alias("t")))


def _highest_in_window() -> Column:
    """The highest of ``p`` (see :func:`_highest`) in hours with a demand rate, with that rate."""
    return F.min(F.when(F.col("demand_rate").isNotNull(), F.struct("p.neg", "p.t", "demand_rate")))


def _demand_charge() -> Column:
    """The charge for a month's ``p`` at the site's ``step``; 0 without a peak in the window."""
    peak = -F.col("p.neg") * 60 / F.col("step")
    return F.coalesce(F.greatest(peak, F.lit(0.0)) * F.col("p.demand_rate"), F.lit(0.0))


def price_lines(tariffs: DataFrame) -> DataFrame:
    """One price line per tariff, weekday and hour."""
    return (tariffs.dropDuplicates(["tariff_id", "weekday", "hour"])
            .select("tariff_id", "weekday", "hour", "band", "energy_rate", "demand_rate"))


def with_prices(hourly: DataFrame, site_tariffs: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Add ``tariff_id``, ``band``, ``energy_rate`` and ``demand_rate`` to rows per site and hour.

    ``hourly`` has ``nmi_id``, ``reading_date`` and ``hour``.  A site's agreement applies from its
    first day until the next one starts.  Repeated agreements and price lines count once;
    rows without an agreement or price line get NULL prices.
    """
    next_start = F.lead("valid_from").over(Window.partitionBy("Nmi").orderBy("valid_from"))
    agreements = (site_tariffs.dropDuplicates(["Nmi", "valid_from"])
                  .select("Nmi", "valid_from", next_start.alias("valid_to"), "tariff_id"))
    applies = ((F.col("nmi_id") == F.col("Nmi")) & (F.col("reading_date") >= F.col("valid_from"))
               & (F.col("valid_to").isNull() | (F.col("reading_date") < F.col("valid_to"))))
    return (hourly.join(agreements, applies, "left").drop("Nmi", "valid_from", "valid_to")
            .withColumn("weekday", F.weekday("reading_date") + 1)
            .join(price_lines(tariffs), ["tariff_id", "weekday", "hour"], "left"))


def energy_cost(clean: DataFrame, site_tariffs: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Energy and its cost per site, month and tariff band; unpriced energy has a NULL band."""
    hourly = (clean.groupBy("nmi_id", *_hour_of_reading())
              .agg(F.sum("kwh").alias("kwh"), F.count("*").alias("n")))
    return (with_prices(hourly, site_tariffs, tariffs)
            .groupBy("nmi_id", F.trunc("reading_date", "month").alias("month"), "band")
            .agg(F.sum("kwh").alias("energy_kwh"),
                 F.sum(F.col("kwh") * F.col("energy_rate")).alias("cost"),
                 F.sum("n").alias("readings")))


def demand_charges(clean: DataFrame, resolved: DataFrame, site_tariffs: DataFrame,
                   tariffs: DataFrame) -> DataFrame:
    """Each site's monthly peak inside its tariff's demand window, and the charge for it.

    The window is the hours with a demand rate.  The earliest of equal peaks counts, at the
    rate of its own day; a negative peak costs nothing.
    """
    hourly = (clean.groupBy("nmi_id", *_hour_of_reading())
              .agg(_highest().alias("p"), F.count("*").alias("n")))
    monthly = (with_prices(hourly, site_tariffs, tariffs).where("demand_rate is not null")
               .groupBy("nmi_id", F.trunc("reading_date", "month").alias("month"))
               .agg(F.min(F.struct("p.neg", "p.t", "tariff_id", "demand_rate")).alias("p"),
                    F.sum("n").alias("readings")))
    peak = -F.col("p.neg") * 60 / F.col("step")
    return with_site_step(monthly, resolved).select(
        "nmi_id", "month", "p.tariff_id", peak.alias("peak_kw"), F.col("p.t").alias("peak_time"),
        "p.demand_rate", (F.greatest(peak, F.lit(0.0)) * F.col("p.demand_rate")).alias("demand_charge"),
        "readings")


def tariff_comparison(clean: DataFrame, resolved: DataFrame, site_tariffs: DataFrame,
                      tariffs: DataFrame) -> DataFrame:
    """What each site would have paid on every tariff of its current tariff's network.

    All of a site's readings are priced as if the tariff had always applied; a tariff
    without a price line for one of them is left out.  Prices repeat weekly, so
    readings are first reduced to one row per site, month, weekday and hour.
    """
    usage = (clean.groupBy("nmi_id", F.trunc("aest_time", "month").alias("month"),
                           (F.weekday("aest_time") + 1).alias("weekday"),
                           F.hour("aest_time").alias("hour"))
             .agg(F.sum("kwh").alias("kwh"), _highest().alias("p")))
    current = (site_tariffs.groupBy(F.col("Nmi").alias("nmi_id"))
               .agg(F.max_by("tariff_id", "valid_from").alias("current_id")))
    offered = tariffs.select("network_id", "tariff_id").distinct()
    choices = (offered.withColumnRenamed("tariff_id", "current_id").join(offered, "network_id")
               .select("current_id", "tariff_id").distinct())
    monthly = (usage.join(current, "nmi_id").join(choices, "current_id")
               .join(price_lines(tariffs), ["tariff_id", "weekday", "hour"], "left")
               .groupBy("nmi_id", "current_id", "tariff_id", "month")
               .agg(F.sum(F.col("kwh") * F.col("energy_rate")).alias("energy_cost"),
                    F.every(F.col("energy_rate").isNotNull()).alias("priced"),
                    _highest_in_window().alias("p")))
    total = F.col("energy_cost") + F.col("demand_charge")
    cheapest_first = Window.partitionBy("nmi_id").orderBy(F.round("total_cost", COST_DECIMALS))
    return (with_site_step(monthly, resolved).groupBy("nmi_id", "current_id", "tariff_id")
            .agg(F.sum("energy_cost").alias("energy_cost"),
                 F.sum(_demand_charge()).alias("demand_charge"), F.every("priced").alias("priced"))
            .where("priced")
            .select("nmi_id", "tariff_id", "energy_cost", "demand_charge", total.alias("total_cost"),
                    (F.col("tariff_id") == F.col("current_id")).alias("is_current"))
            .withColumn("rank", F.rank().over(cheapest_first)))


def monthly_bills(filled: DataFrame, resolved: DataFrame, site_tariffs: DataFrame,
                  tariffs: DataFrame) -> DataFrame:
    """One bill per site and month with a reading, from series whose gaps are filled.

    ``filled`` has ``nmi_id``, ``slot_time``, ``kwh`` and ``is_interpolated``.  A month is
    ``held``, without amounts, if one of its readings has no price line.
    """
    hourly = (filled.withColumnRenamed("slot_time", "aest_time")
              .groupBy("nmi_id", *_hour_of_reading())
              .agg(F.sum("kwh").alias("kwh"), _highest().alias("p"),
                   F.sum(F.when(F.col("is_interpolated"), F.col("kwh"))).alias("estimated")))
    monthly = (with_prices(hourly, site_tariffs, tariffs)
               .groupBy("nmi_id", F.trunc("reading_date", "month").alias("month"))
               .agg(F.sum("kwh").alias("energy_kwh"),
                    F.coalesce(F.sum("estimated"), F.lit(0.0)).alias("estimated_kwh"),
                    F.sum(F.col("kwh") * F.col("energy_rate")).alias("cost"),
                    F.every(F.col("energy_rate").isNotNull()).alias("priced"),
                    _highest_in_window().alias("p")))
    billed = F.col("priced")
    return with_site_step(monthly, resolved).select(
        "nmi_id", "month", F.when(billed, "billed").otherwise("held").alias("status"),
        "energy_kwh", "estimated_kwh", F.when(billed, F.col("cost")).alias("energy_cost"),
        F.when(billed, _demand_charge()).alias("demand_charge"),
        F.when(billed, F.col("cost") + _demand_charge()).alias("total_cost"))


def store_bills(bills: DataFrame, path: str) -> None:
    """Store billed months under ``<path>/billed`` and held ones under ``<path>/held``.

    Both are partitioned by month.  A month billed again supersedes its earlier bills,
    also those that changed between billed and held; other months stay as they are.  The
    new bills count once both parts are stored.
    """
    bills = materialized(bills, "monthly_bills")
    run = new_run()
    for status in ("billed", "held"):
        store_months(bills.where(F.col("status") == status), f"{path}/{status}", run)
    finish_run(bills.sparkSession, f"{path}/runs", run)


def current_bills(spark: SparkSession, path: str) -> DataFrame:
    """The latest bill or hold of each site and month that :func:`store_bills` stored."""
    runs = [read_runs(spark, f"{path}/{status}", BILLS, f"{path}/runs") for status in ("billed", "held")]
    return newest(runs[0].unionByName(runs[1]))
