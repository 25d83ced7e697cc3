"""Daily energy forecasts of sites that add up to those of their state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.sources.storage import materialized


def weekly_forecasts(daily: DataFrame, decay: float = 0.7) -> DataFrame:
    """Forecasts for the last week of ``daily`` (``held_out``, with actual values) and for the ``next`` one.

    ``daily`` has ``State``, ``nmi_id``, ``reading_date`` and ``energy_kwh``.  A site's forecast is the median of its
    earlier energy on that weekday, each week counting ``decay`` times as much as the one after it, so
    it follows the site but no single odd day; a weekday never seen takes all days.  Only days
    before a week count, and only sites with a reading in the seven days before it take part.
    A state's row, with a NULL site, adds up those of its sites.
    """
    daily = materialized(daily.select("State", "nmi_id", "reading_date", "energy_kwh"), "weekly_forecasts")
    last = daily.agg(F.max("reading_date")).first()[0]
    if last is None:
        last = dt.date(1970, 1, 1)
    weeks = F.array(*(F.struct(F.lit(name).alias("week"), F.lit(last + dt.timedelta(days)).alias("start"))
                      for name, days in (("held_out", -6), ("next", 1))))
    history = (daily.select("*", F.inline(weeks)).where("reading_date < start")
               .withColumn("ago", F.ceil(F.date_diff("start", "reading_date") / 7).cast("int"))
               .withColumn("forecast_date", F.expr("date_add(reading_date, 7 * ago)"))
               .withColumn("weight", F.ceil(1000 * F.pow(F.lit(decay), F.col("ago") - 1))))
    median = F.percentile("energy_kwh", 0.5, F.col("weight"))
    site = ["State", "nmi_id", "week"]
    by_weekday = history.groupBy(*site, "forecast_date").agg(median.alias("on_weekday"))
    days = (history.groupBy(*site, "start").agg(median.alias("on_any_day"), F.min("ago").alias("latest"))
            .where("latest = 1")
            .select(*site, "on_any_day", F.explode(F.sequence("start", F.date_add("start", 6))).alias("forecast_date")))
    actual = daily.select("State", "nmi_id", F.col("reading_date").alias("forecast_date"),
                          F.col("energy_kwh").alias("actual_kwh"))
    sites = (days.join(by_weekday, [*site, "forecast_date"], "left")
             .join(actual, ["State", "nmi_id", "forecast_date"], "left")
             .select("State", "nmi_id", "forecast_date", "week",
                     F.coalesce("on_weekday", "on_any_day").alias("forecast_kwh"), "actual_kwh"))
    # Each site's row counts for itself and for its state.
    return (sites.withColumn("nmi_id", F.explode(F.array("nmi_id", F.lit(None).cast("string"))))
            .groupBy("State", "nmi_id", "forecast_date", "week")
            .agg(F.sum("forecast_kwh").alias("forecast_kwh"), F.sum("actual_kwh").alias("actual_kwh")))
