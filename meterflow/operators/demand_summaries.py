"""Stored summaries of demand that can be combined, to estimate quantiles of any group of sites and months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.energy import demand_kw, month_start

# Values that a sketch keeps per level.  Ranks are then off by less than 0.24% with 99% certainty, and by 0.5%
# practically never; a sketch takes at most some 50 kB, however many readings it sums up.
SKETCH_SIZE = 2048


def summarise_demand(clean_step_state: DataFrame) -> DataFrame:
    """One quantile sketch of demand per site and month, with the number of readings.

    The input has ``nmi_id``, ``State``, ``aest_time``, ``kwh`` and ``step`` (minutes).
    """
    return (clean_step_state.withColumn("demand_kw", demand_kw())
            .groupBy("nmi_id", "State", month_start("aest_time").alias("month"))
            .agg(F.count("demand_kw").alias("readings"),
                 F.kll_sketch_agg_double("demand_kw", F.lit(SKETCH_SIZE)).alias("sketch")))


def combined(summaries: DataFrame, keys: list[str]) -> DataFrame:
    """Summaries merged into one for each group of ``keys``; merging again in any order is allowed."""
    return summaries.groupBy(*keys).agg(
        F.sum("readings").alias("readings"),
        F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))


def estimated_quantiles(summaries: DataFrame, outputs: dict[str, float]) -> DataFrame:
    """``summaries`` with an estimate for each fraction of ``outputs`` in place of the sketch."""
    estimates = {name: F.kll_sketch_get_quantile_double("sketch", F.lit(fraction))
                 for name, fraction in outputs.items()}
    return summaries.withColumns(estimates).drop("sketch")
