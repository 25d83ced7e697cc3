"""Approximate and sampled summaries that stay cheap at full scale.

Sketch aggregates (quantile digests, HyperLogLog) merge partial states
map-side, so each group's state is a small fixed-size sketch however many
readings it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.paths import site_id_from_path


def approx_hourly_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """10th, 50th and 90th percentile reading per site and hour.

    ``percentile_approx`` returns values present in the group with a rank
    error of at most ``n / accuracy``.
    """
    q = F.percentile_approx("kwh", [0.1, 0.5, 0.9], accuracy)
    g = (clean.groupBy("nmi_id", F.hour("aest_time").alias("hour"))
         .agg(F.count(F.lit(1)).alias("readings"), q.alias("q")))
    return g.select("nmi_id", "hour", "readings", F.col("q")[0].alias("p10_kwh"),
                    F.col("q")[1].alias("p50_kwh"), F.col("q")[2].alias("p90_kwh"))


def approx_distinct_sites(clean_state: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct sites and exact readings per state and day (HyperLogLog++)."""
    return (clean_state.groupBy("State", F.to_date("aest_time").alias("reading_date"))
            .agg(F.approx_count_distinct("nmi_id", rsd).alias("approx_sites"),
                 F.count(F.lit(1)).alias("readings")))


def heavy_sites(readings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sites holding at least ``min_share`` of all landed lines (the hot keys).

    Lines are counted per file, then per site: two aggregations whose
    outputs have one row per file and per site, so the count is exact and
    cheap.  The total is a single row, joined back as a bounded broadcast.
    """
    per_file = readings.groupBy("source_file_name").agg(F.count(F.lit(1)).alias("n"))
    per_site = (per_file.groupBy(site_id_from_path("source_file_name").alias("nmi_id"))
                .agg(F.sum("n").alias("approx_lines")))
    total = per_file.agg(F.sum("n").alias("_total")).withColumn("_one", F.lit(1))
    j = per_site.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    return (j.where(F.col("approx_lines") >= min_share * F.col("_total"))
            .select("nmi_id", F.col("approx_lines").cast("bigint").alias("approx_lines"),
                    (F.col("approx_lines") / F.col("_total")).alias("share")))


def stratified_site_sample(clean_state: DataFrame, fraction: float = 0.1,
                           seed: int = 17) -> DataFrame:
    """All readings of a random ``fraction`` of sites, drawn within each state.

    Each site is chosen on its own from a seeded hash of its id, so the
    choice needs no shuffle and no per-state collection, is independent
    between sites, and is the same for the same seed.
    """
    buckets = 1_000_000
    u = F.pmod(F.xxhash64(F.col("nmi_id"), F.lit(seed)), F.lit(buckets))
    chosen = clean_state.where(u < F.lit(int(fraction * buckets)))
    return chosen.select("State", "nmi_id", "aest_time", "kwh")
