"""Row-level cleaning of landed reading lines and of the site registry.

These transforms are lazy ``DataFrame -> DataFrame`` functions meant to be
chained with ``DataFrame.transform``.  They never collect, never create a
session and never change its configuration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.paths import site_id_from_path
from meterflow.functions.timestamps import hour_of_day, parse_reading_time
from meterflow.functions.units import (
    canonical_kwh,
    canonical_label,
    job_quantity_kwh,
    job_unit_label,
)

# Metering step assumed for a site with no usable registry interval, minutes.
DEFAULT_STEP_MINUTES = 30.0


def with_site_id(df: DataFrame, path_col: str = "source_file_name") -> DataFrame:
    """Add ``nmi_id``, the site named by the reading file's URI."""
    return df.withColumn("nmi_id", site_id_from_path(path_col))


def with_reading_time(df: DataFrame, text_col: str = "AESTTime") -> DataFrame:
    """Add ``aest_time``, the strict two-layout parse of the time text."""
    return df.withColumn("aest_time", parse_reading_time(text_col))


def with_job_units(df: DataFrame) -> DataFrame:
    """Add ``quantity_kwh`` and ``new_Unit`` under the job's unit rule."""
    return (df.withColumn("quantity_kwh", job_quantity_kwh("Quantity", "Unit"))
              .withColumn("new_Unit", job_unit_label("Unit")))


def with_canonical_units(df: DataFrame) -> DataFrame:
    """Add ``quantity_kwh`` and ``new_Unit`` under the canonical unit rule."""
    return (df.withColumn("quantity_kwh", canonical_kwh("Quantity", "Unit"))
              .withColumn("new_Unit", canonical_label("Unit")))


def with_hour(df: DataFrame, ts_col: str = "aest_time") -> DataFrame:
    """Add ``hour``, the hour of day of the reading time (NULL when it is)."""
    return df.withColumn("hour", hour_of_day(ts_col))


def job_readings(readings: DataFrame) -> DataFrame:
    """Readings as the profile job sees them: site id, parsed time, job units, hour.

    Every input row is kept, including repeated lines and rows whose time
    does not parse.
    """
    return (readings.transform(with_site_id).transform(with_reading_time)
            .transform(with_job_units).transform(with_hour))


def select_timed(df: DataFrame, *cols, text_col: str = "AESTTime",
                 name: str = "aest_time") -> DataFrame:
    """``cols`` plus the strict parse of ``text_col`` as ``name``, for rows whose time parses.

    The parse is generated once per row (a one-element ``explode``) and the
    NULL test applies to the generator's output.  A plain ``where`` on the
    parsed alias would be pushed below the projection with the whole parse
    copied into it, so every row would be parsed twice.
    """
    return (df.select(*cols, F.explode(F.array(parse_reading_time(text_col))).alias(name))
              .where(F.col(name).isNotNull()))


def where_present(df: DataFrame, name: str) -> DataFrame:
    """Rows whose column ``name`` is not NULL, with ``name`` computed once per row.

    Same device as :func:`select_timed`, for a column derived from a parsed
    time further down the plan (a join or projection in between).
    """
    kept = f"_{name}_present"
    return (df.select("*", F.explode(F.array(F.col(name))).alias(kept))
              .where(F.col(kept).isNotNull())
              .drop(name).withColumnRenamed(kept, name).select(*df.columns))


def timed_readings(readings: DataFrame, canonical: bool = False) -> DataFrame:
    """Rows with a parsed time only: ``nmi_id``, ``aest_time``, ``quantity_kwh`` plus lineage.

    ``canonical`` picks the canonical unit rule instead of the job rule.
    """
    qty = (canonical_kwh("Quantity", "Unit") if canonical
           else job_quantity_kwh("Quantity", "Unit"))
    timed = select_timed(readings, "source_file_name", "line_no",
                         site_id_from_path("source_file_name").alias("nmi_id"),
                         qty.alias("quantity_kwh"))
    return timed.select("source_file_name", "line_no", "nmi_id", "aest_time", "quantity_kwh")


def clean_readings(readings: DataFrame) -> DataFrame:
    """One canonical kWh reading per site and time, the base of energy analyses.

    Lines with no parseable time or no canonical kWh value are dropped.  Among
    the lines of one (site, time) the one with the greatest file name, then
    line number, wins (a re-delivered ``.v2`` file sorts after its original).
    The choice is one aggregation on (site, time): repeated lines collapse
    map-side, and a site with many copies per slot is spread over all its
    slots rather than landing in one task.  The kWh test sits inside the
    aggregate, so the unit rule is evaluated once per line.

    Columns: ``nmi_id, aest_time, kwh, source_file_name, line_no``.
    """
    rows = select_timed(readings, site_id_from_path("source_file_name").alias("nmi_id"),
                        canonical_kwh("Quantity", "Unit").alias("kwh"),
                        "source_file_name", "line_no")
    valid = F.col("kwh").isNotNull()
    best = F.max(F.when(valid, F.struct("source_file_name", "line_no", "kwh"))).alias("w")
    return (rows.groupBy("nmi_id", "aest_time").agg(best)
            .where(F.col("w").isNotNull())
            .select("nmi_id", "aest_time", F.col("w.kwh").alias("kwh"),
                    F.col("w.source_file_name").alias("source_file_name"),
                    F.col("w.line_no").alias("line_no")))


def canonical_kwh_rows(readings: DataFrame) -> DataFrame:
    """Every landed line converted to kWh under the canonical unit rule."""
    return readings.select("source_file_name", "line_no",
                           canonical_kwh("Quantity", "Unit").alias("quantity_kwh"),
                           canonical_label("Unit").alias("new_Unit"))


def registry_resolved(registry: DataFrame) -> DataFrame:
    """One row per exact registry key.

    ``State`` is the smallest non-NULL state, ``Interval`` the smallest
    positive interval, ``registry_rows`` counts the key's lines and
    ``conflicting`` is true when its lines disagree on (State, Interval),
    NULL counting as a value.  Keys are compared exactly, so a key with a
    trailing space or in lower case is a key of its own.
    """
    return (registry.groupBy("Nmi").agg(
        F.min("State").alias("State"),
        F.min(F.when(F.col("Interval") > 0, F.col("Interval"))).alias("Interval"),
        F.count(F.lit(1)).alias("registry_rows"),
        (F.count_distinct(F.struct("State", "Interval")) > 1).alias("conflicting"),
    ))


def enrich_with_sites(readings: DataFrame, registry: DataFrame,
                      key: str = "nmi_id") -> DataFrame:
    """Left join readings to registry lines on the exact site id.

    A reading with no registry line keeps NULL registry columns; repeated
    registry lines repeat the reading, as a plain equi-join does.  No
    broadcast is forced: Spark broadcasts the registry only when its measured
    size allows, and falls back to a sort-merge join (with adaptive skew
    splitting of a hot site) when it does not.
    """
    return readings.join(registry, F.col(key) == F.col("Nmi"), "left")


def with_site_step(df: DataFrame, resolved: DataFrame, key: str = "nmi_id",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Add ``step``, the site's metering interval in minutes (30 when unknown).

    ``resolved`` is the output of :func:`registry_resolved`; one row per key,
    so the join never multiplies readings.  ``keep`` names extra registry
    columns to carry along (for example ``State``).
    """
    reg = resolved.select(F.col("Nmi").alias("_nmi"), F.col("Interval").alias("_interval"),
                          *[F.col(c) for c in keep])
    return (df.join(reg, F.col(key) == F.col("_nmi"), "left")
              .withColumn("step", F.coalesce(F.col("_interval"), F.lit(DEFAULT_STEP_MINUTES)))
              .drop("_nmi", "_interval"))


def with_site_state(df: DataFrame, resolved: DataFrame, key: str = "nmi_id") -> DataFrame:
    """Add the resolved ``State`` of each row's site (NULL when unregistered)."""
    reg = resolved.select(F.col("Nmi").alias("_nmi"), "State")
    return df.join(reg, F.col(key) == F.col("_nmi"), "left").drop("_nmi")
