"""Per-site time series: next readings, gap filling, resampling and runs.

Raw lines are never gathered by site, as one may hold a very large share of them.  Steps in
time order work on one row per site and time, some 105,000 a year at most, for which a plain
window per site does; steps in file order go through :mod:`meterflow.operators.sequences`,
which splits each site's lines into blocks.  Generated slots are
made per reading (``sequence`` + ``explode``), so their work is spread the
same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterflow.functions.timestamps import epoch_seconds, from_epoch_seconds
from meterflow.operators.readings import with_site_step
from meterflow.operators.sequences import chunked_running, line_block
from meterflow.sources.storage import materialized


def _in_time_order() -> WindowSpec:
    """Window over the clean readings of each site."""
    return Window.partitionBy("nmi_id").orderBy("aest_time")


def _step_interval(step_minutes: Column, k: Column | int = 1) -> Column:
    """``k`` metering steps as a day-time interval."""
    kk = F.lit(k) if isinstance(k, int) else k
    return F.make_dt_interval(secs=(step_minutes * 60 * kk).cast("decimal(18,6)"))


def _slots_before(diff_seconds: Column, step_minutes: Column) -> Column:
    """How many whole steps after a reading still fall before the next one."""
    return F.ceil(diff_seconds / (step_minutes * 60)) - 1


def _later_times(timed: DataFrame) -> DataFrame:
    """Each site's different times, with the next one (``_later``)."""
    return (timed.select("nmi_id", "aest_time").distinct()
            .withColumn("_later", F.lead("aest_time").over(_in_time_order())))


def _with_next(timed: DataFrame, resolved: DataFrame) -> DataFrame:
    """Each row with the time of its site's next row (``_next_time``) and metering ``step``.

    Rows are ordered only among those of their own site and time, of which all but the last are followed by
    an equal time; the last takes the site's next time from a table with one row per time.
    The step joins last: rows are then spread by site and time, and a site with very many
    readings is not gathered in one place for the registry.
    """
    same_time = (Window.partitionBy("nmi_id", "aest_time")
                 .orderBy(F.desc("source_file_name"), F.desc("line_no")))
    is_last = F.row_number().over(same_time) == 1
    rows = (timed.withColumn("_is_last", is_last).join(_later_times(timed), ["nmi_id", "aest_time"])
            .withColumn("_next_time", F.when(F.col("_is_last"), F.col("_later")).otherwise(F.col("aest_time"))))
    return with_site_step(rows, resolved)


def next_reading_time(timed: DataFrame, resolved: DataFrame) -> DataFrame:
    """Time of each site's next reading; the last gets its own time plus one step.

    Order within a site: time, then file name, then line number; equal times
    give an equal next time.
    """
    next_time = F.coalesce("_next_time", F.col("aest_time") + _step_interval(F.col("step")))
    return _with_next(timed, resolved).select("source_file_name", "line_no", "nmi_id", "aest_time",
                                              next_time.alias("next_time"))


def forward_fill(rows: DataFrame) -> DataFrame:
    """Fill NULL reading times with the site's last parsed time in file line order.

    Order within a site: file name, then line number.  Leading NULLs stay
    NULL.  Filling twice changes nothing.  The rows are stored once, as each block's last time is found apart
    from the blocks' own rows.
    """
    df = materialized(rows.withColumn("_chunk", F.struct("source_file_name", line_block().alias("b"))),
                      "forward_fill")
    filled = chunked_running(df, ["nmi_id"], "_chunk", ["source_file_name", "line_no"],
                             "aest_time", "last", "filled_time")
    return filled.select("source_file_name", "line_no", "nmi_id", "aest_time", "filled_time")


def gap_fill(timed: DataFrame, resolved: DataFrame) -> DataFrame:
    """Regular series: each reading repeated for every missing slot before the next.

    Every input row appears once with ``slot_time = aest_time`` and
    ``is_filled`` false.  A row whose next row (by time, file, line) is
    later adds one copy per slot ``aest_time + k * step`` before that time.
    Both come from one ``explode`` of ``k = 0 .. k_max`` per row, ``k = 0``
    being the reading itself, so the next-row step runs once.
    """
    nxt = _with_next(timed, resolved)
    base = ["nmi_id", "source_file_name", "line_no", "aest_time", "quantity_kwh"]
    diff = epoch_seconds("_next_time") - epoch_seconds("aest_time")
    k_max = F.coalesce(F.greatest(_slots_before(diff, F.col("step")), F.lit(0)), F.lit(0))
    ks = nxt.select(*base, "step", F.explode(F.sequence(F.lit(0), k_max.cast("int"))).alias("k"))
    k = F.col("k")
    slot = F.when(k == 0, F.col("aest_time")).otherwise(
        F.col("aest_time") + _step_interval(F.col("step"), k))
    return ks.select(*base, slot.alias("slot_time"), (k > 0).alias("is_filled"))


def slot_sequence(timed: DataFrame, resolved: DataFrame) -> DataFrame:
    """For each distinct site time, the metering slots it covers up to the next time.

    The last time of a site covers one step.  Slots are the time itself and
    every further step before the next time.
    """
    nxt = with_site_step(_later_times(timed), resolved)
    next_time = F.coalesce("_later", F.col("aest_time") + _step_interval(F.col("step")))
    diff = epoch_seconds(next_time) - epoch_seconds("aest_time")
    k_max = F.greatest(_slots_before(diff, F.col("step")), F.lit(0)).cast("int")
    slots = F.transform(F.sequence(F.lit(0), k_max),
                        lambda k: F.col("aest_time") + _step_interval(F.col("step"), k))
    out = nxt.select("nmi_id", "aest_time", slots.alias("slots"))
    return out.select("nmi_id", "aest_time", F.size("slots").alias("n_slots"),
                      F.col("slots")[0].alias("first_slot"),
                      F.element_at("slots", -1).alias("last_slot"), "slots")


def resample_mean(timed: DataFrame, bin_minutes: int, value: str = "quantity_kwh") -> DataFrame:
    """Mean per site and consecutive bin, empty bins between first and last included.

    Bins are closed and labelled on the left.  Non-empty bins come from one
    aggregation; each site's grid is built from its first and last bin and
    joined on (site, bin), so empty bins get ``readings`` 0 and a NULL mean.
    """
    width = bin_minutes * 60
    b = from_epoch_seconds(F.floor(epoch_seconds("aest_time") / width) * width)
    agg = (timed.groupBy("nmi_id", b.alias("bin_start"))
           .agg(F.count(F.lit(1)).alias("readings"), F.avg(value).alias("mean_kwh")))
    span = agg.groupBy("nmi_id").agg(F.min("bin_start").alias("b0"), F.max("bin_start").alias("b1"))
    grid = span.select("nmi_id", F.explode(F.sequence(
        "b0", "b1", F.make_dt_interval(mins=F.lit(bin_minutes)))).alias("bin_start"))
    out = grid.join(agg, ["nmi_id", "bin_start"], "left")
    return out.select("nmi_id", "bin_start",
                      F.coalesce("readings", F.lit(0)).alias("readings"), "mean_kwh")


def interpolate_gaps_linear(clean_step: DataFrame) -> DataFrame:
    """Missing slots inside each site's series, filled by linear interpolation.

    Every reading appears once (``is_interpolated`` false); between readings
    more than one step apart each slot ``t + k * step`` before the next
    reading gets the value on the straight line between the two readings.
    As in :func:`gap_fill`, one ``explode`` of ``k = 0 .. k_max`` per reading
    gives the reading itself and its interpolated slots.
    """
    nxt = clean_step.withColumn("_next", F.lead(F.struct("aest_time", "kwh")).over(_in_time_order()))
    t0, t1 = epoch_seconds("aest_time"), epoch_seconds("_next.aest_time")
    k_max = F.when(F.col("_next").isNotNull() & ((t1 - t0) > F.col("step") * 60),
                   _slots_before(t1 - t0, F.col("step"))).otherwise(F.lit(0))
    ks = nxt.select("nmi_id", "aest_time", "kwh", "step", t0.alias("t0"), t1.alias("t1"),
                    F.col("_next.kwh").alias("k1"),
                    F.explode(F.sequence(F.lit(0), k_max.cast("int"))).alias("k"))
    k = F.col("k")
    slot = F.when(k == 0, F.col("aest_time")).otherwise(
        F.col("aest_time") + _step_interval(F.col("step"), k))
    frac = (k * F.col("step") * 60) / (F.col("t1") - F.col("t0"))
    value = F.when(k == 0, F.col("kwh")).otherwise(
        F.col("kwh") + (F.col("k1") - F.col("kwh")) * frac)
    return ks.select("nmi_id", slot.alias("slot_time"), value.alias("kwh"),
                     (k > 0).alias("is_interpolated"))


def gap_runs(clean_step: DataFrame) -> DataFrame:
    """Runs of missing slots between consecutive readings of each site."""
    nxt = clean_step.withColumn("_next", F.lead(F.struct("aest_time")).over(_in_time_order()))
    diff = epoch_seconds("_next.aest_time") - epoch_seconds("aest_time")
    gaps = nxt.where(F.col("_next").isNotNull() & (diff > F.col("step") * 60))
    return gaps.select("nmi_id",
                       (F.col("aest_time") + _step_interval(F.col("step"))).alias("gap_start"),
                       F.col("_next.aest_time").alias("gap_end"),
                       _slots_before(diff, F.col("step")).cast("bigint").alias("missing_slots"))


def outage_periods(clean: DataFrame, min_readings: int = 4) -> DataFrame:
    """Runs of at least ``min_readings`` consecutive zero readings per site.

    Missing slots do not break a run; a non-zero reading does.  A run is
    identified by the number of non-zero readings before it, a running count
    along each site's time order.
    """
    runs = clean.withColumn("_run", F.count_if(F.col("kwh") != 0).over(_in_time_order()))
    zeros = runs.where(F.col("kwh") == 0)
    g = zeros.groupBy("nmi_id", "_run").agg(F.min("aest_time").alias("first_time"),
                                            F.max("aest_time").alias("last_time"),
                                            F.count(F.lit(1)).alias("readings"))
    return g.where(F.col("readings") >= min_readings).drop("_run")
