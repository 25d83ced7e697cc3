"""Load-shape models: clusters, next-day forecasts, anomaly scores, schedule changes."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.operators.profiles import operating_window
from meterflow.operators.quantiles import median_and_mad
from meterflow.operators.similarity import unit_elements
from meterflow.sources.storage import materialized

# Scale factor that makes the median absolute deviation estimate a normal
# standard deviation.
MAD_TO_SIGMA = 1.4826


def site_profile_clusters(vectors: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """Cluster sites by load shape (unit-length 24-hour median profiles) with k-means.

    Each cluster is named from its centre's operating window: ``always_on``
    for a flat centre, ``night`` when its busy hours cross midnight or start
    at 18:00 or later, ``extended`` for 12 or more busy hours, else
    ``business_hours``.  Fitting reads the vectors several times, so they are
    written once and read back rather than recomputed from the readings.
    """
    unit = materialized(vectors, "site_profile_clusters").withColumn(
        "features", array_to_vector(unit_elements("vec", "norm")))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(unit)
    assigned = model.transform(unit).select("nmi_id", F.col("cluster").cast("int").alias("cluster"))
    # The k centres are model parameters of 24 numbers each, already on the driver.
    rows = [(i, h, float(c[h])) for i, c in enumerate(model.clusterCenters()) for h in range(24)]
    centres = vectors.sparkSession.createDataFrame(rows, "cluster int, hour int, v double")
    win = operating_window(centres, ["cluster"], "v")
    label = (F.when(F.col("status") != "ok", "always_on")
             .when((F.col("open_hour") >= 18) | (F.col("close_hour") < F.col("open_hour")), "night")
             .when(F.col("hours_open") >= 12, "extended")
             .otherwise("business_hours"))
    names = win.select("cluster", label.alias("cluster_label"),
                       F.col("open_hour").alias("cluster_open_hour"),
                       F.col("close_hour").alias("cluster_close_hour"))
    # k rows: a bounded broadcast.
    return assigned.join(F.broadcast(names), "cluster").select(
        "nmi_id", "cluster", "cluster_label", "cluster_open_hour", "cluster_close_hour")


def next_day_load_forecast(clean: DataFrame, weeks: int = 4) -> DataFrame:
    """Forecast each site's hourly energy for the day after its last reading.

    The forecast for an hour is the mean energy in that hour over the first of
    these that has any: the same weekday in the last ``weeks`` weeks, all days
    of those weeks, all days of the site's history.  An hour that the site never
    reported gets the mean of all its hours.  Every site has 24 rows;
    ``basis_days`` says how many days entered.
    """
    hourly = (clean.groupBy("nmi_id", F.to_date("aest_time").alias("d"),
                            F.hour("aest_time").alias("hour"))
              .agg(F.sum("kwh").alias("e")))
    last = hourly.groupBy("nmi_id").agg(F.max("d").alias("last_d"))
    h = (hourly.join(last, "nmi_id")
         .withColumn("forecast_date", F.date_add("last_d", 1)))
    recent = F.col("d") > F.date_sub("forecast_date", 7 * weeks)
    same_day = recent & (F.dayofweek("d") == F.dayofweek("forecast_date"))
    basis = lambda days: F.struct(F.avg(F.when(days, F.col("e"))).alias("mean"),
                                  F.count(F.when(days, 1)).alias("days"))
    g = h.groupBy("nmi_id", "hour").agg(
        basis(same_day).alias("same_day"), basis(recent).alias("recent"),
        basis(F.lit(True)).alias("all"))
    sites = h.groupBy("nmi_id", "forecast_date").agg(
        F.struct(F.avg("e").alias("mean"), F.count_distinct("d").alias("days")).alias("any"))
    grid = sites.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    best = F.coalesce(*(F.when(F.col(f"{b}.days") > 0, F.col(b))
                        for b in ("same_day", "recent", "all", "any")))
    return (grid.join(g, ["nmi_id", "hour"], "left").withColumn("best", best)
            .select("nmi_id", "forecast_date", "hour", F.col("best.mean").alias("forecast_kwh"),
                    F.col("best.days").cast("int").alias("basis_days")))


def load_anomaly_scores(clean: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Score every reading against its site's normal load for that hour and day type.

    The model per (site, weekday or weekend, hour) is the exact median and
    median absolute deviation; the score is the robust z-score
    ``|kwh - median| / (1.4826 * MAD)``.  Where most readings are equal the MAD is
    0, and a twentieth of the median, at least 0.01 kWh, stands for the spread.  Readings
    scoring above ``threshold`` are flagged.  The readings are read three
    times (median, deviations, scoring), so they are written once and read
    back rather than recomputed from the raw readings each time.
    """
    day_type = F.when(F.dayofweek(F.to_date("aest_time")).isin(1, 7), "weekend").otherwise("weekday")
    rows = materialized(clean.select("nmi_id", "aest_time", "kwh", day_type.alias("day_type"),
                                     F.hour("aest_time").alias("hour")), "load_anomaly_scores")
    keys = ["nmi_id", "day_type", "hour"]
    model = median_and_mad(rows, keys, "kwh")
    j = rows.join(model, keys)
    spread = F.when(F.col("mad") > 0, F.lit(MAD_TO_SIGMA) * F.col("mad")).otherwise(
        F.greatest(F.abs("m") * 0.05, F.lit(0.01)))
    score = F.abs(F.col("kwh") - F.col("m")) / spread
    return j.select("nmi_id", "aest_time", "kwh", F.col("m").alias("expected_kwh"),
                    score.alias("score"), (score > threshold).alias("is_anomaly"))


def schedule_changes(daily_windows: DataFrame, min_days: int = 3) -> DataFrame:
    """Dates where a site's daily operating window changes and then holds.

    Days are split into weekdays and weekends (trading hours differ).  On
    each site's days of one type with readings, in date order, runs of days with the
    same (open, close) form regimes; a day with a flat load is a closed one, without hours; a regime of at least ``min_days`` days
    is stable.  A change is reported at the first day of a stable regime
    whose window differs from the previous stable regime's.  The windows are
    per site over one row per day.
    """
    day_type = F.when(F.dayofweek("reading_date").isin(1, 7), "weekend").otherwise("weekday")
    hour_or_closed = lambda c: F.coalesce(c, F.lit(-1)).alias(c)
    ok = (daily_windows.where(F.col("status") != "no_data")
          .select("nmi_id", "reading_date", day_type.alias("day_type"),
                  hour_or_closed("open_hour"), hour_or_closed("close_hour")))
    keys = ["nmi_id", "day_type"]
    w = Window.partitionBy(*keys).orderBy("reading_date")
    same = ((F.lag("open_hour").over(w) == F.col("open_hour"))
            & (F.lag("close_hour").over(w) == F.col("close_hour")))
    starts = ok.withColumn("_new", F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1))
    regimes = starts.withColumn("_regime", F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = (regimes.groupBy(*keys, "_regime")
            .agg(F.min("reading_date").alias("change_date"), F.count(F.lit(1)).alias("days"),
                 F.first("open_hour").alias("new_open"), F.first("close_hour").alias("new_close"))
            .where(F.col("days") >= min_days))
    wr = Window.partitionBy(*keys).orderBy("_regime")
    prev = runs.select(*keys, "change_date", "days", "new_open", "new_close",
                       F.lag("new_open").over(wr).alias("old_open"),
                       F.lag("new_close").over(wr).alias("old_close"))
    changed = prev.where(F.col("old_open").isNotNull()
                         & ((F.col("old_open") != F.col("new_open"))
                            | (F.col("old_close") != F.col("new_close"))))
    hours = [F.nullif(F.col(c), F.lit(-1)).alias(c)
             for c in ("old_open", "old_close", "new_open", "new_close")]
    return changed.select("nmi_id", "day_type", "change_date", *hours, F.col("days").cast("int").alias("stable_days"))
