"""Load-shape similarity between sites, without comparing all pairs.

A site's shape is its 24 hourly mean readings.  Cosine similarity compares
shapes regardless of size.

* :func:`similar_pairs` finds pairs above a similarity threshold with
  random-projection hashing: only sites sharing several cells at once
  are compared, and every candidate's similarity is then computed exactly.
* :func:`nearest_site` finds each site's exact most similar site.  Angles
  between unit vectors obey the triangle inequality, so a site's angle to a
  fixed pivot bounds how far any closer neighbour can be; sites are binned
  by that angle and compared only within the bins the bound allows, widened
  round by round until the bound is met.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.sources.storage import materialized

HOURS = [f"h{h:02d}" for h in range(24)]


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def _norm(a: Column) -> Column:
    return F.sqrt(_dot(a, a))


def unit_elements(vec: str, norm: str) -> Column:
    """A vector scaled to unit length, with elements typed non-NULL.

    Callers pass only complete vectors; the ``coalesce`` tells the vector
    conversion that no element can be NULL.
    """
    return F.transform(vec, lambda x: F.coalesce(x / F.col(norm), F.lit(0.0)))


def site_vectors(pivot: DataFrame) -> DataFrame:
    """Sites whose 24 hourly means are all present and not all zero, as arrays."""
    vec = F.array(*[F.col(h) for h in HOURS])
    complete = F.forall(vec, lambda x: x.isNotNull())
    nonzero = F.exists(vec, lambda x: x != 0)
    return (pivot.select("nmi_id", vec.alias("vec"))
            .where(complete & nonzero)
            .withColumn("norm", _norm(F.col("vec"))))


def median_vectors(medians: DataFrame) -> DataFrame:
    """Every site's 24 hourly medians (``hour``, ``median_kwh``) as an array.

    An hour without readings gets the mean of the site's other hours.
    """
    at = [F.max(F.when(F.col("hour") == h, F.col("median_kwh"))).alias(c)
          for h, c in enumerate(HOURS)]
    sites = medians.groupBy("nmi_id").agg(F.avg("median_kwh").alias("mean"), *at)
    vec = F.array(*[F.coalesce(F.col(h), F.col("mean")) for h in HOURS])
    norm = _norm(F.col("vec"))
    return (sites.select("nmi_id", vec.alias("vec"))
            .withColumn("norm", F.when(norm > 0, norm).otherwise(1.0)))


def cosine(a_vec: str, a_norm: str, b_vec: str, b_norm: str) -> Column:
    return _dot(F.col(a_vec), F.col(b_vec)) / (F.col(a_norm) * F.col(b_norm))


def _bucket_keys(unit: Column, width: float, planes: int, tables: int, seed: int) -> Column:
    """One key per hash table: the cells of a unit vector along ``planes`` random directions."""
    draw = random.Random(seed)
    directions = [[draw.gauss(0, 1) for _ in HOURS] for _ in range(planes * tables)]
    shifts = [draw.uniform(0, width) for _ in directions]
    cells = F.zip_with(F.lit(directions), F.lit(shifts),
                       lambda direction, shift: F.floor((_dot(unit, direction) + shift) / width))
    return F.transform(F.sequence(F.lit(0), F.lit(tables - 1)),
                       lambda t: F.xxhash64(t, F.slice(cells, t * planes + 1, planes)))


def similar_pairs(vectors: DataFrame, min_similarity: float = 0.95, width: float = 0.8,
                  planes: int = 6, tables: int = 40, seed: int = 7) -> DataFrame:
    """Unordered site pairs with cosine similarity at least ``min_similarity``.

    Sites are compared if they share all ``planes`` cells of at least one of
    ``tables`` hash tables.  At the defaults that holds for 98% of pairs with similarity
    0.95 and more of closer ones.  Candidates are re-scored exactly.
    """
    sites = materialized(vectors.withColumn("keys", F.array_distinct(_bucket_keys(
        unit_elements("vec", "norm"), width, planes, tables, seed))), "similar_pairs")
    keyed = sites.select("nmi_id", F.explode("keys").alias("key"))
    pairs = (keyed.join(keyed.withColumnRenamed("nmi_id", "other_nmi_id"), "key")
             .where("nmi_id < other_nmi_id").select("nmi_id", "other_nmi_id").distinct())
    one = sites.select("nmi_id", F.col("vec").alias("va"), F.col("norm").alias("na"))
    other = sites.select(F.col("nmi_id").alias("other_nmi_id"), F.col("vec").alias("vb"),
                         F.col("norm").alias("nb"))
    return (pairs.join(one, "nmi_id").join(other, "other_nmi_id")
            .withColumn("similarity", cosine("va", "na", "vb", "nb"))
            .where(F.col("similarity") >= min_similarity)
            .select("nmi_id", "other_nmi_id", "similarity"))


def nearest_site(vectors: DataFrame, band_width: float = 0.02) -> DataFrame:
    """Each site's exact most similar other site (ties: smaller id)."""
    mean = vectors.agg(*[F.avg(F.col("vec")[i] / F.col("norm")).alias(f"m{i}") for i in range(24)])
    pivot = mean.select(F.array(*[F.col(f"m{i}") for i in range(24)]).alias("p"))
    pivot = pivot.withColumn("pn", _norm(F.col("p"))).withColumn("_one", F.lit(1))
    # One row of 24 numbers: a bounded broadcast.
    s = (vectors.withColumn("_one", F.lit(1)).join(F.broadcast(pivot), "_one")
         .withColumn("theta", F.acos(F.least(F.lit(1.0), F.greatest(
             F.lit(-1.0), _dot(F.col("vec"), F.col("p")) / (F.col("norm") * F.col("pn")))))))
    s = s.select("nmi_id", "vec", "norm", "theta",
                 F.floor(F.col("theta") / band_width).cast("long").alias("band"))
    s = materialized(s, "nearest_site")
    others = s.select(F.col("nmi_id").alias("o_id"), F.col("vec").alias("o_vec"),
                      F.col("norm").alias("o_norm"), "band")

    def search(queries: DataFrame, lo: Column, hi: Column) -> DataFrame:
        q = queries.withColumn("band", F.explode(F.sequence(lo, hi)))
        j = q.join(others, "band").where(F.col("nmi_id") != F.col("o_id"))
        j = j.withColumn("sim", cosine("vec", "norm", "o_vec", "o_norm"))
        # Highest similarity first, then the smaller id.
        best = F.min(F.struct((-F.col("sim")).alias("neg"), F.col("o_id").alias("id")))
        return (j.groupBy("nmi_id").agg(best.alias("b"))
                .select("nmi_id", F.col("b.id").alias("nearest_nmi_id"),
                        (-F.col("b.neg")).alias("similarity")))

    first = search(s, F.col("band") - 1, F.col("band") + 1)
    # A found neighbour at angle r bounds every closer one to |theta - theta'| < r.
    radius = (F.acos(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("similarity"))))
              * (1 + 1e-9) + 1e-12)
    checked = s.join(first, "nmi_id", "left")
    done = checked.where(F.col("similarity").isNotNull() & (radius <= band_width))
    rest = checked.where(F.col("similarity").isNull() | (radius > band_width))
    r = F.coalesce(radius, F.lit(math.pi))
    lo = F.floor((F.col("theta") - r) / band_width).cast("long")
    hi = F.floor((F.col("theta") + r) / band_width).cast("long")
    second = search(rest.select("nmi_id", "vec", "norm", "theta", "band",
                                lo.alias("_lo"), hi.alias("_hi")),
                    F.col("_lo"), F.col("_hi"))
    return done.select("nmi_id", "nearest_nmi_id", "similarity").unionByName(second)

