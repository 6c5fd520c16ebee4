"""Descriptive statistics over long (feature, value) tables.

Quantiles are exact: counts per distinct value are ordered with range-wise
running sums, and the order statistics either side of each target position
are found with a join against the (tiny) table of target positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessel.operators.ordering import running_sums


def exact_quantiles(long: DataFrame, probs: dict[str, float], keys: list[str] | None = None) -> DataFrame:
    """Quantiles with linear interpolation at position p (n - 1), per (keys..., feature).

    Returns keys..., feature and one column per entry of ``probs``.
    """
    keys = [*(keys or []), "feature"]
    counts = long.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("_c"))
    cum = running_sums(counts, keys, ["value"], {"_c": "_cum"})
    spans = cum.select(*keys, "value", (F.col("_cum") - F.col("_c")).alias("_first"), (F.col("_cum") - 1).alias("_last"))
    totals = counts.groupBy(*keys).agg(F.sum("_c").alias("_n"))
    targets = totals.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(name).alias("_q"), (F.lit(p) * (F.col("_n") - 1)).alias("_pos")) for name, p in probs.items()])))
    targets = targets.select(*keys, "_q", "_pos", F.floor("_pos").alias("_i"),
                             F.least(F.ceil("_pos"), F.floor("_pos") + 1).alias("_j"))
    lo = targets.join(spans, keys).where((F.col("_first") <= F.col("_i")) & (F.col("_i") <= F.col("_last")))
    lo = lo.select(*keys, "_q", "_pos", "_i", "_j", F.col("value").alias("_vi"))
    hi = (targets.join(spans, keys).where((F.col("_first") <= F.col("_j")) & (F.col("_j") <= F.col("_last")))
          .select(*keys, "_q", F.col("value").alias("_vj")))
    both = lo.join(hi, [*keys, "_q"], "left")
    frac = F.col("_pos") - F.col("_i")
    q = F.when(frac == 0, F.col("_vi")).otherwise(F.col("_vi") + frac * (F.col("_vj") - F.col("_vi")))
    return both.groupBy(*keys).pivot("_q", list(probs)).agg(F.first(q))


def mode_of(long: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Most frequent value per (keys..., feature), ties to the smallest."""
    keys = [*(keys or []), "feature"]
    counts = long.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("_c"))
    best = counts.groupBy(*keys).agg(F.max(F.struct(F.col("_c"), (-F.col("value")).alias("_neg"))).alias("_b"))
    return best.select(*keys, (-F.col("_b._neg")).alias("mode"))


def profile(long: DataFrame, features: list[str]) -> DataFrame:
    """Centre, spread, quartiles and shape per feature; features with no values give n 0."""
    moments = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        F.var_pop("value").alias("variance"), F.stddev_pop("value").alias("stddev"),
        F.skewness("value").alias("skewness"), F.kurtosis("value").alias("kurtosis"))
    quart = exact_quantiles(long, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    spark = long.sparkSession
    names = spark.createDataFrame([(f,) for f in features], "feature string")
    out = names.join(moments, "feature", "left").join(quart, "feature", "left").join(mode_of(long), "feature", "left")
    constant = F.col("variance") == 0
    return out.select(
        "feature", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean", "median", "q1", "q3",
        (F.col("q3") - F.col("q1")).alias("iqr"), "mode", "min", "max", (F.col("max") - F.col("min")).alias("range"),
        "variance", "stddev",
        F.when(constant, F.lit(None)).otherwise(F.col("skewness")).cast("double").alias("skewness"),
        F.when(constant, F.lit(None)).otherwise(F.col("kurtosis")).cast("double").alias("kurtosis"))


def equal_width_histogram(long: DataFrame, bins: int = 10) -> DataFrame:
    """Per feature, bins of equal width over [min, max]; bin floor((x - min) / width) + 1, max in the last.

    All values equal give a single bin of width 0. Empty bins are included.
    Columns: feature, bin, lower, upper, n.
    """
    bounds = long.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    bounds = bounds.withColumn("width", (F.col("hi") - F.col("lo")) / bins)
    constant = F.col("width") == 0
    binned = (long.join(bounds, "feature")
              .withColumn("bin", F.when(constant, F.lit(1)).otherwise(
                  F.least(F.floor((F.col("value") - F.col("lo")) / F.col("width")) + 1, F.lit(bins))).cast("int")))
    counts = binned.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = bounds.withColumn("bin", F.explode(F.when(constant, F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins)))))
    return (grid.join(counts, ["feature", "bin"], "left")
            .select("feature", "bin",
                    (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
                    F.when(F.col("bin") == bins, F.col("hi")).when(constant, F.col("hi"))
                    .otherwise(F.col("lo") + F.col("bin") * F.col("width")).alias("upper"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))
