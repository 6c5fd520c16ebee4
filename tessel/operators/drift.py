"""Drift tests between a baseline sample and production samples, per feature.

Inputs are long tables: ``baseline(feature, value)`` and
``production(*keys, feature, value)``, where ``keys`` name production groups such
as a week or a sliding window. One scan of each side feeds every feature,
instead of a loop per feature. All row work is aggregation; only per-bin or
per-distinct-value counts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessel.functions.columns import drift_status
from tessel.functions.special import chi2_sf_udf, ks_p_value
from tessel.operators.ordering import running_sums

SHARE_FLOOR = 0.0001


def unpivot_features(df: DataFrame, features: list[str], keys: list[str] | None = None,
                     value_type: str = "double") -> DataFrame:
    """Long form (keys..., feature, value) of the named columns; nulls dropped per feature."""
    keys = keys or []
    stack = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast(value_type).alias("value")) for f in features])
    return (df.select(*keys, F.inline(stack)).where(F.col("value").isNotNull()))


def histogram_bounds(baseline: DataFrame, bins: int) -> DataFrame:
    """Per feature: the baseline span (widened by 0.5 each way when constant) and value count."""
    agg = baseline.groupBy("feature").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"),
                                          F.count(F.lit(1)).alias("baseline_n"))
    same = F.col("_lo") == F.col("_hi")
    return agg.select("feature", "baseline_n",
                      F.when(same, F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("lo"),
                      F.when(same, F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("hi"))


def equal_width_bin(value: F.Column, lo: F.Column, hi: F.Column, bins: int) -> F.Column:
    """1-based bin of value among ``bins`` equal-width bins over [lo, hi]; null outside.

    The maximum falls in the last bin. A value on an inner edge belongs to the
    upper bin: the scaled offset is corrected against the edges lo + i * step,
    the way a histogram over evenly spaced edges assigns it.
    """
    step = (hi - lo) / bins
    raw = F.floor((value - lo) * (F.lit(float(bins)) / (hi - lo)))
    idx = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    lower_edge = lo + idx * step
    upper_edge = F.when(idx + 1 >= bins, hi).otherwise(lo + (idx + 1) * step)
    fixed = (F.when(value < lower_edge, idx - 1)
             .when((value >= upper_edge) & (idx != bins - 1), idx + 1)
             .otherwise(idx))
    return F.when((value < lo) | (value > hi), F.lit(None)).otherwise(fixed + 1).cast("int")


def psi(baseline: DataFrame, production: DataFrame, keys: list[str] | None = None, bins: int = 10) -> DataFrame:
    """Population stability index per (keys..., feature) over equal-width baseline bins.

    Shares are bin counts over all values of a side (production values outside
    the baseline span count in the denominator only); a share of 0 becomes
    0.0001 and shares are not renormalised. Columns: keys..., feature,
    baseline_n, production_n, psi.
    """
    keys = keys or []
    bounds = histogram_bounds(baseline, bins)
    p_binned = production.join(bounds.select("feature", "lo", "hi"), "feature", "left")
    p_counts = (p_binned.groupBy(*keys, "feature",
                                 equal_width_bin(F.col("value"), F.col("lo"), F.col("hi"), bins).alias("bin"))
                .agg(F.count(F.lit(1)).alias("n")))
    return psi_from_counts(baseline, p_counts, keys, bins, bounds)


def psi_from_counts(baseline: DataFrame, p_counts: DataFrame, keys: list[str], bins: int = 10,
                    bounds: DataFrame | None = None) -> DataFrame:
    """PSI from production bin counts ``(keys..., feature, bin, n)``; a null bin is a value outside the span."""
    bounds = bounds if bounds is not None else histogram_bounds(baseline, bins)
    b_counts = (baseline.join(bounds, "feature")
                .groupBy("feature", equal_width_bin(F.col("value"), F.col("lo"), F.col("hi"), bins).alias("bin"))
                .agg(F.count(F.lit(1)).alias("b_count")))
    p_totals = p_counts.groupBy(*keys, "feature").agg(F.sum("n").alias("production_n"))
    grid = (p_totals.join(bounds.select("feature", "baseline_n"), "feature", "inner")
            .withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins)))))
    shares = (grid.join(b_counts, ["feature", "bin"], "left")
              .join(p_counts.where(F.col("bin").isNotNull()).withColumnRenamed("n", "p_count"), [*keys, "feature", "bin"], "left")
              .select(*keys, "feature", "baseline_n", "production_n",
                      (F.coalesce("b_count", F.lit(0)) / F.col("baseline_n")).alias("r"),
                      (F.coalesce("p_count", F.lit(0)) / F.col("production_n")).alias("p"))
              .select(*keys, "feature", "baseline_n", "production_n",
                      F.when(F.col("r") == 0, SHARE_FLOOR).otherwise(F.col("r")).alias("r"),
                      F.when(F.col("p") == 0, SHARE_FLOOR).otherwise(F.col("p")).alias("p")))
    return (shares.groupBy(*keys, "feature", "baseline_n", "production_n")
            .agg(F.sum((F.col("p") - F.col("r")) * F.ln(F.col("p") / F.col("r"))).alias("psi")))


def ks_two_sample(baseline: DataFrame, production: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov statistic and asymptotic p-value per (keys..., feature).

    Between two production values only the baseline's share grows, so the
    largest gap lies at a production value or just below one. The baseline
    shares there are looked up once for all groups. Running sums are computed
    range by range, so no feature's values meet in one task.
    Columns: keys..., feature, baseline_n, production_n, ks_statistic, ks_p.
    """
    keys = keys or []
    p_vals = production.groupBy(*keys, "feature", "value").agg(F.count(F.lit(1)).alias("pc"))
    p_tot = p_vals.groupBy(*keys, "feature").agg(F.sum("pc").alias("production_n"))
    b_tot = baseline.groupBy("feature").agg(F.count(F.lit(1)).alias("baseline_n"))
    either = (baseline.select("feature", "value", F.lit(1).alias("n")).unionByName(production.select("feature", "value", F.lit(0).alias("n")))
              .groupBy("feature", "value").agg(F.sum("n").alias("bc")))
    shares = running_sums(either, ["feature"], ["value"], {"bc": "_cb"})
    walked = (running_sums(p_vals, [*keys, "feature"], ["value"], {"pc": "_cp"})
              .join(shares, ["feature", "value"]).join(p_tot, [*keys, "feature"]).join(b_tot, "feature"))
    b_n, p_n = F.col("baseline_n"), F.col("production_n")
    walked = walked.withColumn("gap", F.greatest(
        F.abs(F.col("_cb") / b_n - F.col("_cp") / p_n),
        F.abs((F.col("_cb") - F.col("bc")) / b_n - (F.col("_cp") - F.col("pc")) / p_n)))
    stat = walked.groupBy(*keys, "feature", "baseline_n", "production_n").agg(F.max("gap").alias("ks_statistic"))
    n, m = F.col("baseline_n").cast("double"), F.col("production_n").cast("double")
    x = F.sqrt(n * m / (n + m)) * F.col("ks_statistic")
    return stat.withColumn("ks_p", F.when(x < 0.05, F.lit(1.0)).otherwise(ks_p_value(x)))


def chi_square_gof(baseline: DataFrame, production: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Chi-square goodness of fit of production category counts to baseline shares.

    Categories are those of the baseline; production values outside them are
    dropped and counted as unseen categories. Expected counts are baseline
    shares scaled to the observed total. Columns: keys..., feature, categories,
    unseen_categories, chi2_statistic, chi2_p.
    """
    keys = keys or []
    b = baseline.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("bc"))
    b = b.withColumn("share", F.col("bc") / F.sum("bc").over(Window.partitionBy("feature")))
    cats = b.groupBy("feature").agg(F.count(F.lit(1)).alias("categories"))
    p = production.groupBy(*keys, "feature", "value").agg(F.count(F.lit(1)).alias("pc"))
    unseen = (p.join(b.select("feature", "value"), ["feature", "value"], "left_anti")
              .groupBy(*keys, "feature").agg(F.count(F.lit(1)).alias("unseen_categories")))
    groups = p.select(*keys, "feature").distinct()
    grid = groups.join(b.select("feature", "value", "share"), "feature")
    cells = grid.join(p, [*keys, "feature", "value"], "left").withColumn("pc", F.coalesce("pc", F.lit(0)))
    wg = Window.partitionBy(*keys, "feature")
    cells = cells.withColumn("expected", F.col("share") * F.sum("pc").over(wg))
    stat = (cells.groupBy(*keys, "feature")
            .agg(F.sum(F.when(F.col("expected") > 0, F.pow(F.col("pc") - F.col("expected"), 2) / F.col("expected"))
                       .otherwise(F.lit(0.0))).alias("chi2_statistic")))
    out = (stat.join(cats, "feature").join(unseen, [*keys, "feature"], "left")
           .withColumn("unseen_categories", F.coalesce("unseen_categories", F.lit(0)).cast("long")))
    return out.withColumn("chi2_p", F.when(F.col("categories") <= 1, F.lit(1.0))
                          .otherwise(chi2_sf_udf(F.col("chi2_statistic"), (F.col("categories") - 1).cast("double"))))


def with_status(df: DataFrame) -> DataFrame:
    return df.withColumn("status", drift_status("psi"))
