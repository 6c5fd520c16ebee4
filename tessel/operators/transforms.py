"""Fitted column transforms: fit on training rows only, then apply unchanged to every row.

Fitting is one aggregate over the fit rows; the fitted values are a handful of
numbers (or one row per category) that are joined or inlined as literals, so
applying a transform is a projection that stays inside whole-stage codegen.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fit_standard(fit: DataFrame, columns: list[str]) -> dict[str, tuple[float | None, float]]:
    """Mean and population deviation per column over non-null fit values (deviation 0 counts as 1)."""
    row = fit.agg(*[x for c in columns for x in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))]).first()
    out = {}
    for c in columns:
        s = row[f"s_{c}"]
        out[c] = (row[f"m_{c}"], 1.0 if not s else s)
    return out


def apply_standard(df: DataFrame, params: dict, suffix: str = "_scaled") -> DataFrame:
    return df.withColumns({f"{c}{suffix}": (F.col(c) - F.lit(m)) / F.lit(s) for c, (m, s) in params.items()})


def fit_minmax(fit: DataFrame, columns: list[str]) -> dict[str, tuple]:
    row = fit.agg(*[x for c in columns for x in (F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}"))]).first()
    return {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in columns}


def apply_minmax(df: DataFrame, params: dict, suffix: str = "_scaled") -> DataFrame:
    cols = {}
    for c, (lo, hi) in params.items():
        x = F.col(c).cast("double")
        cols[f"{c}{suffix}"] = F.when(x.isNull(), F.lit(None)).when(F.lit(lo == hi), F.lit(0.0)).otherwise(
            (x - F.lit(lo)) / F.lit((hi - lo) if hi != lo else 1.0))
    return df.withColumns(cols)


def fit_ordinal(fit: DataFrame, column: str) -> DataFrame:
    """Distinct non-null fit values sorted by code point, numbered from 0 (a table of categories)."""
    values = fit.select(F.col(column).alias("value")).where(F.col("value").isNotNull()).distinct()
    ordered = values.withColumn("_b", F.encode("value", "UTF-8"))
    w = Window.orderBy("_b")
    return ordered.select("value", (F.row_number().over(w) - 1).cast("int").alias("code"))


def apply_codes(df: DataFrame, column: str, table: DataFrame, out: str, default) -> DataFrame:
    """Replace a category by its fitted value; unseen or null values get ``default``."""
    t = table.withColumnRenamed("value", "_v").withColumnRenamed(table.columns[1], "_code")
    joined = df.join(t, df[column].eqNullSafe(t["_v"]) & t["_v"].isNotNull(), "left")
    return joined.withColumn(out, F.coalesce(F.col("_code"), F.lit(default))).drop("_v", "_code")


def fit_target_encoding(fit: DataFrame, column: str, label: str, smoothing: float = 10.0,
                        min_samples_leaf: float = 1.0) -> tuple[DataFrame, float]:
    """Per category: w * category mean + (1 - w) * prior, w = 1 / (1 + exp(-(n - min_samples_leaf) / smoothing))."""
    prior = fit.agg(F.avg(F.col(label).cast("double"))).first()[0]
    stats = fit.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col(label).cast("double")).alias("m"))
    w = 1 / (1 + F.exp(-(F.col("n") - min_samples_leaf) / smoothing))
    return stats.select("value", (w * F.col("m") + (1 - w) * F.lit(prior)).alias("encoded")), prior


def yeo_johnson_expr(x: F.Column, lam: float) -> F.Column:
    """The Yeo-Johnson power of x for a fixed lambda."""
    pos = (F.log1p(x) if abs(lam) < 1e-12 else (F.pow(x + 1, F.lit(lam)) - 1) / lam)
    neg = (-F.log1p(-x) if abs(lam - 2) < 1e-12 else -(F.pow(1 - x, F.lit(2 - lam)) - 1) / (2 - lam))
    return F.when(x.isNull(), F.lit(None)).when(x >= 0, pos).otherwise(neg)


def fit_yeo_johnson(fit: DataFrame, column: str, lo: float = -5.0, hi: float = 5.0,
                    points: int = 17, rounds: int = 8) -> float:
    """Lambda maximising the Yeo-Johnson log-likelihood, by refining a grid.

    Every round evaluates a grid of lambdas in one aggregate over the fit rows
    (population variance of the transformed values per lambda), then narrows
    the grid around the best one.
    """
    # Every round scans the same fit values, so they are kept in memory meanwhile.
    vals = fit.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull()).persist()
    try:
        return _refine_yeo_johnson(vals, lo, hi, points, rounds)
    finally:
        vals.unpersist()


def _refine_yeo_johnson(vals: DataFrame, lo: float, hi: float, points: int, rounds: int) -> float:
    base = vals.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.signum("x") * F.log1p(F.abs("x"))).alias("s")).first()
    n, s = base["n"], base["s"]
    if not n:
        return 1.0
    best = None
    for _ in range(rounds):
        grid = [lo + (hi - lo) * i / (points - 1) for i in range(points)]
        row = vals.agg(*[F.var_pop(yeo_johnson_expr(F.col("x"), lam)).alias(f"v{i}") for i, lam in enumerate(grid)]).first()
        scores = []
        for i, lam in enumerate(grid):
            v = row[f"v{i}"]
            if v is None or v <= 0 or math.isnan(v) or math.isinf(v):
                continue
            scores.append((-n / 2 * math.log(v) + (lam - 1) * s, lam))
        if not scores:
            break
        best = max(scores)[1]
        step = (hi - lo) / (points - 1)
        lo, hi = best - step, best + step
    return 1.0 if best is None else best


def category_bins(rows: DataFrame, columns: list[str]) -> int:
    """Bins that trees need for the widest category column, with one more for unseen values."""
    widest = rows.agg(*[F.count_distinct(c) for c in columns]).first()
    return max(64, 2 + max(widest))
