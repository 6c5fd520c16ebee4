"""Exact running sums and positions in a global order, without one-partition windows.

A window ordered over a whole table (or a whole feature) runs in a single
task. Instead, approximate quantiles of the ordering value cut each group into
ranges; a window runs inside each range in parallel, and the totals of earlier
ranges (a table of groups x ranges, tiny) are added as offsets. The cut points
only balance the work: the result is exact whatever they are, because every
row of a given ordering value lands in the same range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ranges grow in number with the rows, so that none outgrows a task.
LEAST_RANGES, ROWS_PER_RANGE = 64, 2_000_000


def _range_ids(df: DataFrame, groups: list[str], key: str, ranges: int | None) -> DataFrame:
    ranges = ranges or max(LEAST_RANGES, df.count() // ROWS_PER_RANGE)
    probs = [i / ranges for i in range(1, ranges)]
    quantiles = F.percentile_approx(F.col(key).cast("double"), probs, max(10000, 20 * ranges))
    cuts = df.groupBy(*groups).agg(F.array_distinct(quantiles).alias("_cuts"))
    # Without groups the cuts are one row. Said outright, or a small table would be sent to that row, and so to one task.
    joined = df.join(cuts, groups, "left") if groups else df.crossJoin(F.broadcast(cuts))
    rid = F.size(F.filter("_cuts", lambda c: c < F.col(key).cast("double")))
    return joined.withColumn("_rid", rid).drop("_cuts")


def running_sums(df: DataFrame, groups: list[str], order: list[str], sums: dict[str, str],
                 ranges: int | None = None) -> DataFrame:
    """Add inclusive running sums in ascending ``order`` within each group.

    ``order[0]`` must be numeric or a timestamp; later columns break its ties.
    ``sums`` maps an input column to the name of its running sum.
    """
    key = order[0]
    keyed = df.withColumn("_k", F.col(key).cast("double") if dict(df.dtypes)[key] not in ("timestamp", "timestamp_ntz")
                          else F.unix_micros(F.col(key).cast("timestamp")).cast("double"))
    staged = _range_ids(keyed, groups, "_k", ranges)
    totals = staged.groupBy(*groups, "_rid").agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    before = Window.partitionBy(*groups).orderBy("_rid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, "_rid", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sums])
    inside = Window.partitionBy(*groups, "_rid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = staged.join(offsets, [*groups, "_rid"], "left")
    for c, name in sums.items():
        out = out.withColumn(name, F.sum(c).over(inside) + F.col(f"_o_{c}"))
    return out.drop("_k", "_rid", *[f"_o_{c}" for c in sums])


def positions(df: DataFrame, groups: list[str], order: list[str], name: str = "position",
              ranges: int | None = None) -> DataFrame:
    """0-based position of each row in ascending ``order`` within its group."""
    out = running_sums(df.withColumn("_one", F.lit(1)), groups, order, {"_one": "_pos1"}, ranges)
    return out.withColumn(name, F.col("_pos1") - 1).drop("_one", "_pos1")


def running_max(df: DataFrame, groups: list[str], order: list[str], columns: dict[str, str],
                ranges: int | None = None) -> DataFrame:
    """Add inclusive running maxima (nulls ignored) in ascending ``order`` within each group.

    Works like ``running_sums``: a window inside each value range, plus the
    maximum of all earlier ranges, so a hot group is spread over many tasks.
    ``columns`` maps an input column (any orderable type, structs included) to
    the name of its running maximum.
    """
    key = order[0]
    keyed = df.withColumn("_k", F.unix_micros(F.col(key).cast("timestamp")).cast("double")
                          if dict(df.dtypes)[key] in ("timestamp", "timestamp_ntz") else F.col(key).cast("double"))
    staged = _range_ids(keyed, groups, "_k", ranges)
    totals = staged.groupBy(*groups, "_rid").agg(*[F.max(c).alias(f"_t_{c}") for c in columns])
    before = Window.partitionBy(*groups).orderBy("_rid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, "_rid", *[F.max(f"_t_{c}").over(before).alias(f"_o_{c}") for c in columns])
    inside = Window.partitionBy(*groups, "_rid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = staged.join(offsets, [*groups, "_rid"], "left")
    for c, name in columns.items():
        out = out.withColumn(name, F.greatest(F.max(c).over(inside), F.col(f"_o_{c}")))
    return out.drop("_k", "_rid", *[f"_o_{c}" for c in columns])
