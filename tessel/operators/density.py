"""Density-based clustering (DBSCAN) on Spark.

Points are dealt to cells so small that all points of a cell are within eps of
each other. A cell with min_points points or more therefore holds only core
points, and nobody counts their neighbours; the points of emptier cells, which
are few per cell, are compared with those of the cells around. The core points
of a cell are always one cluster, so clusters are joined between cells: first
by the outermost points of neighbouring cells, and only where these leave two
neighbouring cells apart by all their core points. Border points take the
smallest label among their core neighbours; clusters smaller than
min_cluster_size become noise (-1).
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessel.session import run_dir
from tessel.sources.sinks import overwrite_table


def cells_within(eps: float, side: float, d: int) -> list[tuple[int, ...]]:
    """Steps from a cell to all cells that can hold points within eps of its own, itself included."""
    reach = math.floor(eps / side) + 1
    gap = lambda step: side * math.sqrt(sum(max(abs(i) - 1, 0) ** 2 for i in step))
    return [step for step in itertools.product(range(-reach, reach + 1), repeat=d) if gap(step) <= eps]


def _beside(steps: list[tuple[int, ...]]) -> Column:
    """The cells at these steps from ``cell``."""
    return F.array(*[F.struct(*[(F.col(f"cell.c{i}") + n).alias(f"c{i}") for i, n in enumerate(step)]) for step in steps])


def join_clusters(found: DataFrame, links: DataFrame, work: str) -> DataFrame:
    """``home`` and ``cluster`` after ``links`` (``a``, ``b``) between clusters.

    Every linked cluster moves to the smallest one beside it, and on to where that
    one moves. The links that are left then lie between fewer clusters each time.
    """
    links = overwrite_table(links.union(links.select("b", "a")).distinct(), f"{work}/links")
    for turn in itertools.count():
        if links.isEmpty():
            return found
        lower = overwrite_table(links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("to")), f"{work}/lower{turn}")
        moves = overwrite_table(lower.join(lower.select(F.col("a").alias("to"), F.col("to").alias("next")), "to")
                                .select("a", F.col("next").alias("to")), f"{work}/moves{turn}")
        found = overwrite_table(found.join(moves.withColumnRenamed("a", "cluster"), "cluster", "left")
                                .select("home", F.coalesce("to", "cluster").alias("cluster")), f"{work}/found{turn}")
        links = overwrite_table(links.join(moves, "a").join(moves.select(F.col("a").alias("b"), F.col("to").alias("b_to")), "b")
                                .where("to != b_to").select(F.col("to").alias("a"), F.col("b_to").alias("b")).distinct(), f"{work}/links{turn}")


def dbscan(points: DataFrame, coords: list[str], eps: float, min_points: int, min_cluster_size: int = 1) -> DataFrame:
    """Cluster label per point id (a string or number column ``id``); -1 is noise, as are points without a coordinate.

    Points with identical coordinates are collapsed first into one weighted
    point, so a value shared by a large share of the rows adds one point to the
    neighbour join, not a quadratic number of pairs.
    """
    work = run_dir(points.sparkSession, "dbscan")
    # A little less than the exact side, so that rounding keeps opposite corners within eps.
    side = eps / math.sqrt(len(coords)) * (1 - 1e-9)
    steps = cells_within(eps, side, len(coords))
    half = [step for step in steps if step > (0,) * len(coords)]
    cell = F.struct(*[F.floor(F.col(c) / side).cast("long").alias(f"c{i}") for i, c in enumerate(coords)])
    close = sum((F.pow(F.col(f"_{c}") - F.col(c), 2) for c in coords), F.lit(0.0)) <= eps * eps
    asking = [F.col(c).alias(f"_{c}") for c in coords]
    distinct = overwrite_table(points.dropna(subset=coords).groupBy(*coords).agg(F.min("id").alias("pid"), F.count(F.lit(1)).alias("weight"))
                               .withColumn("cell", cell), f"{work}/distinct")

    held = overwrite_table(distinct.groupBy("cell").agg(F.sum("weight").alias("held")), f"{work}/held")
    sparse = distinct.join(held.where(F.col("held") < min_points), "cell")
    around = overwrite_table(sparse.select(F.col("pid").alias("a"), *asking, F.explode(_beside(steps)).alias("cell")).join(distinct, "cell")
                             .where(close & (F.col("a") != F.col("pid"))).select("a", F.col("pid").alias("b"), "weight"), f"{work}/around")
    counts = around.groupBy(F.col("a").alias("pid")).agg(F.sum("weight").alias("_around"))
    core = overwrite_table(distinct.join(held, "cell").join(counts, "pid", "left")
                           .where((F.col("held") >= min_points) | (F.col("weight") + F.coalesce("_around", F.lit(0)) >= min_points))
                           .select("pid", "cell", *coords), f"{work}/core")

    place = F.struct(*coords)
    outermost = F.array_distinct(F.array(*[f(place, F.col(c)) for c in coords for f in (F.min_by, F.max_by)]))
    homes = overwrite_table(core.groupBy("cell").agg(F.min("pid").alias("first"), outermost.alias("outermost"))
                            # In no order of place, so that clusters meet a much smaller one soon.
                            .withColumn("home", F.struct(F.xxhash64("first").alias("hash"), "first")), f"{work}/homes")
    ends = homes.select("home", "cell", F.inline("outermost"))
    links = (ends.select(F.col("home").alias("a"), *asking, F.explode(_beside(half)).alias("cell")).join(ends, "cell")
             .where(close).select("a", F.col("home").alias("b")))
    found = join_clusters(homes.select("home", F.col("home").alias("cluster")), links, f"{work}/outermost")
    placed = overwrite_table(homes.select("home", "cell").join(found, "home"), f"{work}/placed")
    apart = (placed.select(F.col("cluster").alias("a"), F.col("cell").alias("a_cell"), F.explode(_beside(half)).alias("cell")).join(placed, "cell")
             .where("a != cluster").select("a", "a_cell", F.col("cluster").alias("b"), "cell"))
    links = (overwrite_table(apart, f"{work}/apart").join(core.select(F.col("cell").alias("a_cell"), *asking), "a_cell").join(core, "cell")
             .where(close).select("a", "b"))
    found = join_clusters(found, links, f"{work}/all")

    named = homes.join(found, "home")
    label = named.groupBy("cluster").agg(F.min("first").alias("label"))
    labels = overwrite_table(core.select("pid", "cell").join(named.join(label, "cluster").select("cell", "label"), "cell").select("pid", "label"), f"{work}/labels")
    border = (around.join(labels.withColumnRenamed("pid", "b"), "b").join(labels.select(F.col("pid").alias("a")), "a", "left_anti")
              .groupBy(F.col("a").alias("pid")).agg(F.min("label").alias("label")))
    assigned = overwrite_table(distinct.select(*coords, "pid", "weight").join(labels.unionByName(border), "pid"), f"{work}/assigned")
    sizes = assigned.groupBy("label").agg(F.sum("weight").alias("_size")).where(F.col("_size") >= min_cluster_size)
    numbered = sizes.withColumn("cluster", (F.row_number().over(Window.orderBy("label")) - 1).cast("int"))
    by_point = assigned.join(numbered, "label").select(*coords, "cluster")
    return points.join(by_point, coords, "left").select("id", F.coalesce("cluster", F.lit(-1)).alias("cluster"))
