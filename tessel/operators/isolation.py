"""Isolation forest: anomaly scores from random isolation trees.

Each tree is grown on its own sample of rows, chosen by hashing (seed, tree,
row id), so the samples are reproducible and drawn in one pass over the data.
Trees are grown one per group in ``applyInPandas`` (a group holds the tree's
sample only) and come back as a node table whose size is set by the number of
trees and the sample size, not by the data. Every row is then scored in
``mapInPandas`` against that node table, broadcast once.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessel.functions.columns import uniform
from tessel.session import run_dir
from tessel.sources.sinks import overwrite_table

EULER = 0.5772156649015329
NODE_SCHEMA = "tree int, node int, feature int, threshold double, left int, right int, size long, depth int"


def average_path(m: float) -> float:
    """Average unsuccessful search length in a binary search tree of m points."""
    if m <= 1:
        return 0.0
    if m == 2:
        return 1.0
    return 2.0 * (math.log(m - 1) + EULER) - 2.0 * (m - 1) / m


def grow_tree(pdf: pd.DataFrame, features: list[str], seed: int, max_depth: int) -> pd.DataFrame:
    """Grow one isolation tree on the sample rows of a tree; returns its nodes."""
    tree = int(pdf["_tree"].iloc[0])
    rng = np.random.default_rng([seed, tree])
    x = pdf[features].to_numpy(dtype=float)
    nodes = []

    def build(idx: np.ndarray, depth: int) -> int:
        node = len(nodes)
        nodes.append(None)
        sub = x[idx]
        spread = sub.max(axis=0) - sub.min(axis=0) if len(idx) else np.zeros(len(features))
        usable = np.flatnonzero(spread > 0)
        if depth >= max_depth or len(idx) <= 1 or len(usable) == 0:
            nodes[node] = (tree, node, -1, 0.0, -1, -1, len(idx), depth)
            return node
        f = int(rng.choice(usable))
        lo, hi = sub[:, f].min(), sub[:, f].max()
        t = float(rng.uniform(lo, hi))
        go_left = sub[:, f] < t
        left = build(idx[go_left], depth + 1)
        right = build(idx[~go_left], depth + 1)
        nodes[node] = (tree, node, f, t, left, right, len(idx), depth)
        return node

    build(np.arange(len(x)), 0)
    return pd.DataFrame(nodes, columns=["tree", "node", "feature", "threshold", "left", "right", "size", "depth"])


def tree_tables(nodes: pd.DataFrame) -> list[tuple[np.ndarray, ...]]:
    """Per tree, by node: feature, threshold, next nodes, and the path length of rows that end there.

    A leaf leads back to itself, so all rows can take the same number of steps. The
    path length is the leaf's depth plus the expected rest below it.
    """
    out = []
    for _, t in nodes.groupby("tree"):
        t = t.sort_values("node")
        leaf, own = t["feature"].to_numpy() < 0, t["node"].to_numpy()
        rest = np.array([average_path(s) for s in t["size"]])
        out.append((np.where(leaf, 0, t["feature"]), t["threshold"].to_numpy(), np.where(leaf, own, t["left"]), np.where(leaf, own, t["right"]),
                    t["depth"].to_numpy() + rest, int(t["depth"].max())))
    return out


def path_lengths(x: np.ndarray, trees: list[tuple[np.ndarray, ...]]) -> np.ndarray:
    """Mean path length of each row over all trees."""
    total, rows = np.zeros(len(x)), np.arange(len(x))
    for feature, threshold, left, right, length, depth in trees:
        at = np.zeros(len(x), dtype=int)
        for _ in range(depth):
            at = np.where(x[rows, feature[at]] < threshold[at], left[at], right[at])
        total += length[at]
    return total / max(len(trees), 1)


def isolation_forest(rows: DataFrame, id_col: str, features: list[str], trees: int = 100, sample: int = 256,
                     contamination: float = 0.05, seed: int = 42) -> DataFrame:
    """Per row: decision = threshold - score (higher is more normal) and label -1 for the most anomalous share."""
    work = run_dir(rows.sparkSession, "isolation_forest")
    data = overwrite_table(rows.select(id_col, *[F.col(c).cast("double").alias(c) for c in features]), f"{work}/rows")
    n = data.count()
    keep = min(1.0, 4.0 * sample / max(n, 1))
    # Candidate rows per tree: a hash draw below a generous threshold, then the sample smallest draws.
    draws = data.select(id_col, *features, F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("_tree"))
    draws = draws.withColumn("_u", uniform(seed, "_tree", id_col, tag="iforest")).where(F.col("_u") < keep)
    w = Window.partitionBy("_tree").orderBy("_u", id_col)
    samples = draws.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= sample).drop("_r", "_u")
    max_depth = int(math.ceil(math.log2(max(sample, 2))))
    nodes = (samples.groupBy("_tree")
             .applyInPandas(lambda pdf: grow_tree(pdf, features, seed, max_depth), NODE_SCHEMA)
             .toPandas())
    norm = average_path(min(sample, n))
    bc = rows.sparkSession.sparkContext.broadcast(tree_tables(nodes))

    def score(batches):
        table = bc.value
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=float)
            s = np.power(2.0, -path_lengths(x, table) / norm) if len(pdf) else np.array([])
            yield pd.DataFrame({id_col: pdf[id_col].to_numpy(), "score": s})

    # Written once: the threshold and the decisions read the same scores.
    scored = overwrite_table(data.mapInPandas(score, f"{id_col} long, score double"), f"{work}/scores")
    threshold = scored.agg(F.percentile_approx("score", 1.0 - contamination, 100000).alias("_t"))
    return (scored.crossJoin(threshold)
            .select(id_col, (F.col("_t") - F.col("score")).alias("decision"))
            .withColumn("label", F.when(F.col("decision") < 0, -1).otherwise(1).cast("int")))
