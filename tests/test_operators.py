"""Operators checked against brute-force NumPy versions on small rows the tests build, odd rows included."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessel.functions import special
from tessel.operators import drift, metrics
from tessel.operators.ordering import positions, running_max, running_sums
from tessel.operators.stats import exact_quantiles


def np_psi(base, prod, bins=10):
    lo, hi = min(base), max(base)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    r, edges = np.histogram(base, bins=bins, range=(lo, hi))
    p, _ = np.histogram(prod, bins=edges)
    r = r / len(base)
    p = p / len(prod)
    r = np.where(r == 0, 0.0001, r)
    p = np.where(p == 0, 0.0001, p)
    return float(np.sum((p - r) * np.log(p / r)))


def np_ks(a, b):
    a, b = np.sort(a), np.sort(b)
    vals = np.unique(np.concatenate([a, b]))
    fa = np.searchsorted(a, vals, side="right") / len(a)
    fb = np.searchsorted(b, vals, side="right") / len(b)
    return float(np.max(np.abs(fa - fb)))


@pytest.fixture(scope="module")
def samples():
    rng = random.Random(7)
    base = [round(rng.gauss(10, 3), 1) for _ in range(400)] + [0.0, 20.0, 10.0, 10.0]
    prod = [round(rng.gauss(11, 3), 1) for _ in range(300)] + [25.0, -5.0, 20.0]
    return base, prod


def long(spark, values, feature="f"):
    return spark.createDataFrame([(feature, float(v)) for v in values], "feature string, value double")


def test_psi_matches_histogram_rule(spark, samples):
    base, prod = samples
    got = drift.psi(long(spark, base), long(spark, prod)).first()
    assert got["baseline_n"] == len(base) and got["production_n"] == len(prod)
    assert math.isclose(got["psi"], np_psi(base, prod), rel_tol=1e-9)


def test_psi_of_sample_against_itself_is_zero(spark, samples):
    base, _ = samples
    assert abs(drift.psi(long(spark, base), long(spark, base)).first()["psi"]) < 1e-12


def test_psi_constant_baseline(spark):
    got = drift.psi(long(spark, [5.0] * 10), long(spark, [5.0, 5.2, 6.0])).first()["psi"]
    assert math.isclose(got, np_psi([5.0] * 10, [5.0, 5.2, 6.0]), rel_tol=1e-9)


def test_ks_statistic_and_p(spark, samples):
    base, prod = samples
    got = drift.ks_two_sample(long(spark, base), long(spark, prod)).first()
    assert math.isclose(got["ks_statistic"], np_ks(base, prod), rel_tol=1e-12)
    n, m = len(base), len(prod)
    x = math.sqrt(n * m / (n + m)) * got["ks_statistic"]
    expected = min(1.0, max(0.0, 2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * x * x) for k in range(1, 101))))
    assert math.isclose(got["ks_p"], expected, rel_tol=1e-9)


def test_chi_square_against_closed_form(spark):
    base = ["a"] * 50 + ["b"] * 30 + ["c"] * 20
    prod = ["a"] * 40 + ["b"] * 40 + ["c"] * 10 + ["z"] * 5
    b = spark.createDataFrame([("f", v) for v in base], "feature string, value string")
    p = spark.createDataFrame([("f", v) for v in prod], "feature string, value string")
    got = drift.chi_square_gof(b, p).first()
    obs = np.array([40, 40, 10])
    exp = np.array([0.5, 0.3, 0.2]) * obs.sum()
    stat = float(np.sum((obs - exp) ** 2 / exp))
    assert math.isclose(got["chi2_statistic"], stat, rel_tol=1e-12)
    assert got["unseen_categories"] == 1 and got["categories"] == 3
    # Two degrees of freedom: the upper tail is exp(-x / 2).
    assert math.isclose(got["chi2_p"], math.exp(-stat / 2), rel_tol=1e-9)


def test_special_functions_closed_forms():
    assert math.isclose(special.chi2_sf(3.0, 2), math.exp(-1.5), rel_tol=1e-12)
    # Student t with one degree of freedom is Cauchy: P(|T| > t) = 1 - 2 atan(t) / pi.
    assert math.isclose(special.t_two_sided_p(1.7, 1), 1 - 2 * math.atan(1.7) / math.pi, rel_tol=1e-9)
    assert math.isclose(special.t_quantile(0.975, 1), math.tan(math.pi * 0.475), rel_tol=1e-7)
    assert math.isclose(special.normal_two_sided_p(1.959963984540054), 0.05, rel_tol=1e-9)


def test_running_sums_exact_across_ranges(spark):
    rng = random.Random(3)
    rows = [(g, float(rng.randint(0, 50)), i, rng.randint(1, 5)) for i, g in enumerate(rng.choice("ab") for _ in range(500))]
    df = spark.createDataFrame(rows, "g string, k double, id long, v long")
    got = {r["id"]: r["cum"] for r in running_sums(df, ["g"], ["k", "id"], {"v": "cum"}, ranges=7).collect()}
    for g in "ab":
        part = sorted([r for r in rows if r[0] == g], key=lambda r: (r[1], r[2]))
        total = 0
        for r in part:
            total += r[3]
            assert got[r[2]] == total


def test_positions_without_groups(spark):
    df = spark.createDataFrame([(float(i % 13), i) for i in range(200)], "k double, id long")
    got = sorted((r["k"], r["id"], r["position"]) for r in positions(df, [], ["k", "id"], ranges=5).collect())
    assert [p for *_, p in got] == list(range(200))


def test_running_max_structs(spark):
    rows = [("r", float(t), i, None if i % 4 == 0 else i * 10) for i, t in enumerate([5, 1, 3, 3, 9, 2, 7, 7, 0, 4])]
    df = spark.createDataFrame(rows, "g string, t double, id long, v long").withColumn(
        "s", F.when(F.col("v").isNotNull(), F.struct("t", "v")))
    out = {r["id"]: r["m"] for r in running_max(df, ["g"], ["t", "id"], {"s": "m"}, ranges=3).collect()}
    for r in rows:
        prior = [(x[1], x[3]) for x in rows if (x[1], x[2]) <= (r[1], r[2]) and x[3] is not None]
        want = max(prior) if prior else None
        got = out[r[2]]
        assert (got is None and want is None) or (got["t"], got["v"]) == want


def test_exact_quantiles_linear_interpolation(spark):
    vals = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0]
    q = exact_quantiles(long(spark, vals), {"q1": 0.25, "median": 0.5, "q3": 0.75}).first()
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        assert math.isclose(q[name], float(np.quantile(vals, p)), rel_tol=1e-12)


def test_auc_brute_force_with_ties(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 1), round(rng.random(), 1)) for _ in range(300)]
    df = spark.createDataFrame(rows, "y int, p double")
    got = metrics.roc_auc(df).first()
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    assert math.isclose(got["auc"], wins / (len(pos) * len(neg)), rel_tol=1e-12)


def test_average_precision_step_sum(spark):
    rows = [(1, 0.9), (0, 0.8), (1, 0.8), (0, 0.3), (1, 0.1)]
    got = metrics.precision_recall_curve(spark.createDataFrame(rows, "y int, p double")).collect()
    ap = got[0]["average_precision"]
    # Thresholds 0.9, 0.8, 0.3, 0.1: precision 1, 2/3, 2/4, 3/5; recall steps 1/3, 1/3, 0, 1/3.
    assert math.isclose(ap, (1 + 2 / 3 + 3 / 5) / 3, rel_tol=1e-12)


def test_classification_report_worked_example(spark):
    matrix = [[45, 3, 2], [2, 27, 1], [1, 2, 17]]
    labels = ["a", "b", "c"]
    rows = [(labels[i], labels[j]) for i in range(3) for j in range(3) for _ in range(matrix[i][j])]
    rep = {r["label"]: r for r in metrics.multiclass_report(spark.createDataFrame(rows, "actual string, predicted string")).collect()}
    assert [round(rep[x]["precision"], 5) for x in labels] == [0.9375, 0.84375, 0.85]
    assert round(rep["macro avg"]["f1"], 4) == 0.8798


def test_dbscan_matches_brute_force(spark):
    from tessel.operators.density import dbscan

    rng = np.random.default_rng(5)
    pts = np.vstack([rng.normal(0, 0.3, size=(40, 2)), rng.normal(4, 0.3, size=(30, 2)),
                     np.repeat([[8.0, 8.0]], 12, axis=0), rng.uniform(-6, 12, size=(15, 2))])
    ids = [f"p{i:03d}" for i in range(len(pts))]
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in zip(ids, pts)], "id string, x double, y double")
    eps, min_points = 0.5, 5
    got = {r["id"]: r["cluster"] for r in dbscan(df, ["x", "y"], eps, min_points, min_cluster_size=3).collect()}

    d = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(axis=2))
    near = d <= eps
    core = near.sum(axis=1) >= min_points
    comp = {}
    for i in np.flatnonzero(core):
        if i in comp:
            continue
        stack, members = [i], []
        comp[i] = i
        while stack:
            j = stack.pop()
            members.append(j)
            for k in np.flatnonzero(near[j] & core):
                if k not in comp:
                    comp[k] = i
                    stack.append(k)
        label = min(ids[m] for m in members)
        for m in members:
            comp[m] = label
    want = {}
    for i in range(len(pts)):
        if core[i]:
            want[ids[i]] = comp[i]
        else:
            labels = [comp[k] for k in np.flatnonzero(near[i] & core)]
            want[ids[i]] = min(labels) if labels else None
    sizes = {}
    for v in want.values():
        if v is not None:
            sizes[v] = sizes.get(v, 0) + 1
    want = {k: (v if v is not None and sizes[v] >= 3 else None) for k, v in want.items()}
    groups_want = {}
    for k, v in want.items():
        groups_want.setdefault(v, set()).add(k)
    groups_got = {}
    for k, v in got.items():
        groups_got.setdefault(None if v == -1 else v, set()).add(k)
    assert groups_got.get(None, set()) == groups_want.get(None, set())
    assert sorted(map(sorted, (g for k, g in groups_got.items() if k is not None))) == \
        sorted(map(sorted, (g for k, g in groups_want.items() if k is not None)))


def test_multiclass_metrics_closed_form(spark):
    # Three classes; true-class probabilities 0.90, 0.51, 0.10 as in the worked log-loss example.
    rows = [("a", 0.90, 0.05, 0.05), ("b", 0.29, 0.51, 0.20), ("c", 0.45, 0.45, 0.10)]
    df = spark.createDataFrame(rows, "y string, pa double, pb double, pc double")
    got = metrics.multiclass_metrics(df, "y", {"a": "pa", "b": "pb", "c": "pc"}).first()
    assert math.isclose(got["log_loss"], (0.1054 + 0.6733 + 2.3026) / 3, abs_tol=1e-4)
    assert math.isclose(got["accuracy"], 2 / 3)
    # Class a: positive 0.90 beats both; class b: 0.51 beats 0.05 and 0.45; class c: 0.10 beats 0.05, loses to 0.20.
    assert math.isclose(got["ovr_auc"], (1.0 + 1.0 + 0.5) / 3)


def test_dbscan_joins_crowded_cells_by_inner_points(spark):
    """Two crowds whose outermost points are too far apart are one cluster through points between these; a third crowd is not."""
    from tessel.operators.density import cells_within, dbscan

    left = [(0.05, 0.05), (0.05, 0.65), (0.06, 0.04), (0.04, 0.66), (0.66, 0.64), (0.64, 0.03), (0.60, 0.35)]
    pts = [*left, *[(x + 5, y) for x, y in left], *[(2.2 - x, y) for x, y in left]]
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(pts)], "id long, x double, y double")
    xy = np.array(pts)
    near = np.sqrt(((xy[:, None] - xy) ** 2).sum(axis=2)) <= 1.0
    reach = np.linalg.matrix_power(near.astype(float), len(pts)) > 0
    got = {r["id"]: r["cluster"] for r in dbscan(df, ["x", "y"], 1.0, 5).collect()}
    assert near.sum(axis=1).min() >= 5
    assert all((got[i] == got[j]) == reach[i, j] for i in range(len(pts)) for j in range(len(pts)))
    assert len(cells_within(1.0, 0.7, 2)) == 25


def test_isolation_paths_match_a_walk_down_each_tree():
    import pandas as pd

    from tessel.operators.isolation import average_path, grow_tree, path_lengths, tree_tables

    x = np.random.default_rng(3).normal(size=(80, 2))
    nodes = pd.concat([grow_tree(pd.DataFrame(x, columns=["a", "b"]).assign(_tree=t), ["a", "b"], 1, 6) for t in range(3)])
    want = []
    for row in x:
        total = 0.0
        for _, tree in nodes.groupby("tree"):
            at = tree.iloc[0]
            while at["feature"] >= 0:
                at = tree.iloc[int(at["left"] if row[int(at["feature"])] < at["threshold"] else at["right"])]
            total += at["depth"] + average_path(at["size"])
        want.append(total / 3)
    assert np.allclose(path_lengths(x, tree_tables(nodes)), want)
