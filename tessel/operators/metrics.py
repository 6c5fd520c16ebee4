"""Evaluation metrics over scored tables (label y, score or decision columns).

Confusion counts, losses and calibration are single aggregates. Curves
(ROC, precision-recall) aggregate by distinct score first and then walk the
scores with the exact range-wise running sums of ``ordering``, so no sort of
the whole table runs in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessel.operators.ordering import running_sums


def ratio(num, den) -> F.Column:
    """num / den, or 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def confusion_counts(df: DataFrame, y: str = "y", pred: str = "pred") -> DataFrame:
    return df.agg(
        F.count_if((F.col(y) == 1) & (F.col(pred) == 1)).alias("tp"),
        F.count_if((F.col(y) == 0) & (F.col(pred) == 1)).alias("fp"),
        F.count_if((F.col(y) == 0) & (F.col(pred) == 0)).alias("tn"),
        F.count_if((F.col(y) == 1) & (F.col(pred) == 0)).alias("fn"))


def imbalance_metrics(df: DataFrame, y: str = "y", pred: str = "pred") -> DataFrame:
    c = confusion_counts(df, y, pred)
    tp, fp, tn, fn = [F.col(k).cast("double") for k in ("tp", "fp", "tn", "fn")]
    root = F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    precision, recall = ratio(tp, tp + fp), ratio(tp, tp + fn)
    return c.select("tp", "fp", "tn", "fn",
                    F.when(root == 0, F.lit(0.0)).otherwise((tp * tn - fp * fn) / root).alias("mcc"),
                    ratio(5 * precision * recall, 4 * precision + recall).alias("f2"),
                    ratio(tn, tn + fp).alias("specificity"),
                    ratio(fp, fp + tn).alias("fpr"),
                    ratio(fn, fn + tp).alias("fnr"))


def score_counts(df: DataFrame, y: str, score: str, groups: Sequence[str] = ()) -> DataFrame:
    """Positives and negatives per distinct score."""
    return df.groupBy(*groups, F.col(score).alias("score")).agg(
        F.count_if(F.col(y) == 1).alias("pos"), F.count_if(F.col(y) != 1).alias("neg"))


def roc_auc(df: DataFrame, y: str = "y", score: str = "p", groups: Sequence[str] = ()) -> DataFrame:
    """AUC as the share of (positive, negative) pairs ranked right, ties counting one half; one row per group, if any are named."""
    counts = score_counts(df, y, score, groups)
    walked = running_sums(counts, list(groups), ["score"], {"neg": "_cneg"})
    per_score = walked.select(*groups, "pos", "neg", (F.col("_cneg") - F.col("neg")).alias("neg_below"))
    agg = per_score.groupBy(*groups).agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
                                         F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("_wins"))
    pairs = F.col("positives").cast("double") * F.col("negatives")
    return agg.select(*groups, F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
                      F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"),
                      F.when(pairs > 0, F.col("_wins") / pairs).alias("auc"))


def precision_recall_curve(df: DataFrame, y: str = "y", score: str = "p") -> DataFrame:
    """Precision and recall at each distinct score (predict positive when score >= t), with average precision."""
    counts = score_counts(df, y, score).withColumn("_neg_score", -F.col("score"))
    walked = running_sums(counts, [], ["_neg_score"], {"pos": "_tp", "neg": "_fp"})
    total = counts.agg(F.sum("pos").alias("_P"))
    curve = (walked.crossJoin(total)
             .select(F.col("score").alias("threshold"),
                     (F.col("_tp") / (F.col("_tp") + F.col("_fp"))).alias("precision"),
                     F.when(F.col("_P") > 0, F.col("_tp") / F.col("_P")).alias("recall"),
                     F.when(F.col("_P") > 0, F.col("pos") / F.col("_P")).alias("_drecall")))
    ap = curve.agg(F.sum(F.col("_drecall") * F.col("precision")).alias("average_precision"))
    return curve.crossJoin(ap).select("threshold", "precision", "recall", "average_precision")


def probability_losses(df: DataFrame, y: str = "y", p: str = "p", eps: float = 1e-15) -> DataFrame:
    q = F.least(F.greatest(F.col(p), F.lit(eps)), F.lit(1 - eps))
    yy = F.col(y).cast("double")
    s = 2 * yy - 1
    return df.agg(F.count(F.lit(1)).alias("n"),
                  (-F.avg(yy * F.ln(q) + (1 - yy) * F.ln(1 - q))).alias("log_loss"),
                  F.avg(F.pow(F.col(p) - yy, 2)).alias("brier"),
                  F.avg(F.greatest(F.lit(0.0), 1 - s * (2 * F.col(p) - 1))).alias("hinge"))


def calibration_curve(df: DataFrame, y: str = "y", p: str = "p", bins: int = 10) -> DataFrame:
    b = F.least(F.floor(F.col(p) * bins) + 1, F.lit(bins)).cast("int")
    return (df.groupBy(b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(p).alias("mean_probability"),
                 F.avg(F.col(y).cast("double")).alias("observed_rate")))


def threshold_sweep(df: DataFrame, thresholds: list[float], y: str = "y", p: str = "p") -> DataFrame:
    """Precision, recall, F1 and error rates at each threshold (predict 1 when p > t); the best F1 marked."""
    spark = df.sparkSession
    ordered = sorted({float(t) for t in thresholds})
    ts = spark.createDataFrame(list(enumerate(ordered)), "place int, threshold double")
    # Scores are grouped by how many thresholds lie below them, so each threshold sums a few groups.
    below = F.size(F.filter(F.lit(ordered), lambda t: t < F.col("score")))
    counts = score_counts(df, y, p).groupBy(below.alias("below")).agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    tot = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    above = (ts.join(counts, F.col("below") > F.col("place"), "left")
             .groupBy("threshold").agg(F.coalesce(F.sum("pos"), F.lit(0)).alias("tp"),
                                       F.coalesce(F.sum("neg"), F.lit(0)).alias("fp")))
    m = above.crossJoin(tot)
    tp, fp = F.col("tp").cast("double"), F.col("fp").cast("double")
    fn, tn = F.col("P") - tp, F.col("N") - fp
    precision, recall = ratio(tp, tp + fp), ratio(tp, tp + fn)
    out = m.select("threshold", precision.alias("precision"), recall.alias("recall"),
                   ratio(2 * precision * recall, precision + recall).alias("f1"),
                   ratio(fp, fp + tn).alias("fpr"), ratio(fn, fn + tp).alias("fnr"))
    best = out.agg(F.max(F.struct(F.col("f1"), (-F.col("threshold")).alias("_nt"))).alias("_b"))
    return (out.crossJoin(best)
            .withColumn("is_best", F.col("threshold") == -F.col("_b._nt")).drop("_b"))


def regression_summary(df: DataFrame, y: str = "y", f: str = "f", keys: list[str] | None = None) -> DataFrame:
    """n, MAE, MSE, RMSE and R² per group."""
    keys = keys or []
    e = F.col(y) - F.col(f)
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"),
                                F.avg(e * e).alias("mse"), F.var_pop(y).alias("_vy"))
    return agg.select(*keys, "n", "mae", "mse", F.sqrt("mse").alias("rmse"),
                      F.when(F.col("_vy") > 0, 1 - F.col("mse") / F.col("_vy")).alias("r2"))


def multiclass_report(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Per-label precision, recall, F1 and support, with accuracy, macro and weighted averages."""
    pairs = df.groupBy(F.col(actual).alias("a"), F.col(predicted).alias("p")).agg(F.count(F.lit(1)).alias("n"))
    labels = pairs.select(F.col("a").alias("label")).union(pairs.select(F.col("p").alias("label"))).distinct()
    tp = pairs.where(F.col("a") == F.col("p")).select(F.col("a").alias("label"), F.col("n").alias("tp"))
    support = pairs.groupBy(F.col("a").alias("label")).agg(F.sum("n").alias("support"))
    predicted_n = pairs.groupBy(F.col("p").alias("label")).agg(F.sum("n").alias("pred_n"))
    per = (labels.join(tp, "label", "left").join(support, "label", "left").join(predicted_n, "label", "left")
           .fillna(0, ["tp", "support", "pred_n"]))
    precision, recall = ratio(F.col("tp"), F.col("pred_n")), ratio(F.col("tp"), F.col("support"))
    per = per.select("label", precision.alias("precision"), recall.alias("recall"), "support", "tp")
    per = per.withColumn("f1", ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    tot = per.agg(F.sum("support").alias("_N"), F.sum("tp").alias("_T"))
    label_rows = per.select("label", "precision", "recall", "f1", F.col("support").cast("long").alias("support"))
    summary = per.crossJoin(tot).agg(
        F.first("_N").alias("_N"), F.first("_T").alias("_T"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / F.first("_N")).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / F.first("_N")).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / F.first("_N")).alias("wf"))
    names = ["label", "precision", "recall", "f1", "support"]
    summary_rows = [
        ["accuracy", F.lit(None).cast("double"), F.lit(None).cast("double"), ratio(F.col("_T"), F.col("_N")), F.col("_N")],
        ["macro avg", F.col("mp"), F.col("mr"), F.col("mf"), F.col("_N")],
        ["weighted avg", F.col("wp"), F.col("wr"), F.col("wf"), F.col("_N")],
    ]
    extra = summary.select(F.inline(F.array(*[
        F.struct(F.lit(r[0]).alias("label"), *[v.cast("long" if n == "support" else "double").alias(n)
                                               for n, v in zip(names[1:], r[1:])]) for r in summary_rows])))
    return label_rows.unionByName(extra)


def confusion_matrix(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Counts for every ordered pair of labels occurring in either column, zero-filled."""
    pairs = df.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(F.count(F.lit(1)).alias("n"))
    labels = pairs.select(F.col("actual").alias("l")).union(pairs.select(F.col("predicted").alias("l"))).distinct()
    grid = labels.select(F.col("l").alias("actual")).crossJoin(labels.select(F.col("l").alias("predicted")))
    return (grid.join(pairs, ["actual", "predicted"], "left")
            .select("actual", "predicted", F.coalesce("n", F.lit(0)).cast("long").alias("n")))



def multiclass_metrics(df: DataFrame, label: str, prob_cols: dict[str, str], eps: float = 1e-15) -> DataFrame:
    """Accuracy, one-vs-rest mean AUC and multi-class log loss of class probabilities.

    ``prob_cols`` maps each class value to its probability column. Each
    one-vs-rest AUC reuses the binary AUC (ties count one half); log loss is the
    mean of -ln of the true class's probability clipped to [eps, 1 - eps].
    """
    classes = list(prob_cols)
    true_p = None
    for c, col_name in prob_cols.items():
        term = F.when(F.col(label) == c, F.col(col_name))
        true_p = term if true_p is None else F.coalesce(true_p, term)
    arr = F.array(*[F.col(prob_cols[c]) for c in classes])
    best = F.element_at(F.array(*[F.lit(c) for c in classes]), F.array_position(arr, F.array_max(arr)).cast("int"))
    base = df.agg(F.count(F.lit(1)).alias("n"), F.avg((best == F.col(label)).cast("double")).alias("accuracy"),
                  (-F.avg(F.ln(F.least(F.greatest(true_p, F.lit(eps)), F.lit(1 - eps))))).alias("log_loss"))
    aucs = [roc_auc(df.select((F.col(label) == c).cast("int").alias("y"), F.col(prob_cols[c]).alias("p")), "y", "p")
            .select(F.col("auc").alias(f"auc_{i}")) for i, c in enumerate(classes)]
    out = base
    for a in aucs:
        out = out.crossJoin(a)
    mean_auc = sum((F.col(f"auc_{i}") for i in range(len(classes))), F.lit(0.0)) / len(classes)
    return out.select(F.col("n").cast("long"), "accuracy", mean_auc.alias("ovr_auc"), "log_loss")
