"""Card fraud jobs: statistics of the transactions table, metrics of a stand-in score,
seeded samples and splits, and transforms fitted on training rows.

The stand-in score p = amount / (amount + 1000) lets every metric be checked
against a closed form; the same metric functions score real model output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.functions.columns import norm_text, uniform, utc_instant
from tessel.functions.special import normal_two_sided_p_udf, t_quantile_udf, t_two_sided_p_udf
from tessel.operators import metrics, transforms
from tessel.operators.drift import unpivot_features
from tessel.operators.ordering import positions, running_sums
from tessel.operators.stats import equal_width_histogram, exact_quantiles
from tessel.sources.tables import Tables, transactions_once

FIT_END = "2024-10-01"
SEED = 42
NUMERIC = ["amount", "age_days", "hour_of_day"]


def _txns(spark: SparkSession, root: str) -> DataFrame:
    return transactions_once(Tables(spark, root).transactions)


def _fit_rows(txns: DataFrame, fit_end: str = FIT_END) -> DataFrame:
    return txns.where(F.col("txn_time") < utc_instant(fit_end))


def scored_rows(txns: DataFrame) -> DataFrame:
    """Rows with a non-negative amount, label y and stand-in probability p."""
    return (txns.where(F.col("amount").isNotNull() & (F.col("amount") >= 0))
            .select("txn_id", "txn_time", F.col("is_fraud").alias("y"),
                    (F.col("amount") / (F.col("amount") + 1000.0)).alias("p")))


# ---------------------------------------------------------------- statistics

def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of each value of city, merchant_type and is_fraud (null is a value)."""
    t = _txns(spark, root)
    cols = ["city", "merchant_type", "is_fraud"]
    long = t.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                       for c in cols])))
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    total = t.agg(F.count(F.lit(1)).alias("_t"))
    return counts.crossJoin(total).select("column_name", "value", "n", (F.col("n") / F.col("_t")).alias("share"))


def histogram(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of amount and age_days."""
    return equal_width_histogram(unpivot_features(_txns(spark, root), ["amount", "age_days"]), bins)


def probability_table(spark: SparkSession, root: str) -> DataFrame:
    """Joint, marginal and conditional frequencies of city and merchant type, with the fraud rate per cell."""
    t = _txns(spark, root).select(norm_text("city").alias("city"), "merchant_type", "is_fraud")
    cells = t.groupBy("city", "merchant_type").agg(F.count(F.lit(1)).alias("n"),
                                                   F.avg(F.col("is_fraud").cast("double")).alias("fraud_rate"))
    city = t.groupBy("city").agg(F.count(F.lit(1)).alias("n_city"))
    merch = t.groupBy("merchant_type").agg(F.count(F.lit(1)).alias("n_merch"))
    total = t.agg(F.count(F.lit(1)).alias("_t"))
    return (cells.join(city, cells["city"].eqNullSafe(city["city"])).drop(city["city"])
            .join(merch, cells["merchant_type"].eqNullSafe(merch["merchant_type"])).drop(merch["merchant_type"])
            .crossJoin(total)
            .select("city", "merchant_type", "n", (F.col("n") / F.col("_t")).alias("p_joint"),
                    (F.col("n_city") / F.col("_t")).alias("p_city"), (F.col("n_merch") / F.col("_t")).alias("p_merchant"),
                    (F.col("n") / F.col("n_city")).alias("p_merchant_given_city"), "fraud_rate"))


def information_measures(spark: SparkSession, root: str) -> DataFrame:
    """Entropy, cross-entropy, KL divergence and mutual information of merchant type and the fraud label."""
    t = _txns(spark, root)
    cells = t.groupBy("merchant_type", "is_fraud").agg(F.count(F.lit(1)).alias("n"))
    m = cells.groupBy("merchant_type").agg(
        F.sum("n").alias("nm"),
        F.sum(F.when(F.col("is_fraud") == 1, F.col("n")).otherwise(0)).alias("nf"),
        F.sum(F.when(F.col("is_fraud") != 1, F.col("n")).otherwise(0)).alias("nl"))
    tot = m.agg(F.sum("nm").alias("tot_all"), F.sum("nf").alias("tot_fraud"), F.sum("nl").alias("tot_legit"))
    lab = cells.groupBy("is_fraud").agg(F.sum("n").alias("nl_"))

    def plogp(p):
        return F.when(p > 0, p * F.ln(p)).otherwise(F.lit(0.0))

    mm = m.crossJoin(tot)
    pm = F.col("nm") / F.col("tot_all")
    pf = F.try_divide("nf", "tot_fraud")
    pl = F.try_divide("nl", "tot_legit")
    agg_m = mm.agg(
        (-F.sum(plogp(pm))).alias("entropy_merchant_type"),
        F.sum(F.when(F.col("nf") > 0, pf * F.ln(F.try_divide(pf, pl)))).alias("_kl"),
        F.max(F.when((F.col("nf") > 0) & (F.col("nl") == 0), F.lit(1)).otherwise(F.lit(0))).alias("_inf"),
        (-F.sum(plogp(pf))).alias("_hf"))
    joint = cells.join(m.select("merchant_type", "nm"), "merchant_type").join(lab, "is_fraud").crossJoin(tot)
    pj = F.col("n") / F.col("tot_all")
    mi = joint.agg(F.sum(F.when(F.col("n") > 0, pj * F.ln(pj / ((F.col("nm") / F.col("tot_all")) * (F.col("nl_") / F.col("tot_all")))))).alias("mutual_information"))
    hl = lab.crossJoin(tot).agg((-F.sum(plogp(F.col("nl_") / F.col("tot_all")))).alias("entropy_is_fraud"))
    row = agg_m.crossJoin(mi).crossJoin(hl)
    kl = F.when(F.col("_inf") == 1, F.lit(None)).otherwise(F.col("_kl"))
    measures = [("entropy_merchant_type", F.col("entropy_merchant_type")), ("entropy_is_fraud", F.col("entropy_is_fraud")),
                ("mutual_information", F.col("mutual_information")), ("kl_fraud_vs_legit", kl),
                ("cross_entropy_fraud_vs_legit", F.col("_hf") + kl)]
    return row.select(F.inline(F.array(*[F.struct(F.lit(k).alias("measure"), v.cast("double").alias("value"))
                                         for k, v in measures])))


def two_sample_tests(spark: SparkSession, root: str) -> DataFrame:
    """Welch t-test with a 95% interval and Mann-Whitney U test of amounts, fraud against legitimate."""
    t = _txns(spark, root).where(F.col("amount").isNotNull()).select("amount", "is_fraud")
    g = t.agg(*[x for k in (1, 0) for x in (
        F.count_if(F.col("is_fraud") == k).alias(f"n{k}"),
        F.avg(F.when(F.col("is_fraud") == k, F.col("amount"))).alias(f"m{k}"),
        F.var_samp(F.when(F.col("is_fraud") == k, F.col("amount"))).alias(f"v{k}"))])
    counts = t.groupBy(F.col("amount").alias("value")).agg(
        F.count(F.lit(1)).alias("c"), F.count_if(F.col("is_fraud") == 1).alias("c1"))
    ranked = running_sums(counts, [], ["value"], {"c": "_cum"})
    ranks = ranked.agg(F.sum(F.col("c1") * (F.col("_cum") - F.col("c") + (F.col("c") + 1) / 2.0)).alias("r1"),
                       F.sum(F.pow(F.col("c").cast("double"), 3) - F.col("c")).alias("ties"))
    a = F.try_divide("v1", "n1")
    b = F.try_divide("v0", "n0")
    se = F.sqrt(a + b)
    df_ = F.try_divide(F.pow(a + b, 2), F.try_divide(F.pow(a, 2), F.col("n1") - 1) + F.try_divide(F.pow(b, 2), F.col("n0") - 1))
    n1, n0 = F.col("n1").cast("double"), F.col("n0").cast("double")
    n = n1 + n0
    u = F.col("r1") - n1 * (n1 + 1) / 2
    var_u = n1 * n0 / 12.0 * ((n + 1) - F.try_divide(F.col("ties"), n * (n - 1)))
    base = g.crossJoin(ranks).select(
        F.col("n1").cast("long").alias("n1"), F.col("n0").cast("long").alias("n0"),
        (F.col("m1") - F.col("m0")).alias("mean_diff"), se.alias("se"), df_.alias("df"),
        u.alias("u_stat"), F.try_divide(u - n1 * n0 / 2, F.sqrt(var_u)).alias("_z"))
    tq = t_quantile_udf(F.lit(0.975), F.col("df"))
    return base.select(
        "n1", "n0", "mean_diff", F.try_divide("mean_diff", "se").alias("t_stat"), "df",
        t_two_sided_p_udf(F.try_divide("mean_diff", "se"), F.col("df")).alias("t_p"),
        (F.col("mean_diff") - tq * F.col("se")).alias("ci_low"), (F.col("mean_diff") + tq * F.col("se")).alias("ci_high"),
        "u_stat", normal_two_sided_p_udf(F.col("_z")).alias("u_p"))


def outliers(spark: SparkSession, root: str) -> DataFrame:
    """Amounts with absolute z-score above 3 or beyond 1.5 interquartile ranges of the quartiles."""
    t = _txns(spark, root).where(F.col("amount").isNotNull()).select("txn_id", "amount")
    stats = t.agg(F.avg("amount").alias("_m"), F.stddev_pop("amount").alias("_s"))
    q = exact_quantiles(unpivot_features(t, ["amount"]), {"q1": 0.25, "q3": 0.75}).drop("feature")
    z = F.when(F.col("_s") == 0, F.lit(0.0)).otherwise((F.col("amount") - F.col("_m")) / F.col("_s"))
    iqr = F.col("q3") - F.col("q1")
    return (t.crossJoin(stats).crossJoin(q)
            .select("txn_id", "amount", z.alias("z"), (F.abs(z) > 3).alias("z_outlier"),
                    ((F.col("amount") < F.col("q1") - 1.5 * iqr) | (F.col("amount") > F.col("q3") + 1.5 * iqr)).alias("iqr_outlier")))


# ---------------------------------------------------------------- stand-in score metrics

def imbalance_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MCC, F2, specificity and error rates of the stand-in decision p > 0.5."""
    s = scored_rows(_txns(spark, root)).withColumn("pred", (F.col("p") > 0.5).cast("int"))
    return metrics.imbalance_metrics(s, "y", "pred")


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Area under the ROC curve of the stand-in score."""
    return metrics.roc_auc(scored_rows(_txns(spark, root)), "y", "p")


def average_precision(spark: SparkSession, root: str, positive_label: int = 1) -> DataFrame:
    """Precision-recall curve and average precision; the positive class is a parameter."""
    s = scored_rows(_txns(spark, root))
    if positive_label != 1:
        s = s.select((F.col("y") == positive_label).cast("int").alias("y"), (1 - F.col("p")).alias("p"))
    return metrics.precision_recall_curve(s, "y", "p")


def probability_losses(spark: SparkSession, root: str) -> DataFrame:
    """Log loss, Brier score and hinge loss of the stand-in probability."""
    return metrics.probability_losses(scored_rows(_txns(spark, root)), "y", "p")


def calibration_curve(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Mean predicted probability against observed fraud rate per probability bin."""
    return metrics.calibration_curve(scored_rows(_txns(spark, root)), "y", "p", bins)


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall, F1 and error rates at thresholds 0.05 to 0.95, the best F1 marked."""
    thresholds = [round(0.05 * i, 2) for i in range(1, 20)]
    return metrics.threshold_sweep(scored_rows(_txns(spark, root)), thresholds, "y", "p")


def precision_recall_at_k(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Frauds among the top k transactions by the stand-in score (ties by smaller txn_id)."""
    s = scored_rows(_txns(spark, root))
    top = s.orderBy(F.desc("p"), F.asc("txn_id")).limit(k)
    hits = top.agg(F.count(F.lit(1)).alias("k"), F.count_if(F.col("y") == 1).alias("hits"))
    frauds = s.agg(F.count_if(F.col("y") == 1).alias("_f"))
    return hits.crossJoin(frauds).select(
        F.col("k").cast("long").alias("k"), F.col("hits").cast("long").alias("hits"),
        F.when(F.col("k") > 0, F.col("hits") / F.col("k")).alias("precision_at_k"),
        F.when(F.col("_f") > 0, F.col("hits") / F.col("_f")).alias("recall_at_k"))


def overfit_gap(spark: SparkSession, root: str, fit_end: str = FIT_END) -> DataFrame:
    """Train minus test accuracy in points of the stand-in decision, with a verdict."""
    s = scored_rows(_txns(spark, root))
    correct = (((F.col("p") > 0.5).cast("int")) == F.col("y")).cast("double")
    train = F.col("txn_time") < utc_instant(fit_end)
    acc = s.agg(F.avg(F.when(train, correct)).alias("train_accuracy"), F.avg(F.when(~train, correct)).alias("test_accuracy"))
    gap = 100 * (F.col("train_accuracy") - F.col("test_accuracy"))
    return acc.select("train_accuracy", "test_accuracy", gap.alias("gap_points"),
                      F.when(gap < 5, "generalised").when(gap < 15, "slight overfitting").otherwise("overfitting").alias("verdict"))


# ---------------------------------------------------------------- samples and splits

def sample_scan(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = SEED) -> DataFrame:
    """Seeded sample: a row is kept when the hash draw of (seed, txn_id) is below the fraction.

    The draw depends only on seed and txn_id, so repeats of an id are kept or
    dropped together, the sample ignores partitioning and order, and a larger
    fraction keeps a superset.
    """
    t = Tables(spark, root).transactions
    return t.where(uniform(seed, "txn_id", tag="sample") < fraction)


def stratified_split(spark: SparkSession, root: str, test_share: float = 0.2, seed: int = SEED) -> DataFrame:
    """Exact per-class 80/20 split: the first floor(0.2 n_c + 0.5) rows of each class in hash order are test."""
    t = _txns(spark, root).select("txn_id", "is_fraud").withColumn("_h", uniform(seed, "txn_id", tag="split"))
    ranked = positions(t, ["is_fraud"], ["_h", "txn_id"])
    sizes = t.groupBy("is_fraud").agg(F.floor(F.count(F.lit(1)) * test_share + 0.5).alias("_k"))
    return (ranked.join(sizes, "is_fraud")
            .select("txn_id", "is_fraud", F.when(F.col("position") < F.col("_k"), "test").otherwise("train").alias("split")))


# ---------------------------------------------------------------- fitted transforms

def standard_scale(spark: SparkSession, root: str, fit_end: str = FIT_END) -> DataFrame:
    """Standardise amount, age_days and hour_of_day with statistics of the fit rows."""
    t = _txns(spark, root)
    params = transforms.fit_standard(_fit_rows(t, fit_end), NUMERIC)
    return transforms.apply_standard(t, params).select("txn_id", *[f"{c}_scaled" for c in NUMERIC])


def minmax_scale(spark: SparkSession, root: str, fit_end: str = FIT_END) -> DataFrame:
    """Scale amount, age_days and hour_of_day to the fitted min-max range (not clipped)."""
    t = _txns(spark, root)
    params = transforms.fit_minmax(_fit_rows(t, fit_end), NUMERIC)
    return transforms.apply_minmax(t, params).select("txn_id", *[f"{c}_scaled" for c in NUMERIC])


def ordinal_encode(spark: SparkSession, root: str, fit_end: str = FIT_END) -> DataFrame:
    """City and merchant type to alphabetical indexes fitted on training rows; unseen and null to -1."""
    t = _txns(spark, root)
    fit = _fit_rows(t, fit_end)
    out = t.select("txn_id", "city", "merchant_type")
    for c, name in (("city", "city_code"), ("merchant_type", "merchant_type_code")):
        out = transforms.apply_codes(out, c, transforms.fit_ordinal(fit, c), name, -1)
    return out.select("txn_id", F.col("city_code").cast("int"), F.col("merchant_type_code").cast("int"))


def target_encode(spark: SparkSession, root: str, fit_end: str = FIT_END, smoothing: float = 10.0,
                  min_samples_leaf: float = 1.0) -> DataFrame:
    """City and merchant type replaced by a sigmoid-smoothed fraud rate of the fit rows."""
    t = _txns(spark, root)
    fit = _fit_rows(t, fit_end)
    out = t.select("txn_id", "city", "merchant_type")
    for c in ("city", "merchant_type"):
        table, prior = transforms.fit_target_encoding(fit, c, "is_fraud", smoothing, min_samples_leaf)
        out = transforms.apply_codes(out, c, table, f"{c}_encoded", prior)
    return out.select("txn_id", "city_encoded", "merchant_type_encoded")


def yeo_johnson(spark: SparkSession, root: str, fit_end: str = FIT_END) -> DataFrame:
    """Yeo-Johnson power fitted on training rows, then standardised, for amount and age_days."""
    t = _txns(spark, root)
    fit = _fit_rows(t, fit_end)
    out = t.select("txn_id", "amount", "age_days")
    lams = {}
    for c, tag in (("amount", "amount"), ("age_days", "age")):
        lam = transforms.fit_yeo_johnson(fit, c)
        lams[tag] = lam
        expr = transforms.yeo_johnson_expr(F.col(c).cast("double"), lam)
        m, s = transforms.fit_standard(fit.select(expr.alias("_y")), ["_y"])["_y"]
        out = out.withColumn(f"{c}_yj", (expr - F.lit(m)) / F.lit(s))
    return out.select("txn_id", "amount_yj", "age_days_yj",
                      F.lit(lams["amount"]).alias("lambda_amount"), F.lit(lams["age"]).alias("lambda_age"))


def impute(spark: SparkSession, root: str, fit_end: str = FIT_END) -> DataFrame:
    """Fill missing amount and age_days with the fit-row mean and city with the most frequent fit value."""
    t = _txns(spark, root).select("txn_id", "txn_time", "city",
                                  F.when(F.isnan("amount"), None).otherwise(F.col("amount")).alias("amount"),
                                  F.when(F.isnan("age_days"), None).otherwise(F.col("age_days")).alias("age_days"))
    fit = _fit_rows(t, fit_end)
    means = fit.agg(F.avg("amount").alias("ma"), F.avg("age_days").alias("md"))
    counts = fit.where(F.col("city").isNotNull()).groupBy("city").agg(F.count(F.lit(1)).alias("n"))
    top = counts.agg(F.min_by("city", F.struct(-F.col("n"), F.encode("city", "UTF-8"))).alias("_mode"))
    return (t.crossJoin(means).crossJoin(top)
            .select("txn_id", F.coalesce("city", "_mode").alias("city"),
                    F.coalesce("amount", "ma").alias("amount"), F.coalesce("age_days", "md").alias("age_days")))

