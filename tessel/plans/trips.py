"""Trip ETA jobs: prediction quality, residual diagnostics, KPIs, leakage audits,
multivariate statistics of trip features and cluster statistics of trips grouped
by recorded weather.

Small fitted summaries (a 4 x 4 covariance matrix, cluster centroids) are the
only values that reach the driver; every per-trip result is computed by Spark.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessel.functions.columns import nan_to_null, norm_text, safe_div, utc_date, utc_instant, week_start_utc
from tessel.operators import metrics
from tessel.operators.silhouette import mean_silhouette
from tessel.operators.ordering import positions
from tessel.sources.tables import Tables, trips_distinct

CUTOFF = "2024-10-01"
TRIP_FEATURES = ["actual_eta", "predicted_eta", "traffic_density", "road_incidents"]


def _trips(spark: SparkSession, root: str) -> DataFrame:
    return trips_distinct(Tables(spark, root).trips)


def _eta_rows(spark: SparkSession, root: str) -> DataFrame:
    return _trips(spark, root).where(F.col("actual_eta").isNotNull() & F.col("predicted_eta").isNotNull())


# ---------------------------------------------------------------- prediction quality

def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MAE, MSE, RMSE and R² of predicted against actual trip ETA, per region."""
    return metrics.regression_summary(_eta_rows(spark, root), "actual_eta", "predicted_eta", ["region"])


def regression_extras(spark: SparkSession, root: str, predictors: int = 1, huber_delta: float = 1.0) -> DataFrame:
    """Adjusted R², MAPE in percent, RMSLE and Huber loss of trip ETA predictions."""
    t = _eta_rows(spark, root)
    y, f = F.col("actual_eta"), F.col("predicted_eta")
    e = y - f
    ok_log = (y > -1) & (f > -1)
    agg = t.agg(
        F.count(F.lit(1)).alias("n"), F.avg(e * e).alias("_mse"), F.var_pop(y).alias("_vy"),
        (100 * F.avg(F.when(y != 0, F.abs(e / y)))).alias("mape"), F.count_if(y == 0).alias("mape_skipped"),
        F.sqrt(F.avg(F.when(ok_log, F.pow(F.log1p(f) - F.log1p(y), 2)))).alias("rmsle"),
        F.count_if(~ok_log).alias("rmsle_skipped"),
        F.avg(F.when(F.abs(e) <= huber_delta, 0.5 * e * e).otherwise(huber_delta * (F.abs(e) - 0.5 * huber_delta))).alias("huber"))
    r2 = F.when(F.col("_vy") > 0, 1 - F.col("_mse") / F.col("_vy"))
    adj = 1 - (1 - r2) * (F.col("n") - 1) / (F.col("n") - predictors - 1)
    return agg.select(F.col("n").cast("long"), F.when(F.col("n") - predictors - 1 != 0, adj).alias("adjusted_r2"),
                      "mape", F.col("mape_skipped").cast("long"), "rmsle", F.col("rmsle_skipped").cast("long"), "huber")


def residual_checks(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Durbin-Watson of residuals in start order, and residual mean and variance per prediction bin."""
    t = _eta_rows(spark, root).select("trip_id", "started_at", "predicted_eta",
                                      (F.col("actual_eta") - F.col("predicted_eta")).alias("e"))
    ranked = positions(t, [], ["started_at", "trip_id"])
    prev = ranked.select((F.col("position") + 1).alias("position"), F.col("e").alias("_prev"))
    dw = (ranked.join(prev, "position", "left")
          .agg((F.sum(F.pow(F.col("e") - F.col("_prev"), 2)) / F.sum(F.col("e") * F.col("e"))).alias("durbin_watson")))
    bounds = t.agg(F.min("predicted_eta").alias("lo"), F.max("predicted_eta").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    b = F.when(width == 0, F.lit(1)).otherwise(F.least(F.floor((F.col("predicted_eta") - F.col("lo")) / width) + 1, F.lit(bins)))
    per_bin = (t.crossJoin(bounds).withColumn("bin", b.cast("int"))
               .groupBy("bin", "lo", "hi").agg(F.count(F.lit(1)).alias("n"), F.avg("e").alias("mean_residual"),
                                                F.var_pop("e").alias("var_residual")))
    w = (F.col("hi") - F.col("lo")) / bins
    return per_bin.crossJoin(dw).select(
        "bin", (F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
        F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * w).alias("upper"),
        "n", "mean_residual", "var_residual", "durbin_watson")


def segment_error(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute ETA error of trip predictions per weather condition of the trip."""
    trips = _trips(spark, root).where(F.col("actual_eta").isNotNull()).select("trip_id", "actual_eta", "weather")
    preds = Tables(spark, root).trip_predictions.where(F.col("trip_id").isNotNull()).select("prediction_id", "trip_id", "predicted_eta_mins")
    return (preds.join(trips, "trip_id").groupBy(norm_text("weather").alias("weather"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.avg(F.abs(F.col("predicted_eta_mins") - F.col("actual_eta"))).alias("mae")))


def residual_trend(spark: SparkSession, root: str) -> DataFrame:
    """Weekly mean residual (prediction minus actual) and its least-squares slope per week."""
    t = _eta_rows(spark, root)
    weekly = (t.groupBy(week_start_utc("started_at").alias("week_start"))
              .agg(F.count(F.lit(1)).alias("n_rows"), F.avg(F.col("predicted_eta") - F.col("actual_eta")).alias("mean_residual")))
    first = weekly.agg(F.min("week_start").alias("_w0"))
    numbered = weekly.crossJoin(first).withColumn(
        "_wk", ((F.unix_seconds("week_start") - F.unix_seconds("_w0")) / (7 * 86400)).cast("double"))
    slope = numbered.agg(F.regr_slope("mean_residual", "_wk").alias("slope_per_week"),
                         F.count(F.lit(1)).alias("_weeks"))
    return (numbered.crossJoin(slope)
            .select("week_start", "n_rows", "mean_residual",
                    F.when(F.col("_weeks") >= 2, F.col("slope_per_week")).alias("slope_per_week")))


# Fixed baselines of trip ETA quality: MAE, RMSE, error rate and bias.
TRIP_BASELINES = {"mae": 4.2, "rmse": 6.1, "error_rate": 0.021, "bias": 0.1}


def trip_baseline_compare(spark: SparkSession, root: str, tolerance: float = 10.0, baselines: dict | None = None) -> DataFrame:
    """Trip ETA MAE, RMSE, error rate and bias against fixed baselines, with ok, warning or alert."""
    base = baselines or TRIP_BASELINES
    t = _eta_rows(spark, root)
    e = F.col("predicted_eta") - F.col("actual_eta")
    cur = t.agg(F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"),
                F.avg(F.when(F.abs(e) > tolerance, 1.0).otherwise(0.0)).alias("error_rate"), F.avg(e).alias("bias"))
    rows = cur.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.lit(float(v)).alias("baseline"), F.col(m).alias("current")) for m, v in base.items()])))
    status = (F.when(F.col("metric") == "mae", F.when(F.col("current") > 1.2 * F.col("baseline"), "alert").otherwise("ok"))
              .when(F.abs(F.col("current")) > 2 * F.abs(F.col("baseline")), "alert")
              .when(F.abs(F.col("current")) > 1.2 * F.abs(F.col("baseline")), "warning").otherwise("ok"))
    return rows.withColumn("status", status)


def route_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per region: acceptance, mean ETA error, reroute rate and share of trips that followed the suggested route."""
    trips = _trips(spark, root).where(F.col("completed_at").isNotNull())
    preds = Tables(spark, root).trip_predictions.where(F.col("trip_id").isNotNull())
    single = (preds.groupBy("trip_id").agg(F.count(F.lit(1)).alias("_np"), F.first("predicted_route").alias("_route"))
              .where(F.col("_np") == 1))
    joined = trips.join(single, "trip_id", "left")
    followed = F.when(F.col("actual_route").isNotNull() & F.col("_route").isNotNull(),
                      (F.col("actual_route") == F.col("_route")).cast("double"))
    return joined.groupBy("region").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(F.col("customer_accepted").cast("double")).alias("acceptance_rate"),
        F.avg(F.col("rerouted").cast("double")).alias("reroute_rate"),
        F.avg(F.col("actual_eta") - F.col("predicted_eta")).alias("mean_eta_error"),
        F.avg(followed).alias("route_followed_rate"))


# ---------------------------------------------------------------- audits

def split_overlap(spark: SparkSession, root: str, cutoff: str = CUTOFF) -> DataFrame:
    """Customers with trips both before and from the cutoff, with their distinct trip counts per period."""
    t = _trips(spark, root).select("customer_id", "trip_id", (F.col("started_at") < utc_instant(cutoff)).alias("_train"))
    per = t.groupBy("customer_id").agg(F.count_distinct(F.when(F.col("_train"), F.col("trip_id"))).alias("train_trips"),
                                       F.count_distinct(F.when(~F.col("_train"), F.col("trip_id"))).alias("test_trips"))
    return per.where((F.col("train_trips") > 0) & (F.col("test_trips") > 0))


def leakage_audit(spark: SparkSession, root: str, cutoff: str = CUTOFF) -> DataFrame:
    """Features nearly equal to the target, columns known only after the prediction, and trips across the cut."""
    t = _trips(spark, root)
    feats = ["predicted_eta", "traffic_density", "road_incidents"]
    corr = t.agg(*[F.corr(F.col(f).cast("double"), "actual_eta").alias(f) for f in feats])
    corr_rows = corr.select(F.inline(F.array(*[
        F.struct(F.lit("target_correlation").alias("check"), F.lit(f).alias("subject"), F.col(f).alias("value")) for f in feats])))
    corr_rows = corr_rows.withColumn("flagged", F.coalesce(F.abs("value") > 0.95, F.lit(False)))
    after = t.agg(F.avg(F.when(F.col("completed_at") > F.col("started_at"), 1.0).otherwise(0.0)).alias("value"))
    after = after.select(F.lit("after_prediction").alias("check"), F.lit("completed_at").alias("subject"), "value",
                         (F.col("value") > 0).alias("flagged"))
    before = F.col("started_at") < utc_instant(cutoff)
    shared = (t.groupBy("trip_id").agg(F.max(before.cast("int")).alias("_b"), F.max((~before).cast("int")).alias("_a"))
              .agg(F.count_if((F.col("_b") == 1) & (F.col("_a") == 1)).cast("double").alias("value")))
    shared = shared.select(F.lit("shared_ids").alias("check"), F.lit("trip_id").alias("subject"), "value",
                           (F.col("value") > 0).alias("flagged"))
    return corr_rows.unionByName(after).unionByName(shared)


# ---------------------------------------------------------------- multivariate statistics

def correlation(spark: SparkSession, root: str) -> DataFrame:
    """Sample covariance and Pearson correlation of every ordered pair of trip features."""
    t = _trips(spark, root)
    pairs = [(a, b) for a in TRIP_FEATURES for b in TRIP_FEATURES]
    both = {(a, b): F.col(a).isNotNull() & F.col(b).isNotNull() for a, b in pairs}
    agg = t.agg(*[x for (a, b) in pairs for x in (
        F.count_if(both[(a, b)]).alias(f"n_{a}_{b}"),
        F.covar_samp(F.when(both[(a, b)], F.col(a).cast("double")), F.when(both[(a, b)], F.col(b).cast("double"))).alias(f"c_{a}_{b}"),
        F.corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"r_{a}_{b}"))])
    rows = agg.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), F.col(f"n_{a}_{b}").cast("long").alias("n"),
                 F.col(f"c_{a}_{b}").alias("covariance"), F.col(f"r_{a}_{b}").alias("correlation")) for a, b in pairs])))
    return rows.withColumn("redundant", (F.col("feature_a") != F.col("feature_b")) & F.coalesce(F.abs("correlation") > 0.99, F.lit(False)))


def _moments(df: DataFrame, cols: list[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, means and sample covariance matrix of complete rows: one aggregate, a d x d result."""
    d = len(cols)
    exprs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    exprs += [F.covar_samp(cols[i], cols[j]).alias(f"c{i}_{j}") for i in range(d) for j in range(i, d)]
    row = df.agg(*exprs).first()
    mean = np.array([row[f"m{i}"] or 0.0 for i in range(d)])
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] if row[f"c{i}_{j}"] is not None else np.nan
    return row["n"], mean, cov


def vif(spark: SparkSession, root: str) -> DataFrame:
    """Variance inflation of predicted_eta, traffic_density and road_incidents (diagonal of the inverse correlation)."""
    feats = ["predicted_eta", "traffic_density", "road_incidents"]
    t = _trips(spark, root).select(*[F.col(f).cast("double").alias(f) for f in feats]).dropna()
    _, _, cov = _moments(t, feats)
    sd = np.sqrt(np.diag(cov))
    out = []
    with np.errstate(all="ignore"):
        corr = cov / np.outer(sd, sd)
        for i, f in enumerate(feats):
            others = [j for j in range(len(feats)) if j != i]
            r = corr[np.ix_(others, [i])].ravel()
            rr = corr[np.ix_(others, others)]
            try:
                r2 = float(r @ np.linalg.solve(rr, r))
            except np.linalg.LinAlgError:
                r2 = 1.0
            value = None if (not np.isfinite(r2) or abs(1 - r2) < 1e-12) else 1.0 / (1.0 - r2)
            out.append((f, value, bool(value is not None and value > 10)))
    return spark.createDataFrame(out, "feature string, vif double, problem boolean")


def mahalanobis(spark: SparkSession, root: str) -> DataFrame:
    """Distance of each trip from the centre of its predicted ETA, actual ETA and traffic density."""
    feats = ["predicted_eta", "actual_eta", "traffic_density"]
    t = _trips(spark, root).select("trip_id", *feats).dropna(subset=feats)
    _, mean, cov = _moments(t, feats)
    # Correlations, unlike covariances, show a linear dependence at any scale.
    spread = np.sqrt(np.diag(cov))
    if not np.all(spread > 0) or np.linalg.matrix_rank(cov / np.outer(spread, spread), tol=1e-9) < len(feats):
        return t.select("trip_id", F.lit(None).cast("double").alias("distance"))
    inv = np.linalg.inv(cov)
    centred = [F.col(f) - float(mean[i]) for i, f in enumerate(feats)]
    q = sum(centred[i] * centred[j] * float(inv[i, j]) for i in range(3) for j in range(3))
    return t.select("trip_id", F.sqrt(F.greatest(q, F.lit(0.0))).alias("distance"))


def pca(spark: SparkSession, root: str) -> DataFrame:
    """Principal components of the centred trip features: eigenvalues, explained ratio and loadings."""
    t = _trips(spark, root).select(*[F.col(f).cast("double").alias(f) for f in TRIP_FEATURES]).dropna()
    _, _, cov = _moments(t, TRIP_FEATURES)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    total = float(np.sum(vals))
    rows = []
    for k, idx in enumerate(order, start=1):
        v = vecs[:, idx]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        rows.append((k, float(vals[idx]), float(vals[idx]) / total, *[float(x) for x in v]))
    return spark.createDataFrame(rows, "component int, eigenvalue double, explained_ratio double, "
                                       + ", ".join(f"loading_{f} double" for f in TRIP_FEATURES))


def kernel_density(spark: SparkSession, root: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density of actual ETA on an even grid (Silverman-style bandwidth s n^(-1/5))."""
    vals = _trips(spark, root).where(F.col("actual_eta").isNotNull()).select(F.col("actual_eta").alias("v"))
    stats = vals.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("lo"), F.max("v").alias("hi"))
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), -0.2))
    distinct = vals.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    # Each distinct value adds its kernel to every grid point; partial sums combine map-side.
    spread = (distinct.crossJoin(stats)
              .withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
              .withColumn("x", F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("j") / float(points - 1)))
    kern = F.col("c") * F.exp(-F.pow(F.try_divide(F.col("x") - F.col("v"), F.col("h")), F.lit(2)) / 2) / float(np.sqrt(2 * np.pi))
    dens = spread.groupBy("j", "x", "n", "h").agg(F.sum(kern).alias("_s"))
    ok = (F.col("h") > 0) & (F.col("n") > 1)
    return dens.select(F.col("j").cast("int"), "x", F.when(ok, F.try_divide("_s", F.col("n") * F.col("h"))).alias("density"))


# ---------------------------------------------------------------- cluster statistics (weather as the label)

def _weather_clusters(spark: SparkSession, root: str) -> DataFrame:
    return (_trips(spark, root).where(F.col("traffic_density").isNotNull() & F.col("actual_eta").isNotNull())
            .select("trip_id", norm_text("weather").alias("cluster"), F.col("traffic_density").alias("x"),
                    F.col("actual_eta").alias("y")))


def cluster_summary(spark: SparkSession, root: str) -> DataFrame:
    """Noise share and number of clusters of trips grouped by recorded weather (null weather is noise)."""
    t = _trips(spark, root).select(norm_text("weather").alias("label"))
    agg = t.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label").isNull()).alias("noise_rows"),
                F.count_distinct("label").alias("clusters"))
    return agg.select(F.col("n").cast("long"), F.col("noise_rows").cast("long"),
                      F.when(F.col("n") > 0, F.col("noise_rows") / F.col("n")).alias("noise_share"),
                      F.col("clusters").cast("long"))


def cluster_dispersion(spark: SparkSession, root: str) -> DataFrame:
    """Davies-Bouldin and Calinski-Harabasz indexes of trips grouped by recorded weather."""
    pts = _weather_clusters(spark, root).where(F.col("cluster").isNotNull())
    cent = pts.groupBy("cluster").agg(F.count(F.lit(1)).alias("nk"), F.avg("x").alias("cx"), F.avg("y").alias("cy"))
    overall = pts.agg(F.count(F.lit(1)).alias("N"), F.avg("x").alias("ox"), F.avg("y").alias("oy"))
    within = (pts.join(cent, "cluster")
              .withColumn("d", F.sqrt(F.pow(F.col("x") - F.col("cx"), 2) + F.pow(F.col("y") - F.col("cy"), 2)))
              .groupBy("cluster").agg(F.avg("d").alias("S"), F.sum(F.col("d") * F.col("d")).alias("W")))
    c = cent.join(within, "cluster")
    o = c.select(*[F.col(k).alias(f"{k}_o") for k in ("cluster", "cx", "cy", "S")])
    ratio = ((F.col("S") + F.col("S_o")) /
             F.sqrt(F.pow(F.col("cx") - F.col("cx_o"), 2) + F.pow(F.col("cy") - F.col("cy_o"), 2)))
    db = (c.join(o, F.col("cluster") != F.col("cluster_o")).groupBy("cluster").agg(F.max(ratio).alias("r"))
          .agg(F.avg("r").alias("davies_bouldin")))
    ch = (c.crossJoin(overall)
          .agg(F.first("N").alias("n"), F.count(F.lit(1)).alias("clusters"),
               F.sum(F.col("nk") * (F.pow(F.col("cx") - F.col("ox"), 2) + F.pow(F.col("cy") - F.col("oy"), 2))).alias("B"),
               F.sum("W").alias("Wt")))
    k = F.col("clusters")
    return ch.crossJoin(db).select(
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), k.cast("long").alias("clusters"),
        F.when(k >= 2, F.col("davies_bouldin")).alias("davies_bouldin"),
        F.when(k >= 2, (F.col("B") / (k - 1)) / (F.col("Wt") / (F.col("n") - k))).alias("calinski_harabasz"))


def silhouette(spark: SparkSession, root: str) -> DataFrame:
    """Mean silhouette of trips grouped by recorded weather, by traffic density and ETA; null weather is noise."""
    return mean_silhouette(_weather_clusters(spark, root).where(F.col("cluster").isNotNull()).select("cluster", "x", "y"))


def cluster_agreement(spark: SparkSession, root: str) -> DataFrame:
    """ARI, NMI, homogeneity, completeness and V-measure of assumed against recorded trip weather."""
    trips = _trips(spark, root).select("trip_id", F.coalesce("weather", F.lit("\u0000null")).alias("truth"))
    preds = (Tables(spark, root).trip_predictions.where(F.col("trip_id").isNotNull())
             .select("trip_id", F.coalesce(F.col("features.weather"), F.lit("\u0000null")).alias("pred")))
    cells = preds.join(trips, "trip_id").groupBy("truth", "pred").agg(F.count(F.lit(1)).alias("nij"))
    a = cells.groupBy("truth").agg(F.sum("nij").alias("ai"))
    b = cells.groupBy("pred").agg(F.sum("nij").alias("bj"))
    n = cells.agg(F.sum("nij").alias("n"))

    def comb2(c):
        return c.cast("double") * (c - 1) / 2

    def ent(col_, total):
        p = col_ / total
        return -F.sum(F.when(p > 0, p * F.ln(p)).otherwise(0.0))

    sa = a.crossJoin(n).agg(F.sum(comb2(F.col("ai"))).alias("sa"), ent(F.col("ai"), F.col("n")).alias("ht"))
    sb = b.crossJoin(n).agg(F.sum(comb2(F.col("bj"))).alias("sb"), ent(F.col("bj"), F.col("n")).alias("hp"))
    mi_cells = cells.join(a, "truth").join(b, "pred").crossJoin(n)
    mi = mi_cells.agg(F.sum(comb2(F.col("nij"))).alias("sij"),
                      F.sum((F.col("nij") / F.col("n")) * F.ln(F.col("nij") * F.col("n") / (F.col("ai") * F.col("bj")))).alias("mi"))
    row = n.crossJoin(sa).crossJoin(sb).crossJoin(mi)
    expected = F.col("sa") * F.col("sb") / comb2(F.col("n"))
    max_index = (F.col("sa") + F.col("sb")) / 2
    ari = F.when(max_index == expected, F.lit(1.0)).otherwise((F.col("sij") - expected) / (max_index - expected))
    hom = F.when(F.col("ht") == 0, F.lit(1.0)).otherwise(1 - (F.col("ht") - F.col("mi")) / F.col("ht"))
    com = F.when(F.col("hp") == 0, F.lit(1.0)).otherwise(1 - (F.col("hp") - F.col("mi")) / F.col("hp"))
    v = F.when(hom + com == 0, F.lit(0.0)).otherwise(2 * hom * com / (hom + com))
    nmi = F.when((F.col("ht") == 0) & (F.col("hp") == 0), F.lit(1.0)).otherwise(F.col("mi") / ((F.col("ht") + F.col("hp")) / 2))
    return row.select(F.col("n").cast("long"), ari.alias("ari"), nmi.alias("nmi"), hom.alias("homogeneity"),
                      com.alias("completeness"), v.alias("v_measure"))


# ---------------------------------------------------------------- nested logs

def flatten_trip_logs(spark: SparkSession, root: str) -> DataFrame:
    """Nested trip prediction records flattened into plain columns."""
    p = Tables(spark, root).trip_predictions
    return p.select(
        "prediction_id", "trip_id", "customer_id", "predicted_at",
        F.try_element_at("origin", F.lit(1)).alias("origin_lat"), F.try_element_at("origin", F.lit(2)).alias("origin_lng"),
        F.try_element_at("destination", F.lit(1)).alias("dest_lat"), F.try_element_at("destination", F.lit(2)).alias("dest_lng"),
        F.size("predicted_route").cast("int").alias("route_stops"),
        F.array_join("predicted_route", " → ").alias("route_text"),
        "predicted_eta_mins",
        F.col("features.traffic_density").alias("traffic_density"), F.col("features.time_of_day").alias("time_of_day"),
        F.col("features.weather").alias("weather"), F.col("features.road_incidents").alias("road_incidents"),
        "model_version")


def join_trip_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Each trip prediction with the completed trip it led to; unmatched predictions flagged."""
    trips = _trips(spark, root).select("trip_id", "actual_eta", F.col("weather").alias("weather_actual"),
                                       "customer_accepted", "rerouted", F.lit(True).alias("_m"))
    p = Tables(spark, root).trip_predictions.select("prediction_id", "trip_id", "predicted_eta_mins")
    j = p.join(trips, "trip_id", "left")
    return j.select("prediction_id", "trip_id", "predicted_eta_mins", F.coalesce("_m", F.lit(False)).alias("matched"),
                    "actual_eta", "weather_actual", "customer_accepted", "rerouted",
                    (F.col("actual_eta") - F.col("predicted_eta_mins")).alias("eta_error"))


def nearest_neighbours(spark: SparkSession, root: str, k: int = 5, metric: str = "euclidean") -> DataFrame:
    """For every trip prediction, the k other predictions whose origin points are nearest."""
    from tessel.operators.neighbours import knn

    p = Tables(spark, root).trip_predictions.select(
        "prediction_id", F.try_element_at("origin", F.lit(1)).alias("lat"), F.try_element_at("origin", F.lit(2)).alias("lng"))
    pts = p.dropna(subset=["lat", "lng"])
    return knn(pts, "prediction_id", ["lat", "lng"], k, metric).select(
        "prediction_id", "rank", "neighbour_id", "distance")


def density_cluster(spark: SparkSession, root: str, min_cluster_size: int = 15, eps: float | None = None) -> DataFrame:
    """Density-based clusters of at least 15 trips on standardised (traffic density, actual ETA); noise is -1.

    Without an explicit eps, the radius is the one within which a point of
    average density expects twice min_cluster_size neighbours, over the central
    98% span of each standardised feature.
    """
    import math

    from tessel.operators.density import dbscan

    cols = ["traffic_density", "actual_eta"]
    t = _trips(spark, root).select("trip_id", *[F.col(c).cast("double").alias(c) for c in cols]).dropna()
    stats = t.agg(F.count(F.lit(1)).alias("n"),
                  *[x for c in cols for x in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))]).first()
    z = t.select(F.col("trip_id").alias("id"),
                 *[((F.col(c) - stats[f"m_{c}"]) / (stats[f"s_{c}"] or 1.0)).alias(c) for c in cols])
    if eps is None:
        spans = z.agg(*[F.percentile_approx(c, [0.01, 0.99], 10000).alias(c) for c in cols]).first()
        area = math.prod(max(spans[c][1] - spans[c][0], 1e-9) for c in cols)
        density = max(stats["n"], 1) / area
        eps = math.sqrt(2 * min_cluster_size / (math.pi * density))
    out = dbscan(z, cols, eps, min_points=min_cluster_size, min_cluster_size=min_cluster_size)
    return out.select(F.col("id").alias("trip_id"), "cluster")


# ---------------------------------------------------------------- customers and conditions

def dissatisfaction_signals(spark: SparkSession, root: str) -> DataFrame:
    """Suggestions ignored, trips rerouted and change of use per customer and month, months without trips included."""
    trips = _trips(spark, root).select("customer_id", "customer_accepted", "rerouted",
                                       F.trunc(utc_date("started_at"), "month").alias("_from"))
    counts = trips.groupBy("customer_id", "_from").agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(~F.col("customer_accepted")).alias("ignored"),
        F.count_if("rerouted").alias("rerouted"), F.count("customer_accepted").alias("answered"))
    last = trips.agg(F.max("_from").alias("_last"))
    following = F.lead("_from").over(Window.partitionBy("customer_id").orderBy("_from"))
    months = counts.crossJoin(last).withColumn("_to", F.coalesce(F.add_months(following, -1), F.col("_last"))).withColumn(
        "month", F.explode(F.sequence("_from", "_to", F.expr("INTERVAL 1 MONTH"))))
    active = F.col("month") == F.col("_from")
    filled = months.select("customer_id", "month", *[F.when(active, F.col(c)).otherwise(0).alias(c)
                                                     for c in ("trips", "ignored", "rerouted", "answered")])
    before = F.lag("trips").over(Window.partitionBy("customer_id").orderBy("month"))
    return filled.select("customer_id", "month", "trips", "ignored", "rerouted", safe_div("ignored", "answered").alias("ignored_share"),
                         (F.col("trips") - before).alias("trips_change"))


# Mean absolute error in minutes that the trip model had when it was released.
BASELINE_MAE = 4.2


def label_coverage(spark: SparkSession, root: str, recent_from: str = CUTOFF, baseline_mae: float = BASELINE_MAE,
                   degradation: float = 1.2, min_fresh_labels: int = 100) -> DataFrame:
    """Per served condition, its share before and since ``recent_from``, the recent error, and whether outcomes suffice to retrain.

    A condition is a feature with one of its values; traffic density counts in tenths.
    """
    served = F.col("features")
    conditions = F.inline(F.array(*[F.struct(F.lit(name).alias("feature"), value.alias("value")) for name, value in (
        ("weather", norm_text(served["weather"])), ("time_of_day", norm_text(served["time_of_day"])),
        ("road_incidents", served["road_incidents"].cast("string")),
        ("traffic_density", F.floor(nan_to_null(served["traffic_density"]) * 10).cast("string")))]))
    predictions = Tables(spark, root).trip_predictions
    recent = F.col("predicted_at") >= utc_instant(recent_from)
    outcomes = _trips(spark, root).where((F.col("actual_eta") > 0) & ~F.isnan("actual_eta")).select("trip_id", "actual_eta")
    # Predictions without a trip stay out of the join, where their null ids would meet in one task.
    errors = (predictions.where(recent).join(outcomes, "trip_id")
              .select(F.lit(0).alias("old"), F.lit(0).alias("new"), F.abs(F.col("predicted_eta_mins") - F.col("actual_eta")).alias("error"), conditions))
    seen = predictions.select((~recent).cast("int").alias("old"), recent.cast("int").alias("new"), F.lit(None).cast("double").alias("error"), conditions)
    totals = predictions.agg(F.count_if(~recent).alias("_old"), F.count_if(recent).alias("_new"))
    mae, fresh = F.col("recent_mae"), F.col("fresh_labels")
    return (seen.unionByName(errors).groupBy("feature", "value")
            .agg(F.sum("old").alias("old"), F.sum("new").alias("new"), F.count("error").alias("fresh_labels"), F.avg("error").alias("recent_mae"))
            .crossJoin(totals)
            .select("feature", "value", safe_div("old", "_old").alias("reference_share"), safe_div("new", "_new").alias("recent_share"),
                    "fresh_labels", "recent_mae", F.when(mae.isNull() | (mae <= degradation * baseline_mae), "monitor")
                    .when(fresh >= min_fresh_labels, "retrain").otherwise("collect_data").alias("action")))
