"""Laws and brute-force checks of the jobs on the sf0.01 tables and on small rows built here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessel.plans import feature_store, flight_quality, fraud_stats, trips
from tessel.sources.tables import read_table, transactions_once
from tessel.streaming import events


def test_stratified_split_exact_per_class(spark, root):
    out = fraud_stats.stratified_split(spark, root)
    got = {(r["is_fraud"], r["split"]): r["count"] for r in out.groupBy("is_fraud", "split").count().collect()}
    txns = transactions_once(read_table(spark, root, "transactions"))
    for r in txns.groupBy("is_fraud").count().collect():
        assert got.get((r["is_fraud"], "test"), 0) == math.floor(0.2 * r["count"] + 0.5)
    assert out.count() == out.select("txn_id").distinct().count() == txns.count()


def test_sample_scan_superset_and_repeats(spark, root):
    small = {r["txn_id"] for r in fraud_stats.sample_scan(spark, root, 0.1).select("txn_id").collect()}
    large = {r["txn_id"] for r in fraud_stats.sample_scan(spark, root, 0.3).select("txn_id").collect()}
    assert small <= large
    n = read_table(spark, root, "transactions").select("txn_id").distinct().count()
    assert abs(len(small) - 0.1 * n) <= 4 * math.sqrt(0.09 * n)


def test_time_split_orders_and_partitions(spark, root):
    out = flight_quality.time_split(spark, root).toPandas()
    n = len(out)
    assert out["flight_id"].is_unique
    counts = out["split"].value_counts()
    assert counts["train"] == math.floor(0.7 * n) and counts["validation"] == math.floor(0.85 * n) - math.floor(0.7 * n)
    assert out[out.split == "train"].departure_time.max() <= out[out.split != "train"].departure_time.min()


def test_target_encoding_formula(spark, root):
    enc = fraud_stats.target_encode(spark, root).toPandas().set_index("txn_id")
    t = transactions_once(read_table(spark, root, "transactions")).toPandas()
    fit = t[t.txn_time < "2024-10-01"]
    prior = fit.is_fraud.mean()
    stats = fit.dropna(subset=["city"]).groupby("city").is_fraud.agg(["count", "mean"])
    for txn_id, city in t[["txn_id", "city"]].head(300).itertuples(index=False):
        if city in stats.index:
            n, m = stats.loc[city]
            w = 1 / (1 + math.exp(-(n - 1) / 10))
            want = w * m + (1 - w) * prior
        else:
            want = prior
        assert math.isclose(enc.loc[txn_id, "city_encoded"], want, rel_tol=1e-9)


def test_yeo_johnson_lambda_maximises_likelihood(spark, root):
    out = fraud_stats.yeo_johnson(spark, root).first()
    t = transactions_once(read_table(spark, root, "transactions")).toPandas()
    x = t[t.txn_time < "2024-10-01"].amount.dropna().to_numpy()

    def loglik(lam):
        pos = x >= 0
        y = np.empty_like(x)
        y[pos] = np.log1p(x[pos]) if abs(lam) < 1e-12 else ((x[pos] + 1) ** lam - 1) / lam
        y[~pos] = -np.log1p(-x[~pos]) if abs(lam - 2) < 1e-12 else -((1 - x[~pos]) ** (2 - lam) - 1) / (2 - lam)
        return -len(x) / 2 * np.log(y.var()) + (lam - 1) * np.sum(np.sign(x) * np.log1p(np.abs(x)))

    best = out["lambda_amount"]
    grid = np.linspace(best - 0.5, best + 0.5, 201)
    assert loglik(best) >= max(loglik(g) for g in grid) - 1e-6


def test_point_in_time_never_uses_the_future(spark, root):
    out = feature_store.point_in_time_features(spark, root)
    assert out.where(F.col("traffic_event_time") > F.col("started_at")).count() == 0
    assert out.where(F.col("weather_event_time") > F.col("started_at")).count() == 0
    assert out.count() == read_table(spark, root, "trips").select("trip_id").distinct().count()


def test_stream_records_equal_batch(spark, root):
    streamed = events.stream_route_events(spark, root)
    ev = read_table(spark, root, "feature_events")
    batch = ev.where(F.col("event_type").isin("traffic_update", "weather_update") & F.col("region").isNotNull())
    assert streamed.count() == batch.select("event_id").distinct().count()


def test_rank_routes_statuses_and_order(spark, root):
    from tessel.plans import flights
    out = flights.rank_routes_batch(spark, root).toPandas()
    assert set(out.status) <= {"ok", "invalid", "no_airport_features", "no_routes"}
    failed = out[out.status != "ok"]
    assert failed.request_id.is_unique and failed["rank"].isna().all()
    ok = out[out.status == "ok"].sort_values(["request_id", "rank"])
    assert (ok.groupby("request_id")["rank"].max() <= 3).all()
    assert (ok.groupby("request_id").congestion_score.apply(lambda s: s.is_monotonic_increasing)).all()


def test_quality_gate_counts_rules(spark, root):
    rep = {r["rule"]: r for r in feature_store.quality_gate(spark, root, "2024-06-15 00:00:00").collect()}
    assert set(rep) == {"no_null_key_features", "eta_positive", "density_in_range", "no_future_timestamps", "minimum_sample_size"}
    assert len({r["batch_passed"] for r in rep.values()}) == 1


@pytest.mark.parametrize("name", ["regression_metrics", "correlation", "pca"])
def test_trip_statistics_against_numpy(spark, root, name):
    t = read_table(spark, root, "trips").dropDuplicates(["trip_id"]).toPandas()
    out = getattr(trips, name)(spark, root).toPandas()
    if name == "regression_metrics":
        rows = t.dropna(subset=["actual_eta", "predicted_eta"])
        for region, g in rows.groupby("region"):
            r = out[out.region == region].iloc[0]
            assert math.isclose(r.mae, np.mean(np.abs(g.actual_eta - g.predicted_eta)), rel_tol=1e-9)
    elif name == "correlation":
        r = out[(out.feature_a == "actual_eta") & (out.feature_b == "predicted_eta")].iloc[0]
        both = t[["actual_eta", "predicted_eta"]].dropna()
        assert math.isclose(r.correlation, both.corr().iloc[0, 1], rel_tol=1e-9)
    else:
        rows = t[trips.TRIP_FEATURES].dropna().astype(float)
        vals = np.sort(np.linalg.eigvalsh(np.cov(rows.to_numpy().T)))[::-1]
        assert np.allclose(out.sort_values("component").eigenvalue.to_numpy(), vals, rtol=1e-6)
        assert math.isclose(out.explained_ratio.sum(), 1.0, rel_tol=1e-9)


def test_latest_features_stream_equals_batch(spark, root):
    got = {r["feature_key"]: r for r in events.stream_latest_features(spark, root).collect()}
    ev = read_table(spark, root, "feature_events").dropDuplicates(["event_id"]).toPandas()
    as_of = ev.arrival_time.max()
    kept = ev[ev.event_type.isin(["traffic_update", "weather_update"]) & ev.region.notna()].copy()
    kept["key"] = kept.event_type.map({"traffic_update": "traffic:", "weather_update": "weather:"}) + kept.region
    latest = kept.sort_values(["event_time", "event_id"]).groupby("key").tail(1).set_index("key")
    assert set(got) == set(latest.index)
    for key, row in latest.iterrows():
        ttl = 300 if row.event_type == "traffic_update" else 600
        assert got[key]["event_id"] == row.event_id
        assert got[key]["is_live"] == (row.event_time + np.timedelta64(ttl, "s") > as_of)


def test_stream_restart_neither_loses_nor_repeats(spark, root):
    import tempfile
    out = tempfile.mkdtemp(prefix="stream-restart-")
    first = events.stream_route_events(spark, root, out=out).count()
    again = events.stream_route_events(spark, root, out=out).count()
    assert first == again > 0
