"""Laws, quality limits and direct recomputation of statistics, models and stream results."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tessel.plans import feature_store, flight_quality, fraud_stats, trips
from tessel.sources.tables import clean_flights, read_table, transactions_once, trips_distinct
from tessel.streaming import events


@pytest.fixture(scope="module")
def transactions(spark, root):
    return transactions_once(read_table(spark, root, "transactions")).toPandas()


@pytest.fixture(scope="module")
def trip_rows(spark, root):
    return trips_distinct(read_table(spark, root, "trips")).toPandas()


def auc(label, score):
    ranks = pd.Series(np.asarray(score)).rank()
    positive = np.asarray(label) == 1
    n1, n0 = positive.sum(), (~positive).sum()
    return (ranks[positive].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_vif_and_mahalanobis_against_numpy(spark, root, trip_rows):
    names = ["predicted_eta", "traffic_density", "road_incidents"]
    want = np.diag(np.linalg.inv(trip_rows[names].dropna().astype(float).corr()))
    found = {r.feature: r.vif for r in trips.vif(spark, root).collect()}
    assert np.allclose([found[n] for n in names], want)

    x = trip_rows.set_index("trip_id")[["predicted_eta", "actual_eta", "traffic_density"]].dropna()
    centred = x - x.mean()
    want = np.sqrt(np.einsum("ij,jk,ik->i", centred, np.linalg.inv(x.cov()), centred))
    found = trips.mahalanobis(spark, root).toPandas().set_index("trip_id").distance
    assert len(found) == len(x) and np.allclose(found[x.index], want)


def test_two_sample_statistics_against_ranks(spark, root, transactions):
    rows = transactions.dropna(subset=["amount"])
    one, zero = (rows.amount[rows.is_fraud == i] for i in (1, 0))
    found = fraud_stats.two_sample_tests(spark, root).first()
    error = math.sqrt(one.var() / len(one) + zero.var() / len(zero))
    assert (found.n1, found.n0) == (len(one), len(zero))
    assert math.isclose(found.t_stat, (one.mean() - zero.mean()) / error, rel_tol=1e-9)
    assert math.isclose(found.u_stat, rows.amount.rank()[one.index].sum() - len(one) * (len(one) + 1) / 2, rel_tol=1e-9)
    assert found.ci_low < found.mean_diff < found.ci_high and 0 <= found.u_p <= 1


def test_flight_category_drift_and_pretrain_checks(spark, root):
    flights = clean_flights(read_table(spark, root, "flights")).toPandas()
    late = flights.departure_time >= "2024-07-01"
    found = {r.feature: r for r in flight_quality.chi_square_drift(spark, root).collect()}
    base, now = flights.origin[~late].value_counts(), flights.origin[late].value_counts()
    seen = now.reindex(base.index).fillna(0)
    expected = base / base.sum() * seen.sum()
    assert math.isclose(found["origin"].chi2_statistic, ((seen - expected) ** 2 / expected).sum(), rel_tol=1e-9)
    assert found["origin"].unseen_categories == len(set(now.index) - set(base.index))

    checks = flight_quality.pretrain_checks(spark, root).toPandas()
    value = {(r.check, r.subject): r.value for r in checks.itertuples()}
    assert all(value["null_count", c] == flights[c].isna().sum() for c in flights.columns)
    assert sum(v for (check, _), v in value.items() if check == "delay_histogram") == flights.actual_delay_mins.notna().sum()
    routes = flights.dropna(subset=["via_airport"]).groupby(["origin", "via_airport", "destination"]).size()
    assert {s: v for (check, s), v in value.items() if check == "small_route"} == {
        "-".join(k): n for k, n in routes.items() if n < 100}


def test_a_good_day_of_trips_is_appended_and_a_bad_one_is_not(spark, root, tmp_path):
    # Trips of the table moved into one day, so that the batch is large enough.
    day = F.timestamp_seconds(F.unix_timestamp(F.lit("2024-05-02 06:00:00")))
    good = (trips_distinct(read_table(spark, root, "trips")).dropna(subset=["traffic_density", "actual_eta", "weather", "actual_route"])
            .where("actual_eta > 0 and traffic_density between 0 and 1")
            .withColumns({"started_at": day, "completed_at": day}))
    group = str(tmp_path / "group")
    first = feature_store.ingest_trips(good, "2024-05-03 00:00:00", "v1", group)
    assert first.count() == good.count() >= 100 and spark.read.parquet(group).count() == good.count()
    bad = good.withColumn("actual_eta", F.when(F.col("traffic_density") < 0.5, F.col("actual_eta")))
    assert feature_store.ingest_trips(bad, "2024-05-03 00:00:00", "v2", group).count() == 0
    assert {r.version for r in spark.read.parquet(group).select("version").distinct().collect()} == {"v1"}


@pytest.fixture(scope="module")
def traffic(spark, root):
    values = feature_store.parsed_events(read_table(spark, root, "feature_events")).where("event_type = 'traffic_update'")
    return values.toPandas()


def test_streamed_hourly_totals(spark, root, traffic):
    rows = traffic.dropna(subset=["region", "incidents"])
    totals = rows.groupby(["region", rows.event_time.dt.floor("h")]).incidents.sum()
    found = events.stream_hourly_spikes(spark, root).toPandas().set_index(["region", "window_start"])
    late = totals[totals.index.get_level_values(1) >= "2024-02-01"]
    assert len(found) == len(late) and (found.total_incidents[late.index] == late).all()
    early = totals[totals.index.get_level_values(1) < "2024-02-01"].groupby("region")
    limit = (early.mean() + 3 * early.std(ddof=0)).reindex(found.index.get_level_values(0)).to_numpy()
    assert (found.is_spike.to_numpy() == (found.total_incidents.to_numpy() > limit)).all()


def test_drift_windows_are_written_once_the_watermark_passes(spark, root, traffic, tmp_path):
    out = str(tmp_path / "drift")
    found = events.stream_sliding_drift(spark, root, out=out).toPandas().set_index("window_start").sort_index()
    values = traffic.dropna(subset=["density"])
    base, live = values.density[values.event_time < "2024-02-01"], values[values.event_time >= "2024-02-01"]
    share = lambda x: np.maximum(np.histogram(x, 10, (base.min(), base.max()))[0] / len(x), 0.0001)
    for start, row in found.iterrows():
        inside = live.density[(live.event_time >= start) & (live.event_time < start + pd.Timedelta(days=7))]
        r, p = np.where(share(base) > 0, share(base), 0.0001), share(inside)
        assert row.n_rows == len(inside) and math.isclose(row.psi, ((p - r) * np.log(p / r)).sum(), rel_tol=1e-6, abs_tol=1e-9)
    days = pd.date_range(live.event_time.min().floor("D") - pd.Timedelta(days=6), live.event_time.max().floor("D"))
    assert set(found.index) <= set(days) and found.n_rows.sum() == 7 * len(live)

    closed = spark.read.parquet(f"{out}/windows").toPandas()
    passed = found.index[found.window_end <= live.event_time.max() - pd.Timedelta(hours=12)]
    assert len(passed) and closed.window_start.is_unique and set(closed.window_start) == set(passed)
