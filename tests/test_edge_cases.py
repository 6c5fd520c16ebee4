"""Inputs at the edges of what the jobs accept; all rows are made up for the tests."""

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tessel.operators.metrics import threshold_sweep
from tessel.operators.transforms import category_bins
from tessel.plans import fraud_stats, trips
from tessel.sources.tables import read_table
from tessel.streaming import events


def test_a_file_that_lands_late_loses_no_event(spark, root, tmp_path):
    rows = pq.read_table(os.path.join(root, "feature_events.parquet")).sort_by("arrival_time")
    landed, out = tmp_path / "tables" / "feature_events.parquet", str(tmp_path / "out")
    landed.mkdir(parents=True)
    half = rows.num_rows // 2
    pq.write_table(rows.slice(half), landed / "newer.parquet")
    events.stream_route_events(spark, str(tmp_path / "tables"), out=out)
    pq.write_table(rows.slice(0, half), landed / "older.parquet")
    found = events.stream_route_events(spark, str(tmp_path / "tables"), out=out)
    kept = spark.read.parquet(str(landed)).where("event_type in ('traffic_update', 'weather_update') and region is not null")
    assert found.count() == found.select("event_id").distinct().count() == kept.select("event_id").distinct().count()


GOOD = {"flight_number": "QX12", "origin": "QHB", "destination": "ABC", "departure_time": "2024-05-01T10:00:00", "aircraft_type": "A20"}


def table_folder(source, target, name, change):
    """A copy of a table folder with one table changed."""
    target.mkdir()
    for f in os.listdir(source):
        os.symlink(os.path.join(source, f), target / f)
    table = pq.read_table(os.path.join(source, f"{name}.parquet")).to_pandas()
    os.unlink(target / f"{name}.parquet")
    pq.write_table(pa.Table.from_pandas(change(table), preserve_index=False), target / f"{name}.parquet", coerce_timestamps="us")
    return str(target)


def test_constant_trips_have_null_density_and_distance(spark, small_root, tmp_path):
    root = table_folder(small_root, tmp_path / "t", "trips", lambda t: t.assign(actual_eta=5.0))
    assert {r.density for r in trips.kernel_density(spark, root).collect()} == {None}
    root = table_folder(small_root, tmp_path / "u", "trips", lambda t: t.assign(actual_eta=2 * t.predicted_eta))
    assert {r.distance for r in trips.mahalanobis(spark, root).collect()} == {None}


def test_statistics_without_legitimate_or_fraud_rows(spark, small_root, tmp_path):
    one_sided = lambda t: t.assign(is_fraud=(t.merchant_type == "atm").astype("int32"))
    found = fraud_stats.information_measures(spark, table_folder(small_root, tmp_path / "t", "transactions", one_sided))
    assert {r.measure: r.value for r in found.collect()}["kl_fraud_vs_legit"] is None
    none = table_folder(small_root, tmp_path / "u", "transactions", lambda t: t.assign(is_fraud=np.int32(0)))
    assert fraud_stats.two_sample_tests(spark, none).first().t_stat is None


def test_threshold_sweep_counts_scores_above_each_threshold(spark):
    rows = spark.createDataFrame([(1, 0.9), (0, 0.5), (1, 0.5), (0, 0.1)], "y int, p double")
    found = {r.threshold: (r.precision, r.recall) for r in threshold_sweep(rows, [0.5, 0.0, 0.95]).collect()}
    assert found[0.5] == (1.0, 0.5) and found[0.0] == (0.5, 1.0) and found[0.95][1] == 0.0


def test_bins_follow_the_widest_category(spark):
    assert category_bins(spark.range(200).select(F.col("id").cast("string").alias("city")), ["city"]) == 202
