"""The arrival-time model learned from the prediction log."""

from pyspark.sql import functions as F

from tessel.plans import arrival_model
from tessel.sources.sinks import overwrite_table


def test_model_beats_the_logged_estimate_and_never_sees_test_outcomes(spark, root, tmp_path):
    tables = tmp_path / "tables"
    tables.mkdir()
    (tables / "trip_predictions.parquet").symlink_to(f"{root}/trip_predictions.parquet")
    (tables / "trips.parquet").symlink_to(f"{root}/trips.parquet")
    found = overwrite_table(arrival_model.trip_eta_train(spark, str(tables), f"{tmp_path}/model"), f"{tmp_path}/found")
    log = spark.read.parquet(f"{root}/trip_predictions.parquet")
    assert found.count() == log.count() and found.where("model_eta is null").count() == 0
    error = lambda c: F.avg(F.abs(F.col(c) - F.col("actual_eta"))).alias(c)
    test = found.where("split = 'test'").agg(error("model_eta"), error("logged_eta"), F.count("*").alias("n")).first()
    assert test.n > 100 and test.model_eta <= 0.8 * test.logged_eta

    # Other outcomes of the test trips leave every estimate as it is.
    late = found.where("split = 'test'").select("prediction_id").join(log, "prediction_id").select("trip_id").distinct().withColumn("late", F.lit(True))
    early = found.where("split in ('train', 'validation')").select("prediction_id").join(log, "prediction_id").select("trip_id").distinct()
    changed = spark.read.parquet(f"{root}/trips.parquet").join(late.join(early, "trip_id", "left_anti"), "trip_id", "left")
    changed = changed.withColumn("actual_eta", F.when(F.col("late"), F.col("actual_eta") * 3).otherwise(F.col("actual_eta"))).drop("late")
    (tables / "trips.parquet").unlink()
    changed.write.parquet(f"{tables}/trips.parquet")
    again = arrival_model.trip_eta_train(spark, str(tables))
    assert again.join(found.select("prediction_id", F.col("model_eta").alias("before")), "prediction_id").where("abs(model_eta - before) > 1e-9").isEmpty()


def test_without_outcomes_the_logged_estimate_stays(spark, small_root, tmp_path):
    spark.read.parquet(f"{small_root}/trip_predictions.parquet").write.parquet(f"{tmp_path}/trip_predictions.parquet")
    spark.read.parquet(f"{small_root}/trips.parquet").limit(0).write.parquet(f"{tmp_path}/trips.parquet")
    assert arrival_model.trip_eta_train(spark, str(tmp_path)).where("model_eta != logged_eta or split != 'unlabelled'").isEmpty()
