"""Live error of trip arrival predictions, from two joined streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.functions.columns import nan_to_null, utc_date
from tessel.plans.trips import BASELINE_MAE
from tessel.session import run_dir
from tessel.sources.tables import read_table
from tessel.streaming.events import run_available


def prediction_outcomes(predictions: DataFrame, trips: DataFrame, lateness: str | None = None) -> DataFrame:
    """Predictions paired with their trip if it was completed within 24 hours.

    Rows may arrive in any order on either side. Without ``lateness`` each side
    waits for its partner for ever; with it, the state of rows older than that
    is dropped, and so are partners that arrive later still.
    """
    made = predictions.where(F.col("trip_id").isNotNull()).select("prediction_id", "trip_id", "predicted_at", "predicted_eta_mins")
    done = (trips.select(F.col("trip_id").alias("_trip"), "completed_at", nan_to_null("actual_eta").alias("actual_eta"))
            .where(F.col("completed_at").isNotNull() & F.col("actual_eta").isNotNull()))
    if lateness:
        made, done = made.withWatermark("predicted_at", lateness), done.withWatermark("completed_at", lateness)
    in_time = (F.col("completed_at") >= F.col("predicted_at")) & (F.col("completed_at") <= F.col("predicted_at") + F.expr("INTERVAL 24 HOURS"))
    return made.join(done, (F.col("trip_id") == F.col("_trip")) & in_time).select(
        "prediction_id", "completed_at", "predicted_eta_mins", "actual_eta")


def stream_live_error(spark: SparkSession, root: str, baseline_mae: float = BASELINE_MAE, degradation: float = 1.2,
                      lateness: str | None = None, out: str | None = None) -> DataFrame:
    """Daily error of arrival predictions, with an alert where it exceeds the baseline by a fifth.

    Pairs are appended to ``out``, where a later call goes on after the last one.
    """
    out = out or run_dir(spark, "live_error")
    predictions, trips = (spark.readStream.schema(read_table(spark, root, name).schema).parquet(f"{root}/{name}.parquet*")
                          for name in ("trip_predictions", "trips"))
    pairs = prediction_outcomes(predictions, trips, lateness)
    run_available(pairs, f"{out}/pairs", f"{out}/checkpoint")
    # A trip delivered twice makes equal pairs.
    once = spark.read.schema(pairs.schema).parquet(f"{out}/pairs").dropDuplicates(["prediction_id"])
    off = F.col("predicted_eta_mins") - F.col("actual_eta")
    return (once.groupBy(utc_date("completed_at").alias("completed_date"))
            .agg(F.count(F.lit(1)).alias("n_pairs"), F.avg(F.abs(off)).alias("mae"), F.avg(off).alias("bias"))
            .withColumn("alert", F.col("mae") > degradation * baseline_mae))
