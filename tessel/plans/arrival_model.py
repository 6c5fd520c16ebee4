"""A trip arrival-time model learned from what the service logged with each prediction.

The log holds the features and the estimate of every prediction; the trips hold
what came of them. Boosted trees learn the real duration from the logged values
alone, so that the saved model can score any later log row.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.functions.columns import haversine_km, nan_to_null, norm_text, utc_hour
from tessel.operators.boosted import fit_trees, tree_inputs
from tessel.plans.congestion_model import time_split
from tessel.session import run_dir
from tessel.sources.sinks import overwrite_table
from tessel.sources.tables import Tables, trips_distinct

# Mean and median fits; the one with the lower error on validation rows is kept.
LOSSES = ("squared", "absolute")


def logged_inputs() -> tuple[dict[str, Column], dict[str, Column]]:
    """Categories and numbers of a log row that the model may use."""
    place = lambda at: (F.col(at)[0], F.col(at)[1])
    return ({"weather": norm_text("features.weather"), "time_of_day": norm_text("features.time_of_day")},
            {"estimate": F.col("predicted_eta_mins"), "traffic_density": F.col("features.traffic_density"),
             "road_incidents": F.col("features.road_incidents"), "hour": utc_hour("predicted_at"), "weekday": F.dayofweek("predicted_at"),
             "day": F.dayofyear("predicted_at"), "distance_km": haversine_km(*place("origin"), *place("destination")), "waypoints": F.size("predicted_route")})


def labelled_predictions(predictions: DataFrame, trips: DataFrame) -> DataFrame:
    """Every prediction with its model inputs, the duration of its trip and its place in the time split."""
    taken = trips.select("trip_id", nan_to_null("actual_eta").alias("actual_eta")).where("actual_eta > 0")
    rows = predictions.select("prediction_id", "trip_id", "predicted_at", *tree_inputs(*logged_inputs()), F.col("predicted_eta_mins").alias("_logged"))
    rows = rows.join(taken, "trip_id", "left").drop("trip_id")
    known = time_split(rows.where("actual_eta is not null"), "predicted_at", "prediction_id")
    return known.unionByName(rows.where("actual_eta is null").withColumn("split", F.lit("unlabelled")))


def mean_error(model: PipelineModel, rows: DataFrame) -> float | None:
    return model.transform(rows).agg(F.avg(F.abs(F.col("prediction") - F.col("actual_eta")))).first()[0]


def trip_eta_train(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Learn trip durations from the prediction log and estimate every logged prediction anew.

    The transforms and the trees with the least validation error are saved
    together at ``model_path``. Without a labelled trip, the logged estimate stays.
    """
    work = run_dir(spark, "arrival_model")
    tables = Tables(spark, root)
    rows = overwrite_table(labelled_predictions(tables.trip_predictions, trips_distinct(tables.trips)), f"{work}/rows")
    columns = ["prediction_id", "split", "actual_eta", F.col("_logged").alias("logged_eta")]
    if rows.where("split = 'train'").isEmpty():
        return rows.select(*columns, F.coalesce("_logged", F.lit(0.0)).alias("model_eta"))
    fitted = [fit_trees(rows, *map(list, logged_inputs()), "actual_eta", loss) for loss in LOSSES]
    errors = [mean_error(model, rows.where("split = 'validation'")) or 0.0 for model in fitted]
    best = fitted[errors.index(min(errors))]
    best.write().save(model_path or f"{work}/model")
    return PipelineModel.load(model_path or f"{work}/model").transform(rows).select(*columns, F.col("prediction").alias("model_eta"))
