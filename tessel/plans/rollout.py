"""Monthly retraining of the route congestion model, replayed with the version that was live each month.

Every month a candidate learns from the flights of the days before. It is saved
as a version of its own, and takes over only if it is better than the live
version on the newest of those flights. The month is then scored with whatever
version is live, read back from the registry, so each month builds on the
decision of the one before.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.operators import flight_features as ff
from tessel.operators.boosted import fit_trees, tree_inputs
from tessel.plans.congestion_model import MAX_RMSE, MIN_R2, holdout_metrics, load_version, time_split
from tessel.plans.flights import congestion_score, flight_history_features
from tessel.session import run_dir
from tessel.sources.sinks import overwrite_table
from tessel.sources.tables import Tables, clean_flights

CATEGORICAL = ["origin", "destination", "via_airport", "time_bucket", "aircraft_type", "airline_code"]
HISTORY = ["origin_flights", "origin_avg_delay", "origin_cancellation_rate", "route_flights", "route_avg_delay", "route_on_time_rate"]
NUMERICAL = [*HISTORY, "hour", "weekday", "month", "is_weekend"]
MONTHS = [date(2024, m, 1) for m in range(7, 13)]
WINDOW_DAYS = 180


def known_before_departure(spark: SparkSession, root: str) -> DataFrame:
    """Every flight with a congestion score, described only by what was known when its day began."""
    flights = clean_flights(Tables(spark, root).flights, ["flight_number", "origin", "destination", "via_airport", "departure_time", "aircraft_type"])
    described = flights.select("flight_id", "origin", "destination", "via_airport", F.upper(F.trim("aircraft_type")).alias("aircraft_type"),
                               F.substring(F.upper(F.trim("flight_number")), 1, 2).alias("airline_code"), "departure_time", *ff.calendar_columns("departure_time"))
    history = flight_history_features(spark, root).select("flight_id", *HISTORY)
    rows = (described.join(history, "flight_id").join(congestion_score(spark, root).select("flight_id", "congestion_score"), "flight_id"))
    inputs = tree_inputs({c: F.col(c) for c in CATEGORICAL}, {c: F.col(c) for c in NUMERICAL})
    return rows.select("flight_id", "departure_time", *inputs, "congestion_score")


def is_promoted(candidate: dict | None, live: dict | None) -> bool:
    """A first version must pass the holdout gate, a later one must beat the live version."""
    if candidate is None:
        return False
    return candidate["rmse"] < live["rmse"] if live else candidate["rmse"] < MAX_RMSE and candidate["r2"] > MIN_R2


def roll_out(rows: DataFrame, registry: str, months: list[date] = MONTHS, window_days: int = WINDOW_DAYS,
             categorical: list[str] = CATEGORICAL, numerical: list[str] = NUMERICAL) -> DataFrame:
    """Replay the months in order over written rows with ``flight_id``, ``departure_time``, the inputs and ``congestion_score``.

    ``registry`` gets each month's candidate under ``models`` and a row for each
    promotion in ``live``. One row per month comes back: the candidate's and the
    live version's error on the test rows, the decision, and the error of the
    version then live on the month's flights.
    """
    spark = rows.sparkSession
    departed, out, live = F.col("departure_time"), [], None
    for month in months:
        following = (month + timedelta(days=31)).replace(day=1)
        between = lambda first, end: rows.where((departed >= F.lit(first).cast("timestamp_ntz")) & (departed < F.lit(end).cast("timestamp_ntz")))
        split = overwrite_table(time_split(between(month - timedelta(days=window_days), month)), f"{registry}/splits/{month}")
        sizes = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
        test, candidate, current = split.where("split = 'test'"), None, None
        if sizes.get("train") and sizes.get("test"):
            model = fit_trees(split, categorical, numerical, "congestion_score")
            model.write().save(f"{registry}/models/{month}")
            candidate = holdout_metrics(model, test)
            current = holdout_metrics(load_version(registry, live), test) if live else None
        promoted = is_promoted(candidate, current)
        if promoted:
            live = str(month)
            spark.createDataFrame([(live,)], "live_since string").write.mode("append").parquet(f"{registry}/live")
        flown = between(month, following)
        n = flown.count()
        error = holdout_metrics(load_version(registry, live), flown)["rmse"] if live and n else None
        out.append((month, sizes.get("train", 0), sizes.get("test", 0), candidate and candidate["rmse"], candidate and candidate["r2"],
                    current and current["rmse"], promoted, live and date.fromisoformat(live), n, error))
    return spark.createDataFrame(out, "month date, train_rows long, test_rows long, candidate_rmse double, candidate_r2 double, live_rmse double, "
                                      "promoted boolean, live_since date, month_rows long, month_rmse double")


def route_model_rollout(spark: SparkSession, root: str, registry: str | None = None) -> DataFrame:
    """The half-year's monthly retraining decisions of the route congestion model, and how the live model did each month."""
    registry = registry or run_dir(spark, "route_rollout")
    return roll_out(overwrite_table(known_before_departure(spark, root), f"{registry}/rows"), registry)
