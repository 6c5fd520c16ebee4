"""Rank candidate routes for route requests by the weighted congestion formula.

A request table is validated, given its time bucket, joined to the gold airport
table for both ends and to the scored route rows of its origin, destination and
bucket; the three least congested vias are kept with a window limited to three
rows per request. The gold tables are bounded by the airport dimension, so the
joins against them are broadcast by the planner when small; request rows shuffle
once, to rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessel.functions.columns import round_half_up, score_label, time_bucket_of_hour
from tessel.operators.flight_features import CONGESTION_WEIGHTS, min_max_scaled, weighted_congestion

ROUTE_ARROW = " → "


def scored_route_rows(airports_gold: DataFrame, routes_gold: DataFrame) -> DataFrame:
    """Route rows with all five signals, min-max scaled over those rows and weighted."""
    a = airports_gold.select(F.col("airport_code").alias("origin"), "time_bucket",
                             F.col("weather_severity").alias("weather"),
                             F.col("gate_occupancy_rate").alias("gate"),
                             F.col("cancellation_rate").alias("cancellation"))
    r = routes_gold.select("origin", "destination", "via_airport", "time_bucket", "route_flight_frequency",
                           F.col("historical_route_delay").alias("delay"),
                           F.col("airspace_sector_load").alias("airspace"))
    signals = [n for n, _ in CONGESTION_WEIGHTS]
    complete = r.join(a, ["origin", "time_bucket"], "inner").dropna(subset=signals)
    scaled = min_max_scaled(complete, {s: f"norm_{s}" for s in signals})
    return scaled.select("origin", "destination", "via_airport", "time_bucket", "route_flight_frequency",
                         weighted_congestion().alias("score"))


def rank_routes(parsed_requests: DataFrame, airports_gold: DataFrame, routes_gold: DataFrame, top_k: int = 3) -> DataFrame:
    """For each request, up to ``top_k`` least congested vias, or one row with a failure status.

    Statuses: invalid, no_airport_features, no_routes, ok.
    """
    req = parsed_requests.select(
        "request_id", "is_valid", "origin", "destination",
        time_bucket_of_hour(F.hour("departure_time")).alias("time_bucket"))
    keys = airports_gold.select("airport_code", "time_bucket").withColumn("_has", F.lit(True))
    okeys = keys.select(F.col("airport_code").alias("origin"), "time_bucket", F.col("_has").alias("_has_o"))
    dkeys = keys.select(F.col("airport_code").alias("destination"), "time_bucket", F.col("_has").alias("_has_d"))
    routes = scored_route_rows(airports_gold, routes_gold)
    staged = (req.join(okeys, ["origin", "time_bucket"], "left")
              .join(dkeys, ["destination", "time_bucket"], "left")
              .join(routes, ["origin", "destination", "time_bucket"], "left"))
    w = Window.partitionBy("request_id").orderBy(
        F.asc("_rounded"), F.desc("route_flight_frequency"), F.asc("via_airport"))
    ranked = (staged
              .withColumn("status",
                          F.when(~F.col("is_valid"), "invalid")
                          .when(F.col("_has_o").isNull() | F.col("_has_d").isNull(), "no_airport_features")
                          .when(F.col("via_airport").isNull(), "no_routes")
                          .otherwise("ok"))
              .withColumn("_rounded", round_half_up("score", 3))
              .withColumn("rank", F.row_number().over(w))
              .where((F.col("rank") == 1) | ((F.col("status") == "ok") & (F.col("rank") <= top_k))))
    ok = F.col("status") == "ok"
    return ranked.select(
        "request_id", "status",
        F.when(ok, F.col("rank")).cast("int").alias("rank"),
        F.when(ok, F.col("via_airport")).alias("via_airport"),
        F.when(ok, F.concat_ws(ROUTE_ARROW, "origin", "via_airport", "destination")).alias("route"),
        F.when(ok, F.col("_rounded")).alias("congestion_score"),
        F.when(ok, score_label("score")).alias("congestion_label"),
    )
