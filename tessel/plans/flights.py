"""Flight congestion jobs: gold feature builds, request ranking and flight feature tables.

Each job takes a SparkSession and the folder holding the raw tables, and returns
a DataFrame. Jobs that publish a table write it under a fresh run folder in the
shared checkpoint folder and return the table as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessel.functions.columns import nan_to_null, norm_text, safe_div, time_bucket_of_hour, utc_date
from tessel.operators import flight_features as ff
from tessel.operators.ranking import rank_routes
from tessel.session import run_dir
from tessel.sources.requests import parse_requests, rejection_messages
from tessel.sources.sinks import overwrite_table
from tessel.sources.tables import Tables, clean_flights, weather_once


AIRPORT_INPUTS = ["origin", "departure_time", "status", "actual_delay_mins", "taxi_out_mins", "gates_in_use"]
ROUTE_INPUTS = ["origin", "destination", "via_airport", "departure_time", "status", "actual_delay_mins"]


def gold_airports(t: Tables) -> DataFrame:
    return ff.airport_features(clean_flights(t.flights, AIRPORT_INPUTS), weather_once(t.weather_reports), t.airports)


def gold_routes(t: Tables, sector_capacity: float = ff.DEFAULT_SECTOR_CAPACITY) -> DataFrame:
    return ff.route_features(clean_flights(t.flights, ROUTE_INPUTS), t.airspace_entries, t.airports, sector_capacity)


def airport_feature_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build and publish the gold airport feature table."""
    out = out or run_dir(spark, "airport_features")
    return overwrite_table(gold_airports(Tables(spark, root)), out)


def route_feature_build(spark: SparkSession, root: str, out: str | None = None,
                        sector_capacity: float = ff.DEFAULT_SECTOR_CAPACITY) -> DataFrame:
    """Build and publish the gold route feature table."""
    out = out or run_dir(spark, "route_features")
    return overwrite_table(gold_routes(Tables(spark, root), sector_capacity), out)


def congestion_score(spark: SparkSession, root: str) -> DataFrame:
    """Per flight, the weighted congestion target."""
    t = Tables(spark, root)
    flights = clean_flights(t.flights, ["origin", "destination", "via_airport", "departure_time", "actual_delay_mins"])
    return ff.congestion_score(flights, gold_airports(t), gold_routes(t))


def arrival_stats(spark: SparkSession, root: str) -> DataFrame:
    """Airport features keyed by destination airport and time bucket."""
    t = Tables(spark, root)
    flights = clean_flights(t.flights, ["destination", "departure_time", "status", "actual_delay_mins"])
    return ff.arrival_stats(flights, weather_once(t.weather_reports), t.airports)


def airline_rates(spark: SparkSession, root: str) -> DataFrame:
    """On-time and cancelled share per airline."""
    return ff.airline_rates(clean_flights(Tables(spark, root).flights, ["flight_number", "status"]))


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Calendar features of each flight's local departure time."""
    t = Tables(spark, root)
    return ff.calendar_features(t.flights, t.holiday_calendar)


def aircraft_features(spark: SparkSession, root: str) -> DataFrame:
    """Seats, size class and size code of each flight's aircraft type."""
    t = Tables(spark, root)
    return ff.aircraft_features(clean_flights(t.flights, ["aircraft_type"]), t.aircraft_types)


def candidate_routes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct vias per origin and destination, most flown first."""
    return ff.candidate_routes(gold_routes(Tables(spark, root)))


def request_validation(spark: SparkSession, root: str, rejected_out: str | None = None) -> DataFrame:
    """Parse route requests; write rejected ones with a message per failing field."""
    t = Tables(spark, root)
    parsed = parse_requests(t.route_requests)
    rejected_out = rejected_out or run_dir(spark, "rejected_requests")
    overwrite_table(rejection_messages(parsed), rejected_out)
    return parsed


def feature_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Origin and destination airport features of each valid request's bucket, with a found flag."""
    t = Tables(spark, root)
    req = parse_requests(t.route_requests).where("is_valid")
    bucket = ff.time_bucket_of_hour(F.hour("departure_time"))
    sides = req.select("request_id", bucket.alias("time_bucket"),
                       F.array(F.struct(F.lit("origin").alias("side"), F.col("origin").alias("airport_code")),
                               F.struct(F.lit("destination").alias("side"), F.col("destination").alias("airport_code"))).alias("_s"))
    keyed = sides.select("request_id", "time_bucket", F.inline("_s"))
    feats = gold_airports(t).withColumn("found", F.lit(True))
    cols = ["runway_utilization", "avg_departure_delay", "gate_occupancy_rate", "taxi_out_time_avg",
            "cancellation_rate", "weather_severity", "visibility_score", "wind_severity"]
    return (keyed.join(feats, ["airport_code", "time_bucket"], "left")
            .select("request_id", "side", "airport_code", "time_bucket",
                    F.coalesce("found", F.lit(False)).alias("found"), *cols))


def rank_routes_batch(spark: SparkSession, root: str) -> DataFrame:
    """Three least congested vias per route request, or a failure status."""
    t = Tables(spark, root)
    return rank_routes(parse_requests(t.route_requests), gold_airports(t), gold_routes(t))


def _totals_known(records: DataFrame, keys: list[str]) -> DataFrame:
    """Totals per key over the flights known on each day that the totals are asked for.

    A record counts from the day it is known until a later one replaces it. Both
    changes are summed per key and day, so the running sums walk days, not flights.
    """
    lasts = F.col("known_until").isNull() | (F.col("known_from") < F.col("known_until"))
    moments = [(F.when(lasts, F.col("known_from")), 1), (F.when(lasts, F.col("known_until")), -1),
               (F.when(F.col("latest"), F.col("departure_date")), 0)]
    changes = records.select(*keys, "status", "delay", F.inline(F.array(
        *[F.struct(day.alias("day"), F.lit(sign).alias("sign")) for day, sign in moments]))).where(F.col("day").isNotNull())
    sign = F.col("sign")
    counted = {"flights": sign, "timed": F.when(F.col("delay").isNotNull(), sign), "delay": sign * F.col("delay"),
               "cancelled": F.when(F.col("status") == "cancelled", sign), "on_time": F.when(F.col("status") == "on_time", sign)}
    daily = changes.groupBy(*keys, "day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(n) for n, c in counted.items()])
    so_far = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(*keys, F.col("day").alias("departure_date"), *[F.sum(n).over(so_far).alias(n) for n in counted])


def flight_history_features(spark: SparkSession, root: str) -> DataFrame:
    """Per flight, the record of its origin and its route as known when its departure day began.

    Neither flights of that day nor records landed later take part, so a model
    trained on these columns sees nothing that scoring would not have.
    """
    departed, landed = F.to_date("departure_time"), utc_date("ingested_at")
    records = Tables(spark, root).flights.select(
        "flight_id", "ingested_at", "origin", "destination", "via_airport", departed.alias("departure_date"),
        time_bucket_of_hour(F.hour("departure_time")).alias("time_bucket"), norm_text("status").alias("status"),
        nan_to_null("actual_delay_mins").alias("delay"), F.date_add(F.greatest(departed, landed), 1).alias("known_from"))
    later = Window.partitionBy("flight_id").orderBy("ingested_at").rowsBetween(1, Window.unboundedFollowing)
    records = overwrite_table(records.select("*", F.min("known_from").over(later).alias("known_until"),
                                             (F.count(F.lit(1)).over(later) == 0).alias("latest")).drop("ingested_at"),
                              run_dir(spark, "flight_history"))
    by_origin, by_route = ["origin", "time_bucket"], ["origin", "destination", "via_airport"]
    flights, mean = F.col("flights"), safe_div("delay", "timed")
    origins = _totals_known(records, by_origin).select(
        *by_origin, "departure_date", flights.alias("origin_flights"), mean.alias("origin_avg_delay"),
        safe_div("cancelled", "flights").alias("origin_cancellation_rate"))
    routes = _totals_known(records.where(F.col("via_airport").isNotNull()), by_route).select(
        *by_route, "departure_date", flights.alias("route_flights"), mean.alias("route_avg_delay"),
        safe_div("on_time", "flights").alias("route_on_time_rate"))
    return (records.where("latest").select("flight_id", *by_origin, "destination", "via_airport", "departure_date")
            .join(origins, [*by_origin, "departure_date"], "left").join(routes, [*by_route, "departure_date"], "left")
            .select("flight_id", "time_bucket", "origin_flights", "origin_avg_delay", "origin_cancellation_rate",
                    "route_flights", "route_avg_delay", "route_on_time_rate"))
