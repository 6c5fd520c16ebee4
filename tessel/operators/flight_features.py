"""Gold feature tables of the flight congestion workload.

The gold tables are keyed by airport (or route) and time bucket, so their size
is bounded by the airport dimension, not by the number of flights. Each is an
aggregate that combines map-side before its shuffle; a hub holding a large
share of flights therefore costs one partial row per task, not a hot reducer.
Dimension joins are left to the planner, which broadcasts a side only when its
measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessel.functions.columns import (
    TWO_PI, haversine_km, round_half_up, time_bucket_of_hour, utc_hour,
)

DEFAULT_SECTOR_CAPACITY = 1000

AIRPORT_FEATURE_COLUMNS = [
    "runway_utilization", "avg_departure_delay", "cancellation_rate", "taxi_out_time_avg",
    "active_departures", "gate_occupancy_rate", "weather_severity", "visibility_score", "wind_severity",
]

# Size class codes of aircraft.
SIZE_CODES = {"regional": 0, "narrow": 1, "wide": 2}

# Weights of the five congestion signals: delay, airspace, weather, gate, cancellation.
CONGESTION_WEIGHTS = (("delay", 0.35), ("airspace", 0.25), ("weather", 0.20), ("gate", 0.12), ("cancellation", 0.08))


def _share(cond) -> F.Column:
    return F.avg(F.when(cond, 1.0).otherwise(0.0))


def weather_stats(weather: DataFrame, key: str = "airport_code") -> DataFrame:
    """Mean severity, visibility and wind per airport and time bucket (UTC hour of observation)."""
    return (weather
            .select(F.col("airport_code").alias(key),
                    time_bucket_of_hour(utc_hour("observed_at")).alias("time_bucket"),
                    "severity_encoded", "visibility_km", "wind_speed_encoded")
            .groupBy(key, "time_bucket")
            .agg(F.avg("severity_encoded").alias("weather_severity"),
                 F.avg("visibility_km").alias("visibility_score"),
                 F.avg("wind_speed_encoded").alias("wind_severity")))


def with_bucket(flights: DataFrame) -> DataFrame:
    return flights.withColumn("time_bucket", time_bucket_of_hour(F.hour("departure_time")))


def airport_features(flights: DataFrame, weather: DataFrame, airports: DataFrame) -> DataFrame:
    """Gold airport features per origin airport and time bucket.

    ``flights`` are clean flights, ``weather`` reports counted once each. Pairs
    lacking flights or weather drop out.
    """
    dims = airports.select("airport_code", "runway_capacity_per_hour", "total_gates")
    f = (with_bucket(flights)
         .select(F.col("origin").alias("airport_code"), "time_bucket", "status",
                 "actual_delay_mins", "taxi_out_mins", "gates_in_use")
         .join(dims, "airport_code", "left"))
    deps = (f.groupBy("airport_code", "time_bucket")
            .agg(F.count(F.lit(1)).alias("active_departures"),
                 F.avg("actual_delay_mins").alias("avg_departure_delay"),
                 _share(F.col("status") == "cancelled").alias("cancellation_rate"),
                 F.avg("taxi_out_mins").alias("taxi_out_time_avg"),
                 F.avg(F.try_divide(F.col("gates_in_use").cast("double"), F.col("total_gates"))).alias("gate_occupancy_rate"),
                 F.first("runway_capacity_per_hour", ignorenulls=True).alias("_capacity")))
    return (deps.join(weather_stats(weather), ["airport_code", "time_bucket"], "inner")
            .select("airport_code", "time_bucket",
                    F.try_divide(F.col("active_departures").cast("double"), F.col("_capacity")).alias("runway_utilization"),
                    "avg_departure_delay", "cancellation_rate", "taxi_out_time_avg", "active_departures",
                    "gate_occupancy_rate", "weather_severity", "visibility_score", "wind_severity"))


def arrival_stats(flights: DataFrame, weather: DataFrame, airports: DataFrame) -> DataFrame:
    """Airport features grouped by destination airport and time bucket."""
    dims = airports.select("airport_code", "runway_capacity_per_hour")
    arr = (with_bucket(flights)
           .groupBy(F.col("destination").alias("airport_code"), "time_bucket")
           .agg(F.count(F.lit(1)).alias("arrivals"),
                F.avg("actual_delay_mins").alias("avg_arrival_delay"),
                _share(F.col("status") == "cancelled").alias("cancellation_rate")))
    return (arr.join(weather_stats(weather), ["airport_code", "time_bucket"], "inner")
            .join(dims, "airport_code", "left")
            .select("airport_code", "time_bucket", "arrivals",
                    F.try_divide(F.col("arrivals").cast("double"), F.col("runway_capacity_per_hour")).alias("arrival_utilization"),
                    "avg_arrival_delay", "cancellation_rate", "weather_severity", "visibility_score", "wind_severity"))


def sector_load(entries: DataFrame, sector_capacity: float = DEFAULT_SECTOR_CAPACITY) -> DataFrame:
    """Airspace entries per sector and time bucket over the sector capacity; exact repeats count once."""
    return (entries.select("flight_id", "sector_id", "entered_at").distinct()
            .groupBy("sector_id", time_bucket_of_hour(F.hour("entered_at")).alias("time_bucket"))
            .agg((F.count(F.lit(1)) / float(sector_capacity)).alias("airspace_sector_load")))


def route_features(flights: DataFrame, entries: DataFrame, airports: DataFrame,
                   sector_capacity: float = DEFAULT_SECTOR_CAPACITY) -> DataFrame:
    """Gold route features per origin, destination, via and time bucket."""
    routes = (with_bucket(flights.where(F.col("via_airport").isNotNull()))
              .groupBy("origin", "destination", "via_airport", "time_bucket")
              .agg(F.avg("actual_delay_mins").alias("historical_route_delay"),
                   _share(F.col("status") == "on_time").alias("route_on_time_rate"),
                   F.count(F.lit(1)).alias("route_flight_frequency"),
                   _share(F.col("status") == "cancelled").alias("historical_cancellation")))
    via = airports.select(F.col("airport_code").alias("via_airport"), "sector_id",
                          F.col("latitude").alias("v_lat"), F.col("longitude").alias("v_lon"))
    org = airports.select(F.col("airport_code").alias("origin"), F.col("latitude").alias("o_lat"), F.col("longitude").alias("o_lon"))
    dst = airports.select(F.col("airport_code").alias("destination"), F.col("latitude").alias("d_lat"), F.col("longitude").alias("d_lon"))
    return (routes.join(via, "via_airport", "inner")
            .join(sector_load(entries, sector_capacity), ["sector_id", "time_bucket"], "inner")
            .join(org, "origin", "left")
            .join(dst, "destination", "left")
            .select("origin", "destination", "via_airport", "time_bucket",
                    "historical_route_delay", "route_on_time_rate", "route_flight_frequency",
                    "historical_cancellation", "airspace_sector_load",
                    (haversine_km(F.col("o_lat"), F.col("o_lon"), F.col("v_lat"), F.col("v_lon"))
                     + haversine_km(F.col("v_lat"), F.col("v_lon"), F.col("d_lat"), F.col("d_lon"))).alias("route_distance_km")))


def candidate_routes(routes: DataFrame) -> DataFrame:
    """Distinct vias flown per origin and destination, most flown first.

    The rank window is partitioned by origin and destination over at most one
    row per via, so its partitions are bounded by the airport dimension.
    """
    from pyspark.sql import Window
    per_via = (routes.groupBy("origin", "destination", "via_airport")
               .agg(F.max("route_flight_frequency").alias("max_frequency")))
    w = Window.partitionBy("origin", "destination").orderBy(F.desc("max_frequency"), F.asc("via_airport"))
    return per_via.withColumn("candidate_rank", F.row_number().over(w).cast("int"))


def airline_rates(flights: DataFrame) -> DataFrame:
    """On-time and cancelled share per airline (first two characters of the flight number)."""
    valid = flights.where(F.col("status").isin("on_time", "delayed", "cancelled", "diverted"))
    return (valid.groupBy(F.substring("flight_number", 1, 2).alias("airline_code"))
            .agg(F.count(F.lit(1)).alias("flights"),
                 _share(F.col("status") == "on_time").alias("on_time_rate"),
                 _share(F.col("status") == "cancelled").alias("cancellation_rate")))


def calendar_columns(ts: str, holidays: DataFrame | None = None) -> list:
    """Hour, bucket, weekday (Monday 0), month, weekend, season and cyclical codes of a wall-clock time."""
    hour = F.hour(ts)
    weekday = F.weekday(ts)
    month = F.month(ts)
    return [
        time_bucket_of_hour(hour).alias("time_bucket"),
        hour.cast("int").alias("hour"),
        weekday.cast("int").alias("weekday"),
        month.cast("int").alias("month"),
        F.when(weekday >= 5, 1).otherwise(0).alias("is_weekend"),
        F.when(month.isin(12, 1, 2), 0).when(month.isin(3, 4, 5), 1).when(month.isin(6, 7, 8), 2).otherwise(3).alias("season"),
    ]


def cyclical_columns(hour_col: str = "hour", weekday_col: str = "weekday") -> list:
    """Sine and cosine of 2 pi hour / 24 and 2 pi weekday / 7."""
    h = F.col(hour_col) * (TWO_PI / 24)
    d = F.col(weekday_col) * (TWO_PI / 7)
    return [F.sin(h).alias("hour_sin"), F.cos(h).alias("hour_cos"), F.sin(d).alias("day_sin"), F.cos(d).alias("day_cos")]


def calendar_features(flights: DataFrame, holidays: DataFrame, id_col: str = "flight_id", ts: str = "departure_time") -> DataFrame:
    """Calendar features of each flight's local departure time."""
    days = holidays.select(F.col("holiday_date").alias("_d")).distinct()
    base = (flights.select(id_col, ts).dropDuplicates([id_col])
            .select(id_col, *calendar_columns(ts), F.to_date(ts).alias("_date")))
    flagged = (base.join(days, base["_date"] == days["_d"], "left")
               .withColumn("is_holiday", F.when(F.col("_d").isNotNull(), 1).otherwise(0)))
    return flagged.select(id_col, "time_bucket", "hour", "weekday", "month", "is_weekend", "season", "is_holiday",
                          *cyclical_columns())


def aircraft_features(flights_latest: DataFrame, aircraft_types: DataFrame) -> DataFrame:
    """Seats, size class and size code of each flight's aircraft type; unknown types keep nulls."""
    codes = F.create_map(*[x for k, v in SIZE_CODES.items() for x in (F.lit(k), F.lit(v))])
    types = aircraft_types.select(F.upper(F.trim("aircraft_type")).alias("aircraft_type"), "seats", "size_class")
    return (flights_latest.select("flight_id", F.upper(F.trim("aircraft_type")).alias("aircraft_type"))
            .join(types, "aircraft_type", "left")
            .select("flight_id", "aircraft_type", "seats", "size_class",
                    F.try_element_at(codes, F.col("size_class")).cast("int").alias("size_code")))


def min_max_scaled(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add min-max scaled copies of columns over all rows of ``df`` (0 when max = min).

    The bounds are one global aggregate (a single row) joined back to every row.
    """
    bounds = df.agg(*[f(c).alias(f"_{f.__name__}_{c}") for c in columns for f in (F.min, F.max)])
    out = df.crossJoin(F.broadcast(bounds))
    for c, name in columns.items():
        lo, hi = F.col(f"_min_{c}"), F.col(f"_max_{c}")
        out = out.withColumn(name, F.when(hi == lo, F.lit(0.0)).otherwise((F.col(c) - lo) / (hi - lo)))
    return out.drop(*[f"_{f}_{c}" for c in columns for f in ("min", "max")])


def weighted_congestion(prefix: str = "norm_") -> F.Column:
    total = None
    for name, weight in CONGESTION_WEIGHTS:
        term = F.col(f"{prefix}{name}") * weight
        total = term if total is None else total + term
    return round_half_up(total, 4)


def congestion_score(flights: DataFrame, airports_gold: DataFrame, routes_gold: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per flight, the weighted congestion target from five min-max scaled signals, with the columns of the flight named in ``keep``."""
    own = [c for c in keep if c not in ("origin", "destination", "via_airport")]
    f = with_bucket(flights).select("flight_id", "origin", "destination", "via_airport", "time_bucket", *own,
                                    F.col("actual_delay_mins").alias("delay"))
    a = airports_gold.select(F.col("airport_code").alias("origin"), "time_bucket",
                             F.col("weather_severity").alias("weather"),
                             F.col("gate_occupancy_rate").alias("gate"),
                             F.col("cancellation_rate").alias("cancellation"))
    r = routes_gold.select("origin", "destination", "via_airport", "time_bucket", F.col("airspace_sector_load").alias("airspace"))
    signals = [n for n, _ in CONGESTION_WEIGHTS]
    joined = (f.join(r, ["origin", "destination", "via_airport", "time_bucket"], "inner")
              .join(a, ["origin", "time_bucket"], "inner")
              .dropna(subset=signals))
    scaled = min_max_scaled(joined, {s: f"norm_{s}" for s in signals})
    return scaled.select("flight_id", *keep, *[f"norm_{s}" for s in signals], weighted_congestion().alias("congestion_score"))
