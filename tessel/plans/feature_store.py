"""Trip feature store: nightly ingestion behind a data-quality gate, a versioned
offline feature group, point-in-time feature reads and rolling drift of trip features.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from tessel.functions.columns import drift_status, nan_to_null, utc_date, utc_hour, utc_instant
from tessel.operators import drift
from tessel.operators.ordering import running_max
from tessel.session import run_dir
from tessel.sources.sinks import append_partitioned, read_partitioned
from tessel.sources.tables import Tables, events_once, trips_distinct

log = logging.getLogger(__name__)

PEAK_HOURS = (7, 8, 9, 17, 18, 19)
MIN_BATCH_ROWS = 100


def _fmt(ts: datetime) -> str:
    return ts.strftime("%Y-%m-%d %H:%M:%S")


def default_as_of(trips: DataFrame) -> str:
    """UTC midnight after the latest completed trip."""
    m = trips.agg(F.max(F.unix_seconds("completed_at")).alias("m")).first()["m"]
    last = datetime(1970, 1, 1) + timedelta(seconds=m)
    return _fmt(last.replace(hour=0, minute=0, second=0, microsecond=0) + timedelta(days=1))


def daily_batch(trips: DataFrame, as_of: str) -> DataFrame:
    """Distinct trips completed in the 24 hours before as_of, with a route."""
    end = datetime.fromisoformat(as_of)
    return (trips_distinct(trips)
            .where((F.col("completed_at") >= utc_instant(_fmt(end - timedelta(hours=24))))
                   & (F.col("completed_at") < utc_instant(as_of)) & F.col("actual_route").isNotNull()))


def gate_report(batch: DataFrame, as_of: str, min_rows: int = MIN_BATCH_ROWS) -> DataFrame:
    """Violations per data-quality rule (a null counts as a violation) and whether the batch may be ingested."""
    rules = {
        "no_null_key_features": F.col("traffic_density").isNull() | F.col("actual_eta").isNull() | F.col("weather").isNull(),
        "eta_positive": F.col("actual_eta").isNull() | ~(F.col("actual_eta") > 0),
        "density_in_range": F.col("traffic_density").isNull() | ~F.col("traffic_density").between(0, 1),
        "no_future_timestamps": F.col("started_at").isNull() | ~(F.col("started_at") < utc_instant(as_of)),
    }
    agg = batch.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(c).alias(k) for k, c in rules.items()])
    rows = agg.select(F.inline(F.array(
        *[F.struct(F.lit(k).alias("rule"), F.col(k).cast("long").alias("violations")) for k in rules],
        F.struct(F.lit("minimum_sample_size").alias("rule"), F.when(F.col("_n") < min_rows, 1).otherwise(0).cast("long").alias("violations")))))
    rows = rows.withColumn("passed", F.col("violations") == 0)
    overall = rows.agg(F.min(F.col("passed").cast("int")).alias("_ok"))
    return rows.crossJoin(overall).select("rule", "violations", "passed", (F.col("_ok") == 1).alias("batch_passed"))


def with_trip_features(batch: DataFrame, version: str) -> DataFrame:
    """Add hour_of_day (UTC), the peak flag, eta_error, event_date and version."""
    hour = utc_hour("started_at")
    return batch.select(*batch.columns, hour.alias("hour_of_day"), hour.isin(*PEAK_HOURS).alias("is_peak"),
                        (F.col("actual_eta") - F.col("predicted_eta")).alias("eta_error"),
                        utc_date("started_at").alias("event_date"), F.lit(version).alias("version"))


def quality_gate(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Per data-quality rule, the violations in a day's batch of completed trips."""
    trips = Tables(spark, root).trips
    as_of = as_of or default_as_of(trips)
    return gate_report(daily_batch(trips, as_of), as_of)


def ingest_trips(trips: DataFrame, as_of: str, version: str, group_path: str) -> DataFrame:
    """Gate a day's batch and, only if every rule passes, append it to the feature group.

    The gate runs before any write; on failure nothing is written, the failed
    rules are logged, and an empty table with the output schema is returned.
    """
    batch = daily_batch(trips, as_of)
    report = gate_report(batch, as_of).collect()
    featured = with_trip_features(batch, version)
    if not all(r["passed"] for r in report):
        log.warning("trip batch for %s rejected: %s", as_of, [r["rule"] for r in report if not r["passed"]])
        return featured.limit(0)
    append_partitioned(featured, group_path, ["version", "event_date"])
    return featured


def trip_nightly_ingest(spark: SparkSession, root: str, as_of: str | None = None, version: str = "v1",
                        group_path: str | None = None) -> DataFrame:
    """Nightly: gate the last 24 hours of completed trips and append them to the versioned feature group."""
    trips = Tables(spark, root).trips
    as_of = as_of or default_as_of(trips)
    return ingest_trips(trips, as_of, version, group_path or run_dir(spark, "trip_features"))


def write_feature_group(trips: DataFrame, version: str, group_path: str, columns: list[str] | None = None) -> None:
    """Backfill: append every completed trip with a route to the feature group under one version."""
    rows = with_trip_features(trips_distinct(trips).where(F.col("completed_at").isNotNull() & F.col("actual_route").isNotNull()), version)
    if columns:
        rows = rows.select(*columns, "version", "event_date")
    append_partitioned(rows, group_path, ["version", "event_date"])


OFFLINE_COLUMNS = {"trip_id": "string", "started_at": "timestamp", "region": "string", "traffic_density": "double", "weather": "string",
                   "road_incidents": "int", "actual_eta": "double", "predicted_eta": "double", "hour_of_day": "int", "is_peak": "boolean",
                   "eta_error": "double", "event_date": "date", "version": "string"}


def read_feature_group(spark: SparkSession, group_path: str, versions: list[str], start: str, end: str) -> DataFrame:
    """Rows of the chosen versions with event_date in [start, end); columns absent in older versions are null.

    Filters on the partition columns prune the scan to the chosen folders.
    """
    df = read_partitioned(spark, group_path)
    df = df.where(F.col("version").isin(*versions)
                  & (F.col("event_date") >= F.lit(start).cast("date")) & (F.col("event_date") < F.lit(end).cast("date")))
    for c, kind in OFFLINE_COLUMNS.items():
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast(kind))
    return df.select(*OFFLINE_COLUMNS).withColumn("event_date", F.col("event_date").cast("date"))


# The first version of the trip features was stored before the peak flag and the ETA error were added.
FIRST_COLUMNS = ["trip_id", "started_at", "region", "traffic_density", "weather", "road_incidents", "actual_eta", "predicted_eta", "hour_of_day"]


def offline_feature_read(spark: SparkSession, root: str, versions: tuple[str, ...] = ("v1", "v2"), start: str = "2023-01-01",
                         end: str = "2024-09-01", group_path: str | None = None) -> DataFrame:
    """Chosen versions of the trip feature group over a date range as one table.

    Without ``group_path``, a new group is first filled from the trips, once per version.
    """
    if group_path is None:
        group_path = run_dir(spark, "trip_feature_group")
        trips = Tables(spark, root).trips
        write_feature_group(trips, "v1", group_path, columns=FIRST_COLUMNS)
        write_feature_group(trips, "v2", group_path)
    return read_feature_group(spark, group_path, list(versions), start, end)


# ---------------------------------------------------------------- point-in-time features

TRAFFIC_SCHEMA = StructType([StructField("density", DoubleType()), StructField("incidents", IntegerType())])
WEATHER_SCHEMA = StructType([StructField("condition", StringType()), StructField("severity", IntegerType())])


def parsed_events(events: DataFrame) -> DataFrame:
    """Traffic and weather events (once per event_id) with their payload fields typed."""
    e = events_once(events).where(F.col("event_type").isin("traffic_update", "weather_update"))
    traffic = F.from_json("payload", TRAFFIC_SCHEMA)
    weather = F.from_json("payload", WEATHER_SCHEMA)
    is_t = F.col("event_type") == "traffic_update"
    return e.select("event_id", "event_type", "region", "event_time", "arrival_time",
                    F.when(is_t, traffic["density"]).alias("density"), F.when(is_t, traffic["incidents"]).alias("incidents"),
                    F.when(~is_t, weather["condition"]).alias("condition"), F.when(~is_t, weather["severity"]).alias("severity"))


def point_in_time(entities: DataFrame, events: DataFrame) -> DataFrame:
    """For each trip, the region's latest known traffic and weather values at its start, never later ones.

    Events and trips are unioned on one time axis: an event is placed at the
    later of its event and arrival times (when it became known) and sorts before
    a trip at the same instant. A running maximum of (event_time, event_id,
    value) per region then yields, at each trip, the latest-stamped known
    event with a value. The running maximum is computed range by range, so a
    busy region is spread over many tasks.
    """
    values = {"density": "traffic_density", "incidents": "incident_count", "condition": "weather_condition", "severity": "weather_severity"}
    ev = events.select(
        "region", F.greatest("event_time", "arrival_time").alias("_t"), F.lit(0).alias("_side"),
        F.lit(None).cast("string").alias("trip_id"),
        *[F.when(F.col(v).isNotNull(), F.struct(F.col("event_time").alias("et"), F.col("event_id").alias("id"), F.col(v).alias("v"))).alias(f"_s_{v}")
          for v in values])
    types = dict(ev.dtypes)
    ent = entities.select("region", F.col("started_at").alias("_t"), F.lit(1).alias("_side"), "trip_id",
                          *[F.lit(None).cast(types[f"_s_{v}"]).alias(f"_s_{v}") for v in values])
    both = ev.unionByName(ent)
    walked = running_max(both, ["region"], ["_t", "_side"], {f"_s_{v}": f"_m_{v}" for v in values})
    out = walked.where(F.col("_side") == 1).withColumnRenamed("_t", "started_at")
    return (out.select("trip_id", "started_at", "region",
                    *[F.col(f"_m_{v}.v").alias(name) for v, name in values.items()],
                    F.col("_m_density.et").alias("traffic_event_time"), F.col("_m_condition.et").alias("weather_event_time")))


def point_in_time_features(spark: SparkSession, root: str) -> DataFrame:
    """Each trip's region traffic and weather values as known at the trip's start."""
    t = Tables(spark, root)
    entities = trips_distinct(t.trips).select("trip_id", "started_at", "region")
    return point_in_time(entities, parsed_events(t.feature_events)).select(
        "trip_id", "started_at", "region", F.col("traffic_density").cast("double"), F.col("incident_count").cast("int"),
        "weather_condition", F.col("weather_severity").cast("int"), "traffic_event_time", "weather_event_time")


STORE_TTL_SECONDS = {"traffic_update": 300, "weather_update": 600}


def online_skew(predictions: DataFrame, events: DataFrame) -> DataFrame:
    """Per region, how often the online store had live traffic and weather when a prediction was made, and how far logged features were off.

    ``predictions`` has ``region``, ``predicted_at``, ``density`` and ``incidents`` as logged. Events and predictions share
    one time axis per region, with events at their arrival; a running maximum of (event_time, event_id) is then what the
    store held, and a busy region is spread over many tasks. An event delivered twice changes nothing.
    """
    kinds = {kind: f"_{kind}" for kind in STORE_TTL_SECONDS}
    record = F.struct("event_time", "event_id", nan_to_null("density").alias("density"), "incidents")
    arrived = events.select("region", F.col("arrival_time").alias("_t"), F.lit(0).alias("_side"),
                            *[F.when(F.col("event_type") == kind, record).alias(name) for kind, name in kinds.items()])
    asked = predictions.select("region", F.col("predicted_at").alias("_t"), F.lit(1).alias("_side"), "density", "incidents")
    held = running_max(arrived.unionByName(asked, allowMissingColumns=True), ["region"], ["_t", "_side"], {name: f"held{name}" for name in kinds.values()})
    stamped = {kind: F.col(f"held{name}.event_time") for kind, name in kinds.items()}
    age = {kind: (F.unix_micros("_t") - F.unix_micros(at)) / 1e6 for kind, at in stamped.items()}
    live = {kind: F.coalesce(age[kind] < ttl, F.lit(False)).cast("double") for kind, ttl in STORE_TTL_SECONDS.items()}
    traffic = F.col("held_traffic_update")
    is_live = live["traffic_update"] == 1
    return held.where("_side = 1").groupBy("region").agg(
        F.count(F.lit(1)).alias("predictions"), F.avg(live["traffic_update"]).alias("traffic_live_share"),
        F.avg(live["weather_update"]).alias("weather_live_share"), F.avg(age["traffic_update"]).alias("traffic_age_seconds"),
        F.avg(F.when(is_live, F.abs(F.col("density") - traffic["density"]))).alias("density_gap"),
        F.avg(F.when(is_live, F.abs(F.col("incidents") - traffic["incidents"]).cast("double"))).alias("incidents_gap"))


def online_feature_skew(spark: SparkSession, root: str) -> DataFrame:
    """What the online store held when each trip's arrival was predicted, against the features that the model logged."""
    t = Tables(spark, root)
    regions = trips_distinct(t.trips.select("trip_id", "region"))
    logged = t.trip_predictions.select("trip_id", "predicted_at", nan_to_null("features.traffic_density").alias("density"),
                                       F.col("features.road_incidents").alias("incidents"))
    return online_skew(logged.join(regions, "trip_id"), parsed_events(t.feature_events).where("region is not null"))


# ---------------------------------------------------------------- rolling drift

def rolling_drift(spark: SparkSession, root: str, baseline_end: str = "2024-03-01", window_days: int = 7) -> DataFrame:
    """Each day from baseline_end, PSI and KS of the trailing seven days of trip features against the baseline."""
    trips = trips_distinct(Tables(spark, root).trips)
    feats = ["traffic_density", "actual_eta"]
    day = utc_date("started_at")
    end_date = F.lit(baseline_end).cast("date")
    base = drift.unpivot_features(trips.where(F.col("started_at") < utc_instant(baseline_end)), feats)
    last = trips.agg(F.max(day).alias("_last"))
    # Each trip belongs to the windows ending on its own date and the next window_days - 1 dates.
    prod_rows = (trips.crossJoin(last)
                 .withColumn("window_end", F.explode(F.sequence(day, F.date_add(day, window_days - 1))))
                 .where((F.col("window_end") >= end_date) & (F.col("window_end") <= F.col("_last"))))
    prod = drift.unpivot_features(prod_rows, feats, keys=["window_end"])
    psi = drift.psi(base, prod, keys=["window_end"]).select("window_end", "feature", "production_n", "psi")
    ks = drift.ks_two_sample(base, prod, keys=["window_end"]).select("window_end", "feature", "ks_statistic")
    dates = last.select(F.explode(F.sequence(end_date, F.col("_last"))).alias("window_end"))
    grid = dates.crossJoin(spark.createDataFrame([(f,) for f in feats], "feature string"))
    out = grid.join(psi, ["window_end", "feature"], "left").join(ks, ["window_end", "feature"], "left")
    return out.select("window_end", "feature", F.coalesce("production_n", F.lit(0)).cast("long").alias("n_rows"),
                      "psi", "ks_statistic", drift_status("psi").alias("status"))
