"""Structured Streaming over the traffic and weather event stream.

Each job reads the events as a stream with a declared schema, keeps its state
in a checkpoint folder (so a stopped job resumes without loss or repeats), and
writes to a sink table. Aggregating jobs emit updated rows per micro-batch
through ``foreachBatch`` into an append-only sink keyed by batch id; readers
keep the newest row per key, so a replayed batch changes nothing.

``run_available`` drains what is available (trigger availableNow) and returns
the sink as a DataFrame, which makes a stream comparable with its batch form.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tessel.functions.columns import drift_status, utc_instant
from tessel.operators import drift
from tessel.plans.feature_store import TRAFFIC_SCHEMA, WEATHER_SCHEMA
from tessel.session import run_dir

EVENT_SCHEMA = StructType([
    StructField("event_id", LongType()), StructField("event_type", StringType()), StructField("region", StringType()),
    StructField("event_time", TimestampType()), StructField("arrival_time", TimestampType()),
    StructField("payload", StringType()),
])

# Seconds a traffic or weather record stays valid in the online store.
TTL_SECONDS = {"traffic_update": 300, "weather_update": 600}


def read_events(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed event files as a stream, with the declared event schema.

    ``path`` names the landed table; the pattern ``path*`` matches it whether
    it is a single file or a folder that new files land in.
    """
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path.rstrip("/") + "*")


def route_events(events: DataFrame) -> DataFrame:
    """Online feature records keyed traffic:region or weather:region; other types ignored.

    No state is kept, so a file that lands late loses nothing. Re-delivered
    events give equal records, which readers drop by ``event_id``.
    """
    kept = events.where(F.col("event_type").isin(*TTL_SECONDS) & F.col("region").isNotNull())
    is_t = F.col("event_type") == "traffic_update"
    traffic = F.from_json("payload", TRAFFIC_SCHEMA)
    weather = F.from_json("payload", WEATHER_SCHEMA)
    return kept.select(
        "event_id", F.concat(F.when(is_t, "traffic:").otherwise("weather:"), F.col("region")).alias("feature_key"),
        "event_type",
        F.when(is_t, traffic["density"]).alias("traffic_density"), F.when(is_t, traffic["incidents"]).alias("incident_count"),
        F.when(~is_t, weather["condition"]).alias("condition"), F.when(~is_t, weather["severity"]).alias("severity"),
        F.col("event_time").alias("updated_at"), F.when(is_t, 300).otherwise(600).alias("ttl_seconds"),
        "arrival_time")


def run_available(stream: DataFrame, sink: str, checkpoint: str, mode: str = "append") -> None:
    """Drain the available input into a Parquet sink, with the given checkpoint."""
    q = (stream.writeStream.format("parquet").outputMode(mode).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start(sink))
    q.awaitTermination()


def run_upserts(stream: DataFrame, sink: str, checkpoint: str, mode: str = "update",
                after: Callable[[int], None] | None = None) -> None:
    """Drain an aggregating stream; each micro-batch's updated rows are appended with their batch id.

    ``after`` is called with the batch id once its rows are written.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("append").parquet(sink)
        if after:
            after(batch_id)

    q = (stream.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def latest_upserts(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """The newest row per key of an upsert sink."""
    rows = spark.read.parquet(sink)
    w = Window.partitionBy(*keys).orderBy(F.desc("_batch"))
    return rows.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "_batch")


def stream_route_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Streamed traffic and weather events as online feature records."""
    out = out or run_dir(spark, "route_events")
    run_available(route_events(read_events(spark, f"{root}/feature_events.parquet")).drop("arrival_time"),
                  f"{out}/records", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/records").dropDuplicates(["event_id"]).select(
        "event_id", "feature_key", "event_type", "traffic_density", F.col("incident_count").cast("int"),
        "condition", F.col("severity").cast("int"), "updated_at", F.col("ttl_seconds").cast("int"))


RECORD_SCHEMA = ("feature_key string, updated_us long, event_id long, traffic_density double, incident_count double, condition string, "
                 "severity double, expires_us long, arrival_us long")


def newest_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One record per key and batch of rows, with the latest arrival of all its rows; it spares busy keys the shuffle."""
    for rows in batches:
        rows = rows.sort_values(["updated_us", "event_id"])
        rows["arrival_us"] = rows.groupby("feature_key", dropna=False)["arrival_us"].transform("max")
        yield rows.drop_duplicates("feature_key", keep="last")


def keep_newest(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Emit a key's record when it is newer than the remembered one, and forget the key once its record has expired."""
    if state.hasTimedOut:
        state.remove()
        return
    rows = pd.concat(batches).drop(columns="arrival_time").sort_values(["updated_us", "event_id"])
    last = rows.tail(1).assign(arrival_us=rows["arrival_us"].max())
    if pd.isna(key[0]):
        # Ignored events only move the clock.
        yield last
        return
    newest = (int(last["updated_us"].iloc[0]), int(last["event_id"].iloc[0]))
    if not state.exists or newest > state.get:
        expires = int(last["expires_us"].iloc[0]) // 1000
        if expires > state.getCurrentWatermarkMs():
            state.update(newest)
            state.setTimeoutTimestamp(expires)
        elif state.exists:
            state.remove()
        yield last
    else:
        # A call without a new timeout would drop the old one.
        ttl = int(last["expires_us"].iloc[0]) - newest[0]
        state.setTimeoutTimestamp(max((state.get[0] + ttl) // 1000, state.getCurrentWatermarkMs() + 1))
        yield last.assign(feature_key=None)


def stream_latest_features(spark: SparkSession, root: str, out: str | None = None, disorder: str = "1 day") -> DataFrame:
    """Online store state: the latest record per key, its expiry and whether it is still live.

    The stream's clock is the arrival time of events. A key stays in the
    stream's state until its record has expired by that clock; ``disorder`` is
    how far landed files may be out of order, and delays this. The table under
    ``out`` keeps the last record of expired keys, and a late event older than
    it never replaces it, whether or not the key is still in the state.
    """
    out = out or run_dir(spark, "latest_features")
    events = read_events(spark, f"{root}/feature_events.parquet")
    kept = F.col("event_type").isin(*TTL_SECONDS) & F.col("region").isNotNull()
    is_t = F.col("event_type") == "traffic_update"
    traffic = F.from_json("payload", TRAFFIC_SCHEMA)
    weather = F.from_json("payload", WEATHER_SCHEMA)
    updated = F.unix_micros("event_time")
    records = events.select(
        F.when(kept, F.concat(F.when(is_t, "traffic:").otherwise("weather:"), F.col("region"))).alias("feature_key"),
        updated.alias("updated_us"), "event_id", F.when(is_t, traffic["density"]).alias("traffic_density"),
        F.when(is_t, traffic["incidents"]).cast("double").alias("incident_count"), F.when(~is_t, weather["condition"]).alias("condition"),
        F.when(~is_t, weather["severity"]).cast("double").alias("severity"),
        (updated + 1_000_000 * F.when(is_t, TTL_SECONDS["traffic_update"]).otherwise(TTL_SECONDS["weather_update"])).alias("expires_us"),
        F.unix_micros("arrival_time").alias("arrival_us"))
    latest = (records.mapInPandas(newest_records, RECORD_SCHEMA).withColumn("arrival_time", F.timestamp_micros("arrival_us"))
              .withWatermark("arrival_time", disorder).groupBy("feature_key")
              .applyInPandasWithState(keep_newest, RECORD_SCHEMA, "updated_us long, event_id long", "update", "EventTimeTimeout"))
    run_upserts(latest, f"{out}/state", f"{out}/checkpoint")
    written = spark.read.parquet(f"{out}/state")
    as_of = written.agg(F.timestamp_micros(F.max("arrival_us")).alias("_as_of"))
    values = ["updated_us", "event_id", "traffic_density", "incident_count", "condition", "severity", "expires_us"]
    newest = written.where("feature_key is not null").groupBy("feature_key").agg(F.max(F.struct(*values)).alias("r")).select("feature_key", "r.*")
    expires = F.timestamp_micros("expires_us")
    return newest.crossJoin(as_of).select(
        "feature_key", "event_id", "traffic_density", F.col("incident_count").cast("int"), "condition", F.col("severity").cast("int"),
        F.timestamp_micros("updated_us").alias("updated_at"), expires.alias("expires_at"), (expires > F.col("_as_of")).alias("is_live"))


def _traffic_values(events: DataFrame, lateness: str) -> DataFrame:
    traffic = F.from_json("payload", TRAFFIC_SCHEMA)
    return (events.where(F.col("event_type") == "traffic_update")
            .withWatermark("event_time", lateness)
            .dropDuplicatesWithinWatermark(["event_id"])
            .select("event_id", "region", "event_time", traffic["density"].alias("density"),
                    traffic["incidents"].alias("incidents")))


def stream_sliding_drift(spark: SparkSession, root: str, baseline_end: str = "2024-02-01", lateness: str = "12 hours",
                         bins: int = 10, out: str | None = None) -> DataFrame:
    """PSI of streamed traffic density in seven-day windows sliding daily, against a fixed baseline period.

    The stream keeps per (window, bin) counts in its state. Once the watermark
    has passed a window's end, its result is appended to ``windows`` under
    ``out``; windows still open when the input is drained are added on return.
    """
    out = out or run_dir(spark, "sliding_drift")
    path = f"{root}/feature_events.parquet"
    baseline_path = f"{run_dir(spark, 'drift_baseline')}/values"
    (spark.read.schema(EVENT_SCHEMA).parquet(path).where(F.col("event_type") == "traffic_update")
     .dropDuplicates(["event_id"]).where(F.col("event_time") < utc_instant(baseline_end))
     .select(F.lit("density").alias("feature"), F.from_json("payload", TRAFFIC_SCHEMA)["density"].alias("value"))
     .where(F.col("value").isNotNull()).write.parquet(baseline_path))
    baseline = spark.read.parquet(baseline_path)
    bounds = drift.histogram_bounds(baseline, bins).collect()
    vals = _traffic_values(read_events(spark, path), lateness).where(
        F.col("density").isNotNull() & (F.col("event_time") >= utc_instant(baseline_end)))
    if bounds:
        lo, hi = bounds[0]["lo"], bounds[0]["hi"]
        binned = vals.withColumn("bin", drift.equal_width_bin(F.col("density"), F.lit(lo), F.lit(hi), bins))
    else:
        binned = vals.withColumn("bin", F.lit(None).cast("int"))
    counts = binned.groupBy(F.window("event_time", "7 days", "1 day").alias("w"), "bin").agg(
        F.count(F.lit(1)).alias("n"), F.max("event_time").alias("last_event"))

    def results() -> DataFrame:
        prod = latest_upserts(spark, f"{out}/counts", ["w", "bin"]).select(
            F.col("w.start").alias("window_start"), F.lit("density").alias("feature"), "bin", "n")
        psi = drift.psi_from_counts(baseline, prod, ["window_start"], bins)
        windows = prod.groupBy("window_start").agg(F.sum("n").alias("n_rows"))
        return (windows.join(psi.select("window_start", "psi"), "window_start", "left")
                .select("window_start", (F.col("window_start") + F.expr("INTERVAL 7 DAYS")).alias("window_end"),
                        F.col("n_rows").cast("long"), "psi", drift_status("psi").alias("status")))

    def write_closed(batch_id: int) -> None:
        # Spark drops late rows by the watermark of the batch before, so a window is final one batch after it.
        def watermark(before: int) -> F.Column:
            return F.max(F.when(F.col("_batch") < before, F.col("last_event"))) - F.expr(f"INTERVAL {lateness}")

        marks = spark.read.parquet(f"{out}/counts").agg(watermark(batch_id).alias("now"), watermark(batch_id - 1).alias("earlier"))
        newly = (F.col("window_end") <= F.col("now")) & (F.col("earlier").isNull() | (F.col("window_end") > F.col("earlier")))
        closed = results().crossJoin(marks).where(newly).drop("now", "earlier")
        closed.withColumn("_batch", F.lit(batch_id)).write.mode("append").parquet(f"{out}/windows")

    run_upserts(counts, f"{out}/counts", f"{out}/checkpoint", after=write_closed)
    closed = latest_upserts(spark, f"{out}/windows", ["window_start"])
    return closed.unionByName(results().join(closed, "window_start", "left_anti"))


def stream_hourly_spikes(spark: SparkSession, root: str, baseline_end: str = "2024-02-01", lateness: str = "12 hours",
                         out: str | None = None) -> DataFrame:
    """Regions whose hourly incident total exceeds their baseline hourly mean by three deviations."""
    out = out or run_dir(spark, "hourly_spikes")
    vals = _traffic_values(read_events(spark, f"{root}/feature_events.parquet"), lateness).where(
        F.col("region").isNotNull() & F.col("incidents").isNotNull())
    hourly = vals.groupBy("region", F.window("event_time", "1 hour").alias("w")).agg(F.sum("incidents").alias("total"))
    run_upserts(hourly, f"{out}/hourly", f"{out}/checkpoint")
    rows = latest_upserts(spark, f"{out}/hourly", ["region", "w"]).select("region", F.col("w.start").alias("window_start"), "total")
    before = F.col("window_start") < utc_instant(baseline_end)
    base = rows.where(before).groupBy("region").agg(F.avg("total").alias("baseline_mean"),
                                                    F.stddev_pop("total").alias("baseline_std"))
    return (rows.where(~before).join(base, "region", "left")
            .select("region", "window_start", F.col("total").cast("long").alias("total_incidents"),
                    "baseline_mean", "baseline_std",
                    F.coalesce(F.col("total") > F.col("baseline_mean") + 3 * F.col("baseline_std"), F.lit(False)).alias("is_spike")))
