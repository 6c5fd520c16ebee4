"""Raw landing jobs: clean raw flight records into the silver flights table, and
make a stand-in transactions table shaped like the real one."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType, TimestampType,
)

from tessel.functions.columns import norm_text, uniform
from tessel.session import run_dir
from tessel.sources.sinks import overwrite_table
from tessel.sources.tables import FLIGHT_COLUMNS, clean_flights, read_table

log = logging.getLogger(__name__)

# Declared schema of raw flight records as they land.
RAW_FLIGHT_SCHEMA = StructType([
    StructField("flight_id", LongType()), StructField("flight_number", StringType()),
    StructField("origin", StringType()), StructField("destination", StringType()),
    StructField("via_airport", StringType()), StructField("aircraft_type", StringType()),
    StructField("departure_time", TimestampNTZType()), StructField("status", StringType()),
    StructField("actual_delay_mins", DoubleType()), StructField("taxi_out_mins", DoubleType()),
    StructField("gates_in_use", IntegerType()), StructField("remarks", StringType()),
    StructField("ingested_at", TimestampType()),
])

VALID_STATUSES = ("on_time", "delayed", "cancelled", "diverted")


def validate_flights(latest: DataFrame, airports: DataFrame) -> DataFrame:
    """Add a quarantine reason (null when valid) to each kept flight record."""
    codes = airports.select(F.col("airport_code").alias("_code")).distinct()

    def known(c: str) -> DataFrame:
        return codes.select(F.col("_code").alias(c), F.lit(True).alias(f"_k_{c}"))

    j = (latest.join(known("origin"), "origin", "left").join(known("destination"), "destination", "left")
         .join(known("via_airport"), "via_airport", "left"))
    reason = (F.when(F.col("status").isNull() | ~F.col("status").isin(*VALID_STATUSES), "invalid_status")
              .when(F.col("_k_origin").isNull(), "unknown_origin")
              .when(F.col("_k_destination").isNull(), "unknown_destination")
              .when(F.col("origin") == F.col("destination"), "origin_equals_destination")
              .when(F.col("via_airport").isNotNull() & F.col("_k_via_airport").isNull(), "unknown_via")
              .when(F.col("via_airport").isNotNull() & ((F.col("via_airport") == F.col("origin")) | (F.col("via_airport") == F.col("destination"))),
                    "via_equals_endpoint"))
    return j.withColumn("reason", reason).drop("_k_origin", "_k_destination", "_k_via_airport")


def ingest_flights(raw: DataFrame, airports: DataFrame, silver_path: str, quarantine_path: str) -> tuple[DataFrame, dict]:
    """Latest record per flight, normalised and validated; writes silver and quarantine tables.

    Returns the silver table as written and the counts read, repeats collapsed,
    quarantined and written.
    """
    latest = clean_flights(raw)
    checked = validate_flights(latest, airports)
    silver = overwrite_table(checked.where(F.col("reason").isNull()).select(*FLIGHT_COLUMNS), silver_path)
    quarantine = overwrite_table(checked.where(F.col("reason").isNotNull()), quarantine_path)
    read_n = raw.count()
    distinct_n = raw.select("flight_id", "ingested_at").distinct().count()
    counts = {"read": read_n, "repeats_collapsed": read_n - distinct_n,
              "quarantined": quarantine.count(), "written": silver.count()}
    log.info("raw flight ingest: %s", counts)
    return silver, counts


def raw_flight_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land raw flight records as the clean silver flights table."""
    out = out or run_dir(spark, "silver_flights")
    raw = spark.read.schema(RAW_FLIGHT_SCHEMA).parquet(f"{root}/flights.parquet")
    silver, _ = ingest_flights(raw, read_table(spark, root, "airports"), f"{out}/flights", f"{out}/quarantine")
    return silver


# Shares of the five most frequent cities in the stand-in table.
CITY_SHARES = (0.35, 0.30, 0.20, 0.14, 0.01)
MERCHANT_TYPES = ("retail", "online", "atm", "restaurant")


def generate_transactions(spark: SparkSession, root: str, n: int | None = None, seed: int = 42) -> DataFrame:
    """A stand-in transactions table: weighted cities, uniform merchants and hours, exponential amounts and ages, a 1% label.

    Cities are the most frequent trimmed, lower-cased cities of the real table;
    n defaults to its number of distinct transactions. Every draw is a hash of
    (seed, txn_id, draw name), so the same n and seed give the same rows.
    """
    real = read_table(spark, root, "transactions")
    cities = (real.select(norm_text("city").alias("city")).where(F.col("city").isNotNull())
              .groupBy("city").count().orderBy(F.desc("count"), F.asc("city")).limit(len(CITY_SHARES)).collect())
    names = [r["city"] for r in cities]
    if n is None:
        n = real.select("txn_id").distinct().count()
    ids = spark.range(1, n + 1).select(F.col("id").alias("txn_id"))
    u_city = uniform(seed, "txn_id", tag="city")
    city = None
    edge = 0.0
    shares = CITY_SHARES[:len(names)]
    total = sum(shares) or 1.0
    for name, share in zip(names, shares):
        edge += share / total
        city = F.when(u_city < edge, F.lit(name)) if city is None else city.when(u_city < edge, F.lit(name))
    city = city.otherwise(F.lit(names[-1])) if city is not None else F.lit(None).cast("string")
    merchants = F.array(*[F.lit(m) for m in MERCHANT_TYPES])
    return ids.select(
        "txn_id", city.alias("city"),
        F.element_at(merchants, (F.floor(uniform(seed, "txn_id", tag="merchant") * 4) + 1).cast("int")).alias("merchant_type"),
        (-1000.0 * F.log1p(-uniform(seed, "txn_id", tag="amount"))).alias("amount"),
        (-365.0 * F.log1p(-uniform(seed, "txn_id", tag="age"))).alias("age_days"),
        F.floor(uniform(seed, "txn_id", tag="hour") * 24).cast("int").alias("hour_of_day"),
        (uniform(seed, "txn_id", tag="fraud") < 0.01).cast("int").alias("is_fraud"))
