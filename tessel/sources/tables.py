"""Readers for the raw tables, with the cleaning rules every job shares.

Each reader selects only the columns it needs, so Parquet scans read those
columns alone, and filters written after it reach the scan as pushed filters.
De-duplication is a keyed aggregate: map-side partial aggregation collapses
repeats before the shuffle, and the keys (flight, transaction, trip, event
ids) are near-unique, so no key can be hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.functions.columns import nan_to_null, norm_text


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` stored under ``root`` (``root/name.parquet`` for Parquet)."""
    if fmt == "parquet":
        return spark.read.parquet(f"{root}/{name}.parquet")
    return spark.read.format(fmt).load(f"{root}/{name}")


class Tables:
    """Lazy access to the tables of one dataset folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


FLIGHT_COLUMNS = [
    "flight_id", "flight_number", "origin", "destination", "via_airport", "aircraft_type",
    "departure_time", "status", "actual_delay_mins", "taxi_out_mins", "gates_in_use", "ingested_at",
]


def latest_per_key(df: DataFrame, key: str, order_col: str, columns: list[str]) -> DataFrame:
    """Per key, the record with the greatest ``order_col``.

    An aggregate of ``max(struct(order_col, ...))``: it combines map-side, so the
    shuffle carries at most one record per key and partition. Records equal in
    key and order column are copies, so the pick is deterministic.
    """
    rest = [c for c in columns if c not in (key, order_col)]
    packed = F.max(F.struct(F.col(order_col), *[F.col(c) for c in rest])).alias("_r")
    return df.groupBy(key).agg(packed).select(key, *[F.col(f"_r.{c}").alias(c) for c in [order_col] + rest]).select(*columns)


def clean_flights(flights: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest-ingested record per flight_id with normalised values.

    flight_number trimmed and upper-cased, status trimmed and lower-cased, NaN
    in a double column turned into null. remarks are dropped. ``columns`` limits
    the record to what the caller needs, so the scan reads only those columns
    (the record is packed into one aggregate, which column pruning cannot see into).
    """
    wanted = [c for c in FLIGHT_COLUMNS if columns is None or c in columns or c in ("flight_id", "ingested_at")]
    latest = latest_per_key(flights.select(*wanted), "flight_id", "ingested_at", wanted)
    normalise = {
        "flight_number": F.upper(F.trim("flight_number")),
        "status": norm_text("status"),
        "actual_delay_mins": nan_to_null("actual_delay_mins"),
        "taxi_out_mins": nan_to_null("taxi_out_mins"),
    }
    return latest.select(*[normalise[c].alias(c) if c in normalise else F.col(c) for c in wanted])


def once_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key, for tables whose rows equal in ``key`` are copies."""
    return df.dropDuplicates([key])


def weather_once(weather: DataFrame) -> DataFrame:
    return once_per_key(weather, "report_id")


def transactions_once(transactions: DataFrame) -> DataFrame:
    return once_per_key(transactions, "txn_id")


def trips_distinct(trips: DataFrame) -> DataFrame:
    return once_per_key(trips, "trip_id")


def logs_distinct(logs: DataFrame) -> DataFrame:
    return once_per_key(logs, "log_id")


def events_once(events: DataFrame) -> DataFrame:
    return once_per_key(events, "event_id")
