"""Column expressions shared by the jobs. All are built-in Spark expressions."""

from __future__ import annotations

import math
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hours of the day that make up each time bucket; any other hour is off_peak.
TIME_BUCKETS = (("morning_peak", 5, 9), ("midday", 10, 14), ("evening_peak", 15, 19))
OFF_PEAK = "off_peak"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_bucket_of_hour(hour: str | Column) -> Column:
    """Bucket name of an hour 0-23: 5-9 morning_peak, 10-14 midday, 15-19 evening_peak, else off_peak."""
    h = col(hour)
    expr = None
    for name, lo, hi in TIME_BUCKETS:
        expr = (F.when(h.between(lo, hi), F.lit(name)) if expr is None
                else expr.when(h.between(lo, hi), F.lit(name)))
    return F.when(h.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(OFF_PEAK)))


def utc_seconds(ts: str | Column) -> Column:
    """Seconds since the epoch of an instant; independent of the session time zone."""
    return F.unix_seconds(col(ts))


def utc_hour(ts: str | Column) -> Column:
    """Hour 0-23 of an instant read in UTC, whatever the session time zone."""
    return F.pmod(F.floor(utc_seconds(ts) / 3600), F.lit(24)).cast("int")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant read in UTC."""
    return F.date_from_unix_date(F.floor(utc_seconds(ts) / 86400).cast("int"))


def utc_instant(text: str) -> Column:
    """A literal instant given as UTC wall-clock text such as '2024-10-01' or '2024-10-01 06:00'."""
    value = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    return F.timestamp_seconds(F.lit(int(value.timestamp())))


def local_time(text: str) -> Column:
    """A literal wall-clock time (timestamp_ntz)."""
    return F.lit(datetime.fromisoformat(text)).cast("timestamp_ntz")


def week_start_utc(ts: str | Column) -> Column:
    """Monday 00:00 UTC of the week holding an instant."""
    days = F.floor(utc_seconds(ts) / 86400)
    # 1970-01-01 was a Thursday, so day 0 is 3 days after a Monday.
    monday = days - F.pmod(days + 3, F.lit(7))
    return F.timestamp_seconds(monday * 86400)


def round_half_up(c: str | Column, places: int) -> Column:
    """floor(x * 10^d + 0.5) / 10^d, the same on every engine."""
    scale = float(10 ** places)
    return F.floor(col(c) * scale + 0.5) / scale


def nan_to_null(c: str | Column) -> Column:
    x = col(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def norm_text(c: str | Column) -> Column:
    """Trimmed and lower-cased text."""
    return F.lower(F.trim(col(c)))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_km: float = 6371.0) -> Column:
    """Great-circle distance in kilometres."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * radius_km * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def score_label(score: str | Column) -> Column:
    """LOW below 0.33, MEDIUM below 0.66, else HIGH."""
    s = col(score)
    return F.when(s < 0.33, "LOW").when(s < 0.66, "MEDIUM").otherwise("HIGH")


def drift_status(psi: str | Column) -> Column:
    """OK below 0.1, WARNING below 0.2, else ALERT."""
    p = col(psi)
    return F.when(p.isNull(), F.lit(None).cast("string")).when(p < 0.1, "OK").when(p < 0.2, "WARNING").otherwise("ALERT")


def uniform(seed: int, *parts: str | Column, tag: str = "") -> Column:
    """A uniform draw on [0, 1) fixed by seed, tag and the given columns.

    It is a hash of the row's identity, so it does not change with partitioning,
    row order or retries of a lost task.
    """
    h = F.xxhash64(F.lit(seed), F.lit(tag), *[col(p) for p in parts])
    return (F.shiftrightunsigned(h, 11).cast("double")) / float(2 ** 53)


def safe_div(a: str | Column, b: str | Column) -> Column:
    return F.try_divide(col(a), col(b))


TWO_PI = 2 * math.pi
