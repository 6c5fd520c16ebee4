"""Shared helpers of the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessel.session import run_dir

# Text handled at once inside a task; long texts make a block of their own.
BLOCK_BYTES = 1 << 20


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write a step's rows to the shared folder and read them back.

    Later steps then start from files that every executor can reach, and
    nothing before them runs twice.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(rows: DataFrame, group: str, order: list[str], name: str, buckets: int = 64) -> DataFrame:
    """Number the rows of each group from 0 without a gap, in no promised order.

    Each group is dealt to hashed buckets; a row's number is its place in its
    bucket after the rows of earlier buckets, so a large group is no one task's
    work. ``rows`` must be a written table, and rows equal in ``order`` must be
    interchangeable.
    """
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(group, "_bucket").agg(F.count("*").alias("_n"))
              .select(group, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")))
    place = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order)) - 1
    return dealt.join(starts, [group, "_bucket"]).withColumn(name, place + F.col("_start")).drop("_bucket", "_start")


def ordered(rows: DataFrame, group: str, order: list[Column | str], name: str, total: str | None = None) -> DataFrame:
    """Number the rows of each group from 0 in ascending ``order``, and count each group's rows as ``total``.

    Rows are dealt to sorted ranges, so a large group is spread over many
    tasks; only the ranges' sizes are added up. ``rows`` must be a written
    table, whose row order then breaks ties, and ``group`` must not be null.
    """
    dealt = saved(rows.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(group, *order, "_row")
                  .sortWithinPartitions(group, *order, "_row").drop("_row").withColumn("_at", F.monotonically_increasing_id())
                  .withColumn("_range", F.spark_partition_id()), "ordered")
    of_group, earlier = Window.partitionBy(group), Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (dealt.groupBy(group, "_range").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
              .select(group, "_range", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
                      F.sum("_n").over(of_group).alias(total or "_total")))
    return (dealt.join(ranges, [group, "_range"]).withColumn(name, F.col("_at") + F.col("_shift"))
            .drop("_range", "_at", "_shift", "_total"))


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slice record batches so that each slice holds about ``limit`` bytes of text at most."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for lo, hi in zip(cuts, cuts[1:]):
            yield batch.slice(lo, hi - lo)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch, null as empty."""
    return pc.fill_null(batch.column(column), "").to_pylist()


def bytes_of(batch: pa.RecordBatch, column: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text or binary column end to end, and the offsets of its rows (one more than rows)."""
    col = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
    offsets = np.frombuffer(col.buffers()[1], dtype=np.int64)[col.offset:col.offset + len(col) + 1]
    data = np.frombuffer(col.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))
