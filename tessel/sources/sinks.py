"""Table writers: replace a table, append to a partitioned log, versioned feature groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the table as written."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.format(fmt).load(path)


def append_partitioned(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Append rows to a partitioned table; existing files are never rewritten."""
    df.write.mode("append").format(fmt).partitionBy(*partition_by).save(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Rewrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    (df.write.mode("overwrite").format(fmt).partitionBy(*partition_by)
     .option("partitionOverwriteMode", "dynamic").save(path))


def read_partitioned(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).option("mergeSchema", "true").load(path)


def lineage_cut(df: DataFrame) -> DataFrame:
    """Cut a long lineage with a reliable checkpoint in the shared checkpoint folder."""
    return df.checkpoint(eager=True)


def count_where(df: DataFrame, **conditions) -> dict:
    """Counts of rows matching named conditions in one aggregate."""
    row = df.agg(*[F.count_if(c).alias(k) for k, c in conditions.items()]).first()
    return row.asDict() if row else {k: 0 for k in conditions}
