"""Exact top-k inner-product search with a vector-approximation file.

The approximation file holds one small code per vector component: the cell of
an even grid that the value lies in. A scan of the codes bounds every score
from both sides. Only vectors whose upper bound reaches the k-th best lower
bound of a query are then read in full, so the result is exact.

Equal vectors are collapsed first, each keeping its smallest ids, so a vector
that many rows share costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessel.llm.common import read, saved

BLOCK_ROWS = 2048


def _packed(df: DataFrame, bound: str) -> DataFrame:
    """Pack rows of (id, values) into blocks of one row each."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(lo, BLOCK_ROWS)
                ids = part.column(0).to_numpy()
                values = part.column(1).flatten().to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array([ids.tobytes()]), pa.array([values.tobytes()])],
                                                 names=[f"{bound}_ids", f"{bound}_values"])

    return df.mapInArrow(pack, f"{bound}_ids binary, {bound}_values binary")


def _scan(width: int, low: int, k: int):
    """Bound the scores of a query block against a code block; keep what may be among the best k."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids = np.frombuffer(row["q_ids"], np.int64)
                queries = np.frombuffer(row["q_values"], np.int64).reshape(len(query_ids), -1).astype(np.float64)
                ids = np.frombuffer(row["v_ids"], np.int64)
                codes = np.frombuffer(row["v_values"], np.int32).reshape(len(ids), -1)
                middle = codes * float(width) + low + (width - 1) / 2
                score = queries @ middle.T
                slack = np.abs(queries).sum(axis=1) * (width - 1) / 2
                best = min(k, len(ids))
                floor = np.partition(score, -best, axis=1)[:, -best] - 2 * slack
                q, v = np.nonzero(score >= floor[:, None])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[q]), pa.array(ids[v]), pa.array(score[q, v] - slack[q]), pa.array(score[q, v] + slack[q])],
                    names=["query_id", "vector", "lower", "upper"])

    return scan


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, bits: int = 8) -> DataFrame:
    """The ``k`` best other vectors of each query by inner product.

    Both inputs have ``vec_id`` (long) and ``v`` (array of long). Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller ``vec_id`` and a query never finds its own id. Null vectors,
    vectors with null components and vectors of another length than the most
    frequent one take no part. Repeated rows count once. An empty side gives an
    empty result. Other columns are ignored.
    """
    whole = F.col("v").isNotNull() & ~F.exists("v", lambda x: x.isNull()) & (F.size("v") > 0)
    vectors, queries = (df.where(whole).select("vec_id", "v") for df in (vectors, queries))
    shape = vectors.groupBy(F.size("v").alias("n")).agg(
        F.count("*").alias("rows"), F.min(F.array_min("v")).alias("low"), F.max(F.array_max("v")).alias("high")
    ).orderBy(F.desc("rows"), "n").first()
    if shape is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = max(1, -(-(shape.high - shape.low + 1) // (1 << bits)))

    smallest = Window.partitionBy("v").orderBy("vec_id")
    ids = (vectors.where(F.size("v") == shape.n).distinct()
           .withColumn("n", F.row_number().over(smallest)).where(F.col("n") <= k + 1))
    distinct = saved(ids.groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                     .withColumn("vector", F.col("ids")[0]), "vector-search")
    codes = distinct.select("vector", F.transform("v", lambda x: F.floor((x - shape.low) / width).cast("int")).alias("code"))
    asked = queries.where(F.size("v") == shape.n).distinct()
    pairs = _packed(asked, "q").crossJoin(_packed(codes, "v"))
    # One vector more than k: a query's own vector may be among the best.
    bounds = saved(pairs.mapInArrow(_scan(width, shape.low, k + 1), "query_id long, vector long, lower double, upper double"),
                   "vector-search")
    best = Window.partitionBy("query_id").orderBy(F.desc("lower"), "vector")
    floor = (bounds.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1)
             .groupBy("query_id").agg(F.min("lower").alias("floor")))
    read_in_full = bounds.join(floor, "query_id").where(F.col("upper") >= F.col("floor")).select("query_id", "vector")
    score = F.aggregate(F.zip_with("v", "q", lambda a, b: a * b), F.lit(0).cast("long"), lambda s, x: s + x)
    scored = (read_in_full.join(distinct, "vector")
              .join(asked.select(F.col("vec_id").alias("query_id"), F.col("v").alias("q")), "query_id")
              .select("query_id", score.alias("score"), F.explode("ids").alias("vec_id"))
              .where(F.col("vec_id") != F.col("query_id")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding, on components scaled to integers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    x = F.col("embedding")
    vectors = read(spark, root, "embeddings").where(x.isNotNull() & F.forall(x, finite)).select(
        "vec_id", F.transform(x, lambda c: F.floor(c.cast("double") * 256).cast("long")).alias("v"))
    return top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0))
