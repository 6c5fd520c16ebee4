"""Document quality by a similarity-weighted vote of the nearest labelled documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tessel.llm.common import read, text_blocks
from tessel.llm.latent import TEXT_BYTES, LatentSpace, labelled_weights, pair_weights

# Bounds the broadcast: 6,000 vectors of 64 floats are 1.5 MB.
LABELLED_DOCS = 6000
NEIGHBOURS = 15
# Raises the cosine, so that close neighbours outweigh merely related ones.
SHARPNESS = 8
KEEP_FROM = 0.7


def vote(vectors: np.ndarray, known: np.ndarray, labels: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
    """Share of label 1 among the nearest known vectors, each weighted by its cosine."""
    cosine = vectors @ known.T
    k = min(neighbours, len(known))
    near = np.argpartition(cosine, -k, axis=1)[:, -k:]
    weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 1e-3) ** SHARPNESS
    return (weight * labels[near]).sum(axis=1) / weight.sum(axis=1)


def score_quality(documents: DataFrame, labelled: DataFrame, labelled_docs: int = LABELLED_DOCS, name: str = "score") -> DataFrame:
    """Add a score ``name`` (0 to 1, higher is better) to documents with ``doc_id`` and ``text``.

    ``labelled`` has ``doc_id`` and ``quality`` (0 or 1, null is ignored); at
    most ``labelled_docs`` of its rows are used. Every document is compared with
    all of them. Null and empty texts are scored like very short texts; without
    any labelled document every score is 0.5. Equal texts get equal scores, and
    an input column of that name is replaced.
    """
    documents = documents.drop(name)
    weights, labels = labelled_weights(documents, labelled, "quality", labelled_docs)
    schema = StructType([*documents.schema, StructField(name, DoubleType())])
    if not len(labels):
        return documents.withColumn(name, F.lit(0.5))
    space = LatentSpace(weights)
    model = documents.sparkSession.sparkContext.broadcast((space, space.project(weights), np.array(labels, dtype=np.float32)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space, known, labels = model.value
        for batch in text_blocks(batches, limit=TEXT_BYTES):
            found = vote(space.project(pair_weights(batch)), known, labels).astype(np.float64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.clip(found, 0, 1))], names=[*batch.schema.names, name])

    return documents.mapInArrow(score, schema)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and decision of every document; a quarter of the labels is held out."""
    labels = read(spark, root, "labels").where(~held_out(F.col("doc_id")))
    scored = score_quality(read(spark, root, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
