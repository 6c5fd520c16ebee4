"""Latent-semantic vectors of texts, from counts of neighbouring byte pairs.

Byte pairs cover whole texts in any script at a few nanoseconds a byte. They
are weighted by how few labelled texts hold them and projected on the main
directions of the labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessel.llm.common import bytes_of, text_blocks

PAIRS = 2048
# Text weighed at once: each byte takes some 60 bytes of arrays on the way.
TEXT_BYTES = 1 << 20
# One more feature than pairs: how many words repeat the word before them.
WIDTH = PAIRS + 1


def pair_weights(batch: pa.RecordBatch) -> np.ndarray:
    """One row per text: the square root of each hashed byte pair's share, and of the share of stuttered words.

    A line break is set before and after each text, so an empty text has a pair too.
    """
    data, offsets = bytes_of(batch)
    rows = batch.num_rows
    framed = np.full(len(data) + 2 * rows, 10, dtype=np.uint32)
    owner = np.repeat(np.arange(rows), np.diff(offsets))
    framed[np.arange(len(data)) + 2 * owner + 1] = data
    sizes = np.diff(offsets) + 2
    code = ((framed[:-1] * 256 + framed[1:]) * np.uint32(2654435761)) >> np.uint32(21)
    row = np.repeat(np.arange(rows, dtype=np.int64), sizes)
    counts = np.bincount(row[:-1] * PAIRS + code, weights=row[:-1] == row[1:], minlength=rows * PAIRS)
    shares = np.empty((rows, WIDTH), dtype=np.float32)
    shares[:, :PAIRS] = counts.reshape(rows, PAIRS) / (sizes - 1)[:, None]
    shares[:, PAIRS] = stutter(framed, row, rows)
    return np.sqrt(shares)


def stutter(data: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Share of each text's words that equal the word before them, by length and byte sums."""
    blank = data <= 32
    first = np.flatnonzero(~blank[1:] & blank[:-1]) + 1
    last = np.flatnonzero(blank[1:] & ~blank[:-1]) + 1
    wide = data.astype(np.int64)
    total = np.concatenate([[0], np.cumsum(wide * wide * wide * (1 + (np.arange(len(data)) - np.maximum.accumulate(
        np.where(blank, np.arange(len(data)), 0))) % 64))])
    sums, sizes, owner = total[last] - total[first], last - first, row[first]
    same = (sums[1:] == sums[:-1]) & (sizes[1:] == sizes[:-1]) & (owner[1:] == owner[:-1])
    words = np.bincount(owner, minlength=rows)
    return np.bincount(owner[1:][same], minlength=rows) / np.maximum(words, 1)


class LatentSpace:
    """Directions fitted on a bounded set of texts."""

    def __init__(self, weights: np.ndarray, dims: int = 64):
        self.scale = np.log((1 + len(weights)) / (1 + (weights > 0).sum(axis=0))).astype(np.float32) + 1
        shared = np.zeros((weights.shape[1], weights.shape[1]), np.float32)
        for lo in range(0, len(weights), 512):
            scaled = weights[lo:lo + 512] * self.scale
            shared += scaled.T @ scaled
        self.axes = np.linalg.eigh(shared)[1][:, ::-1][:, :dims].astype(np.float32)

    def project(self, weights: np.ndarray) -> np.ndarray:
        """Vectors of length one."""
        at = (weights * self.scale) @ self.axes
        return at / np.maximum(np.linalg.norm(at, axis=1, keepdims=True), 1e-9)


def labelled_weights(documents: DataFrame, labelled: DataFrame, label: str, limit: int) -> tuple[np.ndarray, list]:
    """Pair weights and labels of at most ``limit`` labelled documents, picked by a hash of their id."""
    picked = labelled.where(F.col(label).isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    texts = documents.select("doc_id", "text").join(F.broadcast(picked.select("doc_id", F.col(label).alias("label"))), "doc_id")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, limit=TEXT_BYTES):
            rows = [row.tobytes() for row in pair_weights(batch).astype(np.float16)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(rows, pa.binary())],
                                             names=["doc_id", "label", "weights"])

    kind = dict(texts.dtypes)["label"]
    rows = texts.mapInArrow(weigh, f"doc_id long, label {kind}, weights binary").toPandas().sort_values(["doc_id", "weights"])
    weights = np.frombuffer(b"".join(rows.weights), np.float16).astype(np.float32).reshape(-1, WIDTH)
    return weights, rows.label.tolist()
