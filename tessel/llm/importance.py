"""Draw the documents most like a target text collection, by importance resampling on hashed words.

The features of a text are its runs of consecutive words, hashed to buckets by
CRC-32. A bucket's gain compares its share in the target with that in the
documents; a document's weight is the mean gain of its features. Random noise
of Gumbel shape on top of the weights makes taking the highest scores a draw
without replacement.

Few words make up most of any text. Their CRC states are computed once and
looked up, and so are the states of frequent pairs; all other features are
hashed directly, which gives the same buckets.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.llm.common import bytes_of, ordered, read, saved, text_blocks

BUCKETS, SEED = 10_000, 2024
LEAST_WORDS, DRAWN_PERCENT = 20, 10
# Words and pairs with at least this share of all features are looked up, so the table is bounded.
HEAD = 4096
BLOCK = 1 << 20

LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[0x41:0x5B] += 32
IN_WORD = np.zeros(256, dtype=bool)
for first, last in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
    IN_WORD[first:last + 1] = True


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The words of texts that lie end to end, and the number of words before each text (one more than texts)."""
    data = LOWERED[data]
    inside = np.concatenate([[False], IN_WORD[data], [False]])
    # A word ends where its text does.
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    bounds = np.concatenate([[0], np.cumsum(ends - starts)])
    letters = pa.py_buffer(np.ascontiguousarray(data[inside[1:-1]]))
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), letters]), np.searchsorted(starts, offsets)


class FeatureHashes:
    """CRC-32 of every run of words, from a table of the frequent ones."""

    def __init__(self, frequent: list[bytes]):
        self.words = [w for w in frequent if b" " not in w]
        self.states = np.array([zlib.crc32(w) for w in self.words], np.uint32)
        number = {w: i for i, w in enumerate(self.words)}
        # A frequent pair is known by the numbers of its two words, which are frequent as well.
        pairs = [(number[a] * HEAD + number[b], zlib.crc32(a + b" " + b)) for a, b in (w.split(b" ") for w in frequent if b" " in w)
                 if a in number and b in number]
        self.pairs, self.pair_states = (np.array(c, np.int64) for c in zip(*sorted(pairs))) if pairs else (np.zeros(0, np.int64),) * 2

    def of(self, words: pa.Array, before: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
        """Text number and CRC of each run of 1 to ``longest`` words."""
        text = np.repeat(np.arange(len(before) - 1), np.diff(before))
        head = pc.fill_null(pc.index_in(words, value_set=pa.array(self.words, pa.large_binary())), -1).to_numpy().astype(np.int64)
        states = np.zeros(len(words), np.uint32)
        states[head >= 0] = self.states[head[head >= 0]]
        tail = np.flatnonzero(head < 0)
        states[tail] = np.fromiter(map(zlib.crc32, words.take(pa.array(tail)).to_numpy(zero_copy_only=False)), np.uint32, len(tail))
        texts, crcs = [text], [states]
        for more in range(1, longest):
            # Runs one word longer: those whose last word belongs to the same text go on from the state of the run before.
            at = np.flatnonzero(text[:-more] == text[more:])
            longer, known = np.zeros(len(at), np.uint32), np.zeros(len(at), dtype=bool)
            if more == 1 and len(self.pairs):
                pair = np.where((head[at] >= 0) & (head[at + 1] >= 0), head[at] * HEAD + head[at + 1], -1)
                place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
                known = self.pairs[place] == pair
                longer[known] = self.pair_states[place[known]]
            tail = at[~known]
            added = words.take(pa.array(tail + more)).to_numpy(zero_copy_only=False)
            longer[~known] = np.fromiter((zlib.crc32(b" " + w, s) for w, s in zip(added, states[tail].tolist())), np.uint32, len(tail))
            states = np.zeros(len(words), np.uint32)
            states[at] = longer
            texts.append(text[at])
            crcs.append(longer)
        return np.concatenate(texts), np.concatenate(crcs)


def frequent_features(documents: DataFrame, longest: int) -> list[bytes]:
    """All words, and pairs if ``longest`` is over 1, with a share of at least 1 / HEAD of a corpus' features.

    A feature of that share in the whole corpus has it in at least one block of
    text, so the others of each block need not be counted.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, limit=BLOCK):
            words, before = words_of(*bytes_of(batch))
            runs = [words]
            if longest > 1 and len(words) > 1:
                inside = np.delete(np.arange(len(words) - 1), np.setdiff1d(before[1:-1] - 1, [-1, len(words) - 1]))
                runs.append(pc.binary_join_element_wise(words.take(pa.array(inside)), words.take(pa.array(inside + 1)), pa.scalar(b" ", pa.large_binary())))
            for run in runs:
                counts = pc.value_counts(run)
                often = pc.greater_equal(pc.multiply(counts.field(1), HEAD), len(run))
                yield pa.RecordBatch.from_arrays([counts.field(0).cast(pa.binary()), counts.field(1)], names=["feature", "n"]).filter(often)

    counts = documents.select("text").mapInArrow(count, "feature binary, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    # No word holds a space.
    pair = F.contains("feature", F.lit(b" "))
    best = [r["feature"] for kind in (~pair, pair)[:min(longest, 2)] for r in counts.where(kind).orderBy(F.desc("n"), "feature").limit(HEAD).collect()]
    return list(map(bytes, best))


def bucket_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """Number of features in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(_buckets(batch)[0], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in hashed.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def _buckets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all features of a batch, and where each row's begin."""
    data, offsets = bytes_of(batch, "buckets")
    return data.view("<u4"), offsets // 4


def hash_features(texts: DataFrame, longest: int, buckets: int, frequent: list[bytes]) -> DataFrame:
    """``doc_id``, ``n_words`` and the ``buckets`` of all features, 4 bytes each, of every text."""
    hashes = texts.sparkSession.sparkContext.broadcast(FeatureHashes(frequent))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, limit=BLOCK):
            words, before = words_of(*bytes_of(batch))
            text, crc = hashes.value.of(words, before, longest)
            found = (crc % buckets).astype("<u4")[np.argsort(text, kind="stable")]
            ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=batch.num_rows))]) * 4
            lists = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(found)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(before)), lists], names=["doc_id", "n_words", "buckets"])

    return texts.select("doc_id", "text").mapInArrow(find, "doc_id long, n_words long, buckets binary")


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares, rounded down."""
    t_all, s_all = float(target.sum() + len(target)), float(source.sum() + len(source))
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all))) for t, s in zip(target.tolist(), source.tolist())])


def weigh(hashed: DataFrame, gains: np.ndarray) -> DataFrame:
    """``weight``, the mean gain of each document's features, rounded down; 0 without features."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, at = _buckets(batch)
            sums = np.concatenate([[0], np.cumsum(gains[found])])[at]
            n = np.diff(at)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_words"), pa.array(n), pa.array(np.diff(sums) // np.maximum(n, 1))],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    return hashed.mapInArrow(add, "doc_id long, n_words long, n_features long, weight long")


def resample(documents: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS, percent: int = DRAWN_PERCENT,
             least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, likest to the ``target`` texts first.

    Returns one row per document: ``doc_id``, ``n_features``, ``weight``,
    ``score`` and ``rank`` (from 1, null if not drawn). Null texts have no
    features and weight 0. Equal scores go to the smaller ``doc_id``; repeated
    rows are drawn one by one. An empty target leaves all buckets equal there.
    Other columns are ignored.
    """
    frequent = frequent_features(documents, longest)
    hashed = saved(hash_features(documents, longest, buckets, frequent), "importance")
    wanted = saved(hash_features(target.select(F.lit(0).cast("long").alias("doc_id"), "text"), longest, buckets, frequent), "importance")
    gains = bucket_gains(bucket_counts(wanted, buckets), bucket_counts(hashed, buckets))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    scored = saved(weigh(hashed, gains).withColumns({"score": F.col("weight") + noise, "fit": F.col("n_words") >= least_words}), "importance")
    place = ordered(scored.withColumn("_down", -F.col("score")), "fit", ["_down", "doc_id"], "place", "fitting")
    drawn = F.col("fit") & (F.col("place") < F.floor(F.col("fitting") * percent / 100))
    return place.select("doc_id", "n_features", "weight", "score", F.when(drawn, F.col("place") + 1).alias("rank"))


def drawn_documents(spark: SparkSession, root: str) -> DataFrame:
    """The tenth of the documents that a draw by likeness to the benchmark texts takes."""
    return resample(read(spark, root, "documents"), read(spark, root, "benchmark"))
