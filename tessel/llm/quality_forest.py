"""Quality rules on whole texts, with an isolation forest over the rule statistics.

Each document gets the counts that common quality rules look at. Fixed limits
reject the plain cases. An isolation forest judges the rest: random splits of
the statistics set odd documents apart after few steps. The path length at
which a document counts as odd is calibrated on labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.llm.common import bytes_of, read, saved, text_blocks
from tessel.operators.stats import exact_quantiles

WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# What the forest looks at: shares, so that long texts are not odd for being long.
SHARES = ["symbols", "marks", "stutter", "word_length"]
TREES, TREE_ROWS = 200, 256
# Good documents that the threshold may give up, as a share of the labelled ones.
LOST_SHARE = 0.002
# Bad documents that may lie under what counts as the lower end of the bad ones.
LOW_SHARE = 0.05

BLANK = np.zeros(256, dtype=bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
SYMBOL, MARK, OTHER, TAIL, SPACE = range(5)
KIND = np.full(256, OTHER, dtype=np.int64)
KIND[0x80:0xC0] = TAIL
KIND[BLANK] = SPACE
KIND[list(b"!?.,;:-_=~/\\()[]{}@\"'`^+")] = MARK
KIND[list(b"#*$%&|<>")] = SYMBOL


def repeated_words(words: np.ndarray, rows: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row: words inside 8-word windows that its text has twice or more, and words equal to the word before."""
    if not len(words):
        return np.zeros(n_rows, np.int64), np.zeros(n_rows, np.int64)
    codes = pd.factorize(words)[0].astype(np.int64)
    # Numbering the words of each text apart keeps windows of different texts apart.
    same = np.unique(rows * (codes.max() + 1) + codes, return_inverse=True)[1]
    stutter = np.bincount(rows[1:][same[1:] == same[:-1]], minlength=n_rows)
    window, width = same, 1
    while width < WINDOW and len(window) > width:
        window = np.unique(window[:-width] * (window.max() + 1) + window[width:], return_inverse=True)[1]
        width *= 2
    covered = np.zeros(len(words) + 1, np.int64)
    if width == WINDOW:
        twice = np.flatnonzero(np.bincount(window)[window] > 1)
        np.add.at(covered, twice, 1)
        np.add.at(covered, twice + WINDOW, -1)
    return np.bincount(rows[np.cumsum(covered[:-1]) > 0], minlength=n_rows), stutter


def rule_statistics(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Counts and shares of every text of a batch; a null text counts as empty."""
    data, offsets = bytes_of(batch)
    n = batch.num_rows
    owner = np.repeat(np.arange(n), np.diff(offsets))
    kinds = np.bincount(owner * 5 + KIND[data], minlength=n * 5).reshape(n, 5)
    texts = [data[a:b].tobytes() for a, b in zip(offsets, offsets[1:])]
    split = [t.split() for t in texts]
    n_words = np.array([len(w) for w in split], dtype=np.int64)
    words = np.empty(n_words.sum(), dtype=object)
    words[:] = [w for ws in split for w in ws]
    repeats, stutter = repeated_words(words, np.repeat(np.arange(n), n_words), n)
    lines = [[x for x in t.split(b"\n") if x.strip()] for t in texts]
    dup_lines = np.array([len(x) - len(set(x)) for x in lines], dtype=np.int64)
    chars = kinds.sum(axis=1) - kinds[:, TAIL] - kinds[:, SPACE]
    per_char, per_word = np.maximum(chars, 1), np.maximum(n_words, 1)
    return {"n_words": n_words, "word_chars": chars, "n_symbols": kinds[:, SYMBOL], "n_dup_lines": dup_lines,
            "n_repeat_words": repeats, "symbols": np.sqrt(kinds[:, SYMBOL] / per_char), "marks": np.sqrt(kinds[:, MARK] / per_char),
            "stutter": np.sqrt(stutter / per_word), "word_length": np.log1p(chars / per_word)}


class IsolationForest:
    """Random splits over the range of all labelled rows, grown on the good ones; odd rows end on short paths.

    Each tree is held as arrays: feature (-1 at a leaf), cut, left child (the
    right one follows it) and path length at a leaf.
    """

    def __init__(self, rows: np.ndarray, low: np.ndarray, high: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS):
        rng = np.random.default_rng(7)
        self.low, self.high = low, high
        self.size = min(tree_rows, len(rows))
        self.trees = [self._grow(rows[rng.choice(len(rows), self.size, replace=False)], rng) for _ in range(trees)]

    @staticmethod
    def _rest(n: int) -> float:
        """Mean further path length of ``n`` rows left in one leaf."""
        return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n

    def _grow(self, rows: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, ...]:
        deepest = int(np.ceil(np.log2(max(2, len(rows))))) + 2
        nodes, todo = [None], [(0, rows, self.low, self.high, 0)]
        while todo:
            at, part, low, high, depth = todo.pop()
            open_features = np.flatnonzero(high > low)
            if depth >= deepest or len(part) < 2 or not len(open_features):
                nodes[at] = (-1, 0.0, 0, depth + self._rest(len(part)))
                continue
            f = rng.choice(open_features)
            cut = rng.uniform(low[f], high[f])
            left, right = high.copy(), low.copy()
            left[f], right[f] = cut, cut
            nodes[at] = (f, cut, len(nodes), 0.0)
            under = part[:, f] < cut
            todo += [(len(nodes), part[under], low, left, depth + 1), (len(nodes) + 1, part[~under], right, high, depth + 1)]
            nodes += [None, None]
        return tuple(np.array(x) for x in zip(*nodes))

    def oddness(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1; high for rows that few splits set apart."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for feature, cut, child, length in self.trees:
            at = np.zeros(len(rows), dtype=np.int64)
            while (inner := feature[at] >= 0).any():
                f = feature[at]
                at = np.where(inner, child[at] + (rows[every, np.maximum(f, 0)] >= cut[at]), at)
            total += length[at]
        return 2 ** (-total / len(self.trees) / max(self._rest(self.size), 1e-9))


def between(top_good: float, low_bad: float | None) -> float:
    """The threshold above which a document is odd: the upper end of the good rows, or halfway to the bad ones where these lie higher."""
    return (top_good + max(top_good, top_good if low_bad is None else low_bad)) / 2


def calibrate(oddness: np.ndarray, good: np.ndarray, lost_share: float = LOST_SHARE) -> float:
    """The threshold for labelled rows held in memory; it lies above all but ``lost_share`` of the good ones."""
    low_bad = float(np.quantile(oddness[~good], LOW_SHARE)) if (~good).any() else None
    return between(float(np.quantile(oddness[good], 1 - lost_share)), low_bad)


def judge_documents(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Rule counts and verdicts of documents with ``doc_id`` and ``text``; one row out per row in.

    Returns ``doc_id``, the counts of ``COUNTS``, ``base_failed`` (under 20
    words, or over 30% of the words in repeated 8-word windows), ``oddness``
    and ``kept``. ``labelled`` has ``doc_id`` and ``quality`` (1 good, 0 bad,
    null ignored). All labelled rows that pass the limits set the range of the
    splits and the threshold; each tree grows on ``TREE_ROWS`` of the good ones,
    as isolation needs few. Without good ones, only the limits decide and
    ``oddness`` is null. Null and empty texts have no words and fail. Other
    columns are ignored.
    """
    spark = documents.sparkSession

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            found = rule_statistics(batch)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.values())], names=["doc_id", *found])

    schema = ["doc_id long", *[f"{c} long" for c in COUNTS], *[f"{c} double" for c in SHARES]]
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    counted = saved(documents.select("doc_id", "text").mapInArrow(count, ", ".join(schema)).withColumn("base_failed", failed),
                    "quality-forest")
    known = saved(counted.where(~F.col("base_failed")).join(labelled.where(F.col("quality").isNotNull()).select("doc_id", "quality"), "doc_id")
                  .select("doc_id", (F.col("quality") == 1).alias("good"), *SHARES), "quality-forest")
    # As many rows as all trees take together.
    grown = (known.where("good").orderBy(F.xxhash64("doc_id"), "doc_id", *SHARES).limit(TREES * TREE_ROWS)
             .toPandas().sort_values(["doc_id", *SHARES]))
    if grown.empty:
        return counted.select("doc_id", *COUNTS, "base_failed", F.lit(None).cast("double").alias("oddness"),
                              (~F.col("base_failed")).alias("kept"))
    low, high = (np.array(known.agg(*[end(c) for c in SHARES]).first(), dtype=float) for end in (F.min, F.max))
    model = spark.sparkContext.broadcast(IsolationForest(grown[SHARES].to_numpy(), low, high))

    def with_oddness(rows: DataFrame) -> DataFrame:
        kept = dict(rows.drop(*SHARES).dtypes)

        def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                shares = np.column_stack([batch.column(c).to_numpy() for c in SHARES])
                yield pa.RecordBatch.from_arrays([*batch.select(list(kept)).columns, pa.array(model.value.oddness(shares))], names=[*kept, "oddness"])

        return rows.mapInArrow(judge, ", ".join([*[f"{c} {kind}" for c, kind in kept.items()], "oddness double"]))

    levels = saved(with_oddness(known).select(F.when(F.col("good"), "good").otherwise("bad").alias("feature"), F.col("oddness").alias("value")),
                   "quality-forest")
    ends = {r["feature"]: r for r in exact_quantiles(levels, {"top": 1 - LOST_SHARE, "low": LOW_SHARE}).collect()}
    threshold = between(ends["good"]["top"], ends["bad"]["low"] if "bad" in ends else None)
    return with_oddness(counted).withColumn("kept", ~F.col("base_failed") & (F.col("oddness") <= threshold))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Quality rule counts and verdict of every document."""
    return judge_documents(read(spark, root, "documents"), read(spark, root, "labels")).select(
        "doc_id", *COUNTS, "base_failed", "kept", "oddness")
