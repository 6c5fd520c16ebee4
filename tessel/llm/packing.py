"""Pack tokenised documents into fixed windows by non-negative least squares.

Documents are cut at full windows; what remains of each is packed with others.
Only the histogram of remainder lengths matters for that: shallow combinations
of two or three lengths that fill a window exactly are listed, least squares
finds how often to repeat each so that together they use up the histogram, the
counts are rounded, and what is left over is packed greedily, largest first.
The plan depends on the window, not on the number of documents.
"""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tessel.llm.common import read, saved
from tessel.llm.windows import cut_documents, place_pieces

WINDOW = 2048


def combinations(window: int, step: int = 32) -> np.ndarray:
    """Two and three lengths that fill the window; 0 stands for none.

    Of the triples, those are kept whose first two lengths differ by a multiple
    of ``step``, which still uses every length many times over.
    """
    a = np.arange(1, window // 2 + 1)
    pairs = np.stack([np.zeros_like(a), a, window - a], axis=1)
    first, more = np.meshgrid(np.arange(1, window // 3 + 1), np.arange(0, window // 2 + 1, step), indexing="ij")
    second = first + more
    third = window - first - second
    fit = third >= second
    return np.concatenate([pairs, np.stack([first[fit], second[fit], third[fit]], axis=1)])


def repeat_counts(fills: np.ndarray, histogram: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative least squares: how often to repeat each combination to use up the histogram.

    Projected gradient steps with momentum; the matrix only counts lengths, so
    products with it are gathers and bin counts.
    """
    use = (fills > 0).astype(float)
    totals = lambda x: np.bincount(fills.ravel(), weights=np.repeat(x, 3) * use.ravel(), minlength=len(histogram))
    slope = lambda x: ((totals(x) - histogram)[fills] * use).sum(axis=1)
    step = 1 / (3 * np.bincount(fills.ravel(), weights=use.ravel()).max())
    x = ahead = np.zeros(len(fills))
    momentum = 1.0
    for _ in range(rounds):
        after = np.maximum(0, ahead - step * slope(ahead))
        grown = (1 + math.sqrt(1 + 4 * momentum * momentum)) / 2
        x, ahead, momentum = after, after + (momentum - 1) / grown * (after - x), grown
    return x


def plan_windows(histogram: np.ndarray) -> list[tuple[int, list[int]]]:
    """(repeats, lengths) that use up a histogram of lengths from 0 to the window size exactly."""
    window = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    plan = [(int(left[window]), [window])] if left[window] else []
    left[window] = 0
    fills = combinations(window)
    wanted = np.rint(repeat_counts(fills, left)).astype(np.int64)
    for i in np.argsort(-wanted, kind="stable"):
        if not wanted[i]:
            break
        lengths = [int(x) for x in fills[i] if x]
        repeats = min(int(wanted[i]), *(int(left[x]) // lengths.count(x) for x in lengths))
        if repeats:
            np.subtract.at(left, lengths, repeats)
            plan.append((repeats, lengths))
    while left.any():
        room, lengths = window, []
        while room and (open_lengths := np.flatnonzero(left[:room + 1])).size:
            # Two lengths that fill the room exactly, or else the largest that fits.
            exact = open_lengths[left[room - open_lengths] > (open_lengths * 2 == room)]
            x = int(exact[-1] if len(exact) else open_lengths[-1])
            lengths.append(x)
            left[x] -= 1
            room -= x
        repeats = 1 + min(int(left[x]) // lengths.count(x) for x in lengths)
        np.subtract.at(left, lengths, repeats - 1)
        plan.append((repeats, lengths))
    return plan


def pack(documents: DataFrame, tokenizer_file: str, end_id: int = 1, window: int = WINDOW) -> DataFrame:
    """Place every token of documents with ``doc_id`` and ``text`` in sequences of at most ``window`` tokens.

    Returns the pieces of ``cut_documents`` with ``sequence_id`` (from 0) and
    ``offset``. Pieces of a sequence follow one another without a gap. Every
    row is packed, repeated rows and null or empty texts (one end id) included;
    no documents give no pieces. Other columns are ignored.
    """
    pieces = saved(cut_documents(documents, tokenizer_file, end_id, window), "packing")
    return place_pieces(pieces, window, plan_windows)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, with the tokenizer of ``TOKENIZER_DIR``."""
    return pack(read(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
