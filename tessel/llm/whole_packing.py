"""Pack whole documents into as few token windows as possible by large-item matching.

Only documents longer than a window are cut. At most two documents of over a
third of a window fit in one, so these are matched in pairs: the largest with
the largest that still fits. Smaller documents then go, largest first, where
the least room remains that holds them. The plan is made on the histogram of
lengths, so its size depends on the window, not on the number of documents.
"""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.llm.common import read, saved
from tessel.llm.windows import cut_documents, place_pieces

WINDOW = 4096


def match_large(left: np.ndarray) -> list[tuple[int, list[int]]]:
    """Take the lengths of over a third of the window out of a histogram, in pairs where they fit."""
    window = len(left) - 1
    plan = []
    for x in range(window, window // 3, -1):
        while left[x]:
            fitting = np.flatnonzero(left[window // 3 + 1:min(x, window - x) + 1])
            y = window // 3 + 1 + int(fitting[-1]) if len(fitting) else 0
            if y == x:
                pairs = int(left[x]) // 2
                if not pairs:
                    # One is left without a partner of its own length; a shorter one may still fit.
                    y = window // 3 + 1 + int(fitting[-2]) if len(fitting) > 1 else 0
                else:
                    plan.append((pairs, [x, x]))
                    left[x] -= 2 * pairs
                    continue
            repeats = min(int(left[x]), int(left[y])) if y else int(left[x])
            plan.append((repeats, [x, y] if y else [x]))
            left[x] -= repeats
            if y:
                left[y] -= repeats
    return plan


def fill_gaps(plan: list[tuple[int, list[int]]], left: np.ndarray) -> list[tuple[int, list[int]]]:
    """Best fit of the remaining lengths, longest first, into the planned windows and then new ones."""
    window = len(left) - 1
    room = np.zeros(window + 1, dtype=np.int64)
    groups = defaultdict(list)

    def put(repeats: int, lengths: list[int]) -> None:
        if repeats:
            gap = window - sum(lengths)
            room[gap] += repeats
            groups[gap].append((repeats, lengths))

    for repeats, lengths in plan:
        put(repeats, lengths)
    for x in np.flatnonzero(left)[::-1].tolist():
        count = int(left[x])
        while count:
            open_rooms = np.flatnonzero(room[x:])
            if len(open_rooms):
                gap = x + int(open_rooms[0])
                repeats, lengths = groups[gap].pop()
                room[gap] -= repeats
            else:
                gap, repeats, lengths = window, -(-count // (window // x)), []
            # A window is filled with as many as it holds before the next one is opened.
            each = gap // x
            full = min(repeats, count // each)
            put(full, lengths + [x] * each)
            count -= full * each
            if full < repeats:
                some = min(count, each)
                put(1, lengths + [x] * some)
                put(repeats - full - 1, lengths)
                count -= some
        left[x] = 0
    return [group for same in groups.values() for group in same]


def plan_windows(histogram: np.ndarray) -> list[tuple[int, list[int]]]:
    """(repeats, lengths) that use up a histogram of lengths from 0 to the window size exactly."""
    left = histogram.astype(np.int64).copy()
    return fill_gaps(match_large(left), left)


def pack_whole(documents: DataFrame, tokenizer_file: str, end_id: int = 1, window: int = WINDOW) -> DataFrame:
    """Place documents with ``doc_id`` and ``text`` in sequences of at most ``window`` tokens, uncut if they fit in one.

    Returns ``doc_id``, ``piece`` (from 0 within the document), ``start``,
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` (from 0) and
    ``offset``. Pieces of a sequence follow one another without a gap. Every
    row is packed, repeated rows and null or empty texts (one end id) included;
    no documents give no pieces. Other columns are ignored.
    """
    pieces = saved(cut_documents(documents, tokenizer_file, end_id, window), "whole-packing")
    placed = place_pieces(pieces, window, plan_windows).withColumn("piece", (F.col("start") / window).cast("int"))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def packed_whole_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of 4096 tokens, with the lower-casing tokenizer of ``TOKENIZER_DIR``."""
    return pack_whole(read(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
