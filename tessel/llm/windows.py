"""Token ids of whole texts, cut to windows and placed by a plan over piece lengths."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tessel.llm.common import bytes_of, numbered, text_blocks

# Text handled at once, and the memory that the remembered words of a worker may take.
PART_BYTES, REMEMBERED_BYTES = 1 << 20, 96 << 20
# What a remembered word takes besides its letters.
WORD_OVERHEAD = 130


def marked(*ranges: tuple[int, int]) -> np.ndarray:
    """A table over byte values, true inside the given ranges (last value included)."""
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


# A space may be cut off with the word behind it if that begins with printable
# ASCII other than "<", which may begin a special token, or with a lead byte
# that no white space character has.
AFTER_SPACE = marked((0x21, 0x3B), (0x3D, 0x7E), (0xC3, 0xE0), (0xE4, 0xF4))
LETTERS = marked((0x41, 0x5A), (0x61, 0x7A))
# All ASCII signs but "|", which may end a special token.
SIGNS = marked((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7B), (0x7D, 0x7E))
# Letters below this one are the same in every Unicode version and stay single when lower-cased.
PLAIN_BELOW = "\u0100"


class PlainWords:
    """Ids of words of Latin letters, merged with the tokenizer's own vocabulary several times faster.

    Fits byte-level BPE whose ids rise with the order of its merges. A
    vocabulary with word ends has them as a zero byte here.
    """

    def __init__(self, tokenizer: Tokenizer):
        model = json.loads(tokenizer.to_str())["model"]
        self.normalizer, self.suffix = tokenizer.normalizer, model["end_of_word_suffix"]
        # Byte-level vocabularies write a byte that is no visible Latin-1 character as the next free one from U+0100 on.
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in visible]
        byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {}
        for token, number in model["vocab"].items():
            stem = token.removesuffix(self.suffix) if self.suffix else token
            raw = bytes(byte_of[c] for c in stem) if all(c in byte_of for c in stem) else b"\0"
            if b"\0" not in raw:
                ranks[raw + b"\0" if stem != token else raw] = number
        ranks[b"\0"] = max(model["vocab"].values()) + 1
        self.words = tiktoken.Encoding("words", pat_str=r" ?\p{L}+\x00" if self.suffix else r" ?\p{L}+|\x00", mergeable_ranks=ranks, special_tokens={})
        self.last = np.zeros(ranks[b"\0"] + 1, dtype=bool)
        self.last[[number for raw, number in ranks.items() if raw.endswith(b"\0")]] = True

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and how many each has."""
        if self.suffix:
            text = self.normalizer.normalize_str(" ".join(map(str.strip, words))).replace(" ", "\0") + "\0"
        else:
            text = "\0".join(words) + "\0"
        ids = np.array(self.words.encode_ordinary(text), np.uint32)
        ends = np.flatnonzero(self.last[ids]) + 1
        if not self.suffix:
            ids, ends = ids[~self.last[ids]], ends - np.arange(1, len(ends) + 1)
        return ids, np.diff(ends, prepend=0)


class WordTokens:
    """Token ids of whole texts, tokenising each distinct word once.

    Fits tokenizers that start a new token at a space before a word and at a
    sign behind a letter, so that the ids of a text are those of its words in a row.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer, self.plain = Tokenizer.from_file(tokenizer_file), None
        self._forget()

    def _forget(self) -> None:
        self.known, self.held = {}, 0
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, words: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Remember the ids of new words and return the words' numbers."""
        numbers = np.arange(len(self.known), len(self.known) + len(words))
        self.known.update(zip(words.tolist(), numbers.tolist()))
        self.held += sum(map(len, words)) + WORD_OVERHEAD * len(words)
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, ids])
        return numbers

    def _numbers(self, words: np.ndarray) -> np.ndarray:
        """Numbers of distinct words; new ones are tokenised first."""
        if self.held > REMEMBERED_BYTES:
            self._forget()
        numbers = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(numbers < 0)
        texts = [w.decode() for w in words[new]]
        is_plain = np.fromiter(((t.isalpha() or t[:1] == " " and t[1:].isalpha()) and (t.isascii() or max(t) < PLAIN_BELOW) for t in texts), bool, len(texts))
        plain, other = new[is_plain], new[~is_plain]
        if len(plain):
            self.plain = self.plain or PlainWords(self.tokenizer)
            numbers[plain] = self._learn(words[plain], *self.plain.encode(list(compress(texts, is_plain))))
        if len(other):
            found = self.tokenizer.encode(list(compress(texts, ~is_plain)), is_pretokenized=True, add_special_tokens=False)
            numbers[other] = self._learn(words[other], np.array(found.ids, np.uint32), np.bincount(np.array(found.word_ids, np.int64), minlength=len(other)))
        return numbers

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids begin (one more than texts).

        ``data`` holds the UTF-8 bytes of the texts end to end, ``offsets`` where each begins.
        """
        starts = np.zeros(len(data) + 1, dtype=bool)
        starts[:-2] = (data[:-1] == 0x20) & AFTER_SPACE[data[1:]]
        starts[offsets[1:] - 1] = False
        starts[1:-1] |= LETTERS[data[:-1]] & SIGNS[data[1:]]
        starts[offsets] = True
        starts = np.flatnonzero(starts)
        # Words end to end, in parts of bounded size however long a text is.
        parts = [0, *(np.flatnonzero(np.diff(starts[:-1] // PART_BYTES)) + 1).tolist(), len(starts) - 1]
        ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]
        for lo, hi in zip(parts, parts[1:]):
            if lo == hi:
                continue
            at = (starts[lo:hi + 1] - starts[lo]).astype(np.int64)
            text = pa.py_buffer(np.ascontiguousarray(data[starts[lo]:starts[hi]]))
            words = pa.Array.from_buffers(pa.large_binary(), hi - lo, [None, pa.py_buffer(at), text]).dictionary_encode()
            word = self._numbers(words.dictionary.to_numpy(zero_copy_only=False))[words.indices.to_numpy()]
            first, size = self.starts[word], self.starts[word + 1] - self.starts[word]
            ends = np.cumsum(size)
            ids.append(self.ids[np.arange(ends[-1]) + np.repeat(first - ends + size, size)])
            sizes.append(size)
        before = np.cumsum(np.concatenate(sizes))
        return np.concatenate(ids), before[np.searchsorted(starts, offsets)]


def cut_documents(documents: DataFrame, tokenizer_file: str, end_id: int, window: int) -> DataFrame:
    """Cut each document into full windows and a remainder.

    Returns ``doc_id``, ``start``, ``length``, ``ids_crc32`` and ``doc_tokens``.
    A null text counts as empty and leaves the end id alone.
    """
    # A worker keeps one copy for all its tasks, with the words it has seen.
    words = documents.sparkSession.sparkContext.broadcast(WordTokens(tokenizer_file))
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for batch in text_blocks(batches, limit=PART_BYTES):
            ids, bounds = words.value.encode(*bytes_of(batch))
            ids = ids.astype("<u4", copy=False)
            rows = []
            for doc, a, b in zip(batch.column(0).to_pylist(), bounds.tolist(), bounds[1:].tolist()):
                for at in range(a, b + 1, window):
                    crc = zlib.crc32(ids[at:min(at + window, b)])
                    rows.append((doc, at - a, min(window, b + 1 - at), crc if at + window <= b else zlib.crc32(end, crc), b + 1 - a))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                             names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return documents.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


class Places:
    """Where the n-th piece of each length goes, by a plan of (repeats, lengths)."""

    def __init__(self, plan: list[tuple[int, list[int]]]):
        used: dict[int, int] = {}
        keys, sequence = [], 0
        for repeats, lengths in plan:
            offset = 0
            for x in lengths:
                keys.append((x, used.get(x, 0), sequence, offset))
                used[x] = used.get(x, 0) + repeats
                offset += x
            sequence += repeats
        self.length, self.first, self.sequence, self.offset = (np.array(c, dtype=np.int64) for c in zip(*sorted(keys)))

    def of(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lows, highs = np.searchsorted(self.length, length), np.searchsorted(self.length, length, side="right")
        while (lows + 1 < highs).any():
            middle = (lows + highs) // 2
            after = self.first[np.minimum(middle, len(self.first) - 1)] <= number
            step = lows + 1 < highs
            lows, highs = np.where(step & after, middle, lows), np.where(step & ~after, middle, highs)
        return self.sequence[lows] + number - self.first[lows], self.offset[lows]


def place_pieces(pieces: DataFrame, window: int, planner: Callable[[np.ndarray], list[tuple[int, list[int]]]]) -> DataFrame:
    """Add ``sequence_id`` (from 0) and ``offset`` to the written pieces of ``cut_documents``.

    ``planner`` turns the histogram of lengths from 0 to ``window`` into
    (repeats, lengths) of sequences that use it up.
    """
    counts = pieces.groupBy("length").count().collect()
    if not counts:
        return pieces.selectExpr("*", "0L as sequence_id", "0L as offset")
    histogram = np.zeros(window + 1, dtype=np.int64)
    for row in counts:
        histogram[row["length"]] = row["count"]
    places = pieces.sparkSession.sparkContext.broadcast(Places(planner(histogram)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = places.value.of(batch.column("length").to_numpy(), batch.column("number").to_numpy())
            kept = batch.select(["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
            yield pa.RecordBatch.from_arrays([*kept.columns, *map(pa.array, at)], names=[*kept.schema.names, "sequence_id", "offset"])

    buckets = max(64, int(histogram.sum()) // 1_000_000)
    order = ["doc_id", "start", "ids_crc32", "doc_tokens"]
    return numbered(pieces, "length", order, "number", buckets).mapInArrow(
        place, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
