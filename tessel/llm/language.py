"""Language of whole texts by a bidirectional gated recurrent network over bytes.

The network reads each word, letter byte by letter byte, from both ends and
gives every byte position a probability per language. A document's
probabilities are the means over all its positions. A word's positions do not
depend on the words around it, so a task reads each distinct word once and
looks the rest up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tessel.llm.common import read, text_blocks, texts_of
from tessel.llm.quality_vote import held_out

# Runs of letters; longer ones are read in pieces of 32 letters.
LETTERS = re.compile(r"[^\W\d_]{1,32}")
HIDDEN = 16
LABELLED_DOCS = 2000
STEPS, BATCH, RATE = 1000, 256, 0.02
# Longer words are learned from in parts, which keeps training batches narrow.
TRAINED_BYTES = 16
# Words whose result a task remembers; beyond them it starts afresh.
REMEMBERED = 400_000


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def pieces(text: str) -> list[str]:
    return LETTERS.findall(text.lower())


def parts(word: str, most: int = TRAINED_BYTES) -> list[str]:
    """A word in parts of about equal size and at most ``most`` bytes, cut between characters."""
    raw, found = word.encode(), []
    size = -(-len(raw) // -(-len(raw) // most))
    while raw:
        end = min(size, len(raw))
        while end < len(raw) and raw[end] & 0xC0 == 0x80:
            end -= 1
        found.append(raw[:end].decode())
        raw = raw[end:]
    return found


def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Byte codes, padded with 0, and lengths."""
    raw = [w.encode() for w in words]
    sizes = np.array([len(r) for r in raw], dtype=np.int64)
    width = int(sizes.max(initial=1))
    return np.frombuffer(b"".join(r.ljust(width, b"\0") for r in raw), np.uint8).reshape(len(raw), width), sizes


class ByteGru:
    """Two gated recurrent layers, one from each end, and a softmax at every position.

    ``w`` holds, for both directions, the input rows of each byte (gates side
    by side), the recurrent matrix and then the output layer.
    """

    def __init__(self, languages: list[str], seed: int = 11):
        rng = np.random.default_rng(seed)
        self.languages, h = languages, HIDDEN
        draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
        self.w = [draw(256, 3 * h), draw(h, 3 * h), draw(256, 3 * h), draw(h, 3 * h), draw(2 * h, len(languages)),
                  np.zeros(len(languages), np.float32)]

    @staticmethod
    def _run(codes: np.ndarray, mask: np.ndarray, inputs: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, list]:
        h, state, states, trace = HIDDEN, np.zeros((len(codes), HIDDEN), np.float32), [], []
        for t in range(codes.shape[1]):
            given, fed = inputs[codes[:, t]], state @ recurrent
            gates = _sigmoid(given[:, :2 * h] + fed[:, :2 * h])
            keep, reset = gates[:, :h], gates[:, h:]
            new = np.tanh(given[:, 2 * h:] + reset * fed[:, 2 * h:])
            after = np.where(mask[:, t, None], keep * state + (1 - keep) * new, state)
            trace.append((state, keep, reset, new, fed[:, 2 * h:]))
            states.append(after)
            state = after
        return np.stack(states, axis=1), trace

    @staticmethod
    def _back(codes: np.ndarray, mask: np.ndarray, recurrent: np.ndarray, trace: list, grad: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the input rows and the recurrent matrix, from those of the states, last position first."""
        d_inputs, d_recurrent = np.zeros((256, 3 * HIDDEN), np.float32), np.zeros_like(recurrent)
        later = np.zeros_like(trace[0][0])
        for t in range(codes.shape[1] - 1, -1, -1):
            state, keep, reset, new, fed = trace[t]
            total = grad[:, t] + later
            live = np.where(mask[:, t, None], total, 0)
            d_new = live * (1 - keep) * (1 - new * new)
            d_keep = live * (state - new) * keep * (1 - keep)
            d_reset = d_new * fed * reset * (1 - reset)
            d_given = np.concatenate([d_keep, d_reset, d_new], axis=1)
            d_fed = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
            np.add.at(d_inputs, codes[:, t], d_given)
            d_recurrent += state.T @ d_fed
            later = np.where(mask[:, t, None], live * keep, total) + d_fed @ recurrent.T
        return d_inputs, d_recurrent

    @staticmethod
    def _turned(sizes: np.ndarray, width: int) -> np.ndarray:
        """Column order that reads each row from its last byte; padding stays in place."""
        at = np.arange(width)
        return np.where(at < sizes[:, None], sizes[:, None] - 1 - at, at)

    def positions(self, codes: np.ndarray, sizes: np.ndarray):
        """Language probabilities at every byte position, and what the gradient needs."""
        mask, turn = np.arange(codes.shape[1]) < sizes[:, None], self._turned(sizes, codes.shape[1])
        turned = np.take_along_axis(codes, turn, axis=1)
        ahead, trace_a = self._run(codes, mask, self.w[0], self.w[1])
        back, trace_b = self._run(turned, mask, self.w[2], self.w[3])
        both = np.concatenate([ahead, np.take_along_axis(back, turn[:, :, None], axis=1)], axis=2)
        logits = both @ self.w[4] + self.w[5]
        odds = np.exp(logits - logits.max(axis=2, keepdims=True))
        return odds / odds.sum(axis=2, keepdims=True), (mask, turn, turned, trace_a, trace_b, both)

    def gradients(self, codes: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time of the mean cross-entropy over all positions."""
        share, (mask, turn, turned, trace_a, trace_b, both) = self.positions(codes, sizes)
        share[np.arange(len(codes)), :, labels] -= 1
        share *= mask[:, :, None] / np.float32(mask.sum())
        d_both = share @ self.w[4].T
        d_back = np.take_along_axis(d_both[:, :, HIDDEN:], turn[:, :, None], axis=1)
        flat = share.reshape(-1, share.shape[2])
        return [*self._back(codes, mask, self.w[1], trace_a, d_both[:, :, :HIDDEN]),
                *self._back(turned, mask, self.w[3], trace_b, d_back), both.reshape(-1, 2 * HIDDEN).T @ flat, flat.sum(axis=0)]

    def train(self, words: list[str], labels: np.ndarray, steps: int = STEPS) -> ByteGru:
        """Adam steps on batches that draw every language equally often."""
        rng = np.random.default_rng(3)
        codes, sizes = encode(words)
        of = [np.flatnonzero(labels == i) for i in range(len(self.languages))]
        mean, square = [np.zeros_like(w) for w in self.w], [np.zeros_like(w) for w in self.w]
        for step in range(1, steps + 1):
            pick = np.concatenate([rng.choice(rows, BATCH // len(of) + 1) for rows in of])
            width = sizes[pick].max()
            rate = RATE * min(1, 2 * (1 - step / (steps + 1)))
            for i, g in enumerate(self.gradients(codes[pick, :width], sizes[pick], labels[pick])):
                mean[i] = 0.9 * mean[i] + 0.1 * g
                square[i] = 0.99 * square[i] + 0.01 * g * g
                self.w[i] = self.w[i] - rate * (mean[i] / (1 - 0.9 ** step)) / (np.sqrt(square[i] / (1 - 0.99 ** step)) + 1e-7)
        return self

    def words(self, words: list[str]) -> np.ndarray:
        """Per word: the sums of its positions' probabilities."""
        out = np.empty((len(words), len(self.languages)), np.float32)
        order = np.argsort([len(w) for w in words], kind="stable")
        for lo in range(0, len(words), 4096):
            rows = order[lo:lo + 4096]
            codes, sizes = encode([words[i] for i in rows])
            share, (mask, *_) = self.positions(codes, sizes)
            out[rows] = np.einsum("ntl,nt->nl", share, mask.astype(np.float32))
        return out


class Reader:
    """Pools word results into document probabilities, remembering words it has read."""

    def __init__(self, network: ByteGru):
        self.network, self.known = network, {}
        self.table = np.zeros((0, len(network.languages)), np.float32)

    def read(self, texts: list[str]) -> np.ndarray:
        """Mean probabilities per text; NaN where a text has no letter."""
        runs = [pieces(t) for t in texts]
        counts = np.array([len(r) for r in runs])
        flat = np.empty(counts.sum(), dtype=object)
        flat[:] = [w for r in runs for w in r]
        codes, distinct = pd.factorize(flat)
        if len(self.known) > REMEMBERED:
            self.known, self.table = {}, self.table[:0]
        new = [w for w in distinct if w not in self.known]
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.table = np.concatenate([self.table, self.network.words(new)])
        found = self.table[[self.known[w] for w in distinct]][codes] if len(flat) else self.table[:0]
        rows = np.repeat(np.arange(len(texts)), counts)
        pooled = np.stack([np.bincount(rows, weights=found[:, i], minlength=len(texts)) for i in range(found.shape[1])], axis=1)
        with np.errstate(invalid="ignore"):
            return pooled / pooled.sum(axis=1, keepdims=True)


def train_network(documents: DataFrame, labelled_docs: int = LABELLED_DOCS) -> ByteGru | None:
    """Learn from the words of at most ``labelled_docs`` documents with a ``lang``, picked by a hash of their id.

    Each document gives every distinct word once. None if there is nothing to learn from.
    """
    known = (documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang")
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_docs))
    texts = documents.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("doc_id", "lang", "text")

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            words = [" ".join(sorted(set(pieces(t)))) for t in texts_of(batch)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(words, pa.string())], names=["doc_id", "lang", "words"])

    rows = texts.mapInArrow(distinct_words, "doc_id long, lang string, words string").toPandas().sort_values(["doc_id", "words"])
    pairs = [(part, lang) for lang, words in zip(rows.lang, rows.words) for w in words.split() for part in parts(w)]
    if not pairs:
        return None
    languages = sorted({lang for _, lang in pairs})
    number = {lang: i for i, lang in enumerate(languages)}
    return ByteGru(languages).train([w for w, _ in pairs], np.array([number[lang] for _, lang in pairs]))


def identify(documents: DataFrame, network: ByteGru | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the mean probability of that language) to documents with a ``text``.

    Texts that are null or have no letter get ``und`` and score 0, and so does
    every text without a network. Equal texts get equal results; input columns
    of these two names are replaced.
    """
    documents = documents.drop("lang_pred", "score")
    if network is None:
        return documents.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})
    # A worker keeps one reader for all its tasks, with the words it has read.
    reader = documents.sparkSession.sparkContext.broadcast(Reader(network))
    names = np.array(network.languages, dtype=object)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            share = reader.value.read(texts_of(batch))
            blank = np.isnan(share[:, 0])
            share = np.where(blank[:, None], 0, share)
            lang = np.where(blank, "und", names[share.argmax(axis=1)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lang, pa.string()), pa.array(share.max(axis=1).astype(np.float64))],
                                             names=[*batch.schema.names, "lang_pred", "score"])

    schema = StructType([*documents.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return documents.mapInArrow(label, schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is never learned from."""
    documents = read(spark, root, "documents").select("doc_id", "text", "lang")
    network = train_network(documents.where(~held_out(F.col("doc_id"))))
    return identify(documents.select("doc_id", "text"), network).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
