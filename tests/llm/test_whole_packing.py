"""Packing of whole documents, and word-wise token ids."""

import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tessel.llm import whole_packing
from tessel.llm.common import bytes_of
from tessel.llm.windows import WordTokens

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "word_bpe_49k.json")]
TEXTS = [None, "", " \n ", "word", "é" * 300, "same text here", "same text here", "x" * 9_000, "<|endoftext|> a   b\n\n c", "a  <|endoftext|>  b\n\n c  ",
         "Straße ÄÖ n.B, a\x00b c\x00 it's o.k.<|startoftext|>a <b", "日本語 テキスト  です　x", " é ́x \xa0 y", "AbC.DEF ( x )  (y) 12 345",
         "İstanbul ŒUVRE ﬁn Σας ΟΔΟΣ", "the house river " * 3_000]


@pytest.mark.parametrize("file", FILES)
def test_ids_equal_those_of_the_tokenizer(file):
    words, tokenizer = WordTokens(file), Tokenizer.from_file(file)
    for texts in (TEXTS, TEXTS[::-1]):
        ids, bounds = words.encode(*bytes_of(pa.record_batch({"text": texts})))
        for text, a, b in zip(texts, bounds, bounds[1:]):
            assert ids[a:b].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_documents_stay_whole(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "'x' as piece", "1 as offset")
    pieces, tokenizer, ends = whole_packing.pack_whole(rows, FILES[1], window=1024).collect(), Tokenizer.from_file(FILES[1]), Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        ids = np.array(tokenizer.encode(TEXTS[p.doc_id] or "", add_special_tokens=False).ids + [1], "<u4")
        assert p.start == p.piece * 1024 and p.length == min(1024, len(ids) - p.start) and p.doc_tokens == len(ids)
        assert p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length].tobytes()) and p.offset == ends[p.sequence_id]
        ends[p.sequence_id] += p.length
    assert {p.doc_id for p in pieces} == set(range(len(TEXTS))) and max(ends.values()) <= 1024
    assert whole_packing.pack_whole(rows.limit(0), FILES[1]).count() == 0


def fewest_windows(lengths, window):
    """Fewest windows for a handful of lengths, by trying every place."""
    best = [len(lengths)]

    def place(i, rooms):
        if len(rooms) >= best[0]:
            return
        if i == len(lengths):
            best[0] = len(rooms)
            return
        for j in range(len(rooms)):
            if rooms[j] >= lengths[i]:
                place(i + 1, rooms[:j] + [rooms[j] - lengths[i]] + rooms[j + 1:])
        place(i + 1, rooms + [window - lengths[i]])

    place(0, [])
    return best[0]


def test_plans_use_few_windows():
    rng = np.random.default_rng(1)
    for lowest, highest, n in ((1, 33, 9), (11, 25, 9), (1, 12, 10), (11, 33, 7)) * 10:
        lengths = sorted(rng.integers(lowest, highest, n).tolist(), reverse=True)
        plan, used = whole_packing.plan_windows(np.bincount(lengths, minlength=33)), Counter()
        for repeats, packed in plan:
            assert sum(packed) <= 32
            used.update({x: repeats * m for x, m in Counter(packed).items()})
        assert used == Counter(lengths)
        # Large lengths alone are matched as well as they can be, others nearly so.
        assert sum(r for r, _ in plan) <= fewest_windows(lengths, 32) + (lowest < 11)
    histogram = np.bincount(rng.integers(1, 4097, 200_000), minlength=4097)
    assert sum(r for r, _ in whole_packing.plan_windows(histogram)) * 4096 < 1.005 * (histogram * np.arange(4097)).sum()
