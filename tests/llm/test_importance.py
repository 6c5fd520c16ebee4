"""Importance resampling against a plain computation of the same draw."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessel.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def draw(texts, target, longest, buckets):
    place = lambda f: zlib.crc32(f.encode()) % buckets
    found = [features(t, longest) for t in texts]
    source, wanted = Counter(place(f) for _, fs in found for f in fs), Counter(place(f) for t in target for f in features(t, longest)[1])
    s_all, t_all = sum(source.values()) + buckets, sum(wanted.values()) + buckets
    gains = [math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b in range(buckets)]
    rows = []
    for i, (n, fs) in enumerate(found):
        weight = sum(gains[place(f)] for f in fs) // len(fs) if fs else 0
        noise = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 4294967296))), None])
    fit = sorted((r for r, (n, _) in zip(rows, found) if n >= 20), key=lambda r: (-r[3], r[0]))
    for rank, r in enumerate(fit[:len(fit) * 10 // 100]):
        r[4] = rank + 1
    return [tuple(r) for r in rows]


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_draw_equals_a_plain_computation(spark, longest):
    words = "the river Haus ÉTÉ stands2 with nothing under bright things 7 日本".split()
    texts = [" ".join(words[(i * j + j) % 12] + ("" if j % 3 else str(i)) for j in range(i % 60)) + "." for i in range(400)]
    texts += [None, "", " .,; ", "x" * 50_000, "same words here " * 9, "same words here " * 9]
    target = ["the river stands under bright things", None, "Haus 7"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"rank": F.lit("x"), "tree": F.lit(1)})
    found = importance.resample(rows, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest, buckets=500)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == draw(texts, target, longest, 500)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resample(none, none).count() == 0
    assert importance.resample(spark.createDataFrame([(1, "a b " * 20)] * 20, "doc_id long, text string"), none).where("rank is not null").count() == 2
