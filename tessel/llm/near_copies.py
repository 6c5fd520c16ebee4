"""Near-duplicate documents by BagMinHash on multisets of word shingles.

A document is a bag: its shingles of five words, each with its count. Every
unit of a shingle's count is a stretch of a Poisson process in time, and each
event falls in one of the signature's slots. A slot keeps its earliest event,
so two bags agree on a slot with the probability of their weighted Jaccard
similarity. Counts are cut into the steps 1, 2, 4, 8, ..., each one process
for all documents, and only events early enough to matter are drawn.

Bands of slots bring likely pairs together; each document of a band group is
then compared with the group's first document on the whole bags, and confirmed
links are joined to classes. Where a group still holds several classes, its
documents are put in the order of further slots, another one for each band, and
compared with the next few, which joins most of what belongs together at a cost
in proportion to the group. In groups that are still not one class, all documents
are compared with each other: they are dealt to blocks, and a task counts the
shingles that the texts of two blocks share as one matrix product, so that no
pair of documents becomes a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.llm.common import mix, ordered, read, saved, text_blocks, texts_of

WORDS, SIMILARITY = 5, 0.8
# A pair at similarity 0.8 misses all bands once in 1,600 times, at 0.85 once in 300,000.
BANDS, BAND_SLOTS = 40, 8
# How many following documents of its band group a document is compared with.
NEIGHBOURS = 3
# Texts and shingles of a block; a task holds two blocks of a group at a time.
BLOCK_TEXTS, BLOCK_SHINGLES = 1000, 2_000_000


def bags(texts: list[str], size: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, shingle hash and count of every distinct shingle, in this order.

    A text of fewer words than a shingle is one shingle as a whole.
    """
    split = [t.split() or [""] for t in texts]
    split = [w if len(w) >= size else [" ".join(w)] for w in split]
    counts = np.array([len(w) for w in split])
    flat = np.empty(counts.sum(), dtype=object)
    flat[:] = [w for words in split for w in words]
    codes, distinct = pd.factorize(flat)
    words = pd.util.hash_array(distinct, categorize=False)[codes]
    rows = np.repeat(np.arange(len(texts)), counts)
    shingles = mix(words)
    for i in range(1, size):
        shingles = mix(shingles[:-1] * np.uint64(3) + words[i:]) if len(shingles) > 1 else shingles[:0]
    inside = rows[:len(shingles)] == rows[size - 1:] if len(shingles) else np.zeros(0, bool)
    short = np.flatnonzero(counts < size)
    at = np.cumsum(counts)[short] - 1
    rows, shingles = np.concatenate([rows[:len(shingles)][inside], short]), np.concatenate([shingles[inside], mix(words[at])])
    order = np.lexsort((shingles, rows))
    rows, shingles = rows[order], shingles[order]
    first = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]) | (shingles[1:] != shingles[:-1])]))
    return rows[first], shingles[first], np.diff(np.append(first, len(rows)))


def signatures(rows: np.ndarray, shingles: np.ndarray, counts: np.ndarray, n_rows: int, slots: int) -> np.ndarray:
    """Earliest event time per row and slot."""
    out = np.full((n_rows, slots), np.inf)
    # Level 0 is the first unit of a count, level l the units from 2^(l-1) up to 2^l.
    levels = np.ceil(np.log2(counts)).astype(np.int64) + 1
    item = np.repeat(np.arange(len(rows)), levels)
    level = np.arange(len(item)) - np.repeat(np.cumsum(levels) - levels, levels)
    width = np.where(level > 0, 2.0 ** (level - 1), 1.0)
    base = np.where(level > 0, width, 0.0)
    seed = mix(shingles[item] + level.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    row, share = rows[item], (counts[item] - base) / width
    until = slots * (np.log(slots) + 3) / np.maximum(np.bincount(rows, weights=counts, minlength=n_rows), 1)
    while len(row):
        _earliest(out, row, seed, width, share, until)
        open_rows = np.isinf(out).any(axis=1)
        until = until * 2
        again = open_rows[row]
        row, seed, width, share = row[again], seed[again], width[again], share[again]
    return out


def _earliest(out: np.ndarray, row: np.ndarray, seed: np.ndarray, width: np.ndarray, share: np.ndarray, until: np.ndarray) -> None:
    """Draw each process up to its row's time limit, twice as many events in each turn as before."""
    slots, flat = out.shape[1], out.reshape(-1)
    time, drawn, turn = np.zeros(len(row)), 0, 1
    while len(row):
        event = np.arange(drawn, drawn + turn, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)
        draw = mix(seed[:, None] + event)
        times = time[:, None] + np.cumsum(-np.log(((draw >> np.uint64(24)) + np.uint64(1)) * 2.0 ** -40), axis=1) / width[:, None]
        early = times <= until[row][:, None]
        # Of a step that a count fills in part, only events in the filled part count.
        part = np.flatnonzero(share < 1)
        held = early.copy()
        held[part] &= (mix(draw[part]) >> np.uint64(11)) * 2.0 ** -53 < share[part, None]
        at, nth = np.nonzero(held)
        slot = ((draw[at, nth] & np.uint64(0xFFFFFF)) % np.uint64(slots)).astype(np.int64)
        np.minimum.at(flat, row[at] * slots + slot, times[at, nth])
        on = early[:, -1]
        row, seed, width, share, time = row[on], seed[on], width[on], share[on], times[on, -1]
        drawn, turn = drawn + turn, min(turn * 2, 256)


def band_keys(signature: np.ndarray, bands: int, band_slots: int) -> np.ndarray:
    """One 64-bit key per row and band."""
    values = signature.view(np.uint64).reshape(len(signature), bands, band_slots)
    key = np.tile(np.arange(bands, dtype=np.uint64), (len(signature), 1))
    for i in range(band_slots):
        key = mix(key * np.uint64(3) + values[:, :, i])
    return key.view(np.int64)


def band_orders(signature: np.ndarray, bands: int, band_slots: int) -> np.ndarray:
    """One 64-bit number per row and band, alike in its upper bits for rows that agree on the first slots of the next band."""
    values = mix(np.roll(signature.view(np.uint64).reshape(len(signature), bands, band_slots), -1, axis=1))
    order = np.zeros((len(signature), bands), np.uint64)
    for i in range(4):
        order = order << np.uint64(16) | values[:, :, i % band_slots] >> np.uint64(48)
    return order.view(np.int64)


def similarity(left: list[str], right: list[str]) -> np.ndarray:
    """Weighted Jaccard similarity of the shingle bags of text pairs."""
    n = len(left)
    rows, shingles, counts = bags(left + right)
    pair, size = rows % n, np.bincount(rows % n, weights=counts, minlength=n)
    order = np.lexsort((shingles, pair))
    pair, shingles, counts = pair[order], shingles[order], counts[order]
    both = np.flatnonzero((pair[1:] == pair[:-1]) & (shingles[1:] == shingles[:-1]))
    shared = np.bincount(pair[both], weights=np.minimum(counts[both], counts[both + 1]), minlength=n)
    return shared / (size - shared)


def classes(links: DataFrame) -> DataFrame:
    """Connected components of links (``a``, ``b``): each ``node`` with the smallest node of its component as ``class``.

    Every round takes the smallest class among a node and its neighbours, then
    the class of that class, until nothing changes.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")), "near-copies")
    found = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("class")), "near-copies")
    while True:
        near = (both.join(found.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("class").alias("near")))
        nearer = found.join(near, "node").select("node", F.col("class").alias("old"), F.least("class", "near").alias("class"))
        jump = found.select(F.col("node").alias("class"), F.col("class").alias("next"))
        after = saved(nearer.join(jump, "class").select("node", "old", F.least("class", "next").alias("class")), "near-copies")
        if after.where(F.col("class") != F.col("old")).isEmpty():
            return after.select("node", "class")
        found = after.select("node", "class")


def _unsettled(members: DataFrame, found: DataFrame) -> DataFrame:
    """Members (``band``, ``node``) of the band groups that hold several classes, with their ``class``."""
    members = saved(members.join(found, "node", "left").withColumn("class", F.coalesce("class", "node")), "near-copies")
    mixed = saved(members.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high").select("band"), "near-copies")
    return saved(members.join(mixed, "band"), "near-copies")


def _joined(found: DataFrame, links: DataFrame) -> DataFrame:
    """Classes after more links."""
    of = lambda end: found.select(F.col("node").alias(end), F.col("class").alias(f"{end}_class"))
    ends = links.join(of("a"), "a", "left").join(of("b"), "b", "left").select(
        "a", "b", F.coalesce("a_class", "a").alias("a_class"), F.coalesce("b_class", "b").alias("b_class"))
    ends = saved(ends, "near-copies")
    over = classes(ends.select(F.col("a_class").alias("a"), F.col("b_class").alias("b"))).select(F.col("node").alias("class"), F.col("class").alias("over"))
    # Texts without a link so far were classes of their own.
    alone = over.select(F.col("class").alias("node"), "class").join(found.select("node"), "node", "left_anti")
    return saved(found.union(alone).join(over, "class", "left").select("node", F.coalesce("over", "class").alias("class")), "near-copies")


def shared_shingles(of: np.ndarray, shingles: np.ndarray, n: int) -> np.ndarray:
    """How many shingles each two of ``n`` texts share, from the text number and the shingle of every entry; no text may list one twice."""
    order = np.lexsort((of, shingles))
    of, shingles = of[order], shingles[order]
    first = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))
    held = np.diff(np.append(first, len(shingles)))
    code, often = np.repeat(np.arange(len(first)), held), np.repeat(held > max(n // 32, 1), held)
    # Rare shingles: every entry with the next, the second next, ... of the same shingle.
    rare, rare_code, out = of[~often], code[~often], np.zeros((n, n), np.float32)
    for step in range(1, max(n // 32, 1)):
        same = np.flatnonzero(rare_code[step:] == rare_code[:-step])
        if not len(same):
            break
        np.add.at(out, (rare[same], rare[same + step]), 1)
    out += out.T
    _, column = np.unique(code[often], return_inverse=True)
    for lo in range(0, column.max(initial=-1) + 1, 1024):
        part = (column >= lo) & (column < lo + 1024)
        has = np.zeros((n, 1024), np.float32)
        has[of[often][part], column[part] - lo] = 1
        out += has @ has.T
    return out


def spanning_links(alike: np.ndarray) -> list[tuple[int, int]]:
    """As few links of a symmetric matrix as join all that it joins."""
    out, left = [], alike.any(axis=1)
    while left.any():
        ends = [int(left.argmax())]
        left[ends] = False
        while ends:
            a = ends.pop()
            reached = np.flatnonzero(alike[a] & left)
            left[reached] = False
            out += [(a, int(b)) for b in reached]
            ends += reached.tolist()
    return out


def links_within(members: DataFrame, texts: DataFrame, least: float, settled: int) -> DataFrame:
    """Links (``a``, ``b``) that join all classes of each band group between which any two documents are alike.

    ``members`` are ``band``, ``node`` and ``class``; groups of up to ``settled`` members are left out.
    """

    def list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            rows, shingles, counts = bags(texts_of(batch))
            # A shingle's second, third, ... occurrence counts as another shingle.
            nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            listed = np.where(nth > 0, mix(np.repeat(shingles, counts) + nth.astype(np.uint64)), np.repeat(shingles, counts))
            sizes = np.bincount(rows, weights=counts, minlength=batch.num_rows).astype(np.int64)
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sizes), pa.ListArray.from_arrays(ends, pa.array(listed.view(np.int64)))],
                                             names=["node", "size", "bag"])

    def compare(block: pa.Table) -> pa.Table:
        block = block.sort_by("node")
        node, group = (block.column(c).to_numpy() for c in ("node", "class"))
        size, n = block.column("size").to_numpy().astype(float), len(node)
        shared = shared_shingles(np.repeat(np.arange(n), size.astype(np.int64)), block.column("bag").combine_chunks().flatten().to_numpy(), n)
        alike = shared / (size[:, None] + size - shared) >= least
        a, b = np.array(spanning_links(alike & (group[:, None] != group)), np.int64).reshape(-1, 2).T
        return pa.table({"a": np.minimum(node[a], node[b]), "b": np.maximum(node[a], node[b])})

    nodes = members.select("node").distinct()
    listed = saved(texts.withColumnRenamed("doc_id", "node").join(nodes, "node").select("node", "text").distinct()
                   .mapInArrow(list_shingles, "node long, size long, bag array<long>"), "near-copies")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_SHINGLES))
    groups = (members.join(listed.select("node", "size"), "node").groupBy("band").agg(F.count("*").alias("_n"), blocks.alias("_blocks"))
              .where(F.col("_n") > settled))
    # Each block meets every other one; two blocks together also compare the texts within each.
    others = F.when(F.col("_blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1), lambda x: x != F.col("_own")))
    dealt = (members.join(groups, "band").withColumn("_own", F.pmod(F.xxhash64("node"), "_blocks"))
             .select("band", "node", "class", "_own", F.explode(others).alias("_other"))
             .select("band", "node", "class", F.least("_own", "_other").alias("_low"), F.greatest("_own", "_other").alias("_high")))
    return saved(dealt.join(listed, "node").groupBy("band", "_low", "_high").applyInArrow(compare, "a long, b long").distinct(), "near-copies")


def near_copies(documents: DataFrame, least: float = SIMILARITY, bands: int = BANDS, band_slots: int = BAND_SLOTS,
                neighbours: int = NEIGHBOURS, exhaustive: bool = True) -> DataFrame:
    """Group documents with ``doc_id`` and ``text`` whose shingle bags have a similarity of ``least`` or more.

    Returns one row per input row: ``doc_id``, ``class`` (the smallest
    ``doc_id`` of the group) and ``links`` (confirmed links of the document's
    text to other texts; pairs already joined through a third text are not
    compared, so they do not count). Equal texts are always one class; null and texts
    without a word count as equal. All documents of a band group that is not one
    class yet are compared with each other; without ``exhaustive``, each only with the
    next ``neighbours``, and links can be missed. Rows of the same ``doc_id`` share a class. No
    documents give an empty result, and other columns are ignored.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, limit=1 << 20):
            signature = signatures(*bags(texts_of(batch)), batch.num_rows, bands * band_slots)
            ends = np.arange(0, batch.num_rows * bands + 1, bands, dtype=np.int32)
            lists = [pa.ListArray.from_arrays(ends, pa.array(f(signature, bands, band_slots).ravel())) for f in (band_keys, band_orders)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("copy"), *lists], names=["doc_id", "copy", "bands", "orders"])

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    signed = saved(texts.withColumn("copy", F.unhex(F.md5(F.col("text").cast("binary")))).select("doc_id", "text", "copy")
                   .mapInArrow(sign, "doc_id long, copy binary, bands array<long>, orders array<long>"), "near-copies")
    # One document stands for all copies of its text. Groups are written before
    # they are joined: only then can a join split a hot key.
    nodes = saved(signed.groupBy("copy").agg(F.min("doc_id").alias("node")), "near-copies")
    first = F.col("doc_id") == F.col("node")
    member = saved(signed.join(nodes, "copy").select("doc_id", "node", *[F.when(first, F.col(c)).alias(c) for c in ("bands", "orders")]), "near-copies")
    banded = (member.where(F.col("bands").isNotNull()).select("node", F.explode(F.arrays_zip("bands", "orders")).alias("of"))
              .select("node", F.col("of.bands").alias("band"), F.col("of.orders").alias("order")))
    leaders = saved(banded.groupBy("band").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader < last"), "near-copies")
    shared = saved(banded.join(leaders.select("band", "leader"), "band"), "near-copies")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            alike = similarity(texts_of(batch, "text"), texts_of(batch, "other"))
            yield batch.select(["a", "b"]).filter(pa.array(alike >= least))

    def linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
        own = texts.select(F.col("doc_id").alias("b"), "text")
        other = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("other"))
        return saved(pairs.join(own, "b").join(other, "a").select("a", "b", "text", "other").mapInArrow(confirm, "a long, b long").distinct(), "near-copies")

    tried = saved(shared.where("leader < node").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct(), "near-copies")
    links = linked(tried, texts)
    found = classes(links)
    followers = shared.where("leader < node").select("band", "node", "order")
    waiting = _unsettled(followers, found)
    if not waiting.isEmpty():
        texts = saved(texts.join(waiting.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi"), "near-copies")
        row = ordered(waiting, "band", ["order", "node"], "place").select("band", "place", "node", "class")
        after = row.select("band", "place", F.col("node").alias("_node"), F.col("class").alias("_class"))
        near = [row.withColumn("place", F.col("place") + i).join(after, ["band", "place"]).where("class != _class") for i in range(1, neighbours + 1)]
        pairs = reduce(DataFrame.union, near).select(F.least("_node", "node").alias("a"), F.greatest("_node", "node").alias("b")).distinct()
        pairs = saved(pairs.join(tried, ["a", "b"], "left_anti"), "near-copies")
        more = linked(pairs, texts)
        if not more.isEmpty():
            links, found = links.union(more), _joined(found, more)
        # The next few documents are all there are in groups of up to one more.
        waiting = _unsettled(waiting.select("band", "node").distinct(), found)
        if exhaustive and not waiting.isEmpty():
            more = links_within(waiting, texts, least, neighbours + 1)
            if not more.isEmpty():
                links, found = links.union(more), _joined(found, more)
    degree = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("links"))
    return (member.select("doc_id", "node").join(found, "node", "left").join(degree, "node", "left")
            .select("doc_id", F.coalesce("class", "node").alias("class"), F.coalesce("links", F.lit(0)).alias("links")))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-copy class of every document."""
    return near_copies(read(spark, root, "documents"))
