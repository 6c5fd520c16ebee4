"""Shards of near-equal bytes from a k-d tree over document metadata.

Starting from all documents, each part is split along its widest metadata
dimension at the weighted median of bytes until the parts reach the target
size. Documents of similar metadata end up in the same shard, so readers that
filter on it can skip shards. Medians are found by histograms that narrow down
on the cut, for all parts of a level at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.llm.common import numbered, read, saved

BINS = 2048
# Of a shard's target: how far off a cut may be, and how far to keep equal texts together.
CUT_ERROR, TOGETHER = 0.001, 0.05


def _pick(values: list, node: Column) -> Column:
    return F.get(F.lit(values), node)


def _medians(rows: DataFrame, low: dict[int, int], high: dict[int, int], goal: dict[int, float], slack: float) -> dict[int, tuple[int, float]]:
    """Per node: the key at which the bytes below reach the goal, and the share of that key's rows that belong below.

    ``rows`` has ``node``, ``key`` and ``size``.
    """
    nodes = max(low) + 1
    low, high, below = dict(low), dict(high), dict.fromkeys(low, 0)
    found: dict[int, tuple[int, float]] = {}
    while len(found) < len(low):
        step = {n: (high[n] - low[n]) // BINS + 1 for n in low if n not in found}
        lows, highs, steps = ([d.get(n, default) if n in step else default for n in range(nodes)]
                              for d, default in ((low, 1), (high, 0), (step, 1)))
        key, node = F.col("key"), F.col("node")
        bins = (rows.where(key.between(_pick(lows, node), _pick(highs, node)))
                .withColumn("bin", F.floor((key - _pick(lows, node)) / _pick(steps, node)))
                .groupBy("node", "bin").agg(F.sum("size").alias("size"), F.min("key").alias("low"), F.max("key").alias("high"))
                .orderBy("node", "bin").collect())
        for n in step:
            for row in (b for b in bins if b.node == n):
                if below[n] + row["size"] >= goal[n]:
                    if row.low == row.high or row["size"] <= slack:
                        share = (goal[n] - below[n]) / row["size"] if row.low == row.high else 1.0
                        found[n] = (row.high, share)
                        if row.low == row.high and min(share, 1 - share) * row["size"] <= slack / CUT_ERROR * TOGETHER:
                            found[n] = (row.high, float(round(share)))
                    low[n], high[n] = row.low, row.high
                    break
                below[n] += row["size"]
    return found


def shard(documents: DataFrame, dimensions: dict[str, Column], shards: int) -> DataFrame:
    """Spread documents with ``doc_id`` and ``text`` over ``shards`` shards of near-equal bytes.

    ``dimensions`` names the metadata to split on, as non-negative integers
    below 2^31. Returns ``doc_id``, ``size`` (UTF-8 bytes and a line break, null
    as empty), ``text_crc32``, ``shard`` and ``slot`` (from 0 in each shard,
    without a gap). Equal texts have equal places in the order of a cut and stay
    together, unless that would put a shard off its size by more than a
    twentieth; such a group is split by document. Repeated rows are kept, no
    documents give an empty result, and other columns are ignored.
    """
    names = list(dimensions)
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = documents.select("doc_id", (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                            F.lit(0).alias("node"), *[c.cast("long").alias(f"_{n}") for n, c in dimensions.items()])
    # A cut orders rows by the dimension, then by text, so it can fall between any two texts.
    keys = [F.shiftleft(F.coalesce(f"_{n}", F.lit(0)), 32) + F.col("text_crc32") for n in names]
    rows = saved(rows.withColumns({f"_{n}": k for n, k in zip(names, keys)}), "shards")
    total = rows.agg(F.sum("size")).first()[0] or 0
    leaves = {0: shards}
    width: dict[str, float] = {}
    while any(k > 1 for k in leaves.values()):
        ranges = {r.node: r for r in rows.groupBy("node").agg(
            F.sum("size").alias("size"), *[f(f"_{n}").alias(f"{tag}{n}") for n in names for tag, f in (("low_", F.min), ("high_", F.max))]).collect()}
        split = {n: ranges[n] for n, k in leaves.items() if k > 1 and n in ranges}
        if not split:
            break
        width = width or {n: max(1, ranges[0][f"high_{n}"] - ranges[0][f"low_{n}"]) for n in names}
        widest = {n: max(names, key=lambda d: (r[f"high_{d}"] - r[f"low_{d}"]) / width[d]) for n, r in split.items()}
        nodes = max(leaves) + 1
        own = F.coalesce(*[F.when(_pick([widest.get(n) == d for n in range(nodes)], F.col("node")), F.col(f"_{d}")) for d in names])
        keyed = rows.withColumn("key", own)
        goal = {n: r["size"] * (leaves[n] // 2) / leaves[n] for n, r in split.items()}
        cuts = _medians(keyed, {n: r[f"low_{widest[n]}"] for n, r in split.items()},
                        {n: r[f"high_{widest[n]}"] for n, r in split.items()}, goal, CUT_ERROR * total / shards)
        cut, share = [cuts.get(n, (0, 0.0))[0] for n in range(nodes)], [cuts.get(n, (0, 0.0))[1] for n in range(nodes)]
        draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
        node = F.col("node")
        lower = (F.col("key") < _pick(cut, node)) | ((F.col("key") == _pick(cut, node)) & (draw < _pick(share, node)))
        rows = saved(keyed.withColumn("node", F.when(F.col("key").isNull(), node * 2).otherwise(node * 2 + F.when(lower, 0).otherwise(1)))
                     .drop("key"), "shards")
        leaves = {2 * n + side: part for n, k in leaves.items()
                  for side, part in ((0, k // 2 if k > 1 else k), (1, k - k // 2 if k > 1 else 0)) if part}
    order = {n: i for i, n in enumerate(sorted(leaves))}
    placed = rows.withColumn("shard", _pick([order.get(n, 0) for n in range(max(leaves) + 1)], F.col("node")))
    return numbered(placed, "shard", ["doc_id", "text_crc32", "size"], "slot").select("doc_id", "size", "text_crc32", "shard", "slot")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, split by text size and text hash."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    dimensions = {"size": F.least(F.length(text), F.lit(2**31 - 1)), "text": F.shiftrightunsigned(F.crc32(text), 1)}
    return shard(read(spark, root, "documents"), dimensions, 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
