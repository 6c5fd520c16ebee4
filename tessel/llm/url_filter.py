"""URL allow and block lists, answered by Bloom filter cascades.

A Bloom filter may say yes to a key that was never put in. A cascade removes
that error for a known key universe: level 1 holds the listed keys, level 2
the unlisted keys of the universe that level 1 lets through, level 3 the
listed keys that level 2 lets through, and so on until nothing slips through.
The universe here is every rule key that any URL of the corpus could fit, so
the answer for each URL is exact. The filters grow with the list, not with the
corpus, and URLs are judged where they lie, without a shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.llm.common import read, saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path up to query or fragment; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def rule_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every rule text that could fit: each parent domain with each path prefix of a listed length, longest first."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.filter(F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths]),
                        lambda p: p.isNotNull())
    keys = F.flatten(F.transform(domains, lambda d: F.transform(prefixes, lambda p: F.concat(d, p))))
    ordered = F.sort_array(F.transform(keys, lambda k: F.struct(F.length(k).alias("n"), k.alias("key"))), asc=False)
    return F.transform(ordered, lambda s: s["key"])


class BloomLevel:
    """One Bloom filter: 64-bit words in a one-row table, read by a scalar subquery."""

    def __init__(self, keys: DataFrame, n_keys: int, false_rate: float, level: int, name: str):
        self.name = f"_{name}_{level}"
        self.hashes = max(1, round(-math.log2(false_rate)))
        self.words = max(1, math.ceil(n_keys * self.hashes / math.log(2) / 64))
        self.level = level
        bits = keys.select(F.explode(F.array(*self._bits(F.col("key")))).alias("bit"))
        filled = bits.groupBy(F.expr("bit div 64").alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("value"))
        every = keys.sparkSession.range(self.words).withColumnRenamed("id", "word").join(filled, "word", "left")
        row = every.agg(F.sort_array(F.collect_list(F.struct("word", F.coalesce("value", F.lit(0)).alias("value")))).alias("w"))
        self.table = saved(row.select(F.transform("w", lambda x: x["value"]).alias("words")), "url-filter")

    def _bits(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(self.level), F.lit(i)), F.lit(self.words * 64)) for i in range(self.hashes)]

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the filter's words as a column, which ``may_hold`` reads."""
        return df.withColumn(self.name, self.table.scalar())

    def may_hold(self, key: Column) -> Column:
        words = F.col(self.name)
        held = F.lit(True)
        for bit in self._bits(key):
            held = held & (F.getbit(F.get(words, F.floor(bit / 64).cast("int")), (bit % 64).cast("int")) == 1)
        return held


class BloomCascade:
    """Exact membership of ``listed`` for every key of ``universe`` (both with one column ``key``)."""

    def __init__(self, listed: DataFrame, universe: DataFrame, universe_size: int, name: str):
        self.levels: list[BloomLevel] = []
        listed = saved(listed.distinct(), "url-filter")
        n_listed = listed.count()
        if not n_listed:
            return
        inside, outside, n = listed, universe, n_listed
        false_rate = min(0.5, math.sqrt(0.5) * n_listed / max(1, universe_size))
        while n:
            level = BloomLevel(inside, n, false_rate, len(self.levels) + 1, name)
            self.levels.append(level)
            slipped = level.attach(outside).where(level.may_hold(F.col("key"))).select("key").distinct()
            if len(self.levels) == 1:
                slipped = slipped.join(listed, "key", "left_anti")
            slipped = saved(slipped, "url-filter")
            inside, outside, n, false_rate = slipped, inside, slipped.count(), 0.5

    def attach(self, df: DataFrame) -> DataFrame:
        for level in self.levels:
            df = level.attach(df)
        return df

    def holds(self, key: Column) -> Column:
        answer = F.lit(len(self.levels) % 2 == 1)
        for i in range(len(self.levels), 0, -1):
            answer = F.when(self.levels[i - 1].may_hold(key), answer).otherwise(F.lit(i % 2 == 0))
        return answer


def judge_urls(pages: DataFrame, allow: DataFrame, block: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages with a ``url``.

    ``allow`` and ``block`` hold rules in a column ``key``, written host then
    path (``example.com/en/``). A rule fits its host and all subdomains when the
    path starts with the rule's path; the longest fitting rule wins, and a rule
    on both lists blocks. URLs that fit no rule, null URLs included, get a null
    ``rule`` and the ``default`` verdict. Repeated rows are judged alike, and
    columns of these four names are replaced.
    """
    lengths = [r.n for r in allow.unionByName(block).where(F.contains("key", F.lit("/")))
               .select((F.length("key") - F.instr("key", "/") + 1).alias("n")).distinct().orderBy("n").collect()]
    host, path = host_and_path(F.col("url"))
    parsed = pages.withColumns({"host": host, "path": path})
    keys = rule_keys(F.col("host"), F.col("path"), lengths) if lengths else F.array().cast("array<string>")
    universe = parsed.select(F.explode(keys).alias("key"))
    size = universe.agg(F.approx_count_distinct("key")).first()[0]
    allowed, blocked = BloomCascade(allow, universe, size, "allow"), BloomCascade(block, universe, size, "block")
    rule = F.get(F.filter(keys, lambda k: allowed.holds(k) | blocked.holds(k)), F.lit(0))
    verdict = F.when(F.col("rule").isNull(), default).when(blocked.holds(F.col("rule")), "block").otherwise("allow")
    judged = blocked.attach(allowed.attach(parsed)).withColumn("rule", rule).withColumn("verdict", verdict)
    return judged.drop(*[level.name for level in allowed.levels + blocked.levels])


ALLOWED = ["com/", "www.example.com/en/"]
BLOCKED = ["example.com/en/", "net/es/", "net/fr/"]


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page's URL against the site's allow and block rules."""
    allow = spark.createDataFrame([(k,) for k in ALLOWED], "key string")
    block = spark.createDataFrame([(k,) for k in BLOCKED], "key string")
    return judge_urls(read(spark, root, "pages").select("page_id", "url"), allow, block).select(
        "page_id", "host", "path", "rule", "verdict")
