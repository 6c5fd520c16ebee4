"""Document rates that bring a corpus to target domain weights, with soft domain membership.

A classifier learnt from labelled documents gives each document a probability
per domain. A document's tokens then count for every domain in these shares,
and a rate says how often the document should appear. Projected gradient steps
on the squared distance between expected and wanted token totals fit the rates;
each step sends one number per domain to the tasks and back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessel.llm.common import read, saved, text_blocks
from tessel.llm.latent import TEXT_BYTES, LatentSpace, labelled_weights, pair_weights

LABELLED_DOCS = 4000
# Documents of a rare domain that are learnt from before any others, if it has so many.
LEAST_PER_DOMAIN = 20
# Flattens the natural domain shares: 1 keeps them, 0 makes all domains equal.
TEMPER = 0.7
# Extra tokens where documents have a least rate. Documents of mixed membership carry tokens of the largest domain along
# when others grow; a total without room for them puts the targets out of reach, and steps then creep towards them.
ROOM = 0.02


class DomainClassifier:
    """Softmax regression on latent vectors."""

    def __init__(self, weights: np.ndarray, labels: list[str], steps: int = 400):
        self.space, self.domains = LatentSpace(weights), sorted(set(labels))
        known = np.array([self.domains.index(x) for x in labels])
        wanted = np.eye(len(self.domains))[known]
        x = self._inputs(weights)
        self.slope = np.zeros((x.shape[1], len(self.domains)))
        for _ in range(steps):
            self.slope -= 4 * (x.T @ (self._odds(x) - wanted) / len(x) + 1e-5 * self.slope)

    def _inputs(self, weights: np.ndarray) -> np.ndarray:
        at = self.space.project(weights)
        return np.column_stack([at * 4, np.ones(len(at))])

    def _odds(self, x: np.ndarray) -> np.ndarray:
        score = x @ self.slope
        odds = np.exp(score - score.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def shares(self, weights: np.ndarray) -> np.ndarray:
        return self._odds(self._inputs(weights))


def replay(shares: np.ndarray, steps: np.ndarray, least: float) -> np.ndarray:
    """Rates after all gradient steps so far; a document's rate depends on its shares alone."""
    rate = np.ones(len(shares))
    for step in steps:
        rate = np.maximum(least, rate - shares @ step)
    return rate


def token_targets(natural: np.ndarray, wanted: np.ndarray, least: float) -> np.ndarray:
    """Tokens per domain in the ``wanted`` shares: as many as found in all, or enough for every document's ``least`` rate."""
    needed = (natural * least / np.maximum(wanted, 1e-9)).max() * (1 + ROOM)
    return wanted * max(natural.sum(), needed)


def fit_steps(members: DataFrame, targets: np.ndarray, natural: np.ndarray, least: float, close: float = 1e-4) -> np.ndarray:
    """Projected gradient steps until the totals are ``close`` to the targets, or come no closer.

    ``members`` has ``tokens`` and ``shares``. Scaling the gradient by the natural totals keeps a step of 1 stable.
    """
    # One task per core reads the short rows of many files, so that each step adds up few partial sums.
    members = members.select("tokens", "shares").coalesce(members.sparkSession.sparkContext.defaultParallelism)
    steps, distance = np.zeros((0, len(targets))), np.inf
    while True:
        def total(batches: Iterator[pa.RecordBatch], steps: np.ndarray = steps) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(len(targets))
            for batch in batches:
                shares = batch.column("shares").flatten().to_numpy().reshape(batch.num_rows, -1)
                sums += (replay(shares, steps, least) * batch.column("tokens").to_numpy()) @ shares
            yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), pa.array(sums)], names=["domain", "tokens"])

        rows = members.mapInArrow(total, "domain int, tokens double").groupBy("domain").agg(F.sum("tokens")).collect()
        off = (np.array([r[1] for r in sorted(rows)]) - targets) / natural
        now = float(np.abs(off).max())
        if now <= close or now > distance * 0.999:
            return steps
        steps, distance = np.vstack([steps, off]), now


def sample_domains(documents: DataFrame, label: str, limit: int) -> DataFrame:
    """Ids and labels of ``limit`` labelled documents, or one of each domain if there are more domains.

    The first documents of every domain by a hash of the id come first, then the first of all.
    """
    labelled = documents.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", label)
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    of_each = labelled.withColumn("_place", F.row_number().over(Window.partitionBy(label).orderBy(*order))).where(F.col("_place") <= LEAST_PER_DOMAIN)
    of_all = labelled.orderBy(*order).limit(limit).withColumn("_place", F.lit(LEAST_PER_DOMAIN + 1))
    picked = saved(of_each.union(of_all).groupBy("doc_id", label).agg(F.min("_place").alias("_place")), "mixing")
    domains = picked.where("_place = 1").count()
    return picked.orderBy("_place", *order).limit(max(limit, domains)).drop("_place")


def mix_domains(documents: DataFrame, label: str = "lang", weights: dict[str, float] | None = None, temper: float = TEMPER,
                least_rate: float = 0.0, labelled_docs: int = LABELLED_DOCS) -> DataFrame:
    """Rates for documents with ``doc_id``, ``text`` and a partly filled domain column ``label``.

    Returns one row per input row: ``doc_id``, ``domain`` (the likeliest one),
    ``tokens`` (words and marks, about one per four bytes), ``rate`` and
    ``copies`` (the rate rounded up or down by a hash of the id, so that totals
    hold on average). ``weights`` are the wanted token shares; by default the
    natural ones, flattened by ``temper``. The token total stays as it is, or
    grows as far as ``least_rate`` needs, and 2 % more. At most ``labelled_docs`` labelled
    documents are learnt from, some of every domain; without any, every rate is 1 and the domain null.
    Null and empty texts have no tokens. Other columns are ignored.
    """
    spark = documents.sparkSession
    sample = saved(sample_domains(documents, label, labelled_docs), "mixing")
    known, labels = labelled_weights(documents, sample, label, sample.count())
    if not labels:
        return documents.select("doc_id", F.lit(None).cast("string").alias("domain"), F.ceil(F.octet_length(F.coalesce("text", F.lit(""))) / 4).alias("tokens"),
                                F.lit(1.0).alias("rate"), F.lit(1).alias("copies"))
    classifier = DomainClassifier(known, labels)
    model = spark.sparkContext.broadcast(classifier)

    def belong(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, limit=TEXT_BYTES):
            shares = model.value.shares(pair_weights(batch))
            lists = pa.ListArray.from_arrays(np.arange(0, shares.size + 1, shares.shape[1], dtype=np.int32), pa.array(shares.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("tokens"), lists], names=["doc_id", "tokens", "shares"])

    tokens = F.ceil(F.octet_length(F.coalesce("text", F.lit(""))) / 4).cast("long")
    members = saved(documents.select("doc_id", "text", tokens.alias("tokens")).mapInArrow(belong, "doc_id long, tokens long, shares array<double>"), "mixing")
    domains = classifier.domains
    sums = members.agg(*[F.sum(F.col("tokens") * F.col("shares")[i]) for i in range(len(domains))]).first()
    natural = np.maximum(np.array([x or 0 for x in sums], dtype=float), 1e-9)
    wanted = np.array([weights.get(d, 0.0) for d in domains]) if weights else (natural / natural.sum()) ** temper
    wanted = wanted / wanted.sum()
    steps = fit_steps(members, token_targets(natural, wanted, least_rate), natural, least_rate)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(domains, dtype=object)
        for batch in batches:
            shares = batch.column("shares").flatten().to_numpy().reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names[shares.argmax(axis=1)], pa.string()), batch.column("tokens"),
                                              pa.array(replay(shares, steps, least_rate))], names=["doc_id", "domain", "tokens", "rate"])

    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    return members.mapInArrow(rate, "doc_id long, domain string, tokens long, rate double").withColumn("copies", F.floor(F.col("rate") + draw).cast("int"))


def document_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often each document should appear so that the languages' token shares are flatter than found."""
    return mix_domains(read(spark, root, "documents"))
