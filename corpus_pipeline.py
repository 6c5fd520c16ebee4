"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.llm.common import read, saved
from tessel.llm.mixing import mix_domains
from tessel.llm.near_copies import near_copies
from tessel.llm.packing import pack
from tessel.llm.quality_vote import KEEP_FROM, held_out, score_quality
from tessel.llm.repeats import cut_repeats

# Milder than the mixing default: every document stays, so small domains can only grow.
TEMPER = 0.9
# Shorter repeats, such as set phrases and titles, are part of normal text.
PASSAGE_WORDS = 51


def with_ids(docs: DataFrame) -> DataFrame:
    """Documents without an id get one from their text, from 2^62 on, so that of equal texts one with an id of its own is kept."""
    made = F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 2) + F.lit(1 << 62)
    return docs.withColumn("doc_id", F.coalesce("doc_id", made))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the labelled ones vote to be of good quality, all with an id; all documents if none is labelled."""
    docs = with_ids(docs)
    labels = read(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    if labels.where("quality is not null").isEmpty():
        return docs
    return score_quality(docs, labels, name="_quality").where(F.col("_quality") >= KEEP_FROM).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, once."""
    kept = near_copies(docs).where(F.col("doc_id") == F.col("class")).select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without later copies of passages of over 50 words; documents of which nothing remains go."""
    # The other columns travel as one, so that none has a name that the search uses.
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    cut = cut_repeats(docs.select("doc_id", "text", F.struct(*others).alias("_others")), characters=True, words=PASSAGE_WORDS)
    changed, text = F.size("spans") > 0, F.col("kept").cast("string")
    return (cut.where(~changed | (F.octet_length("kept") > 0))
            .select("doc_id", F.when(changed, text).otherwise(F.col("text")).alias("text"), changed.alias("_changed"), "_others.*")
            .withColumn("n_chars", F.when(F.col("_changed"), F.length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(docs.columns))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, and those of rarer languages more often."""
    copies = mix_domains(docs, temper=TEMPER, least_rate=1.0).groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    return docs.join(copies, "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_copy),
    ("repeated passages", cut_repeated_passages),
    ("language mix", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places of all kept documents in token sequences, from the ``documents`` and ``labels`` tables of a folder.

    Every stage starts from the written rows of the one before. Without documents the result is empty.
    """
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "corpus-pipeline")
    return docs
