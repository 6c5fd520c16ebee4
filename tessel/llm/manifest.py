"""Merkle manifest of a dataset: one root digest, and for every record a proof that it belongs to it.

Records of a group form a tree: each run of consecutive nodes is hashed to one
node of the next level until one is left, the group's subroot. The subroots, in
the order of their groups, form the last tree up to the root.

Proofs come from pointer jumping. Every inner node first holds the siblings it
needs to reach its parent. Joining the nodes with themselves on the ancestor
they have reached doubles that distance and joins the sibling segments, until
all have reached the root. Records hop to their run's node at the end, so the
long segments are moved once per run and not once per record.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.llm.common import ordered, read, saved

RUN = 8
# Tree name of the subroots; the names of groups are never empty.
TOP = ""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def record_digest(*columns: Column) -> Column:
    """Digest of a record: each value as its byte count, a colon and its text, or ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf digest and the siblings on its way up lead to."""
    return F.aggregate(steps, leaf, lambda at, step: digest(step["before"], at, step["after"]))


def siblings(steps: Column) -> Column:
    """All sibling digests of a proof end to end, lowest level first."""
    return F.array_join(F.transform(steps, lambda step: F.concat(step["before"], step["after"])), "")


def _name(level: Column | int, position: Column, tree: Column) -> Column:
    return F.concat_ws(".", F.lit(level) if isinstance(level, int) else level, position, tree)


def _step(members: Column, at: Column) -> Column:
    """What stands before and after a member of a run."""
    return F.struct(F.array_join(F.slice(members, F.lit(1), at), "").alias("before"),
                    F.array_join(F.slice(members, at + 2, F.lit(RUN)), "").alias("after"))


def _levels(nodes: DataFrame, base: int) -> list[DataFrame]:
    """All levels of runs above ``nodes`` (``tree``, ``position``, ``n`` nodes in its tree, ``node``, ``digest``)."""
    most, levels = nodes.agg(F.max("n")).first()[0] or 0, []
    while most > 1:
        base += 1
        runs = (nodes.where("n > 1").groupBy("tree", F.floor(F.col("position") / RUN).alias("position"))
                .agg(F.array_sort(F.collect_list(F.struct("position", "digest", "node"))).alias("run"), F.ceil(F.first("n") / RUN).alias("n")))
        nodes = saved(runs.select("tree", "position", "n", F.lit(base).alias("level"), _name(base, F.col("position"), F.col("tree")).alias("node"),
                                  digest(F.array_join("run.digest", "")).alias("digest"), F.col("run.digest").alias("members"),
                                  F.col("run.node").alias("nodes")), "manifest")
        levels.append(nodes)
        most = -(-most // RUN)
    return levels


def _links(runs: DataFrame, subroots: bool) -> DataFrame:
    """Each node under ``runs`` with the step to its parent."""
    child = F.element_at("members", F.col("at") + 1)
    return (runs.select("members", "nodes", F.col("node").alias("up"), F.posexplode("nodes").alias("at", "node"))
            .select("node", "up", F.array(_step(F.col("members"), F.col("at"))).alias("steps"),
                    (child if subroots else F.lit(None).cast("string")).alias("subroot")))


def prove(records: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``subroot``, ``root`` and ``steps`` to records with a ``leaf`` digest.

    Groups follow one another by the bytes of their names, null first, and the
    records of a group by ``order``, then by their digest. ``steps`` lists what
    stands before and after the record's ancestors in their runs. Repeated
    records are separate leaves. No records give an empty result. ``records``
    must be a written table.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("-"))
    leaves = ordered(records.withColumn("tree", tree), "tree", [*order, "leaf"], "position", "n")
    layer = leaves.select("tree", "position", "n", _name(0, F.col("position"), F.col("tree")).alias("node"), F.col("leaf").alias("digest"))
    levels = _levels(layer, 0)
    tops = saved(reduce(DataFrame.unionByName, [runs.select(layer.columns) for runs in levels], layer).where("n = 1"), "manifest")
    tops = ordered(tops.select(F.col("tree").alias("_tree"), "node", "digest", F.lit(TOP).alias("tree")), "tree", ["_tree"], "position", "n").drop("_tree")
    upper = _levels(tops, len(levels))
    root = (upper[-1] if upper else tops).select("node", "digest").first()
    if root is None:
        return records.selectExpr("*", "'' as subroot", "'' as root", "cast(null as array<struct<before: string, after: string>>) as steps").limit(0)
    links = [_links(runs, False) for runs in levels[1:]] + [_links(runs, i == 0) for i, runs in enumerate(upper)]
    last = records.sparkSession.range(1).select(F.lit(root["node"]).alias("node"), F.lit(None).cast("string").alias("up"),
                                                F.expr("cast(array() as array<struct<before: string, after: string>>)").alias("steps"),
                                                F.lit(None).cast("string").alias("subroot"))
    nodes, distance = saved(reduce(DataFrame.unionByName, links, last), "manifest"), 1
    while not nodes.where("up is not null").isEmpty():
        # Ancestors this far up are few, however many nodes meet at each.
        above = nodes.where(F.split("node", "[.]")[0].cast("int") >= distance).select(
            F.col("node").alias("up"), F.col("up").alias("_up"), F.col("steps").alias("_steps"), F.col("subroot").alias("_subroot"))
        jumped = nodes.where("up is not null").join(above, "up").select(
            "node", F.col("_up").alias("up"), F.concat("steps", "_steps").alias("steps"), F.coalesce("subroot", "_subroot").alias("subroot"))
        nodes, distance = saved(nodes.where("up is null").unionByName(jumped), "manifest"), distance * 2
    runs = levels[0].select("node", "members") if levels else nodes.select("node", F.lit(None).cast("array<string>").alias("members")).limit(0)
    paths = nodes.drop("up").join(runs, "node", "left")
    at = (F.col("position") % RUN).cast("int")
    own = F.when(F.col("n") > 1, F.array(_step(F.col("members"), at)))
    reached = F.when(F.col("n") > 1, _name(1, F.floor(F.col("position") / RUN), F.col("tree"))).otherwise(_name(0, F.col("position"), F.col("tree")))
    return (leaves.withColumn("node", reached).join(paths, "node")
            .withColumns({"subroot": F.coalesce("subroot", F.lit(root["digest"])), "root": F.lit(root["digest"]),
                          "steps": F.when(F.col("n") > 1, F.concat(own, "steps")).otherwise(F.col("steps"))})
            .select(*records.columns, "subroot", "root", "steps"))


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Proof of every document, checked against lower-cased copies of a third of the texts."""
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaves = saved(read(spark, root, "documents").select(
        "doc_id", "lang", record_digest(*fields, F.col("text")).alias("leaf"),
        F.when(changed, record_digest(*fields, F.translate("text", UPPER, LOWER))).alias("changed")), "manifest")
    found = prove(leaves, "lang", ["doc_id"]).withColumn("folded_root", folded(F.coalesce("changed", "leaf"), F.col("steps")))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("steps")), 256).alias("proof_sha256"), "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))
