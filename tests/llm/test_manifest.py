"""Merkle proofs against a tree built node by node."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tessel.llm import manifest
from tessel.llm.common import saved


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes, paths):
    """Root of (digest, record numbers) nodes; fills the siblings on each record's way."""
    while len(nodes) > 1:
        above = []
        for i in range(0, len(nodes), 8):
            run = nodes[i:i + 8]
            for j, (_, records) in enumerate(run):
                for r in records:
                    paths[r].append(("".join(d for d, _ in run[:j]), "".join(d for d, _ in run[j + 1:])))
            above.append((digest(*[d for d, _ in run]), [r for _, records in run for r in records]))
        nodes = above
    return nodes[0]


@pytest.mark.parametrize("sizes", [{"b": 1}, {"b": 5}, {None: 1, "é": 70, "a.b": 9, "a": 1, "": 8}, {chr(97 + i): 1 for i in range(12)}])
def test_proofs_equal_a_tree_built_node_by_node(spark, sizes):
    records = sorted(((name, i // 2, digest(f"{name} {i}")) for name, n in sizes.items() for i in range(n)),
                     key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1:]))
    paths, groups = [[] for _ in records], {}
    for at, (name, _, leaf) in enumerate(records):
        groups.setdefault(name, []).append((leaf, [at]))
    subroots = {name: tree(nodes, paths) for name, nodes in groups.items()}
    root = tree(list(subroots.values()), paths)[0]
    rows = saved(spark.createDataFrame(records, "name string, id int, leaf string").withColumn("tree", F.lit("x")), "test-manifest")
    found = {r.leaf: r for r in manifest.prove(rows, "name", ["id"]).withColumn("up", manifest.folded(F.col("leaf"), F.col("steps"))).collect()}
    for at, (name, _, leaf) in enumerate(records):
        assert [tuple(s) for s in found[leaf].steps] == paths[at]
        assert (found[leaf].subroot, found[leaf].root, found[leaf].up) == (subroots[name][0], root, root)


def test_record_digests_tell_null_from_empty_and_changes_are_found(spark, odd_root):
    row = spark.range(1).select(manifest.record_digest(F.lit(None).cast("string"), F.lit(""), F.lit("é"), F.lit(12))).first()[0]
    assert row == digest("-", "0:", "2:é", "2:12")
    found = manifest.document_proofs(spark, odd_root)
    documents = spark.read.parquet(f"{odd_root}/documents.parquet")
    assert found.count() == documents.count()
    capitals = documents.where("crc32(cast(doc_id as string)) % 3 = 0 and text rlike '[A-Z]'").count()
    assert found.where("not verified").count() == capitals > 0
    assert found.where("verified and folded_root != root").count() == 0


def test_no_records_have_no_proofs(spark):
    rows = saved(spark.createDataFrame([], "name string, id int, leaf string"), "test-manifest")
    assert manifest.prove(rows, "name", ["id"]).count() == 0
