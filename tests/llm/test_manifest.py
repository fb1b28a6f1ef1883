import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelwatch.llm import manifest
from tests.llm import rows


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes):
    """Root of some nodes and each node's siblings on the way, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for n, i in enumerate(at):
            run = i // 3 * 3
            paths[n] += [nodes[j] for j in range(run, min(run + 3, len(nodes))) if j != i]
            at[n] = i // 3
        nodes = [digest("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def plain(docs):
    """{doc_id: (leaf, subroot, root, proof digest)} straight from the definition."""
    groups = {}
    for doc in sorted(docs):
        leaf = digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*doc[:1], doc[3], doc[2], doc[1])))
        groups.setdefault(doc[3], []).append((doc[0], leaf))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    climbed = {s: climb([leaf for _, leaf in groups[s]]) for s in order}
    root, above = climb([climbed[s][0] for s in order])
    return {
        doc_id: (leaf, climbed[s][0], root, digest("".join(path + upper)))
        for s, upper in zip(order, above) for (doc_id, leaf), path in zip(groups[s], climbed[s][1])
    }


def test_layout_holds_every_node_once_and_halves_first():
    for levels in range(1, 7):
        places = np.concatenate([manifest.address(d, np.arange(3**d), levels) for d in range(levels)])
        assert sorted(places) == list(range(manifest.nodes_in(levels)))
    # Four levels: the two upper ones lie in places 0 to 3, each subtree below them is contiguous.
    assert sorted(np.concatenate([manifest.address(d, np.arange(3**d), 4) for d in (0, 1)])) == [0, 1, 2, 3]
    assert manifest.address(2, np.arange(9), 4).tolist() == list(range(4, 40, 4))


@pytest.mark.parametrize("block_height", [7, 1])
def test_trees_and_proofs_equal_the_plain_ones(spark, monkeypatch, block_height):
    monkeypatch.setattr(manifest, "BLOCK_HEIGHT", block_height)  # low blocks take several rounds
    draw = random.Random(6)
    hosts = ["hot"] * 40 + ["a", "é", "b", None, "z"]
    docs = [(i, draw.choice([None, "", "one\ntwo", f"text {i}"]), None, draw.choice(hosts)) for i in range(150)] + [(900, "alone", "en", "single")]
    leaf = manifest.record_digest("doc_id", "source", "lang", "text")
    table = rows.documents(spark, docs).withColumn("leaf", leaf).withColumn("changed", F.when(F.col("doc_id") % 2 == 0, F.lit(digest("x"))).otherwise(F.col("leaf")))
    found = manifest.with_proofs(table).select("*", manifest.folded("changed").alias("end"), manifest.proof_digest().alias("siblings")).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.siblings) for r in found} == plain(docs) and len(found) == len(docs)
    assert all((r.end == r.root) == (r.doc_id % 2 == 1) for r in found)


def test_odd_rows(spark):
    def proved(docs):
        table = rows.documents(spark, docs).withColumn("leaf", manifest.record_digest("doc_id", "text"))
        return manifest.with_proofs(table).withColumn("end", manifest.folded("leaf")).collect()

    assert proved([]) == []
    (alone,) = proved([(1, "a", None, None)])
    assert alone.root == alone.subroot == alone.leaf == alone.end and alone.proof == []
    repeated = proved([(1, "a", None, "h")] * 5 + [(None, None, None, "h"), (1, "b", None, None)])
    assert len(repeated) == 7 and all(r.end == r.root for r in repeated)
