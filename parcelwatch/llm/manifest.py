"""Merkle manifest of a table: a hash tree for each group of rows, and one over the groups.

Every three consecutive nodes become one until a group has a single node, its subroot; the
subroots in the order of their groups become the root in the same way. A row's proof lists
the siblings on its way up, so anyone who knows the root can check the row by itself.

The tree is stored in blocks: aligned subtrees of up to 2,187 leaves, each built by one task. Inside
a block the nodes lie in van Emde Boas order: the upper half of the levels first, then each
subtree below it, all laid out the same way. A walk from a leaf to the block's root
therefore touches few neighbouring places, whatever the size of a cache line. Block roots are
the leaves of the next round of blocks, so a group of any size is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelwatch.llm.batches import stored

FAN = 3
BLOCK_HEIGHT = 7
DIGEST_BYTES = 32
NO_STEPS = "cast(array() AS array<struct<at:int,others:string>>)"


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def record_digest(*values: str | Column) -> Column:
    """SHA-256 of a row's values: each as its UTF-8 length, a colon and the value, or ``-`` if null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return digest(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)))


def nodes_in(levels: int) -> int:
    return (FAN**levels - 1) // (FAN - 1)


def address(depth: int, index: np.ndarray, levels: int) -> np.ndarray:
    """Places of the nodes with the given numbers at a depth, in a complete tree of ``levels`` levels."""
    if levels == 1:
        return np.zeros_like(index)
    top = levels // 2
    if depth < top:
        return address(depth, index, top)
    below = FAN ** (depth - top)
    return nodes_in(top) + index // below * nodes_in(levels - top) + address(depth - top, index % below, levels - top)


@lru_cache(maxsize=64)
def addresses(depth: int, levels: int) -> list[int]:
    return address(depth, np.arange(FAN**depth), levels).tolist()


def height_of(leaves: int) -> int:
    """Levels above the leaves until one node is left."""
    height = 0
    while FAN**height < leaves:
        height += 1
    return height


def build_block(leaves: list[str], height: int) -> bytes:
    """The subtree over some leaves, hashed ``height`` times, in van Emde Boas order; missing nodes are zero."""
    tree = bytearray(nodes_in(height + 1) * DIGEST_BYTES)
    row = leaves
    for depth in range(height, -1, -1):
        for place, node in zip(addresses(depth, height + 1), row):
            tree[place * DIGEST_BYTES : (place + 1) * DIGEST_BYTES] = bytes.fromhex(node)
        row = [hashlib.sha256("".join(row[i : i + FAN]).encode()).hexdigest() for i in range(0, len(row), FAN)]
    return bytes(tree)


def siblings(tree: bytes, leaves: int, height: int) -> list[list[tuple[int, str]]]:
    """For each level below the block's root, from the leaves up: each node's place in its run and the run's other nodes."""
    levels, count = [], leaves
    for depth in range(height, 0, -1):
        row = [tree[p * DIGEST_BYTES : (p + 1) * DIGEST_BYTES].hex() for p in addresses(depth, height + 1)[:count]]
        levels.append([(i % FAN, "".join(row[i - i % FAN : i] + row[i + 1 : i - i % FAN + FAN])) for i in range(count)])
        count = -(-count // FAN)
    return levels


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``place``, counted from 0 within ``chain`` in the given order, and ``total``, the chain's number of rows.

    Rows are sorted across the cluster; one small row for each chain in each partition tells
    how many came before.
    """
    keys = [F.col("chain"), *(F.col(c).asc_nulls_first() for c in order)]
    part = F.spark_partition_id()
    nth = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)
    placed = stored(rows.orderBy(*keys).select("*", part.alias("part"), nth.alias("nth")), "manifest-order")
    counts = placed.groupBy("chain", "part").agg(F.count(F.lit(1)).alias("n"), F.min("nth").alias("first"))
    chain = Window.partitionBy("chain")
    earlier = F.sum("n").over(chain.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = stored(counts.select("chain", "part", "first", F.coalesce(earlier, F.lit(0)).alias("before"), F.sum("n").over(chain).alias("total")), "manifest-starts")
    return placed.join(starts, ["chain", "part"]).withColumn("place", F.col("before") + F.col("nth") - F.col("first")).drop("part", "nth", "first", "before")


def build_rounds(nodes: DataFrame) -> list[DataFrame]:
    """Blocks over nodes (chain, place, total, node, item), round by round until every chain has one root.

    A block has (chain, total, block, items, height, tree, root); its items are those of its leaves.
    """
    size = FAN**BLOCK_HEIGHT

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heights = [min(BLOCK_HEIGHT, height_of(total)) for total in batch.column("total").to_pylist()]
            trees = [build_block(leaves, height) for leaves, height in zip(batch.column("nodes").to_pylist(), heights)]
            yield pa.RecordBatch.from_arrays(
                [*(c for c, name in zip(batch.columns, batch.schema.names) if name != "nodes"), pa.array(heights, pa.int32()),
                 pa.array(trees, pa.binary()), pa.array([t[:DIGEST_BYTES].hex() for t in trees], pa.string())],
                [*(name for name in batch.schema.names if name != "nodes"), "height", "tree", "root"],
            )

    rounds: list[DataFrame] = []
    most = nodes.agg(F.max("total").alias("n")).first()["n"] or 0
    while most:
        item = nodes.schema["item"].dataType.simpleString()
        sorted_leaves = F.sort_array(F.collect_list(F.struct("place", "node", "item")))
        grouped = nodes.groupBy("chain", "total", F.floor(F.col("place") / size).alias("block")).agg(sorted_leaves.alias("leaves"))
        listed = grouped.select("chain", "total", "block", F.col("leaves.item").alias("items"), F.col("leaves.node").alias("nodes"))
        layout = f"chain string, total long, block long, items array<{item}>, height int, tree binary, root string"
        rounds.append(stored(listed.mapInArrow(build, layout), "manifest-blocks"))
        most = -(-most // size) if most > size else 0
        nodes = rounds[-1].where(F.col("total") > size).select(
            "chain", F.col("block").alias("place"), F.ceil(F.col("total") / size).alias("total"), F.col("root").alias("node"), F.struct("block").alias("item")
        )
    return rounds


def roots(rounds: list[DataFrame]) -> DataFrame:
    """(chain, last, subroot): the root of each chain and the round that completed it."""
    done = [r.where(F.col("total") <= FAN**BLOCK_HEIGHT).select("chain", F.lit(n).alias("last"), F.col("root").alias("subroot")) for n, r in enumerate(rounds)]
    whole = done[0]
    for more in done[1:]:
        whole = whole.unionByName(more)
    return whole


def proofs(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """(chain, subroot, item, proof) of every leaf, from each chain's (chain, last, subroot, proof) down."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.list_(pa.struct([("at", pa.int32()), ("others", pa.string())])))
        at_tree, at_height = None, None
        for batch in batches:
            at_tree, at_height = batch.schema.get_field_index("tree"), batch.schema.get_field_index("height")
            sizes = [len(items) for items in batch.column("items")]
            found = [
                [[{"at": at, "others": others} for at, others in level] for level in siblings(tree, n, height)]
                for tree, n, height in zip(batch.column(at_tree).to_pylist(), sizes, batch.column(at_height).to_pylist())
            ]
            yield batch.set_column(at_tree, "levels", pa.array(found, kind)).remove_column(at_height)

    above = None
    for n in range(len(rounds) - 1, -1, -1):
        own = tops.where(F.col("last") == n).select("chain", F.lit(0).cast("long").alias("block"), "subroot", F.col("proof").alias("above"))
        above = own if above is None else above.unionByName(own)
        items = rounds[n].schema["items"].dataType.simpleString()
        blocks = rounds[n].select("chain", "block", "items", "height", "tree").join(above, ["chain", "block"])
        step = "struct<at:int,others:string>"
        blocks = blocks.mapInArrow(read, f"chain string, block long, items {items}, levels array<array<{step}>>, subroot string, above array<{step}>")

        def proof_of(item: Column, i: Column) -> Column:
            upwards = F.transform("levels", lambda level, up: F.get(level, F.floor(i / F.pow(F.lit(FAN), up)).cast("int")))
            return F.struct(item.alias("item"), F.concat(upwards, F.col("above")).alias("proof"))

        leaves = blocks.select("chain", "subroot", F.explode(F.transform("items", proof_of)).alias("leaf"))
        leaves = leaves.select("chain", "subroot", "leaf.item", "leaf.proof")
        if n:
            above = stored(leaves.select("chain", F.col("item.block").alias("block"), "subroot", F.col("proof").alias("above")), "manifest-proofs")
    return leaves


def with_proofs(rows: DataFrame, group_col: str = "source", order_col: str = "doc_id", leaf_col: str = "leaf") -> DataFrame:
    """All rows with ``subroot``, ``root`` and ``proof`` added; ``leaf_col`` holds each row's digest as hex digits.

    Within a group rows ascend by ``order_col``, nulls first; equal values are put in the order
    of their digests. Groups ascend bytewise, rows without one first. ``proof`` holds a step for
    each level: how many siblings stand before the node, and all of them joined. A single row
    is its own root and has an empty proof; an empty table gives no rows.
    """
    group = F.col(group_col).cast("string")
    leaves = stored(rows.select(
        F.when(group.isNull(), "").otherwise(F.concat(F.lit("="), group)).alias("chain"),
        F.col(order_col).alias("rank"), F.col(leaf_col).alias("node"), F.struct(*(F.col(c) for c in rows.columns)).alias("item"),
    ), "manifest-leaves")
    groups = build_rounds(numbered(leaves, ["rank", "node"]).drop("rank"))
    columns = [F.col(f"item.`{c}`").alias(c) for c in rows.columns]
    if not groups:
        return leaves.select(*columns, F.col("node").alias("subroot"), F.col("node").alias("root"), F.expr(NO_STEPS).alias("proof"))
    subroots = roots(groups)
    # The tree over the groups is one more chain, whose rows are the subroots.
    joined = subroots.select(F.lit("").alias("chain"), F.col("chain").alias("rank"), F.col("subroot").alias("node"), F.struct("chain", "last", "subroot").alias("item"))
    top = build_rounds(numbered(joined, ["rank"]).drop("rank"))
    end = roots(top).withColumn("proof", F.expr(NO_STEPS))
    tops = stored(proofs(top, end).select("item.*", "proof", F.col("subroot").alias("root")), "manifest-tops")
    root = tops.select("root").first()["root"]
    return proofs(groups, tops).select(*columns, "subroot", F.lit(root).alias("root"), "proof")


def folded(leaf: str | Column, proof: str = "proof") -> Column:
    """The root that a leaf's digest and its proof lead to."""
    width = 2 * DIGEST_BYTES

    def up(node: Column, step: Column) -> Column:
        before = step["at"] * width
        return digest(F.concat(F.substring(step["others"], F.lit(1), before), node, F.substring(step["others"], before + 1, F.length(step["others"]))))

    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, up)


def proof_digest(proof: str = "proof") -> Column:
    """SHA-256 of all siblings of a proof in order."""
    return digest(F.array_join(F.transform(proof, lambda step: step["others"]), ""))
