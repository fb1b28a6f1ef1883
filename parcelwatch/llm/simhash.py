"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle ball hashing.

A text's 64-bit fingerprint is the bitwise majority of the hashes of its word shingles. Two
fingerprints that differ in at most 2r bits have a variant in common that differs from each
of them in at most r bits. Every distinct fingerprint therefore stands for all its variants
within half the distance (2,081 for a distance of 4), variants are brought together, and
fingerprints that meet at a variant are compared.

Sending each variant as a row would move about 30 KB a document. A variant's bucket is a
linear function of its bits instead, so the flips that lead from a fingerprint into a bucket
are known beforehand: buckets receive packed fingerprints and expand only their own variants,
a slice at a time. A bucket reports a spanning forest of what it has linked, not all pairs,
which keeps the links of a large group of near copies in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwatch.llm.batches import pieces, stored
from parcelwatch.operators.components import connected_components

SEED = 42
BITS = 64
SLICE_VARIANTS = 4_000_000
BUCKET_FINGERPRINTS = 16_000_000


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """64-bit SimHash of a whole text; 0 if it is null or has no word.

    A-Z are lower-cased, words are runs without ASCII white space, and each shingle counts as
    often as it occurs. A text with fewer words than a shingle is one shingle. A bit is set if
    more than half of the shingle hashes have it.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array(
        [digest(join(s), SEED) for s in zip(*(words[i:] for i in range(shingle_words)))], dtype="<u8"
    )
    votes = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 15):
        part = hashes[start : start + (1 << 15)]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint) of every row; the fingerprint's 64 bits are held in a long."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found = np.array([fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return chosen.mapInArrow(run, "doc_id long, fingerprint long")


@lru_cache(maxsize=4)
def flips_by_bucket(half: int, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random linear map of 64-bit values to ``bits``-bit buckets, and all flips of up to ``half`` bits.

    Flips are ordered by bucket; those of bucket i lie between offsets i and i + 1. Flipping a
    value moves it from its own bucket by an xor with the flip's bucket.
    """
    columns = np.random.default_rng(7).integers(0, 1 << 30, BITS, dtype=np.int64) >> (30 - bits)
    masks, buckets = [0], [0]
    for n in range(1, half + 1):
        for flipped in combinations(range(BITS), n):
            masks.append(sum(1 << i for i in flipped))
            buckets.append(int(np.bitwise_xor.reduce(columns[list(flipped)])))
    order = np.argsort(buckets, kind="stable")
    offsets = np.searchsorted(np.array(buckets)[order], np.arange((1 << bits) + 1))
    return columns, np.array(masks, dtype=np.uint64)[order], offsets


def bucket_of(values: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Bucket of each 64-bit value: the xor of the columns of its set bits."""
    out = np.zeros(len(values), dtype=np.int64)
    for i, column in enumerate(columns):
        out ^= ((values >> np.uint64(i)) & np.uint64(1)).astype(np.int64) * column
    return out


def variants_in(values: np.ndarray, own: np.ndarray, bucket: int, masks: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All variants of the values that fall into ``bucket``, each with its value's position."""
    starts = offsets[own ^ bucket]
    counts = offsets[(own ^ bucket) + 1] - starts
    sources = np.repeat(np.arange(len(values)), counts)
    picked = np.arange(len(sources)) + np.repeat(starts - np.cumsum(counts) + counts, counts)
    return values[sources] ^ masks[picked], sources


def merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the trees of linked nodes; every node ends up pointing at its tree's smallest node."""
    while True:
        ra, rb = parent[a], parent[b]
        apart = ra != rb
        if not apart.any():
            return parent
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(parent, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(up := parent[parent], parent):
            parent = up


def linked_in_bucket(values: np.ndarray, bucket: int, distance: int, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among distinct fingerprints whose variants meet in ``bucket``, as a spanning forest."""
    flips = len(flips_by_bucket(distance // 2, bucket_bits)[1])
    finer = bucket_bits
    while len(values) * flips >> finer > SLICE_VARIANTS:
        finer += 1
    columns, masks, offsets = flips_by_bucket(distance // 2, finer)
    own = bucket_of(values, columns)
    parent = np.arange(len(values))
    mix = np.uint64(0x9E3779B97F4A7C15)
    for part in range(bucket << (finer - bucket_bits), (bucket + 1) << (finer - bucket_bits)):
        variants, sources = variants_in(values, own, part, masks, offsets)
        ranked = np.sort(variants)
        shared = ranked[1:][ranked[1:] == ranked[:-1]]
        if not len(shared):
            continue
        seen = np.zeros(1 << 22, dtype=bool)
        seen[(shared * mix) >> np.uint64(42)] = True
        likely = np.flatnonzero(seen[(variants * mix) >> np.uint64(42)])
        variants, sources = variants[likely], sources[likely]
        order = np.argsort(variants, kind="stable")
        variants, sources = variants[order], sources[order]
        new = np.r_[True, variants[1:] != variants[:-1]]
        first = sources[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        near = (first != sources) & (np.bitwise_count(values[first] ^ values[sources]) <= distance)
        parent = merge(parent, first[near], sources[near])
    linked = np.flatnonzero(parent != np.arange(len(parent)))
    return values[linked], values[parent[linked]]


def near_links(distinct: DataFrame, count: int, distance: int = 4) -> DataFrame:
    """Links (a, b) that connect all ``count`` distinct fingerprints differing in ``distance`` bits or fewer.

    The number of buckets follows from the count: a bucket receives at most 16 million
    fingerprints, or as many more as its share of the variants makes unavoidable.
    """
    if distance % 2 or distance < 2:
        raise ValueError("the distance must be an even number of bits, 2 or more")
    bucket_bits, half = 6, distance // 2
    flips = sum(comb(BITS, n) for n in range(half + 1))
    while count * min(1.0, flips / (1 << bucket_bits)) > BUCKET_FINGERPRINTS and bucket_bits < 24:
        bucket_bits += 1

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns, _, offsets = flips_by_bucket(half, bucket_bits)
        reached = np.diff(offsets) > 0
        held: list[np.ndarray] = []

        def out() -> Iterator[pa.RecordBatch]:
            values = np.concatenate(held)
            held.clear()
            if reached.all():
                packed = [(b, values.tobytes()) for b in range(1 << bucket_bits)]
            else:
                steps = np.flatnonzero(reached)
                goal = (bucket_of(values, columns)[:, None] ^ steps[None, :]).ravel()
                order = np.argsort(goal, kind="stable")
                sent, starts = np.unique(goal[order], return_index=True)
                packed = [(int(b), v.tobytes()) for b, v in zip(sent, np.split(np.repeat(values, len(steps))[order], starts[1:]))]
            for start in range(0, len(packed), 16):
                some = packed[start : start + 16]
                yield pa.RecordBatch.from_arrays([pa.array([b for b, _ in some], pa.int64()), pa.array([v for _, v in some], pa.binary())], ["bucket", "packed"])

        for batch in batches:
            held.append(batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64))
            if sum(map(len, held)) >= 250_000:
                yield from out()
        if sum(map(len, held)):
            yield from out()

    def link(key: tuple, table: pa.Table) -> pa.Table:
        values = np.concatenate([np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in table.column("packed")])
        a, b = linked_in_bucket(values, key[0].as_py(), distance, bucket_bits)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return distinct.select("fingerprint").mapInArrow(send, "bucket long, packed binary").groupBy("bucket").applyInArrow(link, "a long, b long")


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, distance: int = 4
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    ``fingerprint`` is 16 hex digits; ``component_id`` is the smallest document id reachable
    over links between fingerprints that differ in ``distance`` bits or fewer. Null and empty
    texts have fingerprint zero and are linked like any other. Repeated rows are returned as
    often as they occur; a null id gets the smallest id of its group, or null if there is none.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "distinct-fingerprints")
    links = near_links(distinct, distinct.count(), distance)
    roots = connected_components(links, lambda df, name: stored(df, f"simhash-{name}"))
    members = stored(roots.join(distinct.withColumnRenamed("fingerprint", "node"), "node"), "simhash-members")
    smallest = members.groupBy("root").agg(F.min("smallest").alias("component_id"))
    grouped = members.join(smallest, "root").select(F.col("node").alias("fingerprint"), "component_id")
    ids = distinct.join(grouped, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "smallest").alias("component_id"))
    return prints.join(ids, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
