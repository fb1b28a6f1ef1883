import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from parcelwatch.llm.simhash import fingerprint, linked_in_bucket, merge, simhash_groups
from tests.llm import rows


def plain_fingerprint(text, n=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(str.maketrans("\t\n\x0b\x0c\r", "     ")).split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + n]).encode(), 42) for i in range(max(1, len(words) - n + 1))]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n ", "One", "One two Three", "É a b c\x0bd e f", "a b c d " * 300])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("distance", [2, 4])
def test_buckets_find_every_link(distance):
    draw = np.random.default_rng(distance)
    values = draw.integers(0, 2**64, 400, dtype=np.uint64)
    near = [values]
    for flips in range(1, 7):
        moved = values[:60].copy()
        for _ in range(flips):
            moved ^= np.uint64(1) << draw.integers(0, 64, 60).astype(np.uint64)
        near.append(moved)
    values = np.unique(np.concatenate(near))
    parent = np.arange(len(values))
    for bucket in range(64):
        a, b = linked_in_bucket(values, bucket, distance, 6)
        parent = merge(parent, np.searchsorted(values, a), np.searchsorted(values, b))
    pairs = np.nonzero(np.bitwise_count(values[:, None] ^ values[None, :]) <= distance)
    assert (parent == merge(np.arange(len(values)), *pairs)).all()


def test_groups_match_all_pairs(spark):
    draw = random.Random(3)
    base = rows.text(draw, "en", 60)
    copies = []
    for i in range(100, 130):
        words = base.split(" ")
        words[draw.randrange(len(words))] = "changed"
        copies.append((i, " ".join(words), "en", "host0"))
    docs = rows.mixed(spark).union(rows.documents(spark, copies + [(i, base, "en", "host0") for i in range(200, 260)]))
    found = [(r.doc_id, r.fingerprint, r.component_id) for r in simhash_groups(docs).collect()]
    prints = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    assert len(found) == docs.count()
    assert all(int(f, 16) == prints[i] and len(f) == 16 for i, f, _ in found)
    links = defaultdict(set)
    for a in prints:
        links[a] = {b for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4}
    smallest = {}
    for start in sorted(prints):
        todo = [start] if start not in smallest else []
        while todo:
            if (node := todo.pop()) not in smallest:
                smallest[node] = start
                todo += links[node]
    assert {i: c for i, _, c in found} == smallest


def test_empty_table_and_odd_distance(spark):
    assert simhash_groups(rows.documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        simhash_groups(rows.documents(spark, [(1, "a", "en", "h")]), distance=3)
