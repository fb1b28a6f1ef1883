import random
import zlib
from collections import defaultdict

from parcelwatch.llm.sharding import byte_shards
from tests.llm import rows


def test_shards_are_balanced_and_gapless(spark):
    draw = random.Random(4)
    copies = [(1000 + i, "the same text again and again " * 3, "en", "h") for i in range(400)]
    pairs = [(3000 + i, f"pair {i // 2} " * draw.randint(1, 1) * 5, "en", "h") for i in range(1000)]
    texts = {i: t for i, t, *_ in copies + pairs}
    found = byte_shards(rows.documents(spark, copies + pairs), 16).collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    sizes, slots, where = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in found:
        raw = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        where[texts[r.doc_id]].add(r.shard)
    mean = sum(sizes.values()) / 16
    assert set(sizes) == set(range(16)) and all(abs(s - mean) <= 0.03 * mean + 100 for s in sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(w) == 1 for t, w in where.items() if t.startswith("pair")), "small groups of equal texts stay together"


def test_odd_rows(spark):
    docs = rows.mixed(spark)
    found = byte_shards(docs, 4).collect()
    assert len(found) == docs.count()
    assert [(r.size, r.text_crc32) for r in found if r.doc_id == 60] == [(1, 0)]
    assert byte_shards(rows.documents(spark, []), 4).collect() == []
    assert [r.slot for r in byte_shards(rows.documents(spark, [(1, "a", None, None)]), 1).collect()] == [0]
