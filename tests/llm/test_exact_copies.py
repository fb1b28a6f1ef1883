import hashlib
import random
import re

from parcelwatch.llm.exact_copies import combine, exact_copies, fingerprint, is_prime
from tests.llm import rows


def plain(docs):
    """{text: sorted ids} of equal texts, straight from the definition."""
    groups = {}
    for doc_id, text, *_ in docs:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    return {text: sorted(ids) for text, ids in groups.items()}


def check(docs, found):
    groups = plain(docs)
    texts = {d[0]: re.sub(r"[\x20\x09-\x0D]+", " ", d[1] or "") for d in docs}
    assert sorted(r.doc_id for r in found) == sorted(d[0] for d in docs)
    for r in found:
        ids = groups[texts[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (ids[0], len(ids), r.doc_id == ids[0])
        assert r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def odd_documents():
    draw = random.Random(3)
    some = [rows.text(draw, "fr", 3) for _ in range(20)]
    texts = [*some, *(t.replace(" ", "  \n") for t in some[:10]), *(" " + t for t in some[:3]), *["hot copy of one text"] * 50]
    texts += [None, "", " ", "\t\n", "\x00", "\x00\x00", "a b", "a b", "é" * 3000, "é" * 3000, "é" * 2999 + "è"]
    return [(i, t, None, None) for i, t in enumerate(texts)]


def test_chunks_combine_to_the_whole():
    draw, prime = random.Random(1), (1 << 61) - 1
    content = draw.randbytes(5000)
    for size in (1, 7, 999, 5000, 9000):
        assert fingerprint(content, prime, size) == int.from_bytes(content) % prime
    assert combine([], prime) == 0
    assert [n for n in range(60) if is_prime(n)] == [2, 3, 5, 7, 11, 13, 17, 19, 23, 29, 31, 37, 41, 43, 47, 53, 59]
    assert not is_prime(3215031751) and is_prime((1 << 61) - 1)


def test_groups_equal_those_of_plain_comparison(spark):
    docs = odd_documents()
    table = rows.documents(spark, docs)
    check(docs, exact_copies(table).collect())
    check(docs, exact_copies(table, chunk_bytes=64).collect())


def test_colliding_fingerprints_are_noticed(spark):
    docs = odd_documents()
    # Nearly all texts of a length collide under a prime of 2 or 3.
    check(docs, exact_copies(rows.documents(spark, docs), chunk_bytes=100, primes=[2, 3, (1 << 61) - 1]).collect())


def test_odd_rows(spark):
    assert exact_copies(rows.documents(spark, [])).collect() == []
    same = [(7, "one text", None, None)] * 3 + [(None, "one text", None, None), (None, "other", None, None), (None, "other", None, None)]
    found = exact_copies(rows.documents(spark, same)).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in found) == [
        (0, 0, 2, False), (0, 0, 2, True), (0, 7, 4, False), (7, 7, 4, False), (7, 7, 4, False), (7, 7, 4, True),
    ]
