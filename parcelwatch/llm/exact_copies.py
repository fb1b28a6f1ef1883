"""Exact duplicate documents by composable polynomial fingerprints.

A text's bytes are read as one large number in base 256, and its remainder by a random prime
is the fingerprint. Fingerprints compose: that of two chunks in a row is the first, shifted by
the second's length, plus the second. A huge text is therefore cut into chunks that many
tasks hash at once. Texts with the same length and fingerprint are then compared chunk by
chunk: every group of chunks at one place is reduced to its smallest and its largest content,
which agree only if all are equal. That needs no pairs, and tasks reduce their copies before
the shuffle, so a text that makes up a third of all rows costs no more than any other. Should
a comparison ever fail, all texts get fingerprints by another prime.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwatch.llm.batches import pieces, stored

GAPS = r"[\x20\x09-\x0D]+"
CHUNK_BYTES = 1 << 20
# Bits of the filter that picks texts to compare: 8 MB, whatever the number of texts.
FILTER_BITS = 1 << 26
BITMAP_BITS = 1 << 15


def is_prime(n: int) -> bool:
    """Miller-Rabin test, exact for numbers of up to 64 bits."""
    bases = (2, 3, 5, 7, 11, 13, 17, 19, 23, 29, 31, 37)
    if n < 2 or any(n % b == 0 for b in bases):
        return n in bases
    twos = ((n - 1) & (1 - n)).bit_length() - 1
    return all(
        (x := pow(b, (n - 1) >> twos, n)) in (1, n - 1) or any((x := x * x % n) == n - 1 for _ in range(twos - 1))
        for b in bases
    )


def random_primes() -> Iterator[int]:
    """Random primes of 62 bits, which nobody can prepare colliding texts for."""
    draw = random.SystemRandom()
    while True:
        if is_prime(n := draw.getrandbits(61) | 1 << 61 | 1):
            yield n


def combine(parts: Iterable[tuple[int, int]], prime: int) -> int:
    """Fingerprint of a text from (bytes, fingerprint) of its chunks in order."""
    whole = 0
    for size, part in parts:
        whole = (whole * pow(256, size, prime) + part) % prime
    return whole


def fingerprint(content: bytes, prime: int, chunk_bytes: int = CHUNK_BYTES) -> int:
    """Fingerprint of a whole text, a chunk at a time."""
    chunks = (content[i : i + chunk_bytes] for i in range(0, len(content), chunk_bytes))
    return combine(((len(c), int.from_bytes(c) % prime) for c in chunks), prime)


def normalised(text_col: str) -> Column:
    """A text's UTF-8 bytes with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text_col).cast("string"), F.lit("")), GAPS, " ").cast("binary")


def with_fingerprints(texts: DataFrame, prime: int, chunk_bytes: int) -> DataFrame:
    """(doc_id, text_sha256, bytes, fingerprint) from rows with ``content``; huge texts are hashed by many tasks."""
    ids = texts.schema["doc_id"].dataType.simpleString()
    described = texts.withColumn("text_sha256", F.sha2("content", 256)).withColumn("bytes", F.octet_length("content").cast("long"))

    def hash_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "content"):
            found = [int.from_bytes(c) % prime for c in batch.column("content").to_pylist()]
            at = batch.schema.get_field_index("content")
            yield batch.set_column(at, "fingerprint", pa.array(found, pa.int64()))

    def join_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [combine(((c["bytes"], c["fingerprint"]) for c in chunks), prime) for chunks in batch.column("chunks").to_pylist()]
            at = batch.schema.get_field_index("chunks")
            yield batch.set_column(at, "fingerprint", pa.array(found, pa.int64()))

    columns = ["doc_id", "text_sha256", "bytes"]
    layout = f"doc_id {ids}, text_sha256 string, bytes long, fingerprint long"
    ordinary = described.where(F.col("bytes") <= chunk_bytes).select(*columns, "content").mapInArrow(hash_rows, layout)

    last = F.floor((F.col("bytes") - 1) / chunk_bytes).cast("int")
    cut = F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(F.col("content"), i * chunk_bytes + 1, F.lit(chunk_bytes)))
    chunks = (
        described.where((F.col("stored_bytes") > chunk_bytes) & (F.col("bytes") > chunk_bytes))
        .withColumn("row", F.monotonically_increasing_id())
        .select(*columns, "row", F.posexplode(cut).alias("place", "content"))
        .repartition("row", "place")
        .select(F.struct(*columns, "row").alias("text"), "place", F.octet_length("content").cast("long").alias("bytes"), "content")
        .mapInArrow(hash_rows, f"text struct<doc_id:{ids},text_sha256:string,bytes:long,row:long>, place int, bytes long, fingerprint long")
    )
    huge = (
        chunks.groupBy("text").agg(F.sort_array(F.collect_list(F.struct("place", "bytes", "fingerprint"))).alias("chunks"))
        .select(*(F.col(f"text.{c}").alias(c) for c in columns), "chunks")
        .mapInArrow(join_chunks, layout)
    )
    return ordinary.unionByName(huge)


def filter_of(groups: DataFrame) -> np.ndarray:
    """A bit for each fingerprint of ``groups``, packed; its size is fixed, so different ones may share a bit."""
    slot = F.col("fingerprint") % FILTER_BITS + 1
    maps = groups.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    packed = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for row in maps.collect():
        start = (row["bucket"] - 1) * BITMAP_BITS // 8
        packed[start : start + BITMAP_BITS // 8] = np.frombuffer(row["bits"], dtype=np.uint8)
    return packed


def all_equal(texts: DataFrame, groups: DataFrame, prime: int, chunk_bytes: int) -> bool:
    """Whether texts of the same length and fingerprint are equal in every chunk.

    ``groups`` holds the lengths and fingerprints that occur more than once. Other texts are not
    compared, save the few whose fingerprints share a bit of the filter with one of these.
    """
    chosen = filter_of(groups)

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "content"):
            rows = []
            for content in batch.column("content").to_pylist():
                found = fingerprint(content, prime, chunk_bytes)
                slot = found % FILTER_BITS
                if chosen[slot >> 3] >> (slot & 7) & 1:
                    rows += [(len(content), found, i, content[i : i + chunk_bytes]) for i in range(0, len(content), chunk_bytes)]
            if rows:
                sizes, prints, places, chunks = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()), pa.array(places, pa.int64()), pa.array(chunks, pa.binary())],
                    ["bytes", "fingerprint", "place", "chunk"],
                )

    chunks = texts.select("content").mapInArrow(send, "bytes long, fingerprint long, place long, chunk binary")
    compared = chunks.groupBy("bytes", "fingerprint", "place").agg(F.min("chunk").alias("least"), F.max("chunk").alias("most"))
    return compared.where("least <> most").isEmpty()


def exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    chunk_bytes: int = CHUNK_BYTES, primes: Iterable[int] | None = None,
) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row.

    Texts are equal if they are identical once each run of ASCII white space is one space; a
    null text counts as empty. Of equal texts the row with the smallest id stays, and
    ``keep_id`` is its id. Of rows that also share the id exactly one stays; a row without an
    id stays only if no equal text has one. An empty table gives no rows.
    """
    # A text is never longer than it is stored, which tells without a look at its characters that most are not huge.
    texts = docs.select(F.col(id_col).alias("doc_id"), F.octet_length(F.col(text_col).cast("string")).alias("stored_bytes"), normalised(text_col).alias("content"))
    for prime in primes or random_primes():
        prints = with_fingerprints(texts, prime, chunk_bytes).withColumn("row", F.monotonically_increasing_id())
        prints = stored(prints, "text-fingerprints")
        order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")
        groups = prints.groupBy("bytes", "fingerprint").agg(F.count(F.lit(1)).alias("group_size"), F.min(order).alias("first"))
        groups = stored(groups.where("group_size > 1"), "equal-fingerprints")
        if all_equal(texts, groups, prime, chunk_bytes):
            break
    else:
        raise ValueError("every given prime has texts that collide")
    # Both sides are plain scans, so that adaptive execution can split the rows of a large group.
    return prints.join(groups, ["bytes", "fingerprint"], "left").select(
        "doc_id",
        F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("first").isNull() | (F.col("first.row") == F.col("row"))).alias("kept"),
        "text_sha256",
    )
