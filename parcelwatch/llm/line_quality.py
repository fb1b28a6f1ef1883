"""Document quality by the frequency of lines across a host's documents.

Navigation, notices and other boilerplate return line for line in many documents of a host,
an article's own lines do not. Lines are normalised and hashed, each host's distinct texts
are counted for every line, and lines above the limit are taken out of the documents. A
document that loses more than half of its words this way is depleted and rejected, as is one
that fails the basic rules on length and repetition.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwatch.llm.batches import pieces, stored

SYMBOLS = b"#*$%&|<>"
GAPS = b" \t\n\x0b\x0c\r"


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words that lie in a window of words found twice or more in the text."""
    if len(words) <= window:
        return 0
    windows = list(zip(*(words[i:] for i in range(window))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    repeated = np.array([counts[w] > 1 for w in windows])
    covered = np.zeros(len(words), dtype=bool)
    for i in range(window):
        covered[i : i + len(repeated)] |= repeated
    return int(covered.sum())


def measure(text: str | None) -> tuple[int, int, int, int, int, int, list[tuple[int, int]]]:
    """Word and symbol counts of a text, its hash, and (hash, words) of each distinct normalised line.

    A normalised line is in lower case with single spaces; lines without a word are skipped.
    """
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    seen: set[bytes] = set()
    repeated_lines, lines = 0, {}
    for line in raw.split(b"\n"):
        if own := line.split():
            repeated_lines += line in seen
            seen.add(line)
            key = xxhash.xxh64_intdigest(b" ".join(own).lower()) - (1 << 63)
            lines[key] = lines.get(key, 0) + len(own)
    word_chars = len(text or "") - (len(raw) - len(raw.translate(None, GAPS)))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    return len(words), word_chars, symbols, repeated_lines, repeated_words(words), xxhash.xxh64_intdigest(raw) - (1 << 63), list(lines.items())


def line_quality(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
    most_texts: int = 10, most_removed: float = 0.5, least_words: int = 50, most_repeated: float = 0.5,
) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, removed_words, kept).

    A line is removed if more than ``most_texts`` distinct texts of the same host have it; a
    text that occurs many times counts once, so copies do not turn an article into
    boilerplate. Lines of every length count: menus consist of single words, and an article in
    which a few short lines return by chance keeps most of its words. Null texts have no words
    and are rejected; rows without a host form one host of their own. Repeated rows are judged
    alike and each is returned.
    """
    schema = (
        "doc_id {id}, host {host}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "text_hash long, lines array<struct<hash:long,words:long>>"
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = pa.list_(pa.struct([("hash", pa.int64()), ("words", pa.int64())]))
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "text_hash"]
        for batch in pieces(batches, "text"):
            found = [measure(t) for t in batch.column("text").to_pylist()]
            *numbers, lines = zip(*found)
            lines = [[{"hash": h, "words": w} for h, w in own] for own in lines]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("host"), *(pa.array(n, pa.int64()) for n in numbers), pa.array(lines, pair)],
                ["doc_id", "host", *names, "lines"],
            )

    chosen = docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"), F.col(text_col).cast("string").alias("text"))
    types = {f.name: f.dataType.simpleString() for f in chosen.schema}
    measured = chosen.mapInArrow(run, schema.format(id=types["doc_id"], host=types["host"]))
    measured = stored(measured.withColumn("row", F.monotonically_increasing_id()), "line-hashes")

    lines = measured.select("row", F.coalesce(F.col("host").cast("string"), F.lit("")).alias("host"), "text_hash", F.explode("lines").alias("line"))
    lines = lines.select("row", "host", "text_hash", F.col("line.hash").alias("hash"), F.col("line.words").alias("words"))
    frequent = lines.groupBy("host", "hash").agg(F.count_distinct("text_hash").alias("texts")).where(F.col("texts") > most_texts)
    removed = lines.join(frequent.select("host", "hash"), ["host", "hash"]).groupBy("row").agg(F.sum("words").alias("removed_words"))

    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    gone = F.coalesce("removed_words", F.lit(0))
    return measured.drop("lines").join(removed, "row", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), gone.alias("removed_words"),
        (~failed & (gone <= most_removed * F.col("n_words"))).alias("kept"),
    )
