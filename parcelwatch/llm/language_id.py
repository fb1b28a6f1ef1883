"""Language identification by prediction by partial matching (PPM).

For each language a tree of byte contexts of up to three bytes is counted on labelled texts
and then frozen. A text's code length under a language is the sum, over its bytes, of the
bits that the longest known context needs for the byte; an unseen byte costs the context's
escape and is coded in the next shorter context, where the bytes already ruled out take no
share. The language with the shortest code wins.

Contexts and counts become one table of bits by (context, byte, language), so scoring is one
lookup a byte and works on whole texts at array speed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwatch.llm.batches import pieces

UNKNOWN = "und"
SEPARATOR = b"\x00\x00\x00"
#: Letters a-z are 1 to 26, bytes of other scripts and accents 27 to 154, everything else is a gap, 0.
SYMBOLS = 155
CLASSES = np.zeros(256, dtype=np.int32)
CLASSES[97:123] = np.arange(1, 27)
CLASSES[128:] = np.arange(27, SYMBOLS)
#: Symbols whose bits are held at once.
SLICE = 1 << 20


def symbols(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of the lower-cased texts with runs of gaps as one, and where each text starts."""
    parts = [(t or "").lower().encode("utf-8", "replace") for t in texts]
    raw = np.frombuffer(SEPARATOR + SEPARATOR.join(parts) + b"\x00", dtype=np.uint8)
    codes = CLASSES[raw]
    keep = (codes != 0) | (raw == 0)
    keep[1:] |= codes[:-1] != 0
    lengths = np.array([len(p) for p in parts], dtype=np.int64) + len(SEPARATOR)
    starts = np.cumsum(lengths) - lengths + len(SEPARATOR)
    return codes[keep], (np.cumsum(keep) - keep)[starts]


def gram_counts(sample: DataFrame) -> pd.DataFrame:
    """Counts of four-symbol sequences by language over a bounded sample of (language, text)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 1 << 20):
            table = batch.to_pandas()
            for language, rows in table.groupby("language"):
                codes, _ = symbols(rows["text"].tolist())
                c = codes.astype(np.int64)
                grams, n = np.unique(((c[:-3] * SYMBOLS + c[1:-2]) * SYMBOLS + c[2:-1]) * SYMBOLS + c[3:], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(grams)), pa.array(grams), pa.array(n)], ["language", "gram", "n"])

    counted = sample.mapInArrow(run, "language string, gram long, n long")
    return counted.groupBy("language", "gram").agg(F.sum("n").alias("n")).toPandas()


@dataclass(frozen=True)
class ByteContexts:
    """Frozen statistics: ``bits[context, symbol, language]`` and the context after any three symbols."""

    languages: list[str]
    context: np.ndarray
    bits: np.ndarray

    def code_lengths(self, texts: list[str | None]) -> np.ndarray:
        """Bits that each whole text takes under each language."""
        codes, starts = symbols(texts)
        ends = np.r_[starts[1:] - len(SEPARATOR), len(codes) - 1] - 3
        starts = starts - 3
        table = self.bits.reshape(-1, len(self.languages))
        sums = np.zeros((len(texts), len(self.languages)))
        for at in range(0, len(codes) - 3, SLICE):
            c = codes[at : at + SLICE + 3]
            each = table[self.context[(c[:-3] * SYMBOLS + c[1:-2]) * SYMBOLS + c[2:-1]] * SYMBOLS + c[3:]]
            here = np.flatnonzero((np.maximum(starts, at) < np.minimum(ends, at + len(each))))
            if len(here):
                edges = np.c_[np.maximum(starts[here], at), np.minimum(ends[here], at + len(each))].ravel() - at
                sums[here] += np.add.reduceat(np.vstack([each, np.zeros_like(each[:1])]), edges, axis=0, dtype=np.float64)[::2]
        return sums


def shorter(counts: np.ndarray, below: np.ndarray) -> np.ndarray:
    """Probabilities in contexts with the given symbol counts; ``below`` holds those of their shorter contexts.

    A context seen n times with d different symbols escapes with probability d / (n + d).
    """
    n, seen = counts.sum(axis=1, keepdims=True), counts > 0
    d = seen.sum(axis=1, keepdims=True)
    left = np.where(seen, 0.0, below)
    escape = np.where(n > 0, d / np.maximum(n + d, 1), 1.0)
    rest = left.sum(axis=1, keepdims=True)
    made = np.where(seen, counts / np.maximum(n + d, 1), left * escape / np.maximum(rest, 1e-300))
    return made / made.sum(axis=1, keepdims=True)


def freeze(grams: pd.DataFrame, most_contexts: int = 8192) -> ByteContexts:
    """Build the tables from gram counts; the most frequent three-byte contexts are kept."""
    languages = sorted(grams["language"].unique())
    totals = grams.groupby(grams["gram"] // SYMBOLS)["n"].sum()
    longest = np.sort(totals.sort_values(ascending=False, kind="stable").index.to_numpy()[:most_contexts])
    pairs = np.unique(longest % SYMBOLS**2)
    every = np.arange(SYMBOLS**3)
    context = np.searchsorted(pairs, every % SYMBOLS**2).clip(max=len(pairs) - 1)
    context = np.where(pairs[context] == every % SYMBOLS**2, context + SYMBOLS, every % SYMBOLS)
    context[longest] = SYMBOLS + len(pairs) + np.arange(len(longest))
    bits = np.empty((SYMBOLS + len(pairs) + len(longest), SYMBOLS, len(languages)), dtype=np.float32)
    for i, language in enumerate(languages):
        own = grams[grams["language"] == language]
        gram, n = own["gram"].to_numpy(), own["n"].to_numpy(dtype=float)

        def counted(contexts: np.ndarray, size: int, gram: np.ndarray = gram, n: np.ndarray = n) -> np.ndarray:
            ours = (gram // SYMBOLS) % size
            at = np.searchsorted(contexts, ours).clip(max=len(contexts) - 1)
            hit = contexts[at] == ours
            return np.bincount(at[hit] * SYMBOLS + gram[hit] % SYMBOLS, n[hit], len(contexts) * SYMBOLS).reshape(-1, SYMBOLS)

        none = shorter(np.bincount(gram % SYMBOLS, n, SYMBOLS)[None, :], np.full((1, SYMBOLS), 1 / SYMBOLS))
        one = shorter(counted(np.arange(SYMBOLS), SYMBOLS), np.repeat(none, SYMBOLS, axis=0))
        two = shorter(counted(pairs, SYMBOLS**2), one[pairs % SYMBOLS])
        three = shorter(counted(longest, SYMBOLS**3), two[np.searchsorted(pairs, longest % SYMBOLS**2)])
        bits[:, :, i] = -np.log2(np.concatenate([one, two, three]).clip(min=1e-30))
    return ByteContexts(languages, context.astype(np.int32), bits)


def train_language_model(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", train: Column | None = None, most_texts: int = 2000,
    most_contexts: int = 8192,
) -> ByteContexts | None:
    """Count contexts on up to about ``most_texts`` labelled texts of each language.

    The sample is drawn by a hash of the row, so that it does not depend on partitions. Rows
    with a null language or text are not used; without any labelled row the model is None.
    Every language that occurs is learned. ``most_contexts`` bounds the three-byte contexts
    with statistics of their own; rarer ones use those of their last two bytes. The model takes
    up to about 5 MB a language at the default, in proportion to that number.
    """
    labelled = docs.where(train) if train is not None else docs
    labelled = labelled.select(F.col(lang_col).cast("string").alias("language"), F.col(text_col).cast("string").alias("text"))
    labelled = labelled.where("language IS NOT NULL AND text IS NOT NULL")
    sizes = {r["language"]: r["n"] for r in labelled.groupBy("language").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return None
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003.0
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, most_texts / n))]), F.col("language"))
    return freeze(gram_counts(labelled.where(draw < share).distinct()), most_contexts)


def identify_language(docs: DataFrame, model: ByteContexts | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) of every row.

    ``score`` is the probability of the predicted language when all languages are equally
    likely beforehand. A text that is null or has no letter is ``und`` with score 0, as is
    every text if the model has learned no language. Equal code lengths go to the language
    first in the alphabet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in pieces(batches, "text", 2 << 20):
            texts = batch.column("text").to_pylist()
            known = np.array([model is not None and any(map(str.isalpha, t or "")) for t in texts])
            names, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
            if known.any():
                bits = model.code_lengths(texts)[known]
                names[known] = np.array(model.languages, dtype=object)[bits.argmin(axis=1)]
                scores[known] = 1 / np.exp2((bits.min(axis=1, keepdims=True) - bits).clip(min=-1000)).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    chosen = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    id_type = chosen.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(run, f"doc_id {id_type}, lang_pred string, score double")
