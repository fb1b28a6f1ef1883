"""Byte-level BPE encoding and decoding with a given table of merge ranks.

Texts are cut into the pieces that the vocabulary's split pattern matches, then each piece is
merged by rank. The cut needs no regular expression: every code point is a symbol of a small
alphabet (letter, number, white space by what follows it, apostrophe before a contraction,
other), each symbol is a transition function between eight states, and because composing
functions is associative, blocks of text are scanned side by side: a block is entered in the
state to which the functions before it compose. Pieces are merged once and kept in a cache;
unknown pieces of a batch are merged together, one rank step at a time.
"""

from __future__ import annotations

import base64
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwatch.llm.batches import pieces

# Symbols of the scan.
OTHER, LETTER, NUMBER, SPACE, GAP, GAP_END, SPACE_END, QUOTE_1, QUOTE_2, EDGE = range(10)
# States: what the piece being read consists of. DONE: the next symbol starts a piece. AHEAD: a
# space that belongs to what follows. ONE and TWO: letters that a contraction still takes.
DONE, IN_OTHER, IN_LETTER, IN_NUMBER, IN_GAP, AHEAD, ONE, TWO = range(8)
BLOCK = 256
SETTLED = 4
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CACHED_PIECES = 200_000


@lru_cache(maxsize=1)
def code_point_classes() -> np.ndarray:
    table = np.full(sys.maxunicode + 2, OTHER, dtype=np.uint8)
    kinds = {"L": LETTER, "N": NUMBER}
    for code in range(sys.maxunicode + 1):
        table[code] = kinds.get(unicodedata.category(chr(code))[0], OTHER)
    table[WHITE_SPACE] = GAP
    table[sys.maxunicode + 1] = EDGE
    return table


@lru_cache(maxsize=1)
def transitions() -> tuple[np.ndarray, np.ndarray]:
    """(next state, whether a piece starts) by symbol and state."""
    goto, starts = np.zeros((10, 8), dtype=np.uint8), np.ones((10, 8), dtype=bool)
    for symbol, state in ((OTHER, IN_OTHER), (LETTER, IN_LETTER), (NUMBER, IN_NUMBER)):
        goto[symbol] = state
        starts[symbol, [state, AHEAD]] = False
    for quote, rest in ((QUOTE_1, ONE), (QUOTE_2, TWO)):
        goto[quote] = rest
        goto[quote, [IN_OTHER, AHEAD]] = IN_OTHER
        starts[quote, [IN_OTHER, AHEAD]] = False
    goto[LETTER, ONE], goto[LETTER, TWO] = DONE, ONE
    starts[LETTER, [ONE, TWO]] = False
    goto[GAP], goto[GAP_END], goto[SPACE_END], goto[EDGE] = IN_GAP, DONE, AHEAD, DONE
    starts[GAP, IN_GAP] = False
    return goto, starts


def piece_starts(codes: np.ndarray) -> np.ndarray:
    """Whether each code point starts a piece; texts are separated by ``sys.maxunicode + 1``."""
    kind = code_point_classes()[codes]
    after = np.append(kind[1:], EDGE)
    symbols = kind.copy()
    last_gap = (kind == GAP) & (after != GAP) & (after != EDGE)
    symbols[last_gap] = np.where(codes[last_gap] == 32, SPACE_END, GAP_END)
    quotes = np.flatnonzero(codes == 39)
    one, two = np.append(codes, [0, 0])[quotes + 1], np.append(codes, [0, 0])[quotes + 2]
    symbols[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = QUOTE_1
    pairs = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    symbols[quotes[pairs]] = QUOTE_2

    goto, starts = transitions()
    blocks = np.full((-(-len(symbols) // BLOCK), BLOCK), EDGE, dtype=np.uint8)
    blocks.reshape(-1)[: len(symbols)] = symbols
    columns = np.ascontiguousarray(blocks.T)
    # Any SETTLED functions in a row compose to a constant one, so a block's last few fix the next block's state.
    flat, entered = goto.reshape(-1), np.zeros(len(blocks), dtype=np.uint8)
    for column in columns[-SETTLED:]:
        entered = flat[column * np.uint8(8) + entered]
    entered = np.append(np.uint8(DONE), entered[:-1])
    found = np.empty(columns.shape, dtype=bool)
    for i, column in enumerate(columns):
        at = column * np.uint8(8) + entered
        found[i], entered = starts.reshape(-1)[at], flat[at]
    return np.ascontiguousarray(found.T).reshape(-1)[: len(symbols)]


class PieceNumbers(dict):
    """Numbers pieces in the order in which they are first asked for."""

    def __init__(self) -> None:
        self.new: list[bytes] = []

    def __missing__(self, piece: bytes) -> int:
        self.new.append(piece)
        self[piece] = number = len(self)
        return number


def token_bytes(file: bytes) -> list[bytes]:
    """Bytes of each token by id, from a ``.tiktoken`` file: a line holds a token in base64 and its id."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file.splitlines())}
    return [ranks.get(i, b"") for i in range(max(ranks) + 1)]


class Vocabulary:
    """Encodes texts with the merge ranks of a ``.tiktoken`` file."""

    def __init__(self, file: bytes):
        tokens = token_bytes(file)
        ranks = {token: rank for rank, token in enumerate(tokens) if token}
        self.lengths = np.array([len(t) for t in tokens], dtype=np.int32)
        self.single = np.array([ranks[bytes([i])] for i in range(256)], dtype=np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.keys = np.array(sorted(pairs), dtype=np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], dtype=np.int64)
        self.forget()

    def forget(self) -> None:
        """Empty the cache of merged pieces."""
        self.numbers = PieceNumbers()
        self.counts = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.int32)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces in a row, and their number by piece: the adjacent pair of lowest rank, leftmost first, is merged until none is left."""
        lengths = np.array([len(w) for w in words])
        ids = self.single[np.frombuffer(b"".join(words), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(words)), lengths)
        done_ids, done_owner = [], []
        none = np.int64(1) << 30
        while len(ids):
            pair = np.append(ids[:-1] << 32 | ids[1:], -1)
            at = np.searchsorted(self.keys, pair).clip(max=len(self.keys) - 1)
            inside = np.append(owner[1:] == owner[:-1], False) & (self.keys[at] == pair)
            rank = np.where(inside, self.merged[at], none)
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[first, len(ids)])
            # The position breaks ties of rank, so each piece has exactly one best pair.
            best = np.minimum.reduceat(rank << 32 | np.arange(len(ids)), first)
            unfinished = best < none << 32
            stays = np.repeat(unfinished, sizes)
            done_ids.append(ids[~stays])
            done_owner.append(owner[~stays])
            left = best[unfinished] & 0xFFFFFFFF
            ids[left] = best[unfinished] >> 32
            stays[left + 1] = False
            ids, owner = ids[stays], owner[stays]
        ids, owner = np.concatenate(done_ids), np.concatenate(done_owner)
        order = np.argsort(owner, kind="stable")
        return ids[order].astype(np.int32), np.bincount(owner, minlength=len(words))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, the byte length of each token, and the number of tokens by text."""
        encoded = "\n".join(texts).encode("utf-32-le", "replace")
        codes = np.frombuffer(encoded, dtype=np.uint32).copy()
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        ends = np.cumsum(sizes + 1) - 1
        codes[ends[:-1]] = sys.maxunicode + 1
        starts = piece_starts(codes)
        width = 1 + (codes > 0x7F).astype(np.int8) + (codes > 0x7FF) + (codes > 0xFFFF)
        width[ends[:-1]] = 0
        byte_at = np.cumsum(width, dtype=np.int64) - width
        edge = np.zeros(len(codes), dtype=bool)
        edge[ends[:-1]] = True
        at = np.flatnonzero(starts & ~edge)
        raw = "".join(texts).encode("utf-8", "replace")
        cuts = byte_at[at].tolist()
        found = [raw[a:b] for a, b in zip(cuts, [*cuts[1:], len(raw)])]
        if len(self.numbers) > CACHED_PIECES:
            self.forget()
        piece = np.fromiter(map(self.numbers.__getitem__, found), dtype=np.int64, count=len(found))
        if self.numbers.new:
            ids, counts = self.merge(self.numbers.new)
            self.ids, self.counts = np.append(self.ids, ids), np.append(self.counts, counts)
            self.numbers.new = []
        counts = self.counts[piece]
        first = (np.cumsum(self.counts) - self.counts)[piece]
        ids = self.ids[np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)]
        text_of = np.searchsorted(ends, at, side="right")
        return ids, self.lengths[ids], np.bincount(text_of, counts, minlength=len(texts)).astype(np.int64)


@lru_cache(maxsize=1)
def vocabulary(file: bytes) -> Vocabulary:
    return Vocabulary(file)


def share_vocabulary(df: DataFrame, path: str):
    """Send a rank file, about 1 MB, to the workers of the session of ``df``."""
    with open(path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text", offsets: bool = True) -> DataFrame:
    """(doc_id, ids, offsets) of every row; a null text is encoded as an empty one.

    ``offsets`` holds the byte of the UTF-8 text at which each token starts; without it only
    the ids are returned. Special tokens are never produced: their names are ordinary text.
    """
    shared = share_vocabulary(docs, vocabulary_path)
    names = ["doc_id", "ids", "offsets"] if offsets else ["doc_id", "ids"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = vocabulary(shared.value)
        for batch in pieces(batches, "text", 1 << 20):
            ids, lengths, counts = tokens.encode([t or "" for t in batch.column("text").to_pylist()])
            cuts = pa.array(np.r_[0, np.cumsum(counts)], pa.int32())
            columns = [batch.column("doc_id"), pa.ListArray.from_arrays(cuts, pa.array(ids))]
            if offsets:
                ends = np.r_[0, np.cumsum(lengths, dtype=np.int64)]
                columns.append(pa.ListArray.from_arrays(cuts, pa.array((ends[:-1] - np.repeat(ends[np.cumsum(counts) - counts], counts)).astype(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, names)

    chosen = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    id_type = chosen.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(run, f"doc_id {id_type}, ids array<int>" + ", offsets array<int>" * offsets)


def decode_ids(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """``encoded`` with a column ``decoded`` of the bytes that ``ids`` stand for; null ids give no bytes."""
    shared = share_vocabulary(encoded, vocabulary_path)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = token_bytes(shared.value).__getitem__
        for batch in batches:
            decoded = [b"".join(map(token, ids.values.to_numpy().tolist())) if ids.is_valid else b"" for ids in batch.column("ids")]
            yield batch.append_column("decoded", pa.array(decoded, pa.binary()))

    return encoded.mapInArrow(run, encoded.withColumn("decoded", F.lit(b"")).schema)
