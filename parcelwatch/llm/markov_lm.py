"""Hidden Markov language model of whole texts.

A text is a sequence of words that hidden states emit, closed by one end token. States are
trained with the Baum-Welch method: tasks add up expected transitions and emissions over their
texts, Spark sums them, and the sums are the next parameters. The first rounds run on a
bounded sample and only find good starting states; the others count over every training text
until its likelihood settles. The likelihood of a text is then exact: the scaled forward recursion over all its words.

Texts are split once. Their words are stored as numbers, which every round and the scoring read.

States emit the most frequent words by name and all others as one symbol, RARE. Given RARE, a
word's probability follows from its count, so that unseen words have a share too.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import repeat
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwatch.llm.batches import pieces, stored

#: Most frequent words that tasks know by heart, and how many of them states emit by name.
KNOWN_WORDS = 1 << 17
NAMED_WORDS = 1 << 15
RARE, END = NAMED_WORDS, NAMED_WORDS + 1
SYMBOLS = NAMED_WORDS + 2
#: Training counts texts in windows of this many tokens; each also reads OVERLAP tokens on both sides.
WINDOW, OVERLAP = 128, 16
#: Windows that a task trains on at once, and the length of the segments in which long texts are scored.
WINDOWS_AT_ONCE, SEGMENT = 8192, 1024
HELD_WORDS = 400_000


def words_of(text: str | None) -> list[bytes]:
    """Words of a text, A-Z in lower case; words are runs without ASCII white space."""
    return (text or "").encode("utf-8", "replace").lower().split()


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over all texts. Tasks count before the shuffle and hold a bounded number of words."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def out() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
            counts.clear()
            return batch

        for batch in pieces(batches, "text"):
            for text in batch.column("text").to_pylist():
                counts.update(words_of(text))
                if len(counts) > HELD_WORDS:
                    yield out()
        if counts:
            yield out()

    return texts.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class MarkovModel:
    """Parameters of the model and the word statistics that it was trained with."""

    number: dict[bytes, int]
    counts: np.ndarray
    tokens: int
    vocabulary: int
    texts: int
    first: np.ndarray
    usual: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @property
    def rare_total(self) -> int:
        """Tokens that are RARE, with one more for each rare word and for the unseen ones."""
        named = len(self.counts[:NAMED_WORDS])
        return self.tokens - self.texts - int(self.counts[:NAMED_WORDS].sum()) + max(0, self.vocabulary - 1 - named) + 1


def sequences(texts: list[str | None], model: MarkovModel) -> tuple[list[np.ndarray], list[list[bytes]]]:
    """Word numbers of each text, -1 for words that are not known by heart, and those words."""
    numbers, others = [], []
    get = model.number.get
    for text in texts:
        words = words_of(text)
        own = np.fromiter(map(get, words, repeat(-1)), dtype=np.int32, count=len(words))
        numbers.append(own)
        others.append([words[i] for i in np.flatnonzero(own < 0).tolist()])
    return numbers, others


def as_symbols(numbers: np.ndarray) -> np.ndarray:
    return np.append(np.where((numbers < 0) | (numbers >= NAMED_WORDS), RARE, numbers), END).astype(np.uint16)


def by_step(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Iterator[np.ndarray]:
    """The first symbols of all sequences, then the second ones, and so on; sequences come longest first."""
    for step, n in enumerate(np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")):
        yield flat[starts[:n] + step]


def log_likelihood(texts: list[np.ndarray], model: MarkovModel) -> np.ndarray:
    """Natural log of each symbol sequence's probability, by the scaled forward recursion.

    Long texts are read in segments side by side. A later segment doesn't know the state before
    it, so it is read once for each, and the segments are then chained; the result is exact.
    """
    states = len(model.first)
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes) - sizes
    later = np.maximum(-(-sizes // SEGMENT) - 1, 0)
    text = np.repeat(np.arange(len(texts)), later)
    place = (np.arange(len(text)) - np.repeat(np.cumsum(later) - later, later) + 1) * SEGMENT
    starts = np.r_[begins, np.repeat(begins[text] + place, states)]
    lengths = np.r_[np.minimum(sizes, SEGMENT), np.repeat(np.minimum(sizes[text] - place, SEGMENT), states)]
    before = np.hstack([np.repeat(model.first[:, None], len(texts), axis=1), np.tile(model.move.T, len(text))])
    order = np.argsort(-lengths, kind="stable")
    # States run along the first axis, so that every operation works on long rows.
    emit = np.ascontiguousarray(model.emit.T)
    total, state = np.zeros(len(order)), before[:, order]
    for step, symbols in enumerate(by_step(np.concatenate(texts), starts[order], lengths[order])):
        n = len(symbols)
        state = (model.move.T @ state[:, :n] if step else state) * emit[symbols].T
        scale = state.sum(axis=0)
        state /= scale
        total[:n] += np.log(scale)
    column = np.empty(len(order), dtype=np.int64)
    column[order] = np.arange(len(order))
    out = total[column[: len(texts)]]
    parts = column[len(texts) :].reshape(-1, states)
    ends = np.cumsum(later)
    for i in np.flatnonzero(later):
        now = state[:, column[i]].astype(float)
        for part in parts[ends[i] - later[i] : ends[i]]:
            most = total[part].max()
            reached = now * np.exp(total[part] - most)
            out[i] += most + np.log(reached.sum())
            if part[0] < state.shape[1]:  # a full segment, after which another may follow
                now = state[:, part] @ (reached / reached.sum())
    return out


def expected_counts(texts: list[np.ndarray], model: MarkovModel) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Expected first states, transitions and emissions, and the log likelihood.

    Texts are read in windows. Each also reads some tokens before and after its own, without
    counting them, so that every transition counts once and evidence passes over the borders.
    """
    sizes = np.array([len(t) for t in texts])
    number = -(-sizes // WINDOW)
    text = np.repeat(np.arange(len(texts)), number)
    own = (np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)) * WINDOW
    start = np.maximum(own - OVERLAP, 0)
    windows = np.array([
        (np.cumsum(sizes) - sizes)[text] + start, np.minimum(own + WINDOW + OVERLAP, sizes[text]) - start,
        own - start, np.minimum(own + WINDOW, sizes[text]) - start,
    ])
    windows = windows[:, np.argsort(-windows[1], kind="stable")]
    flat, emit = np.concatenate(texts), np.ascontiguousarray(model.emit.T)
    found = [window_counts(flat, *windows[:, i : i + WINDOWS_AT_ONCE], emit, model) for i in range(0, len(text), WINDOWS_AT_ONCE)]
    first, moves, emissions, likelihood = (sum(f) for f in zip(*found))
    return first, moves * model.move, emissions, likelihood


def window_counts(
    flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray, own: np.ndarray, end: np.ndarray, emit: np.ndarray, model: MarkovModel
) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Counts of windows, longest first, over their own tokens: those from ``own`` up to ``end``."""
    states, heads = emit.shape[1], own == 0
    steps = list(by_step(flat, starts, lengths))
    counted = [((own[: len(s)] <= i) & (i < end[: len(s)])).astype(np.float32) for i, s in enumerate(steps)]
    seen, forward, likelihood = [], [], 0.0
    state = np.where(heads, model.first[:, None], model.usual[:, None])
    for step, symbols in enumerate(steps):
        seen.append(np.ascontiguousarray(emit[symbols].T))
        state = (model.move.T @ state[:, : len(symbols)] if step else state) * seen[-1]
        scale = state.sum(axis=0)
        likelihood += float(np.log(scale) @ counted[step])
        state /= scale
        forward.append(state)
    moves, weights = np.zeros((states, states)), []
    later = np.ones((states, len(steps[-1])), dtype=np.float32)
    for step in range(len(steps) - 1, -1, -1):
        n = len(steps[step])
        if step + 1 < len(steps):
            m = len(steps[step + 1])
            ahead = seen[step + 1] * later
            back = model.move @ ahead
            now = forward[step][:, :m]
            moves += now @ (ahead * (counted[step + 1] / (now * back).sum(axis=0))).T
            later = np.ones((states, n), dtype=np.float32)
            np.divide(back, back.sum(axis=0), out=later[:, :m])
        gamma = forward[step] * later
        weights.append(gamma * (counted[step] / gamma.sum(axis=0)))
    symbols = np.concatenate(steps[::-1])
    emissions = np.array([np.bincount(symbols, w, SYMBOLS) for w in np.concatenate(weights, axis=1)])
    return weights[-1][:, heads].sum(axis=1, dtype=float), moves, emissions, likelihood


def symbols_in(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(b, dtype=np.uint16) for b in batch.column("symbols").to_pylist()]


def baum_welch_round(texts: DataFrame, model: MarkovModel) -> tuple[MarkovModel, float]:
    """New parameters from expected counts over all ``texts``, summed by symbol across partitions, and the old ones' log likelihood."""
    states = len(model.first)
    shared = texts.sparkSession.sparkContext.broadcast(replace(model, number={}))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, sums = shared.value, None
        for batch in pieces(batches, "symbols", 1 << 20):
            found = expected_counts(symbols_in(batch), model)
            sums = found if sums is None else [a + b for a, b in zip(sums, found)]
        if sums is not None:
            first, moves, emissions, likelihood = sums
            # Symbols below zero hold the states' own counts: first, then a row of moves for each state, then the likelihood.
            own = np.vstack([first, moves, np.full(states, likelihood)])
            used = np.flatnonzero(emissions.any(axis=0))
            table = np.vstack([own, emissions[:, used].T])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.r_[-1 - np.arange(len(own)), used]), *(pa.array(c) for c in table.T)], ["symbol", *(f"s{i}" for i in range(states))]
            )

    columns = [f"s{i}" for i in range(states)]
    counted = texts.select("symbols").mapInArrow(run, "symbol long, " + ", ".join(f"{c} double" for c in columns))
    sums = counted.groupBy("symbol").agg(*(F.sum(c).alias(c) for c in columns)).toPandas()
    shared.unpersist()
    symbol, values = sums["symbol"].to_numpy(), sums[columns].to_numpy()
    own = np.zeros((2 + states, states))
    own[-1 - symbol[symbol < 0]] = values[symbol < 0]
    emissions = np.zeros((states, SYMBOLS))
    emissions[:, symbol[symbol >= 0]] = values[symbol >= 0].T
    return with_counts(model, own[0], own[1:-1], emissions), float(own[-1, 0])


def with_counts(model: MarkovModel, first: np.ndarray, moves: np.ndarray, emissions: np.ndarray) -> MarkovModel:
    """Parameters from counts; every state keeps a small share of the overall word distribution."""
    overall = np.zeros(SYMBOLS)
    named = model.counts[:NAMED_WORDS]
    overall[: len(named)] = named
    overall[RARE], overall[END] = model.rare_total, model.texts
    overall /= overall.sum()
    emissions = emissions + 20 * overall

    def shares(counts: np.ndarray) -> np.ndarray:
        return (counts / counts.sum(axis=-1, keepdims=True)).astype(np.float32)

    return replace(model, first=shares(first + 0.1), usual=shares(emissions.sum(axis=1)), move=shares(moves + 0.1), emit=shares(emissions))


def frequent_words(counts: DataFrame) -> list:
    """The most frequent words, at most KNOWN_WORDS of them, ordered by count.

    A histogram of the counts gives the least count first, so that tasks send only words that
    are kept. Words of one histogram bar are kept or left together.
    """
    bar = F.floor(F.log("n") * 50)
    bars = counts.groupBy(bar.alias("bar")).agg(F.count(F.lit(1)).alias("words")).collect()
    kept, least = 0, None
    for r in sorted(bars, key=lambda r: -r["bar"]):
        kept += r["words"]
        if kept > KNOWN_WORDS:
            break
        least = r["bar"]
    if least is None:
        return []
    return sorted(counts.where(bar >= least).collect(), key=lambda r: (-r["n"], bytes(r["word"])))


def word_statistics(texts: DataFrame, states: int = 8) -> tuple[MarkovModel, DataFrame]:
    """Word statistics of a column ``text`` with untrained states, and the counts of all words."""
    counts = stored(word_counts(texts), "word-counts")
    total = counts.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).first()
    number_of_texts = texts.count()
    frequent = frequent_words(counts)
    heads = np.array([r["n"] for r in frequent], dtype=np.int64)
    none = np.ones(states, dtype=np.float32) / states
    model = MarkovModel(
        {bytes(r["word"]): i for i, r in enumerate(frequent)}, heads, (total["n"] or 0) + number_of_texts,
        total["v"] + (number_of_texts > 0), number_of_texts, none, none, none, none,
    )
    if not number_of_texts:
        return model, counts
    # Each word leans towards a few states at random, and states last: neighbouring words then agree on a state.
    lean = np.random.default_rng(5).gamma(0.3, size=(states, SYMBOLS))
    overall = np.r_[heads[:NAMED_WORDS], np.zeros(NAMED_WORDS - len(heads[:NAMED_WORDS])), model.rare_total, number_of_texts]
    return with_counts(model, none, np.full((states, states), 0.1 / states) * 1000 + np.eye(states) * 900, lean * overall), counts


def numbered(texts: DataFrame, model: MarkovModel) -> DataFrame:
    """``texts`` with the symbols of each ``text`` in place of its words, and what word counts alone say about it.

    Adds ``symbols`` (16 bits each), ``n_tokens``, ``n_known``, ``n_rare``, ``logs`` (log10 of
    one more than each known word's count, summed), ``middle`` (the same over known words
    without a symbol of their own) and ``others`` (words not known by heart, with their number).
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in texts.columns if c != "text"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        logs = np.log10(model.counts + 1.0)
        other_kind = pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64())]))
        for batch in pieces(batches, "text"):
            numbers, others = sequences(batch.column("text").to_pylist(), model)
            known = [n[n >= 0] for n in numbers]
            found = {
                "symbols": pa.array([as_symbols(n).tobytes() for n in numbers], pa.binary()),
                "n_tokens": pa.array([len(n) + 1 for n in numbers], pa.int64()),
                "n_known": pa.array([len(k) for k in known], pa.int64()),
                "n_rare": pa.array([len(n) - int(((n >= 0) & (n < NAMED_WORDS)).sum()) for n in numbers], pa.int64()),
                "logs": pa.array([float(logs[k].sum()) for k in known], pa.float64()),
                "middle": pa.array([float(logs[k[k >= NAMED_WORDS]].sum()) for k in known], pa.float64()),
                "others": pa.array([[{"word": w, "times": t} for w, t in Counter(o).items()] for o in others], other_kind),
            }
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *found.values()], [*kept, *found])

    own = ", ".join(f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in kept)
    added = "symbols binary, n_tokens long, n_known long, n_rare long, logs double, middle double, others array<struct<word:binary,times:long>>"
    return texts.mapInArrow(run, f"{own}, {added}")


def train(
    texts: DataFrame, model: MarkovModel, sample_texts: int = 2000, warm_rounds: int = 10, full_rounds: int = 20, least_gain: float = 0.002
) -> MarkovModel:
    """Train on a table with columns ``symbols`` and ``draw`` (uniform in [0, 1)).

    Rounds over all texts end when one has raised their log likelihood by less than the share
    ``least_gain``, or after ``full_rounds``.
    """
    if not model.texts:
        return model
    sample = stored(texts.where(F.col("draw") < min(1.0, sample_texts / model.texts)).select("symbols"), "markov-sample")
    for _ in range(warm_rounds):
        model, _ = baum_welch_round(sample, model)
    before = -np.inf
    for _ in range(full_rounds):
        model, likelihood = baum_welch_round(texts, model)
        if likelihood - before < least_gain * abs(likelihood):
            break
        before = likelihood
    return model


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text", states: int = 8, **options: float) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every row.

    The model learns from the rows that ``training`` selects. ``score`` is its log10
    probability of the text; ``base_score`` is that of independent words with one added to
    each count. ``n_known`` counts tokens that occur in training. A null text is an empty one
    and consists of its end token. Without training rows both scores are 0. Repeated rows are
    scored alike.
    """
    draw = F.pmod(F.xxhash64(F.col(id_col)), F.lit(1_000_003)) / 1_000_003.0
    texts = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"), draw.alias("draw"), F.coalesce(training, F.lit(False)).alias("training")
    )
    model, counts = word_statistics(texts.where("training").select("text"), states)
    read = stored(numbered(texts, model).withColumn("row", F.monotonically_increasing_id()), "markov-read")
    model = train(read.where("training"), model, **options)
    shared = docs.sparkSession.sparkContext.broadcast(replace(model, number={}))
    facts = ["doc_id", "row", "n_tokens", "n_known", "n_rare", "logs", "middle"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in pieces(batches, "symbols"):
            hidden = log_likelihood(symbols_in(batch), model) / np.log(10) if model.texts else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in facts), pa.array(hidden)], [*facts, "hidden"])

    kinds = ", ".join(f"{c} {read.schema[c].dataType.simpleString()}" for c in facts)
    scored = read.select(*facts, "symbols").mapInArrow(run, f"{kinds}, hidden double")
    words = read.select("row", F.explode("others").alias("o")).select("row", F.col("o.word").alias("word"), F.col("o.times").alias("times"))
    found = words.join(counts, "word").groupBy("row").agg(
        F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_logs")
    )
    # The end token is known as soon as there is a training text.
    end = log10(model.texts + 1)
    share, rare_share = log10(model.tokens + model.vocabulary + 1), log10(max(1, model.rare_total))
    more = F.coalesce("more_logs", F.lit(0.0))
    return scored.join(found, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0)) + int(model.texts > 0)).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + more + end - F.col("n_tokens") * share).alias("base_score"),
        (F.col("hidden") + F.col("middle") + more - F.col("n_rare") * rare_share).alias("score"),
    )
