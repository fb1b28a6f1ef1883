"""Toxicity of texts by gradient-boosted trees over dense features.

Features describe how densely a text uses insults, how near they stand to a second-person
word, how often words are disguised with digits and symbols, and its capitals and punctuation.
The insults are a short list in four languages together with words and word stems that the
labelled sample shows to be telling; stems find inflected forms that the sample lacks. Tree scores become probabilities by isotonic calibration.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from math import log, log1p

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwatch.llm.batches import pieces, stored

#: Insults in English, German, French and Spanish.
INSULTS = frozenset(
    "idiot idiots moron morons stupid dumb dumbass loser losers pathetic worthless disgusting scum trash clown clowns imbecile "
    "cretin fool bastard bitch asshole retard filth vermin pig scumbag jerk dimwit garbage "
    "dumm dummkopf trottel vollidiot arschloch abschaum versager wertlos ekelhaft erbärmlich schwachkopf drecksack "
    "imbécile crétin connard connasse salaud abruti débile ordure minable dégoûtant "
    "idiota imbécil estúpido estúpida tonto tonta basura asqueroso patético inútil cabrón gilipollas escoria".split()
)
#: Second-person words in the same languages.
YOU = frozenset(
    "you your yours yourself u ur du dich dir dein deine deiner ihr euch euer sie tu te toi ton ta tes vous votre vos "
    "tú ti tus usted ustedes vosotros vuestro".split()
)
#: Digits and symbols that stand for letters in disguised words.
DISGUISE = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "*": None, ".": None, "-": None, "_": None})
WORDS = re.compile(r"[^\W\d_]+")
DISGUISED = re.compile(r"[^\W\d_]+(?:[013457@$!*._-]+[^\W\d_]+)+")
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PUNCTUATION = b"!?.,;:\"'()"
SYMBOLS = b"#*$%&|<>@^~+="
NEAR = 5
PLAIN_FEATURES = 10
#: Letters of a stem. A stem is written with a hyphen and stands for all longer words that begin with it.
STEMS = range(3, 8)

#: Telling words and stems with their weights, and the first letters of all of them.
Telling = tuple[dict[str, float], frozenset[str]]


def telling_weights(words: list[str], telling: dict[str, float], openings: frozenset[str]) -> list[float]:
    """Weight of each word that is telling as a whole or by its stem; ``openings`` are the first letters of those."""
    likely = [w for w in words if w[: STEMS[0]] in openings]
    found = [max((telling[k] for k in (w, *(f"{w[:n]}-" for n in STEMS if n < len(w))) if k in telling), default=0.0) for w in likely]
    return [x for x in found if x]


def features(text: str | None, tellings: list[Telling]) -> list[float]:
    """Features of a whole text, the last two for each set of telling words; all are 0 without a word."""
    lowered = (text or "").lower()
    words = WORDS.findall(lowered)
    if not words:
        return [0.0] * (PLAIN_FEATURES + 2 * len(tellings))
    raw = (text or "").encode("utf-8", "replace")
    at = [i for i, w in enumerate(words) if w in INSULTS]
    disguised = DISGUISED.findall(lowered)
    hidden = sum(w not in INSULTS and w.translate(DISGUISE) in INSULTS for w in disguised)
    near = sum(not YOU.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in at)

    def rate(of: bytes) -> float:
        return (len(raw) - len(raw.translate(None, of))) / len(raw)

    insults = len(at) + hidden
    found = [
        log1p(len(words)), log1p(insults), 100 * insults / len(words), near / max(len(at), 1), len(disguised) / len(words),
        float(hidden), rate(CAPITALS), rate(PUNCTUATION), rate(b"!"), rate(SYMBOLS),
    ]
    for telling, openings in tellings:
        weights = telling_weights(words, telling, openings)
        found += [max(weights, default=0.0), sum(weights) / len(words)]
    return found


def telling_words(labelled: DataFrame, folds: int, least_texts: int = 5, most_words: int = 500) -> list[Telling]:
    """Words and stems that labelled texts show to be toxic, with their log odds; each distinct text counts once.

    There is a set without the texts of each ``fold`` and, last, one from all of them. Of more than
    ``most_words`` those found in the most toxic texts are used.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1))
    stems = (F.transform(F.filter(words, lambda w, n=n: F.char_length(w) > n), lambda w, n=n: F.concat(F.substring(w, 1, n), F.lit("-"))) for n in STEMS)
    forms = F.array_distinct(F.concat(words, *stems))
    rows = labelled.dropDuplicates(["text"]).select("toxic", "fold", F.explode(forms).alias("word"))
    taught = [F.col("fold") != fold for fold in range(folds)] + [F.lit(True)]
    counted = rows.groupBy("word").agg(*(
        c for i, own in enumerate(taught)
        for c in (F.sum(F.when(own, F.col("toxic")).otherwise(0)).alias(f"bad{i}"), F.count_if(own).alias(f"n{i}"))
    ))
    counted = stored(counted.where(F.col(f"bad{folds}") >= least_texts), "toxic-words")
    sets = []
    for i in range(folds + 1):
        bad, n = F.col(f"bad{i}"), F.col(f"n{i}")
        chosen = counted.where((bad >= least_texts) & (bad > 0.9 * n)).select("word", bad.alias("bad"), n.alias("n"))
        telling = {r["word"]: log((r["bad"] + 0.5) / (r["n"] - r["bad"] + 0.5)) for r in chosen.orderBy(F.desc("bad"), "word").limit(most_words).collect()}
        sets.append((telling, frozenset(w[: STEMS[0]] for w in telling)))
    return sets


def isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[list[float], list[float]]:
    """Rising steps (from score, probability) by pooling adjacent violators.

    Equal scores share a step. A step's rate is drawn towards the overall rate by four
    pseudo-observations, so that a handful of rows can't make a step certain.
    """
    at, index = np.unique(scores, return_inverse=True)
    blocks: list[list[float]] = []
    for start, bad, n in zip(at, np.bincount(index, labels), np.bincount(index)):
        blocks.append([float(start), float(bad), float(n)])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            _, bad, n = blocks.pop()
            blocks[-1][1] += bad
            blocks[-1][2] += n
    overall = labels.mean()
    rates = np.maximum.accumulate([(bad + 4 * overall) / (n + 4) for _, bad, n in blocks])
    return [b[0] for b in blocks], [float(r) for r in rates]


def with_features(rows: DataFrame, tellings: list[Telling]) -> DataFrame:
    """Rows with the ``features`` of their ``text``, which is left out."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found = [features(t, tellings) for t in batch.column("text").to_pylist()]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "features", pa.array(found, pa.list_(pa.float64())))

    layout = ", ".join("features array<double>" if f.name == "text" else f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(run, layout)


def vector(telling: int = 0) -> Column:
    """The features as a vector, with those of one set of telling words."""
    own = F.slice("features", PLAIN_FEATURES + 1 + 2 * telling, 2)
    return array_to_vector(F.concat(F.slice("features", 1, PLAIN_FEATURES), own))


def grow_trees(labelled: DataFrame) -> GBTClassificationModel:
    rows = labelled.select("features", "toxic").repartition(4).persist()
    trees = GBTClassifier(labelCol="toxic", maxIter=15, maxDepth=3, stepSize=0.3, minInstancesPerNode=5, seed=3).fit(rows)
    rows.unpersist()
    return trees


def raw_scores(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    """Rows with the trees' score ``raw``, which is not yet a probability."""
    return trees.transform(rows).withColumn("raw", F.round(vector_to_array("probability")[1], 3))


def score_toxicity(
    docs: DataFrame, labels: DataFrame, training: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "toxic", most_labels: int = 20_000, key_col: str | None = None, folds: int = 3,
) -> DataFrame:
    """(doc_id, score) of every row: the probability that the text is toxic.

    Trees, telling words and calibration are learned from at most about ``most_labels``
    labelled rows, drawn by a hash of the id, of those that ``training`` (a condition on the
    labels' id) selects. Scores are calibrated on labelled texts that took no part in learning
    what scored them: each of the ``folds`` is scored by what the others teach.

    Rows without a label, with a null id or repeated labels of one id add nothing, nor do labels
    of other documents. With ``key_col``, rows are returned under that column's value as
    ``doc_id``; it may be a struct of a whole row. If only one label or none is known, every
    score is the share of toxic labels, 0 without any. Null and empty texts are scored like texts
    without words.
    """
    known = labels.where(training) if training is not None else labels
    known = known.select(F.col(id_col).alias("label_id"), F.col(label_col).cast("int").alias("toxic")).where("label_id IS NOT NULL AND toxic IN (0, 1)")
    draw = F.pmod(F.xxhash64("label_id"), F.lit(1_000_003)) / 1_000_003.0
    known = known.where(draw < min(1.0, most_labels / max(1, known.count()))).groupBy("label_id").agg(F.max("toxic").alias("toxic"))
    key, text = F.col(key_col or id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")
    # The labels are bounded by most_labels, so they may go to every task.
    present = docs.select(F.col(id_col).alias("label_id"), text).join(F.broadcast(known), "label_id").distinct()
    labelled = stored(present.withColumn("fold", F.pmod(F.xxhash64("text", F.lit(1)), F.lit(folds))), "toxic-labels")
    share = labelled.agg(F.avg("toxic")).first()[0]
    if share in (None, 0.0, 1.0):
        return docs.select(key, F.lit(share or 0.0).alias("score"))

    tellings = telling_words(labelled, folds)
    measured = stored(with_features(labelled.select("text", "toxic", "fold"), tellings), "toxic-features")
    apart = []
    for fold in range(folds):
        rows = measured.withColumn("features", vector(fold))
        others = rows.where(F.col("fold") != fold)
        if others.select("toxic").distinct().count() == 2:
            apart.append(raw_scores(grow_trees(others), rows.where(F.col("fold") == fold)).select("raw", "toxic").toPandas())
    whole = measured.withColumn("features", vector(folds))
    trees = grow_trees(whole)
    held = pd.concat(apart) if apart else raw_scores(trees, whole).select("raw", "toxic").toPandas()
    steps, rates = isotonic(held["raw"].to_numpy(), held["toxic"].to_numpy(dtype=float))
    score = F.lit(rates[0])
    for step, rate in zip(steps[1:], rates[1:]):
        score = F.when(F.col("raw") >= step, rate).otherwise(score)
    every = with_features(docs.select(key, text), tellings[-1:]).withColumn("features", vector())
    return raw_scores(trees, every).select("doc_id", score.alias("score"))
