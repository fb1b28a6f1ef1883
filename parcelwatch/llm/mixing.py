"""Mixing sources to target weights by iterative proportional fitting.

Every document belongs to a cell of source, language and topic. Token totals of the cells are
raked: scaled to each marginal's targets in turn until all marginals fit, without ever asking
a cell for more tokens than it has. A cell's raked share of its tokens is the probability with
which each of its documents is drawn.

Every value of a marginal has its own target. Few cells are raked as an array; where there are
many, as with millions of sources, they stay a Spark table.
"""

from __future__ import annotations

from math import prod

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwatch.llm.batches import stored

REST = "(rest)"
NO_TOPIC = "none"
GAP = r"[\x20\x09-\x0D]+"
#: Classes into which words are hashed for topics.
WORD_CLASSES = 1 << 13
#: Texts that a task compares with the topics' centres.
ROWS_A_TASK = 25_000
#: Most entries of the array over all combinations of values; more are raked as a table.
ARRAY_CELLS = 200_000


def topic_model(counted: DataFrame, topics: int, sample: int | None = None, seed: int = 17) -> PipelineModel | None:
    """Clusters of texts by their longer words, fitted on all rows of ``counted``; None if there are none.

    ``counted`` has word ``counts`` and the text's hash as ``place``. A word counts by how rare it
    is. The model adds ``cluster`` to any table with ``counts``. Rows are dealt out and sorted by
    ``place``, so that the same texts give the same clusters in whatever files they arrive.
    Languages share few words: a topic mostly stays within one. A ``sample`` fits on about that many rows only.
    """
    n = counted.count()
    if sample is not None and n > sample:
        counted = counted.where(F.pmod("place", F.lit(1_000_003)) < sample / n * 1_000_003)
        n = counted.count()
    if not n:
        return None
    # With an empty text among them, words that all texts share keep some weight, and no text is left without direction.
    empty = counted.sparkSession.createDataFrame([(Vectors.sparse(WORD_CLASSES, []),)], ["counts"])
    weights = Pipeline(stages=[IDF(inputCol="counts", outputCol="weighted"), Normalizer(inputCol="weighted", outputCol="features")]).fit(
        counted.select("counts").union(empty))
    dealt = counted.select("place", "counts").repartition(-(-n // ROWS_A_TASK), "place").sortWithinPartitions("place")
    # Fitting reads the vectors many times. Left to itself it sorts them twice in each task and then holds them all in memory.
    vectors = weights.transform(dealt).select("features").persist(StorageLevel.DISK_ONLY)
    # By angle, since by distance single odd texts end up as clusters of their own. Going by rows also
    # works where there are fewer different texts than topics.
    clusters = KMeans(k=topics, seed=seed, predictionCol="cluster", distanceMeasure="cosine", solver="row").fit(vectors)
    vectors.unpersist()
    return PipelineModel(stages=[*weights.stages, clusters])


def content_words(text: str) -> Column:
    """Lower-case words of five or more letters or digits; none for a null text."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]{5,}"), F.lit(0)), F.array().cast("array<string>"))


def with_topics(texts: DataFrame, topics: int, sample: int | None = None) -> DataFrame:
    """``texts`` with ``topic`` and ``n_tokens`` in place of ``text``."""
    kept = [c for c in texts.columns if c != "text"]
    words = HashingTF(inputCol="words", outputCol="counts", numFeatures=WORD_CLASSES).transform(texts.withColumn("words", content_words("text")))
    tokens = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), GAP), "")).cast("long")
    counted = stored(words.select(
        *kept, tokens.alias("n_tokens"), F.xxhash64("text").alias("place"), (F.size("words") > 0).alias("has_words"), "counts",
    ), "mix-counted")
    model = topic_model(counted.where("has_words"), topics, sample)
    found = counted.withColumn("cluster", F.lit(0)) if model is None else model.transform(counted)
    topic = F.when(F.col("has_words"), F.concat(F.lit("topic"), "cluster")).otherwise(NO_TOPIC)
    return found.select(*kept, topic.alias("topic"), "n_tokens")


def rake(cells: np.ndarray, targets: list[np.ndarray], keep: float, rounds: int = 200) -> np.ndarray:
    """Tokens to keep of each cell so that the marginals come as near to their target shares as the cells allow.

    Cells are never asked for more than they have. The total is ``keep`` of all tokens.
    """
    budget = keep * cells.sum()
    kept = cells * keep
    for _ in range(rounds):
        before = kept
        for axis, target in enumerate(targets):
            others = tuple(i for i in range(cells.ndim) if i != axis)
            now = kept.sum(axis=others)
            factor = np.divide(target * budget, now, out=np.ones_like(now), where=now > 0)
            kept = np.minimum(kept * np.expand_dims(factor, others), cells)
        free = kept < cells
        if kept[free].sum() > 0:
            kept = np.where(free, np.minimum(kept * max(0.0, (budget - kept[~free].sum()) / kept[free].sum()), cells), kept)
        if np.abs(kept - before).max(initial=0) <= 1e-6 * max(budget, 1):
            break
    return kept


def target_shares(cells: DataFrame, key: str, given: dict[str, float] | None, evenness: float) -> DataFrame:
    """(key, share) of every value of a marginal; the shares of all values that can be drawn add up to 1 at most."""
    totals = cells.groupBy(key).agg(F.sum("n").alias("n"))
    rest = F.col(key) == REST
    if given:
        wanted = cells.sparkSession.createDataFrame([(v, float(x)) for v, x in given.items()], f"{key} string, wanted double")
        totals = totals.join(F.broadcast(wanted), key, "left").withColumn("wanted", F.when(~rest, F.col("wanted")))
        stated = totals.agg(F.sum("wanted")).first()[0] or 0.0
        return totals.select(key, F.when(rest, max(1 - stated, 0.0)).otherwise(F.col("wanted") / max(stated, 1.0)).alias("share"))
    even = F.pow(F.col("n").cast("double"), F.lit(1 - evenness))
    sums = totals.agg(F.sum("n").alias("all"), F.sum(F.when(rest, F.col("n"))).alias("rest"), F.sum(F.when(~rest, even)).alias("even")).first()
    left = (sums["rest"] or 0) / max(sums["all"] or 0, 1)
    return totals.select(key, F.when(rest, left).otherwise(even * ((1 - left) / max(sums["even"] or 0.0, 1e-9))).alias("share"))


def rake_array(cells: DataFrame, keys: list[str], shares: list[DataFrame], keep: float) -> DataFrame:
    """(keys, probability) of few cells, raked as an array."""
    found = cells.toPandas()
    goals = [s.toPandas() for s in shares]
    index = tuple(pd.Categorical(found[k], categories=g[k]).codes for k, g in zip(keys, goals))
    table = np.zeros([len(g) for g in goals])
    table[index] = found["n"].to_numpy(dtype=float)
    kept = rake(table, [g["share"].to_numpy(dtype=float) for g in goals], keep)
    found["probability"] = np.divide(kept, table, out=np.full_like(table, keep), where=table > 0)[index]
    rows = [(*map(str, row[:-1]), float(row[-1])) for row in found[[*keys, "probability"]].itertuples(index=False)]
    return F.broadcast(cells.sparkSession.createDataFrame(rows, ", ".join(f"{k} string" for k in keys) + ", probability double"))


def rake_table(cells: DataFrame, keys: list[str], shares: list[DataFrame], keep: float, rounds: int = 200) -> DataFrame:
    """(keys, probability) of any number of cells: the steps of ``rake`` as joins, until a round moves 1 in 10,000 tokens or fewer."""
    budget = keep * float(cells.agg(F.sum("n")).first()[0] or 0)
    columns = [*keys, "n"]
    now = cells.select(*columns, (F.col("n") * keep).alias("kept"), (F.col("n") * keep).alias("before"))
    for _ in range(rounds):
        for key, share in zip(keys, shares):
            sums = now.groupBy(key).agg(F.sum("kept").alias("sum")).join(share, key)
            factor = F.when(F.col("sum") > 0, F.col("share") * budget / F.col("sum")).otherwise(1.0)
            raked = now.join(sums.select(key, factor.alias("factor")), key)
            now = stored(raked.select(*columns, F.least(F.col("kept") * F.col("factor"), F.col("n").cast("double")).alias("kept"), "before"), "mix-raked")
        free = F.col("kept") < F.col("n")
        sums = now.agg(F.sum(F.when(free, F.col("kept"))).alias("free"), F.sum(F.when(~free, F.col("kept"))).alias("full")).first()
        scale = max(0.0, budget - (sums["full"] or 0.0)) / sums["free"] if sums["free"] else 1.0
        now = now.withColumn("kept", F.when(free, F.least(F.col("kept") * scale, F.col("n").cast("double"))).otherwise(F.col("kept")))
        moved = now.agg(F.sum(F.abs(F.col("kept") - F.col("before")))).first()[0] or 0.0
        now = now.withColumn("before", F.col("kept"))
        if moved <= 1e-4 * budget:
            break
    return now.select(*keys, F.when(F.col("n") > 0, F.col("kept") / F.col("n")).otherwise(keep).alias("probability"))


def mix_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", lang_col: str = "lang",
    targets: dict[str, dict[str, float]] | None = None, keep: float = 0.75, evenness: float = 0.3, seed: int = 17,
    key_col: str | None = None, topics: int = 16, topic_sample: int | None = None,
) -> DataFrame:
    """(doc_id, source, lang, topic, n_tokens, probability, weight, sampled) of every row.

    With ``key_col``, rows are returned under that column's value as ``doc_id``, and those without an id are drawn by it.

    ``targets`` gives token shares by value for ``source``, ``lang`` and ``topic``; a marginal
    without targets gets its present shares raised to the power ``1 - evenness``, which lifts
    small values and lowers large ones. Topics are ``topics`` clusters of texts with similar words,
    fitted on all texts, or on about ``topic_sample`` of them if that is given; a text without
    longer words has the topic ``none``. Null values, and those without a target where others
    have one, share what is left. ``weight`` is the inverse probability; a
    document is sampled by a hash of its id, so a repeated run draws the same ones. Texts
    without words belong to no marginal's tokens and are drawn with their cell's probability.
    """

    chosen = docs.select(
        F.col(id_col).alias("doc_id"), F.col(key_col or id_col).alias("key"), F.col(source_col).cast("string").alias("source"), F.col(lang_col).cast("string").alias("lang"),
        F.col(text_col).cast("string").alias("text"),
    )
    measured = with_topics(chosen, topics, topic_sample)

    # The last marginal of a round fits exactly, so stated targets come after those that are only evened out.
    marginals, mapped = sorted(["source", "lang", "topic"], key=lambda name: bool((targets or {}).get(name))), measured
    for name in marginals:
        given = (targets or {}).get(name)
        own = F.when(F.col(name).isin(*given), F.col(name)) if given else F.col(name)
        mapped = mapped.withColumn(f"in_{name}", F.coalesce(own, F.lit(REST)))
    keys = [f"in_{n}" for n in marginals]
    cells = stored(mapped.groupBy(*keys).agg(F.sum("n_tokens").alias("n")), "mix-cells")
    shares = [stored(target_shares(cells, k, (targets or {}).get(n), evenness), "mix-shares") for k, n in zip(keys, marginals)]
    few = prod(s.count() for s in shares) <= ARRAY_CELLS
    chances = (rake_array if few else rake_table)(cells, keys, shares, keep)
    draw = F.pmod(F.when(F.col("doc_id").isNull(), F.xxhash64("key", F.lit(seed))).otherwise(F.xxhash64("doc_id", F.lit(seed))), F.lit(1_000_003)) / 1_000_003.0
    return mapped.join(chances, keys).select(
        F.col("key").alias("doc_id"), "source", "lang", "topic", "n_tokens", "probability",
        F.when(F.col("probability") > 0, 1 / F.col("probability")).alias("weight"), (draw < F.col("probability")).alias("sampled"),
    )
