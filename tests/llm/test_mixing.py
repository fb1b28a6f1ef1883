import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from parcelwatch.llm import mixing
from parcelwatch.llm.mixing import mix_documents, rake
from tests.llm import rows


def test_rake_meets_marginals_and_never_exceeds_cells():
    cells = np.random.default_rng(1).uniform(50, 100, (4, 3, 2))
    targets = [np.array([0.3, 0.2, 0.2, 0.3]), np.array([0.3, 0.4, 0.3]), np.array([0.45, 0.55])]
    kept = rake(cells, targets, 0.5)
    assert (kept <= cells + 1e-9).all() and abs(kept.sum() / cells.sum() - 0.5) < 1e-3
    for axis, target in enumerate(targets):
        share = kept.sum(axis=tuple(i for i in range(3) if i != axis)) / kept.sum()
        assert np.allclose(share, target, atol=1e-3)


def test_rake_equals_plain_proportional_fitting():
    draw = np.random.default_rng(2)
    cells = draw.uniform(50, 100, (3, 4, 2))
    targets = [t / t.sum() for t in (draw.uniform(1, 2, n) for n in cells.shape)]
    plain = {i: 0.2 * n for i, n in np.ndenumerate(cells)}
    for _ in range(300):
        for axis, target in enumerate(targets):
            sums = defaultdict(float)
            for i, n in plain.items():
                sums[i[axis]] += n
            plain = {i: n * target[i[axis]] * 0.2 * cells.sum() / sums[i[axis]] for i, n in plain.items()}
    kept = rake(cells, targets, 0.2)
    assert all(abs(kept[i] / n - 1) < 1e-4 for i, n in plain.items())


def test_planted_topics_are_found(spark):
    """Made-up texts on four subjects, each with words of its own between words that all share."""
    draw = random.Random(4)
    subjects = {name: [f"{name}{stem}" for stem in "abcdefghijklmnopqrst"] for name in ("garden", "engine", "violin", "planet")}
    shared = [f"common{i}" for i in range(30)]
    made = [(i, " ".join(draw.choices(subjects[name := list(subjects)[i % 4]], k=25) + draw.choices(shared, k=25)), "en", name) for i in range(1200)]
    found = mix_documents(rows.documents(spark, made), topics=4, topic_sample=400).collect()
    pairs = Counter((r.source, r.topic) for r in found)
    assert len(found) == 1200 and len(pairs) == 4 and len({topic for _, topic in pairs}) == 4


def test_topics_are_learned_from_every_text(spark):
    """Made-up texts: 20,000 on one subject, and five others with a single text each."""
    made = [(i, "planet orbit comet", "en", "planet") for i in range(20_000)]
    made += [(20_000 + i, f"{name} {name}player {name}music", "en", name) for i, name in enumerate(("violin", "trumpet", "guitar", "piano", "cello"))]
    pairs = {(r.source, r.topic) for r in mix_documents(rows.documents(spark, made), topics=6).select("source", "topic").distinct().collect()}
    assert len(pairs) == 6 and len({topic for _, topic in pairs}) == 6


def test_topics_do_not_depend_on_the_order_of_rows(spark):
    made = [(i, f"subject{i % 7} subject{i % 5} words", "en", "one") for i in range(700)]
    docs = rows.documents(spark, made)
    first, second = ({r.doc_id: r.topic for r in mix_documents(d, topics=5).collect()} for d in (docs, docs.orderBy("text", F.desc("doc_id")).coalesce(1)))
    assert first == second


def test_topics_are_fitted_without_holding_all_texts_in_memory(spark, monkeypatch):
    levels, fit, held = [], mixing.KMeans.fit, spark.sparkContext._jsc.getPersistentRDDs
    before = held().size()

    def noted(estimator, vectors):
        levels.append(vectors.storageLevel)
        return fit(estimator, vectors)

    monkeypatch.setattr(mixing.KMeans, "fit", noted)
    made = [(i, f"subject{i % 7} subject{i % 5} words", "en", "one") for i in range(100)]
    assert mix_documents(rows.documents(spark, made), topics=3).count() == 100
    assert [(level.useDisk, level.useMemory) for level in levels] == [(True, False)]
    assert held().size() <= before


def test_sampled_weights_follow_the_targets(spark):
    made = [(i, f"subject{i % 4} and some more words here", "en" if i % 5 else "de", "big" if i % 4 else "small") for i in range(6000)]
    docs = rows.documents(spark, made)
    found = mix_documents(docs, targets={"source": {"big": 0.6, "small": 0.4}}, keep=0.5).collect()
    drawn = [r for r in found if r.sampled]
    assert len(found) == 6000 and abs(len(drawn) / 6000 - 0.5) < 0.03
    assert abs(sum(r.source == "small" for r in drawn) / len(drawn) - 0.4) < 0.04
    assert all(0 <= r.probability <= 1 for r in found)
    again = {r.doc_id for r in mix_documents(docs, targets={"source": {"big": 0.6, "small": 0.4}}, keep=0.5).collect() if r.sampled}
    assert again == {r.doc_id for r in drawn}


def test_every_source_has_its_own_target(spark, monkeypatch):
    # 150 made-up sources; the last ones are the smallest.
    made = [(1000 * s + i, "some words of a text", "en", f"source{s}") for s in range(150) for i in range(40 if s < 130 else 10)]
    docs = rows.documents(spark, made)
    stated = {"source": {"source149": 0.0015}}

    def chances(**options):
        return {r.source: r.probability for r in mix_documents(docs, keep=0.5, **options).collect()}

    even, given = chances(), chances(targets=stated)
    assert even["source149"] > 1.2 * even["source0"]
    assert abs(given["source149"] * 10 / (0.5 * len(made)) - 0.0015) < 1e-4
    monkeypatch.setattr(mixing, "ARRAY_CELLS", 0)
    for array, table in ((even, chances()), (given, chances(targets=stated))):
        assert array.keys() == table.keys() and all(abs(array[s] - table[s]) < 1e-3 for s in array)


def test_odd_rows(spark):
    docs = rows.mixed(spark)
    found = mix_documents(docs).collect()
    assert len(found) == docs.count() and all(r.probability is not None for r in found)
    empty = {r.doc_id: (r.n_tokens, r.topic) for r in found}
    assert [empty[i] for i in (60, 61, 62, 63)] == [(0, "none"), (0, "none"), (0, "none"), (3, "none")]
    assert mix_documents(rows.documents(spark, [])).collect() == []
