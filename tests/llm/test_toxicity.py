import random

import numpy as np

from parcelwatch.llm.toxicity import isotonic, score_toxicity
from tests.llm import rows


def labelled(spark, n=400):
    """Made-up documents, some with insults, and their labels."""
    draw = random.Random(8)
    docs, labels = [], []
    for i in range(n):
        words = rows.text(draw, "en").split(" ")
        if toxic := i % 5 == 0:
            for insult in draw.sample(["idiot", "you moron", "pathetic", "l0ser", "zorgle"], 3):
                words.insert(draw.randrange(len(words)), insult)
        docs.append((i, " ".join(words), "en", "h"))
        labels.append((i, 1, int(toxic), "x"))
    return rows.documents(spark, docs), spark.createDataFrame(labels, "doc_id long, quality int, toxic int, text string")


def test_new_texts_are_told_apart(spark):
    docs, labels = labelled(spark)
    odd = rows.mixed(spark)
    found = score_toxicity(docs, labels, labels.doc_id < 300).collect()
    new = [r for r in found if r.doc_id >= 300]
    assert np.mean([(r.score >= 0.3) == (r.doc_id % 5 == 0) for r in new]) >= 0.97
    assert all(0 <= r.score <= 1 for r in found)
    scored = score_toxicity(odd, labels).collect()
    assert len(scored) == odd.count() and all(r.score is not None for r in scored)


def test_one_label_or_none(spark):
    docs, labels = labelled(spark, 10)
    assert {r.score for r in score_toxicity(docs, labels.where("toxic = 0")).collect()} == {0.0}
    assert {r.score for r in score_toxicity(docs, labels.limit(0)).collect()} == {0.0}
    assert score_toxicity(docs.limit(0), labels).collect() == []


def test_isotonic_steps_rise():
    steps, rates = isotonic(np.array([0.1, 0.2, 0.2, 0.3, 0.9, 0.9]), np.array([0.0, 1.0, 0.0, 0.0, 1.0, 1.0]))
    assert steps == sorted(steps) and rates == sorted(rates) and 0 < rates[0] < rates[-1] < 1
