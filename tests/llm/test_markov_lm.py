from collections import Counter
from itertools import product
from math import exp, log, log10

import numpy as np

from parcelwatch.llm import markov_lm
from parcelwatch.llm.markov_lm import MarkovModel, expected_counts, log_likelihood, score_texts, words_of
from tests.llm import rows


def small_model():
    draw = np.random.default_rng(1)

    def shares(*shape):
        x = draw.uniform(0.1, 1, shape)
        return (x / x.sum(axis=-1, keepdims=True)).astype(np.float32)

    return MarkovModel({}, np.zeros(0, np.int64), 0, 0, 0, shares(3), shares(3), shares(3, 3), shares(3, markov_lm.SYMBOLS) )


def test_likelihood_and_counts_match_all_paths():
    model = small_model()
    texts = [np.array([1, 5, 2, 5, 1]), np.array([4]), np.array([2, 2, 3])]
    for text, found in zip(texts, log_likelihood(texts, model)):
        paths = {}
        for path in product(range(3), repeat=len(text)):
            p = model.first[path[0]] * model.emit[path[0], text[0]]
            for a, b, symbol in zip(path, path[1:], text[1:]):
                p *= model.move[a, b] * model.emit[b, symbol]
            paths[path] = float(p)
        assert abs(found - log(sum(paths.values()))) < 1e-4
        first, moves, emissions, likelihood = expected_counts([text], model)
        total = sum(paths.values())
        assert abs(likelihood - log(total)) < 1e-4
        for s in range(3):
            assert abs(first[s] - sum(p for path, p in paths.items() if path[0] == s) / total) < 1e-4
            assert abs(emissions[s, text[0]] - sum(p * sum(x == s and y == text[0] for x, y in zip(path, text)) for path, p in paths.items()) / total) < 1e-4
            assert abs(moves[s, 0] - sum(p * sum(x == s and y == 0 for x, y in zip(path, path[1:])) for path, p in paths.items()) / total) < 1e-4


def test_long_texts_are_read_in_parts_without_loss(monkeypatch):
    model, draw = small_model(), np.random.default_rng(3)
    texts = [draw.integers(0, 9, n) for n in (1, 64, 700, 2500, 128, 129, 1024, 1025)]
    found, (first, moves, emissions, likelihood) = log_likelihood(texts, model), expected_counts(texts, model)
    monkeypatch.setattr(markov_lm, "SEGMENT", 10**6)
    monkeypatch.setattr(markov_lm, "WINDOW", 10**6)
    whole = expected_counts(texts, model)
    assert np.allclose(found, log_likelihood(texts, model), rtol=1e-5)
    assert np.allclose(moves.sum(), sum(len(t) - 1 for t in texts)) and np.allclose(emissions.sum(), sum(map(len, texts)))
    assert np.allclose(first, whole[0], atol=1e-3) and np.allclose(moves, whole[1], rtol=1e-3)
    assert np.allclose(emissions, whole[2], rtol=1e-3, atol=1e-3) and np.isclose(likelihood, whole[3], rtol=1e-5)


def test_scores(spark, monkeypatch):
    docs = rows.mixed(spark, 90)
    found = score_texts(docs, docs.doc_id % 3 != 0).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    counts = Counter(w for r in docs.where("doc_id % 3 <> 0").collect() for w in [*words_of(r.text), None])
    n, v = sum(counts.values()), len(counts)
    assert len(found) == docs.count()
    for r in found:
        tokens = [*words_of(texts[r.doc_id]), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in counts for t in tokens), n)
        assert abs(r.base_score - sum(log10((counts[t] + 1) / (n + v + 1)) for t in tokens)) < 1e-6 * len(tokens)
    new = [r for r in found if r.doc_id % 3 == 0 and r.doc_id < 90]
    assert sum(r.score for r in new) > 0.9 * sum(r.base_score for r in new)
    assert exp(min(0.0, max(r.score for r in found))) <= 1 and all(r.score <= 0 for r in found)


def test_without_training_rows(spark):
    docs = rows.mixed(spark)
    assert {(r.base_score, r.score, r.n_known) for r in score_texts(docs, docs.doc_id < 0).collect()} == {(0.0, 0.0, 0)}
    assert score_texts(docs.limit(0), docs.doc_id > 0).collect() == []


def test_rounds_over_all_texts_go_on_until_the_likelihood_settles(spark, monkeypatch):
    docs = rows.mixed(spark, 90).selectExpr("text", "doc_id / 100D AS draw")
    model, _ = markov_lm.word_statistics(docs)
    texts = markov_lm.numbered(docs, model)
    found, one_round = [], markov_lm.baum_welch_round

    def noted(some, model):
        after, likelihood = one_round(some, model)
        if some is texts:
            found.append(likelihood)
        return after, likelihood

    monkeypatch.setattr(markov_lm, "baum_welch_round", noted)
    markov_lm.train(texts, model, sample_texts=5, warm_rounds=1)
    gains = [(b - a) / abs(b) for a, b in zip(found, found[1:])]
    assert len(found) > 2 and all(g >= 0.002 for g in gains[:-1]) and (gains[-1] < 0.002 or len(found) == 20)
