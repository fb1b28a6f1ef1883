import random
from collections import Counter
from math import log2

import numpy as np
import pandas as pd

from parcelwatch.llm import language_id
from parcelwatch.llm.language_id import SYMBOLS, freeze, identify_language, symbols, train_language_model
from tests.llm import rows


def grams(texts: dict[str, str]) -> pd.DataFrame:
    out = []
    for language, text in texts.items():
        c = symbols([text])[0].astype(np.int64)
        gram, n = np.unique(((c[:-3] * SYMBOLS + c[1:-2]) * SYMBOLS + c[2:-1]) * SYMBOLS + c[3:], return_counts=True)
        out.append(pd.DataFrame({"language": language, "gram": gram, "n": n}))
    return pd.concat(out)


def test_code_lengths_come_from_probabilities():
    model = freeze(grams({"a": "abracadabra abra cadabra", "b": "hocus pocus fidibus"}), most_contexts=20)
    assert np.allclose(np.exp2(-model.bits.astype(float)).sum(axis=1), 1, atol=1e-5)
    together = model.code_lengths(["abra", "", "hocus pocus"])
    assert np.allclose(together[2], model.code_lengths(["hocus pocus"])[0])
    assert together[0].argmin() == 0 and together[2].argmin() == 1 and (together[1] == 0).all()


def plain_code_length(trained: list[int], text: list[int]) -> float:
    """Bits of ``text`` after three gaps, symbol by symbol: escape to the next shorter context until one knows the symbol."""
    after = {}
    for i in range(3, len(trained)):
        for n in range(4):
            after.setdefault(tuple(trained[i - n : i]), Counter())[trained[i]] += 1

    def share(context: tuple, symbol: int) -> float:
        seen = after.get(context, Counter())
        total, different = sum(seen.values()), len(seen)
        if seen[symbol]:
            return seen[symbol] / (total + different)
        escape = different / (total + different) if total else 1.0
        if not context:
            return escape / (SYMBOLS - different)
        return escape * share(context[1:], symbol) / (1 - sum(share(context[1:], s) for s in seen))

    padded = [0, 0, 0, *text]
    return sum(-log2(share(tuple(padded[i - 3 : i]), padded[i])) for i in range(3, len(padded)))


def test_code_lengths_match_symbolwise_coding(monkeypatch):
    trained = {"a": "abracadabra, abra cadabra; a bar", "b": "hocus pocus fidibus hocus"}
    texts = ["abra", "", "a bus", "zebra é", "hocus pocus " * 9]
    model = freeze(grams(trained))
    found = model.code_lengths(texts)
    for row, text in zip(found, texts):
        codes, starts = symbols([text])
        for bits, language in zip(row, model.languages):
            want = plain_code_length(symbols([trained[language]])[0].tolist(), codes[starts[0] : -1].tolist())
            assert abs(bits - want) < 1e-3 * max(1, want)
    for size in (1, 7, 50):
        monkeypatch.setattr(language_id, "SLICE", size)
        assert np.allclose(model.code_lengths(texts), found)


def test_languages_of_new_texts(spark):
    docs = rows.mixed(spark)
    model = train_language_model(docs, train=docs.doc_id % 2 == 0)
    found = {r.doc_id: r for r in identify_language(docs, model).collect()}
    for r in docs.where("doc_id < 60").collect():
        assert found[r.doc_id].lang_pred == r.lang and found[r.doc_id].score > 0.9
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (60, 61, 62, 63))
    assert found[64].lang_pred == "en"


def test_without_labels_or_rows(spark):
    docs = rows.documents(spark, [(1, rows.text(random.Random(1), "en"), None, "h")])
    assert train_language_model(docs) is None
    assert [r.lang_pred for r in identify_language(docs, None).collect()] == ["und"]
    assert identify_language(rows.documents(spark, []), None).collect() == []
