import random
import re
from collections import Counter

from parcelwatch.llm.line_quality import line_quality
from tests.llm import rows


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_and_boilerplate(spark):
    draw = random.Random(5)
    footer = "All rights reserved by the owner of this page and nobody else at all"
    menu = rows.text(draw, "en", 9)
    made = [(i, f"{rows.text(draw, 'en', 12)}\n{footer}", "en", "a") for i in range(1000, 1030)]
    made += [(i, f"{menu}\nOnly {i} is new here", "en", "a") for i in range(2000, 2030)]
    made += [(i, f"{menu}\nOnly {i} is new here", "en", "b") for i in range(3000, 3005)]
    made += [(4000 + i, made[0][1].replace("\n", " é# \n"), "en", "c") for i in range(50)]
    docs = rows.mixed(spark).union(rows.documents(spark, made))
    found = line_quality(docs).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(found) == docs.count()
    for r in found:
        counts = plain_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (r.base_failed and r.kept)
    kept = {r.doc_id: r.kept or r.base_failed for r in found}
    assert all(kept[i] for i in range(1000, 1030)), "a repeated footer does not spoil an article"
    assert not any(kept[i] for i in range(2000, 2030)), "pages of nothing but menu lines go"
    assert all(kept[i] for i in range(3000, 3005)), "frequencies belong to a host"
    assert all(kept[i] for i in range(4000, 4050)), "copies of one text count once"
    assert line_quality(rows.documents(spark, [])).collect() == []


def test_short_menu_lines_are_boilerplate(spark):
    # Made-up menu entries of one to three words; every page has 60 of the 80, so no two texts are alike.
    draw = random.Random(3)
    entries = [" ".join(f"{w}{i}" for w in ("go", "to", "page")[: 1 + i % 3]) for i in range(80)]
    menus = [(i, "\n".join(draw.sample(entries, 60)), "en", "a") for i in range(40)]
    articles = [(100 + i, f"{rows.text(draw, 'en', 12)}\nAll rights reserved.", "en", "a") for i in range(20)]
    found = {r.doc_id: r for r in line_quality(rows.documents(spark, menus + articles)).collect()}
    assert not any(found[i].base_failed or found[i].kept for i in range(40))
    assert all(found[100 + i].removed_words == 3 for i in range(20))
    assert all(found[100 + i].kept or found[100 + i].base_failed for i in range(20))
