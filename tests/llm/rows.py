"""Small document tables that the tests build; all texts are made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, row string, features string, size string"

WORDS = {
    "en": "the house stands near a small river and children play there when summer days are long with their old friends".split(),
    "de": "das haus steht neben einem kleinen fluss und die kinder spielen dort wenn sommertage lang sind mit ihren freunden".split(),
    "fr": "la maison se trouve près de une petite rivière où les enfants jouent quand les jours sont longs avec leurs amis".split(),
}


def sentence(draw: random.Random, lang: str, n: int) -> str:
    return " ".join(draw.choice(WORDS[lang]) for _ in range(n)).capitalize() + "."


def text(draw: random.Random, lang: str, lines: int = 8) -> str:
    return "\n".join(sentence(draw, lang, draw.randint(6, 14)) for _ in range(lines))


def documents(spark, rows):
    """Documents of (doc_id, text, lang, source), with further columns whose names operators also use inside."""
    return spark.createDataFrame([(*r, len(r[1] or ""), 9.0, "r", "f", "s") for r in rows], SCHEMA)


def mixed(spark, n: int = 60, seed: int = 1):
    """Ordinary documents in three languages with null, empty, word-less, very long and repeated rows."""
    draw = random.Random(seed)
    rows = [(i, text(draw, lang := draw.choice(list(WORDS))), lang, f"host{i % 3}") for i in range(n)]
    rows += [(n, None, None, None), (n + 1, "", "en", "host1"), (n + 2, " \n\t ", None, "host1"), (n + 3, "?! 12 …", "de", None)]
    rows += [(n + 4, text(draw, "en", 4000), "en", "host0"), rows[0], rows[0]]
    return documents(spark, rows)
