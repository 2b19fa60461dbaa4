"""Small corpora made up for the tests."""

import random

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, score STRING, size STRING, spans STRING"
VOCABULARY = {
    "en": "the house and river with stone that was green under morning light when people walked home".split(),
    "de": "das haus und der fluss mit stein wurde grün unter morgenlicht während leute nach hause gingen".split(),
}


def prose(seed: int, words: int, lang: str = "en") -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(VOCABULARY[lang]) + draw.choice(["", "", "", str(draw.randrange(90))]) for _ in range(words))


def odd_rows():
    """NULLs in every column, empty and long texts, repeated rows, and extra columns whose names operators use too."""
    extra = ("kept", "as", "given")
    long = prose(1, 30_000)
    rows = [(k, prose(k, 40 + k), "en", "a", 1, *extra) for k in range(12)]
    rows += [(k, prose(k, 40 + k, "de"), "de", None, 1, *extra) for k in range(12, 20)]
    rows += [rows[3], rows[3], (20, rows[5][1], "en", "b", 1, *extra), (21, rows[5][1].upper() + " end", "en", "b", 1, *extra)]
    rows += [(30, None, "en", "b", None, None, None, None), (31, "", None, "c", 0, *extra), (32, " \n\t ", "en", None, 3, *extra), (33, "42 !!", "en", "b", 5, *extra)]
    rows += [(None, "no id here but some words", None, None, None, *extra), (40, long, "en", "a", len(long), *extra), (41, "é" * 5000, "de", "a", 5000, *extra)]
    return rows


def odd_documents(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
