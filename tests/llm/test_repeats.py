import hashlib
import random

import numpy as np
import pytest

from basketlab.llm.repeats import find_repeats, repeat_report, runs_of


def every_run(words, least=12):
    """All runs, from comparing the words with themselves at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if i > start and length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            i += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def numbered(words):
    seen = {}
    return np.array([seen.setdefault(w, len(seen)) for w in words], np.int64)


@pytest.mark.parametrize("seed", range(8))
def test_runs_equal_a_search_at_every_distance(seed):
    rng = random.Random(seed)
    for _ in range(120):
        words = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randrange(90))]
        for _ in range(rng.randrange(3)):
            piece = [rng.randrange(4) for _ in range(rng.randrange(1, 12))]
            at = rng.randrange(len(words) + 1)
            words[at:at] = (piece * 9)[: rng.randrange(len(piece), 9 * len(piece) + 1)]
        assert runs_of(numbered(words)) == every_run(words)


def test_one_word_repeated_very_often():
    assert runs_of(np.zeros(200_000, np.int64)) == [(0, 200_000, 1)]


def test_texts_and_odd_rows(spark):
    line = "buy one get one free today"
    docs = spark.createDataFrame(
        [
            (1, f"Start\t{line} {line}\n{line} end", "x"),
            (2, None, "x"),
            (3, " \n ", "x"),
            (None, "a b " * 12, "x"),
            (4, "a few plain words", "x"),
            (4, "a few plain words", "x"),
        ],
        "doc_id BIGINT, text STRING, runs STRING",
    )
    rows = {r.doc_id: r for r in find_repeats(docs).collect()}
    assert [tuple(r) for r in rows[1].runs] == [(1, 18, 6)]
    assert rows[1].collapsed == f"Start {line} end"
    assert (rows[2].n_words, rows[2].runs, rows[2].collapsed) == (0, [], "")
    assert rows[3].collapsed == ""
    assert rows[None].collapsed == "a b"  # only ASCII white space divides words

    report = {r.doc_id: r for r in repeat_report(docs).collect()}
    assert repeat_report(docs).where("doc_id = 4").count() == 2
    assert tuple(report[1])[1:6] == (1, 1, 18, 6, 3000)
    assert report[1].runs_sha256 == hashlib.sha256(b"1,18,6\n").hexdigest()
    assert tuple(report[4])[1:6] == (0, None, None, None, None)
    assert report[4].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert report[4].collapsed_sha256 == hashlib.sha256(b"a few plain words").hexdigest()
    assert repeat_report(docs.limit(0)).count() == 0
