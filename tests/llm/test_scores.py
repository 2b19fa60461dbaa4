"""Learned operators: held-out accuracy, and defined results for odd rows."""

import math
import random
import re
from collections import Counter

import pytest
from corpus import no_documents, odd_documents, odd_rows, prose
from pyspark.sql import functions as F

from basketlab.llm import language, language_model, quality, toxicity

# Insults made up for the test; they mark a text as toxic.
INSULTS = ("zonkhead", "gruntling", "snivelworm")


def labelled(spark, n, spoil):
    rows = []
    for k in range(n):
        bad = k % 4 == 0
        text = prose(k, 60)
        rows.append((spoil(text, k) if bad else text, int(bad)))
    return spark.createDataFrame(rows, "text STRING, label INT").repartition(3)


def insult(text, seed):
    draw, words = random.Random(seed), text.split()
    for _ in range(3):
        words.insert(draw.randrange(len(words)), draw.choice(INSULTS))
    return " ".join(words)


def test_maximal_segments_equal_definition():
    import numpy as np

    def slow(scores, shift=0):
        best = max(((sum(scores[i:j]), i - j, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0, 0, 0, 0))
        if best[0] <= 0:
            return []
        _, _, i, j = max((s, n, -i, j) for s, n, i, j in [(sum(scores[i:j]), i - j, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)])
        i = -i
        return slow(scores[:i], shift) + [(i + shift, j + shift)] + slow(scores[j:], shift + j)

    draw = random.Random(4)
    for _ in range(200):
        scores = [draw.choice([-1, 1]) * (draw.random() + 0.01) for _ in range(draw.randrange(12))]
        assert [s[:2] for s in toxicity.maximal_segments(np.array(scores))] == slow(scores)


def test_toxicity(spark):
    model = toxicity.fit(labelled(spark, 300, insult))
    texts = [(k, insult(prose(k, 80), k) if k % 2 else prose(k, 80)) for k in range(1000, 1060)]
    rows = toxicity.score_texts(spark.createDataFrame(texts, "doc_id BIGINT, text STRING"), model).collect()
    assert sum((r.score >= 0.7) == bool(r.doc_id % 2) for r in rows) >= 57
    odd = toxicity.score_texts(odd_documents(spark), model).collect()
    assert len(odd) == len(odd_rows()) and all(0 <= r.score < 0.7 for r in odd)
    kept = toxicity.drop_toxic(odd_documents(spark), model)
    assert kept.columns == odd_documents(spark).columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, odd_documents(spark).collect()))
    assert toxicity.score_texts(no_documents(spark), model).count() == 0
    unlearned = toxicity.fit(labelled(spark, 5, insult).limit(0))
    assert all(0 <= r.score < 0.7 for r in toxicity.score_texts(odd_documents(spark), unlearned).collect())


def test_quality(spark):
    model = quality.fit(labelled(spark, 300, lambda text, k: text.replace(" ", " | ")))
    texts = [(k, prose(k, 80).replace(" ", " | " if k % 2 else " ")) for k in range(1000, 1060)]
    rows = quality.score_texts(spark.createDataFrame(texts, "doc_id BIGINT, text STRING"), model).collect()
    assert sum((r.score >= 0.5) == bool(r.doc_id % 2) for r in rows) >= 57  # label 1 marks the lists here
    odd = quality.score_texts(odd_documents(spark), model).collect()
    assert len(odd) == len(odd_rows()) and all(0 <= r.score <= 1 for r in odd)
    assert quality.fit(labelled(spark, 5, insult).limit(0)) is None
    assert {r.score for r in quality.score_texts(odd_documents(spark), None).collect()} == {0.5}


def test_languages(spark):
    texts = [(k, prose(k, 30, "de" if k % 2 else "en"), "de" if k % 2 else "en") for k in range(300)]
    docs = spark.createDataFrame(texts, "doc_id BIGINT, text STRING, lang STRING").repartition(3)
    model = language.fit(docs, F.col("doc_id") < 200)
    rows = language.label_languages(docs.where("doc_id >= 200"), model).collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 98
    odd = {r.doc_id: r for r in language.label_languages(odd_documents(spark), model).collect()}
    assert [odd[k].lang_pred for k in (30, 31, 32, 33)] == ["und"] * 4 and odd[0].lang_pred == "en"
    assert language.fit(no_documents(spark), F.lit(True)) is None
    assert {r.lang_pred for r in language.label_languages(odd_documents(spark), None).collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    texts = [(k, prose(k, 30, "de" if k % 100 == 0 else "en"), "de" if k % 100 == 0 else "en") for k in range(4000)]
    model = language.fit(spark.createDataFrame(texts, "doc_id BIGINT, text STRING, lang STRING"), F.lit(True), limit=60)
    unseen = spark.createDataFrame([(k, prose(k, 30, "de" if k % 2 else "en")) for k in range(5000, 5100)], "doc_id BIGINT, text STRING")
    rows = language.label_languages(unseen, model).collect()
    assert sum(r.lang_pred == ("de" if r.doc_id % 2 else "en") for r in rows) >= 98


@pytest.mark.parametrize("frequent", [3, 1 << 17])
def test_language_model(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "HEAD_WORDS", frequent)
    rows = [r[:2] for r in odd_rows() if r[0] is not None] + [(100 + k, prose(k, 100)) for k in range(100, 400)]
    scored = language_model.score_documents(spark.createDataFrame(rows, "doc_id BIGINT, text STRING").repartition(3), F.col("doc_id") % 5 != 1).collect()
    tokens = lambda text: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]
    counts = Counter(t for i, text in rows if i % 5 != 1 for t in tokens(text))
    total = sum(counts.values())
    texts = dict(rows)
    assert len(scored) == len(rows)
    for r in scored:
        words = tokens(texts[r.doc_id])
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score <= 0
    held_out = [r for r in scored if r.doc_id % 5 == 1 and r.doc_id >= 200]
    assert sum(r.score for r in held_out) > 1.3 * sum(r.base_score for r in held_out)
    assert language_model.score_documents(no_documents(spark), F.lit(True)).count() == 0


def test_letter_counts_and_weights_use_every_text(spark, monkeypatch):
    rows = [(k, prose(k, 30)) for k in range(700)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").repartition(3)
    seen = []
    for name in ("mixture_weights", "word_weight", "repeat_weights"):
        learn = getattr(language_model, name)
        monkeypatch.setattr(language_model, name, lambda evidence, *rest, learn=learn: seen.extend([evidence, learn(evidence, *rest)]) or seen[-1])
    scored = {r.doc_id: r.score for r in language_model.score_documents(docs, F.col("doc_id") < 600).collect()}
    runs_held_out, weights, words_held_out, weight, _, repeats = seen
    apart = {r.doc_id for r in docs.where(F.pmod(F.xxhash64("doc_id", F.lit(43)), F.lit(language_model.HELD_OUT_SHARE)) == 0).collect()}
    words = {k: [*text.lower().split(), "\n"] for k, text in rows}
    runs = lambda word: [(b"\xff" * 5 + word.encode() + b" ")[i : i + 6] for i in range(len(word.encode()) + 1)]
    held_out = [w for k in apart if k < 600 for w in words[k]]
    assert words_held_out.agg(F.sum("held_out")).first()[0] == len(held_out) > 0
    assert runs_held_out.agg(F.sum("held_out")).first()[0] == sum(len(runs(w)) for w in held_out)
    frequency = Counter(w for k in range(600) for w in words[k])
    counts, followed = Counter(), Counter()
    for word, n in frequency.items():
        for run in runs(word):
            counts.update({run[i:]: n for i in range(6)})
            followed.update({run[i:5]: n for i in range(6)})
    for k in (0, 300, 650, 699):
        total = 0
        for place, word in enumerate(words[k]):
            spelling = 1
            for run in runs(word):
                estimates = [counts[run[i:]] / max(followed[run[i:5]], 1) for i in range(5, -1, -1)] + [1 / 256]
                bucket = min(int(math.log2(followed[run[:5]] + 1)), 15) * 16 + min(int(math.log2(followed[run[1:5]] + 1)), 15)
                spelling *= sum(w * e for w, e in zip(weights[:, bucket], estimates))
            chance = weight * frequency[word] / frequency.total() + (1 - weight) * spelling
            repeat = repeats[int(math.log2(place + 1))]
            total += math.log10((1 - repeat) * chance + repeat * words[k][:place].count(word) / max(place, 1))
        assert math.isclose(scored[k], total, rel_tol=1e-6)
