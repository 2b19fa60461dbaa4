"""Near copies, fingerprints and benchmark leaks against brute force."""

import hashlib
import random
import re

from corpus import SCHEMA, no_documents, odd_documents, odd_rows, prose
from pyspark.sql import functions as F

from basketlab.llm import benchmark_leaks, fingerprints, near_copies


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def components(rows):
    sets = [(i, shingles(t)) for i, t in rows if i is not None]
    root = {i: i for i, _ in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets:
            for j, b in sets:
                if a and b and root[i] != root[j] and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


def edited(text, edits, seed):
    draw, words = random.Random(seed), text.split()
    for k in range(edits):
        words[draw.randrange(len(words))] = f"new{seed}x{k}"
    return " ".join(words)


def test_components_equal_brute_force(spark):
    rows = [(k, prose(k, 120)) for k in range(10)]
    rows += [(100 + k, edited(rows[k % 4][1], k % 7, k)) for k in range(90)]
    rows += [(300, rows[2][1]), (301, "just three words"), (302, "Just three  words")]
    found = near_copies.find_near_copies(spark.createDataFrame(rows, "doc_id BIGINT, text STRING").repartition(5)).collect()
    expected = components(rows)
    assert {r.doc_id: r.component_id for r in found} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert len(set(expected.values())) < len(rows) / 2


def test_odd_rows(spark):
    docs = odd_documents(spark)
    found = near_copies.find_near_copies(docs).collect()
    assert len(found) == len(odd_rows())
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == components([r[:2] for r in odd_rows()])
    assert [r.component_id for r in found if r.doc_id is None] == [None]
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert sorted(r.doc_id for r in rows if r.doc_id is not None) == sorted(set(components([r[:2] for r in odd_rows()]).values()))
    assert near_copies.find_near_copies(no_documents(spark)).count() == 0


def test_edited_texts_and_pairs(spark):
    rows = [r[:2] for r in odd_rows() if r[0] is not None]
    rows = list(dict.fromkeys(rows))
    found = {r.doc_id: r for r in fingerprints.edit_report(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()}
    rows.sort()
    for k, (doc_id, text) in enumerate(rows):
        text, after = text or "", rows[(k + 1) % len(rows)][1] or ""
        half = len(text) // 2
        assert found[doc_id].edited_sha256 == hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()
        assert found[doc_id].n_chars == len(text)
        assert 0 <= found[doc_id].near_edited <= 1 and 0 <= found[doc_id].near_next <= 1
    assert found[5].fingerprint == found[20].fingerprint != found[6].fingerprint
    pairs = fingerprints.similar_documents(odd_documents(spark)).collect()
    assert [(p.a, p.b) for p in pairs] == [(5, 21)]  # 20 is a copy of 5
    assert fingerprints.edit_report(no_documents(spark)).count() == 0


def test_short_and_unspaced_benchmark_items_are_found(spark):
    # Questions made up for the test; the first ones share their first word, which is also their commonest.
    items = [f"What is {word} learning" for word in ("machine", "deep", "active", "transfer")]
    items += ["Define entropy", "Photosynthesis", "Name three primes", "水の沸点は何度ですか", "天空为什么是蓝色的", "ทำไมท้องฟ้าเป็นสีฟ้า", "水"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id BIGINT, text STRING")
    texts = [f"{prose(k, 30)} {item}? {prose(50 + k, 30)}" for k, item in enumerate(items)] + ["前置き" + items[7] + "続き", "define the entropy", "name three"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(docs, benchmark).where("edits = 0").collect()}
    assert found == {(k, k) for k in range(len(items))} | {(11, 7), (7, 10), (11, 10)}


def test_edited_benchmark_items_are_found(spark):
    items = [(k, prose(500 + k, 12 + 2 * k)) for k in range(20)] + [(3, prose(503, 18)), (50, None), (51, "too short"), (None, prose(9, 20))]
    benchmark = spark.createDataFrame(items, "item_id BIGINT, text STRING")
    rows, expected = [], set()
    for k, text in items[:20]:
        words = len(text.split())
        for share in (0, 0.1, 0.2):
            rows.append((len(rows), f"{prose(900 + len(rows), 50)} {edited(text, int(words * share), len(rows)).upper()}! {prose(950 + len(rows), 50)}"))
            expected.add((len(rows) - 1, k))
    docs = spark.createDataFrame([(i, t, None, None, None, "x", "y", "z") for i, t in rows], SCHEMA).unionByName(odd_documents(spark).withColumn("doc_id", F.col("doc_id") + 1000))
    found = {(r.doc_id, r.item_id): r for r in benchmark_leaks.find_leaks(docs, benchmark).collect()}
    assert len(expected & set(found)) >= 0.95 * len(expected)
    assert all(doc_id < 1000 for doc_id, _ in found)
    assert all(r.edits <= r.item_words / 4 for r in found.values())
    assert benchmark_leaks.drop_leaks(docs, benchmark).columns == docs.columns
    assert benchmark_leaks.find_leaks(no_documents(spark), benchmark).count() == 0
    assert benchmark_leaks.find_leaks(docs, benchmark.limit(0)).count() == 0
