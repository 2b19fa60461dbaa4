import hashlib
import random

import pytest

from basketlab.llm.vector_codes import code_report

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT, code STRING, x INT"


def plain_codes(vectors, parts=4, size=256, rounds=4):
    """The same codes from loops over whole numbers."""
    whole = {k: [int(1024 * x // 1) for x in v] for k, v, _ in vectors}
    width = len(next(iter(whole.values()))) // parts
    cut = {k: [v[p * width : (p + 1) * width] for p in range(parts)] for k, v in whole.items()}
    books = [[cut[k][p] for k in sorted(cut)[:size]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for v in cut.values():
                members.setdefault(nearest(v[p], book)[1], []).append(v[p])
            for i, found in members.items():
                book[i] = [sum(column) // len(found) for column in zip(*found)]
    best = {k: [nearest(v[p], books[p]) for p in range(parts)] for k, v in cut.items()}
    by_label = {}
    for k, _, label in vectors:
        by_label[label] = by_label.get(label, 0) + sum(d for d, _ in best[k])
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return sorted(
        (k, "".join(f"{i:02x}" for _, i in best[k]), sum(d for d, _ in best[k]), by_label[label], digest) for k, _, label in vectors
    )


@pytest.mark.parametrize("count,spread", [(40, 1.0), (700, 1.0), (400, 300_000.0)])
def test_codes_equal_plain_loops(spark, count, spread):
    rng = random.Random(count)
    # Multiples of 1/4096 are exact as 32-bit floats at both scales.
    number = lambda: rng.randrange(-4096, 4096) / 4096 if spread == 1.0 else float(rng.randrange(-24_000, 24_000))
    vectors = [(k * 3, [number() for _ in range(8)], rng.choice([None, 1, 2])) for k in range(count)]
    vectors += [(10_000 + k, vectors[5][1], 2) for k in range(count // 3)]  # one vector on a quarter of all rows
    docs = spark.createDataFrame([(*v, "given", 1) for v in vectors], SCHEMA).repartition(5)
    assert sorted(tuple(r) for r in code_report(docs).collect()) == plain_codes(vectors)


def test_unusable_vectors_are_left_out(spark):
    good = [0.5] * 8
    rows = [
        (1, good, 1), (1, good, 1), (None, good, None), (2, None, 1), (3, [], 1), (4, good[:7] + [None], 1),
        (5, good[:7] + [float("nan")], 1), (6, good[:7] + [float("-inf")], 1), (7, good[:5], 1), (8, [1e30] * 8, 1),
    ]
    result = code_report(spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)).collect()
    assert sorted(str(r.vec_id) for r in result) == ["1", "1", "8", "None"]
    assert {r.error for r in result} == {0}
    empty = code_report(spark.createDataFrame([], SCHEMA))
    assert empty.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"] and empty.count() == 0
