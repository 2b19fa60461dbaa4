import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from basketlab.llm.packing import Room, best_fit, pack
from basketlab.llm.tokens import TextEncoder
from tests.llm.corpus import no_documents, odd_documents, odd_rows, prose

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(TOKENIZER, encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_the_tokenizer(name):
    path = os.path.join(os.path.dirname(TOKENIZER), name)
    rng = random.Random(4)
    signs = ["a", "it's", "Word", "12", "é", "日本", "!", "...", " ", " ", " ", " ", "\n", "\t", " ", "\x1c", "　", "🙂", "<|endoftext|>"]
    texts = ["".join(rng.choice(signs[: rng.choice([9, 13, 19])]) for _ in range(rng.randrange(30))) for _ in range(3000)]
    texts += [prose(5, 4000), "", " ", "\n"]
    with open(path, encoding="utf-8") as file:
        encoder = TextEncoder(file.read())
    plain = Tokenizer.from_file(path)
    for at in range(0, len(texts), 500):
        part = texts[at : at + 500]
        expected = [np.array(e.ids, "<u4").tobytes() for e in plain.encode_batch(part, add_special_tokens=False)]
        assert encoder.encode(part) == expected


@pytest.mark.parametrize("room", [Room(100), Room(100, documents=3), Room(100, attention=4000), Room(100, 4, 5000, (1.0, 1.0, 1.0))])
def test_best_fit_keeps_every_limit(room):
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, room.longest() + 1, 600)
    sequence, offset = best_fit(lengths, room)
    tokens, documents, attention = room.capacity()
    for s in np.unique(sequence):
        inside = np.flatnonzero(sequence == s)
        inside = inside[np.argsort(offset[inside])]
        assert offset[inside].tolist() == [0, *np.cumsum(lengths[inside])[:-1].tolist()]
        assert lengths[inside].sum() <= tokens and len(inside) <= documents and (lengths[inside] ** 2).sum() <= attention
    if room == Room(100):
        assert sequence.max() + 1 <= 1.03 * np.ceil(lengths.sum() / 100)


def test_texts_come_back_from_their_sequences(spark, tokenizer_json):
    docs = odd_documents(spark)
    rows = pack(docs, tokenizer_json, 2).collect()
    plain = Tokenizer.from_file(TOKENIZER)
    expected = []
    for doc_id, text, *_ in odd_rows():
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        first = len(ids) % 1024 or 1024
        borders = [0, *range(first, len(ids) + 1, 1024)]
        for piece, (a, b) in enumerate(zip(borders, borders[1:])):
            expected.append((doc_id, piece, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())))
    assert sorted((tuple(r)[:5] for r in rows), key=str) == sorted(expected, key=str)

    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) <= 1 + -(-sum(r.length for r in rows) // 1024)
    assert pack(no_documents(spark), tokenizer_json, 2).count() == 0
