"""Word and shingle helpers agree with plain Python on any text."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from basketlab.llm import textbatch as tb


def folded(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="aAbé \n-7", max_size=30), max_size=12), st.integers(1, 40))
def test_words_and_shingles(texts, limit):
    seen = 0
    for piece in tb.slices(pa.array(texts, pa.string()), limit):
        for table, pattern in ((tb.SPACED, r"[^\x20\x09-\x0D]+"), (tb.ALNUM, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")):
            words = tb.words_of(piece, table)
            expected = [re.findall(pattern, folded(t)) for t in texts[piece.first_row : piece.first_row + piece.rows]]
            assert words.counts.tolist() == [len(w) for w in expected]
            flat = [w for ws in expected for w in ws]
            assert len(set(zip(flat, words.hashes.tolist()))) == len(set(flat)) == len(set(words.hashes.tolist()))
            rows, hashes = tb.distinct(*tb.shingles(words))
            sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in expected]
            assert np.bincount(rows, minlength=piece.rows).tolist() == [len(s) for s in sets]
        seen += piece.rows
    assert seen == len(texts)
