"""Token ids of many texts, from a tokenizer file.

Words are far fewer than the places they stand at, so a byte-level BPE tokenizer only
has to see each distinct word once. It never joins a word to the single space after
it, so the ids of a text are those of its first word, then of each further word with
the space before it. Texts with other white space than that between words, or with
a special token's name in them, are given to the tokenizer whole, as are all texts
when the tokenizer is of another kind.
"""

from __future__ import annotations

import json
from functools import cache

import numpy as np
from tokenizers import Tokenizer

_KEPT_WORDS = 1 << 20
_CHUNK_CHARS = 1000


#: White space that the tokenizer may join to a space beside it.
_JOINED = ["  ", " \n", "\n ", *(chr(c) for c in range(0x3001) if chr(c).isspace() and chr(c) not in " \n")]


def plainly_spaced(text: str) -> bool:
    """Whether every space stands between two words and no white space but line ends is used besides."""
    return not (text[0].isspace() or text[-1].isspace() or any(s in text for s in _JOINED))


class TextEncoder:
    """Gives each text's ids as little-endian unsigned 32-bit numbers."""

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(tokenizer_json)
        split = spec.get("pre_tokenizer") or {}
        self.by_word = (
            spec["model"].get("type") == "BPE" and not spec.get("normalizer")
            and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
        )
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        self.words: dict[str, bytes] = {}
        # Byte-level vocabularies write each byte as one character.
        self.token_bytes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, number in self.tokenizer.get_vocab().items():
            self.token_bytes[number] = len(token)

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _learn(self, words: list[str]) -> None:
        """Encode new words, each after a space, many in one string, and cut the ids at the words' ends."""
        chunks, chunk, size = [], [], 0
        for word in words:
            chunk.append(word)
            size += len(word) + 1
            if size >= _CHUNK_CHARS:
                chunks.append(" " + " ".join(chunk))
                chunk, size = [], 0
        if chunk:
            chunks.append(" " + " ".join(chunk))
        ids = b"".join(self._whole(chunks))
        ends = np.cumsum(self.token_bytes[np.frombuffer(ids, "<u4")])
        word_ends = np.cumsum(np.fromiter((len(w.encode()) + 1 for w in words), np.int64, len(words)))
        cuts = (4 * (np.searchsorted(ends, word_ends) + 1)).tolist()
        begin = 0
        for word, end in zip(words, cuts):
            self.words[word] = ids[begin:end]
            begin = end

    def encode(self, texts: list[str]) -> list[bytes]:
        out: list[bytes] = [b""] * len(texts)
        whole, split = [], {}
        for row, text in enumerate(texts):
            if not text:
                continue
            if not self.by_word or not plainly_spaced(text) or any(name in text for name in self.special):
                whole.append(row)
            else:
                split[row] = text.split(" ")
        for row, ids in zip(whole, self._whole([texts[row] for row in whole])):
            out[row] = ids
        if len(self.words) > _KEPT_WORDS:
            self.words.clear()
        known = self.words
        new = {word for words in split.values() for word in words if word not in known}
        if new:
            self._learn(list(new))
        for (row, words), first in zip(split.items(), self._whole([words[0] for words in split.values()])):
            out[row] = first + b"".join(map(known.__getitem__, words[1:]))
        return out


@cache
def text_encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder of a tokenizer; a worker process keeps it, and its words, for later tasks."""
    return TextEncoder(tokenizer_json)
