"""Token ids of texts by a tokenizer that never joins characters across white space."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

CLOSING = "!\"#$%&()*+,-./:;=?@[]^_{}~"


class WordEncoder:
    """Encodes texts word by word and remembers the ids of each word.

    For tokenizers that drop white space and split words from punctuation before they
    merge, so a text's ids are those of its words in order. Ids are kept as the bytes of
    little-endian unsigned 32-bit numbers.

    A worker process keeps its encoder for later tasks, so what it remembers is bounded in
    bytes; beyond that it starts afresh."""

    WORD_BYTES, LETTER_BYTES = 200, 8  # at most, for a word with its ids and their entry
    TEXTS_AT_ONCE = 200

    def __init__(self, tokenizer_file: str, most_bytes: int):
        self.most_bytes = most_bytes
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks fill the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, bytes] = {"": b""}
        self.bytes = 0

    @staticmethod
    @lru_cache(maxsize=1)
    def of(tokenizer_file: str, most_bytes: int) -> WordEncoder:
        """One encoder for each Python worker, kept for the tasks that follow."""
        return WordEncoder(tokenizer_file, most_bytes)

    def encode_words(self, words: list[str]) -> None:
        """Remembers the ids of words of letters alone. Each is one unit to the tokenizer
        and ends with a token that has the end-of-word mark, so they go in one text."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        data, at, ends = ids.tobytes(), 0, 4 * np.flatnonzero(self.closes[ids]) + 4
        if len(ends) != len(words):  # some letter counts as two units: encode each word apart
            return
        for word, end in zip(words, ends.tolist(), strict=True):
            self.known[word] = data[at:end]
            at = end

    def learn(self, words: set[str]) -> None:
        """Adds words. Punctuation that closes a word is encoded apart from it, as the
        tokenizer does itself, so that few different words remain."""
        parts = {}
        for word in words:
            low = word if "Σ" in word else word.lower()  # its small form depends on the place
            stem = low.rstrip(CLOSING)
            parts[word] = (stem, low[len(stem) :]) if stem[-1:].isalnum() else (low, "")
        new = [x for x in {x for pair in parts.values() for x in pair} if x not in self.known]
        if plain := [x for x in new if x.lower().isalpha()]:
            self.encode_words(plain)
        if other := [x for x in new if x not in self.known]:
            for word, found in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False), strict=True):
                self.known[word] = np.array(found.ids, "<u4").tobytes()
        for word, (stem, end) in parts.items():
            self.known[word] = self.known[stem] + self.known[end]
        self.bytes += sum(self.WORD_BYTES * len(own) + self.LETTER_BYTES * sum(map(len, own)) for own in (parts, new))

    def encoded(self, texts: list[str | None]):
        """The ids of each text in turn; none for a null text."""
        for at in range(0, len(texts), self.TEXTS_AT_ONCE):
            if self.bytes > self.most_bytes:
                self.forget()
            split = [t.replace("\n", " ").split(" ") if t else [] for t in texts[at : at + self.TEXTS_AT_ONCE]]
            found = [list(map(self.known.get, words)) for words in split]
            new = {w for words, ids in zip(split, found, strict=True) if None in ids
                   for w, i in zip(words, ids, strict=True) if i is None}
            if new:
                self.learn(new)
            for words, ids in zip(split, found, strict=True):
                yield b"".join(map(self.known.__getitem__, words) if None in ids else ids)
