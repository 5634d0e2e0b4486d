"""Token ids of whole texts, with a bounded memory of words.

Tokenizers that treat white space as a mere separator give a text the ids of its
words in turn. Words repeat, so remembering theirs saves most of the work. Whether
a tokenizer is of this kind is tried out once; others encode whole texts.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np
from tokenizers import Tokenizer

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
#: Words and word stems remembered in each Python process, and the longest of them.
MOST_WORDS = 500_000
MOST_STEMS = 1_500_000
LONGEST = 64


class _Stems(dict):
    """Ids of single words as the tokenizer gives them, encoded when first asked for."""

    def __init__(self, tokenizer: Tokenizer, kind: np.dtype):
        super().__init__()
        self.tokenizer, self.kind = tokenizer, kind

    def __missing__(self, word: str) -> bytes:
        found = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, self.kind).tobytes()
        if len(word) <= LONGEST:
            if len(self) >= MOST_STEMS:
                self.clear()
            self[word] = found
        return found


class _Words(dict):
    """Ids of words as written; plain ones share the ids of their lower-case stem."""

    def __init__(self, stems: _Stems):
        super().__init__()
        self.stems = stems

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(".,")
        if stem.isascii() and stem.isalpha():
            found = self.stems[stem.lower()]
            if len(stem) < len(word):
                found += self.stems[word[len(stem):]]
        else:
            found = self.stems[word] if word else b""
        if len(word) <= LONGEST:
            if len(self) >= MOST_WORDS:
                self.clear()
            self[word] = found
        return found


class Encoder:
    """Encodes texts to little-endian ids of ``kind``, each text ending in ``END_ID``."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.words = _Words(_Stems(self.tokenizer, self.kind))
        self.end = np.array([END_ID], self.kind).tobytes()
        probe = "Ab, cd.  The the\nEfg's 12\tA-b, ... É"
        self.by_word = self._by_word(probe) == self._whole(probe)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def _by_word(self, text: str) -> bytes:
        for blank in "\n\t\r":
            text = text.replace(blank, " ")
        return b"".join(map(self.words.__getitem__, text.split(" ")))

    def __call__(self, text: str | None) -> bytes:
        return (self._by_word(text or "") if self.by_word else self._whole(text or "")) + self.end


@cache
def encoder(path: str | None = None) -> Encoder:
    """The process's encoder for a tokenizer file, by default that in TOKENIZER_DIR."""
    return Encoder(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
