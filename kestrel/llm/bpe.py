"""Byte-pair encoding and decoding of whole texts by dynamic programming over prefixes.

The ids of a word's prefix always end in the same token, whatever follows. So one pass
over a word is enough: an automaton names all tokens that end at a place, and the one
that belongs there is that which fits the last token of the prefix before it. Two
tokens fit if encoding them together gives the two. Following the last tokens back
from the word's end gives its ids, in time proportional to its length.

The tokenizer's file names the vocabulary, the merges and how texts are normalized and
split. Its special tokens are recognized in texts. Words repeat, so the ids of recent
ones are remembered. Null texts are encoded as empty ones. Extra columns are left out.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cache
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kestrel.session import table

TOKENIZER_FILE = "word_bpe_49k.json"
#: Results of one kind remembered in each Python process, and the longest word they are kept of.
MOST_KNOWN = 1_000_000
LONGEST = 64
#: Texts that are encoded at once.
BATCH_TEXTS = 256
#: Characters that end a word are told apart from others by this distance.
WORD_END = 0x1000


class _Known(dict):
    """Results of ``work`` by its argument, worked out when first asked for."""

    def __init__(self, work: Callable):
        super().__init__()
        self.work = work

    def __missing__(self, asked):
        found = self.work(asked)
        if not isinstance(asked, str) or len(asked) <= LONGEST:
            if len(self) >= MOST_KNOWN:
                self.clear()
            self[asked] = found
        return found


class PrefixEncoder:
    """Encodes and decodes texts as the tokenizer file at ``path`` says.

    Every byte needs a token and every token one merge, as in vocabularies that were
    trained; white space must part words. Other files raise a ValueError.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            told = json.load(file)
        self.tokenizer = Tokenizer.from_file(path)
        self.suffix = told["model"].get("end_of_word_suffix") or ""
        vocabulary = told["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in told["added_tokens"]}
        if any(t[k] for t in told["added_tokens"] for k in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError("special tokens that depend on their surroundings are not supported")
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        names = {i: name for name, i in [*vocabulary.items(), *self.special.items()]}
        self.names = np.array([names.get(i, "") for i in range(max(names) + 1)], object)

        self.rank, self.halves, self.merged = {}, {}, {}
        for rank, merge in enumerate(told["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, token = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            if token in self.halves:
                raise ValueError(f"two merges give the token {left + right!r}")
            self.rank[token], self.halves[token], self.merged[pair] = rank, pair, rank
        #: Whether encoding two tokens' text gives just these two.
        self.fit = _Known(lambda pair: self._fit(*pair))
        self.pieces, self.words = _Known(self._piece), _Known(self._word)
        self.automaton = ahocorasick.Automaton()
        for name, token in vocabulary.items():
            if token not in self.halves or self._fit(*self.halves[token], apart=False):
                key = self._key(name)
                self.automaton.add_word(key, (token, len(key)))
        self.automaton.make_automaton()
        split = self.tokenizer.pre_tokenizer
        if split is None or [piece for piece, _ in split.pre_tokenize_str("one two.,")] != ["one", "two", ".,"]:
            raise ValueError("white space must part words and belong to none, and letters must stay together, without marks")

    def _key(self, name: str) -> str:
        """A token's or word's characters, the last of a word moved to a range of its own."""
        if self.suffix and name.endswith(self.suffix) and name != self.suffix:
            name = name[:-len(self.suffix)]
            return name[:-1] + chr(ord(name[-1]) + WORD_END)
        return name

    def _fit(self, left: int, right: int, apart: bool = True) -> bool:
        """Whether no merge across their border comes before both tokens are whole.

        Goes back through the pieces that met at the border, the latest first. With
        ``apart`` the whole tokens mustn't merge either.
        """
        left_used = right_used = inf
        while True:
            across = self.merged.get((left, right), inf)
            # Of equal merges the leftmost comes first.
            if apart and across < left_used and across <= right_used:
                return False
            apart = True
            if self.rank.get(left, -1) > self.rank.get(right, -1):
                left_used, left = self.rank[left], self.halves[left][1]
            elif right in self.halves:
                right_used, right = self.rank[right], self.halves[right][0]
            else:
                return True

    def last_tokens(self, word: str) -> tuple[list[int], list[int]]:
        """The last token of each prefix of ``word`` (a key), and where that token starts."""
        last, start, fit = [-1] * len(word), [0] * len(word), self.fit
        for end, (token, size) in self.automaton.iter(word):
            if last[end] < 0:
                before = end - size
                if before < 0 or last[before] >= 0 and fit[last[before], token]:
                    last[end], start[end] = token, before + 1
        return last, start

    def _piece(self, piece: str) -> bytes:
        last, start = self.last_tokens(self._key(piece + self.suffix))
        if -1 in last:
            raise ValueError(f"no token for a byte of {piece!r}")
        ids, at = [], len(last)
        while at:
            ids.append(last[at - 1])
            at = start[at - 1]
        return array("i", ids[::-1]).tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of normalized text without white space, as 32-bit numbers."""
        letters = word.rstrip(".,")
        if letters.isascii() and letters.isalpha():
            return self.pieces[letters] + (self.pieces[word[len(letters):]] if len(letters) < len(word) else b"")
        return b"".join([self.pieces[piece] for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(word)])

    def _plain(self, text: str) -> bytes:
        """Ids of text without special tokens."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        for blank in "\t\n\r":
            text = text.replace(blank, " ")
        return b"".join(map(self.words.__getitem__, text.split(" ")))

    def encode(self, text: str | None) -> np.ndarray:
        text = text or ""
        if not any(map(text.__contains__, self.special)):
            return np.frombuffer(self._plain(text), np.int32)
        # Every other part is a special token.
        parts = self.special_pattern.split(text)
        return np.frombuffer(b"".join([array("i", [self.special[part]]).tobytes() if at % 2 else self._plain(part)
                                       for at, part in enumerate(parts)]), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, special tokens included; unknown ids are left out."""
        names = [name for name in self.names[ids[(ids >= 0) & (ids < len(self.names))]].tolist() if name]
        return self.tokenizer.decoder.decode(names) if self.tokenizer.decoder else " ".join(names)


@cache
def prefix_encoder(path: str | None = None) -> PrefixEncoder:
    """The process's encoder for a tokenizer file, by default that in TOKENIZER_DIR."""
    return PrefixEncoder(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def encode_texts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """doc_id, ids and decoded, the text that the ids stand for, of every row of ``docs``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = prefix_encoder(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_TEXTS):
                part = batch.slice(at, BATCH_TEXTS)
                ids = [coder.encode(t) for t in part.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))),
                     pa.array(map(coder.decode, ids), pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>, decoded string")


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's ids, and a digest of what they decode to."""
    return encode_texts(table(spark, data_dir, "documents")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
