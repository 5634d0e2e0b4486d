"""Prefix encoding against the tokenizers library, on texts made up for the test."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from kestrel.llm import bpe

ODD = [
    None, "", " \n\t", "a" * 5000, "Don't they'll 12345 ÉÀ naïve", "x<|endoftext|>y <|startoftext|>", "</w> a</w> Ġa",
    "\x00\x01 \x1c \u0085a b \x0b c\x0cd é é ́x ΟΔΟΣ. İstanbul ﬁ 日本語 👩‍👩‍👧", "one\r\ntwo", "one\r\ntwo",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))


def test_ids_and_texts_equal_the_library(library):
    coder, draw = bpe.prefix_encoder(), random.Random(1)
    kinds = ["abcdefghijklmnopqrstuvwxyz", "ab", "aeiourstln", "é日本ñ👍́‍", "ABC'.,-<|>/w ", "\0�  \t\r\n\x0b\x0c\x1c"]
    made = ["".join(draw.choice(draw.choice(kinds)) for _ in range(draw.randint(1, 60))) for _ in range(3000)]
    for text in [*ODD, *made]:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert coder.encode(text).tolist() == ids, text
        assert coder.decode(coder.encode(text)) == library.decode(ids, skip_special_tokens=False), text


def test_each_prefix_ends_in_its_own_last_token(library):
    coder = bpe.prefix_encoder()
    word = "internationalisation"
    last, start = coder.last_tokens(word)
    for end in range(len(word)):
        ids, at = [], end + 1
        while at:
            ids.append(last[at - 1])
            at = start[at - 1]
        # Without the mark for its end, a prefix is what an unfinished word would be.
        assert "".join(library.id_to_token(i) for i in reversed(ids)) == word[:end + 1]
        assert all(coder.fit[a, b] for b, a in zip(ids, ids[1:]))


def test_rows_and_digests(spark, library, tmp_out):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)] + [(None, "No id.", "x")],
                                 "doc_id long, text string, ids string")
    docs.write.parquet(f"{tmp_out}/documents.parquet")
    found = {r.doc_id: tuple(r[1:]) for r in bpe.document_token_ids(spark, tmp_out).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for doc, text in [*enumerate(ODD), (None, "No id.")]:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[doc] == (len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False)))
    assert bpe.encode_texts(docs.limit(0)).count() == 0
