"""Token files: what is written comes back whole, document by document and by key."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from kestrel.llm import token_files
from kestrel.llm.tokens import TOKENIZER_FILE

END = 2


@pytest.fixture(scope="module")
def plain():
    """A text's ids as the tokenizers library gives them, with the end id."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]


def test_documents_come_back_in_order_and_by_id(spark, tmp_out, plain):
    texts = {7: "Some words, and more.", 3: None, -4: "", 900: "naïve café   x\ty\n" * 50, 12: "word " * 20_000,
             **{i: f"Document number {i}." for i in range(1000, 1200)}}
    docs = spark.createDataFrame([*texts.items(), (None, "No id.")], "doc_id long, text string").repartition(5)
    token_files.write_token_files(docs, tmp_out)

    start, wanted = 0, []
    for doc_id, text in [(None, "No id."), *sorted(texts.items())]:
        ids = plain(text)
        wanted.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    rows = token_files.read_token_files(spark, tmp_out).collect()
    assert [(r.doc_id, r.start, r.n_tokens, bytes(r.ids)) for r in sorted(rows, key=lambda r: r.start)] == wanted

    files = token_files.TokenFiles(tmp_out)
    for doc_id, text in [(None, "No id."), *texts.items()]:
        assert files.ids(doc_id).tolist() == plain(text)
    assert all(files.ids(i) is None for i in (-5, 4, 950, 5000)) and files.ids(7, repeat=1) is None


def test_lookup_over_several_shards(spark, tmp_out, plain):
    # Small tables end up in one shard unless Spark is told to keep its partitions.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        docs = spark.createDataFrame([(i // 2, f"Text {i}") for i in range(400)], "doc_id long, text string")
        token_files.write_token_files(docs, tmp_out)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = token_files.TokenFiles(tmp_out)
    assert len(files.shards) > 1
    for doc_id in range(200):
        both = [files.ids(doc_id, repeat).tolist() for repeat in (0, 1)]
        assert sorted(both) == sorted([plain(f"Text {2 * doc_id}"), plain(f"Text {2 * doc_id + 1}")])


def test_empty_table(spark, tmp_out):
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), tmp_out)
    assert token_files.read_token_files(spark, tmp_out).count() == 0
    assert token_files.TokenFiles(tmp_out).ids(1) is None


def test_digest_of_a_table(spark, tmp_out, plain):
    texts = ["One text.", None, "Another\ntext"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_out}/documents.parquet")
    rows = token_files.document_token_files(spark, tmp_out).collect()
    assert {r.doc_id: r.ids_crc32 for r in rows} == {
        i: zlib.crc32(np.array(plain(text), "<u4").tobytes()) for i, text in enumerate(texts)}
