"""The filter audit against plain counting, on texts made up for the test."""

import re
from itertools import permutations

import numpy as np
import pytest

from kestrel.llm import filter_audit as audit

WORDS = " ".join(f"w{i}" for i in range(120))
ROWS = [
    (5, WORDS, "en"), (3, WORDS, "en"), (9, WORDS, None), (1, None, ""), (2, "", "de"), (4, "A B #", "de"),
    (6, "same " * 150, "en"), (7, "same " * 150 + "$", "en"), (8, " \x1f \x0b\x0ctwo\x1ctwo two\r", "en"), (10, "CAPS " * 99 + "caps", "de"),
    (11, f"{WORDS}\n{WORDS}", "en"), (12, "x" * 50_000, "de"), (13, "É é\tÉ", "de"), (None, "A B #", "de"),
]
LABELS = [(3, 1, 0), (5, 1, 1), (5, 0, None), (6, 0, 1), (9, None, 1), (None, 1, 1), (77, 1, 1), (4, 1, None)]


def plain_flags(rows):
    """(doc_id, part, failed letters) of every row by the definitions."""
    for doc, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        earlier = any((t or "") == text and d is not None and (doc is None or d < doc) for d, t, _ in rows)
        fails = [len(words) < 100, 100 * len(set(words)) < 80 * len(words),
                 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), bool(re.search("[#$%&*|]", text)), earlier]
        yield doc, lang or "", {letter for letter, failed in zip("ABCDE", fails) if failed}


def plain_audit(rows, labels):
    good = {d for d, quality, _ in labels if quality == 1 and d is not None}
    toxic = {d for d, _, bad in labels if bad == 1 and d is not None}
    flags = list(plain_flags(rows))
    out, turns = {}, {}
    for part in {p for _, p, _ in flags}:
        mine = [(d, f) for d, p, f in flags if p == part]
        for order in permutations("ABCDE"):
            for step, own in enumerate(order, 1):
                reached = [(d, f) for d, f in mine if not f & set(order[:step - 1])]
                removed = [d for d, f in reached if own in f]
                turns[part, own] = turns.get((part, own), 0) + len(removed)
                out[part, "".join(order), step] = [
                    len(reached) - len(removed), len(removed), sum(own in f for _, f in mine) - len(removed),
                    sum(f == {own} for _, f in mine), len(good & set(removed)), len(toxic & set(removed))]
    return {(part, order, step): (*counts, turns[part, order[step - 1]]) for (part, order, step), counts in out.items()}


@pytest.fixture(scope="module")
def docs(spark):
    # ``shard`` and ``word`` are also names of the matrix's own columns.
    return spark.createDataFrame([(*row, "x", 1) for row in ROWS], "doc_id long, text string, lang string, shard string, word int")


def run(docs, labels):
    found = audit.audit_orders(audit.failure_counts(audit.failed_filters(docs), labels))
    return {tuple(row[:3]): tuple(row[3:]) for row in found.collect()}


def test_every_order_equals_plain_counting(spark, docs):
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    assert run(docs, labels) == plain_audit(ROWS, LABELS)


def test_matrix_holds_every_text(docs, monkeypatch):
    monkeypatch.setattr(audit, "SHARD_BYTES", 500)
    texts = docs.selectExpr("struct(doc_id, word) as key", "text")
    matrix, dictionary = audit.term_matrix(texts)
    word = {row.term: row.word for row in dictionary.collect()}
    assert len(set(word.values())) == len(word) == dictionary.count()
    found = []
    for shard in matrix.collect():
        terms, counts = np.frombuffer(shard.terms, "<i8"), np.frombuffer(shard.counts, "<i4")
        for key, start, end in zip(shard["keys"], shard.starts, shard.starts[1:]):
            row = {word[t]: n for t, n in zip(terms[start:end], counts[start:end])}
            found.append((key.doc_id or 0, sorted(row.items())))
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text, _ in ROWS]
    assert sorted(found) == sorted((d or 0, sorted((w, t.count(w)) for w in set(t))) for (d, _, _), t in zip(ROWS, split))
    assert {r.key.doc_id: (r.words, r.distinct_words) for r in audit.row_totals(matrix).collect()} == {
        d: (len(t), len(set(t))) for (d, _, _), t in zip(ROWS, split)}


def test_repeated_rows_and_empty_tables(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = run(docs.union(docs), none)
    # Of two equal rows one is the original.
    assert sum(n[0] for (_, order, step), n in found.items() if order == "EABCD" and step == 1) == len(
        {text or "" for _, text, _ in ROWS})
    assert run(docs.limit(0), none) == {}
