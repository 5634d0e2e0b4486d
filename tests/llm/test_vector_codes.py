"""Vector codes against plain integer arithmetic, on vectors made up for the test."""

import hashlib
import math

import numpy as np
import pytest

from kestrel.llm import vector_codes as codes


def plain_codes(rows, parts=4, entries=256, rounds=4):
    """{id: (codes, error)} and codebooks by the definition, in Python's own integers."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    cut = {i: [tuple(v[p * width:(p + 1) * width]) for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), at) for at, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for vector in cut.values():
                groups.setdefault(nearest(vector[p], books[p])[1], []).append(vector[p])
            books[p] = [tuple(sum(x) // len(groups[at]) for x in zip(*groups[at])) if at in groups else entry
                        for at, entry in enumerate(books[p])]
    found = {i: [nearest(vector[p], books[p]) for p in range(parts)] for i, vector in cut.items()}
    return {i: ([at for _, at in f], sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(3)
    vectors = draw.normal(0, 0.2, (700, 8)).round(2)
    vectors[::3] = vectors[0]  # a third of all are equal
    vectors[1::5] = vectors[1::5].round(1)  # many equally near entries
    out = [(int(i), v.tolist(), int(i) % 7 or None) for i, v in zip(draw.permutation(700), vectors)]
    return [*out, (900, None, 1), (-5, [0.1] * 7 + [None], 1), (-6, [0.1] * 7 + [math.nan], 1), (-7, [math.inf] * 8, None)]


SCHEMA = "vec_id long, embedding array<double>, label int, numbers string"


def test_codes_equal_plain_arithmetic(spark, rows):
    vectors = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    coded, books = codes.compress(vectors)
    found = {r.vec_id: (r.codes, r.error) for r in coded.collect()}
    right, right_books = plain_codes([row[:2] for row in rows])
    assert books.tolist() == [[list(entry) for entry in book] for book in right_books]
    assert found == right
    total = {r.label: r.label_error for r in codes.with_group_error(coded).collect()}
    labels = {i: label for i, _, label in rows}
    assert total == {x: sum(e for i, (_, e) in right.items() if labels[i] == x) for x in {labels[i] for i in right}}


def test_tree_finds_the_first_nearest_point():
    draw = np.random.default_rng(4)
    for kind in (np.float64, object):
        points = draw.integers(-6, 6, (200, 3)).astype(kind)
        queries = draw.integers(-9, 9, (500, 3)).astype(kind)
        index, best = codes.NearestEntry(points)(queries)
        away = codes.squared(queries, points)
        assert (index == away.argmin(1)).all() and (best == away.min(1)).all()


def test_large_components_few_rows_and_other_lengths(spark):
    rows = [(2, [3e6, -1.0, 0.5, 7.0], None), (2, [3e6, -1.0, 0.5, 7.0], None), (1, [0.0] * 4, 3), (3, [1.0] * 6, 3), (4, [], 3)]
    coded, books = codes.compress(spark.createDataFrame([(*row, "x") for row in rows], SCHEMA))
    found = sorted((r.vec_id, r.codes, r.error) for r in coded.collect())
    # Of the repeated first vectors the lower entry counts; vectors of another length have no code.
    assert found == [(1, [0] * 4, 0), (2, [1] * 4, 0), (2, [1] * 4, 0), (3, None, None), (4, None, None)]
    assert books.shape == (4, 3, 1)
    nothing, books = codes.compress(spark.createDataFrame([], SCHEMA))
    assert nothing.count() == 0 and books.size == 0


def test_digests_of_a_table(spark, rows, tmp_out):
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").write.parquet(f"{tmp_out}/embeddings.parquet")
    right, books = plain_codes([row[:2] for row in rows])
    found = codes.embedding_codes(spark, tmp_out).collect()
    assert {r.vec_id: r.code for r in found} == {i: bytes(c).hex() for i, (c, _) in right.items()}
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    assert {r.codebooks_sha256 for r in found} == {hashlib.sha256(text.encode()).hexdigest()}
