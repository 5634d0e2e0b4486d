"""Source mixing against a plain water-filling, with documents far larger than the rest."""

import random

import pytest

from kestrel.llm import mixing

SCHEMA = "doc_id long, text string, source string"


def plain_targets(sizes, weights=mixing.WEIGHTS, most=mixing.MAX_REPEATS):
    """Targets by giving out what is left again and again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, left = {}, sum(sizes.values())
    while True:
        open_ = [s for s in names if s not in full]
        shares = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = [s for s in open_ if shares[s] > most * sizes[s]]
        if not over:
            return full | shares
        for s in over:
            full[s] = most * sizes[s]
            left -= full[s]


def test_sources_meet_their_targets_despite_large_documents(spark):
    rng = random.Random(11)
    rows = []
    for source in [None, *"abcdefghijk"]:
        words = [rng.randint(1, 30) for _ in range(150)] + [rng.randint(1500, 4000) for _ in range(rng.randint(1, 3))]
        rows += [(len(rows) + i, "w " * n, source) for i, n in enumerate(words)]
    rows += [(len(rows), None, "a"), (len(rows) + 1, "", "empty")]
    found = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    sizes, taken, targets = {}, {}, {}
    for r in found:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r["size"] * r.copies
        targets[r.source] = r.target
        assert 0 <= r.copies <= 3
    assert targets == pytest.approx(plain_targets(sizes))
    # A large document at the boundary leaves at most what the others can't fill.
    most = {s: max(30, targets[s] * 0.15) for s in targets}
    assert all(abs(taken[s] - targets[s]) <= most[s] for s in targets), {s: (taken[s], targets[s]) for s in targets}


def test_repeated_rows_are_taken_together(spark):
    rows = [(1, "one two three", "a")] * 4 + [(2, "w " * 9, "a"), (3, "w " * 200, "b")]
    found = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len({r.copies for r in found if r.doc_id == 1}) == 1 and len(found) == 6
