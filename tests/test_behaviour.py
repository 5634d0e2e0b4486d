"""Kinds of visit: the grouping is as tight as k groups allow and leaves none empty."""

import itertools

import numpy as np
import pytest

from conftest import sf_dir
from kestrel.plans import behaviour


def grouped(rows):
    points = np.log1p(np.array([[r[c] for c in behaviour.COUNTS] for r in rows], float))
    ids = np.array([r["group_id"] for r in rows])
    found = sorted(set(ids.tolist()))
    centres = np.array([points[ids == g].mean(axis=0) for g in found])
    apart = np.linalg.norm(points[:, None] - centres[None], axis=2)
    own = apart[np.arange(len(rows)), np.searchsorted(found, ids)]
    return points, found, apart, own


def test_segments_lie_with_the_nearest_centre(spark):
    rows = behaviour.session_behaviour_groups(spark, sf_dir("sf0.001")).collect()
    assert len({(r["user"], r["segment"]) for r in rows}) == len(rows) > 5
    _, found, apart, own = grouped(rows)
    assert found == [1, 2, 3, 4, 5]
    assert np.allclose(own, [r["distance"] for r in rows])
    assert (apart.min(axis=1) < own - 1e-9).mean() <= 0.01


def profiles(spark, plays):
    """Made-up profiles whose viewers hovered over and played so many titles."""
    rows = [("u", i, ["x"] * h, {str(n): "1" for n in range(p)}) for i, (h, p) in enumerate(plays)]
    df = spark.createDataFrame(rows, "user string, segment long, hover array<string>, played map<string,string>")
    return df.selectExpr("*", *[f"cast(array() as array<string>) {c}" for c in behaviour.COUNTED_LISTS[1:]],
                         *[f"cast(map() as map<string,string>) {c}" for c in behaviour.COUNTED_MAPS[1:]])


def test_close_to_the_best_grouping(spark):
    plays = [(0, 0), (0, 1), (9, 0), (9, 1), (0, 30), (1, 30), (40, 40), (0, 0)]
    rows = behaviour.behaviour_groups(profiles(spark, plays), groups=3).collect()
    points, found, _, own = grouped(rows)
    assert found == [1, 2, 3]
    best = min(
        sum(((points[np.array(ids) == g] - points[np.array(ids) == g].mean(axis=0)) ** 2).sum() for g in range(3))
        for ids in itertools.product(range(3), repeat=len(plays)) if len(set(ids)) == 3)
    assert (own ** 2).sum() <= 1.25 * best + 1e-9


@pytest.mark.parametrize("plays, groups", [([], 0), ([(1, 1)] * 3, 1), ([(1, 1), (2, 0), (1, 1)], 2)])
def test_fewer_points_than_groups(spark, plays, groups):
    rows = behaviour.behaviour_groups(profiles(spark, plays)).collect()
    assert len(rows) == len(plays) and {r["group_id"] for r in rows} == set(range(1, groups + 1))
    assert all(r["distance"] < 1e-9 for r in rows)
