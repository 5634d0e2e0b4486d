"""Monthly retraining against one plain fit per month, on flights made up for the test."""

import numpy as np
import pytest

from kestrel.plans import flights, retraining

from conftest import sf_dir


def plain_metrics(rows, iterations):
    """{(year, month): (train rows, test rows, tp, tn, fp, fn)} by a fit of its own for each month."""
    at = np.array([r.year * 12 + r.month for r in rows])
    x, y = np.array([[r[f] for f in flights.FEATURES] for r in rows]), np.array([r.label for r in rows])
    out = {}
    for month in sorted(set(at))[1:]:
        train, test = at < month, at == month
        mean = x[train].mean(0)
        sd = x[train].std(0, ddof=1) if train.sum() > 1 else np.zeros(x.shape[1])
        scaled = np.where(sd > 0, (x - mean) / np.where(sd > 0, sd, 1), 0)
        w = np.zeros(x.shape[1])
        for t in range(1, iterations + 1):
            chance = 1 / (1 + np.exp(-scaled[train] @ w))
            w -= ((chance - y[train]) @ scaled[train]) / train.sum() / np.sqrt(t)
        late, delayed = 1 / (1 + np.exp(-scaled[test] @ w)) > 0.5, y[test] == 1
        out[(month - 1) // 12, (month - 1) % 12 + 1] = (train.sum(), test.sum(), (late & delayed).sum(), (~late & ~delayed).sum(),
                                                        (late & ~delayed).sum(), (~late & delayed).sum())
    return out


@pytest.fixture(scope="module")
def features(spark):
    rows = flights.flight_feature_table(spark, sf_dir("sf0.01"))
    # A single flight in the first month: its deviations are undefined.
    return rows.filter("date_key >= '20071130' and date_key < '20080401'").cache()


def test_every_month_equals_its_own_fit(features):
    found = {(r.year, r.month): tuple(r[2:8]) for r in retraining.retrained_metrics(features, iterations=8).collect()}
    assert len(found) >= 3 and found == plain_metrics(features.collect(), 8)


def test_later_flights_change_no_earlier_month(spark, features):
    whole = retraining.retrained_metrics(features, iterations=3).collect()
    cut = retraining.retrained_metrics(features.filter("date_key < '20080301'"), iterations=3).collect()
    assert sorted(cut) == sorted(whole)[:len(cut)] and len(cut) == len(whole) - 1
    for earlier, later in zip(sorted(whole), sorted(whole)[1:]):
        assert earlier.train_rows + earlier.test_rows == later.train_rows
        assert earlier.tp + earlier.tn + earlier.fp + earlier.fn == earlier.test_rows
    assert retraining.retrained_metrics(features.limit(0)).count() == 0
