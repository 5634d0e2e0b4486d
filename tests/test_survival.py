"""The passenger jobs against plain Python, and laws of the fitted trees."""

import math

import pytest

from kestrel.operators import naive_bayes
from kestrel.plans import classify

from conftest import sf_dir

FEATURES = classify.PASSENGER_FEATURES


@pytest.fixture(scope="module")
def rows(spark):
    return classify.passenger_feature_table(spark, sf_dir("sf0.001")).collect()


@pytest.fixture(scope="module")
def model(rows):
    """{label: (log prior, log likelihood per feature)} with smoothing 1."""
    usable = [r for r in rows if r.class_code >= 0]
    labels = {r.label for r in usable}
    out = {}
    for label in labels:
        own = [r for r in usable if r.label == label]
        sums = [sum(r[f] for r in own) for f in FEATURES]
        out[label] = (math.log((len(own) + 1) / (len(usable) + len(labels))),
                      [math.log((s + 1) / (sum(sums) + len(FEATURES))) for s in sums])
    return out


def test_passenger_features(rows):
    assert rows and {r.label for r in rows} == {0.0, 1.0}
    for r in rows:
        assert r.class_code in (-1.0, 0.0, 1.0, 2.0) and r.age >= 0
        assert r.age >= 16 or r.class_code == 0.0


def test_survival_rates(spark, rows):
    groups = {}
    for r in rows:
        groups.setdefault((r.pclass, r.class_code), []).append(r.label)
    found = {tuple(r) for r in classify.survival_rate_by_class(spark, sf_dir("sf0.001")).collect()}
    assert found == {(*key, len(x), int(sum(x)), sum(x) / len(x)) for key, x in groups.items()}


def test_survival_naive_bayes(spark, model):
    found = classify.survival_naive_bayes(spark, sf_dir("sf0.001")).collect()
    assert len(found) == len(model) * len(FEATURES)
    for r in found:
        prior, likelihoods = model[r.label]
        assert (r.log_prior, r.log_likelihood) == (
            pytest.approx(prior), pytest.approx(likelihoods[FEATURES.index(r.feature)]))


def test_survival_predictions(spark, rows, model):
    found = {(r.src_file, r.line_no): r for r in classify.survival_nb_predictions(spark, sf_dir("sf0.001")).collect()}
    usable = [r for r in rows if r.class_code >= 0]
    assert len(found) == len(usable)
    for r in usable:
        scores = {c: prior + sum(r[f] * x for f, x in zip(FEATURES, ll)) for c, (prior, ll) in model.items()}
        p = found[r.src_file, r.line_no]
        assert scores[p.prediction] == pytest.approx(max(scores.values())) and p.correct == (p.prediction == r.label)


@pytest.mark.parametrize("job, features", [(classify.survival_tree_model, FEATURES),
                                           (classify.species_tree_model, classify.SPECIES_FEATURES)])
def test_tree_summaries(spark, job, features):
    found = job(spark, sf_dir("sf0.001")).collect()
    assert [r.feature for r in found] == features and all(r.importance >= 0 for r in found)
    assert sum(r.importance for r in found) == pytest.approx(1)
    assert all(1 <= r.depth <= 10 and r.num_nodes % 2 == 1 for r in found)


def test_a_label_with_too_many_values_is_refused(spark):
    fitted = naive_bayes.fit(spark.range(5).selectExpr("double(id) label", "1.0D x"), ["x"])
    assert len(naive_bayes.model_rows(fitted, ["x"], max_classes=5)) == 5
    with pytest.raises(ValueError):
        naive_bayes.model_rows(fitted, ["x"], max_classes=4)
