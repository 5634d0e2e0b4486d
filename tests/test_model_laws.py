"""Laws the model reports must satisfy whatever the split or tree."""

from pyspark.sql import functions as F

from conftest import sf_dir
from kestrel.operators.split import seeded_split
from kestrel.plans import classify, flights


def test_species_and_survival_model_laws(spark):
    data = sf_dir("sf0.01")
    for models, feats in [(classify.species_models, classify.species_feature_table),
                          (classify.survival_models, classify._usable)]:
        rows = {r["model"]: r for r in models(spark, data).collect()}
        assert set(rows) == {"naive_bayes", "tree"}
        test_side = (seeded_split(feats(spark, data), ["src_file", "line_no"])
                     .filter(F.col("side") == "test").count())
        for r in rows.values():
            assert r["test_rows"] == test_side
            assert 0 <= r["correct"] <= r["test_rows"]
        # Naive Bayes beats chance on these separable features.
        assert rows["naive_bayes"]["accuracy"] > 0.5


def test_flight_model_laws(spark):
    data = sf_dir("sf0.01")
    overall = {r["model"]: r for r in flights.flight_delay_models(spark, data).collect()}
    monthly = flights.monthly_model_metrics(spark, data).collect()
    test_rows = flights.flight_feature_table(spark, data).filter(F.col("year") == 2008)
    n, positives = test_rows.count(), test_rows.filter(F.col("label") == 1.0).count()
    for model, r in overall.items():
        assert r["tp"] + r["tn"] + r["fp"] + r["fn"] == n
        assert r["tp"] + r["fn"] == positives
        months = [m for m in monthly if m["model"] == model]
        for cell in ["tp", "tn", "fp", "fn"]:
            assert sum(m[cell] for m in months) == r[cell]
    by_month = {}
    for m in monthly:
        by_month.setdefault(m["month"], set()).add(m["tp"] + m["fn"])
    assert all(len(v) == 1 for v in by_month.values())
