"""Species and passenger-survival jobs: features, naive Bayes, a tree, accuracy.

Both follow one recipe: parse lines, derive a labelled feature table, split it
by a seeded key hash, fit multinomial naive Bayes (closed form) and a Gini
tree on the training side, and score the test side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.text import is_integer, is_number
from kestrel.operators import metrics, naive_bayes
from kestrel.operators.split import seeded_split as split_rows
from kestrel.operators.tree import fit_tree, tree_predictions, tree_summary
from kestrel.session import materialize, table
from kestrel.sources import small_tables as src

SPECIES_FEATURES = ["petal_l", "petal_w", "sepal_l", "sepal_w"]
PASSENGER_FEATURES = ["pclass", "class_code", "age", "sibsp"]
KEYS = ["src_file", "line_no"]
MAX_BROADCAST_CLASSES = 100_000

# --- species -------------------------------------------------------------------


def parse_flower_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four measurements and a species name per non-empty flower line."""
    return src.parse_flower_lines(table(spark, data_dir, "flower_lines"))


def flower_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.flower_rejects(table(spark, data_dir, "flower_lines"))


def label_dictionary(rows: DataFrame, name: str = "species") -> DataFrame:
    """Distinct class names numbered 0, 1, … in ascending code-point order.

    Ranking runs over the distinct names only, one row per class.
    """
    names = rows.select(name).distinct()
    rank = F.row_number().over(Window.orderBy(name)) - 1
    return names.select(name, rank.cast("double").alias("label"))


def species_label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class id of every species, and so the inverse map too."""
    return label_dictionary(parse_flower_lines(spark, data_dir))


def _encode(rows: DataFrame, dictionary: DataFrame, name: str) -> DataFrame:
    """``rows`` joined with the class dictionary, which is broadcast if its checked size allows."""
    if dictionary.count() <= MAX_BROADCAST_CLASSES:
        dictionary = F.broadcast(dictionary)
    return rows.join(dictionary, name)


def species_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class id and the petal-first feature order the classifiers use."""
    flowers = parse_flower_lines(spark, data_dir)
    encoded = _encode(flowers, label_dictionary(flowers), "species")
    return encoded.select(*KEYS, "label", *SPECIES_FEATURES)


def seeded_split(spark: SparkSession, data_dir: str, seed: int = 13,
                 fraction: float = 0.6) -> DataFrame:
    """Train/test side of every species and passenger feature row."""
    species = species_feature_table(spark, data_dir).select(*KEYS)
    passengers = passenger_feature_table(spark, data_dir).select(*KEYS)
    return split_rows(species.unionByName(passengers), KEYS, seed, fraction).select(*KEYS, "side")


def species_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes priors and likelihoods over the whole species table."""
    feats = species_feature_table(spark, data_dir)
    model = naive_bayes.fit(feats, SPECIES_FEATURES)
    names = label_dictionary(parse_flower_lines(spark, data_dir))
    return _encode(model, names, "label").select(
        "label", "species", "feature", "log_prior", "log_likelihood")


def _nb_scored(rows: DataFrame, train: DataFrame, features: list[str]) -> DataFrame:
    pred = naive_bayes.prediction(naive_bayes.model_rows(naive_bayes.fit(train, features), features), features)
    return rows.select(*KEYS, "label", pred.alias("prediction")).withColumn(
        "correct", F.col("prediction") == F.col("label"))


def species_nb_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes prediction of every flower row, model fitted on all rows."""
    feats = materialize(species_feature_table(spark, data_dir))
    return _nb_scored(feats, feats, SPECIES_FEATURES)


def _train_test(feats: DataFrame, seed: int = 13, fraction: float = 0.6):
    sided = materialize(split_rows(feats, KEYS, seed, fraction))
    return sided.filter(F.col("side") == "train"), sided.filter(F.col("side") == "test")


def _two_models(feats: DataFrame, features: list[str]) -> DataFrame:
    train, test = _train_test(feats)
    nb = _nb_scored(test, train, features).select(F.lit("naive_bayes").alias("model"),
                                                  "prediction", "label")
    assembler, tree = fit_tree(train, features)
    tr = tree_predictions(assembler, tree, test).select(F.lit("tree").alias("model"),
                                                        "prediction", "label")
    scored = nb.unionByName(tr)
    out = metrics.accuracy(scored, ["model"])
    models = feats.sparkSession.createDataFrame([("naive_bayes",), ("tree",)], "model string")
    return models.join(out, "model", "left").select(
        "model", F.coalesce("test_rows", F.lit(0)).alias("test_rows"),
        F.coalesce("correct", F.lit(0)).alias("correct"), "accuracy")


def species_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy of naive Bayes and a tree on the seeded species split."""
    return _two_models(materialize(species_feature_table(spark, data_dir)), SPECIES_FEATURES)


def species_tree_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-class Gini tree (depth 10, 100 bins) on the species training rows."""
    train, _ = _train_test(species_feature_table(spark, data_dir))
    assembler, model = fit_tree(train, SPECIES_FEATURES)
    return tree_summary(spark, model, SPECIES_FEATURES)


def species_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per species: rows, and mean and sample standard deviation per measurement."""
    flowers = parse_flower_lines(spark, data_dir)
    stats = []
    for f in src.FLOWER_FIELDS:
        stats += [F.mean(f).alias(f"{f}_mean"), F.stddev_samp(f).alias(f"{f}_sd")]
    return flowers.groupBy("species").agg(F.count(F.lit(1)).alias("rows"), *stats)


# --- passengers ----------------------------------------------------------------


def parse_passenger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eleven unquoted text fields per passenger CSV line."""
    return src.parse_passenger_lines(table(spark, data_dir, "passenger_lines"))


def passenger_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.passenger_line_rejects(table(spark, data_dir, "passenger_lines"))


def _passenger_features(parsed: DataFrame) -> DataFrame:
    age_empty = F.col("age") == ""
    age = F.when(age_empty, F.lit(0.0)).otherwise(F.col("age").try_cast("double"))
    ok = (is_integer(F.col("survived")) & is_number(F.col("pclass")) & is_number(F.col("sibsp"))
          & (age_empty | is_number(F.col("age"))))
    class_code = (F.when(age_empty | (age < 16), F.lit(0.0))
                  .when(F.col("sex") == "male", F.lit(1.0))
                  .when(F.col("sex") == "female", F.lit(2.0))
                  .otherwise(F.lit(-1.0)))
    return parsed.select(
        *KEYS,
        F.when(~ok, F.lit("bad_value")).alias("reason"),
        F.col("survived").try_cast("double").alias("label"),
        F.col("pclass").try_cast("double").alias("pclass"),
        class_code.alias("class_code"),
        age.alias("age"),
        F.col("sibsp").try_cast("double").alias("sibsp"))


def passenger_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival label and pclass, child/male/female class, imputed age, sibsp."""
    rows = _passenger_features(parse_passenger_lines(spark, data_dir))
    return rows.filter(F.col("reason").isNull()).select(*KEYS, "label", *PASSENGER_FEATURES)


def passenger_feature_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed lines whose survived, pclass, sibsp or age is unreadable."""
    rows = _passenger_features(parse_passenger_lines(spark, data_dir))
    return rows.filter(F.col("reason").isNotNull()).select(*KEYS, "reason")


def _usable(spark: SparkSession, data_dir: str) -> DataFrame:
    return passenger_feature_table(spark, data_dir).filter(F.col("class_code") >= 0)


def unusable_passenger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left out of the models because their class code is −1."""
    return passenger_feature_table(spark, data_dir).filter(F.col("class_code") < 0)


def survival_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes priors and likelihoods over all usable passenger rows."""
    return naive_bayes.fit(_usable(spark, data_dir), PASSENGER_FEATURES)


def survival_nb_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes prediction of every usable passenger row."""
    feats = materialize(_usable(spark, data_dir))
    return _nb_scored(feats, feats, PASSENGER_FEATURES)


def survival_rate_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers, survivors and survival rate per (pclass, class_code)."""
    feats = passenger_feature_table(spark, data_dir)
    out = feats.groupBy("pclass", "class_code").agg(
        F.count(F.lit(1)).alias("passengers"),
        F.count_if(F.col("label") == 1.0).alias("survivors"))
    return out.withColumn("survival_rate", F.col("survivors") / F.col("passengers"))


def survival_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy of naive Bayes and a tree on the seeded passenger split."""
    return _two_models(materialize(_usable(spark, data_dir)), PASSENGER_FEATURES)


def survival_tree_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-class Gini tree (depth 10, 100 bins) on the passenger training rows."""
    train, _ = _train_test(_usable(spark, data_dir))
    assembler, model = fit_tree(train, PASSENGER_FEATURES)
    return tree_summary(spark, model, PASSENGER_FEATURES)
