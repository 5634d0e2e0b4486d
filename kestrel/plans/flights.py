"""Flight delay job: features, scaling, three classifiers and their metrics.

Train on 2007, test on 2008. The feature table is a narrow stage over the
scan (positional split, integer checks, each field parsed once) joined to a
holiday calendar, so the holiday rule runs once per calendar day rather than
once per flight. Each job that fits models writes the feature
table to the checkpoint folder once and reads it for scaling, fitting and
scoring.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.holidays import calendar_date, holiday_calendar, period_days, true_days
from kestrel.functions.text import is_integer, valid_date
from kestrel.operators import linear, metrics
from kestrel.operators.tree import fit_tree, tree_predictions, tree_summary
from kestrel.session import materialize, table
from kestrel.sources import flights as src

FEATURES = ["month", "day_of_month", "day_of_week", "hour", "distance", "holiday_days"]
INT_FIELDS = ["year", "month", "day_of_month", "day_of_week", "crs_dep_time", "dep_delay",
              "distance"]
FEATURE_COLUMNS = ["src_file", "line_no", "year", "date_key", "dep_delay", "label", *FEATURES]
TRAIN_YEAR = 2007
TEST_YEAR = 2008


def parse_flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional parse of the flight CSV lines, headers dropped."""
    return src.parse_flight_lines(table(spark, data_dir, "flight_lines"))


def _typed(parsed: DataFrame, fields: list[str], others: list[str]) -> DataFrame:
    """Integer ``fields`` as numbers (``_month``, null if unreadable) and the flight's date."""
    typed = parsed.select(
        "src_file", "line_no", *others,
        *[F.when(is_integer(F.col(c)), F.col(c).try_cast("bigint")).alias(f"_{c}") for c in fields])
    return typed.withColumn(
        "flight_date", valid_date(F.col("_year"), F.col("_month"), F.col("_day_of_month")))


def _outcomes(parsed: DataFrame, origin: str | None) -> DataFrame:
    """Feature-table outcome per parsed line and the typed fields.

    Each field is parsed once into its own column; the checks below refer to
    those columns, so no parse expression is repeated in the plan.
    """
    typed = _typed(parsed, INT_FIELDS, ["origin", "cancelled"])
    ok = F.col("flight_date").isNotNull()
    for c in INT_FIELDS:
        ok = ok & F.col(f"_{c}").isNotNull()
    outcome = F.when(F.col("cancelled") != "0", F.lit("cancelled"))
    if origin is not None:
        outcome = outcome.when(F.col("origin") != origin, F.lit("other_origin"))
    outcome = outcome.when(~ok, F.lit("bad_value")).otherwise(F.lit("kept"))
    return typed.withColumn("outcome", outcome).drop("cancelled")


def with_holiday_days(rows: DataFrame, date_col: str = "flight_date") -> DataFrame:
    """Attach ``_holiday_days`` (period days to the nearest holiday) by date.

    The lookup is a calendar of a few thousand days that doesn't depend on the rows,
    so it takes no scan of them, and they may also be a stream.
    """
    calendar = holiday_calendar(rows.sparkSession).withColumnRenamed("period_days", "_holiday_days")
    return (rows.withColumn("_calendar_date", calendar_date(F.col(date_col)))
            .join(F.broadcast(calendar), "_calendar_date", "left").drop("_calendar_date"))


def _model_inputs() -> list[Column]:
    """The six features, from typed fields with ``_holiday_days``."""
    return [
        F.col("_month").cast("double").alias("month"),
        F.col("_day_of_month").cast("double").alias("day_of_month"),
        F.col("_day_of_week").cast("double").alias("day_of_week"),
        F.floor(F.col("_crs_dep_time") / 100).cast("double").alias("hour"),
        F.col("_distance").cast("double").alias("distance"),
        F.col("_holiday_days").cast("double").alias("holiday_days"),
    ]


def features(parsed: DataFrame, origin: str | None = "ORD", threshold: int = 15) -> DataFrame:
    """Labelled delay features of the kept lines (``FEATURE_COLUMNS``).

    With ``origin`` None every airport is kept and the ``origin`` column stays.
    """
    kept = with_holiday_days(_outcomes(parsed, origin).filter(F.col("outcome") == "kept"))
    d = F.col("flight_date")
    cols = [
        "src_file", "line_no",
        F.col("_year").cast("int").alias("year"),
        F.date_format(d, "yyyyMMdd").alias("date_key"),
        F.col("_dep_delay").try_cast("int").alias("dep_delay"),
        (F.col("_dep_delay") >= threshold).cast("double").alias("label"),
        *_model_inputs(),
    ]
    if origin is None:
        cols.insert(2, "origin")
    return kept.select(*cols)


def departing_features(parsed: DataFrame, year: int = TEST_YEAR, origin: str = "ORD") -> DataFrame:
    """The six features of one airport's flights in a year, from what is known before departure."""
    known = [c for c in INT_FIELDS if c != "dep_delay"]
    typed = _typed(parsed.filter(F.col("origin") == origin), known, [])
    readable = F.col("flight_date").isNotNull() & (F.col("_year") == year)
    for c in known:
        readable = readable & F.col(f"_{c}").isNotNull()
    return with_holiday_days(typed.filter(readable)).select("src_file", "line_no", *_model_inputs())


def flight_feature_table(spark: SparkSession, data_dir: str, origin: str = "ORD",
                         threshold: int = 15) -> DataFrame:
    """Labelled delay features of one airport's departures."""
    return features(parse_flight_lines(spark, data_dir), origin, threshold)


def flight_feature_rejects(spark: SparkSession, data_dir: str, origin: str = "ORD") -> DataFrame:
    """Lines of the chosen airport dropped for an unreadable number or date."""
    out = _outcomes(parse_flight_lines(spark, data_dir), origin)
    return out.filter(F.col("outcome") == "bad_value").select("src_file", "line_no", "outcome")


def flight_reject_report(spark: SparkSession, data_dir: str, origin: str = "ORD") -> DataFrame:
    """Every flight line's first outcome: header, short, cancelled, other origin,
    bad value or kept."""
    lines = src.split_lines(table(spark, data_dir, "flight_lines"))
    parsed_part = _outcomes(lines.filter(F.col("outcome").isNull()), origin).select("outcome")
    early = lines.filter(F.col("outcome").isNotNull()).select("outcome")
    return (early.unionByName(parsed_part).groupBy("outcome")
            .agg(F.count(F.lit(1)).alias("lines")))


def holiday_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest-holiday distance, as period days and true days, per flight date."""
    parsed = parse_flight_lines(spark, data_dir)
    parts = ["year", "month", "day_of_month"]
    typed = parsed.select(*[F.when(is_integer(F.col(c)), F.col(c).try_cast("bigint")).alias(c)
                            for c in parts])
    dates = (typed.select(valid_date(*[F.col(c) for c in parts]).alias("flight_date"))
             .filter(F.col("flight_date").isNotNull()).distinct())
    d = F.col("flight_date")
    return dates.select("flight_date", period_days(d).alias("period_days"),
                        true_days(d).alias("days"))


def feature_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first n feature rows by (src_file, line_no)."""
    return flight_feature_table(spark, data_dir).orderBy("src_file", "line_no").limit(n)


def scaler_stats(train: DataFrame) -> dict[str, tuple[float, float]]:
    """Mean and sample standard deviation of each feature over training rows."""
    row = train.agg(*[F.mean(f).alias(f"m_{f}") for f in FEATURES],
                    *[F.stddev_samp(f).alias(f"s_{f}") for f in FEATURES]).first()
    return {f: (row[f"m_{f}"], row[f"s_{f}"]) for f in FEATURES}


def scale(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """(x − mean) / sd per feature, 0 where sd is 0 or undefined."""
    cols = []
    for f in FEATURES:
        mean, sd = stats[f]
        if mean is None or sd is None or sd == 0 or sd != sd:
            cols.append(F.lit(0.0).alias(f))
        else:
            cols.append(((F.col(f) - F.lit(mean)) / F.lit(sd)).alias(f))
    keep = [c for c in df.columns if c not in FEATURES]
    return df.select(*keep, *cols)


def _scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = materialize(flight_feature_table(spark, data_dir)
                        .filter(F.col("year").isin(TRAIN_YEAR, TEST_YEAR)))
    stats = scaler_stats(feats.filter(F.col("year") == TRAIN_YEAR))
    return scale(feats, stats)


def scale_flight_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six features standardized with 2007 statistics, both years."""
    return _scaled(spark, data_dir).select("src_file", "line_no", "year", "label", *FEATURES)


def _weights(spark: SparkSession, data_dir: str, iterations: int = 100):
    scaled = _scaled(spark, data_dir)
    w_lr, w_svm = linear.fit_linear_models(scaled.filter(F.col("year") == TRAIN_YEAR),
                                           FEATURES, iterations)
    return scaled, w_lr, w_svm


def _weight_rows(spark: SparkSession, weights: list[float]) -> DataFrame:
    return spark.createDataFrame(list(zip(FEATURES, [float(w) for w in weights])),
                                 "feature string, weight double")


def delay_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic weights from 100 full-batch gradient steps on scaled 2007 rows."""
    _, w_lr, _ = _weights(spark, data_dir)
    return _weight_rows(spark, w_lr)


def delay_svm_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM weights from 100 full-batch subgradient steps, L2 penalty 1."""
    _, _, w_svm = _weights(spark, data_dir)
    return _weight_rows(spark, w_svm)


def linear_scores(w_lr: list[float], w_svm: list[float]) -> list[Column]:
    """Scores and predictions of both linear models for scaled features."""
    p = linear.sigmoid(linear.dot(w_lr, FEATURES))
    margin = linear.dot(w_svm, FEATURES)
    return [p.alias("lr_probability"), (p > 0.5).cast("double").alias("lr_prediction"),
            margin.alias("svm_margin"), (margin > 0).cast("double").alias("svm_prediction")]


def _linear_predictions(scaled: DataFrame, w_lr: list[float], w_svm: list[float],
                        extra: tuple[str, ...] = ()) -> DataFrame:
    return scaled.select("src_file", "line_no", *extra, "label", *linear_scores(w_lr, w_svm))


def delay_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic and SVM scores of every 2008 test flight."""
    scaled, w_lr, w_svm = _weights(spark, data_dir)
    test = scaled.filter(F.col("year") == TEST_YEAR)
    return _linear_predictions(test, w_lr, w_svm)


def _model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(model, month, prediction, label) of the three models on 2008 rows."""
    feats = materialize(flight_feature_table(spark, data_dir)
                        .filter(F.col("year").isin(TRAIN_YEAR, TEST_YEAR)))
    stats = scaler_stats(feats.filter(F.col("year") == TRAIN_YEAR))
    scaled = scale(feats.withColumn("month_raw", F.col("month")), stats)
    w_lr, w_svm = linear.fit_linear_models(scaled.filter(F.col("year") == TRAIN_YEAR), FEATURES)
    test = scaled.filter(F.col("year") == TEST_YEAR)
    lin = _linear_predictions(test, w_lr, w_svm, extra=("month_raw",))
    assembler, tree = fit_tree(feats.filter(F.col("year") == TRAIN_YEAR), FEATURES)
    tree_rows = tree_predictions(assembler, tree, feats.filter(F.col("year") == TEST_YEAR))
    month = F.col("month_raw").cast("int").alias("month")
    return (lin.select(F.lit("logistic").alias("model"), month,
                       F.col("lr_prediction").alias("prediction"), "label")
            .unionByName(lin.select(F.lit("svm").alias("model"), month,
                                    F.col("svm_prediction").alias("prediction"), "label"))
            .unionByName(tree_rows.select(F.lit("tree").alias("model"),
                                          F.col("month").cast("int").alias("month"),
                                          "prediction", "label")))


def flight_delay_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-year confusion counts and binary metrics of the three models."""
    return metrics.binary_metrics(_model_predictions(spark, data_dir), ["model"])


def monthly_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three models' test metrics per month of 2008."""
    return metrics.binary_metrics(_model_predictions(spark, data_dir), ["model", "month"])


def delay_tree_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini tree, depth 10 and 100 bins, on unscaled 2007 features."""
    feats = flight_feature_table(spark, data_dir).filter(F.col("year") == TRAIN_YEAR)
    assembler, model = fit_tree(feats, FEATURES)
    return tree_summary(spark, model, FEATURES)


def hour_rule_metrics(spark: SparkSession, data_dir: str, first_late_hour: int = 15) -> DataFrame:
    """Metrics per year of the rule 'departures from 15:00 on are delayed'."""
    feats = flight_feature_table(spark, data_dir)
    pairs = feats.select("year", (F.col("hour") >= first_late_hour).cast("double")
                         .alias("prediction"), "label")
    return metrics.binary_metrics(pairs, ["year"])


def majority_class_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy on 2008 of always predicting the 2007 majority label."""
    feats = flight_feature_table(spark, data_dir)
    stats = feats.agg(
        F.count_if((F.col("year") == TRAIN_YEAR) & (F.col("label") == 1.0)).alias("_p7"),
        F.count_if((F.col("year") == TRAIN_YEAR) & (F.col("label") == 0.0)).alias("_n7"),
        F.count_if(F.col("year") == TEST_YEAR).alias("test_rows"),
        F.count_if((F.col("year") == TEST_YEAR) & (F.col("label") == 1.0)).alias("positives"))
    majority = F.when(F.col("_p7") > F.col("_n7"), F.lit(1.0)).otherwise(F.lit(0.0))
    correct = F.when(majority == 1.0, F.col("positives")).otherwise(
        F.col("test_rows") - F.col("positives"))
    return stats.select(
        majority.alias("majority"), "test_rows", "positives",
        F.when(F.col("test_rows") > 0, correct / F.col("test_rows")).alias("accuracy"))


def _rate(df: DataFrame, keys: list) -> DataFrame:
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("flights"),
                                F.count_if(F.col("label") == 1.0).alias("delayed"))
    return out.withColumn("delayed_share", F.col("delayed") / F.col("flights"))


def delay_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of delayed departures per (year, scheduled hour)."""
    feats = flight_feature_table(spark, data_dir)
    return _rate(feats.withColumn("hour", F.col("hour").cast("int")), ["year", "hour"])


def delay_rate_by_holiday_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of delayed departures per (year, holiday distance)."""
    feats = flight_feature_table(spark, data_dir)
    return _rate(feats.withColumn("holiday_days", F.col("holiday_days").cast("int")),
                 ["year", "holiday_days"])


def delay_rate_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights and delay share per (origin, year), every airport."""
    feats = features(parse_flight_lines(spark, data_dir), origin=None)
    return _rate(feats, ["origin", "year"])


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90, p99 departure delay per (year, month), all airports."""
    parsed = parse_flight_lines(spark, data_dir)
    year = F.when(is_integer(F.col("year")), F.col("year").try_cast("int"))
    month = F.when(is_integer(F.col("month")), F.col("month").try_cast("int"))
    delay = F.when(is_integer(F.col("dep_delay")), F.col("dep_delay").try_cast("double"))
    rows = (parsed.filter(F.col("cancelled") == "0")
            .select(year.alias("year"), month.alias("month"), delay.alias("delay"))
            .filter(F.col("year").isNotNull() & F.col("month").between(1, 12)
                    & F.col("delay").isNotNull()))
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], 10000)
    return (rows.groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("flights"), q.alias("_q"))
            .select("year", "month", "flights", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))
