"""Flight delay features, metrics and the two gradient-descent models."""

import calendar
import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from kestrel.functions.holidays import DEFAULT_HOLIDAYS, period_days, true_days
from kestrel.operators import linear, metrics
from kestrel.plans import flights
from kestrel.sources import flights as src


def _calendar_period_days(h, d):
    """Days part of the calendar period from h to d, month by month (brute force)."""
    total = (d.year * 12 + d.month) - (h.year * 12 + h.month)
    days = d.day - h.day
    if total > 0 and days < 0:
        total -= 1
        y, m = divmod(h.year * 12 + h.month - 1 + total, 12)
        anchor = dt.date(y, m + 1, min(h.day, calendar.monthrange(y, m + 1)[1]))
        days = (d - anchor).days
    elif total < 0 and days > 0:
        days -= calendar.monthrange(d.year, d.month)[1]
    return days


def test_holiday_distance_every_day(spark):
    hs = [dt.date.fromisoformat(h) for h in DEFAULT_HOLIDAYS]
    dates = [dt.date(2006, 1, 1) + dt.timedelta(i) for i in range(4 * 365)]
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    got = df.select("d", period_days(F.col("d")).alias("p"), true_days(F.col("d")).alias("t"))
    for r in got.collect():
        assert r["p"] == min(3000, min(abs(_calendar_period_days(h, r["d"])) for h in hs))
        assert r["t"] == min(3000, min(abs((r["d"] - h).days) for h in hs))
    jan25 = got.filter(F.col("d") == dt.date(2007, 1, 25)).first()
    assert (jan25["p"], jan25["t"]) == (0, 10)


def _line(year="2007", month="1", day="25", dow="4", dep="1105", delay="-8", origin="ORD",
          dist="719", cancelled="0", cr=False):
    f = ["x"] * 29
    f[0], f[1], f[2], f[3], f[5], f[15], f[16], f[18], f[21] = (
        year, month, day, dow, dep, delay, origin, dist, cancelled)
    return ",".join(f) + ("\r" if cr else "")


def _lines(spark, lines):
    rows = [("flights/test.csv", i + 1, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "src_file string, line_no bigint, line string")


def test_features_and_outcomes(spark):
    # Made-up on-time records covering the edge cases of each rule.
    lines = [
        "Year,Month,DayofMonth",                     # header
        "2007,1,2",                                   # short line
        _line(),                                      # a complete record
        _line(dep="5", delay="14"), _line(dep="959", delay="15"), _line(dep="2400", cr=True),
        _line(cancelled="1", delay="NA"),             # cancelled
        _line(origin="SFO"),                          # other origin
        _line(delay="NA"), _line(day="30", month="2"), _line(dist=" 719"),
        _line(delay="+20"),
    ]
    df = _lines(spark, lines)
    feats = {r["line_no"]: r for r in flights.features(src.parse_flight_lines(df)).collect()}
    assert sorted(feats) == [3, 4, 5, 6, 12]
    first = feats[3]
    assert (first["month"], first["day_of_month"], first["day_of_week"], first["hour"],
            first["distance"], first["holiday_days"], first["label"], first["date_key"]) == (
        1.0, 25.0, 4.0, 11.0, 719.0, 0.0, 0.0, "20070125")
    assert (feats[4]["hour"], feats[4]["label"]) == (0.0, 0.0)
    assert (feats[5]["hour"], feats[5]["label"]) == (9.0, 1.0)
    assert feats[6]["hour"] == 24.0
    assert feats[12]["dep_delay"] == 20
    split = src.split_lines(df)
    parsed = split.filter(F.col("outcome").isNull())
    outcomes = {r["line_no"]: r["outcome"] for r in flights._outcomes(parsed, "ORD").collect()}
    assert outcomes[7] == "cancelled" and outcomes[8] == "other_origin"
    assert outcomes[9] == outcomes[10] == outcomes[11] == "bad_value"
    early = {r["line_no"]: r["outcome"] for r in split.filter(F.col("outcome").isNotNull()).collect()}
    assert early == {1: "header", 2: "short_line"}


# Confusion counts of three models with their ratios to six places.
KNOWN_COUNTS = {
    "logistic": ((61518, 136688, 103206, 33918), (0.373461, 0.644600, 0.472924, 0.591077)),
    "svm": ((61611, 136687, 103207, 33825), (0.373812, 0.645574, 0.473468, 0.591352)),
    "tree": ((16500, 215971, 23923, 78936), (0.408183, 0.172891, 0.242899, 0.693260)),
}


def test_metrics_reproduce_known_ratios(spark):
    rows = [(m, *c) for m, (c, _) in KNOWN_COUNTS.items()] + [("none", 0, 5, 0, 3)]
    counts = spark.createDataFrame(rows, "model string, tp long, tn long, fp long, fn long")
    got = {r["model"]: r for r in metrics.with_binary_metrics(counts).collect()}
    for m, (_, ratios) in KNOWN_COUNTS.items():
        r = got[m]
        assert [round(r[k], 6) for k in ["precision", "recall", "f1", "accuracy"]] == list(ratios)
    assert got["none"]["precision"] is None and got["none"]["f1"] is None


def test_confusion_counts_from_pairs(spark):
    pairs = spark.createDataFrame([(1.0, 1.0), (1.0, 0.0), (0.0, 1.0), (0.0, 0.0), (0.0, 0.0)],
                                  "prediction double, label double")
    r = metrics.binary_metrics(pairs, []).first()
    assert (r["tp"], r["tn"], r["fp"], r["fn"]) == (1, 2, 1, 1)


def _numpy_descent(x, y, iterations, reg):
    n, k = x.shape
    w_lr, w_svm = np.zeros(k), np.zeros(k)
    s = 2 * y - 1
    for t in range(1, iterations + 1):
        eta = 1 / math.sqrt(t)
        g = ((1 / (1 + np.exp(-(x @ w_lr))) - y)[:, None] * x).sum(0) / n
        w_lr = w_lr - eta * g
        active = s * (x @ w_svm) < 1
        gs = (-(s[active])[:, None] * x[active]).sum(0) / n
        w_svm = w_svm * (1 - eta * reg) - eta * gs
    return w_lr, w_svm


def test_gradient_descent_matches_numpy(spark):
    rng = np.random.default_rng(7)
    x = np.round(rng.normal(size=(300, 3)), 1)
    x = np.vstack([x, x[:40]])  # repeated vectors exercise the compact table
    y = (x @ np.array([1.0, -0.5, 0.2]) + rng.normal(scale=0.5, size=len(x)) > 0).astype(float)
    rows = [tuple(float(v) for v in xi) + (float(yi),) for xi, yi in zip(x, y)]
    df = spark.createDataFrame(rows, "a double, b double, c double, label double")
    w_lr, w_svm = linear.fit_linear_models(df, ["a", "b", "c"], iterations=30)
    want_lr, want_svm = _numpy_descent(x, y, 30, 1.0)
    assert np.allclose(w_lr, want_lr, atol=1e-9)
    assert np.allclose(w_svm, want_svm, atol=1e-9)


def test_scaler_constant_column_gives_zero(spark):
    df = spark.createDataFrame([(float(i), 3.0) for i in range(5)], "month double, hour double")
    for f in flights.FEATURES:
        if f not in df.columns:
            df = df.withColumn(f, F.lit(1.0))
    stats = flights.scaler_stats(df)
    out = flights.scale(df, stats).collect()
    assert all(r["hour"] == 0.0 for r in out)
    assert abs(sum(r["month"] for r in out)) < 1e-12
