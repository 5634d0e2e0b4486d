"""Lexicon, flower, passenger and session-document parsing and derived tables."""

import json

from pyspark.sql import functions as F

from kestrel.operators import naive_bayes
from kestrel.operators.split import seeded_split
from kestrel.plans import classify, lexicon
from kestrel.sources import session_docs as docs
from kestrel.sources import small_tables as src


def _lines(spark, lines, file_col="src_file"):
    rows = [("f", i + 1, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, f"{file_col} string, line_no bigint, line string")


def test_lexicon_parse_rules(spark):
    # Made-up lexicon lines, one per rule.
    lines = ["good\t3", "Boring\t-3", "boring \t-3", "plus\t+2", "dec\t2.0", "bad\tx",
             "notab", "three\t1\textra", "\t2", "", "two words\t-1", "far\t-6"]
    parsed = {r["line_no"]: (r["term"], r["score"])
              for r in src.parse_lexicon_lines(_lines(spark, lines)).collect()}
    assert parsed == {1: ("good", 3), 2: ("Boring", -3), 3: ("boring ", -3), 4: ("plus", 2),
                      8: ("three", 1), 11: ("two words", -1), 12: ("far", -6)}
    rejects = {r["line_no"] for r in src.lexicon_rejects(_lines(spark, lines)).collect()}
    assert rejects == {5, 6, 7, 9, 10}


def test_bucket_edges_and_extras(spark):
    terms = spark.createDataFrame(
        [("a", -5), ("b", -4), ("c", -3), ("d", -1), ("z", 0), ("e", 1), ("f", 3), ("g", 4),
         ("h", 5), ("fascinating", 3), ("boring", -3), ("x", 7)], "term string, score int")
    rows = {(r["bucket"], r["term"]): (r["from_lexicon"], r["extra"])
            for r in lexicon.buckets(terms, lexicon.extra_terms(spark)).collect()}
    assert rows[("very_negative", "b")] == (True, False)
    assert rows[("negative", "c")] == (True, False)
    assert rows[("positive", "f")] == (True, False)
    assert rows[("very_positive", "g")] == (True, False)
    assert not any(t in ("z", "x") for _, t in rows)
    assert rows[("positive", "fascinating")] == (True, False)
    assert rows[("very_positive", "fascinating")] == (False, True)
    assert rows[("negative", "boring")] == (True, True)
    assert sum(1 for b, t in rows if t == "boring") == 1


def test_flower_parse(spark):
    lines = ["5.1,3.5,1.4,0.2,alpestris-blue", "", "5.1,3.5,1.4,0.2,alpestris-blue",
             "x,3.5,1.4,0.2,sp", "5,3,1,0.2", "4.9,3.0,1.4,0.2,Sp ,extra"]
    parsed = {r["line_no"]: r for r in src.parse_flower_lines(_lines(spark, lines)).collect()}
    assert sorted(parsed) == [1, 3, 6]
    assert parsed[6]["species"] == "Sp "
    assert {r["line_no"] for r in src.flower_rejects(_lines(spark, lines)).collect()} == {4, 5}


def test_passenger_csv_quoting(spark):
    # Made-up manifest lines: quoting, doubled quotes, empty fields, bad quoting.
    lines = [
        '1,1,"Smith, Mrs. ""Ann""",female,,1,0,PC 17599,71.28,C85,C',
        '"0","3","Doe, Mr. John","male","22","1","0","A/5 21171","7.25","",""',
        '0,3,"Unterminated, Mr. X,male,22,1,0,A,7.25,,S',
        '0,3,"Short, Mr. Y",male,22',
    ]
    df = _lines(spark, lines)
    parsed = {r["line_no"]: r for r in src.parse_passenger_lines(df).collect()}
    assert sorted(parsed) == [1, 2]
    assert parsed[1]["name"] == 'Smith, Mrs. "Ann"'
    assert parsed[1]["age"] == "" and parsed[2]["cabin"] == ""
    assert parsed[2]["sex"] == "male" and parsed[2]["embarked"] == ""
    reasons = {r["line_no"]: r["reason"] for r in src.passenger_line_rejects(df).collect()}
    assert reasons == {3: "unterminated_quote", 4: "too_few_fields"}


def test_passenger_class_code(spark):
    rows = [("1", "1", "female", ""), ("0", "3", "male", "15.9"), ("0", "3", "male", "16"),
            ("1", "2", "female", "16"), ("0", "2", "other", "30"), ("0", "2", "male", "unknown")]
    parsed = spark.createDataFrame(
        [("f", i + 1, s, p, s, sex, age, "0") for i, (s, p, sex, age) in enumerate(rows)],
        "src_file string, line_no bigint, survived string, pclass string, name string, "
        "sex string, age string, sibsp string")
    feats = classify._passenger_features(parsed)
    got = {r["line_no"]: (r["class_code"], r["age"]) for r in feats.filter(
        F.col("reason").isNull()).collect()}
    assert got == {1: (0.0, 0.0), 2: (0.0, 15.9), 3: (1.0, 16.0), 4: (2.0, 16.0), 5: (-1.0, 30.0)}
    assert [r["line_no"] for r in feats.filter(F.col("reason").isNotNull()).collect()] == [6]


def test_naive_bayes_closed_form_and_ties(spark):
    rows = spark.createDataFrame([(0.0, 1.0, 0.0), (0.0, 2.0, 0.0), (1.0, 0.0, 3.0)],
                                 "label double, a double, b double")
    model = {(r["label"], r["feature"]): r for r in naive_bayes.fit(rows, ["a", "b"]).collect()}
    import math
    assert math.isclose(model[(0.0, "a")]["log_prior"], math.log(3 / 5))
    assert math.isclose(model[(0.0, "a")]["log_likelihood"], math.log(4 / 5))
    assert math.isclose(model[(1.0, "b")]["log_likelihood"], math.log(4 / 5))
    # Equal scores go to the smaller label.
    tied = [{"label": c, "feature": "a", "log_prior": 0.0, "log_likelihood": -1.0}
            for c in (1.0, 0.0)]
    pred = spark.range(1).select(F.lit(1.0).alias("a")).select(
        naive_bayes.prediction(tied, ["a"]).alias("p")).first()["p"]
    assert pred == 0.0


def test_seeded_split_is_repeatable_and_sized(spark):
    rows = spark.range(5000).select(F.lit("f").alias("src_file"), F.col("id").alias("line_no"))
    a = seeded_split(rows, ["src_file", "line_no"]).collect()
    b = seeded_split(rows.repartition(7), ["src_file", "line_no"]).collect()
    assert {(r["line_no"], r["side"]) for r in a} == {(r["line_no"], r["side"]) for r in b}
    train = sum(r["side"] == "train" for r in a)
    assert abs(train - 3000) <= 3 * (5000 * 0.24) ** 0.5 + 1


def test_session_doc_rules(spark):
    # Made-up session documents covering each reading rule.
    good = {"user": 7, "session": "s", "start": "100", "end": 200, "kid": "true",
            "played": {"m1": 5}, "hover": None, "segment": 3}
    lines = [json.dumps(good), "", '{"user": "u", "start": ', json.dumps({"start": "12x"}),
             json.dumps({"user": "u", "kid": "null"}), json.dumps({"start": -5, "end": "-3"})]
    df = spark.createDataFrame([("d", i + 1, t) for i, t in enumerate(lines)],
                               "doc_file string, line_no bigint, line string")
    parsed = {r["line_no"]: r for r in docs.parse_session_docs(df).collect()}
    assert sorted(parsed) == [1, 5, 6]
    r = parsed[1]
    assert (r["user"], r["start"], r["end"], r["kid"]) == ("7", 100, 200, True)
    assert r["played"] == {"m1": "5"} and r["hover"] == [] and r["reviewed"] == {}
    assert (parsed[5]["start"], parsed[5]["kid"]) == (0, None)
    assert (parsed[6]["start"], parsed[6]["end"]) == (-5, -3)
    reasons = {r["line_no"]: r["reason"] for r in docs.session_doc_rejects(df).collect()}
    assert reasons == {2: "blank", 3: "unparseable", 4: "bad_number"}


def test_latest_session_docs_keep_final_snapshots(spark):
    import os

    import duckdb

    from conftest import sf_dir
    from kestrel.plans import session_docs
    from kestrel.plans import session_docs_sql as dsql
    for folder in [sf_dir("sf0.01"), sf_dir("odd")]:
        con = duckdb.connect()
        path = os.path.join(folder, "session_docs.parquet")
        con.execute(f"CREATE VIEW session_docs AS SELECT * FROM read_parquet('{path}')")
        want = sorted(con.execute(dsql.LATEST_SESSION_DOC_KEYS_SQL).fetchall())
        got = sorted((r["doc_file"], r["line_no"])
                     for r in session_docs.latest_session_docs(spark, folder).collect())
        assert got == want
