"""Sentiment counts against a plain search for every term, on the tables and on made-up texts."""

import re

import pytest
import regex

from kestrel.plans import lexicon, sentiment

from conftest import sf_dir

TERMS = [("positive", "good"), ("very_positive", "Good  morning"), ("negative", "good"), ("negative", "so-so "), ("positive", "na na"),
         ("negative", "!"), ("very_negative", " "), ("positive", "GOOD"), ("positive", "é")]
TEXTS = [None, "", "Good \nMORNING, good-bye goodness good", "na na na na", "so-so! -good good", "!!a!", "é é É é2", "good_good"]


def plain_counts(text, terms):
    """Every bucket's terms, each searched for by itself."""
    space = lambda s: regex.sub(r"\p{White_Space}+", " ", (s or "").lower())
    text, out = space(text), []
    for bucket in sentiment.BUCKETS:
        own = {space(term).strip(" ") for b, term in terms if b == bucket} - {""}
        out.append(sum(len(regex.findall(rf"(?<![\p{{L}}\p{{M}}\p{{N}}-]){re.escape(t)}(?![\p{{L}}\p{{M}}\p{{N}}-])", text,
                                         overlapped=True)) for t in own))
    return out


def test_made_up_texts(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, positive string")
    rows = sentiment.count_terms(docs, spark.createDataFrame(TERMS, "bucket string, term string")).collect()
    assert {r.doc_id: list(r[1:]) for r in rows} == {i: plain_counts(t, TERMS) for i, t in enumerate(TEXTS)}
    none = spark.createDataFrame([], "bucket string, term string")
    assert {sum(r[1:]) for r in sentiment.count_terms(docs, none).collect()} == {0}


@pytest.mark.parametrize("sf", ["sf0.001"])
def test_documents_equal_a_search_per_term(spark, sf):
    terms = [(r.bucket, r.term) for r in lexicon.sentiment_lexicon_buckets(spark, sf_dir(sf)).collect()]
    texts = {r.doc_id: r.text for r in sentiment.table(spark, sf_dir(sf), "documents").select("doc_id", "text").collect()}
    rows = sentiment.score_text_sentiment(spark, sf_dir(sf)).collect()
    assert len(rows) == len(texts)
    for r in sorted(rows, key=lambda r: r.doc_id)[::16]:
        worst, bad, good, best = plain_counts(texts[r.doc_id], terms)
        total = worst + bad + good + best
        assert tuple(r[1:]) == (worst, bad, good, best, (good + best - bad - worst) / total if total else None)
