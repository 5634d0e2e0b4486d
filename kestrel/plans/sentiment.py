"""Scoring texts with the sentiment lexicon.

All terms are searched for at once: an automaton over them goes through each text a
single time and names every term that ends at a place, overlapping ones too. Whether
a term stands by itself is looked at only where one was found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from unicodedata import category

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.plans.lexicon import sentiment_lexicon_buckets
from kestrel.session import table

BUCKETS = ["very_negative", "negative", "positive", "very_positive"]
#: Terms that are sent to every task, each about 100 bytes. Lexicons are far smaller.
MAX_TERMS = 1_000_000
#: Characters with the Unicode property White_Space.
WHITE_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def plain(text: str | None) -> str:
    """Text in lower case with one space for each run of white space."""
    return WHITE_SPACE.sub(" ", (text or "").lower())


def _in_word(char: str) -> bool:
    """Letters, marks, numbers and hyphens: a term next to one is part of a longer word."""
    return char == "-" or category(char)[0] in "LMN"


class TermCounter:
    """Counts the terms of every bucket in texts."""

    def __init__(self, terms: list[tuple[str, str]]):
        found: dict[str, set[int]] = {}
        for bucket, term in terms:
            if plain(term).strip(" "):
                found.setdefault(plain(term).strip(" "), set()).add(BUCKETS.index(bucket))
        self.automaton = ahocorasick.Automaton()
        for term, buckets in found.items():
            self.automaton.add_word(term, (len(term), sorted(buckets)))
        if found:
            self.automaton.make_automaton()

    def __call__(self, text: str | None) -> list[int]:
        counts, text = [0] * len(BUCKETS), plain(text)
        for last, (size, buckets) in self.automaton.iter(text) if len(self.automaton) else ():
            before, after = last - size, last + 1
            if (before < 0 or not _in_word(text[before])) and (after == len(text) or not _in_word(text[after])):
                for bucket in buckets:
                    counts[bucket] += 1
        return counts


def count_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``doc_id`` and the occurrences of each bucket's ``terms`` (bucket, term) in ``text``, for every row."""
    known = [tuple(r) for r in terms.select("bucket", "term").limit(MAX_TERMS + 1).collect()]
    if len(known) > MAX_TERMS:
        raise ValueError(f"a lexicon may have {MAX_TERMS} terms; score with parts of it and add the counts")
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TermCounter(shared.value)
        for batch in batches:
            counts = np.array([counter(t) for t in batch.column("text").to_pylist()], np.int64).reshape(-1, len(BUCKETS))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, counts.T)], ["doc_id", *BUCKETS])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        count, "doc_id bigint, " + ", ".join(f"{bucket} bigint" for bucket in BUCKETS))


def score_text_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often terms of each polarity occur in every document, and which side prevails (−1 to 1)."""
    counts = count_terms(table(spark, data_dir, "documents"), sentiment_lexicon_buckets(spark, data_dir))
    good, bad = F.col("positive") + F.col("very_positive"), F.col("negative") + F.col("very_negative")
    return counts.withColumn("sentiment", F.when(good + bad > 0, (good - bad) / (good + bad)))
