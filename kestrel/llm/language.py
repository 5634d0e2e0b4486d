"""Language identification with hyperdimensional profiles.

Every letter gets a fixed random vector of +1 and -1. An n-gram's vector is the
product of its letters' vectors, each rotated by the letter's place; a text's
vector is the sum over its n-grams. A language's prototype is the mean direction
of its training texts, and a text gets the language whose prototype has the
largest cosine with it, both taken relative to the mean of all prototypes, which
carries what the languages share.

That cosine only ranks the languages: its largest value is positive for any text.
Whether a text is in one of them at all is told by its mean n-gram's product with the
plain prototypes, which doesn't depend on the text's length, as a share of what
labelled texts of the language reach.

Texts that are null or hold no letter get the language ``und`` and score 0. Rows
without a text or language, or whose text has no letter, don't train. A table
without any usable training row predicts ``und`` throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import fresh
from kestrel.session import table

DIMENSIONS = 1024
NGRAM = 3
UNKNOWN = "und"
#: Texts that fit the prototypes, at most about this many; more rows add no accuracy.
TRAINING_DOCS = 50_000
#: Texts that a language keeps of its own in that choice, or all if it has fewer.
LANGUAGE_DOCS = 500
#: Tasks that bundle the training texts.
TRAINING_TASKS = 32
#: Share of its labelled texts' mean product below which a text is not in a language. Whole
#: labelled texts stay above it; random letters and other languages are below.
LEAST_FIT = 0.25
#: Texts of fewer n-grams are too short to tell that they are in no known language.
LEAST_NGRAMS = 30
#: Characters read at a time, so that memory doesn't follow a text's length.
SLICE = 1 << 20
#: Texts whose vectors are computed by one matrix product.
BLOCK = 128


@dataclass(frozen=True)
class LanguageModel:
    """Unit prototypes relative to their common ``mean``, one row per language.

    ``plain`` are the unit prototypes as they are, and ``typical`` is the product of each
    with the mean n-gram of a text in its language.
    """

    languages: list[str]
    prototypes: np.ndarray
    mean: np.ndarray
    plain: np.ndarray
    typical: np.ndarray


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@cache
def _letter_vector(code: int) -> np.ndarray:
    bits = np.random.default_rng([17, code]).integers(0, 2, DIMENSIONS, dtype=np.int8)
    return bits * 2 - 1


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text's letters and single blanks, and their counts."""
    ids, counts = [], []
    carry = np.array([32], np.int64)
    text = text or ""
    for start in range(0, len(text), SLICE):
        part = text[start:start + SLICE].lower().encode("utf-32-le", "surrogatepass")
        codes = np.frombuffer(part, np.uint32).astype(np.int64)
        codes = np.concatenate([carry, np.where(_letters()[codes], codes, 32)])
        codes = codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])]
        if len(codes) >= NGRAM:
            grams = (codes[:-2] << 42) | (codes[1:-1] << 21) | codes[2:]
            found, n = np.unique(grams, return_counts=True)
            ids.append(found)
            counts.append(n)
            carry = codes[-2:]
        else:
            carry = codes
    if not ids:
        # One letter or none: the letter between blanks, if there is one.
        letter = carry[carry != 32]
        found = (np.int64(32) << 42) | (letter[:1] << 21) | 32
        return found, np.ones(len(found), np.int64)
    if len(ids) == 1:
        return ids[0], counts[0]
    found, places = np.unique(np.concatenate(ids), return_inverse=True)
    return found, np.bincount(places, np.concatenate(counts)).astype(np.int64)


def _ngram_vectors(ids: np.ndarray) -> np.ndarray:
    """The bound vectors of n-grams, one per row."""
    bound = np.ones((len(ids), DIMENSIONS), np.int8)
    for place, shift in enumerate((42, 21, 0)):
        codes, rows = np.unique((ids >> shift) & 0x1FFFFF, return_inverse=True)
        vectors = np.stack([np.roll(_letter_vector(int(c)), place) for c in codes])
        bound *= vectors[rows]
    return bound.astype(np.float32)


def text_vectors(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One unit vector per text, zero where it has no letter; its length per n-gram; the n-grams."""
    bags = [ngram_counts(t) for t in texts]
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    ids = np.unique(np.concatenate([b[0] for b in bags]))
    for start in range(0, len(ids), 1 << 14):
        part = ids[start:start + (1 << 14)]
        counts = np.zeros((len(texts), len(part)), np.float32)
        for row, (found, n) in enumerate(bags):
            lo, hi = np.searchsorted(found, [part[0], part[-1] + 1])
            counts[row, np.searchsorted(part, found[lo:hi])] = n[lo:hi]
        out += counts @ _ngram_vectors(part)
    length = np.linalg.norm(out, axis=1, keepdims=True)
    total = np.array([b[1].sum() for b in bags], np.int64)
    return np.divide(out, length, out=out, where=length > 0), length[:, 0] / np.maximum(total, 1), total


def _bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per language, sums over one task's rows: unit vectors, mean n-grams, lengths of these, rows."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for start in range(0, len(batch), BLOCK):
            rows = batch.iloc[start:start + BLOCK]
            vectors, length, _ = text_vectors(list(rows["text"]))
            vectors = np.hstack([vectors, vectors * length[:, None], length[:, None], np.ones((len(rows), 1))])
            for lang in rows["lang"].unique():
                part = vectors[(rows["lang"] == lang).to_numpy()].sum(axis=0, dtype=np.float64)
                sums[lang] = sums.get(lang, 0.0) + part
    if sums:
        yield pd.DataFrame({"lang": list(sums), "bundle": [v.tolist() for v in sums.values()]})


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                  max_docs: int = TRAINING_DOCS) -> LanguageModel:
    """Fit one prototype per language on about ``max_docs`` rows of ``labelled``.

    The rows are chosen by a hash of their text, so a rerun fits the same model. Rare
    languages keep about ``LANGUAGE_DOCS`` rows each, which can come on top.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull())
    share = max_docs / max(1, labelled.count())
    if share < 1:
        sizes = labelled.groupBy(F.col(lang).alias("lang")).agg(F.count("*").alias("size"))
        part = F.greatest(F.lit(share), LANGUAGE_DOCS / F.col("size"))
        rows = rows.join(F.broadcast(sizes), "lang").where(
            F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < part * (1 << 20)).select("text", "lang")
    sums = (
        rows.repartition(TRAINING_TASKS)
        .mapInPandas(_bundle, "lang string, bundle array<double>")
        .select("lang", F.posexplode("bundle").alias("at", "value"))
        .groupBy("lang", "at").agg(F.sum("value").alias("value"))
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("v"))
        .select("lang", "v.value").orderBy("lang").collect()
    )
    if not sums:
        none = np.zeros((0, DIMENSIONS))
        return LanguageModel([], none, np.zeros(DIMENSIONS), none, np.zeros(0))
    unit, ngrams, own, texts = np.split(
        np.array([r["value"] for r in sums]), [DIMENSIONS, 2 * DIMENSIONS, 2 * DIMENSIONS + 1], axis=1)
    length = np.maximum(np.linalg.norm(unit, axis=1, keepdims=True), 1e-12)
    # Every text is held against the others only; a language with one text takes the others' median.
    typical = ((unit * ngrams).sum(axis=1, keepdims=True) - own) / (length * np.maximum(texts - 1, 1))
    if (texts > 1).any():
        typical[texts == 1] = np.median(typical[texts > 1])
    typical = np.maximum(typical[:, 0], 1e-12)
    unit = unit / length
    mean = unit.mean(axis=0) if len(unit) > 1 else np.zeros(DIMENSIONS)
    apart = unit - mean
    apart /= np.maximum(np.linalg.norm(apart, axis=1, keepdims=True), 1e-12)
    return LanguageModel([r["lang"] for r in sums], apart.astype(np.float32), mean.astype(np.float32),
                         unit.astype(np.float32), typical)


def classify(texts: list[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The best language of each text, its cosine, cut to 0 to 1, and whether the text is in any."""
    vectors, length, total = text_vectors(texts)
    known = np.abs(vectors).max(axis=1, initial=0) > 0
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
    apart = vectors - model.mean
    cosine = apart @ model.prototypes.T
    cosine /= np.maximum(np.linalg.norm(apart, axis=1, keepdims=True), 1e-12)
    best = cosine.argmax(axis=1)
    score = np.where(known, cosine[np.arange(len(texts)), best].clip(0, 1), 0.0)
    # Cosines of unrelated vectors vary by this much; the doubt counts for the text.
    fit = (vectors @ model.plain.T + DIMENSIONS ** -0.5) * length[:, None] / model.typical
    fits = known & ((fit.max(axis=1) >= LEAST_FIT) | (total < LEAST_NGRAMS))
    return [model.languages[b] if k else UNKNOWN for b, k in zip(best, known)], score, fits


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_known``, replacing columns of these names."""

    @F.pandas_udf("lang_pred string, lang_score double, lang_known boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            langs, scores, known = [], [], []
            for start in range(0, len(batch), BLOCK):
                found, score, fits = classify(list(batch.iloc[start:start + BLOCK]), model)
                langs += found
                scores += score.tolist()
                known += fits.tolist()
            yield pd.DataFrame({"lang_pred": langs, "lang_score": scores, "lang_known": known})

    found = fresh(docs, "prediction")
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "lang_score", "lang_known")]
    return docs.select("*", predict(F.col(text)).alias(found)).select(
        *[F.col(f"`{c}`") for c in kept], f"{found}.lang_pred", f"{found}.lang_score", f"{found}.lang_known")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a fifth of them, by a hash of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    model = fit_languages(docs.where(~held_out()))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def keep_identified(docs: DataFrame) -> DataFrame:
    """Drop documents without letters and those in no known language.

    The rest keep all their columns as they are. Texts too short to tell stay.
    """
    model = fit_languages(docs)
    marked = docs.select(F.struct("*").alias("doc"), F.col("text"))
    return identify_language(marked, model).where("lang_known").select("doc.*")
