"""Quality rules whose cutoffs bound the share of good documents they reject.

Each rule compares one measure of a text with a cutoff. Labelled good documents
show how many of them a cutoff would reject. An exact binomial test accepts a
cutoff only if a true rejection rate above the limit would hardly ever give so few
rejections. Cutoffs are tested from the loosest on, up to the first that fails, so
the error rate is divided only by the number of rules and strata. Where labels are
too few to prove anything, the rule rejects nothing.

A stratum is a language; a null language is a stratum of its own. Null texts have
no words. Null or repeated labels: rows without id or label don't count, and a
document that anybody calls good is good.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.common import WORD, bind, saved
from kestrel.session import table

MIN_WORDS = 50
#: Percent of words in repeated three-word windows above which a text fails outright.
MAX_REPEATED = 50
#: Share of good documents that all rules together may reject in a stratum, and the
#: chance of being wrong about that in any stratum.
MAX_FALSE_REJECTION = 0.04
ERROR_RATE = 0.05
#: Each rule's measure and its cutoffs, from loose to strict. Above a cutoff is rejected.
RULES = {
    "symbol_share": [0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.08, 0.06, 0.05, 0.04, 0.03, 0.02, 0.01],
    "capital_share": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1],
    "dup_line_share": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1],
    "repeat_share": [0.5, 0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1],
}


def _repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that the text has twice or more.

    Windows are sorted as one number each: the hash above, the place in as many low
    bits as the text needs. Equal hashes then stand side by side.
    """
    bits = F.length(F.bin(F.size(words).cast("long"))).cast("int")

    def by_bits(n: Column) -> Column:
        place = lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), n) - 1)
        high = lambda x: F.call_function("shiftright", x, n)
        windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.coalesce(
            F.call_function("shiftleft", high(F.xxhash64(*[F.get(words, i + k) for k in range(3)])), n)
            .bitwiseOR(i.cast("long")), F.lit(0).cast("long")))

        def repeated(ordered: Column) -> Column:
            same = lambda x, i: F.coalesce(high(F.get(ordered, i)) == high(x), F.lit(False))
            return F.filter(ordered, lambda x, i: same(x, i + 1) | same(x, i - 1))

        places = F.sort_array(F.transform(bind(F.sort_array(windows), repeated), place))
        start = F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(places, start, lambda a, p: F.struct(
            p.alias("last"), (a["n"] + F.least(F.lit(3), p - a["last"])).alias("n")), lambda a: a["n"])

    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(bind(bits, by_bits))


def measures(docs: DataFrame) -> DataFrame:
    """doc_id, lang, the base measures of each text, and what the rules compare."""
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(WORD))
    counted = bind(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        bind(F.transform(w, lambda x: F.xxhash64(x)), _repeated_words).alias("n_repeat_words")))
    doubled = bind(lines, lambda x: F.struct(
        F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    without = lambda pattern: (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")
    rows = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), counted.alias("w"), doubled.alias("l"),
                       without("[#*$%&|<>]+").alias("n_symbols"), without("[A-Z]+").alias("n_capitals"))
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    return rows.select(
        "doc_id", "lang", "w.n_words", "w.word_chars", "n_symbols", "l.n_dup_lines", "w.n_repeat_words",
        share(F.col("n_symbols"), F.col("w.word_chars")).alias("symbol_share"),
        share(F.col("n_capitals"), F.col("w.word_chars")).alias("capital_share"),
        share(F.col("l.n_dup_lines"), F.col("l.n_lines")).alias("dup_line_share"),
        share(F.col("w.n_repeat_words"), F.col("w.n_words")).alias("repeat_share"))


def at_most(rejected: Column, n: Column, rate: float) -> Column:
    """The chance of ``rejected`` or fewer out of ``n`` at a true ``rate``; 1 from the mean on."""
    # The largest term in logarithms, then the smaller ones relative to it.
    largest = F.aggregate(F.sequence(F.lit(1), rejected), F.lit(0.0), lambda a, i: a + F.log((n - i + 1) / i))
    smaller = F.aggregate(
        F.sequence(F.lit(1), rejected), F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum")),
        lambda a, i: bind(a["term"] * (rejected - i + 1) / (n - rejected + i) * ((1 - rate) / rate),
                          lambda t: F.struct(t.alias("term"), (a["sum"] + t).alias("sum"))), lambda a: a["sum"])
    none = (n - rejected) * F.log(F.lit(1 - rate))
    return (F.when(rejected >= n * rate, 1.0).when(rejected == 0, F.exp(none))
            .otherwise(F.exp(largest + rejected * F.log(F.lit(rate)) + none) * smaller))


def certified_cutoffs(good: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION,
                      error_rate: float = ERROR_RATE) -> DataFrame:
    """One row per ``lang`` of ``good`` with the strictest cutoff proven safe for each rule, or null."""
    passed = [F.struct(F.lit(rule).alias("rule"), sum((F.col(rule) > c).cast("int") for c in cuts).alias("level"))
              for rule, cuts in RULES.items()]
    # Cutoffs fall, so a value above n of them is above the last n.
    counts = good.select("lang", F.explode(F.array(*passed)).alias("p")).groupBy(
        "lang", "p.rule", "p.level").agg(F.count("*").alias("docs"))
    tables = [F.struct(F.lit(rule).alias("rule"), F.lit(i).alias("place"), F.lit(float(c)).alias("cutoff"),
                       F.lit(len(cuts) - i).alias("level"))
              for rule, cuts in RULES.items() for i, c in enumerate(cuts)]
    strata = counts.groupBy("lang", "rule").agg(F.sum("docs").alias("n"), F.map_from_entries(
        F.collect_list(F.struct("level", "docs"))).alias("by_level"))
    rejected = F.aggregate(F.map_entries("by_level"), F.lit(0).cast("long"), lambda a, e: a + F.when(
        e["key"] >= F.col("c.level"), e["value"]).otherwise(0))
    tested = (strata.withColumn("c", F.explode(F.filter(F.array(*tables), lambda t: t["rule"] == F.col("rule"))))
              .select("lang", "rule", "n", "c.place", "c.cutoff", rejected.alias("rejected")))
    n_strata = F.size(F.collect_set(F.coalesce("lang", F.lit("\0"))).over(Window.partitionBy(F.lit(0))))
    chance = at_most(F.col("rejected"), F.col("n"), max_false_rejection / len(RULES))
    safe = (chance <= error_rate / (len(RULES) * n_strata)).cast("int")
    so_far = Window.partitionBy("lang", "rule").orderBy("place")
    accepted = (tested.withColumn("safe", safe).withColumn("safe", F.min("safe").over(so_far))
                .where(F.col("safe") == 1))
    return accepted.groupBy("lang").agg(*[
        F.min(F.when(F.col("rule") == rule, F.col("cutoff"))).alias(f"max_{rule}") for rule in RULES])


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The measures of every document, base_failed, and whether the rules keep it."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    rows = saved(measures(docs).withColumn("base_failed", failed), "measures")
    good = labels.groupBy(F.col("doc_id").alias("labelled")).agg(F.max("quality").alias("good")).where("good = 1")
    holdout = rows.where(~F.col("base_failed")).join(good, F.col("doc_id") == F.col("labelled"))
    cutoffs = saved(certified_cutoffs(holdout).withColumnRenamed("lang", "stratum"), "cutoffs")
    above = F.lit(False)
    for rule in RULES:
        above = above | F.coalesce(F.col(rule) > F.col(f"max_{rule}"), F.lit(False))
    return rows.join(cutoffs, F.col("lang").eqNullSafe(F.col("stratum")), "left").withColumn(
        "kept", ~F.col("base_failed") & ~above).drop("stratum")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether the certified rules keep it."""
    return judge(table(spark, data_dir, "documents"), table(spark, data_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
