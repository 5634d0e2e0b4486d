"""Line parsers for the lexicon, flower and passenger files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import is_integer, is_number

# --- sentiment lexicon: term<TAB>score ---------------------------------------


def lexicon_lines(lines: DataFrame) -> DataFrame:
    """Every lexicon line with ``term``, ``score`` and a ``reason`` when rejected."""
    fields = F.split(F.col("line"), "\t", -1)
    split = lines.select("src_file", "line_no", fields.alias("_f"))
    score_text = F.col("_f")[1]
    reason = (F.when(F.size("_f") < 2, F.lit("too_few_fields"))
              .when(F.col("_f")[0] == "", F.lit("empty_term"))
              .when(~is_integer(score_text) | score_text.try_cast("int").isNull(),
                    F.lit("bad_score")))
    return split.select(
        "src_file", "line_no",
        F.when(F.size("_f") >= 2, F.col("_f")[0]).alias("term"),
        F.when(F.size("_f") >= 2, score_text.try_cast("int")).alias("score"),
        reason.alias("reason"))


def parse_lexicon_lines(lines: DataFrame) -> DataFrame:
    return (lexicon_lines(lines).filter(F.col("reason").isNull())
            .select("src_file", "line_no", "term", "score"))


def lexicon_rejects(lines: DataFrame) -> DataFrame:
    return lexicon_lines(lines).filter(F.col("reason").isNotNull()).select(
        "src_file", "line_no", "reason")


# --- flower measurements: four numbers and a species ----------------------------

FLOWER_FIELDS = ["sepal_l", "sepal_w", "petal_l", "petal_w"]


def flower_lines(lines: DataFrame) -> DataFrame:
    """Non-empty flower lines with typed fields and a ``reason`` when rejected."""
    fields = F.split(F.col("line"), ",", -1)
    split = lines.filter(F.col("line") != "").select("src_file", "line_no", fields.alias("_f"))
    ok = F.size("_f") >= 5
    for i in range(4):
        ok = ok & is_number(F.col("_f")[i])
    return split.select(
        "src_file", "line_no",
        *[F.when(ok, F.col("_f")[i].try_cast("double")).alias(name)
          for i, name in enumerate(FLOWER_FIELDS)],
        F.when(ok, F.col("_f")[4]).alias("species"),
        F.when(~ok, F.lit("bad_record")).alias("reason"))


def parse_flower_lines(lines: DataFrame) -> DataFrame:
    return (flower_lines(lines).filter(F.col("reason").isNull())
            .select("src_file", "line_no", *FLOWER_FIELDS, "species"))


def flower_rejects(lines: DataFrame) -> DataFrame:
    return flower_lines(lines).filter(F.col("reason").isNotNull()).select(
        "src_file", "line_no", "reason")


# --- passenger manifest: quoted CSV ---------------------------------------------

PASSENGER_FIELDS = ["survived", "pclass", "name", "sex", "age", "sibsp", "parch", "ticket",
                    "fare", "cabin", "embarked"]
# A field is either quoted (commas literal, "" for a quote) or unquoted.
# Possessive repeats take a field of any length without growing the stack.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_RECORD = rf"^{_FIELD}(?:,{_FIELD})*+$"
_EACH_FIELD = rf'(?<=^|,)("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'


def passenger_lines(lines: DataFrame) -> DataFrame:
    """Every passenger line with its eleven unquoted fields and a ``reason``."""
    raw = F.regexp_extract_all(F.col("line"), F.lit(_EACH_FIELD), 1)
    unquoted = F.transform(raw, lambda f: F.when(
        f.startswith('"'), F.regexp_replace(F.substring(f, 2, F.length(f) - 2), '""', '"'))
        .otherwise(f))
    parsed = lines.select(
        "src_file", "line_no", F.col("line").rlike(_RECORD).alias("_ok"),
        F.explode(F.array(unquoted)).alias("_f"))
    reason = (F.when(~F.col("_ok"), F.lit("unterminated_quote"))
              .when(F.size("_f") < len(PASSENGER_FIELDS), F.lit("too_few_fields")))
    return parsed.select(
        "src_file", "line_no",
        *[F.when(reason.isNull(), F.col("_f")[i]).alias(name)
          for i, name in enumerate(PASSENGER_FIELDS)],
        reason.alias("reason"))


def parse_passenger_lines(lines: DataFrame) -> DataFrame:
    return (passenger_lines(lines).filter(F.col("reason").isNull())
            .select("src_file", "line_no", *PASSENGER_FIELDS))


def passenger_line_rejects(lines: DataFrame) -> DataFrame:
    return passenger_lines(lines).filter(F.col("reason").isNotNull()).select(
        "src_file", "line_no", "reason")
