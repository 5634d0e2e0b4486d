"""Session profile documents written by an upstream reducer → typed session rows.

Numbers may be quoted, ``kid`` may be a boolean or its text, collections may be
missing or null, and some lines are blank, truncated or carry unknown fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.text import is_one_json_value, numbers_as_written
from kestrel.operators.sessions import LIST_KINDS

REVIEW_TYPE = T.StructType([T.StructField("rating", T.StringType()),
                            T.StructField("length", T.StringType())])
_LISTS = [*LIST_KINDS, "actions"]
# Scalars are read as raw text; collections typed. A collection of the wrong
# shape marks the corrupt column, so object-ness is re-checked only then.
DOC_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in ["user", "session", "start", "end", "kid"]]
    + [T.StructField(name, T.ArrayType(T.StringType())) for name in _LISTS]
    + [T.StructField("played", T.MapType(T.StringType(), T.StringType())),
       T.StructField("rated", T.MapType(T.StringType(), T.StringType())),
       T.StructField("reviewed", T.MapType(T.StringType(), REVIEW_TYPE)),
       T.StructField("_corrupt", T.StringType())]
)
_JSON_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false"}

SESSION_DOC_COLUMNS = [
    "doc_file", "line_no", "user", "session", "start", "end", "kid", *_LISTS,
    "played", "rated", "reviewed",
]

INTEGER_PATTERN = r"^-?[0-9]+$"


def _integer_or_zero(text: Column) -> Column:
    """Missing → 0; an integer text → its value; anything else → null."""
    return F.when(text.isNull(), F.lit(0).cast("bigint")).otherwise(
        F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint")))


def parse_lines(session_docs: DataFrame) -> DataFrame:
    """Every line with its typed columns and a ``reason`` (null when accepted)."""
    parsed = session_docs.select(
        "doc_file", "line_no", "line",
        F.explode(F.array(F.from_json(numbers_as_written(F.col("line")), DOC_SCHEMA,
                                      _JSON_OPTIONS))).alias("_doc"))
    d = F.col("_doc")
    as_text = F.from_json(F.col("line"), "user string, _corrupt string", _JSON_OPTIONS)
    is_object = d.isNotNull() & (d["_corrupt"].isNull()
                                 | (as_text["_corrupt"].isNull()
                                    & F.json_object_keys(F.col("line")).isNotNull()))
    is_object = is_object & is_one_json_value(F.col("line"))
    empty_list = F.array().cast("array<string>")
    out = parsed.select(
        "doc_file", "line_no", "line",
        is_object.alias("_object"),
        d["user"].alias("user"),
        d["session"].alias("session"),
        _integer_or_zero(d["start"]).alias("start"),
        _integer_or_zero(d["end"]).alias("end"),
        F.when(d["kid"] == "true", F.lit(True)).when(d["kid"] == "false", F.lit(False))
        .alias("kid"),
        *[F.coalesce(d[name], empty_list).alias(name) for name in _LISTS],
        F.coalesce(d["played"], F.create_map().cast("map<string,string>")).alias("played"),
        F.coalesce(d["rated"], F.create_map().cast("map<string,string>")).alias("rated"),
        F.coalesce(d["reviewed"], F.create_map().cast(
            "map<string,struct<rating:string,length:string>>")).alias("reviewed"),
    )
    reason = (F.when(F.col("line") == "", F.lit("blank"))
              .when(~F.col("_object"), F.lit("unparseable"))
              .when(F.col("start").isNull() | F.col("end").isNull(), F.lit("bad_number")))
    return out.withColumn("reason", reason).drop("_object")


def parse_session_docs(session_docs: DataFrame) -> DataFrame:
    """Typed session rows of the readable lines."""
    return parse_lines(session_docs).filter(F.col("reason").isNull()).select(*SESSION_DOC_COLUMNS)


def session_doc_rejects(session_docs: DataFrame) -> DataFrame:
    """Unreadable lines with file, line number and reason."""
    return (parse_lines(session_docs).filter(F.col("reason").isNotNull())
            .select("doc_file", "line_no", "line", "reason"))
