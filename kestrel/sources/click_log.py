"""Raw click log lines → typed click events, plus a quarantine of unreadable lines.

Clients of the video site send JSON with drifting field names, doubled quotes
and zoned times. One pass parses every line; the accepted rows and the rejected
rows (with a reason) come out of the same projection, so a caller that needs
both can materialize it once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.text import closing_mark, numbers_as_written
from kestrel.functions.timeparse import iso_epoch_seconds

# Top-level fields are all read as raw text, so no value can fail the record by its type.
_TOP_FIELDS = ["user", "sessionID", "session_id", "createdAt", "craetedAt",
               "created_at", "type", "payload"]
TOP_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in [*_TOP_FIELDS, "_end"]]
)
_LIST_FIELDS = ["popular", "recommended", "recent", "recs", "results"]
PAYLOAD_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType())
     for name in ["itemId", "item_id", "subAction", "new", "marker", "rating", "length", "_corrupt"]]
    + [T.StructField(name, T.ArrayType(T.StringType())) for name in _LIST_FIELDS]
)
_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}

EVENT_COLUMNS = [
    "log_file", "line_no", "received_at", "user", "session", "ts", "type", "item",
    "marker", "rating", "length", "sub_action", "new_value", "popular", "recommended",
    "recent", "recs", "results", "payload_empty",
]
REJECT_COLUMNS = ["log_file", "line_no", "received_at", "line", "reason"]

# Reasons in the order they are tested; a line counts under the first that applies.
REASON_UNPARSEABLE = "unparseable"
REASON_MISSING_FIELD = "missing_field"
REASON_BAD_TIME = "bad_time"


def _read(text: Column, repaired: bool) -> Column:
    """A struct of ``obj``, the fields of ``text``, and ``repaired``; null unless it is one JSON object.

    The text is read as the first of two objects, and the second must be found whole.
    """
    mark = closing_mark(text)
    both = F.concat(F.lit("["), numbers_as_written(text), F.lit(',{"_end":'), mark, F.lit("}]"))
    parsed = F.from_json(both, T.ArrayType(TOP_SCHEMA), _JSON_OPTIONS)
    whole = F.filter(F.array(parsed), lambda p: (F.size(p) == 2) & p[0].isNotNull() & (
        F.concat(F.lit('"'), p[1]["_end"], F.lit('"')) == mark))
    return F.get(F.transform(whole, lambda p: F.struct(p[0].alias("obj"), F.lit(repaired).alias("repaired"))), F.lit(0))


def _single_quotes(line: Column) -> Column:
    """The line with every doubled quote as one, null if it has none."""
    return F.when(line.contains('""'), F.replace(line, F.lit('""'), F.lit('"')))


def with_json_object(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_obj``: the line parsed as a JSON object as is, else after turning
    every doubled quote into one; null when neither reads as an object.
    ``_repaired`` tells which."""
    line = F.col(line_col)
    # The generator keeps Spark from copying the parse into every column and filter.
    read = F.explode(F.array(F.coalesce(_read(line, False), _read(_single_quotes(line), True))))
    return lines.withColumn("_read", read).select(
        *lines.columns, F.col("_read.obj").alias("_obj"), F.col("_read.repaired").alias("_repaired"))


def json_text(line_col: str = "line") -> Column:
    """The text that ``with_json_object`` read: the line, or its quote repair."""
    line = F.col(line_col)
    return F.when(F.col("_repaired"), _single_quotes(line)).otherwise(line)


def parse_lines(click_log: DataFrame) -> DataFrame:
    """Every input row with its typed event columns and a ``reason``.

    ``reason`` is null for accepted rows. Duplicate rows are not removed here,
    so a caller can deduplicate after its own shuffle.
    """
    obj = with_json_object(click_log.select("log_file", "line_no", "received_at", "line"))
    o = F.col("_obj")
    payload_text = o["payload"]
    time_text = F.coalesce(o["createdAt"], o["craetedAt"], o["created_at"])
    # Generators keep Spark from working these out again for every filter.
    obj = obj.withColumn("_typed", F.explode(F.array(F.struct(
        F.from_json(numbers_as_written(payload_text), PAYLOAD_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt"}).alias("payload"),
        iso_epoch_seconds(time_text).alias("ts")))))
    payload = F.col("_typed.payload")
    # A readable object that starts with a key isn't empty; other payloads are looked at again.
    filled = F.when(payload_text.startswith('{"') & payload["_corrupt"].isNull(), F.lit(True)).otherwise(
        F.coalesce(F.size(F.json_object_keys(payload_text)), F.lit(0)) > 0)
    typed = obj.select(
        "log_file", "line_no", "received_at", "line",
        o.isNotNull().alias("_readable"),
        o["user"].alias("user"),
        F.coalesce(o["sessionID"], o["session_id"]).alias("session"),
        time_text.alias("_time"),
        F.col("_typed.ts"),
        o["type"].alias("type"),
        F.coalesce(payload["itemId"], payload["item_id"]).alias("item"),
        payload["marker"].alias("marker"),
        payload["rating"].alias("rating"),
        payload["length"].alias("length"),
        payload["subAction"].alias("sub_action"),
        payload["new"].alias("new_value"),
        *[F.coalesce(payload[name], F.array().cast("array<string>")).alias(name)
          for name in _LIST_FIELDS],
        (~filled).alias("payload_empty"),
    )
    reason = (
        F.when(~F.col("_readable"), F.lit(REASON_UNPARSEABLE))
        .when(F.col("user").isNull() | F.col("session").isNull()
              | F.col("_time").isNull() | F.col("type").isNull(), F.lit(REASON_MISSING_FIELD))
        .when(F.col("ts").isNull(), F.lit(REASON_BAD_TIME))
    )
    return typed.withColumn("reason", reason).drop("_readable", "_time")


def accepted(parsed: DataFrame) -> DataFrame:
    """Typed events of ``parse_lines`` output, in the event column order."""
    return parsed.filter(F.col("reason").isNull()).select(*EVENT_COLUMNS)


def rejected(parsed: DataFrame) -> DataFrame:
    """Quarantined lines of ``parse_lines`` output with their reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def parse_click_events(click_log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Typed click events, rows repeated in every column once.

    ``columns`` names what the caller reads. Repeats are removed after the parse,
    so only the line's position and these columns are shuffled.
    """
    events = accepted(parse_lines(click_log))
    if columns is not None:
        events = events.select("log_file", "line_no", *[
            c for c in columns if c not in ("log_file", "line_no")])
    return events.distinct()


def click_rejects(click_log: DataFrame) -> DataFrame:
    """Rejected lines with their reason, rows repeated in every column once."""
    return rejected(parse_lines(click_log)).distinct()


def reject_counts(rejects: DataFrame) -> DataFrame:
    """Rejected lines per reason."""
    return rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))
