"""Airline on-time CSV lines → the nine text fields the delay job uses.

Lines are split positionally at every comma (the files have no quoting), so
the split is a plain column expression and the scan stays a narrow stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 0-based positions of the fields kept, and their names.
FIELDS = {
    0: "year", 1: "month", 2: "day_of_month", 3: "day_of_week", 5: "crs_dep_time",
    15: "dep_delay", 16: "origin", 18: "distance", 21: "cancelled",
}
MIN_FIELDS = 22

FLIGHT_COLUMNS = ["src_file", "line_no", *FIELDS.values()]


def split_lines(flight_lines: DataFrame) -> DataFrame:
    """Every line with its fields, an ``outcome`` for headers and short lines."""
    fields = F.split(F.regexp_replace(F.col("line"), "\r$", ""), ",", -1)
    # A generator keeps Spark from copying the split into every column and filter.
    split = flight_lines.select("src_file", "line_no", F.explode(F.array(fields)).alias("_f"))
    outcome = (F.when(F.col("_f")[0] == "Year", F.lit("header"))
               .when(F.size("_f") < MIN_FIELDS, F.lit("short_line")))
    return split.select(
        "src_file", "line_no", outcome.alias("outcome"),
        *[F.when(F.size("_f") >= MIN_FIELDS, F.col("_f")[i]).alias(name)
          for i, name in FIELDS.items()])


def parse_flight_lines(flight_lines: DataFrame) -> DataFrame:
    """One row per non-header line with at least 22 fields."""
    return split_lines(flight_lines).filter(F.col("outcome").isNull()).select(*FLIGHT_COLUMNS)


def flight_line_rejects(flight_lines: DataFrame) -> DataFrame:
    """Short lines with file and line number (headers are skipped, not rejected)."""
    return (split_lines(flight_lines).filter(F.col("outcome") == "short_line")
            .select("src_file", "line_no", F.lit("short_line").alias("reason")))
