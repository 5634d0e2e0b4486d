"""Independent SQL statements (DuckDB dialect) for the flight queries, over the raw
``flight_lines`` table. Tests run it next to the Spark jobs and compare."""

from __future__ import annotations

from kestrel.functions.holidays import DEFAULT_HOLIDAYS

_HOLIDAY_LIST = ", ".join(f"DATE '{d}'" for d in DEFAULT_HOLIDAYS)

PARSED_FLIGHTS_SQL = """
WITH s AS (
  SELECT src_file, line_no, string_split(regexp_replace(line, '\\r$', ''), ',') AS f
  FROM flight_lines
)
SELECT src_file, line_no, f[1] AS year, f[2] AS month, f[3] AS day_of_month,
       f[4] AS day_of_week, f[6] AS crs_dep_time, f[16] AS dep_delay, f[17] AS origin,
       f[19] AS distance, f[22] AS cancelled
FROM s WHERE f[1] <> 'Year' AND len(f) >= 22
"""


def _int(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[+-]?[0-9]+') "
            f"THEN TRY_CAST({col} AS BIGINT) END")


TYPED_FLIGHTS_SQL = f"""
WITH p AS ({PARSED_FLIGHTS_SQL}),
t AS (
  SELECT src_file, line_no, origin, cancelled,
         {_int('year')} AS y, {_int('month')} AS mo, {_int('day_of_month')} AS dm,
         {_int('day_of_week')} AS dw, {_int('crs_dep_time')} AS dep, {_int('dep_delay')} AS delay,
         {_int('distance')} AS dist
  FROM p
)
SELECT *, TRY_CAST(format('{{:04d}}-{{:02d}}-{{:02d}}', y, mo, dm) AS DATE) AS fd FROM t
"""

# Days part of the calendar period from each holiday to each date, then the
# smallest absolute value per date.
HOLIDAY_DISTANCE_SQL = f"""
WITH p AS ({PARSED_FLIGHTS_SQL}),
dates AS (
  SELECT DISTINCT TRY_CAST(format('{{:04d}}-{{:02d}}-{{:02d}}', {_int('year')}, {_int('month')},
                                  {_int('day_of_month')}) AS DATE) AS fd
  FROM p
),
h AS (SELECT unnest([{_HOLIDAY_LIST}]) AS hd),
pairs AS (
  SELECT fd, hd,
         (year(fd) * 12 + month(fd)) - (year(hd) * 12 + month(hd)) AS m,
         day(fd) - day(hd) AS k
  FROM dates, h WHERE fd IS NOT NULL
)
SELECT fd AS flight_date,
       CAST(least(3000, min(abs(CASE
            WHEN m > 0 AND k < 0 THEN date_diff('day', CAST(hd + to_months(CAST(m - 1 AS INTEGER)) AS DATE), fd)
            WHEN m < 0 AND k > 0 THEN k - day(last_day(fd))
            ELSE k END))) AS INTEGER) AS period_days,
       CAST(least(3000, min(abs(date_diff('day', hd, fd)))) AS INTEGER) AS days
FROM pairs GROUP BY fd
"""

FLIGHT_FEATURES_SQL = f"""
WITH t AS ({TYPED_FLIGHTS_SQL}),
hol AS ({HOLIDAY_DISTANCE_SQL})
SELECT src_file, line_no, CAST(y AS INTEGER) AS year, strftime(fd, '%Y%m%d') AS date_key,
       CAST(delay AS INTEGER) AS dep_delay, CASE WHEN delay >= 15 THEN 1.0 ELSE 0.0 END AS label,
       CAST(mo AS DOUBLE) AS month, CAST(dm AS DOUBLE) AS day_of_month,
       CAST(dw AS DOUBLE) AS day_of_week, CAST(floor(dep / 100) AS DOUBLE) AS hour,
       CAST(dist AS DOUBLE) AS distance, CAST(hol.period_days AS DOUBLE) AS holiday_days
FROM t JOIN hol ON hol.flight_date = t.fd
WHERE cancelled = '0' AND origin = 'ORD' AND y IS NOT NULL AND mo IS NOT NULL
  AND dm IS NOT NULL AND dw IS NOT NULL AND dep IS NOT NULL AND delay IS NOT NULL
  AND dist IS NOT NULL AND fd IS NOT NULL
"""

FLIGHT_REJECT_REPORT_SQL = f"""
WITH s AS (
  SELECT string_split(regexp_replace(line, '\\r$', ''), ',') AS f FROM flight_lines
),
o AS (
  SELECT CASE
    WHEN f[1] = 'Year' THEN 'header'
    WHEN len(f) < 22 THEN 'short_line'
    WHEN f[22] <> '0' THEN 'cancelled'
    WHEN f[17] <> 'ORD' THEN 'other_origin'
    WHEN {_int('f[1]')} IS NULL OR {_int('f[2]')} IS NULL OR {_int('f[3]')} IS NULL
      OR {_int('f[4]')} IS NULL OR {_int('f[6]')} IS NULL OR {_int('f[16]')} IS NULL
      OR {_int('f[19]')} IS NULL
      OR TRY_CAST(format('{{:04d}}-{{:02d}}-{{:02d}}', {_int('f[1]')}, {_int('f[2]')},
                         {_int('f[3]')}) AS DATE) IS NULL THEN 'bad_value'
    ELSE 'kept' END AS outcome
  FROM s
)
SELECT outcome, count(*) AS lines FROM o GROUP BY outcome
"""

FEATURE_PREVIEW_SQL = f"""
SELECT * FROM ({FLIGHT_FEATURES_SQL}) ORDER BY src_file, line_no LIMIT 5
"""

HOUR_RULE_METRICS_SQL = f"""
WITH f AS ({FLIGHT_FEATURES_SQL}),
c AS (
  SELECT year,
         count(*) FILTER (WHERE hour >= 15 AND label = 1) AS tp,
         count(*) FILTER (WHERE hour < 15 AND label = 0) AS tn,
         count(*) FILTER (WHERE hour >= 15 AND label = 0) AS fp,
         count(*) FILTER (WHERE hour < 15 AND label = 1) AS fn
  FROM f GROUP BY year
),
m AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
            CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
  FROM c
)
SELECT year, tp, tn, fp, fn, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1,
       CASE WHEN tp + tn + fp + fn > 0 THEN (tp + tn) / (tp + tn + fp + fn) END AS accuracy
FROM m
"""

MAJORITY_CLASS_ACCURACY_SQL = f"""
WITH f AS ({FLIGHT_FEATURES_SQL}),
s AS (
  SELECT count(*) FILTER (WHERE year = 2007 AND label = 1) AS p7,
         count(*) FILTER (WHERE year = 2007 AND label = 0) AS n7,
         count(*) FILTER (WHERE year = 2008) AS test_rows,
         count(*) FILTER (WHERE year = 2008 AND label = 1) AS positives
  FROM f
)
SELECT CASE WHEN p7 > n7 THEN 1.0 ELSE 0.0 END AS majority, test_rows, positives,
       CASE WHEN test_rows > 0 THEN
         (CASE WHEN p7 > n7 THEN positives ELSE test_rows - positives END) / test_rows END AS accuracy
FROM s
"""

DELAY_RATE_BY_HOUR_SQL = f"""
SELECT year, CAST(hour AS INTEGER) AS hour, count(*) AS flights,
       count(*) FILTER (WHERE label = 1) AS delayed,
       count(*) FILTER (WHERE label = 1) / count(*) AS delayed_share
FROM ({FLIGHT_FEATURES_SQL}) GROUP BY 1, 2
"""

DELAY_RATE_BY_HOLIDAY_DISTANCE_SQL = f"""
SELECT year, CAST(holiday_days AS INTEGER) AS holiday_days, count(*) AS flights,
       count(*) FILTER (WHERE label = 1) AS delayed,
       count(*) FILTER (WHERE label = 1) / count(*) AS delayed_share
FROM ({FLIGHT_FEATURES_SQL}) GROUP BY 1, 2
"""

DELAY_RATE_BY_ORIGIN_SQL = f"""
WITH t AS ({TYPED_FLIGHTS_SQL})
SELECT origin, CAST(y AS INTEGER) AS year, count(*) AS flights,
       count(*) FILTER (WHERE delay >= 15) AS delayed,
       count(*) FILTER (WHERE delay >= 15) / count(*) AS delayed_share
FROM t
WHERE cancelled = '0' AND y IS NOT NULL AND mo IS NOT NULL AND dm IS NOT NULL
  AND dw IS NOT NULL AND dep IS NOT NULL AND delay IS NOT NULL AND dist IS NOT NULL
  AND fd IS NOT NULL
GROUP BY 1, 2
"""

SCALED_FLIGHT_FEATURES_SQL = f"""
WITH f AS (SELECT * FROM ({FLIGHT_FEATURES_SQL}) WHERE year IN (2007, 2008)),
s AS (
  SELECT avg(month) am, stddev_samp(month) sm, avg(day_of_month) ad, stddev_samp(day_of_month) sd,
         avg(day_of_week) aw, stddev_samp(day_of_week) sw, avg(hour) ah, stddev_samp(hour) sh,
         avg(distance) ax, stddev_samp(distance) sx, avg(holiday_days) ao, stddev_samp(holiday_days) so
  FROM f WHERE year = 2007
)
SELECT src_file, line_no, year, label,
  coalesce(CASE WHEN sm > 0 THEN (month - am) / sm END, 0.0) AS month,
  coalesce(CASE WHEN sd > 0 THEN (day_of_month - ad) / sd END, 0.0) AS day_of_month,
  coalesce(CASE WHEN sw > 0 THEN (day_of_week - aw) / sw END, 0.0) AS day_of_week,
  coalesce(CASE WHEN sh > 0 THEN (hour - ah) / sh END, 0.0) AS hour,
  coalesce(CASE WHEN sx > 0 THEN (distance - ax) / sx END, 0.0) AS distance,
  coalesce(CASE WHEN so > 0 THEN (holiday_days - ao) / so END, 0.0) AS holiday_days
FROM f, s
"""
