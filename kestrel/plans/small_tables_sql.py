"""Independent SQL statements (DuckDB dialect) for the lexicon, flower and feed queries,
over the raw line tables. Tests run it next to the Spark jobs and compare."""

from __future__ import annotations

from kestrel.plans.lexicon import EXTRA_TERMS

_EXTRAS = ", ".join(f"('{bucket}', '{term}')" for bucket, terms in EXTRA_TERMS.items()
                    for term in terms)

PARSED_LEXICON_SQL = """
WITH s AS (SELECT src_file, line_no, string_split(line, chr(9)) AS f FROM lexicon_lines)
SELECT src_file, line_no, f[1] AS term, CAST(f[2] AS INTEGER) AS score
FROM s
WHERE len(f) >= 2 AND f[1] <> '' AND regexp_full_match(f[2], '[+-]?[0-9]+')
  AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
"""

LEXICON_BUCKETS_SQL = f"""
WITH t AS ({PARSED_LEXICON_SQL}),
lex AS (
  SELECT CASE WHEN score IN (-5, -4) THEN 'very_negative'
              WHEN score IN (-3, -2, -1) THEN 'negative'
              WHEN score IN (1, 2, 3) THEN 'positive'
              WHEN score IN (4, 5) THEN 'very_positive' END AS bucket, term
  FROM t
),
extra(bucket, term) AS (VALUES {_EXTRAS}),
u AS (
  SELECT bucket, term, true AS from_lexicon, false AS extra FROM lex WHERE bucket IS NOT NULL
  UNION ALL SELECT bucket, term, false, true FROM extra
)
SELECT bucket, term, bool_or(from_lexicon) AS from_lexicon, bool_or(extra) AS extra
FROM u GROUP BY bucket, term
"""

LEXICON_BUCKET_SIZES_SQL = f"""
WITH b AS ({LEXICON_BUCKETS_SQL}),
names(bucket) AS (VALUES ('very_negative'), ('negative'), ('positive'), ('very_positive'))
SELECT names.bucket,
       count(b.term) FILTER (WHERE b.from_lexicon) AS lexicon_terms,
       count(b.term) FILTER (WHERE b.extra) AS extra_terms,
       count(b.term) FILTER (WHERE b.from_lexicon AND b.extra) AS already_present,
       count(b.term) AS terms
FROM names LEFT JOIN b ON b.bucket = names.bucket GROUP BY names.bucket
"""

LEXICON_OVERLAP_TERMS_SQL = f"""
SELECT term, list_sort(list(bucket)) AS buckets, CAST(count(*) AS INTEGER) AS bucket_count
FROM ({LEXICON_BUCKETS_SQL}) GROUP BY term HAVING count(*) >= 2
"""

LEXICON_SCORE_CONFLICTS_SQL = f"""
SELECT term, list_sort(list(DISTINCT score)) AS scores, count(*) AS lines
FROM ({PARSED_LEXICON_SQL}) GROUP BY term HAVING count(DISTINCT score) >= 2
"""

_NUMBER = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'"

PARSED_FLOWERS_SQL = f"""
WITH s AS (SELECT src_file, line_no, string_split(line, ',') AS f FROM flower_lines WHERE line <> '')
SELECT src_file, line_no, CAST(f[1] AS DOUBLE) AS sepal_l, CAST(f[2] AS DOUBLE) AS sepal_w,
       CAST(f[3] AS DOUBLE) AS petal_l, CAST(f[4] AS DOUBLE) AS petal_w, f[5] AS species
FROM s
WHERE len(f) >= 5 AND regexp_full_match(f[1], {_NUMBER}) AND regexp_full_match(f[2], {_NUMBER})
  AND regexp_full_match(f[3], {_NUMBER}) AND regexp_full_match(f[4], {_NUMBER})
"""

SPECIES_LABEL_DICTIONARY_SQL = f"""
SELECT species, CAST(row_number() OVER (ORDER BY species) - 1 AS DOUBLE) AS label
FROM (SELECT DISTINCT species FROM ({PARSED_FLOWERS_SQL}))
"""

SPECIES_FEATURE_TABLE_SQL = f"""
SELECT f.src_file, f.line_no, d.label, f.petal_l, f.petal_w, f.sepal_l, f.sepal_w
FROM ({PARSED_FLOWERS_SQL}) f JOIN ({SPECIES_LABEL_DICTIONARY_SQL}) d USING (species)
"""

SPECIES_FEATURE_STATS_SQL = f"""
SELECT species, count(*) AS rows,
       avg(sepal_l) AS sepal_l_mean, stddev_samp(sepal_l) AS sepal_l_sd,
       avg(sepal_w) AS sepal_w_mean, stddev_samp(sepal_w) AS sepal_w_sd,
       avg(petal_l) AS petal_l_mean, stddev_samp(petal_l) AS petal_l_sd,
       avg(petal_w) AS petal_w_mean, stddev_samp(petal_w) AS petal_w_sd
FROM ({PARSED_FLOWERS_SQL}) GROUP BY species
"""

SPECIES_NAIVE_BAYES_SQL = f"""
WITH f AS ({SPECIES_FEATURE_TABLE_SQL}),
c AS (
  SELECT label, count(*) AS n_c, sum(petal_l) AS s1, sum(petal_w) AS s2, sum(sepal_l) AS s3,
         sum(sepal_w) AS s4
  FROM f GROUP BY label
),
t AS (SELECT sum(n_c) AS n, count(*) AS k FROM c),
long AS (
  SELECT label, n_c, s1 + s2 + s3 + s4 AS s_c, unnest(['petal_l', 'petal_w', 'sepal_l', 'sepal_w']) AS feature,
         unnest([s1, s2, s3, s4]) AS s_cf
  FROM c
)
SELECT l.label, d.species, l.feature, ln((n_c + 1.0) / (t.n + t.k * 1.0)) AS log_prior,
       ln((s_cf + 1.0) / (s_c + 4 * 1.0)) AS log_likelihood
FROM long l, t, ({SPECIES_LABEL_DICTIONARY_SQL}) d WHERE d.label = l.label
"""

# --- message feed ------------------------------------------------------------

_FEED = "SELECT msg_id, CAST(floor(epoch(received_at)) AS BIGINT) AS c, line FROM message_feed"
_STAMP = "'^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})Z '"

LIVE_LOG_WINDOW_SQL = f"""
WITH f AS ({_FEED})
SELECT msg_id, c AS createdAt, line AS text FROM f
WHERE c > (SELECT max(c) FROM f) - 10 AND c <= (SELECT max(c) FROM f)
"""

MESSAGE_RATE_PER_WINDOW_SQL = f"""
WITH f AS ({_FEED}),
w AS (SELECT unnest(range(c - 9, c + 1)) AS s, line FROM f)
SELECT make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 10) * 1000000) AS window_end,
       count(*) AS lines, count(*) FILTER (WHERE line <> '') AS nonempty_lines,
       count(*) FILTER (WHERE contains(line, 'error')) AS error_lines
FROM w GROUP BY s
"""

_SENDER = f"""
CASE WHEN regexp_matches(line, {_STAMP})
     THEN epoch(TRY_CAST(substr(line, 1, 10) || ' ' || substr(line, 12, 8) AS TIMESTAMP)) END
"""

FEED_LATENESS_REPORT_SQL = f"""
WITH f AS (
  SELECT DATE '1970-01-01' + CAST(floor(c / 86400) AS INTEGER) AS day,
         c - CAST({_SENDER} AS BIGINT) AS lag
  FROM ({_FEED})
)
SELECT day, count(*) AS lines, count(lag) AS stamped_lines,
       count(*) FILTER (WHERE lag > 60) AS late_lines, max(lag) AS max_lag
FROM f GROUP BY day
"""

FEED_LEVEL_COUNTS_HOURLY_SQL = f"""
WITH f AS (
  SELECT make_timestamp(CAST(floor(c / 3600) * 3600 AS BIGINT) * 1000000) AS hour,
         CASE WHEN {_SENDER} IS NOT NULL
                   AND string_split(line, ' ')[2] IN ('INFO', 'WARN', 'ERROR', 'DEBUG')
              THEN string_split(line, ' ')[2] ELSE 'other' END AS level
  FROM ({_FEED})
)
SELECT hour, level, count(*) AS lines FROM f GROUP BY hour, level
"""

CLICK_LINE_DUPLICATES_SQL = """
WITH p AS (
  SELECT line, log_file, line_no, count(*) AS copies FROM click_log WHERE line <> ''
  GROUP BY line, log_file, line_no
),
g AS (
  SELECT line, min((log_file, line_no)) AS first, count(*) AS positions, sum(copies) AS copies
  FROM p GROUP BY line
)
SELECT first[1] AS first_file, first[2] AS first_line_no, positions, CAST(copies AS BIGINT) AS copies
FROM g WHERE copies >= 2
"""

SPECIES_NB_PREDICTIONS_SQL = f"""
WITH f AS ({SPECIES_FEATURE_TABLE_SQL}),
m AS ({SPECIES_NAIVE_BAYES_SQL}),
s AS (
  SELECT f.src_file, f.line_no, f.label, m.label AS c,
         any_value(m.log_prior) + sum(m.log_likelihood * CASE m.feature
             WHEN 'petal_l' THEN f.petal_l WHEN 'petal_w' THEN f.petal_w
             WHEN 'sepal_l' THEN f.sepal_l ELSE f.sepal_w END) AS score
  FROM f, m GROUP BY f.src_file, f.line_no, f.label, m.label
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY src_file, line_no ORDER BY score DESC, c ASC) AS rn
  FROM s
)
SELECT src_file, line_no, label, c AS prediction, c = label AS correct FROM r WHERE rn = 1
"""
