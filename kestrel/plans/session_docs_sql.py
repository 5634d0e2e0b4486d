"""Independent SQL statements (DuckDB dialect) for the session-document queries, over the
raw ``session_docs`` table. Tests run it next to the Spark jobs and compare."""

from __future__ import annotations

_READ = """
WITH v AS (
  SELECT doc_file, line_no, line,
    CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS j
  FROM session_docs
),
r AS (
  SELECT *, j IS NOT NULL AS is_object,
    json_extract_string(j, '$.start') AS start_text,
    json_extract_string(j, '$.end') AS end_text
  FROM v
)
SELECT *,
  CASE WHEN start_text IS NULL THEN 0
       WHEN regexp_full_match(start_text, '-?[0-9]+') THEN TRY_CAST(start_text AS BIGINT) END AS start_ts,
  CASE WHEN end_text IS NULL THEN 0
       WHEN regexp_full_match(end_text, '-?[0-9]+') THEN TRY_CAST(end_text AS BIGINT) END AS end_ts
FROM r
"""

_CLASSIFIED = f"""
SELECT *, CASE
    WHEN line = '' THEN 'blank'
    WHEN NOT is_object THEN 'unparseable'
    WHEN start_ts IS NULL OR end_ts IS NULL THEN 'bad_number' END AS reason
FROM ({_READ})
"""

SESSION_DOC_REJECT_REPORT_SQL = f"""
SELECT reason, count(*) AS lines FROM ({_CLASSIFIED}) WHERE reason IS NOT NULL GROUP BY reason
"""


def _keys(name: str) -> str:
    return (f"coalesce(CASE WHEN json_type(j, '$.{name}') = 'OBJECT' "
            f"THEN json_keys(j, '$.{name}') END, [])")


SUMMARIZE_SESSION_DOCS_SQL = f"""
WITH a AS (
  SELECT doc_file, line_no, start_ts, end_ts,
    coalesce(json_extract_string(j, '$.user'), 'null') AS user_text,
    CASE json_extract_string(j, '$.kid') WHEN 'true' THEN 'true' WHEN 'false' THEN 'false'
         ELSE 'null' END AS kid_text,
    list_sort(list_distinct(list_concat(list_concat({_keys('played')}, {_keys('rated')}),
                                        {_keys('reviewed')}))) AS items
  FROM ({_CLASSIFIED}) WHERE reason IS NULL
)
SELECT doc_file, line_no,
  user_text || ',' || format('{{:010d}}', start_ts) || ',' || format('{{:010d}}', end_ts) || chr(9)
    || kid_text || ',' || array_to_string(items, ',') AS line
FROM a
"""

# Positions of the final snapshot per (user, session, start), nulls forming
# their own groups: largest end, then largest doc_file, then largest line_no.
LATEST_SESSION_DOC_KEYS_SQL = f"""
WITH a AS (
  SELECT doc_file, line_no, json_extract_string(j, '$.user') AS user,
         json_extract_string(j, '$.session') AS session, start_ts, end_ts
  FROM ({_CLASSIFIED}) WHERE reason IS NULL
)
SELECT doc_file, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY user, session, start_ts
                               ORDER BY end_ts DESC, doc_file DESC, line_no DESC) AS rn
  FROM a)
WHERE rn = 1
"""
