"""Independent SQL statements (DuckDB dialect) for the click-log parse and its reports,
over the raw ``click_log`` table. Tests run it next to the Spark jobs and compare."""

from __future__ import annotations

_TIME = r"'^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$'"

# One row per distinct (log_file, line_no) with the JSON text that reads as an
# object (as is, else after the doubled-quote repair), the resolved names and
# the epoch seconds of the time.
_RESOLVED = f"""
WITH d AS (
  SELECT log_file, line_no, any_value(received_at) AS received_at, any_value(line) AS line
  FROM click_log GROUP BY log_file, line_no
),
j AS (
  SELECT *, CASE
      WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line
      WHEN json_valid(replace(line, '""', '"')) AND json_type(replace(line, '""', '"')) = 'OBJECT'
        THEN replace(line, '""', '"') END AS j
  FROM d
),
r AS (
  SELECT *,
    json_extract_string(j, '$.user') AS user,
    coalesce(json_extract_string(j, '$.sessionID'), json_extract_string(j, '$.session_id')) AS session,
    coalesce(json_extract_string(j, '$.createdAt'), json_extract_string(j, '$.craetedAt'),
             json_extract_string(j, '$.created_at')) AS t,
    json_extract_string(j, '$.type') AS type
  FROM j
),
z AS (
  SELECT *, regexp_extract(t, {_TIME}, 8) AS zone,
    TRY_CAST(regexp_extract(t, {_TIME}, 1) || '-' || regexp_extract(t, {_TIME}, 2) || '-'
             || regexp_extract(t, {_TIME}, 3) || ' ' || regexp_extract(t, {_TIME}, 4) || ':'
             || regexp_extract(t, {_TIME}, 5) || ':' || regexp_extract(t, {_TIME}, 6) AS TIMESTAMP)
      AS local_ts
  FROM r
),
e AS (
  SELECT *,
    CASE WHEN regexp_matches(t, {_TIME}) AND local_ts IS NOT NULL
              AND CAST(regexp_extract(t, {_TIME}, 6) AS INTEGER) < 60 THEN
      CAST(epoch(local_ts) AS BIGINT) - CASE WHEN zone IN ('', 'Z') THEN 0 ELSE
        (CASE WHEN zone[1] = '-' THEN -1 ELSE 1 END)
        * (CAST(zone[2:3] AS INTEGER) * 3600 + CAST(replace(zone, ':', '')[4:5] AS INTEGER) * 60)
      END
    END AS ts
  FROM z
)
SELECT *, CASE
    WHEN j IS NULL THEN 'unparseable'
    WHEN user IS NULL OR session IS NULL OR t IS NULL OR type IS NULL THEN 'missing_field'
    WHEN ts IS NULL THEN 'bad_time' END AS reason
FROM e
"""


def _list(name: str) -> str:
    return (f"coalesce(CASE WHEN json_type(j, '$.payload.{name}') = 'ARRAY' "
            f"THEN from_json(json_extract(j, '$.payload.{name}'), '[\"VARCHAR\"]') END, [])")


PARSED_CLICKS_SQL = f"""
WITH x AS ({_RESOLVED})
SELECT log_file, line_no, received_at, user, session, ts, type,
  coalesce(json_extract_string(j, '$.payload.itemId'), json_extract_string(j, '$.payload.item_id')) AS item,
  json_extract_string(j, '$.payload.marker') AS marker,
  json_extract_string(j, '$.payload.rating') AS rating,
  json_extract_string(j, '$.payload.length') AS length,
  json_extract_string(j, '$.payload.subAction') AS sub_action,
  json_extract_string(j, '$.payload.new') AS new_value,
  {_list('popular')} AS popular, {_list('recommended')} AS recommended,
  {_list('recent')} AS recent, {_list('recs')} AS recs, {_list('results')} AS results,
  CASE WHEN json_type(j, '$.payload') = 'OBJECT' THEN len(json_keys(j, '$.payload')) = 0
       ELSE true END AS payload_empty
FROM x WHERE reason IS NULL
"""

CLICK_REJECT_REPORT_SQL = f"""
SELECT reason, count(*) AS lines FROM ({_RESOLVED}) WHERE reason IS NOT NULL GROUP BY reason
"""

_ROUTED = ", ".join(f"'{t}'" for t in [
    "Account", "AddToQueue", "Home", "Hover", "ItemPage", "Login", "Logout", "Play", "Pause",
    "Position", "Stop", "Advance", "Resume", "Queue", "Rate", "Recommendations", "Search",
    "VerifyPassword", "WriteReview"])

CLICK_TYPE_COUNTS_SQL = f"""
SELECT type, count(*) AS events, count(DISTINCT user) AS users, type IN ({_ROUTED}) AS routed
FROM ({PARSED_CLICKS_SQL}) GROUP BY type
"""

LATE_CLICK_REPORT_SQL = f"""
WITH e AS (
  SELECT DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day,
         CAST(floor(epoch(received_at)) AS BIGINT) - ts AS late
  FROM ({PARSED_CLICKS_SQL})
)
SELECT day, count(*) AS events, count(*) FILTER (WHERE late > 3600) AS late_events,
       max(late) AS max_lateness, count(*) FILTER (WHERE late < 0) AS early_events
FROM e GROUP BY day
"""

_PLAYBACK = "'Play', 'Pause', 'Position', 'Stop', 'Advance', 'Resume'"

PLAYBACK_EVENTS_SQL = f"""
SELECT log_file, line_no, user, session, ts, type, item, marker
FROM ({PARSED_CLICKS_SQL}) WHERE type IN ({_PLAYBACK}) AND NOT payload_empty
"""

RESUME_POSITIONS_SQL = f"""
WITH p AS (
  SELECT e.*, row_number() OVER (PARTITION BY user, item
      ORDER BY ts DESC, session DESC, received_at DESC, log_file DESC, line_no DESC) AS rn,
    count(*) OVER (PARTITION BY user, item) AS events
  FROM ({PARSED_CLICKS_SQL}) e
  WHERE type IN ({_PLAYBACK}) AND NOT payload_empty AND item IS NOT NULL AND marker IS NOT NULL
)
SELECT user, item, marker, ts, type, events FROM p WHERE rn = 1
"""

_COLS = "user, session, ts, received_at, log_file, line_no"

# Activity rows: one to three per routed event, as the routing defines them.
ACTIVITY_SQL = f"""
WITH e AS ({PARSED_CLICKS_SQL})
SELECT {_COLS}, 0 AS sub, 'close' AS kind, NULL AS item, CAST([] AS VARCHAR[]) AS items,
       new_value <> 'kid' AS kid_signal
  FROM e WHERE type = 'Account' AND sub_action = 'parentalControls'
UNION ALL SELECT {_COLS}, 1, 'open', NULL, [], new_value = 'kid'
  FROM e WHERE type = 'Account' AND sub_action = 'parentalControls'
UNION ALL SELECT {_COLS}, 0, 'action', NULL, [], false
  FROM e WHERE type = 'Account' AND sub_action IS DISTINCT FROM 'parentalControls'
UNION ALL SELECT {_COLS}, 0, 'action', NULL, [], CASE WHEN type = 'VerifyPassword' THEN false END
  FROM e WHERE type IN ('Login', 'Logout', 'Queue', 'VerifyPassword')
UNION ALL SELECT {_COLS}, 0, CASE type WHEN 'AddToQueue' THEN 'queued' WHEN 'Hover' THEN 'hover'
                                 ELSE 'browsed' END, item, [], NULL
  FROM e WHERE type IN ('AddToQueue', 'Hover', 'ItemPage')
UNION ALL SELECT {_COLS}, unnest([0, 1, 2]), unnest(['popular', 'recommended', 'recent']), NULL,
                 unnest([popular, recommended, recent]), NULL
  FROM e WHERE type = 'Home'
UNION ALL SELECT {_COLS}, 0, CASE type WHEN 'Search' THEN 'searched' ELSE 'recommendations' END,
                 NULL, CASE type WHEN 'Search' THEN results ELSE recs END, NULL
  FROM e WHERE type IN ('Recommendations', 'Search')
UNION ALL SELECT {_COLS}, 0, 'played', item, [], NULL
  FROM e WHERE type IN ({_PLAYBACK}) AND NOT payload_empty
UNION ALL SELECT {_COLS}, 0, CASE type WHEN 'Rate' THEN 'rated' ELSE 'reviewed' END, item, [], NULL
  FROM e WHERE type IN ('Rate', 'WriteReview')
"""

SEGMENTED_SQL = f"""
WITH a AS ({ACTIVITY_SQL}),
o AS (
  SELECT *, row_number() OVER w AS pos, lag(session) OVER w AS prev
  FROM a WINDOW w AS (PARTITION BY user ORDER BY ts, session, received_at, log_file, line_no, sub)
)
SELECT *,
  CASE WHEN prev IS NULL OR prev <> session THEN 1 ELSE 0 END AS id_start,
  sum(CASE WHEN prev IS NULL OR prev <> session OR kind = 'open' THEN 1 ELSE 0 END)
    OVER (PARTITION BY user ORDER BY pos ROWS UNBOUNDED PRECEDING) AS segment
FROM o
"""

CLICKSTREAM_SUMMARY_SQL = f"""
WITH g AS ({SEGMENTED_SQL}),
p AS (
  SELECT user, segment, min(ts) AS start_ts,
    coalesce(max(ts) FILTER (WHERE kind <> 'close'), min(ts)) AS end_ts,
    arg_max(kid_signal, pos) FILTER (WHERE kid_signal IS NOT NULL) AS kid,
    coalesce(list_sort(list_distinct(list(item) FILTER (
      WHERE kind IN ('played', 'rated', 'reviewed') AND item IS NOT NULL))), []) AS items
  FROM g GROUP BY user, segment
)
SELECT user, CAST(segment AS BIGINT) AS segment,
  user || ',' || format('{{:010d}}', start_ts) || ',' || format('{{:010d}}', end_ts) || chr(9)
    || CASE WHEN kid THEN 'true' WHEN NOT kid THEN 'false' ELSE 'null' END || ','
    || array_to_string(items, ',') AS line
FROM p
"""

SEGMENT_COUNTS_SQL = f"""
SELECT user, count(*) AS activity_rows, CAST(sum(id_start) AS BIGINT) AS id_runs,
       count(*) FILTER (WHERE kind = 'open') AS controls_events,
       CAST(max(segment) AS BIGINT) AS segments
FROM ({SEGMENTED_SQL}) GROUP BY user
"""


def _spelling(keys: str, names: list[str], several: str) -> str:
    present = " + ".join(f"CAST(list_contains({keys}, '{n}') AS INTEGER)" for n in names)
    whens = " ".join(f"WHEN list_contains({keys}, '{n}') THEN '{n}'" for n in names)
    return f"CASE WHEN {present} > 1 THEN '{several}' {whens} ELSE 'none' END"


FIELD_NAME_DRIFT_REPORT_SQL = f"""
WITH x AS ({_RESOLVED}),
k AS (
  SELECT json_keys(j) AS keys,
    CASE WHEN json_type(j, '$.payload') = 'OBJECT' THEN json_keys(j, '$.payload')
         ELSE [] END AS pkeys
  FROM x WHERE j IS NOT NULL
),
s AS (
  SELECT {_spelling('keys', ['sessionID', 'session_id'], 'both')} AS session,
         {_spelling('keys', ['createdAt', 'craetedAt', 'created_at'], 'several')} AS time,
         {_spelling('pkeys', ['itemId', 'item_id'], 'both')} AS item
  FROM k
)
SELECT 'session' AS field, session AS spelling, count(*) AS lines FROM s GROUP BY 2
UNION ALL SELECT 'time', time, count(*) FROM s GROUP BY 2
UNION ALL SELECT 'item', item, count(*) FROM s GROUP BY 2
"""

_CONSUMED = f"""
SELECT user, segment, item,
       bool_or(kind = 'played') AS p, bool_or(kind = 'rated') AS r, bool_or(kind = 'reviewed') AS w
FROM ({SEGMENTED_SQL})
WHERE kind IN ('played', 'rated', 'reviewed') AND item IS NOT NULL
GROUP BY user, segment, item
"""

ITEM_CONSUMPTION_COUNTS_SQL = f"""
SELECT item, count(*) AS segments, count(DISTINCT user) AS users,
       count(*) FILTER (WHERE p) AS played_segments, count(*) FILTER (WHERE r) AS rated_segments,
       count(*) FILTER (WHERE w) AS reviewed_segments
FROM ({_CONSUMED}) GROUP BY item
"""

TOP_CONSUMED_ITEMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY segments DESC, item ASC) AS INTEGER) AS rank,
       item, segments, users
FROM ({ITEM_CONSUMPTION_COUNTS_SQL})
ORDER BY segments DESC, item ASC LIMIT 20
"""

KID_SESSION_SHARE_SQL = f"""
WITH p AS (
  SELECT user, segment, min(ts) AS start_ts,
         arg_max(kid_signal, pos) FILTER (WHERE kid_signal IS NOT NULL) AS kid
  FROM ({SEGMENTED_SQL}) GROUP BY user, segment
),
d AS (
  SELECT DATE '1970-01-01' + CAST(floor(start_ts / 86400) AS INTEGER) AS day,
         count(*) AS segments, count(*) FILTER (WHERE kid) AS kid_segments,
         count(*) FILTER (WHERE NOT kid) AS adult_segments,
         count(*) FILTER (WHERE kid IS NULL) AS unknown_segments
  FROM p GROUP BY 1
)
SELECT *, CASE WHEN kid_segments + adult_segments > 0
               THEN kid_segments / (kid_segments + adult_segments) END AS kid_share
FROM d
"""

RECOMMENDATION_HIT_RATE_SQL = f"""
WITH p AS (
  SELECT user, segment,
    coalesce(list_filter(list_distinct(flatten(list(items) FILTER (
      WHERE kind IN ('popular', 'recommended', 'recommendations', 'searched')))),
      lambda x: x IS NOT NULL), []) AS shown,
    coalesce(list_distinct(list(item) FILTER (
      WHERE kind IN ('played', 'rated', 'reviewed') AND item IS NOT NULL)), []) AS consumed
  FROM ({SEGMENTED_SQL}) GROUP BY user, segment
)
SELECT user, CAST(segment AS BIGINT) AS segment, CAST(len(shown) AS BIGINT) AS shown_items,
       CAST(len(consumed) AS BIGINT) AS consumed_items,
       CAST(len(list_intersect(shown, consumed)) AS BIGINT) AS hits,
       CASE WHEN len(shown) > 0 THEN len(list_intersect(shown, consumed)) / len(shown) END AS hit_rate
FROM p
"""
