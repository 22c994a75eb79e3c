"""Reference SQL (DuckDB dialect) for the feed-log queries."""

from __future__ import annotations

from affinis.plans.profiling_sql import ITEMS_CTE, VALID_EVENTS_CTE

_V = "WITH " + VALID_EVENTS_CTE

UNION_ALL_SQL = _V + """
SELECT * FROM (SELECT DISTINCT user_id, item_id FROM valid WHERE kind = 'click')
UNION ALL
SELECT * FROM (SELECT DISTINCT user_id, item_id FROM valid WHERE kind = 'inview')"""

UNION_DISTINCT_SQL = _V + """
SELECT user_id FROM valid WHERE kind = 'click' UNION SELECT user_id FROM valid WHERE kind = 'inview'"""

INTERSECT_SQL = _V + """
SELECT user_id FROM valid WHERE kind = 'click' INTERSECT SELECT user_id FROM valid WHERE kind = 'inview'"""

PAIR_JOIN_SQL = _V + """
SELECT c.user_id, c.clicks, v.inviews FROM
  (SELECT user_id, count(*) AS clicks FROM valid WHERE kind = 'click' GROUP BY user_id) c
  JOIN (SELECT user_id, count(*) AS inviews FROM valid WHERE kind = 'inview' GROUP BY user_id) v
  ON c.user_id = v.user_id"""

DATETIME_COLUMNS_SQL = _V + """
SELECT ts_ms,
       strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d') AS day,
       strftime(make_timestamp(ts_ms * 1000), '%H:%M:%S') AS clock,
       strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d %H:%M:%S') AS stamp,
       (ts_ms // 1000) * 1000 AS stamp_ms
FROM valid"""

FEED_DAY_RANGE_READ_SQL = """
SELECT log_day, kind, line FROM feed_events WHERE log_day IN ('20240329', '20240330', '20240331')"""

FEED_JSON_TOLERANT_SQL = """
WITH f AS (
  SELECT log_day, kind, line, rtrim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS l
  FROM feed_events
), g AS (
  SELECT *, CASE WHEN l <> '' AND json_valid(l) THEN json_type(l) = 'OBJECT' ELSE false END AS ok FROM f
)
SELECT log_day, kind,
       CASE WHEN ok THEN json_extract_string(l, '$.deviceId') END AS device_id,
       CASE WHEN ok THEN json_extract_string(l, '$.newsid') END AS news_id,
       CASE WHEN ok THEN json_extract_string(l, '$.ts') END AS ts,
       CASE WHEN ok THEN NULL ELSE line END AS corrupt
FROM g"""

SQL_OVER_VIEWS_SQL = _V + "," + ITEMS_CTE + """,
cats AS (SELECT DISTINCT id AS item_id, c AS category FROM it, unnest(it.category) AS u(c) WHERE c IS NOT NULL)
SELECT c.category, count(DISTINCT v.user_id) AS click_users, count(*) AS clicks
FROM valid v JOIN cats c ON v.item_id = c.item_id WHERE v.kind = 'click' GROUP BY c.category"""


def _item_array(field: str) -> str:
    return (f"CASE WHEN ok AND json_type(line, '$.{field}') = 'ARRAY' "
            f"THEN json_extract_string(line, '$.{field}[*]') END AS {field}")


ITEM_JSON_TOLERANT_SQL = f"""
WITH g AS (
  SELECT line, CASE WHEN trim(line) <> '' AND json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS ok
  FROM content_items
)
SELECT CASE WHEN ok AND json_type(line, '$.id') NOT IN ('ARRAY', 'OBJECT') THEN json_extract_string(line, '$.id') END AS id,
       CASE WHEN ok AND json_type(line, '$.from') NOT IN ('ARRAY', 'OBJECT') THEN json_extract_string(line, '$.from') END AS "from",
       {_item_array('category')}, {_item_array('secondCate')}, {_item_array('tag')},
       {_item_array('outercate')}, {_item_array('outertag')},
       CASE WHEN ok THEN NULL ELSE line END AS corrupt
FROM g"""
