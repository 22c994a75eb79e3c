"""Reference SQL (DuckDB dialect) for the web-log and geolocation queries."""

from __future__ import annotations

ACCESS_FIELDS_CTE = """
acc AS (
  SELECT line,
         CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS f
  FROM access_log
),
refs AS (SELECT f[11] AS referrer FROM acc WHERE len(f) > 10 AND f[11] <> '"-"')"""

REQUEST_IPS_CTE = """
req AS (
  SELECT string_split(line, '|')[2] AS ip FROM request_log
),
ips AS (
  SELECT ip,
         CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}')
               AND CAST(string_split(ip, '.')[1] AS BIGINT) <= 255
               AND CAST(string_split(ip, '.')[2] AS BIGINT) <= 255
               AND CAST(string_split(ip, '.')[3] AS BIGINT) <= 255
               AND CAST(string_split(ip, '.')[4] AS BIGINT) <= 255
              THEN CAST(string_split(ip, '.')[1] AS BIGINT) * 16777216
                 + CAST(string_split(ip, '.')[2] AS BIGINT) * 65536
                 + CAST(string_split(ip, '.')[3] AS BIGINT) * 256
                 + CAST(string_split(ip, '.')[4] AS BIGINT) END AS ip_long
  FROM req
)"""

RANGES_CTE = """
rparts AS (SELECT string_split(line, '|') AS f FROM ip_ranges),
ranges AS (
  SELECT CAST(f[3] AS BIGINT) AS lo, CAST(f[4] AS BIGINT) AS hi,
         nullif(f[8], '') AS city, nullif(f[14], '') AS x, nullif(f[15], '') AS y
  FROM rparts
  WHERE len(f) >= 15 AND regexp_full_match(f[3], '-?[0-9]+') AND regexp_full_match(f[4], '-?[0-9]+')
)"""

_A = "WITH " + ACCESS_FIELDS_CTE

PAGE_VIEWS_SQL = "SELECT count(*) AS page_views FROM access_log"
UNIQUE_VISITORS_SQL = _A + "\nSELECT count(DISTINCT f[1]) AS unique_visitors FROM acc"
TOP_REFERRERS_SQL = _A + """
SELECT referrer, hits, CAST(rank AS INTEGER) AS rank FROM (
  SELECT referrer, count(*) AS hits, row_number() OVER (ORDER BY count(*) DESC, referrer) AS rank
  FROM refs GROUP BY referrer) WHERE rank <= 5"""
REFERRER_SEGMENTS_SQL = _A + """,
segs AS (
  SELECT referrer,
         CASE WHEN regexp_replace(referrer, '/+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(referrer, '/+$', ''), '/') END AS segments
  FROM refs)
SELECT referrer, segments, segments[3] AS host FROM segs"""
TOP_REFERRER_HOSTS_SQL = _A + """,
hosts AS (SELECT string_split(regexp_replace(referrer, '/+$', ''), '/')[3] AS host FROM refs)
SELECT host, hits, CAST(rank AS INTEGER) AS rank FROM (
  SELECT host, count(*) AS hits, row_number() OVER (ORDER BY count(*) DESC, host) AS rank
  FROM hosts WHERE host IS NOT NULL GROUP BY host) WHERE rank <= 10"""
HOURLY_PAGE_VIEWS_SQL = _A + """,
stamps AS (
  SELECT try_strptime(regexp_extract(f[4] || ' ' || f[5], '^\\[(.+)\\]$', 1), '%d/%b/%Y:%H:%M:%S %z') AS ts
  FROM acc WHERE len(f) >= 5)
SELECT date_trunc('hour', timezone('UTC', ts)) AS hour, count(*) AS page_views
FROM stamps WHERE ts IS NOT NULL GROUP BY 1"""
IP_TO_LONG_SQL = "WITH " + REQUEST_IPS_CTE + "\nSELECT ip, ip_long FROM ips"
IP_RANGES_TYPED_SCAN_SQL = "WITH " + RANGES_CTE + "\nSELECT lo, hi, city, x, y FROM ranges"
IP_RANGE_JOIN_SQL = "WITH " + REQUEST_IPS_CTE + "," + RANGES_CTE + """
SELECT i.ip, i.ip_long, r.city, r.x, r.y FROM ips i LEFT JOIN ranges r ON i.ip_long BETWEEN r.lo AND r.hi"""
GEO_COUNTS_SQL = "WITH " + REQUEST_IPS_CTE + "," + RANGES_CTE + """
SELECT r.city, r.x, r.y, count(*) AS requests FROM ips i JOIN ranges r ON i.ip_long BETWEEN r.lo AND r.hi
GROUP BY r.city, r.x, r.y"""
GEO_MISS_REPORT_SQL = "WITH " + REQUEST_IPS_CTE + "," + RANGES_CTE + """,
bounds AS (SELECT min(lo) AS first_lo, max(hi) AS last_hi FROM ranges),
misses AS (
  SELECT i.ip_long FROM ips i LEFT JOIN ranges r ON i.ip_long BETWEEN r.lo AND r.hi WHERE r.lo IS NULL
)
SELECT CASE WHEN ip_long IS NULL THEN 'invalid'
            WHEN ip_long > (SELECT last_hi FROM bounds) THEN 'above'
            WHEN ip_long < (SELECT first_lo FROM bounds) THEN 'below'
            ELSE 'gap' END AS reason,
       count(*) AS requests
FROM misses GROUP BY 1"""
IP_RANGE_CHECK_SQL = "WITH " + RANGES_CTE + """
SELECT 'inverted' AS problem, lo, hi FROM ranges WHERE lo > hi
UNION ALL
SELECT DISTINCT 'overlap', r.lo, r.hi FROM ranges r JOIN ranges e
  ON e.lo <= e.hi AND r.lo <= r.hi AND (e.lo < r.lo OR (e.lo = r.lo AND e.hi < r.hi))
 AND e.lo <= r.hi AND r.lo <= e.hi"""
