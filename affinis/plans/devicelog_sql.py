"""Reference SQL (DuckDB dialect) for the device-log queries.

A date after '=' must not cut a line; without look-behind the SQL protects
those dates with a placeholder character, cuts, and restores them.
"""

from __future__ import annotations

FRAGMENTS_CTE = """
numbered AS (SELECT row_number() OVER () AS line_id, dt, line FROM device_log),
cut AS (
  SELECT line_id, dt, line,
         list_transform(string_split(replace(line, '=' || dt || ' ', '=' || chr(1)), dt || ' '),
                        lambda p: rtrim(replace(p, chr(1), dt || ' '), ' ')) AS pieces
  FROM numbered
),
kept AS (
  SELECT line_id, dt, line,
         list_filter(pieces, lambda p: length(p) > 10 AND NOT starts_with(p, 'deviceProp')
                                  AND NOT starts_with(p, 'debugInfo')) AS frags
  FROM cut
),
frag AS (
  SELECT line_id, dt, line, unnest(range(len(frags))) AS pos, unnest(frags) AS fragment FROM kept
),
typed AS (
  SELECT *, (starts_with(fragment, 'com') OR starts_with(fragment, 'tv') OR starts_with(fragment, 'net'))
            AS is_event
  FROM frag
),
events AS (
  SELECT dt, fragment AS event FROM typed WHERE is_event
  UNION ALL
  SELECT dt, substr(fragment, strpos(fragment, 'data=') + 5) FROM typed
  WHERE NOT is_event AND strpos(fragment, 'data=') > 0 AND substr(fragment, strpos(fragment, 'data=') + 5) <> ''
),
decoded AS (
  SELECT dt,
         CASE WHEN strpos(event, ',{') > 0 THEN substr(event, 1, strpos(event, ',{') - 1) ELSE event END
           AS package_name,
         CASE WHEN strpos(event, ',{') > 0
              THEN string_split(regexp_replace(substr(event, strpos(event, ',{') + 2), '}$', ''), ',') END AS f
  FROM events
),
fields AS (
  SELECT dt, package_name, f[1] AS f1,
         regexp_replace(f[1], '^1=', '') AS v1, regexp_replace(f[2], '^2=', '') AS v2,
         regexp_replace(f[3], '^3=', '') AS v3, regexp_replace(f[4], '^4=', '') AS v4,
         regexp_replace(f[5], '^5=', '') AS v5, regexp_replace(f[6], '^6=', '') AS v6
  FROM decoded
),
layout AS (
  SELECT dt, package_name,
         CASE WHEN regexp_matches(f1, '^1=[0-9]{4}-') THEN v1 WHEN f1 = '1=null' THEN v5 END AS start_time,
         CASE WHEN regexp_matches(f1, '^1=[0-9]{4}-') THEN v2 WHEN f1 = '1=null' THEN v6 END AS end_time,
         CASE WHEN f1 = '1=qiyi' THEN v1 END AS origin,
         CASE WHEN f1 = '1=qiyi' THEN v3 END AS program_name,
         CASE WHEN f1 = '1=qiyi' THEN v4 END AS total_duration,
         CASE WHEN f1 = '1=qiyi' THEN v5 END AS duration,
         coalesce(f1 = '1=qiyi', false) AS is_qiyi
  FROM fields
)"""

DEVLOG_FRAGMENTS_SQL = ("WITH " + FRAGMENTS_CTE + "\nSELECT dt, line, CAST(pos AS INTEGER) AS pos, "
                        "CASE WHEN is_event THEN 'event' ELSE 'header' END AS kind, fragment FROM typed")

DEVLOG_DECODE_SQL = ("WITH " + FRAGMENTS_CTE + "\nSELECT dt, package_name, start_time, end_time, origin, "
                     "program_name, total_duration, duration FROM layout")

DEVLOG_PROGRAM_VIEWS_SQL = ("WITH " + FRAGMENTS_CTE + """
SELECT dt, program_name, count(*) AS views,
       CAST(sum(CASE WHEN regexp_full_match(duration, '-?[0-9]+') THEN CAST(duration AS BIGINT) END) AS BIGINT)
         AS watched_seconds
FROM layout WHERE is_qiyi GROUP BY dt, program_name""")


_ATTACHED_CTE = """,
owned AS (
  SELECT *, max(CASE WHEN NOT is_event THEN pos END) OVER (PARTITION BY line_id ORDER BY pos) AS header_pos
  FROM typed
),
with_props AS (
  SELECT o.line_id, o.dt, o.line, o.pos, o.is_event, o.fragment,
         CASE WHEN strpos(h.fragment, 'data=') > 0 THEN substr(h.fragment, 1, strpos(h.fragment, 'data=') - 1)
              ELSE h.fragment END AS properties
  FROM owned o LEFT JOIN typed h ON h.line_id = o.line_id AND h.pos = o.header_pos
),
attached AS (
  SELECT line_id, dt, line, pos, properties, fragment AS event FROM with_props WHERE is_event
  UNION ALL
  SELECT line_id, dt, line, pos, properties, substr(fragment, strpos(fragment, 'data=') + 5) FROM with_props
  WHERE NOT is_event AND strpos(fragment, 'data=') > 0 AND substr(fragment, strpos(fragment, 'data=') + 5) <> ''
),
seqd AS (
  SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY pos) - 1 AS seq FROM attached
)"""

DEVLOG_ATTACH_HEADER_SQL = ("WITH " + FRAGMENTS_CTE + _ATTACHED_CTE + """
SELECT dt, line, CAST(seq AS INTEGER) AS seq, properties, event FROM seqd WHERE properties IS NOT NULL""")


def _prop(key: str) -> str:
    last = f"list_filter(string_split(properties, '&'), lambda p: split_part(p, '=', 1) = '{key}')[-1]"
    return f"nullif(split_part({last}, '=', 2), '')"


DEVICE_LOG_ETL_SQL = ("WITH " + FRAGMENTS_CTE + _ATTACHED_CTE + f""",
etl_events AS (
  SELECT dt, event, properties,
         CASE WHEN strpos(event, ',{{') > 0 THEN substr(event, 1, strpos(event, ',{{') - 1) ELSE event END
           AS package_name,
         CASE WHEN strpos(event, ',{{') > 0
              THEN string_split(regexp_replace(substr(event, strpos(event, ',{{') + 2), '}}$', ''), ',') END AS f
  FROM seqd
),
etl_fields AS (
  SELECT *, f[1] AS f1,
         regexp_replace(f[1], '^1=', '') AS v1, regexp_replace(f[2], '^2=', '') AS v2,
         regexp_replace(f[3], '^3=', '') AS v3, regexp_replace(f[4], '^4=', '') AS v4,
         regexp_replace(f[5], '^5=', '') AS v5, regexp_replace(f[6], '^6=', '') AS v6
  FROM etl_events
)
SELECT CASE WHEN regexp_matches(f1, '^1=[0-9]{{4}}-') THEN v1 WHEN f1 = '1=null' THEN v5 END AS start_time,
       CASE WHEN regexp_matches(f1, '^1=[0-9]{{4}}-') THEN v2 WHEN f1 = '1=null' THEN v6 END AS end_time,
       CASE WHEN f1 = '1=qiyi' THEN v3 END AS program_name,
       CASE WHEN f1 = '1=qiyi' THEN v5 END AS duration,
       CASE WHEN f1 = '1=qiyi' THEN v1 END AS origin,
       CASE WHEN f1 = '1=qiyi' THEN v4 END AS total_duration,
       {_prop('clienttype')} AS client_type, {_prop('macline')} AS mac_line, {_prop('version')} AS version,
       dt, package_name
FROM etl_fields""")

DEVLOG_HEADER_MAP_SQL = ("WITH " + FRAGMENTS_CTE + """,
headers AS (
  SELECT dt, CASE WHEN strpos(fragment, 'data=') > 0 THEN substr(fragment, 1, strpos(fragment, 'data=') - 1)
                  ELSE fragment END AS props
  FROM typed WHERE NOT is_event
),
pairs AS (
  SELECT dt, list_filter(list_transform(string_split(props, '&'),
           lambda p: struct_pack(k := split_part(p, '=', 1),
                                 v := CASE WHEN strpos(p, '=') > 0 THEN nullif(split_part(p, '=', 2), '') END)),
           lambda kv: kv.k <> '') AS kv
  FROM headers
),
last_wins AS (
  SELECT dt, list_filter(kv, lambda x, i: NOT list_contains(list_transform(kv[i + 1:], lambda y: y.k), x.k)) AS kv
  FROM pairs
)
SELECT dt, map_from_entries(kv) AS props,
       map_extract(map_from_entries(kv), 'clienttype')[1] AS client_type,
       map_extract(map_from_entries(kv), 'macline')[1] AS mac_line,
       map_extract(map_from_entries(kv), 'version')[1] AS version
FROM last_wins""")
