"""Reference SQL (DuckDB dialect) for the person-text queries."""

from __future__ import annotations

PERSONS_CTE = """
parts AS (SELECT line, string_split(line, ' ') AS f FROM person_lines),
people AS (
  SELECT CAST(f[1] AS INTEGER) AS id, f[2] AS name, CAST(f[3] AS INTEGER) AS age FROM parts
  WHERE len(f) = 3 AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[3], '-?[0-9]+')
    AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL AND f[2] <> ''
)"""

_P = "WITH " + PERSONS_CTE

PERSON_TYPED_SCAN_SQL = _P + "\nSELECT id, name, age FROM people"
PERSON_AGE_FILTER_SQL = _P + "\nSELECT id, name, age, age * 2 AS age2 FROM people WHERE age > 30"
PERSON_SORT_BY_AGE_SQL = _P + """
SELECT id, name, age, row_number() OVER (ORDER BY age DESC, id ASC, name ASC) AS pos FROM people"""
TABLE_PREVIEW_SQL = _P + """
SELECT id, name, age, (SELECT count(*) FROM people) AS total_rows
FROM people ORDER BY id, age, name LIMIT 10"""
GLOBAL_SUM_SQL = _P + "\nSELECT CAST(sum(age) AS BIGINT) AS total_age FROM people"
DISTINCT_ROWS_SQL = _P + "\nSELECT DISTINCT id, name, age FROM people"
PERSON_TEXT_TO_JDBC_SQL = PERSON_TYPED_SCAN_SQL

HIVE_LOAD_SQL = """
WITH p AS (SELECT string_split(line, ' ') AS f FROM person_lines WHERE line <> '')
SELECT CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS id,
       f[2] AS name,
       CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS age
FROM p"""
