"""Reference SQL (DuckDB dialect) for the wide-column cell queries."""

from __future__ import annotations

CELLS_UPSERT_SQL = """
WITH all_writes AS (
  SELECT row_key, family, qualifier, value, version, 0 AS src FROM cell_store
  UNION ALL
  SELECT row_key, family, qualifier, value, version, 1 AS src FROM cell_puts WHERE value IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                               ORDER BY version DESC, src DESC, value DESC) AS r
  FROM all_writes
)
SELECT row_key, family, qualifier, value, version FROM ranked WHERE r = 1"""

CELLS_GET_SQL = """
SELECT row_key, family, qualifier, value, version FROM cell_store
WHERE row_key IN (SELECT row_key FROM cell_puts)"""

CELLS_SCAN_FAMILY_SQL = "SELECT row_key, family, qualifier, value, version FROM cell_store WHERE family < 'pref'"
CELLS_SCAN_RANGE_SQL = ("SELECT row_key, family, qualifier, value, version FROM cell_store "
                        "WHERE row_key >= 'u00' AND row_key < 'u01'")
CELLS_SCAN_UPTO_SQL = ("SELECT row_key, family, qualifier, value, version FROM cell_store "
                       "WHERE row_key <= 'u000000005000'")
