"""Expected-result SQL (DuckDB dialect) for the wide-column jobs."""

_NEWEST = """
WITH newest AS (SELECT row_key, family, qualifier, arg_max(value, version) AS value,
                       max(version) AS version
                FROM cell_store GROUP BY ALL)
"""

CELL_SNAPSHOT_SQL = _NEWEST + "SELECT row_key, family, qualifier, value, version FROM newest"

CELL_COLUMN_SCAN_SQL = _NEWEST + """
SELECT row_key, value FROM newest
WHERE family = 'info' AND qualifier = 'bar' AND starts_with(value, 'ng')
"""

CELL_RANGE_SCAN_SQL = _NEWEST + """
SELECT row_key, qualifier, value, version FROM newest
WHERE family = 'cf1' AND row_key >= '1001' AND row_key < '1004'
"""

CELLS_TO_ROW_SQL = _NEWEST + """
SELECT row_key, string_agg(value, ',' ORDER BY qualifier) AS line FROM newest
WHERE family = 'cf1' AND row_key >= '1001' AND row_key < '1004' GROUP BY row_key
"""

CELL_BULK_LOAD_SQL = """
WITH placed AS (SELECT *, row_number() OVER (ORDER BY row_key, family, qualifier, version DESC) - 1 AS position
                FROM (SELECT DISTINCT * FROM cell_store))
SELECT min(position) OVER (PARTITION BY row_key) // 2000 AS file, position, row_key, family, qualifier, version, value
FROM placed
"""
