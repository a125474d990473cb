"""Reference SQL (DuckDB dialect) for net changes, undone writes and distinct keys per period."""

# Keys that each change touches, with the key's row before and after it.
ROW_TOUCHES_CTE = """
ch AS (
  SELECT schema_name || ':' || table_name AS table_key, server_id, "timestamp" AS ts, log_pos, kind,
         unnest(rows) AS r, generate_subscripts(rows, 1) AS i
  FROM binlog_events WHERE kind IN ('write', 'update', 'delete')
),
img AS (
  SELECT c.*, s.destination, s.key_columns,
         CASE kind WHEN 'update' THEN r.before_values WHEN 'delete' THEN r."values" END AS old,
         CASE kind WHEN 'update' THEN r.after_values WHEN 'write' THEN r."values" END AS new
  FROM ch c JOIN table_specs s ON s.table_key = c.table_key
),
parts AS (SELECT *, [old[k] FOR k IN key_columns] AS ok, [new[k] FOR k IN key_columns] AS nk FROM img),
keyed AS (
  SELECT *, CASE WHEN len(list_filter(ok, lambda x: x IS NULL)) = 0 THEN array_to_string(ok, '|') END AS old_key,
         CASE WHEN len(list_filter(nk, lambda x: x IS NULL)) = 0 THEN array_to_string(nk, '|') END AS new_key
  FROM parts
),
touches AS (
  SELECT table_key, destination, server_id, ts, log_pos, i, old_key AS key_text, old,
         CASE WHEN old_key = new_key THEN new END AS new
  FROM keyed WHERE old_key IS NOT NULL
  UNION ALL
  SELECT table_key, destination, server_id, ts, log_pos, i, new_key, NULL, new
  FROM keyed WHERE new_key IS NOT NULL AND new_key IS DISTINCT FROM old_key
)"""

NET_CHANGES_SQL = f"""
WITH {ROW_TOUCHES_CTE},
ends AS (
  SELECT table_key, key_text, list(old ORDER BY log_pos, i)[1] AS o, list(new ORDER BY log_pos, i)[-1] AS n
  FROM touches t WHERE NOT EXISTS (
    SELECT 1 FROM sink_offsets f
    WHERE f.destination = t.destination AND f.server_id = t.server_id AND f.committed_log_pos >= t.log_pos)
  GROUP BY ALL
)
SELECT table_key, key_text, CASE WHEN o IS NULL THEN 'insert' WHEN n IS NULL THEN 'delete' ELSE 'update' END AS change,
       o AS old_values, n AS new_values
FROM ends
WHERE list_sort(list_filter(map_entries(o), lambda e: e.value IS NOT NULL))
  IS DISTINCT FROM list_sort(list_filter(map_entries(n), lambda e: e.value IS NOT NULL))
"""

UNDO_WRITES_SQL = f"""
WITH {ROW_TOUCHES_CTE},
marked AS (SELECT *, ts >= 1772676000 AND ts < 1772679600 AS faulty FROM touches),
first AS (
  SELECT table_key, key_text, log_pos, i, old FROM marked WHERE faulty
  QUALIFY row_number() OVER (PARTITION BY table_key, key_text ORDER BY log_pos, i) = 1
)
SELECT table_key, key_text, old AS row_values, EXISTS (
  SELECT 1 FROM marked m WHERE NOT m.faulty AND m.table_key = f.table_key AND m.key_text = f.key_text
    AND (m.log_pos > f.log_pos OR m.log_pos = f.log_pos AND m.i > f.i)) AS changed_later
FROM first f
"""

# Exact counts, which the estimates must come close to.
DISTINCT_KEYS_PERIODS_EXACT_SQL = f"""
WITH {ROW_TOUCHES_CTE},
keys AS (
  SELECT DISTINCT table_key, ts::BIGINT // 3600 AS h, CASE WHEN kind = 'delete' THEN old_key ELSE new_key END AS k FROM keyed
  WHERE k IS NOT NULL
)
SELECT a.table_key, make_timestamp(a.h * 3600000000) AS hour, p AS period_hours, count(DISTINCT b.k) AS keys
FROM (SELECT DISTINCT table_key, h FROM keys) a, (SELECT unnest([1, 24, 168]) AS p) periods, keys b
WHERE b.table_key = a.table_key AND b.h <= a.h AND b.h > a.h - p
GROUP BY ALL
"""
