"""Reference SQL (DuckDB dialect) for the exports as of one moment."""

CONSISTENT_SNAPSHOT_SQL = """
WITH committed AS (
  SELECT DISTINCT server_id, xid FROM binlog_events WHERE kind = 'xid' AND "timestamp" < 1772755200
),
ev AS (
  SELECT b.*, schema_name || ':' || table_name AS table_key
  FROM binlog_events b SEMI JOIN committed c ON b.server_id = c.server_id AND b.xid = c.xid
  WHERE kind IN ('write', 'update', 'delete')
),
ch AS (
  SELECT e.table_key, log_pos, kind, s.key_columns, [c.name FOR c IN s.columns] AS names,
         unnest(rows) AS r, generate_subscripts(rows, 1) AS i
  FROM ev e JOIN table_specs s ON s.table_key = e.table_key
),
img AS (
  SELECT *, CASE WHEN kind = 'update' THEN r.after_values ELSE r."values" END AS m, r.before_values AS b FROM ch
),
keyed AS (
  SELECT *, [m[k] FOR k IN key_columns] AS ks, [b[k] FOR k IN key_columns] AS olds FROM img
),
touched AS (
  SELECT table_key, log_pos, i, 1 AS part, ks AS k, CASE WHEN kind <> 'delete' THEN [m[n] FOR n IN names] END AS texts, names FROM keyed
  UNION ALL
  SELECT table_key, log_pos, i, 0, olds, NULL, names FROM keyed WHERE kind = 'update' AND olds IS DISTINCT FROM ks
  UNION ALL
  SELECT 'rides:trips', -1, 0, 0, [TRIPID::VARCHAR],
         [TRIPID::VARCHAR, DRIVERID::VARCHAR,
          replace(strftime(TIMECOMPLETED, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')],
         ['TRIPID', 'DRIVERID', 'TIMECOMPLETED'] FROM trips_snapshot
),
last AS (
  SELECT * FROM touched WHERE len(list_filter(k, lambda x: x IS NULL)) = 0
  QUALIFY row_number() OVER (PARTITION BY table_key, k ORDER BY log_pos DESC, i DESC, part DESC) = 1
)
SELECT table_key, array_to_string(k, '|') AS key_text, map(names, texts) AS row_values FROM last WHERE texts IS NOT NULL
"""
