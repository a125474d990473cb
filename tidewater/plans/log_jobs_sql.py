"""Reference SQL (DuckDB dialect) for the change-log jobs of the same names."""

from tidewater.plans.replication_sql import TRIPS_CHANGES_CTE

_N_ROWS = "CASE WHEN rows IS NULL THEN NULL ELSE len(rows) END::INTEGER AS n_rows"
_EVENT_COLS = 'log_pos, server_id, log_file, schema_name, table_name, kind, "timestamp", xid, statement'

# Row events of every table, one row per log position, fanned out into changes.
ALL_CHANGES_CTE = """
row_events AS (
  SELECT * FROM binlog_events WHERE kind IN ('write', 'update', 'delete')
  QUALIFY row_number() OVER (PARTITION BY log_pos) = 1
),
all_changes AS (
  SELECT log_pos, row_idx, server_id, schema_name, table_name, kind, "timestamp",
         schema_name || ':' || table_name AS table_key,
         CASE kind WHEN 'write' THEN 'c' WHEN 'update' THEN 'u' ELSE 'd' END AS op,
         r."values" AS vals, r.before_values AS bef, r.after_values AS aft,
         CASE WHEN kind = 'update' THEN r.after_values ELSE r."values" END AS img
  FROM (SELECT *, unnest(rows) AS r, generate_subscripts(rows, 1) - 1 AS row_idx FROM row_events)
)
"""

LOG_SCAN_SQL = f"SELECT {_EVENT_COLS}, {_N_ROWS} FROM binlog_events"

DEDUPE_EVENTS_SQL = f"SELECT DISTINCT {_EVENT_COLS}, {_N_ROWS} FROM binlog_events"

FILTER_ROW_EVENTS_SQL = f"""
SELECT DISTINCT log_pos, server_id, schema_name, table_name, kind, "timestamp", xid, {_N_ROWS}
FROM binlog_events WHERE kind IN ('write', 'update', 'delete')
"""

FLATTEN_SQL = f"""
WITH {ALL_CHANGES_CTE}
SELECT log_pos, row_idx::INTEGER, schema_name, table_name, kind, vals, bef, aft FROM all_changes
"""

ENVELOPE_SQL = f"""
WITH {ALL_CHANGES_CTE}
SELECT log_pos, row_idx::INTEGER, table_key, op,
       CASE op WHEN 'u' THEN bef WHEN 'd' THEN vals END AS "before",
       CASE op WHEN 'u' THEN aft WHEN 'c' THEN vals END AS "after",
       "timestamp" * 1000 AS ts_ms, NULL::VARCHAR AS "transaction"
FROM all_changes
"""

TABLE_KEY_SQL = f"""
WITH {ALL_CHANGES_CTE}
SELECT log_pos, row_idx::INTEGER, table_key FROM all_changes
"""

ROW_IMAGE_SQL = f"""
WITH {ALL_CHANGES_CTE}
SELECT c.table_key, log_pos, row_idx::INTEGER, op, img,
       CASE WHEN list_bool_and([img[k] IS NOT NULL FOR k IN s.key_columns])
            THEN array_to_string([img[k] FOR k IN s.key_columns], '|') END AS key_text
FROM all_changes c JOIN table_specs s ON s.table_key = c.table_key
"""

PROJECT_SCHEMA_SQL = f"""
WITH {TRIPS_CHANGES_CTE}
SELECT log_pos, row_idx::INTEGER, op, img['TRIPID'], img['DRIVERID'], img['TIMECOMPLETED']
FROM trips_changes
"""

CAST_TYPES_SQL = f"""
WITH {TRIPS_CHANGES_CTE}
SELECT log_pos, row_idx::INTEGER, op, TRIPID, DRIVERID, TIMECOMPLETED FROM trips_unsplit
"""

NULL_VALUES_SQL = f"""
WITH {ALL_CHANGES_CTE},
p AS (SELECT * FROM all_changes WHERE schema_name = 'rides' AND table_name = 'payments')
SELECT log_pos, row_idx::INTEGER,
       nullif(img['PAYMENTID'], 'None'), nullif(img['TRIPID'], 'None'), nullif(img['AMOUNT'], 'None'),
       nullif(img['CURRENCY'], 'None'), nullif(img['STATUS'], 'None'), nullif(img['NOTE'], 'None')
FROM p
"""

TAG_ACTIONS_SQL = f"""
WITH {TRIPS_CHANGES_CTE}
SELECT log_pos, row_idx::INTEGER, op, TRIPID,
       CASE WHEN op = 'd' THEN 'DELETE' ELSE 'INSERT' END AS _action, op <> 'c' AS _is_update
FROM trips_unsplit
"""

COMPACT_SQL = f"""
WITH {TRIPS_CHANGES_CTE}
SELECT TRIPID, op, log_pos, row_idx::INTEGER, DRIVERID, TIMECOMPLETED,
       CASE WHEN op = 'd' THEN 'DELETE' ELSE 'INSERT' END AS _action, op <> 'c' AS _is_update
FROM trips_unsplit WHERE TRIPID IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY TRIPID ORDER BY log_pos DESC, row_idx DESC) = 1
"""

SPLIT_KEY_CHANGES_SQL = f"""
WITH {TRIPS_CHANGES_CTE}
SELECT log_pos, row_idx::INTEGER, part, op, TRIPID, DRIVERID, TIMECOMPLETED FROM trips_typed
"""
