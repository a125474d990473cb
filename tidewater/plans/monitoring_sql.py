"""Reference SQL (DuckDB dialect) for the monitoring jobs of the same names.

The two approximate jobs (quantiles, distinct keys) have no exact statement; their tests check
the stated error bounds against exact DuckDB answers instead.
"""

from tidewater.plans.log_jobs_sql import ALL_CHANGES_CTE

# Row events (exact kinds), one row per log position, with key, op and row count.
UNIQUE_ROW_EVENTS_CTE = """
ure AS (
  SELECT log_pos, server_id, schema_name, table_name, schema_name || ':' || table_name AS table_key,
         kind, CASE kind WHEN 'write' THEN 'c' WHEN 'update' THEN 'u' ELSE 'd' END AS op,
         "timestamp", xid, CASE WHEN rows IS NULL THEN NULL ELSE len(rows) END AS n_rows
  FROM binlog_events WHERE kind IN ('write', 'update', 'delete')
  QUALIFY row_number() OVER (PARTITION BY log_pos) = 1
)
"""

ROUTE_TABLES_SQL = f"""
WITH {UNIQUE_ROW_EVENTS_CTE}
SELECT u.table_key, s.destination, count(*)::BIGINT AS events,
       coalesce(sum(n_rows), 0)::BIGINT AS changes
FROM ure u LEFT JOIN table_specs s ON s.table_key = u.table_key
GROUP BY u.table_key, s.destination
"""

INSPECT_SQL = f"""
WITH {UNIQUE_ROW_EVENTS_CTE},
per_key AS (
  SELECT table_key, count(*)::BIGINT AS events, coalesce(sum(n_rows), 0)::BIGINT AS changes
  FROM ure GROUP BY table_key
)
SELECT 'change_stream' AS label, table_key, events AS items, changes FROM per_key
UNION ALL
SELECT 'batched_stream', table_key, ((changes + 9) // 10)::BIGINT, changes FROM per_key
"""

COLLECT_SQL = f"""
WITH {ALL_CHANGES_CTE},
numbered AS (
  SELECT table_key, log_pos, row_idx,
         (row_number() OVER (PARTITION BY table_key ORDER BY log_pos, row_idx) - 1) // 10 AS batch_no
  FROM all_changes
)
SELECT table_key, batch_no::BIGINT, count(*)::BIGINT AS n,
       arg_min(log_pos, (log_pos, row_idx)) AS first_log_pos,
       arg_min(row_idx, (log_pos, row_idx))::INTEGER AS first_row_idx,
       arg_max(log_pos, (log_pos, row_idx)) AS last_log_pos,
       arg_max(row_idx, (log_pos, row_idx))::INTEGER AS last_row_idx
FROM numbered GROUP BY table_key, batch_no
"""

TRANSACTION_SUMMARY_SQL = f"""
WITH {UNIQUE_ROW_EVENTS_CTE},
commits AS (SELECT DISTINCT server_id, xid FROM binlog_events WHERE kind = 'xid' AND xid IS NOT NULL)
SELECT u.server_id, u.xid, count(*)::BIGINT AS events, coalesce(sum(n_rows), 0)::BIGINT AS changes,
       list_sort(list_distinct(list(table_key))) AS tables,
       min(log_pos) AS first_log_pos, max(log_pos) AS last_log_pos,
       bool_or(c.xid IS NOT NULL) AS committed
FROM ure u LEFT JOIN commits c ON c.server_id = u.server_id AND c.xid = u.xid
WHERE u.xid IS NOT NULL
GROUP BY u.server_id, u.xid
"""

CHANGE_COUNTS_HOURLY_SQL = f"""
WITH {UNIQUE_ROW_EVENTS_CTE}
SELECT table_key, op,
       CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds("timestamp" - ("timestamp" % 3600)) AS TIMESTAMP) AS hour,
       sum(n_rows)::BIGINT AS changes
FROM ure WHERE n_rows > 0
GROUP BY ALL
"""

LATE_TIMESTAMPS_SQL = f"""
WITH {UNIQUE_ROW_EVENTS_CTE},
w AS (
  SELECT log_pos, server_id, table_key, "timestamp",
         max("timestamp") OVER (PARTITION BY server_id ORDER BY log_pos
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM ure
)
SELECT log_pos, server_id, table_key, "timestamp", prior_max, prior_max - "timestamp" AS lag_seconds
FROM w WHERE "timestamp" < prior_max
"""

BACKLOG_SQL = f"""
WITH {UNIQUE_ROW_EVENTS_CTE},
offs AS (SELECT DISTINCT destination, server_id, committed_log_pos FROM sink_offsets)
SELECT o.destination, o.server_id, o.committed_log_pos,
       count(u.log_pos) FILTER (WHERE u.log_pos > o.committed_log_pos)::BIGINT AS pending_events,
       coalesce(sum(u.n_rows) FILTER (WHERE u.log_pos > o.committed_log_pos), 0)::BIGINT AS pending_changes,
       max(u.log_pos) AS last_log_pos
FROM offs o
LEFT JOIN table_specs s ON s.destination = o.destination
LEFT JOIN ure u ON u.server_id = o.server_id AND u.table_key = s.table_key
GROUP BY o.destination, o.server_id, o.committed_log_pos
"""

DDL_STATEMENTS_SQL = f"""
WITH {UNIQUE_ROW_EVENTS_CTE},
stmts AS (
  SELECT DISTINCT log_pos, server_id, schema_name, "timestamp", statement
  FROM binlog_events WHERE kind = 'query'
)
SELECT s.log_pos, s.server_id, s.schema_name, s."timestamp", s.statement,
       (SELECT coalesce(sum(n_rows), 0) FROM ure u
        WHERE u.server_id = s.server_id AND u.log_pos < s.log_pos)::BIGINT AS changes_before
FROM stmts s
"""

# Changes of configured tables with the key text of their spec.
CONFIGURED_KEYS_CTE = f"""
{ALL_CHANGES_CTE},
keyed AS (
  SELECT c.table_key, c.log_pos, c.row_idx, c."timestamp",
         CASE WHEN list_bool_and([img[k] IS NOT NULL FOR k IN s.key_columns])
              THEN array_to_string([img[k] FOR k IN s.key_columns], '|') END AS key_text
  FROM all_changes c JOIN table_specs s ON s.table_key = c.table_key
)
"""

HOT_KEYS_SQL = f"""
WITH {CONFIGURED_KEYS_CTE},
counts AS (
  SELECT table_key, key_text, count(*)::BIGINT AS changes FROM keyed
  WHERE key_text IS NOT NULL GROUP BY table_key, key_text
)
SELECT rank::INTEGER, table_key, key_text, changes FROM (
  SELECT row_number() OVER (ORDER BY changes DESC, table_key COLLATE "binary", key_text COLLATE "binary") AS rank, *
  FROM counts
) WHERE rank <= 20
"""

# Exact distinct keys per table and day, the quantity the sketch estimates.
DISTINCT_KEYS_EXACT_SQL = f"""
WITH {CONFIGURED_KEYS_CTE}
SELECT table_key, CAST(to_timestamp("timestamp") AT TIME ZONE 'UTC' AS DATE) AS day,
       count(DISTINCT key_text)::DOUBLE AS keys_exact
FROM keyed WHERE key_text IS NOT NULL GROUP BY ALL
"""
