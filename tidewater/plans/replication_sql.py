"""Reference SQL (DuckDB dialect) for the single-table replication jobs.

Each constant states, over views named after the landed tables, what the job of the same
name returns. The tests run both and compare the rows as multisets.
"""

# Row events of rides:trips, one row per log position, fanned out into changes with their
# position in the event, operation code and carrying image.
TRIPS_CHANGES_CTE = """
trips_events AS (
  SELECT * FROM binlog_events
  WHERE kind IN ('write', 'update', 'delete') AND schema_name = 'rides' AND table_name = 'trips'
  QUALIFY row_number() OVER (PARTITION BY log_pos) = 1
),
trips_changes AS (
  SELECT log_pos, row_idx, server_id, "timestamp",
         CASE kind WHEN 'write' THEN 'c' WHEN 'update' THEN 'u' ELSE 'd' END AS op,
         r."values" AS vals, r.before_values AS bef, r.after_values AS aft,
         CASE WHEN kind = 'update' THEN r.after_values ELSE r."values" END AS img
  FROM (SELECT log_pos, server_id, "timestamp", kind,
               unnest(rows) AS r, generate_subscripts(rows, 1) - 1 AS row_idx
        FROM trips_events)
),
trips_split AS (
  SELECT log_pos, row_idx, server_id, "timestamp", 0 AS part, 'd' AS op, bef AS img
  FROM trips_changes
  WHERE op = 'u' AND CAST(bef['TRIPID'] AS BIGINT) IS DISTINCT FROM CAST(aft['TRIPID'] AS BIGINT)
  UNION ALL
  SELECT log_pos, row_idx, server_id, "timestamp",
         CASE WHEN op = 'u' AND CAST(bef['TRIPID'] AS BIGINT) IS DISTINCT FROM CAST(aft['TRIPID'] AS BIGINT)
              THEN 1 ELSE 0 END AS part,
         op, img
  FROM trips_changes
),
trips_typed AS (
  SELECT log_pos, row_idx, part, server_id, "timestamp", op,
         CAST(img['TRIPID'] AS BIGINT) AS TRIPID, img['DRIVERID'] AS DRIVERID,
         CAST(img['TIMECOMPLETED'] AS TIMESTAMP) AS TIMECOMPLETED
  FROM trips_split
),
trips_unsplit AS (
  SELECT log_pos, row_idx, server_id, "timestamp", op,
         CAST(img['TRIPID'] AS BIGINT) AS TRIPID, img['DRIVERID'] AS DRIVERID,
         CAST(img['TIMECOMPLETED'] AS TIMESTAMP) AS TIMECOMPLETED
  FROM trips_changes
)
"""

TRIPS_NET_CTE = """
net AS (
  SELECT * FROM trips_typed WHERE TRIPID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY TRIPID ORDER BY log_pos DESC, row_idx DESC, part DESC) = 1
),
lnet AS (
  SELECT * FROM trips_unsplit WHERE TRIPID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY TRIPID ORDER BY log_pos DESC, row_idx DESC) = 1
)
"""

REPLICATE_TRIPS_SQL = f"""
WITH {TRIPS_CHANGES_CTE}, {TRIPS_NET_CTE}
SELECT TRIPID, DRIVERID, TIMECOMPLETED FROM driver_trips t
WHERE NOT EXISTS (SELECT 1 FROM net n WHERE n.TRIPID = t.TRIPID)
UNION ALL
SELECT TRIPID, DRIVERID, TIMECOMPLETED FROM net WHERE op <> 'd'
"""

MERGE_TRIPS_LITERAL_SQL = f"""
WITH {TRIPS_CHANGES_CTE}, {TRIPS_NET_CTE}
SELECT t.TRIPID,
       CASE WHEN n.op = 'u' THEN n.DRIVERID ELSE t.DRIVERID END AS DRIVERID,
       CASE WHEN n.op = 'u' THEN n.TIMECOMPLETED ELSE t.TIMECOMPLETED END AS TIMECOMPLETED
FROM driver_trips t LEFT JOIN lnet n ON n.TRIPID = t.TRIPID
WHERE n.op IS NULL OR n.op <> 'd'
UNION ALL
SELECT TRIPID, DRIVERID, TIMECOMPLETED FROM lnet n
WHERE op IN ('c', 'u') AND NOT EXISTS (SELECT 1 FROM driver_trips t WHERE t.TRIPID = n.TRIPID)
"""

MERGE_TRIPS_UPDATE_ROWS_SQL = f"""
WITH {TRIPS_CHANGES_CTE}, {TRIPS_NET_CTE}
SELECT t.TRIPID, n.DRIVERID, n.TIMECOMPLETED
FROM driver_trips t JOIN lnet n ON n.TRIPID = t.TRIPID
WHERE n.op = 'u'
"""

MERGE_TRIPS_DELETE_ONLY_SQL = f"""
WITH {TRIPS_CHANGES_CTE}, {TRIPS_NET_CTE}
SELECT TRIPID, DRIVERID, TIMECOMPLETED FROM driver_trips t
WHERE NOT EXISTS (SELECT 1 FROM lnet n WHERE n.TRIPID = t.TRIPID AND n.op = 'd')
"""

MERGE_TRIPS_INSERT_ROWS_SQL = f"""
WITH {TRIPS_CHANGES_CTE}, {TRIPS_NET_CTE}
SELECT TRIPID, DRIVERID, TIMECOMPLETED FROM lnet n
WHERE op IN ('c', 'u') AND NOT EXISTS (SELECT 1 FROM driver_trips t WHERE t.TRIPID = n.TRIPID)
"""

MERGE_TRIPS_METRICS_SQL = f"""
WITH {TRIPS_CHANGES_CTE}, {TRIPS_NET_CTE},
tagged AS (
  SELECT op, EXISTS (SELECT 1 FROM driver_trips t WHERE t.TRIPID = n.TRIPID) AS in_t FROM net n
)
SELECT count(*) FILTER (WHERE op <> 'd' AND NOT in_t) AS inserted,
       count(*) FILTER (WHERE op <> 'd' AND in_t) AS updated,
       count(*) FILTER (WHERE op = 'd' AND in_t) AS deleted,
       count(*) FILTER (WHERE op = 'd' AND NOT in_t) AS missed_deletes,
       count(*) FILTER (WHERE op <> 'd')
         + (SELECT count(*) FROM driver_trips t WHERE NOT EXISTS (SELECT 1 FROM net n WHERE n.TRIPID = t.TRIPID))
         AS final_rows
FROM tagged
"""

MODE_DIFF_SQL = f"""
WITH {TRIPS_CHANGES_CTE}, {TRIPS_NET_CTE},
literal AS ({MERGE_TRIPS_LITERAL_SQL.split(TRIPS_NET_CTE, 1)[1].strip()}),
convergent AS (
  SELECT TRIPID, DRIVERID, TIMECOMPLETED FROM driver_trips t
  WHERE NOT EXISTS (SELECT 1 FROM net n WHERE n.TRIPID = t.TRIPID)
  UNION ALL
  SELECT TRIPID, DRIVERID, TIMECOMPLETED FROM net WHERE op <> 'd'
),
l AS (SELECT TRIPID, DRIVERID, TIMECOMPLETED, count(*) AS c FROM literal WHERE TRIPID IS NOT NULL GROUP BY ALL),
v AS (SELECT TRIPID, DRIVERID, TIMECOMPLETED, count(*) AS c FROM convergent WHERE TRIPID IS NOT NULL GROUP BY ALL),
j AS (
  SELECT coalesce(l.TRIPID, v.TRIPID) AS TRIPID, coalesce(l.c, 0) AS lc, coalesce(v.c, 0) AS vc
  FROM l FULL JOIN v ON l.TRIPID = v.TRIPID AND l.DRIVERID IS NOT DISTINCT FROM v.DRIVERID
       AND l.TIMECOMPLETED IS NOT DISTINCT FROM v.TIMECOMPLETED
)
SELECT TRIPID, sum(lc)::BIGINT AS literal_rows, sum(vc)::BIGINT AS convergent_rows
FROM j GROUP BY TRIPID HAVING bool_or(lc <> vc)
"""
