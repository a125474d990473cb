"""Reference SQL (DuckDB dialect) for the trips history, offset and staging jobs."""

from tidewater.plans.replication_sql import TRIPS_CHANGES_CTE, TRIPS_NET_CTE


def _apply(base: str, where: str) -> str:
    """Convergent application of the trips changes passing ``where`` to the rows of ``base``."""
    return f"""
net_f AS (
  SELECT * FROM trips_typed WHERE TRIPID IS NOT NULL AND ({where})
  QUALIFY row_number() OVER (PARTITION BY TRIPID ORDER BY log_pos DESC, row_idx DESC, part DESC) = 1
),
applied AS (
  SELECT TRIPID, DRIVERID, TIMECOMPLETED FROM ({base}) b
  WHERE NOT EXISTS (SELECT 1 FROM net_f n WHERE n.TRIPID = b.TRIPID)
  UNION ALL
  SELECT TRIPID, DRIVERID, TIMECOMPLETED FROM net_f WHERE op <> 'd'
)
"""


_SNAPSHOT = "SELECT TRIPID, CAST(DRIVERID AS VARCHAR) AS DRIVERID, TIMECOMPLETED FROM trips_snapshot"
_OFFSETS = """
offs AS (SELECT server_id, max(committed_log_pos) AS committed_log_pos FROM sink_offsets
         WHERE destination = 'DRIVER_TRIPS' GROUP BY server_id)
"""

RESUME_FROM_OFFSETS_SQL = f"""
WITH {TRIPS_CHANGES_CTE}, {_OFFSETS},
{_apply("SELECT * FROM driver_trips", "log_pos > coalesce((SELECT committed_log_pos FROM offs o WHERE o.server_id = trips_typed.server_id), -1)")}
SELECT * FROM applied
"""

SEED_AND_REPLICATE_SQL = f"""
WITH {TRIPS_CHANGES_CTE},
starts AS (SELECT server_id, max(snapshot_pos) AS snapshot_pos FROM trips_snapshot GROUP BY server_id),
{_apply(_SNAPSHOT, "log_pos > coalesce((SELECT snapshot_pos FROM starts s WHERE s.server_id = trips_typed.server_id), -1)")}
SELECT * FROM applied
"""

POINT_IN_TIME_SQL = f"""
WITH {TRIPS_CHANGES_CTE},
{_apply(_SNAPSHOT, '"timestamp" < 1772755200')}
SELECT * FROM applied
"""

# The source trips at the committed positions of DRIVER_TRIPS, as "applied".
SOURCE_STATE_CTE = f"""
{TRIPS_CHANGES_CTE}, {_OFFSETS},
{_apply(_SNAPSHOT, "log_pos <= coalesce((SELECT committed_log_pos FROM offs o WHERE o.server_id = trips_typed.server_id), 9223372036854775807)")},"""

RECONCILE_SQL = f"""
WITH {SOURCE_STATE_CTE}
held AS (
  SELECT TRIPID, count(*) AS n, min(DRIVERID) AS d, min(TIMECOMPLETED) AS t
  FROM driver_trips WHERE TRIPID IS NOT NULL GROUP BY TRIPID
),
j AS (
  SELECT coalesce(a.TRIPID, h.TRIPID) AS TRIPID, a.TRIPID IS NOT NULL AS in_s, h.n,
         a.DRIVERID IS NOT DISTINCT FROM h.d AND a.TIMECOMPLETED IS NOT DISTINCT FROM h.t AS same
  FROM applied a FULL JOIN held h ON a.TRIPID = h.TRIPID
)
SELECT TRIPID,
       CASE WHEN n IS NULL THEN 'missing' WHEN NOT in_s THEN 'extra'
            WHEN n > 1 THEN 'repeated' ELSE 'differs' END AS status,
       coalesce(n, 0)::BIGINT AS target_rows
FROM j WHERE n IS NULL OR NOT in_s OR n > 1 OR NOT same
UNION ALL
SELECT NULL, 'null_key', count(*)::BIGINT FROM driver_trips WHERE TRIPID IS NULL HAVING count(*) > 0
"""

REPLICATE_VERSIONED_SQL = f"""
WITH {TRIPS_CHANGES_CTE}, {TRIPS_NET_CTE}
SELECT TRIPID, DRIVERID, TIMECOMPLETED, NULL::BIGINT AS _log_pos, NULL::INTEGER AS _row_idx FROM driver_trips t
WHERE NOT EXISTS (SELECT 1 FROM net n WHERE n.TRIPID = t.TRIPID)
UNION ALL
SELECT TRIPID, DRIVERID, TIMECOMPLETED, log_pos, row_idx::INTEGER FROM net WHERE op <> 'd'
"""

STAGE_CHANGES_SQL = f"""
WITH {TRIPS_CHANGES_CTE}, {TRIPS_NET_CTE}
SELECT TRIPID, DRIVERID, TIMECOMPLETED, op <> 'c' AS _is_update,
       CASE WHEN op = 'd' THEN 'DELETE' ELSE 'INSERT' END AS _action
FROM lnet
"""

# Keys each trips change touches, with the liveness it leaves and whether it is checked.
TOUCHES_CTE = """
keyed AS (
  SELECT log_pos, row_idx, op, CAST(vals['TRIPID'] AS BIGINT) AS vk,
         CAST(bef['TRIPID'] AS BIGINT) AS bk, CAST(aft['TRIPID'] AS BIGINT) AS ak
  FROM trips_changes
),
touches AS (
  SELECT log_pos, row_idx, op, 1 AS sub, vk AS k, op = 'c' AS live, true AS checks FROM keyed WHERE op IN ('c', 'd')
  UNION ALL
  SELECT log_pos, row_idx, op, 1, ak, true, true FROM keyed WHERE op = 'u' AND bk IS NOT DISTINCT FROM ak
  UNION ALL
  SELECT log_pos, row_idx, op, 0, bk, false, true FROM keyed WHERE op = 'u' AND bk IS DISTINCT FROM ak
  UNION ALL
  SELECT log_pos, row_idx, op, 1, ak, true, false FROM keyed WHERE op = 'u' AND bk IS DISTINCT FROM ak
)
"""

LOG_CONSISTENCY_SQL = f"""
WITH {TRIPS_CHANGES_CTE}, {TOUCHES_CTE},
w AS (
  SELECT *, lag(live) OVER (PARTITION BY k ORDER BY log_pos, row_idx, sub) AS prev
  FROM touches WHERE k IS NOT NULL
),
s AS (
  SELECT w.*, coalesce(prev, EXISTS (SELECT 1 FROM trips_snapshot t WHERE t.TRIPID = w.k)) AS live_before FROM w
)
SELECT log_pos, row_idx::INTEGER, k AS TRIPID, op,
       CASE WHEN op = 'c' THEN 'create_on_live' WHEN op = 'u' THEN 'update_on_missing'
            ELSE 'delete_on_missing' END AS issue
FROM s
WHERE checks AND ((op = 'c' AND live_before) OR (op IN ('u', 'd') AND NOT live_before))
"""

HISTORY_VERSIONS_SQL = f"""
WITH {TRIPS_CHANGES_CTE}, {TOUCHES_CTE},
versions AS (
  SELECT DISTINCT TRIPID, log_pos, row_idx::INTEGER AS row_idx, DRIVERID, TIMECOMPLETED FROM trips_unsplit
  WHERE op IN ('c', 'u') AND TRIPID IS NOT NULL
  UNION ALL
  SELECT TRIPID, snapshot_pos, -1, CAST(DRIVERID AS VARCHAR), TIMECOMPLETED FROM trips_snapshot
),
marks AS (
  SELECT k AS TRIPID, log_pos, row_idx::INTEGER AS row_idx FROM touches WHERE k IS NOT NULL
  UNION
  SELECT TRIPID, log_pos, row_idx FROM versions
),
n AS (
  SELECT *, lead(log_pos) OVER w AS to_log_pos, lead(row_idx) OVER w AS to_row_idx
  FROM marks WINDOW w AS (PARTITION BY TRIPID ORDER BY log_pos, row_idx)
)
SELECT v.TRIPID, v.log_pos AS from_log_pos, v.row_idx AS from_row_idx, v.DRIVERID, v.TIMECOMPLETED,
       n.to_log_pos, n.to_row_idx::INTEGER AS to_row_idx
FROM versions v JOIN n ON n.TRIPID = v.TRIPID AND n.log_pos = v.log_pos AND n.row_idx = v.row_idx
"""

# The source trips after the whole log, as ``applied``.
TRIPS_AFTER_LOG_CTE = f"{TRIPS_CHANGES_CTE}, {_apply(_SNAPSHOT, 'true')}"
