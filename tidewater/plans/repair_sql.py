"""Reference SQL (DuckDB dialect) for the repair of DRIVER_TRIPS."""

from tidewater.plans.history_sql import SOURCE_STATE_CTE

REPAIR_SQL = f"""
WITH {SOURCE_STATE_CTE}
held AS (SELECT TRIPID, count(*) AS n, min(DRIVERID) AS d, min(TIMECOMPLETED) AS t FROM driver_trips GROUP BY TRIPID)
SELECT coalesce(a.TRIPID, h.TRIPID) AS TRIPID,
       CASE WHEN n IS NULL THEN 'insert' WHEN a.TRIPID IS NULL THEN 'delete' ELSE 'replace' END AS action,
       a.DRIVERID, a.TIMECOMPLETED, coalesce(n, 0) AS target_rows
FROM applied a FULL JOIN held h ON a.TRIPID = h.TRIPID
WHERE n IS NULL OR a.TRIPID IS NULL OR n > 1 OR a.DRIVERID IS DISTINCT FROM d OR a.TIMECOMPLETED IS DISTINCT FROM t
"""
