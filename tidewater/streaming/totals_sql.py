"""Reference SQL (DuckDB dialect) for the totals per driver."""

from tidewater.plans.history_sql import TRIPS_AFTER_LOG_CTE

DRIVER_TOTALS_SQL = f"""
WITH {TRIPS_AFTER_LOG_CTE}
SELECT DRIVERID, count(*) AS trips, count(TIMECOMPLETED) AS completed, max(TIMECOMPLETED) AS last_completed
FROM applied GROUP BY DRIVERID
"""
