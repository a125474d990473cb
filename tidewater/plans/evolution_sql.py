"""Reference SQL (DuckDB dialect) for replication while schemas change."""

from tidewater.plans.replication_sql import TRIPS_CHANGES_CTE
from tidewater.plans.tables_sql import REPLICATE_PAYMENTS_SQL

REPLICATE_NEW_COLUMNS_SQL = f"""
WITH {TRIPS_CHANGES_CTE},
net AS (
  SELECT CAST(img['TRIPID'] AS BIGINT) AS k, op, img FROM trips_split WHERE img['TRIPID'] IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY log_pos DESC, row_idx DESC, part DESC) = 1
)
SELECT TRIPID, DRIVERID, TIMECOMPLETED, NULL AS FARE_CENTS, NULL AS SURGE
FROM driver_trips d WHERE NOT EXISTS (SELECT 1 FROM net WHERE k = d.TRIPID)
UNION ALL
SELECT k, img['DRIVERID'], CAST(img['TIMECOMPLETED'] AS TIMESTAMP), img['FARE_CENTS'], img['SURGE'] FROM net WHERE op <> 'd'
"""

# A replayed change counts as if it had always been valid.
REPLAY_QUARANTINE_SQL = REPLICATE_PAYMENTS_SQL.replace("DECIMAL(12,2)", "DECIMAL(18,2)")
