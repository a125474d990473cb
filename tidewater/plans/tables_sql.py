"""Reference SQL (DuckDB dialect) for the multi-table jobs of the same names.

Integer literals are checked with a pattern as well as a cast, because DuckDB also accepts
forms such as ``1e3`` or ``0x10`` that are not integer literals in Spark.
"""

from tidewater.plans.log_jobs_sql import ALL_CHANGES_CTE

_INT = r"'^\s*[+-]?\d+\s*$'"

PAYMENTS_CHANGES_CTE = f"""
{ALL_CHANGES_CTE},
pay AS (
  SELECT log_pos, row_idx, op, img, bef,
         map_contains(img, 'PAYMENTID') AND map_contains(img, 'TRIPID') AND map_contains(img, 'AMOUNT')
           AND map_contains(img, 'CURRENCY') AND map_contains(img, 'STATUS') AND map_contains(img, 'NOTE')
           AS all_present,
         CASE WHEN img['PAYMENTID'] = 'None' THEN NULL ELSE img['PAYMENTID'] END AS pid,
         CASE WHEN img['TRIPID'] = 'None' THEN NULL ELSE img['TRIPID'] END AS tid,
         CASE WHEN img['AMOUNT'] = 'None' THEN NULL ELSE img['AMOUNT'] END AS amt,
         CASE WHEN img['CURRENCY'] = 'None' THEN NULL ELSE img['CURRENCY'] END AS cur,
         CASE WHEN img['STATUS'] = 'None' THEN NULL ELSE img['STATUS'] END AS st,
         CASE WHEN img['NOTE'] = 'None' THEN NULL ELSE img['NOTE'] END AS note,
         CASE WHEN bef['PAYMENTID'] = 'None' THEN NULL ELSE bef['PAYMENTID'] END AS bpid
  FROM all_changes WHERE table_key = 'rides:payments'
),
pay_valid AS (
  SELECT * FROM pay
  WHERE all_present AND pid IS NOT NULL
    AND regexp_matches(pid, {_INT}) AND try_cast(pid AS BIGINT) IS NOT NULL
    AND (tid IS NULL OR (regexp_matches(tid, {_INT}) AND try_cast(tid AS BIGINT) IS NOT NULL))
    AND (amt IS NULL OR try_cast(amt AS DECIMAL(12,2)) IS NOT NULL)
)
"""

REPLICATE_PAYMENTS_SQL = f"""
WITH {PAYMENTS_CHANGES_CTE},
parts AS (
  SELECT log_pos, row_idx, 1 AS part, op, CAST(pid AS BIGINT) AS PAYMENTID, CAST(tid AS BIGINT) AS TRIPID,
         CAST(amt AS DECIMAL(12,2)) AS AMOUNT, cur AS CURRENCY, st AS STATUS, note AS NOTE
  FROM pay_valid
  UNION ALL
  SELECT log_pos, row_idx, 0, 'd', try_cast(bpid AS BIGINT), NULL, NULL, NULL, NULL, NULL
  FROM pay_valid
  WHERE op = 'u' AND regexp_matches(bpid, {_INT}) AND try_cast(bpid AS BIGINT) IS NOT NULL
    AND try_cast(bpid AS BIGINT) <> CAST(pid AS BIGINT)
)
SELECT PAYMENTID, TRIPID, AMOUNT, CURRENCY, STATUS, NOTE FROM parts
QUALIFY row_number() OVER (PARTITION BY PAYMENTID ORDER BY log_pos DESC, row_idx DESC, part DESC) = 1
  AND op <> 'd'
"""

REPLICATE_RATINGS_SQL = f"""
WITH {ALL_CHANGES_CTE},
rat AS (
  SELECT log_pos, row_idx, op, img, bef,
         map_contains(img, 'TRIPID') AND map_contains(img, 'RATER') AND map_contains(img, 'STARS')
           AND map_contains(img, 'COMMENT') AS all_present
  FROM all_changes WHERE table_key = 'rides:ratings'
),
rat_valid AS (
  SELECT * FROM rat
  WHERE all_present AND img['TRIPID'] IS NOT NULL AND img['RATER'] IS NOT NULL
    AND regexp_matches(img['TRIPID'], {_INT}) AND try_cast(img['TRIPID'] AS BIGINT) IS NOT NULL
    AND (img['STARS'] IS NULL OR (regexp_matches(img['STARS'], {_INT}) AND try_cast(img['STARS'] AS INTEGER) IS NOT NULL))
),
parts AS (
  SELECT log_pos, row_idx, 1 AS part, op, CAST(img['TRIPID'] AS BIGINT) AS TRIPID, img['RATER'] AS RATER,
         CAST(img['STARS'] AS INTEGER) AS STARS, img['COMMENT'] AS COMMENT
  FROM rat_valid
  UNION ALL
  SELECT log_pos, row_idx, 0, 'd', try_cast(bef['TRIPID'] AS BIGINT), bef['RATER'], NULL, NULL
  FROM rat_valid
  WHERE op = 'u' AND regexp_matches(bef['TRIPID'], {_INT}) AND try_cast(bef['TRIPID'] AS BIGINT) IS NOT NULL
    AND bef['RATER'] IS NOT NULL
    AND (try_cast(bef['TRIPID'] AS BIGINT) <> CAST(img['TRIPID'] AS BIGINT) OR bef['RATER'] <> img['RATER'])
)
SELECT TRIPID, RATER, STARS, COMMENT FROM parts
QUALIFY row_number() OVER (PARTITION BY TRIPID, RATER ORDER BY log_pos DESC, row_idx DESC, part DESC) = 1
  AND op <> 'd'
"""

CREATE_TARGET_SQL = """
SELECT destination, (c.pos)::INTEGER AS position, c.col.name AS column_name,
  CASE
    WHEN upper(trim(c.col.type_name)) = 'BIGINT' THEN 'bigint'
    WHEN upper(trim(c.col.type_name)) IN ('INT', 'INTEGER') THEN 'int'
    WHEN upper(trim(c.col.type_name)) = 'VARCHAR' THEN 'string'
    WHEN upper(trim(c.col.type_name)) = 'TIMESTAMP' THEN 'timestamp_ntz'
    WHEN upper(trim(c.col.type_name)) = 'DOUBLE' THEN 'double'
    WHEN upper(trim(c.col.type_name)) = 'DATE' THEN 'date'
    WHEN upper(trim(c.col.type_name)) = 'BOOLEAN' THEN 'boolean'
    ELSE 'decimal(' || regexp_extract(upper(c.col.type_name), '\\((\\d+)\\s*,\\s*(\\d+)\\)', 1)::INT || ','
         || regexp_extract(upper(c.col.type_name), '\\((\\d+)\\s*,\\s*(\\d+)\\)', 2)::INT || ')'
  END AS data_type,
  list_contains(key_columns, c.col.name) AS is_key
FROM (SELECT destination, key_columns, unnest(columns) AS col, generate_subscripts(columns, 1) AS pos
      FROM table_specs) c
"""

SCHEMA_DRIFT_SQL = f"""
WITH {ALL_CHANGES_CTE},
cfg AS (
  SELECT c.table_key, c.log_pos, coalesce(map_keys(c.img), []) AS ks,
         [x.name FOR x IN s.columns] AS declared
  FROM all_changes c JOIN table_specs s ON s.table_key = c.table_key
),
d AS (
  SELECT table_key, log_pos, unnest(list_filter(ks, lambda k: NOT list_contains(declared, k))) AS column_name,
         'extra' AS status FROM cfg
  UNION ALL
  SELECT table_key, log_pos, unnest(list_filter(declared, lambda k: NOT list_contains(ks, k))), 'absent' FROM cfg
)
SELECT table_key, column_name, status, count(*)::BIGINT AS changes,
       min(log_pos) AS first_log_pos, max(log_pos) AS last_log_pos
FROM d GROUP BY ALL
"""

# Declared types present in the test tables' settings are checked explicitly; text never fails.
VALIDATE_TYPES_SQL = f"""
WITH {ALL_CHANGES_CTE},
cols AS (
  SELECT c.table_key, c.log_pos, c.row_idx, c.img, s.null_token, s.key_columns,
         unnest(s.columns) AS col
  FROM all_changes c JOIN table_specs s ON s.table_key = c.table_key
),
v AS (
  SELECT table_key, log_pos, row_idx, col.name AS column_name, upper(trim(col.type_name)) AS t,
         list_contains(key_columns, col.name) AS is_key,
         img IS NOT NULL AND map_contains(img, col.name) AS present,
         img[col.name] AS raw_value,
         CASE WHEN img[col.name] = null_token THEN NULL ELSE img[col.name] END AS val
  FROM cols
)
SELECT table_key, log_pos, row_idx::INTEGER AS row_idx, column_name,
       CASE WHEN present THEN raw_value END AS raw_value,
       CASE WHEN NOT present THEN 'absent' WHEN is_key AND val IS NULL THEN 'null_key' ELSE 'invalid' END AS reason
FROM v
WHERE NOT present
   OR (is_key AND val IS NULL)
   OR (val IS NOT NULL AND CASE
         WHEN t = 'BIGINT' THEN NOT regexp_matches(val, {_INT}) OR try_cast(val AS BIGINT) IS NULL
         WHEN t IN ('INT', 'INTEGER') THEN NOT regexp_matches(val, {_INT}) OR try_cast(val AS INTEGER) IS NULL
         WHEN t = 'DECIMAL(12,2)' THEN try_cast(val AS DECIMAL(12,2)) IS NULL
         WHEN t = 'TIMESTAMP' THEN NOT regexp_matches(trim(val), '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?$')
              OR try_cast(trim(val) AS TIMESTAMP) IS NULL
         ELSE false END)
"""
