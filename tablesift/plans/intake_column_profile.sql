-- Type, non-null, null and distinct counts of intake_rows' data columns (DuckDB).
WITH t AS (SELECT * FROM intake_rows), n AS (SELECT count(*) AS n FROM t),
p AS (
  SELECT 'account_ref' AS c, 0 AS o, 'bigint' AS dtype, count(account_ref) AS nn,
         count(DISTINCT account_ref) AS u FROM t
  UNION ALL SELECT 'amount', 1, 'double', count(*) FILTER (WHERE NOT isnan(amount)),
         count(DISTINCT amount) FILTER (WHERE NOT isnan(amount)) FROM t
  UNION ALL SELECT 'quantity', 2, 'bigint', count(quantity), count(DISTINCT quantity) FROM t
  UNION ALL SELECT 'status', 3, 'string', count(status), count(DISTINCT status) FROM t
  UNION ALL SELECT 'region_code', 4, 'string', count(region_code), count(DISTINCT region_code) FROM t
  UNION ALL SELECT 'contact', 5, 'string', count(contact), count(DISTINCT contact) FROM t
  UNION ALL SELECT 'ordered_at', 6, 'timestamp', count(ordered_at), count(DISTINCT ordered_at) FROM t
  UNION ALL SELECT 'is_priority', 7, 'boolean', count(is_priority), count(DISTINCT is_priority) FROM t
  UNION ALL SELECT 'code', 8, 'struct<kind:string,text:string>', count(code), count(DISTINCT code) FROM t)
SELECT c AS column_name, o::INTEGER AS ordinal, dtype, nn::BIGINT AS non_null_count,
       ((SELECT n FROM n) - nn)::BIGINT AS null_count, u::BIGINT AS unique_count
FROM p
