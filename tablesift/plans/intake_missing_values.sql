-- Missing cells per data column of intake_rows (DuckDB).
WITH t AS (SELECT * FROM intake_rows), n AS (SELECT count(*) AS n FROM t),
m AS (
  SELECT 'account_ref' AS c, 0 AS o, count(*) FILTER (WHERE account_ref IS NULL) AS k FROM t
  UNION ALL SELECT 'amount', 1, count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) FROM t
  UNION ALL SELECT 'quantity', 2, count(*) FILTER (WHERE quantity IS NULL) FROM t
  UNION ALL SELECT 'status', 3, count(*) FILTER (WHERE status IS NULL) FROM t
  UNION ALL SELECT 'region_code', 4, count(*) FILTER (WHERE region_code IS NULL) FROM t
  UNION ALL SELECT 'contact', 5, count(*) FILTER (WHERE contact IS NULL) FROM t
  UNION ALL SELECT 'ordered_at', 6, count(*) FILTER (WHERE ordered_at IS NULL) FROM t
  UNION ALL SELECT 'is_priority', 7, count(*) FILTER (WHERE is_priority IS NULL) FROM t
  UNION ALL SELECT 'code', 8, count(*) FILTER (WHERE code IS NULL) FROM t)
SELECT 'missing' AS kind, c AS column_name, o::INTEGER AS ordinal, k::BIGINT AS issue_count,
       round_even(k * 100.0 / (SELECT n FROM n) * 100, 0) / 100 AS percentage
FROM m WHERE k > 0
