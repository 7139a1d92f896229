-- Missing-cell counts of the first ten affected intake columns in schema order (DuckDB).
WITH m AS (
  SELECT 'account_ref' AS c, 0 AS o, count(*) FILTER (WHERE account_ref IS NULL) AS k FROM intake_rows
  UNION ALL SELECT 'amount', 1, count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) FROM intake_rows
  UNION ALL SELECT 'quantity', 2, count(*) FILTER (WHERE quantity IS NULL) FROM intake_rows
  UNION ALL SELECT 'status', 3, count(*) FILTER (WHERE status IS NULL) FROM intake_rows
  UNION ALL SELECT 'region_code', 4, count(*) FILTER (WHERE region_code IS NULL) FROM intake_rows
  UNION ALL SELECT 'contact', 5, count(*) FILTER (WHERE contact IS NULL) FROM intake_rows
  UNION ALL SELECT 'ordered_at', 6, count(*) FILTER (WHERE ordered_at IS NULL) FROM intake_rows
  UNION ALL SELECT 'is_priority', 7, count(*) FILTER (WHERE is_priority IS NULL) FROM intake_rows
  UNION ALL SELECT 'code', 8, count(*) FILTER (WHERE code IS NULL) FROM intake_rows)
SELECT o::INTEGER AS ordinal, c AS column_name, k::BIGINT AS missing_count
FROM m WHERE k > 0 ORDER BY o LIMIT 10
