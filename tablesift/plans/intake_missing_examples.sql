-- First five missing positions of each data column of intake_rows in load order (DuckDB).
WITH t AS (SELECT DISTINCT * FROM (
  SELECT 'account_ref' AS c, batch_id, line_no FROM intake_rows WHERE account_ref IS NULL
  UNION ALL SELECT 'amount', batch_id, line_no FROM intake_rows WHERE amount IS NULL OR isnan(amount)
  UNION ALL SELECT 'quantity', batch_id, line_no FROM intake_rows WHERE quantity IS NULL
  UNION ALL SELECT 'status', batch_id, line_no FROM intake_rows WHERE status IS NULL
  UNION ALL SELECT 'region_code', batch_id, line_no FROM intake_rows WHERE region_code IS NULL
  UNION ALL SELECT 'contact', batch_id, line_no FROM intake_rows WHERE contact IS NULL
  UNION ALL SELECT 'ordered_at', batch_id, line_no FROM intake_rows WHERE ordered_at IS NULL
  UNION ALL SELECT 'is_priority', batch_id, line_no FROM intake_rows WHERE is_priority IS NULL
  UNION ALL SELECT 'code', batch_id, line_no FROM intake_rows WHERE code IS NULL)),
r AS (SELECT c, row_number() OVER (PARTITION BY c ORDER BY batch_id, line_no) AS rank, batch_id, line_no FROM t)
SELECT c AS column_name, rank::INTEGER AS rank, batch_id, line_no FROM r WHERE rank <= 5
