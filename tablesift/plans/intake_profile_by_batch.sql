-- Column profile and numeric statistics of every intake column, per batch (DuckDB).
WITH t AS (SELECT * FROM intake_rows),
cells AS (
  SELECT batch_id, 'account_ref' AS c, account_ref IS NULL AS miss, account_ref::VARCHAR AS k, account_ref::DOUBLE AS v FROM t
  UNION ALL SELECT batch_id, 'amount', amount IS NULL OR isnan(amount), CASE WHEN NOT isnan(amount) THEN amount::VARCHAR END,
         CASE WHEN NOT isnan(amount) THEN amount END FROM t
  UNION ALL SELECT batch_id, 'quantity', quantity IS NULL, quantity::VARCHAR, quantity::DOUBLE FROM t
  UNION ALL SELECT batch_id, 'status', status IS NULL, status, NULL FROM t
  UNION ALL SELECT batch_id, 'region_code', region_code IS NULL, region_code, NULL FROM t
  UNION ALL SELECT batch_id, 'contact', contact IS NULL, contact, NULL FROM t
  UNION ALL SELECT batch_id, 'ordered_at', ordered_at IS NULL, ordered_at::VARCHAR, NULL FROM t
  UNION ALL SELECT batch_id, 'is_priority', is_priority IS NULL, is_priority::VARCHAR, NULL FROM t
  UNION ALL SELECT batch_id, 'code', code IS NULL, code::VARCHAR, NULL FROM t)
SELECT batch_id, c AS column_name,
       count(*) FILTER (WHERE NOT miss)::BIGINT AS non_null_count,
       count(*) FILTER (WHERE miss)::BIGINT AS null_count,
       count(DISTINCT k) FILTER (WHERE NOT miss)::BIGINT AS unique_count,
       round_even(avg(v) * 100, 0) / 100 AS mean,
       CASE WHEN isnan(stddev_samp(v)) THEN NULL ELSE round_even(stddev_samp(v) * 100, 0) / 100 END AS std,
       round_even(min(v) * 100, 0) / 100 AS min, round_even(max(v) * 100, 0) / 100 AS max,
       round_even(quantile_cont(v, 0.5) * 100, 0) / 100 AS median
FROM cells GROUP BY batch_id, c
