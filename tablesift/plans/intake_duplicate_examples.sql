-- The first ten intake rows in load order that repeat an earlier row (DuckDB).
WITH r AS (
  SELECT batch_id, line_no,
         row_number() OVER (PARTITION BY account_ref, amount, quantity, status, region_code, contact,
                                         ordered_at, is_priority, code
                            ORDER BY batch_id, line_no) AS rn
  FROM intake_rows)
SELECT row_number() OVER (ORDER BY batch_id, line_no)::INTEGER AS rank, batch_id, line_no
FROM r WHERE rn > 1 ORDER BY batch_id, line_no LIMIT 10
