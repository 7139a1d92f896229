-- The first intake row in load order of each set of rows equal on the nine data columns (DuckDB).
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY account_ref, amount, quantity, status, region_code,
                                            contact, ordered_at, is_priority, code
                               ORDER BY batch_id, line_no) AS rn
  FROM intake_rows) WHERE rn = 1
