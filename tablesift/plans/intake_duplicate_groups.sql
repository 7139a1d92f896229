-- Sets of equal intake rows with their first position and size (DuckDB).
SELECT min((batch_id, line_no))[1] AS first_batch_id, min((batch_id, line_no))[2] AS first_line_no,
       count(*)::BIGINT AS copies
FROM intake_rows
GROUP BY account_ref, amount, quantity, status, region_code, contact, ordered_at, is_priority, code
HAVING count(*) > 1
