-- A gap-free 0-based position for every intake row in (batch_id, line_no) order (DuckDB).
SELECT (row_number() OVER (ORDER BY batch_id, line_no) - 1)::BIGINT AS row_id, batch_id, line_no
FROM intake_rows
