-- The report store: per report id the row with the latest created_at, the
-- largest report text on a tie, repeats collapsed (DuckDB).
SELECT report_id, source_name, created_at, report FROM (
  SELECT *, row_number() OVER (PARTITION BY report_id
                               ORDER BY created_at DESC, report DESC, source_name DESC) AS rn
  FROM audit_reports) WHERE rn = 1
