-- Intake rows with missing status filled by the commonest status, smallest on a tie (DuckDB).
WITH m AS (SELECT status FROM intake_rows WHERE status IS NOT NULL
           GROUP BY status ORDER BY count(*) DESC, status LIMIT 1)
SELECT * REPLACE (coalesce(status, (SELECT status FROM m)) AS status) FROM intake_rows
