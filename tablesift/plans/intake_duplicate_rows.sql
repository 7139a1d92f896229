-- Rows of intake_rows that repeat another row on all nine data columns (DuckDB).
WITH n AS (SELECT count(*) AS n FROM intake_rows),
d AS (SELECT count(*) AS d FROM (SELECT DISTINCT account_ref, amount, quantity, status, region_code,
                                        contact, ordered_at, is_priority, code FROM intake_rows))
SELECT (n - d)::BIGINT AS total_duplicates,
       CASE WHEN n = 0 THEN 0.0 ELSE round_even((n - d) * 100.0 / n * 100, 0) / 100 END AS percentage
FROM n, d
