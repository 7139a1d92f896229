-- Intake rows with missing amount filled by the median amount (DuckDB).
WITH m AS (SELECT quantile_cont(amount, 0.5) AS med FROM intake_rows
           WHERE amount IS NOT NULL AND NOT isnan(amount))
SELECT * REPLACE (CASE WHEN amount IS NULL OR isnan(amount) THEN (SELECT med FROM m)
                       ELSE amount END AS amount)
FROM intake_rows
