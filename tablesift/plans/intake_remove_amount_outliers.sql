-- Intake rows whose amount lies within its 1.5 IQR fences (DuckDB).
WITH q AS (SELECT quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3
           FROM intake_rows WHERE amount IS NOT NULL AND NOT isnan(amount)),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT intake_rows.* FROM intake_rows, f
WHERE amount IS NOT NULL AND NOT isnan(amount) AND amount BETWEEN lo AND hi
