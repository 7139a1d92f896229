-- Intake rows with amount clipped to its 1.5 IQR fences (DuckDB).
WITH q AS (SELECT quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3
           FROM intake_rows WHERE amount IS NOT NULL AND NOT isnan(amount)),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT intake_rows.* REPLACE (CASE WHEN amount IS NULL OR isnan(amount) THEN NULL
                       WHEN amount < lo THEN lo WHEN amount > hi THEN hi ELSE amount END AS amount)
FROM intake_rows, f
