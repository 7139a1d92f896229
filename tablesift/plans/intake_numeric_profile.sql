-- Mean, sample std, min, max and median of intake_rows' numeric columns (DuckDB).
WITH t AS (SELECT * FROM intake_rows),
cols AS (SELECT * FROM (VALUES ('account_ref'), ('amount'), ('quantity')) c(c)),
vals AS (
  SELECT 'account_ref' AS c, account_ref::DOUBLE AS v FROM t WHERE account_ref IS NOT NULL
  UNION ALL SELECT 'amount', amount FROM t WHERE amount IS NOT NULL AND NOT isnan(amount)
  UNION ALL SELECT 'quantity', quantity::DOUBLE FROM t WHERE quantity IS NOT NULL),
s AS (SELECT c, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS mn, max(v) AS mx,
             quantile_cont(v, 0.5) AS med FROM vals GROUP BY c)
SELECT cols.c AS column_name, round_even(mean * 100, 0) / 100 AS mean,
       CASE WHEN isnan(std) THEN NULL ELSE round_even(std * 100, 0) / 100 END AS std,
       round_even(mn * 100, 0) / 100 AS min, round_even(mx * 100, 0) / 100 AS max,
       round_even(med * 100, 0) / 100 AS median
FROM cols LEFT JOIN s USING (c)
