-- Interpolated quartiles and 1.5 IQR fences of intake_rows' numeric columns (DuckDB).
WITH t AS (SELECT * FROM intake_rows),
cols AS (SELECT * FROM (VALUES ('account_ref', 0), ('amount', 1), ('quantity', 2)) c(c, o)),
vals AS (
  SELECT 'account_ref' AS c, account_ref::DOUBLE AS v FROM t WHERE account_ref IS NOT NULL
  UNION ALL SELECT 'amount', amount FROM t WHERE amount IS NOT NULL AND NOT isnan(amount)
  UNION ALL SELECT 'quantity', quantity::DOUBLE FROM t WHERE quantity IS NOT NULL),
q AS (SELECT c, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
      FROM vals GROUP BY c)
SELECT cols.c AS column_name, coalesce(q.n, 0)::BIGINT AS n, q1, q3,
       q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM cols LEFT JOIN q USING (c)
