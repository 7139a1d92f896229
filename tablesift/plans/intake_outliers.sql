-- Values strictly outside the 1.5 IQR fences per numeric column of intake_rows (DuckDB).
WITH t AS (SELECT * FROM intake_rows),
vals AS (
  SELECT 'account_ref' AS c, 0 AS o, account_ref::DOUBLE AS v FROM t WHERE account_ref IS NOT NULL
  UNION ALL SELECT 'amount', 1, amount FROM t WHERE amount IS NOT NULL AND NOT isnan(amount)
  UNION ALL SELECT 'quantity', 2, quantity::DOUBLE FROM t WHERE quantity IS NOT NULL),
q AS (SELECT c, o, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
      FROM vals GROUP BY c, o),
k AS (SELECT q.c, q.o, q.n, count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS k
      FROM vals JOIN q USING (c) GROUP BY q.c, q.o, q.n)
SELECT 'outlier' AS kind, c AS column_name, o::INTEGER AS ordinal, k::BIGINT AS issue_count,
       round_even(k * 100.0 / n * 100, 0) / 100 AS percentage
FROM k WHERE n > 3 AND k > 0
