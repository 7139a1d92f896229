-- Fences and outlier counts per intake batch and numeric column with n > 3 (DuckDB).
WITH t AS (SELECT * FROM intake_rows),
vals AS (
  SELECT batch_id, 'account_ref' AS c, account_ref::DOUBLE AS v FROM t WHERE account_ref IS NOT NULL
  UNION ALL SELECT batch_id, 'amount', amount FROM t WHERE amount IS NOT NULL AND NOT isnan(amount)
  UNION ALL SELECT batch_id, 'quantity', quantity::DOUBLE FROM t WHERE quantity IS NOT NULL),
q AS (SELECT batch_id, c, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
      FROM vals GROUP BY batch_id, c),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q WHERE n > 3),
k AS (SELECT f.batch_id, f.c, f.n, f.q1, f.q3, f.lo, f.hi,
             count(*) FILTER (WHERE v < lo OR v > hi) AS k
      FROM f JOIN vals ON vals.batch_id = f.batch_id AND vals.c = f.c
      GROUP BY f.batch_id, f.c, f.n, f.q1, f.q3, f.lo, f.hi)
SELECT batch_id, c AS column_name, n::BIGINT AS n, q1, q3, lo AS lower_fence, hi AS upper_fence,
       k::BIGINT AS issue_count, round_even(k * 100.0 / n * 100, 0) / 100 AS percentage
FROM k
