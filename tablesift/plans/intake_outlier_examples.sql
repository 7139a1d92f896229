-- First five outlying values per numeric column of intake_rows in load order (DuckDB).
WITH t AS (SELECT * FROM intake_rows),
vals AS (
  SELECT 'account_ref' AS c, batch_id, line_no, account_ref::DOUBLE AS v FROM t WHERE account_ref IS NOT NULL
  UNION ALL SELECT 'amount', batch_id, line_no, amount FROM t WHERE amount IS NOT NULL AND NOT isnan(amount)
  UNION ALL SELECT 'quantity', batch_id, line_no, quantity::DOUBLE FROM t WHERE quantity IS NOT NULL),
q AS (SELECT c, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM vals GROUP BY c),
o AS (SELECT DISTINCT vals.c, batch_id, line_no, v FROM vals JOIN q USING (c)
      WHERE q.n > 3 AND (v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))),
r AS (SELECT c, row_number() OVER (PARTITION BY c ORDER BY batch_id, line_no) AS rank, batch_id, line_no, v FROM o)
SELECT c AS column_name, rank::INTEGER AS rank, batch_id, line_no,
       CASE WHEN isinf(v) THEN v ELSE round_even(v * 100, 0) / 100 END AS value
FROM r WHERE rank <= 5
