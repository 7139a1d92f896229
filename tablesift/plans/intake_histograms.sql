-- Twenty equal-width bins per numeric intake column over finite values,
-- empty bins included (DuckDB).
WITH t AS (SELECT * FROM intake_rows),
vals AS (
  SELECT 'account_ref' AS c, account_ref::DOUBLE AS v FROM t WHERE account_ref IS NOT NULL
  UNION ALL SELECT 'amount', amount FROM t WHERE amount IS NOT NULL AND NOT isnan(amount) AND NOT isinf(amount)
  UNION ALL SELECT 'quantity', quantity::DOUBLE FROM t WHERE quantity IS NOT NULL),
cols AS (SELECT * FROM (VALUES ('account_ref'), ('amount'), ('quantity')) x(c)),
r AS (SELECT c, min(v) AS mn, max(v) AS mx FROM vals GROUP BY c),
rng AS (SELECT cols.c,
               CASE WHEN r.mn IS NULL THEN 0.0 WHEN r.mn = r.mx THEN r.mn - 0.5 ELSE r.mn END AS lo,
               CASE WHEN r.mx IS NULL THEN 1.0 WHEN r.mn = r.mx THEN r.mx + 0.5 ELSE r.mx END AS hi
        FROM cols LEFT JOIN r USING (c)),
a AS (SELECT vals.c, v, lo, hi, (hi - lo) / 20 AS w,
             least(floor((v - lo) * (20.0 / (hi - lo))), 19)::BIGINT AS i0
      FROM vals JOIN rng USING (c)),
b AS (SELECT c, v, lo, w, CASE WHEN v < lo + i0 * w THEN i0 - 1 ELSE i0 END AS i1 FROM a),
d AS (SELECT c, CASE WHEN i1 <> 19 AND v >= lo + (i1 + 1) * w THEN i1 + 1 ELSE i1 END AS bin FROM b),
k AS (SELECT c, bin, count(*) AS n FROM d GROUP BY c, bin),
grid AS (SELECT rng.c, g.bin, rng.lo, (rng.hi - rng.lo) / 20 AS w
         FROM rng, range(20) g(bin))
SELECT grid.c AS column_name, grid.bin::INTEGER AS bin, lo + grid.bin * w AS lower_edge,
       lo + (grid.bin + 1) * w AS upper_edge, coalesce(k.n, 0)::BIGINT AS n
FROM grid LEFT JOIN k ON grid.c = k.c AND grid.bin = k.bin
