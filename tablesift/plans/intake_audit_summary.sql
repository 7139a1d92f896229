-- Headline audit of intake_rows: issue totals, score and grade (DuckDB).
WITH t AS (SELECT * FROM intake_rows),
n AS (SELECT count(*) AS n FROM t),
miss AS (
  SELECT 'account_ref' AS c, count(*) FILTER (WHERE account_ref IS NULL) AS m FROM t
  UNION ALL SELECT 'amount', count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) FROM t
  UNION ALL SELECT 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM t
  UNION ALL SELECT 'status', count(*) FILTER (WHERE status IS NULL) FROM t
  UNION ALL SELECT 'region_code', count(*) FILTER (WHERE region_code IS NULL) FROM t
  UNION ALL SELECT 'contact', count(*) FILTER (WHERE contact IS NULL) FROM t
  UNION ALL SELECT 'ordered_at', count(*) FILTER (WHERE ordered_at IS NULL) FROM t
  UNION ALL SELECT 'is_priority', count(*) FILTER (WHERE is_priority IS NULL) FROM t
  UNION ALL SELECT 'code', count(*) FILTER (WHERE code IS NULL) FROM t),
vals AS (
  SELECT 'account_ref' AS c, account_ref::DOUBLE AS v FROM t WHERE account_ref IS NOT NULL
  UNION ALL SELECT 'amount', amount FROM t WHERE amount IS NOT NULL AND NOT isnan(amount)
  UNION ALL SELECT 'quantity', quantity::DOUBLE FROM t WHERE quantity IS NOT NULL),
q AS (SELECT c, count(*) AS k, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
      FROM vals GROUP BY c),
o AS (SELECT coalesce(sum(CASE WHEN q.k > 3 AND (v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))
                          THEN 1 ELSE 0 END), 0) AS o
      FROM vals JOIN q USING (c)),
d AS (SELECT (SELECT n FROM n) - count(*) AS d FROM (
        SELECT DISTINCT account_ref, amount, quantity, status, region_code, contact,
                        ordered_at, is_priority, code FROM t)),
ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30)
              || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193)
              || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199)
              || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239)
              || chr(8287) || chr(12288) AS w),
pads AS (
  SELECT (max(CASE WHEN trim(status, w) <> status THEN 1 ELSE 0 END)
        + max(CASE WHEN trim(region_code, w) <> region_code THEN 1 ELSE 0 END)
        + max(CASE WHEN trim(contact, w) <> contact THEN 1 ELSE 0 END)
        + max(CASE WHEN code.kind = 'str' AND trim(code.text, w) <> code.text THEN 1 ELSE 0 END)) AS p
  FROM t, ws),
mixed AS (SELECT CASE WHEN count(DISTINCT code.kind) > 1 THEN 1 ELSE 0 END AS x
          FROM t WHERE code IS NOT NULL),
tot AS (SELECT (SELECT n FROM n) AS n, 9 AS c, (SELECT sum(m) FROM miss) AS m, (SELECT o FROM o) AS o,
               (SELECT d FROM d) AS d, (SELECT coalesce(p, 0) FROM pads) + (SELECT x FROM mixed) AS i,
               (SELECT count(*) FROM miss WHERE m > 0) AS mc),
s AS (SELECT *, CASE WHEN n * c = 0 THEN 0.0 ELSE
        round_even(greatest(0.0, least(100.0, 100.0 - m / (n * c) * 30.0 - o / (n * c) * 20.0
                                               - d / n * 25.0 - i * 5.0)) * 10, 0) / 10 END AS score
      FROM tot)
SELECT n::BIGINT AS total_rows, c::INTEGER AS total_columns, m::BIGINT AS missing_cells,
       o::BIGINT AS outlier_cells, d::BIGINT AS duplicate_rows, i::INTEGER AS inconsistencies,
       (m + o + d + i)::BIGINT AS total_issues, (c - mc)::INTEGER AS clean_columns,
       score AS quality_score,
       CASE WHEN score >= 90 THEN 'Excellent' WHEN score >= 70 THEN 'Good'
            WHEN score >= 50 THEN 'Fair' ELSE 'Poor' END AS grade
FROM s
