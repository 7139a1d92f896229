-- Headline audit of intake rows grouped by account_ref, each group on its own (DuckDB).
WITH t AS (SELECT *, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w FROM intake_rows),
base AS (SELECT account_ref AS g, count(*) AS n,
                count(*) FILTER (WHERE account_ref IS NULL) + count(*) FILTER (WHERE (amount IS NULL OR isnan(amount))) + count(*) FILTER (WHERE quantity IS NULL) + count(*) FILTER (WHERE status IS NULL) + count(*) FILTER (WHERE region_code IS NULL) + count(*) FILTER (WHERE contact IS NULL) + count(*) FILTER (WHERE ordered_at IS NULL) + count(*) FILTER (WHERE is_priority IS NULL) + count(*) FILTER (WHERE code IS NULL) AS m,
                CASE WHEN count(*) FILTER (WHERE account_ref IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE (amount IS NULL OR isnan(amount))) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE quantity IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE status IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE region_code IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE contact IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE ordered_at IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE is_priority IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE code IS NULL) > 0 THEN 1 ELSE 0 END AS mc,
                CASE WHEN count(*) FILTER (WHERE trim(status, w) <> status) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE trim(region_code, w) <> region_code) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE trim(contact, w) <> contact) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE code.kind = 'str' AND trim(code.text, w) <> code.text) > 0 THEN 1 ELSE 0 END AS p
         FROM t GROUP BY account_ref),
vals AS (
  SELECT account_ref AS g, 'account_ref' AS c, account_ref::DOUBLE AS v FROM t WHERE account_ref IS NOT NULL
  UNION ALL SELECT account_ref, 'amount', amount FROM t WHERE amount IS NOT NULL AND NOT isnan(amount)
  UNION ALL SELECT account_ref, 'quantity', quantity::DOUBLE FROM t WHERE quantity IS NOT NULL),
q AS (SELECT g, c, count(*) AS k, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
      FROM vals GROUP BY g, c),
o AS (SELECT vals.g, sum(CASE WHEN q.k > 3 AND (v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))
                          THEN 1 ELSE 0 END) AS o
      FROM vals JOIN q ON vals.g IS NOT DISTINCT FROM q.g AND vals.c = q.c GROUP BY vals.g),
d AS (SELECT g, sum(copies - 1) AS d FROM (
        SELECT account_ref AS g, count(*) AS copies FROM t GROUP BY account_ref, amount, quantity, status, region_code, contact, ordered_at, is_priority, code) GROUP BY g),
x AS (SELECT account_ref AS g, CASE WHEN count(DISTINCT code.kind) > 1 THEN 1 ELSE 0 END AS x
      FROM t WHERE code IS NOT NULL GROUP BY account_ref),
tot AS (SELECT base.g, n, 9 AS c, m, coalesce(o.o, 0) AS o, coalesce(d.d, 0) AS d,
               p + coalesce(x.x, 0) AS i, mc
        FROM base LEFT JOIN o ON base.g IS NOT DISTINCT FROM o.g
                  LEFT JOIN d ON base.g IS NOT DISTINCT FROM d.g
                  LEFT JOIN x ON base.g IS NOT DISTINCT FROM x.g),
s AS (SELECT *, CASE WHEN n * c = 0 THEN 0.0 ELSE
        round_even(greatest(0.0, least(100.0, 100.0 - m / (n * c) * 30.0 - o / (n * c) * 20.0
                                               - d / n * 25.0 - i * 5.0)) * 10, 0) / 10 END AS score FROM tot)
SELECT g AS account_ref, n::BIGINT AS total_rows, c::INTEGER AS total_columns, m::BIGINT AS missing_cells,
       o::BIGINT AS outlier_cells, d::BIGINT AS duplicate_rows, i::INTEGER AS inconsistencies,
       (m + o + d + i)::BIGINT AS total_issues, (c - mc)::INTEGER AS clean_columns, score AS quality_score,
       CASE WHEN score >= 90 THEN 'Excellent' WHEN score >= 70 THEN 'Good'
            WHEN score >= 50 THEN 'Fair' ELSE 'Poor' END AS grade
FROM s
